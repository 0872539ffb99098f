"""Compile a SentencePiece BPE model into a deterministic transducer that counts its tokens.

A sequence of pieces is the BPE encoding of its text if and only if every adjacent pair, encoded on
its own, yields the same two pieces (Berglund et al., "Constructing a BPE tokenization DFA", 2024).
An automaton can therefore match pieces in sequence, allowing only valid successors of the previous
piece. Piece boundaries are unknown, so it is nondeterministic, but only one path is accepted. The
weighted subset construction (Mohri, 1997) makes it deterministic: a state is a set of partial
matches, each with a residual token count, and a transition emits the count common to all of them.

The full transducer has millions of states, but a corpus visits few of them. Transitions are
therefore compiled lazily on first use, as in regular expression engines.
"""

from bisect import bisect_left
from functools import cache
from itertools import pairwise
from math import inf

import numpy as np

from tallydock.llm.vocabulary import SPACE_MARKER
from tallydock.llm.words import counts_to_offsets, concat_ranges

# Sentinel byte that never occurs in UTF-8. It terminates a text and resets to START_STATE.
END_OF_TEXT = 0xFF
START_STATE = 1

# One stage in merging a piece's characters: its leftmost and rightmost parts, the rank of its next
# merge, and the running maximum rank before and after that merge. Lower ranks merge first.
_STAGE_DTYPE = [
    ("left", "i4"),
    ("right", "i4"),
    ("next", "f4"),
    ("since", "f4"),
    ("until", "f4"),
]

# Pairs of (partial match id, residual token count). The last match has an empty prefix.
Paths = tuple[tuple[int, int], ...]


class MergeRules:
    """The sorted `pieces` of a BPE vocabulary and the valid successors of each piece."""

    def __init__(self, scores: dict[str, float]):
        if not all(char in scores for piece in scores for char in piece):
            raise ValueError("every character of a piece must be a piece itself")
        ranks = {piece: -score for piece, score in scores.items()}
        stages_by_piece = {
            piece: stages
            for piece in sorted(ranks)
            if (stages := _merge_stages(piece, ranks))
        }
        self.pieces = list(stages_by_piece)
        ids = {piece: i for i, piece in enumerate(self.pieces)}
        rows = [
            (ids[a], ids[b], *rest)
            for stages in stages_by_piece.values()
            for a, b, *rest in stages
        ]
        counts = [len(stages) for stages in stages_by_piece.values()]
        self._stages = np.array(rows, _STAGE_DTYPE)
        self._stage_bounds = counts_to_offsets(counts)
        self._owner = np.repeat(np.arange(len(ids), dtype=np.int32), counts)
        self._by_left = np.argsort(self._stages["left"]).astype(np.int32)
        self._left_bounds = counts_to_offsets(
            np.bincount(self._stages["left"], minlength=len(ids))
        )
        merges = sorted(
            (ids[piece[:split]], ids[piece[split:]], rank)
            for piece, rank in ranks.items()
            for split in range(1, len(piece))
            if piece[:split] in ids and piece[split:] in ids
        )
        self._merges = np.array(
            merges, [("left", "i4"), ("right", "i4"), ("rank", "f4")]
        )
        self._merge_bounds = counts_to_offsets(
            np.bincount(self._merges["left"], minlength=len(ids))
        )

    def followers(self, piece_id: int) -> int:
        """Return a bitmask of the pieces that can follow `piece_id` without a cross-boundary merge.

        Such a merge occurs if both its operands exist at the same time and it takes priority over
        the next merge on either side. On a tie, the leftmost merge is applied first.
        """
        allowed = np.ones(len(self.pieces), bool)
        for stage in self._stages[
            self._stage_bounds[piece_id] : self._stage_bounds[piece_id + 1]
        ]:
            merges = self._merges[
                slice(*self._merge_bounds[stage["right"] : stage["right"] + 2])
            ]
            merges = merges[merges["rank"] < stage["next"]]
            starts = self._left_bounds[merges["right"]]
            counts = self._left_bounds[merges["right"] + 1] - starts
            candidates = self._by_left[concat_ranges(starts, counts)]
            candidates = candidates[
                np.repeat(merges["rank"], counts) <= self._stages["next"][candidates]
            ]
            since = self._stages["since"][candidates]
            until = self._stages["until"][candidates]
            allowed[
                self._owner[
                    candidates[(stage["since"] <= until) & (since < stage["until"])]
                ]
            ] = False
        return int.from_bytes(np.packbits(allowed, bitorder="little"), "little")


def _merge_stages(piece: str, ranks: dict[str, float]) -> list[tuple]:
    """Return the BPE merge stages that build `piece` from its characters, or [] if unreachable."""
    parts, max_rank, stages = list(piece), -inf, []
    while True:
        pair_ranks = [ranks.get(left + right, inf) for left, right in pairwise(parts)]
        rank = min(pair_ranks, default=inf)
        stages.append((parts[0], parts[-1], rank, max_rank, max(max_rank, rank)))
        if rank == inf:
            return [] if pair_ranks else stages
        i = pair_ranks.index(rank)
        max_rank = max(max_rank, rank)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


class _KeyIndexer(dict):
    """Assigns a sequential integer id to each new key."""

    def __init__(self, *keys: object):
        super().__init__((key, index) for index, key in enumerate(keys))
        self.key_of = list(keys)

    def __missing__(self, key: object) -> int:
        self.key_of.append(key)
        return self.setdefault(key, len(self))


class CountingTransducer:
    """Reads UTF-8 bytes and emits token counts. Each state also buffers any incomplete character."""

    def __init__(self, rules: MergeRules):
        self._rules = rules
        # Partial matches as (prefix, candidate bitmask). Bit 0 is the first piece with that prefix.
        self._spellings = _KeyIndexer(("", 2 ** len(rules.pieces) - 1))
        self._states = _KeyIndexer(None, (b"", ()))
        self._target = np.zeros(1 << 16, np.int32)
        self._emitted = np.zeros(1 << 16, np.uint8)
        self._spell, self._after = cache(self._spell), cache(self._after)

    def __len__(self) -> int:
        return len(self._states)

    def run(
        self, states: np.ndarray, chunks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Process `chunks` in lockstep, each from its own state. Return exit states and counts."""
        counts = np.zeros(len(states), np.int32)
        for column in np.ascontiguousarray(chunks.T):
            transitions = states << 8 | column
            states = self._target.take(transitions)
            if not states.all():
                for transition in np.unique(transitions[states == 0]).tolist():
                    self._compile(transition)
                states = self._target.take(transitions)
            counts += self._emitted.take(transitions)
        return states, counts

    def run_one(self, state: int, chunk: bytes) -> tuple[int, int]:
        """Process a single chunk and return its exit state and token count."""
        count = 0
        for byte in chunk:
            transition = state << 8 | byte
            state = self._target.item(transition) or self._compile(transition)
            count += self._emitted.item(transition)
        return state, count

    def _compile(self, transition: int) -> int:
        pending_bytes, paths, emitted = self._read_byte(
            *self._states.key_of[transition >> 8], transition & 0xFF
        )
        target = self._states[pending_bytes, paths]
        if target << 8 >= len(self._target):
            self._target = np.pad(self._target, (0, len(self._target)))
            self._emitted = np.pad(self._emitted, (0, len(self._emitted)))
        self._target[transition], self._emitted[transition] = target, emitted
        return target

    def _read_byte(
        self, pending_bytes: bytes, paths: Paths, byte: int
    ) -> tuple[bytes, Paths, int]:
        if byte == END_OF_TEXT:
            return b"", (), paths[-1][1] if paths else 0
        encoded = pending_bytes + bytes([byte])
        if len(encoded) < 1 + (encoded[0] >= 0xC0) + (encoded[0] >= 0xE0) + (
            encoded[0] >= 0xF0
        ):
            return encoded, paths, 0
        # The model prepends a space to every non-empty text.
        paths, prefix_count = (paths, 0) if paths else self._read_char(((0, 0),), " ")
        char = encoded.decode(errors="replace")[0].replace(SPACE_MARKER, " ")
        paths, emitted = self._read_char(paths, char)
        return b"", paths, prefix_count + emitted

    def _read_char(self, paths: Paths, char: str) -> tuple[Paths, int]:
        next_paths, new_piece_paths = [], []
        for match_id, residual in paths:
            extended_id, successor_id = self._spell(match_id, char)
            if extended_id is not None:
                next_paths.append((extended_id, residual))
            if successor_id is not None:
                new_piece_paths.append((successor_id, residual + 1))
        if not new_piece_paths:
            # Byte fallback: an unknown character is one token per byte, and any piece may follow.
            return ((0, 0),), paths[-1][1] + len(char.encode())
        next_paths += new_piece_paths
        emitted = min(residual for _, residual in next_paths)
        return (
            tuple((match_id, residual - emitted) for match_id, residual in next_paths),
            emitted,
        )

    def _spell(self, match_id: int, char: str) -> tuple[int | None, int | None]:
        """Return the ids of the match extended by `char` and of the next match if a piece ends."""
        pieces, (prefix, mask) = self._rules.pieces, self._spellings.key_of[match_id]
        new_prefix = prefix + char
        start = bisect_left(pieces, new_prefix)
        end = bisect_left(pieces, new_prefix + "\U0010ffff")
        mask = (mask >> (start - bisect_left(pieces, prefix))) & (
            (1 << (end - start)) - 1
        )
        is_complete = bool(mask & 1) and pieces[start] == new_prefix
        extended_id = (
            self._spellings[new_prefix, mask - is_complete]
            if mask > is_complete
            else None
        )
        return extended_id, self._after(start) if is_complete else None

    def _after(self, piece_id: int) -> int:
        return self._spellings["", self._rules.followers(piece_id)]
