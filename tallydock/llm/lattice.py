"""Subword segmentation lattices and the forward-backward algorithm, implemented in NumPy.

In scripts without spaces, a single word can be an entire text. The likelihood factorises at every
byte boundary that no piece can span, so long words are split there into independent parts that are
processed as a batch. A long part with no such boundary is processed block by block. Both methods
are exact, and no lattice is larger than two blocks.
"""

from collections.abc import Iterable, Iterator
from itertools import count, pairwise

import numpy as np
import pyarrow as pa

from tallydock.llm.words import from_bytes, run_starts, iter_slices, to_bytes

_PART_BYTES = 64


class PieceTrie:
    """Byte-level trie of vocabulary pieces. Node 0 is the root and also marks a missing child.

    `joins[a, b]` is true if byte b directly follows byte a in any piece.
    """

    def __init__(self, pieces: Iterable[bytes]):
        nodes = {b"": 0}
        terminal_nodes = []
        for piece in pieces:
            for length in range(1, len(piece) + 1):
                nodes.setdefault(piece[:length], len(nodes))
            terminal_nodes.append(nodes[piece])
        edges = [nodes[prefix[:-1]] << 8 | prefix[-1] for prefix in nodes if prefix]
        self.children = np.zeros(len(nodes) << 8, np.min_scalar_type(len(nodes)))
        self.children[edges] = np.arange(1, len(nodes))
        self.piece_at = np.full(len(nodes), -1, np.int32)
        self.piece_at[terminal_nodes] = np.arange(len(terminal_nodes))
        self.longest = max(map(len, nodes))
        pairs = np.frombuffer(
            b"".join(prefix[-2:] for prefix in nodes if len(prefix) > 1), np.uint8
        )
        self.joins = np.zeros((256, 256), bool)
        self.joins[pairs[::2], pairs[1::2]] = True


class Lattice:
    """Lattice for a batch of words, with a node per byte boundary and an arc per matching piece.

    Every single byte must be a piece. Arcs that end within the first `overlap` bytes are omitted.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array, overlap: int = 0):
        data, offsets = to_bytes(words)
        word_idx = np.repeat(np.arange(len(words)), np.diff(offsets))
        positions = np.arange(len(data))
        word_ends = offsets[1:][word_idx]
        node, arcs = np.zeros(len(data), np.int32), []
        for length in count(1):
            node = trie.children[node << 8 | data[positions + length - 1]].astype(
                np.int32
            )
            piece = trie.piece_at[node]
            is_arc = (piece >= 0) & (positions > overlap - length)
            starts = positions[is_arc]
            arcs.append((starts, starts + length, piece[is_arc]))
            active = np.flatnonzero((node > 0) & (positions + length < word_ends))
            if not len(active):
                break
            positions = positions[active]
            word_ends = word_ends[active]
            node = node[active]

        starts, ends, self._piece = map(np.concatenate, zip(*arcs))
        self._word = word_idx[starts]
        self._source, self._target = starts + self._word, ends + self._word
        self._first = offsets[:-1] + np.arange(len(words))
        self._last = offsets[1:] + np.arange(len(words))

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """Return the log-likelihood per word and model, marginalised over all segmentations.

        `log_probs` has a row per piece and a column per model.
        """
        return self.forward(log_probs)[self._last]

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return each piece's expected count under one model, given word frequencies `weights`."""
        forward = self.forward(log_probs[:, None])
        backward = self.backward(log_probs[:, None])
        return self.arc_sums(
            log_probs, forward, backward, np.log(weights) - forward[self._last, 0]
        )

    def forward(
        self, log_probs: np.ndarray, initial: np.ndarray | None = None
    ) -> np.ndarray:
        """Return forward log-probabilities per node and model. `initial` seeds the first nodes."""
        sums = self._unreached(self._first, log_probs)
        if initial is not None:
            sums[: len(initial)] = initial
        return self._sweep(sums, self._first, self._source, self._target, log_probs)

    def backward(
        self, log_probs: np.ndarray, initial: np.ndarray | None = None
    ) -> np.ndarray:
        """Return backward log-probabilities per node and model. `initial` seeds the last nodes."""
        sums = self._unreached(self._last, log_probs)
        if initial is not None:
            sums[-len(initial) :] = initial
        return self._sweep(sums, self._last, self._target, self._source, log_probs)

    def arc_sums(
        self,
        log_probs: np.ndarray,
        forward: np.ndarray,
        backward: np.ndarray,
        log_scale: np.ndarray,
    ) -> np.ndarray:
        """Sum path probabilities through each piece's arcs, scaled per word by `exp(log_scale)`."""
        arc_scores = (
            forward[self._source, 0]
            + log_probs[self._piece]
            + backward[self._target, 0]
        )
        return np.bincount(
            self._piece, np.exp(arc_scores + log_scale[self._word]), len(log_probs)
        )

    def _unreached(self, origins: np.ndarray, log_probs: np.ndarray) -> np.ndarray:
        sums = np.full((self._last.max(initial=0) + 1, log_probs.shape[1]), -np.inf)
        sums[origins] = 0
        return sums

    def _sweep(
        self,
        sums: np.ndarray,
        origins: np.ndarray,
        source: np.ndarray,
        target: np.ndarray,
        log_probs: np.ndarray,
    ) -> np.ndarray:
        """Run the forward algorithm in log space, vectorised across words at each position."""
        depth = np.abs(target - origins[self._word])
        order = np.argsort(depth * len(sums) + target)
        source = source[order]
        target = target[order]
        piece = self._piece[order]
        arc_offsets = run_starts(target)
        depth_offsets = [
            *run_starts(depth[order[arc_offsets]]).tolist(),
            len(arc_offsets),
        ]
        nodes = target[arc_offsets]
        arc_offsets = np.r_[arc_offsets, len(order)]
        for start, end in pairwise(depth_offsets):
            arcs = slice(arc_offsets[start], arc_offsets[end])
            path_scores = sums.take(source[arcs], axis=0) + log_probs.take(
                piece[arcs], axis=0
            )
            incoming = np.logaddexp.reduceat(
                path_scores, arc_offsets[start:end] - arcs.start
            )
            sums[nodes[start:end]] = np.logaddexp(sums[nodes[start:end]], incoming)
        return sums


class BlockLattice:
    """Lattice for a single long word, built one block at a time.

    Each block overlaps the previous one by the maximum piece length and is initialised from that
    block's log-probabilities in the overlap.
    """

    def __init__(self, trie: PieceTrie, word: bytes, block_bytes: int):
        self._trie = trie
        self._word = word
        self._starts = range(0, len(word), block_bytes)

    def log_likelihoods(self, log_probs: np.ndarray) -> np.ndarray:
        """See `Lattice.log_likelihoods`."""
        return self._carried(log_probs)[-1][-1:]

    def expected_counts(self, log_probs: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """See `Lattice.expected_counts`."""
        log_probs_2d = log_probs[:, None]
        *checkpoints, final_sums = self._carried(log_probs_2d)
        counts = np.zeros(len(log_probs))
        backward_init = None
        for start, forward_init in zip(reversed(self._starts), reversed(checkpoints)):
            block = self._block(start)
            forward = block.forward(log_probs_2d, forward_init)
            backward = block.backward(log_probs_2d, backward_init)
            counts += block.arc_sums(
                log_probs, forward, backward, np.log(weights) - final_sums[-1]
            )
            backward_init = backward[: len(forward_init)]
        return counts

    def _carried(self, log_probs: np.ndarray) -> list[np.ndarray]:
        """Return the forward log-probabilities at the start of each block and the end of the word."""
        checkpoints = [np.zeros((1, log_probs.shape[1]))]
        for start in self._starts:
            sums = self._block(start).forward(log_probs, checkpoints[-1])
            checkpoints.append(sums[-self._trie.longest - 1 :].copy())
        return checkpoints

    def _block(self, start: int) -> Lattice:
        overlap = min(start, self._trie.longest)
        block = self._word[start - overlap : start + self._starts.step]
        return Lattice(self._trie, pa.array([block]), overlap)


def build_lattices(
    trie: PieceTrie, words: pa.Array, block_bytes: int
) -> Iterator[tuple[np.ndarray, Lattice | BlockLattice]]:
    """Split words into independent parts and yield `(word index of each part, lattice)` pairs.

    Each word is prefixed with a space.
    """
    parts, word_idx = _split_independent_parts(trie, words)
    is_long = np.diff(to_bytes(parts)[1]) > block_bytes
    short_parts = parts.filter(~is_long)
    short_word_idx = word_idx[~is_long]
    for chunk in iter_slices(short_parts, block_bytes, row_bytes=1):
        yield short_word_idx[chunk], Lattice(trie, short_parts[chunk])
    for i in np.flatnonzero(is_long).tolist():
        yield word_idx[i : i + 1], BlockLattice(trie, parts[i].as_py(), block_bytes)


def _split_independent_parts(
    trie: PieceTrie, words: pa.Array
) -> tuple[pa.Array, np.ndarray]:
    data, offsets = to_bytes(words)
    data = np.insert(data, offsets[:-1], 0x20)
    offsets = offsets + np.arange(len(offsets))
    candidates = np.flatnonzero(~trie.joins[data[:-1], data[1:]]) + 1
    word_idx = np.searchsorted(offsets, candidates, "right") - 1
    bucket = (candidates - offsets[word_idx]) // _PART_BYTES
    bucket_starts = run_starts(word_idx, bucket)
    split_points = np.sort(
        np.r_[offsets, candidates[bucket_starts[bucket[bucket_starts] > 0]]]
    )
    return (
        from_bytes(data, split_points),
        np.searchsorted(offsets, split_points[:-1], "right") - 1,
    )
