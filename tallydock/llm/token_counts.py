"""Compute exact token counts without tokenising, by running a compiled transducer over chunks.

Texts are split into fixed-size chunks that are processed in parallel. Each chunk yields a state map
from entry state to exit state and emitted token count. These maps compose associatively, so a
parallel prefix scan turns them into running totals.

A map need not cover every state. The state mostly depends on recent input, so a chunk's entry state
can almost always be predicted from the bytes just before it. If the previous chunk can exit in a
different state, as in a long run of one letter, that state is added to the map, so correctness never
depends on the prediction.
"""

from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor

from tallydock.llm.documents import map_texts
from tallydock.llm.transducer import (
    END_OF_TEXT,
    START_STATE,
    CountingTransducer,
    MergeRules,
)
from tallydock.llm.vocabulary import piece_scores
from tallydock.llm.words import to_bytes

CHUNK_BYTES = 256
LOOK_BACK_BYTES = 32
# About 2 kB per state. Above this limit a task resets its transducer, which does not affect results.
STATES_IN_MEMORY = 60_000


def count_tokens(docs: DataFrame, model_path: str) -> DataFrame:
    """Add `n_tokens`, the number of tokens a SentencePiece BPE model produces for the full `text`.

    BOS and EOS tokens are not added, and their literal forms are treated as ordinary text. Null or
    empty text has 0 tokens, and runtime is linear in text length. Rows are counted independently,
    so ids, duplicate rows and other columns have no effect. Empty input gives empty output. The
    model must use byte fallback and must not normalise its input.
    """
    rules = compile_model(Path(model_path).read_bytes())
    return map_texts(docs, lambda: TokenCounter(rules), "n_tokens bigint")


@lru_cache(maxsize=2)
def compile_model(model_file: bytes) -> MergeRules:
    """Build a model's merge rules. Raise ValueError if they do not reproduce its token counts."""
    model = SentencePieceProcessor(model_proto=model_file)
    rules = MergeRules(piece_scores(model))
    probes = ["a", "  a  \t\n b ", "ﬁＡ①", "\U0010fffd", "".join(rules.pieces[::251])]
    if TokenCounter(rules)(pa.array(probes))[0].tolist() != [
        len(model.encode(p)) for p in probes
    ]:
        raise ValueError(
            "only BPE models with byte fallback and no normalisation can be compiled"
        )
    return rules


class TokenCounter:
    """Counts tokens per text in a batch, caching compiled transitions between calls."""

    def __init__(self, rules: MergeRules, chunk_bytes: int = CHUNK_BYTES):
        self._rules = rules
        self._chunk_bytes = chunk_bytes
        self._machine = CountingTransducer(rules)

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        if len(self._machine) > STATES_IN_MEMORY:
            self._machine = CountingTransducer(self._rules)
        data, offsets = to_bytes(texts)
        lengths = np.diff(offsets)
        chunk_counts = lengths // self._chunk_bytes + 1
        run_lengths = np.column_stack(
            [lengths, chunk_counts * self._chunk_bytes - lengths]
        ).ravel()
        padded = np.full(run_lengths.sum(), END_OF_TEXT, np.uint8)
        padded[np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)] = data
        totals = prefix_scan(*self._state_maps(padded.reshape(-1, self._chunk_bytes)))
        return [np.diff(totals[np.cumsum(chunk_counts) - 1], prepend=0)]

    def _state_maps(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the next chunk's entry index and the emitted token count per (chunk, entry)."""
        predicted = np.full(len(chunks), START_STATE, np.int32)
        predicted[1:], _ = self._machine.run(
            predicted[1:], chunks[:-1, -LOOK_BACK_BYTES:]
        )
        exit_states, counts = self._machine.run(predicted, chunks)

        entries_by_chunk: dict[int, dict[int, int]] = {}
        links, emissions = [], []
        mismatches = np.flatnonzero(exit_states[:-1] != predicted[1:])
        pending = [(i, 0, exit_states.item(i)) for i in mismatches.tolist()]
        while pending:
            i, entry, state = pending.pop()
            entries = entries_by_chunk.setdefault(i + 1, {predicted.item(i + 1): 0})
            if state not in entries:
                entries[state] = len(entries)
                exit_state, count = self._machine.run_one(
                    state, chunks[i + 1].tobytes()
                )
                emissions.append((i + 1, entries[state], count))
                if i + 2 < len(chunks):
                    pending.append((i + 1, entries[state], exit_state))
            links.append((i, entry, entries[state]))

        shape = len(chunks), max(map(len, entries_by_chunk.values()), default=1)
        transitions = np.zeros(shape, np.int64)
        emitted = np.zeros(shape, np.int64)
        emitted[:, 0] = counts
        for table, updates in ((transitions, links), (emitted, emissions)):
            for i, entry, value in updates:
                table[i, entry] = value
        return transitions, emitted


def prefix_scan(transitions: np.ndarray, emitted: np.ndarray) -> np.ndarray:
    """Return the cumulative token count after each chunk, starting from entry 0 of the first chunk.

    Each pass composes every map with the one covering the preceding chunks, doubling its span.
    """
    span = 1
    while span < len(transitions):
        entries = transitions[:-span]
        emitted[span:] = emitted[:-span] + np.take_along_axis(
            emitted[span:], entries, axis=1
        )
        transitions[span:] = np.take_along_axis(transitions[span:], entries, axis=1)
        span *= 2
    return emitted[:, 0]
