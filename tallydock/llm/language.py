"""Language identification using unigram models marginalised over all segmentations.

Each language has its own distribution over the subword pieces of a fixed, public vocabulary. The
forward algorithm computes a text's likelihood under a language by summing over all segmentations
into those pieces. Pieces never cross word boundaries, so the likelihood is a product over words and
each distinct word is scored once per task. The probabilities are fitted by expectation maximisation
in Spark; the vocabulary itself is never trained. All text is lower-cased.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallydock.llm.documents import WORD_PATTERN, map_texts, text_or_empty
from tallydock.llm.lattice import PieceTrie, build_lattices
from tallydock.llm.training import sample_per_label
from tallydock.llm.vocabulary import piece_scores
from tallydock.llm.words import WordCache, Words, iter_slices
from tallydock.operators.joins import broadcast_if_small
from tallydock.storage import materialize

UNDETERMINED = "und"
DOCS_PER_LANGUAGE = 1000
MAX_LANGUAGES = 1000
ITERATIONS = 3
# Probability mass spread uniformly, so an unseen piece has the same probability in every language.
SMOOTHING = 0.01

_LETTER = r"\p{L}"
# Limits how much a task processes at once, measured as bytes of text times number of languages.
_MAX_BLOCK_CELLS = 1 << 19


@dataclass(frozen=True)
class LanguageModel:
    """Per-language unigram models. `log_probs` has shape `(len(pieces), len(languages))`."""

    pieces: list[bytes]
    languages: list[str]
    log_probs: np.ndarray


def fit_language_model(
    docs: DataFrame,
    vocabulary_path: str,
    docs_per_language: int = DOCS_PER_LANGUAGE,
    iterations: int = ITERATIONS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Train a model on `text` and `lang`, using at most `docs_per_language` ids per language.

    `vocabulary_path` points to a SentencePiece model. Documents are sampled by a hash of `doc_id`
    and read in full. Rows with a null id, text or language are ignored; if no rows remain, the
    model has no languages. Raises ValueError if `lang` has over `max_languages` distinct values.
    """
    vocabulary = piece_scores(SentencePieceProcessor(model_file=vocabulary_path))
    lowercase_pieces = {
        piece.encode() for piece in vocabulary if piece == piece.lower()
    }
    pieces = sorted(lowercase_pieces | {bytes([byte]) for byte in range(256)})

    labelled = docs.select(
        "doc_id", F.col("lang").cast("string").alias("label"), "text"
    )
    sampled_labels = broadcast_if_small(
        materialize(sample_per_label(labelled, docs_per_language))
    )
    words = F.regexp_extract_all(
        F.make_valid_utf8(text_or_empty()), F.lit(WORD_PATTERN), 0
    )
    word_counts = materialize(
        labelled.join(sampled_labels, ["doc_id", "label"], "semi")
        .select("label", F.explode(words).alias("word"))
        .groupBy("label", "word")
        .count()
    )
    languages = sorted(
        row[0] for row in word_counts.select("label").distinct().take(max_languages + 1)
    )
    if len(languages) > max_languages:
        raise ValueError(
            f"`lang` has more than {max_languages} values, which cannot be languages"
        )
    uniform = np.full((len(pieces), len(languages)), -np.log(len(pieces)), np.float32)
    model = LanguageModel(pieces, languages, uniform)
    for _ in range(iterations if languages else 0):
        counts = _expected_counts(word_counts, model)
        probs = (1 - SMOOTHING) * counts / counts.sum(axis=0) + SMOOTHING / len(pieces)
        model = replace(model, log_probs=np.log(probs).astype(np.float32))
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add `lang_pred`, the most likely language of the full `text`, and its posterior `score`.

    The prior is uniform, and ties are broken by language name. Text that is null or has no letters
    gets `und` with score 0, as does all text if the model has no languages. Predictions depend only
    on the text, not on ids, duplicate rows or other columns. Empty input produces empty output. The
    likelihood of a long text is computed exactly, even if it is a single word.
    """
    return map_texts(docs, lambda: _Scorer(model), "lang_pred string, score double")


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Filter `docs` to rows that contain a letter and have a language score of at least `min_score`.

    Rows are returned unchanged. If the model has no languages, only rows without letters are dropped.
    """
    if not model.languages:
        return docs.filter(text_or_empty().rlike(_LETTER))
    predictions = identify_language(
        docs.select(F.struct("*").alias("row"), "text"), model
    )
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)
    return predictions.filter(is_confident).select("row.*")


def _expected_counts(word_counts: DataFrame, model: LanguageModel) -> np.ndarray:
    """Compute the expected count of each piece in each language's words (the E-step)."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie = None
        counts = np.zeros(model.log_probs.shape)
        for batch in batches:
            trie = trie or PieceTrie(model.pieces)
            for label in batch["label"].unique():
                lang_batch = batch.filter(pc.equal(batch["label"], label))
                lang_idx = model.languages.index(label.as_py())
                log_probs = model.log_probs[:, lang_idx]
                weights = lang_batch["count"].to_numpy()
                for word_idx, lattice in build_lattices(
                    trie, pc.utf8_lower(lang_batch["word"]), _MAX_BLOCK_CELLS // 4
                ):
                    counts[:, lang_idx] += lattice.expected_counts(
                        log_probs, weights[word_idx]
                    )
        cells = np.flatnonzero(counts)
        yield pa.record_batch([cells, counts.ravel()[cells]], ["cell", "count"])

    totals = (
        word_counts.mapInArrow(count_partition, "cell bigint, count double")
        .groupBy("cell")
        .sum("count")
    )
    cells, sums = (column.to_numpy() for column in totals.toArrow().columns)
    return np.bincount(cells, sums, model.log_probs.size).reshape(model.log_probs.shape)


class _Scorer:
    def __init__(self, model: LanguageModel):
        self._names = pa.array([*model.languages, UNDETERMINED])
        self._width = len(model.languages)
        self._log_probs = model.log_probs
        self._trie = PieceTrie(model.pieces)
        self._memo = WordCache()

    def __call__(self, texts: pa.Array) -> list:
        if not self._width:
            return [pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))]
        chunks = iter_slices(texts, 32 * _MAX_BLOCK_CELLS // self._width)
        scores = np.concatenate([self._score_texts(texts[chunk]) for chunk in chunks])
        posterior = 1 / np.exp(scores - scores.max(axis=1, keepdims=True)).sum(axis=1)
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        best_idx = np.where(has_letter, scores.argmax(axis=1), self._width)
        return [self._names.take(best_idx), posterior * has_letter]

    def _score_texts(self, texts: pa.Array) -> np.ndarray:
        words = Words(texts)
        word_scores = self._memo.look_up(words.values, self._score_words)
        scores = word_scores.flatten().to_numpy().reshape(-1, self._width)
        return np.column_stack(
            [np.bincount(words.owner, column, len(texts)) for column in scores.T]
        )

    def _score_words(self, words: pa.Array) -> pa.Array:
        scores = np.zeros((len(words), self._width))
        block_bytes = _MAX_BLOCK_CELLS // max(self._width, 4)
        for word_idx, lattice in build_lattices(
            self._trie, pc.utf8_lower(words), block_bytes
        ):
            np.add.at(scores, word_idx, lattice.log_likelihoods(self._log_probs))
        return pa.FixedSizeListArray.from_arrays(
            scores.astype(np.float32).ravel(), self._width
        )
