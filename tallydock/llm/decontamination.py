"""Detect and remove benchmark contamination in training documents using only built-in functions.

Documents and benchmark items are normalised the same way: A to Z are lower-cased, and text is split
into words on non-alphanumeric ASCII characters. The benchmark n-grams are broadcast as a lookup
table keyed by a 64-bit hash. Every sliding window of every document is joined against it, and the
words are then compared to rule out hash collisions. Only the matches and one small row per document
are shuffled.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.names import temp_column_name
from tallydock.functions.once import let
from tallydock.llm.arrays import merge_intervals, inclusive_scan
from tallydock.llm.documents import (
    WORD_PATTERN,
    match_documents,
    text_key,
    text_or_empty,
)
from tallydock.storage import materialize

WINDOW = 10
BROADCAST_BYTES = 128 << 20

_SEPARATORS = "".join(char for char in map(chr, range(128)) if not char.isalnum())
_WORD_AFTER_SEPARATORS = r"[\p{ASCII}&&\P{Alnum}]*+[\p{Alnum}\P{ASCII}]*+"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Return `doc_id`, `text_key`, `n_words`, `spans` and `item_ids` for each row of `docs`.

    `benchmark` must have `item_id` and `text`. Each item is split into n-grams of `window` words; a
    shorter item is a single n-gram, and an item without words has none. `spans` holds the merged
    intervals of word positions covered by matching n-grams, and `item_ids` holds the matched item
    ids as sorted strings. If the n-gram table exceeds `broadcast_bytes`, a shuffle join is used
    instead of a broadcast join, with the same result.

    Null or empty text has no words, and long text is scanned in full. Rows with null or duplicate
    ids each get the result for their own text. Item ids are deduplicated; items with a null id
    contribute to `spans` but not to `item_ids`. An empty benchmark produces no matches, empty
    `docs` produces no rows, and extra columns in either input are ignored.
    """
    ngrams, lengths = _build_ngram_table(benchmark, window, broadcast_bytes)
    tokenized = docs.select(
        "doc_id", text_key().alias("text_key"), _words().alias("words")
    )
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - lengths[0], F.lit(0)))
    windows = (
        tokenized.withColumn("start", F.explode(starts))
        .withColumn("length", F.explode(F.lit(lengths)))
        .select(
            "doc_id",
            "text_key",
            F.size("words").cast("long").alias("n_words"),
            ((F.col("start") == 0) & (F.col("length") == lengths[0])).alias("is_first"),
            "start",
            F.slice("words", F.col("start") + 1, F.col("length")).alias("ngram"),
        )
    )
    joined = windows.join(
        ngrams, F.xxhash64("ngram") == F.col("hash"), "left"
    ).withColumn(
        "items", F.try_element_at("items_by_ngram", F.array_join("ngram", " "))
    )
    # Keep the first window even without a match, so uncontaminated documents need no second scan.
    is_match = F.col("items").isNotNull()
    match_span = F.when(
        is_match, F.struct("start", (F.col("start") + F.size("ngram")).alias("end"))
    )
    doc_matches = (
        joined.filter(F.col("is_first") | is_match)
        .select(
            "doc_id",
            "text_key",
            "n_words",
            "is_first",
            "items",
            match_span.alias("hit"),
        )
        .groupBy("doc_id", "text_key", "n_words")
        .agg(
            F.count_if("is_first").alias("copies"),
            F.sort_array(F.collect_set("hit")).alias("hits"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias(
                "item_ids"
            ),
        )
    )
    spans = merge_intervals(
        F.col("hits.start"), inclusive_scan(F.col("hits.end"), F.greatest)
    )
    return _replicate_rows(
        doc_matches.withColumn("spans", spans), F.col("copies")
    ).select("doc_id", "text_key", "n_words", "spans", "item_ids")


def drop_contaminated(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Drop the rows of `docs` flagged by `find_contamination`, leaving the rest unchanged."""
    contaminated_keys = (
        contamination.filter(F.size("spans") > 0)
        .select("doc_id", "text_key")
        .distinct()
    )
    return match_documents(docs, materialize(contaminated_keys), "anti")


def remove_contaminated_spans(docs: DataFrame, contamination: DataFrame) -> DataFrame:
    """Remove the spans found by `find_contamination` from `text`, keeping every row of `docs`.

    Each word is removed with its preceding separators. Remaining text keeps its case and spacing.
    """
    id_col, key_col, spans_col = (
        temp_column_name(docs, name) for name in ("doc_id", "text_key", "spans")
    )
    contaminated = (
        contamination.filter(F.size("spans") > 0)
        .select("doc_id", "text_key", "spans")
        .distinct()
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col(id_col)) & (
        text_key() == F.col(key_col)
    )
    spans = F.col(spans_col)

    def remove_spans(words: Column) -> Column:
        starts = F.array_prepend(spans.end, 0)
        ends = F.array_append(spans.start, F.size(words))
        clean_segments = F.zip_with(
            starts, ends, lambda start, end: F.slice(words, start + 1, end - start)
        )
        return F.array_join(F.flatten(clean_segments), "")

    words = F.regexp_extract_all("text", F.lit(_WORD_AFTER_SEPARATORS), 0)
    clean_text = F.when(spans.isNull(), F.col("text")).otherwise(
        let(words, remove_spans)
    )
    joined = docs.join(
        materialize(contaminated).toDF(id_col, key_col, spans_col),
        join_condition,
        "left",
    )
    return joined.withColumn("text", clean_text).drop(id_col, key_col, spans_col)


def _words() -> Column:
    # Java regex character classes with many ranges are slow, so replace separators with spaces in
    # the same pass as lower-casing.
    replacements = string.ascii_lowercase + " " * len(_SEPARATORS)
    normalised = F.translate(
        text_or_empty(), string.ascii_uppercase + _SEPARATORS, replacements
    )
    return F.regexp_extract_all(normalised, F.lit(WORD_PATTERN), 0)


def _build_ngram_table(
    benchmark: DataFrame, window: int, broadcast_bytes: int
) -> tuple[DataFrame, list[int]]:
    """Return a lookup table of `hash` and `items_by_ngram`, and the sorted distinct n-gram lengths."""
    if window < 1:
        raise ValueError("a window must hold at least one word")
    items = benchmark.select(F.col("item_id").cast("string"), _words().alias("words"))
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - window + 1, F.lit(1)))
    ngrams = materialize(
        items.withColumn("first", F.explode(starts))
        .select("item_id", F.slice("words", F.col("first"), window).alias("words"))
        .filter(F.size("words") > 0)
        .groupBy("words")
        .agg(F.sort_array(F.collect_set("item_id")).alias("items"))
    )
    ngram = F.array_join("words", " ")
    row_bytes = (
        F.octet_length(F.concat_ws("", ngram, "items")) + 16 * F.size("items") + 128
    )
    estimated_bytes, lengths = ngrams.agg(
        F.sum(row_bytes), F.collect_set(F.size("words"))
    ).first()
    lookup = ngrams.groupBy(F.xxhash64("words").alias("hash")).agg(
        F.map_from_entries(F.collect_list(F.struct(ngram, "items"))).alias(
            "items_by_ngram"
        )
    )
    join_strategy = (
        "broadcast" if (estimated_bytes or 0) <= broadcast_bytes else "merge"
    )
    return lookup.hint(join_strategy), sorted(lengths) or [window]


def _replicate_rows(
    df: DataFrame, n_copies: Column, chunk_size: int = 10_000
) -> DataFrame:
    """Repeat each row `n_copies` times, exploding in two stages to bound array size under skew."""
    chunks = df.withColumn(
        "left", F.explode(F.sequence(n_copies, F.lit(1), F.lit(-chunk_size)))
    )
    return chunks.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.least("left", F.lit(chunk_size))))
    )
