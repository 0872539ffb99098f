"""Per-document reports that run each operator with its production parameters.

The data directory contains `documents.parquet`, plus `labels.parquet` or `benchmark.parquet` for
plans that need them. Reports contain hashes instead of text so that runs are cheap to compare.
Vocabulary files are loaded from `$TOKENIZER_DIR`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock import storage
from tallydock.llm import pii, rules
from tallydock.llm.arrays import total_length
from tallydock.llm.classifier import fit_quality, score_quality
from tallydock.llm.decontamination import find_contamination
from tallydock.llm.documents import text_key, tokenizer_file, text_or_empty
from tallydock.llm.language import fit_language_model, identify_language
from tallydock.llm.packing import tokenize_and_split, pack
from tallydock.llm.sharding import assign_shards
from tallydock.llm.simhash import find_near_duplicate_groups
from tallydock.llm.substrings import remove_duplicate_substrings
from tallydock.llm.token_counts import count_tokens
from tallydock.llm.training import assign_fold

WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_MODEL = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.7
TOKEN_LIMIT = 4096
NUM_SHARDS = 8


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the table stored at `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(
        storage.escape_glob(storage.join(data_dir, f"{name}.parquet"))
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the position of each document chunk in the packed 2,048-token sequences."""
    chunks = tokenize_and_split(
        read_corpus_table(spark, data_dir), tokenizer_file(WORD_TOKENIZER)
    )
    return pack(chunks.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts and a span hash for the four core PII types, plus all detected spans."""
    pii_df = pii.find_personal_data(read_corpus_table(spark, data_dir))

    def count_spans(kind: str) -> Column:
        return F.size(F.filter("spans", lambda span: span.kind == kind)).cast("long")

    return pii_df.select(
        "doc_id",
        *(count_spans(r.kind).alias(f"n_{r.kind}") for r in pii.CORE_RECOGNIZERS),
        F.sha2(_format_spans(pii.CORE_RECOGNIZERS), 256).alias("base_sha256"),
        _format_spans(pii.RECOGNIZERS).alias("spans"),
    )


def _format_spans(recognizers: Sequence[pii.Recognizer]) -> Column:
    def format_kind(kind: str) -> Column:
        spans = F.filter("spans", lambda span: span.kind == kind)
        return F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        )

    return F.concat_ws(",", *(format_kind(r.kind) for r in recognizers))


REPEATED_PASSAGES_SQL = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM split
), windows AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS size
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT doc_id, place, word,
        size = 20 AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY doc_id ORDER BY place ROWS 19 PRECEDING) AS gone
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (gone) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256
FROM documents LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
"""


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words 20-gram deduplication removes, and a hash of the remaining text."""
    deduped_df = remove_duplicate_substrings(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    normalized_text = F.trim(F.regexp_replace(text_or_empty(), r"\s{2,}+|[\t-\r]", " "))
    return deduped_df.select(
        "doc_id",
        "n_words",
        total_length(F.col("removed")).alias("n_removed"),
        F.sha2(normalized_text, 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on three of four folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = assign_fold(4) == 2
    model = fit_quality(
        docs, read_corpus_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_quality(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report byte and token counts, and flag documents over the 4,096-token context limit."""
    return count_tokens(
        read_corpus_table(spark, data_dir), tokenizer_file(PIECE_MODEL)
    ).select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and rule results, with cutoffs calibrated per language."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "lang", "text")
    metrics_df = storage.materialize(rules.compute_text_metrics(docs).drop("text"))
    cutoffs = rules.calibrate(
        metrics_df, read_corpus_table(spark, data_dir, "labels"), "lang"
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    results_df = rules.apply_cutoffs(metrics_df, cutoffs, "lang")
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results_df.select(
        "doc_id", *metric_cols, "base_failed", "kept", failed_rules
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on four of five folds."""
    docs = read_corpus_table(spark, data_dir)
    held_out = assign_fold(5) == 0
    model = fit_language_model(docs.filter(~held_out), tokenizer_file(PIECE_MODEL))
    return identify_language(docs, model).select(
        "doc_id",
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
        "lang_pred",
        "score",
    )


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to eight shards balanced by byte size, keeping identical texts together."""
    sizes_df = read_corpus_table(spark, data_dir).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"),
        text_key().alias("group"),
    )
    sharded_df = assign_shards(sizes_df, F.col("group"), F.col("size"), NUM_SHARDS)
    return sharded_df.drop("group").withColumn("grown_shard", F.lit(None).cast("int"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's SimHash and the first document in its near-duplicate group."""
    hex_fingerprint = F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias(
        "fingerprint"
    )
    groups = find_near_duplicate_groups(read_corpus_table(spark, data_dir))
    return groups.select("doc_id", hex_fingerprint, "component_id")


BENCHMARK_LEAKS_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT false, doc_id, text FROM documents UNION ALL
          SELECT true, item_id, text FROM benchmark) AS both_tables(is_item, id, text)
), words AS (
    SELECT is_item, id, len(words) AS n_words, generate_subscripts(words, 1) AS place,
        unnest(words) AS word
    FROM texts
), windows AS (
    SELECT *, list(word) OVER (
        PARTITION BY is_item, id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ahead
    FROM words
), ngrams AS (
    SELECT id AS item_id, ahead AS ngram
    FROM windows WHERE is_item AND (place = 1 OR len(ahead) = 10)
), probes AS (
    SELECT id, place,
        list_slice(ahead, 1, unnest((SELECT list(DISTINCT len(ngram)) FROM ngrams))) AS ngram
    FROM windows WHERE NOT is_item
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(place, place + len(ngram))) AS covered
    FROM probes JOIN ngrams USING (ngram)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT covered) AS n_hit,
    count(DISTINCT item) AS n_items,
    sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
    count(covered) > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id)
WHERE NOT is_item
GROUP BY id
"""


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap benchmark 10-grams, and which items match."""
    contamination_df = find_contamination(
        read_corpus_table(spark, data_dir),
        read_corpus_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        total_length(F.col("spans")).alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
