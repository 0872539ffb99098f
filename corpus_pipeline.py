"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)` and processes the previous stage's full output. The first
four preserve the columns of `docs`. See each operator's docstring for how it handles nulls,
duplicate rows, long texts and extra columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.llm import decontamination, language, packing, pii, simhash
from tallydock.llm.documents import tokenizer_file
from tallydock.llm.plans import PIECE_MODEL, WORD_TOKENIZER, read_corpus_table
from tallydock.storage import materialize


def filter_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop texts that are null, contain no letters, or do not confidently match one known language."""
    return language.filter_by_language_score(
        docs, language.fit_language_model(docs, tokenizer_file(PIECE_MODEL))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the smallest id in each group."""
    return simhash.deduplicate_by_group(docs, simhash.find_near_duplicate_groups(docs))


def drop_contaminated_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a word 10-gram from a benchmark item, or an entire shorter item."""
    contamination = decontamination.find_contamination(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return decontamination.drop_contaminated(docs, contamination)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags, keeping every row and recomputing `n_chars` for redacted texts."""
    original_row = F.col("row")
    with_spans = pii.find_personal_data(docs.select(F.struct("*").alias("row"), "text"))
    redacted_row = original_row.withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        redacted_row = redacted_row.withField(
            "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
        )
    row = F.when(F.size("spans") > 0, redacted_row).otherwise(original_row)
    return pii.redact(with_spans).select(F.inline(F.array(row)))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per chunk with its token `ids`, their checksum and its sequence position."""
    chunks = packing.tokenize_and_split(docs, tokenizer_file(WORD_TOKENIZER))
    packed = packing.pack(chunks.withColumn("ids_crc32", F.crc32("ids")))
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("language_id", filter_known_languages),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated_documents),
    ("pii", redact_personal_data),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents.parquet`, materializing each result to shared storage."""
    docs = read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
