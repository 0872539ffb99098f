"""Write data files in append mode, leaving existing files in the directory untouched."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from tallydock.formats import format_options
from tallydock.functions.csv_text import join_fields
from tallydock.functions.names import column
from tallydock.functions.once import with_computed
from tallydock.session import with_settings

# Most readers cannot split a multiline CSV file across tasks, so limit the file size.
MAX_CSV_RECORDS = 2_000_000

# Gzip is widely supported but not splittable, so limit the size of these files too.
MAX_GZIP_RECORDS = 1_000_000

_TEXT_FORMATS = ("csv", "json")
_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

# By default Spark writes only milliseconds to text formats, although its readers parse microseconds.
_TIMESTAMP_FORMATS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# `monotonically_increasing_id` stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33

_MIN_TASK_BYTES = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


def build_file_writer(
    rows: DataFrame, file_format: str, partition_by: Sequence[str] = ()
) -> DataFrameWriter:
    """Build an append-mode writer that rebalances partitioned output to avoid small files and skew."""
    options = get_writer_options(file_format, len(rows.columns) - len(partition_by))
    writer = rows.write
    if partition_by:
        rebalanced_df = rows.hint("rebalance", *map(column, partition_by))
        # Each file has a fixed write overhead, so keep AQE from coalescing small inputs into one task.
        writer = with_settings(
            rebalanced_df, {_MIN_TASK_BYTES: "4k"}
        ).write.partitionBy(*partition_by)
    return writer.format(file_format).options(**options).mode("append")


def get_writer_options(file_format: str, column_count: int) -> dict[str, str]:
    """Return the writer options for the given format and number of non-partition columns."""
    options = format_options(file_format)
    if file_format in _TEXT_FORMATS:
        options.update(_TIMESTAMP_FORMATS)
    if file_format == "csv":
        options["maxRecordsPerFile"] = str(MAX_CSV_RECORDS)
        if column_count == 1:
            # Unquoted, a null in the only column would be an empty line, which readers skip.
            options["quoteAll"] = "true"
    return options


def write_files(
    rows: DataFrame,
    path: str,
    file_format: str,
    partition_by: Sequence[str] = (),
    compress_text: bool = False,
    **options: str,
) -> None:
    """Write `rows` as csv, json, orc or parquet, with Hive-style partitioning on `partition_by`.

    ORC and Parquet are compressed regardless of `compress_text`. CSV and JSON are many times larger
    unless `compress_text` enables gzip. `read_files` reads both compressed and uncompressed output.
    """
    if compress_text and file_format in _TEXT_FORMATS:
        options = {**_GZIP, "maxRecordsPerFile": str(MAX_GZIP_RECORDS), **options}
    build_file_writer(rows, file_format, partition_by).save(path, **options)


def write_csv(
    rows: DataFrame,
    path: str,
    separator: str = ",",
    header: bool = True,
    crlf: bool = False,
) -> None:
    """Write UTF-8 CSV with RFC 4180 quoting and, by default, a header in every file."""
    if not crlf:
        write_files(rows, path, "csv", sep=separator, header=str(header))
        return
    # Build lines manually, as Spark's CSV writer would also convert line feeds inside values to CRLF.
    values = [column(name).cast("string") for name in rows.columns]
    lines_df = with_computed(rows, "_line", join_fields(values, separator))
    line = F.col("_line")
    if header:
        header_line = join_fields([F.lit(name) for name in rows.columns], separator)
        is_first_in_file = (
            F.monotonically_increasing_id() % _ROWS_PER_TASK % MAX_CSV_RECORDS == 0
        )
        line = F.concat_ws("\r\n", F.when(is_first_in_file, header_line), line)
    writer = (
        lines_df.select(line)
        .write.mode("append")
        .option("maxRecordsPerFile", MAX_CSV_RECORDS)
    )
    writer.text(path, lineSep="\r\n")


def write_lines(lines_df: DataFrame, path: str) -> None:
    """Write a single string column, such as JSON objects, with one value per line."""
    lines_df.write.mode("append").text(path, lineSep="\n")
