"""Jobs for key-value tables. Exports quarantine malformed items as `skipped_items`."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from tallydock.analytics.items import extract_typed_attributes
from tallydock.functions.names import to_sql_names
from tallydock.operators.items import (
    apply_puts,
    get_attribute_names,
    explode_attributes,
    validate_puts,
    decode_items,
    items_to_json,
    items_to_table,
)
from tallydock.operators.mapping import FieldMapping, apply_mapping
from tallydock.runs import Job, Run
from tallydock.schemas import HASH_KEY, ITEM_MAPPING, KV_ITEMS
from tallydock.sinks.catalog import create_table, replace_table
from tallydock.sinks.files import write_csv, write_lines
from tallydock.sources.catalog import read_table
from tallydock.sources.items import HASH_KEY_PROPERTY, get_hash_key, scan_items
from tallydock.storage import materialize

# Loyalty card attributes to extract as typed columns: (attribute name, column name, data type).
CARD_ATTRIBUTES = (
    ("points", "points", "long"),
    ("active", "active", "boolean"),
    ("last seen", "last_seen", "date"),
    ("labels", "labels", "array<string>"),
)


def decode_valid_items(run: Run, df: DataFrame) -> DataFrame:
    """Decode the items in `df` once, quarantining malformed ones as `skipped_items`."""
    items_df, malformed_df = decode_items(df, once=True)
    run.set_aside("skipped_items", malformed_df)
    return items_df


def create_item_table(
    job: Job, database: str, table: str, hash_key: str = HASH_KEY
) -> None:
    """Create an empty key-value table that declares only its string hash key."""
    with job.run():
        create_table(
            job.spark,
            database,
            table,
            KV_ITEMS,
            properties={HASH_KEY_PROPERTY: hash_key},
        )


def put_items(job: Job, database: str, table: str, puts_table: str) -> None:
    """Upsert whole items from put requests, quarantining invalid requests as `refused_puts`."""
    with job.run() as run:
        puts_df = read_table(job.spark, database, puts_table)
        valid_df, rejected_df = validate_puts(
            puts_df, get_hash_key(job.spark, database, table)
        )
        run.set_aside("refused_puts", rejected_df)
        replace_table(
            apply_puts(read_table(job.spark, database, table), valid_df),
            database,
            table,
        )


def refuse_bad_puts(
    job: Job, database: str, puts_table: str, hash_key: str = HASH_KEY
) -> None:
    """Validate put requests against `hash_key` and quarantine invalid ones as `refused_puts`."""
    with job.run() as run:
        puts_df = read_table(job.spark, database, puts_table)
        run.set_aside("refused_puts", validate_puts(puts_df, hash_key).refused)


def decode_puts(
    job: Job, database: str, puts_table: str, attributes_table: str
) -> None:
    """Explode put requests into a catalog table with each attribute's name, tag and text."""
    with job.run() as run:
        puts_df = read_table(job.spark, database, puts_table).select("seq", "item")
        decoded_df = decode_valid_items(run, puts_df.distinct())
        replace_table(explode_attributes(decoded_df, "seq"), database, attributes_table)


def export_items(job: Job, database: str, table: str, output_path: str) -> None:
    """Export a key-value table as CSV with one column per distinct attribute name.

    `output_path` may be a bucket root; other objects in the bucket are not modified.
    """
    with job.run() as run:
        items_df = decode_valid_items(run, scan_items(job.spark, database, table))
        hash_key = get_hash_key(job.spark, database, table)
        write_csv(items_to_table(items_df, key=hash_key, exact_names=True), output_path)


def export_mapped_items(
    job: Job,
    database: str,
    table: str,
    output_path: str,
    mapping: Sequence[FieldMapping] = ITEM_MAPPING,
) -> None:
    """Export a key-value table as CSV using a field mapping (four columns by default)."""
    with job.run() as run:
        items_df = decode_valid_items(run, scan_items(job.spark, database, table))
        attribute_names = list(dict.fromkeys(source for source, *_ in mapping))
        hash_key = get_hash_key(job.spark, database, table)
        source_df = items_to_table(
            items_df, attribute_names, hash_key, exact_names=True
        )
        write_csv(apply_mapping(source_df, mapping), output_path)


def export_items_as_json(
    job: Job, database: str, table: str, output_path: str
) -> DataFrame:
    """Export a key-value table as untagged JSON Lines and return the lines with their keys."""
    with job.run() as run:
        json_df = materialize(
            items_to_json(
                decode_valid_items(run, scan_items(job.spark, database, table))
            )
        )
        write_lines(json_df.select("json_text"), output_path)
        return json_df


def load_typed_items(job: Job, database: str, table: str, typed_table: str) -> None:
    """Write the card attributes of a key-value table to a catalog table with typed columns."""
    with job.run() as run:
        items_df = decode_valid_items(run, scan_items(job.spark, database, table))
        replace_table(
            extract_typed_attributes(items_df, CARD_ATTRIBUTES), database, typed_table
        )


def publish_items(
    job: Job, database: str, table: str, flat_table: str, columns_table: str
) -> None:
    """Flatten a key-value table into a catalog table with one string column per attribute.

    Column names are normalized to lowercase SQL identifiers. `columns_table` maps each
    `column_name` to its original `attr_name`.
    """
    with job.run() as run:
        items_df = decode_valid_items(run, scan_items(job.spark, database, table))
        hash_key = get_hash_key(job.spark, database, table)
        attribute_names = get_attribute_names(items_df, hash_key)
        flat_df = items_to_table(items_df, attribute_names, hash_key).toDF(
            *to_sql_names(attribute_names)
        )
        replace_table(flat_df, database, flat_table)
        column_mapping = pa.table(
            {"column_name": flat_df.columns, "attr_name": attribute_names}
        )
        replace_table(
            job.spark.createDataFrame(column_mapping).coalesce(1),
            database,
            columns_table,
        )
