"""Convert schemaless items to rows and columns, and apply put requests as upserts."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock import storage
from tallydock.functions.items import (
    get_attribute_tag,
    get_attribute_text,
    with_attributes,
    with_key_check,
)
from tallydock.functions.names import discover_names, disambiguate_names, sanitize_name
from tallydock.functions.nested_items import item_leaves, plain_json
from tallydock.operators.latest import get_latest_records
from tallydock.schemas import HASH_KEY


class ValidationResult(NamedTuple):
    """Rows that passed validation and rows that failed it."""

    accepted: DataFrame
    refused: DataFrame


def decode_items(df: DataFrame, once: bool = False) -> ValidationResult:
    """Decode `item` into `attributes` and split the rows into well-formed and malformed.

    If `once` is set, the decoded rows are materialized so that neither output parses them again.
    """
    decoded = with_attributes(df, "attributes", F.col("item"))
    if once:
        decoded = storage.materialize(decoded)
    malformed = decoded.filter("attributes IS NULL").drop("attributes")
    return ValidationResult(decoded.filter("attributes IS NOT NULL"), malformed)


def explode_attributes(items: DataFrame, *id_cols: str) -> DataFrame:
    """Explode decoded items to one row per attribute: `id_cols`, `attr_name`, `tag`, `attr_value`."""
    exploded = items.select(
        *id_cols, F.explode("attributes").alias("attr_name", "value")
    )
    tag = get_attribute_tag(F.col("value"))
    text = get_attribute_text(F.col("value"))
    return exploded.select(
        *id_cols, "attr_name", tag.alias("tag"), text.alias("attr_value")
    )


def get_attribute_names(items: DataFrame, key: str = HASH_KEY) -> list[str]:
    """Return all attribute names in the decoded items, with the key first and the rest sorted."""
    return [key, *sorted(set(discover_names(items, F.map_keys("attributes"))) - {key})]


def items_to_table(
    items: DataFrame,
    attr_names: Sequence[str] | None = None,
    key: str = HASH_KEY,
    exact_names: bool = False,
) -> DataFrame:
    """Return one string column per attribute, defaulting to all attributes in the decoded items.

    Unless `exact_names` is set, column names are sanitized for SQL: `geo.zone` becomes `geo_zone`,
    and `column1` becomes `column1_2` if it collides with `Column1`.
    """
    attr_names = get_attribute_names(items, key) if attr_names is None else attr_names
    aliases = (
        attr_names
        if exact_names
        else disambiguate_names(map(sanitize_name, attr_names))
    )
    # Convert values to strings first, so each of possibly thousands of columns is just a map lookup.
    text_df = items.withColumn(
        "_texts", F.transform_values("attributes", lambda _, v: get_attribute_text(v))
    )
    lookup = text_df["_texts"].getItem
    columns = [F.col("item_id") if name == key else lookup(name) for name in attr_names]
    return text_df.select(*columns).toDF(*aliases)


def flatten_items(items: DataFrame, key: str = HASH_KEY) -> DataFrame:
    """Flatten decoded items to one row per leaf value, at any depth, with its JSON Pointer path."""
    return items.select(
        F.col("item_id").alias(key), F.inline(item_leaves(F.col("item")))
    )


def items_to_json(items: DataFrame, key: str = HASH_KEY) -> DataFrame:
    """Return each decoded item's key and its `json_text` without type tags."""
    return items.select(
        F.col("item_id").alias(key), plain_json(F.col("item")).alias("json_text")
    )


def validate_keys(df: DataFrame, key: str = HASH_KEY) -> DataFrame:
    """Add the `item_id` extracted from the `item` column, or a rejection `reason` if invalid."""
    validated = with_key_check(df, "_key", F.col("item"), key)
    return validated.select("*", "_key.*").drop("_key")


def validate_puts(puts: DataFrame, key: str = HASH_KEY) -> ValidationResult:
    """Split puts into valid rows (`item_id`, `item`, `seq`) and rejected rows with a `reason`.

    Rejected requests are deduplicated; valid requests are not.
    """
    validated = validate_keys(puts, key)
    valid = validated.filter("reason IS NULL").select("item_id", "item", "seq")
    return ValidationResult(
        valid, validated.filter("reason IS NOT NULL").drop("item_id").distinct()
    )


def apply_puts(items: DataFrame, valid_puts: DataFrame) -> DataFrame:
    """Upsert the puts into `items`, keeping the whole item with the highest `seq` per key.

    Items never written by a put have a null `seq`. The rest retain theirs, so the upsert is
    idempotent and ignores stale puts. Only the puts' keys are joined to the items, so a batch
    small enough to broadcast is applied without shuffling the table.
    """
    existing = (
        items
        if "seq" in items.columns
        else items.withColumn("seq", F.lit(None).cast("long"))
    )
    latest_puts = storage.truncate_lineage(
        get_latest_records(valid_puts, ["item_id"], ["seq"])
    )

    def drop_superseded(
        df: DataFrame, other_df: DataFrame, condition: str
    ) -> DataFrame:
        versions = other_df.selectExpr("item_id AS rival_id", "seq AS rival_seq")
        return df.join(
            versions, F.expr(f"item_id = rival_id AND ({condition})"), "left_anti"
        )

    unchanged = drop_superseded(
        existing, latest_puts, "seq IS NULL OR seq <= rival_seq"
    )
    return unchanged.unionByName(
        drop_superseded(latest_puts, existing, "seq < rival_seq"),
        allowMissingColumns=True,
    )
