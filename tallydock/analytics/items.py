"""Profiling and change data capture for schemaless tables. `items` must have decoded `attributes`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, DoubleType, LongType

from tallydock.functions.casts import cast_text
from tallydock.functions.items import (
    get_attribute_tag,
    get_attribute_text,
    with_attributes,
)
from tallydock.functions.once import let
from tallydock.operators.items import explode_attributes, validate_puts
from tallydock.operators.ordered import with_previous_value, with_range_block
from tallydock.schemas import HASH_KEY
from tallydock.storage import truncate_lineage

# 2^14 HyperLogLog registers give a standard error of 0.8% using 16 kB per attribute.
_SKETCH_BITS = 14


def discover_schema(items: DataFrame) -> DataFrame:
    """Return `item_count`, `item_share` and `is_mixed` for each attribute name and type tag.

    An attribute is mixed if it has more than one non-NULL tag. Scans all items without sampling.
    """
    exploded = F.posexplode_outer("attributes").alias("position", "attr_name", "value")
    attributes = items.select(exploded)
    # Each item has exactly one row at position 0 (null if empty), so this pass also counts items.
    counts = truncate_lineage(
        attributes.groupBy(
            "attr_name", get_attribute_tag(F.col("value")).alias("tag")
        ).agg(
            F.count("*").alias("item_count"),
            F.count_if(F.expr("coalesce(position, 0) = 0")).alias("items_opened"),
        )
    )
    total_items = counts.select(F.sum("items_opened")).scalar()
    mixed_flags = counts.groupBy("attr_name").agg(
        F.expr("count_if(tag != 'NULL') > 1 AS is_mixed")
    )
    share = (F.col("item_count") / total_items).alias("item_share")
    flagged = counts.join(mixed_flags, "attr_name")
    return flagged.select("attr_name", "tag", "item_count", share, "is_mixed")


def estimate_attribute_cardinality(items: DataFrame) -> DataFrame:
    """Return each attribute's exact `item_count` and a `distinct_estimate` of its text values."""
    # Hash the values first because the sketch ignores empty strings.
    hashed = F.when(F.col("attr_value").isNotNull(), F.xxhash64("attr_value"))
    estimate = F.hll_sketch_estimate(F.hll_sketch_agg(hashed, _SKETCH_BITS))
    return (
        explode_attributes(items)
        .groupBy("attr_name")
        .agg(F.count("*").alias("item_count"), estimate.alias("distinct_estimate"))
    )


def extract_typed_attributes(
    items: DataFrame, column_specs: Sequence[tuple[str, str, str]]
) -> DataFrame:
    """Return the key and one typed column per (attribute name, column name, type) spec.

    The source tag need not match the target type. Supported types are string, long, double,
    boolean, date and array<string>. `misfit_count` counts the requested attributes whose non-null
    value could not be cast and became null.
    """
    get_attribute = F.col("attributes").getItem
    typed = items.select(
        F.col("item_id").alias(HASH_KEY),
        "attributes",
        *(
            _cast_attribute(get_attribute(name), type_name).alias(column)
            for name, column, type_name in column_specs
        ),
    )
    cast_failure_count = sum(
        F.when(
            (get_attribute_tag(get_attribute(name)) != "NULL") & F.isnull(column), 1
        ).otherwise(0)
        for name, column, _ in column_specs
    )
    return typed.withColumn("misfit_count", cast_failure_count).drop("attributes")


def _cast_attribute(attribute: Column, type_name: str) -> Column:
    match type_name:
        case "string":
            return get_attribute_text(attribute)
        case "long" | "double":
            number = F.coalesce(attribute["N"], attribute["S"])
            return cast_text(
                number, LongType() if type_name == "long" else DoubleType(), trim=True
            )
        case "boolean":
            return cast_text(
                F.coalesce(attribute["BOOL"], attribute["S"]), BooleanType()
            )
        case "date":
            return cast_text(attribute["S"], DateType())
        case "array<string>":
            strings = F.array_compact(F.from_json(attribute["SS"], type_name))
            return let(
                strings,
                lambda parsed: F.when(F.to_json(parsed) == attribute["SS"], parsed),
            )
    raise ValueError(f"attributes cannot be typed as {type_name}")


def find_hot_keys(puts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return keys with at least `min_share` of the valid puts, with `put_count` and `total_puts`.

    Deduplicating requests already shuffles all keys, so exact counts cost no more than a sketch.
    """
    requests = validate_puts(puts).accepted.select("item_id", "seq").distinct()
    counts = truncate_lineage(requests.groupBy("item_id").count()).toDF(
        HASH_KEY, "put_count"
    )
    with_total = counts.withColumn(
        "total_puts", counts.select(F.sum("put_count")).scalar()
    )
    return with_total.filter(F.col("put_count") / F.col("total_puts") >= min_share)


def build_change_feed(snapshot: DataFrame, puts: DataFrame) -> DataFrame:
    """Return one row for each attribute that a valid put added, changed or removed."""
    requests = with_range_block(validate_puts(puts).accepted.distinct(), "seq", puts)
    # Snapshot rows have a null block and seq, so they sort before all puts for the same key.
    versions = snapshot.select("item_id", "item").unionByName(
        requests, allowMissingColumns=True
    )
    changed_items = with_previous_value(
        versions, ["item_id"], ["block"], "seq", "item"
    ).filter("seq IS NOT NULL AND NOT item <=> previous")
    decoded = with_attributes(changed_items, "attributes", F.col("item"))
    decoded = with_attributes(decoded, "earlier", F.col("previous"))
    attr_names = F.expr(
        "array_union(map_keys(attributes), coalesce(map_keys(earlier), array()))"
    )
    changes = F.filter(
        F.transform(F.array_remove(attr_names, HASH_KEY), _attribute_change_struct),
        lambda change: ~change["old"].eqNullSafe(change["new"]),
    )
    return decoded.select("seq", "item_id", F.inline(changes)).selectExpr(
        "seq",
        "attr_name",
        f"item_id AS {HASH_KEY}",
        """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed'
                ELSE 'changed' END AS change_kind""",
        "old.text AS old_value",
        "new.text AS new_value",
    )


def _attribute_change_struct(name: Column) -> Column:
    def to_comparable(attribute: Column) -> Column:
        value = F.struct(
            get_attribute_tag(attribute).alias("tag"),
            get_attribute_text(attribute).alias("text"),
        )
        return F.when(attribute.isNotNull(), value)

    old, new = (
        let(F.col(map_col)[name], to_comparable)
        for map_col in ("earlier", "attributes")
    )
    return F.struct(name.alias("attr_name"), old.alias("old"), new.alias("new"))
