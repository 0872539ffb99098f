"""Parse and encode type-tagged JSON items, such as `{"Id":{"S":"k1"},"points":{"N":"12"}}`.

An attribute's text is the decoded string for the S, N and B tags, null for the NULL tag, and
otherwise the payload as compact JSON in its original order.

Every item is parsed by Spark first. Only items it may have misparsed fall back to the exact parser.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.json_text import (
    needs_exact_parse,
    parse_object,
    with_fallback_parse,
)
from tallydock.functions.nested_items import exact_attributes, extract_exact_key
from tallydock.functions.once import let

# `from_json` returns the same string for "12" and 12. These patterns match potentially affected items.
_STRING_PAYLOAD_WITH_NON_TEXT_TAG = r':(?<![^\\]"[SNB]":)\s*+"'
_NON_STRING_PAYLOAD_WITH_S_TAG = r'"(?:S|\\u0053)"\s*+:\s*+[^"]'


def with_attributes(df: DataFrame, output_col: str, item: Column) -> DataFrame:
    """Add a column that maps each attribute name in `item` to its `{tag: payload}`.

    The map is null unless the item is a strict JSON object whose values are all single-member
    objects. For duplicate names, the last occurrence is kept.
    """

    def needs_fallback(attributes: Column) -> Column:
        payloads = F.transform(
            F.map_values(attributes), lambda value: F.map_values(value)[0]
        )
        return needs_exact_parse(item, payloads) | item.rlike(
            _STRING_PAYLOAD_WITH_NON_TEXT_TAG
        )

    return with_fallback_parse(
        df, output_col, item, _parse_tagged(item), needs_fallback, exact_attributes
    )


def with_key_check(df: DataFrame, output_col: str, item: Column, key: str) -> DataFrame:
    """Validate the item's hash key and add a struct with its `item_id` or a rejection `reason`."""

    def validate_key(attributes: Column) -> Column:
        key_value = attributes[key]["S"]
        reason = (
            F.when(attributes.isNull(), "not_object")
            .when(attributes[key].isNull(), "no_key")
            .when(key_value.isNull(), "key_type")
            .when(key_value == "", "empty_key")
        )
        return F.struct(
            F.when(key_value != "", key_value).alias("item_id"), reason.alias("reason")
        )

    def needs_fallback(result: Column) -> Column:
        return (result["reason"] == "not_object") | item.rlike(
            _NON_STRING_PAYLOAD_WITH_S_TAG
        )

    native_result = let(_parse_tagged(item), validate_key)
    return with_fallback_parse(
        df,
        output_col,
        item,
        native_result,
        needs_fallback,
        partial(extract_exact_key, key=key),
    )


def _parse_tagged(item: Column) -> Column:
    def null_if_untagged(members: Column) -> Column:
        return F.when(
            F.forall(F.map_values(members), lambda value: F.size(value) == 1), members
        )

    return let(parse_object(item, "map<string,string>"), null_if_untagged)


def get_attribute_tag(attribute: Column) -> Column:
    """Return the type tag of a `{tag: payload}` attribute, or null if the attribute is missing."""
    return F.map_keys(attribute)[0]


def get_attribute_text(attribute: Column) -> Column:
    """Return the text of a `{tag: payload}` attribute, or null if it is missing or tagged NULL."""
    text = F.coalesce(F.map_values(attribute)[0], F.lit("null"))
    return F.when(get_attribute_tag(attribute) != "NULL", text)


def encode_item(columns: Mapping[str, Column]) -> Column:
    """Encode `columns` as a type-tagged JSON item of string attributes, omitting null values."""
    attributes = [
        F.when(value.isNotNull(), F.struct(value.alias("S"))).alias(name)
        for name, value in columns.items()
    ]
    return F.to_json(F.struct(*attributes), {"ignoreNullFields": "true"})
