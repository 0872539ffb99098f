"""Strict JSON parsing for columns that supports any nesting depth and preserves number literals.

Every row is parsed by Spark first. Its parser rejects deeply nested values and very long numbers,
rounds decimals and re-escapes some characters, so the few rows that may be affected fall back to
an exact Python parser. Only the text of those rows leaves the JVM.
"""

import uuid
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tallydock.functions import exact_json
from tallydock.functions.names import temp_column_name
from tallydock.functions.once import let, with_computed
from tallydock.session import register_pickle_by_value

register_pickle_by_value(__name__)

_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_END_SENTINEL = uuid.uuid4().hex[:16]
# Matches negative zero and numbers with a fraction or exponent. Matches inside strings are harmless.
_LOSSY_NUMBER_PATTERN = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])"


def with_members(df: DataFrame, output_col: str, text: Column) -> DataFrame:
    """Parse `text` into a map column, which is null unless `text` is a single strict JSON object.

    Strings are decoded, JSON nulls become nulls and other values remain JSON text. For duplicate
    keys, the last occurrence is kept.
    """

    def needs_fallback(members: Column) -> Column:
        return needs_exact_parse(text, F.map_values(members))

    return with_fallback_parse(
        df, output_col, text, parse_object(text), needs_fallback, _parse_members_exactly
    )


def with_fallback_parse(
    df: DataFrame,
    output_col: str,
    text: Column,
    native_result: Column,
    needs_fallback: Callable[[Column], Column],
    fallback_parser: Callable[[str], object],
) -> DataFrame:
    """Add `native_result` as `output_col`, reparsing `text` where `needs_fallback` is true."""
    df = with_computed(df, output_col, native_result)
    data_type = df.schema.toNullable()[output_col].dataType
    arrow_type = to_arrow_type(data_type)

    def parse_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        values = [
            fallback_parser(json_text) for json_text in encoded.dictionary.to_pylist()
        ]
        return pa.array(values, arrow_type).take(encoded.indices)

    # Use a temporary column: Spark cannot run a Python UDF with nested lambdas inlined in its argument.
    fallback_col = temp_column_name(df, "unsure")
    df = with_computed(
        df,
        fallback_col,
        F.when(needs_fallback(F.col(output_col)), F.make_valid_utf8(text)),
    )
    return with_computed(
        df,
        output_col,
        F.coalesce(F.arrow_udf(parse_batch, data_type)(fallback_col), output_col),
    ).drop(fallback_col)


def parse_object(text: Column, value_type: str = "string") -> Column:
    """Parse `text` into a map with `from_json`; return null unless it is one strict JSON object."""
    # `from_json` ignores trailing content after the first value. Wrapping the text in an array that
    # ends with a random sentinel forces the parser to consume the entire input.
    wrapped = F.concat(F.lit("["), text, F.lit(f',{{"{_END_SENTINEL}":null}}]'))

    def extract_single_object(values: Column) -> Column:
        followed_by_sentinel = F.map_contains_key(F.get(values, 1), _END_SENTINEL)
        return F.when(followed_by_sentinel, _deduplicate_members(values[0]))

    return let(
        F.from_json(wrapped, f"array<map<string,{value_type}>>", _STRICT),
        extract_single_object,
    )


def needs_exact_parse(text: Column, values: Column) -> Column:
    """Check whether Spark failed to parse `text` or may have altered the parsed `values` array."""
    has_unicode_escape = F.exists(values, lambda value: value.contains(r"\u"))
    return values.isNull() | has_unicode_escape | text.rlike(_LOSSY_NUMBER_PATTERN)


def _deduplicate_members(members: Column) -> Column:
    keys, count = F.map_keys(members), F.size(members)
    last_entries = F.filter(
        F.map_entries(members),
        lambda entry, index: F.array_position(F.reverse(keys), entry["key"])
        == count - index,
    )
    has_duplicates = F.size(F.array_distinct(keys)) < count
    return F.when(has_duplicates, F.map_from_entries(last_entries)).otherwise(members)


def _parse_members_exactly(text: str) -> dict | None:
    def encode_value(value: object) -> bytes | None:
        if type(value) is str:
            return exact_json.encode_utf8(value)
        return (
            None
            if value == "null"
            else exact_json.encode_utf8(exact_json.compact(value))
        )

    members = exact_json.parse_object(text)
    return (
        None
        if members is None
        else {exact_json.encode_utf8(k): encode_value(v) for k, v in members}
    )
