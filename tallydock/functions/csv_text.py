"""Column expressions for parsing and serializing RFC 4180 CSV.

A quote opens a quoted field only at the start of a field. Anywhere else it is a literal
character, so a value such as `5" disk` cannot consume subsequent records.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE_ORDER_MARK = "\ufeff"
_QUOTED_FIELD_PREFIX = r'"(?:[^"]++|"")*+'


def _escape_separator(separator: str) -> str:
    if len(separator) != 1 or separator in '"\r\n':
        raise ValueError(f"{separator!r} cannot separate CSV fields")
    return separator if separator.isalnum() else "\\" + separator


def record_pattern(separator: str) -> str:
    """Return a regex that matches a record without its line ending, tolerating unclosed quotes."""
    return rf'(?:[^"\r\n]++|(?<![^{_escape_separator(separator)}\n]){_QUOTED_FIELD_PREFIX}"?|"|\r(?=[^\n]))++'


def terminated_line_pattern(separator: str) -> str:
    """Return a regex that matches a record or empty line, including its terminating line feed."""
    return rf'(?:[^"\n]++|(?<=[^{_escape_separator(separator)}\n])"|{_QUOTED_FIELD_PREFIX}")*+\n'


def strip_byte_order_mark(content: Column) -> Column:
    """Remove a leading byte order mark (BOM) from `content`, if present."""
    has_bom = content.startswith(_BYTE_ORDER_MARK)
    return F.when(has_bom, F.substr(content, F.lit(2))).otherwise(content)


def split_records(content: Column, separator: str) -> Column:
    """Split `content` into records, dropping line endings and empty lines."""
    return F.regexp_extract_all(content, F.lit(record_pattern(separator)), 0)


def first_record(content: Column, separator: str) -> Column:
    """Return the first record that `split_records` would produce, or null if there is none."""
    return F.regexp_substr(content, F.lit(record_pattern(separator)))


def split_fields(record: Column, separator: str) -> Column:
    """Split a record into field values, preserving empty fields."""
    escaped_sep = _escape_separator(separator)
    raw_fields = F.regexp_extract_all(
        F.concat(F.lit(separator), record),
        F.lit(rf'{escaped_sep}((?:{_QUOTED_FIELD_PREFIX}"?)?+[^{escaped_sep}]*+)'),
    )
    # Java's split has a fast path that skips regex compilation for a single literal character.
    plain_fields = F.split(
        record, escaped_sep if separator in ".$|()[{^?*+\\" else separator
    )
    return F.when(
        record.contains('"'), F.transform(raw_fields, _unquote_field)
    ).otherwise(plain_fields)


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, leaving any text after the closing quote unchanged."""
    unquoted = F.regexp_replace(field, r'(?s)\A"|"(")|"(.*)', "$1$2")
    return F.when(field.startswith('"'), unquoted).otherwise(field)


def join_fields(values: Sequence[Column], separator: str) -> Column:
    """Serialize strings as a CSV record. Nulls become empty fields; empty strings are quoted."""
    needs_quotes_pattern = rf'["\r\n{_escape_separator(separator)}]|\A\z'
    # Quote a null in a single-column record, or it would produce an empty line that readers skip.
    null_value = '""' if len(values) == 1 else ""

    def encode_field(value: Column) -> Column:
        quoted = F.concat(
            F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"')
        )
        return (
            F.when(value.isNull(), null_value)
            .when(value.rlike(needs_quotes_pattern), quoted)
            .otherwise(value)
        )

    return F.concat_ws(separator, *map(encode_field, values))
