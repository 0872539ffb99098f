"""Strict string casts that accept only standard formats and return null for anything else.

Spark's built-in casts are too lenient for ingestion: they parse `2024-3-2` as a date, `1e3` and
`1d` as doubles and `y` as true.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
)

_TYPE_PATTERNS = (
    (IntegralType, r"[+-]?[0-9]+"),
    (FractionalType, r"[+-]?[0-9]+(\.[0-9]+)?"),
    (DateType, r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"),
    (BooleanType, r"(?i)true|false"),
)


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether all of `text` matches `pattern`. Unlike `$`, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def cast_text(text: Column, target_type: DataType, trim: bool = False) -> Column:
    """Cast `text` to `target_type`, or null if invalid. `trim` strips surrounding spaces first."""
    text = F.trim(text) if trim else text
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(target_type, type_class):
            return F.when(is_full_match(text, pattern), text.try_cast(target_type))
    return text.try_cast(target_type)
