"""Sanitize free-text partition values that cannot be used in directory names.

Unsafe values are replaced by their SHA-256 hash, and the originals are stored in a separate column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.functions.names import column

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
MAX_FOLDER_BYTES = 255

_EXACT_SUFFIX = "__exact"
# Characters that are percent-encoded in directory names, taking three bytes each.
_ESCAPED_CHAR_PATTERN = r"""[\x00-\x1F"#%'*/:=?\\\x7F{\[\]^]"""


def sanitize_partition_values(
    df: DataFrame, partition_keys: Sequence[str]
) -> DataFrame:
    """Hash partition values that are unsafe in directory names. Return `df` as is if all are safe."""
    unsafe_flags = df.select(
        *(F.bool_or(_is_unsafe_partition_value(key)) for key in partition_keys)
    ).first()
    for key in (
        key for key, has_unsafe in zip(partition_keys, unsafe_flags) if has_unsafe
    ):
        sanitized = F.when(
            _is_unsafe_partition_value(key), F.sha2(column(key), 256)
        ).otherwise(column(key))
        df = df.withColumns(
            {
                key
                + _EXACT_SUFFIX: F.when(_is_unsafe_partition_value(key), column(key)),
                key: sanitized,
            }
        )
    return df


def restore_partition_values(df: DataFrame) -> DataFrame:
    """Restore the original values replaced by `sanitize_partition_values`."""
    for key in {
        name.removesuffix(_EXACT_SUFFIX)
        for name in df.columns
        if name.endswith(_EXACT_SUFFIX)
    }:
        if key in df.columns:
            original = F.coalesce(column(key + _EXACT_SUFFIX), column(key))
            df = df.withColumn(key, original).drop(key + _EXACT_SUFFIX)
    return df


def _is_unsafe_partition_value(key: str) -> Column:
    dir_name = F.concat(F.lit(key), column(key))
    num_bytes = (
        F.octet_length(dir_name)
        + 2 * F.regexp_count(dir_name, F.lit(_ESCAPED_CHAR_PATTERN))
        + 1
    )
    return (
        (num_bytes > MAX_FOLDER_BYTES)
        | (column(key) == NULL_PARTITION)
        | column(key).contains("\0")
    )
