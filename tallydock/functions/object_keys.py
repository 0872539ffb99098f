"""Convert between object keys and file paths.

Most keys are used as file names unchanged. Characters that a file system rejects, or that make
Spark treat a file as hidden or compressed, are escaped as `%~XX`, which URL encoding never
produces. This also prevents path traversal. A key that is also a parent directory of other keys
gets the suffix `%~00`.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CODES = "00|25|2E|2F|3A|5F"
_ESCAPES = (
    (f"%(?=~(?:{_CODES}))", "%~25"),
    (":", "%~3A"),
    (r"(?<![^/])/|/\z", "%~2F"),
    (
        r"(?<![^/])\.|\.(?=(?i:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd|_COPYING_)\z)",
        "%~2E",
    ),
    ("(?<![^/])_", "%~5F"),
)


def get_parent_prefixes(object_key: Column) -> Column:
    """Return the key's parent prefixes, e.g. `a` and `a/b` for `a/b/c`."""
    segments = F.regexp_extract_all(object_key, F.lit("([^/]*)/"))
    return F.transform(
        segments, lambda _, index: F.array_join(F.slice(segments, 1, index + 1), "/")
    )


def object_key_to_path(object_key: Column, is_parent_prefix: Column) -> Column:
    """Convert an object key to an escaped relative file path."""
    path = object_key
    for pattern, replacement in _ESCAPES:
        path = F.regexp_replace(path, pattern, replacement)
    return F.concat(
        path, F.when(is_parent_prefix | (object_key == ""), "%~00").otherwise("")
    )


def uri_to_object_key(file_uri: Column, root: str | None) -> Column:
    """Return a file's object key if it is under the fully qualified `root`, else its full path."""
    path = _percent_decode(file_uri)
    if root is None:
        return path
    prefix = root.removesuffix("/") + "/"
    relative_path = F.regexp_replace(
        F.substr(path, F.lit(len(prefix) + 1)), r"%~00\z", ""
    )
    escaped_path = F.regexp_replace(relative_path, f"%(?!~(?:{_CODES}))", "%25")
    object_key = _percent_decode(F.replace(escaped_path, F.lit("%~"), F.lit("%")))
    return F.when(path.startswith(prefix), object_key).otherwise(path)


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
