"""List the objects that Spark's file sources silently skip."""

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession

from tallydock import storage

_HIDDEN_PATH_PATTERN = re.compile(r"/(?:\.|_(?![^/]*=))")
# Metadata written by Spark, Hadoop and this library, and files that are still being written.
_METADATA_PATH_PATTERN = re.compile(
    r"/(?:_temporary|_spark_metadata|_commits|\.spark-staging|\.hive-staging)[^/]*/"
    r"|/(?:_SUCCESS|_metadata|_common_metadata|\.DS_Store|\.[^/]*\.crc)\Z|\._COPYING_\Z"
)


class SkippedObjects(NamedTuple):
    """Qualified paths of hidden objects (names starting with `_` or `.`) and empty objects."""

    hidden: list[str]
    empty: list[str]


def list_skipped_objects(spark: SparkSession, paths: Sequence[str]) -> SkippedObjects:
    """List the objects at or under `paths` that a scan would skip, excluding metadata files."""
    skipped = SkippedObjects([], [])
    for path in paths:
        parent = storage.qualify_path(spark, path).rpartition("/")[0]
        for file_path, size in storage.list_files(spark, path):
            relative_path = file_path.removeprefix(parent)
            # An explicitly requested folder is read even if its own name is hidden.
            relative_path = relative_path[max(relative_path.find("/", 1), 0) :]
            if (
                not size or _HIDDEN_PATH_PATTERN.search(relative_path)
            ) and not _METADATA_PATH_PATTERN.search(relative_path):
                (skipped.hidden if size else skipped.empty).append(file_path)
    return skipped
