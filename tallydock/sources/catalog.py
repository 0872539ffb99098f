"""Read catalog tables by database and table name."""

import json
import re
import threading
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession

from tallydock.functions.names import quote_identifier
from tallydock.functions.partition_values import restore_partition_values

# All threads of a session share its current database.
_CURRENT_DATABASE_LOCK = threading.Lock()


def catalog_name(*parts: str) -> str:
    """Validate the name parts and return the quoted SQL identifier of a database or table."""
    for part in parts:
        if not re.fullmatch(r"\w+", part, re.ASCII):
            raise ValueError(
                f"catalog names hold only letters, digits and '_', unlike {part!r}"
            )
    return ".".join(map(quote_identifier, parts))


def table_exists(spark: SparkSession, database: str, table: str) -> bool:
    """Return whether the table exists in the catalog."""
    return spark.catalog.tableExists(catalog_name(database, table))


def get_table_details(spark: SparkSession, table_name: str) -> dict:
    """Return catalog metadata, such as provider and location, for a table's SQL identifier."""
    return json.loads(spark.sql(f"DESCRIBE EXTENDED {table_name} AS JSON").first()[0])


def read_table(
    spark: SparkSession, database: str, table: str, where: Column | str | None = None
) -> DataFrame:
    """Read a table. A `where` filter on partition keys prunes partitions before file listing."""
    df = restore_partition_values(spark.table(catalog_name(database, table)))
    return df if where is None else df.filter(where)


def run_sql(
    spark: SparkSession,
    query: str,
    database: str | None = None,
    parameters: Mapping[str, object] | None = None,
) -> DataFrame:
    """Run SQL, resolving unqualified table names in `database` and binding `:name` parameters."""
    with _CURRENT_DATABASE_LOCK:
        previous_database = spark.catalog.currentDatabase()
        spark.catalog.setCurrentDatabase(catalog_name(database or previous_database))
        try:
            return spark.sql(query, dict(parameters or {}))
        finally:
            spark.catalog.setCurrentDatabase(catalog_name(previous_database))
