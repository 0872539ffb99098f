"""Read key-value tables, where each row has a hash key (`item_id`) and the full type-tagged `item`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock import storage
from tallydock.operators.items import validate_keys
from tallydock.schemas import HASH_KEY
from tallydock.sources.catalog import catalog_name, read_table, get_table_details

HASH_KEY_PROPERTY = "hash_key"


def scan_items(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read all items from a key-value table in the catalog."""
    return read_table(spark, database, table).select("item_id", "item")


def get_hash_key(spark: SparkSession, database: str, table: str) -> str:
    """Return the name of the table's hash key attribute, defaulting to `HASH_KEY`."""
    details = get_table_details(spark, catalog_name(database, table))
    return details.get("table_properties", {}).get(HASH_KEY_PROPERTY, HASH_KEY)


def read_item_lines(spark: SparkSession, path: str, key: str = HASH_KEY) -> DataFrame:
    """Read all items from a newline-delimited dump. A missing or invalid key raises an error."""
    lines_df = spark.read.text(storage.escape_glob(path), recursiveFileLookup=True)
    items_df = validate_keys(lines_df.filter("trim(value) != ''").toDF("item"), key)
    error_expr = F.raise_error(
        F.format_string("unreadable item (%s): %s", "reason", "item")
    )
    item_id = F.when(F.col("reason").isNull(), F.col("item_id")).otherwise(error_expr)
    return items_df.select(item_id.alias("item_id"), "item")
