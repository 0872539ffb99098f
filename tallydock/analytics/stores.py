"""Store master data: latest entries, upserts, summaries and hierarchy rollups."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.analytics.readings import get_current_readings, sum_visits
from tallydock.operators.hierarchy import roll_up
from tallydock.operators.joins import join_lookup
from tallydock.operators.latest import get_latest_records
from tallydock.operators.rows import empty_as_null
from tallydock.schemas import STORE_COLUMNS
from tallydock.sources.csv import ORIGIN_COLUMNS


def get_latest_store_entries(store_master: DataFrame, *columns: str) -> DataFrame:
    """Return `columns` from the entry with the highest `entry_no` per non-empty `store_code`."""
    entries = store_master.filter("store_code != ''").select(
        "store_code", "entry_no", *columns
    )
    return get_latest_records(entries, ["store_code"], ["entry_no"]).drop("entry_no")


def with_store_details(
    df: DataFrame, store_master: DataFrame, *columns: str
) -> DataFrame:
    """Left join `columns` from each store's latest entry, without dropping or duplicating rows."""
    enriched = join_lookup(
        df, get_latest_store_entries(store_master, *columns), "store_code"
    )
    return enriched.select(*df.columns, *columns)


def upsert_stores(stores: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert the latest record per store from `updates`, replacing the entire row.

    `stores` must have one row per code. `outcome` is "inserted", "kept", "unchanged" or "updated".
    """
    details = F.struct(*STORE_COLUMNS[1:])
    latest_updates = get_latest_records(
        updates.filter("store_code IS NOT NULL"), ["store_code"], ORIGIN_COLUMNS
    )
    existing = empty_as_null(stores).select("store_code", details.alias("old"))
    outcome = F.expr(
        """CASE WHEN old IS NULL THEN 'inserted' WHEN new IS NULL THEN 'kept'
                WHEN old <=> new THEN 'unchanged' ELSE 'updated' END"""
    )
    return (
        existing.join(
            latest_updates.select("store_code", details.alias("new")),
            "store_code",
            "full",
        )
        .select(
            "store_code",
            F.coalesce("new", "old").alias("store"),
            outcome.alias("outcome"),
        )
        .select("store_code", "store.*", "outcome")
    )


def build_store_summary(
    store_records: DataFrame, reports: DataFrame, items: DataFrame
) -> DataFrame:
    """Return the latest name and area, `visits` and `item_count` per store code in any source.

    Items are matched to stores by their `Column2` string attribute. Each source is reduced to one
    row per store before the joins.
    """
    store_details = store_records.select(
        "store_code", *ORIGIN_COLUMNS, "store_name", "area"
    )
    items_by_store = items.groupBy(
        F.col("attributes")["Column2"]["S"].alias("store_code")
    )
    return (
        get_latest_records(store_details, ["store_code"], ORIGIN_COLUMNS)
        .drop(*ORIGIN_COLUMNS)
        .join(
            sum_visits(get_current_readings(reports), "store_code"),
            "store_code",
            "full",
        )
        .join(
            items_by_store.agg(F.count("*").alias("item_count")), "store_code", "full"
        )
        .filter("store_code != ''")
        .fillna(0, ["visits", "item_count"])
    )


def compute_branch_totals(store_master: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each store's `root_code`, with `store_count` and `visits` for it and its descendants."""
    store_visits = sum_visits(get_current_readings(reports), "store_code")
    nodes = (
        get_latest_store_entries(store_master, "parent_code")
        .join(store_visits, "store_code", "left")
        .selectExpr(
            "store_code AS node",
            "parent_code AS parent",
            "coalesce(visits, 0) AS weight",
        )
    )
    return roll_up(nodes).toDF("store_code", "root_code", "store_count", "visits")
