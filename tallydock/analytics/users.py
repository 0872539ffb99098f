"""Current state, history, reconciliation and linking of user accounts from CSV drops.

`records` have `id`, `name`, `address` and the origin columns. They are ordered by `object_key` and
then `record_no`, never by upload time, so a late-arriving object cannot override a newer one.
Records without an id are dropped.
"""

import string

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallydock.operators.components import connected_components
from tallydock.operators.joins import join_lookup
from tallydock.operators.latest import get_latest_records
from tallydock.operators.ordered import build_version_history
from tallydock.operators.reconcile import count_row_occurrences
from tallydock.operators.rows import empty_as_null
from tallydock.schemas import USER_COLUMNS
from tallydock.sources.csv import ORIGIN_COLUMNS
from tallydock.storage import truncate_lineage

# The account system's default when a user provides no address.
PLACEHOLDER_ADDRESS = "none@example.com"

RECORDS_PER_BLOCK = 1 << 16


def get_current_users(records: DataFrame) -> DataFrame:
    """Return the entire latest record for each id, with the id's total `record_count`."""
    return get_latest_records(
        records.filter("id IS NOT NULL"),
        ["id"],
        ORIGIN_COLUMNS,
        {"record_count": F.count("*")},
    )


def compute_user_history(
    records: DataFrame, records_per_block: int = RECORDS_PER_BLOCK
) -> DataFrame:
    """Return one row per user version (SCD Type 2), valid from `from_object` until `to_object`."""
    block_index = F.expr(f"record_no div {records_per_block}")
    history = build_version_history(
        records.filter("id IS NOT NULL").withColumn("part", block_index),
        keys=["id"],
        block=["object_key", "part"],
        order="record_no",
        tracked=["name", "address"],
        stamp="object_key",
    )
    return history.withColumnsRenamed(
        {"valid_from": "from_object", "valid_to": "to_object"}
    )


def reconcile_by_id(accounts: DataFrame, records: DataFrame) -> DataFrame:
    """Reconcile the latest records against `accounts`, returning one row per id in either input.

    `source_rows` is the id's row count in `accounts`. `outcome` is "missing", "unexpected",
    "equal" (matches any of the id's source rows) or "different".
    """
    source = empty_as_null(accounts.filter("id != ''").select(*USER_COLUMNS))
    outcome = F.expr(
        """CASE WHEN sum(loaded_rows) = 0 THEN 'missing' WHEN sum(source_rows) = 0 THEN 'unexpected'
                WHEN some(source_rows > 0 AND loaded_rows > 0) THEN 'equal' ELSE 'different' END"""
    )
    return (
        count_row_occurrences(source, get_current_users(records).select(*USER_COLUMNS))
        .groupBy("id")
        .agg(F.sum("source_rows").alias("source_rows"), outcome.alias("outcome"))
    )


def link_accounts(records: DataFrame) -> DataFrame:
    """Link ids by shared email address, returning `group_id` (minimum id) and `group_size` per id.

    Matching ignores surrounding spaces and ASCII case. The placeholder and addresses without an @
    are excluded. Edges connect each id to the minimum id for its address, avoiding all-pairs joins.
    """
    address = F.translate(
        F.trim("address"), string.ascii_uppercase, string.ascii_lowercase
    )
    valid_email = F.when(
        address.contains("@") & (address != PLACEHOLDER_ADDRESS), address
    )
    records_with_id = records.filter("id IS NOT NULL")
    user_emails = truncate_lineage(
        records_with_id.select("id", valid_email.alias("mail")).distinct()
    )
    with_email = user_emails.filter("mail IS NOT NULL")
    edges = join_lookup(
        with_email,
        with_email.groupBy("mail").agg(F.min("id").alias("first_id")),
        "mail",
    )
    components = connected_components(edges.select("id", "first_id")).toDF(
        "id", "component"
    )
    groups = components.groupBy("component").agg(
        F.min("id").alias("group_id"), F.count("*").alias("group_size")
    )
    return (
        user_emails.select("id")
        .distinct()
        .join(join_lookup(components, groups, "component"), "id", "left")
        .selectExpr(
            "id",
            "coalesce(group_id, id) AS group_id",
            "coalesce(group_size, 1) AS group_size",
        )
    )
