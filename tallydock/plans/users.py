"""Plans for user file drops: compaction, merging, versioning, reconciliation and linking."""

from pyspark.sql import DataFrame, SparkSession

from tallydock.analytics.users import link_accounts, reconcile_by_id
from tallydock.jobs import users
from tallydock.plans import shared_sql as sql
from tallydock.plans.sandbox import Sandbox
from tallydock.schemas import HASH_KEY, USER_COLUMNS
from tallydock.sources.items import read_item_lines

_USERS_WITH_ID = f"(FROM {sql.USER_FILE_RECORDS} WHERE id IS NOT NULL)"

COMPACTED_USER_FILES_SQL = f"""
SELECT {sql.try_cast_date("folder")} AS drop_date, id, name, address
FROM (
    SELECT *, replace(regexp_extract(object_key, '^user/(..../../..)/', 1), '/', '-') AS folder
    FROM {sql.USER_FILE_RECORDS})"""


def compacted_user_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the small user files into one columnar table partitioned by drop date."""
    sandbox = Sandbox(spark, data_dir)
    users.compact_drops(
        sandbox.job("compact"), sandbox.restore("user_files"), sandbox.database, "drops"
    )
    return sandbox.table("drops").select("drop_date", *USER_COLUMNS)


LATEST_USERS_SQL = f"""
SELECT id, name, address, object_key, count(*) OVER (PARTITION BY id) AS record_count
FROM {_USERS_WITH_ID} {sql.qualify_latest_record("id")}"""


def latest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the initial snapshot and the daily files into a table of current users."""
    sandbox = Sandbox(spark, data_dir)
    users.merge_user_drops(
        sandbox.job("merge"), sandbox.restore("user_files"), sandbox.path("current")
    )
    return users.user_table(spark, sandbox.path("current")).read().drop("record_no")


USER_VERSIONS_SQL = f"""
SELECT id, (row_number() OVER w)::INT AS version_no, name, address, object_key AS from_object,
    lead(object_key) OVER w AS to_object
FROM (
    FROM {_USERS_WITH_ID} WINDOW w AS (PARTITION BY id ORDER BY object_key, record_no)
    QUALIFY row_number() OVER w = 1 OR name IS DISTINCT FROM lag(name) OVER w
        OR address IS DISTINCT FROM lag(address) OVER w)
WINDOW w AS (PARTITION BY id ORDER BY object_key, record_no)"""


def user_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of each user's name and address from the user files."""
    sandbox = Sandbox(spark, data_dir)
    users.build_user_history(
        sandbox.job("history"),
        sandbox.restore("user_files"),
        sandbox.database,
        "history",
    )
    return sandbox.table("history")


USER_RECONCILIATION_SQL = f"""
SELECT id, count(accounts.id) AS source_rows,
    CASE WHEN count(loaded.id) = 0 THEN 'missing' WHEN source_rows = 0 THEN 'unexpected'
        WHEN bool_or(accounts.name IS NOT DISTINCT FROM loaded.name
            AND accounts.address IS NOT DISTINCT FROM loaded.address) THEN 'equal'
        ELSE 'different' END AS outcome
FROM (SELECT {sql.null_if_empty(*USER_COLUMNS)} FROM user_records WHERE id <> '') AS accounts
    FULL JOIN ({LATEST_USERS_SQL}) AS loaded USING (id)
GROUP BY 1"""


def user_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the user files against the account system by ID."""
    sandbox = Sandbox(spark, data_dir)
    records_df = sandbox.objects("user_files").table(USER_COLUMNS, with_origin=True)
    return reconcile_by_id(sandbox.raw("user_records"), records_df)


LINKED_ACCOUNTS_SQL = f"""
WITH RECURSIVE uses AS (
    SELECT DISTINCT id, translate(trim(address, ' '),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS mail
    FROM {_USERS_WITH_ID}),
links AS (
    SELECT DISTINCT a.id, b.id AS other FROM uses AS a JOIN uses AS b USING (mail)
    WHERE contains(mail, '@') AND mail <> 'none@example.com'),
reaches(id, origin) AS (
    SELECT id, id FROM uses
    UNION
    SELECT other, origin FROM reaches JOIN links USING (id) WHERE origin < other)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT id, min(origin) AS group_id FROM reaches GROUP BY id)"""


def linked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group user IDs into connected components linked by shared email addresses."""
    return link_accounts(
        Sandbox(spark, data_dir).objects("user_files").table(USER_COLUMNS)
    )


USERS_AS_ITEMS_SQL = f"""
SELECT id AS Id, concat('{{"Id":', json_object('S', id),
    CASE WHEN name IS NOT NULL THEN concat(',"name":', json_object('S', name)) END,
    CASE WHEN address IS NOT NULL THEN concat(',"address":', json_object('S', address)) END,
    '}}') AS item
FROM ({LATEST_USERS_SQL})"""


def users_as_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each user's latest record as a type-tagged item for a key-value bulk load."""
    sandbox = Sandbox(spark, data_dir)
    users.convert_users_to_items(
        sandbox.job("convert"), sandbox.restore("user_files"), sandbox.path("items")
    )
    return read_item_lines(spark, sandbox.path("items")).withColumnRenamed(
        "item_id", HASH_KEY
    )
