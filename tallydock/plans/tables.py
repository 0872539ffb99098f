"""Scans, SQL and row operators on the raw tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.operators import rows
from tallydock.operators.mapping import apply_mapping
from tallydock.operators.reconcile import reconcile_rows
from tallydock.plans import shared_sql as sql
from tallydock.plans.sandbox import Sandbox, read_raw_table
from tallydock.schemas import USER_COLUMNS, VISIT_COLUMNS
from tallydock.sinks.catalog import append_table
from tallydock.sources.catalog import read_table, run_sql

ALL_VISITS_SQL = "SELECT * FROM visit_counts"


def all_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the whole visits table by database and table name."""
    sandbox = Sandbox(spark, data_dir)
    return read_table(spark, sandbox.database, sandbox.register("visit_counts"))


VISITS_IN_DATE_RANGE_SQL = """
SELECT * FROM visit_counts WHERE visit_date BETWEEN '2024-02-26' AND '2024-03-03'"""


def visits_in_date_range(
    spark: SparkSession,
    data_dir: str,
    start_date: str = "2024-02-26",
    end_date: str = "2024-03-03",
) -> DataFrame:
    """Write the visits partitioned by date, then read a date range using partition pruning."""
    sandbox = Sandbox(spark, data_dir)
    visits_df = sandbox.raw("visit_counts")
    append_table(visits_df, sandbox.database, "visits", ["visit_date"])
    date_filter = F.col("visit_date").between(start_date, end_date)
    return read_table(spark, sandbox.database, "visits", date_filter).select(
        *visits_df.columns
    )


_TYPED_STORE_MAPPING = (
    ("entry_no", "long", "entry_ref", "string"),
    ("store_code", "string", "code", "string"),
    ("store_name", "string", "name", "string"),
    ("store_code", "string", "store_no", "long"),
    ("opened_on", "string", "opened", "date"),
    ("floor_m2", "string", "floor_area", "double"),
    ("phone", "string", "phone", "string"),
)

TYPED_STORES_SQL = f"""
SELECT entry_no::VARCHAR AS entry_ref, store_code AS code, store_name AS name,
    {sql.try_cast_bigint("store_code")} AS store_no, {sql.try_cast_date("trim(opened_on, ' ')")} AS opened,
    CASE WHEN regexp_full_match(floor_m2, ' *[+-]?[0-9]+([.][0-9]+)? *')
        THEN try_cast(floor_m2 AS DOUBLE) END AS floor_area,
    NULL::VARCHAR AS phone
FROM store_master"""


def typed_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rename and cast the store master columns using a mapping. Failed casts become null."""
    return apply_mapping(
        read_raw_table(spark, data_dir, "store_master"), _TYPED_STORE_MAPPING
    )


DISTINCT_VISITS_SQL = f"SELECT DISTINCT {', '.join(VISIT_COLUMNS)} FROM visit_counts"


def distinct_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of the five exported visit columns."""
    return rows.deduplicate_rows(
        read_raw_table(spark, data_dir, "visit_counts"), VISIT_COLUMNS
    )


def visits_preview(
    spark: SparkSession, data_dir: str, num_rows: int = 100
) -> DataFrame:
    """Return up to `num_rows` arbitrary visit rows as a preview."""
    return rows.take_rows(read_raw_table(spark, data_dir, "visit_counts"), num_rows)


FIRST_STORE_ENTRIES_SQL = "SELECT * FROM store_master ORDER BY entry_no LIMIT 20"


def first_store_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Print and return the first 20 entries of the store master."""
    return rows.preview(
        read_raw_table(spark, data_dir, "store_master").orderBy("entry_no")
    )


USERS_AS_JSON_SQL = """
SELECT json_merge_patch('{}', json_object('id', id, 'name', name, 'address', address))::VARCHAR
    AS json_text
FROM user_records"""


def users_as_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each user record as a compact JSON object."""
    return rows.rows_to_json(read_raw_table(spark, data_dir, "user_records"))


USERS_FROM_JSON_SQL = f"SELECT * FROM {sql.JSON_USERS}"


def users_from_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the JSON copy of the accounts and flag malformed lines."""
    parsed_df = rows.json_to_rows(
        read_raw_table(spark, data_dir, "user_json"), "line_text", USER_COLUMNS
    )
    return parsed_df.drop("line_text")


JSON_COPY_DIFFERENCES_SQL = f"""
WITH actual AS (SELECT id, name, address FROM {sql.JSON_USERS} WHERE is_good)
SELECT *, 'missing' AS side, count(*) AS row_count
FROM (FROM user_records EXCEPT ALL FROM actual) GROUP BY ALL
UNION ALL
SELECT *, 'unexpected', count(*) FROM (FROM actual EXCEPT ALL FROM user_records) GROUP BY ALL"""


def json_copy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the JSON copy against the accounts and return missing and unexpected records."""
    actual_df = users_from_json(spark, data_dir).filter("is_good").select(*USER_COLUMNS)
    return reconcile_rows(read_raw_table(spark, data_dir, "user_records"), actual_df)


REPORTS_PER_DATE_SQL = """
SELECT visit_date, count(*) AS reports, count(DISTINCT counter_id) AS counters
FROM visit_counts
GROUP BY visit_date"""


def reports_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reports and distinct counters per raw `visit_date` using Spark SQL."""
    return _query_tables(spark, data_dir, REPORTS_PER_DATE_SQL)


_BUSIEST_STORES_SPARK_SQL = r"""
WITH readings AS (
    SELECT store_code, max(struct(received_at, visit_count)).visit_count AS visit_count
    FROM visit_counts
    WHERE store_code != '' AND visit_count >= 0
        AND visit_hour RLIKE r'\A([01][0-9]|2[0-3])\z'
        AND visit_date RLIKE r'\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z'
        AND try_cast(visit_date AS DATE) IS NOT NULL
    GROUP BY counter_id, store_code, visit_date, visit_hour
), totals AS (
    SELECT store_code, sum(visit_count) AS visits FROM readings GROUP BY store_code
), entries AS (
    SELECT store_code, max_by(store_name, entry_no) AS store_name, max_by(area, entry_no) AS area
    FROM store_master
    GROUP BY store_code
), ranked AS (
    SELECT store_code, store_name, area, visits,
        rank() OVER (PARTITION BY area ORDER BY visits DESC) AS area_rank
    FROM totals LEFT JOIN entries USING (store_code)
)
SELECT * FROM ranked WHERE area_rank <= :top"""

BUSIEST_STORES_SQL = f"""
SELECT store_code, store_name, area, sum(visit_count)::BIGINT AS visits,
    (rank() OVER (PARTITION BY area ORDER BY visits DESC))::INT AS area_rank
FROM {sql.READINGS} LEFT JOIN {sql.LATEST_STORE_ENTRIES} USING (store_code)
GROUP BY store_code, store_name, area QUALIFY area_rank <= 10"""


def busiest_stores(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Rank the `top_n` stores in each area by total visits using Spark SQL."""
    return _query_tables(spark, data_dir, _BUSIEST_STORES_SPARK_SQL, top=top_n)


def _query_tables(
    spark: SparkSession, data_dir: str, query: str, **parameters: object
) -> DataFrame:
    """Run a Spark SQL query against the catalog tables `visit_counts` and `store_master`."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.register("visit_counts")
    sandbox.register("store_master")
    return run_sql(spark, query, sandbox.database, parameters)
