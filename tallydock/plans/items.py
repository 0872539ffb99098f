"""Plans that scan, profile, update and export the key-value table and its put requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallydock.analytics import items as analysis
from tallydock.functions.items import get_attribute_text
from tallydock.jobs import items as jobs
from tallydock.operators import items as operators
from tallydock.operators.mapping import target_schema
from tallydock.plans import shared_sql as sql
from tallydock.plans.sandbox import Sandbox, read_raw_table
from tallydock.schemas import HASH_KEY, ITEM_MAPPING
from tallydock.sources.csv import CsvObjects
from tallydock.sources.files import read_csv_export
from tallydock.sources.items import scan_items
from tallydock.storage import escape_glob

_MAPPED_NAMES = [source for source, *_ in ITEM_MAPPING]
_MAPPED_COLUMNS_SQL = ", ".join(
    f"{sql.extract_attribute(name)} AS {name}" for name in _MAPPED_NAMES[1:]
)
_ITEMS = sql.select_well_formed_items("kv_items")
_ITEM_ATTRIBUTES = sql.explode_attributes(_ITEMS, "item_id")


def _load_decoded_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return operators.decode_items(read_raw_table(spark, data_dir, "kv_items")).accepted


SCANNED_ITEMS_SQL = f"SELECT item_id AS Id, {_MAPPED_COLUMNS_SQL} FROM {_ITEMS}"


def scanned_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan the key-value table by name and return its four mapped attributes as columns."""
    sandbox = Sandbox(spark, data_dir)
    items = operators.decode_items(
        scan_items(spark, sandbox.database, sandbox.register("kv_items"))
    )
    return operators.items_to_table(items.accepted, _MAPPED_NAMES)


def items_as_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the items to a table with an inferred schema of one column per attribute."""
    return operators.items_to_table(_load_decoded_items(spark, data_dir))


SELECTED_ATTRIBUTES_SQL = f"""
SELECT item_id AS Id, {sql.extract_attribute("Column2")} AS Column2,
    {sql.extract_attribute("geo.zone")} AS geo_zone, {sql.extract_attribute("last seen")} AS last_seen
FROM {_ITEMS}"""


def selected_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select a subset of attributes, whose names may contain dots or spaces."""
    attr_names = [HASH_KEY, "Column2", "geo.zone", "last seen"]
    return operators.items_to_table(_load_decoded_items(spark, data_dir), attr_names)


EXPORTED_CELLS_SQL = f"""
SELECT nullif(item_id, '') AS Id, attr_name, attr_value FROM {_ITEM_ATTRIBUTES}
WHERE attr_name <> 'Id' AND attr_value <> ''
UNION ALL SELECT item_id, 'Id', item_id FROM {_ITEMS} WHERE item_id <> ''"""


def exported_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the whole table as CSV with a column per attribute, and return the non-null cells."""
    sandbox = Sandbox(spark, data_dir)
    jobs.export_items(
        sandbox.job("export"),
        sandbox.database,
        sandbox.register("kv_items"),
        sandbox.path("bucket"),
    )
    non_null_cells = (
        CsvObjects(spark, sandbox.path("bucket"))
        .cells(HASH_KEY)
        .filter("value IS NOT NULL")
    )
    return non_null_cells.selectExpr(
        HASH_KEY, "column_name AS attr_name", "value AS attr_value"
    )


EXPORTED_MAPPED_ITEMS_SQL = (
    f"SELECT {sql.null_if_empty(*_MAPPED_NAMES)} FROM ({SCANNED_ITEMS_SQL})"
)


def exported_mapped_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the table as CSV using its declared four-column mapping."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.register("kv_items")
    output_path = sandbox.path("csv")
    jobs.export_mapped_items(
        sandbox.job("export"), sandbox.database, table, output_path
    )
    return read_csv_export(spark, output_path, target_schema(ITEM_MAPPING))


def items_as_plain_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the table as plain JSON Lines, removing type tags and preserving nesting."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.register("kv_items")
    output_path = sandbox.path("json")
    keyed_json = jobs.export_items_as_json(
        sandbox.job("export"), sandbox.database, table, output_path
    )
    exported = spark.read.text(escape_glob(output_path), lineSep="\n").toDF("json_text")
    return (
        exported.distinct().join(keyed_json, "json_text").select(HASH_KEY, "json_text")
    )


PUBLISHED_CELLS_SQL = f"""
WITH cells AS (
    SELECT item_id AS Id, attr_name, attr_value FROM {_ITEM_ATTRIBUTES} WHERE attr_name <> 'Id'
    UNION ALL SELECT item_id, 'Id', item_id FROM {_ITEMS}),
bases AS (
    SELECT DISTINCT attr_name,
        lower(trim(regexp_replace(attr_name, '[^A-Za-z0-9]+', '_', 'g'), '_')) AS runs,
        if(regexp_matches(runs, '^[a-z]'), runs, rtrim('attr_' || runs, '_')) AS base
    FROM cells),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY base ORDER BY attr_name <> 'Id', attr_name) AS place
    FROM bases)
SELECT Id, if(place = 1, base, base || '__' || place) AS column_name, attr_name, attr_value
FROM cells JOIN ranked USING (attr_name) WHERE attr_value IS NOT NULL"""


def published_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the table to the catalog with a column per attribute, and return the non-null cells."""
    sandbox = Sandbox(spark, data_dir)
    jobs.publish_items(
        sandbox.job("publish"),
        sandbox.database,
        sandbox.register("kv_items"),
        "flat",
        "names",
    )
    published = sandbox.table("flat")
    cells = published.withColumn("_key", F.col("id")).unpivot(
        "_key", None, "column_name", "attr_value"
    )
    named_cells = cells.dropna(subset="attr_value").join(
        sandbox.table("names"), "column_name"
    )
    return named_cells.select(
        F.col("_key").alias(HASH_KEY), "column_name", "attr_name", "attr_value"
    )


FLATTENED_ITEMS_SQL = f"""
WITH RECURSIVE nested(Id, leaf_path, tagged) AS (
    SELECT item_id, '', json_object('M', item::JSON) FROM {_ITEMS}
    UNION ALL
    SELECT nested.Id, leaf_path || '/' || replace(replace(child.key, '~', '~0'), '/', '~1'),
        child.value
    FROM nested, json_each({sql.extract_payload("tagged")}) AS child
    WHERE {sql.extract_tag("tagged")} IN ('M', 'L') AND len(json_keys(child.value)) = 1)
SELECT Id, leaf_path, {sql.extract_tag("tagged")} AS tag, {sql.extract_text("tagged")} AS leaf_value
FROM nested WHERE tag NOT IN ('M', 'L')"""


def flattened_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the items' nested maps and lists, to any depth, into rows suitable for a flat file."""
    return operators.flatten_items(_load_decoded_items(spark, data_dir))


TYPED_CARDS_SQL = f"""
SELECT Id, points, active, last_seen, labels,
    (len(list_filter(['points', 'active', 'last seen', 'labels'],
        lambda n: {sql.extract_tag("attributes[n]")} <> 'NULL'))
    - (points IS NOT NULL)::INT - (active IS NOT NULL)::INT
    - (last_seen IS NOT NULL)::INT - (labels IS NOT NULL)::INT)::INT AS misfit_count
FROM (
    SELECT item_id AS Id, attributes,
        coalesce(attributes['points'] ->> '$.N', attributes['points'] ->> '$.S') AS digits,
        lower(coalesce(attributes['active'] ->> '$.BOOL', attributes['active'] ->> '$.S')) AS flag,
        attributes['last seen'] ->> '$.S' AS seen,
        {sql.try_cast_bigint("digits")} AS points, {sql.try_cast_date("seen")} AS last_seen,
        CASE flag WHEN 'true' THEN true WHEN 'false' THEN false END AS active,
        from_json(attributes['labels'] -> '$.SS', '["VARCHAR"]') AS labels
    FROM {_ITEMS})"""


def typed_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load attributes with mixed type tags into a catalog table with one type per column."""
    sandbox = Sandbox(spark, data_dir)
    jobs.load_typed_items(
        sandbox.job("load"), sandbox.database, sandbox.register("kv_items"), "cards"
    )
    return sandbox.table("cards")


DISCOVERED_SCHEMA_SQL = f"""
SELECT attr_name, tag, count(*) AS item_count,
    count(*) / (SELECT count(*) FROM {_ITEMS}) AS item_share,
    count(nullif(tag, 'NULL')) OVER (PARTITION BY attr_name) > 1 AS is_mixed
FROM {_ITEM_ATTRIBUTES} GROUP BY attr_name, tag"""


def discovered_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover every attribute in the table, with its type tags and their frequencies."""
    return analysis.discover_schema(_load_decoded_items(spark, data_dir))


def attribute_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of every attribute to help choose partition keys for an export."""
    return analysis.estimate_attribute_cardinality(_load_decoded_items(spark, data_dir))


PUT_ATTRIBUTES_SQL = f"SELECT * FROM {sql.explode_attributes(sql.select_well_formed_items('kv_puts'), 'seq')}"


def put_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the item in every put request into attribute names, type tags and string values."""
    sandbox = Sandbox(spark, data_dir)
    jobs.decode_puts(
        sandbox.job("decode"),
        sandbox.database,
        sandbox.register("kv_puts"),
        "attributes",
    )
    return sandbox.table("attributes")


ALL_KEYS_SQL = (
    f"SELECT item_id AS Id FROM kv_items UNION SELECT Id FROM {sql.VALID_PUTS}"
)


def all_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct hash keys across the table and its pending puts."""
    pending = operators.validate_puts(
        read_raw_table(spark, data_dir, "kv_puts")
    ).accepted
    existing = read_raw_table(spark, data_dir, "kv_items")
    return (
        existing.select("item_id")
        .union(pending.select("item_id"))
        .distinct()
        .toDF(HASH_KEY)
    )


REJECTED_PUTS_SQL = f"""
SELECT seq, put_at, item,
    CASE WHEN NOT {sql.is_json_object("item")} THEN 'not_object'
        WHEN attributes IS NULL THEN 'untagged'
        WHEN attributes['Id'] IS NULL THEN 'no_key'
        WHEN json_type(attributes['Id'], '$.S') IS DISTINCT FROM 'VARCHAR' THEN 'key_type'
        WHEN (attributes['Id'] ->> '$.S') = '' THEN 'empty_key' END AS reason
FROM (SELECT DISTINCT * FROM kv_puts)
    LEFT JOIN (SELECT seq, attributes FROM {sql.select_well_formed_items("kv_puts")}) USING (seq)
WHERE reason IS NOT NULL"""


def refused_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate put requests against the key schema and return the rejected ones with a reason."""
    sandbox = Sandbox(spark, data_dir)
    job = sandbox.job("check")
    jobs.refuse_bad_puts(job, sandbox.database, sandbox.register("kv_puts"))
    return job.quarantine("refused_puts")


_LATEST_PUTS = f"(FROM {sql.VALID_PUTS} QUALIFY seq = max(seq) OVER (PARTITION BY Id))"

ITEMS_AFTER_PUTS_SQL = f"""
SELECT coalesce(Id, item_id) AS Id, coalesce(puts.item, kv_items.item) AS item, seq
FROM kv_items FULL JOIN {_LATEST_PUTS} AS puts ON Id = item_id"""


def items_after_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the put requests into the table, replacing whole items by hash key."""
    sandbox = Sandbox(spark, data_dir)
    jobs.put_items(
        sandbox.job("put"),
        sandbox.database,
        sandbox.register("kv_items"),
        sandbox.register("kv_puts"),
    )
    return sandbox.table("kv_items").withColumnRenamed("item_id", HASH_KEY)


NEW_TABLE_AFTER_PUTS_SQL = f"""
SELECT Id, {_MAPPED_COLUMNS_SQL}, cardinality(attributes)::INT AS attr_count FROM {_LATEST_PUTS}"""


def new_table_after_puts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create a table with a string hash key, populate it from the put requests and scan it."""
    sandbox = Sandbox(spark, data_dir)
    jobs.create_item_table(sandbox.job("create"), sandbox.database, "cards", HASH_KEY)
    jobs.put_items(
        sandbox.job("put"), sandbox.database, "cards", sandbox.register("kv_puts")
    )
    items = operators.decode_items(
        scan_items(spark, sandbox.database, "cards")
    ).accepted
    attr_cols = [
        get_attribute_text(items["attributes"][name]).alias(name)
        for name in _MAPPED_NAMES[1:]
    ]
    attr_count = F.size("attributes").alias("attr_count")
    return items.select(F.col("item_id").alias(HASH_KEY), *attr_cols, attr_count)


ATTRIBUTE_CHANGES_SQL = f"""
WITH puts AS (
    SELECT seq, Id, puts.attributes,
        coalesce(lag(puts.attributes) OVER (PARTITION BY Id ORDER BY seq), items.attributes)
            AS earlier
    FROM {sql.VALID_PUTS} AS puts LEFT JOIN {_ITEMS} AS items ON item_id = Id),
replaced AS (SELECT seq, Id, earlier AS attributes FROM puts)
SELECT seq, attr_name, Id,
    CASE WHEN was.tag IS NULL THEN 'added' WHEN now.tag IS NULL THEN 'removed'
        ELSE 'changed' END AS change_kind,
    was.attr_value AS old_value, now.attr_value AS new_value
FROM {sql.explode_attributes("replaced", "seq", "Id")} AS was
    FULL JOIN {sql.explode_attributes("puts", "seq", "Id")} AS now USING (seq, Id, attr_name)
WHERE attr_name <> 'Id'
    AND (was.tag IS DISTINCT FROM now.tag OR was.attr_value IS DISTINCT FROM now.attr_value)"""


def attribute_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a change feed of added, changed and removed attributes from whole-item puts."""
    snapshot = read_raw_table(spark, data_dir, "kv_items")
    return analysis.build_change_feed(
        snapshot, read_raw_table(spark, data_dir, "kv_puts")
    )


HOT_KEYS_SQL = f"""
SELECT Id, count(*) AS put_estimate, (sum(count(*)) OVER ())::BIGINT AS total_puts
FROM {sql.VALID_PUTS} GROUP BY Id QUALIFY put_estimate * 200 >= total_puts"""


def hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the hash keys that account for at least 0.5% of all puts."""
    hot_keys_df = analysis.find_hot_keys(read_raw_table(spark, data_dir, "kv_puts"))
    return hot_keys_df.withColumnRenamed("put_count", "put_estimate")
