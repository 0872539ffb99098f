"""Raw table schemas, expected CSV columns and column mappings for the retail chain's data."""

VISIT_COUNTS = (
    "visit_date string, week_name string, visit_hour string, visit_count bigint, "
    "store_code string, counter_id bigint, received_at timestamp_ntz"
)
STORE_MASTER = (
    "entry_no bigint, store_code string, store_name string, area string, store_type string, "
    "parent_code string, opened_on string, floor_m2 string"
)
LINE_ARCHIVE = (
    "object_key string, line_no bigint, line_text string, uploaded_at timestamp_ntz"
)
USER_RECORDS = "id string, name string, address string"
USER_JSON = "line_id bigint, line_text string"
KV_ITEMS = "item_id string, item string"
KV_PUTS = "seq bigint, put_at timestamp_ntz, item string"

TABLES = {
    "visit_counts": VISIT_COUNTS,
    "store_master": STORE_MASTER,
    "user_files": LINE_ARCHIVE,
    "store_files": LINE_ARCHIVE,
    "visit_files": LINE_ARCHIVE,
    "user_records": USER_RECORDS,
    "user_json": USER_JSON,
    "kv_items": KV_ITEMS,
    "kv_puts": KV_PUTS,
}

USER_COLUMNS = ("id", "name", "address")
VISIT_COLUMNS = ("visit_date", "week_name", "visit_hour", "visit_count", "store_code")
STORE_COLUMNS = (
    "store_code",
    "store_name",
    "area",
    "store_type",
    "parent_code",
    "opened_on",
    "floor_m2",
)

# Name of the string attribute used as the key-value table's hash key.
HASH_KEY = "Id"

# Mappings: source name, source type, target name, target type.
VISIT_MAPPING = (
    ("visit_date", "string", "visit_date", "string"),
    ("week_name", "string", "week_name", "string"),
    ("visit_hour", "string", "visit_hour", "string"),
    ("visit_count", "long", "visit_count", "long"),
    ("store_code", "string", "store_code", "string"),
)
TYPED_VISIT_MAPPING = (
    ("visit_date", "string", "visit_date", "date"),
    ("week_name", "string", "week_name", "string"),
    ("visit_hour", "string", "visit_hour", "long"),
    ("visit_count", "string", "visit_count", "long"),
    ("store_code", "string", "store_code", "string"),
)
ITEM_MAPPING = (
    ("Id", "string", "Id", "string"),
    ("Column1", "string", "Column1", "string"),
    ("Column2", "string", "Column2", "string"),
    ("Column3", "string", "Column3", "string"),
)
