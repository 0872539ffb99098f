"""DuckDB SQL fragments shared by the reference queries that accompany the plans."""


def try_cast_bigint(expr: str) -> str:
    """Cast `expr` to BIGINT, ignoring surrounding spaces. Invalid values become null."""
    return f"""CASE WHEN regexp_full_match({expr}, ' *[+-]?[0-9]+ *')
        THEN try_cast({expr} AS BIGINT) END"""


def try_cast_date(expr: str) -> str:
    """Cast `expr` to DATE. Anything other than a valid yyyy-MM-dd date becomes null."""
    return f"""CASE WHEN regexp_full_match({expr}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
        AND {expr} >= '0001' THEN try_cast({expr} AS DATE) END"""


def null_if_empty(*columns: str) -> str:
    """Select `columns` with empty strings converted to null, matching a CSV round trip."""
    return ", ".join(f"nullif({column}, '') AS {column}" for column in columns)


def csv_rows(archive_table: str) -> str:
    """Parse each CSV object in a line archive into a header (`record_no` 0) and records."""
    return f"""(
    WITH lines AS (
        SELECT object_key, line_no,
            if(row_number() OVER w = 1, ltrim(line_text, chr(65279)), line_text) AS line,
            length(line_text) - length(replace(line_text, '"', '')) AS quotes,
            (sum(quotes) OVER w - quotes) % 2 = 0 AS starts_record
        FROM {archive_table} WINDOW w AS (PARTITION BY object_key ORDER BY line_no)
    ), grouped AS (
        SELECT *, count_if(starts_record) OVER (PARTITION BY object_key ORDER BY line_no) AS place
        FROM lines
    ), texts AS (
        SELECT object_key, place,
            regexp_replace(string_agg(line, chr(10) ORDER BY line_no), '\\r$', '') AS content
        FROM grouped GROUP BY object_key, place
    ), split AS (
        SELECT object_key, place, list_transform(
            regexp_extract_all(',' || content, ',("(?:[^"]|"")*"|[^,]*)', 1),
            lambda f: if(starts_with(f, '"'), replace(f[2:-2], '""', '"'), f)) AS fields
        FROM texts WHERE content <> ''
    )
    SELECT object_key, row_number() OVER w - 1 AS record_no, first(fields) OVER w AS header, fields
    FROM split WINDOW w AS (PARTITION BY object_key ORDER BY place))"""


def select_csv_fields(*columns: str) -> str:
    """Select fields from the output of `csv_rows` by header name."""
    return ", ".join(
        f"nullif(fields[list_position(header, '{c}')], '') AS {c}" for c in columns
    )


def csv_table(archive_table: str, *columns: str) -> str:
    """Select `object_key`, `record_no` and `columns` from the CSV records in a line archive."""
    fields = select_csv_fields(*columns)
    return f"(SELECT object_key, record_no, {fields} FROM {csv_rows(archive_table)} WHERE record_no > 0)"


def qualify_latest_record(*keys: str) -> str:
    """Build a QUALIFY clause that keeps the latest record per key."""
    return f"""QUALIFY row_number() OVER (
        PARTITION BY {", ".join(keys)} ORDER BY object_key DESC, record_no DESC) = 1"""


def is_json_object(expr: str) -> str:
    """Build a predicate that checks whether `expr` is a JSON object."""
    return f"coalesce(json_type(CASE WHEN json_valid({expr}) THEN {expr} END) = 'OBJECT', false)"


def json_to_map(expr: str) -> str:
    """Parse a JSON object into a map of keys to JSON values."""
    return f"""from_json({expr}, '"MAP(VARCHAR, JSON)"')"""


def extract_tag(value: str) -> str:
    """Extract the type tag from a `{tag: payload}` value."""
    return f"json_keys({value})[1]"


def extract_payload(value: str) -> str:
    """Extract the payload of a `{tag: payload}` value as JSON."""
    return f"json_extract({value}, '$.*')[1]"


def extract_text(value: str) -> str:
    """Extract the payload of a `{tag: payload}` value as a string."""
    return f"""CASE WHEN {extract_tag(value)} IN ('S', 'N', 'B') THEN ({extract_payload(value)} ->> '$')
        WHEN {extract_tag(value)} <> 'NULL' THEN CAST({extract_payload(value)} AS VARCHAR) END"""


def extract_attribute(name: str) -> str:
    """Extract the named attribute of a `select_well_formed_items` row as a string."""
    return extract_text(f"attributes['{name}']")


def select_well_formed_items(table: str) -> str:
    """Select distinct rows whose item is an object of tagged values, parsed into `attributes`."""
    return f"""(
    SELECT * FROM (
        SELECT *, {json_to_map(f"CASE WHEN {is_json_object('item')} THEN item END")} AS attributes
        FROM (SELECT DISTINCT * FROM {table}))
    WHERE len(list_filter(
        map_values(attributes), lambda v: coalesce(len(json_keys(v)), 0) <> 1)) = 0)"""


def explode_attributes(items: str, *keep_columns: str) -> str:
    """Explode the output of `select_well_formed_items` into one row per attribute."""
    return f"""(
    SELECT {", ".join(keep_columns)}, entry.key AS attr_name, {extract_tag("entry.value")} AS tag,
        {extract_text("entry.value")} AS attr_value
    FROM (SELECT *, unnest(map_entries(attributes)) AS entry FROM {items}))"""


VALID_PUTS = f"""(
    SELECT seq, attributes['Id'] ->> '$.S' AS Id, item, attributes FROM {select_well_formed_items("kv_puts")}
    WHERE json_type(attributes['Id'], '$.S') = 'VARCHAR' AND Id <> '')"""

JSON_USERS = f"""(
    SELECT line_id, good IS NOT NULL AS is_good,
        good ->> '$.id' AS id, good ->> '$.name' AS name, good ->> '$.address' AS address
    FROM (SELECT *, CASE WHEN {is_json_object("line_text")} THEN line_text END AS good
        FROM user_json))"""

USER_FILE_RECORDS = csv_table("user_files", "id", "name", "address")

VALIDATED_REPORTS = f"""(
    SELECT *, {try_cast_date("visit_date")} AS visit_day,
        CASE WHEN regexp_full_match(visit_hour, '[01][0-9]|2[0-3]')
            THEN try_cast(visit_hour AS INT) END AS hour_no,
        coalesce(store_code <> '' AND visit_count >= 0, false)
            AND visit_day IS NOT NULL AND hour_no IS NOT NULL AS is_valid
    FROM visit_counts)"""

READINGS = f"""(
    SELECT * FROM {VALIDATED_REPORTS} WHERE is_valid
    QUALIFY row_number() OVER (PARTITION BY store_code, counter_id, visit_day, hour_no
        ORDER BY received_at DESC, visit_count DESC) = 1)"""

HOURLY_TOTALS = f"""(
    SELECT store_code, visit_day, hour_no, sum(visit_count)::BIGINT AS visits
    FROM {READINGS} GROUP BY ALL)"""

LATEST_STORE_ENTRIES = """(
    SELECT * FROM store_master WHERE store_code <> ''
    QUALIFY entry_no = max(entry_no) OVER (PARTITION BY store_code))"""

EXPORTED_VISIT_COLUMNS = (
    f"{null_if_empty('visit_date', 'week_name', 'visit_hour')}, visit_count, "
    f"{null_if_empty('store_code')}"
)
