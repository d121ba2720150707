"""DuckDB SQL fragments shared by the expected-result queries.

The queries read the tables in a data directory through views with the same names. They favour
clarity over performance and share no code with the Spark jobs they validate.
"""

BRONZE = "id, before_json, after_json, source_json, op, ts_ms, ts_us, ts_ns"
POSITION = "topic, partition_no, log_offset"
ON_CUSTOMERS = "topic = 'sales.public.customers'"
ON_ORDERS = "topic = 'sales.public.orders'"
IS_CHANGE = "id IS NOT NULL AND lsn IS NOT NULL AND op IN ('r', 'c', 'u', 'd')"
TABLE = "db_name, schema_name, table_name"
YEAR_2100_MS = 4_102_444_800_000

# Patterns matching the hex-encoded prefixes of three- and four-byte UTF-8 sequences.
_THREE_BYTE_PREFIX = "(?:E0[AB]|E[1-9ABCEF][89AB]|ED[89])."
_FOUR_BYTE_PREFIX = "(?:F0[9AB]|F[123][89AB]|F48)."
_VALID_UTF8_PATTERN = f"[0-7].|(?:C[2-9A-F]|D.)[89AB].|{_THREE_BYTE_PREFIX}[89AB].|{_FOUR_BYTE_PREFIX}[89AB].[89AB]."
_INVALID_UTF8_PATTERN = f"{_THREE_BYTE_PREFIX}|{_FOUR_BYTE_PREFIX}(?:[89AB].)?|.."


def decode_lenient(data: str) -> str:
    tokens = f"regexp_extract_all(hex({data}), '{_VALID_UTF8_PATTERN}|{_INVALID_UTF8_PATTERN}')"
    sanitized = f"[CASE WHEN regexp_full_match(p, '{_VALID_UTF8_PATTERN}') THEN p ELSE 'EFBFBD' END FOR p IN {tokens}]"
    return f"coalesce(try(decode({data})), decode(unhex(array_to_string({sanitized}, ''))))"


def document(json_text: str) -> str:
    """Build SQL that returns the text if it is standard JSON, else NULL; DuckDB accepts trailing commas and NaN."""
    without_strings = (
        rf"""regexp_replace({json_text}, '"(?:[^"\\]|\\.)*"', '""', 'g')"""
    )
    is_standard = rf"NOT regexp_matches({without_strings}, '(?i),\s*[}}\]]|nan|inf')"
    return f"CASE WHEN json_valid({json_text}) AND {is_standard} THEN {json_text} END"


def normalize_json_escapes(json_value: str) -> str:
    """Build SQL that serializes JSON with lowercase `\\u` escapes to match compact JSON; DuckDB emits uppercase."""
    json_text = f"CAST({json_value} AS VARCHAR)"
    tokens = rf"regexp_extract_all({json_text}, '\\u....|\\.|[^\\]+')"
    normalized = rf"array_to_string([CASE WHEN starts_with(p, '\u') THEN lower(p) ELSE p END FOR p IN {tokens}], '')"
    return (
        rf"CASE WHEN contains({json_text}, '\u') THEN {normalized} ELSE {json_text} END"
    )


def kind(doc: str, path: str = "") -> str:
    """Build SQL that returns the JSON type at a path, or 'NULL' if the value is null or missing."""
    return f"coalesce(json_type({doc}, '${path}'), 'NULL')"


def integer(doc: str, path: str) -> str:
    value = f"try_cast(json_extract_string({doc}, '$.{path}') AS BIGINT)"
    return f"CASE WHEN json_type({doc}, '$.{path}') IN ('BIGINT', 'UBIGINT') THEN {value} END"


def text(doc: str, path: str) -> str:
    return f"CASE WHEN json_type({doc}, '$.{path}') = 'VARCHAR' THEN json_extract_string({doc}, '$.{path}') END"


def text_columns(doc: str, *names: str) -> str:
    return ", ".join(f"{text(doc, name)} AS {name}" for name in names)


def in_range(millis: str) -> str:
    return f"({millis} >= 0 AND {millis} < {YEAR_2100_MS})"


def day(millis: str) -> str:
    return f"CASE WHEN {in_range(millis)} THEN DATE '1970-01-01' + CAST({millis} // 86400000 AS INT) END"


def floor_div(value: str, divisor: int) -> str:
    return f"(({value})::HUGEINT - ((({value}) % {divisor}) + {divisor}) % {divisor}) // {divisor}"


def moment(millis: str) -> str:
    return f"make_timestamptz(CAST(({millis}) * 1000 AS BIGINT))"


def image(row: str) -> str:
    """Build SQL that serializes a customer row as compact JSON."""
    columns = "id full_name email country segment status balance_cents tags address notes".split()
    fields = ", ".join(f"'{name}', {row}.{name}" for name in columns)
    return f"CASE WHEN {row} IS NOT NULL THEN json_object({fields}, 'updated_at', epoch_us({row}.updated_at)) END"


def events(relation: str = "topic_records", envelope: str = "auto") -> str:
    """Build the CTEs `judged` (all records, with any rejection `reason`) and `events` (well-formed events)."""
    is_wrapped = "false" if envelope == "flat" else "json_exists(doc, '$.payload')"
    fallback = "'{}'" if envelope == "wrapped" else "doc"
    key_image = f"CASE WHEN {kind('env', '.after.id')} <> 'NULL' THEN env->'after' ELSE env->'before' END"
    has_invalid_timestamp = " OR ".join(
        f"({kind('env', f'.{name}')} <> 'NULL' AND {integer('env', name)} IS NULL)"
        for name in ("ts_ms", "ts_us", "ts_ns")
    )
    fields = {
        name: normalize_json_escapes(f"env->'{name}'")
        for name in ("before", "after", "source")
    }
    json_columns = ", ".join(
        f"nullif({expr}, 'null') AS {name}_json" for name, expr in fields.items()
    )
    return f"""
    decoded AS MATERIALIZED (SELECT *, try(decode(msg_value)) AS value_text FROM {relation}),
    parsed AS MATERIALIZED (SELECT *, {document("value_text")} AS doc FROM decoded),
    opened AS MATERIALIZED (
        SELECT *, {is_wrapped} AS wrapped,
            CASE WHEN {kind("doc")} <> 'OBJECT' THEN NULL
                WHEN {is_wrapped} THEN CAST(doc->'payload' AS VARCHAR) ELSE {fallback} END AS env
        FROM parsed),
    keyed AS MATERIALIZED (SELECT *, {key_image} AS keyed_image FROM opened),
    judged AS MATERIALIZED (
        SELECT *, CASE WHEN msg_value IS NULL THEN NULL
            WHEN value_text IS NULL THEN 'invalid_utf8'
            WHEN doc IS NULL THEN 'invalid_json'
            WHEN {kind("env")} <> 'OBJECT'
                OR {kind("env", ".after")} NOT IN ('NULL', 'OBJECT')
                OR {kind("keyed_image")} NOT IN ('NULL', 'OBJECT')
                OR {kind("env", ".op")} NOT IN ('NULL', 'VARCHAR')
                OR ({kind("keyed_image", ".id")} <> 'NULL' AND {integer("keyed_image", "id")} IS NULL)
                OR {has_invalid_timestamp} THEN 'invalid_envelope' END AS reason
        FROM keyed),
    events AS MATERIALIZED (
        SELECT *, {integer("keyed_image", "id")} AS id, {json_columns}, {text("env", "op")} AS op,
            {integer("env", "ts_ms")} AS ts_ms, {integer("env", "ts_us")} AS ts_us,
            {integer("env", "ts_ns")} AS ts_ns,
            {integer("env", "source.lsn")} AS lsn, {integer("env", "source.ts_ms")} AS commit_ms
        FROM judged WHERE msg_value IS NOT NULL AND reason IS NULL)"""


EVENTS = events()

# `history`: bronze rows with their validated JSON, LSN and commit timestamp.
HISTORY = f"""
    readable AS MATERIALIZED (
        SELECT *, {document("source_json")} AS source_doc, {document("before_json")} AS before_doc,
            {document("after_json")} AS after_doc
        FROM bronze_history),
    history AS MATERIALIZED (
        SELECT *, {integer("source_doc", "lsn")} AS lsn, {integer("source_doc", "ts_ms")} AS commit_ms
        FROM readable)"""

# `changes`: deduplicated changes, where `place` is the sequence number within each id.
CHANGES = f"""{HISTORY},
    changes AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn, op, after_json NULLS FIRST) AS place
        FROM (SELECT DISTINCT id, lsn, op, after_json, after_doc FROM history WHERE {IS_CHANGE}))"""

TIMED_CHANGES = f"""{HISTORY},
    changes AS MATERIALIZED (
        SELECT *,
            row_number() OVER (PARTITION BY id ORDER BY lsn, commit_ms, op, after_json NULLS FIRST) AS place
        FROM (SELECT DISTINCT id, lsn, commit_ms, op, after_json, after_doc FROM history
            WHERE {IS_CHANGE} AND commit_ms IS NOT NULL))"""

# `existing_customers` and `existing_orders`: current state from the older snapshot and the latest change per key.
SALES = f"""{EVENTS},
    deciding AS MATERIALIZED (
        SELECT *, min(CASE WHEN {in_range("commit_ms")} THEN commit_ms END) OVER (PARTITION BY topic, id) AS first_ms
        FROM events WHERE {IS_CHANGE}
        QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY lsn DESC, partition_no DESC, log_offset DESC) = 1),
    existing_customers AS (
        SELECT id, lsn, {text_columns("after_json", "full_name", "email", "country", "segment", "status")}
        FROM deciding WHERE {ON_CUSTOMERS} AND op <> 'd'
        UNION ALL
        SELECT id, NULL, full_name, email, country, segment, status
        FROM customers_old ANTI JOIN (FROM deciding WHERE {ON_CUSTOMERS}) USING (id)),
    existing_orders AS (
        SELECT id, lsn, first_ms, {text_columns("after_json", "status")},
            {integer("after_json", "customer_id")} AS customer_id, {integer("after_json", "total_cents")} AS total_cents
        FROM deciding WHERE {ON_ORDERS} AND op <> 'd')"""

# `probes`: deduplicated probes with their `tasks` (null unless an array) and a `healthy` flag.
PROBES = f"""
    bodies AS MATERIALIZED (SELECT DISTINCT *, {document("body")} AS doc FROM health_probes),
    statuses AS MATERIALIZED (
        SELECT *, {text("doc", "connector.state")} AS connector_state,
            CASE WHEN {kind("doc", ".tasks")} = 'ARRAY' THEN json_extract(doc, '$.tasks[*]') END AS tasks,
            coalesce(service_status < 400 OR service_status > 599, false) AS service_ok,
            coalesce(connector_status < 400 OR connector_status > 599, false) AS connector_ok
        FROM bodies),
    checked AS MATERIALIZED (
        SELECT *, [t FOR t IN tasks IF ({text("t", "state")}) IS DISTINCT FROM 'RUNNING'] AS bad_tasks
        FROM statuses),
    probes AS MATERIALIZED (
        SELECT *, coalesce(service_ok AND connector_ok AND connector_state = 'RUNNING'
            AND len(bad_tasks) = 0, false) AS healthy
        FROM checked)"""

# `labels`: the minimum `node` of each connected component, given `nodes(node)` and `links(a, b)`.
COMPONENTS = """
    edges AS MATERIALIZED (SELECT a, b FROM links UNION SELECT b, a FROM links),
    labels(node, label) USING KEY (node) AS (
        SELECT node, node FROM nodes
        UNION ALL
        SELECT edges.b, min(labels.label)
        FROM labels JOIN edges ON edges.a = labels.node
            JOIN recurring.labels known ON known.node = edges.b
        WHERE labels.label < known.label GROUP BY edges.b)"""
