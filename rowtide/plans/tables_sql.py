"""DuckDB reference queries for the derived table plans."""

from rowtide.plans.audits_sql import REPLICA_RECONCILIATION
from rowtide.plans.sql_parts import (
    CHANGES,
    COMPONENTS,
    EVENTS,
    HISTORY,
    IS_CHANGE,
    ON_CUSTOMERS,
    ON_ORDERS,
    SALES,
    TABLE,
    TIMED_CHANGES,
    YEAR_2100_MS,
    day,
    image,
    in_range,
    integer,
    kind,
    moment,
    text,
    text_columns,
    normalize_json_escapes,
)

_TEXT_FIELDS = ("full_name", "email", "country", "segment", "status")
_UPDATED_AT = integer("after_doc", "updated_at")

CUSTOMERS_CURRENT_STATE = f"""
WITH {CHANGES}
SELECT id, lsn, {text_columns("after_doc", *_TEXT_FIELDS)}, {integer("after_doc", "balance_cents")} AS balance_cents,
    {text("after_doc", "address.city")} AS city, {text("after_doc", "address.postcode")} AS postcode,
    CASE WHEN {kind("after_doc", ".tags")} = 'ARRAY'
        THEN CAST(json_array_length(after_doc, '$.tags') AS INT) END AS tag_count,
    CASE WHEN {_UPDATED_AT} BETWEEN 0 AND {YEAR_2100_MS * 1000 - 1}
        THEN make_timestamptz({_UPDATED_AT}) END AS updated_at
FROM changes QUALIFY place = max(place) OVER (PARTITION BY id) AND op <> 'd'"""

CUSTOMERS_AS_OF = f"""
WITH {TIMED_CHANGES}
SELECT id, lsn, commit_ms, after_json FROM changes WHERE commit_ms <= epoch_ms(TIMESTAMP '2025-03-10')
QUALIFY place = max(place) OVER (PARTITION BY id) AND op <> 'd'"""

CUSTOMERS_VERSION_HISTORY = f"""
WITH {TIMED_CHANGES},
    states AS (SELECT *, {text_columns("after_doc", "status", "segment", "country")} FROM changes),
    marked AS (
        SELECT *, op <> 'd' AND (coalesce(lag(op) OVER w, 'd') = 'd'
            OR [status, segment, country] IS DISTINCT FROM lag([status, segment, country]) OVER w) AS opens
        FROM states WINDOW w AS (PARTITION BY id ORDER BY place))
SELECT id, count(*) FILTER (opens) OVER w AS version_no, status, segment, country, commit_ms AS valid_from_ms,
    lead(commit_ms) OVER w AS valid_to_ms,
    lead(CASE WHEN opens THEN 'change' ELSE 'delete' END) OVER w AS closed_by
FROM marked WHERE opens OR op = 'd' WINDOW w AS (PARTITION BY id ORDER BY place) QUALIFY opens"""

_DATED = f"dated AS (SELECT *, {day('commit_ms')} AS change_day FROM changes WHERE {in_range('commit_ms')})"

CUSTOMERS_DAILY_CENSUS = f"""
WITH {TIMED_CHANGES}, {_DATED},
    days AS (SELECT min(change_day) + CAST(unnest(range(max(change_day) - min(change_day) + 1)) AS INT) AS census_day
        FROM dated),
    places AS (SELECT census_day, id, max(place) AS place FROM days JOIN dated ON change_day <= census_day GROUP BY ALL)
SELECT census_day, {text("after_doc", "status")} AS status, count(*) AS customers,
    CAST(sum(coalesce({integer("after_doc", "balance_cents")}, 0)) AS DECIMAL(38, 0)) AS balance_cents
FROM places JOIN dated USING (id, place) WHERE op <> 'd' GROUP BY ALL"""

CUSTOMERS_MERGE_UPSERT = f"""
WITH {EVENTS},
    winners AS (
        SELECT * FROM events WHERE {ON_CUSTOMERS} AND {IS_CHANGE}
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn DESC, partition_no DESC, log_offset DESC) = 1)
SELECT id, {text_columns("after_json", *_TEXT_FIELDS)}, {integer("after_json", "balance_cents")} AS balance_cents, lsn,
    CASE WHEN id IN (SELECT id FROM customers_old) THEN 'updated' ELSE 'inserted' END AS merge_action
FROM winners WHERE op <> 'd'
UNION ALL
SELECT id, {", ".join(_TEXT_FIELDS)}, balance_cents, NULL, 'kept' FROM customers_old ANTI JOIN winners USING (id)"""

CUSTOMERS_HISTORY_MERGE = f"""
WITH {EVENTS}, {HISTORY},
    entries AS (
        SELECT id, lsn, op, after_json, 'bronze' AS origin FROM history WHERE {IS_CHANGE}
        UNION ALL SELECT id, lsn, op, after_json, 'topic' FROM events WHERE {ON_CUSTOMERS} AND {IS_CHANGE}),
    kept AS (
        SELECT * FROM entries
        QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY origin, op, after_json NULLS LAST) = 1)
SELECT id, lsn AS from_lsn, lead(lsn) OVER w AS to_lsn, lead(lsn) OVER w IS NULL AS is_current, after_json, origin
FROM kept WINDOW w AS (PARTITION BY id ORDER BY lsn) QUALIFY op <> 'd'"""

NET_CHANGES_PER_DAY = f"""
WITH {TIMED_CHANGES}, {_DATED},
    days AS (
        SELECT change_day, id, arg_min(op, place) AS first_op, max(place) AS place, count(*) AS change_count
        FROM dated GROUP BY ALL)
SELECT change_day, id, CASE WHEN op = 'd' THEN 'd' WHEN first_op = 'c' THEN 'c' ELSE 'u' END AS net_op, lsn,
    CASE WHEN op <> 'd' THEN after_json END AS after_json, change_count
FROM days JOIN changes USING (id, place) WHERE first_op <> 'c' OR op <> 'd'"""

LOG_REPLAY_WITH_TRUNCATES = f"""
WITH stores AS (
        SELECT DISTINCT {TABLE}, new_row AS stored, lsn AS last_lsn FROM wal_changes
        WHERE change_kind IN ('insert', 'update') AND new_row.id IS NOT NULL
        UNION ALL SELECT 'sales', 'public', 'customers', exported, NULL FROM customers_new exported),
    endings AS (
        SELECT {TABLE}, old_row.id AS id, lsn FROM wal_changes WHERE change_kind IN ('update', 'delete')
        UNION ALL SELECT {TABLE}, new_row.id, lsn FROM wal_changes WHERE change_kind IN ('insert', 'update')),
    last_endings AS (SELECT {TABLE}, id, max(lsn) AS ended FROM endings GROUP BY ALL),
    truncates AS (SELECT {TABLE}, max(lsn) AS emptied FROM wal_changes WHERE change_kind = 'truncate' GROUP BY ALL)
SELECT {TABLE}, id, stored.full_name, stored.email, stored.status, stored.balance_cents, last_lsn
FROM (SELECT *, stored.id AS id FROM stores) LEFT JOIN last_endings USING ({TABLE}, id)
    LEFT JOIN truncates USING ({TABLE})
WHERE (ended IS NULL OR ended <= last_lsn) AND (emptied IS NULL OR emptied < last_lsn)"""

FIELD_LEVEL_CHANGES = f"""
WITH {HISTORY},
    updates AS (
        SELECT DISTINCT id, lsn, before_doc, after_doc FROM history
        WHERE op = 'u' AND {IS_CHANGE} AND {kind("before_doc")} = 'OBJECT' AND {kind("after_doc")} = 'OBJECT'),
    members AS (SELECT *, unnest(list_intersect(json_keys(before_doc), json_keys(after_doc))) AS field_name
        FROM updates),
    pointed AS (SELECT *, '/' || replace(replace(field_name, '~', '~0'), '/', '~1') AS pointer FROM members),
    compared AS (SELECT id, lsn, field_name, before_doc->>pointer AS old_value, after_doc->>pointer AS new_value
        FROM pointed)
SELECT * FROM compared
WHERE old_value IS DISTINCT FROM new_value AND NOT list_contains([old_value, new_value], '__unavailable_value')"""

UNAVAILABLE_NOTES_FILL = f"""
WITH {CHANGES},
    noted AS (SELECT *, {text("after_doc", "notes")} AS notes FROM changes),
    marked AS (SELECT *, op <> 'd' AND notes IS NOT DISTINCT FROM '__unavailable_value' AS is_gap FROM noted),
    gaps AS (SELECT id, lsn, min(place) AS place FROM marked WHERE is_gap GROUP BY ALL)
SELECT gaps.id, gaps.lsn, coalesce(earlier.op <> 'd', false) AS resolved,
    CASE WHEN earlier.op <> 'd' THEN earlier.notes END AS notes,
    CASE WHEN earlier.op <> 'd' THEN earlier.lsn END AS source_lsn
FROM gaps ASOF LEFT JOIN (SELECT * FROM marked WHERE NOT is_gap) earlier
    ON gaps.id = earlier.id AND gaps.place > earlier.place"""

DELETED_ROWS_RECOVERY = f"""
WITH {HISTORY},
    stores AS (SELECT * FROM history WHERE {IS_CHANGE} AND op <> 'd'),
    deletes AS (
        SELECT id, lsn, max(before_json) FILTER (len([k FOR k IN json_keys(before_doc) IF k <> 'id']) > 0) AS event_json
        FROM history WHERE {IS_CHANGE} AND op = 'd' GROUP BY id, lsn),
    found AS (
        SELECT *, EXISTS (SELECT 1 FROM stores WHERE stores.id = deletes.id AND stores.lsn > deletes.lsn) AS came_back,
            (SELECT after_json FROM stores WHERE stores.id = deletes.id AND stores.lsn < deletes.lsn
                AND after_json IS NOT NULL ORDER BY stores.lsn DESC, after_json DESC LIMIT 1) AS history_json
        FROM deletes)
SELECT id, lsn AS delete_lsn, coalesce(event_json, history_json) AS row_json,
    CASE WHEN event_json IS NOT NULL THEN 'event' WHEN history_json IS NOT NULL
        THEN 'history' ELSE 'none' END AS recovered_from,
    came_back
FROM found"""

STATUS_TRANSITIONS = f"""
WITH {TIMED_CHANGES},
    states AS (
        SELECT *, CASE WHEN op = 'd'
            THEN '(deleted)' ELSE coalesce({text("after_doc", "status")}, '(none)') END AS state
        FROM changes),
    stays AS (SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY place)),
    moves AS (
        SELECT id, state AS from_state, lead(state) OVER w AS to_state,
            lead(commit_ms::HUGEINT) OVER w - commit_ms AS stay
        FROM stays WINDOW w AS (PARTITION BY id ORDER BY place))
SELECT from_state, to_state, count(*) AS transitions, count(DISTINCT id) AS customers, avg(stay) AS mean_stay_ms
FROM moves WHERE to_state IS NOT NULL GROUP BY ALL"""

ORDERS_WITH_CUSTOMER_AS_OF = f"""
WITH {EVENTS},
    placed AS (
        SELECT id AS order_id, lsn AS order_lsn, {integer("after_json", "customer_id")} AS customer_id,
            {integer("after_json", "total_cents")} AS total_cents
        FROM events WHERE {ON_ORDERS} AND {IS_CHANGE} AND op = 'c'
        QUALIFY row_number() OVER (PARTITION BY id ORDER BY lsn, partition_no, log_offset) = 1),
    edits AS (
        SELECT id, lsn, op, {text_columns("after_json", "segment", "status")} FROM events WHERE {ON_CUSTOMERS} AND {IS_CHANGE}
        QUALIFY row_number() OVER (PARTITION BY id, lsn ORDER BY partition_no DESC, log_offset DESC) = 1)
SELECT placed.*,
    CASE WHEN op = 'd' THEN 'deleted' WHEN op IS NOT NULL THEN 'log'
        WHEN exported.id IS NOT NULL THEN 'export' ELSE 'none' END AS found_in,
    CASE WHEN op IS NULL THEN exported.segment WHEN op <> 'd' THEN edits.segment END AS customer_segment,
    CASE WHEN op IS NULL THEN exported.status WHEN op <> 'd' THEN edits.status END AS customer_status
FROM placed ASOF LEFT JOIN edits ON customer_id = edits.id AND order_lsn > edits.lsn
    LEFT JOIN customers_old exported ON customer_id = exported.id"""

_MILESTONES = ", ".join(
    f"min(committed_at) FILTER (status = '{status}') AS {status}_at"
    for status in ("placed", "paid", "shipped", "cancelled")
)

ORDER_LIFECYCLE_FACTS = f"""
WITH {EVENTS},
    steps AS (
        SELECT id AS order_id, op, {integer("after_json", "customer_id")} AS customer_id,
            {integer("after_json", "total_cents")} AS total_cents, {text_columns("after_json", "status")},
            CASE WHEN {in_range("commit_ms")} THEN {moment("commit_ms")} END AS committed_at,
            row_number() OVER (PARTITION BY id ORDER BY lsn, partition_no, log_offset) AS place
        FROM events WHERE {ON_ORDERS} AND {IS_CHANGE}),
    stored AS (
        SELECT order_id, customer_id, total_cents, status FROM steps WHERE op <> 'd'
        QUALIFY place = max(place) OVER (PARTITION BY order_id)),
    reached AS (SELECT order_id, arg_max(op, place) = 'd' AS is_deleted, {_MILESTONES} FROM steps GROUP BY ALL)
SELECT * FROM stored RIGHT JOIN reached USING (order_id)"""

WAREHOUSE_SALES_BUILD = f"""
WITH {SALES}
SELECT {day("first_ms")} AS order_day, orders.status AS order_status, segment, country, count(*) AS order_count,
    count(DISTINCT customer_id) AS buyers, CAST(sum(coalesce(total_cents, 0)) AS DECIMAL(38, 0)) AS total_cents
FROM existing_orders orders LEFT JOIN existing_customers customers ON customers.id = customer_id GROUP BY ALL"""

_PLACEHOLDER = """'"notes":"__unavailable_value"'"""


def _states(changes_sql: str) -> str:
    """Build SQL that adds `state` to each change: the row's latest non-empty image, with notes forward-filled."""
    notes_expr = normalize_json_escapes("after_doc->'notes'")
    return f"""
    SELECT id, lsn, op, place, coalesce(replace(image, {_PLACEHOLDER}, '"notes":' || notes), image) AS state
    FROM (
        SELECT *, arg_max(after_json, place) FILTER (op <> 'd' AND len(json_keys(after_doc)) > 0) OVER life AS image,
            arg_max({notes_expr}, place) FILTER (op <> 'd' AND {notes_expr} <> '"__unavailable_value"') OVER life AS notes
        FROM (SELECT *, count(*) FILTER (op = 'd') OVER (PARTITION BY id ORDER BY place) AS deaths FROM ({changes_sql}))
        WINDOW life AS (PARTITION BY id, deaths ORDER BY place))"""


def _is_complete_image(image_expr: str) -> str:
    return f"coalesce(NOT contains({image_expr}, {_PLACEHOLDER}), false)"


NORMALIZED_CHANGELOG = f"""
WITH {CHANGES},
    kept AS ({_states("FROM changes QUALIFY place = max(place) OVER (PARTITION BY id, lsn)")}),
    compared AS (
        SELECT id, lsn, op <> 'd' AS alive, state, lag(op <> 'd', 1, false) OVER w AS was_alive,
            lag(state) OVER w AS previous
        FROM kept WINDOW w AS (PARTITION BY id ORDER BY lsn))
SELECT id, lsn, CASE WHEN NOT alive THEN 'd' WHEN was_alive THEN 'u' ELSE 'c' END AS op,
    previous AS before_json, state AS after_json,
    (NOT was_alive OR {_is_complete_image("previous")}) AND (NOT alive OR {_is_complete_image("state")}) AS complete
FROM compared WHERE alive <> was_alive OR (alive AND state IS DISTINCT FROM previous)"""

_LATEST_NOT_DELETED = "QUALIFY place = max(place) OVER (PARTITION BY id) AND op <> 'd'"

CUSTOMERS_ROLLBACK_CHANGES = f"""
WITH {TIMED_CHANGES},
    present AS ({_states("FROM changes")} {_LATEST_NOT_DELETED}),
    past AS ({_states("FROM changes WHERE commit_ms <= epoch_ms(TIMESTAMP '2025-03-10')")} {_LATEST_NOT_DELETED})
SELECT id, CASE WHEN past.lsn IS NULL THEN 'd' WHEN present.lsn IS NULL THEN 'c' ELSE 'u' END AS op,
    present.state AS before_json, past.state AS after_json, past.lsn IS NULL OR {_is_complete_image("past.state")} AS restorable
FROM present FULL JOIN past USING (id)
WHERE past.lsn IS NULL OR present.lsn IS NULL OR present.state IS DISTINCT FROM past.state"""

REPLICA_REPAIR_EVENTS = f"""
WITH drift AS MATERIALIZED ({REPLICA_RECONCILIATION}), {HISTORY},
    later AS (
        SELECT id, min(lsn) AS next_lsn FROM drift JOIN history USING (id)
        WHERE {IS_CHANGE} AND (last_lsn IS NULL OR lsn > last_lsn) GROUP BY id),
    drifted AS (SELECT * FROM (SELECT id FROM drift) LEFT JOIN customers_old USING (id)),
    images AS (SELECT id, {normalize_json_escapes(image("drifted"))} AS row_json FROM drifted)
SELECT id, CASE WHEN problem = 'extra' THEN row_json END AS before_json,
    CASE WHEN problem <> 'extra' THEN row_json END AS after_json,
    CAST(json_object('db', 'sales', 'schema', 'public', 'table', 'customers',
        'lsn', least(coalesce(last_lsn + 1, 0), next_lsn - 1), 'ts_ms', 1742083199999) AS VARCHAR) AS source_json,
    CASE problem WHEN 'missing' THEN 'c' WHEN 'extra' THEN 'd' ELSE 'u' END AS op,
    epoch_ms(TIMESTAMP '2025-03-15 23:59:59.999') AS ts_ms, ts_ms * 1000 AS ts_us, ts_us * 1000 AS ts_ns
FROM drift JOIN images USING (id) LEFT JOIN later USING (id)"""

KEY_CHANGE_LINEAGE = f"""
WITH RECURSIVE {HISTORY},
    key_changes AS (
        SELECT lsn, min(id) FILTER (op = 'd') AS old_id, min(id) FILTER (op = 'c') AS new_id
        FROM history WHERE {IS_CHANGE} GROUP BY lsn
        HAVING count(DISTINCT id) FILTER (op = 'd') = 1 AND count(DISTINCT id) FILTER (op = 'c') = 1
            AND old_id <> new_id),
    linked AS MATERIALIZED (
        SELECT *, (SELECT min(later.lsn) FROM key_changes later
            WHERE later.old_id = k.new_id AND later.lsn > k.lsn) AS successor
        FROM key_changes k),
    walk AS (
        SELECT lsn, old_id, new_id, new_id AS final_id, 1::BIGINT AS hops, successor FROM linked
        UNION ALL
        SELECT walk.lsn, walk.old_id, walk.new_id, linked.new_id, hops + 1, linked.successor
        FROM walk JOIN linked ON linked.lsn = walk.successor)
SELECT * EXCLUDE (successor) FROM walk WHERE successor IS NULL"""

CUSTOMER_IDENTITY_GROUPS = f"""
WITH RECURSIVE {HISTORY},
    nodes AS (SELECT DISTINCT id AS node FROM history WHERE id IS NOT NULL),
    uses AS (
        SELECT DISTINCT id, translate(trim({text("after_doc", "email")}, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS address
        FROM history WHERE id IS NOT NULL),
    personal AS (SELECT * FROM uses WHERE contains(address, '@') QUALIFY count(*) OVER (PARTITION BY address) <= 20),
    links AS (SELECT one.id AS a, other.id AS b FROM personal one JOIN personal other USING (address)),
    {COMPONENTS}
SELECT node AS id, label AS group_id, count(*) OVER (PARTITION BY label) AS group_size FROM labels"""
