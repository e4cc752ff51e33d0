"""Reference SQL (DuckDB) for message decoding, rejections and the running stream views.

JSON text is checked after writing bare ``NaN`` numbers as ``null``, which
the Spark reader accepts as a number and the jobs turn into NULL anyway.
"""

from contrail.operators.sql_common import MEASURES_SQL, SILVER_CTE
from contrail.schemas import FLIGHT_FIELDS

_TEXT = "regexp_replace(decode(value), ':\\s*NaN', ': null', 'g')"
_KIND = f"CASE WHEN value IS NULL THEN NULL WHEN json_valid({_TEXT}) THEN json_type({_TEXT}) END"
_COUNT = (
    f"CASE WHEN {_KIND} = 'ARRAY' THEN json_array_length({_TEXT}) WHEN {_KIND} = 'OBJECT' THEN 1 ELSE 0 END"
)
_REASON = (
    f"CASE WHEN value IS NULL THEN 'NULL_VALUE' WHEN coalesce({_KIND}, '') NOT IN ('ARRAY', 'OBJECT') "
    f"THEN 'MALFORMED' WHEN {_KIND} = 'ARRAY' AND json_array_length({_TEXT}) = 0 THEN 'EMPTY' END"
)

INGEST_REJECTED_MESSAGES_SQL = (
    f"SELECT partition, \"offset\", timestamp, reason FROM (SELECT *, {_REASON} AS reason FROM flight_messages) "
    "WHERE reason IS NOT NULL"
)

INGEST_RUN_TOTALS_SQL = (
    f"SELECT count(*) AS messages, count({_REASON}) AS rejected_messages, "
    f"count(*) - count({_REASON}) AS nonempty_messages, CAST(sum({_COUNT}) AS BIGINT) AS flights FROM flight_messages"
)

SEND_RECONCILIATION_SQL = (
    f"WITH m AS (SELECT partition, \"offset\", CAST({_COUNT} AS BIGINT) AS rows_decoded FROM flight_messages) "
    "SELECT s.batch_id, coalesce(s.partition, m.partition) AS partition, coalesce(s.\"offset\", m.\"offset\") AS "
    "\"offset\", s.rows_sent, m.rows_decoded, CASE WHEN s.batch_id IS NULL THEN 'UNLOGGED' "
    "WHEN s.status = 'FAILED' THEN 'FAILED' WHEN m.partition IS NULL THEN 'MISSING' "
    "WHEN s.rows_sent = m.rows_decoded THEN 'MATCH' ELSE 'MISMATCH' END AS status "
    "FROM producer_sends s FULL OUTER JOIN m ON s.partition = m.partition AND s.\"offset\" = m.\"offset\""
)

# Decoded flights: one row per array element (a single object counts as a one-element array);
# a field of the wrong JSON type is NULL.
_TEXT_FIELDS = ("FL_DATE", "AIRLINE", "AIRLINE_DOT", "AIRLINE_CODE", "ORIGIN", "ORIGIN_CITY", "DEST", "DEST_CITY",
                "CANCELLATION_CODE")


def _field(name: str) -> str:
    path = f"'$.\"{name}\"'"
    if name in _TEXT_FIELDS:
        return f"CASE WHEN json_type(e, {path}) = 'VARCHAR' THEN json_extract_string(e, {path}) END AS {name}"
    return (f"CASE WHEN json_type(e, {path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT') "
            f"THEN CAST(json_extract(e, {path}) AS DOUBLE) END AS {name}")


def _fields() -> list[str]:
    return list(FLIGHT_FIELDS)


DECODED_CTE = (
    f"msgs AS (SELECT partition, \"offset\", timestamp, value, {_TEXT} AS t FROM flight_messages), "
    "elems AS (SELECT partition, \"offset\", timestamp, value, e FROM msgs, unnest(CASE "
    "WHEN t IS NULL OR NOT json_valid(t) THEN CAST([] AS JSON[]) "
    "WHEN json_type(t) = 'ARRAY' THEN json_extract(t, '$[*]') "
    "WHEN json_type(t) = 'OBJECT' THEN [CAST(t AS JSON)] ELSE CAST([] AS JSON[]) END) AS u(e)), "
    "flights AS (SELECT partition, \"offset\", timestamp, value, "
    + ", ".join(_field(f) for f in _fields()) + " FROM elems)"
)

STREAM_FLIGHT_INGEST_SQL = f"WITH {DECODED_CTE} SELECT {', '.join(_fields())} FROM flights"

STREAM_ORIGIN_RUNNING_DELAY_SQL = (
    f"WITH {DECODED_CTE} SELECT ORIGIN, count(*) AS flights, count(*) FILTER (WHERE DEP_DELAY >= 15) "
    "AS delayed_flights, avg(DEP_DELAY) AS avg_dep_delay FROM flights GROUP BY ORIGIN"
)

_FL_DATE = ("CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
            "THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) END")
STREAM_LATE_FLIGHTS_SQL = (
    f"WITH {DECODED_CTE}, dated AS (SELECT partition, \"offset\", {_FL_DATE} AS FL_DATE, AIRLINE_CODE, FL_NUMBER, "
    "ORIGIN, CAST(CAST(timezone('UTC', timestamp) AS DATE) - "
    f"{_FL_DATE} AS INTEGER) AS lag_days FROM flights) SELECT * FROM dated WHERE lag_days > 2"
)

STREAM_HOURLY_FLOW_SQL = (
    f"WITH {DECODED_CTE}, per AS (SELECT m.partition, m.\"offset\", any_value(m.timestamp) AS ts, count(f.\"offset\") "
    "AS n, sum(f.DEP_DELAY) AS s, count(f.DEP_DELAY) AS k FROM msgs m LEFT JOIN flights f "
    "ON f.partition = m.partition AND f.\"offset\" = m.\"offset\" GROUP BY m.partition, m.\"offset\") "
    "SELECT date_trunc('hour', timezone('UTC', ts)) AS window_start, "
    "date_trunc('hour', timezone('UTC', ts)) + INTERVAL 1 HOUR AS window_end, count(*) AS messages, "
    "CAST(sum(n) AS BIGINT) AS flights, CASE WHEN sum(k) > 0 THEN sum(s) / sum(k) END AS avg_dep_delay "
    "FROM per GROUP BY 1, 2"
)

_DEDUP_COLS = ("FL_DATE", "AIRLINE_CODE", "FL_NUMBER", "ORIGIN", "DEST", "CRS_DEP_TIME", "DEP_DELAY", "ARR_DELAY",
               "CANCELLED", "DIVERTED", "DISTANCE")
STREAM_RESENT_DEDUP_SQL = (
    f"WITH {DECODED_CTE}, firsts AS (SELECT partition, \"offset\" FROM flight_messages WHERE value IS NOT NULL "
    "QUALIFY row_number() OVER (PARTITION BY value ORDER BY timestamp, partition, \"offset\") = 1) "
    f"SELECT {', '.join('f.' + c for c in _DEDUP_COLS)} FROM flights f JOIN firsts USING (partition, \"offset\")"
)

_KINDS = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
_LANDING_FIELDS = "(SELECT unnest([" + ", ".join(f"'{f}'" for f in FLIGHT_FIELDS) + "]) AS field)"
_IS_TEXT = "field IN (" + ", ".join(f"'{f}'" for f in _TEXT_FIELDS) + ")"

INGEST_FIELD_AUDIT_SQL = (
    f"WITH {DECODED_CTE}, objects AS (SELECT row_number() OVER () AS id, e FROM elems WHERE json_type(e) = 'OBJECT'), "
    "held AS (SELECT DISTINCT id, field, json_type(e, '$.\"' || field || '\"') AS kind "
    "FROM (SELECT id, e, unnest(json_keys(e)) AS field FROM objects)), "
    f"fields AS (SELECT field, TRUE AS expected FROM {_LANDING_FIELDS} UNION SELECT field, "
    f"field IN (SELECT field FROM {_LANDING_FIELDS}) FROM held) "
    "SELECT field, expected, count(id) AS present, (SELECT count(*) FROM objects) - count(id) AS missing, "
    "count(*) FILTER (WHERE kind = 'NULL') AS null_values, count(*) FILTER (WHERE expected AND kind <> 'NULL' AND "
    f"CASE WHEN {_IS_TEXT} THEN kind <> 'VARCHAR' ELSE kind NOT IN {_KINDS} END) AS wrong_type "
    "FROM fields LEFT JOIN held USING (field) GROUP BY ALL"
)

DAILY_REFRESH_FROM_STREAM_SQL = (
    f"WITH {DECODED_CTE}, all_flights AS (SELECT * FROM flight_landing UNION ALL BY NAME SELECT "
    f"{', '.join(FLIGHT_FIELDS)} FROM flights), {SILVER_CTE.replace('FROM flight_landing', 'FROM all_flights')} "
    f"SELECT FL_DATE, AIRLINE_CODE, {MEASURES_SQL} FROM silver GROUP BY FL_DATE, AIRLINE_CODE"
)

STREAM_SEND_GAPS_SQL = (
    "SELECT batch_id, timezone('UTC', sent_at) AS sent_at, status, rows_sent, partition, \"offset\" FROM producer_sends s WHERE NOT EXISTS "
    "(SELECT 1 FROM flight_messages m WHERE m.partition = s.partition AND m.\"offset\" = s.\"offset\" "
    "AND m.timestamp BETWEEN s.sent_at - INTERVAL 10 MINUTE AND s.sent_at + INTERVAL 10 MINUTE)"
)

STREAM_LATEST_FLIGHT_SQL = (
    "WITH msgs AS (SELECT partition, \"offset\", timestamp, " + f"{_TEXT} AS t FROM flight_messages), "
    "lists AS (SELECT partition, \"offset\", timestamp, CASE WHEN t IS NULL OR NOT json_valid(t) THEN CAST([] AS JSON[]) "
    "WHEN json_type(t) = 'ARRAY' THEN json_extract(t, '$[*]') WHEN json_type(t) = 'OBJECT' THEN [CAST(t AS JSON)] "
    "ELSE CAST([] AS JSON[]) END AS l FROM msgs), "
    "elems AS (SELECT partition, \"offset\", timestamp, unnest(l) AS e, generate_subscripts(l, 1) AS place FROM lists), "
    "flights AS (SELECT partition, \"offset\", timestamp, place, " + ", ".join(_field(f) for f in FLIGHT_FIELDS) + " FROM elems), "
    f"dated AS (SELECT * REPLACE ({_FL_DATE} AS FL_DATE) FROM flights) "
    "SELECT FL_DATE, AIRLINE_CODE, FL_NUMBER, ORIGIN, CRS_DEP_TIME, count(*) OVER w AS versions, timezone('UTC', timestamp) AS last_seen, "
    "DEP_DELAY, ARR_DELAY, CANCELLED FROM dated WHERE CAST(timezone('UTC', timestamp) AS DATE) - FL_DATE <= 2 "
    "WINDOW w AS (PARTITION BY FL_DATE, AIRLINE_CODE, FL_NUMBER, ORIGIN, CRS_DEP_TIME) QUALIFY row_number() OVER "
    "(PARTITION BY FL_DATE, AIRLINE_CODE, FL_NUMBER, ORIGIN, CRS_DEP_TIME ORDER BY timestamp DESC, partition DESC, \"offset\" DESC, place DESC) = 1"
)

# A burst begins where no late departure came in the hour before.
STREAM_DELAY_BURSTS_SQL = (
    STREAM_RESENT_DEDUP_SQL.replace(" SELECT f.FL_DATE", ", firsts_only AS (SELECT f.FL_DATE", 1) + "), "
    f"late AS (SELECT ORIGIN, DEP_DELAY, CAST({_FL_DATE} AS TIMESTAMP) + to_microseconds(CAST((floor(CRS_DEP_TIME / 100) * 60 "
    "+ CRS_DEP_TIME % 100 + DEP_DELAY) * 60000000 AS BIGINT)) AS left_at FROM firsts_only WHERE DEP_DELAY >= 15 AND ORIGIN IS NOT NULL), "
    "marked AS (SELECT *, coalesce(left_at - lag(left_at) OVER (PARTITION BY ORIGIN ORDER BY left_at) >= INTERVAL 1 HOUR, TRUE) AS opens FROM late WHERE left_at IS NOT NULL), "
    "numbered AS (SELECT *, count_if(opens) OVER (PARTITION BY ORIGIN ORDER BY left_at ROWS UNBOUNDED PRECEDING) AS burst FROM marked) "
    "SELECT ORIGIN, min(left_at) AS burst_start, max(left_at) AS burst_end, count(*) AS flights, sum(DEP_DELAY) AS total_dep_delay FROM numbered GROUP BY ORIGIN, burst"
)


def _plain(field: str) -> str:
    """A field with NaN as NULL and -0 as 0."""
    return field if field in _TEXT_FIELDS else f"CASE WHEN NOT isnan({field}) THEN {field} + 0.0 END AS {field}"


LANDED_STREAM_DIFFERENCE_SQL = (
    f"WITH {DECODED_CTE}, both_sides AS (SELECT {', '.join(map(_plain, FLIGHT_FIELDS))}, 1 AS landed, 0 AS streamed FROM flight_landing "
    f"UNION ALL SELECT {', '.join(map(_plain, FLIGHT_FIELDS))}, 0, 1 FROM flights) "
    f"SELECT {', '.join(FLIGHT_FIELDS)}, CAST(sum(landed) AS BIGINT) AS landed_copies, CAST(sum(streamed) AS BIGINT) AS streamed_copies "
    f"FROM both_sides GROUP BY {', '.join(FLIGHT_FIELDS)} HAVING sum(landed) <> sum(streamed)"
)
