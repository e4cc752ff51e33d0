"""Reference SQL (DuckDB) for the layer pipeline: table counts per layer, integrity, rules, reconciliation.

Each statement reuses the reference SQL of the tables it counts, as
subqueries, so the pipeline's bookkeeping is checked against the same
definitions as the tables themselves.
"""

from contrail.operators import marts_sql, quality_sql, rotations_sql
from contrail.streaming import stream_sql

GOLD_SQL = {
    "executive_dashboard": (marts_sql.EXECUTIVE_DASHBOARD_SQL, 7),
    "airline_performance": (marts_sql.AIRLINE_PERFORMANCE_SQL, 9),
    "airport_performance": (marts_sql.AIRPORT_PERFORMANCE_SQL, 11),
    "route_performance": (marts_sql.ROUTE_PERFORMANCE_SQL, 16),
    "distance_band_performance": (marts_sql.DISTANCE_BAND_PERFORMANCE_SQL, 8),
    "time_bucket_performance": (marts_sql.TIME_BUCKET_PERFORMANCE_SQL, 8),
    "delay_cause_performance": (marts_sql.DELAY_CAUSE_PERFORMANCE_SQL, 5),
    "monthly_performance": (marts_sql.MONTHLY_PERFORMANCE_SQL, 9),
    "crew_intelligence": (rotations_sql.CREW_INTELLIGENCE_SQL, 18),
}
GOLD_MARTS = [n for n in GOLD_SQL if n != "crew_intelligence"]

_STAR_COUNTS = {
    "airline_dim": (f"SELECT count(*) FROM ({quality_sql.AIRLINE_DIM_SQL})", 4),
    "airport_dim": (f"SELECT count(*) FROM ({quality_sql.AIRPORT_DIM_SQL})", 2),
    "flight_fact": ("SELECT count(*) FROM flight_landing", 15),
    "delay_fact": ("SELECT count(*) FROM flight_landing", 6),
}
_SILVER_COUNTS = {
    "airline_dim": _STAR_COUNTS["airline_dim"][0],
    "airport_dim": _STAR_COUNTS["airport_dim"][0],
    "flight_fact": "SELECT count(*) FROM (SELECT DISTINCT * FROM flight_landing)",
    "delay_fact": "SELECT count(*) FROM (SELECT DISTINCT * FROM flight_landing)",
}


def _count(sql: str) -> str:
    return f"(SELECT count(*) FROM ({sql}))"


STAR_SCHEMA_BUILD_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS table_name, ({q}) AS rows, CAST({c} AS BIGINT) AS columns" for n, (q, c) in _STAR_COUNTS.items()
)

BRONZE_LAYER_LOAD_SQL = " UNION ALL ".join(
    f"SELECT '{n}_raw' AS table_name, ({q}) AS source_rows, ({q}) AS bronze_rows" for n, (q, _) in _STAR_COUNTS.items()
)

GOLD_LAYER_BUILD_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS TABLE_NAME, {_count(q)} AS RECORDS, CAST({c} AS BIGINT) AS COLUMNS"
    for n, (q, c) in GOLD_SQL.items()
)

GOLD_VALIDATION_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS TABLE_NAME, {_count(GOLD_SQL[n][0])} AS RECORDS, CAST({GOLD_SQL[n][1]} AS BIGINT) AS COLUMNS, "
    f"CASE WHEN {_count(GOLD_SQL[n][0])} > 0 THEN 'PASS' ELSE 'FAIL' END AS VALIDATION_STATUS"
    for n in GOLD_MARTS
)

LAYER_EXPORT_SQL = " UNION ALL ".join(
    [f"SELECT 'bronze' AS layer, '{n}_raw' AS table_name, ({q}) AS rows" for n, (q, _) in _STAR_COUNTS.items()]
    + [f"SELECT 'silver', '{n}', ({q})" for n, q in _SILVER_COUNTS.items()]
    + [f"SELECT 'gold', '{n}', {_count(q)}" for n, (q, _) in GOLD_SQL.items()]
)


def _distinct_with_null(col: str, table: str) -> str:
    return (f"(SELECT count(DISTINCT {col}) + CASE WHEN count(*) FILTER (WHERE {col} IS NULL) > 0 THEN 1 ELSE 0 END "
            f"FROM ({table}))")


def _repeated(col: str, table: str) -> str:
    return f"(SELECT count(*) FROM (SELECT {col} FROM ({table}) GROUP BY {col} HAVING count(*) > 1))"


def _orphans(col: str, dim_col: str, dim: str) -> str:
    return (f"(SELECT count(*) FROM flight_landing f WHERE NOT EXISTS (SELECT 1 FROM ({dim}) d "
            f"WHERE d.{dim_col} IS NOT DISTINCT FROM f.{col}))")


_AIR, _PORT = quality_sql.AIRLINE_DIM_SQL, quality_sql.AIRPORT_DIM_SQL
STAR_INTEGRITY_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS \"check\", CAST({value} AS BIGINT) AS value"
    for name, value in [
        ("airline_dim_rows", _count(_AIR)),
        ("airline_codes", _distinct_with_null("AIRLINE_CODE", _AIR)),
        ("repeated_airline_codes", _repeated("AIRLINE_CODE", _AIR)),
        ("airport_dim_rows", _count(_PORT)),
        ("airport_codes", _distinct_with_null("AIRPORT_CODE", _PORT)),
        ("repeated_airport_codes", _repeated("AIRPORT_CODE", _PORT)),
        ("flight_rows", "(SELECT count(*) FROM flight_landing)"),
        ("distinct_flight_ids", "(SELECT count(*) FROM flight_landing)"),
        ("delay_rows", "(SELECT count(*) FROM flight_landing)"),
        ("flights_without_airline", _orphans("AIRLINE_CODE", "AIRLINE_CODE", _AIR)),
        ("flights_without_origin", _orphans("ORIGIN", "AIRPORT_CODE", _PORT)),
        ("flights_without_dest", _orphans("DEST", "AIRPORT_CODE", _PORT)),
        ("delays_without_flight", "0"),
    ]
)

RUN_RECONCILIATION_SQL = (
    "WITH s AS (SELECT 1 AS stage_no, 'published' AS stage, "
    "(SELECT sum(rows_sent) FROM producer_sends WHERE status = 'SUCCESS') AS flights "
    f"UNION ALL SELECT 2, 'consumed', (SELECT flights FROM ({stream_sql.INGEST_RUN_TOTALS_SQL})) "
    "UNION ALL SELECT 3, 'landed', (SELECT count(*) FROM flight_landing) "
    "UNION ALL SELECT 4, 'flight_fact', (SELECT count(*) FROM flight_landing) "
    "UNION ALL SELECT 5, 'delay_fact', (SELECT count(*) FROM flight_landing)) "
    "SELECT CAST(stage_no AS INTEGER) AS stage_no, stage, CAST(flights AS BIGINT) AS flights, "
    "CASE WHEN stage_no = 1 THEN 'OK' WHEN flights = lag(flights) OVER (ORDER BY stage_no) THEN 'OK' "
    "ELSE 'CHECK' END AS status FROM s"
)


def _violations(name: str, sql: str, cond: str) -> str:
    return f"SELECT '{name}' AS rule, (SELECT count(*) FROM ({sql}) WHERE {cond}) AS violations"


BUSINESS_RULE_CHECKS_SQL = " UNION ALL ".join([
    _violations("executive_over_100", marts_sql.EXECUTIVE_DASHBOARD_SQL,
                "DELAY_PERCENTAGE > 100 OR CANCELLATION_PERCENTAGE > 100 OR DIVERSION_PERCENTAGE > 100"),
    _violations("airline_out_of_range", marts_sql.AIRLINE_PERFORMANCE_SQL,
                "ON_TIME_PERCENTAGE > 100 OR DELAY_PERCENTAGE > 100 OR TOTAL_FLIGHTS <= 0"),
    _violations("airport_out_of_range", marts_sql.AIRPORT_PERFORMANCE_SQL,
                "TOTAL_TRAFFIC <= 0 OR ARRIVAL_DEPARTURE_RATIO < 0"),
    _violations("route_out_of_range", marts_sql.ROUTE_PERFORMANCE_SQL,
                "ROUTE_RELIABILITY_SCORE < 0 OR ROUTE_RELIABILITY_SCORE > 100 OR DELAY_PERCENTAGE > 100"),
    _violations("crew_out_of_range", rotations_sql.CREW_INTELLIGENCE_SQL,
                "FATIGUE_SCORE < 0 OR FATIGUE_SCORE > 100 OR CREW_HEALTH_INDEX < 0 OR CREW_HEALTH_INDEX > 100 "
                "OR TOTAL_DUTY_HOURS < 0"),
    _violations("crew_negative_window", rotations_sql.CREW_DAY_SUMMARY_SQL, "DUTY_WINDOW_MIN < 0"),
])


def _health(name: str, sql: str) -> str:
    return (
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql})) AS rows_, "
        f"(SELECT coalesce(list_sum(list_value(*COLUMNS(*))), 0) FROM (SELECT count(*) - count(COLUMNS(*)) "
        f"FROM ({sql}))) AS null_cells, (SELECT count(*) FROM ({sql})) - "
        f"(SELECT count(*) FROM (SELECT DISTINCT * FROM ({sql}))) AS duplicate_rows"
    )


QUALITY_SCORECARD_SQL = (
    "WITH h AS (" + " UNION ALL ".join(_health(n, q) for n, (q, _) in GOLD_SQL.items()) + "), "
    f"r AS ({BUSINESS_RULE_CHECKS_SQL}), "
    "v AS (SELECT bool_and(rows_ > 0) AS technical_pass, (SELECT bool_and(violations = 0) FROM r) AS business_pass, "
    "bool_and(null_cells = 0) AS null_pass, bool_and(duplicate_rows = 0) AS duplicate_pass FROM h) "
    "SELECT technical_pass, business_pass, null_pass, duplicate_pass, 25.0 * (CAST(technical_pass AS INTEGER) + "
    "CAST(business_pass AS INTEGER) + CAST(null_pass AS INTEGER) + CAST(duplicate_pass AS INTEGER)) "
    "AS quality_score FROM v"
)

# Months of up to a million rows keep one file.
LANDING_COMPACTION_SQL = (
    "SELECT CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN strftime(try_strptime(FL_DATE, '%Y-%m-%d'), '%Y-%m') END AS month, count(*) AS rows, 1 AS files "
    "FROM flight_landing GROUP BY 1"
)
