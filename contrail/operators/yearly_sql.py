"""Reference SQL (DuckDB) for the yearly extract jobs; see ``sql_common``."""

from contrail.operators.sql_common import MEASURES_SQL, SILVER_CTE, pct, r2
from contrail.schemas import YEARLY_FIELDS, YEARLY_MEASURES

_NUM = r"^\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*$"


def _typed(c: str) -> str:
    if c in YEARLY_MEASURES:
        return (
            f"CASE WHEN regexp_matches({c}, '{_NUM}') "
            f"THEN TRY_CAST(regexp_replace({c}, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS {c}"
        )
    return c


_TYPED_COLS = [c for c in YEARLY_FIELDS if c != "UNNAMED_27"]
TYPED_CTE = "typed AS (SELECT " + ", ".join(_typed(c) for c in _TYPED_COLS) + " FROM yearly_flights)"
CLEAN_CTE = (
    "clean AS (SELECT ORIGIN, DEST, DEP_DELAY, ARR_DELAY, DISTANCE, CARRIER_DELAY, WEATHER_DELAY, NAS_DELAY, "
    "SECURITY_DELAY, LATE_AIRCRAFT_DELAY, CASE WHEN DEP_DELAY < 15 THEN 'ON_TIME' WHEN DEP_DELAY < 60 "
    "THEN 'MINOR_DELAY' WHEN DEP_DELAY < 180 THEN 'MAJOR_DELAY' ELSE 'CRITICAL_DELAY' END AS delay_category "
    "FROM typed WHERE DEP_DELAY BETWEEN -30 AND 1800)"
)

YEARLY_TYPED_SQL = f"WITH {TYPED_CTE} SELECT * FROM typed"
YEARLY_DELAY_CLEANING_SQL = f"WITH {TYPED_CTE}, {CLEAN_CTE} SELECT * FROM clean"
YEARLY_NULL_PROFILE_SQL = f"WITH {TYPED_CTE} " + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count FROM typed" for c in _TYPED_COLS
)
DELAY_SEVERITY_DISTRIBUTION_SQL = (
    f"WITH {TYPED_CTE}, {CLEAN_CTE}, tot AS (SELECT count(*) AS n FROM clean) "
    "SELECT delay_category, count(*) AS flights, " + pct("count(*)", "any_value(n)")
    + " AS share_pct FROM clean, tot GROUP BY delay_category"
)
PROPAGATION_BY_ORIGIN_SQL = (
    f"WITH {TYPED_CTE}, {CLEAN_CTE} SELECT ORIGIN, avg(LATE_AIRCRAFT_DELAY) AS avg_propagation_delay, "
    "count(*) AS flights FROM clean WHERE LATE_AIRCRAFT_DELAY IS NOT NULL GROUP BY ORIGIN"
)
TOP_PROPAGATION_AIRPORTS_SQL = (
    f"WITH {TYPED_CTE}, {CLEAN_CTE}, o AS (SELECT ORIGIN, avg(LATE_AIRCRAFT_DELAY) AS avg_propagation_delay "
    "FROM clean WHERE LATE_AIRCRAFT_DELAY IS NOT NULL GROUP BY ORIGIN) "
    "SELECT CAST(row_number() OVER (ORDER BY avg_propagation_delay DESC, ORIGIN ASC NULLS LAST) AS INTEGER) AS rank, "
    "ORIGIN, avg_propagation_delay FROM o ORDER BY rank LIMIT 20"
)
PROPAGATION_RATE_SQL = (
    f"WITH {TYPED_CTE}, {CLEAN_CTE} SELECT count(*) AS total_flights, "
    "count(*) FILTER (WHERE LATE_AIRCRAFT_DELAY > 0) AS propagated_flights, "
    + pct("count(*) FILTER (WHERE LATE_AIRCRAFT_DELAY > 0)", "count(*)")
    + " AS propagation_rate_pct FROM clean"
)
CARRIER_CAUSE_MIX_SQL = (
    f"WITH {TYPED_CTE} SELECT OP_CARRIER, count(*) AS flights, count(*) FILTER (WHERE ARR_DELAY >= 15) "
    "AS delayed_flights, sum(coalesce(CARRIER_DELAY, 0)) AS carrier_minutes, "
    "sum(coalesce(WEATHER_DELAY, 0)) AS weather_minutes, sum(coalesce(NAS_DELAY, 0)) AS nas_minutes, "
    "sum(coalesce(SECURITY_DELAY, 0)) AS security_minutes, "
    "sum(coalesce(LATE_AIRCRAFT_DELAY, 0)) AS late_aircraft_minutes FROM typed GROUP BY OP_CARRIER"
)

_MEASURE_TEXT = ("DEP_DELAY", "ARR_DELAY", "CANCELLED", "DIVERTED")
ROUTE_YEAR_CHANGE_SQL = (
    f"WITH {SILVER_CTE}, lines AS (SELECT DISTINCT * FROM yearly_flights), "
    "old AS (SELECT ORIGIN, DEST, " + ", ".join(
        f"CASE WHEN regexp_matches({c}, '{_NUM}') THEN TRY_CAST(trim({c}) AS DOUBLE) END AS {c}" for c in _MEASURE_TEXT)
    + f" FROM lines), b AS (SELECT ORIGIN, DEST, {MEASURES_SQL} FROM old WHERE ORIGIN IS NOT NULL AND DEST IS NOT NULL "
    f"GROUP BY ALL), a AS (SELECT ORIGIN_AIRPORT_CODE AS ORIGIN, DEST_AIRPORT_CODE AS DEST, {MEASURES_SQL} FROM silver "
    "WHERE ORIGIN_AIRPORT_CODE IS NOT NULL AND DEST_AIRPORT_CODE IS NOT NULL GROUP BY 1, 2), "
    "c AS (SELECT ORIGIN, DEST, coalesce(b.TOTAL_FLIGHTS, 0) AS flights_before, coalesce(a.TOTAL_FLIGHTS, 0) AS flights_after, "
    "b.DELAY_PERCENTAGE AS delay_pct_before, a.DELAY_PERCENTAGE AS delay_pct_after, "
    + r2("a.DELAY_PERCENTAGE - b.DELAY_PERCENTAGE") + " AS delay_pct_change FROM b FULL JOIN a USING (ORIGIN, DEST)) "
    "SELECT *, CASE WHEN flights_before = 0 THEN 'OPENED' WHEN flights_after = 0 THEN 'CLOSED' "
    "WHEN delay_pct_change > 0 THEN 'WORSE' WHEN delay_pct_change < 0 THEN 'BETTER' ELSE 'SAME' END AS status FROM c"
)
