"""Reference SQL (DuckDB) for the performance marts; see ``sql_common``."""

from contrail.operators.sql_common import CANCELLED_SQL, DIVERTED_SQL, MEASURES_SQL, SILVER_CTE, pct, r2

EXECUTIVE_DASHBOARD_SQL = f"WITH {SILVER_CTE} SELECT {MEASURES_SQL} FROM silver"

AIRLINE_PERFORMANCE_SQL = (
    f"WITH {SILVER_CTE}, names AS (SELECT AIRLINE_CODE AS code, min(AIRLINE) AS AIRLINE "
    "FROM flight_landing GROUP BY AIRLINE_CODE), "
    f"perf AS (SELECT AIRLINE_CODE, {MEASURES_SQL} FROM silver GROUP BY AIRLINE_CODE) "
    "SELECT p.AIRLINE_CODE, n.AIRLINE, p.TOTAL_FLIGHTS, p.AVG_DEP_DELAY, p.AVG_ARR_DELAY, "
    "p.CANCELLATION_PERCENTAGE, p.DIVERSION_PERCENTAGE, p.DELAY_PERCENTAGE, p.ON_TIME_PERCENTAGE "
    "FROM perf p LEFT JOIN names n ON p.AIRLINE_CODE IS NOT DISTINCT FROM n.code"
)

DISTANCE_BAND_PERFORMANCE_SQL = (
    f"WITH {SILVER_CTE} SELECT DISTANCE_BAND, {MEASURES_SQL} FROM silver GROUP BY DISTANCE_BAND"
)

TIME_BUCKET_PERFORMANCE_SQL = (
    f"WITH {SILVER_CTE} SELECT DEPARTURE_TIME_BUCKET, {MEASURES_SQL} FROM silver GROUP BY DEPARTURE_TIME_BUCKET"
)

MONTHLY_PERFORMANCE_SQL = (
    f"WITH {SILVER_CTE} SELECT CAST(year(FL_DATE) AS INTEGER) AS YEAR, CAST(month(FL_DATE) AS INTEGER) AS MONTH, "
    f"{MEASURES_SQL} FROM silver GROUP BY 1, 2"
)

_ENDS = (
    "ends AS (SELECT ORIGIN_AIRPORT_CODE AS AIRPORT_CODE, TRUE AS is_dep, DEP_DELAY, CANCELLED, DIVERTED, "
    "ARR_DELAY FROM silver UNION ALL SELECT DEST_AIRPORT_CODE, FALSE, DEP_DELAY, CANCELLED, DIVERTED, ARR_DELAY "
    "FROM silver)"
)
_AIRPORT_AGG = (
    "agg AS (SELECT AIRPORT_CODE, count(*) FILTER (WHERE is_dep) AS TOTAL_DEPARTURES, "
    "count(*) FILTER (WHERE NOT is_dep) AS TOTAL_ARRIVALS, avg(DEP_DELAY) FILTER (WHERE is_dep) AS dep, "
    f"count(*) FILTER (WHERE is_dep AND NOT {CANCELLED_SQL} AND NOT {DIVERTED_SQL} AND ARR_DELAY >= 15) AS late, "
    f"count(*) FILTER (WHERE is_dep AND {CANCELLED_SQL}) AS canc "
    "FROM ends WHERE AIRPORT_CODE IS NOT NULL GROUP BY AIRPORT_CODE), "
    "perf AS (SELECT AIRPORT_CODE, TOTAL_DEPARTURES, TOTAL_ARRIVALS, TOTAL_DEPARTURES + TOTAL_ARRIVALS AS TOTAL_TRAFFIC, "
    + r2("dep") + " AS AVG_DEP_DELAY, "
    + pct("late", "TOTAL_DEPARTURES") + " AS DELAY_PERCENTAGE, "
    + pct("canc", "TOTAL_DEPARTURES") + " AS CANCELLATION_PERCENTAGE, "
    "CASE WHEN TOTAL_DEPARTURES = 0 THEN 0.0 ELSE " + r2("TOTAL_ARRIVALS::DOUBLE / TOTAL_DEPARTURES")
    + " END AS ARRIVAL_DEPARTURE_RATIO FROM agg)"
)


def _rank(col: str) -> str:
    return (
        f"CAST(CASE WHEN {col} IS NULL THEN 0 ELSE dense_rank() OVER (ORDER BY {col} DESC NULLS LAST) END AS INTEGER)"
    )


AIRPORT_PERFORMANCE_SQL = (
    f"WITH {SILVER_CTE}, {_ENDS}, {_AIRPORT_AGG} SELECT *, {_rank('TOTAL_TRAFFIC')} AS AIRPORT_TRAFFIC_RANK, "
    f"{_rank('AVG_DEP_DELAY')} AS AIRPORT_DELAY_RANK, {_rank('CANCELLATION_PERCENTAGE')} AS AIRPORT_CANCELLATION_RANK "
    "FROM perf"
)

HUB_CONCENTRATION_SQL = (
    f"WITH {SILVER_CTE}, {_ENDS}, {_AIRPORT_AGG}, tot AS (SELECT sum(TOTAL_TRAFFIC) AS s FROM perf) "
    "SELECT AIRPORT_CODE, TOTAL_TRAFFIC, " + pct("TOTAL_TRAFFIC", "s") + " AS traffic_share_pct, "
    + pct("sum(TOTAL_TRAFFIC) OVER (ORDER BY TOTAL_TRAFFIC DESC, AIRPORT_CODE ASC ROWS BETWEEN UNBOUNDED PRECEDING "
          "AND CURRENT ROW)", "s")
    + " AS cumulative_share_pct FROM perf, tot"
)

_ROUTES = (
    "grouped AS (SELECT ORIGIN_AIRPORT_CODE, DEST_AIRPORT_CODE, "
    f"{MEASURES_SQL}, avg(ARR_DELAY) AS a, avg(DEP_DELAY) AS d FROM silver "
    "WHERE ORIGIN_AIRPORT_CODE IS NOT NULL AND DEST_AIRPORT_CODE IS NOT NULL GROUP BY 1, 2), "
    "ranked AS (SELECT ORIGIN_AIRPORT_CODE || '-' || DEST_AIRPORT_CODE AS ROUTE_KEY, ORIGIN_AIRPORT_CODE, "
    "DEST_AIRPORT_CODE, TOTAL_FLIGHTS, AVG_DEP_DELAY, AVG_ARR_DELAY, CANCELLATION_PERCENTAGE, DIVERSION_PERCENTAGE, "
    "DELAY_PERCENTAGE, ON_TIME_PERCENTAGE, " + r2("a - d") + " AS NET_ARRIVAL_VARIANCE_MINUTES, "
    "ON_TIME_PERCENTAGE AS ROUTE_RELIABILITY_SCORE, "
    "CASE WHEN ON_TIME_PERCENTAGE >= 90 THEN 'A' WHEN ON_TIME_PERCENTAGE >= 80 THEN 'B' "
    "WHEN ON_TIME_PERCENTAGE >= 70 THEN 'C' WHEN ON_TIME_PERCENTAGE >= 60 THEN 'D' "
    "WHEN ON_TIME_PERCENTAGE IS NOT NULL THEN 'F' END AS ROUTE_RELIABILITY_GRADE, "
    f"{_rank('TOTAL_FLIGHTS')} AS ROUTE_TRAFFIC_RANK, {_rank('AVG_DEP_DELAY')} AS ROUTE_DELAY_RANK, "
    f"{_rank('CANCELLATION_PERCENTAGE')} AS ROUTE_CANCELLATION_RANK FROM grouped), "
    "routes AS (SELECT ROUTE_KEY, ORIGIN_AIRPORT_CODE, DEST_AIRPORT_CODE, TOTAL_FLIGHTS, "
    "coalesce(AVG_DEP_DELAY, 0.0) AS AVG_DEP_DELAY, coalesce(AVG_ARR_DELAY, 0.0) AS AVG_ARR_DELAY, "
    "CANCELLATION_PERCENTAGE, DIVERSION_PERCENTAGE, DELAY_PERCENTAGE, ON_TIME_PERCENTAGE, "
    "coalesce(NET_ARRIVAL_VARIANCE_MINUTES, 0.0) AS NET_ARRIVAL_VARIANCE_MINUTES, ROUTE_RELIABILITY_SCORE, "
    "ROUTE_RELIABILITY_GRADE, ROUTE_TRAFFIC_RANK, ROUTE_DELAY_RANK, ROUTE_CANCELLATION_RANK FROM ranked)"
)

ROUTE_PERFORMANCE_SQL = f"WITH {SILVER_CTE}, {_ROUTES} SELECT * FROM routes"

RELIABILITY_GRADE_COUNTS_SQL = (
    f"WITH {SILVER_CTE}, {_ROUTES} SELECT ROUTE_RELIABILITY_GRADE, count(*) AS routes FROM routes GROUP BY 1"
)

UNRELIABLE_ROUTES_SQL = (
    f"WITH {SILVER_CTE}, {_ROUTES} SELECT ROUTE_KEY, ROUTE_RELIABILITY_SCORE, ROUTE_RELIABILITY_GRADE FROM routes "
    "WHERE ROUTE_RELIABILITY_SCORE < 0 OR ROUTE_RELIABILITY_SCORE > 100"
)

_CAUSES = ("CARRIER", "WEATHER", "NAS", "SECURITY", "LATE_AIRCRAFT")
DELAY_CAUSE_PERFORMANCE_SQL = (
    f"WITH {SILVER_CTE}, per AS ("
    + " UNION ALL ".join(
        f"SELECT '{c}' AS DELAY_CAUSE, {i} AS k, count(*) FILTER (WHERE DELAY_DUE_{c} > 0) AS FLIGHTS_AFFECTED, "
        f"coalesce(sum(DELAY_DUE_{c}) FILTER (WHERE DELAY_DUE_{c} > 0), 0.0) AS TOTAL_DELAY_MINUTES FROM silver"
        for i, c in enumerate(_CAUSES)
    )
    + "), tot AS (SELECT sum(TOTAL_DELAY_MINUTES) AS s FROM per) "
    "SELECT DELAY_CAUSE, FLIGHTS_AFFECTED, TOTAL_DELAY_MINUTES, "
    + r2("CASE WHEN FLIGHTS_AFFECTED > 0 THEN TOTAL_DELAY_MINUTES / FLIGHTS_AFFECTED END")
    + " AS AVG_DELAY_MINUTES, "
    + pct("TOTAL_DELAY_MINUTES", "s")
    + " AS DELAY_SHARE_PERCENTAGE FROM per, tot"
)

DAILY_OPERATIONS_TREND_SQL = (
    f"WITH {SILVER_CTE}, daily AS (SELECT FL_DATE, count(*) AS flights, "
    f"count(*) FILTER (WHERE {CANCELLED_SQL}) AS cancelled, "
    f"count(*) FILTER (WHERE NOT {CANCELLED_SQL} AND NOT {DIVERTED_SQL} AND ARR_DELAY < 15) AS on_time "
    "FROM silver WHERE FL_DATE IS NOT NULL GROUP BY FL_DATE) "
    "SELECT FL_DATE, flights, cancelled, on_time, " + pct("on_time", "flights") + " AS on_time_pct, "
    + pct("sum(on_time) OVER w", "sum(flights) OVER w")
    + " AS on_time_pct_7d FROM daily WINDOW w AS (ORDER BY FL_DATE RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"
)

CANCELLATION_BREAKDOWN_SQL = (
    f"WITH {SILVER_CTE}, tot AS (SELECT AIRLINE_CODE, count(*) AS n FROM silver GROUP BY 1) "
    "SELECT s.AIRLINE_CODE, s.CANCELLATION_CODE, count(*) AS cancelled, "
    + pct("count(*)", "any_value(t.n)")
    + " AS share_pct FROM silver s JOIN tot t ON s.AIRLINE_CODE IS NOT DISTINCT FROM t.AIRLINE_CODE "
    "WHERE s.CANCELLED = 1 GROUP BY 1, 2"
)

AIRLINE_NETWORK_ROLLUP_SQL = (
    f"WITH {SILVER_CTE} SELECT CASE grouping(AIRLINE_CODE, ORIGIN_AIRPORT_CODE) WHEN 0 THEN 'pair' "
    "WHEN 1 THEN 'airline' ELSE 'total' END AS level, AIRLINE_CODE, ORIGIN_AIRPORT_CODE, count(*) AS flights, "
    "avg(ARR_DELAY) AS avg_arr_delay FROM silver GROUP BY ROLLUP (AIRLINE_CODE, ORIGIN_AIRPORT_CODE)"
)

TAXI_TIME_BY_AIRPORT_SQL = (
    f"WITH {SILVER_CTE}, ends AS (SELECT ORIGIN AS AIRPORT_CODE, TRUE AS dep, TAXI_OUT AS taxi FROM silver_clean "
    "UNION ALL SELECT DEST, FALSE, TAXI_IN FROM silver_clean) "
    "SELECT AIRPORT_CODE, count(*) FILTER (WHERE dep) AS departures, "
    + r2("avg(taxi) FILTER (WHERE dep)") + " AS avg_taxi_out_min, count(*) FILTER (WHERE NOT dep) AS arrivals, "
    + r2("avg(taxi) FILTER (WHERE NOT dep)") + " AS avg_taxi_in_min FROM ends WHERE AIRPORT_CODE IS NOT NULL "
    "GROUP BY AIRPORT_CODE"
)

_C = ["coalesce(DELAY_DUE_CARRIER, 0)", "coalesce(DELAY_DUE_WEATHER, 0)", "coalesce(DELAY_DUE_NAS, 0)",
      "coalesce(DELAY_DUE_SECURITY, 0)", "coalesce(DELAY_DUE_LATE_AIRCRAFT, 0)"]
_TOP = f"greatest({', '.join(_C)})"
DOMINANT_SQL = (
    f"CASE WHEN {' + '.join(_C)} = 0 THEN 'NONE' "
    + " ".join(f"WHEN {c} = {_TOP} THEN '{n}'" for c, n in zip(_C, _CAUSES))
    + " END"
)

FLIGHT_LOOKUP_SQL = (
    f"WITH {SILVER_CTE}, p AS (SELECT AIRLINE_CODE AS a, FL_NUMBER AS n, FL_DATE AS d FROM silver "
    "WHERE AIRLINE_CODE IS NOT NULL AND FL_NUMBER IS NOT NULL AND FL_DATE IS NOT NULL GROUP BY ALL "
    "ORDER BY count(*) DESC, a, n, d LIMIT 1) "
    "SELECT AIRLINE_CODE, FL_NUMBER, FL_DATE, ORIGIN_AIRPORT_CODE, DEST_AIRPORT_CODE, CRS_DEP_TIME, DEP_DELAY, "
    "ARR_DELAY, CANCELLED, coalesce(DELAY_DUE_CARRIER, 0) + coalesce(DELAY_DUE_WEATHER, 0) + "
    "coalesce(DELAY_DUE_NAS, 0) + coalesce(DELAY_DUE_SECURITY, 0) + coalesce(DELAY_DUE_LATE_AIRCRAFT, 0) "
    "AS TOTAL_DELAY, " + DOMINANT_SQL + " AS DOMINANT_DELAY_REASON FROM silver JOIN p "
    "ON AIRLINE_CODE = a AND FL_NUMBER = n AND FL_DATE = d"
)

DEPARTURE_DELAY_BY_HOUR_SQL = (
    f"WITH {SILVER_CTE} SELECT AIRLINE_CODE, CAST(((floor(CRS_DEP_TIME / 100)::BIGINT % 24) + 24) % 24 AS INTEGER) "
    f"AS DEP_HOUR, {MEASURES_SQL} FROM silver GROUP BY 1, 2"
)
