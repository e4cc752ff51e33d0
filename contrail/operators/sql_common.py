"""Building blocks of the reference SQL (DuckDB dialect) that states what the jobs return.

The reference queries read the input tables as views named after them
(``flight_landing``, ``flight_messages``, ``producer_sends``,
``yearly_flights``). They restate each job's result independently of Spark,
so tests can compare the two.
"""

from contrail.schemas import FLIGHT_FIELDS, FLIGHT_NUMERIC_FIELDS


def r2(expr: str) -> str:
    """Round to two places, halves away from zero, on the shortest decimal form."""
    return f"CAST(round(CAST(({expr}) AS DECIMAL(38,10)), 2) AS DOUBLE)"


def nan_null(col: str) -> str:
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"


def pct(part: str, whole: str) -> str:
    return r2(f"CASE WHEN ({whole}) > 0 THEN 100::DOUBLE * ({part}) / ({whole}) END")


# Distinct landed rows with NaN turned into NULL, typed as silver flights.
SILVER_CTE = (
    "silver_base AS (SELECT DISTINCT * FROM flight_landing), "
    "silver_clean AS (SELECT "
    + ", ".join(nan_null(c) + f" AS {c}" if c in FLIGHT_NUMERIC_FIELDS else c for c in FLIGHT_FIELDS)
    + " FROM silver_base), "
    "silver AS (SELECT "
    "CASE WHEN regexp_full_match(FL_DATE, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN CAST(try_strptime(FL_DATE, '%Y-%m-%d') AS DATE) END AS FL_DATE, "
    "AIRLINE_CODE, FL_NUMBER, ORIGIN AS ORIGIN_AIRPORT_CODE, DEST AS DEST_AIRPORT_CODE, "
    "CAST(trunc(CRS_DEP_TIME) AS INTEGER) AS CRS_DEP_TIME, DEP_TIME, CRS_ARR_TIME, ARR_TIME, "
    "DEP_DELAY, ARR_DELAY, DISTANCE, CANCELLED, DIVERTED, "
    "CASE WHEN DISTANCE < 500 THEN 'SHORT' WHEN DISTANCE < 1500 THEN 'MEDIUM' "
    "WHEN DISTANCE IS NOT NULL THEN 'LONG' END AS DISTANCE_BAND, "
    "CASE WHEN CRS_DEP_TIME IS NULL THEN NULL "
    "WHEN (floor(trunc(CRS_DEP_TIME) / 100)::BIGINT % 24 + 24) % 24 < 6 THEN 'NIGHT' "
    "WHEN (floor(trunc(CRS_DEP_TIME) / 100)::BIGINT % 24 + 24) % 24 < 12 THEN 'MORNING' "
    "WHEN (floor(trunc(CRS_DEP_TIME) / 100)::BIGINT % 24 + 24) % 24 < 18 THEN 'AFTERNOON' "
    "ELSE 'EVENING' END AS DEPARTURE_TIME_BUCKET, "
    "DELAY_DUE_CARRIER, DELAY_DUE_WEATHER, DELAY_DUE_NAS, DELAY_DUE_SECURITY, DELAY_DUE_LATE_AIRCRAFT, "
    "CANCELLATION_CODE "
    "FROM silver_clean)"
)

_CANC = "coalesce(CANCELLED, 0) = 1"
_DIV = "coalesce(DIVERTED, 0) = 1"

# The common measures of every mart, as select-list SQL over silver rows.
MEASURES_SQL = ", ".join(
    [
        "count(*) AS TOTAL_FLIGHTS",
        r2("avg(DEP_DELAY)") + " AS AVG_DEP_DELAY",
        r2("avg(ARR_DELAY)") + " AS AVG_ARR_DELAY",
        pct(f"count(*) FILTER (WHERE {_CANC})", "count(*)") + " AS CANCELLATION_PERCENTAGE",
        pct(f"count(*) FILTER (WHERE {_DIV} AND NOT {_CANC})", "count(*)") + " AS DIVERSION_PERCENTAGE",
        pct(f"count(*) FILTER (WHERE NOT {_CANC} AND NOT {_DIV} AND ARR_DELAY >= 15)", "count(*)")
        + " AS DELAY_PERCENTAGE",
        pct(f"count(*) FILTER (WHERE NOT {_CANC} AND NOT {_DIV} AND ARR_DELAY < 15)", "count(*)")
        + " AS ON_TIME_PERCENTAGE",
    ]
)

CANCELLED_SQL = _CANC
DIVERTED_SQL = _DIV
