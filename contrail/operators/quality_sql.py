"""Reference SQL (DuckDB) for the star tables and data-quality profiles; see ``sql_common``."""

from contrail.schemas import CAUSE_FIELDS, FLIGHT_FIELDS, FLIGHT_NUMERIC_FIELDS

AIRLINE_DIM_SQL = "SELECT DISTINCT AIRLINE, AIRLINE_DOT, AIRLINE_CODE, DOT_CODE FROM flight_landing"

ORIGIN_AIRPORTS_SQL = "SELECT DISTINCT ORIGIN AS AIRPORT_CODE, ORIGIN_CITY AS CITY FROM flight_landing"

AIRPORT_DIM_SQL = (
    "SELECT DISTINCT ORIGIN AS AIRPORT_CODE, upper(trim(ORIGIN_CITY)) AS CITY FROM flight_landing "
    "UNION SELECT DISTINCT DEST, upper(trim(DEST_CITY)) FROM flight_landing"
)

LANDING_NULL_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count FROM flight_landing" for c in FLIGHT_FIELDS
)


def _distinct(c: str) -> str:
    # NULL counts as one value, NaN as one value.
    nan = f" + CASE WHEN count(*) FILTER (WHERE isnan({c})) > 0 THEN 1 ELSE 0 END" if c in FLIGHT_NUMERIC_FIELDS else ""
    non_nan = f"count(DISTINCT CASE WHEN NOT isnan({c}) THEN {c} END)" if c in FLIGHT_NUMERIC_FIELDS else \
        f"count(DISTINCT {c})"
    return f"{non_nan} + CASE WHEN count(*) > count({c}) THEN 1 ELSE 0 END{nan}"


LANDING_KEY_CARDINALITY_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {_distinct(c)} AS distinct_values FROM flight_landing" for c in FLIGHT_FIELDS
)

_NULL_CELLS = " + ".join(f"CASE WHEN {c} IS NULL THEN 1 ELSE 0 END" for c in FLIGHT_FIELDS)
LANDING_TABLE_HEALTH_SQL = (
    f"WITH t AS (SELECT count(*) AS rows_, sum({_NULL_CELLS}) AS nulls FROM flight_landing), "
    "d AS (SELECT count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM flight_landing)) "
    "SELECT 'flight_landing' AS TABLE_NAME, rows_ AS ROWS, coalesce(nulls, 0) AS NULL_CELLS, "
    f"{len(FLIGHT_FIELDS)} AS COLUMNS, rows_ - distinct_rows AS DUPLICATE_ROWS, "
    "CASE WHEN rows_ > 0 THEN 'PASS' ELSE 'FAIL' END AS STATUS FROM t, d"
)

CAUSE_COVERAGE_SQL = (
    "SELECT count(*) AS total_rows, "
    + ", ".join(
        f"count({c}) AS {n}"
        for c, n in zip(CAUSE_FIELDS, ("carrier_rows", "weather_rows", "nas_rows", "security_rows", "late_aircraft_rows"))
    )
    + " FROM flight_landing"
)

INPUT_TABLE_SHAPES_SQL = (
    "SELECT 'flight_landing' AS table_name, count(*) AS rows, 32 AS columns FROM flight_landing UNION ALL "
    "SELECT 'flight_messages', count(*), 7 FROM flight_messages UNION ALL "
    "SELECT 'producer_sends', count(*), 6 FROM producer_sends UNION ALL "
    "SELECT 'yearly_flights', count(*), 28 FROM yearly_flights"
)

CARRIER_NAME_VARIANTS_SQL = (
    "WITH s AS (SELECT AIRLINE_CODE, AIRLINE, AIRLINE_DOT, count(*) AS rows FROM flight_landing "
    "WHERE AIRLINE_CODE IS NOT NULL GROUP BY ALL), c AS (SELECT *, count(*) OVER (PARTITION BY AIRLINE_CODE) "
    "AS spellings FROM s) SELECT AIRLINE_CODE, AIRLINE, AIRLINE_DOT, rows, spellings FROM c WHERE spellings > 1"
)

AIRPORT_CITY_VARIANTS_SQL = (
    "WITH e AS (SELECT ORIGIN AS AIRPORT_CODE, ORIGIN_CITY AS RAW_CITY FROM flight_landing UNION ALL "
    "SELECT DEST, DEST_CITY FROM flight_landing), s AS (SELECT AIRPORT_CODE, RAW_CITY, count(*) AS rows FROM e "
    "WHERE AIRPORT_CODE IS NOT NULL GROUP BY ALL), c AS (SELECT *, count(*) OVER (PARTITION BY AIRPORT_CODE) "
    "AS spellings FROM s) SELECT AIRPORT_CODE, RAW_CITY, upper(trim(RAW_CITY)) AS CITY, rows, spellings FROM c "
    "WHERE spellings > 1"
)
