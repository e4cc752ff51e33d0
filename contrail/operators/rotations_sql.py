"""Reference SQL (DuckDB) for the flight sequence and fixed-block rotation; see ``sql_common``."""

from contrail.operators.sql_common import SILVER_CTE, r2

_SEQ = (
    "seq AS (SELECT FL_DATE, AIRLINE_CODE, FL_NUMBER, ORIGIN_AIRPORT_CODE, DEST_AIRPORT_CODE, CRS_DEP_TIME, "
    "CRS_ARR_TIME, CAST(row_number() OVER (PARTITION BY AIRLINE_CODE, FL_DATE ORDER BY CRS_DEP_TIME NULLS FIRST, "
    "CRS_ARR_TIME NULLS FIRST, FL_NUMBER NULLS FIRST, ORIGIN_AIRPORT_CODE NULLS FIRST, "
    "DEST_AIRPORT_CODE NULLS FIRST) AS INTEGER) AS FLIGHT_SEQUENCE FROM silver)"
)

FLIGHT_SEQUENCE_SQL = f"WITH {SILVER_CTE}, {_SEQ} SELECT * FROM seq"

FIXED_BLOCK_AIRCRAFT_SQL = (
    f"WITH {SILVER_CTE}, {_SEQ} SELECT *, AIRLINE_CODE || '_AC_' || "
    "lpad(CAST(CAST(floor((FLIGHT_SEQUENCE - 1) / 5) + 1 AS BIGINT) AS VARCHAR), 4, '0') AS AIRCRAFT_ID FROM seq"
)

# Leg estimates over silver flights: schedule minutes, flight and duty estimates, occupancy.
_DEP = "(floor(CRS_DEP_TIME / 100) * 60 + CRS_DEP_TIME % 100)"
_ARR_RAW = "(floor(CRS_ARR_TIME / 100) * 60 + CRS_ARR_TIME % 100)"
_ARR = f"(CASE WHEN {_ARR_RAW} < {_DEP} THEN {_ARR_RAW} + 1440 ELSE {_ARR_RAW} END)"
_TD = ("(coalesce(DELAY_DUE_CARRIER, 0) + coalesce(DELAY_DUE_WEATHER, 0) + coalesce(DELAY_DUE_NAS, 0) + "
       "coalesce(DELAY_DUE_SECURITY, 0) + coalesce(DELAY_DUE_LATE_AIRCRAFT, 0))")
_FLIGHT = "CAST(round(CAST(DISTANCE / 500 * 60 AS DECIMAL(38,10)), 0) AS DOUBLE)"
_POS = f"least(greatest({_TD}, 0), 300)"
LEGS_CTE = (
    "legs0 AS (SELECT FL_DATE, AIRLINE_CODE, FL_NUMBER, ORIGIN_AIRPORT_CODE, DEST_AIRPORT_CODE, DISTANCE, "
    f"ARR_DELAY, CAST({_TD} AS DOUBLE) AS TOTAL_DELAY, CAST({_DEP} AS INTEGER) AS CRS_DEP_MINUTES, "
    f"CAST({_ARR} AS DOUBLE) AS CRS_ARR_MINUTES, {_FLIGHT} AS ESTIMATED_FLIGHT_TIME_MIN, "
    f"{_FLIGHT} + 90 + {_POS} AS ESTIMATED_DUTY_TIME_MIN, {_ARR} - {_DEP} + 45 AS AIRCRAFT_OCCUPIED_MIN FROM silver), "
    "legs AS (SELECT *, dense_rank() OVER (ORDER BY AIRLINE_CODE NULLS FIRST, FL_DATE NULLS FIRST) AS gid, "
    "row_number() OVER (PARTITION BY AIRLINE_CODE, FL_DATE ORDER BY CRS_DEP_MINUTES NULLS LAST, "
    "CRS_ARR_MINUTES NULLS LAST, FL_NUMBER NULLS LAST, ORIGIN_AIRPORT_CODE NULLS LAST, "
    "DEST_AIRPORT_CODE NULLS LAST, TOTAL_DELAY NULLS LAST, DISTANCE NULLS LAST) AS rn FROM legs0)"
)


def assignment_cte(name: str, load: str, best: bool, cap: float = 660.0, turnaround: float = 45.0) -> str:
    """Greedy assignment as a recursive CTE: one leg per airline day per step, the fleet a list of structs.

    Produces ``name`` with every leg's columns plus AIRCRAFT_NO, FLIGHT_LEG_NUMBER and
    AIRCRAFT_UTILIZATION_MIN.
    """
    feasible = (f"list_filter(range(1, len(r.fleet) + 1), lambda i: r.fleet[i].l + x.{load} <= {cap} "
                "AND r.fleet[i].f <= x.CRS_DEP_MINUTES)")
    if best:
        top = f"list_max(list_transform({feasible}, lambda i: r.fleet[i].l))"
        chosen = f"list_min(list_filter({feasible}, lambda i: r.fleet[i].l = {top}))"
    else:
        chosen = f"list_min({feasible})"
    new_fleet = (
        f"CASE WHEN ch IS NULL THEN list_append(fleet, {{'l': {load}, 'f': CRS_ARR_MINUTES + {turnaround}, 'n': 1}}) "
        f"ELSE list_transform(range(1, len(fleet) + 1), lambda i: CASE WHEN i = ch THEN {{'l': fleet[i].l + {load}, "
        f"'f': CRS_ARR_MINUTES + {turnaround}, 'n': fleet[i].n + 1}} ELSE fleet[i] END) END"
    )
    return (
        f"{name}_r AS (SELECT gid, CAST(0 AS BIGINT) AS k, "
        "CAST([] AS STRUCT(l DOUBLE, f DOUBLE, n INTEGER)[]) AS fleet, CAST(NULL AS BIGINT) AS ac "
        "FROM (SELECT DISTINCT gid FROM legs) "
        f"UNION ALL SELECT gid, k, {new_fleet} AS fleet, coalesce(ch, len(fleet) + 1) AS ac FROM ("
        f"SELECT r.gid, r.k + 1 AS k, r.fleet, x.{load}, x.CRS_ARR_MINUTES, {chosen} AS ch "
        f"FROM {name}_r r JOIN legs x ON x.gid = r.gid AND x.rn = r.k + 1)), "
        f"{name} AS (SELECT x.*, CAST(r.ac AS INTEGER) AS AIRCRAFT_NO, "
        "CAST(r.fleet[r.ac].n AS INTEGER) AS FLIGHT_LEG_NUMBER, r.fleet[r.ac].l AS AIRCRAFT_UTILIZATION_MIN, "
        "x.AIRLINE_CODE || '_AC_' || printf('%04d', r.ac) AS AIRCRAFT_ID, "
        "x.AIRLINE_CODE || '_CR_' || printf('%04d', r.ac) AS CREW_ID "
        f"FROM {name}_r r JOIN legs x ON x.gid = r.gid AND x.rn = r.k WHERE r.k >= 1)"
    )


FIRST_FIT_CTE = assignment_cte("first_fit", "ESTIMATED_DUTY_TIME_MIN", best=False)
BEST_FIT_CTE = assignment_cte("best_fit", "AIRCRAFT_OCCUPIED_MIN", best=True)

AIRCRAFT_ROTATION_FIRST_FIT_SQL = (
    f"WITH RECURSIVE {SILVER_CTE}, {LEGS_CTE}, {FIRST_FIT_CTE} SELECT FL_DATE, AIRLINE_CODE, FL_NUMBER, "
    "ORIGIN_AIRPORT_CODE, DEST_AIRPORT_CODE, CRS_DEP_MINUTES, CRS_ARR_MINUTES, ESTIMATED_DUTY_TIME_MIN, "
    "TOTAL_DELAY, AIRCRAFT_ID, CREW_ID, FLIGHT_LEG_NUMBER, AIRCRAFT_UTILIZATION_MIN FROM first_fit"
)

AIRCRAFT_ROTATION_BEST_FIT_SQL = (
    f"WITH RECURSIVE {SILVER_CTE}, {LEGS_CTE}, {BEST_FIT_CTE} SELECT FL_DATE, AIRLINE_CODE, FL_NUMBER, "
    "ORIGIN_AIRPORT_CODE, DEST_AIRPORT_CODE, CRS_DEP_MINUTES, CRS_ARR_MINUTES, AIRCRAFT_OCCUPIED_MIN, "
    "TOTAL_DELAY, DISTANCE, AIRCRAFT_ID, CREW_ID, FLIGHT_LEG_NUMBER, AIRCRAFT_UTILIZATION_MIN FROM best_fit"
)

_FIXED = (
    "seq_all AS (SELECT FL_DATE, AIRLINE_CODE, row_number() OVER (PARTITION BY AIRLINE_CODE, FL_DATE "
    "ORDER BY CRS_DEP_TIME NULLS FIRST) AS s FROM silver), "
    "fixed AS (SELECT FL_DATE, AIRLINE_CODE, count(*) AS flights, "
    "count(DISTINCT AIRLINE_CODE || '_AC_' || printf('%04d', CAST(floor((s - 1) / 5) + 1 AS BIGINT))) AS n "
    "FROM seq_all GROUP BY ALL)"
)

FLEET_POLICY_COMPARISON_SQL = (
    f"WITH RECURSIVE {SILVER_CTE}, {LEGS_CTE}, {FIRST_FIT_CTE}, {BEST_FIT_CTE}, {_FIXED}, "
    "ff AS (SELECT FL_DATE, AIRLINE_CODE, count(DISTINCT AIRCRAFT_ID) AS n FROM first_fit GROUP BY ALL), "
    "bf AS (SELECT FL_DATE, AIRLINE_CODE, count(DISTINCT AIRCRAFT_ID) AS n FROM best_fit GROUP BY ALL) "
    "SELECT f.FL_DATE, f.AIRLINE_CODE, f.flights, f.n AS fixed_block_aircraft, ff.n AS first_fit_aircraft, "
    "bf.n AS best_fit_aircraft FROM fixed f "
    "JOIN ff ON f.FL_DATE IS NOT DISTINCT FROM ff.FL_DATE AND f.AIRLINE_CODE IS NOT DISTINCT FROM ff.AIRLINE_CODE "
    "JOIN bf ON f.FL_DATE IS NOT DISTINCT FROM bf.FL_DATE AND f.AIRLINE_CODE IS NOT DISTINCT FROM bf.AIRLINE_CODE"
)

CREW_DAYS_CTE = (
    "days0 AS (SELECT FL_DATE, AIRLINE_CODE, CREW_ID, AIRCRAFT_ID, count(*) AS TOTAL_FLIGHTS, "
    "max(FLIGHT_LEG_NUMBER) AS TOTAL_FLIGHT_LEGS, min(CRS_DEP_MINUTES) AS FIRST_DEPARTURE_MIN, "
    + r2("max(CRS_ARR_MINUTES)") + " AS LAST_ARRIVAL_MIN, "
    + r2("sum(TOTAL_DELAY)") + " AS TOTAL_DELAY_MIN, "
    + r2("avg(TOTAL_DELAY)") + " AS AVG_DELAY_PER_FLIGHT, "
    + r2(f"avg({_FLIGHT})") + " AS AVG_FLIGHT_DURATION_MIN, "
    + r2("max(AIRCRAFT_UTILIZATION_MIN)") + " AS AIRCRAFT_UTILIZATION_MIN FROM best_fit GROUP BY ALL), "
    "days1 AS (SELECT FL_DATE, AIRLINE_CODE, CREW_ID, AIRCRAFT_ID, TOTAL_FLIGHTS, TOTAL_FLIGHT_LEGS, "
    "FIRST_DEPARTURE_MIN, LAST_ARRIVAL_MIN, " + r2("LAST_ARRIVAL_MIN - FIRST_DEPARTURE_MIN")
    + " AS DUTY_WINDOW_MIN, TOTAL_DELAY_MIN, AVG_DELAY_PER_FLIGHT, AVG_FLIGHT_DURATION_MIN, "
    "AIRCRAFT_UTILIZATION_MIN FROM days0), "
    "days AS (SELECT *, " + r2("DUTY_WINDOW_MIN + 75 + TOTAL_DELAY_MIN") + " AS TOTAL_DUTY_MIN, "
    + r2(r2("DUTY_WINDOW_MIN + 75 + TOTAL_DELAY_MIN") + " / 60") + " AS TOTAL_DUTY_HOURS, "
    + r2("AIRCRAFT_UTILIZATION_MIN / 60") + " AS AIRCRAFT_UTILIZATION_HOURS FROM days1)"
)

_CREW_BASE = f"WITH RECURSIVE {SILVER_CTE}, {LEGS_CTE}, {BEST_FIT_CTE}, {CREW_DAYS_CTE}"

CREW_DAY_SUMMARY_SQL = f"{_CREW_BASE} SELECT * FROM days"


def _status(h: str) -> str:
    return (f"CASE WHEN {h} < 8 THEN 'SAFE' WHEN {h} < 11 THEN 'MODERATE' WHEN {h} < 13 THEN 'HIGH' "
            f"WHEN {h} IS NOT NULL THEN 'CRITICAL' END")


def _breach(h: str) -> str:
    return f"CASE WHEN {h} IS NOT NULL THEN " + r2(f"greatest({h} - 11, 0)") + " END"


_HALF_DUTY = r2("DUTY_WINDOW_MIN + 75 + 0.5 * TOTAL_DELAY_MIN")
_HALF_HOURS = r2(f"{_HALF_DUTY} / 60")
CREW_DUTY_HALF_DELAY_SQL = (
    f"{_CREW_BASE} SELECT FL_DATE, AIRLINE_CODE, CREW_ID, AIRCRAFT_ID, " + r2("TOTAL_DELAY_MIN * 0.5")
    + f" AS EFFECTIVE_DELAY_MIN, {_HALF_DUTY} AS TOTAL_DUTY_MIN, {_HALF_HOURS} AS TOTAL_DUTY_HOURS, "
    f"{_status(_HALF_HOURS)} AS DUTY_STATUS, CASE WHEN {_breach(_HALF_HOURS)} > 0 THEN 'YES' "
    f"WHEN {_breach(_HALF_HOURS)} IS NOT NULL THEN 'NO' END AS DUTY_BREACH, {_breach(_HALF_HOURS)} AS BREACH_HOURS "
    "FROM days"
)


def _term(x: str, m: str, w: int) -> str:
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN {m} = 0 THEN 0.0 ELSE least({x}, {m}) / {m} * {w} END)"


_SCORE = r2(" + ".join([
    _term("TOTAL_DUTY_HOURS", "md", 45), _term("CAST(TOTAL_FLIGHTS AS DOUBLE)", "mf", 20),
    _term("TOTAL_DELAY_MIN", "ml", 20), _term("AIRCRAFT_UTILIZATION_HOURS", "mu", 15),
]))
_LEVEL = ("CASE WHEN s < 15 THEN 'LOW' WHEN s < 30 THEN 'MODERATE' WHEN s < 45 THEN 'HIGH' "
          "WHEN s IS NOT NULL THEN 'CRITICAL' END")
INTEL_CTE = (
    "mx AS (SELECT max(TOTAL_DUTY_HOURS) AS md, CAST(max(TOTAL_FLIGHTS) AS DOUBLE) AS mf, "
    "max(TOTAL_DELAY_MIN) AS ml, max(AIRCRAFT_UTILIZATION_HOURS) AS mu FROM days), "
    f"scored AS (SELECT days.*, {_SCORE} AS s FROM days, mx), "
    "intel AS (SELECT FL_DATE, AIRLINE_CODE, CREW_ID, AIRCRAFT_ID, TOTAL_FLIGHTS, TOTAL_FLIGHT_LEGS, "
    "TOTAL_DUTY_HOURS, TOTAL_DELAY_MIN, AVG_DELAY_PER_FLIGHT, AVG_FLIGHT_DURATION_MIN, AIRCRAFT_UTILIZATION_HOURS, "
    f"{_status('TOTAL_DUTY_HOURS')} AS DUTY_STATUS, CASE WHEN {_breach('TOTAL_DUTY_HOURS')} > 0 THEN 'YES' "
    f"WHEN {_breach('TOTAL_DUTY_HOURS')} IS NOT NULL THEN 'NO' END AS DUTY_BREACH, "
    f"{_breach('TOTAL_DUTY_HOURS')} AS BREACH_HOURS, s AS FATIGUE_SCORE, {_LEVEL} AS FATIGUE_LEVEL, "
    + r2("100 - s") + " AS CREW_HEALTH_INDEX, CASE " + _LEVEL.replace("CASE ", "(CASE ", 1) + ") "
    "WHEN 'LOW' THEN 'Continue Operations' WHEN 'MODERATE' THEN 'Schedule Rest' "
    "WHEN 'HIGH' THEN 'Replace After Current Flight' WHEN 'CRITICAL' THEN 'Immediate Crew Replacement' END "
    "AS OPERATIONAL_RECOMMENDATION FROM scored)"
)

CREW_INTELLIGENCE_SQL = f"{_CREW_BASE}, {INTEL_CTE} SELECT * FROM intel"

FATIGUE_MAXIMA_SQL = (
    f"{_CREW_BASE} SELECT max(TOTAL_DUTY_HOURS) AS MAX_DUTY_HOURS, max(TOTAL_FLIGHTS) AS MAX_FLIGHTS, "
    "max(TOTAL_DELAY_MIN) AS MAX_DELAY_MIN, max(AIRCRAFT_UTILIZATION_HOURS) AS MAX_UTILIZATION_HOURS FROM days"
)

TOP_FATIGUED_CREWS_SQL = (
    f"{_CREW_BASE}, {INTEL_CTE} SELECT CAST(row_number() OVER (ORDER BY FATIGUE_SCORE DESC, FL_DATE, AIRLINE_CODE, "
    "CREW_ID) AS INTEGER) AS rank, FL_DATE, AIRLINE_CODE, CREW_ID, AIRCRAFT_ID, TOTAL_FLIGHTS, TOTAL_DUTY_HOURS, "
    "TOTAL_DELAY_MIN, AIRCRAFT_UTILIZATION_HOURS, FATIGUE_SCORE, FATIGUE_LEVEL, OPERATIONAL_RECOMMENDATION "
    "FROM intel WHERE FATIGUE_SCORE IS NOT NULL ORDER BY rank LIMIT 30"
)

RECOMMENDATION_COUNTS_SQL = (
    f"{_CREW_BASE}, {INTEL_CTE} SELECT OPERATIONAL_RECOMMENDATION, count(*) AS crew_days FROM intel GROUP BY 1"
)

DUTY_MEASURE_RANGES_SQL = (
    f"{_CREW_BASE}, {INTEL_CTE} SELECT " + r2("(SELECT avg(ESTIMATED_DUTY_TIME_MIN) FROM legs0)")
    + " AS avg_leg_duty_min, (SELECT min(ESTIMATED_DUTY_TIME_MIN) FROM legs0) AS min_leg_duty_min, "
    "(SELECT max(ESTIMATED_DUTY_TIME_MIN) FROM legs0) AS max_leg_duty_min, "
    "(SELECT max(TOTAL_DUTY_HOURS) FROM intel) AS max_duty_hours, "
    "(SELECT count(*) FROM days WHERE DUTY_WINDOW_MIN < 0) AS negative_duty_windows"
)

ROTATION_DELAY_RUNS_SQL = (
    f"WITH RECURSIVE {SILVER_CTE}, {LEGS_CTE}, {BEST_FIT_CTE}, "
    "m AS (SELECT FL_DATE, AIRLINE_CODE, AIRCRAFT_ID, AIRCRAFT_NO, FLIGHT_LEG_NUMBER, coalesce(ARR_DELAY >= 15, FALSE) AS late "
    "FROM best_fit), "
    "isl AS (SELECT *, FLIGHT_LEG_NUMBER - row_number() OVER (PARTITION BY FL_DATE, AIRLINE_CODE, AIRCRAFT_NO "
    "ORDER BY FLIGHT_LEG_NUMBER) AS island FROM m WHERE late), "
    "runs AS (SELECT FL_DATE, AIRLINE_CODE, AIRCRAFT_ID, max(n) AS longest FROM (SELECT FL_DATE, AIRLINE_CODE, "
    "AIRCRAFT_ID, AIRCRAFT_NO, island, count(*) AS n FROM isl GROUP BY ALL) GROUP BY ALL), "
    "tot AS (SELECT FL_DATE, AIRLINE_CODE, AIRCRAFT_ID, count(*) AS legs, count(*) FILTER (WHERE late) AS late_legs "
    "FROM m GROUP BY ALL) "
    "SELECT t.FL_DATE, t.AIRLINE_CODE, t.AIRCRAFT_ID, t.legs, t.late_legs, "
    "CAST(coalesce(r.longest, 0) AS INTEGER) AS longest_late_run FROM tot t LEFT JOIN runs r "
    "ON t.FL_DATE IS NOT DISTINCT FROM r.FL_DATE AND t.AIRLINE_CODE IS NOT DISTINCT FROM r.AIRLINE_CODE "
    "AND t.AIRCRAFT_ID IS NOT DISTINCT FROM r.AIRCRAFT_ID"
)

_DEFAULT_CREW = (
    "crew_param AS (SELECT AIRLINE_CODE || '_CR_0001' AS crew FROM silver WHERE AIRLINE_CODE IS NOT NULL "
    "GROUP BY AIRLINE_CODE ORDER BY count(*) DESC, AIRLINE_CODE LIMIT 1)"
)

CREW_HISTORY_SQL = (
    f"{_CREW_BASE}, {INTEL_CTE}, {_DEFAULT_CREW} SELECT FL_DATE, CREW_ID, AIRCRAFT_ID, TOTAL_FLIGHTS, "
    "TOTAL_DUTY_HOURS, DUTY_STATUS, FATIGUE_SCORE, FATIGUE_LEVEL FROM intel JOIN crew_param ON CREW_ID = crew"
)

CREW_ITINERARY_SQL = (
    f"WITH RECURSIVE {SILVER_CTE}, {LEGS_CTE}, {BEST_FIT_CTE}, {_DEFAULT_CREW}, "
    "day_param AS (SELECT min(FL_DATE) AS d FROM best_fit JOIN crew_param ON CREW_ID = crew) "
    "SELECT FLIGHT_LEG_NUMBER, CREW_ID, AIRCRAFT_ID, FL_NUMBER, ORIGIN_AIRPORT_CODE, DEST_AIRPORT_CODE, "
    "CRS_DEP_MINUTES, CRS_ARR_MINUTES, TOTAL_DELAY FROM best_fit JOIN crew_param ON CREW_ID = crew "
    "JOIN day_param ON FL_DATE = d"
)
