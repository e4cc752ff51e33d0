"""Jobs without reference SQL of their own, checked against direct computations."""

import datetime as dt
import math
from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from contrail.operators import crew
from contrail.operators.sql_common import SILVER_CTE
from contrail.plans import jobs
from contrail.plans.inputs import Inputs
from contrail.sources.files import read_messages, table_path
from tests.frames import diff, duckdb_rows
from tests.test_decode_reference import python_decode


def r2(x):
    if x is None:
        return None
    return float(Decimal(repr(float(x))).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP))


def test_silver_flights_content(spark, odd_dir):
    got = jobs.silver_flights(spark, odd_dir).drop("flight_id")
    cols, ref = duckdb_rows(odd_dir, f"WITH {SILVER_CTE} SELECT {', '.join(got.columns)} FROM silver")
    assert diff([tuple(r) for r in got.collect()], ref) == ""


def test_leg_duty_estimates_content(spark, odd_dir):
    got = jobs.leg_duty_estimates(spark, odd_dir).drop("flight_id")
    dep = "(floor(CRS_DEP_TIME / 100) * 60 + CRS_DEP_TIME % 100)"
    arr_raw = "(floor(CRS_ARR_TIME / 100) * 60 + CRS_ARR_TIME % 100)"
    arr = f"(CASE WHEN {arr_raw} < {dep} THEN {arr_raw} + 1440 ELSE {arr_raw} END)"
    td = ("(coalesce(DELAY_DUE_CARRIER,0) + coalesce(DELAY_DUE_WEATHER,0) + coalesce(DELAY_DUE_NAS,0) + "
          "coalesce(DELAY_DUE_SECURITY,0) + coalesce(DELAY_DUE_LATE_AIRCRAFT,0))")
    flight = "CAST(round(CAST(DISTANCE / 500 * 60 AS DECIMAL(38,10)), 0) AS DOUBLE)"
    pos = f"least(greatest({td}, 0), 300)"
    sql = (f"WITH {SILVER_CTE} SELECT FL_DATE, AIRLINE_CODE, FL_NUMBER, ORIGIN_AIRPORT_CODE, DEST_AIRPORT_CODE, "
           f"DISTANCE, {td} AS TOTAL_DELAY, CAST({dep} AS INTEGER), CAST({arr} AS DOUBLE), {flight}, {pos}, "
           f"{flight} + 90 + {pos}, {arr} - {dep} + 45 FROM silver")
    _, ref = duckdb_rows(odd_dir, sql)
    assert diff([tuple(r) for r in got.collect()], ref) == ""


def test_crew_intelligence_brute_force(spark, odd_dir):
    inp = Inputs(spark, odd_dir)
    legs = inp.best_fit.collect()
    groups = defaultdict(list)
    for r in legs:
        groups[(r["FL_DATE"], r["AIRLINE_CODE"], r["CREW_ID"], r["AIRCRAFT_ID"])].append(r)
    days = {}
    for key, rs in groups.items():
        deps = [r["CRS_DEP_MINUTES"] for r in rs if r["CRS_DEP_MINUTES"] is not None]
        arrs = [r["CRS_ARR_MINUTES"] for r in rs if r["CRS_ARR_MINUTES"] is not None]
        delays = [r["TOTAL_DELAY"] for r in rs if r["TOTAL_DELAY"] is not None]
        utils = [r["AIRCRAFT_UTILIZATION_MIN"] for r in rs if r["AIRCRAFT_UTILIZATION_MIN"] is not None
                 and not math.isnan(r["AIRCRAFT_UTILIZATION_MIN"])]
        first = min(deps) if deps else None
        last = r2(max(arrs)) if arrs else None
        window = None if first is None or last is None else r2(last - first)
        delay = r2(sum(delays)) if delays else None
        duty = None if window is None or delay is None else r2(window + 75 + delay)
        hours = None if duty is None else r2(duty / 60)
        util = r2(max(utils)) if utils else None
        days[key] = (len(rs), hours, delay, None if util is None else r2(util / 60))
    md = max(v[1] for v in days.values() if v[1] is not None)
    mf = max(v[0] for v in days.values())
    ml = max(v[2] for v in days.values() if v[2] is not None)
    mu = max(v[3] for v in days.values() if v[3] is not None)

    def term(x, m, w):
        return None if x is None else (0.0 if m == 0 else min(x, m) / m * w)

    got = {(r["FL_DATE"], r["AIRLINE_CODE"], r["CREW_ID"], r["AIRCRAFT_ID"]): r
           for r in crew.crew_intelligence(inp.crew_days).collect()}
    assert set(got) == set(days)
    for key, (n, hours, delay, util) in days.items():
        parts = [term(hours, md, 45), term(n, mf, 20), term(delay, ml, 20), term(util, mu, 15)]
        score = None if None in parts else r2(sum(parts))
        row = got[key]
        assert row["TOTAL_FLIGHTS"] == n and row["TOTAL_DUTY_HOURS"] == hours and row["TOTAL_DELAY_MIN"] == delay
        if score is None:
            assert row["FATIGUE_SCORE"] is None, (key, row)
        else:
            assert row["FATIGUE_SCORE"] == pytest.approx(score), (key, row, score, parts)


def _messages(spark, data):
    return read_messages(spark, table_path(data, "flight_messages")).collect()


def test_hourly_flow_brute_force(spark, odd_dir):
    expected = defaultdict(lambda: [0, 0, 0.0, 0])
    for m in _messages(spark, odd_dir):
        ts = m["timestamp"].astimezone(dt.timezone.utc) if m["timestamp"].tzinfo else m["timestamp"]
        hour = ts.replace(minute=0, second=0, microsecond=0, tzinfo=None)
        flights = python_decode(m["value"])
        e = expected[hour]
        e[0] += 1
        e[1] += len(flights)
        for f in flights:
            d = f[12]
            if d is not None:
                e[2] += d
                e[3] += 1
    got = {r["window_start"]: r for r in jobs.stream_hourly_flow(spark, odd_dir).collect()}
    assert set(got) == set(expected)
    for hour, (msgs, n, s, k) in expected.items():
        row = got[hour]
        assert (row["messages"], row["flights"]) == (msgs, n)
        assert row["avg_dep_delay"] == (pytest.approx(s / k) if k else None)


def test_origin_running_delay_brute_force(spark, odd_dir):
    acc = defaultdict(lambda: [0, 0, 0.0, 0])
    for m in _messages(spark, odd_dir):
        for f in python_decode(m["value"]):
            a = acc[f[6]]
            a[0] += 1
            d = f[12]
            if d is not None:
                a[1] += d >= 15
                a[2] += d
                a[3] += 1
    got = {r["ORIGIN"]: r for r in jobs.stream_origin_running_delay(spark, odd_dir).collect()}
    assert set(got) == set(acc)
    for o, (n, late, s, k) in acc.items():
        assert (got[o]["flights"], got[o]["delayed_flights"]) == (n, late)
        assert got[o]["avg_dep_delay"] == (pytest.approx(s / k) if k else None)


def test_run_reconciliation_stages(spark, odd_dir):
    rows = {r["stage"]: r for r in jobs.run_reconciliation(spark, odd_dir).collect()}
    from contrail.sources.files import read_producer_sends

    published = sum(r["rows_sent"] for r in read_producer_sends(spark, table_path(odd_dir, "producer_sends")).collect()
                    if r["status"] == "SUCCESS")
    consumed = sum(len(python_decode(m["value"])) for m in _messages(spark, odd_dir))
    landed = spark.read.parquet(table_path(odd_dir, "flight_landing")).count()
    assert [rows[s]["flights"] for s in ("published", "consumed", "landed", "flight_fact", "delay_fact")] == [
        published, consumed, landed, landed, landed]
    assert rows["published"]["status"] == "OK"
    assert rows["flight_fact"]["status"] == "OK" and rows["delay_fact"]["status"] == "OK"
    assert rows["consumed"]["status"] == ("OK" if consumed == published else "CHECK")


def test_scorecard_follows_health_and_rules(spark, small_dir):
    card = jobs.quality_scorecard(spark, small_dir).collect()[0]
    verdicts = [card["technical_pass"], card["business_pass"], card["null_pass"], card["duplicate_pass"]]
    assert card["quality_score"] == 25.0 * sum(verdicts)
    assert card["technical_pass"] is True


def test_flight_fact_projects_landing(spark, odd_dir):
    fact = jobs.flight_fact(spark, odd_dir).drop("flight_id")
    landing = spark.read.parquet(table_path(odd_dir, "flight_landing")).select(
        "FL_DATE", "AIRLINE_CODE", "FL_NUMBER", F.col("ORIGIN").alias("ORIGIN_AIRPORT_CODE"),
        F.col("DEST").alias("DEST_AIRPORT_CODE"), "CRS_DEP_TIME", "DEP_TIME", "CRS_ARR_TIME", "ARR_TIME",
        "DEP_DELAY", "ARR_DELAY", "DISTANCE", "CANCELLED", "DIVERTED")
    assert diff([tuple(r) for r in fact.collect()], [tuple(r) for r in landing.collect()]) == ""
