"""Propagation, upsert, approximate measures, risk models and integrity checks against brute force."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from contrail.operators import marts, propagation, quality, risk, star, upsert
from contrail.plans.inputs import Inputs
from contrail.streaming import decode
from tests.frames import roc_auc


def _aircraft_days(rows):
    days = defaultdict(list)
    for r in rows:
        days[(r["FL_DATE"], r["AIRLINE_CODE"], r["AIRCRAFT_ID"])].append(r)
    for legs in days.values():
        legs.sort(key=lambda r: r["FLIGHT_LEG_NUMBER"])
    return days


def test_delay_runs_brute_force(spark, odd_dir):
    inp = Inputs(spark, odd_dir)
    rows = inp.best_fit.collect()
    got = {(r["FL_DATE"], r["AIRLINE_CODE"], r["AIRCRAFT_ID"]): (r["legs"], r["late_legs"], r["longest_late_run"])
           for r in propagation.rotation_delay_runs(inp.best_fit).collect()}
    expected = {}
    for key, legs in _aircraft_days(rows).items():
        best = run = late = 0
        prev = None
        for r in legs:
            is_late = r["ARR_DELAY"] is not None and r["ARR_DELAY"] >= 15
            late += is_late
            run = run + 1 if is_late and prev is not None and prev + 1 == r["FLIGHT_LEG_NUMBER"] and run else (
                1 if is_late else 0)
            prev = r["FLIGHT_LEG_NUMBER"]
            best = max(best, run)
        expected[key] = (len(legs), late, best)
    assert got == expected


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_knock_on_brute_force(spark, request, folder):
    inp = Inputs(spark, request.getfixturevalue(folder))
    rows = inp.best_fit.collect()
    got = {(r["FL_DATE"], r["AIRLINE_CODE"], r["AIRCRAFT_ID"], r["FLIGHT_LEG_NUMBER"]): r["knock_on_delay_min"]
           for r in propagation.knock_on_delay(inp.best_fit).collect()}
    for key, legs in _aircraft_days(rows).items():
        if key[2] is None:
            assert all(key + (leg["FLIGHT_LEG_NUMBER"],) not in got for leg in legs)
            continue
        for k, leg in enumerate(legs):
            pushed = 0.0
            for j in range(k):
                slack = 0.0
                for i in range(j + 1, k + 1):
                    gap = legs[i]["CRS_DEP_MINUTES"] - legs[i - 1]["CRS_ARR_MINUTES"] - 45
                    slack += max(gap, 0.0) if gap == gap else 0.0
                own = max(legs[j]["ARR_DELAY"] or 0.0, 0.0)
                pushed = max(pushed, own - slack)
            assert got[key + (leg["FLIGHT_LEG_NUMBER"],)] == pytest.approx(max(pushed, 0.0))


def test_upsert_brute_force(spark, odd_dir):
    inp = Inputs(spark, odd_dir)
    updates = decode.flatten_messages(decode.decode_messages(inp.messages),
                                      keep=("timestamp", "partition", "offset"), with_position=True)
    got = Counter((tuple(r[k] for k in upsert.NATURAL_KEY), r["source"])
                  for r in upsert.merge_flights(inp.landing, updates).collect())
    assert max(got.values()) == 1

    def norm(v):
        return "NaN" if isinstance(v, float) and v != v else v

    keys = {}
    for r in inp.landing.select(*upsert.NATURAL_KEY).collect():
        keys.setdefault(tuple(norm(r[k]) for k in upsert.NATURAL_KEY), "landing")
    for r in updates.select(*upsert.NATURAL_KEY).collect():
        keys[tuple(norm(r[k]) for k in upsert.NATURAL_KEY)] = "stream"
    assert {(tuple(norm(x) for x in k), s) for (k, s) in got} == set(keys.items())
    # The newest streamed version wins.
    newest = {}
    for r in updates.orderBy("timestamp", "partition", "offset", "position").collect():
        newest[tuple(r[k] for k in upsert.NATURAL_KEY)] = r["DEP_DELAY"]
    merged = {tuple(r[k] for k in upsert.NATURAL_KEY): r["DEP_DELAY"]
              for r in upsert.merge_flights(inp.landing, updates).where("source = 'stream'").collect()}
    assert all(merged[k] == v for k, v in newest.items() if None not in k)


def test_approx_routes_within_five_percent(spark, mid_dir):
    flights = Inputs(spark, mid_dir).flights
    exact = flights.where(F.col("ORIGIN_AIRPORT_CODE").isNotNull() & F.col("DEST_AIRPORT_CODE").isNotNull()).groupBy(
        "AIRLINE_CODE").agg(F.count_distinct("ORIGIN_AIRPORT_CODE", "DEST_AIRPORT_CODE").alias("n"))
    exact = {r["AIRLINE_CODE"]: r["n"] for r in exact.collect()}
    for r in marts.approx_route_count(flights).collect():
        e = exact.get(r["AIRLINE_CODE"], 0)
        assert abs(r["routes"] - e) <= 0.05 * e


def test_quantiles_rank_tolerance(spark, mid_dir):
    flights = Inputs(spark, mid_dir).flights
    values = defaultdict(list)
    for r in flights.where(F.col("ARR_DELAY").isNotNull()).select("AIRLINE_CODE", "ARR_DELAY").collect():
        values[r[0]].append(r[1])
    for r in marts.arrival_delay_quantiles(flights).collect():
        v = sorted(values[r["AIRLINE_CODE"]])
        n = len(v)
        assert r["n"] == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            ranks = [i + 1 for i, x in enumerate(v) if x == r[col]]
            assert ranks and min(abs(rk - q * n) for rk in ranks) <= 0.01 * n + 1


def test_arrival_risk_held_out_auc(spark):
    import os

    flights = Inputs(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")).flights
    scored = risk.arrival_delay_risk(flights, extra=("ARR_DELAY",))
    rows = scored.agg(F.count(F.lit(1)).alias("n"), F.min("delay_probability").alias("lo"),
                      F.max("delay_probability").alias("hi")).collect()[0]
    assert rows["n"] >= 2000 and 0.0 <= rows["lo"] <= rows["hi"] <= 1.0
    auc = roc_auc(scored, "delay_probability", F.col("ARR_DELAY") >= 15)
    assert auc >= 0.55


def test_cancellation_risk_scores_last_month(spark, mid_dir):
    flights = Inputs(spark, mid_dir).flights
    scored = risk.cancellation_risk(flights)
    last = flights.agg(F.max(F.year("FL_DATE") * 12 + F.month("FL_DATE")).alias("m")).collect()[0]["m"]
    expected = flights.where(F.year("FL_DATE") * 12 + F.month("FL_DATE") == last).count()
    stats = scored.agg(F.count(F.lit(1)).alias("n"), F.avg("cancel_probability").alias("p"),
                       F.avg(F.coalesce("CANCELLED", F.lit(0.0))).alias("rate")).collect()[0]
    assert stats["n"] == expected
    # Calibrated on held-out rows: mean predicted risk close to the observed rate.
    assert abs(stats["p"] - stats["rate"]) < 0.02


def test_star_integrity_finds_orphans(spark):
    # Made-up star tables with one orphan of each kind.
    air = spark.createDataFrame([("A", "A: X", "X", 1.0), ("A2", "A2: X", "X", 1.0)],
                                "AIRLINE string, AIRLINE_DOT string, AIRLINE_CODE string, DOT_CODE double")
    port = spark.createDataFrame([("P1", "C"), (None, None)], "AIRPORT_CODE string, CITY string")
    flights = spark.createDataFrame([(1, "X", "P1", None), (2, "Y", "P9", "P1")],
                                    "flight_id long, AIRLINE_CODE string, ORIGIN_AIRPORT_CODE string, "
                                    "DEST_AIRPORT_CODE string")
    delays = spark.createDataFrame([(1,), (3,)], "flight_id long")
    got = {r["check"]: r["value"] for r in quality.star_integrity(
        {"airline_dim": air, "airport_dim": port, "flight_fact": flights, "delay_fact": delays}).collect()}
    assert got["repeated_airline_codes"] == 1 and got["airline_codes"] == 1
    assert got["flights_without_airline"] == 1 and got["flights_without_origin"] == 1
    assert got["flights_without_dest"] == 0 and got["delays_without_flight"] == 1


def test_business_rules_catch_bad_rows(spark):
    c = spark.createDataFrame
    gold = {
        "executive_dashboard": c([(101.0, 0.0, 0.0)], "DELAY_PERCENTAGE double, CANCELLATION_PERCENTAGE double, "
                                                      "DIVERSION_PERCENTAGE double"),
        "airline_performance": c([(50.0, 10.0, 0), (50.0, 10.0, 5)], "ON_TIME_PERCENTAGE double, "
                                                                     "DELAY_PERCENTAGE double, TOTAL_FLIGHTS long"),
        "airport_performance": c([(0, 1.0), (3, -1.0), (3, None)], "TOTAL_TRAFFIC long, ARRIVAL_DEPARTURE_RATIO double"),
        "route_performance": c([(-1.0, 1.0), (50.0, 101.0)], "ROUTE_RELIABILITY_SCORE double, DELAY_PERCENTAGE double"),
        "crew_intelligence": c([(101.0, -1.0, 1.0), (10.0, 90.0, -2.0)], "FATIGUE_SCORE double, "
                                                                        "CREW_HEALTH_INDEX double, TOTAL_DUTY_HOURS double"),
    }
    days = c([(-5.0,), (5.0,)], "DUTY_WINDOW_MIN double")
    got = {r["rule"]: r["violations"] for r in quality.business_rule_checks(gold, days).collect()}
    assert got == {"executive_over_100": 1, "airline_out_of_range": 1, "airport_out_of_range": 2,
                   "route_out_of_range": 2, "crew_out_of_range": 2, "crew_negative_window": 1}


def test_star_facts_share_keys(spark, odd_dir):
    tables = star.star_tables(Inputs(spark, odd_dir).landing)
    f = tables["flight_fact"].select("flight_id", "FL_DATE")
    d = tables["delay_fact"].select("flight_id")
    assert f.count() == d.count() == f.select("flight_id").distinct().count()
    assert f.join(d, "flight_id", "left_anti").count() == 0


def test_merge_into_rewrites_only_touched_months(spark, small_dir):
    import glob
    import os
    import tempfile

    inp = Inputs(spark, small_dir)
    updates = decode.flatten_messages(decode.decode_messages(inp.messages),
                                      keep=("timestamp", "partition", "offset"), with_position=True)
    target = tempfile.mkdtemp(prefix="history-") + "/flight_history"
    month = upsert.flight_month(F.col("FL_DATE"))
    months = sorted({r[0] for r in updates.select(month).distinct().collect() if r[0]})
    upsert.merge_into(spark, target, inp.landing, updates.where(month == months[0]))
    before = {p: os.path.getmtime(p) for p in glob.glob(f"{target}/FL_MONTH=*/*.parquet")}
    merged = upsert.merge_into(spark, target, inp.landing, updates)
    after = {p: os.path.getmtime(p) for p in glob.glob(f"{target}/FL_MONTH=*/*.parquet")}
    touched = {f"FL_MONTH={m}" for m in months} | {"FL_MONTH=__HIVE_DEFAULT_PARTITION__"}
    kept = {p for p in before if not any(f"/{t}/" in p for t in touched)}
    assert kept and all(after.get(p) == before[p] for p in kept)
    expected = upsert.merge_flights(inp.landing, updates).select(*upsert.MERGED_COLUMNS)
    from tests.frames import diff

    assert diff([tuple(r) for r in merged.collect()], [tuple(r) for r in expected.collect()]) == ""
    assert dict(merged.dtypes)["FL_DATE"] == "string"
