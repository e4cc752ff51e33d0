"""Aircraft assignment and crew scoring: worked case, brute-force reference and laws."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from contrail.operators import crew, rotations
from contrail.plans.inputs import ASSIGNMENT_COLUMNS, Inputs

LEG_SCHEMA = (
    "flight_id long, FL_DATE date, AIRLINE_CODE string, FL_NUMBER double, ORIGIN_AIRPORT_CODE string, "
    "DEST_AIRPORT_CODE string, CRS_DEP_TIME int, CRS_ARR_TIME double, DISTANCE double, TOTAL_DELAY double, "
    "ARR_DELAY double"
)


def worked_legs(spark):
    import datetime as dt

    day = dt.date(2023, 5, 15)
    rows = [
        (1, day, "C00", 101.0, "P01", "P02", 600, 700.0, 500.0, 0.0, 0.0),
        (2, day, "C00", 102.0, "P01", "P03", 600, 900.0, 1500.0, 20.0, 20.0),
        (3, day, "C00", 103.0, "P02", "P01", 945, 1100.0, 500.0, 400.0, 400.0),
        (4, day, "C00", 104.0, "P03", "P01", 1200, 1400.0, 1000.0, None, None),
        (5, day, "C00", 105.0, "P01", "P04", 2300, 45.0, 750.0, 0.0, 0.0),
    ]
    legs = rotations.leg_duty_estimates(spark.createDataFrame(rows, LEG_SCHEMA))
    return legs.select(*ASSIGNMENT_COLUMNS)


def by_flight(df):
    return {r["flight_id"]: (r["AIRCRAFT_NO"], r["FLIGHT_LEG_NUMBER"], r["AIRCRAFT_UTILIZATION_MIN"]) for r in
            df.collect()}


def test_worked_case_first_fit(spark):
    got = by_flight(rotations.assign_aircraft(worked_legs(spark), rotations.FIRST_FIT))
    assert got == {1: (1, 1, 150.0), 2: (2, 1, 290.0), 3: (1, 2, 600.0), 4: (2, 2, 500.0), 5: (3, 1, 180.0)}


def test_worked_case_best_fit(spark):
    got = by_flight(rotations.assign_aircraft(worked_legs(spark), rotations.BEST_FIT))
    assert got == {1: (1, 1, 105.0), 2: (2, 1, 225.0), 3: (2, 2, 345.0), 4: (2, 3, 510.0), 5: (2, 4, 660.0)}


def test_worked_case_crew_days(spark):
    days = crew.crew_day_summary(rotations.assign_aircraft(worked_legs(spark), rotations.BEST_FIT))
    intel = {r["CREW_ID"]: r for r in crew.crew_intelligence(days).collect()}
    one, two = intel["C00_CR_0001"], intel["C00_CR_0002"]
    assert (one["TOTAL_FLIGHTS"], one["TOTAL_DUTY_HOURS"], one["AIRCRAFT_UTILIZATION_HOURS"]) == (1, 2.25, 1.75)
    assert (one["FATIGUE_SCORE"], one["FATIGUE_LEVEL"], one["CREW_HEALTH_INDEX"]) == (11.14, "LOW", 88.86)
    assert (one["DUTY_STATUS"], one["DUTY_BREACH"], one["BREACH_HOURS"]) == ("SAFE", "NO", 0.0)
    assert (two["TOTAL_FLIGHTS"], two["TOTAL_DELAY_MIN"], two["AVG_DELAY_PER_FLIGHT"]) == (4, 420.0, 140.0)
    assert (two["TOTAL_DUTY_HOURS"], two["AIRCRAFT_UTILIZATION_HOURS"]) == (27.0, 11.0)
    assert (two["FATIGUE_SCORE"], two["FATIGUE_LEVEL"], two["CREW_HEALTH_INDEX"]) == (100.0, "CRITICAL", 0.0)
    assert (two["DUTY_STATUS"], two["DUTY_BREACH"], two["BREACH_HOURS"]) == ("CRITICAL", "YES", 16.0)
    assert two["OPERATIONAL_RECOMMENDATION"] == "Immediate Crew Replacement"
    half = {r["CREW_ID"]: r for r in crew.crew_duty_with_weight(days, 0.5).collect()}
    assert half["C00_CR_0002"]["TOTAL_DUTY_HOURS"] == 23.5


def test_oversized_leg_gets_its_own_aircraft(spark):
    import datetime as dt

    day = dt.date(2023, 5, 15)
    rows = [(1, day, "C00", 1.0, "A", "B", 600, 1800.0, 100.0, 0.0, 0.0),
            (2, day, "C00", 2.0, "A", "B", 2000, 2100.0, 100.0, 0.0, 0.0)]
    legs = rotations.leg_duty_estimates(spark.createDataFrame(rows, LEG_SCHEMA)).select(*ASSIGNMENT_COLUMNS)
    got = by_flight(rotations.assign_aircraft(legs, rotations.BEST_FIT))
    assert got[1][0] == 1 and got[1][2] == 765.0
    assert got[2][0] == 2


def _nan(x):
    return float("nan") if x is None else float(x)


def brute_force(rows, policy, cap=660.0, turnaround=45.0):
    """Direct transcription of the assignment rules: scan the whole fleet for every leg."""
    load_col = rotations.POLICY_LOAD[policy]
    groups = defaultdict(list)
    for r in rows:
        groups[(r["AIRLINE_CODE"], r["FL_DATE"])].append(r)
    out = []

    def key(r):
        return tuple((r[c] is None, r[c] if r[c] is not None else 0) for c in rotations.ASSIGNMENT_ORDER)

    for legs in groups.values():
        fleet = []  # [load, free_at, legs]
        for r in sorted(legs, key=key):
            dep, load = _nan(r["CRS_DEP_MINUTES"]), _nan(r[load_col])
            feasible = [i for i, a in enumerate(fleet) if a[0] + load <= cap and a[1] <= dep]
            if not feasible:
                fleet.append([0.0, 0.0, 0])
                pick = len(fleet) - 1
            elif policy == rotations.FIRST_FIT:
                pick = feasible[0]
            else:
                best = max(fleet[i][0] for i in feasible)
                pick = next(i for i in feasible if fleet[i][0] == best)
            a = fleet[pick]
            a[0] += load
            a[1] = _nan(r["CRS_ARR_MINUTES"]) + turnaround
            a[2] += 1
            out.append((r["AIRLINE_CODE"], r["FL_DATE"], key(r), pick + 1, a[2], round(a[0], 6) if a[0] == a[0] else None))
    return Counter(out)


@pytest.mark.parametrize("policy", [rotations.FIRST_FIT, rotations.BEST_FIT])
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_brute_force(spark, request, policy, folder):
    inp = Inputs(spark, request.getfixturevalue(folder))
    legs = inp.legs.select(*ASSIGNMENT_COLUMNS)
    rows = legs.collect()
    expected = brute_force(rows, policy)
    got = Counter()
    key_cols = rotations.ASSIGNMENT_ORDER
    for r in rotations.assign_aircraft(legs.repartition(3), policy).collect():
        k = tuple((r[c] is None, r[c] if r[c] is not None else 0) for c in key_cols)
        u = r["AIRCRAFT_UTILIZATION_MIN"]
        got[(r["AIRLINE_CODE"], r["FL_DATE"], k, r["AIRCRAFT_NO"], r["FLIGHT_LEG_NUMBER"],
             round(u, 6) if u is not None and u == u else None)] += 1
    assert got == expected


def test_rotation_laws(spark, mid_dir):
    inp = Inputs(spark, mid_dir)
    rows = inp.best_fit.collect()
    assert len(rows) == inp.flights.count()
    assert len({r["flight_id"] for r in rows}) == len(rows)
    per_aircraft = defaultdict(list)
    for r in rows:
        if r["AIRLINE_CODE"] is not None:
            per_aircraft[(r["FL_DATE"], r["AIRCRAFT_ID"])].append(r)
    for legs in per_aircraft.values():
        legs.sort(key=lambda r: r["FLIGHT_LEG_NUMBER"])
        assert [r["FLIGHT_LEG_NUMBER"] for r in legs] == list(range(1, len(legs) + 1))
        for prev, nxt in zip(legs, legs[1:]):
            assert nxt["CRS_DEP_MINUTES"] >= prev["CRS_ARR_MINUTES"] + 45
        if len(legs) > 1:
            assert legs[-1]["AIRCRAFT_UTILIZATION_MIN"] <= 660


def test_fleet_sizes_match_assignments(spark, small_dir):
    inp = Inputs(spark, small_dir)
    sizes = {(r["FL_DATE"], r["AIRLINE_CODE"]): r for r in rotations.fleet_sizes(inp.legs).collect()}
    best = inp.best_fit.groupBy("FL_DATE", "AIRLINE_CODE").agg(
        F.count_distinct("AIRCRAFT_ID").alias("n"), F.count(F.lit(1)).alias("legs"))
    for r in best.collect():
        s = sizes[(r["FL_DATE"], r["AIRLINE_CODE"])]
        assert s["best_fit_aircraft"] == r["n"] and s["flights"] == r["legs"]


def _random_legs(seed, n_groups=6, size=60):
    import random

    import pandas as pd

    rnd = random.Random(seed)
    rows = []
    for g in range(n_groups):
        for _ in range(rnd.randint(1, size)):
            dep = None if rnd.random() < 0.05 else rnd.randrange(0, 1440, 5)
            arr = None if rnd.random() < 0.05 else (None if dep is None else dep + rnd.randrange(30, 400, 5))
            rows.append({
                "AIRLINE_CODE": None if g == 0 else f"A{g % 3}", "FL_DATE": g,
                "CRS_DEP_MINUTES": dep, "CRS_ARR_MINUTES": arr, "FL_NUMBER": float(rnd.randrange(50)),
                "ORIGIN_AIRPORT_CODE": "X", "DEST_AIRPORT_CODE": "Y", "TOTAL_DELAY": 0.0, "DISTANCE": 100.0,
                "ESTIMATED_DUTY_TIME_MIN": None if rnd.random() < 0.03 else float(rnd.randrange(90, 700)),
                "AIRCRAFT_OCCUPIED_MIN": None if rnd.random() < 0.03 else float(rnd.randrange(60, 500)),
            })
    df = pd.DataFrame(rows)
    key = list(rotations.GROUP_KEYS) + list(rotations.ASSIGNMENT_ORDER)
    return df.sort_values(key, na_position="last", kind="mergesort").reset_index(drop=True)


@pytest.mark.parametrize("seed", range(8))
@pytest.mark.parametrize("policy", [rotations.FIRST_FIT, rotations.BEST_FIT])
def test_fleet_kernel_matches_brute_force_across_batches(seed, policy):
    legs = _random_legs(seed)
    records = legs.astype(object).where(legs.notna(), None).to_dict("records")
    expected = brute_force(records, policy)
    batches = [legs.iloc[i:i + 7] for i in range(0, len(legs), 7)]
    out = __import__("pandas").concat(list(rotations._stream_assign(iter(batches), policy, 660.0, 45.0)))
    got = Counter()
    for r in out.astype(object).where(out.notna(), None).to_dict("records"):
        k = tuple((r[c] is None, r[c] if r[c] is not None else 0) for c in rotations.ASSIGNMENT_ORDER)
        u = r["AIRCRAFT_UTILIZATION_MIN"]
        got[(r["AIRLINE_CODE"], r["FL_DATE"], k, r["AIRCRAFT_NO"], r["FLIGHT_LEG_NUMBER"],
             round(u, 6) if u is not None and u == u else None)] += 1
    assert got == expected
