"""Hand-worked edge cases of the column expressions and small operators."""

import pytest
from pyspark.sql import functions as F

from contrail.functions import (
    clamp_delay,
    delay_severity,
    duty_breach_flag,
    duty_breach_hours,
    duty_status,
    fatigue_level,
    hhmm_to_minutes,
    overnight_arrival,
    parse_decimal_text,
    parse_flight_date,
    resource_id,
    round2,
)
from contrail.operators import marts, quality, rotations, star, yearly


def values(spark, data, schema, expr):
    return [r[0] for r in spark.createDataFrame(data, schema).select(expr.alias("v")).collect()]


def test_parse_decimal_text(spark):
    got = values(spark, [("12.0",), ("x",), (" -5 ",), ("1e2",), ("12,5",), ("-",), ("NA",), (None,), (".5",)],
                 "s string", parse_decimal_text(F.col("s")))
    assert got == [12.0, None, -5.0, 100.0, None, None, None, None, 0.5]


def test_valid_delay_range(spark):
    df = spark.createDataFrame([(-31.0,), (-30.0,), (1800.0,), (1801.0,), (None,)], "DEP_DELAY double")
    assert sorted(r[0] for r in yearly.filter_valid_delay(df).collect()) == [-30.0, 1800.0]


def test_delay_severity(spark):
    got = values(spark, [(14.0,), (15.0,), (59.0,), (60.0,), (179.0,), (180.0,)], "d double",
                 delay_severity(F.col("d")))
    assert got == ["ON_TIME", "MINOR_DELAY", "MINOR_DELAY", "MAJOR_DELAY", "MAJOR_DELAY", "CRITICAL_DELAY"]


def test_clamp_delay(spark):
    assert values(spark, [(-5.0,), (None,), (301.0,)], "d double", clamp_delay(F.col("d"))) == [0.0, 0.0, 300.0]


def test_clock(spark):
    assert values(spark, [(5,), (2359,), (2400,)], "t int", hhmm_to_minutes(F.col("t"))) == [5, 1439, 1440]
    got = values(spark, [(600, 600.0), (600, 595.0)], "d int, a double", overnight_arrival(F.col("d"), F.col("a")))
    assert got == [600.0, 2035.0]


def test_fatigue_levels(spark):
    got = values(spark, [(14.99,), (15.0,), (30.0,), (45.0,), (None,)], "s double", fatigue_level(F.col("s")))
    assert got == ["LOW", "MODERATE", "HIGH", "CRITICAL", None]


def test_duty_status_and_breach(spark):
    df = spark.createDataFrame([(7.99,), (8.0,), (11.0,), (11.01,), (13.0,), (None,)], "h double")
    b = duty_breach_hours(F.col("h"))
    rows = df.select(duty_status(F.col("h")), duty_breach_flag(b), b).collect()
    assert [tuple(r) for r in rows] == [
        ("SAFE", "NO", 0.0), ("MODERATE", "NO", 0.0), ("HIGH", "NO", 0.0), ("HIGH", "YES", 0.01),
        ("CRITICAL", "YES", 2.0), (None, None, None),
    ]


def test_fatigue_term_keeps_null(spark):
    from contrail.functions import fatigue_term

    df = spark.createDataFrame([(None, 10.0), (5.0, 10.0), (0.0, 0.0), (None, 0.0)], "v double, m double")
    got = [r[0] for r in df.select(fatigue_term(F.col("v"), F.col("m"), 20.0)).collect()]
    assert got == [None, 10.0, 0.0, None]


def test_round_half_away_on_shortest_form(spark):
    assert values(spark, [(1.005,), (2.675,), (-1.005,)], "x double", round2(F.col("x"))) == [1.01, 2.68, -1.01]


def test_resource_id_is_never_truncated(spark):
    got = values(spark, [("AA", 7), ("AA", 12345), (None, 1)], "a string, n int",
                 resource_id(F.col("a"), F.col("n"), "AC"))
    assert got == ["AA_AC_0007", "AA_AC_12345", None]


def test_flight_date_parsing(spark):
    got = values(spark, [("2022-02-28",), ("2022-02-30",), ("2022/03/04",), (None,), ("2022-1-05",)],
                 "s string", parse_flight_date(F.col("s")))
    assert [str(g) if g else None for g in got] == ["2022-02-28", None, None, None, None]


def test_fixed_blocks_six_flights(spark):
    df = spark.createDataFrame([(i,) for i in range(1, 7)], "FLIGHT_SEQUENCE int").withColumn(
        "AIRLINE_CODE", F.lit("C00")
    )
    ids = [r["AIRCRAFT_ID"] for r in rotations.assign_fixed_blocks(df).orderBy("FLIGHT_SEQUENCE").collect()]
    assert ids == ["C00_AC_0001"] * 5 + ["C00_AC_0002"]


def test_airport_dim_normalises_city(spark):
    # Made-up airports for the test.
    df = spark.createDataFrame(
        [("X1", " a ", "X1", "A"), ("X1", "B", "X1", "A")],
        "ORIGIN string, ORIGIN_CITY string, DEST string, DEST_CITY string",
    )
    assert sorted(tuple(r) for r in star.airport_dim(df).collect()) == [("X1", "A"), ("X1", "B")]


def test_propagation_mean_and_rate(spark):
    df = spark.createDataFrame([("A", None), ("A", 0.0), ("A", 30.0)], "ORIGIN string, LATE_AIRCRAFT_DELAY double")
    assert yearly.propagation_by_origin(df).collect()[0]["avg_propagation_delay"] == 15.0
    assert yearly.propagation_rate(df).collect()[0]["propagation_rate_pct"] == 33.33


def test_table_health_counts_and_verdicts(spark):
    df = spark.createDataFrame([(1, None), (1, None), (2, 3)], "a int, b int")
    r = quality.table_health(df, "t").collect()[0]
    assert (r["ROWS"], r["NULL_CELLS"], r["DUPLICATE_ROWS"], r["STATUS"]) == (3, 2, 1, "PASS")
    empty = quality.table_health(df.limit(0), "t").collect()[0]
    assert (empty["ROWS"], empty["NULL_CELLS"], empty["DUPLICATE_ROWS"], empty["STATUS"]) == (0, 0, 0, "FAIL")


def test_arrival_departure_ratio_without_departures(spark):
    rows = [("P1", "P40", 0.0, 0.0, 0.0, 0.0)] * 5
    df = spark.createDataFrame(
        rows, "ORIGIN_AIRPORT_CODE string, DEST_AIRPORT_CODE string, DEP_DELAY double, ARR_DELAY double, "
              "CANCELLED double, DIVERTED double",
    )
    perf = {r["AIRPORT_CODE"]: r for r in marts.airport_performance(df).collect()}
    assert perf["P40"]["ARRIVAL_DEPARTURE_RATIO"] == 0.0
    assert perf["P40"]["AIRPORT_DELAY_RANK"] == 0
    assert perf["P1"]["ARRIVAL_DEPARTURE_RATIO"] == 0.0 and perf["P1"]["TOTAL_DEPARTURES"] == 5


def test_reliability_rule_violations(spark):
    df = spark.createDataFrame(
        [("r1", -1.0, "F", 1.0), ("r2", 0.0, "F", 1.0), ("r3", 100.0, "A", 1.0), ("r4", 101.0, "A", 1.0),
         ("r5", None, None, 1.0)],
        "ROUTE_KEY string, ROUTE_RELIABILITY_SCORE double, ROUTE_RELIABILITY_GRADE string, DELAY_PERCENTAGE double",
    )
    assert sorted(r["ROUTE_KEY"] for r in marts.unreliable_routes(df).collect()) == ["r1", "r4"]


@pytest.mark.parametrize("weight, hours", [(1.0, 27.0), (0.5, 23.5)])
def test_duty_weight(spark, weight, hours):
    from contrail.operators import crew

    days = spark.createDataFrame(
        [("2023-05-15", "C00", "C00_CR_0002", "C00_AC_0002", 1125.0, 420.0)],
        "FL_DATE string, AIRLINE_CODE string, CREW_ID string, AIRCRAFT_ID string, DUTY_WINDOW_MIN double, "
        "TOTAL_DELAY_MIN double",
    )
    assert crew.crew_duty_with_weight(days, weight).collect()[0]["TOTAL_DUTY_HOURS"] == hours
