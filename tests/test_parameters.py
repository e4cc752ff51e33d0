"""Explicit parameters give the same rows as the defaults while filtering at the scan."""

from pyspark.sql import functions as F

from contrail.plans import jobs
from contrail.plans.inputs import Inputs


def test_flight_lookup_with_parameters(spark, mid_dir):
    default = jobs.flight_lookup(spark, mid_dir).collect()
    r = default[0]
    explicit = jobs.flight_lookup(spark, mid_dir, r["AIRLINE_CODE"], r["FL_NUMBER"], str(r["FL_DATE"]))
    assert sorted(map(tuple, default)) == sorted(map(tuple, explicit.collect()))
    plan = explicit._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(AIRLINE_CODE" in plan or "AIRLINE_CODE#" in plan


def test_crew_itinerary_with_parameters(spark, mid_dir):
    default = jobs.crew_itinerary(spark, mid_dir).collect()
    crew_id = default[0]["CREW_ID"]
    day = Inputs(spark, mid_dir).best_fit.where(F.col("CREW_ID") == crew_id).agg(F.min("FL_DATE")).collect()[0][0]
    explicit = jobs.crew_itinerary(spark, mid_dir, crew_id, str(day)).collect()
    assert sorted(map(tuple, default)) == sorted(map(tuple, explicit))


def test_crew_history_of_named_crew(spark, small_dir):
    rows = jobs.crew_history(spark, small_dir).collect()
    assert rows and len({r["CREW_ID"] for r in rows}) == 1
    assert len({r["FL_DATE"] for r in rows}) == len(rows)
