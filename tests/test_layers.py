"""Layer builds: silver keys, gold laws, and a rerun of the whole chain changing nothing."""

from pyspark.sql import functions as F

from contrail.plans import jobs, layers
from contrail.plans.inputs import Inputs
from contrail.sources.catalog import read_layer_table


def test_silver_keys_are_unique_and_shared(spark, odd_dir):
    inp = Inputs(spark, odd_dir)
    flights, delays = inp.flights, inp.delays
    n = inp.landing.distinct().count()
    assert flights.count() == delays.count() == n
    assert flights.select("flight_id").distinct().count() == n
    assert flights.join(delays, "flight_id", "left_anti").count() == 0
    assert delays.where(F.col("TOTAL_DELAY").isNull()).count() == 0


def test_full_refresh_is_repeatable(spark, small_dir):
    first = sorted(tuple(r) for r in jobs.full_refresh_run(spark, small_dir).collect())
    second = sorted(tuple(r) for r in jobs.full_refresh_run(spark, small_dir).collect())
    assert first == second and len(first) == 17
    wh = Inputs(spark, small_dir).warehouse
    silver_n = read_layer_table(spark, wh, "silver", "flight_fact").count()
    for mart in ("airline_performance", "distance_band_performance", "time_bucket_performance",
                 "monthly_performance"):
        total = read_layer_table(spark, wh, "gold", mart).agg(F.sum("TOTAL_FLIGHTS")).collect()[0][0]
        assert total == silver_n
    meta = {r["TABLE_NAME"]: r for r in read_layer_table(spark, wh, "gold", "gold_metadata").collect()}
    assert set(meta) == set(layers.GOLD_MARTS)
    assert all(r["VALIDATION_STATUS"] == "PASS" for r in meta.values())


def test_star_build_bounds_files(spark, small_dir):
    out = {r["table_name"]: (r["rows"], r["columns"]) for r in jobs.star_schema_build(spark, small_dir).collect()}
    assert out["flight_fact"][1] == 15 and out["delay_fact"][1] == 6
    assert out["airline_dim"][1] == 4 and out["airport_dim"][1] == 2
    wh = Inputs(spark, small_dir).warehouse
    fact_files = spark.read.parquet(layers.star_path(wh, "flight_fact")).inputFiles()
    assert len(fact_files) <= 10
