"""Steps over many flights run in tasks of bounded size and give the rows that they give in any other number of tasks."""

import json
from collections import Counter

from pyspark.sql import functions as F

from contrail.operators import rotations
from contrail.operators.ordering import ROWS_PER_TASK, spread
from contrail.operators.silver import silver_base
from contrail.plans import layers
from contrail.schemas import FLIGHT_SCHEMA
from contrail.session import Warehouse
from contrail.sources.catalog import publish_table
from contrail.streaming.publish import pack_messages


def test_equal_flights_meet_whatever_the_number_of_tasks(spark):
    # Made-up flights: copies that differ only in the sign of zero or come from several tasks.
    values = [{"ORIGIN": "JFK", "DEP_DELAY": d} for d in (0.0, -0.0, float("nan"), float("nan"), None, None, 5.0)]
    landing = spark.createDataFrame([tuple(v.get(f.name) for f in FLIGHT_SCHEMA) for v in values], FLIGHT_SCHEMA).repartition(3)
    base = silver_base(landing, 5 * ROWS_PER_TASK)
    assert base.rdd.getNumPartitions() == 6
    assert Counter(r["DEP_DELAY"] for r in base.collect()) == Counter([0.0, None, None, 5.0])


def test_an_export_can_be_read_after_the_next_one(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(layers, "EXPORT_TABLES", [("gold", "numbers")])
    wh = Warehouse(f"{tmp_path}/tables", "export_test_")
    publish_table(spark, spark.range(3), wh, "gold", "numbers")
    first = layers.export_layers(spark, wh, f"{tmp_path}/export")
    layers.export_layers(spark, wh, f"{tmp_path}/export")
    assert [tuple(r) for r in first.collect()] == [("gold", "numbers", 3)]
    layers.export_layers(spark, wh)
    layers.export_layers(spark, wh)
    assert spark.read.option("recursiveFileLookup", True).parquet(wh.path("export")).count() == 6


def test_an_airline_day_stays_in_one_task(spark):
    # Made-up legs of ten airline days.
    legs = spark.range(1000).select((F.col("id") % 10).cast("string").alias("AIRLINE_CODE"), F.lit("2022-01-01").alias("FL_DATE"))
    dealt = spread(legs, 3 * ROWS_PER_TASK, *rotations.GROUP_KEYS)
    assert dealt.rdd.getNumPartitions() == 4
    assert dealt.withColumn("task", F.spark_partition_id()).distinct().count() == 10


def test_legs_get_the_same_aircraft_when_fewer_columns_are_kept(spark):
    # Made-up legs of two airline days.
    legs = spark.range(40).select(
        F.col("id").alias("flight_id"), F.date_add(F.lit("2022-01-01").cast("date"), (F.col("id") % 2).cast("int")).alias("FL_DATE"), F.lit("AA").alias("AIRLINE_CODE"),
        (F.col("id") * 30).cast("int").alias("CRS_DEP_MINUTES"), (F.col("id") * 30 + 90.0).alias("CRS_ARR_MINUTES"), F.lit(1.0).alias("FL_NUMBER"),
        *[F.lit("JFK").alias(f"{end}_AIRPORT_CODE") for end in ("ORIGIN", "DEST")], F.lit(0.0).alias("TOTAL_DELAY"), F.lit(100.0).alias("DISTANCE"),
        F.lit(135.0).alias("AIRCRAFT_OCCUPIED_MIN"))
    kept = ("FL_DATE", "AIRLINE_CODE", "flight_id")
    narrow = rotations.assign_aircraft(legs, keep=kept)
    assert narrow.columns[:4] == [*kept, "AIRCRAFT_NO"]
    assert Counter(narrow.collect()) == Counter(rotations.assign_aircraft(legs).select(*narrow.columns).collect())


def test_messages_are_joined_across_batches_without_grouping(spark):
    # Made-up flights, read in batches that end inside messages.
    landing = spark.range(25).select(*[F.col("id").cast(f.dataType).alias(f.name) if f.name == "CRS_DEP_TIME" else F.lit(None).cast(f.dataType).alias(f.name)
                                       for f in FLIGHT_SCHEMA])
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        packed = pack_messages(landing.repartition(3), size=10)
        got = [(r["message_no"], r["flight_count"], [f["CRS_DEP_TIME"] for f in json.loads(r["value"])]) for r in packed.orderBy("message_no").collect()]
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == [(0, 10, [*range(10)]), (1, 10, [*range(10, 20)]), (2, 5, [*range(20, 25)])]
    assert "collect_list" not in packed._jdf.queryExecution().toString()
