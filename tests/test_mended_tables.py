"""Tables that jobs write again: nothing is lost, keys agree, and earlier readers keep their files."""

import datetime

from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from contrail.operators import risk, upsert
from contrail.plans import layers
from contrail.session import Warehouse
from contrail.sources.catalog import publish_table, read_layer_table

LANDED = "FL_DATE string, AIRLINE_CODE string, FL_NUMBER double, ORIGIN string, CRS_DEP_TIME double, DEP_DELAY double, ARR_DELAY double, CANCELLED double"


def landed(spark, *flights):
    return spark.createDataFrame([(f"2022-{m:02d}-01" if m else None, "AA", float(n), "JFK", 900.0, d, d, 0.0) for m, n, d in flights], LANDED)


def streamed(spark, *flights):
    frame = landed(spark, *[f[:3] for f in flights])
    times = spark.createDataFrame([(float(n), d, datetime.datetime(2023, 1, t), 0, t, 0) for _, n, d, t in flights],
                                  "FL_NUMBER double, DEP_DELAY double, timestamp timestamp, partition int, offset long, position int")
    return frame.join(times, ["FL_NUMBER", "DEP_DELAY"])


def held(df):
    return {(r.FL_NUMBER, r.source, r.DEP_DELAY) for r in df.collect()}


def test_merges_lose_nothing(spark, tmp_path):
    target = f"{tmp_path}/flights"
    landed(spark, (1, 9, 9.0)).withColumn("FL_MONTH", F.lit("2022-01")).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").partitionBy("FL_MONTH").parquet(target)  # an interrupted first write
    first = upsert.merge_into(spark, target, landed(spark, (1, 1, 1.0), (2, 2, 2.0), (None, 3, 3.0)), streamed(spark, (1, 1, 5.0, 5)))
    assert held(first) == {(1, "stream", 5.0), (2, "landing", 2.0), (3, "landing", 3.0)}
    grown = landed(spark, (1, 1, 1.0), (2, 2, 2.0), (None, 3, 3.0), (3, 4, 4.0), (2, 5, 5.0))
    second = upsert.merge_into(spark, target, grown, streamed(spark, (1, 1, 4.0, 4), (2, 6, 6.0, 6)))
    wanted = {(1, "stream", 5.0), (2, "landing", 2.0), (3, "landing", 3.0), (4, "landing", 4.0), (5, "landing", 5.0), (6, "stream", 6.0)}
    assert held(second) == wanted and second.count() == 6
    assert held(upsert.merge_into(spark, target, grown, streamed(spark, (2, 6, 6.0, 6)))) == wanted


def test_a_replaced_table_keeps_its_earlier_readers(spark, tmp_path):
    wh = Warehouse(str(tmp_path), "versions_")
    first = publish_table(spark, spark.range(3), wh, "silver", "numbers")
    second = publish_table(spark, read_layer_table(spark, wh, "silver", "numbers").where("id > 0"), wh, "silver", "numbers")
    assert (first.count(), second.count(), read_layer_table(spark, wh, "silver", "numbers").count()) == (3, 2, 2)
    spark.sql("DROP TABLE versions_silver.numbers")
    assert read_layer_table(spark, wh, "silver", "numbers").count() == 2


def test_star_facts_share_their_keys(spark, small_dir, tmp_path):
    wh = Warehouse(str(tmp_path))
    layers.build_star(spark, spark.read.parquet(f"{small_dir}/flight_landing.parquet"), wh)
    star = layers.read_star(spark, wh)
    both = star["flight_fact"].join(star["delay_fact"], "flight_id")
    assert both.count() == star["flight_fact"].count() == star["delay_fact"].count()


def flights(spark, months):
    rows = [(datetime.date(2022, m, 1 + i % 28), ("AA", "BB")[i % 2], float(i), "JFK", ("LAX", "SFO", None)[i % 3], 900 + i, 1000.0 + i, 800.0, float(i % 4 * 10), 0.0, 0.0) for m in months for i in range(60)]
    return spark.createDataFrame(rows, "FL_DATE date, AIRLINE_CODE string, FL_NUMBER double, ORIGIN_AIRPORT_CODE string, DEST_AIRPORT_CODE string, "
                                 "CRS_DEP_TIME int, CRS_ARR_TIME double, DISTANCE double, ARR_DELAY double, CANCELLED double, DIVERTED double")


def test_a_single_month_is_scored_whole(spark):
    assert risk.arrival_delay_risk(flights(spark, [5])).where("delay_probability between 0 and 1").count() == 60
    assert risk.arrival_delay_risk(flights(spark, [5]).limit(0)).count() == 0


def test_scores_equal_the_fitted_model(spark):
    rows = risk.schedule_features(flights(spark, [1, 2])).withColumn("_label", (F.col("ARR_DELAY") >= 15).cast("double"))
    model = risk._pipeline("_label").fit(rows.where("AIRLINE_CODE = 'AA' or FL_NUMBER > 9"))
    new = rows.withColumn("_AIRLINE_CODE", F.when(F.col("FL_NUMBER") < 5, "new").otherwise(F.col("_AIRLINE_CODE")))
    apart = model.transform(new).select(F.abs(vector_to_array("_prob")[1] - risk._score_column(model)).alias("d"))
    assert apart.agg(F.max("d")).first()[0] < 1e-9
