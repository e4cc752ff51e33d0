"""Sources and sinks: the yearly CSV reader, layer tables and a timed ingest trigger."""

import tempfile

from pyspark.sql import functions as F

from contrail.operators import yearly
from contrail.schemas import FLIGHT_FIELDS
from contrail.session import Warehouse
from contrail.sources.catalog import prepare_layer, publish_table, read_layer_table
from contrail.sources.files import read_flight_csv, read_yearly, table_path
from contrail.streaming import decode, ingest


def test_csv_reader_gives_the_same_typed_rows(spark, odd_dir):
    table = read_yearly(spark, table_path(odd_dir, "yearly_flights"))
    folder = tempfile.mkdtemp(prefix="csv-") + "/yearly"
    # A CSV export names the empty trailing column the way spreadsheets do.
    table.withColumnRenamed("UNNAMED_27", "Unnamed: 27").write.option("header", True).csv(folder)
    from_csv = yearly.yearly_typed(read_flight_csv(spark, folder))
    expected = yearly.yearly_typed(table)
    assert from_csv.columns == expected.columns
    # CSV writes empty text as NULL; compare the typed measures, which is what the analysis reads.
    measures = list(yearly.YEARLY_MEASURES) + ["ORIGIN", "DEST"]
    assert from_csv.select(measures).exceptAll(expected.select(measures)).count() == 0
    assert expected.select(measures).exceptAll(from_csv.select(measures)).count() == 0


def test_publish_table_overwrites_from_itself(spark):
    wh = Warehouse(tempfile.mkdtemp(prefix="wh-"), prefix="t_")
    prepare_layer(spark, wh, "gold")
    publish_table(spark, spark.range(5).withColumn("v", F.lit(1)), wh, "gold", "numbers")
    current = read_layer_table(spark, wh, "gold", "numbers")
    again = publish_table(spark, current.withColumn("v", F.col("v") + 1), wh, "gold", "numbers")
    assert sorted(r["v"] for r in again.collect()) == [2] * 5
    tables = [r["tableName"] for r in prepare_layer(spark, wh, "gold", drop=("numbers",)).collect()]
    assert "numbers" not in tables


def test_timed_trigger_lands_everything(spark, small_dir):
    root = tempfile.mkdtemp(prefix="timed-")
    source = ingest.TopicSource(small_dir, "parquet", {"pathGlobFilter": "flight_messages.parquet"})
    flights = ingest.ingest_frame(ingest.read_message_stream(spark, source))
    q = ingest.resume_stream(flights, f"{root}/d", f"{root}/c", trigger="1 second")
    try:
        q.processAllAvailable()
    finally:
        q.stop()
    landed = spark.read.parquet(f"{root}/d").select(*FLIGHT_FIELDS)
    from contrail.sources.files import read_messages

    batch = decode.decoded_flights(read_messages(spark, table_path(small_dir, "flight_messages")))
    assert landed.exceptAll(batch).count() == 0 and batch.exceptAll(landed).count() == 0
