"""Decoding, streaming ingest, restarts, de-duplication, running views and publishing."""

import tempfile
import time
from collections import Counter

from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from contrail.schemas import FLIGHT_FIELDS, MESSAGE_SCHEMA
from contrail.sources.files import read_landing, read_messages, table_path
from contrail.streaming import decode, flows, ingest, publish
from contrail.streaming.batch_log import BatchLog, read_batch_log


def messages_of(spark, values):
    rows = [("t", 0, i, None, 0, None, None if v is None else bytearray(v.encode())) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA).withColumn("timestamp", F.current_timestamp())


def test_decoding_rules(spark):
    # Made-up message values, including broken ones.
    values = [
        '[{"FL_DATE":"2022-01-01","DEP_DELAY":1},{"FL_DATE":"2022-01-02"}]',
        '{"FL_DATE":"2022-01-03","DEP_DELAY":3}',
        "[]",
        "nope",
        '[{"FL_DATE":"2022-01-04"',
        None,
        '[{"DEP_DELAY":"5","FL_DATE":"2022-01-05"},{"DEP_DELAY":NaN}]',
        '[{"fl_date":"2022-01-06","Extra":1}]',
    ]
    msgs = messages_of(spark, values)
    flights = decode.decoded_flights(msgs).collect()
    assert len(flights) == 2 + 1 + 2 + 1
    assert sorted((r["FL_DATE"], r["DEP_DELAY"]) for r in flights if r["FL_DATE"]) == [
        ("2022-01-01", 1.0), ("2022-01-02", None), ("2022-01-03", 3.0), ("2022-01-05", None)]
    assert sum(1 for r in flights if all(r[c] is None for c in FLIGHT_FIELDS)) == 2
    reasons = {r["offset"]: r["reason"] for r in decode.rejected_messages(msgs).collect()}
    assert reasons == {2: "EMPTY", 3: "MALFORMED", 4: "MALFORMED", 5: "NULL_VALUE"}


def test_only_complete_json_of_the_right_types_counts(spark):
    # Made-up message values, each with one fault or oddity, and the (FL_DATE, DEP_DELAY) of the flights it holds.
    cases = {
        '[{"FL_DATE":"a"}] junk': [],
        '[{"FL_DATE":"a"}][{"FL_DATE":"b"}]': [],
        '[{"FL_DATE":"a"}],[{"FL_DATE":"b"}]': [],
        '{"FL_DATE":"a"},{"FL_DATE":"b"}': [],
        '{"FL_DATE":"a"} {"FL_DATE":"b"}': [],
        "[{'FL_DATE':'a'}]": [],
        '"text"': [],
        "5": [],
        "  ": [],
        ' \n[ {"FL_DATE" : "a" , "DEP_DELAY" : 1} ]\n': [("a", 1.0)],
        '[{"FL_DATE":5,"DEP_DELAY":2}]': [(None, 2.0)],
        '[{"FL_DATE":{"x":[1]},"DEP_DELAY":2}]': [(None, 2.0)],
        '[{"FL_DATE":true,"DEP_DELAY":false}]': [(None, None)],
        '[{"FL_DATE":"Infinity","DEP_DELAY":"Infinity"}]': [("Infinity", None)],
        '[{"FL_DATE":"a","DEP_DELAY":1},5,"x",[2],null]': [("a", 1.0)] + 4 * [(None, None)],
        r'[{"FL_DATE":"say \"DEP_DELAY\":\"1\"","DEP_DELAY":3}]': [('say "DEP_DELAY":"1"', 3.0)],
    }
    flights = decode.flatten_messages(decode.decode_messages(messages_of(spark, list(cases))), keep=("offset",), with_position=True)
    got = {i: [] for i in range(len(cases))}
    for r in flights.orderBy("offset", "position").collect():
        got[r["offset"]].append((r["FL_DATE"], r["DEP_DELAY"]))
    assert dict(zip(cases, got.values())) == cases


def _stream_ingest(spark, data_dir, root):
    source = ingest.TopicSource(data_dir, "parquet", {"pathGlobFilter": "flight_messages.parquet"})
    q = ingest.land_stream(ingest.ingest_frame(ingest.read_message_stream(spark, source)), f"{root}/d", f"{root}/c")
    return ingest.run_to_end(q)


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_stream_equals_batch_and_restart_adds_nothing(spark, small_dir):
    root = tempfile.mkdtemp(prefix="ingest-")
    progress = _stream_ingest(spark, small_dir, root)
    landed = _rows(spark.read.parquet(f"{root}/d").select(*FLIGHT_FIELDS))
    batch = _rows(decode.decoded_flights(read_messages(spark, table_path(small_dir, "flight_messages"))))
    assert landed == batch
    again = _stream_ingest(spark, small_dir, root)
    assert _rows(spark.read.parquet(f"{root}/d").select(*FLIGHT_FIELDS)) == batch
    assert sum(p["numInputRows"] for p in again) == 0
    metrics = ingest.ingest_metrics(spark, progress).collect()
    assert metrics[-1]["running_flights"] == sum(batch.values())


def test_every_batch_is_reported(spark):
    kept = "spark.sql.streaming.numRecentProgressUpdates"
    root = tempfile.mkdtemp(prefix="batches-")
    messages_of(spark, ['{"DEP_DELAY":1}'] * 18).repartition(18, "offset").write.option("maxRecordsPerFile", 1).parquet(f"{root}/topic")
    before = spark.conf.get(kept)
    spark.conf.set(kept, "12")
    try:
        source = ingest.TopicSource(f"{root}/topic", options={"maxFilesPerTrigger": "1"})
        q = ingest.land_stream(ingest.ingest_frame(ingest.read_message_stream(spark, source)), f"{root}/d", f"{root}/c")
        last = ingest.ingest_metrics(spark, ingest.run_to_end(q)).orderBy(F.desc("batch_id")).first()
        assert len(q.recentProgress) <= 12
    finally:
        spark.conf.set(kept, before)
    assert (last["running_flights"], last["nonempty_batches"]) == (18, 18)


def test_dedup_law(spark, odd_dir):
    msgs = read_messages(spark, table_path(odd_dir, "flight_messages"))
    root = tempfile.mkdtemp(prefix="dedup-")
    source = ingest.TopicSource(odd_dir, "parquet", {"pathGlobFilter": "flight_messages.parquet"})
    stream = ingest.read_message_stream(spark, source)
    ingest.run_to_end(flows.append_stream(flows.deduplicated_flights(stream), f"{root}/d", f"{root}/c"))
    got = _rows(spark.read.parquet(f"{root}/d"))
    rows = msgs.where(F.col("value").isNotNull()).collect()
    first = {}
    for r in sorted(rows, key=lambda r: (r["timestamp"], r["partition"], r["offset"])):
        first.setdefault(bytes(r["value"]), (r["partition"], r["offset"]))
    keep = spark.createDataFrame(list(first.values()), "partition int, offset long")
    expected = _rows(decode.decoded_flights(msgs.join(keep, ["partition", "offset"])).select(*flows.DEDUP_COLUMNS))
    assert got == expected


def test_hourly_flow_matches_batch(spark, small_dir):
    root = tempfile.mkdtemp(prefix="hourly-")
    source = ingest.TopicSource(small_dir, "parquet", {"pathGlobFilter": "flight_messages.parquet"})
    ingest.run_to_end(flows.snapshot_stream(flows.hourly_flow(ingest.read_message_stream(spark, source)),
                                            f"{root}/d", f"{root}/c"))
    msgs = read_messages(spark, table_path(small_dir, "flight_messages"))
    got = {r["window_start"]: (r["messages"], r["flights"]) for r in spark.read.parquet(f"{root}/d").collect()}
    assert sum(m for m, _ in got.values()) == msgs.count()
    assert sum(f for _, f in got.values()) == decode.decoded_flights(msgs).count()


def test_publish_round_trip(spark, odd_dir):
    landing = read_landing(spark, table_path(odd_dir, "flight_landing"))
    packed = publish.pack_messages(landing, size=1000)
    rows = packed.collect()
    assert all(r["flight_count"] == 1000 for r in rows[:-1] if r["message_no"] != max(x["message_no"] for x in rows))
    assert sorted(r["message_no"] for r in rows) == list(range(len(rows)))
    as_topic = packed.select(F.col("value").cast("binary").alias("value"))
    decoded = _rows(decode.decoded_flights(as_topic))
    clean = landing.select(*decode.clean_flight_columns())
    assert decoded == _rows(clean)
    # Every flight of message k sorts no later than every flight of message k + 1.
    bounds = packed.select(
        "message_no",
        F.explode(F.from_json("value", "array<struct<FL_DATE:string,CRS_DEP_TIME:double>>")).alias("f"),
    ).groupBy("message_no").agg(F.min("f.FL_DATE").alias("lo"), F.max("f.FL_DATE").alias("hi")).orderBy(
        "message_no").collect()
    for a, b in zip(bounds, bounds[1:]):
        assert a["hi"] is None or b["lo"] is None or a["hi"] <= b["lo"]


def test_publish_writes_and_reports(spark, small_dir):
    landing = read_landing(spark, table_path(small_dir, "flight_landing"))
    target = tempfile.mkdtemp(prefix="outbox-") + "/topic"
    report = publish.publish_messages(publish.pack_messages(landing), target).collect()[0]
    assert report["rows_sent"] == landing.count()
    assert report["messages_sent"] == spark.read.parquet(target).count()


def test_ingest_job_records_batch_metrics_once(spark, small_dir):
    from contrail.plans import jobs
    from contrail.plans.inputs import Inputs

    landed = jobs.stream_flight_ingest(spark, small_dir).count()
    again = jobs.stream_flight_ingest(spark, small_dir).count()
    assert landed == again
    metrics = read_batch_log(spark, jobs.landing_log(Inputs(spark, small_dir))).collect()
    assert sum(r["flights"] for r in metrics) == landed
    assert all(r["messages"] > 0 for r in metrics)


def test_timed_stream_is_recorded_while_it_runs(spark):
    root = tempfile.mkdtemp(prefix="timed-")
    messages_of(spark, ['[{"DEP_DELAY":1},{"DEP_DELAY":2}]', "no json"] * 6).repartition(4, "offset").write.parquet(f"{root}/topic")

    def land(seen):
        source = ingest.TopicSource(f"{root}/topic", options={"maxFilesPerTrigger": "1"})
        flights = ingest.ingest_frame(ingest.read_message_stream(spark, source))
        with BatchLog(spark, f"{root}/log", "timed") as log:
            query = log.follow(ingest.land_stream(flights, f"{root}/d", f"{root}/c", "100 milliseconds", name="timed"))
            deadline = time.monotonic() + 60
            while not seen() and time.monotonic() < deadline:
                time.sleep(0.2)
            assert query.isActive
            query.stop()

    def logged(messages):
        try:
            return read_batch_log(spark, f"{root}/log").agg(F.sum("messages")).first()[0] == messages
        except AnalysisException:  # the first batch has not ended
            return False

    land(lambda: logged(12))
    messages_of(spark, ['{"DEP_DELAY":1}'] * 3).write.mode("append").parquet(f"{root}/topic")
    land(lambda: logged(15))
    last = read_batch_log(spark, f"{root}/log").orderBy(F.desc("batch_id")).first()
    assert last["running_flights"] == 15 == spark.read.parquet(f"{root}/d").count()
    assert read_batch_log(spark, f"{root}/log").select("run_id").distinct().count() == 2


def test_messages_are_parsed_once(spark, small_dir):
    messages = read_messages(spark, table_path(small_dir, "flight_messages"))
    for df in (decode.decoded_flights(messages), decode.rejected_messages(messages), decode.ingest_totals(messages), flows.hourly_flow(messages)):
        plan = df._jdf.queryExecution().optimizedPlan().toString()
        assert 1 <= plan.count("from_json(") <= 3
