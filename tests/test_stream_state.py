"""Boards, bursts and send gaps don't depend on how a stream is cut or ordered; stored delay summaries and copy counts."""

import random
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from contrail.operators.delay_sketches import daily_delay_sketches, period_delays
from contrail.operators.reconcile import copies_difference
from contrail.plans import jobs
from contrail.plans.inputs import Inputs
from contrail.streaming import board, flows, gaps
from contrail.streaming.ingest import TopicSource, read_message_stream, run_to_end


def scattered(df, folder, files, seed):
    """Write the rows to so many files in random order, to be read one file a batch."""
    order = list(range(files))
    random.Random(seed).shuffle(order)
    placed = df.withColumn("_f", F.abs(F.hash(F.lit(seed), *[c for c in df.columns if c != "value"])) % files).persist()
    for k in order:
        placed.where(F.col("_f") == k).drop("_f").coalesce(1).write.mode("append").parquet(folder)
    placed.unpersist()
    return folder


def rows(df):
    return Counter(map(tuple, df.collect()))


def test_board_in_any_order_and_after_restarts(spark, odd_dir):
    root, messages = tempfile.mkdtemp(prefix="board-"), Inputs(spark, odd_dir).messages
    topic = TopicSource(f"{root}/topic", options={"maxFilesPerTrigger": "1"})
    for seed in (1, 2):
        part = messages.where(F.col("offset") % 2 == seed - 1)
        scattered(part, f"{root}/topic", 5, seed)
        run_to_end(board.keep_board(board.flight_versions(read_message_stream(spark, topic)), f"{root}/board"))
    assert rows(board.read_board(spark, f"{root}/board")) == rows(jobs.stream_latest_flight(spark, odd_dir))
    entries = spark.read.parquet(f"{root}/board/board")
    last = entries.where(F.col("batch") == entries.agg(F.max("batch")).first()[0])
    newest = messages.agg(F.max(F.to_date("timestamp"))).first()[0]
    # Only flights of the last days are still carried along.
    assert entries.where("closed = 1").count() > 0
    assert last.where((F.col("closed") == 0) & (F.datediff(F.lit(newest), "FL_DATE") > 40)).isEmpty()


def test_bursts_join_in_any_order(spark):
    # Scheduled times, each left 15 minutes later; the last flight leaves after midnight.
    times = [44, 143, 243, 445, 544, 544, 645, 2335]
    late = [("AAA", "2023-01-31", float(t), 15.0) for t in times] + [("BBB", "2023-01-31", 44.0, 15.0), ("AAA", "2023-01-31", 2300.0, 75.0)]
    other = [("AAA", "bad", 100.0, 99.0), (None, "2023-01-31", 100.0, 99.0), ("AAA", "2023-01-31", 100.0, 14.0), ("AAA", "2023-01-31", None, 99.0)]
    root = tempfile.mkdtemp(prefix="bursts-")
    scattered(spark.createDataFrame(late + other, flows.BURST_COLUMNS), f"{root}/flights", 6, 4)
    stream = spark.readStream.schema(flows.BURST_COLUMNS).option("maxFilesPerTrigger", 1).parquet(f"{root}/flights")
    run_to_end(flows.snapshot_stream(flows.delay_bursts(stream), f"{root}/d", f"{root}/c"))
    found = sorted((r.ORIGIN, f"{r.burst_start:%d %H:%M}", f"{r.burst_end:%d %H:%M}", r.flights, r.total_dep_delay) for r in spark.read.parquet(f"{root}/d").collect())
    assert found == [("AAA", "31 00:59", "31 01:58", 2, 30.0), ("AAA", "31 02:58", "31 02:58", 1, 15.0), ("AAA", "31 05:00", "31 05:59", 3, 45.0),
                     ("AAA", "31 07:00", "31 07:00", 1, 15.0), ("AAA", "31 23:50", "01 00:15", 2, 90.0), ("BBB", "31 00:59", "31 00:59", 1, 15.0)]


def test_sends_wait_for_both_logs(spark, odd_dir):
    root, inp = tempfile.mkdtemp(prefix="gaps-"), Inputs(spark, odd_dir)
    # Some messages are taken away or come at the wrong time.
    shifted = F.when(F.col("offset") % 5 == 1, F.col("timestamp") + F.expr("INTERVAL 11 MINUTES")).otherwise(F.col("timestamp"))
    messages = inp.messages.where("offset % 4 <> 0").withColumn("timestamp", shifted)
    logs = {"sends": inp.sends, "messages": messages}
    read = lambda name: spark.readStream.schema(logs[name].schema).option("maxFilesPerTrigger", 2).parquet(f"{root}/{name}")

    def run():
        missing = gaps.undelivered_sends(read("sends"), read("messages"), lateness="365 days")
        run_to_end(flows.append_stream(missing, f"{root}/d", f"{root}/c"))
        return spark.read.schema(missing.schema).parquet(f"{root}/d")

    scattered(inp.sends, f"{root}/sends", 4, 1)
    scattered(messages.where("partition = 0"), f"{root}/messages", 3, 2)
    assert run().isEmpty()
    scattered(messages.where("partition <> 0"), f"{root}/messages", 3, 3)
    assert run().isEmpty()
    for name, time in (("sends", "sent_at"), ("messages", "timestamp")):
        gaps.closing(spark, logs[name], time).write.mode("append").parquet(f"{root}/{name}")
    m = {(r.partition, r.offset): r.timestamp for r in messages.collect()}
    late = lambda s: (s.partition, s.offset) not in m or abs((m[s.partition, s.offset] - s.sent_at).total_seconds()) > 600
    wanted = Counter(tuple(s[c] for c in gaps.SEND_COLUMNS) for s in inp.sends.collect() if late(s))
    assert rows(run()) == wanted and 3 < wanted.total() < inp.sends.count()


@pytest.mark.parametrize("folder", ["mid_dir", "odd_dir"])
def test_delay_percentiles_are_within_one_percent(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    delays = defaultdict(list)
    for f in Inputs(spark, data_dir).flights.where("FL_DATE IS NOT NULL AND ARR_DELAY IS NOT NULL").select("AIRLINE_CODE", "FL_DATE", "ARR_DELAY").collect():
        for month in (f.FL_DATE.strftime("%Y-%m"), "ALL"):
            delays[f.AIRLINE_CODE, month].append(f.ARR_DELAY)
    found = jobs.daily_delay_sketches(spark, data_dir).collect()
    assert {(r.AIRLINE_CODE, r.month): r.n for r in found} == {k: len(v) for k, v in delays.items()}
    for r in found:
        ordered = sorted(delays[r.AIRLINE_CODE, r.month])
        for q, value in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            first, last = ordered.index(value) + 1, len(ordered) - ordered[::-1].index(value)
            assert first - 0.01 * r.n - 1 <= q * r.n <= last + 0.01 * r.n + 1


def test_large_days_keep_small_summaries_and_new_flights_add_their_own(spark):
    flights = spark.range(300_000).select(F.lit("AA").alias("AIRLINE_CODE"), F.date_add(F.lit("2022-01-30").cast("date"), (F.col("id") % 3).cast("int")).alias("FL_DATE"),
                                          ((F.col("id") * 7919) % 300_000).cast("double").alias("ARR_DELAY"))
    early, new = (daily_delay_sketches(flights.where(c)) for c in ("id < 200000", "id >= 200000 AND id % 3 = 1"))
    assert early.agg(F.max(F.octet_length("delays"))).first()[0] < 40_000
    both = {r.month: r for r in period_delays(early.unionByName(new)).collect()}
    assert (both["ALL"].n, both["2022-01"].n, both["2022-02"].n) == (233_333, 166_667, 66_666)
    assert abs(both["ALL"].p50 / 300_000 - 0.5) < 0.01 and abs(both["2022-01"].p90 / 300_000 - 0.9) < 0.01


def test_one_complete_run_leaves_no_difference(spark, odd_dir):
    landed = jobs.stream_flight_ingest(spark, odd_dir)
    streamed = jobs.decode.decoded_flights(Inputs(spark, odd_dir).messages)
    assert copies_difference(landed, streamed).isEmpty()
    doubled = copies_difference(landed.unionByName(landed.limit(1)), streamed).collect()
    assert len(doubled) == 1 and doubled[0].landed_copies == doubled[0].streamed_copies + 1
