"""Running views over the flight stream: hourly flow, per-origin delay, late flights, de-duplication.

Aggregated views keep one row per hour or per origin in state, run in
``complete`` mode without a watermark (so no late message is ever dropped) and
replace a small Parquet snapshot on every batch through ``foreachBatch``,
which is idempotent when a batch is retried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions import hhmm_to_minutes, nan_to_null, parse_flight_date, utc_date
from contrail.streaming.decode import decode_messages, flatten_messages


def hourly_flow(messages: DataFrame) -> DataFrame:
    """Messages, flights and mean departure delay per UTC hour of message time.

    Works on whole messages: the flight count and the delay sum come from the
    decoded array with higher-order functions, so nothing is exploded.
    """
    decoded = decode_messages(messages)
    delays = F.transform(F.coalesce(F.col("flights"), F.array()), lambda f: nan_to_null(f["DEP_DELAY"]))
    known = F.filter(delays, lambda d: d.isNotNull())
    per_message = decoded.select(
        "timestamp",
        F.col("flight_count").alias("_flights"),
        F.aggregate(known, F.lit(0.0), lambda acc, d: acc + d).alias("_dep_sum"),
        F.size(known).cast("long").alias("_dep_n"),
    )
    agg = per_message.groupBy(F.window("timestamp", "1 hour")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum("_flights").cast("long").alias("flights"),
        F.sum("_dep_sum").alias("_s"),
        F.sum("_dep_n").alias("_n"),
    )
    return agg.select(
        F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
        "messages", "flights", F.when(F.col("_n") > 0, F.col("_s") / F.col("_n")).alias("avg_dep_delay"),
    )


def origin_running_delay(messages: DataFrame, late_from: float = 15.0) -> DataFrame:
    """Flights, delayed departures and mean departure delay per origin as given."""
    flights = flatten_messages(decode_messages(messages))
    return flights.groupBy("ORIGIN").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("DEP_DELAY") >= late_from).alias("delayed_flights"),
        F.avg("DEP_DELAY").alias("avg_dep_delay"),
    )


def late_flights(messages: DataFrame, max_lag_days: int = 2) -> DataFrame:
    """Flights reaching the stream more than ``max_lag_days`` after their flight date (UTC)."""
    flights = flatten_messages(decode_messages(messages), keep=("partition", "offset", "timestamp"))
    dated = flights.select(
        "partition", "offset", parse_flight_date(F.col("FL_DATE")).alias("FL_DATE"), "AIRLINE_CODE",
        "FL_NUMBER", "ORIGIN", F.datediff(utc_date(F.col("timestamp")), parse_flight_date(F.col("FL_DATE")))
        .cast("int").alias("lag_days"),
    )
    return dated.where(F.col("lag_days") > max_lag_days)


def first_copies(messages: DataFrame) -> DataFrame:
    """Messages with a non-NULL value, each distinct value once.

    State holds a SHA-256 digest per distinct value rather than the value
    itself, so it grows by 32 bytes per message. No watermark: a copy re-sent
    at any later time is still recognised.
    """
    return (
        messages.where(F.col("value").isNotNull())
        .withColumn("_digest", F.sha2(F.col("value"), 256))
        .dropDuplicates(["_digest"])
        .drop("_digest")
    )


DEDUP_COLUMNS = (
    "FL_DATE", "AIRLINE_CODE", "FL_NUMBER", "ORIGIN", "DEST", "CRS_DEP_TIME", "DEP_DELAY", "ARR_DELAY",
    "CANCELLED", "DIVERTED", "DISTANCE",
)


def deduplicated_flights(messages: DataFrame) -> DataFrame:
    return flatten_messages(decode_messages(first_copies(messages))).select(*DEDUP_COLUMNS)


BURST_COLUMNS = "ORIGIN string, FL_DATE string, CRS_DEP_TIME double, DEP_DELAY double"


def delay_bursts(flights: DataFrame, late_from: float = 15.0, gap_minutes: int = 60) -> DataFrame:
    """Runs of late departures from one origin, each less than ``gap_minutes`` after the one before.

    Departures happen at their local time, read as UTC. State holds one row for
    each burst and none expires, so a flight that comes late still counts and may join two bursts.
    """
    minutes = hhmm_to_minutes(F.col("CRS_DEP_TIME")) + F.col("DEP_DELAY")
    left = F.timestamp_micros(((F.unix_date(parse_flight_date(F.col("FL_DATE"))) * 1440 + minutes) * 60_000_000).cast("long"))
    late = flights.where((F.col("DEP_DELAY") >= late_from) & F.col("ORIGIN").isNotNull()).select("ORIGIN", "DEP_DELAY", left.alias("left_at"))
    # A session also takes in what comes exactly at its end.
    session = F.session_window("left_at", f"{gap_minutes * 60_000_000 - 1} microseconds").alias("burst")
    bursts = late.where("left_at IS NOT NULL").groupBy("ORIGIN", session).agg(
        F.max("left_at").alias("burst_end"), F.count(F.lit(1)).alias("flights"), F.sum("DEP_DELAY").alias("total_dep_delay"))
    return bursts.select("ORIGIN", F.col("burst.start").alias("burst_start"), "burst_end", "flights", "total_dep_delay")


def snapshot_stream(view: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep a complete-mode aggregate as a Parquet snapshot replaced on every batch."""

    def write(batch: DataFrame, _batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    writer = view.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start()


def append_stream(view: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append a stateless or de-duplicated stream to a Parquet folder (exactly once)."""
    writer = view.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start(path)
