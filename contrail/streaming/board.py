"""A live board of streamed flights: the newest version of each, until it can no longer change.

The board is a small running state. Each batch merges its flights into those
still open; flights that have closed move to the record of closed ones and are
not read again. A version that was held up and comes after its flight has closed
opens a second entry, and readers merge the two, so no order of messages
changes the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from contrail.functions import parse_flight_date, utc_date
from contrail.streaming.decode import decode_messages, flatten_messages

FLIGHT_KEY = ("FL_DATE", "AIRLINE_CODE", "FL_NUMBER", "ORIGIN", "CRS_DEP_TIME")
_PLACE = ("timestamp", "partition", "offset", "position")
_SHOWN = ("DEP_DELAY", "ARR_DELAY", "CANCELLED")


def flight_versions(messages: DataFrame, open_days: int = 2) -> DataFrame:
    """Versions of flights with a valid date that reach the stream at most ``open_days`` after it."""
    flights = flatten_messages(decode_messages(messages), keep=_PLACE[:3], with_position=True)
    dated = flights.withColumn("FL_DATE", parse_flight_date(F.col("FL_DATE")))
    newest = F.struct(*_PLACE, *_SHOWN).alias("newest")
    return dated.where(F.datediff(utc_date(F.col("timestamp")), "FL_DATE") <= open_days).select(*FLIGHT_KEY, F.lit(1).cast("long").alias("versions"), newest)


def _merged(entries: DataFrame) -> DataFrame:
    return entries.groupBy(*FLIGHT_KEY).agg(F.sum("versions").alias("versions"), F.max("newest").alias("newest"))


def keep_board(versions: DataFrame, folder: str, trigger: str | None = None, open_days: int = 2) -> StreamingQuery:
    """Maintain the board of ``flight_versions`` below ``folder``.

    Every batch writes folders named after itself, so one that is repeated
    after a stop replaces its own output.
    """

    def update(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        _merged(batch).write.mode("overwrite").parquet(f"{folder}/news/{batch_id}")
        entries = spark.read.parquet(f"{folder}/news/{batch_id}")
        # Flights close by the clock of the stream, not that of the machine.
        today = entries.agg(F.max(utc_date(F.col("newest.timestamp")))).first()[0]
        if batch_id:
            before = spark.read.schema(T.StructType([*entries.schema, T.StructField("closed", T.IntegerType())])).parquet(f"{folder}/board/batch={batch_id - 1}")
            entries = _merged(entries.unionByName(before.where("closed = 0").drop("closed")))
        closed = F.coalesce((F.datediff(F.lit(today).cast("date"), "FL_DATE") > open_days).cast("int"), F.lit(0))
        entries.withColumn("closed", closed).write.mode("overwrite").partitionBy("closed").parquet(f"{folder}/board/batch={batch_id}")

    writer = versions.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(update)
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()


def read_board(spark: SparkSession, folder: str) -> DataFrame:
    """One row per flight, open or closed: its number of versions and the newest one's time and figures."""
    entries = spark.read.parquet(f"{folder}/board")
    last = entries.agg(F.max("batch").alias("last"))
    current = entries.join(F.broadcast(last), (F.col("closed") == 1) | (F.col("batch") == F.col("last")))
    return _merged(current).select(*FLIGHT_KEY, "versions", F.col("newest.timestamp").alias("last_seen"), *[f"newest.{c}" for c in _SHOWN])
