"""Sends that the producer logged but whose message hasn't reached the topic in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SEND_COLUMNS = ("batch_id", "sent_at", "status", "rows_sent", "partition", "offset")
#: Later than any event: a row with this time tells a stream that its log is complete.
END_OF_LOG = "9999-01-01 00:00:00"


def closing(spark: SparkSession, log: DataFrame, time: str) -> DataFrame:
    """One row in the shape of ``log`` that ends it.

    Its place is -1, not NULL: the optimiser leaves out rows that can't match before their time is noted.
    """
    known = {time: F.lit(END_OF_LOG), "partition": F.lit(-1), "offset": F.lit(-1)}
    return spark.range(1).select(*[known.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in log.schema])


def undelivered_sends(sends: DataFrame, messages: DataFrame, within: str = "10 minutes", lateness: str = "30 days") -> DataFrame:
    """Streamed sends without a message at their partition and offset ``within`` their time, before or after.

    Both logs wait for each other: a send is judged when neither can still
    bring its message. ``lateness`` is how far a row may lag behind the newest one
    of its log; state covers that span. The last sends are judged when both logs
    go on, or are ended with a row from ``closing``.
    """
    s = sends.select(*SEND_COLUMNS).withWatermark("sent_at", lateness)
    m = messages.select(F.col("partition").alias("m_partition"), F.col("offset").alias("m_offset"), "timestamp").withWatermark("timestamp", lateness)
    near = F.col("timestamp").between(F.col("sent_at") - F.expr(f"INTERVAL {within}"), F.col("sent_at") + F.expr(f"INTERVAL {within}"))
    joined = s.join(m, (F.col("partition") == F.col("m_partition")) & (F.col("offset") == F.col("m_offset")) & near, "left_outer")
    return joined.where(F.col("timestamp").isNull() & (F.col("sent_at") < F.lit(END_OF_LOG).cast("timestamp"))).select(*SEND_COLUMNS)
