"""Reconcile what the producer logged, what reached the topic and what landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from contrail.schemas import FLIGHT_FIELDS
from contrail.streaming.decode import clean_flight_columns, decode_messages


def send_reconciliation(sends: DataFrame, messages: DataFrame) -> DataFrame:
    """Match every logged send with its message on (partition, offset) and compare flights."""
    decoded = decode_messages(messages).select(
        F.col("partition").alias("m_partition"), F.col("offset").alias("m_offset"),
        F.col("flight_count").alias("rows_decoded"), F.lit(True).alias("_has_message"),
    )
    s = sends.select("batch_id", "rows_sent", "partition", "offset", "status", F.lit(True).alias("_has_send"))
    both = s.join(
        decoded, (s["partition"] == decoded["m_partition"]) & (s["offset"] == decoded["m_offset"]), "full_outer"
    )
    status = (
        F.when(F.col("_has_send").isNull(), "UNLOGGED")
        .when(F.col("status") == "FAILED", "FAILED")
        .when(F.col("_has_message").isNull(), "MISSING")
        .when(F.col("rows_sent") == F.col("rows_decoded"), "MATCH")
        .otherwise("MISMATCH")
    )
    return both.select(
        "batch_id",
        F.coalesce(F.col("partition"), F.col("m_partition")).alias("partition"),
        F.coalesce(F.col("offset"), F.col("m_offset")).alias("offset"),
        "rows_sent", "rows_decoded", status.alias("status"),
    )


STAGES = ("published", "consumed", "landed", "flight_fact", "delay_fact")


def run_reconciliation(spark: SparkSession, counts: dict[str, DataFrame]) -> DataFrame:
    """Flight counts per stage side by side; OK when a stage matches the one before.

    ``counts`` maps stage names to one-row frames with a ``flights`` column;
    a missing stage shows NULL.
    """
    stage_rows = spark.createDataFrame(
        [(i + 1, s) for i, s in enumerate(STAGES)], "stage_no int, stage string"
    )
    parts = None
    for name, df in counts.items():
        row = df.select(F.lit(name).alias("_stage"), F.col("flights").cast("long").alias("flights"))
        parts = row if parts is None else parts.unionByName(row)
    joined = stage_rows.join(F.broadcast(parts), stage_rows["stage"] == parts["_stage"], "left")
    # Five rows: the window orders the stage list only.
    prev = F.lag("flights").over(Window.orderBy("stage_no"))
    status = (
        F.when(F.col("stage_no") == 1, "OK")
        .when(F.col("flights").isNotNull() & prev.isNotNull() & (F.col("flights") == prev), "OK")
        .otherwise("CHECK")
    )
    return joined.select("stage_no", "stage", "flights", status.alias("status"))


def copies_difference(landed: DataFrame, streamed: DataFrame) -> DataFrame:
    """Flight records that the two tables hold a different number of times, with both numbers.

    All 32 columns count; NULL equals NULL and NaN, and -0 equals 0. Copies are counted before the shuffle.
    """
    one, none = F.lit(1).alias, F.lit(0).alias
    both = landed.select(*clean_flight_columns(), one("landed"), none("streamed")).unionByName(
        streamed.select(*clean_flight_columns(), none("landed"), one("streamed")))
    copies = both.groupBy(*FLIGHT_FIELDS).agg(F.sum("landed").alias("landed_copies"), F.sum("streamed").alias("streamed_copies"))
    return copies.where("landed_copies <> streamed_copies")
