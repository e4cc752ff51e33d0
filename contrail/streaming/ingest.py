"""Stream the flight topic into a Parquet landing folder.

The file sink's commit log and the source offsets in the checkpoint give
exactly-once landing: a restart neither loses nor repeats a message, unlike a
``foreachBatch`` append that cannot tell a retried batch from a new one.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.schemas import MESSAGE_SCHEMA
from contrail.streaming.decode import decode_messages, flatten_messages, rejection_reason


@dataclass(frozen=True)
class TopicSource:
    """Where messages come from: a broker topic (``kafka``) or a recorded topic folder."""

    path_or_topic: str
    format: str = "parquet"
    options: dict[str, str] = field(default_factory=dict)

    @staticmethod
    def kafka(bootstrap_servers: str, topic: str, max_offsets_per_trigger: int | None = None) -> "TopicSource":
        opts = {
            "kafka.bootstrap.servers": bootstrap_servers,
            "subscribe": topic,
            "startingOffsets": "earliest",
            "failOnDataLoss": "false",
        }
        if max_offsets_per_trigger:
            opts["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
        return TopicSource(topic, "kafka", opts)


def read_message_stream(spark: SparkSession, source: TopicSource) -> DataFrame:
    """Subscribe to the topic from the earliest offset, tolerating lost offsets."""
    reader = spark.readStream.format(source.format).options(**source.options)
    if source.format == "kafka":
        return reader.load()
    return reader.schema(MESSAGE_SCHEMA).load(source.path_or_topic)


def ingest_frame(messages: DataFrame) -> DataFrame:
    """Decoded flights of a message stream, with per-batch counts observed on the way."""
    decoded = decode_messages(messages).observe(
        "ingest",
        F.count(F.lit(1)).alias("messages"),
        F.count_if(rejection_reason().isNotNull()).alias("rejected_messages"),
        F.coalesce(F.sum("flight_count"), F.lit(0)).alias("flights"),
    )
    return flatten_messages(decoded)


def land_stream(flights: DataFrame, path: str, checkpoint: str, trigger: str | None = None, name: str | None = None) -> StreamingQuery:
    """Append flights to a Parquet landing folder.

    ``trigger=None`` processes what is available and stops; a duration such
    as ``"5 seconds"`` keeps running on that schedule and resumes from the
    checkpointed offsets after a restart. A ``BatchLog`` finds the query by its ``name``.
    """
    writer = flights.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.queryName(name) if name else writer
    writer = writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)
    return writer.start(path)


def resume_stream(flights: DataFrame, path: str, checkpoint: str, trigger: str = "5 seconds") -> StreamingQuery:
    """``land_stream`` on a timed trigger, continuing from the checkpoint."""
    return land_stream(flights, path, checkpoint, trigger)


def run_to_end(query: StreamingQuery) -> list[dict]:
    """Wait for an available-now query and return the progress report of every batch as a dict.

    A query keeps only its latest reports, so they are gathered every second while it runs.
    """
    reports, ended = {}, False
    while not ended:
        ended = query.awaitTermination(1)
        for p in query.recentProgress:
            report = json.loads(p.json) if hasattr(p, "json") else dict(p)
            reports[report["batchId"]] = report
    return [reports[k] for k in sorted(reports)]


BATCH_FIELDS = "messages long, flights long, rejected_messages long, seconds double"


def batch_figures(report: dict) -> tuple[int, int, int, int, float]:
    """Number of a batch and its BATCH_FIELDS, from its progress report."""
    observed = (report.get("observedMetrics") or {}).get("ingest") or {}
    return (
        int(report.get("batchId", 0)),
        int(report.get("numInputRows", 0)),
        int(observed.get("flights", 0) or 0),
        int(observed.get("rejected_messages", 0) or 0),
        float((report.get("durationMs") or {}).get("triggerExecution", 0)) / 1000.0,
    )


def with_running_totals(batches: DataFrame) -> DataFrame:
    """Add the flights and the non-empty batches up to each batch; the table has one row for each."""
    upto = Window.orderBy("batch_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return batches.select(
        "*",
        F.sum("flights").over(upto).alias("running_flights"),
        F.sum((F.col("flights") > 0).cast("long")).over(upto).alias("nonempty_batches"),
    )


def ingest_metrics(spark: SparkSession, progress: list[dict]) -> DataFrame:
    """Rows and seconds per micro-batch, running flight total and non-empty batch count.

    ``progress`` holds one report per batch (a handful of numbers each), so
    the table is small whatever the volume of data.
    """
    return with_running_totals(spark.createDataFrame([batch_figures(p) for p in progress], f"batch_id long, {BATCH_FIELDS}"))
