"""A lasting table of what each micro-batch of an endless stream did.

A query keeps only its latest reports in memory. A listener writes every
report to a table as the batch ends, so the record covers streams that never
stop and survives restarts.
"""

from __future__ import annotations

import json
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryListener

from contrail.streaming.ingest import BATCH_FIELDS, batch_figures, with_running_totals


class BatchLog(StreamingQueryListener):
    """Appends the figures of every non-empty batch of the query called ``name`` to ``folder``.

    Each batch has a folder of its own, named after its number in the query's
    checkpoint. A batch that is repeated after a crash thus replaces its
    figures. Enter the log before the query starts::

        with BatchLog(spark, folder, "landing") as log:
            log.follow(land_stream(flights, path, checkpoint, "5 seconds", name="landing")).awaitTermination()
    """

    def __init__(self, spark: SparkSession, folder: str, name: str) -> None:
        self.spark, self.folder, self.name = spark, folder, name
        self._ended = threading.Event()
        self._followed: StreamingQuery | None = None

    def __enter__(self) -> BatchLog:
        self.spark.streams.addListener(self)
        return self

    def __exit__(self, *_error) -> None:
        """Wait until the last batch of an ended query is written; a running query is no longer recorded."""
        if self._followed is not None and not self._followed.isActive:
            self._ended.wait(60)
        self.spark.streams.removeListener(self)

    def follow(self, query: StreamingQuery) -> StreamingQuery:
        self._followed = query
        return query

    def onQueryStarted(self, event) -> None:
        """Nothing is recorded before the first batch."""

    def onQueryIdle(self, event) -> None:
        """A trigger without new messages leaves no row."""

    def onQueryProgress(self, event) -> None:
        report = json.loads(event.progress.json)
        if report.get("name") == self.name and report.get("numInputRows"):
            batch, *figures = batch_figures(report)
            row = self.spark.createDataFrame([(*figures, report["runId"], report["timestamp"])], f"{BATCH_FIELDS}, run_id string, started string")
            row.coalesce(1).write.mode("overwrite").parquet(f"{self.folder}/batch_id={batch}")

    def onQueryTerminated(self, event) -> None:
        if self._followed is None or str(event.runId) == self._followed.runId:
            self._ended.set()


def read_batch_log(spark: SparkSession, folder: str) -> DataFrame:
    """Every recorded batch with its figures, the flights so far and the number of non-empty batches so far."""
    return with_running_totals(spark.read.schema(f"batch_id long, {BATCH_FIELDS}, run_id string, started string").parquet(folder))
