"""Pack flights into JSON messages and publish them to a topic or a folder.

Messages hold consecutive runs of rows in a global order; the global row
index comes from ``contrail.operators.ordering.number_rows``, which needs no
single-partition window.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from contrail.functions import nan_to_null
from contrail.schemas import FLIGHT_FIELDS, FLIGHT_NUMERIC_FIELDS
from contrail.operators.ordering import number_rows, spread
from contrail.settings import MESSAGE_SIZE

# The step that joins records ships to executors by value, so workers need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PUBLISH_ORDER = ("FL_DATE", "CRS_DEP_TIME", "AIRLINE_CODE", "FL_NUMBER")


MESSAGE_COLUMNS = "message_no long, flight_count int, value string"


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One message for each run of equal ``message_no``; holds one batch and the message that it cuts."""
    number, count, parts = None, 0, []

    def message() -> tuple[int, int, str]:
        return number, count, f"[{','.join(parts)}]"

    def rows(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        types = {"message_no": pa.int64(), "flight_count": pa.int32(), "value": pa.string()}
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*done), types.values())], names=list(types))

    for batch in batches:
        if not batch.num_rows:
            continue
        numbers = batch.column("message_no").to_numpy()
        bounds = np.concatenate([[0], np.flatnonzero(np.diff(numbers)) + 1, [len(numbers)]])
        runs = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), batch.column("record"))
        done = []
        for no, n, text in zip(numbers[bounds[:-1]].tolist(), np.diff(bounds).tolist(), pc.binary_join(runs, ",").to_pylist()):
            if parts and no != number:
                done.append(message())
                count, parts = 0, []
            number, count = no, count + n
            parts.append(text)
        if done:
            yield rows(done)
    if parts:
        yield rows([message()])


def pack_messages(flights: DataFrame, order: tuple[str, ...] = PUBLISH_ORDER, size: int = MESSAGE_SIZE) -> DataFrame:
    """Consecutive runs of ``size`` rows become JSON arrays with all 32 keys, NaN and missing as null."""
    clean = flights.select(
        *[(nan_to_null(F.col(c)) if c in FLIGHT_NUMERIC_FIELDS else F.col(c)).alias(c) for c in FLIGHT_FIELDS]
    )
    # The scan position breaks remaining ties, so even a huge run of equal keys splits across partitions.
    keyed = clean.withColumn("_scan", F.monotonically_increasing_id())
    sort = [F.col(c).asc_nulls_first() for c in order] + [F.col("_scan").asc()]
    indexed = number_rows(keyed, sort).drop("_scan")
    numbered = indexed.withColumn("message_no", F.floor(F.col("_row") / F.lit(size)).cast("long"))
    # Rows are sorted and joined as they pass: grouping them would hold many whole messages at once.
    dealt = spread(numbered, flights.count(), "message_no").sortWithinPartitions("_row")
    record = F.to_json(F.struct(*FLIGHT_FIELDS), {"ignoreNullFields": "false"})
    return dealt.select("message_no", record.alias("record")).mapInArrow(_joined, MESSAGE_COLUMNS)


def publish_messages(messages: DataFrame, target: str, format: str = "parquet",
                     options: dict[str, str] | None = None) -> DataFrame:
    """Send messages to a topic (``kafka``) or write them to a folder; returns rows and messages sent.

    The counts are taken with ``observe`` during the write, not by a second scan.
    """
    obs = Observation("publish_counts")
    observed = messages.observe(
        obs, F.count(F.lit(1)).alias("messages"), F.coalesce(F.sum("flight_count"), F.lit(0)).cast("long").alias("rows")
    )
    if format == "kafka":
        out = observed.select(F.col("value").cast("binary").alias("value"))
        out.write.format("kafka").options(**(options or {})).option("topic", target).save()
    else:
        observed.write.mode("overwrite").format(format).options(**(options or {})).save(target)
    got = obs.get
    spark = messages.sparkSession
    return spark.createDataFrame([(int(got.get("rows", 0)), int(got.get("messages", 0)))],
                                 "rows_sent long, messages_sent long")
