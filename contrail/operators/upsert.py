"""Merge newer flight versions into a landed history by natural key."""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import checkpoint_dir
from contrail.sources.files import is_written

NATURAL_KEY = ("FL_DATE", "AIRLINE_CODE", "FL_NUMBER", "ORIGIN", "CRS_DEP_TIME")
PAYLOAD = ("DEP_DELAY", "ARR_DELAY", "CANCELLED")


def _versions(df: DataFrame, streamed: Column, payload: tuple[str, ...], **version: Column) -> DataFrame:
    """Keys with one struct that orders a flight's versions: landed before streamed, then by place in the stream."""
    place = [version.get(name, F.lit(None)).cast(kind).alias(name) for name, kind in VERSION.items()]
    return df.select(*NATURAL_KEY, F.struct(streamed.alias("rank"), *place, *payload).alias("_v"))


def merge_flights(history: DataFrame, updates: DataFrame, payload: tuple[str, ...] = PAYLOAD) -> DataFrame:
    """One row per natural key of the union; an update beats history, the latest update wins.

    ``updates`` carries ``timestamp``, ``partition``, ``offset`` and ``position``
    (array index inside its message). ``history`` holds landed rows, or the
    result of an earlier merge, whose streamed rows keep their version. The winner is the maximum of a version
    struct per key, a single aggregation whose partial step runs before the
    shuffle, so even a key with very many versions never gathers them in one
    place. Keys compare with NULL equal to NULL, as grouping does.
    """
    merged = "source" in history.columns
    streamed = (F.col("source") == "stream").cast("int") if merged else F.lit(0)
    old = _versions(history, streamed, payload, **({v: F.col(v) for v in VERSION} if merged else {}))
    new = _versions(updates, F.lit(1), payload, version_time=F.col("timestamp"), version_partition=F.col("partition"),
                    version_offset=F.col("offset"), version_position=F.col("position"))
    best = old.unionByName(new).groupBy(*NATURAL_KEY).agg(F.max("_v").alias("_v"))
    return best.select(
        *NATURAL_KEY,
        F.when(F.col("_v.rank") == 1, "stream").otherwise("landing").alias("source"),
        *[F.col(f"_v.{c}").alias(c) for c in (*payload, *VERSION)],
    )


#: What orders streamed versions: message time, then place in the topic and in the message.
VERSION = {"version_time": "timestamp", "version_partition": "int", "version_offset": "long", "version_position": "int"}
MERGED_COLUMNS = (*NATURAL_KEY, "source", *PAYLOAD)
STORED_COLUMNS = (*MERGED_COLUMNS, *VERSION)
# The merged table read back with its own schema, so the partition folders stay text.
STORED_SCHEMA = (
    "FL_DATE string, AIRLINE_CODE string, FL_NUMBER double, ORIGIN string, CRS_DEP_TIME double, source string, "
    "DEP_DELAY double, ARR_DELAY double, CANCELLED double, "
    + "".join(f"{name} {kind}, " for name, kind in VERSION.items()) + "FL_MONTH string"
)


def flight_month(fl_date: Column) -> Column:
    """``yyyy-MM`` of a ``yyyy-MM-dd`` flight date; NULL for anything else (its own partition)."""
    return F.when(fl_date.rlike(r"^[0-9]{4}-[0-9]{2}-"), F.substring(fl_date, 1, 7))


def _write(merged: DataFrame, target: str) -> None:
    """Replace the months that ``merged`` holds. Rows are dealt out by month, and large months are split by size."""
    (
        merged.hint("rebalance", "FL_MONTH").write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("FL_MONTH")
        .parquet(target)
    )


def merge_into(spark: SparkSession, target: str, history: DataFrame, updates: DataFrame) -> DataFrame:
    """Merge landed ``history`` and ``updates`` into the Parquet table at ``target``, partitioned by flight month.

    The first run writes everything; a table whose first write didn't finish
    counts as absent. Later runs rewrite only the months that hold updates or
    landed flights new to the table; their names, one short value each, select the
    partitions to read. Stored rows keep their source and version, so an older
    update never replaces a newer one, and a rerun changes nothing.
    """
    checkpoint_dir(spark)
    month = flight_month(F.col("FL_DATE"))
    landed = history.select(*NATURAL_KEY, *PAYLOAD)
    if not is_written(spark, target):
        first = merge_flights(landed, updates).select(*STORED_COLUMNS, month.alias("FL_MONTH"))
        first.hint("rebalance", "FL_MONTH").write.mode("overwrite").partitionBy("FL_MONTH").parquet(target)
    else:
        stored = spark.read.schema(STORED_SCHEMA).parquet(target)
        known = reduce(and_, (landed[c].eqNullSafe(stored[c]) for c in NATURAL_KEY))
        fresh = landed.join(stored, known, "left_anti").checkpoint()
        touched = [r[0] for r in updates.select(month).union(fresh.select(month)).distinct().collect()]
        if touched:
            months = F.col("FL_MONTH").isin([m for m in touched if m]) | (F.col("FL_MONTH").isNull() if None in touched else F.lit(False))
            current = merge_flights(fresh, updates.limit(0)).unionByName(stored.where(months).select(*STORED_COLUMNS))
            # Staged: the new partitions are materialised before their folders are replaced.
            _write(merge_flights(current, updates).select(*STORED_COLUMNS, month.alias("FL_MONTH")).checkpoint(), target)
    return spark.read.schema(STORED_SCHEMA).parquet(target).select(*MERGED_COLUMNS)
