"""Merge the small files of a landing folder into few files per flight month."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from contrail.functions import parse_flight_date
from contrail.schemas import FLIGHT_SCHEMA
from contrail.sources.files import files_version, marked_folders, read_landing

ROWS_PER_FILE = 1_000_000
# An empty file, written last, that marks a folder whose rows were compared with their source.
VERIFIED = "_VERIFIED"


def _verified(spark: SparkSession, folder: str, version: str = "*") -> str | None:
    """The folder that was verified last, or None."""
    return next(reversed(marked_folders(spark, f"{folder}/{version}/{VERIFIED}")), None)


def _read(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(StructType([*FLIGHT_SCHEMA.fields, StructField("month", StringType())])).parquet(path)


def read_compacted(spark: SparkSession, folder: str) -> DataFrame:
    """The landed rows of the newest verified version, with ``month`` to select partitions by."""
    path = _verified(spark, folder)
    if path is None:
        raise FileNotFoundError(f"no verified version in {folder}")
    return _read(spark, path)


def _write_months(landed: DataFrame, path: str, rows_per_file: int) -> None:
    """Write one folder per month. A large month is dealt out to several tasks, a small one goes to one."""
    month = F.date_format(parse_flight_date(F.col("FL_DATE")), "yyyy-MM")
    dated = landed.withColumn("month", month)
    # One row per month; NULL dates have the key "".
    files = dated.groupBy(F.coalesce("month", F.lit("")).alias("_key")).agg(
        F.ceil(F.count(F.lit(1)) / rows_per_file).alias("_files"))
    dealt = dated.withColumn("_key", F.coalesce("month", F.lit(""))).join(F.broadcast(files), "_key")
    place = F.monotonically_increasing_id() % F.col("_files")
    dealt.withColumn("_place", place).repartition("_key", "_place").drop("_key", "_files", "_place").write.partitionBy(
        "month").parquet(path)


def compact_landing(spark: SparkSession, source: str, folder: str, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite the landing folder ``source`` by month below ``folder``; rows and files per month.

    Rows stay as they are, repeated ones included; those without a valid
    ``yyyy-MM-dd`` date share the NULL month. Every run writes a version of
    its own, and readers (``read_compacted``) move to it only after its rows were compared with
    the source, so they never see a mix. The source files stay. An unchanged
    source is not written again.
    """
    version = files_version(spark, source)
    path = _verified(spark, folder, f"{version}-*")
    if path is None:
        path, landed = f"{folder}/{version}-{uuid.uuid4().hex[:8]}", read_landing(spark, source)
        _write_months(landed, path, rows_per_file)
        before, after = _checksum(landed), _checksum(_read(spark, path))
        if before != after:
            raise ValueError(f"{path} does not hold the rows of {source}: {after} instead of {before}")
        mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{VERIFIED}")
        mark.getFileSystem(spark._jsc.hadoopConfiguration()).create(mark).close()
    per_file = _read(spark, path).groupBy("month", "_metadata.file_path").agg(F.count(F.lit(1)).alias("rows"))
    return per_file.groupBy("month").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("files"))


def _checksum(flights: DataFrame) -> tuple:
    """Number of rows and the sum of their hashes, which no order of rows changes."""
    row = F.xxhash64(*[F.struct(F.col(c).isNull(), F.col(c)) for c in FLIGHT_SCHEMA.names]).cast("decimal(38,0)")
    return tuple(flights.agg(F.count(F.lit(1)), F.sum(row)).first())
