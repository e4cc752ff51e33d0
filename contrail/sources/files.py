"""File sources: landed flights, the recorded topic, the producer log and the yearly extract.

Readers declare their schema instead of inferring it, so a scan never needs an
extra pass over the data and column pruning reaches the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.schemas import (
    FLIGHT_SCHEMA,
    MESSAGE_SCHEMA,
    PRODUCER_SEND_SCHEMA,
    YEARLY_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Path of a named table inside an input folder (``<dir>/<name>.parquet``)."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_pattern(data_dir: str, name: str) -> str:
    """A pattern that only the path of a named table matches, be it one file or a folder of files.

    A file stream takes a folder or a pattern, but no plain path of a single file.
    """
    return f"{data_dir.rstrip('/')}/{{{name}}}.parquet"


def read_landing(spark: SparkSession, path: str) -> DataFrame:
    """The landed flight Parquet with the fixed 32-column schema."""
    return spark.read.schema(FLIGHT_SCHEMA).parquet(path)


def read_messages(spark: SparkSession, path: str) -> DataFrame:
    """A recorded message topic (one row per message, as a topic reader returns it)."""
    return spark.read.schema(MESSAGE_SCHEMA).parquet(path)


def read_producer_sends(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(PRODUCER_SEND_SCHEMA).parquet(path)


def read_yearly(spark: SparkSession, path: str) -> DataFrame:
    """The yearly extract stored as a table of text columns, header names kept."""
    return spark.read.schema(YEARLY_SCHEMA).parquet(path)


def read_flight_csv(spark: SparkSession, path: str) -> DataFrame:
    """A yearly flight CSV with a header; every column is read as text.

    The spreadsheet-style trailing column keeps whatever name the header gives
    it; ``drop_junk_columns`` removes it under either spelling.
    """
    return spark.read.option("header", True).option("inferSchema", False).csv(path)


def files_version(spark: SparkSession, *paths: str) -> str:
    """A short text that changes when a file below ``paths`` is added, removed or replaced; reads no contents."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(list(paths))
    seen = F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
    return files.agg(F.lower(F.hex(F.coalesce(seen, F.lit(0))))).first()[0]


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether a write to ``folder`` has ever finished."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{folder.rstrip('/')}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def marked_folders(spark: SparkSession, pattern: str) -> list[str]:
    """The folders whose mark file matches ``pattern``, in the order in which they were marked."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []
    return [path for _, path in sorted((f.getModificationTime(), f.getPath().getParent().toString()) for f in found)]
