"""Intermediate results kept as Parquet in the shared checkpoint folder."""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.session import checkpoint_dir

#: Up to so many keys, a few numbers each, are sent to all executors to pick rows; more are joined by shuffling.
BROADCAST_KEYS = 500_000


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` once and read it back: like a checkpoint, but compressed, and later steps read only their columns."""
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/stored-{uuid.uuid4().hex}"
    with short_shuffles(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def few(keys: DataFrame) -> DataFrame:
    """``keys``, written once, and marked to be sent to all executors if they are few."""
    with short_shuffles(keys.sparkSession):
        keys = keys.checkpoint()
    return F.broadcast(keys) if keys.count() <= BROADCAST_KEYS else keys


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """The session has this setting within, and then the one from before."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def small_batches(spark: SparkSession, size: str = "4m") -> AbstractContextManager[None]:
    """Jobs that start within pass rows to Python in batches of about ``size``; each is held several times on the way."""
    return setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", size)


def short_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Jobs within drop their shuffle files when they end; else these stay until the driver happens to collect its garbage."""
    return setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
