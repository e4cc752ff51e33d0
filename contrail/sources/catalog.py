"""Layer tables in the catalog: bronze, silver and gold.

Tables are external Parquet tables below known folders of a ``Warehouse`` root,
so any later session can register them again. Each write makes a new version
and leaves the files of older ones to those who still read them.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

from contrail.session import Warehouse
from contrail.sources.files import marked_folders


def prepare_layer(spark: SparkSession, wh: Warehouse, layer: str, drop: tuple[str, ...] = ()) -> DataFrame:
    """Create the layer's schema if missing, drop stale tables by qualified name, list the rest."""
    db = wh.database(layer)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{db}`")
    for name in drop:
        spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{name}`")
    return spark.sql(f"SHOW TABLES IN `{db}`")


def _register(spark: SparkSession, table: str, df: DataFrame, path: str) -> None:
    """Point the catalog table at ``path``; it is made anew only if it has other columns."""
    if spark.catalog.tableExists(table) and spark.table(table).dtypes != df.dtypes:
        spark.sql(f"DROP TABLE {table}")
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} USING parquet LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
    spark.sql(f"REFRESH TABLE {table}")


def publish_table(spark: SparkSession, df: DataFrame, wh: Warehouse, layer: str, name: str,
                  files: int | None = None) -> DataFrame:
    """Replace a layer table by ``df`` and return what was written.

    Every version is written to a folder of its own, and the catalog table
    then moves there. Whoever still reads an older version, ``df`` itself
    included, keeps its files; old versions can go when no job reads them.
    """
    path = f"{wh.table_path(layer, name)}/{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    db = wh.database(layer)
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{db}`")
    (df.repartition(files) if files else df).write.parquet(path)
    written = spark.read.parquet(path)
    _register(spark, f"`{db}`.`{name}`", written, path)
    return written


def _newest_version(spark: SparkSession, folder: str) -> str:
    """The latest complete version below a table's folder."""
    found = marked_folders(spark, f"{folder}/*/_SUCCESS")
    if not found:
        raise FileNotFoundError(f"no complete version of a table in {folder}")
    return max(found)


def store_once(df: DataFrame, folder: str) -> DataFrame:
    """Read the table stored below ``folder``; ``df`` is written there first if no write has finished yet.

    Jobs that come at the same time write to folders of their own, and all
    read the one that was finished first.
    """
    spark, mark = df.sparkSession, f"{folder}/*/_SUCCESS"
    if not marked_folders(spark, mark):
        df.write.parquet(f"{folder}/{uuid.uuid4().hex}")
    return spark.read.parquet(marked_folders(spark, mark)[0])


def read_layer_table(spark: SparkSession, wh: Warehouse, layer: str, name: str) -> DataFrame:
    """Catalog scan of a layer table; registers its newest version if the session lacks it."""
    db = wh.database(layer)
    table = f"`{db}`.`{name}`"
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS `{db}`")
        path = _newest_version(spark, wh.table_path(layer, name))
        _register(spark, table, spark.read.parquet(path), path)
    return spark.table(table)
