"""Session helpers: where jobs keep their tables, checkpoints and landing folders.

On a cluster every location below must be shared storage. Nothing here picks a
machine-local folder: the checkpoint folder comes from ``spark.checkpoint.dir``
and the table root from ``spark.contrail.root`` or the SQL warehouse directory,
both of which a cluster configures to shared storage.
"""

from __future__ import annotations

import hashlib
import os
from dataclasses import dataclass

from pyspark.sql import SparkSession

ROOT_CONF = "spark.contrail.root"


def build_session(master: str = "local[*]", app: str = "contrail", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings these jobs assume: AQE on, UTC, no UI."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    )
    for k, v in (extra or {}).items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def _conf(spark: SparkSession, key: str) -> str | None:
    try:
        value = spark.conf.get(key, None)
    except Exception:
        value = None
    return value or None


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder; set under the table root only when the session has none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or _conf(spark, "spark.checkpoint.dir")
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    fallback = _join(storage_root(spark), "_checkpoints")
    sc.setCheckpointDir(fallback)
    return sc.getCheckpointDir() or fallback


def storage_root(spark: SparkSession) -> str:
    """Root folder of every table these jobs write."""
    root = _conf(spark, ROOT_CONF)
    if root:
        return root.rstrip("/")
    warehouse = _conf(spark, "spark.sql.warehouse.dir") or "spark-warehouse"
    return _join(warehouse, "contrail")


def _join(base: str, *parts: str) -> str:
    return "/".join([base.rstrip("/")] + [p.strip("/") for p in parts])


def dataset_key(data_dir: str) -> str:
    """Short stable key of an input folder, so runs over different inputs never share tables."""
    norm = os.path.normpath(data_dir) if "://" not in data_dir else data_dir.rstrip("/")
    return hashlib.sha1(norm.encode("utf-8")).hexdigest()[:10]


@dataclass(frozen=True)
class Warehouse:
    """Where the layers of one dataset live: a folder root and a catalog database prefix."""

    root: str
    prefix: str = ""

    def database(self, layer: str) -> str:
        return f"{self.prefix}{layer}"

    def path(self, *parts: str) -> str:
        return _join(self.root, *parts)

    def table_path(self, layer: str, name: str) -> str:
        return self.path("layers", layer, name)

    @staticmethod
    def for_dataset(spark: SparkSession, data_dir: str) -> "Warehouse":
        key = dataset_key(data_dir)
        return Warehouse(root=_join(storage_root(spark), f"ds_{key}"), prefix=f"ds_{key}_")
