"""Build, validate and export the star, bronze, silver and gold layers.

Each step overwrites its outputs, so a rerun over the same input leaves the
same tables. Gold tables are computed from silver in their final, repaired
form and written once; validation only rewrites a table that still needs a
repair, and then from a checkpoint, never from the table being replaced.
"""

from __future__ import annotations

import logging
import time
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import crew, marts, quality, star
from contrail.operators.silver import (
    flights_with_delays,
    silver_base,
    silver_delays,
    silver_flights,
)
from contrail.operators import rotations
from contrail.session import Warehouse, checkpoint_dir
from contrail.settings import STAR_LAYOUT, StarLayout
from contrail.sources.catalog import prepare_layer, publish_table, read_layer_table

log = logging.getLogger(__name__)

# Independent table writes run as concurrent Spark jobs: each mart or dimension
# is small next to the cluster, so one at a time would leave most cores idle.
WRITE_THREADS = 4


def in_parallel(fn, items, threads: int = WRITE_THREADS) -> list:
    """``[fn(x) for x in items]`` with the Spark jobs of different items running concurrently."""
    items = list(items)
    if threads <= 1 or len(items) <= 1:
        return [fn(x) for x in items]
    with ThreadPoolExecutor(max_workers=min(threads, len(items))) as pool:
        return list(pool.map(fn, items))

STAR_NAMES = ("airline_dim", "airport_dim", "flight_fact", "delay_fact")
FACTS = ("flight_fact", "delay_fact")
GOLD_MARTS = (
    "executive_dashboard", "airline_performance", "airport_performance", "route_performance",
    "distance_band_performance", "time_bucket_performance", "delay_cause_performance", "monthly_performance",
)
GOLD_TABLES = GOLD_MARTS + ("crew_intelligence",)
SILVER_NAMES = {"airline_dim": "airline_dim", "airport_dim": "airport_dim",
                "flight_fact": "silver_flights", "delay_fact": "silver_delays"}


def star_path(wh: Warehouse, name: str) -> str:
    return wh.path("star", name)


STAR_KEYS = {"airline_dim": "AIRLINE_CODE", "airport_dim": "AIRPORT_CODE", "flight_fact": "flight_id",
             "delay_fact": "flight_id"}


def build_star(spark: SparkSession, landing: DataFrame, wh: Warehouse, layout: StarLayout = STAR_LAYOUT) -> DataFrame:
    """Write the four star tables as Parquet; print and return their shapes read back.

    The landed rows are keyed and written once, and all four tables are
    derived from what was written, so both facts have the same keys whatever
    the number of cores. Each written table is counted once, rows and distinct
    keys in one aggregation.
    """
    keyed_path = wh.path("star", f"keyed-{uuid.uuid4().hex}")
    star.with_flight_id(landing).write.parquet(keyed_path)
    tables = star.star_tables(spark.read.parquet(keyed_path))

    def write(name: str) -> None:
        df = tables[name]
        if name in FACTS:
            # Facts come straight from the scan: repartition keeps the scan parallel.
            out = df.repartition(layout.fact_files)
        else:
            # Dimensions come out of a distinct: coalescing only narrows its small final stage.
            out = df.coalesce(layout.dim_files)
        out.write.mode("overwrite").parquet(star_path(wh, name))

    in_parallel(write, tables)
    rows = []
    for name, df in read_star(spark, wh).items():
        key = STAR_KEYS[name]
        got = df.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.struct(key)).alias("k")).collect()[0]
        print(f"star table {name}: {got['n']} rows, {len(df.columns)} columns, {got['k']} distinct {key}")
        rows.append((name, int(got["n"]), len(df.columns)))
    return spark.createDataFrame(rows, "table_name string, rows long, columns long")


def read_star(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(star_path(wh, name)) for name in STAR_NAMES}


def load_bronze(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Copy the four star tables unchanged into ``<name>_raw`` bronze tables; counts before and after."""
    prepare_layer(spark, wh, "bronze", drop=tuple(f"{n}_raw" for n in STAR_NAMES))
    sources = read_star(spark, wh)

    def load(name: str) -> DataFrame:
        df = sources[name]
        back = publish_table(spark, df, wh, "bronze", f"{name}_raw")
        return df.agg(F.count(F.lit(1)).alias("source_rows")).crossJoin(
            back.agg(F.count(F.lit(1)).alias("bronze_rows"))
        ).select(F.lit(f"{name}_raw").alias("table_name"), "source_rows", "bronze_rows")

    rows = in_parallel(load, sources)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    remaining = [r["tableName"] for r in prepare_layer(spark, wh, "bronze").collect()]
    log.info("bronze tables: %s", remaining)
    return out


def build_silver(spark: SparkSession, landing: DataFrame, wh: Warehouse, base: DataFrame | None = None) -> dict[str, DataFrame]:
    """Write the silver dimensions, flights and delays; both facts are projections of one ``base``.

    Pass the stored distinct rows of ``landing`` as ``base``; without it they are computed and checkpointed.
    """
    prepare_layer(spark, wh, "silver")
    checkpoint_dir(spark)
    if base is None:
        base = silver_base(landing, landing.count()).checkpoint(eager=True)
    frames = {
        "airline_dim": star.airline_dim(landing),
        "airport_dim": star.airport_dim(landing),
        "flight_fact": silver_flights(base),
        "delay_fact": silver_delays(base),
    }
    written = in_parallel(lambda n: publish_table(spark, frames[n], wh, "silver", n), frames)
    return dict(zip(frames, written))


def gold_frames(spark: SparkSession, wh: Warehouse, landing: DataFrame) -> dict[str, DataFrame]:
    """The nine gold tables computed from the silver layer (crew work from silver only)."""
    flights = read_layer_table(spark, wh, "silver", "flight_fact")
    delays = read_layer_table(spark, wh, "silver", "delay_fact")
    airlines = read_layer_table(spark, wh, "silver", "airline_dim")
    legs = rotations.leg_duty_estimates(flights_with_delays(flights, delays))
    narrow = legs.select(
        "flight_id", "FL_DATE", "AIRLINE_CODE", "FL_NUMBER", "ORIGIN_AIRPORT_CODE", "DEST_AIRPORT_CODE",
        "CRS_DEP_MINUTES", "CRS_ARR_MINUTES", "ESTIMATED_DUTY_TIME_MIN", "AIRCRAFT_OCCUPIED_MIN",
        "TOTAL_DELAY", "DISTANCE",
    )
    checkpoint_dir(spark)
    days = crew.crew_day_summary(rotations.assign_aircraft(narrow, rotations.BEST_FIT)).checkpoint(eager=True)
    return {
        "executive_dashboard": marts.executive_dashboard(flights),
        "airline_performance": marts.airline_performance(flights, marts.airline_names(airlines)),
        "airport_performance": marts.airport_performance(flights),
        "route_performance": marts.route_performance(flights),
        "distance_band_performance": marts.distance_band_performance(flights),
        "time_bucket_performance": marts.time_bucket_performance(flights),
        "delay_cause_performance": marts.delay_cause_performance(delays),
        "monthly_performance": marts.monthly_performance(flights),
        "crew_intelligence": crew.crew_intelligence(days),
        "crew_day_summary": days,
    }


def build_gold(spark: SparkSession, wh: Warehouse, landing: DataFrame) -> DataFrame:
    """Publish the nine gold tables once each; return their shapes read back."""
    prepare_layer(spark, wh, "gold")
    frames = gold_frames(spark, wh, landing)
    names = (*GOLD_TABLES, "crew_day_summary")
    written = in_parallel(lambda n: publish_table(spark, frames[n], wh, "gold", n), names)
    back = {n: df for n, df in zip(names, written) if n in GOLD_TABLES}
    shapes = quality.table_shapes(back)
    return shapes.select(F.col("table_name").alias("TABLE_NAME"), F.col("rows").alias("RECORDS"),
                         F.col("columns").alias("COLUMNS"))


def gold_tables(spark: SparkSession, wh: Warehouse) -> dict[str, DataFrame]:
    return {name: read_layer_table(spark, wh, "gold", name) for name in GOLD_TABLES}


def gold_health(spark: SparkSession, wh: Warehouse, names: tuple[str, ...] = GOLD_TABLES) -> DataFrame:
    tables = gold_tables(spark, wh)
    parts = [quality.table_health(tables[n], n) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_gold(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Profile the marts, repair NULL ranks and measures, check rules, publish the metadata table."""
    tables = gold_tables(spark, wh)
    repairs = {
        "airport_performance": marts.repair_airport_ranks,
        "route_performance": marts.repair_route_metrics,
    }
    for name, repair in repairs.items():
        df = tables[name]
        nulls = quality.null_profile(df).agg(F.sum("null_count").alias("n")).first()["n"] or 0
        if nulls:
            publish_table(spark, repair(df), wh, "gold", name)
    checkpoint_dir(spark)
    health = gold_health(spark, wh, GOLD_MARTS).checkpoint(eager=True)
    for row in health.collect():
        log.info("gold %s: %s rows, %s NULL cells, %s duplicates", row["TABLE_NAME"], row["ROWS"],
                 row["NULL_CELLS"], row["DUPLICATE_ROWS"])
    rules = quality.business_rule_checks(gold_tables(spark, wh), read_layer_table(spark, wh, "gold", "crew_day_summary"))
    for row in rules.collect():
        log.info("rule %s: %s violations", row["rule"], row["violations"])
    return publish_table(spark, quality.gold_metadata(health), wh, "gold", "gold_metadata")


EXPORT_TABLES = (
    [("bronze", f"{n}_raw") for n in STAR_NAMES]
    + [("silver", n) for n in STAR_NAMES]
    + [("gold", n) for n in GOLD_TABLES]
)


def export_layers(spark: SparkSession, wh: Warehouse, root: str | None = None) -> DataFrame:
    """Write every bronze, silver and gold table to its own Parquet folder; rows read back.

    Folders below a given ``root`` are replaced. Without one, every export gets
    a root of its own, so exports that run at the same time don't replace each
    other's files. The rows are counted at once: the result stays valid
    when a later export replaces the folders.
    """
    root = root or wh.path("export", f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}")

    def export(item: tuple[str, str]) -> tuple[str, str, int]:
        layer, name = item
        target = f"{root.rstrip('/')}/{layer}/{name}"
        read_layer_table(spark, wh, layer, name).write.mode("overwrite").parquet(target)
        return layer, name, spark.read.parquet(target).count()

    return spark.createDataFrame(in_parallel(export, EXPORT_TABLES), "layer string, table_name string, rows long")
