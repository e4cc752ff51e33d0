"""Row numbers in a global or per-group order without gathering a group in one task.

``Window.partitionBy(g).orderBy(o)`` sends every row of a group to one task,
so one very large group (say a third of the table under a NULL key) would
run on a single core. Here the rows are range-partitioned on the full sort
order plus a unique tie-breaker, which splits any group across partitions;
each partition then reports, per group it holds, its row count and first
position (one small row per partition and group), a window over that small
table turns the counts into offsets, and every row adds its position inside
the partition. The offsets table is broadcast only when its measured size is
below a limit; above it the join is a regular shuffle join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.session import checkpoint_dir

_POSITION_BITS = 33
# Rows that one task should hold: some 50 MB of whole flights in memory.
ROWS_PER_TASK = 100_000
BROADCAST_OFFSET_ROWS = 1_000_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df``, which has about ``rows`` rows, dealt by ``keys`` to as many tasks as they need, two at least.

    Spark sizes its tasks by compressed bytes. Flights compress so well that
    such a task can hold gigabytes once it has to sort or group them.
    """
    return df.repartition(max(rows // ROWS_PER_TASK + 1, 2), *keys)


def number_rows(df: DataFrame, order: list[Column], groups: tuple[str, ...] = (), name: str = "_row",
                start: int = 0, broadcast_limit: int = BROADCAST_OFFSET_ROWS) -> DataFrame:
    """Add ``name``: the row's rank from ``start`` within its group (NULL keys form groups) in ``order``.

    ``order`` must end in a unique column so the order is total. The sorted
    rows are checkpointed to the shared checkpoint folder, so the counts and
    the numbered rows come from one materialisation and survive lost executors.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    sort_keys = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    placed = df.orderBy(*sort_keys).withColumn("_mid", F.monotonically_increasing_id()).checkpoint(eager=True)
    placed = placed.withColumns(
        {
            "_part": F.shiftright(F.col("_mid"), _POSITION_BITS),
            "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1)),
        }
    )
    local = placed.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    # One row per partition and group it holds: a group spans at most all partitions.
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = local.select(
        *[F.col(g).alias(f"_o_{g}") for g in groups], F.col("_part").alias("_o_part"), "_first",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
    )
    if offsets.count() <= broadcast_limit:
        offsets = F.broadcast(offsets)
    cond = placed["_part"] == offsets["_o_part"]
    for g in groups:
        cond = cond & placed[g].eqNullSafe(offsets[f"_o_{g}"])
    joined = placed.join(offsets, cond)
    numbered = joined.withColumn(name, F.col("_offset") + F.col("_pos") - F.col("_first") + F.lit(start))
    drop = ["_mid", "_part", "_pos", "_first", "_offset", "_o_part"] + [f"_o_{g}" for g in groups]
    return numbered.drop(*drop)
