"""A Merkle tree over the rows of a dataset, with a proof for every row.

Every row is a leaf. The leaves of a group, in order, are hashed in runs of a
few neighbours, the results again, and so on up to one node; the groups'
nodes are hashed likewise up to the root. The proof of a leaf holds the
siblings that are met on the way to the root, so that anyone with the row,
its proof and the root can tell whether the row has changed.

Trees are built level by level with grouping. Proofs come from pointer
jumping: every node knows the siblings towards one of its ancestors, and a join
of the nodes with themselves doubles the distance to it. A tree of n leaves
takes about log2(log3(n)) joins. Of the nodes above the leaves, only those
that a later jump can reach are kept.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.stored import stored
from contrail.operators.ordering import number_rows

#: Neighbours that are hashed together.
RUN = 3


def hex_text(digests: Column) -> Column:
    """Digests, kept as 32 bytes each, as the lower-case digits that are hashed and shown."""
    return F.lower(F.hex(digests))


def _hash(digests: Column) -> Column:
    """Digest of digests that stand one after the other."""
    return F.unhex(F.sha2(hex_text(digests), 256))


def _joined(digests: Column) -> Column:
    return F.aggregate(digests, F.lit(b""), lambda all, d: F.concat(all, d))


def leaf_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row: every value as its UTF-8 length, a colon and itself; ``-`` for NULL."""
    values = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]), 256))


def fold(leaf: Column, proof: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(proof, leaf, lambda node, step: _hash(F.concat(step["before"], node, step["after"])))


def proof_bytes(proof: Column) -> Column:
    """The siblings of a proof from left to right, level by level."""
    return F.aggregate(proof, F.lit(b""), lambda all, step: F.concat(all, step["before"], step["after"]))


_STEPS = "array<struct<before: binary, after: binary>>"


def _members(runs: DataFrame, level: int) -> DataFrame:
    """The nodes of ``level``, each with the way to its parent."""
    one = runs.select("tree", "up", F.col("run.digest").alias("digests"), F.posexplode("run").alias("at", "node"))
    step = F.struct(_joined(F.slice("digests", F.lit(1), F.col("at"))).alias("before"), _joined(F.slice("digests", F.col("at") + 2, F.lit(RUN))).alias("after"))
    return one.select("tree", F.lit(level).alias("level"), "node.*", F.lit(level + 1).alias("up_level"), "up", F.array(step).cast(_STEPS).alias("path"))


def _jump(nodes: DataFrame, inner: DataFrame) -> DataFrame:
    """Lengthen the way of every node by that of the ancestor where it ends; at the top of a tree it stays."""
    further = inner.select("tree", F.col("level").alias("up_level"), F.col("place").alias("up"), F.struct("up_level", "up", "path").alias("next"))
    joined = nodes.join(further, ["tree", "up_level", "up"], "left")
    return joined.select(*[c for c in nodes.columns if c not in ("up_level", "up", "path")],
                         *[F.coalesce(f"next.{c}", c).alias(c) for c in ("up_level", "up")],
                         F.when(F.col("next").isNull(), F.col("path")).otherwise(F.concat("path", "next.path")).alias("path"))


def _proofs(leaves: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Leaves (kept, digest, tree) with their proofs, and the top of each tree.

    ``leaves`` has tree, place (from 0), width (leaves of the tree), digest and kept.
    """
    nodes, runs, tops = leaves, [], []
    while True:
        tops.append(nodes.filter("width = 1").select("tree", F.col("digest").alias("top")))
        # A run is a few nodes, so the collected lists stay small.
        run = F.array_sort(F.collect_list(F.struct(*[c for c in ("place", "digest", "kept") if c in nodes.columns])), lambda a, b: (a["place"] - b["place"]).cast("int"))
        grouped = stored(nodes.filter("width > 1").groupBy("tree", "width", F.floor(F.col("place") / RUN).alias("up")).agg(run.alias("run")))
        if grouped.isEmpty():
            break
        runs.append(grouped)
        nodes = grouped.select("tree", F.col("up").alias("place"), F.ceil(F.col("width") / RUN).alias("width"), _hash(_joined(F.col("run.digest"))).alias("digest"))
    proven = leaves.filter("width = 1").select("kept", "digest", "tree", F.array().cast(_STEPS).alias("path"))
    if runs:
        found, distance = _members(runs[0], 0), 1
        inner = reduce(DataFrame.unionByName, [_members(r, k + 1) for k, r in enumerate(runs[1:])]) if runs[1:] else None
        while distance < len(runs):
            inner = stored(inner)
            found, distance = _jump(found, inner), 2 * distance
            inner = _jump(inner.filter(F.col("level") % distance == 0), inner)
        proven = proven.unionByName(found.select(proven.columns))
    return proven.withColumnRenamed("path", "proof"), reduce(DataFrame.unionByName, tops)


def prove_rows(rows: DataFrame, leaf: Column, keep: Sequence[str] = ("doc_id",), group: str = "source", order: str = "doc_id") -> DataFrame:
    """The columns ``keep`` of every row with leaf, subroot (of its group), root and proof.

    ``leaf`` is the digest of a row. A group's leaves ascend by ``order``, NULL
    first, and equal ones by digest; groups ascend too, and NULL is a group.
    Repeated rows are leaves of their own. An empty table gives no rows.
    """
    named = stored(rows.select(F.struct(*keep).alias("kept"), F.col(group).alias("group"), F.col(order).alias("order"), leaf.alias("digest")))
    groups = number_rows(named.groupBy("group").agg(F.count(F.lit(1)).alias("width")), [F.col("group").asc_nulls_first()], name="tree").checkpoint()
    placed = number_rows(named, [F.col("order").asc_nulls_first(), F.col("digest")], groups=("group",), name="place")
    leaves = placed.join(groups, placed["group"].eqNullSafe(groups["group"])).select("tree", "place", "width", "digest", "kept")
    trees, subroots = _proofs(leaves)
    width = F.lit(groups.count())
    upper, roots = _proofs(subroots.select(F.lit(0).alias("tree"), F.col("tree").alias("place"), width.alias("width"), F.col("top").alias("digest"), F.struct("tree").alias("kept")))
    ways = upper.join(roots, "tree").select("kept.tree", F.col("digest").alias("subroot"), F.col("top").alias("root"), F.col("proof").alias("way"))
    return trees.join(ways, "tree").select("kept.*", F.col("digest").alias("leaf"), "subroot", "root", F.concat("proof", "way").alias("proof"))
