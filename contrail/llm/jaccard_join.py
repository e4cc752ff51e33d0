"""Join of documents whose sets of word shingles are alike, by prefix filtering.

Two documents link when the Jaccard similarity of their shingle sets reaches a
threshold. Each set is ordered from rare to frequent shingles; two linked sets
must then share a shingle within a short prefix of each, so only documents that
meet on a prefix shingle are compared. Pairs of very unlike size (length
filter), with too few shingles left after the one they share (positional
filter) or with too unlike sketches of the rest of their sets (suffix filter)
can't reach the threshold and are dropped; the rest is verified once a pair. A
sketch has a bit for each range of hashes, set if an odd number of shingles falls there; two sets differ in at least
as many shingles as their sketches do in bits. Larger sets have longer sketches, which fold to the length of shorter ones.

Documents with the same set form one class, of which one takes part. A large
group of near copies would still meet in all of its pairs. So each set is first
compared with one central set only, its home, and described by the shingles in
which it differs from it. With ``d`` such shingles each, two sets of one home differ in at
most ``d_a + d_b`` shingles. Where that is little enough, they link for certain; these
links are counted by sorting, without forming pairs. Other sets of one home
can only link if they share some of their differences, and meet on those. Sets with
different homes meet on their prefixes. Shingles that the same sets hold count as one there, and two sets
that have just met on a shingle don't meet on the next ones again, so edited copies of a long text meet a few times
instead of once for each shingle they share. No link is missed.

The order of shingles needs only rough frequencies: they are counted in a table
of fixed size. Any order gives the same result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.stored import few, small_batches, stored
from contrail.llm.text_hashes import mix, shingles, slices, word_hashes
from contrail.session import checkpoint_dir

#: Bits of a sketch, a power of two; sets of more shingles have the next power of two from their size.
SKETCH_BITS = 2048
#: A coarser sketch, small enough to travel with every shingle: the parity of every 256th range together.
BRIEF = ("b0", "b1", "b2", "b3")
#: Numbers in the sketches that travel with the shingles on which sets of different homes meet.
WIDE = 16
#: Two sets don't meet on a shingle if one of so many before it was common to both.
_BEFORE = 4
_BUCKET_BITS = 20


@dataclass(frozen=True)
class Similarity:
    """Words a shingle, and the least Jaccard similarity of a link, in per cent."""

    words: int = 5
    percent: int = 80

    @property
    def least_size(self) -> int:
        """Smaller sets link only with equal sets."""
        return math.ceil(self.percent / (100 - self.percent)) if self.percent < 100 else 1 << 62


def _sets(texts: pa.Array, words: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For slices of ``texts``: the distinct shingles text by text, and where each text's begin."""
    for first, last in slices(texts):
        hashes, bounds = shingles(*word_hashes(texts.slice(first, last - first)), words)
        owner = np.repeat(np.arange(last - first), np.diff(bounds))
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
        yield hashes[new], np.searchsorted(owner[new], np.arange(last - first + 1))


def _frequencies(docs: DataFrame, words: int) -> np.ndarray:
    """Order of magnitude of the frequency of shingles, by the low bits of their hash.

    Tasks report the slots that stand out among their own; the rest counts as rare.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _BUCKET_BITS, np.int64)
        for batch in batches:
            for hashes, _ in _sets(batch.column(0), words):
                total += np.bincount((hashes & np.uint64(len(total) - 1)).astype(np.int64), minlength=len(total))
        slot = np.flatnonzero(total > 4 * total.mean() + 4)
        yield pa.RecordBatch.from_arrays([pa.array(slot), pa.array(total[slot])], ["slot", "n"])

    table = docs.mapInArrow(count, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toPandas()
    out = np.zeros(1 << _BUCKET_BITS, np.uint8)
    out[table["slot"].to_numpy(np.int64)] = np.log2(table["n"].to_numpy(np.float64)).astype(np.uint8) * 2
    return out


_SIGNATURE = "key long, n int, prefix array<long>, sketch array<long>, b0 long, b1 long, b2 long, b3 long"


def _signatures(docs: DataFrame, like: Similarity) -> DataFrame:
    """For each text: key of its set, size, rarest shingles and sketch."""
    sent = docs.sparkSession.sparkContext.broadcast(_frequencies(docs.select("text"), like.words))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        often = sent.value
        for batch in batches:
            at = 0
            for hashes, bounds in _sets(batch.column(1), like.words):
                rows = len(bounds) - 1
                n = np.diff(bounds)
                owner = np.repeat(np.arange(rows), n)
                sums = lambda x: np.diff(np.concatenate([np.zeros(1, np.uint64), np.cumsum(x, dtype=np.uint64)])[bounds])
                key = mix(sums(mix(hashes)) ^ mix(sums(mix(hashes ^ np.uint64(0x9E3779B97F4A7C15))) + n.astype(np.uint64)))
                rank = (often[(hashes & np.uint64(len(often) - 1)).astype(np.int64)].astype(np.uint64) << np.uint64(57)) | (hashes >> np.uint64(7))
                order = np.lexsort((rank, owner))
                size = np.where(n >= like.least_size, n - -(-like.percent * n // 100) + 1, 0)
                ends = np.concatenate([[0], np.cumsum(size)])
                pick = order[np.repeat(bounds[:-1] - ends[:-1], size) + np.arange(ends[-1])]
                bits = 1 << np.ceil(np.log2(np.maximum(n, SKETCH_BITS))).astype(np.int64)
                edges = np.concatenate([[0], np.cumsum(bits)])
                odd = np.bincount(edges[owner] + ((hashes >> np.uint64(32)).astype(np.int64) & (bits[owner] - 1)), minlength=edges[-1]) & 1
                sketch = np.packbits(odd.astype(np.uint8)).view(np.int64)
                brief = np.bitwise_xor.reduceat(sketch.reshape(-1, len(BRIEF)), edges[:-1] // (64 * len(BRIEF)), axis=0)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(at, rows), batch.column(2).slice(at, rows), pa.array(key.view(np.int64), mask=n == 0), pa.array(n.astype(np.int32)),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(hashes[pick].view(np.int64))),
                    pa.ListArray.from_arrays(pa.array(edges // 64, pa.int32()), pa.array(sketch)), *[pa.array(np.ascontiguousarray(x)) for x in brief.T]],
                    ["id", "text_key", "key", "n", "prefix", "sketch", *BRIEF])
                at += rows

    kind = docs.schema["id"].dataType.simpleString()
    return docs.select("id", "text", "text_key").mapInArrow(sign, f"id {kind}, text_key long, {_SIGNATURE}")


def _shingle_sets(docs: DataFrame, keys: DataFrame, words: int) -> DataFrame:
    """``key`` and ``shingles`` of the sets in ``keys`` (key, id, text_key), each from one document."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for hashes, bounds in _sets(batch.column(1), words):
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(bounds) - 1), pa.ListArray.from_arrays(
                    pa.array(bounds, pa.int32()), pa.array(hashes.view(np.int64)))], ["key", "shingles"])
                at += len(bounds) - 1

    keys = few(keys.withColumnsRenamed({"id": "id_", "text_key": "text_key_"}))
    texts = docs.join(keys, (F.col("text_key") == F.col("text_key_")) & F.col("id").eqNullSafe(F.col("id_"))).select("key", "text")
    return texts.mapInArrow(collect, "key long, shingles array<long>")


def _one_each(rows: DataFrame) -> DataFrame:
    """The first of the stored ``rows`` of each ``key``, picked by their number ``row`` so that long rows needn't be shuffled."""
    return rows.join(few(rows.groupBy("key").agg(F.min("row").alias("row")).select("row")), "row").drop("row")


def _may_link(like: Similarity, apart: Column, bits: Column, n: Column) -> Column:
    """False only for pairs that certainly don't link: sketches ``apart`` in so many of their ``bits``, ``n`` shingles in both sets."""
    return (100 + like.percent) * apart <= (100 - like.percent) * n


def _near(like: Similarity, apart: Column, bits: Column, n: Column) -> Column:
    """Whether two sets are probably within twice the distance of a link.

    Shingles that fall on the same bit hide each other, so this takes the number that leaves ``apart`` bits set on average.
    """
    likely = -bits / 2 * F.ln(1 - 2 * apart / bits)
    return (100 + like.percent) * likely <= 2 * (100 - like.percent) * n


def _sketched(pairs: DataFrame, sets: DataFrame, like: Similarity, test: Callable[[Similarity, Column, Column, Column], Column]) -> DataFrame:
    """``pairs`` (a, b) of set keys that pass ``test``, with the sizes of both and ``apart``, in how many shingles they differ at least.

    Most fail by their coarser sketches, so few whole ones are moved.
    """
    brief = lambda side: sets.select(F.col("key").alias(side), F.struct("n", *BRIEF).alias(f"x_{side}"))
    met = pairs.join(brief("a"), "a").join(brief("b"), "b")
    met = few(met.filter(test(like, _apart("x_a", "x_b"), F.lit(64 * len(BRIEF)), F.col("x_a.n") + F.col("x_b.n"))).select("a", "b", F.col("x_a.n").alias("n_a"), F.col("x_b.n").alias("n_b")))
    whole = lambda side: sets.select(F.col("key").alias(side), F.col("sketch").alias(f"sketch_{side}"))
    both = whole("a").join(met, "a").join(whole("b").join(met.select("b"), "b", "left_semi"), "b")
    wide = F.size("sketch_a") > F.size("sketch_b")
    both = both.withColumns({"short": F.when(wide, F.col("sketch_b")).otherwise(F.col("sketch_a")), "long": F.when(wide, F.col("sketch_a")).otherwise(F.col("sketch_b"))})
    folded = lambda x, i: F.aggregate(F.sequence(i, F.size("long") - 1, F.size("short")), x, lambda acc, j: acc.bitwiseXOR(F.get("long", j)))
    apart = F.aggregate(F.transform("short", lambda x, i: F.bit_count(folded(x, i))), F.lit(0), lambda acc, x: acc + x)
    found = both.select("a", "b", "n_a", "n_b", apart.alias("apart"), (64 * F.size("short")).alias("bits"))
    return found.filter(test(like, F.col("apart"), F.col("bits"), F.col("n_a") + F.col("n_b"))).drop("bits")


def _with_shingles(pairs: DataFrame, sets: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """``pairs`` (a, b) with the shingles of both sets, ``s_a`` and ``s_b``."""
    ends = pairs.select(F.col("a").alias("key")).union(pairs.select("b")).distinct()
    found = _shingle_sets(docs, ends.join(sets, "key").select("key", "id", "text_key"), like.words)
    full = _one_each(stored(found.withColumn("row", F.monotonically_increasing_id())))
    side = lambda name: full.select(F.col("key").alias(name), F.col("shingles").alias(f"s_{name}"))
    pairs = few(pairs)
    return side("a").join(pairs, "a").join(side("b").join(pairs.select("b"), "b", "left_semi"), "b")


def _homes(shared: DataFrame, sets: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """``key``, ``home``, ``slack`` and ``differs`` (shingles in one of both only) of sets near a central one, and of the central ones.

    Two sets of one home link if their slacks and ``2 * (100 + percent)`` for each difference they share add up to 0 or more.
    Each set takes the central set that most others could take, of those within half the distance of a link if there are any.
    Sets further from it than twice that distance have no home: they would be described by nearly all of their shingles.
    """
    met = shared.filter("key <> centre").select(F.col("key").alias("a"), F.col("centre").alias("b")).distinct()
    near = stored(_sketched(met, sets, like, _near))
    taken = near.groupBy("b").agg(F.count(F.lit(1)).alias("taken"))
    own = taken.select(F.col("b").alias("a"), F.col("taken").alias("own"))
    rank = F.struct((100 + like.percent) * F.col("apart") <= (100 - like.percent) * F.col("n_a"), "taken", "b")
    upward = F.struct("taken", "b") > F.struct(F.coalesce("own", F.lit(0)).alias("taken"), F.col("a").alias("b"))
    chosen = near.join(taken, "b").join(own, "a", "left").filter(upward).groupBy("a").agg(F.max_by(F.struct("b", "n_a"), rank).alias("c")).select("a", "c.*")
    chosen = stored(chosen)
    roots = chosen.select(F.col("b").alias("key")).distinct()
    pairs = chosen.join(roots, F.col("a") == F.col("key"), "left_anti")
    differs = F.concat(F.array_except("s_a", "s_b"), F.array_except("s_b", "s_a"))
    known = _with_shingles(pairs, sets, docs, like).withColumn("differs", differs)
    members = known.filter((100 + like.percent) * F.size("differs") <= 2 * (100 - like.percent) * (F.size("s_a") + F.size("s_b"))).select(F.col("a").alias("key"), F.col("b").alias("home"), F.col("n_a").alias("n"), "differs")
    centres = roots.join(sets, "key").select("key", F.col("key").alias("home"), "n", F.array().cast("array<long>").alias("differs"))
    slack = (100 - like.percent) * F.col("n").cast("long") - (100 + like.percent) * F.size("differs")
    return stored(members.union(centres).select("key", "home", slack.alias("slack"), "differs"))


def _links_by_difference(homes: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """Links (a, b) within a home that sizes and distances from the centre leave open."""
    others = homes.filter("key <> home").groupBy("home").agg(F.count(F.lit(1)).alias("others"), F.min("slack").alias("lowest")).filter("others > 1")
    rows = homes.join(few(others), "home").filter("slack + lowest < 0").select("home", "key", "slack", F.explode("differs").alias("shingle"))
    held = rows.groupBy("home", "shingle").agg(F.count(F.lit(1)).alias("held"), F.min("slack").alias("least")).filter("held > 1 and least < 0").drop("held", "least")
    rows = stored(rows.join(held, ["home", "shingle"]).join(sets.select("key", "n", *BRIEF), "key"))
    x, y = rows.alias("x"), rows.alias("y")
    open_ = (F.col("x.home") == F.col("y.home")) & (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.key") < F.col("y.key")) & (F.col("x.slack") + F.col("y.slack") < 0)
    met = x.join(y, open_ & _alike(like, "x", "y")).groupBy(F.col("x.key").alias("a"), F.col("y.key").alias("b"))
    both = met.agg(F.count(F.lit(1)).alias("both"), F.first(F.col("x.slack") + F.col("y.slack")).alias("slack"))
    return both.filter(F.col("slack") + 2 * (100 + like.percent) * F.col("both") >= 0).select("a", "b")


def _meeting_points(shared: DataFrame) -> DataFrame:
    """``key``, ``n``, ``pos``, ``token`` and the tokens ``before`` it: the first of the shingles that are held by the same sets.

    All sets have their shingles in one order, so each set picks the same one.
    """
    each = shared.select("key", "n", "pos", "token", "holders").repartition("key")
    first = each.groupBy("key", "holders").agg(F.first("n").alias("n"), F.min(F.struct("pos", "token")).alias("first")).select("key", "n", "first.*")
    return first.withColumn("before", F.collect_list("token").over(Window.partitionBy("key").orderBy("pos").rowsBetween(-_BEFORE, -1)))


def _met_across(shared: DataFrame, homes: DataFrame, sets: DataFrame, like: Similarity) -> DataFrame:
    """Pairs (a, b) of sets without a common home that may link, most of them once.

    Two sets always meet on the first shingle they share, as none before it is common to both.
    """
    wide = F.transform(F.sequence(F.lit(0), F.lit(WIDE - 1)), lambda i: F.aggregate(
        F.sequence(i, F.size("sketch") - 1, F.lit(WIDE)), F.lit(0).cast("long"), lambda acc, j: acc.bitwiseXOR(F.get("sketch", j))))
    home = sets.select("key", *BRIEF, wide.alias("wide")).join(homes.select("key", "home"), "key", "left").withColumn("home", F.coalesce("home", "key"))
    token, same_home = Window.partitionBy("token"), Window.partitionBy("token", "home")
    rows = _meeting_points(shared).join(home, "key").withColumn("mixed", F.min("home").over(token) < F.max("home").over(token)).filter("mixed")
    held = rows.withColumn("held", F.count(F.lit(1)).over(same_home))
    rows = stored(held.withColumn("main", F.max(F.struct("held", "home")).over(token)["home"]).drop("held", "mixed"))
    apart = F.aggregate(F.zip_with("x.wide", "y.wide", lambda a, b: F.bit_count(a.bitwiseXOR(b))), F.lit(0), lambda acc, x: acc + x)
    met = rows.filter("home <> main").alias("x").join(rows.alias("y"), "token").filter(
        (F.col("x.home") != F.col("y.home")) & ((F.col("x.key") < F.col("y.key")) | (F.col("y.home") == F.col("y.main"))) & _possible(like, "x", "y") & _alike(like, "x", "y")
        & ~F.arrays_overlap("x.before", "y.before") & _may_link(like, apart, F.lit(64 * WIDE), F.col("x.n") + F.col("y.n")))
    return met.select(F.least("x.key", "y.key").alias("a"), F.greatest("x.key", "y.key").alias("b"))


def _links_across(shared: DataFrame, homes: DataFrame, sets: DataFrame, docs: DataFrame, like: Similarity) -> DataFrame:
    """Links (a, b) between sets that don't have the same home."""
    pairs = stored(_sketched(_met_across(shared, homes, sets, like).distinct(), sets, like, _may_link).select("a", "b"))
    same = F.size(F.array_intersect("s_a", "s_b"))
    return _with_shingles(pairs, sets, docs, like).filter(100 * same >= like.percent * (F.size("s_a") + F.size("s_b") - same)).select("a", "b")


def _certain(homes: DataFrame, same: DataFrame) -> DataFrame:
    """``key`` and ``certain``: the documents of its home, its own class included, whose slack and its own add up to 0 or more.

    Sorts one row for each slack that occurs in a home, which the length of texts bounds, not their number.
    """
    held = homes.join(same, "key").groupBy("home", "slack").agg(F.sum("n_same").alias("w"))
    asked = held.select("home", (-F.col("slack")).alias("at"), F.lit(0).cast("long").alias("w"), F.lit(True).alias("asks"))
    order = Window.partitionBy("home").orderBy(F.desc("at")).rangeBetween(Window.unboundedPreceding, 0)
    sums = held.select("home", F.col("slack").alias("at"), "w", F.lit(False).alias("asks")).union(asked).withColumn("certain", F.sum("w").over(order))
    return homes.select("key", "home", "slack").join(sums.filter("asks").select("home", (-F.col("at")).alias("slack"), "certain"), ["home", "slack"]).select("key", "slack", "certain")


def _possible(like: Similarity, a: str, b: str) -> Column:
    """Length and positional filters for rows that meet on a shingle, at ``pos`` of sets of ``n``."""
    n_a, n_b, p_a, p_b = (F.col(f"{x}.{c}") for c in ("n", "pos") for x in (a, b))
    length = (100 * F.least(n_a, n_b) >= like.percent * F.greatest(n_a, n_b))
    return length & ((100 + like.percent) * F.least(n_a - p_a, n_b - p_b) >= like.percent * (n_a + n_b))


def _apart(a: str, b: str) -> Column:
    """Bits in which the coarser sketches of two rows differ."""
    return reduce(add, (F.bit_count(F.col(f"{a}.{c}").bitwiseXOR(F.col(f"{b}.{c}"))) for c in BRIEF))


def _alike(like: Similarity, a: str, b: str) -> Column:
    """The suffix filter on the coarser sketches."""
    return _may_link(like, _apart(a, b), F.lit(64 * len(BRIEF)), F.col(f"{a}.n") + F.col(f"{b}.n"))


def similar_documents(docs: DataFrame, like: Similarity = Similarity(), id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``id``, ``n_shingles``, ``component_id``, ``n_same`` and ``n_links``.

    ``component_id`` is the smallest id reachable by links, the row's own included;
    ``n_same`` counts the rows with the same set, and ``n_links`` the other rows that the row links with, those
    of the same set included. NULL texts and texts without a
    word link with nothing. NULL ids take part, but are no component's name unless it has no other.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    with small_batches(docs.sparkSession):
        signed = stored(_signatures(docs, like).withColumn("row", F.monotonically_increasing_id()))
        # From here on, the number of a set's first row is its key: it takes less room than a hash.
        same = stored(signed.filter("key is not null").groupBy(F.col("key").alias("hash")).agg(
            F.min(F.struct("id", "text_key", "row"))["row"].alias("key"), F.count(F.lit(1)).alias("n_same")))
        sets = signed.drop("key").withColumnRenamed("row", "key").join(few(same.select("key")), "key")

        # The set that holds a shingle first in its order has the fewest rare shingles of its own, so it is the most central.
        holders = Window.partitionBy("token")
        shared = stored(sets.select("key", "n", F.posexplode("prefix").alias("pos", "token")).select(
            "*", F.count(F.lit(1)).over(holders).alias("held"), F.min(F.struct("pos", "key")).over(holders)["key"].alias("centre"),
            F.xxhash64(F.min("key").over(holders), F.bit_xor(F.xxhash64("key")).over(holders)).alias("holders")).filter("held > 1").drop("held"))
        homes = _homes(shared, sets, docs, like)
        links = stored(_links_by_difference(homes, sets, like).union(_links_across(shared, homes, sets, docs, like)))

    signed, same = signed.withColumnRenamed("key", "hash").drop("row").join(same.select("hash", "key"), "hash", "left"), same.drop("hash")
    certain = stored(_certain(homes, same))
    centre = homes.filter("key = home").select("home", F.col("slack").alias("most"))
    to_centre = homes.join(centre, "home").filter("slack + most >= 0 and key <> home").select(F.col("key").alias("a"), F.col("home").alias("b"))
    components = connected_components(links.union(to_centre))

    ends = links.union(links.select("b", "a")).toDF("key", "other").join(same.withColumnRenamed("key", "other"), "other").groupBy("key").agg(F.sum("n_same").alias("paired"))
    others = F.coalesce("paired", F.lit(0)) + F.coalesce("certain", F.lit(0)) + F.when(F.coalesce("slack", F.lit(-1)) < 0, F.col("n_same")).otherwise(0) - 1
    counts = same.join(ends, "key", "left").join(certain, "key", "left").select("key", "n_same", others.alias("n_links"))
    classes = stored(signed.select("id", "key", "n").join(
        components.withColumnRenamed("node", "key"), "key", "left").withColumn("component", F.coalesce("component", "key")))
    names = classes.filter("component is not null").groupBy("component").agg(F.min("id").alias("name"))
    return classes.join(names, "component", "left").join(counts, "key", "left").select(
        F.col("id").alias(id), F.col("n").cast("long").alias("n_shingles"), F.coalesce("name", "id").alias("component_id"),
        F.coalesce("n_same", F.lit(1)).alias("n_same"), F.coalesce("n_links", F.lit(0)).alias("n_links"))
