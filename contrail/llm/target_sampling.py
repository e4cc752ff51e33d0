"""Draw the documents that look most like a target corpus, with chance in the draw.

Every document gets a weight: how much more common its word buckets are in the
target than in the whole corpus, on average. Random noise is added to the
weights, and the documents with the highest sums are drawn, which is sampling
without replacement in proportion to the exponent of the weight.

Ranks come from parallel sorting by regular sampling: every task sorts its own
documents and gives every n-th one as a sample, the samples cut the order into
segments, each segment is brought together and sorted, and the sizes of the
segments before it give the exact ranks. Only segments that reach into the
drawn part are moved.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.stored import stored
from contrail.llm.text_hashes import slices

#: Everything but digits, letters and characters outside ASCII parts words; A to Z are lower-cased first.
_GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Samples that all tasks give together, about, and the segments that they make at most.
SAMPLES, SEGMENTS = 20_000, 2_000


@dataclass(frozen=True)
class Draw:
    """What is drawn: ``percent`` of the documents with ``least_words``, by ``seed``, over runs of up to ``words`` words."""

    buckets: int = 10_000
    words: int = 1
    least_words: int = 20
    percent: int = 10
    seed: int = 2024


def bucketed(texts: pa.Array, draw: Draw) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bucket of every run of words, where each text's runs begin, with the total last, and each text's number of words."""
    spaced = pc.replace_substring_regex(pc.ascii_lower(texts), _GAPS, " ")
    lists = pc.split_pattern(pc.utf8_trim(spaced, " "), " ")
    flat = lists.flatten()
    bounds = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    filled = np.concatenate([[0], np.cumsum(pc.not_equal(flat, "").to_numpy(zero_copy_only=False))])
    bounds, flat = filled[bounds], flat.filter(pc.not_equal(flat, ""))
    counts, out, places = np.diff(bounds), [], []
    for size in range(1, draw.words + 1):
        n = np.maximum(counts - size + 1, 0)
        at = np.repeat(bounds[:-1] - np.concatenate([[0], np.cumsum(n)[:-1]]), n) + np.arange(n.sum())
        runs = pc.binary_join_element_wise(*[flat.take(pa.array(at + k)) for k in range(size)], " ").dictionary_encode()
        hashes = np.array([zlib.crc32(r) % draw.buckets for r in runs.dictionary.cast(pa.binary()).to_pylist()], np.int32)
        out.append(hashes[runs.indices.to_numpy()])
        places.append(np.repeat(np.arange(len(counts)), n))
    order = np.argsort(np.concatenate(places), kind="stable") if draw.words > 1 else slice(None)
    ends = np.concatenate([[0], np.cumsum(sum(np.maximum(counts - k, 0) for k in range(draw.words)))])
    return np.concatenate(out)[order], ends, counts


def _hashed(docs: DataFrame, id: str, text: str, draw: Draw) -> DataFrame:
    """Every document's id, number of words and buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).fill_null("")
            for first, last in slices(texts):
                buckets, ends, words = bucketed(texts.slice(first, last - first), draw)
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(buckets))
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, last - first), pa.array(words, pa.int64()), lists], ["id", "n_words", "buckets"])

    return docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text")).mapInArrow(run, "id long, n_words long, buckets array<int>")


def _counts(hashed: DataFrame, draw: Draw) -> np.ndarray:
    """How often each bucket occurs; ``draw.buckets`` numbers come to the driver, whatever the number of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(draw.buckets, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=draw.buckets)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(draw.buckets, np.int64)
    for bucket, n in hashed.select("buckets").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        out[bucket] = n
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much more common each bucket is in the target, rounded down; counts are smoothed by one."""
    n, s, t = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([math.floor(1000 * math.log((b + 1) * (s + n) / ((a + 1) * (t + n)))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def _weighted(hashed: DataFrame, gains: np.ndarray) -> DataFrame:
    """Every document's number of features and mean gain, rounded down."""
    sent = hashed.sparkSession.sparkContext.broadcast(gains)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            sums = np.concatenate([[0], np.cumsum(sent.value[lists.flatten().to_numpy()])])
            ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
            n = np.diff(ends)
            weights = np.diff(sums[ends]) // np.maximum(n, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n, pa.int64()), pa.array(weights)], ["id", "n_words", "n_features", "weight"])

    return hashed.mapInArrow(run, "id long, n_words long, n_features long, weight long")


def _noise(id: Column, seed: int) -> Column:
    """Gumbel noise in thousandths, from a digest of the seed and the id."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(id.cast("string"), F.lit(""))), 256), 1, 8)
    share = (F.conv(digits, 16, 10).cast("double") + 0.5) / 4294967296.0
    return F.floor(-1000 * F.log(-F.log(share))).cast("long")


_KEY = np.dtype([("score", "<i8"), ("id", "<i8")])


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    out = np.empty(batch.num_rows, _KEY)
    out["score"], out["id"] = batch.column(0), batch.column(1)
    return out


def rank_highest(rows: DataFrame, able: Column, percent: int) -> DataFrame:
    """Add ``rank``, from 1, to the highest scores among the rows that are ``able``; ``percent`` of those are ranked.

    Ties go to the smaller id, NULL last. ``rows`` has id and score and is read several times, so it should be
    stored. The samples that come to the driver number at most SAMPLES and one more for each task.
    """
    n = rows.filter(able).count()
    drawn = percent * n // 100
    every = max(1, -(-n // SAMPLES))

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = 0
        for batch in batches:
            yield batch.take(pa.array(np.arange(-seen % every, batch.num_rows, every)))
            seen += batch.num_rows

    # Both parts ascend: the highest score first, and NULL as the largest id.
    place = F.struct((-F.col("score")).alias("score"), F.coalesce("id", F.lit(2**63 - 1)).alias("id"))
    placed = rows.withColumn("place", place)
    samples = placed.filter(able).select("place.*").sortWithinPartitions("score", "id").mapInArrow(sample, "score long, id long").toArrow()
    runs = np.sort(np.concatenate([_keys(b) for b in samples.to_batches()] or [np.empty(0, _KEY)]))
    cuts = rows.sparkSession.sparkContext.broadcast(runs[:: max(1, len(runs) // SEGMENTS)][1:])

    @F.arrow_udf("int")
    def segment(score: pa.Array, id: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(cuts.value, _keys(pa.RecordBatch.from_arrays([score, id], ["score", "id"])), "right"), pa.int32())

    dealt = stored(placed.withColumn("segment", F.when(able, segment("place.score", "place.id"))))
    sizes = dealt.filter("segment is not null").groupBy("segment").count()
    before = F.coalesce(F.sum("count").over(Window.orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    # One row for each segment, SEGMENTS and a few at most.
    reached = F.broadcast(sizes.select("segment", before.alias("before")).filter(F.col("before") < drawn).checkpoint())
    rank = F.col("before") + F.row_number().over(Window.partitionBy("segment").orderBy("place"))
    near = dealt.join(reached, "segment").withColumn("rank", rank).withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank")))
    far = dealt.join(reached, "segment", "left_anti").withColumn("rank", F.lit(None).cast("long"))
    return near.select(*rows.columns, "rank").unionByName(far.select(*rows.columns, "rank"))


def draw_like(docs: DataFrame, target: DataFrame, draw: Draw = Draw(), id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's ``id`` with n_features, weight, score and rank, which is NULL for those not drawn.

    ``target`` holds the texts to resemble, in the column ``text`` too. NULL and
    empty texts have no words and weigh 0. Ids are whole numbers; a NULL id
    comes last among ties, and rows with the same id are ranked one by one.
    An empty table gives no rows, and an empty target is as good as any other.
    """
    hashed = stored(_hashed(docs, id, text, draw))
    gains = bucket_gains(_counts(hashed, draw), _counts(_hashed(target.withColumn("_id", F.lit(0)), "_id", text, draw), draw))
    scored = stored(_weighted(hashed, gains).withColumn("score", F.col("weight") + _noise(F.col("id"), draw.seed)))
    ranked = rank_highest(scored, F.col("n_words") >= draw.least_words, draw.percent)
    return ranked.select(F.col("id").alias(id), "n_features", "weight", "score", "rank")
