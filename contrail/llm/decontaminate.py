"""Passages of a benchmark inside documents, found by SimHash and verified by weighted shingles.

A window as long as a benchmark item slides over each document. Windows and
items get a 64-bit SimHash of their words. Fingerprints are cut into blocks,
one more than the bits that may differ, so two fingerprints within that radius
agree in at least one block; an index for each block finds them all. What the
index finds is verified by the similarity of five-word shingles, in which a
shingle weighs less the more different items of the whole benchmark hold it. A
shingle that the item lacks weighs as much as the item's own do on average.

A window that shares no shingle with any item has similarity 0, so windows are
only made where a shingle of an item occurs. The benchmark is read in blocks of
bounded size, each of which meets all documents; the documents are never shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.stored import stored
from contrail.llm.text_hashes import shingles, slices, word_hashes

PASSAGES = "array<struct<item_id:bigint,similarity:double,first_word:bigint,last_word:bigint>>"
ARROW_PASSAGES = pa.list_(pa.struct({"item_id": pa.int64(), "similarity": pa.float64(), "first_word": pa.int64(), "last_word": pa.int64()}))


@dataclass(frozen=True)
class Matching:
    """Words a shingle, least weighted similarity, bits in which fingerprints may differ, and items a block."""

    words: int = 5
    similarity: float = 0.8
    radius: int = 15
    items: int = 20_000


def simhash(words: np.ndarray) -> np.uint64:
    """Every bit is the majority of that bit over the words."""
    bits = np.unpackbits(words.view(np.uint8)).reshape(-1, 64)
    return np.packbits(2 * bits.sum(0, dtype=np.int64) > len(words)).view(np.uint64)[0]


class BlockIndex:
    """Fingerprints by the value of each of their blocks."""

    def __init__(self, prints: np.ndarray, radius: int) -> None:
        self.prints, self.radius = prints, radius
        cuts = np.linspace(0, 64, radius + 2).astype(int)
        self.blocks = [(np.uint64(a), np.uint64((1 << int(b - a)) - 1)) for a, b in zip(cuts[:-1], cuts[1:])]
        self.posting: list[dict[int, np.ndarray]] = []
        for shift, mask in self.blocks:
            value = (prints >> shift) & mask
            order = np.argsort(value, kind="stable")
            keys, first = np.unique(value[order], return_index=True)
            self.posting.append(dict(zip(keys.tolist(), np.split(order, first[1:]))))

    def within(self, fingerprint: np.uint64) -> np.ndarray:
        """Places of all fingerprints that differ from this one in at most ``radius`` bits."""
        near = [p[k] for p, (shift, mask) in zip(self.posting, self.blocks) if (k := int((fingerprint >> shift) & mask)) in p]
        found = np.unique(np.concatenate(near)) if near else np.zeros(0, np.int64)
        return found[np.bitwise_count(self.prints[found] ^ fingerprint) <= self.radius]


class Benchmark:
    """A block of items with their fingerprints and shingles; ``holders`` has the number of items for shingles of several."""

    def __init__(self, ids: list[int], texts: list[str], holders: dict[int, int], match: Matching) -> None:
        words, bounds = word_hashes(pa.array(texts, pa.string()))
        grams, ends = shingles(words, bounds, match.words)
        self.match, self.ids, self.sizes = match, ids, np.diff(bounds)
        self.grams = [grams[a:b] for a, b in zip(ends[:-1], ends[1:])]
        self.index = BlockIndex(np.array([simhash(words[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], np.uint64), match.radius)
        item, offset = np.repeat(np.arange(len(ids)), np.diff(ends)), np.arange(len(grams)) - np.repeat(ends[:-1], np.diff(ends))
        order = np.argsort(grams, kind="stable")
        self.known, self.item, self.offset = grams[order], item[order], offset[order]
        self.seen = np.zeros(1 << 22, bool)
        self.seen[(grams & np.uint64(len(self.seen) - 1)).astype(np.int64)] = True
        self.holders = holders

    def marks(self, grams: np.ndarray) -> np.ndarray:
        """Whether each shingle may be one of an item; no other one is missed."""
        return self.seen[(grams & np.uint64(len(self.seen) - 1)).astype(np.int64)]

    def similarity(self, item: int, grams: np.ndarray) -> float:
        """Weighted Jaccard similarity of a window's shingles and an item's, repeats included."""
        count = lambda g: dict(zip(*(x.tolist() for x in np.unique(g, return_counts=True))))
        a, b = count(self.grams[item]), count(grams)
        weight = {g: 1 / self.holders.get(g, 1) for g in a}
        usual = sum(weight[g] * n for g, n in a.items()) / sum(a.values())
        total = [(weight.get(g, usual), a.get(g, 0), b.get(g, 0)) for g in a.keys() | b.keys()]
        return sum(w * min(x, y) for w, x, y in total) / sum(w * max(x, y) for w, x, y in total)

    def windows(self, grams: np.ndarray, n_words: int) -> set[tuple[int, int]]:
        """First word and length of the item-sized windows that hold a shingle of an item at its place."""
        at = np.flatnonzero(self.marks(grams))
        low, high = np.searchsorted(self.known, grams[at], "left"), np.searchsorted(self.known, grams[at], "right")
        found = set()
        for p, a, b in zip(at[high > low].tolist(), low[high > low].tolist(), high[high > low].tolist()):
            size = self.sizes[self.item[a:b]]
            start = np.clip(p - self.offset[a:b], 0, np.maximum(n_words - size, 0))
            found.update(zip(start.tolist(), np.minimum(size, n_words).tolist()))
        return found

    def passages(self, words: np.ndarray, grams: np.ndarray) -> list[tuple[int, float, int, int]]:
        """The best window of each item that a text holds: item id, similarity, first word, word after the last."""
        best: dict[int, tuple[float, int, int]] = {}
        for start, size in sorted(self.windows(grams, len(words))):
            own = grams[start : start + max(1, size - self.match.words + 1)]
            for item in self.index.within(simhash(words[start : start + size])).tolist():
                score = self.similarity(item, own)
                if score >= self.match.similarity and score > best.get(item, (0.0, 0, 0))[0]:
                    best[item] = (score, start, start + size)
        return [(self.ids[i], *hit) for i, hit in sorted(best.items())]


def _with_holders(benchmark: DataFrame, match: Matching) -> DataFrame:
    """The items that have a text, with those of their shingles that several different items hold, and how many do."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1)):
                part = batch.slice(first, last - first)
                grams, ends = shingles(*word_hashes(part.column(1)), match.words)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(grams.view(np.int64)))], ["item_id", "text", "grams"])

    items = benchmark.select(F.col("item_id").cast("long"), "text").filter("text is not null").mapInArrow(cut, "item_id long, text string, grams array<long>")
    items = stored(items.withColumn("key", F.xxhash64("grams")))
    held = items.select("key", F.explode(F.array_distinct("grams")).alias("gram")).distinct()
    several = held.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    holders = held.join(several, "gram").groupBy("key").agg(F.collect_list(F.struct("gram", "n")).alias("h"))
    return items.join(holders, "key", "left").select("item_id", "text", F.col("h.gram").alias("grams"), F.col("h.n").alias("holders"))


def find_passages(docs: DataFrame, benchmark: DataFrame, match: Matching = Matching(), text: str = "text", name: str = "passages") -> DataFrame:
    """Add ``name``: an array of (item_id, similarity, first_word, last_word), empty for clean documents.

    Rows stay as they are. NULL and empty texts hold no passage; items without a
    word match nothing; an item with fewer than five words matches only a text
    that consists of it. A repeated item is reported as often as the benchmark has it. A column called ``name`` is
    replaced.
    """
    found = F.array().cast(PASSAGES)
    items = _with_holders(benchmark, match).toLocalIterator()
    while block := list(islice(items, match.items)):
        holders = {g % 2**64: n for i in block for g, n in zip(i["grams"] or (), i["holders"] or ())}
        found = F.concat(found, _search(docs, [(i["item_id"], i["text"]) for i in block], holders, match)(F.coalesce(F.col(text), F.lit(""))))
    return docs.withColumn(name, found)


def _search(docs: DataFrame, block: list[tuple[int, str]], holders: dict[int, int], match: Matching) -> Callable[[Column], Column]:
    sent = docs.sparkSession.sparkContext.broadcast((block, holders))
    fields = ("item_id", "similarity", "first_word", "last_word")

    @F.arrow_udf(PASSAGES)
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        items, holders = sent.value
        known = Benchmark([i for i, _ in items], [t for _, t in items], holders, match)
        for texts in batches:
            hits: list[list[dict]] = [[] for _ in range(len(texts))]
            for first, last in slices(texts):
                words, bounds = word_hashes(texts.slice(first, last - first))
                grams, ends = shingles(words, bounds, match.words)
                marked = np.flatnonzero(known.marks(grams))
                for d in np.unique(np.searchsorted(ends, marked, "right") - 1).tolist():
                    own = known.passages(words[bounds[d] : bounds[d + 1]], grams[ends[d] : ends[d + 1]])
                    hits[first + d] = [dict(zip(fields, x)) for x in own]
            yield pa.array(hits, ARROW_PASSAGES)

    return search
