"""Quality rules on documents, and removal of lines that recur across the documents of a host.

A document fails the base rules when it has few words or mostly repeats
itself. Lines are normalised and hashed, and the documents of each host that
hold a line are counted. A line above the limit is boilerplate and is removed;
a document that loses most of its words that way is depleted and is rejected.

Copies of one document repeat all of its lines without any of them being
boilerplate. So the documents that hold a line count once for each group of
near copies. Pages that share little but a long notice are no copies, so texts
are compared without the longest of their frequent lines. The comparison uses
the smallest hashes of three-word windows, and only texts with a frequent line
take part.

All row work is done with DataFrame functions. Lines are counted before they
are shuffled by key, so a line that every document holds is one row a task.
NULL and empty texts have no words and fail; a NULL host is a host of its own;
repeated rows are copies and get the same verdict.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.spans import let
from contrail.llm.stored import few, stored
from contrail.session import checkpoint_dir

SPACES = " \t\n\x0b\f\r"
_GAP = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"
#: Hashes kept of each text, those of them by which texts meet, and the least share that near copies have in common.
SKETCH, MEETINGS, COPY = 64, 8, 0.7


@dataclass(frozen=True)
class LineLimits:
    """A line is boilerplate above this share of a host's documents, and this number of them; a document that
    loses more than ``depleted`` of its words is rejected."""

    share: float = 0.01
    documents: int = 20
    depleted: float = 0.5


def words(text: Column) -> Column:
    """The words of a text: what stands between ASCII white space."""
    return let(F.btrim(text, F.lit(SPACES)), lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, _GAP)))


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def repeated_words(tokens: Column) -> Column:
    """Number of words that lie in a 3-word window found twice or more."""

    def covered(hashes: Column) -> Column:
        def count(placed: Column) -> Column:
            same = lambda x, i: F.coalesce(x["h"] == F.get(placed, i)["h"], F.lit(False))
            twice = F.filter(placed, lambda x, i: same(x, i - 1) | same(x, i + 1))
            step = lambda acc, p: F.struct((p + 3).alias("end"), (acc["n"] + p + 3 - F.greatest(acc["end"], p)).alias("n"))
            return F.aggregate(F.sort_array(F.transform(twice, lambda x: x["i"])), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")), step, lambda acc: acc["n"])

        found = let(F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))), count)
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(found)

    windows = lambda w: F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)))
    return let(tokens, lambda w: F.when(F.size(w) < 3, F.lit(0)).otherwise(let(windows(w), covered)))


def text_measures(text: Column) -> Column:
    """Struct of n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of a text that isn't NULL."""
    lines = let(F.filter(F.split(text, "\n", -1), lambda x: x.rlike(_WORD)), lambda x: F.size(x) - F.size(F.array_distinct(x)))
    counts = let(words(text), lambda w: F.struct(F.size(w).alias("n"), repeated_words(w).alias("repeated")))
    return let(counts, lambda c: F.struct(
        c["n"].cast("bigint").alias("n_words"), F.length(_without(text, SPACES)).cast("bigint").alias("word_chars"),
        (F.length(text) - F.length(_without(text, "#*$%&|<>"))).cast("bigint").alias("n_symbols"),
        lines.cast("bigint").alias("n_dup_lines"), c["repeated"].cast("bigint").alias("n_repeat_words")))


def _normal(line: Column) -> Column:
    return F.regexp_replace(F.lower(F.btrim(line, F.lit(SPACES))), _GAP, " ")


def _line_key(normal: Column, host: Column) -> Column:
    return F.xxhash64(F.coalesce(host, F.lit("")), host.isNull(), normal)


def _line_rows(docs: DataFrame, text: str, host: str) -> DataFrame:
    """A row for each distinct normalised line with a word of each document: document key, host, line key and words."""
    normal = F.array_distinct(F.transform(F.filter(F.split(F.col(text), "\n", -1), lambda x: x.rlike(_WORD)), _normal))
    lines = F.transform(normal, lambda x: F.struct(_line_key(x, F.col(host)).alias("line"), (F.length(x) - F.length(_without(x, " ")) + 1).alias("n")))
    keyed = docs.select(F.xxhash64(text).alias("text_key"), F.col(host).alias("host"), lines.alias("lines"))
    return keyed.select("text_key", "host", F.explode("lines").alias("l")).select("text_key", "host", "l.line", "l.n")


def _sketch(text: Column) -> Column:
    """The smallest hashes of the three-word windows of a text; a shorter text is one window."""
    windows = lambda w: F.when(F.size(w) < 3, F.array(F.xxhash64(F.array_join(w, " ")))).otherwise(
        F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2))))
    return F.slice(F.array_sort(F.array_distinct(let(words(F.lower(text)), windows))), 1, SKETCH)


def _copies(docs: DataFrame, held: DataFrame, text: str, host: str) -> DataFrame:
    """``node`` and ``component`` for the documents in ``held`` that have near copies there.

    Documents that share one of their smallest hashes are compared with one of them.
    """
    longest = held.groupBy("doc", "text_key", "host").agg(F.max(F.struct("n", "line"))["line"].alias("longest"))
    texts = docs.select(F.col(text).alias("text"), F.col(host).alias("host_"), F.xxhash64(text).alias("key"))
    joined = texts.join(few(longest), (F.col("key") == F.col("text_key")) & F.col("host_").eqNullSafe(F.col("host")))
    rest = cleaned(F.col("text"), F.array("longest"), F.col("host"))
    sketches = joined.groupBy("doc").agg(F.first(_sketch(rest)).alias("sketch")).checkpoint()
    brief = F.transform("sketch", lambda x: x.bitwiseAND(F.lit(0x7FFF)).cast("smallint"))
    met = sketches.select("doc", brief.alias("brief"), F.explode(F.slice("sketch", 1, MEETINGS)).alias("token"))
    first = met.groupBy("token").agg(F.min(F.struct(F.col("doc").bitwiseXOR(F.col("token")).alias("order"), "doc", "brief")).alias("p"), F.count(F.lit(1)).alias("n")).filter("n > 1").select("token", "p")
    alike = let(F.size(F.array_intersect("brief", "p.brief")), lambda n: n >= COPY * (F.size("brief") + F.size("p.brief") - n))
    return connected_components(met.join(first, "token").filter(F.col("doc") != F.col("p.doc")).filter(alike).select(F.col("doc").alias("a"), F.col("p.doc").alias("b")))


def boilerplate(docs: DataFrame, limits: LineLimits = LineLimits(), text: str = "text", host: str = "source") -> DataFrame:
    """For each text that holds boilerplate: text_key, host, and the keys of those lines."""
    checkpoint_dir(docs.sparkSession)
    rows = stored(_line_rows(docs, text, host))
    limit = F.greatest(F.lit(limits.documents), F.ceil(F.col("host_docs") * limits.share))
    hosts = docs.groupBy(F.col(host).alias("host_")).agg(F.count(F.lit(1)).alias("host_docs")).select("host_", limit.alias("limit"))
    counted = rows.groupBy("line").agg(F.count(F.lit(1)).alias("n_docs"), F.first("host").alias("host")).filter(F.col("n_docs") > limits.documents)
    frequent = counted.join(hosts, F.col("host").eqNullSafe(F.col("host_"))).filter("n_docs > limit").select("line", "limit")
    held = rows.join(frequent, "line").distinct().withColumn("doc", F.xxhash64("text_key", F.coalesce("host", F.lit("")), F.col("host").isNull())).checkpoint()
    copies = _copies(docs, held, text, host)
    distinct = held.join(copies, F.col("doc") == F.col("node"), "left").select("line", "limit", F.coalesce("component", "doc").alias("group")).distinct()
    common = distinct.groupBy("line", "limit").agg(F.count(F.lit(1)).alias("n_groups")).filter("n_groups > limit").select("line")
    return held.join(common, "line").groupBy("text_key", "host").agg(F.collect_set("line").alias("removed"))


def apply_quality_rules(docs: DataFrame, limits: LineLimits = LineLimits(), text: str = "text", host: str = "source",
                        min_words: int = 50, max_repeated: float = 0.5, name: str = "quality") -> DataFrame:
    """Add ``name``: the text's measures, ``base_failed``, ``removed`` (line keys), ``n_removed_words`` and ``kept``.

    Rows stay, and their text is unchanged; ``cleaned`` gives it without boilerplate. A column called ``name`` is
    replaced.
    """
    lines = boilerplate(docs, limits, text, host).select(F.col("text_key").alias("_text_key"), F.col("host").alias("_host"), F.col("removed").alias("_removed"))
    measured = docs.withColumns({name: text_measures(F.coalesce(F.col(text), F.lit(""))), "_key": F.xxhash64(text)})
    joined = measured.join(lines, (F.col("_key") == F.col("_text_key")) & F.col(host).eqNullSafe(F.col("_host")), "left")
    m = lambda c: F.col(f"{name}.{c}")
    failed = (m("n_words") < min_words) | (m("n_repeat_words") > max_repeated * m("n_words"))
    keys = F.coalesce("_removed", F.array().cast("array<bigint>"))
    # All copies of a line are removed, so its words count as often as they occur.
    left = F.size(words(cleaned(F.col(text), F.col("_removed"), F.col(host))))
    gone = F.when(F.col("_removed").isNull(), F.lit(0)).otherwise(m("n_words") - left).cast("bigint")
    # One comparison over both sides of the join: a filter on it stays above the join, so texts are measured once.
    spare = F.when(failed, F.lit(-1.0)).otherwise(limits.depleted * m("n_words"))
    verdict = F.struct(f"{name}.*", failed.alias("base_failed"), keys.alias("removed"), gone.alias("n_removed_words"), (gone <= spare).alias("kept"))
    return joined.withColumn(name, verdict).drop("_key", "_text_key", "_host", "_removed")


def cleaned(text: Column, removed: Column, host: Column) -> Column:
    """``text`` without the lines whose keys are in ``removed``."""
    kept = F.filter(F.split(text, "\n", -1), lambda x: ~F.array_contains(removed, _line_key(_normal(x), host)))
    return F.when(F.size(removed) > 0, F.array_join(kept, "\n")).otherwise(text)
