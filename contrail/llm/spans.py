"""Regular-expression matches with their positions, as plain column expressions.

Spark returns the texts of all matches but not where they are. Splitting the
text by the same pattern gives what lies between the matches, so the running
length of both gives every position, in code points.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:bigint,end:bigint,value:string,before:string>"
SPANS = f"array<{SPAN}>"
CONTEXT_CHARS = 48
_CHUNK = 256


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def no_spans() -> Column:
    return F.array().cast(SPANS)


def find_spans(text: Column, pattern: str, hint: Column | None = None) -> Column:
    """All matches of ``pattern``, leftmost first and not overlapping, with the text just before each.

    ``hint`` is a cheap condition that holds wherever the pattern can match.
    NULL text has no spans. Positions are summed in chunks, so that a text with
    very many matches doesn't copy the whole list for each of them.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pairs = F.zip_with(between, found, lambda b, v: F.struct(
        F.length(b).cast("bigint").alias("gap"), F.coalesce(F.length(v), F.lit(0)).cast("bigint").alias("size"),
        v.alias("value"), F.right(b, F.lit(CONTEXT_CHARS)).alias("before")))

    def place(acc: Column, p: Column) -> Column:
        start = acc["at"] + p["gap"]
        span = F.struct(start.alias("start"), (start + p["size"]).alias("end"), p["value"].alias("value"), p["before"].alias("before"))
        return F.struct((start + p["size"]).alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

    def chunk(acc: Column, part: Column) -> Column:
        done = F.aggregate(part, F.struct(acc["at"].alias("at"), no_spans().alias("spans")), place)
        return let(done, lambda d: F.struct(d["at"].alias("at"), F.concat(acc["spans"], d["spans"]).alias("spans")))

    def placed(p: Column) -> Column:
        chunks = F.transform(F.sequence(F.lit(0), F.floor((F.size(p) - 1) / _CHUNK).cast("int")),
                             lambda i: F.slice(p, i * _CHUNK + 1, F.lit(_CHUNK)))
        return F.aggregate(chunks, F.struct(F.lit(0).cast("bigint").alias("at"), no_spans().alias("spans")), chunk, lambda acc: acc["spans"])

    matches = F.filter(let(pairs, placed), lambda s: s["value"].isNotNull())
    there = text.rlike(pattern) if hint is None else hint & text.rlike(pattern)
    return F.when(there, matches).otherwise(no_spans())


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def overlaps(span: Column, others: Column) -> Column:
    """Whether ``span`` shares a character with one of ``others``."""
    return F.exists(others, lambda o: (o["start"] < span["end"]) & (span["start"] < o["end"]))


def label_spans(by_kind: dict[str, Column]) -> Column:
    """Spans of several kinds as one array of (start, rank, kind, end), by start and then in the order given."""
    def tagged(rank: int, kind: str, spans: Column) -> Column:
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"), s["end"].alias("end")))

    return F.sort_array(F.concat(*[tagged(rank, kind, spans) for rank, (kind, spans) in enumerate(by_kind.items())]))


def spans_text(labelled: Column) -> Column:
    """``kind:start:end`` of each labelled span, joined by commas."""
    return F.array_join(F.transform(labelled, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def replace_spans(text: Column, labelled: Column, mark: str) -> Column:
    """``text`` with each run of overlapping spans replaced by ``mark``; unchanged, NULL included, without spans."""
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.lit("").alias("out"))

    def cut(acc: Column, s: Column) -> Column:
        kept = F.substring(text, (acc["at"] + 1).cast("int"), (s["start"] - acc["at"]).cast("int"))
        return F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(acc["out"], kept, F.lit(mark))).otherwise(acc["out"]).alias("out"))

    rest = lambda acc: F.concat(acc["out"], F.substring(text, (acc["at"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(labelled) > 0, F.aggregate(labelled, start, cut, rest)).otherwise(text)
