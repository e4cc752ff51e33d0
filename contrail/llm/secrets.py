"""Secret scan: known credential forms, and random-looking strings found by their entropy.

Assignments of passwords and tokens, cloud access keys and long hexadecimal
strings are always reported. Other long strings of letters and digits are
reported when some window of them has a high Shannon entropy for its character
class. The window slides by one character; character counts and the entropy
are updated for the character that enters and the one that leaves. Strings on
the allow-list (identifiers, examples, placeholders) are not reported.

Everything is a column expression over one row, so the scan needs no shuffle.
NULL and empty texts have no secrets. Repeated rows give repeated results.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.spans import find_spans, label_spans, let, overlaps, replace_spans

ASSIGNMENT = r"""(?i:password|passwd|secret|token|api_?key)["']?+ *+[:=] *+["']?+([A-Za-z0-9+/_.=-]++)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{16,}+"
HEXADECIMAL = r"(?<![0-9a-f])[0-9a-f]{24,}+"
CANDIDATE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])(?=[0-9+/_=-]*+[A-Za-z])[A-Za-z0-9+/_=-]{20,}+"
MIN_ASSIGNED = 6

#: Strings that look random but are no secrets: UUIDs, placeholders and examples, ordered alphabets, digests of
#: published packages, dates with times.
ALLOWED = (
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$"
    r"|example|sample|placeholder|changeme|dummy|xxxx|your[_-]"
    r"|0123456789|abcdefghij"
    r"|^sha(?:1|256|384|512)[-=]"
    r"|^[0-9]{4}-[0-9]{2}-[0-9]{2}[t_-]"
)

_SYMBOLS = "0123456789abcdefABCDEFghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ+/_=-"


@dataclass(frozen=True)
class EntropyRule:
    """Window length, and the bits a character of each class must carry in some window."""

    window: int = 20
    hex_bits: float = 3.0
    mixed_bits: float = 3.8


def window_entropy(value: Column, window: int) -> Column:
    """The highest Shannon entropy, in bits a character, of any ``window`` characters of ``value`` (all of it if shorter).

    The state is the count of each symbol and the sum of c*log2(c); a step changes the counts of two symbols only.
    """
    # Characters are told apart once: looking one up in the text would walk there from its start.
    return let(F.transform(F.split(value, ""), lambda x: F.instr(F.lit(_SYMBOLS), x) - 1), lambda symbols: _highest_entropy(symbols, window))


def _highest_entropy(symbols: Column, window: int) -> Column:
    weight = lambda c: F.when(c > 1, c * F.log2(c.cast("double"))).otherwise(F.lit(0.0))
    symbol = lambda at: F.get(symbols, at - 1)
    size = F.least(F.size(symbols), F.lit(window))

    def step(acc: Column, at: Column) -> Column:
        def move(io: Column) -> Column:
            came, left = io["came"], io["left"]
            c_in = acc["counts"][came]
            grown = acc["s"] + weight(c_in + 1) - weight(c_in)
            c_out = F.when(left >= 0, acc["counts"][F.greatest(left, F.lit(0))] + F.when(left == came, 1).otherwise(0))
            total = F.when(left >= 0, grown + weight(c_out - 1) - weight(c_out)).otherwise(grown)
            counts = F.transform(acc["counts"], lambda c, i: c + (i == came).cast("int") - (i == left).cast("int"))
            bits = F.when(at >= size, F.log2(size.cast("double")) - total / size).otherwise(F.lit(0.0))
            return F.struct(counts.alias("counts"), total.alias("s"), F.greatest(acc["best"], bits).alias("best"))

        left = F.when(at > window, symbol(at - window)).otherwise(F.lit(-1))
        return let(F.struct(symbol(at).alias("came"), left.alias("left")), move)

    start = F.struct(F.array_repeat(F.lit(0), len(_SYMBOLS)).alias("counts"), F.lit(0.0).alias("s"), F.lit(0.0).alias("best"))
    return F.aggregate(F.sequence(F.lit(1), F.size(symbols)), start, step, lambda acc: acc["best"])


def random_looking(value: Column, rule: EntropyRule) -> Column:
    limit = F.when(value.rlike("^[0-9a-fA-F]+$"), F.lit(rule.hex_bits)).otherwise(F.lit(rule.mixed_bits))
    return F.when(value.rlike(ALLOWED), F.lit(False)).otherwise(window_entropy(value, rule.window) >= limit)


def find_secrets(docs: DataFrame, text: str = "text", rule: EntropyRule = EntropyRule(), name: str = "secrets") -> DataFrame:
    """Add ``name``: a struct of ``known`` and ``spans``, both arrays of (start, rank, kind, end).

    ``known`` holds the credential forms (assign, access, hex), ``spans`` those
    and the random-looking strings (entropy) that overlap none of them. A column
    called ``name`` is replaced.
    """
    t = F.coalesce(F.col(text), F.lit(""))
    assigned = F.filter(find_spans(t, ASSIGNMENT), lambda s: F.length(F.regexp_extract(s["value"], ASSIGNMENT, 1)) >= MIN_ASSIGNED)
    parts = F.struct(assigned.alias("assign"), find_spans(t, ACCESS_KEY, t.contains("AKIA")).alias("access"),
                     find_spans(t, HEXADECIMAL).alias("hex"), find_spans(t, CANDIDATE).alias("candidates"))

    def judge(p: Column) -> Column:
        known = {k: p[k] for k in ("assign", "access", "hex")}
        taken = F.concat(*known.values())
        extra = F.filter(p["candidates"], lambda s: ~overlaps(s, taken) & random_looking(s["value"], rule))
        return F.struct(label_spans(known).alias("known"), label_spans({**known, "entropy": extra}).alias("spans"))

    return docs.withColumn(name, let(parts, judge))


def redact_secrets(docs: DataFrame, text: str = "text", rule: EntropyRule = EntropyRule(), mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; rows and columns stay."""
    found = find_secrets(docs, text, rule, "_secrets")
    return found.withColumn(text, replace_spans(F.col(text), F.col("_secrets.spans"), mark)).drop("_secrets")
