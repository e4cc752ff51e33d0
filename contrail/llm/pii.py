"""Personal data in text: exact forms, plus looser forms that a model learnt from weak labels accepts.

Exact e-mail addresses, IPv4 addresses, payment cards and international phone
numbers are always reported. Looser spellings (national phone numbers,
addresses written with "(at)", IPv6, card-like numbers with a wrong check
digit) are candidates. Five labellers (pattern, checksum, gazetteer, context,
shape) vote on every span; expectation-maximisation over the counts of vote
patterns estimates how far each can be trusted; the resulting probabilities
train a logistic classifier on span features, which judges the candidates.

All work on rows is done with column expressions. The driver sees only the
number of spans of each combination of votes and features, which is bounded by
the number of combinations, not by the data. NULL and empty texts have no
personal data; repeated rows give repeated results; without any span the model
accepts no candidate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from contrail.llm.spans import digits, find_spans, label_spans, let, overlaps
from contrail.llm.weak_labels import Votes, fit_labels

KINDS = ("email", "ip", "card", "phone")

# A match may start in the middle of a run of address characters only where the last match ended.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"

LOOSE_EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++ ?[(\[]at[)\]] ?[A-Za-z0-9-]++(?: ?(?:\.|[(\[]dot[)\]]) ?[A-Za-z0-9-]++)++"
LOOSE_IP = r"(?<![0-9A-Fa-f:])(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}(?![0-9A-Fa-f:])"
LOOSE_PHONE = r"(?<![0-9+.-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])"

#: Words that announce a kind, by kind, and words that announce another sort of number.
CUES = {
    "email": "e-?mail|mailto|contact|write to|correo|courriel",
    "ip": r"\bip\b|address|host|server|login from",
    "card": "card|visa|mastercard|amex|credit|debit|tarjeta|carte|karte",
    "phone": r"phone|tel|call|mobile|fax|whatsapp|m[oó]vil|\bsms\b",
}
COUNTER_CUES = r"version|order|invoice|isbn|issn|sku|serial|ticket|\bref\b|\bno\.|build|release"
#: Common top-level domains, issuer prefixes of payment cards, and country calling codes.
KNOWN = {
    "email": r"\.(?:com|org|net|edu|gov|io|info|de|fr|es|uk|eu|it|nl)$",
    "ip": r"^(?:10|172|192|2[0-3][0-9]|1?[0-9]{1,2})\.|^[23][0-9A-Fa-f]{3}:",
    "card": r"^(?:4|5[1-5]|3[47]|6011|65|2[2-7])",
    "phone": r"^\+ ?(?:1|7|20|27|3[0-469]|4[0134579]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
}
LABELLERS = ("pattern", "checksum", "gazetteer", "context", "shape")


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, 0)


def _described(spans: Column, kind: str, exact: bool) -> Column:
    """Each span with its kind, the labellers' votes and the classifier's features."""

    def describe(s: Column) -> Column:
        before, value = F.lower(s["before"]), s["value"]
        number = digits(value)
        checksum = F.call_function("luhn_check", number).cast("int") if kind == "card" else F.lit(None).cast("int")
        known = value.rlike(KNOWN[kind]) if kind != "card" else number.rlike(KNOWN[kind])
        repeated = value.rlike(r"([0-9])\1{6}")
        cued, countered = before.rlike(CUES[kind]), before.rlike(COUNTER_CUES)
        votes = F.struct(
            F.lit(int(exact)).alias("pattern"), checksum.alias("checksum"), _vote(known, F.lit(kind == "phone") & value.startswith("+")).alias("gazetteer"),
            _vote(cued, countered).alias("context"), _vote(F.lit(False), repeated).alias("shape"))
        features = F.filter(F.array(
            F.lit(f"{kind} {'exact' if exact else 'loose'}"), F.when(cued, F.lit(f"{kind} cue")), F.when(countered, F.lit("other cue")),
            F.when(known, F.lit(f"{kind} known")), F.when(repeated, F.lit("repeated digit")), F.when(value.contains(" "), F.lit("spaced")),
            F.when(checksum == 0, F.lit("wrong check digit")), F.concat(F.lit("length "), F.least(F.floor(F.length(value) / 8), F.lit(5)).cast("string"))),
            lambda f: f.isNotNull())
        return F.struct(s["start"].alias("start"), s["end"].alias("end"), F.lit(kind).alias("kind"), votes.alias("votes"), features.alias("features"))

    return F.transform(spans, describe)


def _candidates(text: Column) -> Column:
    """A struct of the exact spans of each kind, and of the looser ones that overlap no exact one."""
    number = F.length
    cards = find_spans(text, CARD)
    found = F.struct(
        find_spans(text, EMAIL, text.contains("@")).alias("email"),
        F.filter(find_spans(text, IP), lambda s: F.forall(F.split(s["value"], r"\."), lambda p: F.regexp_replace(p, "^0+", "").rlike("^(?:[0-9]{0,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])$"))).alias("ip"),
        F.filter(cards, lambda s: number(digits(s["value"])).between(12, 19)).alias("cards"),
        F.filter(find_spans(text, PHONE, text.contains("+")), lambda s: number(digits(s["value"])).between(9, 15)).alias("phone"),
        find_spans(text, LOOSE_EMAIL, text.rlike(r"[(\[]at[)\]]")).alias("loose_email"), find_spans(text, LOOSE_IP, text.contains(":")).alias("loose_ip"),
        find_spans(text, LOOSE_PHONE).alias("loose_phone"))

    def split(f: Column) -> Column:
        valid = lambda s: F.call_function("luhn_check", digits(s["value"]))
        exact = {"email": f["email"], "ip": f["ip"], "card": F.filter(f["cards"], valid), "phone": f["phone"]}

        def rest(e: Column) -> Column:
            taken = F.concat(*[e[k] for k in KINDS])
            loose = {"email": f["loose_email"], "ip": f["loose_ip"], "card": F.filter(f["cards"], lambda s: ~valid(s)), "phone": f["loose_phone"]}
            free = {k: F.filter(v, lambda s: ~overlaps(s, taken)) for k, v in loose.items()}
            return F.struct(*[e[k].alias(k) for k in KINDS], *[v.alias(f"loose_{k}") for k, v in free.items()])

        return let(F.struct(*[v.alias(k) for k, v in exact.items()]), rest)

    return let(found, split)


@dataclass(frozen=True)
class SpanModel:
    """Weights of the span features in a logistic model; ``threshold`` is the least probability to accept."""

    weights: dict[str, float]
    bias: float
    threshold: float = 0.5

    def accepts(self, features: Column) -> Column:
        if not self.weights:
            return F.lit(False)
        table = F.create_map(*[x for k, w in self.weights.items() for x in (F.lit(k), F.lit(w))])
        score = F.aggregate(features, F.lit(self.bias), lambda acc, f: acc + F.coalesce(F.try_element_at(table, f), F.lit(0.0)))
        return score >= math.log(self.threshold / (1 - self.threshold))


def _fit_classifier(rows: list[tuple[tuple[str, ...], float, float]], steps: int = 500, rate: float = 0.5, penalty: float = 1e-3) -> tuple[dict[str, float], float]:
    """Logistic regression on (features, target probability, number of spans)."""
    total = sum(n for _, _, n in rows)
    weights, bias = dict.fromkeys((f for features, _, _ in rows for f in features), 0.0), 0.0
    for _ in range(steps):
        slope, slope_0 = {f: penalty * w for f, w in weights.items()}, 0.0
        for features, target, n in rows:
            error = (1 / (1 + math.exp(-(bias + sum(weights[f] for f in features)))) - target) * n / total
            slope_0 += error
            for f in features:
                slope[f] += error
        bias -= rate * slope_0
        weights = {f: w - rate * slope[f] for f, w in weights.items()}
    return weights, bias


def fit_pii(docs: DataFrame, text: str = "text", threshold: float = 0.5) -> SpanModel:
    """Learn from all spans of ``docs`` which looser ones to accept."""
    found = docs.select(_candidates(F.coalesce(F.col(text), F.lit(""))).alias("c"))
    spans = F.concat(*[_described(F.col(f"c.{k}"), k, True) for k in KINDS], *[_described(F.col(f"c.loose_{k}"), k, False) for k in KINDS])
    groups = found.select(F.explode(spans).alias("s")).groupBy("s.votes", "s.features").count().collect()
    counts: dict[Votes, float] = {}
    for g in groups:
        counts[tuple(g["votes"])] = counts.get(tuple(g["votes"]), 0) + g["count"]
    labels = fit_labels(counts, prior=0.9)
    weights, bias = _fit_classifier([(tuple(g["features"]), labels.posterior(tuple(g["votes"])), g["count"]) for g in groups])
    return SpanModel(weights, bias, threshold)


def find_pii(docs: DataFrame, model: SpanModel, text: str = "text", name: str = "pii") -> DataFrame:
    """Add ``name``: a struct of ``exact`` and ``spans``, arrays of (start, rank, kind, end) in code points.

    ``spans`` holds the exact spans and the looser ones that ``model`` accepts. A
    column called ``name`` is replaced.
    """

    def judge(c: Column) -> Column:
        exact = {k: c[k] for k in KINDS}
        accepted = {k: F.filter(_described(c[f"loose_{k}"], k, False), lambda s: model.accepts(s["features"])) for k in KINDS}
        extra = {k: F.transform(v, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))) for k, v in accepted.items()}
        plain = {k: F.transform(v, lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))) for k, v in exact.items()}
        return F.struct(label_spans(exact).alias("exact"), label_spans({k: F.concat(plain[k], extra[k]) for k in KINDS}).alias("spans"))

    return docs.withColumn(name, let(_candidates(F.coalesce(F.col(text), F.lit(""))), judge))
