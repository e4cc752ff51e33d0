"""Models learnt from text, by their accuracy on documents that they did not learn from."""

import random

import pytest
from pyspark.sql import functions as F

from contrail.llm.language_id import fit_languages, predict_languages
from contrail.llm.quality_classifier import fit_quality, score_quality
from contrail.llm.weak_labels import fit_labels


def test_languages_of_held_out_documents(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet").filter("text is not null and lang is not null")
    held = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 0
    found = predict_languages(docs.filter(held), fit_languages(docs.filter(~held)))
    right, score = found.agg(F.avg((F.col("lang") == F.col("language.lang")).cast("double")), F.avg("language.score")).first()
    assert right >= 0.97 and abs(right - score) < 0.05


def test_texts_without_letters_or_labels(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "", "en"), (3, "12 + 3!", "de"), (4, "words", None), (5, "mehr Worte", "de")], "doc_id long, text string, lang string")
    got = {r.doc_id: tuple(r.language) for r in predict_languages(docs, fit_languages(docs)).collect()}
    assert got[1] == got[2] == got[3] == ("und", 0.0) and got[4][0] == "de"
    assert predict_languages(docs, fit_languages(docs.limit(0))).filter("language.lang <> 'und'").count() == 0


def test_quality_agrees_with_labels(spark, mid_dir):
    docs = spark.read.parquet(f"{mid_dir}/documents.parquet")
    scored = score_quality(docs, fit_quality(docs)).join(spark.read.parquet(f"{mid_dir}/labels.parquet"), "doc_id")
    share = {r.quality: r.kept for r in scored.groupBy("quality").agg(F.avg((F.col("quality_score") >= 0.5).cast("double")).alias("kept")).collect()}
    assert share[1] >= 0.97 and share[0] <= 0.35


def test_quality_of_odd_tables(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (3, "Some words. More words.")], "doc_id long, text string")
    got = {r.doc_id: r.quality_score for r in score_quality(docs, fit_quality(docs)).collect()}
    assert got[1] == got[2] == 0 and 0 <= got[3] <= 1
    assert score_quality(docs.limit(0), fit_quality(docs.limit(0))).count() == 0


def test_accuracies_of_labellers_are_recovered():
    rng, counts, accuracy = random.Random(2), {}, (0.95, 0.85, 0.7, 0.6)
    for _ in range(20_000):
        truth = rng.random() < 0.7
        votes = tuple(None if rng.random() < 0.2 else int(truth if rng.random() < a else not truth) for a in accuracy)
        counts[votes] = counts.get(votes, 0) + 1
    model = fit_labels(counts)
    assert model.prior == pytest.approx(0.7, abs=0.05)
    assert [model.accuracy(k) for k in range(4)] == pytest.approx(accuracy, abs=0.05)
    assert fit_labels({}).posterior(()) == pytest.approx(0.5)
