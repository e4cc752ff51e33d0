"""The operators applied, with production parameters, to the tables of a data folder.

Every function takes the session and the folder and returns a DataFrame; they
read whole tables and whole texts.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.byte_bpe import decode_ids, encode_texts
from contrail.llm.chat_format import render_conversations
from contrail.llm.decontaminate import find_passages
from contrail.llm.jaccard_join import Similarity, similar_documents
from contrail.llm.language_id import fit_languages, predict_languages
from contrail.llm.pii import find_pii, fit_pii
from contrail.llm.quality_classifier import fit_quality, score_quality
from contrail.llm.quality_rules import apply_quality_rules
from contrail.llm.secrets import find_secrets
from contrail.llm.spans import spans_text
from contrail.llm.target_sampling import Draw, draw_like
from contrail.llm.token_counts import count_tokens
from contrail.llm.token_files import new_folder, read_token_files, write_token_files
from contrail.session import Warehouse, checkpoint_dir


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read(spark: SparkSession, sf_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir.rstrip('/')}/{table}.parquet")


def _count(spans: str, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("bigint")


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of every document: counts by kind, a digest of the exact spans, and all spans."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_pii(docs, fit_pii(docs))
    return found.select("doc_id", *[_count("pii.exact", k).alias(f"n_{k}") for k in ("email", "ip", "card", "phone")],
                        F.sha2(spans_text(F.col("pii.exact")), 256).alias("base_sha256"), spans_text(F.col("pii.spans")).alias("spans"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Measures of every document's text, and whether the quality rules keep it."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text", "source")
    return apply_quality_rules(docs).select("doc_id", *[f"quality.{c}" for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed_words")])


def leaked_secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of every document: counts by form, a digest of the known forms, and all spans."""
    found = find_secrets(read(spark, sf_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", *[_count("secrets.known", k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(spans_text(F.col("secrets.known")), 256).alias("base_sha256"), spans_text(F.col("secrets.spans")).alias("spans"))


def maximal_chats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Logged conversations that no other one continues, rendered for training."""
    return render_conversations(read(spark, sf_dir, "conversations"))


def scored_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's probability of being good text, learnt from heuristics, and whether it is kept."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    scored = score_quality(docs, fit_quality(docs))
    return scored.select("doc_id", "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's group of documents that share nine tenths of their three-word shingles."""
    return similar_documents(read(spark, sf_dir, "documents"), Similarity(words=3, percent=90))


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Benchmark items that documents contain, with the place and the similarity of the best window."""
    docs = read(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_passages(docs, read(spark, sf_dir, "benchmark"))
    return found.select("doc_id", F.explode_outer("passages").alias("p")).filter("p is not null").select("doc_id", "p.*")


def token_id_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write the token ids of all documents to packed files, and read every document back from them."""
    docs = read(spark, sf_dir, "documents")
    folder = new_folder(spark, checkpoint_dir(spark))
    return read_token_files(write_token_files(docs, tokenizer_file("word_bpe_49k.json"), folder, end_id=1))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predicted language of every document; a fifth of the documents is held out of the training."""
    part = F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5))
    docs = read(spark, sf_dir, "documents").select("doc_id", "text", "lang", F.coalesce(part == 0, F.lit(True)).alias("held_out"))
    found = predict_languages(docs.select("doc_id", "text", "held_out"), fit_languages(docs.filter(~F.col("held_out"))))
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score")


def byte_token_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's byte-level BPE ids and of the bytes they decode to."""
    path = tokenizer_file("byte_bpe_multi_50k.tiktoken")
    coded = decode_ids(encode_texts(read(spark, sf_dir, "documents").select("doc_id", "text"), path), path)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Size and number of tokens of every document, and whether it exceeds the context; counts stay cached for the folder."""
    cache = Warehouse.for_dataset(spark, sf_dir).path("token_counts")
    counted = count_tokens(read(spark, sf_dir, "documents"), tokenizer_file("word_bpe_49k.json"), cache)
    return counted.withColumn("over_limit", F.col("n_tokens") > 2048)


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Weight and score of every document for a draw of a tenth that resembles the benchmark, and the ranks of those drawn."""
    return draw_like(read(spark, sf_dir, "documents"), read(spark, sf_dir, "benchmark"), Draw(words=1, least_words=20, percent=10, seed=2024))
