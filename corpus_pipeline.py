"""From raw documents to token ids: the stages of a corpus build, in order.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame, which ``run``
writes as Parquet and reads again for the next one. All but the last return the columns of ``docs``. NULL texts fail the
quality rules; rows that are repeated exactly become one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.byte_bpe import encode_texts
from contrail.llm.decontaminate import find_passages
from contrail.llm.jaccard_join import Similarity, similar_documents
from contrail.llm.quality_rules import apply_quality_rules, cleaned
from contrail.llm.queries import read, tokenizer_file
from contrail.llm.secrets import redact_secrets
from contrail.llm.stored import few
from contrail.session import checkpoint_dir


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the rules keep, without the lines that recur across their source."""
    kept = apply_quality_rules(docs, name="_quality").filter("_quality.kept")
    text = cleaned(F.col("text"), F.col("_quality.removed"), F.col("source"))
    return kept.withColumn("text", text).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def ngram_jaccard_join(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, the one with the smallest id, of each group of near copies."""
    named = docs.withColumn("_id", F.struct("doc_id", F.xxhash64("text").alias("text_key")))
    found = similar_documents(named, Similarity(words=5, percent=80), id="_id").filter("_id = component_id")
    kept = named.join(few(found.groupBy("_id").agg(F.count(F.lit(1)).alias("_copies"))), "_id")
    # Only texts that are repeated exactly have to meet; shuffling all of them would take more disk than the documents do.
    return kept.filter("_copies = 1").union(kept.filter("_copies > 1").dropDuplicates(["_id"])).select(docs.columns)


def benchmark_decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return find_passages(docs, read(spark, sf_dir, "benchmark"), name="_passages").filter("size(_passages) = 0").select(docs.columns)


def secret_scans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def byte_level_bpe(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, ready to be packed for training."""
    coded = encode_texts(docs, tokenizer_file("byte_bpe_multi_50k.tiktoken"), name="ids")
    return coded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("quality rules", quality_rules),
    ("n-gram Jaccard join", ngram_jaccard_join),
    ("benchmark decontamination", benchmark_decontamination),
    ("secret scans", secret_scans),
    ("byte-level BPE", byte_level_bpe),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    folder, docs = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}", read(spark, sf_dir, "documents")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
