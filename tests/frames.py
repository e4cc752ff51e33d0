"""Helpers to compare a Spark result with a DuckDB reference result as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("flight_landing", "flight_messages", "producer_sends", "yearly_flights")


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6) + 0.0
    if isinstance(v, (int,)):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "__float__"):
        return round(float(v), 6) + 0.0
    return v


def multiset(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def diff(spark_rows, ref_rows, limit: int = 5) -> str:
    a, b = multiset(spark_rows), multiset(ref_rows)
    if a == b:
        return ""
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nreference-only {sum((b - a).values())}: {only_b}"


def roc_auc(scored, score_col: str, label) -> float:
    """Exact area under the ROC curve from score ranks (ties get their average rank); a test helper."""
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    per_score = scored.groupBy(score_col).agg(F.count_if(label).alias("_pos"), F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy(score_col).rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.withColumn("_before", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    avg_rank = F.col("_before") + (F.col("_n") + 1) / 2.0
    row = ranked.agg(F.sum(F.col("_pos") * avg_rank).alias("s"), F.sum("_pos").alias("p"),
                     F.sum("_n").alias("n")).collect()[0]
    p, n = row["p"], row["n"]
    return (row["s"] - p * (p + 1) / 2.0) / (p * (n - p))
