"""Row numbering that splits hot groups: equal to a per-group window, whatever the skew."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from contrail.operators.ordering import number_rows


def test_hot_group_numbering_matches_window(spark):
    # Made-up rows: one NULL group holds most of them, with many ties on the sort key.
    df = spark.range(0, 20000).select(
        F.when(F.col("id") % 10 < 8, F.lit(None)).otherwise((F.col("id") % 7).cast("string")).alias("g"),
        (F.col("id") % 13).alias("k"),
        F.col("id").alias("uid"),
    ).repartition(9)
    order = [F.col("k").asc(), F.col("uid").asc()]
    got = number_rows(df, order, ("g",), "n", start=1, broadcast_limit=0)
    expected = df.withColumn("n", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    assert got.select("uid", "n").exceptAll(expected.select("uid", "n")).count() == 0
    assert got.count() == 20000


def test_global_numbering_is_dense(spark):
    df = spark.range(0, 5000).select((F.col("id") % 3).alias("k"), F.col("id").alias("uid")).repartition(5)
    rows = number_rows(df, [F.col("k").asc(), F.col("uid").asc()]).orderBy("_row").collect()
    assert [r["_row"] for r in rows] == list(range(5000))
    assert [(r["k"], r["uid"]) for r in rows] == sorted((r["k"], r["uid"]) for r in rows)
