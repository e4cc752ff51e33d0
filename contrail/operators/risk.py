"""Learn flight risks from schedule attributes with Spark MLlib.

Both models are logistic regressions over one-hot schedule attributes
(airline, airports, month, weekday, departure and arrival hour) plus distance.
Training is distributed by MLlib; the fitted model is a few thousand
coefficients, and scoring is a projection over the rows to score.
Only schedule attributes are used, never actual times or delays.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CATEGORICAL = ("AIRLINE_CODE", "ORIGIN_AIRPORT_CODE", "DEST_AIRPORT_CODE")
SCHEDULE_BUCKETS = ("_month", "_weekday", "_dep_hour", "_arr_hour")


def schedule_features(flights: DataFrame) -> DataFrame:
    """Schedule attributes as model inputs: month, weekday, departure and arrival hour, distance."""
    return flights.withColumns(
        {
            "_month": F.coalesce(F.month("FL_DATE"), F.lit(0)).cast("string"),
            "_weekday": F.coalesce(F.dayofweek("FL_DATE"), F.lit(0)).cast("string"),
            "_dep_hour": F.coalesce(F.pmod(F.floor(F.col("CRS_DEP_TIME") / 100), F.lit(24)), F.lit(-1)).cast("string"),
            "_arr_hour": F.coalesce(F.pmod(F.floor(F.col("CRS_ARR_TIME") / 100), F.lit(24)), F.lit(-1)).cast("string"),
            "_distance": F.coalesce(F.col("DISTANCE"), F.lit(0.0)) / F.lit(1000.0),
            **{f"_{c}": F.coalesce(F.col(c), F.lit("<none>")) for c in CATEGORICAL},
        }
    )


def _pipeline(label: str, reg: float = 0.01) -> Pipeline:
    cats = [f"_{c}" for c in CATEGORICAL] + list(SCHEDULE_BUCKETS)
    idx = [f"{c}_idx" for c in cats]
    vec = [f"{c}_vec" for c in cats]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=cats, outputCols=idx, handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
            VectorAssembler(inputCols=vec + ["_distance"], outputCol="_features"),
            LogisticRegression(featuresCol="_features", labelCol=label, predictionCol="_pred",
                               probabilityCol="_prob", rawPredictionCol="_raw", regParam=reg, maxIter=50),
        ]
    )


def last_month_split(flights: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows before the last calendar month present, and rows of that month."""
    month_no = F.year("FL_DATE") * 12 + F.month("FL_DATE")
    last = flights.agg(F.max(month_no).alias("_last"))
    tagged = flights.withColumn("_month_no", month_no).crossJoin(F.broadcast(last))
    train = tagged.where(F.col("_month_no") < F.col("_last")).drop("_month_no", "_last")
    test = tagged.where(F.col("_month_no") == F.col("_last")).drop("_month_no", "_last")
    return train, test


def _score_column(model: PipelineModel) -> Column:
    """The fitted probability as a plain expression: the intercept plus a coefficient for each attribute.

    A row's score then needs none of MLlib's own functions, only lookups in small constant tables.
    """
    indexer, encoder, _, fitted = model.stages
    coefficients, at, score = fitted.coefficients.toArray().tolist(), 0, F.lit(fitted.intercept)
    for column, labels, size in zip(indexer.getInputCols(), indexer.labelsArray, encoder.categorySizes):
        own = coefficients[at : at + size]
        at += size
        other = own[len(labels)] if size > len(labels) else 0.0
        table = F.create_map(*[F.lit(x) for pair in zip(labels, own) for x in pair]) if labels else None
        score = score + (F.coalesce(F.try_element_at(table, F.col(column)), F.lit(other)) if labels else F.lit(other))
    return 1 / (1 + F.exp(-(score + coefficients[at] * F.col("_distance"))))


def _fit_and_score(train: DataFrame, score: DataFrame, label_expr, out_col: str, keep: list[str]) -> DataFrame:
    """Learn from ``train``, or from ``score`` itself if there is no earlier month, and score every row of ``score``."""
    rows = schedule_features(score)
    known = train if not train.isEmpty() else score
    if known.isEmpty():
        return rows.select(*keep, F.lit(None).cast("double").alias(out_col))
    labelled = schedule_features(known).withColumn("_label", label_expr.cast("double"))
    return rows.select(*keep, _score_column(_pipeline("_label").fit(labelled)).alias(out_col))


IDENTITY = ["FL_DATE", "AIRLINE_CODE", "FL_NUMBER", "ORIGIN_AIRPORT_CODE", "DEST_AIRPORT_CODE", "CRS_DEP_TIME"]


def arrival_delay_risk(flights: DataFrame, late_from: float = 15.0, extra: tuple[str, ...] = ()) -> DataFrame:
    """Chance of arriving ``late_from`` or more minutes late, for every eligible flight of the last month.

    Eligible flights were neither cancelled nor diverted and have a date and
    an arrival delay. The model learns from the months before the last one.
    """
    eligible = flights.where(
        ~(F.coalesce(F.col("CANCELLED"), F.lit(0.0)) == 1)
        & ~(F.coalesce(F.col("DIVERTED"), F.lit(0.0)) == 1)
        & F.col("FL_DATE").isNotNull() & F.col("ARR_DELAY").isNotNull()
    )
    train, test = last_month_split(eligible)
    keep = IDENTITY + list(extra)
    return _fit_and_score(train, test, F.col("ARR_DELAY") >= late_from, "delay_probability", keep)


def cancellation_risk(flights: DataFrame) -> DataFrame:
    """Chance that a scheduled flight is cancelled, learnt from the months before the last and
    applied to the last month's schedule, which plays the part of future schedules."""
    dated = flights.where(F.col("FL_DATE").isNotNull())
    train, test = last_month_split(dated)
    keep = IDENTITY + ["CANCELLED"]
    return _fit_and_score(train, test, F.coalesce(F.col("CANCELLED"), F.lit(0.0)) == 1, "cancel_probability", keep)
