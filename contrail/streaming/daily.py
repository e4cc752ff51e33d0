"""Daily airline figures that follow the flight stream, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from contrail.functions import parse_flight_date
from contrail.operators.marts import MEASURE_COLUMNS, measures_by
from contrail.operators.silver import silver_base, silver_flights
from contrail.schemas import FLIGHT_FIELDS
from contrail.sources.files import is_written

DAY = ("FL_DATE", "AIRLINE_CODE")


def daily_figures(flights: DataFrame) -> DataFrame:
    """The common measures per date and airline over distinct landed rows."""
    return measures_by(silver_flights(silver_base(flights)), list(DAY))


def read_daily_figures(spark: SparkSession, folder: str) -> DataFrame:
    """The newest figures of every airline day stored below ``folder``."""
    stored = spark.read.parquet(f"{folder}/days")
    newest = stored.groupBy(*DAY).agg(F.max_by(F.struct(*MEASURE_COLUMNS), "version").alias("_m"))
    return newest.select(*DAY, "_m.*")


def refresh_daily_figures(landed: DataFrame, streamed: DataFrame, folder: str, trigger: str | None = None) -> StreamingQuery:
    """Store the figures of ``landed`` below ``folder``, then renew the days that each batch of ``streamed`` touches.

    A batch first stores its flights, then computes its days anew from all
    their flights, landed or streamed so far, so a row that comes again counts
    once. It adds a version of these days only; other days stay as they are.
    Both steps write to folders named after the batch, so a batch that is
    repeated after a stop replaces its own output. Keep ``landed`` in files by date
    or month: then a batch reads only those of its days.
    """
    spark = landed.sparkSession
    landed = landed.select(*FLIGHT_FIELDS)

    def store(df: DataFrame, table: str, version: int) -> None:
        df.write.mode("overwrite").parquet(f"{folder}/{table}/version={version}")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        version = batch_id + 1
        store(batch.select(*FLIGHT_FIELDS), "flights", version)
        so_far = spark.read.parquet(f"{folder}/flights").where(F.col("version") <= version)
        date = parse_flight_date(F.col("FL_DATE"))
        # One short text for each calendar day in the batch; texts that are no date count as one day.
        days = [r[0] for r in so_far.where(F.col("version") == version).select(date.cast("string")).distinct().collect()]
        touched = F.col("FL_DATE").isin([d for d in days if d])
        if None in days:
            touched = touched | date.isNull()
        flights = landed.where(touched).unionByName(so_far.select(*FLIGHT_FIELDS).where(touched))
        store(daily_figures(flights), "days", version)

    if not is_written(spark, f"{folder}/days/version=0"):
        store(daily_figures(landed), "days", 0)
    writer = streamed.writeStream.option("checkpointLocation", f"{folder}/checkpoint").foreachBatch(refresh)
    return (writer.trigger(availableNow=True) if trigger is None else writer.trigger(processingTime=trigger)).start()
