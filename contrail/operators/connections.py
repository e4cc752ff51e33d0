"""One-stop connections of an airline, and how often delays and cancellations break them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import clock_change, hhmm_to_minutes
from contrail.operators.turns import SCHEDULE_COLUMNS

_PLACES = ("AIRLINE_CODE", "FROM_AIRPORT_CODE", "VIA_AIRPORT_CODE", "TO_AIRPORT_CODE")


def missed_connections(flights: DataFrame, shortest: int = 45, longest: int = 180) -> DataFrame:
    """Connections per airline and three airports, and those that break.

    A second flight leaves ``shortest`` to ``longest`` minutes after the first arrives and doesn't fly back. ``flights`` are
    silver flights with CRS_ELAPSED_TIME. Departures are looked up by airline, airport and a span of
    ``longest`` minutes, so each arrival meets those of two or three spans and not a whole day's.
    """
    dep, length = hhmm_to_minutes(F.col("CRS_DEP_TIME")).cast("double"), F.col("CRS_ELAPSED_TIME")
    day = F.unix_date("FL_DATE") * F.lit(1440.0)
    arr = dep + length + clock_change(dep, hhmm_to_minutes(F.col("CRS_ARR_TIME")), length)
    zero = lambda c: F.coalesce(c, F.lit(0.0))
    span = lambda minute: F.floor(minute / longest)
    off = F.coalesce(F.col("CANCELLED") == 1, F.lit(False))

    known = flights.dropna(subset=[c for c in SCHEDULE_COLUMNS if c != "FL_NUMBER"])
    first = known.select(
        "AIRLINE_CODE", F.col("ORIGIN_AIRPORT_CODE").alias("FROM_AIRPORT_CODE"), F.col("DEST_AIRPORT_CODE").alias("VIA_AIRPORT_CODE"),
        (day + arr).alias("arrives"), (day + arr + zero(F.col("ARR_DELAY"))).alias("arrived"), (off | F.coalesce(F.col("DIVERTED") == 1, F.lit(False))).alias("lost"))
    second = known.select(
        "AIRLINE_CODE", F.col("ORIGIN_AIRPORT_CODE").alias("VIA_AIRPORT_CODE"), F.col("DEST_AIRPORT_CODE").alias("TO_AIRPORT_CODE"),
        (day + dep).alias("leaves"), (day + dep + zero(F.col("DEP_DELAY"))).alias("left"), off.alias("off"), span(day + dep).alias("span"))
    spans = first.withColumn("span", F.explode(F.sequence(span(F.col("arrives") + shortest), span(F.col("arrives") + longest))))
    pairs = spans.join(second, ["AIRLINE_CODE", "VIA_AIRPORT_CODE", "span"]).where(
        (F.col("leaves") - F.col("arrives")).between(shortest, longest) & (F.col("TO_AIRPORT_CODE") != F.col("FROM_AIRPORT_CODE")))
    broken = F.count_if(F.col("lost") | F.col("off") | (F.col("left") < F.col("arrived"))).alias("BROKEN")
    return pairs.groupBy(*_PLACES).agg(F.count(F.lit(1)).alias("CONNECTIONS"), broken).withColumn("BROKEN_PERCENTAGE", 100.0 * F.col("BROKEN") / F.col("CONNECTIONS"))
