"""The most flights that each airline has in the air at once, day by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import hhmm_to_minutes

_DAY = ("AIRLINE_CODE", "DAY")


def airborne_peaks(flights: DataFrame, offsets: DataFrame) -> DataFrame:
    """Flights in the air, their peak and its first minute per airline and day on the anchor's clock.

    ``flights`` are silver flights with TAXI_OUT and AIR_TIME, ``offsets`` the
    clock offsets of airports. Each flight adds one at take-off and takes one
    away on landing. Changes at the same minute are summed before they are
    sorted, so an airline's day is at most a few thousand rows.
    """
    clocks = offsets.select(F.col("AIRPORT_CODE").alias("ORIGIN_AIRPORT_CODE"), "CLOCK_OFFSET_MIN")
    local = hhmm_to_minutes(F.col("CRS_DEP_TIME")) + F.col("DEP_DELAY") + F.col("TAXI_OUT")
    start = F.unix_date("FL_DATE") * F.lit(1440.0) + local - F.col("CLOCK_OFFSET_MIN")
    flown = flights.where("AIRLINE_CODE IS NOT NULL AND AIR_TIME > 0").join(clocks, "ORIGIN_AIRPORT_CODE").select(
        "AIRLINE_CODE", start.alias("start"), (start + F.col("AIR_TIME")).alias("end")).where("start IS NOT NULL")
    first, last = F.floor(F.col("start") / 1440), F.ceil(F.col("end") / 1440) - 1
    days = flown.select("*", F.explode(F.sequence(first, last)).alias("day"))
    midnight = F.col("day") * F.lit(1440.0)
    changes = F.array(F.struct(F.greatest(F.col("start") - midnight, F.lit(0.0)).alias("minute"), F.lit(1).alias("change")),
                      F.struct((F.col("end") - midnight).alias("minute"), F.lit(-1).alias("change")))
    steps = days.select("AIRLINE_CODE", F.date_from_unix_date(F.col("day").cast("int")).alias("DAY"), F.inline(changes)).where("minute < 1440")
    per_minute = steps.groupBy(*_DAY, "minute").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("starts"))
    in_air = F.sum("change").over(Window.partitionBy(*_DAY).orderBy("minute"))
    peak = F.max(F.struct("in_air", (-F.col("minute")).alias("early"))).alias("peak")
    return per_minute.withColumn("in_air", in_air).groupBy(*_DAY).agg(F.sum("starts").alias("FLIGHTS"), peak).select(
        *_DAY, "FLIGHTS", F.col("peak.in_air").alias("PEAK_AIRBORNE"), (0.0 - F.col("peak.early")).alias("PEAK_MINUTE"))
