"""Which departure the aircraft of each arrival can fly next, by place and local time.

Departures of an airline at an airport and date choose in order of time, and
each takes the earliest free arrival that leaves time to turn around. So
arrivals are taken in their own order, and the number taken so far follows
from running counts: it is the number of departures so far, less the
largest shortage of arrivals met until now. One sorted pass over the merged
arrivals and departures of a day finds all links.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import clock_change, hhmm_to_minutes
from contrail.settings import ROTATION_RULES, RotationRules

#: Silver columns and the landed one that scheduled times need.
SCHEDULE_COLUMNS = ("FL_DATE", "AIRLINE_CODE", "FL_NUMBER", "ORIGIN_AIRPORT_CODE", "DEST_AIRPORT_CODE", "CRS_DEP_TIME", "CRS_ARR_TIME", "CRS_ELAPSED_TIME")
_PLACE = ("AIRLINE_CODE", "AIRPORT_CODE", "DAY")


def aircraft_turn_links(flights: DataFrame, rules: RotationRules = ROTATION_RULES) -> DataFrame:
    """One row per flight as an arrival, with the departure that takes its aircraft; NULL if none does.

    ``flights`` has SCHEDULE_COLUMNS; those with a NULL in any but FL_NUMBER are left out. Ties
    go by flight number, NULL first, then by the airport at the other end.
    """
    dep = hhmm_to_minutes(F.col("CRS_DEP_TIME")).cast("double")
    arr = dep + F.col("CRS_ELAPSED_TIME") + clock_change(dep, hhmm_to_minutes(F.col("CRS_ARR_TIME")), F.col("CRS_ELAPSED_TIME"))

    def end(minutes, airport: str, other: str, kind: int):
        return F.struct(
            F.col(airport).alias("AIRPORT_CODE"), F.date_add("FL_DATE", F.floor(minutes / 1440).cast("int")).alias("DAY"),
            F.lit(kind).alias("departs"), F.pmod(minutes, F.lit(1440.0)).alias("minutes"), "FL_NUMBER", F.col(other).alias("other"))

    known = flights.dropna(subset=[c for c in SCHEDULE_COLUMNS if c != "FL_NUMBER"])
    ends = F.array(end(arr, "DEST_AIRPORT_CODE", "ORIGIN_AIRPORT_CODE", 0), end(dep, "ORIGIN_AIRPORT_CODE", "DEST_AIRPORT_CODE", 1))
    events = known.select("AIRLINE_CODE", F.inline(ends))

    # An arrival counts from the moment when its aircraft is ready.
    ready = F.col("minutes") + F.when(F.col("departs") == 0, rules.turnaround_minutes).otherwise(0.0)
    order = Window.partitionBy(*_PLACE).orderBy("ready", "departs", F.col("FL_NUMBER").asc_nulls_first(), "other")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counted = events.withColumn("ready", ready).withColumns({"deps": F.sum("departs").over(so_far), "arrs": F.sum(1 - F.col("departs")).over(so_far)})
    spare = F.when(F.col("departs") == 1, F.col("arrs") - F.col("deps"))
    served = counted.withColumn("short", F.least(F.lit(0), F.min(spare).over(so_far)))
    before = F.coalesce(F.lag("short").over(order), F.lit(0))
    # A departure that makes the shortage larger has found no aircraft.
    slot = F.when(F.col("departs") == 0, F.col("arrs")).when(F.col("short") == before, F.col("deps") + F.col("short"))
    flight = F.struct("minutes", "FL_NUMBER", "other")
    links = served.withColumn("slot", slot).where("slot IS NOT NULL").groupBy(*_PLACE, "slot").agg(
        F.max(F.when(F.col("departs") == 0, flight)).alias("a"), F.max(F.when(F.col("departs") == 1, flight)).alias("d"))
    return links.select(
        "AIRLINE_CODE", "AIRPORT_CODE", F.col("DAY").alias("ARR_DATE"), F.col("a.minutes").alias("ARR_MINUTES"), F.col("a.FL_NUMBER").alias("FL_NUMBER"),
        F.col("a.other").alias("FROM_AIRPORT_CODE"), F.col("d.minutes").alias("NEXT_DEP_MINUTES"), F.col("d.FL_NUMBER").alias("NEXT_FL_NUMBER"),
        F.col("d.other").alias("NEXT_DEST_AIRPORT_CODE"))
