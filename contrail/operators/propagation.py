"""How delay spreads along an estimated aircraft rotation.

Both operators work on the legs of one aircraft day in leg-number order with
windows partitioned by (date, airline, aircraft), so each window partition is
one aircraft's day: a handful of legs, however large the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.settings import DELAY_RULES, ROTATION_RULES

AIRCRAFT_DAY = ("FL_DATE", "AIRLINE_CODE", "AIRCRAFT_ID")


def rotation_delay_runs(assigned: DataFrame, late_from: float = DELAY_RULES.late_arrival_from) -> DataFrame:
    """Legs, late legs and the longest run of consecutive late legs per aircraft day.

    ``assigned`` carries ARR_DELAY next to each leg. Late legs whose leg number
    minus their rank among the day's late legs is equal form one run (gaps and
    islands); the rank is a running count in leg order. Legs without an airline
    code have no aircraft id, so runs follow the aircraft's number within its airline
    day: no run passes from one of them to another.
    """
    aircraft = ("FL_DATE", "AIRLINE_CODE", "AIRCRAFT_NO")
    upto = Window.partitionBy(*aircraft).orderBy("FLIGHT_LEG_NUMBER").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    late = F.coalesce(F.col("ARR_DELAY") >= F.lit(late_from), F.lit(False))
    marked = assigned.select(*AIRCRAFT_DAY, "AIRCRAFT_NO", "FLIGHT_LEG_NUMBER", late.alias("_late")).withColumn(
        "_island",
        F.when(F.col("_late"), F.col("FLIGHT_LEG_NUMBER") - F.sum(F.col("_late").cast("int")).over(upto)),
    )
    runs = marked.groupBy(*aircraft, "AIRCRAFT_ID", "_island").agg(
        F.count(F.lit(1)).alias("_legs"), F.count_if("_late").alias("_late_legs")
    )
    return runs.groupBy(*AIRCRAFT_DAY).agg(
        F.sum("_legs").alias("legs"),
        F.sum("_late_legs").alias("late_legs"),
        F.coalesce(F.max(F.when(F.col("_island").isNotNull(), F.col("_late_legs"))), F.lit(0))
        .cast("int").alias("longest_late_run"),
    )


def knock_on_delay(assigned: DataFrame, turnaround: float = ROTATION_RULES.turnaround_minutes) -> DataFrame:
    """Knock-on delay each leg inherits from earlier legs of the same aircraft.

    Slack before a leg is the scheduled ground time beyond the turnaround:
    ``dep(k) - arr(k-1) - turnaround``, never below 0. An arrival delay ``a_j``
    of leg j reaches a later leg k reduced by all the slack in between, so the
    delay pushed into leg k is ``max(0, max_{j<k}(a_j - (S_k - S_j)))`` where S
    is the running slack. That is a running maximum of ``a_j + S_j`` over the
    earlier legs minus ``S_k``: two window passes, no per-row Python.

    Output per leg: the slack before it, the knock-on delay it inherits, the
    leg that causes most of it, and how much of its own arrival delay the
    knock-on explains.
    """
    w = Window.partitionBy(*AIRCRAFT_DAY).orderBy("FLIGHT_LEG_NUMBER")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    prev_arr = F.lag("CRS_ARR_MINUTES").over(w)
    slack = F.greatest(F.col("CRS_DEP_MINUTES") - prev_arr - F.lit(float(turnaround)), F.lit(0.0))
    own = F.greatest(F.coalesce(F.col("ARR_DELAY"), F.lit(0.0)), F.lit(0.0))
    # Legs without an aircraft (no airline code) form no rotation, so they carry no knock-on delay.
    legs = assigned.where(F.col("AIRCRAFT_ID").isNotNull()).select(
        *AIRCRAFT_DAY, "CREW_ID", "FLIGHT_LEG_NUMBER", "FL_NUMBER", "ORIGIN_AIRPORT_CODE",
        "DEST_AIRPORT_CODE", "CRS_DEP_MINUTES", "CRS_ARR_MINUTES", "ARR_DELAY",
    ).withColumns({"slack_min": F.coalesce(slack, F.lit(0.0)), "_own": own})
    legs = legs.withColumn("_cum_slack", F.sum("slack_min").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    reach = F.struct((F.col("_own") + F.col("_cum_slack")).alias("v"), (-F.col("FLIGHT_LEG_NUMBER")).alias("neg_leg"))
    legs = legs.withColumn("_best", F.max(reach).over(before))
    inherited = F.greatest(F.col("_best.v") - F.col("_cum_slack"), F.lit(0.0))
    out = legs.withColumns(
        {
            "knock_on_delay_min": F.coalesce(inherited, F.lit(0.0)),
            "source_leg_number": F.when(inherited > 0, -F.col("_best.neg_leg")).cast("int"),
        }
    ).withColumn(
        "explained_delay_min",
        F.least(F.col("knock_on_delay_min"), F.greatest(F.coalesce(F.col("ARR_DELAY"), F.lit(0.0)), F.lit(0.0))),
    )
    return out.select(
        *AIRCRAFT_DAY, "CREW_ID", "FLIGHT_LEG_NUMBER", "FL_NUMBER", "ORIGIN_AIRPORT_CODE", "DEST_AIRPORT_CODE",
        "CRS_DEP_MINUTES", "CRS_ARR_MINUTES", "ARR_DELAY", "slack_min", "knock_on_delay_min",
        "source_leg_number", "explained_delay_min",
    )
