"""How far the clocks of airports are apart, worked out from the flight schedule.

Local times and the time between them show how far the clock at the
destination is ahead. Each pair of airports takes the difference that most of
its flights show, and the pairs that most flights agree on are linked first,
without closing a circle. The links form trees, along which differences add up.

All airports search for their trees at once: every group of airports picks its
best link to another group, groups that are linked merge, and so on until none
is left. As the order of links has no ties, this gives the same trees as taking
the links one by one. The flights are only read to count votes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import clock_change, hhmm_to_minutes, within_half_day
from contrail.session import checkpoint_dir


def clock_votes(flights: DataFrame) -> DataFrame:
    """Per pair of airports (lo < hi): the most frequent lead of hi's clock, ties to the smallest, and its votes."""
    dep, arr = hhmm_to_minutes(F.col("CRS_DEP_TIME")).cast("double"), hhmm_to_minutes(F.col("CRS_ARR_TIME"))
    lead, origin, dest = clock_change(dep, arr, F.col("CRS_ELAPSED_TIME")), F.col("ORIGIN_AIRPORT_CODE"), F.col("DEST_AIRPORT_CODE")
    votes = flights.where(origin != dest).select(
        F.least(origin, dest).alias("lo"), F.greatest(origin, dest).alias("hi"), F.when(origin < dest, lead).otherwise(within_half_day(-lead)).alias("lead"))
    counts = votes.where("lead IS NOT NULL").groupBy("lo", "hi", "lead").count()
    best = F.min(F.struct((-F.col("count")).alias("rank"), "lead")).alias("b")
    return counts.groupBy("lo", "hi").agg(best).select("lo", "hi", "b.rank", "b.lead")


def _merged(groups: DataFrame, pairs: DataFrame) -> DataFrame | None:
    """Groups after each has joined the one that its best link leads to; None if no link leads from one group to another."""
    lo, hi = (groups.select(F.col("airport").alias(e), F.col("group").alias(f"{e}_group"), F.col("ahead").alias(f"{e}_ahead")) for e in ("lo", "hi"))
    open_links = pairs.join(lo, "lo").join(hi, "hi").where("lo_group <> hi_group")
    lead = F.col("lo_ahead") + F.col("lead") - F.col("hi_ahead")
    order = (F.col("rank"), F.col("lo"), F.col("hi"))
    ways = F.array(F.struct(F.col("lo_group").alias("group"), F.struct(*order, F.col("hi_group").alias("up"), (-lead).alias("ahead")).alias("way")),
                   F.struct(F.col("hi_group").alias("group"), F.struct(*order, F.col("lo_group").alias("up"), lead.alias("ahead")).alias("way")))
    best = open_links.select(F.inline(ways)).groupBy("group").agg(F.min("way").alias("way")).select("group", "way.up", "way.ahead").checkpoint()
    if best.isEmpty():
        return None
    # Two groups that chose the same link point at each other; the smaller one becomes the root.
    back = best.select(F.col("group").alias("up"), F.col("up").alias("back"))
    is_root = (F.col("back") == F.col("group")) & (F.col("group") < F.col("up"))
    roots = best.join(back, "up", "left").select("group", F.when(is_root, F.col("group")).otherwise(F.col("up")).alias("up"), F.when(is_root, 0.0).otherwise(F.col("ahead")).alias("ahead"))
    tops = roots.checkpoint()
    while True:
        above = tops.select(F.col("group").alias("up"), F.col("up").alias("top"), F.col("ahead").alias("more"))
        further = tops.join(above, "up").select("group", F.col("top").alias("up"), (F.col("ahead") + F.col("more")).alias("ahead"), (F.col("top") != F.col("up")).alias("moved")).checkpoint()
        tops = further.drop("moved")
        if further.where("moved").isEmpty():
            break
    new = tops.select("group", "up", F.col("ahead").alias("more"))
    return groups.join(new, "group", "left").select(
        "airport", F.coalesce("up", "group").alias("group"), (F.col("ahead") + F.coalesce("more", F.lit(0.0))).alias("ahead")).checkpoint()


def airport_clock_offsets(flights: DataFrame) -> DataFrame:
    """Per airport with a vote: the smallest code linked to it, maybe itself, and the lead of its clock over that one's.

    ``flights`` are silver flights with CRS_ELAPSED_TIME. Tables after the votes have one row per airport or pair of airports.
    """
    checkpoint_dir(flights.sparkSession)
    pairs = clock_votes(flights).checkpoint()
    airports = pairs.select(F.explode(F.array("lo", "hi")).alias("airport")).distinct()
    groups = airports.select("airport", F.col("airport").alias("group"), F.lit(0.0).alias("ahead")).checkpoint()
    while (merged := _merged(groups, pairs)) is not None:
        groups = merged
    anchors = groups.groupBy("group").agg(F.min(F.struct("airport", "ahead")).alias("anchor"))
    return groups.join(anchors, "group").select(
        F.col("airport").alias("AIRPORT_CODE"), F.col("anchor.airport").alias("ANCHOR_CODE"),
        within_half_day(F.col("ahead") - F.col("anchor.ahead")).alias("CLOCK_OFFSET_MIN"))
