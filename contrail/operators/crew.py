"""Crew days, duty, breach and fatigue from the best-fit rotation.

A crew day is one (date, airline, crew, aircraft) group of assigned legs. The
legs arrive hash-partitioned by (airline, date) from the assignment, which
already clusters every crew day, so the roll-up needs no further shuffle.
Fatigue is scaled by global maxima: a one-row aggregate joined back as a
broadcast of exactly one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import (
    duty_breach_flag,
    duty_breach_hours,
    duty_minutes,
    duty_status,
    estimated_flight_minutes,
    fatigue_level,
    fatigue_term,
    health_index,
    minutes_to_hours,
    recommendation,
    resource_id,
    round2,
)
from contrail.settings import CREW_RULES, ROTATION_RULES, CrewRules

CREW_KEYS = ("FL_DATE", "AIRLINE_CODE", "CREW_ID", "AIRCRAFT_ID")


def crew_day_summary(assigned: DataFrame, rules: CrewRules = CREW_RULES) -> DataFrame:
    """Workload, duty window, delay and utilisation per crew day."""
    flight_min = estimated_flight_minutes(F.col("DISTANCE"), ROTATION_RULES.cruise_mph)
    days = assigned.groupBy(*CREW_KEYS).agg(
        F.count(F.lit(1)).alias("TOTAL_FLIGHTS"),
        F.max("FLIGHT_LEG_NUMBER").alias("TOTAL_FLIGHT_LEGS"),
        F.min("CRS_DEP_MINUTES").alias("FIRST_DEPARTURE_MIN"),
        round2(F.max("CRS_ARR_MINUTES")).alias("LAST_ARRIVAL_MIN"),
        round2(F.sum("TOTAL_DELAY")).alias("TOTAL_DELAY_MIN"),
        round2(F.avg("TOTAL_DELAY")).alias("AVG_DELAY_PER_FLIGHT"),
        round2(F.avg(flight_min)).alias("AVG_FLIGHT_DURATION_MIN"),
        round2(F.max("AIRCRAFT_UTILIZATION_MIN")).alias("AIRCRAFT_UTILIZATION_MIN"),
    )
    window = F.col("LAST_ARRIVAL_MIN") - F.col("FIRST_DEPARTURE_MIN")
    return days.select(
        *CREW_KEYS, "TOTAL_FLIGHTS", "TOTAL_FLIGHT_LEGS", "FIRST_DEPARTURE_MIN", "LAST_ARRIVAL_MIN",
        round2(window).alias("DUTY_WINDOW_MIN"),
        "TOTAL_DELAY_MIN", "AVG_DELAY_PER_FLIGHT", "AVG_FLIGHT_DURATION_MIN", "AIRCRAFT_UTILIZATION_MIN",
    ).withColumn(
        "TOTAL_DUTY_MIN", round2(duty_minutes(F.col("DUTY_WINDOW_MIN"), F.col("TOTAL_DELAY_MIN"), rules, 1.0))
    ).withColumns(
        {
            "TOTAL_DUTY_HOURS": minutes_to_hours(F.col("TOTAL_DUTY_MIN")),
            "AIRCRAFT_UTILIZATION_HOURS": minutes_to_hours(F.col("AIRCRAFT_UTILIZATION_MIN")),
        }
    )


def _duty_labels(hours: F.Column, rules: CrewRules) -> dict[str, F.Column]:
    breach = duty_breach_hours(hours, rules)
    return {
        "DUTY_STATUS": duty_status(hours, rules),
        "DUTY_BREACH": duty_breach_flag(breach),
        "BREACH_HOURS": breach,
    }


def crew_duty_with_weight(days: DataFrame, delay_weight: float = 0.5, rules: CrewRules = CREW_RULES) -> DataFrame:
    """Duty, status and breach counting only ``delay_weight`` of the delay minutes."""
    duty = round2(duty_minutes(F.col("DUTY_WINDOW_MIN"), F.col("TOTAL_DELAY_MIN"), rules, delay_weight))
    out = days.select(
        *CREW_KEYS,
        round2(F.col("TOTAL_DELAY_MIN") * F.lit(float(delay_weight))).alias("EFFECTIVE_DELAY_MIN"),
        duty.alias("TOTAL_DUTY_MIN"),
    ).withColumn("TOTAL_DUTY_HOURS", minutes_to_hours(F.col("TOTAL_DUTY_MIN")))
    labels = _duty_labels(F.col("TOTAL_DUTY_HOURS"), rules)
    return out.select(
        *CREW_KEYS, "EFFECTIVE_DELAY_MIN", "TOTAL_DUTY_MIN", "TOTAL_DUTY_HOURS",
        labels["DUTY_STATUS"].alias("DUTY_STATUS"), labels["DUTY_BREACH"].alias("DUTY_BREACH"),
        labels["BREACH_HOURS"].alias("BREACH_HOURS"),
    )


def fatigue_maxima(days: DataFrame) -> DataFrame:
    """Global maxima that scale every fatigue score: one row."""
    return days.agg(
        F.max("TOTAL_DUTY_HOURS").alias("MAX_DUTY_HOURS"),
        F.max("TOTAL_FLIGHTS").alias("MAX_FLIGHTS"),
        F.max("TOTAL_DELAY_MIN").alias("MAX_DELAY_MIN"),
        F.max("AIRCRAFT_UTILIZATION_HOURS").alias("MAX_UTILIZATION_HOURS"),
    )


CREW_INTELLIGENCE_COLUMNS = (
    "FL_DATE", "AIRLINE_CODE", "CREW_ID", "AIRCRAFT_ID", "TOTAL_FLIGHTS", "TOTAL_FLIGHT_LEGS",
    "TOTAL_DUTY_HOURS", "TOTAL_DELAY_MIN", "AVG_DELAY_PER_FLIGHT", "AVG_FLIGHT_DURATION_MIN",
    "AIRCRAFT_UTILIZATION_HOURS", "DUTY_STATUS", "DUTY_BREACH", "BREACH_HOURS", "FATIGUE_SCORE",
    "FATIGUE_LEVEL", "CREW_HEALTH_INDEX", "OPERATIONAL_RECOMMENDATION",
)


def crew_intelligence(days: DataFrame, rules: CrewRules = CREW_RULES) -> DataFrame:
    """The gold crew table: duty labels, fatigue score, level, health and recommendation.

    ``days`` is read twice (maxima and rows); materialise it first when it is
    expensive to recompute.
    """
    maxima = F.broadcast(fatigue_maxima(days))
    scored = days.crossJoin(maxima)
    score = round2(
        fatigue_term(F.col("TOTAL_DUTY_HOURS"), F.col("MAX_DUTY_HOURS"), rules.weight_duty)
        + fatigue_term(F.col("TOTAL_FLIGHTS").cast("double"), F.col("MAX_FLIGHTS").cast("double"), rules.weight_flights)
        + fatigue_term(F.col("TOTAL_DELAY_MIN"), F.col("MAX_DELAY_MIN"), rules.weight_delay)
        + fatigue_term(F.col("AIRCRAFT_UTILIZATION_HOURS"), F.col("MAX_UTILIZATION_HOURS"), rules.weight_utilisation)
    )
    labels = _duty_labels(F.col("TOTAL_DUTY_HOURS"), rules)
    out = scored.withColumns({**labels, "FATIGUE_SCORE": score})
    out = out.withColumn("FATIGUE_LEVEL", fatigue_level(F.col("FATIGUE_SCORE"), rules))
    out = out.withColumns(
        {
            "CREW_HEALTH_INDEX": health_index(F.col("FATIGUE_SCORE")),
            "OPERATIONAL_RECOMMENDATION": recommendation(F.col("FATIGUE_LEVEL")),
        }
    )
    return out.select(*CREW_INTELLIGENCE_COLUMNS)


def top_fatigued_crews(intel: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` highest fatigue scores, ties by date, airline and crew; ranked from 1."""
    order = [F.col("FATIGUE_SCORE").desc(), F.col("FL_DATE").asc(), F.col("AIRLINE_CODE").asc(),
             F.col("CREW_ID").asc()]
    top = intel.where(F.col("FATIGUE_SCORE").isNotNull()).orderBy(*order).limit(k)
    # The window runs over at most k rows.
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(
        "rank", "FL_DATE", "AIRLINE_CODE", "CREW_ID", "AIRCRAFT_ID", "TOTAL_FLIGHTS", "TOTAL_DUTY_HOURS",
        "TOTAL_DELAY_MIN", "AIRCRAFT_UTILIZATION_HOURS", "FATIGUE_SCORE", "FATIGUE_LEVEL",
        "OPERATIONAL_RECOMMENDATION",
    )


def busiest_airline_crew(flights: DataFrame) -> DataFrame:
    """One row: the first crew label of the airline with the most flights (ties to the smaller code)."""
    top = (
        flights.where(F.col("AIRLINE_CODE").isNotNull())
        .groupBy("AIRLINE_CODE").count()
        .orderBy(F.col("count").desc(), F.col("AIRLINE_CODE").asc())
        .limit(1)
    )
    return top.select(resource_id(F.col("AIRLINE_CODE"), F.lit(1), "CR").alias("_crew_id"))


def _crew_param(spark_df: DataFrame, crew_id: str | None, flights: DataFrame | None) -> DataFrame:
    if crew_id is not None:
        return spark_df.sparkSession.createDataFrame([(crew_id,)], "_crew_id string")
    if flights is None:
        raise ValueError("either crew_id or flights is needed")
    return busiest_airline_crew(flights)


def crew_history(intel: DataFrame, crew_id: str | None = None, flights: DataFrame | None = None) -> DataFrame:
    """Duty figures of one crew label on every date it appears."""
    param = F.broadcast(_crew_param(intel, crew_id, flights))
    rows = intel.join(param, intel["CREW_ID"] == param["_crew_id"])
    return rows.select(
        "FL_DATE", "CREW_ID", "AIRCRAFT_ID", "TOTAL_FLIGHTS", "TOTAL_DUTY_HOURS", "DUTY_STATUS",
        "FATIGUE_SCORE", "FATIGUE_LEVEL",
    )


def crew_itinerary(assigned: DataFrame, crew_id: str | None = None, date: str | None = None,
                   flights: DataFrame | None = None) -> DataFrame:
    """One crew's legs on one date (default: the first date the crew label appears)."""
    param = _crew_param(assigned, crew_id, flights)
    mine = assigned.join(F.broadcast(param), assigned["CREW_ID"] == param["_crew_id"])
    if date is not None:
        day = mine.sparkSession.createDataFrame([(date,)], "_d string").select(F.to_date("_d").alias("_day"))
    else:
        day = mine.agg(F.min("FL_DATE").alias("_day"))
    legs = mine.join(F.broadcast(day), mine["FL_DATE"] == day["_day"])
    return legs.select(
        "FLIGHT_LEG_NUMBER", "CREW_ID", "AIRCRAFT_ID", "FL_NUMBER", "ORIGIN_AIRPORT_CODE",
        "DEST_AIRPORT_CODE", "CRS_DEP_MINUTES", "CRS_ARR_MINUTES", "TOTAL_DELAY",
    )


def flight_lookup(legs: DataFrame, airline: str | None = None, number: float | None = None,
                  date: str | None = None) -> DataFrame:
    """Delay detail for one flight number of one airline on one date.

    Without parameters, the (airline, number, date) with the most flights is
    used, ties to the smallest of each.
    """
    if airline is not None and number is not None and date is not None:
        param = legs.sparkSession.createDataFrame(
            [(airline, float(number), date)], "_a string, _n double, _d string"
        ).select("_a", "_n", F.to_date("_d").alias("_d"))
    else:
        keys = ["AIRLINE_CODE", "FL_NUMBER", "FL_DATE"]
        param = (
            legs.where(F.col("AIRLINE_CODE").isNotNull() & F.col("FL_NUMBER").isNotNull() & F.col("FL_DATE").isNotNull())
            .groupBy(*keys).count()
            .orderBy(F.col("count").desc(), *[F.col(k).asc() for k in keys])
            .limit(1)
            .select(F.col("AIRLINE_CODE").alias("_a"), F.col("FL_NUMBER").alias("_n"), F.col("FL_DATE").alias("_d"))
        )
    param = F.broadcast(param)
    hit = legs.join(
        param,
        (legs["AIRLINE_CODE"] == param["_a"]) & (legs["FL_NUMBER"] == param["_n"]) & (legs["FL_DATE"] == param["_d"]),
    )
    return hit.select(
        "AIRLINE_CODE", "FL_NUMBER", "FL_DATE", "ORIGIN_AIRPORT_CODE", "DEST_AIRPORT_CODE", "CRS_DEP_TIME",
        "DEP_DELAY", "ARR_DELAY", "CANCELLED", "TOTAL_DELAY", "DOMINANT_DELAY_REASON",
    )


def duty_measure_ranges(legs: DataFrame, intel: DataFrame, days: DataFrame) -> DataFrame:
    """Sanity ranges of crew work: leg duty extremes, greatest duty hours, negative windows."""
    leg = legs.agg(
        round2(F.avg("ESTIMATED_DUTY_TIME_MIN")).alias("avg_leg_duty_min"),
        F.min("ESTIMATED_DUTY_TIME_MIN").alias("min_leg_duty_min"),
        F.max("ESTIMATED_DUTY_TIME_MIN").alias("max_leg_duty_min"),
    )
    hours = intel.agg(F.max("TOTAL_DUTY_HOURS").alias("max_duty_hours"))
    windows = days.agg(F.count_if(F.col("DUTY_WINDOW_MIN") < 0).alias("negative_duty_windows"))
    return leg.crossJoin(hours).crossJoin(windows)


def recommendation_counts(intel: DataFrame) -> DataFrame:
    return intel.groupBy("OPERATIONAL_RECOMMENDATION").agg(F.count(F.lit(1)).alias("crew_days"))
