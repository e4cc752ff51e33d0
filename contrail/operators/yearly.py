"""The yearly CSV extract: typing, cleaning, severity and late-aircraft propagation."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import delay_severity, parse_decimal_text, round2
from contrail.schemas import YEARLY_JUNK_COLUMNS, YEARLY_MEASURES
from contrail.settings import DELAY_RULES, DelayRules

CLEAN_COLUMNS = (
    "ORIGIN", "DEST", "DEP_DELAY", "ARR_DELAY", "DISTANCE", "CARRIER_DELAY", "WEATHER_DELAY",
    "NAS_DELAY", "SECURITY_DELAY", "LATE_AIRCRAFT_DELAY",
)


def drop_junk_columns(df: DataFrame) -> DataFrame:
    """Remove the empty trailing column a spreadsheet export leaves behind."""
    return df.drop(*[c for c in YEARLY_JUNK_COLUMNS if c in df.columns])


def cast_measures(df: DataFrame, cols: tuple[str, ...] = YEARLY_MEASURES) -> DataFrame:
    """Delay, distance and cause text as doubles; text that is not a number becomes NULL."""
    return df.withColumns({c: parse_decimal_text(F.col(c)) for c in cols if c in df.columns})


def yearly_typed(raw: DataFrame) -> DataFrame:
    return cast_measures(drop_junk_columns(raw))


def filter_valid_delay(df: DataFrame, rules: DelayRules = DELAY_RULES) -> DataFrame:
    """Keep departure delays within the plausible closed range; NULL is dropped too."""
    return df.where(F.col("DEP_DELAY").between(rules.min_dep_delay, rules.max_dep_delay))


def yearly_delay_cleaning(typed: DataFrame, rules: DelayRules = DELAY_RULES) -> DataFrame:
    """Plausible flights with their delay severity label."""
    kept = filter_valid_delay(typed, rules).select(*CLEAN_COLUMNS)
    return kept.withColumn("delay_category", delay_severity(F.col("DEP_DELAY"), rules))


def delay_severity_distribution(clean: DataFrame) -> DataFrame:
    counts = clean.groupBy("delay_category").agg(F.count(F.lit(1)).alias("flights"))
    total = clean.agg(F.count(F.lit(1)).alias("_all"))
    return counts.crossJoin(F.broadcast(total)).select(
        "delay_category", "flights", round2(F.lit(100.0) * F.col("flights") / F.col("_all")).alias("share_pct")
    )


def propagation_flights(clean: DataFrame) -> DataFrame:
    """Flights with a known late-aircraft delay, zeros included."""
    return clean.where(F.col("LATE_AIRCRAFT_DELAY").isNotNull())


def propagation_by_origin(clean: DataFrame) -> DataFrame:
    """Mean late-aircraft delay per origin (zeros included), unrounded, with the flights averaged."""
    return propagation_flights(clean).groupBy("ORIGIN").agg(
        F.avg("LATE_AIRCRAFT_DELAY").alias("avg_propagation_delay"), F.count(F.lit(1)).alias("flights")
    )


def top_propagation_airports(by_origin: DataFrame, k: int = 20) -> DataFrame:
    order = [F.col("avg_propagation_delay").desc(), F.col("ORIGIN").asc_nulls_last()]
    top = by_origin.orderBy(*order).limit(k)
    # The window runs over at most k rows.
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"), "ORIGIN", "avg_propagation_delay")


def propagation_rate(clean: DataFrame) -> DataFrame:
    """Share of plausible flights with any late-aircraft delay (zeros do not count)."""
    agg = clean.agg(
        F.count(F.lit(1)).alias("total_flights"),
        F.count_if(F.col("LATE_AIRCRAFT_DELAY") > 0).alias("propagated_flights"),
    )
    t = F.col("total_flights")
    return agg.select(
        "total_flights", "propagated_flights",
        round2(F.when(t > 0, F.lit(100.0) * F.col("propagated_flights") / t)).alias("propagation_rate_pct"),
    )


def carrier_cause_mix(typed: DataFrame, late_from: float = DELAY_RULES.late_arrival_from) -> DataFrame:
    """Per carrier: flights, delayed arrivals and minutes by cause (NULL as 0)."""
    causes = [("CARRIER_DELAY", "carrier_minutes"), ("WEATHER_DELAY", "weather_minutes"),
              ("NAS_DELAY", "nas_minutes"), ("SECURITY_DELAY", "security_minutes"),
              ("LATE_AIRCRAFT_DELAY", "late_aircraft_minutes")]
    return typed.groupBy("OP_CARRIER").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(F.col("ARR_DELAY") >= late_from).alias("delayed_flights"),
        *[F.sum(F.coalesce(F.col(c), F.lit(0.0))).alias(n) for c, n in causes],
    )
