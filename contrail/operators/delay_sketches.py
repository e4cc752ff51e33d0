"""Delay percentiles for any period from one small stored summary per airline and day.

A summary is a KLL sketch: it keeps a bounded choice of the delays it has
seen, and sketches of several days merge into one. Flights that arrive later add
summaries of their own days; those stored before stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Delays that a level of a sketch keeps. With 1,000, ranks are off by about 0.3 % of the flights, and a sketch stays below about 30 KB.
SKETCH_SIZE = 1_000
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def daily_delay_sketches(flights: DataFrame) -> DataFrame:
    """A sketch of ARR_DELAY per airline (NULL is one) and date; flights without a date or delay are left out."""
    known = flights.where("FL_DATE IS NOT NULL AND ARR_DELAY IS NOT NULL")
    return known.groupBy("AIRLINE_CODE", "FL_DATE").agg(F.kll_sketch_agg_double("ARR_DELAY", SKETCH_SIZE).alias("delays"))


def period_delays(sketches: DataFrame) -> DataFrame:
    """Flights and delay percentiles per airline and month, and over all dates, from stored sketches alone."""
    periods = F.array(F.date_format("FL_DATE", "yyyy-MM"), F.lit("ALL"))
    merged = sketches.select("AIRLINE_CODE", F.explode(periods).alias("month"), "delays").groupBy("AIRLINE_CODE", "month").agg(
        F.kll_merge_agg_double("delays", SKETCH_SIZE).alias("delays"))
    return merged.select("AIRLINE_CODE", "month", F.kll_sketch_get_n_double("delays").alias("n"),
                         *[F.kll_sketch_get_quantile_double("delays", F.lit(q)).alias(name) for name, q in QUANTILES.items()])
