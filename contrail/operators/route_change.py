"""Traffic and delays of each route in an earlier year against the landed year."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import parse_decimal_text, round2
from contrail.operators.marts import measures_by

ROUTE = ("ORIGIN", "DEST")


def _by_route(flights: DataFrame, when: str) -> DataFrame:
    known = flights.where(F.col("ORIGIN").isNotNull() & F.col("DEST").isNotNull())
    return measures_by(known, list(ROUTE)).select(
        *ROUTE, F.col("TOTAL_FLIGHTS").alias(f"flights_{when}"), F.col("DELAY_PERCENTAGE").alias(f"delay_pct_{when}")
    )


def route_year_change(lines: DataFrame, flights: DataFrame) -> DataFrame:
    """One row per route of either year: flights, share of delayed flights, their change and a status.

    ``lines`` is the yearly extract as text, where repeated lines count once;
    ``flights`` are silver flights. Both are reduced to one row per route
    before they meet, so the join is small whatever the traffic of a route.
    """
    before = lines.distinct().withColumns(
        {c: parse_decimal_text(F.col(c)) for c in ("DEP_DELAY", "ARR_DELAY", "CANCELLED", "DIVERTED")})
    after = flights.withColumnsRenamed({"ORIGIN_AIRPORT_CODE": "ORIGIN", "DEST_AIRPORT_CODE": "DEST"})
    both = _by_route(before, "before").join(_by_route(after, "after"), list(ROUTE), "full")
    change = round2(F.col("delay_pct_after") - F.col("delay_pct_before"))
    return both.select(
        *ROUTE,
        F.coalesce("flights_before", F.lit(0)).alias("flights_before"),
        F.coalesce("flights_after", F.lit(0)).alias("flights_after"),
        "delay_pct_before", "delay_pct_after", change.alias("delay_pct_change"),
        F.when(F.col("flights_before").isNull(), "OPENED").when(F.col("flights_after").isNull(), "CLOSED")
        .when(change > 0, "WORSE").when(change < 0, "BETTER").otherwise("SAME").alias("status"),
    )
