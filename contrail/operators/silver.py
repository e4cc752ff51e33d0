"""Silver layer: clean, typed and deduplicated flights and their delay causes.

``silver_base`` collapses exact duplicate landed rows with one aggregation and
keys each surviving row by the smallest scan key among its copies, which makes
the silver key deterministic under retries and equal to the star key of the
row's first copy. Flights and delays are projections of that one base.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import (
    departure_time_bucket,
    distance_band,
    dominant_delay_reason,
    nan_to_null,
    parse_flight_date,
    total_delay,
)
from contrail.operators.ordering import spread
from contrail.operators.star import with_flight_id
from contrail.schemas import CAUSE_FIELDS, FLIGHT_FIELDS, FLIGHT_NUMERIC_FIELDS


def silver_base(landing: DataFrame, rows: int | None = None) -> DataFrame:
    """Distinct landed rows (NULL = NULL, NaN = NaN), keyed, then NaN turned into NULL.

    One hash aggregation over the 32 columns. Pass the number of landed
    ``rows`` for a large table: they are then dealt to enough tasks first, as
    collapsing copies before the shuffle would keep every distinct row of a
    whole file split in memory.
    """
    keyed = with_flight_id(landing, "_scan_id")
    keyed = keyed if rows is None else spread(keyed, rows, *FLIGHT_FIELDS)
    distinct = keyed.groupBy(*FLIGHT_FIELDS).agg(F.min("_scan_id").alias("flight_id"))
    return distinct.select(
        "flight_id",
        *[nan_to_null(F.col(c)).alias(c) if c in FLIGHT_NUMERIC_FIELDS else F.col(c) for c in FLIGHT_FIELDS],
    )


def silver_flights(base: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed silver flights with distance band and departure time bucket.

    ``carry`` names extra base columns to keep at the end.
    """
    dep = F.col("CRS_DEP_TIME").try_cast("int")
    return base.select(
        "flight_id",
        parse_flight_date(F.col("FL_DATE")).alias("FL_DATE"),
        "AIRLINE_CODE", "FL_NUMBER",
        F.col("ORIGIN").alias("ORIGIN_AIRPORT_CODE"), F.col("DEST").alias("DEST_AIRPORT_CODE"),
        dep.alias("CRS_DEP_TIME"),
        "DEP_TIME", "CRS_ARR_TIME", "ARR_TIME", "DEP_DELAY", "ARR_DELAY", "DISTANCE",
        "CANCELLED", "DIVERTED",
        distance_band(F.col("DISTANCE")).alias("DISTANCE_BAND"),
        departure_time_bucket(dep).alias("DEPARTURE_TIME_BUCKET"),
        *carry,
    )


def silver_delays(base: DataFrame) -> DataFrame:
    """Delay causes per silver flight with total delay and dominant reason."""
    causes = [F.col(c) for c in CAUSE_FIELDS]
    return base.select(
        "flight_id", *CAUSE_FIELDS,
        total_delay(*causes).alias("TOTAL_DELAY"),
        dominant_delay_reason(*causes).alias("DOMINANT_DELAY_REASON"),
    )


def flights_with_delays(flights: DataFrame, delays: DataFrame) -> DataFrame:
    """Left outer match of silver flights with their delay rows on ``flight_id``.

    For two stored tables this is a shuffle join on the key; AQE turns it into
    a broadcast only when the delay side proves small at run time.
    """
    return flights.join(
        delays.select("flight_id", "TOTAL_DELAY", "DOMINANT_DELAY_REASON"), "flight_id", "left"
    )


def flights_with_delays_from_base(base: DataFrame) -> DataFrame:
    """The rows of ``flights_with_delays`` when both sides come from one base.

    Flights and delays are 1:1 projections of the same base, so the match is a
    projection too: no second scan and no shuffle join.
    """
    causes = [F.col(c) for c in CAUSE_FIELDS]
    enriched = base.withColumns(
        {
            "TOTAL_DELAY": total_delay(*causes),
            "DOMINANT_DELAY_REASON": dominant_delay_reason(*causes),
        }
    )
    return silver_flights(enriched, carry=("TOTAL_DELAY", "DOMINANT_DELAY_REASON"))
