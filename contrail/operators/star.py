"""Star schema: airline and airport dimensions, flight and delay facts.

``with_flight_id`` keys the landed rows. Keys depend on how a scan is split, so
tables that must agree on them are derived from keyed rows written once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import normalize_city
from contrail.schemas import CAUSE_FIELDS

AIRLINE_DIM_COLUMNS = ("AIRLINE", "AIRLINE_DOT", "AIRLINE_CODE", "DOT_CODE")


def with_flight_id(landing: DataFrame, name: str = "flight_id") -> DataFrame:
    """Add a unique long key to every landed row, duplicates included.

    The key is the scan partition and the row's position inside it, so a
    retried task reproduces it. Another number of cores or another split size
    gives other keys: write the keyed rows before deriving several tables.
    """
    return landing.withColumn(name, F.monotonically_increasing_id())


def airline_dim(landing: DataFrame) -> DataFrame:
    """Distinct carrier attribute tuples exactly as landed; NULL is a value."""
    return landing.select(*AIRLINE_DIM_COLUMNS).distinct()


def endpoint_airports(landing: DataFrame, side: str = "origin") -> DataFrame:
    """Distinct (code, city) pairs of one end of the flights, unchanged."""
    code, city = ("ORIGIN", "ORIGIN_CITY") if side == "origin" else ("DEST", "DEST_CITY")
    return landing.select(F.col(code).alias("AIRPORT_CODE"), F.col(city).alias("CITY")).distinct()


def airport_dim(landing: DataFrame) -> DataFrame:
    """Distinct airports of both ends with normalised city names, in one scan."""
    ends = F.array(
        F.struct(F.col("ORIGIN").alias("AIRPORT_CODE"), normalize_city(F.col("ORIGIN_CITY")).alias("CITY")),
        F.struct(F.col("DEST").alias("AIRPORT_CODE"), normalize_city(F.col("DEST_CITY")).alias("CITY")),
    )
    return landing.select(F.inline(ends)).distinct()


def flight_fact(keyed: DataFrame) -> DataFrame:
    """The 15-column flight fact; ORIGIN and DEST become *_AIRPORT_CODE."""
    return keyed.select(
        "flight_id", "FL_DATE", "AIRLINE_CODE", "FL_NUMBER",
        F.col("ORIGIN").alias("ORIGIN_AIRPORT_CODE"), F.col("DEST").alias("DEST_AIRPORT_CODE"),
        "CRS_DEP_TIME", "DEP_TIME", "CRS_ARR_TIME", "ARR_TIME",
        "DEP_DELAY", "ARR_DELAY", "DISTANCE", "CANCELLED", "DIVERTED",
    )


def delay_fact(keyed: DataFrame) -> DataFrame:
    """The key and the five delay causes of every landed row; all-NULL rows kept."""
    return keyed.select("flight_id", *CAUSE_FIELDS)


def star_tables(landing: DataFrame) -> dict[str, DataFrame]:
    """The four star tables of a landed flight frame, which may carry its ``flight_id`` already."""
    keyed = landing if "flight_id" in landing.columns else with_flight_id(landing)
    return {
        "airline_dim": airline_dim(landing),
        "airport_dim": airport_dim(landing),
        "flight_fact": flight_fact(keyed),
        "delay_fact": delay_fact(keyed),
    }
