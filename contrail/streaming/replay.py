"""Send older years, kept as CSV, through the topic into the landing format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.functions import nan_to_null, parse_decimal_text
from contrail.operators.star import airport_dim
from contrail.schemas import FLIGHT_FIELDS, FLIGHT_NUMERIC_FIELDS
from contrail.sources.files import read_flight_csv
from contrail.streaming.ingest import TopicSource, ingest_frame, land_stream, read_message_stream, run_to_end
from contrail.streaming.publish import pack_messages, publish_messages

# Fields that the yearly extract calls otherwise.
YEARLY_NAMES = {
    "OP_CARRIER": "AIRLINE_CODE",
    "OP_CARRIER_FL_NUM": "FL_NUMBER",
    "ACTUAL_ELAPSED_TIME": "ELAPSED_TIME",
    "CARRIER_DELAY": "DELAY_DUE_CARRIER",
    "WEATHER_DELAY": "DELAY_DUE_WEATHER",
    "NAS_DELAY": "DELAY_DUE_NAS",
    "SECURITY_DELAY": "DELAY_DUE_SECURITY",
    "LATE_AIRCRAFT_DELAY": "DELAY_DUE_LATE_AIRCRAFT",
}


def as_landed(lines: DataFrame, landed: DataFrame) -> DataFrame:
    """Lines of the yearly extract, one flight each, in the 32 columns of ``landed``.

    Carrier names and cities come from ``landed``, the smallest value of each
    code; a code that it lacks gives NULL. Empty text is NULL, and so is text
    that should be a number and isn't.
    """
    flights = lines.select([F.nullif(F.col(f"`{c}`"), F.lit("")).alias(YEARLY_NAMES.get(c, c)) for c in lines.columns])
    flights = flights.withColumns({c: parse_decimal_text(F.col(c)) for c in FLIGHT_NUMERIC_FIELDS if c in flights.columns})
    carriers = landed.groupBy("AIRLINE_CODE").agg(
        F.min("AIRLINE").alias("AIRLINE"), F.min("AIRLINE_DOT").alias("AIRLINE_DOT"),
        F.min(nan_to_null(F.col("DOT_CODE"))).alias("DOT_CODE"))
    cities = airport_dim(landed).groupBy("AIRPORT_CODE").agg(F.min("CITY").alias("CITY"))
    named = flights.join(carriers, "AIRLINE_CODE", "left")
    for end in ("ORIGIN", "DEST"):
        named = named.join(cities.select(F.col("AIRPORT_CODE").alias(end), F.col("CITY").alias(f"{end}_CITY")), end, "left")
    return named.select(*FLIGHT_FIELDS)


def replay_history(spark: SparkSession, csv: str, landed: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Publish the flights of a yearly CSV as messages and land them as a stream, all below the new ``folder``.

    Returns the landed flights and one row with the lines read, flights
    published and flights landed.
    """
    lines = read_flight_csv(spark, csv)
    sent = publish_messages(pack_messages(as_landed(lines, landed)), f"{folder}/topic")
    messages = read_message_stream(spark, TopicSource(f"{folder}/topic"))
    run_to_end(land_stream(ingest_frame(messages), f"{folder}/landing", f"{folder}/checkpoint"))
    flights = spark.read.parquet(f"{folder}/landing")
    counts = [(lines.count(), sent.first()["rows_sent"], flights.count())]
    return flights, spark.createDataFrame(counts, "lines_read long, flights_published long, flights_landed long")
