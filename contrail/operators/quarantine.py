"""Screen landed flights: sound rows go on, the others are set aside with their reasons."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contrail.functions import nan_to_null, parse_flight_date
from contrail.schemas import FLIGHT_FIELDS
from contrail.settings import DELAY_RULES, DelayRules


def screened(landing: DataFrame, rules: DelayRules = DELAY_RULES) -> DataFrame:
    """Every landed row with ``reasons``: what is wrong with it, in a fixed order, joined by commas; empty if nothing.

    Equal rows are counted before the shuffle; all but one of them are REPEATED.
    """
    delay = nan_to_null(F.col("DEP_DELAY"))
    faults = {
        "BAD_DATE": parse_flight_date(F.col("FL_DATE")).isNull(), "NO_AIRLINE": F.col("AIRLINE_CODE").isNull(), "NO_ORIGIN": F.col("ORIGIN").isNull(),
        "NO_DEST": F.col("DEST").isNull(), "BAD_DELAY": ~delay.between(rules.min_dep_delay, rules.max_dep_delay), "REPEATED": F.col("copy") > 0,
    }
    copies = landing.groupBy(*FLIGHT_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    rows = copies.select(*FLIGHT_FIELDS, F.explode(F.sequence(F.lit(0).cast("long"), F.col("_n") - 1)).alias("copy"))
    return rows.select(*FLIGHT_FIELDS, F.concat_ws(",", *[F.when(bad, name) for name, bad in faults.items()]).alias("reasons"))


def quarantine(landing: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Write the sound rows and those set aside as two tables below ``folder``, and read them back.

    Each run writes a new version. Raises ValueError if the two don't add up to the landed rows.
    """
    spark, version = landing.sparkSession, f"{folder}/{uuid.uuid4().hex}"
    split = F.when(F.col("reasons") == "", "sound").otherwise("aside")
    rows = screened(landing).withColumn("verdict", split)
    rows.write.partitionBy("verdict").parquet(version)
    written = spark.read.schema(rows.schema).parquet(version)
    sound, aside = written.where("verdict = 'sound'").select(*FLIGHT_FIELDS), written.where("verdict = 'aside'").select(*FLIGHT_FIELDS, "reasons")
    if sound.count() + aside.count() != landing.count():
        raise ValueError(f"rows were lost or doubled between the landing table and {version}")
    return sound, aside
