"""Data quality: table health, NULL and cardinality profiles, integrity and business rules.

Profiles are single aggregations whose results are turned into rows with
``inline``, so a 32-column profile reads the table once instead of running
one job per column.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import normalize_city
from contrail.schemas import CAUSE_FIELDS


def _null_cells(columns: list[str]) -> Column:
    return sum((F.col(c).isNull().cast("long") for c in columns), F.lit(0).cast("long"))


def table_health(df: DataFrame, name: str) -> DataFrame:
    """Rows, NULL cells, columns, duplicate rows and a PASS/FAIL verdict (PASS when rows > 0).

    Duplicates need the distinct whole rows: one aggregation by all columns
    (partial on the map side) gives the copies of each row and its NULL cells.
    """
    cols = df.columns
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    totals = copies.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("ROWS"),
        F.coalesce(F.sum(_null_cells(cols) * F.col("_copies")), F.lit(0)).cast("long").alias("NULL_CELLS"),
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("long").alias("DUPLICATE_ROWS"),
    )
    return totals.select(
        F.lit(name).alias("TABLE_NAME"), "ROWS", "NULL_CELLS", F.lit(len(cols)).cast("long").alias("COLUMNS"),
        "DUPLICATE_ROWS", F.when(F.col("ROWS") > 0, "PASS").otherwise("FAIL").alias("STATUS"),
    )


def null_profile(df: DataFrame) -> DataFrame:
    """NULL count of every column, one row per column (NaN is not NULL)."""
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("long").alias("null_count"))
                     for c in df.columns])
    return counts.select(F.inline(rows))


def key_cardinality(df: DataFrame) -> DataFrame:
    """Exact distinct values per column; NULL counts as one value and NaN as one.

    Each row is spread into (column, value) pairs with one typed slot per
    column kind, de-duplicated (partial on the map side), then counted per
    column. This avoids Spark's expansion of many ``count(distinct)``
    aggregates into one copy of the data per column inside a single stage.
    """
    pairs = []
    for field in df.schema.fields:
        is_num = field.dataType.typeName() in ("double", "float", "integer", "long", "short", "byte", "decimal")
        pairs.append(
            F.struct(
                F.lit(field.name).alias("column_name"),
                (F.lit(None).cast("string") if is_num else F.col(f"`{field.name}`").cast("string")).alias("s"),
                (F.col(f"`{field.name}`").cast("double") if is_num else F.lit(None).cast("double")).alias("d"),
            )
        )
    spread = df.select(F.inline(F.array(*pairs)))
    return spread.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_values"))


def cause_coverage(delays: DataFrame) -> DataFrame:
    """Delay-fact rows and non-NULL values of each cause (NaN counts as a value)."""
    names = ("carrier_rows", "weather_rows", "nas_rows", "security_rows", "late_aircraft_rows")
    return delays.agg(
        F.count(F.lit(1)).alias("total_rows"),
        *[F.count(F.col(c)).alias(n) for c, n in zip(CAUSE_FIELDS, names)],
    )


def table_shapes(tables: dict[str, DataFrame]) -> DataFrame:
    """Row and column counts per named table."""
    parts = [
        df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows", F.lit(len(df.columns)).cast("long").alias("columns")
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _distinct_count(df: DataFrame, col: str) -> Column:
    return F.count_distinct(F.struct(F.col(col)))


def star_integrity(tables: dict[str, DataFrame]) -> DataFrame:
    """Key cardinalities across the star tables and orphan references (NULL = NULL).

    The flight fact is read once for all three references: its airline,
    origin and destination codes are counted per (reference, code) with a
    partial aggregation (a hot code costs one row per task), and those few
    rows are anti-joined with the dimension codes.
    """
    air, port = tables["airline_dim"], tables["airport_dim"]
    flights, delays = tables["flight_fact"], tables["delay_fact"]

    def one(df: DataFrame, value: Column) -> DataFrame:
        return df.agg(value.alias("v"))

    def repeated(df: DataFrame, key: str) -> DataFrame:
        return df.groupBy(key).count().agg(F.count_if(F.col("count") > 1).alias("v"))

    refs = flights.select(F.inline(F.array(
        F.struct(F.lit("flights_without_airline").alias("_check"), F.col("AIRLINE_CODE").alias("_code")),
        F.struct(F.lit("flights_without_origin").alias("_check"), F.col("ORIGIN_AIRPORT_CODE").alias("_code")),
        F.struct(F.lit("flights_without_dest").alias("_check"), F.col("DEST_AIRPORT_CODE").alias("_code")),
    ))).groupBy("_check", "_code").agg(F.count(F.lit(1)).alias("_n"))
    airline_codes = air.select(F.col("AIRLINE_CODE").alias("_k")).distinct()
    airport_codes = port.select(F.col("AIRPORT_CODE").alias("_k")).distinct()
    known = airline_codes.select(F.lit("flights_without_airline").alias("_kc"), "_k").unionByName(
        airport_codes.select(F.lit("flights_without_origin").alias("_kc"), "_k")).unionByName(
        airport_codes.select(F.lit("flights_without_dest").alias("_kc"), "_k"))
    missing = refs.join(known, (refs["_check"] == known["_kc"]) & refs["_code"].eqNullSafe(known["_k"]), "left_anti")
    kinds = refs.sparkSession.createDataFrame(
        [("flights_without_airline",), ("flights_without_origin",), ("flights_without_dest",)], "check string")
    orphan_counts = kinds.join(missing.groupBy("_check").agg(F.sum("_n").alias("v")),
                               kinds["check"] == F.col("_check"), "left").select(
        "check", F.coalesce(F.col("v"), F.lit(0)).alias("v"))
    fact_counts = flights.agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("flight_id").alias("ids"))
    delay_ids = delays.select("flight_id")
    lost = delay_ids.join(flights.select("flight_id"), "flight_id", "left_anti")

    checks = [
        ("airline_dim_rows", one(air, F.count(F.lit(1)))),
        ("airline_codes", one(air, _distinct_count(air, "AIRLINE_CODE"))),
        ("repeated_airline_codes", repeated(air, "AIRLINE_CODE")),
        ("airport_dim_rows", one(port, F.count(F.lit(1)))),
        ("airport_codes", one(port, _distinct_count(port, "AIRPORT_CODE"))),
        ("repeated_airport_codes", repeated(port, "AIRPORT_CODE")),
        ("flight_rows", fact_counts.select(F.col("rows").alias("v"))),
        ("distinct_flight_ids", fact_counts.select(F.col("ids").alias("v"))),
        ("delay_rows", one(delays, F.count(F.lit(1)))),
        ("delays_without_flight", one(lost, F.count(F.lit(1)))),
    ]
    out = orphan_counts.select("check", F.col("v").cast("long").alias("value"))
    for name, df in checks:
        out = out.unionByName(df.select(F.lit(name).alias("check"), F.col("v").cast("long").alias("value")))
    return out


def business_rule_checks(gold: dict[str, DataFrame], crew_days: DataFrame) -> DataFrame:
    """Violations of the business ranges per gold table; a NULL condition is no violation."""
    ex, al, ap = gold["executive_dashboard"], gold["airline_performance"], gold["airport_performance"]
    ro, cr = gold["route_performance"], gold["crew_intelligence"]
    c = F.col

    def count(df: DataFrame, cond: Column, name: str) -> DataFrame:
        return df.agg(F.count_if(F.coalesce(cond, F.lit(False))).cast("long").alias("violations")).select(
            F.lit(name).alias("rule"), "violations"
        )

    rules = [
        count(ex, (c("DELAY_PERCENTAGE") > 100) | (c("CANCELLATION_PERCENTAGE") > 100)
              | (c("DIVERSION_PERCENTAGE") > 100), "executive_over_100"),
        count(al, (c("ON_TIME_PERCENTAGE") > 100) | (c("DELAY_PERCENTAGE") > 100) | (c("TOTAL_FLIGHTS") <= 0),
              "airline_out_of_range"),
        count(ap, (c("TOTAL_TRAFFIC") <= 0) | (c("ARRIVAL_DEPARTURE_RATIO") < 0), "airport_out_of_range"),
        count(ro, (c("ROUTE_RELIABILITY_SCORE") < 0) | (c("ROUTE_RELIABILITY_SCORE") > 100)
              | (c("DELAY_PERCENTAGE") > 100), "route_out_of_range"),
        count(cr, (c("FATIGUE_SCORE") < 0) | (c("FATIGUE_SCORE") > 100) | (c("CREW_HEALTH_INDEX") < 0)
              | (c("CREW_HEALTH_INDEX") > 100) | (c("TOTAL_DUTY_HOURS") < 0), "crew_out_of_range"),
        count(crew_days, c("DUTY_WINDOW_MIN") < 0, "crew_negative_window"),
    ]
    out = rules[0]
    for r in rules[1:]:
        out = out.unionByName(r)
    return out


def gold_metadata(health: DataFrame) -> DataFrame:
    """One verdict per table from ``table_health`` rows: PASS when it has records."""
    return health.select(
        "TABLE_NAME", F.col("ROWS").alias("RECORDS"), "COLUMNS",
        F.when(F.col("ROWS") > 0, "PASS").otherwise("FAIL").alias("VALIDATION_STATUS"),
    )


def quality_scorecard(health: DataFrame, rules: DataFrame) -> DataFrame:
    """Technical, business, NULL and duplicate verdicts and 25 points per verdict passed."""
    h = health.agg(
        F.coalesce(F.bool_and(F.col("ROWS") > 0), F.lit(False)).alias("technical_pass"),
        F.coalesce(F.bool_and(F.col("NULL_CELLS") == 0), F.lit(True)).alias("null_pass"),
        F.coalesce(F.bool_and(F.col("DUPLICATE_ROWS") == 0), F.lit(True)).alias("duplicate_pass"),
    )
    b = rules.agg(F.coalesce(F.bool_and(F.col("violations") == 0), F.lit(True)).alias("business_pass"))
    both = h.crossJoin(b)
    verdicts = ["technical_pass", "business_pass", "null_pass", "duplicate_pass"]
    score = sum((F.col(v).cast("double") for v in verdicts), F.lit(0.0)) * F.lit(25.0)
    return both.select(*verdicts, score.alias("quality_score"))


def carrier_name_variants(landing: DataFrame) -> DataFrame:
    """Carrier codes landed under more than one (AIRLINE, AIRLINE_DOT) spelling, with rows per spelling.

    Such codes give several airline dimension rows; the marts use the smallest
    name, and this report shows what was merged.
    """
    spellings = landing.where(F.col("AIRLINE_CODE").isNotNull()).groupBy(
        "AIRLINE_CODE", "AIRLINE", "AIRLINE_DOT").agg(F.count(F.lit(1)).alias("rows"))
    per_code = Window.partitionBy("AIRLINE_CODE")
    counted = spellings.withColumn("spellings", F.count(F.lit(1)).over(per_code))
    return counted.where(F.col("spellings") > 1).select("AIRLINE_CODE", "AIRLINE", "AIRLINE_DOT", "rows", "spellings")


def airport_city_variants(landing: DataFrame) -> DataFrame:
    """Airport codes whose raw city text varies, with rows per raw spelling and its normalised form.

    Both ends of every flight count. Variants that differ only in case and
    outer spaces collapse in the airport dimension; others stay separate rows.
    """
    ends = F.array(
        F.struct(F.col("ORIGIN").alias("AIRPORT_CODE"), F.col("ORIGIN_CITY").alias("RAW_CITY")),
        F.struct(F.col("DEST").alias("AIRPORT_CODE"), F.col("DEST_CITY").alias("RAW_CITY")),
    )
    raw = landing.select(F.inline(ends)).where(F.col("AIRPORT_CODE").isNotNull()).groupBy(
        "AIRPORT_CODE", "RAW_CITY").agg(F.count(F.lit(1)).alias("rows"))
    per_code = Window.partitionBy("AIRPORT_CODE")
    counted = raw.withColumn("spellings", F.count(F.lit(1)).over(per_code))
    return counted.where(F.col("spellings") > 1).select(
        "AIRPORT_CODE", "RAW_CITY", normalize_city(F.col("RAW_CITY")).alias("CITY"), "rows", "spellings")
