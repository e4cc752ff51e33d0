"""Gold performance marts over silver flights.

Every mart is one aggregation (partial on the map side, final after one
shuffle on its grouping key) followed by projections. Ranks and running shares
are windows over an already aggregated table whose size is bounded by the
number of airports, routes or days, never by the number of flights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from contrail.functions import reliability_grade, round2
from contrail.schemas import CAUSE_FIELDS, DELAY_CAUSES
from contrail.settings import MART_RULES, MartRules

MEASURE_COLUMNS = (
    "TOTAL_FLIGHTS", "AVG_DEP_DELAY", "AVG_ARR_DELAY", "CANCELLATION_PERCENTAGE",
    "DIVERSION_PERCENTAGE", "DELAY_PERCENTAGE", "ON_TIME_PERCENTAGE",
)


def _flags(rules: MartRules = MART_RULES) -> dict[str, Column]:
    cancelled = F.coalesce(F.col("CANCELLED"), F.lit(0.0)) == 1
    diverted = (F.coalesce(F.col("DIVERTED"), F.lit(0.0)) == 1) & ~cancelled
    flown = ~cancelled & ~(F.coalesce(F.col("DIVERTED"), F.lit(0.0)) == 1)
    return {
        "cancelled": cancelled,
        "diverted": diverted,
        "delayed": flown & (F.col("ARR_DELAY") >= rules.late_arrival_from),
        "on_time": flown & (F.col("ARR_DELAY") < rules.late_arrival_from),
    }


def measure_aggregates(rules: MartRules = MART_RULES) -> list[Column]:
    """Partial-aggregation-friendly sums behind the common measures."""
    f = _flags(rules)
    return [
        F.count(F.lit(1)).alias("_n"),
        F.avg("DEP_DELAY").alias("_dep"),
        F.avg("ARR_DELAY").alias("_arr"),
        F.count_if(f["cancelled"]).alias("_canc"),
        F.count_if(f["diverted"]).alias("_div"),
        F.count_if(f["delayed"]).alias("_late"),
        F.count_if(f["on_time"]).alias("_ok"),
    ]


def percent(part: Column, whole: Column) -> Column:
    """100 * part / whole rounded to two places; NULL when whole is 0 or NULL."""
    return round2(F.when(whole > 0, F.lit(100.0) * part / whole))


def measure_columns() -> list[Column]:
    n = F.col("_n")
    return [
        n.alias("TOTAL_FLIGHTS"),
        round2(F.col("_dep")).alias("AVG_DEP_DELAY"),
        round2(F.col("_arr")).alias("AVG_ARR_DELAY"),
        percent(F.col("_canc"), n).alias("CANCELLATION_PERCENTAGE"),
        percent(F.col("_div"), n).alias("DIVERSION_PERCENTAGE"),
        percent(F.col("_late"), n).alias("DELAY_PERCENTAGE"),
        percent(F.col("_ok"), n).alias("ON_TIME_PERCENTAGE"),
    ]


def measures_by(flights: DataFrame, keys: list[str], rules: MartRules = MART_RULES) -> DataFrame:
    """The common measures per group of ``keys`` (NULL keys form their own groups)."""
    grouped = flights.groupBy(*keys).agg(*measure_aggregates(rules))
    return grouped.select(*keys, *measure_columns())


def executive_dashboard(flights: DataFrame, rules: MartRules = MART_RULES) -> DataFrame:
    """One-row network summary."""
    return flights.agg(*measure_aggregates(rules)).select(*measure_columns())


def airline_names(landing: DataFrame) -> DataFrame:
    """Smallest carrier name per code over the airline dimension rows (NULL code included)."""
    return landing.groupBy("AIRLINE_CODE").agg(F.min("AIRLINE").alias("AIRLINE"))


def airline_performance(flights: DataFrame, names: DataFrame, rules: MartRules = MART_RULES) -> DataFrame:
    """Common measures per airline with its name; a code with two spellings gives one row."""
    perf = measures_by(flights, ["AIRLINE_CODE"], rules)
    n = names.select(F.col("AIRLINE_CODE").alias("_code"), "AIRLINE")
    # Both sides hold one row per airline; AQE broadcasts the names once their size is known.
    joined = perf.join(n, perf["AIRLINE_CODE"].eqNullSafe(n["_code"]), "left")
    return joined.select("AIRLINE_CODE", "AIRLINE", *MEASURE_COLUMNS)


def dense_rank_desc(measure: str) -> Column:
    """Dense rank, 1 for the largest; NULL measures rank 0 (the repaired form).

    The window spans the whole aggregated table, which holds one row per
    airport or route.
    """
    rank = F.dense_rank().over(Window.orderBy(F.col(measure).desc_nulls_last()))
    return F.when(F.col(measure).isNull(), F.lit(0)).otherwise(rank).cast("int")


def airport_performance(flights: DataFrame, rules: MartRules = MART_RULES) -> DataFrame:
    """Traffic, departure performance, arrival ratio and three ranks per airport, one scan."""
    f = _flags(rules)
    ends = F.array(
        F.struct(F.col("ORIGIN_AIRPORT_CODE").alias("AIRPORT_CODE"), F.lit(True).alias("_is_dep")),
        F.struct(F.col("DEST_AIRPORT_CODE").alias("AIRPORT_CODE"), F.lit(False).alias("_is_dep")),
    )
    both = flights.select(
        F.inline(ends), "DEP_DELAY",
        f["cancelled"].alias("_c"), f["delayed"].alias("_l"),
    ).where(F.col("AIRPORT_CODE").isNotNull())
    dep = F.col("_is_dep")
    agg = both.groupBy("AIRPORT_CODE").agg(
        F.count_if(dep).alias("TOTAL_DEPARTURES"),
        F.count_if(~dep).alias("TOTAL_ARRIVALS"),
        F.avg(F.when(dep, F.col("DEP_DELAY"))).alias("_dep"),
        F.count_if(dep & F.col("_l")).alias("_late"),
        F.count_if(dep & F.col("_c")).alias("_canc"),
    )
    d = F.col("TOTAL_DEPARTURES")
    perf = agg.select(
        "AIRPORT_CODE", "TOTAL_DEPARTURES", "TOTAL_ARRIVALS",
        (F.col("TOTAL_DEPARTURES") + F.col("TOTAL_ARRIVALS")).alias("TOTAL_TRAFFIC"),
        round2(F.col("_dep")).alias("AVG_DEP_DELAY"),
        percent(F.col("_late"), d).alias("DELAY_PERCENTAGE"),
        percent(F.col("_canc"), d).alias("CANCELLATION_PERCENTAGE"),
        F.when(d == 0, F.lit(0.0)).otherwise(round2(F.col("TOTAL_ARRIVALS") / d)).alias("ARRIVAL_DEPARTURE_RATIO"),
    )
    return perf.select(
        "*",
        dense_rank_desc("TOTAL_TRAFFIC").alias("AIRPORT_TRAFFIC_RANK"),
        dense_rank_desc("AVG_DEP_DELAY").alias("AIRPORT_DELAY_RANK"),
        dense_rank_desc("CANCELLATION_PERCENTAGE").alias("AIRPORT_CANCELLATION_RANK"),
    )


def route_performance(flights: DataFrame, rules: MartRules = MART_RULES) -> DataFrame:
    """Per route: measures, net arrival variance, reliability score and grade, three ranks.

    NULL mean delays and variance are repaired to 0 after ranking, so the table
    is written once in its final form.
    """
    o, d = F.col("ORIGIN_AIRPORT_CODE"), F.col("DEST_AIRPORT_CODE")
    grouped = flights.where(o.isNotNull() & d.isNotNull()).groupBy(
        "ORIGIN_AIRPORT_CODE", "DEST_AIRPORT_CODE"
    ).agg(*measure_aggregates(rules))
    perf = grouped.select(
        F.concat_ws("-", o, d).alias("ROUTE_KEY"), "ORIGIN_AIRPORT_CODE", "DEST_AIRPORT_CODE",
        *measure_columns(),
        round2(F.col("_arr") - F.col("_dep")).alias("NET_ARRIVAL_VARIANCE_MINUTES"),
    )
    perf = perf.withColumns(
        {
            "ROUTE_RELIABILITY_SCORE": F.col("ON_TIME_PERCENTAGE"),
            "ROUTE_RELIABILITY_GRADE": reliability_grade(F.col("ON_TIME_PERCENTAGE"), rules),
        }
    )
    ranked = perf.select(
        "*",
        dense_rank_desc("TOTAL_FLIGHTS").alias("ROUTE_TRAFFIC_RANK"),
        dense_rank_desc("AVG_DEP_DELAY").alias("ROUTE_DELAY_RANK"),
        dense_rank_desc("CANCELLATION_PERCENTAGE").alias("ROUTE_CANCELLATION_RANK"),
    )
    return repair_route_metrics(ranked).select(
        "ROUTE_KEY", "ORIGIN_AIRPORT_CODE", "DEST_AIRPORT_CODE", *MEASURE_COLUMNS,
        "NET_ARRIVAL_VARIANCE_MINUTES", "ROUTE_RELIABILITY_SCORE", "ROUTE_RELIABILITY_GRADE",
        "ROUTE_TRAFFIC_RANK", "ROUTE_DELAY_RANK", "ROUTE_CANCELLATION_RANK",
    )


def repair_airport_ranks(df: DataFrame) -> DataFrame:
    """NULL airport ranks become 0."""
    cols = ("AIRPORT_TRAFFIC_RANK", "AIRPORT_DELAY_RANK", "AIRPORT_CANCELLATION_RANK")
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0)) for c in cols})


def repair_route_metrics(df: DataFrame) -> DataFrame:
    """NULL mean delays, variance and route ranks become 0."""
    doubles = ("AVG_DEP_DELAY", "AVG_ARR_DELAY", "NET_ARRIVAL_VARIANCE_MINUTES")
    ints = ("ROUTE_TRAFFIC_RANK", "ROUTE_DELAY_RANK", "ROUTE_CANCELLATION_RANK")
    repairs = {c: F.coalesce(F.col(c), F.lit(0.0)) for c in doubles}
    repairs.update({c: F.coalesce(F.col(c), F.lit(0)) for c in ints})
    return df.withColumns(repairs)


def distance_band_performance(flights: DataFrame, rules: MartRules = MART_RULES) -> DataFrame:
    return measures_by(flights, ["DISTANCE_BAND"], rules)


def time_bucket_performance(flights: DataFrame, rules: MartRules = MART_RULES) -> DataFrame:
    return measures_by(flights, ["DEPARTURE_TIME_BUCKET"], rules)


def monthly_performance(flights: DataFrame, rules: MartRules = MART_RULES) -> DataFrame:
    keyed = flights.withColumns({"YEAR": F.year("FL_DATE"), "MONTH": F.month("FL_DATE")})
    return measures_by(keyed, ["YEAR", "MONTH"], rules)


def delay_cause_performance(delays: DataFrame) -> DataFrame:
    """Per cause: flights affected, total and mean minutes, share of all cause minutes.

    One global aggregate of ten sums (partial per task), then five rows.
    """
    sums = []
    for name, col in zip(DELAY_CAUSES, CAUSE_FIELDS):
        positive = F.col(col) > 0
        sums += [F.count_if(positive).alias(f"n_{name}"),
                 F.coalesce(F.sum(F.when(positive, F.col(col))), F.lit(0.0)).alias(f"t_{name}")]
    totals = delays.agg(*sums)
    all_minutes = sum((F.col(f"t_{n}") for n in DELAY_CAUSES), F.lit(0.0))
    rows = F.array(*[
        F.struct(F.lit(n).alias("DELAY_CAUSE"), F.col(f"n_{n}").alias("FLIGHTS_AFFECTED"),
                 F.col(f"t_{n}").alias("TOTAL_DELAY_MINUTES"))
        for n in DELAY_CAUSES
    ])
    per_cause = totals.select(F.inline(rows), all_minutes.alias("_all"))
    return per_cause.select(
        "DELAY_CAUSE", "FLIGHTS_AFFECTED", "TOTAL_DELAY_MINUTES",
        round2(F.when(F.col("FLIGHTS_AFFECTED") > 0, F.col("TOTAL_DELAY_MINUTES") / F.col("FLIGHTS_AFFECTED")))
        .alias("AVG_DELAY_MINUTES"),
        round2(F.when(F.col("_all") > 0, F.lit(100.0) * F.col("TOTAL_DELAY_MINUTES") / F.col("_all")))
        .alias("DELAY_SHARE_PERCENTAGE"),
    )


def reliability_grade_counts(routes: DataFrame) -> DataFrame:
    return routes.groupBy("ROUTE_RELIABILITY_GRADE").agg(F.count(F.lit(1)).alias("routes"))


def unreliable_routes(routes: DataFrame) -> DataFrame:
    """Routes whose reliability score lies outside 0..100 (NULL scores are not listed)."""
    s = F.col("ROUTE_RELIABILITY_SCORE")
    return routes.where((s < 0) | (s > 100)).select("ROUTE_KEY", "ROUTE_RELIABILITY_SCORE", "ROUTE_RELIABILITY_GRADE")


def hub_concentration(airports: DataFrame) -> DataFrame:
    """Each airport's share of all traffic and the cumulative share, busiest first."""
    total = airports.agg(F.sum("TOTAL_TRAFFIC").alias("_all"))
    w = Window.orderBy(F.col("TOTAL_TRAFFIC").desc(), F.col("AIRPORT_CODE").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    joined = airports.select("AIRPORT_CODE", "TOTAL_TRAFFIC").crossJoin(F.broadcast(total))
    return joined.select(
        "AIRPORT_CODE", "TOTAL_TRAFFIC",
        percent(F.col("TOTAL_TRAFFIC"), F.col("_all")).alias("traffic_share_pct"),
        percent(F.sum("TOTAL_TRAFFIC").over(w), F.col("_all")).alias("cumulative_share_pct"),
    )


def daily_operations_trend(flights: DataFrame, rules: MartRules = MART_RULES) -> DataFrame:
    """Per day: flights, cancellations, on-time share and its trailing seven-day value."""
    f = _flags(rules)
    daily = flights.where(F.col("FL_DATE").isNotNull()).groupBy("FL_DATE").agg(
        F.count(F.lit(1)).alias("flights"),
        F.count_if(f["cancelled"]).alias("cancelled"),
        F.count_if(f["on_time"]).alias("on_time"),
    )
    day_no = F.unix_date("FL_DATE")
    w = Window.orderBy(day_no).rangeBetween(-6, 0)
    return daily.select(
        "FL_DATE", "flights", "cancelled", "on_time",
        percent(F.col("on_time"), F.col("flights")).alias("on_time_pct"),
        percent(F.sum("on_time").over(w), F.sum("flights").over(w)).alias("on_time_pct_7d"),
    )


def cancellation_breakdown(base: DataFrame) -> DataFrame:
    """Cancelled flights per airline and reason with their share of the airline's flights.

    ``base`` is the deduplicated, NaN-free landed frame (``silver_base``). One
    aggregation gives both the cancelled count and the airline's flights.
    """
    cancelled = F.col("CANCELLED") == 1
    agg = base.groupBy("AIRLINE_CODE", "CANCELLATION_CODE").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if(cancelled).alias("cancelled")
    )
    per_airline = Window.partitionBy("AIRLINE_CODE")
    return agg.select(
        "AIRLINE_CODE", "CANCELLATION_CODE", "cancelled",
        percent(F.col("cancelled"), F.sum("_n").over(per_airline)).alias("share_pct"),
    ).where(F.col("cancelled") > 0)


def approx_route_count(flights: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct routes per airline (HyperLogLog++), exact flight count."""
    o, d = F.col("ORIGIN_AIRPORT_CODE"), F.col("DEST_AIRPORT_CODE")
    route = F.when(o.isNotNull() & d.isNotNull(), F.struct(o, d))
    return flights.groupBy("AIRLINE_CODE").agg(
        F.count(F.lit(1)).alias("flights"),
        F.approx_count_distinct(route, rsd).alias("routes"),
    )


def arrival_delay_quantiles(flights: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of arrival delay per airline."""
    q = F.percentile_approx("ARR_DELAY", [0.5, 0.9, 0.99], accuracy)
    agg = flights.where(F.col("ARR_DELAY").isNotNull()).groupBy("AIRLINE_CODE").agg(
        F.count(F.lit(1)).alias("n"), q.alias("_q")
    )
    return agg.select("AIRLINE_CODE", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                      F.col("_q")[2].alias("p99"))


def airline_network_rollup(flights: DataFrame) -> DataFrame:
    """Flights and mean arrival delay per (airline, origin), per airline and overall."""
    agg = flights.rollup("AIRLINE_CODE", "ORIGIN_AIRPORT_CODE").agg(
        F.count(F.lit(1)).alias("flights"), F.avg("ARR_DELAY").alias("avg_arr_delay"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "pair").when(F.col("_g") == 1, "airline").otherwise("total")
    return agg.select(level.alias("level"), "AIRLINE_CODE", "ORIGIN_AIRPORT_CODE", "flights", "avg_arr_delay")


def taxi_time_by_airport(base: DataFrame) -> DataFrame:
    """Mean taxi-out per departure airport and taxi-in per arrival airport, in one scan.

    ``base`` is the deduplicated, NaN-free landed frame (``silver_base``), which
    keeps the taxi columns. Means are over known values, rounded to two places.
    """
    ends = F.array(
        F.struct(F.col("ORIGIN").alias("AIRPORT_CODE"), F.lit(True).alias("_dep"),
                 F.col("TAXI_OUT").alias("_taxi")),
        F.struct(F.col("DEST").alias("AIRPORT_CODE"), F.lit(False).alias("_dep"),
                 F.col("TAXI_IN").alias("_taxi")),
    )
    both = base.select(F.inline(ends)).where(F.col("AIRPORT_CODE").isNotNull())
    dep = F.col("_dep")
    agg = both.groupBy("AIRPORT_CODE").agg(
        F.count_if(dep).alias("departures"),
        F.avg(F.when(dep, F.col("_taxi"))).alias("_out"),
        F.count_if(~dep).alias("arrivals"),
        F.avg(F.when(~dep, F.col("_taxi"))).alias("_in"),
    )
    return agg.select("AIRPORT_CODE", "departures", round2(F.col("_out")).alias("avg_taxi_out_min"),
                      "arrivals", round2(F.col("_in")).alias("avg_taxi_in_min"))


def departure_delay_by_hour(flights: DataFrame, rules: MartRules = MART_RULES) -> DataFrame:
    """Common measures per airline and scheduled departure hour (0–23), to show when delay builds up.

    The hour is ``floor(CRS_DEP_TIME / 100) mod 24``; a NULL schedule is its own hour (NULL).
    """
    hour = F.pmod(F.floor(F.col("CRS_DEP_TIME") / F.lit(100)), F.lit(24)).cast("int")
    return measures_by(flights.withColumn("DEP_HOUR", hour), ["AIRLINE_CODE", "DEP_HOUR"], rules)
