"""One entry point per report: ``job(spark, data_dir) -> DataFrame``.

``data_dir`` holds the input tables as ``<name>.parquet``: flight_landing,
flight_messages, producer_sends and yearly_flights. Jobs that publish tables or
land streams write under the dataset's ``Warehouse`` (see ``contrail.session``)
and return what they wrote, read back.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.operators import (
    airborne, clock_offsets, connections, crew, delay_sketches, marts, propagation, quality, quarantine, reconcile, risk,
    rotations, route_change, silver, star, turns, upsert, yearly,
)
from contrail.plans import layers
from contrail.plans.inputs import Inputs
from contrail.sources.catalog import publish_table, store_once
from contrail.sources.compaction import compact_landing
from contrail.sources.files import files_version, table_pattern
from contrail.streaming import audit, board, daily, decode, flows, gaps, ingest, publish
from contrail.streaming.batch_log import BatchLog

# ---------------------------------------------------------------- streaming ingest


# Stream folders carry a layout version: a checkpoint only resumes a query of the same shape.
STREAM_LAYOUT = "v1"


def _stream_paths(inp: Inputs, name: str) -> tuple[str, str]:
    """Folders of a stream over the recorded topic. A topic file that was replaced starts new ones."""
    base = ("streams", STREAM_LAYOUT, files_version(inp.spark, inp.path("flight_messages")), name)
    return inp.warehouse.path(*base, "data"), inp.warehouse.path(*base, "checkpoint")


def _topic(inp: Inputs) -> ingest.TopicSource:
    """The recorded topic: ``flight_messages.parquet`` inside the input folder, a file or a folder, read as a file stream."""
    return ingest.TopicSource(table_pattern(inp.data_dir, "flight_messages"))


def landing_log(inp: Inputs) -> str:
    """Folder that records the batches of the landing stream."""
    return f"{_stream_paths(inp, 'landing')[0].removesuffix('/data')}/batches"


def stream_flight_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the topic's flights as Parquet (available messages, then stop); the landed rows.

    Rows and seconds of every batch are recorded next to the landing folder
    (``landing_log``) as it ends.
    """
    inp = Inputs(spark, data_dir)
    data, chk = _stream_paths(inp, "landing")
    name = f"landing_{uuid.uuid4().hex}"
    flights = ingest.ingest_frame(ingest.read_message_stream(spark, _topic(inp)))
    with BatchLog(spark, landing_log(inp), name) as log:
        log.follow(ingest.land_stream(flights, data, chk, name=name)).awaitTermination()
    return spark.read.parquet(data)


def ingest_batch_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and seconds per micro-batch of a fresh ingest run over the whole topic.

    The run decodes everything into the no-op sink, so it measures the ingest
    path without landing a second copy; its checkpoint is its own.
    """
    inp = Inputs(spark, data_dir)
    _, chk = _stream_paths(inp, f"metrics_run_{uuid.uuid4().hex[:12]}")
    flights = ingest.ingest_frame(ingest.read_message_stream(spark, _topic(inp)))
    q = flights.writeStream.format("noop").option("checkpointLocation", chk).trigger(availableNow=True).start()
    return ingest.ingest_metrics(spark, ingest.run_to_end(q))


def ingest_rejected_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.rejected_messages(Inputs(spark, data_dir).messages)


def ingest_run_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode.ingest_totals(Inputs(spark, data_dir).messages)


def stream_resent_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    data, chk = _stream_paths(inp, "dedup")
    stream = ingest.read_message_stream(spark, _topic(inp))
    ingest.run_to_end(flows.append_stream(flows.deduplicated_flights(stream), data, chk))
    return spark.read.parquet(data)


def stream_hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    data, chk = _stream_paths(inp, "hourly_flow")
    stream = ingest.read_message_stream(spark, _topic(inp))
    ingest.run_to_end(flows.snapshot_stream(flows.hourly_flow(stream), data, chk))
    return spark.read.parquet(data)


def stream_origin_running_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    data, chk = _stream_paths(inp, "origin_delay")
    stream = ingest.read_message_stream(spark, _topic(inp))
    ingest.run_to_end(flows.snapshot_stream(flows.origin_running_delay(stream), data, chk))
    return spark.read.parquet(data)


def stream_late_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    data, chk = _stream_paths(inp, "late_flights")
    stream = ingest.read_message_stream(spark, _topic(inp))
    ingest.run_to_end(flows.append_stream(flows.late_flights(stream), data, chk))
    return spark.read.parquet(data)


def stream_latest_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest version of each streamed flight, kept on a live board until the flight is closed."""
    inp = Inputs(spark, data_dir)
    folder = _stream_paths(inp, "flight_board")[0]
    ingest.run_to_end(board.keep_board(board.flight_versions(ingest.read_message_stream(spark, _topic(inp))), folder))
    return board.read_board(spark, folder)


def stream_delay_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of late departures per origin, over the flights that de-duplication lands as a stream."""
    inp = Inputs(spark, data_dir)
    stream_resent_dedup(spark, data_dir)
    flights = spark.readStream.schema(flows.BURST_COLUMNS).parquet(_stream_paths(inp, "dedup")[0])
    data, chk = _stream_paths(inp, "delay_bursts")
    ingest.run_to_end(flows.snapshot_stream(flows.delay_bursts(flights), data, chk))
    return spark.read.parquet(data)


def stream_send_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sends whose message hasn't reached the topic within ten minutes, found while both logs stream in.

    The recorded logs are complete, so both are ended once they are read, and the last sends are judged too.
    """
    inp = Inputs(spark, data_dir)
    version = files_version(spark, inp.path("flight_messages"), inp.path("producer_sends"))
    folder = inp.warehouse.path("streams", STREAM_LAYOUT, version, "send_gaps")

    def log(table: DataFrame, name: str, time: str) -> DataFrame:
        end = store_once(gaps.closing(spark, table, time), f"{folder}/ends/{name}").inputFiles()[0].rsplit("/", 1)[0]
        recorded = spark.readStream.schema(table.schema).parquet(table_pattern(inp.data_dir, name))
        return recorded.unionByName(spark.readStream.schema(table.schema).parquet(end))

    missing = gaps.undelivered_sends(log(inp.sends, "producer_sends", "sent_at"), log(inp.messages, "flight_messages", "timestamp"))
    ingest.run_to_end(flows.append_stream(missing, f"{folder}/data", f"{folder}/checkpoint"))
    return spark.read.schema(missing.schema).parquet(f"{folder}/data")


def ingest_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field, how often streamed flights lack it, hold null or hold the wrong type."""
    return audit.field_audit(Inputs(spark, data_dir).messages)


def daily_refresh_from_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily airline figures of the landed history, renewed for the days that the topic's flights touch."""
    inp = Inputs(spark, data_dir)
    version = files_version(spark, inp.path("flight_landing"), inp.path("flight_messages"))
    folder = inp.warehouse.path("daily_figures", version)
    flights = decode.decoded_flights(ingest.read_message_stream(spark, _topic(inp)))
    ingest.run_to_end(daily.refresh_daily_figures(inp.landing, flights, folder))
    return daily.read_daily_figures(spark, folder)


def landing_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the landed flights into few files per month; rows and files of each."""
    inp = Inputs(spark, data_dir)
    return compact_landing(spark, inp.path("flight_landing"), inp.warehouse.path("compacted_landing"))


def landing_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed rows that are set aside before they reach the star schema, with their reasons; sound ones get a table of their own."""
    inp = Inputs(spark, data_dir)
    _, aside = quarantine.quarantine(inp.landing, inp.warehouse.path("screened_landing"))
    return aside.select("FL_DATE", "AIRLINE_CODE", "FL_NUMBER", "ORIGIN", "DEST", "CRS_DEP_TIME", "DEP_DELAY", "reasons")


def message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the landed flights into messages, write them to the outbox folder, return them."""
    inp = Inputs(spark, data_dir)
    target = inp.warehouse.path("outbox", "flight_records")
    report = publish.publish_messages(publish.pack_messages(inp.landing), target)
    report.collect()
    return spark.read.parquet(target)


def send_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return reconcile.send_reconciliation(inp.sends, inp.messages)


def landed_stream_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flight records that the topic and the landing table don't hold equally often."""
    inp = Inputs(spark, data_dir)
    return reconcile.copies_difference(inp.landing, decode.decoded_flights(inp.messages))


def run_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    tables = star.star_tables(inp.landing)
    count = lambda df: df.agg(F.count(F.lit(1)).alias("flights"))
    counts = {
        "published": inp.sends.where(F.col("status") == "SUCCESS").agg(
            F.sum("rows_sent").alias("flights")),
        "consumed": decode.ingest_totals(inp.messages).select("flights"),
        "landed": count(inp.landing),
        "flight_fact": count(tables["flight_fact"]),
        "delay_fact": count(tables["delay_fact"]),
    }
    return reconcile.run_reconciliation(spark, counts)


def flight_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed flights into the landed history by natural key; returns the merged table.

    The history table is partitioned by flight month, so a merge rewrites only
    the months the streamed flights touch.
    """
    inp = Inputs(spark, data_dir)
    updates = decode.flatten_messages(
        decode.decode_messages(inp.messages), keep=("timestamp", "partition", "offset"), with_position=True
    )
    target = inp.warehouse.table_path("silver", "flight_history")
    return upsert.merge_into(spark, target, inp.landing, updates)


# ---------------------------------------------------------------- star and layers


def star_schema_build(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return layers.build_star(spark, inp.landing, inp.warehouse)


def airline_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.airline_dim(Inputs(spark, data_dir).landing)


def airport_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.airport_dim(Inputs(spark, data_dir).landing)


def origin_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.endpoint_airports(Inputs(spark, data_dir).landing, "origin")


def flight_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.star_tables(Inputs(spark, data_dir).landing)["flight_fact"]


def delay_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return star.star_tables(Inputs(spark, data_dir).landing)["delay_fact"]


def bronze_layer_load(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    layers.build_star(spark, inp.landing, inp.warehouse)
    return layers.load_bronze(spark, inp.warehouse)


def silver_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return publish_table(spark, inp.flights, inp.warehouse, "silver", "flight_fact")


def silver_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return publish_table(spark, inp.delays, inp.warehouse, "silver", "delay_fact")


def flights_with_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).flights_with_delays


def star_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.star_integrity(star.star_tables(Inputs(spark, data_dir).landing))


def gold_layer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    layers.build_silver(spark, inp.landing, inp.warehouse, inp.base)
    return layers.build_gold(spark, inp.warehouse, inp.landing)


def gold_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    layers.build_silver(spark, inp.landing, inp.warehouse, inp.base)
    layers.build_gold(spark, inp.warehouse, inp.landing)
    return layers.validate_gold(spark, inp.warehouse)


def quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    layers.build_silver(spark, inp.landing, inp.warehouse, inp.base)
    layers.build_gold(spark, inp.warehouse, inp.landing)
    wh = inp.warehouse
    health = layers.gold_health(spark, wh)
    rules = quality.business_rule_checks(
        layers.gold_tables(spark, wh), layers.read_layer_table(spark, wh, "gold", "crew_day_summary")
    )
    return quality.quality_scorecard(health, rules)


def business_rule_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    gold = {
        "executive_dashboard": marts.executive_dashboard(inp.flights),
        "airline_performance": marts.airline_performance(inp.flights, marts.airline_names(inp.landing)),
        "airport_performance": marts.airport_performance(inp.flights),
        "route_performance": marts.route_performance(inp.flights),
        "crew_intelligence": inp.crew_intelligence,
    }
    return quality.business_rule_checks(gold, inp.crew_days)


def layer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    wh = inp.warehouse
    layers.build_star(spark, inp.landing, wh)
    layers.load_bronze(spark, wh)
    layers.build_silver(spark, inp.landing, wh, inp.base)
    layers.build_gold(spark, wh, inp.landing)
    return layers.export_layers(spark, wh)


def full_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land available messages, then build star, bronze, silver and gold, validate and export."""
    inp = Inputs(spark, data_dir)
    wh = inp.warehouse
    stream_flight_ingest(spark, data_dir)
    layers.build_star(spark, inp.landing, wh)
    layers.load_bronze(spark, wh)
    layers.build_silver(spark, inp.landing, wh, inp.base)
    layers.build_gold(spark, wh, inp.landing)
    layers.validate_gold(spark, wh)
    return layers.export_layers(spark, wh)


# ---------------------------------------------------------------- schedule, places and clocks


def aircraft_turn_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each scheduled arrival with the departure that its aircraft can fly next from that airport."""
    return turns.aircraft_turn_links(silver.silver_flights(Inputs(spark, data_dir).base, carry=("CRS_ELAPSED_TIME",)))


def airport_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each airport's clock is ahead of the others, derived from the schedule."""
    return clock_offsets.airport_clock_offsets(silver.silver_flights(Inputs(spark, data_dir).base, carry=("CRS_ELAPSED_TIME",)))


def airborne_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most flights each airline has in the air at once on each day."""
    flights = silver.silver_flights(Inputs(spark, data_dir).base, carry=("CRS_ELAPSED_TIME", "TAXI_OUT", "AIR_TIME"))
    return airborne.airborne_peaks(flights, clock_offsets.airport_clock_offsets(flights))


def missed_connections(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each one-stop connection of an airline breaks because of delays and cancellations."""
    return connections.missed_connections(silver.silver_flights(Inputs(spark, data_dir).base, carry=("CRS_ELAPSED_TIME",)))


def daily_delay_sketches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delay percentiles per airline and month, answered from daily summaries that are stored once."""
    inp = Inputs(spark, data_dir)
    folder = inp.warehouse.path("delay_sketches", files_version(spark, inp.path("flight_landing")))
    return delay_sketches.period_delays(store_once(delay_sketches.daily_delay_sketches(inp.flights), folder))


# ---------------------------------------------------------------- rotations and crew


def leg_duty_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).legs.select(*rotations.LEG_ESTIMATE_COLUMNS)


def flight_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    return rotations.flight_sequence(Inputs(spark, data_dir).flights)


def fixed_block_aircraft(spark: SparkSession, data_dir: str) -> DataFrame:
    return rotations.assign_fixed_blocks(rotations.flight_sequence(Inputs(spark, data_dir).flights))


def aircraft_rotation_first_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).assigned(rotations.FIRST_FIT).select(
        "FL_DATE", "AIRLINE_CODE", "FL_NUMBER", "ORIGIN_AIRPORT_CODE", "DEST_AIRPORT_CODE", "CRS_DEP_MINUTES",
        "CRS_ARR_MINUTES", "ESTIMATED_DUTY_TIME_MIN", "TOTAL_DELAY", "AIRCRAFT_ID", "CREW_ID",
        "FLIGHT_LEG_NUMBER", "AIRCRAFT_UTILIZATION_MIN",
    )


def aircraft_rotation_best_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir).best_fit.select(
        "FL_DATE", "AIRLINE_CODE", "FL_NUMBER", "ORIGIN_AIRPORT_CODE", "DEST_AIRPORT_CODE", "CRS_DEP_MINUTES",
        "CRS_ARR_MINUTES", "AIRCRAFT_OCCUPIED_MIN", "TOTAL_DELAY", "DISTANCE", "AIRCRAFT_ID", "CREW_ID",
        "FLIGHT_LEG_NUMBER", "AIRCRAFT_UTILIZATION_MIN",
    )


def fleet_policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return rotations.fleet_sizes(Inputs(spark, data_dir).legs)


def crew_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return crew.crew_day_summary(Inputs(spark, data_dir).best_fit)


def crew_duty_half_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return crew.crew_duty_with_weight(crew.crew_day_summary(Inputs(spark, data_dir).best_fit), 0.5)


def crew_intelligence(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold crew table, computed from silver flights and delays and published."""
    inp = Inputs(spark, data_dir)
    return publish_table(spark, inp.crew_intelligence, inp.warehouse, "gold", "crew_intelligence")


def fatigue_maxima(spark: SparkSession, data_dir: str) -> DataFrame:
    return crew.fatigue_maxima(crew.crew_day_summary(Inputs(spark, data_dir).best_fit))


def top_fatigued_crews(spark: SparkSession, data_dir: str) -> DataFrame:
    return crew.top_fatigued_crews(Inputs(spark, data_dir).crew_intelligence)


def crew_history(spark: SparkSession, data_dir: str, crew_id: str | None = None) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return crew.crew_history(inp.crew_intelligence, crew_id, inp.flights)


def crew_itinerary(spark: SparkSession, data_dir: str, crew_id: str | None = None,
                   date: str | None = None) -> DataFrame:
    """One crew's legs on one date.

    With an explicit crew label the landed rows are filtered to its airline
    (and date) at the scan: assignment works per airline day, so the crew's
    legs come out the same while the rest of the table is never read.
    """
    inp = Inputs(spark, data_dir)
    if crew_id is None or "_CR_" not in crew_id:
        return crew.crew_itinerary(inp.best_fit, crew_id, date, inp.flights)
    cond = F.col("AIRLINE_CODE") == crew_id.rsplit("_CR_", 1)[0]
    if date is not None:
        cond = cond & (F.col("FL_DATE") == date)
    narrow = Inputs(spark, data_dir, inp.landing.where(cond))
    return crew.crew_itinerary(narrow.best_fit, crew_id, date, narrow.flights)


def flight_lookup(spark: SparkSession, data_dir: str, airline: str | None = None, number: float | None = None,
                  date: str | None = None) -> DataFrame:
    """Delay detail for one flight; explicit parameters are pushed down to the Parquet scan."""
    inp = Inputs(spark, data_dir)
    if airline is None or number is None or date is None:
        return crew.flight_lookup(inp.flights_with_delays, airline, number, date)
    cond = (F.col("AIRLINE_CODE") == airline) & (F.col("FL_NUMBER") == float(number)) & (F.col("FL_DATE") == date)
    narrow = Inputs(spark, data_dir, inp.landing.where(cond))
    return crew.flight_lookup(narrow.flights_with_delays, airline, number, date)


def duty_measure_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return crew.duty_measure_ranges(inp.legs, inp.crew_intelligence, inp.crew_days)


def recommendation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return crew.recommendation_counts(Inputs(spark, data_dir).crew_intelligence)


def rotation_delay_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    legs = inp.assigned(rotations.BEST_FIT, ("FL_DATE", "AIRLINE_CODE", "ARR_DELAY"))
    return propagation.rotation_delay_runs(inp.by_airline_day(legs))


def knock_on_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    return propagation.knock_on_delay(Inputs(spark, data_dir).best_fit)


# ---------------------------------------------------------------- marts


def _gold(spark: SparkSession, inp: Inputs, name: str, df: DataFrame) -> DataFrame:
    return publish_table(spark, df, inp.warehouse, "gold", name)


def executive_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return _gold(spark, inp, "executive_dashboard", marts.executive_dashboard(inp.flights))


def airline_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    df = marts.airline_performance(inp.flights, marts.airline_names(inp.landing))
    return _gold(spark, inp, "airline_performance", df)


def airport_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return _gold(spark, inp, "airport_performance", marts.airport_performance(inp.flights))


def route_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return _gold(spark, inp, "route_performance", marts.route_performance(inp.flights))


def distance_band_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return _gold(spark, inp, "distance_band_performance", marts.distance_band_performance(inp.flights))


def time_bucket_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return _gold(spark, inp, "time_bucket_performance", marts.time_bucket_performance(inp.flights))


def delay_cause_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return _gold(spark, inp, "delay_cause_performance", marts.delay_cause_performance(inp.delays))


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return _gold(spark, inp, "monthly_performance", marts.monthly_performance(inp.flights))


def reliability_grade_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.reliability_grade_counts(marts.route_performance(Inputs(spark, data_dir).flights))


def unreliable_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.unreliable_routes(marts.route_performance(Inputs(spark, data_dir).flights))


def hub_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.hub_concentration(marts.airport_performance(Inputs(spark, data_dir).flights))


def daily_operations_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.daily_operations_trend(Inputs(spark, data_dir).flights)


def cancellation_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.cancellation_breakdown(Inputs(spark, data_dir).base)


def approx_route_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.approx_route_count(Inputs(spark, data_dir).flights)


def arrival_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.arrival_delay_quantiles(Inputs(spark, data_dir).flights)


def airline_network_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.airline_network_rollup(Inputs(spark, data_dir).flights)


def departure_delay_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common measures per airline and scheduled departure hour."""
    return marts.departure_delay_by_hour(Inputs(spark, data_dir).flights)


def taxi_time_by_airport(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean taxi-out and taxi-in minutes per airport over distinct landed flights."""
    return marts.taxi_time_by_airport(Inputs(spark, data_dir).base)


# ---------------------------------------------------------------- quality


def landing_table_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.table_health(Inputs(spark, data_dir).landing, "flight_landing")


def landing_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(Inputs(spark, data_dir).landing)


def landing_key_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.key_cardinality(Inputs(spark, data_dir).landing)


def cause_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.cause_coverage(star.star_tables(Inputs(spark, data_dir).landing)["delay_fact"])


def carrier_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.carrier_name_variants(Inputs(spark, data_dir).landing)


def airport_city_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.airport_city_variants(Inputs(spark, data_dir).landing)


def input_table_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    inp = Inputs(spark, data_dir)
    return quality.table_shapes(
        {"flight_landing": inp.landing, "flight_messages": inp.messages, "producer_sends": inp.sends,
         "yearly_flights": inp.yearly}
    )


# ---------------------------------------------------------------- yearly extract


def yearly_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly.yearly_typed(Inputs(spark, data_dir).yearly)


def yearly_delay_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly.yearly_delay_cleaning(yearly.yearly_typed(Inputs(spark, data_dir).yearly))


def yearly_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_profile(yearly.yearly_typed(Inputs(spark, data_dir).yearly))


def delay_severity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly.delay_severity_distribution(yearly_delay_cleaning(spark, data_dir))


def propagation_by_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly.propagation_by_origin(yearly_delay_cleaning(spark, data_dir))


def top_propagation_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly.top_propagation_airports(propagation_by_origin(spark, data_dir))


def propagation_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly.propagation_rate(yearly_delay_cleaning(spark, data_dir))


def carrier_cause_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return yearly.carrier_cause_mix(yearly.yearly_typed(Inputs(spark, data_dir).yearly))


def route_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes of the yearly extract against those of the landed year."""
    inp = Inputs(spark, data_dir)
    return route_change.route_year_change(inp.yearly, inp.flights)


# ---------------------------------------------------------------- risk models


def arrival_delay_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.arrival_delay_risk(Inputs(spark, data_dir).flights)


def cancellation_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return risk.cancellation_risk(Inputs(spark, data_dir).flights)
