"""Reference SQL per job name, collected from the modules that hold it."""

from contrail.operators import marts_sql, quality_sql, rotations_sql, yearly_sql
from contrail.plans import layers_sql
from contrail.streaming import stream_sql


def oracle_queries() -> dict[str, str]:
    """DuckDB SQL stating what each job returns, over views named after the input tables."""
    return {
        "executive_dashboard": marts_sql.EXECUTIVE_DASHBOARD_SQL,
        "airline_performance": marts_sql.AIRLINE_PERFORMANCE_SQL,
        "airport_performance": marts_sql.AIRPORT_PERFORMANCE_SQL,
        "route_performance": marts_sql.ROUTE_PERFORMANCE_SQL,
        "distance_band_performance": marts_sql.DISTANCE_BAND_PERFORMANCE_SQL,
        "time_bucket_performance": marts_sql.TIME_BUCKET_PERFORMANCE_SQL,
        "delay_cause_performance": marts_sql.DELAY_CAUSE_PERFORMANCE_SQL,
        "monthly_performance": marts_sql.MONTHLY_PERFORMANCE_SQL,
        "reliability_grade_counts": marts_sql.RELIABILITY_GRADE_COUNTS_SQL,
        "unreliable_routes": marts_sql.UNRELIABLE_ROUTES_SQL,
        "hub_concentration": marts_sql.HUB_CONCENTRATION_SQL,
        "daily_operations_trend": marts_sql.DAILY_OPERATIONS_TREND_SQL,
        "cancellation_breakdown": marts_sql.CANCELLATION_BREAKDOWN_SQL,
        "airline_network_rollup": marts_sql.AIRLINE_NETWORK_ROLLUP_SQL,
        "taxi_time_by_airport": marts_sql.TAXI_TIME_BY_AIRPORT_SQL,
        "departure_delay_by_hour": marts_sql.DEPARTURE_DELAY_BY_HOUR_SQL,
        "yearly_typed": yearly_sql.YEARLY_TYPED_SQL,
        "yearly_delay_cleaning": yearly_sql.YEARLY_DELAY_CLEANING_SQL,
        "yearly_null_profile": yearly_sql.YEARLY_NULL_PROFILE_SQL,
        "delay_severity_distribution": yearly_sql.DELAY_SEVERITY_DISTRIBUTION_SQL,
        "propagation_by_origin": yearly_sql.PROPAGATION_BY_ORIGIN_SQL,
        "top_propagation_airports": yearly_sql.TOP_PROPAGATION_AIRPORTS_SQL,
        "propagation_rate": yearly_sql.PROPAGATION_RATE_SQL,
        "carrier_cause_mix": yearly_sql.CARRIER_CAUSE_MIX_SQL,
        "airline_dim": quality_sql.AIRLINE_DIM_SQL,
        "airport_dim": quality_sql.AIRPORT_DIM_SQL,
        "origin_airports": quality_sql.ORIGIN_AIRPORTS_SQL,
        "landing_null_profile": quality_sql.LANDING_NULL_PROFILE_SQL,
        "landing_key_cardinality": quality_sql.LANDING_KEY_CARDINALITY_SQL,
        "landing_table_health": quality_sql.LANDING_TABLE_HEALTH_SQL,
        "cause_coverage": quality_sql.CAUSE_COVERAGE_SQL,
        "input_table_shapes": quality_sql.INPUT_TABLE_SHAPES_SQL,
        "carrier_name_variants": quality_sql.CARRIER_NAME_VARIANTS_SQL,
        "airport_city_variants": quality_sql.AIRPORT_CITY_VARIANTS_SQL,
        "flight_sequence": rotations_sql.FLIGHT_SEQUENCE_SQL,
        "fixed_block_aircraft": rotations_sql.FIXED_BLOCK_AIRCRAFT_SQL,
        "aircraft_rotation_first_fit": rotations_sql.AIRCRAFT_ROTATION_FIRST_FIT_SQL,
        "aircraft_rotation_best_fit": rotations_sql.AIRCRAFT_ROTATION_BEST_FIT_SQL,
        "fleet_policy_comparison": rotations_sql.FLEET_POLICY_COMPARISON_SQL,
        "crew_day_summary": rotations_sql.CREW_DAY_SUMMARY_SQL,
        "crew_duty_half_delay": rotations_sql.CREW_DUTY_HALF_DELAY_SQL,
        "crew_intelligence": rotations_sql.CREW_INTELLIGENCE_SQL,
        "fatigue_maxima": rotations_sql.FATIGUE_MAXIMA_SQL,
        "top_fatigued_crews": rotations_sql.TOP_FATIGUED_CREWS_SQL,
        "recommendation_counts": rotations_sql.RECOMMENDATION_COUNTS_SQL,
        "duty_measure_ranges": rotations_sql.DUTY_MEASURE_RANGES_SQL,
        "rotation_delay_runs": rotations_sql.ROTATION_DELAY_RUNS_SQL,
        "crew_history": rotations_sql.CREW_HISTORY_SQL,
        "crew_itinerary": rotations_sql.CREW_ITINERARY_SQL,
        "flight_lookup": marts_sql.FLIGHT_LOOKUP_SQL,
        "star_schema_build": layers_sql.STAR_SCHEMA_BUILD_SQL,
        "bronze_layer_load": layers_sql.BRONZE_LAYER_LOAD_SQL,
        "star_integrity": layers_sql.STAR_INTEGRITY_SQL,
        "gold_layer_build": layers_sql.GOLD_LAYER_BUILD_SQL,
        "gold_validation": layers_sql.GOLD_VALIDATION_SQL,
        "layer_export": layers_sql.LAYER_EXPORT_SQL,
        "full_refresh_run": layers_sql.LAYER_EXPORT_SQL,
        "run_reconciliation": layers_sql.RUN_RECONCILIATION_SQL,
        "business_rule_checks": layers_sql.BUSINESS_RULE_CHECKS_SQL,
        "quality_scorecard": layers_sql.QUALITY_SCORECARD_SQL,
        "ingest_rejected_messages": stream_sql.INGEST_REJECTED_MESSAGES_SQL,
        "ingest_run_totals": stream_sql.INGEST_RUN_TOTALS_SQL,
        "send_reconciliation": stream_sql.SEND_RECONCILIATION_SQL,
        "stream_send_gaps": stream_sql.STREAM_SEND_GAPS_SQL,
        "stream_latest_flight": stream_sql.STREAM_LATEST_FLIGHT_SQL,
        "stream_delay_bursts": stream_sql.STREAM_DELAY_BURSTS_SQL,
        "landed_stream_difference": stream_sql.LANDED_STREAM_DIFFERENCE_SQL,
        "stream_flight_ingest": stream_sql.STREAM_FLIGHT_INGEST_SQL,
        "stream_origin_running_delay": stream_sql.STREAM_ORIGIN_RUNNING_DELAY_SQL,
        "stream_late_flights": stream_sql.STREAM_LATE_FLIGHTS_SQL,
        "stream_hourly_flow": stream_sql.STREAM_HOURLY_FLOW_SQL,
        "ingest_field_audit": stream_sql.INGEST_FIELD_AUDIT_SQL,
        "daily_refresh_from_stream": stream_sql.DAILY_REFRESH_FROM_STREAM_SQL,
        "landing_compaction": layers_sql.LANDING_COMPACTION_SQL,
        "route_year_change": yearly_sql.ROUTE_YEAR_CHANGE_SQL,
        "stream_resent_dedup": stream_sql.STREAM_RESENT_DEDUP_SQL,
    }
