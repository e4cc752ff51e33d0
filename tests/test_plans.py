"""Physical plan checks: no row-at-a-time Python, Python only in the assignment, no global fact windows."""

import pytest

from contrail.plans import jobs

ROTATION_JOBS = {
    "aircraft_rotation_first_fit", "aircraft_rotation_best_fit", "fleet_policy_comparison", "crew_day_summary",
    "rotation_delay_runs", "knock_on_delay",
}
FACT_WINDOW_JOBS = {"flight_sequence", "fixed_block_aircraft", "rotation_delay_runs", "knock_on_delay"}
PLAIN_JOBS = {
    "executive_dashboard", "airport_performance", "route_performance", "landing_key_cardinality",
    "landing_table_health", "propagation_by_origin", "daily_operations_trend", "cancellation_breakdown",
    "airline_network_rollup", "ingest_run_totals", "send_reconciliation", "leg_duty_estimates",
}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(ROTATION_JOBS | FACT_WINDOW_JOBS | PLAIN_JOBS))
def test_plan_shape(spark, small_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, small_dir))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert ("MapInPandas" in plan) == (name in ROTATION_JOBS)
    if name in FACT_WINDOW_JOBS:
        assert "SinglePartition" not in plan


def test_yearly_scan_is_pruned(spark, small_dir):
    plan = plan_of(jobs.propagation_by_origin(spark, small_dir))
    read = [line for line in plan.splitlines() if "ReadSchema" in line or "FileScan" in line]
    assert read and all("CARRIER_DELAY" not in line and "OP_CARRIER_FL_NUM" not in line for line in read)
