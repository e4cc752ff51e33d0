"""Column expressions: clock arithmetic, delay rules, crew scoring, parsing.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and push through the optimiser like any other projection.
"""

from contrail.functions.clock import clock_change, hhmm_to_minutes, occupied_minutes, overnight_arrival, within_half_day
from contrail.functions.crew import (
    duty_breach_hours,
    duty_breach_flag,
    duty_minutes,
    duty_status,
    fatigue_level,
    fatigue_term,
    health_index,
    minutes_to_hours,
    recommendation,
)
from contrail.functions.delays import (
    clamp_delay,
    delay_severity,
    dominant_delay_reason,
    estimated_duty_minutes,
    estimated_flight_minutes,
    total_delay,
)
from contrail.functions.labels import (
    departure_time_bucket,
    distance_band,
    normalize_city,
    reliability_grade,
    resource_id,
)
from contrail.functions.numbers import nan_to_null, parse_decimal_text, round2
from contrail.functions.dates import parse_flight_date, utc_date

__all__ = [
    "clamp_delay", "clock_change", "delay_severity", "departure_time_bucket", "distance_band",
    "dominant_delay_reason", "duty_breach_flag", "duty_breach_hours", "duty_minutes",
    "duty_status", "estimated_duty_minutes", "estimated_flight_minutes", "fatigue_level",
    "fatigue_term", "health_index", "hhmm_to_minutes", "minutes_to_hours", "nan_to_null",
    "normalize_city", "occupied_minutes", "overnight_arrival", "parse_decimal_text",
    "parse_flight_date", "recommendation", "reliability_grade", "resource_id", "round2",
    "total_delay", "utc_date", "within_half_day",
]
