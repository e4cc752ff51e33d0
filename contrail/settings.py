"""Thresholds and constants of the analyses, as frozen dataclasses.

Every rule a report depends on is a parameter with the published value as its
default, so a team can change a threshold without touching operator code.
"""

from dataclasses import dataclass


@dataclass(frozen=True)
class DelayRules:
    """Plausible departure delays and the severity scale of the delay analysis."""

    min_dep_delay: float = -30.0
    max_dep_delay: float = 1800.0
    minor_from: float = 15.0
    major_from: float = 60.0
    critical_from: float = 180.0
    late_arrival_from: float = 15.0


@dataclass(frozen=True)
class RotationRules:
    """Aircraft assignment: duty cap per aircraft day, turnaround and leg estimates."""

    cap_minutes: float = 660.0
    turnaround_minutes: float = 45.0
    cruise_mph: float = 500.0
    pre_flight_minutes: float = 45.0
    post_flight_minutes: float = 45.0
    max_counted_delay: float = 300.0
    fixed_block_legs: int = 5


@dataclass(frozen=True)
class CrewRules:
    """Crew duty, breach and fatigue scoring."""

    briefing_minutes: float = 45.0
    debriefing_minutes: float = 30.0
    delay_weight: float = 1.0
    duty_limit_hours: float = 11.0
    safe_below_hours: float = 8.0
    moderate_below_hours: float = 11.0
    high_below_hours: float = 13.0
    weight_duty: float = 45.0
    weight_flights: float = 20.0
    weight_delay: float = 20.0
    weight_utilisation: float = 15.0
    low_below: float = 15.0
    moderate_below: float = 30.0
    high_below: float = 45.0


@dataclass(frozen=True)
class MartRules:
    """Bands, buckets and grades used by the performance marts."""

    short_below_miles: float = 500.0
    medium_below_miles: float = 1500.0
    late_arrival_from: float = 15.0
    grade_a_from: float = 90.0
    grade_b_from: float = 80.0
    grade_c_from: float = 70.0
    grade_d_from: float = 60.0


@dataclass(frozen=True)
class StarLayout:
    """File counts of the star schema folders, so outputs stay few and large."""

    fact_files: int = 10
    dim_files: int = 1


DELAY_RULES = DelayRules()
ROTATION_RULES = RotationRules()
CREW_RULES = CrewRules()
MART_RULES = MartRules()
STAR_LAYOUT = StarLayout()

# Flights per published message.
MESSAGE_SIZE = 1000
