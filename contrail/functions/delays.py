"""Delay rules: severity labels, clamps, totals and the dominant cause."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.schemas import DELAY_CAUSES
from contrail.settings import DELAY_RULES, ROTATION_RULES, DelayRules, RotationRules


def delay_severity(dep_delay: Column, rules: DelayRules = DELAY_RULES) -> Column:
    """ON_TIME, MINOR_DELAY, MAJOR_DELAY or CRITICAL_DELAY by departure delay."""
    return (
        F.when(dep_delay < rules.minor_from, "ON_TIME")
        .when(dep_delay < rules.major_from, "MINOR_DELAY")
        .when(dep_delay < rules.critical_from, "MAJOR_DELAY")
        .when(dep_delay.isNotNull(), "CRITICAL_DELAY")
    )


def clamp_delay(delay: Column, cap: float = ROTATION_RULES.max_counted_delay) -> Column:
    """Delay minutes clamped to 0..cap; NULL counts as 0."""
    return F.least(F.greatest(F.coalesce(delay, F.lit(0.0)), F.lit(0.0)), F.lit(float(cap)))


def estimated_flight_minutes(distance: Column, mph: float = ROTATION_RULES.cruise_mph) -> Column:
    """Flight minutes at cruise speed, rounded to a whole number, halves away from zero."""
    return F.round(distance / F.lit(float(mph)) * F.lit(60.0), 0)


def estimated_duty_minutes(flight_minutes: Column, clamped_delay: Column,
                           rules: RotationRules = ROTATION_RULES) -> Column:
    """Flight minutes plus pre- and post-flight duty plus the clamped delay."""
    return (flight_minutes + F.lit(rules.pre_flight_minutes) + F.lit(rules.post_flight_minutes)
            + clamped_delay)


def total_delay(*causes: Column) -> Column:
    """Sum of the cause minutes with NULL as 0; never NULL."""
    total = F.lit(0.0)
    for c in causes:
        total = total + F.coalesce(c, F.lit(0.0))
    return total


def dominant_delay_reason(*causes: Column) -> Column:
    """Name of the largest cause, earlier names winning ties; NONE when the total is 0."""
    values = [F.coalesce(c, F.lit(0.0)) for c in causes]
    top = F.greatest(*values)
    label = F.lit(None).cast("string")
    # Walk the causes backwards so the earliest name is applied last and wins ties.
    for name, v in reversed(list(zip(DELAY_CAUSES, values))):
        label = F.when(v == top, F.lit(name)).otherwise(label)
    return F.when(total_delay(*causes) == 0, F.lit("NONE")).otherwise(label)
