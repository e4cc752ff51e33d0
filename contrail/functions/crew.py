"""Crew duty, breach and fatigue expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.functions.numbers import round2
from contrail.settings import CREW_RULES, CrewRules


def duty_minutes(window_min: Column, delay_min: Column, rules: CrewRules = CREW_RULES,
                 delay_weight: float | None = None) -> Column:
    """Duty window plus briefing and debriefing plus the weighted delay."""
    w = rules.delay_weight if delay_weight is None else delay_weight
    base = window_min + F.lit(rules.briefing_minutes) + F.lit(rules.debriefing_minutes)
    return base + delay_min if w == 1.0 else base + F.lit(float(w)) * delay_min


def minutes_to_hours(m: Column) -> Column:
    return round2(m / F.lit(60.0))


def duty_breach_hours(hours: Column, rules: CrewRules = CREW_RULES) -> Column:
    """Hours beyond the duty limit, never negative; NULL hours stay NULL (``greatest`` skips NULL)."""
    return F.when(hours.isNotNull(), round2(F.greatest(hours - F.lit(rules.duty_limit_hours), F.lit(0.0))))


def duty_breach_flag(breach_hours: Column) -> Column:
    return F.when(breach_hours > 0, "YES").when(breach_hours.isNotNull(), "NO")


def duty_status(hours: Column, rules: CrewRules = CREW_RULES) -> Column:
    return (
        F.when(hours < rules.safe_below_hours, "SAFE")
        .when(hours < rules.moderate_below_hours, "MODERATE")
        .when(hours < rules.high_below_hours, "HIGH")
        .when(hours.isNotNull(), "CRITICAL")
    )


def fatigue_term(value: Column, maximum: Column, weight: float) -> Column:
    """Weighted share of the global maximum; a zero maximum contributes 0; NULL stays NULL.

    ``least`` skips NULL arguments, so the NULL case is handled first: an
    unknown measure must not score as the maximum.
    """
    share = F.least(value, maximum) / maximum * F.lit(float(weight))
    return (
        F.when(value.isNull(), F.lit(None).cast("double"))
        .when(maximum == 0, F.lit(0.0))
        .otherwise(share)
    )


def fatigue_level(score: Column, rules: CrewRules = CREW_RULES) -> Column:
    return (
        F.when(score < rules.low_below, "LOW")
        .when(score < rules.moderate_below, "MODERATE")
        .when(score < rules.high_below, "HIGH")
        .when(score.isNotNull(), "CRITICAL")
    )


def health_index(score: Column) -> Column:
    return round2(F.lit(100.0) - score)


# Operational recommendation for each fatigue level, mildest first.
RECOMMENDATIONS = {
    "LOW": "Continue Operations",
    "MODERATE": "Schedule Rest",
    "HIGH": "Replace After Current Flight",
    "CRITICAL": "Immediate Crew Replacement",
}


def recommendation(level: Column) -> Column:
    out = F.lit(None).cast("string")
    for lvl, text in reversed(list(RECOMMENDATIONS.items())):
        out = F.when(level == lvl, F.lit(text)).otherwise(out)
    return out
