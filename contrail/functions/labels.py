"""Labels: distance bands, time buckets, grades, city names and resource ids."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from contrail.settings import MART_RULES, MartRules


def normalize_city(c: Column) -> Column:
    """City name without outer spaces, upper-cased."""
    return F.upper(F.trim(c))


def distance_band(distance: Column, rules: MartRules = MART_RULES) -> Column:
    """SHORT, MEDIUM or LONG; NULL distance gives NULL."""
    return (
        F.when(distance < rules.short_below_miles, "SHORT")
        .when(distance < rules.medium_below_miles, "MEDIUM")
        .when(distance.isNotNull(), "LONG")
    )


def departure_time_bucket(hhmm: Column) -> Column:
    """NIGHT, MORNING, AFTERNOON or EVENING from the scheduled departure hour."""
    hour = F.pmod(F.floor(hhmm / F.lit(100)), F.lit(24))
    return (
        F.when(hour < 6, "NIGHT")
        .when(hour < 12, "MORNING")
        .when(hour < 18, "AFTERNOON")
        .when(hour.isNotNull(), "EVENING")
    )


def reliability_grade(score: Column, rules: MartRules = MART_RULES) -> Column:
    """A to F by on-time percentage."""
    return (
        F.when(score >= rules.grade_a_from, "A")
        .when(score >= rules.grade_b_from, "B")
        .when(score >= rules.grade_c_from, "C")
        .when(score >= rules.grade_d_from, "D")
        .when(score.isNotNull(), "F")
    )


def resource_id(airline: Column, number: Column, kind: str) -> Column:
    """``<airline>_<kind>_<number>`` with the number zero-padded to four digits, never cut."""
    return F.concat(airline, F.lit(f"_{kind}_"), F.format_string("%04d", number.cast("int")))
