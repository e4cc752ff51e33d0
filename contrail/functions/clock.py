"""Clock arithmetic on HHMM numbers that carry no time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def hhmm_to_minutes(t: Column) -> Column:
    """Minutes after midnight of an HHMM value; 2400 gives 1440."""
    return F.floor(t / F.lit(100)) * F.lit(60) + (t % F.lit(100))


def overnight_arrival(dep_minutes: Column, arr_minutes: Column) -> Column:
    """Arrival minutes, moved to the next day when the clock reads earlier than departure."""
    return F.when(arr_minutes < dep_minutes, arr_minutes + F.lit(1440)).otherwise(arr_minutes)


def occupied_minutes(dep_minutes: Column, arr_minutes: Column, turnaround: float = 45.0) -> Column:
    """Minutes an aircraft is busy with a leg: block time plus the turnaround."""
    return arr_minutes - dep_minutes + F.lit(turnaround)


def within_half_day(minutes: Column) -> Column:
    """A difference between two clocks, moved by whole days to at least -720 and below 720."""
    return F.pmod(minutes + F.lit(720.0), F.lit(1440.0)) - F.lit(720.0)


def clock_change(dep_minutes: Column, arr_minutes: Column, elapsed: Column) -> Column:
    """How far the clock at the destination is ahead of that at the origin, from local times and the time between them."""
    return within_half_day(arr_minutes - dep_minutes - elapsed)
