"""Date helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

FLIGHT_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def parse_flight_date(c: Column) -> Column:
    """A ``yyyy-MM-dd`` text as a date; NULL for any other text or an impossible date."""
    return F.when(c.rlike(FLIGHT_DATE_PATTERN), F.try_to_date(c, "yyyy-MM-dd"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))
