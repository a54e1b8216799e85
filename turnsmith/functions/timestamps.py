"""Log timestamp parsing and conversion, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# The only accepted format, e.g. 2010-01-01T10:00:00.000Z. Year 0000 is not a valid calendar year.
LOG_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\.\d{3}Z\z"


def epoch_seconds(text: Column, pattern: str = LOG_TIME_PATTERN) -> Column:
    """Parse ``text`` to whole epoch seconds, or null if it is not a valid timestamp matching ``pattern``.

    Pass a more permissive ``pattern`` to accept other ISO 8601 formats with an explicit zone, such as numeric offsets.
    """
    return F.when(text.rlike(pattern), F.unix_seconds(text.try_cast("timestamp")))


def utc_day(epoch: Column) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(epoch / SECONDS_PER_DAY).cast("int"))
