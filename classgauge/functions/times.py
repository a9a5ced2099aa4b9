"""UTC date and hour expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR_MICROS = 3_600_000_000
DAY_MICROS = 24 * HOUR_MICROS


def period_start_micros(timestamp: Column, period_micros: int) -> Column:
    """Return the start of the fixed-length period containing ``timestamp``, in microseconds since the Unix epoch."""
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(period_micros))


def utc_hour(timestamp: Column) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(period_start_micros(timestamp, HOUR_MICROS))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(
        (period_start_micros(timestamp, DAY_MICROS) / DAY_MICROS).cast("int")
    )


def format_year_month(date: Column) -> Column:
    """Format a date as year and month, such as ``2025-01``."""
    return F.date_format(date, "yyyy-MM")
