"""Time keys computed on integer epoch seconds, independent of the session zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def bucket_start(epoch_s, seconds: int = 1) -> Column:
    """Largest multiple of ``seconds`` not above ``epoch_s`` (NULL stays NULL)."""
    e = _col(epoch_s)
    if seconds == 1:
        return e
    return e - F.pmod(e, F.lit(seconds))


def utc_hour_parts(epoch_s) -> dict:
    """UTC year, month, day and hour of an epoch-seconds column.

    Built from whole days since 1970-01-01 plus the second of the day, so the
    session time zone plays no part.
    """
    e = _col(epoch_s)
    days = F.floor(e / F.lit(SECONDS_PER_DAY)).cast("int")
    date = F.date_add(F.lit("1970-01-01").cast("date"), days)
    return {
        "year": F.year(date),
        "month": F.month(date),
        "day": F.dayofmonth(date),
        "hour": (F.pmod(e, F.lit(SECONDS_PER_DAY)) / F.lit(3600)).cast("int"),
    }
