"""Date helpers that do not depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c):
    return F.col(c) if isinstance(c, str) else c


def epoch_day_text(seconds) -> Column:
    """UTC calendar day of epoch seconds as ``YYYYMMDD``; NULL stays NULL.

    The day number is computed arithmetically, so the result is the same in
    every session time zone.
    """
    day = F.date_from_unix_date(F.floor(_col(seconds) / F.lit(86400)).cast("int"))
    return date_text(day)


def date_text(day) -> Column:
    """A DATE column as ``YYYYMMDD``; NULL stays NULL."""
    day = _col(day)
    return F.when(
        day.isNotNull(),
        F.format_string("%04d%02d%02d", F.year(day), F.month(day), F.dayofmonth(day)),
    )
