"""Day keys written as unpadded ``year/month/day`` text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_KEY_PATTERN = r"\A([0-9]+)/([0-9]+)/([0-9]+)\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(year, month, day) -> Column:
    """The date for three integer columns, NULL when they name no calendar day."""
    ts = F.try_make_timestamp(_col(year), _col(month), _col(day), F.lit(0), F.lit(0), F.lit(0))
    return ts.cast("date")


def day_key_date(key) -> Column:
    """The calendar date a ``year/month/day`` key names, else NULL."""
    k = _col(key)
    parts = [F.regexp_extract(k, DAY_KEY_PATTERN, i).try_cast("int") for i in (1, 2, 3)]
    return F.when(k.rlike(DAY_KEY_PATTERN), calendar_date(*parts))


def year_of_day_key(key) -> Column:
    """The text before the first ``/`` of a day key."""
    return F.substring_index(_col(key), "/", 1)
