"""Calendar helpers that don't depend on the session's time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(moment: Column) -> Column:
    """The date of a timestamp in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def utc_month(moment: Column) -> Column:
    """First day of the timestamp's month in UTC."""
    return F.trunc(utc_date(moment), "month")
