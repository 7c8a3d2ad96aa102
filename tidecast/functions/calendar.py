"""Calendar features computed from a date column."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _flag(cond: Column) -> Column:
    return cond.cast("int")


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_month(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def date_features(d: Column, weekend_from: int = 4) -> list[Column]:
    """Basic calendar fields of date ``d``.

    ``day_of_week`` is 0 for Monday; ``week_of_year`` is the ISO week.
    ``is_wknd`` marks days whose weekday index is at least ``weekend_from``;
    the default 4 counts Friday to Sunday as the weekend.
    """
    dow = F.weekday(d)
    return [
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.weekofyear(d).alias("week_of_year"),
        dow.alias("day_of_week"),
        F.year(d).alias("year"),
        _flag(dow >= F.lit(weekend_from)).alias("is_wknd"),
        _flag(F.dayofmonth(d) == 1).alias("is_month_start"),
        _flag(d == F.last_day(d)).alias("is_month_end"),
    ]


def extended_date_features(d: Column, weekend_from: int = 4) -> list[Column]:
    """``date_features`` plus quarter and quarter/year boundary flags."""
    nxt = F.date_add(d, 1)
    return date_features(d, weekend_from) + [
        F.quarter(d).alias("quarter"),
        _flag(d == F.trunc(d, "quarter")).alias("is_quarter_start"),
        _flag(F.trunc(nxt, "quarter") == nxt).alias("is_quarter_end"),
        _flag(d == F.trunc(d, "year")).alias("is_year_start"),
        _flag(F.trunc(nxt, "year") == nxt).alias("is_year_end"),
    ]
