"""Calendar expressions for the date dimension and weekly reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sunday_week(d: Column) -> Column:
    """Week 01-53 with weeks starting on Sunday, as a two-digit string.

    Days before a year's first Sunday belong to the previous year's last week.
    The week is the one of the Sunday that starts it, counted in that Sunday's
    year; ISO ``weekofyear`` gives different numbers.
    """
    sunday = F.date_sub(d, F.dayofweek(d) - 1)
    week = F.floor((F.dayofyear(sunday) - 1) / 7) + 1
    return F.lpad(week.cast("string"), 2, "0")


def weekend_label(d: Column) -> Column:
    """'Weekend' for Saturday and Sunday, else 'Weekday'."""
    return F.when(F.dayofweek(d).isin(1, 7), F.lit("Weekend")).otherwise(F.lit("Weekday"))


def year_month_label(year: Column, month: Column) -> Column:
    """``2021-3``: year, dash, month without zero padding."""
    return F.concat(year.cast("string"), F.lit("-"), month.cast("string"))


def date_parts(d: Column) -> dict[str, Column]:
    """The calendar dimension's columns for a date.

    Text parts use English names and zero padding; only day_of_week
    (1 = Sunday) and quarter are numbers.
    """
    return {
        "date": d,
        "year": F.date_format(d, "yyyy"),
        "month": F.date_format(d, "MMMM"),
        "month_of_year": F.date_format(d, "MM"),
        "day_of_month": F.date_format(d, "dd"),
        "day": F.date_format(d, "EEEE"),
        "day_of_week": F.dayofweek(d),
        "weekend": weekend_label(d),
        "day_of_year": F.date_format(d, "DDD"),
        "week_of_year": sunday_week(d),
        "quarter": F.quarter(d),
    }
