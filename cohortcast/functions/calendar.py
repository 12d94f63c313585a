"""Billing calendar helpers: vintages, cohort ages, period start dates and run cutoff dates."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    extract,
    floor,
    greatest,
    least,
    lit,
    month,
    next_day,
    to_date,
    unix_date,
    weekofyear,
)

from cohortcast.config import Cadence

# Length of the scoring window ending on a run's as-of date; also the interval between backtest folds.
SCORING_DAYS = 28

_PERIOD_DAYS = {"day": 1, "week": 7}


def last_sunday(run_date: date) -> date:
    """Return the run's as-of date: the last Sunday strictly before `run_date`."""
    return run_date - timedelta(days=run_date.isoweekday())


def iso_week_key(day: date) -> int:
    """Return the ISO year and week as YYYYWW, e.g. 202053 for 2021-01-03."""
    year, week, _ = day.isocalendar()
    return year * 100 + week


def first_scoring_day(as_of: date) -> date:
    return as_of - timedelta(days=SCORING_DAYS - 1)


def fold_as_of_dates(latest_as_of: date, weeks: int) -> list[date]:
    """As-of days, newest first, whose scoring windows tile the top day's week and the `weeks` before it."""
    return [
        latest_as_of - timedelta(days=SCORING_DAYS * fold)
        for fold in range((weeks + 1) * 7 // SCORING_DAYS)
    ]


def week_key(day: Column) -> Column:
    """Return the ISO year and week as YYYYWW."""
    return (extract(lit("YEAROFWEEK"), day) * 100 + weekofyear(day)).cast("long")


def month_key(day: Column) -> Column:
    """Return the year and month as YYYYMM."""
    return (F.year(day) * 100 + month(day)).cast("long")


def vintage_key(day: Column, cadence: Cadence) -> Column:
    """Return the vintage key for a sign-up date: YYYYWW, YYYYMM or YYYYMMDD, depending on the cadence."""
    if cadence.name == "day":
        return month_key(day) * 100 + dayofmonth(day)
    return week_key(day) if cadence.name == "week" else month_key(day)


def vintage_age(vintage: Column, latest_vintage: Column, cadence: Cadence) -> Column:
    """Return the number of periods between two vintage keys.

    Assumes 52 weeks per year, so week 53 has the same age as week 1 of the next year.
    """

    def to_period_index(key: Column) -> Column:
        if cadence.name == "day":
            return unix_date(to_date(key.cast("string"), "yyyyMMdd")).cast("long")
        return (key / 100).cast("long") * cadence.horizon + key % 100

    return to_period_index(latest_vintage) - to_period_index(vintage)


def weeks_between(start: Column, end: Column) -> Column:
    """Return the number of weeks from `start` to `end`, rounded down."""
    return floor(datediff(end, start) / 7)


def sunday_on_or_after(day: Column) -> Column:
    return next_day(date_sub(day, 1), "Sunday")


def period_start(signup_date: Column, period: Column, cadence: Cadence) -> Column:
    """Return the start date of a billing period, clamped to month end for monthly billing in shorter months."""
    if cadence.name == "month":
        return add_months(signup_date, period - 1)
    return date_add(signup_date, (period - 1) * _PERIOD_DAYS[cadence.name])


def billing_period(day: Column, signup_date: Column, cadence: Cadence) -> Column:
    """Return the 1-based billing period containing `day`, or a value below 1 for dates before sign-up."""
    if cadence.name == "month":
        months = (
            (F.year(day) - F.year(signup_date)) * 12 + month(day) - month(signup_date)
        )
        return months + (add_months(signup_date, months) <= day).cast("int")
    return (
        floor(datediff(day, signup_date) / _PERIOD_DAYS[cadence.name]).cast("int") + 1
    )


def count_started_periods(day: Column, signup_date: Column, cadence: Cadence) -> Column:
    """Count the first-year billing periods that start on or before `day`."""
    return greatest(
        least(billing_period(day, signup_date, cadence), lit(cadence.horizon)), lit(0)
    )
