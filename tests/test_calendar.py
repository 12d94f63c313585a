from datetime import date, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from cohortcast.config import DAILY, MONTHLY, WEEKLY
from cohortcast.functions import calendar


@given(st.dates(date(2000, 1, 1), date(2100, 1, 1)))
def test_last_sunday_is_strictly_before_run_date(run_date):
    as_of = calendar.last_sunday(run_date)
    assert as_of.isoweekday() == 7
    assert timedelta(days=1) <= run_date - as_of <= timedelta(days=7)


def test_fold_dates_step_back_four_weeks():
    assert [
        calendar.iso_week_key(day)
        for day in calendar.fold_as_of_dates(date(2001, 7, 29), 11)
    ] == [200130, 200126, 200122]
    assert calendar.fold_as_of_dates(date(2001, 7, 29), 2) == []


def test_weekly_vintage_key_uses_iso_year(spark):
    day = lit(date(2021, 1, 3))
    keys_df = spark.range(1).select(
        *(calendar.vintage_key(day, cadence) for cadence in (DAILY, WEEKLY, MONTHLY))
    )
    assert keys_df.first() == (20210103, 202053, 202101)


@pytest.mark.parametrize(
    ("cadence", "vintage", "newest", "age"),
    [
        (WEEKLY, 202053, 202101, 0),
        (WEEKLY, 202052, 202101, 1),
        (MONTHLY, 202011, 202102, 3),
        (DAILY, 20200228, 20200301, 2),
    ],
)
def test_vintage_age(spark, cadence, vintage, newest, age):
    assert (
        spark.range(1)
        .select(calendar.vintage_age(lit(vintage), lit(newest), cadence))
        .first()[0]
        == age
    )


@pytest.mark.parametrize(
    "cadence", [DAILY, WEEKLY, MONTHLY], ids=lambda cadence: cadence.name
)
def test_every_date_falls_within_its_billing_period(spark, cadence):
    date_pairs_df = spark.range(800 * 100).selectExpr(
        "date_add(DATE '2019-12-01', int(id div 100)) AS joined",
        "date_add(joined, int(id % 100) - 5) AS day",
    )
    joined_date, day = col("joined"), col("day")
    period = calendar.billing_period(day, joined_date, cadence)
    start, next_start = (
        calendar.period_start(joined_date, p, cadence) for p in (period, period + 1)
    )
    assert date_pairs_df.filter((day < start) | (day >= next_start)).isEmpty()
