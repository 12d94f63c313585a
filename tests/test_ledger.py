from datetime import date
from pathlib import Path

import pytest

from cohortcast import schemas
from cohortcast.config import DAILY, WEEKLY
from cohortcast.operators.ledger import (
    first_payments,
    build_ledger_extract,
    train_daily_curves,
)
from cohortcast.operators.models import model_to_long
from cohortcast.operators.training import train_curves
from cohortcast.queries.ledger import (
    daily_segment_value,
    ledger_monthly_extract,
    ledger_weekly_extract,
)
from tests.support import (
    assert_same_rows,
    make_charge,
    connect_duckdb,
    make_df,
    collect_sorted,
    make_subscription,
    write_tables,
)

AS_OF = date(2021, 1, 10)
SUBSCRIPTIONS = [
    make_subscription(f"day {day}", f"2021-01-{day:02d} 12:00", periodicity="DAY")
    for day in (1, 2, 5, 7, 10)
]
CHARGES = [
    make_charge(
        100 * signup_day + day,
        f"day {signup_day}",
        f"2021-01-{day:02d}",
        [2.0, 2.0, 1.0, 0.0][(signup_day * day) % 4],
    )
    for signup_day in (1, 2, 5, 7, 10)
    for day in range(signup_day, 11)
]


def test_extract_deduplicates_received_charges_and_sums_by_period(spark):
    subscriptions = [
        make_subscription("a", "2020-12-31 12:00"),
        make_subscription("never paid", "2021-01-01"),
    ]
    first_charge = make_charge(1, "a", "2020-12-31", 2.0)
    charges = [
        *(first_charge, first_charge, make_charge(2, "a", "2021-01-06 23:59", -0.5)),
        make_charge(3, "a", "2021-01-08", 2.0, received="2021-01-11"),
        make_charge(4, "never paid", "2021-01-01", 0.0),
    ]
    ledger = make_df(spark, schemas.SUBSCRIPTIONS, subscriptions), make_df(
        spark, schemas.CHARGES, charges
    )
    extract_df = build_ledger_extract(*ledger, WEEKLY, AS_OF)
    assert extract_df.columns == schemas.training_extract_schema(WEEKLY).names
    assert collect_sorted(extract_df, "joined_week", "week01", "week02", "week03") == [
        (202053, 1.5, 0, None)
    ]


def test_training_on_ledger_matches_training_on_wide_daily_extract(spark):
    ledger = make_df(spark, schemas.SUBSCRIPTIONS, SUBSCRIPTIONS), make_df(
        spark, schemas.CHARGES, CHARGES
    )
    ledger_model_df = model_to_long(train_daily_curves(*ledger, AS_OF))
    assert ledger_model_df.where("rate > 0").count() > 0
    assert_same_rows(
        ledger_model_df,
        model_to_long(train_curves(build_ledger_extract(*ledger, DAILY, AS_OF), DAILY)),
    )


def test_signups_after_as_of_date_have_zero_weight(spark):
    ledger = make_df(spark, schemas.SUBSCRIPTIONS, SUBSCRIPTIONS), make_df(
        spark, schemas.CHARGES, CHARGES
    )
    assert set(
        collect_sorted(
            model_to_long(train_daily_curves(*ledger, date(2020, 12, 31))),
            "rate",
            "weight",
        )
    ) == {(0, 0)}


def test_first_payment_is_null_for_signups_after_as_of_date(spark):
    ledger = make_df(spark, schemas.SUBSCRIPTIONS, SUBSCRIPTIONS[:2]), make_df(
        spark, schemas.CHARGES, CHARGES
    )
    scoring_df = first_payments(*ledger, DAILY, date(2021, 1, 1))
    assert collect_sorted(scoring_df, "joined_day", "day01") == [
        (20210101, 2.0),
        (20210102, None),
    ]


def test_paying_subscription_is_in_exactly_one_extract_for_any_periodicity(
    spark, tmp_path
):
    labels = ["WEEK", "week", "DAY", "day", None, "unheard of", "MONTH", "month"]
    write_tables(
        tmp_path,
        ledger_subscriptions=[
            make_subscription(str(i), "2021-01-01", periodicity=label)
            for i, label in enumerate(labels)
        ],
        ledger_charges=[
            make_charge(i, str(i), "2021-01-02", 1.0) for i in range(len(labels))
        ],
    )
    extracts = (
        build_extract(spark, str(tmp_path))
        for build_extract in (ledger_weekly_extract, ledger_monthly_extract)
    )
    labels_per_extract = [
        [
            labels[int(tracking_id)]
            for (tracking_id,) in collect_sorted(df, "tracking_id")
        ]
        for df in extracts
    ]
    assert labels_per_extract == [labels[:6], labels[6:]]


def test_daily_segment_value_approximates_actual_revenue_for_full_year_cohorts(
    spark, sample_tables
):
    tables_dir = str(Path(sample_tables).with_name("sf0.1"))
    payer_count, actual_revenue = (
        connect_duckdb(tables_dir)
        .sql(
            """
        SELECT count(DISTINCT tracking_id) FILTER (amount > 0 AND charged_at < '2021-03-17'),
               sum(amount) FILTER (joined_at < '2020-03-18' AND charged_at::DATE - joined_at::DATE BETWEEN 0 AND 364)
        FROM ledger_subscriptions plans JOIN (SELECT DISTINCT * FROM ledger_charges) USING (tracking_id)
        WHERE periodicity ILIKE 'day' AND region || country || plans.network_operator || advertiser IS NOT NULL"""
        )
        .fetchall()[0]
    )
    value_pdf = daily_segment_value(spark, tables_dir).toPandas()
    assert value_pdf.volume.sum() == payer_count
    assert value_pdf.amount.min() > 0
    assert value_pdf.amount[value_pdf.vintage < 20200318].sum() == pytest.approx(
        actual_revenue, rel=0.2
    )
