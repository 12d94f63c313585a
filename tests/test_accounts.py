from datetime import date

import pytest

from cohortcast import schemas
from cohortcast.plans.accounts import AccountTotalsTable
from cohortcast.sources.stored import StoredTable
from tests.support import make_charge, make_df, collect_sorted, stopping_before

FIRST_BATCH = [
    make_charge(1, "a", "2021-02-01", 2.0),
    make_charge(2, "a", "2021-02-08", 0.0),
]
LATE_AND_DUPLICATE_CHARGES = [
    make_charge(3, "a", "2021-01-01", 5.0, received="2021-04-01"),
    FIRST_BATCH[0],
    make_charge(4, "b", "2021-04-02", None),
]
EXPECTED = [
    ("a", 3, 2, 7.0, date(2021, 1, 1), date(2021, 2, 1), 5.0),
    ("b", 1, 0, 0.0, None, None, None),
]


@pytest.mark.parametrize("table", ["accounts", "journal"])
def test_merge_counts_charges_exactly_once_across_batches_and_crashes(
    spark, folder, table
):
    first_df, second_df = (
        make_df(spark, schemas.CHARGES, rows)
        for rows in (FIRST_BATCH, LATE_AND_DUPLICATE_CHARGES)
    )
    AccountTotalsTable(spark, folder).merge(first_df, "first")
    with stopping_before(table):
        AccountTotalsTable(spark, folder).merge(second_df, "second")
    account_totals = AccountTotalsTable(spark, folder)
    account_totals.merge(first_df, "first")
    account_totals.merge(second_df, "second")
    account_totals.merge(second_df, "the same under another name")
    assert collect_sorted(account_totals.read()) == EXPECTED


def test_remerging_quarter_adds_only_new_charges(spark, folder):
    account_totals = AccountTotalsTable(spark, folder)
    assert account_totals.read().isEmpty()
    account_totals.merge_quarters(make_df(spark, schemas.CHARGES, FIRST_BATCH[:1]))
    account_totals.merge_quarters(
        make_df(spark, schemas.CHARGES, FIRST_BATCH + LATE_AND_DUPLICATE_CHARGES)
    )
    assert collect_sorted(account_totals.read()) == EXPECTED


@pytest.mark.parametrize("table", ["accounts", "journal"])
def test_merge_recovers_from_crash_when_next_batch_differs(spark, folder, table):
    with stopping_before(table):
        AccountTotalsTable(spark, folder).merge_quarters(
            make_df(spark, schemas.CHARGES, FIRST_BATCH[:1])
        )
    account_totals = AccountTotalsTable(spark, folder)
    account_totals.merge_quarters(
        make_df(spark, schemas.CHARGES, FIRST_BATCH + LATE_AND_DUPLICATE_CHARGES)
    )
    assert collect_sorted(account_totals.read()) == EXPECTED


def test_inactive_account_partitions_are_not_rewritten(spark, folder):
    charges = [
        make_charge(9, "left", "2020-01-05", 1.0),
        *FIRST_BATCH,
        *LATE_AND_DUPLICATE_CHARGES[:1],
    ]
    AccountTotalsTable(spark, folder).merge_quarters(
        make_df(spark, schemas.CHARGES, charges)
    )
    assert StoredTable.find(spark, f"{folder}/accounts").data_folders() == [
        f"{folder}/accounts/version=1/last_active_month=202001",
        f"{folder}/accounts/version=3/last_active_month=202104",
    ]
