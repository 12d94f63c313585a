from datetime import date
from unittest.mock import patch

import pytest
from pyspark.sql.functions import col, length, spark_partition_id

from cohortcast.config import LEVELS, MONTHLY, WEEKLY, ModelSpec
from cohortcast.operators import backtesting, training
from cohortcast.operators.backtesting import build_fold_cells
from cohortcast.operators.extracts import snapshot_as_of
from cohortcast.operators.periods import by_period
from cohortcast.operators.relational import explode_constants
from cohortcast.runtime import materialize
from tests.support import assert_same_rows, collect_sorted, subscriber, subscribers

FOLD_DAYS = [date(2021, 2, 14), date(2020, 12, 16)]


def make_edge_case_subscribers(spark, cadence):
    """Build synthetic subscribers with null and empty keys, a duplicate ID, gaps, refunds and vintage/date mismatches."""
    rows = [
        *[subscriber(cadence, "twice", "2019-11-04", [2, 0, 1, None] * 13)] * 2,
        subscriber(cadence, "steady", "2020-09-14", [1] * 52),
        subscriber(cadence, "days later", "2020-09-18", [3, 0, 0, 3, -3]),
        subscriber(
            cadence, "no advertiser", "2020-09-15", [4, 2] * 26, advertiser=None
        ),
        subscriber(cadence, "empty advertiser", "2020-09-15", [0, 5], advertiser=""),
        subscriber(cadence, "no operator", "2020-09-15", [6, 3], network_operator=None),
        subscriber(
            cadence, "other operator", "2020-09-15", [7, 1], network_operator="o2"
        ),
        subscriber(cadence, "no country", "2020-09-15", [8, 4], country=None),
        subscriber(cadence, "no payments", "2020-09-15", [], country="BB"),
        subscriber(
            cadence,
            "no vintage",
            "2020-09-15",
            [9, 9],
            **{cadence.vintage_column: None},
        ),
        subscriber(cadence, "no date", "2020-09-15", [9, 9], joined_date=None),
        subscriber(
            cadence,
            "wrong vintage",
            "2019-11-04",
            [5] * 52,
            joined_date=date(2021, 1, 5),
        ),
    ]
    return subscribers(spark, cadence, rows).withColumn(
        "given_age", length("tracking_id")
    )


@pytest.mark.parametrize(
    ("cadence", "spec"),
    [
        (WEEKLY, ModelSpec()),
        (WEEKLY, ModelSpec(shift_late_bills=True)),
        (MONTHLY, ModelSpec(age_column="given_age", shift_late_bills=True)),
        (MONTHLY, ModelSpec(levels=("advertiser",), multipliers=(1,))),
    ],
)
def test_fold_cells_match_snapshot_training_cells_for_edge_cases(spark, cadence, spec):
    def explode_periods(cells_df):
        return by_period(cells_df, sorted(cells_df.drop("means").columns), mean="means")

    subscribers_df = make_edge_case_subscribers(spark, cadence)
    snapshots_df = snapshot_as_of(
        explode_constants(subscribers_df, "as_of", FOLD_DAYS), cadence, col("as_of")
    )
    expected_df = training.build_training_cells(snapshots_df, cadence, spec, ["as_of"])
    assert_same_rows(
        explode_periods(build_fold_cells(subscribers_df, cadence, FOLD_DAYS, spec)),
        explode_periods(expected_df),
    )


def test_folds_without_subscribers_have_no_cells(spark):
    assert build_fold_cells(subscribers(spark, WEEKLY, []), WEEKLY, FOLD_DAYS).isEmpty()


def test_totals_are_not_shuffled_after_exploding_by_fold(spark, monkeypatch, capsys):
    def explain_and_materialize(cells_df):
        cells_df.explain()
        return materialize(cells_df)

    monkeypatch.setattr(training, "materialize", explain_and_materialize)
    build_fold_cells(make_edge_case_subscribers(spark, WEEKLY), WEEKLY, FOLD_DAYS)
    plan_after_explode, _ = capsys.readouterr().out.split(
        "Generate posexplode(begun_by_fold"
    )
    assert "Exchange" not in plan_after_explode


def test_late_bill_totals_omit_trailing_unpaid_blocks(spark):
    payment_counts = {"never": 0, "short": 3, "long": 20}
    rows = [
        subscriber(WEEKLY, name, "2019-11-04", [0, 1] * n, advertiser=name)
        for name, n in payment_counts.items()
    ]
    with patch.object(backtesting, "materialize", wraps=materialize) as materialize_spy:
        build_fold_cells(
            subscribers(spark, WEEKLY, rows),
            WEEKLY,
            FOLD_DAYS,
            ModelSpec(shift_late_bills=True),
        )
    (totals_df,) = materialize_spy.call_args.args
    assert collect_sorted(totals_df, "advertiser", "block") == [
        ("long", 0),
        ("long", 13),
        ("never", 0),
        ("short", 0),
    ]


def test_single_operator_and_vintage_does_not_cause_partition_skew(spark):
    rows = [
        subscriber(MONTHLY, f"s{n}", "2020-09-15", [2, 1], advertiser=f"a{n}")
        for n in range(400)
    ]
    cells_df = build_fold_cells(
        subscribers(spark, MONTHLY, rows), MONTHLY, FOLD_DAYS
    ).filter(col("depth") == len(LEVELS))
    partition_sizes = [
        count
        for (count,) in collect_sorted(
            cells_df.groupBy(spark_partition_id()).count(), "count"
        )
    ]
    assert sum(partition_sizes) == 400 * len(FOLD_DAYS)
    assert max(partition_sizes) < sum(partition_sizes) / 3
