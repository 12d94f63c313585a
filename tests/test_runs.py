from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from cohortcast import schemas
from cohortcast.config import MONTHLY, WEEKLY, ModelSpec
from cohortcast.operators.backtesting import train_fold_models, filter_by_fold
from cohortcast.operators.extracts import snapshot_as_of
from cohortcast.operators.models import model_to_long
from cohortcast.operators.training import train_curves
from cohortcast.plans.backtest import backtest
from cohortcast.plans.refresh import (
    RunInputs,
    WeeklyRun,
    model_folder,
    refresh,
    serving_folder,
)
from cohortcast.plans.serving import CostTable, CurveTables
from cohortcast.plans.staging import StagedExtracts
from cohortcast.sources.formats import PARQUET
from cohortcast.sources.model_store import ModelStore
from cohortcast.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_df,
    stopping_before,
    subscriber,
    subscribers,
)
from tests.worked_example import COSTS, PRIORS, SCORING, TRAINING

RUN_DATE = date(2021, 5, 12)
AS_OF = date(2021, 5, 9)


@pytest.fixture(scope="module")
def inputs(spark):
    weekly_rows = [
        subscriber(WEEKLY, "old", "2021-04-19", [2, 1, 1]),
        subscriber(WEEKLY, "new", "2021-05-04", [4]),
    ]
    return RunInputs(
        subscribers={
            WEEKLY: subscribers(spark, WEEKLY, weekly_rows),
            MONTHLY: subscribers(spark, MONTHLY, TRAINING + SCORING),
        },
        priors={MONTHLY: make_df(spark, schemas.priors(MONTHLY), PRIORS)},
        costs=make_df(spark, schemas.COSTS, COSTS * 2),
    )


@pytest.fixture(scope="module")
def monthly(inputs):
    return replace(inputs, subscribers={MONTHLY: inputs.subscribers[MONTHLY]})


@pytest.fixture(scope="module")
def faulty_monthly(monthly):
    """Return the monthly inputs with month02 doubled to simulate corrupt data."""
    corrupted_df = monthly.subscribers[MONTHLY].withColumn(
        "month02", col("month02") * 2
    )
    return replace(monthly, subscribers={MONTHLY: corrupted_df})


def list_files(folder):
    return {path for path in Path(folder).rglob("*") if path.is_file()}


def test_refresh_resumes_after_interrupted_publish(spark, folder, inputs):
    weekly_tables, monthly_tables = (
        CurveTables(spark, serving_folder(folder), cadence)
        for cadence in (WEEKLY, MONTHLY)
    )
    monthly_tables.publish(
        make_df(
            spark,
            schemas.CURVE_POINTS,
            [{"vintage": 202001, "period_label": "rate01final"}],
        )
    )
    with stopping_before("month/current"):
        refresh(inputs, RUN_DATE, folder)
    assert (
        weekly_tables.current.read().count(),
        monthly_tables.current.read().count(),
    ) == (2 * 52, 1)

    files_before_resume = list_files(folder)
    run = refresh(inputs, RUN_DATE, folder)
    assert all(
        {"serving", "_stages"} & set(path.parts)
        for path in list_files(folder) - files_before_resume
    )
    assert_same_rows(monthly_tables.current.read(), run.outputs(MONTHLY).curves.read())
    assert (
        weekly_tables.history.read().count(),
        monthly_tables.history.read().count(),
    ) == (2 * 52, 3 * 12 + 1)
    assert CostTable(spark, serving_folder(folder)).read().count() == len(COSTS)
    assert ModelStore(spark, model_folder(folder)).load(MONTHLY, 202118).count() == 5

    files_after_resume = list_files(folder)
    refresh(inputs, date(2021, 5, 16), folder)
    assert list_files(folder) == files_after_resume


@pytest.mark.parametrize("copies", [0, 2])
def test_both_extracts_are_staged_with_single_source_scan(spark, folder, copies):
    # Synthetic rows covering the scoring window boundaries and null keys, payments and dates.
    rows = copies * [
        subscriber(MONTHLY, "too old", "2021-04-11", [1, 1]),
        subscriber(
            MONTHLY, "first day", "2021-04-12", [None, 2], country=None, advertiser=""
        ),
        subscriber(MONTHLY, "last day", AS_OF, [3, 3], advertiser=None),
        subscriber(MONTHLY, "too new", "2021-05-10", [4]),
        subscriber(MONTHLY, "no date", AS_OF, [5], joined_date=None),
    ]
    source_df = subscribers(spark, MONTHLY, rows)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    with stopping_before("models/final-curves/202118/month"):
        refresh(
            RunInputs({MONTHLY: source_df.mapInArrow(count_rows, source_df.schema)}),
            RUN_DATE,
            folder,
        )
    staged_df = StagedExtracts(
        spark, f"{folder}/runs/final-curves/202118", MONTHLY, PARQUET
    ).scoring.read()
    assert_same_rows(
        staged_df,
        StagedExtracts(spark, f"{folder}/direct", MONTHLY, PARQUET).stage_scoring(
            source_df, RUN_DATE
        ),
    )
    assert (staged_df.count(), rows_read.value) == (2 * copies, len(rows))


def test_failure_in_one_cadence_blocks_all_publishing(spark, folder, inputs):
    invalid_inputs = replace(
        inputs,
        subscribers={
            **inputs.subscribers,
            WEEKLY: inputs.subscribers[WEEKLY].drop("week07"),
        },
    )
    with pytest.raises(schemas.SchemaError):
        refresh(invalid_inputs, RUN_DATE, folder)
    with pytest.raises(RuntimeError, match="no finished forecast for: week"):
        WeeklyRun(invalid_inputs, RUN_DATE, folder).publish([MONTHLY])
    assert not Path(serving_folder(folder)).exists()


def test_redo_publishes_corrected_curves_and_keeps_both_versions_in_history(
    spark, folder, monthly, faulty_monthly
):
    tables = CurveTables(spark, serving_folder(folder), MONTHLY)
    refresh(faulty_monthly, RUN_DATE, folder)
    corrupted_df = tables.current.read()
    with stopping_before("month/segment_value"):
        refresh(monthly, RUN_DATE, folder, redo=True)
    assert_same_rows(tables.current.read(), corrupted_df)

    files_before_resume = list_files(folder)
    resumed_run = refresh(monthly, RUN_DATE, folder)
    baseline_run = WeeklyRun(monthly, RUN_DATE, f"{folder}/single")
    assert not any(
        {"training", "models"} & set(path.parts)
        for path in list_files(folder) - files_before_resume
    )
    baseline_run.prepare()
    expected_df = baseline_run.outputs(MONTHLY).curves.read()
    assert not corrupted_df.subtract(expected_df).isEmpty()
    assert_same_rows(tables.current.read(), expected_df)
    assert_same_rows(
        tables.history.read(), corrupted_df.union(tables.current.read()).distinct()
    )
    assert_same_rows(
        *(
            run.outputs(MONTHLY).segment_value.read()
            for run in (resumed_run, baseline_run)
        )
    )
    assert CostTable(spark, serving_folder(folder)).read().count() == len(COSTS)


def test_backtest_redo_overwrites_completed_folds_despite_interruption(
    spark, folder, monthly, faulty_monthly
):
    corrupted_df = backtest(faulty_monthly, AS_OF, 3, folder)
    with stopping_before("period_totals"):
        backtest(monthly, AS_OF, 3, folder, redo=True)
    resumed_df = backtest(monthly, AS_OF, 3, folder)
    assert not corrupted_df.subtract(resumed_df).isEmpty()
    assert_same_rows(resumed_df, backtest(monthly, AS_OF, 3, f"{folder}/single"))


def test_resumed_backtest_runs_only_incomplete_folds(spark, folder, monthly):
    with stopping_before(f"{AS_OF}/month/period_totals"):
        backtest(monthly, AS_OF, 11, f"{folder}/stopped")
    files_before_resume = list_files(folder)
    resumed_df = backtest(monthly, AS_OF, 11, f"{folder}/stopped")
    assert all(
        {str(AS_OF), "202118"} & set(path.parts)
        for path in list_files(folder) - files_before_resume
    )
    assert_same_rows(resumed_df, backtest(monthly, AS_OF, 11, f"{folder}/unbroken"))


@pytest.mark.parametrize("shift", [False, True])
def test_fold_model_has_no_future_data_leakage(spark, sample_tables, shift):
    subscribers_df = Warehouse(spark, sample_tables).subscribers(MONTHLY)
    as_of = date(2020, 10, 30)
    spec = ModelSpec(shift_late_bills=shift)
    fold_model_df = filter_by_fold(
        train_fold_models(subscribers_df, MONTHLY, [date(2021, 3, 14), as_of], spec),
        as_of,
    )
    snapshot_model_df = train_curves(
        snapshot_as_of(subscribers_df, MONTHLY, as_of), MONTHLY, spec
    )
    assert_same_rows(model_to_long(fold_model_df), model_to_long(snapshot_model_df))
