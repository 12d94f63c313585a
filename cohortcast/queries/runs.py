"""End-to-end runs: the weekly refresh, restart recovery, and backtests with their error metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from cohortcast.config import COHORT_KEYS, SERVED_CADENCES, WEEKLY, Cadence
from cohortcast.functions.calendar import fold_as_of_dates
from cohortcast.operators import backtesting, deliveries
from cohortcast.operators.relational import union_by_name
from cohortcast.plans.backtest import backtest
from cohortcast.plans.refresh import RunInputs, WeeklyRun, refresh, serving_folder
from cohortcast.plans.serving import CurveTables, get_delivery_days
from cohortcast.queries.common import (
    AS_OF,
    BACKTEST_DAYS,
    BACKTEST_LATEST_DAY,
    BACKTEST_WEEKS,
    RUN_DATE,
    run_both_cadences,
    move_columns_first,
    open_warehouse,
    union_cadences,
)
from cohortcast.runtime import new_scratch_path, run_concurrently, map_concurrently

YEAR_OF_FOLDS = fold_as_of_dates(AS_OF, weeks=51)
WEIGHT_BASES = (1, 2, 5, 10, 20, 100)


def weekly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full weekly job in an empty output directory and return the segment values it wrote."""
    run = refresh(
        RunInputs.from_warehouse(open_warehouse(spark, data_dir)),
        RUN_DATE,
        new_scratch_path(spark, "refresh"),
    )
    values = union_cadences(
        {
            cadence: run.outputs(cadence).segment_value.read()
            for cadence in SERVED_CADENCES
        }
    )
    run_week = lit(run.run_week).cast("long").alias("run_week")
    return values.select(
        "cadence", *COHORT_KEYS, run_week, "amount", "model_version", "volume", "payout"
    )


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a failure between a run's two publish steps, restart the run, and return the serving tables.

    The tables are first seeded from historical deliveries.
    """
    warehouse = open_warehouse(spark, data_dir)
    output_dir = new_scratch_path(spark, "refresh")
    inputs = RunInputs.from_warehouse(warehouse, with_costs=False)
    loads = warehouse.curve_loads()
    tables = {
        cadence: CurveTables(spark, serving_folder(output_dir), cadence)
        for cadence in SERVED_CADENCES
    }

    def seed_tables(cadence: Cadence) -> None:
        lines = deliveries.filter_by_cadence(loads, cadence)
        tables[cadence].archive(deliveries.deduplicate_load_lines(lines))
        for load_date in get_delivery_days(lines, "loaded_on")[-1:]:
            tables[cadence].publish(
                deliveries.deduplicate_load_lines(
                    lines.filter(col("loaded_on") == load_date)
                )
            )

    interrupted_run = WeeklyRun(inputs, RUN_DATE, output_dir)
    run_concurrently(
        spark,
        interrupted_run.prepare,
        lambda: map_concurrently(spark, seed_tables, SERVED_CADENCES),
    )
    interrupted_run.publish([WEEKLY])
    refresh(inputs, RUN_DATE, output_dir)

    dfs_by_store = {
        "current": union_cadences(
            {
                cadence: curve_tables.current.read()
                for cadence, curve_tables in tables.items()
            }
        ),
        "history": union_cadences(
            {
                cadence: curve_tables.history.read()
                for cadence, curve_tables in tables.items()
            }
        ),
    }
    return union_by_name(
        df.select(lit(store).alias("store"), "*") for store, df in dfs_by_store.items()
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and forecast at four historical as-of dates and return each fold's period totals."""
    inputs = RunInputs.from_warehouse(open_warehouse(spark, data_dir), with_costs=False)
    return backtest(
        inputs, BACKTEST_LATEST_DAY, BACKTEST_WEEKS, new_scratch_path(spark, "backtest")
    )


def backtest_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training and scoring set sizes for one year of backtest folds."""
    warehouse = open_warehouse(spark, data_dir)

    def compute_fold_sizes(cadence: Cadence) -> DataFrame:
        return backtesting.fold_sizes(
            warehouse.subscribers(cadence), cadence, YEAR_OF_FOLDS
        )

    return move_columns_first(run_both_cadences(spark, compute_fold_sizes), "as_of")


def backtest_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare backtest forecasts with the same subscribers' actual payments, by country and period."""
    warehouse = open_warehouse(spark, data_dir)

    def compute_accuracy(cadence: Cadence) -> DataFrame:
        subscribers = warehouse.subscribers(cadence)
        priors = warehouse.priors(cadence)
        return backtesting.forecast_accuracy(
            subscribers, priors, cadence, BACKTEST_DAYS
        )

    return move_columns_first(run_both_cadences(spark, compute_accuracy), "as_of")


def estimator_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the weekly backtest error of the chained, direct and late-bill estimators."""
    warehouse = open_warehouse(spark, data_dir)
    subscribers = warehouse.subscribers(WEEKLY)
    priors = warehouse.priors(WEEKLY)
    return backtesting.compare_estimators(subscribers, priors, WEEKLY, BACKTEST_DAYS)


def level_weight_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the candidate bases for weighting deeper hierarchy levels in the blend by weekly backtest error."""
    warehouse = open_warehouse(spark, data_dir)
    subscribers = warehouse.subscribers(WEEKLY)
    priors = warehouse.priors(WEEKLY)
    return backtesting.rank_weight_bases(
        subscribers, priors, WEEKLY, BACKTEST_DAYS, WEIGHT_BASES
    )
