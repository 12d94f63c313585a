"""Reporting dates and helpers shared across reports."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cohortcast import schemas
from cohortcast.config import COHORT_KEYS, SERVED_CADENCES, Cadence
from cohortcast.functions.calendar import fold_as_of_dates, last_sunday
from cohortcast.operators.forecasting import Forecast, ScoringSet
from cohortcast.operators.relational import union_by_name
from cohortcast.operators.training import train_curves
from cohortcast.runtime import (
    materialize,
    run_concurrently,
    map_concurrently,
    tune_session,
)
from cohortcast.sources.warehouse import Warehouse

RUN_DATE = date(2021, 3, 17)
AS_OF = last_sunday(RUN_DATE)
# The last date covered by the input tables.
DATA_END = date(2021, 3, 16)

BACKTEST_LATEST_DAY = date(2021, 2, 14)
BACKTEST_WEEKS = 15
BACKTEST_DAYS = fold_as_of_dates(BACKTEST_LATEST_DAY, BACKTEST_WEEKS)


def open_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Tune the Spark session and return a Warehouse for the input tables in `data_dir`."""
    return Warehouse(tune_session(spark), data_dir)


def move_columns_first(df: DataFrame, *columns: str) -> DataFrame:
    """Return `df` with `columns` moved to the front."""
    return df.select(*columns, *df.drop(*columns).columns)


def union_cadences(dfs: Mapping[Cadence, DataFrame]) -> DataFrame:
    """Union the per-cadence DataFrames, adding a leading `cadence` column."""
    return union_by_name(
        df.select(lit(cadence.name).alias("cadence"), "*")
        for cadence, df in dfs.items()
    )


def run_both_cadences(
    spark: SparkSession, report_fn: Callable[[Cadence], DataFrame]
) -> DataFrame:
    """Run a report concurrently for weekly and monthly subscriptions and union the results."""
    return union_cadences(
        dict(zip(SERVED_CADENCES, map_concurrently(spark, report_fn, SERVED_CADENCES)))
    )


def forecast_all_subscribers(
    warehouse: Warehouse,
    cadence: Cadence,
    grain: Sequence[str] = COHORT_KEYS,
    keep_rows: bool = False,
) -> Forecast:
    """Train on and forecast all of a cadence's subscribers. Set `keep_rows` for row-level reports."""
    columns = dict.fromkeys(
        [
            *schemas.scoring_extract_schema(cadence).names,
            *(key for key in grain if key != "vintage"),
        ]
    )

    def build_scoring_set(subscribers: DataFrame) -> ScoringSet:
        return ScoringSet(
            subscribers.select(*columns), cadence, grain, keep_rows=keep_rows
        )

    return forecast_scoring_set(warehouse, cadence, build_scoring_set)


def forecast_scoring_set(
    warehouse: Warehouse,
    cadence: Cadence,
    prepare_fn: Callable[[DataFrame], ScoringSet],
) -> Forecast:
    """Return a forecast trained on all of a cadence's subscribers. `prepare_fn` builds the scoring set concurrently."""
    subscribers = warehouse.subscribers(cadence)
    scoring_set, model, priors = run_concurrently(
        warehouse.spark,
        lambda: prepare_fn(subscribers),
        lambda: materialize(train_curves(subscribers, cadence)),
        lambda: warehouse.priors(cadence),
    )
    return Forecast(scoring_set, model, priors)
