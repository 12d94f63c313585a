"""Reports on retention curve training, model variants and diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.config import DEFAULT_SPEC, MONTHLY, WEEKLY, Cadence, ModelSpec
from cohortcast.functions.calendar import iso_week_key
from cohortcast.operators import actuals, diagnostics, models
from cohortcast.operators.backtesting import train_fold_models, filter_by_fold
from cohortcast.operators.extracts import with_age_in_weeks
from cohortcast.operators.outages import find_outages, mask_outages
from cohortcast.operators.training import train_curves
from cohortcast.plans.modelling import train
from cohortcast.queries.common import (
    AS_OF,
    BACKTEST_LATEST_DAY,
    RUN_DATE,
    open_warehouse,
)
from cohortcast.runtime import new_scratch_path, materialize, map_concurrently
from cohortcast.sources.model_store import ModelStore
from cohortcast.sources.stored import StoredTable

PRODUCT_LEVELS = ModelSpec(
    levels=("country", "pid", "advertiser_id"), multipliers=(1, 2, 3)
)


def _train_and_store(
    subscribers: DataFrame, cadence: Cadence, spec: ModelSpec = DEFAULT_SPEC
) -> DataFrame:
    model_dir = new_scratch_path(subscribers.sparkSession, "models")
    return models.model_to_long(train(subscribers, model_dir, cadence, spec=spec))


def train_weekly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store 52-week curves by country, operator and advertiser."""
    return _train_and_store(open_warehouse(spark, data_dir).subscribers(WEEKLY), WEEKLY)


def train_monthly_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store 12-month curves by country, operator and advertiser."""
    return _train_and_store(
        open_warehouse(spark, data_dir).subscribers(MONTHLY), MONTHLY
    )


def train_direct_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train weekly curves with the direct estimator, so a week without payments does not truncate a cohort's curve."""
    return _train_and_store(
        open_warehouse(spark, data_dir).subscribers(WEEKLY),
        WEEKLY,
        ModelSpec(estimator="direct"),
    )


def train_late_bill_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train weekly curves after shifting late payments, so collection delays are not mistaken for churn."""
    subscribers = open_warehouse(spark, data_dir).subscribers(WEEKLY)
    return _train_and_store(subscribers, WEEKLY, ModelSpec(shift_late_bills=True))


def train_without_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train weekly curves with operator collection outages masked, so they are not mistaken for churn.

    Uses the direct estimator because the chained estimator would stop at the first masked week.
    """
    subscribers = open_warehouse(spark, data_dir).subscribers(WEEKLY)
    return _train_and_store(
        mask_outages(subscribers, find_outages(subscribers)),
        WEEKLY,
        ModelSpec(estimator="direct"),
    )


def train_supplied_age_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train weekly curves using each row's actual age at the run date, including segments with no new subscribers."""
    subscribers_with_age = with_age_in_weeks(
        open_warehouse(spark, data_dir).subscribers(WEEKLY), RUN_DATE
    )
    return _train_and_store(
        subscribers_with_age, WEEKLY, ModelSpec(age_column="age", recruiting_only=False)
    )


def train_custom_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train monthly curves by country, product and advertiser account, with weights that grow linearly with depth."""
    return _train_and_store(
        open_warehouse(spark, data_dir).subscribers(MONTHLY), MONTHLY, PRODUCT_LEVELS
    )


def model_wide_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the monthly model in wide format, partitioned by level, then read it back."""
    model = train_curves(open_warehouse(spark, data_dir).subscribers(MONTHLY), MONTHLY)
    export_table = StoredTable(
        spark, new_scratch_path(spark, "model-export"), partition_by=["level_name"]
    )
    return export_table.replace(models.model_to_wide(model, MONTHLY))


def damp_small_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the weekly model and downweight segments that are small relative to their country."""
    model = train_curves(open_warehouse(spark, data_dir).subscribers(WEEKLY), WEEKLY)
    return models.damp_small_segments(materialize(model))


def model_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the weekly models from two runs four weeks apart, and report the drift in each segment's curve."""
    as_of_dates = [BACKTEST_LATEST_DAY, AS_OF]
    fold_models = train_fold_models(
        open_warehouse(spark, data_dir).subscribers(WEEKLY), WEEKLY, as_of_dates
    )
    store = ModelStore(spark, new_scratch_path(spark, "models"))
    map_concurrently(
        spark,
        lambda as_of: store.save(
            filter_by_fold(fold_models, as_of), WEEKLY, iso_week_key(as_of)
        ),
        as_of_dates,
    )
    return models.model_drift(
        *(store.load(WEEKLY, iso_week_key(as_of)) for as_of in as_of_dates)
    )


def model_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the training data coverage of each weekly segment and whether the model includes it."""
    return diagnostics.model_support(
        open_warehouse(spark, data_dir).subscribers(WEEKLY), WEEKLY
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each monthly cohort's period-over-period retention and its direct and chained survival estimates."""
    return diagnostics.cohort_retention(
        open_warehouse(spark, data_dir).subscribers(MONTHLY), MONTHLY
    )


def cohort_triangle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actual revenue by operator, weekly cohort and period."""
    return actuals.cohort_triangle(
        open_warehouse(spark, data_dir).subscribers(WEEKLY), WEEKLY
    )


def refit_region_priors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the expert-defined weekly priors with observed revenue and propose updated priors."""
    warehouse = open_warehouse(spark, data_dir)
    return actuals.refit_priors(
        warehouse.subscribers(WEEKLY), warehouse.priors(WEEKLY), WEEKLY
    )
