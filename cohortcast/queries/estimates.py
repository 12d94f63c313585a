"""Estimation reports: sketches, bootstrap intervals, fitted curves and machine learning models."""

from __future__ import annotations

from datetime import date

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from cohortcast.config import LEVELS, MONTHLY, WEEKLY
from cohortcast.functions.curves import or_zero
from cohortcast.learning import bootstrap, curve_fits, early_signals
from cohortcast.learning.clusters import cluster_curves
from cohortcast.learning.credibility import compare_weightings, fit_credibility_curves
from cohortcast.learning.hazard import fit_cancellation_hazard
from cohortcast.learning.payment_states import project_states
from cohortcast.operators import sketches
from cohortcast.operators.ledger import subscription_terms
from cohortcast.operators.training import train_curves
from cohortcast.queries.common import (
    BACKTEST_DAYS,
    DATA_END,
    run_both_cadences,
    open_warehouse,
)
from cohortcast.runtime import new_scratch_path
from cohortcast.sources.stored import StoredTable

# Training cutoffs: subscribers who joined before these dates are used for training, and the rest are scored.
RISK_TRAINED_BEFORE = date(2020, 10, 1)
VALUE_TRAINED_BEFORE = date(2020, 1, 1)


def approx_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct weekly subscribers at every report level by rolling up sketches stored at the finest grain."""
    keys = [*LEVELS, WEEKLY.vintage_column]
    summaries = sketches.summarize_volumes(
        open_warehouse(spark, data_dir).subscribers(WEEKLY), keys
    )
    return sketches.roll_up_volumes(
        StoredTable(spark, new_scratch_path(spark, "volumes")).replace(summaries), keys
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of actual first-year revenue per subscriber, by country and operator."""
    warehouse = open_warehouse(spark, data_dir)
    return run_both_cadences(
        spark,
        lambda cadence: sketches.compute_value_quantiles(
            warehouse.subscribers(cadence), cadence
        ),
    )


def approx_rolling_payers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct paying subscribers per operator over a rolling four-week window ending each Sunday."""
    return sketches.estimate_rolling_payers(open_warehouse(spark, data_dir).charges())


def lifetime_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each country's actual first-year lifetime with a 90% bootstrap confidence interval."""
    return bootstrap.lifetime_intervals(
        open_warehouse(spark, data_dir).subscribers(WEEKLY), WEEKLY
    )


def monotone_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth the weekly model's noisy rates into non-increasing curves."""
    return curve_fits.monotone_curves(
        train_curves(open_warehouse(spark, data_dir).subscribers(WEEKLY), WEEKLY)
    )


def fit_decay_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a power-law decay to each operator's weekly revenue and project the lifetime over two years."""
    return curve_fits.fit_decay(
        open_warehouse(spark, data_dir).subscribers(WEEKLY), WEEKLY
    )


def fit_beta_geometric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a beta-geometric model of weekly cancellation per country and plan, and estimate subscription duration."""
    return curve_fits.fit_beta_geometric(
        subscription_terms(open_warehouse(spark, data_dir).subscriptions(), DATA_END)
    )


def vintage_period_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Separate each monthly vintage's quality factor from period decay, and project its full first-year value."""
    return curve_fits.fit_vintage_period_factors(
        open_warehouse(spark, data_dir).subscribers(MONTHLY), MONTHLY
    )


def payment_state_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each country's paying and lapsed shares over two years from observed state transitions."""
    return project_states(open_warehouse(spark, data_dir).subscribers(WEEKLY))


def _save_and_reload(spark: SparkSession, model: PipelineModel) -> PipelineModel:
    model_path = new_scratch_path(spark, "early-signals")
    model.save(model_path)
    return PipelineModel.load(model_path)


def learn_lapse_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score later subscribers' risk of paying nothing in weeks 5-8, using a saved model trained on earlier ones."""
    labeled_df = early_signals.with_lapse_label(
        open_warehouse(spark, data_dir).subscribers(WEEKLY)
    )
    is_train = col("joined_date") < RISK_TRAINED_BEFORE
    model = _save_and_reload(
        spark, early_signals.fit_lapse_risk(labeled_df.filter(is_train))
    )
    scored_df = early_signals.score_lapse_risk(model, labeled_df.filter(~is_train))
    return scored_df.select("tracking_id", "joined_date", "lapsed", "risk")


def learn_first_year_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict later subscribers' first-year revenue using a saved model trained on earlier ones.

    The result includes a baseline that scales the first payment by a single multiplier.
    """
    labeled_df = early_signals.with_first_year_value(
        open_warehouse(spark, data_dir).subscribers(WEEKLY)
    )
    is_train = col("joined_date") < VALUE_TRAINED_BEFORE
    model = _save_and_reload(
        spark, early_signals.fit_first_year_value(labeled_df.filter(is_train))
    )
    baseline = or_zero(WEEKLY.first_payment) * early_signals.baseline_value_multiple(
        labeled_df.filter(is_train)
    )
    scored_df = early_signals.score_first_year_value(
        model, labeled_df.filter(~is_train)
    ).withColumn("baseline_value", baseline)
    return scored_df.select(
        "tracking_id",
        "joined_date",
        "actual_value",
        "baseline_value",
        "predicted_value",
    )


def learn_cancellation_hazard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the effects of country, advertiser and plan on the cancellation hazard, controlling for each other."""
    return fit_cancellation_hazard(
        subscription_terms(open_warehouse(spark, data_dir).subscriptions(), DATA_END)
    )


def learn_curve_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group segments into five clusters by their monthly revenue curves."""
    return cluster_curves(open_warehouse(spark, data_dir).subscribers(MONTHLY), MONTHLY)


def learn_hierarchical_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit weekly curves with 90% credible intervals and data-driven shrinkage toward operator, country and prior."""
    warehouse = open_warehouse(spark, data_dir)
    return fit_credibility_curves(
        warehouse.subscribers(WEEKLY), warehouse.priors(WEEKLY), WEEKLY
    )


def learned_weight_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecast accuracy of hierarchical curves and fixed weights in each of the four backtest folds."""
    warehouse = open_warehouse(spark, data_dir)
    return compare_weightings(
        warehouse.subscribers(WEEKLY), warehouse.priors(WEEKLY), WEEKLY, BACKTEST_DAYS
    )
