"""Reports on subscriber and cohort forecasts and the acquisition cost limits derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortcast.config import MONTHLY, SEGMENT_KEYS, SERVED_CADENCES, WEEKLY, Cadence
from cohortcast.operators import acquisition, diagnostics, reports
from cohortcast.operators.forecasting import ScoringSet
from cohortcast.operators.payouts import payout_coverage
from cohortcast.operators.training import train_curves
from cohortcast.plans.modelling import (
    ForecastOutputs,
    predict,
    score_files,
    train,
    write_acquisition_report,
)
from cohortcast.queries.common import (
    DATA_END,
    run_both_cadences,
    forecast_all_subscribers,
    forecast_scoring_set,
    move_columns_first,
    open_warehouse,
    union_cadences,
)
from cohortcast.runtime import new_scratch_path, materialize, map_concurrently
from cohortcast.sources.model_store import ModelStore
from cohortcast.sources.warehouse import Warehouse

# Candidate acquisition costs per billed subscriber.
ACQUISITION_PRICES = (2, 5, 10)


def _segment_value(warehouse: Warehouse, cadence: Cadence) -> DataFrame:
    return reports.segment_value(
        forecast_all_subscribers(warehouse, cadence), warehouse.costs()
    )


def forecast_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 52 payments and their rates for each weekly subscriber, using the weekly model and priors."""
    return forecast_all_subscribers(
        open_warehouse(spark, data_dir), WEEKLY, SEGMENT_KEYS, keep_rows=True
    ).wide()


def forecast_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and write 12 payments and their rates for each monthly subscriber, using the stored model and priors."""
    warehouse = open_warehouse(spark, data_dir)
    output_dir = new_scratch_path(spark, "forecast")
    subscribers = warehouse.subscribers(MONTHLY)
    train(subscribers, f"{output_dir}/models", MONTHLY)
    predict(
        subscribers,
        output_dir,
        f"{output_dir}/models",
        MONTHLY,
        priors=warehouse.priors(MONTHLY),
    )
    return ForecastOutputs(spark, output_dir, MONTHLY).forecast.read()


def score_staged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score subscribers in the staged files that pass validation, using models trained on the subscriber tables."""
    warehouse = open_warehouse(spark, data_dir)
    output_dir = new_scratch_path(spark, "file-scores")
    store = ModelStore(spark, f"{output_dir}/models")
    map_concurrently(
        spark,
        lambda cadence: train(warehouse.subscribers(cadence), store.folder, cadence),
        SERVED_CADENCES,
    )
    priors = {cadence: warehouse.priors(cadence) for cadence in SERVED_CADENCES}
    forecasts = score_files(warehouse.extract_lines(), output_dir, store, priors)
    scores = union_cadences(
        {cadence: forecast.summary() for cadence, forecast in forecasts.items()}
    )
    return move_columns_first(scores, "file_name", "tracking_id")


def curve_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one curve per vintage, segment and product, and return its second rate, last rate and lifetime."""
    warehouse = open_warehouse(spark, data_dir)
    output_dir = new_scratch_path(spark, "catalog")

    def write_catalog(cadence: Cadence) -> DataFrame:
        forecast = forecast_all_subscribers(
            warehouse, cadence, SEGMENT_KEYS, keep_rows=True
        )
        catalog = ForecastOutputs(spark, output_dir, cadence).catalog.replace(
            reports.curve_catalog(forecast)
        )
        second_col, *middle_cols, last_col = cadence.final_rate_columns
        return catalog.drop(*middle_cols).withColumnsRenamed(
            {second_col: "second_rate", last_col: "last_rate"}
        )

    return run_both_cadences(spark, write_catalog)


def published_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the catalog, then export its curves in long format with cumulative lifetime as gzip text for serving."""
    warehouse = open_warehouse(spark, data_dir)
    output_dir = new_scratch_path(spark, "curves")

    def publish_curves(cadence: Cadence) -> DataFrame:
        forecast = forecast_all_subscribers(
            warehouse, cadence, SEGMENT_KEYS, keep_rows=True
        )
        return ForecastOutputs(
            spark, output_dir, cadence, gzip_curves=True
        ).write_curves(forecast)

    return run_both_cadences(spark, publish_curves)


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the forecast revenue per cohort and billing period."""
    warehouse = open_warehouse(spark, data_dir)
    output_dir = new_scratch_path(spark, "period-totals")

    def write_period_totals(cadence: Cadence) -> DataFrame:
        totals = reports.period_totals(forecast_all_subscribers(warehouse, cadence))
        ForecastOutputs(spark, output_dir, cadence).period_totals.replace(totals)
        return totals

    return run_both_cadences(spark, write_period_totals)


def segment_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write first-year revenue, subscriber count and revenue share per cohort, then read the report back."""
    warehouse = open_warehouse(spark, data_dir)
    output_dir = new_scratch_path(spark, "segment-value")

    def write_segment_value(cadence: Cadence) -> DataFrame:
        return ForecastOutputs(spark, output_dir, cadence).segment_value.replace(
            _segment_value(warehouse, cadence)
        )

    return run_both_cadences(spark, write_segment_value)


def restate_cohort_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restate each cohort's first-year value and maximum CPA, replacing forecasts with actuals where available."""
    warehouse = open_warehouse(spark, data_dir)

    def restate(cadence: Cadence) -> DataFrame:
        def build_scoring_set(subscribers: DataFrame) -> ScoringSet:
            actuals = reports.with_actuals(subscribers, cadence)
            return ScoringSet(
                actuals,
                cadence,
                reports.RESTATEMENT_GRAIN,
                sums=reports.RESTATEMENT_SUMS,
            )

        return reports.restate_value(
            forecast_scoring_set(warehouse, cadence, build_scoring_set),
            warehouse.costs(),
        )

    return run_both_cadences(spark, restate)


def value_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the forecast value per vintage that reports drop due to null keys or double-count due to duplicate IDs."""
    warehouse = open_warehouse(spark, data_dir)
    return run_both_cadences(
        spark,
        lambda cadence: reports.value_reconciliation(
            forecast_all_subscribers(warehouse, cadence)
        ),
    )


def revenue_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the remaining revenue from existing subscribers by country and calendar month."""
    warehouse = open_warehouse(spark, data_dir)

    def build_outlook(cadence: Cadence) -> DataFrame:
        forecast = forecast_all_subscribers(warehouse, cadence, reports.OUTLOOK_GRAIN)
        return reports.revenue_outlook(forecast, warehouse.costs(), DATA_END)

    return run_both_cadences(spark, build_outlook)


def forecast_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the contribution of the prior and each trained level to each segment's weekly forecast."""
    warehouse = open_warehouse(spark, data_dir)
    subscribers = warehouse.subscribers(WEEKLY)
    model = materialize(train_curves(subscribers, WEEKLY))
    return diagnostics.forecast_attribution(
        subscribers, model, warehouse.priors(WEEKLY), WEEKLY
    )


def payout_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each subscriber segment's revenue share and the fallback tier of the cost lookup that supplied it."""
    warehouse = open_warehouse(spark, data_dir)
    return payout_coverage(
        map(warehouse.subscribers, SERVED_CADENCES), warehouse.costs()
    )


def acquisition_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lifetime value and maximum acquisition cost per billed subscriber and per sign-up at four rollup levels."""
    warehouse = open_warehouse(spark, data_dir)
    output_dir = new_scratch_path(spark, "acquisition")
    return write_acquisition_report(
        _segment_value(warehouse, WEEKLY), warehouse.signups(), output_dir
    )


def top_advertisers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three operator-advertiser pairs per week and country, with their previous maximum CPA."""
    return acquisition.top_advertisers(
        _segment_value(open_warehouse(spark, data_dir), WEEKLY)
    )


def payback_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each cohort's payback period in weeks for each candidate acquisition cost per subscriber."""
    warehouse = open_warehouse(spark, data_dir)
    payback = acquisition.payback_periods(
        forecast_all_subscribers(warehouse, WEEKLY),
        warehouse.costs(),
        ACQUISITION_PRICES,
    )
    return payback.withColumnRenamed("vintage", WEEKLY.vintage_column)


def signup_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conversion rate from sign-ups to billed subscribers per week and segment."""
    warehouse = open_warehouse(spark, data_dir)
    return acquisition.signup_conversion(
        warehouse.subscribers(WEEKLY), warehouse.signups()
    )
