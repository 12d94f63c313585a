"""Test hierarchical credibility curves on subscribers simulated from known rates and on real holdout data."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, element_at, spark_partition_id, xxhash64

from cohortcast import schemas
from cohortcast.config import LEVELS, MONTHLY, SEGMENT_KEYS, WEEKLY, ModelSpec
from cohortcast.learning.credibility import (
    SOURCES,
    fit_credibility_curves,
    fit_fold_curves,
    build_learned_model,
)
from cohortcast.operators.actuals import observed_rates
from cohortcast.operators.backtesting import filter_by_fold
from cohortcast.operators.extracts import snapshot_as_of
from cohortcast.operators.forecasting import blend_sources, blended_curve, match_sources
from cohortcast.operators.training import train_curves
from cohortcast.queries.estimates import learned_weight_backtest
from cohortcast.queries.runs import estimator_comparison
from cohortcast.runtime import materialize
from cohortcast.sources.warehouse import Warehouse
from tests.support import assert_same_rows, make_df, subscriber, subscribers
from tests.worked_example import PRIORS, TRAINING

SHARE_COLUMNS = [f"{source}_share" for source in SOURCES]


def fit_simulated_subscribers(spark, advertiser_spread):
    """Fit curves to simulated subscribers and return advertiser-level points with the true rate in `truth`."""
    rng = np.random.default_rng(3)
    rows = []
    true_rates = {}
    for country in "ABCDEF":
        country_rate = rng.normal(0.5, 0.06)
        for operator in "opq":
            operator_rate = rng.normal(country_rate, 0.04)
            for advertiser, size in zip("vwxyz", (3, 6, 12, 30, 90)):
                keys = {
                    "country": country,
                    "network_operator": operator,
                    "advertiser": advertiser,
                }
                rate = true_rates[country, operator, advertiser] = rng.normal(
                    operator_rate, advertiser_spread
                )
                for i in range(size):
                    payments = [2.0, *(2.0 * (rng.random(11) < rate))]
                    rows.append(
                        subscriber(
                            MONTHLY, "id", date(2020, 1 + i % 6, 1), payments, **keys
                        )
                    )
    priors_df = make_df(
        spark,
        schemas.priors(MONTHLY),
        [{"region": "R1", **dict.fromkeys(MONTHLY.rate_columns, 0.5)}],
    )
    fitted_pdf = (
        fit_credibility_curves(subscribers(spark, MONTHLY, rows), priors_df, MONTHLY)
        .where("depth = 3")
        .toPandas()
    )
    return fitted_pdf.assign(
        truth=[
            true_rates[key] for key in fitted_pdf[list(LEVELS)].itertuples(index=False)
        ]
    )


@pytest.fixture(scope="module")
def differing(spark):
    return fit_simulated_subscribers(spark, advertiser_spread=0.1)


def test_blended_rate_has_lower_error_than_raw_segment_rate(differing):
    blended_error, raw_error = (
        np.linalg.norm(differing[name] - differing.truth)
        for name in ("rate", "own_rate")
    )
    assert blended_error < 0.6 * raw_error


def test_interval_coverage_is_about_90_percent(differing):
    assert (
        0.84
        < differing.truth.between(differing.lower_bound, differing.upper_bound).mean()
        < 0.96
    )


def test_credibility_weight_increases_with_segment_size(differing):
    assert differing.groupby("observed").advertiser_share.mean().is_monotonic_increasing
    assert (differing[SHARE_COLUMNS] >= 0).all(axis=None)
    np.testing.assert_allclose(differing[SHARE_COLUMNS].sum(axis=1), 1)


def test_advertiser_weight_matches_true_variance_ratio(differing):
    between_var = (
        differing.groupby(["country", "network_operator", "period"]).truth.var().mean()
    )
    sampling_var = (differing.truth * (1 - differing.truth)).mean() / differing.observed
    assert differing.advertiser_share.mean() == pytest.approx(
        (between_var / (between_var + sampling_var)).mean(), abs=0.05
    )


def test_advertisers_with_equal_rates_shrink_to_parent_levels(spark):
    assert (
        fit_simulated_subscribers(spark, advertiser_spread=0).advertiser_share.mean()
        < 0.1
    )


def test_edge_case_tables_give_finite_intervals_and_unique_segments(spark, odd_tables):
    warehouse = Warehouse(spark, odd_tables)
    fitted_pdf = fit_credibility_curves(
        warehouse.subscribers(WEEKLY), warehouse.priors(WEEKLY), WEEKLY
    ).toPandas()
    assert set(fitted_pdf.depth) == {0, 1, 2, 3}
    assert not fitted_pdf.duplicated(["depth", "region", *LEVELS, "period"]).any()
    assert (
        (fitted_pdf.lower_bound < fitted_pdf.rate)
        & (fitted_pdf.rate < fitted_pdf.upper_bound)
    ).all()
    assert (fitted_pdf.lower_bound[fitted_pdf.rate >= 0] >= 0).all()


def test_new_advertiser_falls_back_to_operator_curve_with_wider_interval(spark):
    rows = [*TRAINING, subscriber(MONTHLY, "new", "2021-05-05", [10], advertiser="new")]
    curves_df = fit_credibility_curves(
        subscribers(spark, MONTHLY, rows),
        make_df(spark, schemas.priors(MONTHLY), PRIORS),
        MONTHLY,
    )
    advertiser_pdf, operator_pdf = (
        curves_df.where(condition).orderBy("period").toPandas()
        for condition in ("advertiser = 'new'", "depth = 2 AND network_operator = 'o1'")
    )
    assert list(advertiser_pdf.period) == list(MONTHLY.later_periods)
    assert list(advertiser_pdf.rate) == list(operator_pdf.rate)
    assert (advertiser_pdf.upper_bound > operator_pdf.upper_bound).all()


def test_learned_weights_outperform_fixed_weights_on_holdout(spark, sample_tables):
    warehouse = Warehouse(spark, sample_tables)
    is_holdout = xxhash64("tracking_id") > 0
    subscribers_df = warehouse.subscribers(WEEKLY)
    priors_df = warehouse.priors(WEEKLY)
    curves_df = fit_credibility_curves(
        subscribers_df.where(~is_holdout), priors_df, WEEKLY
    )
    learned_df = curves_df.select(*LEVELS, "period", col("rate").alias("learned"))
    model = train_curves(
        subscribers_df.where(~is_holdout),
        WEEKLY,
        ModelSpec(estimator="direct", recruiting_only=False),
    )
    actual_df = observed_rates(
        subscribers_df.where(is_holdout), WEEKLY, SEGMENT_KEYS
    ).join(learned_df, [*LEVELS, "period"])
    comparison_df = blend_sources(
        match_sources(actual_df, materialize(model), priors_df, WEEKLY), WEEKLY
    )
    fixed_rate = element_at(blended_curve(), col("period"))
    errors = [
        F.sum(F.abs(rate * col("first_paid") - col("paid")))
        for rate in (col("learned"), fixed_rate)
    ]
    learned_error, fixed_error = comparison_df.agg(*errors).first()
    assert learned_error < 0.95 * fixed_error


def test_standard_blend_of_learned_model_reproduces_learned_rates(spark, sample_tables):
    warehouse = Warehouse(spark, sample_tables)
    curves_df = fit_credibility_curves(
        warehouse.subscribers(MONTHLY), warehouse.priors(MONTHLY), MONTHLY
    )
    points_df = curves_df.select(*SEGMENT_KEYS, "period", "rate")
    blended_df = blend_sources(
        match_sources(points_df, *build_learned_model(curves_df, MONTHLY), MONTHLY),
        MONTHLY,
    )
    blended_rate = element_at(blended_curve(), col("period"))
    assert_same_rows(
        blended_df.select(*SEGMENT_KEYS, "period", blended_rate.alias("rate")),
        points_df,
    )


def test_learned_weights_outperform_fixed_weights_in_every_backtest_fold(
    spark, sample_tables
):
    errors_df = materialize(learned_weight_backtest(spark, sample_tables)).orderBy(
        "as_of"
    )
    fixed_df, learned_df = (
        errors_df.where(col("weighting") == name).drop("weighting")
        for name in ("fixed", "learned")
    )
    assert_same_rows(
        fixed_df,
        estimator_comparison(spark, sample_tables)
        .where("estimator = 'chained'")
        .drop("estimator"),
    )
    assert errors_df.count() == 8
    for fixed_row, learned_row in zip(
        fixed_df.collect(), learned_df.collect(), strict=True
    ):
        assert (learned_row.buckets, learned_row.actual) == pytest.approx(
            (fixed_row.buckets, fixed_row.actual)
        )
        assert learned_row.weighted_error < fixed_row.weighted_error


def test_future_payments_do_not_leak_into_fold_curves(spark, sample_tables):
    warehouse = Warehouse(spark, sample_tables)
    as_of = date(2020, 10, 30)
    subscribers_df = warehouse.subscribers(MONTHLY)
    priors_df = warehouse.priors(MONTHLY)
    fold_df = filter_by_fold(
        fit_fold_curves(subscribers_df, priors_df, MONTHLY, [date(2021, 3, 14), as_of]),
        as_of,
    )
    assert_same_rows(
        fold_df,
        fit_credibility_curves(
            snapshot_as_of(subscribers_df, MONTHLY, as_of), priors_df, MONTHLY
        ),
    )


def test_cohorts_are_partitioned_by_segment_before_exploding_periods(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    subscribers_df = subscribers(
        session,
        MONTHLY,
        [
            subscriber(
                MONTHLY,
                f"s{n}",
                date(2020, 1 + n % 12, 5),
                [2, 1],
                advertiser=f"a{n % 7}",
            )
            for n in range(84)
        ],
    )
    keys = [*LEVELS, MONTHLY.vintage_column]
    partitioned_df = materialize(
        observed_rates(subscribers_df, MONTHLY, keys, together=LEVELS)
    )
    assert (
        partitioned_df.select("advertiser", spark_partition_id()).distinct().count()
        == 7
    )
    assert_same_rows(partitioned_df, observed_rates(subscribers_df, MONTHLY, keys))
