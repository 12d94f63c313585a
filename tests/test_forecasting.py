import gzip
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cohortcast import schemas
from cohortcast.config import COHORT_KEYS, MONTHLY
from cohortcast.operators import reports
from cohortcast.operators.acquisition import acquisition_report
from cohortcast.operators.forecasting import Forecast, ScoringSet
from cohortcast.operators.quality import DuplicateKeyError
from cohortcast.plans.modelling import ForecastOutputs, predict, train
from cohortcast.sources.model_store import ModelStore
from cohortcast.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted,
    subscriber,
    subscribers,
)
from tests.worked_example import COSTS, PRIORS, SCORING, TRAINING

ALL_SOURCES_RATES = [3513 / 16310, 1243 / 4140, 483 / 4660]


@pytest.fixture(scope="module")
def models(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("models"))
    train(subscribers(spark, MONTHLY, TRAINING), folder, MONTHLY)
    return ModelStore(spark, folder)


@pytest.fixture(scope="module")
def forecast_of(spark, models):
    def make_forecast(rows):
        scoring_set = ScoringSet(
            subscribers(spark, MONTHLY, rows), MONTHLY, COHORT_KEYS
        )
        return Forecast(
            scoring_set,
            models.load(MONTHLY),
            make_df(spark, schemas.priors(MONTHLY), PRIORS),
        )

    return make_forecast


@pytest.fixture(scope="module")
def forecast(forecast_of):
    return forecast_of(SCORING)


def test_forecast_blends_all_matching_sources(forecast):
    columns = MONTHLY.final_rate_columns[:3]
    rates = {
        row.tracking_id: [row[name] for name in columns]
        for row in forecast.wide().collect()
    }
    assert rates == {
        "p1": pytest.approx(ALL_SOURCES_RATES),
        "p2": pytest.approx(ALL_SOURCES_RATES),
        "p3": pytest.approx([433 / 910, 11 / 36, 43 / 260]),
        "p4": [1 / 2, 1 / 4, 1 / 8],
        "p5": [0, 0, 0],
        "p6": [0, 0, 0],
    }


def test_segment_value_falls_back_to_coarser_payouts(spark, forecast):
    value_df = reports.segment_value(forecast, make_df(spark, schemas.COSTS, COSTS))
    assert collect_sorted(
        value_df, "country", "advertiser", "volume", "amount", "payout"
    ) == [
        pytest.approx(("AA", "x", 2, 48.578368, 0.6)),
        pytest.approx(("AA", "y", 1, 0, 0.5)),
        pytest.approx(("AA", "z", 1, 19.467643, 0.3)),
        pytest.approx(("BB", "x", 1, 15, 0.4)),
        pytest.approx(("CC", "x", 1, 5, 0)),
    ]


def test_period_totals_sum_to_segment_value(forecast):
    totals_df = (
        reports.period_totals(forecast)
        .groupBy(*COHORT_KEYS)
        .agg(F.sum("prediction").alias("amount"))
    )
    assert_same_rows(
        totals_df, reports.segment_value(forecast, None).select(*COHORT_KEYS, "amount")
    )


def test_curves_are_written_sorted_with_cumulative_lifetime(spark, folder, forecast):
    outputs = ForecastOutputs(spark, folder, MONTHLY)
    outputs.write_curves(forecast)
    files = sorted(Path(outputs.curves.data_folders()[0]).glob("*.csv"))
    points = [
        line.split(";") for file in files for line in file.read_text().splitlines()[1:]
    ]
    assert len(points) == 36
    assert points == sorted(points)
    assert [float(point[-1]) for point in points[:12]] == pytest.approx(
        [1, 1.215389, 1.515631] + [1.619279] * 9
    )


def test_gzip_curves_preserve_content_and_reduce_size(spark, folder, forecast):
    plain_outputs = ForecastOutputs(spark, f"{folder}/plain", MONTHLY)
    gzip_outputs = ForecastOutputs(spark, f"{folder}/packed", MONTHLY, gzip_curves=True)
    assert_same_rows(
        gzip_outputs.write_curves(forecast), plain_outputs.write_curves(forecast)
    )
    uncompressed, compressed = (
        b"".join(
            file.read_bytes()
            for file in sorted(Path(outputs.curves.data_folders()[0]).glob("part-*"))
        )
        for outputs in (plain_outputs, gzip_outputs)
    )
    assert gzip.decompress(compressed) == uncompressed
    assert len(compressed) < len(uncompressed) / 2


def test_cohort_is_not_published_when_min_id_has_zero_payment(forecast_of):
    catalog_df = reports.curve_catalog(
        forecast_of([*SCORING, subscriber(MONTHLY, "p0", "2021-05-05", [0])])
    )
    assert ("p0", 1) in collect_sorted(catalog_df, "tracking_id", "lifetime")
    published_df = reports.build_published_curves(catalog_df, MONTHLY)
    assert set(collect_sorted(published_df, "country", "advertiser")) == {
        ("AA", "z"),
        ("BB", "x"),
    }


def test_duplicate_id_rows_share_weighted_average_forecast(forecast_of):
    prior_only = SCORING[3]
    unmatched = {**SCORING[4], "tracking_id": "p4", "month01": 2}
    pooled = forecast_of([prior_only, prior_only, unmatched])
    assert collect_sorted(pooled.summary()) == [pytest.approx(("p4", 6, 4, 13, 13 / 6))]
    assert collect_sorted(
        reports.segment_value(pooled, None), "country", "amount", "volume"
    ) == [("BB", 26, 1), ("CC", 13, 1)]


@settings(max_examples=3, deadline=None, database=None)
@given(
    st.lists(
        st.none() | st.integers(-400, 400).map(lambda n: n / 4), min_size=5, max_size=20
    )
)
def test_forecast_scales_with_first_payment_and_ignores_later_payments(
    forecast_of, first_payments
):
    rows = [
        subscriber(MONTHLY, f"{i:02d}", "2021-05-05", [payment, 99])
        for i, payment in enumerate(first_payments)
    ]
    values = [
        value
        for _, value in collect_sorted(
            forecast_of(rows).summary(), "tracking_id", "forecast_value"
        )
    ]
    assert values == pytest.approx(
        [(payment or 0) * (1 + sum(ALL_SOURCES_RATES)) for payment in first_payments]
    )


def test_predict_without_priors_writes_and_returns_same_forecast(spark, folder, models):
    result = predict(
        subscribers(spark, MONTHLY, SCORING), folder, models.folder, MONTHLY
    )
    assert ("p4", 8, 1) in collect_sorted(
        result.summary(), "tracking_id", "forecast_value", "lifetime"
    )
    assert_same_rows(
        ForecastOutputs(spark, folder, MONTHLY).forecast.read(), result.wide()
    )


def test_predict_rejects_duplicate_ids_when_pooling_is_disabled(spark, folder, models):
    subscribers_df = subscribers(spark, MONTHLY, [*SCORING, SCORING[3]])
    with pytest.raises(DuplicateKeyError, match="'p4' has 2 rows"):
        predict(subscribers_df, folder, models.folder, MONTHLY, pool_repeated_ids=False)


def test_predict_rejects_duplicate_region_priors_and_null_ids(spark, folder, models):
    subscribers_df = subscribers(spark, MONTHLY, SCORING)
    duplicate_priors_df = make_df(spark, schemas.priors(MONTHLY), PRIORS * 2)
    with pytest.raises(DuplicateKeyError, match="region 'R1' has 2 rows"):
        predict(
            subscribers_df, folder, models.folder, MONTHLY, priors=duplicate_priors_df
        )
    with pytest.raises(Exception, match="a subscriber lacks one of"):
        predict(subscribers_df.replace("p1", None), folder, models.folder, MONTHLY)


def test_acquisition_rollup_averages_payouts_and_reaggregates_signups(spark):
    cohort = (202101, "AA", "WEEK")
    key_schema = (
        "country string, periodicity string, network_operator string, advertiser string"
    )
    value_df = spark.createDataFrame(
        [
            (*cohort, "o1", "x", 100.0, 10, 0.2),
            (*cohort, "o1", "y", 60.0, 4, 0.4),
            (*cohort, "o2", "x", 40.0, 2, 0.9),
        ],
        f"vintage long, {key_schema}, amount double, volume long, payout double",
    )
    signups_df = spark.createDataFrame(
        [(*cohort, "o1", "x", 20), (*cohort, "o1", "y", 0), (*cohort, "o3", "x", 30)],
        f"joined_week long, {key_schema}, joins long",
    )
    report_df = acquisition_report(value_df, signups_df).filter(
        "report_level != 'periodicity'"
    )
    assert collect_sorted(
        report_df,
        "network_operator",
        "advertiser",
        "payout",
        "joins",
        "bltv",
        "maxcpa",
        "jltv",
        "maxcpo",
    ) == [
        pytest.approx((None, None, 0.6, 50, 12.5, 7.5, 4, 2.4)),
        pytest.approx(("o1", None, 0.3, 20, 160 / 14, 48 / 14, 8, 2.4)),
        pytest.approx(("o1", "x", 0.2, 20, 10, 2, 5, 1)),
        pytest.approx(("o1", "y", 0.4, 0, 15, 6, None, None)),
        pytest.approx(("o2", None, 0.9, None, 20, 18, 0, 0)),
        pytest.approx(("o2", "x", 0.9, None, 20, 18, 0, 0)),
    ]


def test_forecast_omits_regional_source_when_warehouse_has_no_priors(
    spark, folder, models
):
    scoring_set = ScoringSet(subscribers(spark, MONTHLY, SCORING), MONTHLY)
    result = Forecast(
        scoring_set, models.load(MONTHLY), Warehouse(spark, folder).priors(MONTHLY)
    )
    assert ("p4", 1) in collect_sorted(result.summary(), "tracking_id", "lifetime")
