from datetime import date, timedelta

import pytest
from pyspark.sql.functions import lit

from cohortcast import schemas
from cohortcast.config import MONTHLY, WEEKLY, ModelSpec
from cohortcast.operators.models import model_to_long
from cohortcast.operators.training import train_curves
from cohortcast.plans.modelling import train
from cohortcast.sources.model_store import ModelStore
from tests.support import assert_same_rows, subscriber, subscribers
from tests.worked_example import TRAINING


def curves(model):
    return {
        tuple(row[1 : row.depth + 1]): (row.rates, row.weights)
        for row in model.collect()
    }


def test_trained_curves_match_worked_example(spark):
    expected = {
        ("AA",): ([83 / 210, 5 / 12, 3 / 10], [30, 50, 30]),
        ("AA", "o1"): ([1 / 5, 3 / 10, 1 / 10], [200, 300, 200]),
        ("AA", "o2"): ([1 / 2, 1 / 4, 0], [100, 100, 0]),
        ("AA", "o1", "x"): ([1 / 5, 3 / 10, 1 / 10], [2000, 3000, 2000]),
        ("AA", "o2", "y"): ([1 / 2, 1 / 4, 0], [1000, 1000, 0]),
    }
    assert curves(train_curves(subscribers(spark, MONTHLY, TRAINING), MONTHLY)) == {
        segment: (pytest.approx(rates + [0] * 8), weights + [0] * 8)
        for segment, (rates, weights) in expected.items()
    }


def test_direct_estimator_continues_after_zero_revenue_period(spark):
    model = train_curves(
        subscribers(spark, MONTHLY, TRAINING), MONTHLY, ModelSpec(estimator="direct")
    )
    assert curves(model)["AA", "o1"][0][1] == pytest.approx(2 / 5)


def test_keeps_inactive_segments_when_recruiting_only_is_disabled(spark):
    model = train_curves(
        subscribers(spark, MONTHLY, TRAINING), MONTHLY, ModelSpec(recruiting_only=False)
    )
    assert curves(model)["AA", "o3"][0][:3] == pytest.approx([0, 0.9, 0.7])


def test_filters_segments_by_first_trained_period_without_recent_cohorts(spark):
    rows = [
        subscriber(MONTHLY, "newest", "2021-12-01", [1], country="new"),
        subscriber(MONTHLY, "aged 5", "2021-07-01", [1] * 6, country="kept"),
        subscriber(MONTHLY, "aged 6", "2021-06-01", [1] * 7, country="dropped"),
    ]
    assert {
        segment[0]
        for segment in curves(train_curves(subscribers(spark, MONTHLY, rows), MONTHLY))
    } == {"kept"}


def test_first_half_year_trains_on_five_weekly_cohorts_and_second_on_all(spark):
    rows = [
        subscriber(WEEKLY, str(age), date(2019, 12, 2) - timedelta(weeks=age), [1] * 52)
        for age in range(61)
    ]
    _, weights = curves(train_curves(subscribers(spark, WEEKLY, rows), WEEKLY))[("AA",)]
    assert weights == [50] * 25 + [10 * (61 - period) for period in range(27, 53)]


def test_null_key_row_trains_only_parent_levels_and_rates_are_not_capped(spark):
    rows = [
        subscriber(MONTHLY, "a", "2021-01-01", [1, 3], network_operator=None),
        subscriber(MONTHLY, "b", "2021-03-01", [1]),
    ]
    curves_by_segment = curves(train_curves(subscribers(spark, MONTHLY, rows), MONTHLY))
    assert {segment: rates[0] for segment, (rates, _) in curves_by_segment.items()} == {
        ("AA",): 3
    }


def test_training_preserves_models_for_other_cadences_and_weeks(spark, folder):
    monthly_model = train(
        subscribers(spark, MONTHLY, TRAINING), folder, MONTHLY, run_week=202110
    )
    assert train(
        subscribers(spark, WEEKLY, []), folder, WEEKLY, run_week=202110
    ).isEmpty()
    train(subscribers(spark, MONTHLY, TRAINING[3:]), folder, MONTHLY, run_week=202111)
    assert_same_rows(
        model_to_long(ModelStore(spark, folder).load(MONTHLY, 202110)),
        model_to_long(monthly_model),
    )
    with pytest.raises(FileNotFoundError):
        ModelStore(spark, folder).load(MONTHLY)


def test_missing_period_column_or_wrong_type_raises_schema_error(spark, folder):
    invalid_df = (
        subscribers(spark, MONTHLY, TRAINING)
        .drop("month07")
        .withColumn("month02", lit("1"))
    )
    with pytest.raises(
        schemas.SchemaError, match="month02 is string, not double; month07 is missing"
    ):
        train(invalid_df, folder, MONTHLY)


@pytest.mark.parametrize(
    "settings", [{"levels": ()}, {"multipliers": (1, 2)}, {"estimator": "guess"}]
)
def test_model_spec_rejects_invalid_settings(settings):
    with pytest.raises(ValueError):
        ModelSpec(**settings)
