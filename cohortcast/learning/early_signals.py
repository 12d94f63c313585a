"""Models that predict lapse risk and first-year value from a weekly subscriber's first four payments.

Both are L2-regularized regressions on the payment pattern and on hashed segment attributes. Feature hashing needs no
special handling for null or unseen values, and avoids collecting a vocabulary of advertisers. Rows with identical
features and label are aggregated into one weighted example before MLlib iterates over them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import approx_count_distinct, col, expr, greatest, lit, when

from cohortcast.config import WEEKLY
from cohortcast.functions.curves import or_zero, ratio_or_zero
from cohortcast.functions.keys import all_not_null
from cohortcast.functions.payments import total_paid
from cohortcast.learning.used_buckets import UsedBucketSelector
from cohortcast.runtime import materialize

EARLY_WEEKS = WEEKLY.payment_columns[:4]
NEXT_WEEKS = WEEKLY.payment_columns[4:8]

_ATTRIBUTES = (
    "pid",
    "periodicity",
    "region",
    "country",
    "network_operator",
    "advertiser",
)
# Payment patterns are far more predictive than any one segment. Scaling their indicators up weakens their regularization.
_PATTERN_SCALE = 4.0
# L2 penalties. The larger the penalty, the more subscribers a segment needs to get a meaningful coefficient.
_RISK_PENALTY = 40.0
_VALUE_PENALTY = 150.0
# Up to this many buckets, keeping the unused ones is cheaper than pruning them.
_FEW_BUCKETS = 4096


@dataclass(frozen=True)
class TrainingConfig:
    """Feature hashing and optimizer settings.

    Attributes:
        buckets_per_value: Hash buckets per distinct attribute value. About one value in this many has a hash collision.
        max_buckets: Bucket limit, as MLlib holds a coefficient per used bucket on every executor. Collisions increase
            once it is reached.
        passes: Maximum number of optimizer iterations. Later ones only refine the coefficients of rare segments.
    """

    buckets_per_value: int = 16
    max_buckets: int = 1 << 22
    passes: int = 30


def _feature_columns() -> dict[str, Column]:
    """Build the features: a one-hot encoded early payment pattern, a refund indicator, and the segment attributes."""
    pattern = " + ".join(
        f"if({week} > 0, {1 << index}, 0)" for index, week in enumerate(EARLY_WEEKS)
    )
    indicators = {
        f"pattern{code}": f"{pattern} = {code}" for code in range(1 << len(EARLY_WEEKS))
    }
    indicators["refunded"] = f"least({', '.join(EARLY_WEEKS)}) < 0"
    features = {
        f"_{name}": f"if({condition}, {_PATTERN_SCALE}D, 0D)"
        for name, condition in indicators.items()
    }
    # Cross each attribute with whether the last early week was paid, so a segment gets a coefficient for each case.
    state = f"if({EARLY_WEEKS[-1]} > 0, 'paying:', 'silent:')"
    features |= {f"_{name}": f"concat({state}, {name})" for name in _ATTRIBUTES}
    return {name: expr(sql) for name, sql in features.items()}


def _fit(
    df: DataFrame,
    label: Column,
    estimator: LinearRegression | LogisticRegression,
    penalty: float,
    config: TrainingConfig,
) -> PipelineModel:
    features = _feature_columns()
    examples = (
        df.withColumns(features)
        .groupBy(*features, label.cast("double").alias("label"))
        .count()
    )
    # Two dummy examples of negligible weight keep the fit defined when the input is empty or has only one label value.
    dummy_examples = df.sparkSession.range(2, numPartitions=1).selectExpr(
        "double(id) AS label", "0.001D AS count"
    )
    examples = materialize(
        examples.unionByName(dummy_examples, allowMissingColumns=True)
    )
    distinct_counts = (approx_count_distinct(f"_{name}", 0.15) for name in _ATTRIBUTES)
    total_weight, cardinality = examples.agg(
        F.sum("count"), sum(distinct_counts) + len(features)
    ).first()
    num_buckets = min(
        1 << (cardinality * config.buckets_per_value).bit_length(), config.max_buckets
    )
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=num_buckets
    )
    estimator.setParams(
        weightCol="count", standardization=False, regParam=penalty / total_weight
    )
    estimator.setMaxIter(config.passes)
    if num_buckets <= _FEW_BUCKETS:
        return Pipeline(stages=[hasher, estimator]).fit(examples)
    if estimator.hasParam("solver"):
        # For short vectors MLlib would choose the normal equation solver, which transfers a value per pair of buckets.
        estimator.setSolver("l-bfgs")
    selector = UsedBucketSelector.of(hasher.transform(examples))
    # Materialize because MLlib scans its input more than once before it starts to iterate.
    pruned_examples = materialize(
        selector.transform(
            hasher.transform(examples).select("features", "label", "count")
        )
    )
    return PipelineModel([hasher, selector, estimator.fit(pruned_examples)])


def with_lapse_label(subscribers: DataFrame) -> DataFrame:
    """Keep rows whose first eight weeks are observed and add `lapsed`: no payment in weeks five to eight."""
    observed = subscribers.filter(all_not_null([*EARLY_WEEKS, *NEXT_WEEKS]))
    return observed.withColumn("lapsed", greatest(*NEXT_WEEKS) <= 0)


def fit_lapse_risk(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> PipelineModel:
    return _fit(labelled, col("lapsed"), LogisticRegression(), _RISK_PENALTY, config)


def score_lapse_risk(model: PipelineModel, subscribers: DataFrame) -> DataFrame:
    """Add `risk`, the predicted probability of no payment in weeks five to eight."""
    scored = model.transform(subscribers.withColumns(_feature_columns()))
    return scored.select(
        *subscribers.columns, vector_to_array(col("probability"))[1].alias("risk")
    )


def with_first_year_value(subscribers: DataFrame) -> DataFrame:
    """Keep rows with a complete first year and add that year's revenue as `actual_value`."""
    return subscribers.filter(all_not_null([WEEKLY.last_payment])).withColumn(
        "actual_value", total_paid(WEEKLY)
    )


def _early_value() -> Column:
    return sum(map(or_zero, EARLY_WEEKS))


def _price() -> Column:
    """Return the list price if it is positive, otherwise the largest early payment, floored at 0."""
    return when(col("price_point") > 0, col("price_point")).otherwise(
        greatest(lit(0.0), *EARLY_WEEKS)
    )


def fit_first_year_value(
    labelled: DataFrame, config: TrainingConfig = TrainingConfig()
) -> PipelineModel:
    """Fit the remaining first-year revenue as a multiple of the price, so the model generalizes across price points."""
    remaining_payments = (col("actual_value") - _early_value()) / _price()
    return _fit(
        labelled.filter(_price() > 0),
        remaining_payments,
        LinearRegression(),
        _VALUE_PENALTY,
        config,
    )


def score_first_year_value(model: PipelineModel, subscribers: DataFrame) -> DataFrame:
    """Add `predicted_value`: the early payments plus the predicted remaining revenue, floored at 0."""
    scored = model.transform(subscribers.withColumns(_feature_columns()))
    value = greatest(
        _early_value() + _price() * greatest("prediction", lit(0.0)), lit(0.0)
    )
    return scored.select(*subscribers.columns, value.alias("predicted_value"))


def baseline_value_multiple(labelled: DataFrame) -> float:
    """Return the value model's baseline: the overall ratio of first-year revenue to first payments."""
    return labelled.agg(
        ratio_or_zero(F.sum("actual_value"), F.sum(WEEKLY.first_payment))
    ).first()[0]
