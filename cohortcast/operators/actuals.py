"""Aggregate actual cohort payments and compare them with expert priors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, try_divide, when

from cohortcast.config import Cadence
from cohortcast.functions.curves import or_zero, pack_array
from cohortcast.functions.keys import all_not_null
from cohortcast.operators.periods import PeriodBlockAggregator, by_period


def cohort_triangle(
    subscribers: DataFrame,
    cadence: Cadence,
    segment_keys: Sequence[str] = ("country", "network_operator"),
) -> DataFrame:
    """Compute payers, revenue and cumulative value per subscriber for each segment, vintage and observed period."""
    keys = [*segment_keys, cadence.vintage_column]
    aggregator = PeriodBlockAggregator(cadence.horizon)
    totals = (
        aggregator.split(
            subscribers.filter(all_not_null(segment_keys)).withColumn(
                "payments", pack_array(cadence.payment_columns)
            )
        )
        .groupBy(*keys, "block")
        .agg(
            aggregator.of_curves("count(get(payments, {0}))").alias("observed"),
            aggregator.of_curves("count_if(get(payments, {0}) > 0)").alias("payers"),
            aggregator.of_curves("sum(get(payments, {0}))").alias("revenue"),
        )
    )
    return (
        aggregator.to_points(
            totals.repartition(*keys), keys, ["observed", "payers", "revenue"]
        )
        .filter("observed > 0")
        .withColumn("mean_amount", col("revenue") / col("observed"))
        .withColumn(
            "value_to_date",
            F.sum("mean_amount").over(Window.partitionBy(*keys).orderBy("period")),
        )
    )


def observed_rates(
    subscribers: DataFrame,
    cadence: Cadence,
    keys: Sequence[str],
    together: Sequence[str] = (),
) -> DataFrame:
    """Compute observed payment rates per group and period, starting at period 2.

    Only rows where both the first payment and that period's payment are non-null contribute. `observed` counts them,
    `paid` and `first_paid` sum the two payments, and `rate` is their ratio (null if undefined).

    If `together` is given, the totals are repartitioned by those keys before being exploded to one row per period.
    Aggregating by those keys then needs no shuffle, and each task holds sums for its own keys rather than nearly all.
    """
    first_payment = cadence.first_payment
    aggregator = PeriodBlockAggregator(cadence.horizon - 1)
    later_payments = when(
        col(first_payment).isNotNull(), pack_array(cadence.payment_columns[1:])
    )
    totals = (
        aggregator.split(subscribers.withColumn("later", later_payments))
        .groupBy(*keys, "block")
        .agg(
            aggregator.of_curves("count(get(later, {0}))").alias("observed"),
            aggregator.of_curves("sum(get(later, {0}))").alias("paid"),
            aggregator.of_curves(
                f"sum(if(get(later, {{0}}) IS NULL, NULL, {first_payment}))"
            ).alias("first_paid"),
        )
    )
    if together:
        totals = totals.repartition(*together)
    period_totals = aggregator.to_points(
        totals, keys, ["observed", "paid", "first_paid"], first=2
    )
    return period_totals.withColumn("rate", try_divide("paid", "first_paid"))


def unpivot_priors(priors: DataFrame, cadence: Cadence) -> DataFrame:
    """Unpivot the priors to one row per region and period (from period 2), with `prior_rate` and `prior_weight`."""
    curves = {
        "prior_rate": pack_array(cadence.rate_columns),
        "prior_weight": pack_array(cadence.weight_columns),
    }
    return by_period(priors, ["region"], first_period=2, **curves)


def refit_priors(
    subscribers: DataFrame, priors: DataFrame, cadence: Cadence
) -> DataFrame:
    """Propose new regional rates by averaging the observed and prior rates, weighted by row count and prior weight."""
    observed = observed_rates(
        subscribers.filter(all_not_null(["region"])), cadence, ["region"]
    )
    joined = observed.join(
        unpivot_priors(priors, cadence), ["region", "period"], "full"
    )
    rate_weight_pairs = [
        (col("rate"), col("observed")),
        (col("prior_rate"), col("prior_weight")),
    ]
    weighted_sum = sum(or_zero(rate * weight) for rate, weight in rate_weight_pairs)
    total_weight = sum(
        or_zero(when(rate.isNotNull(), weight)) for rate, weight in rate_weight_pairs
    )
    return joined.select(
        "region",
        "period",
        or_zero("observed").alias("observed"),
        col("rate").alias("observed_rate"),
        "prior_rate",
        "prior_weight",
        try_divide(weighted_sum, total_weight).alias("proposed_rate"),
    )
