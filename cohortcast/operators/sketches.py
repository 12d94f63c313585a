"""Approximate distinct counts and quantiles using mergeable sketches of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    to_date,
    xxhash64,
)

from cohortcast.config import Cadence
from cohortcast.functions.calendar import sunday_on_or_after
from cohortcast.functions.curves import unpack_array
from cohortcast.functions.payments import total_paid
from cohortcast.operators.ledger import deduplicate_charges, is_payment
from cohortcast.operators.relational import explode_hierarchy, explode_constants

# HyperLogLog with 2^14 registers takes at most 16 KB and has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def _id_sketch() -> Column:
    # HLL sketches ignore empty strings; hashing first makes an empty id count like any other.
    return hll_sketch_agg(xxhash64("tracking_id"), HLL_LG_CONFIG_K).alias("ids")


def _estimate_distinct_ids() -> Column:
    return hll_sketch_estimate(hll_union_agg("ids"))


def summarize_volumes(subscribers: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return an exact `row_count` and an HLL sketch of `ids` per group. Summaries can be unioned across batches."""
    return subscribers.groupBy(*keys).agg(count("*").alias("row_count"), _id_sketch())


def roll_up_volumes(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Roll up row counts and estimated distinct ids (`volume`) to every key prefix. Depth 0 is the grand total."""
    return (
        explode_hierarchy(summaries, keys, keep_null_keys=True, top=0)
        .groupBy("depth", *keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            _estimate_distinct_ids().alias("volume"),
        )
    )


def compute_value_quantiles(
    subscribers: DataFrame,
    cadence: Cadence,
    keys: Sequence[str] = ("country", "network_operator"),
    percentiles: Sequence[int] = (50, 90, 99),
) -> DataFrame:
    """Compute the mean and approximate quantiles of first-year revenue for subscribers with a complete first year."""
    full_year_subscribers = subscribers.filter(
        col(cadence.last_payment).isNotNull()
    ).withColumn("value", total_paid(cadence))
    stats = full_year_subscribers.groupBy(*keys).agg(
        count("*").alias("subscribers"),
        avg("value").alias("mean_value"),
        percentile_approx(
            "value", [p / 100 for p in percentiles], QUANTILE_ACCURACY
        ).alias("quantiles"),
    )
    quantiles = unpack_array("quantiles", [f"p{p}" for p in percentiles])
    return stats.selectExpr(*keys, "subscribers", "mean_value", *quantiles)


def estimate_rolling_payers(charges: DataFrame, window_weeks: int = 4) -> DataFrame:
    """Return payments, revenue and estimated distinct `payers` per operator over rolling windows ending on Sundays.

    Payments are pre-aggregated by week, so only the weekly summaries are replicated across overlapping windows.
    """
    tracked_payments = charges.filter(is_payment() & col("tracking_id").isNotNull())
    weekly = (
        deduplicate_charges(tracked_payments, "tracking_id", "network_operator")
        .groupBy(
            "network_operator",
            sunday_on_or_after(to_date("charged_at")).alias("week_end"),
        )
        .agg(
            count("*").alias("payments"), F.sum("amount").alias("revenue"), _id_sketch()
        )
    )
    return (
        explode_constants(weekly, "days_later", range(0, 7 * window_weeks, 7))
        .groupBy("network_operator", date_add("week_end", "days_later").alias("as_of"))
        .agg(
            F.sum("payments").alias("payments"),
            F.sum("revenue").alias("revenue"),
            _estimate_distinct_ids().alias("payers"),
        )
    )
