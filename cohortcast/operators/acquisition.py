"""Subscriber value and maximum acquisition cost.

`bltv` is first-year revenue per billed subscriber and `jltv` is first-year revenue per sign-up. Multiplying them by
the payout gives `maxcpa` and `maxcpo`, the maximum acquisition cost per billed subscriber and per sign-up.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    count_distinct,
    desc,
    element_at,
    lag,
    lit,
    row_number,
    transform,
    try_divide,
    when,
)

from cohortcast.config import COHORT_KEYS
from cohortcast.functions.curves import or_zero, ratio_or_zero, with_running_totals
from cohortcast.functions.keys import all_not_null
from cohortcast.operators.forecasting import Forecast
from cohortcast.operators.periods import PeriodBlockAggregator
from cohortcast.operators.relational import (
    explode_hierarchy,
    explode_constants,
    join_null_safe,
    union_by_name,
)
from cohortcast.operators.reports import aggregate_cohort_blocks, segment_value
from cohortcast.runtime import materialize

# Report levels group by the first 5, 4, 3 and 2 of these keys, and are named after their last key.
REPORT_KEYS = (
    "joined_week",
    "country",
    "network_operator",
    "advertiser",
    "periodicity",
)
_COARSEST_LEVEL = 2
# Earnings within this tolerance of the price count as breaking even.
_PRICE_TOLERANCE = 1e-6


def roll_up_values(weekly_value: DataFrame) -> dict[str, DataFrame]:
    """Roll up weekly segment values to each report level and add `bltv` and `maxcpa`.

    Each level is aggregated from the next finer one, so its payout is the unweighted mean of its children's payouts.
    """
    levels = {}
    df = weekly_value.withColumnRenamed("vintage", "joined_week")
    for depth in range(len(REPORT_KEYS), _COARSEST_LEVEL - 1, -1):
        df = df.groupBy(*REPORT_KEYS[:depth]).agg(
            F.sum("amount").alias("amount"),
            F.sum("volume").alias("volume"),
            avg("payout").alias("payout"),
        )
        levels[REPORT_KEYS[depth - 1]] = df.withColumns(
            {
                "depth": lit(depth),
                **{key: lit(None).cast("string") for key in REPORT_KEYS[depth:]},
                "bltv": ratio_or_zero("amount", "volume"),
                "maxcpa": ratio_or_zero(col("amount") * col("payout"), "volume"),
            }
        )
    return levels


def _signup_totals(signups: DataFrame, keys: Sequence[str]) -> DataFrame:
    return signups.groupBy(*keys).agg(or_zero(F.sum("joins")).alias("joins"))


def acquisition_report(weekly_value: DataFrame, signups: DataFrame) -> DataFrame:
    """Report subscriber value and maximum acquisition costs at all four report levels.

    Sign-ups are aggregated independently for each level, so they include child segments with no billed subscribers.
    Per-sign-up metrics are 0 where no sign-ups were reported, and null where the reported sign-ups sum to 0.
    """
    levels = union_by_name(roll_up_values(materialize(weekly_value)).values())
    leaf_totals = _signup_totals(signups, REPORT_KEYS)
    join_keys = ["depth", *REPORT_KEYS]
    totals = _signup_totals(
        explode_hierarchy(leaf_totals, REPORT_KEYS, top=_COARSEST_LEVEL), join_keys
    )

    def divide_by_signups(amount: Column) -> Column:
        return when(col("joins").isNull(), 0.0).otherwise(try_divide(amount, "joins"))

    return join_null_safe(levels, totals, join_keys, "left").select(
        element_at(lit(list(REPORT_KEYS)), col("depth")).alias("report_level"),
        *REPORT_KEYS,
        *("amount", "volume", "payout", "joins", "bltv", "maxcpa"),
        divide_by_signups(col("amount")).alias("jltv"),
        divide_by_signups(col("amount") * col("payout")).alias("maxcpo"),
    )


def top_advertisers(weekly_value: DataFrame, top_n: int = 3) -> DataFrame:
    """Return the top operator-advertiser pairs by `maxcpa` per week and country, with each pair's previous `maxcpa`."""
    pair_keys = ["network_operator", "advertiser"]
    history_window = Window.partitionBy("country", *pair_keys).orderBy("joined_week")
    # Round so that floating-point differences caused by summation order do not break ties.
    rank_window = Window.partitionBy("joined_week", "country").orderBy(
        F.round("maxcpa", 9).desc(), desc("volume"), *pair_keys
    )
    lag_columns = {
        "previous_week": lag("joined_week").over(history_window),
        "previous_maxcpa": lag("maxcpa").over(history_window),
    }
    return (
        roll_up_values(weekly_value)["advertiser"]
        .withColumns(lag_columns)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select(
            "joined_week",
            "country",
            "place",
            *pair_keys,
            "volume",
            "maxcpa",
            *lag_columns,
        )
    )


def payback_periods(
    forecast: Forecast, costs: DataFrame, prices: Sequence[float]
) -> DataFrame:
    """Find the first period, if any, in which cumulative net earnings cover each acquisition price, per cohort."""
    keys = [*forecast.scope, *COHORT_KEYS]
    earnings = transform("totals", lambda total: total * col("payout") / col("volume"))
    curves = PeriodBlockAggregator(forecast.cadence.horizon).to_curves(
        aggregate_cohort_blocks(forecast), keys, "prediction"
    )
    cumulative = with_running_totals(
        curves, "totals", "prediction", forecast.cadence.horizon
    )
    cohorts = cumulative.join(segment_value(forecast, costs), keys).withColumn(
        "earnings", earnings
    )
    is_covered = transform(
        "earnings", lambda amount: amount >= col("price") - _PRICE_TOLERANCE
    )
    cohort_prices = explode_constants(cohorts, "price", prices).withColumn(
        "reached", array_position(is_covered, True).cast("int")
    )
    return cohort_prices.select(
        *keys,
        "price",
        element_at("earnings", -1).alias("first_year_earnings"),
        when(col("reached") > 0, col("reached")).alias("payback_period"),
    )


def signup_conversion(weekly_subscribers: DataFrame, signups: DataFrame) -> DataFrame:
    """Compute sign-up to billed subscriber conversion per week and segment. `status` flags source mismatches."""
    keys = list(REPORT_KEYS[:-1])
    billed = weekly_subscribers.filter(all_not_null(keys))
    volumes = billed.groupBy(*keys).agg(count_distinct("tracking_id").alias("volume"))
    joined = volumes.join(
        _signup_totals(signups.filter(all_not_null(keys)), keys), keys, "full"
    ).fillna(0, ["volume"])
    billed_count = col("volume")
    signup_count = col("joins")
    status = (
        when(signup_count.isNull(), "no_signups")
        .when(billed_count == 0, "no_subscribers")
        .when(billed_count > signup_count, "more_billed_than_joined")
        .otherwise("ok")
    )
    return joined.withColumns(
        {"conversion": try_divide(billed_count, signup_count), "status": status}
    )
