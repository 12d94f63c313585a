"""Detect calendar weeks in which an operator's billing failed across all cohorts, and mask them for training."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    date_add,
    date_sub,
    expr,
    unix_date,
    weekday,
    when,
)

from cohortcast.config import WEEKLY
from cohortcast.functions.curves import pack_array
from cohortcast.functions.keys import all_not_null
from cohortcast.operators.periods import PeriodBlockAggregator
from cohortcast.operators.relational import SkewAwareLookup

OPERATOR_KEYS = ("country", "network_operator")


def _joined_monday() -> Column:
    return date_sub("joined_date", weekday("joined_date"))


def weekly_renewals(subscribers: DataFrame) -> DataFrame:
    """Aggregate `renewals` due, renewals `paid` and revenue `at_stake` per operator and calendar week.

    A renewal is a non-null payment that follows a positive one, and the previous payment is the revenue at stake. Rows
    are pre-aggregated by sign-up week before their periods are mapped to calendar weeks.
    """
    keys = [*OPERATOR_KEYS, "joined_monday"]
    aggregator = PeriodBlockAggregator(WEEKLY.horizon - 1)
    payments_df = subscribers.filter(all_not_null(OPERATOR_KEYS)).select(
        *OPERATOR_KEYS,
        _joined_monday().alias("joined_monday"),
        pack_array(WEEKLY.payment_columns).alias("payments"),
    )
    previous_payment = "get(payments, {0})"
    payment = "get(payments, {0} + 1)"
    is_due = f"{previous_payment} > 0 AND {payment} IS NOT NULL"
    metrics = {
        "renewals": f"count_if({is_due})",
        "paid": f"count_if({previous_payment} > 0 AND {payment} > 0)",
        "at_stake": f"sum(if({is_due}, {previous_payment}, 0D))",
    }
    cohorts = aggregator.split(payments_df).groupBy(*keys, "block")
    totals_df = cohorts.agg(
        *(
            aggregator.of_curves(template).alias(name)
            for name, template in metrics.items()
        )
    )
    return (
        aggregator.to_points(totals_df, keys, list(metrics), first=2)
        .filter("renewals > 0")
        .groupBy(
            *OPERATOR_KEYS,
            date_add("joined_monday", 7 * (col("period") - 1)).alias("week_start"),
        )
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )


def find_outages(
    subscribers: DataFrame,
    baseline_weeks: int = 8,
    min_expected: int = 10,
    threshold: Fraction = Fraction(1, 2),
) -> DataFrame:
    """Compare each week's paid renewals with the number `expected` from the operator's trailing baseline.

    A week is an `outage` if at least `min_expected` were expected and the paid-to-expected ratio is below `threshold`,
    using exact arithmetic. `lost_revenue` is the shortfall times the mean previous payment. If the baseline has no
    renewals, `expected` is null and no outage is flagged.
    """
    window = (
        Window.partitionBy(*OPERATOR_KEYS)
        .orderBy(unix_date("week_start"))
        .rangeBetween(-7 * baseline_weeks, -1)
    )

    def to_decimal(name: str) -> Column:
        return col(name).cast("decimal(19, 0)")

    scaled_expected = to_decimal("renewals") * to_decimal("paid_before")
    is_outage = (scaled_expected >= to_decimal("renewals_before") * min_expected) & (
        to_decimal("paid") * to_decimal("renewals_before") * threshold.denominator
        < scaled_expected * threshold.numerator
    )
    return (
        weekly_renewals(subscribers)
        .withColumns(
            {
                f"{name}_before": F.sum(name).over(window)
                for name in ("renewals", "paid")
            }
        )
        .withColumn(
            "expected", expr("double(renewals) * paid_before / renewals_before")
        )
        .withColumn("outage", is_outage.eqNullSafe(True))
        .withColumn(
            "lost_revenue",
            expr("if(outage, (expected - paid) * at_stake / renewals, 0D)"),
        )
        .select(
            *OPERATOR_KEYS,
            "week_start",
            "renewals",
            "paid",
            "expected",
            "outage",
            "lost_revenue",
        )
    )


def mask_outages(subscribers: DataFrame, outages: DataFrame) -> DataFrame:
    """Set weekly payments to null if they were due in an `outage` week of the subscriber's operator.

    Training then learns those periods from cohorts that reached them in other weeks. First payments are not masked,
    since they determine who counts as a subscriber. No rows are added or dropped.
    """
    outage_weeks_df = (
        outages.filter("outage")
        .groupBy(*OPERATOR_KEYS)
        .agg(collect_set("week_start").alias("_outages"))
    )
    joined_df = SkewAwareLookup(outage_weeks_df, OPERATOR_KEYS).join_to(subscribers)
    masked_columns = {
        name: when(
            array_contains("_outages", date_add(_joined_monday(), 7 * week)), None
        ).otherwise(col(name))
        for week, name in enumerate(WEEKLY.payment_columns[1:], start=1)
    }
    return joined_df.withColumns(masked_columns).drop("_outages")
