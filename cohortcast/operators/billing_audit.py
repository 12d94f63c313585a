"""Reconcile each subscription's billing schedule with its actual charges."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    extract,
    floor,
    least,
    lit,
    make_ym_interval,
    month,
    upper,
    when,
    year,
)

from cohortcast.functions.curves import or_zero
from cohortcast.operators.relational import SkewAwareLookup

# Absolute tolerance for comparing monetary amounts.
TOLERANCE = 1e-6


def billing_period_at(timestamp: Column) -> Column:
    """Return the 1-based billing period containing `timestamp`, measured from the exact `joined_at` time.

    The result is null before `joined_at` and for plans that are not daily, weekly or monthly.
    """
    joined_at = col("joined_at")
    periodicity = upper("periodicity")
    days = extract(lit("DAY"), timestamp - joined_at).cast("long")
    months = (
        (year(timestamp) - year(joined_at)) * 12 + month(timestamp) - month(joined_at)
    )
    period = (
        when(periodicity == "DAY", days + 1)
        .when(periodicity == "WEEK", floor(days / 7) + 1)
        .when(
            periodicity == "MONTH",
            months
            + (joined_at + make_ym_interval(lit(0), months) <= timestamp).cast("int"),
        )
    )
    return when(timestamp >= joined_at, period)


def audit_billing(
    subscriptions: DataFrame, charges: DataFrame, before: date
) -> DataFrame:
    """Reconcile each subscription's charges with the periods due prior to both `before` and its cancellation.

    A due period is `unattempted` if it has no charge, `unpaid` if its net amount is zero or less, and `overcharged` if
    its net amount exceeds the price. `collected` is the total for due periods and `outside_amount` is the remainder.
    Charges are deduplicated, and null amounts are treated as 0.
    """
    cutoff = lit(before).cast("timestamp_ntz")
    last_billable_at = least("cancelled_at", cutoff) - expr("INTERVAL 1 MICROSECOND")
    due_periods = or_zero(billing_period_at(last_billable_at)).alias("due_periods")
    plan_lookup = SkewAwareLookup(
        subscriptions.select(
            "tracking_id", "joined_at", "periodicity", "price_point", due_periods
        ),
        ["tracking_id"],
    )

    charges_before_cutoff = charges.filter(col("charged_at") < cutoff).select(
        "charge_id", "tracking_id", "charged_at", "amount"
    )
    period = billing_period_at(col("charged_at"))
    period_totals = (
        plan_lookup.join_to(charges_before_cutoff, "inner")
        .withColumn("period", when(period <= col("due_periods"), period))
        .select("charge_id", "tracking_id", "price_point", "period", "amount")
        .distinct()
        .groupBy("tracking_id", "price_point", "period")
        .agg(or_zero(F.sum("amount")).alias("amount"))
    )
    is_due = col("period").isNotNull()
    amount = col("amount")
    audit_metrics = period_totals.groupBy("tracking_id").agg(
        count("period").alias("attempted"),
        count_if(is_due & (amount <= TOLERANCE)).alias("unpaid_periods"),
        count_if(is_due & (amount > col("price_point") + TOLERANCE)).alias(
            "overcharged_periods"
        ),
        F.sum(when(is_due, amount)).alias("collected"),
        F.sum(when(~is_due, amount)).alias("outside_amount"),
    )
    audited = plan_lookup.table.join(audit_metrics, "tracking_id", "left").fillna(
        0, audit_metrics.columns[1:]
    )
    return audited.selectExpr(
        *(
            "tracking_id",
            "due_periods",
            "due_periods - attempted AS unattempted_periods",
        ),
        *(
            "unpaid_periods",
            "overcharged_periods",
            "due_periods * price_point AS due_amount",
        ),
        *("collected", "outside_amount"),
    )
