"""Operators for the billing ledger: sign-ups, cancellations and charge attempts with at-least-once delivery.

Charges can be heavily skewed toward one tracking id, such as a placeholder. They are therefore pre-aggregated per id,
or per id and day, before any join or window on the id.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_repeat,
    bool_or,
    col,
    collect_list,
    concat,
    count,
    count_if,
    datediff,
    desc,
    explode,
    expr,
    greatest,
    lag,
    least,
    lit,
    map_from_entries,
    min_by,
    posexplode,
    product,
    sequence,
    struct,
    to_date,
    transform,
    upper,
    when,
)

from cohortcast import schemas
from cohortcast.config import DAILY, DEFAULT_SPEC, MONTHLY, Cadence, ModelSpec
from cohortcast.functions.calendar import (
    month_key,
    billing_period,
    count_started_periods,
    vintage_key,
    weeks_between,
)
from cohortcast.functions.curves import fill_missing_periods, or_zero, unpack_array
from cohortcast.operators.relational import explode_hierarchy
from cohortcast.operators.training import with_cell_ages, fit_curves

PLAN_KEYS = ("country", "periodicity")


def is_payment() -> Column:
    """Match charges with a positive amount, excluding failures (0), refunds (negative) and unknown amounts (null)."""
    return col("amount") > 0


def filter_plans_by_cadence(subscriptions: DataFrame, cadence: Cadence) -> DataFrame:
    """Filter subscriptions to those reported at the given cadence, matching `periodicity` case-insensitively.

    Daily and monthly reports include only plans with that periodicity. Weekly reports include all non-monthly plans,
    since charges of daily and unlabelled plans roll up to weeks. Every subscription therefore appears in either the
    weekly or the monthly extract.
    """
    periodicity = upper("periodicity")
    if cadence in (DAILY, MONTHLY):
        return subscriptions.filter(periodicity == cadence.name.upper())
    return subscriptions.filter(~periodicity.eqNullSafe("MONTH"))


def filter_tracked_charges(charges: DataFrame) -> DataFrame:
    """Keep charges with a non-null tracking id, known or not, and select the columns needed for account totals."""
    tracked_df = charges.filter(col("tracking_id").isNotNull())
    return tracked_df.select(
        "charge_id", "tracking_id", "charged_at", "received_at", "amount"
    )


def deduplicate_charges(charges: DataFrame, *columns: str) -> DataFrame:
    """Return distinct charges with their time, amount and `columns`. Rows sharing a charge id are exact duplicates."""
    return charges.select("charge_id", "charged_at", "amount", *columns).distinct()


def account_totals(charges: DataFrame) -> DataFrame:
    """Aggregate deduplicated, tracked charges into totals per tracking id that `combine_accounts` can merge."""
    # Pack the timestamp and id into one number so that min uses a hash aggregate. A struct would need a sort.
    micros_sql = "cast(cast(charged_at - TIMESTAMP_NTZ '1970-01-01' AS decimal(18, 6)) * 1000000 AS decimal(18, 0))"
    sort_key = expr(f"{micros_sql} * {1 << 64}BD + charge_id")
    paid_at = when(is_payment(), col("charged_at"))
    per_charge_df = charges.select(
        "tracking_id",
        lit(1).alias("attempts"),
        when(is_payment(), 1).otherwise(0).alias("payments"),
        or_zero("amount").alias("net_amount"),
        when(is_payment(), sort_key).alias("first_order"),
        paid_at.alias("first_paid_at"),
        col("amount").alias("first_amount"),
        paid_at.alias("last_paid_at"),
        month_key(col("received_at")).alias("last_active_month"),
    )
    return combine_accounts(per_charge_df)


def combine_accounts(totals: DataFrame) -> DataFrame:
    return totals.groupBy("tracking_id").agg(
        *(F.sum(name).alias(name) for name in ("attempts", "payments", "net_amount")),
        *(F.min(name).alias(name) for name in ("first_order", "first_paid_at")),
        min_by("first_amount", "first_order").alias("first_amount"),
        *(F.max(name).alias(name) for name in ("last_paid_at", "last_active_month")),
    )


def account_statement(totals: DataFrame) -> DataFrame:
    return totals.select(
        *("tracking_id", "attempts", "payments", "net_amount"),
        to_date("first_paid_at").alias("first_paid_on"),
        to_date("last_paid_at").alias("last_paid_on"),
        "first_amount",
    )


def payments_to_spells(payments: DataFrame) -> DataFrame:
    """Aggregate deduplicated payments into one spell (payment interval) per id and day, as input to `merge_spells`."""
    daily_df = payments.groupBy("tracking_id", to_date("charged_at").alias("day")).agg(
        F.min("charged_at").alias("first_paid_at"),
        F.max("charged_at").alias("last_paid_at"),
        count("*").alias("payments"),
        F.sum("amount").alias("revenue"),
    )
    return daily_df.drop("day")


def merge_spells(spells: DataFrame, max_gap: timedelta) -> DataFrame:
    """Merge spells of the same tracking id that overlap or are at most `max_gap` apart."""
    window = Window.partitionBy("tracking_id").orderBy("first_paid_at")
    previous_end = F.max("last_paid_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spells.withColumn("opens", col("first_paid_at") > previous_end + lit(max_gap))
        .withColumn("spell", count_if("opens").over(window))
        .groupBy("tracking_id", "spell")
        .agg(
            F.min("first_paid_at").alias("first_paid_at"),
            F.max("last_paid_at").alias("last_paid_at"),
            F.sum("payments").alias("payments"),
            F.sum("revenue").alias("revenue"),
        )
        .drop("spell")
    )


def period_payments(
    subscriptions: DataFrame, charges: DataFrame, cadence: Cadence
) -> DataFrame:
    """Return subscriptions that ever paid, with `joined_date` and `payments`: a (period, amount) per charged period."""
    daily_df = (
        deduplicate_charges(charges.filter(col("amount") != 0), "tracking_id")
        .groupBy("tracking_id", to_date("charged_at").alias("charged_on"))
        .agg(F.sum("amount").alias("amount"), bool_or(is_payment()).alias("has_paid"))
    )
    signups_df = subscriptions.withColumn("joined_date", to_date("joined_at"))
    period = billing_period(col("charged_on"), col("joined_date"), cadence)
    entry = when(col("period").isNotNull(), struct("period", "amount"))
    payments_df = (
        daily_df.join(signups_df.select("tracking_id", "joined_date"), "tracking_id")
        .groupBy(
            "tracking_id",
            when(period.between(1, cadence.horizon), period).alias("period"),
        )
        .agg(F.sum("amount").alias("amount"), bool_or("has_paid").alias("has_paid"))
        .groupBy("tracking_id")
        .agg(
            collect_list(entry).alias("payments"), bool_or("has_paid").alias("has_paid")
        )
    )
    return signups_df.join(
        payments_df.filter("has_paid").drop("has_paid"), "tracking_id"
    )


def first_payments(
    subscriptions: DataFrame, charges: DataFrame, cadence: Cadence, as_of: date
) -> DataFrame:
    """Build a scoring extract of subscriptions that ever paid. The payment is null for sign-ups after `as_of`."""
    columns = {
        cadence.vintage_column: vintage_key(col("joined_date"), cadence),
        cadence.first_payment: when(
            col("joined_date") <= as_of, or_zero(map_from_entries("payments")[1])
        ),
    }
    paid_df = period_payments(subscriptions, charges, cadence).withColumns(columns)
    return paid_df.select(*schemas.scoring_extract_schema(cadence).names)


def _period_amounts_as_of(payments_col: str, cadence: Cadence, as_of: date) -> Column:
    """Convert payment entries to a dense array: 0 for uncharged periods, null for periods starting after `as_of`."""
    started_periods = count_started_periods(lit(as_of), col("joined_date"), cadence)
    amounts = fill_missing_periods(payments_col, cadence.periods, ["amount"])["amount"]
    return concat(
        F.slice(amounts, 1, started_periods),
        array_repeat(lit(None), cadence.horizon - started_periods),
    )


def build_ledger_extract(
    subscriptions: DataFrame, charges: DataFrame, cadence: Cadence, as_of: date
) -> DataFrame:
    """Build a snapshot of the ledger at `as_of` in the training extract schema, so that any job can run on it."""
    is_known = to_date(greatest("charged_at", "received_at")) <= as_of
    paid_df = period_payments(
        subscriptions.filter(to_date("joined_at") <= as_of),
        charges.filter(is_known),
        cadence,
    )
    columns = {
        cadence.vintage_column: vintage_key(col("joined_date"), cadence),
        "amounts": _period_amounts_as_of("payments", cadence, as_of),
    }
    return paid_df.withColumns(columns).selectExpr(
        "tracking_id",
        "joined_date",
        cadence.vintage_column,
        *schemas.ATTRIBUTES,
        *unpack_array("amounts", cadence.payment_columns),
    )


def train_daily_curves(
    subscriptions: DataFrame,
    charges: DataFrame,
    as_of: date,
    spec: ModelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Train a 365-day model on daily plans that ever paid. Only days with a charge are shuffled, not 365 columns."""
    paid_df = period_payments(
        subscriptions.filter(col("periodicity") == "DAY"), charges, DAILY
    )
    # Prepend a zero-amount sentinel payment per subscriber to count each cell's subscribers in the same pass.
    with_sentinel = array_prepend(
        "payments", struct(lit(1).alias("period"), lit(0.0).alias("amount"))
    )
    sum_exprs = [
        F.sum("amount").alias("amount"),
        F.sum("subscribers").alias("subscribers"),
    ]
    leaf_totals_df = (
        paid_df.select(*spec.levels, "joined_date", posexplode(with_sentinel))
        .selectExpr(*spec.levels, "joined_date", "col.*", "int(pos = 0) AS subscribers")
        .groupBy(*spec.levels, "joined_date", "period")
        .agg(*sum_exprs)
    )
    cell_keys = ["depth", *spec.levels, "joined_date"]
    totals = (
        explode_hierarchy(leaf_totals_df, spec.levels)
        .groupBy(*cell_keys, "period")
        .agg(*sum_exprs)
        .groupBy(*cell_keys)
        .agg(
            F.sum("subscribers").alias("subscribers"),
            collect_list(struct("period", "amount")).alias("payments"),
        )
    )
    means = transform(
        _period_amounts_as_of("payments", DAILY, as_of),
        lambda amount: amount / col("subscribers"),
    )
    vintage = vintage_key(col("joined_date"), DAILY)
    observed_count = (
        when(col("joined_date") <= as_of, col("subscribers"))
        .otherwise(0)
        .alias("subscribers")
    )
    cells_df = totals.select(
        "depth",
        *spec.levels,
        vintage.alias("vintage"),
        observed_count,
        means.alias("means"),
    )
    return fit_curves(with_cell_ages(cells_df, DAILY, spec), DAILY, spec)


def subscription_terms(subscriptions: DataFrame, as_of: date) -> DataFrame:
    """Add each subscription's observed duration (`days`, `last_week`) and whether it `is_cancelled` by `as_of`.

    Subscriptions that end before their sign-up date are dropped.
    """
    start_date = to_date("joined_at")
    cancel_date = to_date("cancelled_at")
    end_date = least(cancel_date, lit(as_of))
    return subscriptions.filter(end_date >= start_date).withColumns(
        {
            "is_cancelled": (cancel_date <= as_of).eqNullSafe(True),
            "days": datediff(end_date, start_date) + 1,
            "last_week": weeks_between(start_date, end_date).cast("int") + 1,
        }
    )


def life_table(terms: DataFrame, keys: Sequence[str] = PLAN_KEYS) -> DataFrame:
    """Compute `at_risk` and `cancelled` counts and Kaplan-Meier `survival` per group and `week_no`, without gaps."""
    exits_df = terms.groupBy(*keys, "last_week").agg(
        count("*").alias("ended"), count_if("is_cancelled").alias("cancelled")
    )
    week_window = Window.partitionBy(*keys).orderBy("last_week")
    survival_df = (
        exits_df.withColumn(
            "at_risk",
            F.sum("ended").over(Window.partitionBy(*keys).orderBy(desc("last_week"))),
        )
        .withColumn(
            "survival", product(1 - col("cancelled") / col("at_risk")).over(week_window)
        )
        .withColumn("from_week", lag("last_week", default=0).over(week_window) + 1)
        .withColumn("survival_before", lag("survival", default=1.0).over(week_window))
        .withColumn("week_no", explode(sequence("from_week", "last_week")))
    )
    return survival_df.selectExpr(
        *keys,
        "week_no",
        "at_risk",
        "if(week_no = last_week, cancelled, 0) AS cancelled",
        "if(week_no = last_week, survival, survival_before) AS survival",
    )
