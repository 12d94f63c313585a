"""Filter and reshape subscriber extracts: point-in-time snapshots, recent subscribers, and payments by period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    element_at,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from cohortcast import schemas
from cohortcast.config import Cadence
from cohortcast.functions.calendar import (
    first_scoring_day,
    billing_period,
    period_start,
    weeks_between,
)
from cohortcast.functions.curves import array_of, pack_array, with_running_totals
from cohortcast.functions.keys import all_not_null
from cohortcast.functions.payments import shifted_payments
from cohortcast.operators.periods import by_period


def _replace_payments(
    df: DataFrame, columns: list[str], cadence: Cadence, template: str
) -> DataFrame:
    """Select `columns`, replacing each payment column with the SQL `template` formatted with `column` and `index`."""
    payment_exprs = {
        column: f"{template.format(column=column, index=index)} AS {column}"
        for index, column in enumerate(cadence.payment_columns)
    }
    return df.selectExpr(
        *(payment_exprs.get(column, f"`{column}`") for column in columns)
    )


def snapshot_as_of(
    subscribers: DataFrame, cadence: Cadence, as_of: date | Column
) -> DataFrame:
    """Return subscribers who had joined by `as_of`, with null payments for periods that had not yet started."""
    existing_subscribers = subscribers.filter(col("joined_date") <= as_of)
    with_current_period = existing_subscribers.withColumn(
        "_begun", billing_period(lit(as_of), col("joined_date"), cadence)
    )
    return _replace_payments(
        with_current_period,
        subscribers.columns,
        cadence,
        "if(_begun > {index}, {column}, NULL)",
    )


def filter_recent_subscribers(
    subscribers: DataFrame, cadence: Cadence, as_of: date
) -> DataFrame:
    """Return subscribers who joined in the four weeks ending on `as_of`, with their first payment only."""
    recent = subscribers.filter(
        col("joined_date").between(first_scoring_day(as_of), as_of)
    )
    return recent.select(*schemas.scoring_extract_schema(cadence).names)


def identity_columns(cadence: Cadence) -> list[str]:
    """Return the columns that must be non-null for every subscriber."""
    return ["tracking_id", cadence.vintage_column, "pid", "advertiser_id"]


def require_identity(subscribers: DataFrame, cadence: Cadence) -> DataFrame:
    """Add a lazy check that fails the job on the first row with a null identity column, without an extra scan."""
    required_columns = identity_columns(cadence)
    message = concat(
        lit(f"a subscriber lacks one of {', '.join(required_columns)}: "),
        to_json(struct(*required_columns)),
    )
    return subscribers.filter(
        when(all_not_null(required_columns), True).otherwise(raise_error(message))
    )


def shift_late_bills(subscribers: DataFrame, cadence: Cadence) -> DataFrame:
    """Shift each row's non-null, nonzero payments left, preserving order and padding the remaining periods with 0."""
    shifted = subscribers.withColumn("_shifted", shifted_payments(cadence))
    return _replace_payments(
        shifted, subscribers.columns, cadence, "get(_shifted, {index})"
    )


def with_age_in_weeks(
    subscribers: DataFrame, as_of: date, output_column: str = "age"
) -> DataFrame:
    """Add each row's age in whole weeks. Unlike the difference between vintages, this handles 53-week years."""
    return subscribers.withColumn(
        output_column, weeks_between(col("joined_date"), lit(as_of))
    )


def payments_long(subscribers: DataFrame, cadence: Cadence) -> DataFrame:
    """Unpivot each subscriber row to one row per period, with its start date and cumulative revenue. No shuffle."""
    keys = ["tracking_id", cadence.vintage_column]
    curves = subscribers.select(
        *keys, "joined_date", pack_array(cadence.payment_columns).alias("amounts")
    )
    with_totals = with_running_totals(curves, "totals", "amounts", cadence.horizon)
    period_rows = by_period(
        with_totals, [*keys, "joined_date"], amount="amounts", amount_to_date="totals"
    )
    return period_rows.select(
        *keys,
        element_at(array_of("'{0}'", cadence.payment_columns), col("period")).alias(
            "period_label"
        ),
        "period",
        period_start(col("joined_date"), col("period"), cadence).alias("period_start"),
        "amount",
        "amount_to_date",
    )
