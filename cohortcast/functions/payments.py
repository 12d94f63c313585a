"""Column expressions for subscriber payment histories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    array_remove,
    array_repeat,
    concat,
    expr,
    isnull,
    lit,
    transform,
)

from cohortcast.config import Cadence
from cohortcast.functions.curves import array_of


def total_paid(cadence: Cadence) -> Column:
    """Sum the row's payments, treating null as 0."""
    return expr(
        " + ".join(f"coalesce({column}, 0D)" for column in cadence.payment_columns)
    )


def known_periods(cadence: Cadence) -> Column:
    """Count the row's non-null payments."""
    return expr(
        " + ".join(f"int({column} IS NOT NULL)" for column in cadence.payment_columns)
    )


def shifted_payments(cadence: Cadence, num_periods: Column | None = None) -> Column:
    """Return the row's non-null, non-zero payments in order, right-padded with zeros to the horizon.

    If `num_periods` is given, only the first `num_periods` periods are considered.
    """
    payments = array_of("coalesce({0}, 0D)", cadence.payment_columns)
    nonzero_payments = array_remove(
        payments if num_periods is None else F.slice(payments, 1, num_periods), 0.0
    )
    return F.slice(
        concat(nonzero_payments, array_repeat(lit(0.0), cadence.horizon)),
        1,
        cadence.horizon,
    )


def first_null_period(payments: Column | str) -> Column:
    """Return the 1-based period of the first null payment, or the array length + 1 if there is none."""
    return array_position(array_append(transform(payments, isnull), True), True).cast(
        "int"
    )


def first_missed_period(payments: Column | str) -> Column:
    """Return the 1-based period of the first zero payment, or the array length + 1 if there is none."""
    return array_position(array_append(payments, 0.0), 0.0).cast("int")
