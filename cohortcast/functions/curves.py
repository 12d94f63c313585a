"""Curves as arrays with one value per billing period, and conversions to and from wide format.

Expressions with one term per period are built as SQL strings. This needs a single JVM call, whereas composing
`Column` objects needs several per period.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_except,
    coalesce,
    concat,
    expr,
    lit,
    regexp_extract,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

_SUMS_PER_STEP = 8


def array_of(template: str, items: Iterable[object]) -> Column:
    """Build an array by formatting the SQL `template` with each item, e.g. `array_of("avg({0})", columns)`."""
    return expr(f"array({', '.join(template.format(item) for item in items)})")


def pack_array(columns: Iterable[str]) -> Column:
    return array_of("{0}", columns)


def unpack_array(array_col: str, names: Sequence[str]) -> list[str]:
    """Return `selectExpr` expressions that unpack an array column into the named columns."""
    return [f"{array_col}[{index}] AS {name}" for index, name in enumerate(names)]


def fill_missing_periods(
    array_col: str, periods: range, value_fields: Sequence[str]
) -> Column:
    """Zero-fill missing periods in an array of (period, *value_fields) structs and sort it by period."""
    missing_periods = array_except(
        sequence(lit(periods[0]), lit(periods[-1])), f"{array_col}.period"
    )
    zeros = [lit(0.0).alias(field) for field in value_fields]
    zero_entries = transform(
        missing_periods, lambda period: struct(period.alias("period"), *zeros)
    )
    return sort_array(concat(array_col, zero_entries))


def or_zero(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Return the ratio, or 0 if either operand is null or the denominator is 0."""
    return or_zero(try_divide(numerator, denominator))


def scale_curve(curve: Column | str, factor: Column) -> Column:
    return transform(curve, lambda value: value * factor)


def curve_total(curve: Column | str) -> Column:
    """Sum a curve over all periods, treating null as 0."""
    return aggregate(curve, lit(0.0), lambda acc, value: acc + or_zero(value))


def lifetime(later_rates: Column | str) -> Column:
    """Return expected revenue as a multiple of the first payment: 1 plus the sum of the later periods' rates."""
    return aggregate(later_rates, lit(1.0), lambda acc, rate: acc + rate)


def with_running_totals(
    df: DataFrame, output_col: str, curve_col: str, length: int
) -> DataFrame:
    """Add an array column `output_col` with the curve's inclusive cumulative sums, treating null as 0.

    Each step starts from the previous step's last sum, so the cost is linear in the curve length.
    """
    input_cols, step_cols = df.columns, []
    for start in range(0, length, _SUMS_PER_STEP):
        previous_total = f"{step_cols[-1]}[{_SUMS_PER_STEP - 1}]" if step_cols else "0D"
        terms = (
            f"coalesce({curve_col}[{index}], 0D)"
            for index in range(start, min(start + _SUMS_PER_STEP, length))
        )
        _, *sum_exprs = accumulate(terms, "{} + {}".format, initial=previous_total)
        step_cols.append(f"_sums_from_{start}")
        df = df.withColumn(step_cols[-1], pack_array(sum_exprs))
    return df.select(*input_cols, concat(*step_cols).alias(output_col))


def final_rate_label(period: Column) -> Column:
    """Format a period as its final rate label, e.g. 'rate07final' for period 7."""
    return concat(
        when(period < 10, "rate0").otherwise("rate"),
        period.cast("string"),
        lit("final"),
    )


def parse_period_label(label: Column | str) -> Column:
    """Extract the period number from a label, e.g. 7 from 'rate07final' or 'week07'."""
    return regexp_extract(label, "[0-9]+", 0).try_cast("int")
