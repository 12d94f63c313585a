"""Train revenue retention curves.

A *segment* is a combination of values for a prefix of the level columns, and its *depth* is the prefix length. A *cell*
is a segment's subscribers of one vintage. A cell's survival at period t is its mean payment at t divided by its mean
first payment. A segment's rate is the unweighted mean survival over the cells that are old enough to have been
observed at t, and its weight increases with their subscriber count and with the depth.

A trained model has one row per depth and segment: `depth`, the level columns (null below the depth), and the arrays
`rates` and `weights` for periods 2 to the horizon.

Subscribers are scanned once and pre-aggregated to cells before any shuffle, so a dominant segment causes no skew.
`scope` lists extra grouping columns, such as a backtest fold, for training independent models in one query plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    broadcast,
    col,
    collect_list,
    collect_set,
    expr,
    greatest,
    least,
    lit,
    struct,
    transform,
    try_divide,
    when,
)

from cohortcast.config import DEFAULT_SPEC, Cadence, ModelSpec
from cohortcast.functions.calendar import vintage_age
from cohortcast.functions.curves import fill_missing_periods, or_zero, pack_array
from cohortcast.functions.payments import first_missed_period, shifted_payments
from cohortcast.operators.models import depth_multiplier
from cohortcast.operators.periods import PeriodBlockAggregator, by_period
from cohortcast.operators.relational import explode_hierarchy
from cohortcast.runtime import materialize


def train_curves(
    subscribers: DataFrame,
    cadence: Cadence,
    spec: ModelSpec = DEFAULT_SPEC,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Train a model from subscribers with one payment column per period."""
    return fit_curves(
        build_training_cells(subscribers, cadence, spec, scope), cadence, spec, scope
    )


def build_training_cells(
    subscribers: DataFrame,
    cadence: Cadence,
    spec: ModelSpec = DEFAULT_SPEC,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Build the cells at every depth, with their ages, as input for either estimator."""
    totals = aggregate_cell_totals(subscribers, cadence, spec, scope)
    return with_cell_ages(
        cell_means(totals, cadence, spec, scope), cadence, spec, scope
    )


def aggregate_cell_totals(
    subscribers: DataFrame,
    cadence: Cadence,
    spec: ModelSpec = DEFAULT_SPEC,
    scope: Sequence[str] = (),
    payments: Column | None = None,
) -> DataFrame:
    """Aggregate payment sums (`paid`) and counts (`observed`) per finest-grain cell and period `block`.

    Null keys are included. All later training steps derive from these totals. They are additive across batches, so
    this also works on a stream. `payments` is an optional array to use in place of the payment columns.
    """
    if payments is None:
        payments = (
            shifted_payments(cadence)
            if spec.shift_late_bills
            else pack_array(cadence.payment_columns)
        )
    age_aggs = (
        [F.min(spec.age_column).cast("long").alias("age")] if spec.age_column else []
    )
    aggregator = PeriodBlockAggregator(cadence.horizon)
    return (
        aggregator.split(subscribers.withColumn("payments", payments))
        .groupBy(
            *scope, *spec.levels, col(cadence.vintage_column).alias("vintage"), "block"
        )
        .agg(
            aggregator.of_curves("sum(get(payments, {0}))").alias("paid"),
            aggregator.of_curves("count(get(payments, {0}))").alias("observed"),
            *age_aggs,
        )
    )


def cell_means(
    totals: DataFrame,
    cadence: Cadence,
    spec: ModelSpec = DEFAULT_SPEC,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Compute per-period `means` and the count of `subscribers` with a known first payment, for cells at all depths."""
    age_aggs = [F.min("age").alias("age")] if spec.age_column else []
    aggregator = PeriodBlockAggregator(cadence.horizon)
    cell_keys = [*scope, "depth", *spec.levels, "vintage"]
    means = (
        explode_hierarchy(totals.filter(col("vintage").isNotNull()), spec.levels)
        .groupBy(*cell_keys, "block")
        .agg(
            expr("sum(get(observed, 0))").alias("subscribers"),
            aggregator.of_blocks(
                "try_divide(sum(get(paid, {0})), sum(get(observed, {0})))"
            ).alias("means"),
            *age_aggs,
        )
    )
    return aggregator.to_curves(means, cell_keys, "means")


def with_cell_ages(
    cells: DataFrame,
    cadence: Cadence,
    spec: ModelSpec = DEFAULT_SPEC,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add the columns that depend on statistics across all cells at the same depth.

    `age` counts periods up to the depth's latest vintage, unless ages were supplied. A mean first payment of zero
    cannot be a denominator, so that cell's `first_mean` is `imputed` as the mean over the depth's cells.
    `opening_period` is the earliest period that any cell at the depth is eligible for.
    """
    cells = materialize(cells)
    time_col = "age" if spec.age_column else "vintage"

    def compute_age(time: Column) -> Column:
        return time if spec.age_column else vintage_age(time, col("newest"), cadence)

    # One row per depth and scope; the collected set holds at most one value per calendar period.
    depth_stats = cells.groupBy(*scope, "depth").agg(
        F.max("vintage").alias("newest"),
        avg(col("means")[0]).alias("usual_first_mean"),
        collect_set(time_col).alias("times"),
    )
    opening_period = array_min(
        transform(
            "times", lambda time: first_eligible_period(compute_age(time), cadence)
        )
    )
    depth_stats = depth_stats.withColumn("opening_period", opening_period).drop("times")
    is_imputed = col("means")[0].eqNullSafe(0.0)
    return (
        cells.join(broadcast(depth_stats), [*scope, "depth"])
        .withColumns(
            {
                "age": compute_age(col(time_col)),
                "imputed": is_imputed,
                "first_mean": when(is_imputed, col("usual_first_mean")).otherwise(
                    col("means")[0]
                ),
            }
        )
        .drop("newest", "usual_first_mean")
    )


def first_eligible_period(age: Column, cadence: Cadence) -> Column:
    """Return the first period that a cell contributes to in training, or null if the cell is too recent.

    The cell is eligible for every period from this one up to its age.
    """
    return when(
        age >= 2,
        greatest(
            lit(2), least(age - cadence.recent_span, lit(cadence.recent_until + 1))
        ),
    )


def last_chained_period(cadence: Cadence) -> Column:
    """Return the last period where a cell's chained survival is defined: the first after period 1 without revenue."""
    return (
        first_missed_period(
            transform(F.slice("means", 2, cadence.horizon - 1), or_zero)
        )
        + 1
    )


def compute_eligible_survival(
    cells: DataFrame, cadence: Cadence, estimator: str, keys: Sequence[str]
) -> DataFrame:
    """Return one row per cell and eligible period, with its `subscribers` and `survival` (null if undefined).

    `cells` must have the columns added by `with_cell_ages`.
    """
    cells = cells.filter(col("age") >= 2).withColumns(
        {
            "from_period": first_eligible_period(col("age"), cadence),
            "defined_until": (
                last_chained_period(cadence)
                if estimator == "chained"
                else lit(cadence.horizon)
            ),
        }
    )
    passthrough_cols = [
        *keys,
        "subscribers",
        "age",
        "first_mean",
        "from_period",
        "defined_until",
    ]
    survival = when(
        col("period") <= col("defined_until"), try_divide("mean", "first_mean")
    )
    return (
        by_period(cells, passthrough_cols, mean="means")
        .filter("period BETWEEN from_period AND age")
        .select(*keys, "period", "subscribers", survival.alias("survival"))
    )


def fit_curves(
    cells: DataFrame,
    cadence: Cadence,
    spec: ModelSpec = DEFAULT_SPEC,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Fit a model by averaging survival over training cells. Periods with no eligible cell get rate 0 and weight 0."""
    segment_keys = [*scope, "depth", *spec.levels]
    keys = [*segment_keys, "opening_period"]
    multiplier = depth_multiplier(spec)
    # A segment has one cell per vintage. Repartition before exploding by period so both aggregations share one shuffle.
    points = (
        compute_eligible_survival(
            cells.repartition(*segment_keys), cadence, spec.estimator, keys
        )
        .groupBy(*keys, "period")
        .agg(
            or_zero(avg("survival")).alias("rate"),
            (F.sum("subscribers") * multiplier).alias("weight"),
        )
    )
    curves = points.groupBy(*keys).agg(
        F.min("period").alias("earliest"),
        collect_list(struct("period", "rate", "weight")).alias("taught"),
    )
    if spec.recruiting_only:
        curves = curves.filter("earliest = opening_period")
    filled = curves.withColumn(
        "points",
        fill_missing_periods("taught", cadence.later_periods, ["rate", "weight"]),
    )
    return filled.select(
        *segment_keys,
        col("points.rate").alias("rates"),
        col("points.weight").alias("weights"),
    )
