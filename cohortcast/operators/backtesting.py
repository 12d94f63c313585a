"""Train and forecast as of historical dates, and measure the forecast errors.

A *fold* is an as-of date. It trains on the data known on that date and scores subscribers who joined in the four weeks
up to it. All folds run in one query plan with `as_of` in every key, so adding folds does not add subscriber scans. It
does multiply the groups held by each task, so folds are computed under `small_tasks`. Cell totals are shuffled before
being replicated per fold, and need no further shuffle until each cell's curve is complete.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    avg,
    col,
    collect_list,
    count_distinct,
    date_sub,
    datediff,
    element_at,
    explode_outer,
    get,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    try_divide,
    when,
    xxhash64,
)

from cohortcast.config import (
    DEFAULT_SPEC,
    ESTIMATORS,
    LEVELS,
    SEGMENT_KEYS,
    Cadence,
    ModelSpec,
)
from cohortcast.functions.calendar import (
    SCORING_DAYS,
    first_scoring_day,
    billing_period,
    count_started_periods,
    week_key,
)
from cohortcast.functions.curves import array_of, pack_array
from cohortcast.functions.payments import shifted_payments
from cohortcast.operators.forecasting import Forecast, ScoringSet
from cohortcast.operators.models import scale_weights
from cohortcast.operators.periods import PeriodBlockAggregator, by_period
from cohortcast.operators.relational import explode_constants, union_by_name
from cohortcast.operators.training import (
    with_cell_ages,
    cell_means,
    aggregate_cell_totals,
    fit_curves,
)
from cohortcast.runtime import materialize, run_concurrently
from cohortcast.task_sizes import estimate_partitions, small_tasks

FOLD = ("as_of",)
_FAMILY = ("family", "rolled_up")


def _partition_by_family(
    totals: DataFrame, cadence: Cadence, spec: ModelSpec, num_partitions: int
) -> DataFrame:
    """Partition the totals by `family` and vintage, so that a cell's blocks and folds need no further shuffle.

    Leaf-level cells use the totals directly. Coarser cells use a copy that is `rolled_up` over the leaf level, so a
    family's size does not grow with the number of advertisers or subscribers in a country.
    """
    aggregator = PeriodBlockAggregator(cadence.horizon)
    top_level = spec.levels[0]
    leaf_level = spec.levels[-1]
    age_aggs = [F.min("age").alias("age")] if spec.age_column else []
    keys = totals.drop(
        leaf_level, "paid", "observed", *(["age"] if age_aggs else [])
    ).columns
    rolled_up = totals.groupBy(*keys).agg(
        aggregator.of_blocks("sum(get(paid, {0}))").alias("paid"),
        aggregator.of_blocks("sum(get(observed, {0}))").alias("observed"),
        lit(True).alias("rolled_up"),
        *age_aggs,
    )
    combined = totals.withColumn("rolled_up", lit(False)).unionByName(
        rolled_up, allowMissingColumns=True
    )
    family_key = xxhash64(top_level, leaf_level)
    # Without an explicit count, Spark would coalesce partitions based on their size before the per-fold explode.
    return combined.repartition(num_partitions, family_key, "vintage").withColumn(
        "family", family_key
    )


def _drop_unpaid_blocks(totals: DataFrame, cadence: Cadence) -> DataFrame:
    """Filter shifted payment totals to the first block and any later blocks with revenue.

    Shifted payments are zero-padded and never null, so the first block's counts apply to all blocks.
    """
    is_first_block = col("block") == 0
    zeros = PeriodBlockAggregator(cadence.horizon).of_blocks("0D")
    # There are no payments beyond the cutoff, which is known before subscribers are aggregated.
    filtered = totals.filter("block < cut").filter(
        is_first_block | (col("paid") != zeros)
    )
    return filtered.withColumn("observed", when(is_first_block, col("observed")))


def _restore_unpaid_blocks(totals: DataFrame, cadence: Cadence) -> DataFrame:
    """Compensate for `_drop_unpaid_blocks` by copying each first block's counts to later blocks, with zero revenue."""
    aggregator = PeriodBlockAggregator(cadence.horizon)
    exploded = aggregator.split(totals.withColumnRenamed("block", "paid_block")).filter(
        "paid_block IN (0, block)"
    )
    paid = when(col("block") == col("paid_block"), col("paid")).otherwise(
        aggregator.of_blocks("0D")
    )
    return exploded.withColumn("paid", paid).drop("paid_block")


def _fold_totals(
    subscribers: DataFrame, cadence: Cadence, days: Sequence[date], spec: ModelSpec
) -> DataFrame:
    """Compute cell totals per fold. Rows whose started-period counts match in every fold are summed together once."""
    joined_date = col("joined_date")
    started_periods = array(
        *(count_started_periods(lit(day), joined_date, cadence) for day in days)
    )
    training_rows = subscribers.filter(joined_date <= max(days)).withColumn(
        "begun_by_fold", started_periods
    )

    def explode_folds(totals: DataFrame) -> DataFrame:
        folds = totals.select(
            "*", posexplode_outer("begun_by_fold").alias("fold", "begun")
        )
        folds = folds.filter("begun > 0").withColumn(
            "as_of", get(lit(list(days)), "fold")
        )
        if spec.shift_late_bills:
            return _restore_unpaid_blocks(folds.filter("begun = cut"), cadence)
        known_periods = greatest(col("begun") - col("block"), lit(0))
        return folds.withColumns(
            {
                column: F.slice(column, 1, known_periods)
                for column in ("paid", "observed")
            }
        )

    if spec.shift_late_bills:
        # Truncate each row's payments before shifting, or payments after a fold's as-of date would leak into it.
        cutoff_rows = training_rows.withColumn(
            "cut", explode_outer(array_remove(array_distinct("begun_by_fold"), 0))
        )
        totals = aggregate_cell_totals(
            cutoff_rows,
            cadence,
            spec,
            ["begun_by_fold", "cut"],
            shifted_payments(cadence, col("cut")),
        )
        totals = _drop_unpaid_blocks(totals, cadence)
    else:
        totals = aggregate_cell_totals(training_rows, cadence, spec, ["begun_by_fold"])
    totals = materialize(totals)
    return explode_folds(
        _partition_by_family(
            totals, cadence, spec, estimate_partitions(explode_folds(totals))
        )
    )


def build_fold_cells(
    subscribers: DataFrame,
    cadence: Cadence,
    days: Sequence[date],
    spec: ModelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Build each fold's cells, with their ages, from the payments known on its as-of date."""
    with small_tasks(subscribers, len(days)):
        means = cell_means(
            _fold_totals(subscribers, cadence, days, spec),
            cadence,
            spec,
            [*_FAMILY, *FOLD],
        )
        cells = means.filter(
            col("rolled_up") | (col("depth") == len(spec.levels))
        ).drop(*_FAMILY)
        return with_cell_ages(cells, cadence, spec, FOLD)


def train_fold_models(
    subscribers: DataFrame,
    cadence: Cadence,
    days: Sequence[date],
    spec: ModelSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Train the model that a run would have produced on each as-of date."""
    with small_tasks(subscribers, len(days)):
        return materialize(
            fit_curves(
                build_fold_cells(subscribers, cadence, days, spec), cadence, spec, FOLD
            )
        )


def filter_by_fold(df: DataFrame, day: date) -> DataFrame:
    """Filter a multi-fold result to a single fold and drop `as_of`."""
    return df.filter(col("as_of") == day).drop("as_of")


def select_fold_rows(subscribers: DataFrame, days: Sequence[date]) -> DataFrame:
    """Select the rows each fold scores, tagged with its `as_of` date. Later payments are kept for evaluation."""
    joined_date = col("joined_date")
    candidates = subscribers.filter(
        joined_date.between(first_scoring_day(min(days)), max(days))
    )
    return explode_constants(candidates, "as_of", days).filter(
        datediff("as_of", joined_date).between(0, SCORING_DAYS - 1)
    )


def build_fold_scoring_set(
    subscribers: DataFrame,
    cadence: Cadence,
    days: Sequence[date],
    grain: Sequence[str] = SEGMENT_KEYS,
) -> ScoringSet:
    return ScoringSet(select_fold_rows(subscribers, days), cadence, grain, FOLD)


def prepare_folds(
    subscribers: DataFrame,
    cadence: Cadence,
    days: Sequence[date],
    grain: Sequence[str] = SEGMENT_KEYS,
    spec: ModelSpec = DEFAULT_SPEC,
) -> tuple[ScoringSet, DataFrame]:
    """Build the folds' scoring set and train their models concurrently."""
    with small_tasks(subscribers, len(days)):
        scoring_set, models = run_concurrently(
            subscribers.sparkSession,
            lambda: build_fold_scoring_set(subscribers, cadence, days, grain),
            lambda: train_fold_models(subscribers, cadence, days, spec),
        )
    return scoring_set, models


def fold_sizes(
    subscribers: DataFrame, cadence: Cadence, days: Sequence[date]
) -> DataFrame:
    """Report the training and scoring set sizes of each fold, including empty folds, to help plan a backtest."""
    joined_date = col("joined_date")
    as_of = col("as_of")
    daily_counts = subscribers.groupBy(joined_date).agg(
        F.count("*").alias("rows"),
        F.max(cadence.vintage_column).alias("vintage"),
        array_of("count({0})", cadence.payment_columns).alias("observed"),
    )
    observed_counts = F.slice(
        "observed", 1, billing_period(as_of, joined_date, cadence)
    )
    known_payments = aggregate(
        observed_counts, lit(0).cast("long"), lambda total, count: total + count
    )
    training_sizes = (
        explode_constants(daily_counts, "as_of", days)
        .filter(joined_date <= as_of)
        .groupBy(as_of)
        .agg(
            F.sum("rows").alias("training_rows"),
            F.max("vintage").alias("newest_vintage"),
            F.sum(known_payments).alias("known_payments"),
        )
    )
    scoring_sizes = (
        select_fold_rows(subscribers, days)
        .groupBy(as_of)
        .agg(
            F.count("*").alias("scoring_rows"),
            count_distinct("tracking_id").alias("scoring_ids"),
        )
    )
    folds = subscribers.sparkSession.tvf.explode(lit(list(days))).toDF("as_of")
    week_columns = {
        "first_week": week_key(date_sub(as_of, SCORING_DAYS - 7)),
        "last_week": week_key(as_of),
    }
    sizes = (
        folds.withColumns(week_columns)
        .join(training_sizes, "as_of", "left")
        .join(scoring_sizes, "as_of", "left")
    )
    return sizes.fillna(
        0, ["training_rows", "known_payments", "scoring_rows", "scoring_ids"]
    )


def _later_payments(df: DataFrame, cadence: Cadence, keys: Sequence[str]) -> DataFrame:
    """Unpivot payments to one row per non-null `payment`, starting at period 2."""
    payments = by_period(
        df, keys, first_period=2, payment=pack_array(cadence.payment_columns[1:])
    )
    return payments.filter(col("payment").isNotNull())


def _predicted_payment() -> Column:
    return col("units") * element_at("curve", col("period"))


def forecast_accuracy(
    subscribers: DataFrame,
    priors: DataFrame | None,
    cadence: Cadence,
    days: Sequence[date],
) -> DataFrame:
    """Compare predicted and actual payments for the same rows, per fold, country and period."""
    scoring_set, models = prepare_folds(subscribers, cadence, days)
    forecast = Forecast(scoring_set, models, priors)
    scored_payments = _later_payments(
        forecast.attach(scoring_set.rows),
        cadence,
        ["as_of", "country", "units", "curve"],
    )
    return scored_payments.groupBy("as_of", "country", "period").agg(
        F.count("*").alias("compared"),
        F.sum(_predicted_payment()).alias("predicted"),
        F.sum("payment").alias("actual"),
        try_divide(F.sum(_predicted_payment()), F.sum("payment")).alias(
            "forecast_ratio"
        ),
        avg(F.abs(_predicted_payment() - col("payment"))).alias("mean_abs_error"),
    )


def _aggregate_revenue_buckets(
    scoring_set: ScoringSet,
    models: DataFrame,
    priors: DataFrame | None,
    variant_column: str,
    variants: Sequence[object],
) -> DataFrame:
    """Sum `predicted` and `actual` revenue over known payments, per model variant, fold, segment and period.

    Payments are pre-aggregated before being replicated per variant, so extra variants add no per-subscriber work.
    """
    keys = [*FOLD, *SEGMENT_KEYS, "pooled_id"]
    exposure = materialize(
        _later_payments(scoring_set.rows, scoring_set.cadence, [*keys, "units"])
        .groupBy(*keys, "period")
        .agg(F.sum("units").alias("units"), F.sum("payment").alias("payment"))
    )
    forecast = Forecast(
        scoring_set.for_variants(variant_column, variants), models, priors
    )
    return (
        forecast.attach(explode_constants(exposure, variant_column, variants))
        .groupBy(variant_column, *FOLD, *LEVELS, "period")
        .agg(
            F.sum(_predicted_payment()).alias("predicted"),
            F.sum("payment").alias("actual"),
        )
    )


def _weighted_error() -> Column:
    """Return the WAPE aggregate over buckets: total absolute error divided by total absolute revenue."""
    total_abs_error = F.sum(F.abs(col("predicted") - col("actual")))
    return try_divide(total_abs_error, F.sum(F.abs("actual"))).alias("weighted_error")


def fold_errors(
    scoring_set: ScoringSet,
    models: DataFrame,
    priors: DataFrame | None,
    variant_column: str,
    variants: Sequence[object],
) -> DataFrame:
    """Compute the bucket count, predicted and actual revenue, and weighted error per fold and model variant."""
    return (
        _aggregate_revenue_buckets(
            scoring_set, models, priors, variant_column, variants
        )
        .groupBy(*FOLD, variant_column)
        .agg(
            F.count("*").alias("buckets"),
            F.sum("predicted").alias("predicted"),
            F.sum("actual").alias("actual"),
            _weighted_error(),
        )
    )


def compare_estimators(
    subscribers: DataFrame,
    priors: DataFrame | None,
    cadence: Cadence,
    days: Sequence[date],
) -> DataFrame:
    """Compare per-fold errors of the 'chained', 'direct' and 'late_bill' (trained on shifted payments) estimators."""
    with small_tasks(subscribers, len(days)):
        scoring_set, cells, late_bill_models = run_concurrently(
            subscribers.sparkSession,
            lambda: build_fold_scoring_set(subscribers, cadence, days),
            lambda: build_fold_cells(subscribers, cadence, days),
            lambda: train_fold_models(
                subscribers, cadence, days, ModelSpec(shift_late_bills=True)
            ),
        )
        models = {
            name: fit_curves(cells, cadence, ModelSpec(estimator=name), FOLD)
            for name in ESTIMATORS
        }
        models["late_bill"] = late_bill_models
        tagged_models = materialize(
            union_by_name(
                model.withColumn("estimator", lit(name))
                for name, model in models.items()
            )
        )
        return materialize(
            fold_errors(scoring_set, tagged_models, priors, "estimator", list(models))
        )


def rank_weight_bases(
    subscribers: DataFrame,
    priors: DataFrame | None,
    cadence: Cadence,
    days: Sequence[date],
    bases: Sequence[int],
) -> DataFrame:
    """Rank candidate bases for the depth multiplier (`base ** depth`) by their error over all folds.

    Rates do not depend on the base, so the folds are trained once and only their weights are scaled.
    """
    spec = ModelSpec(multipliers=(1,) * len(LEVELS))
    scoring_set, unweighted_models = prepare_folds(
        subscribers, cadence, days, spec=spec
    )
    models = scale_weights(
        explode_constants(unweighted_models, "base", bases), F.pow("base", "depth")
    )
    errors = (
        _aggregate_revenue_buckets(scoring_set, models, priors, "base", bases)
        .groupBy("base")
        .agg(_weighted_error())
    )
    candidates = (
        subscribers.sparkSession.tvf.explode(lit(list(bases)))
        .toDF("base")
        .join(errors, "base", "left")
    )
    # The collected list has only one entry per candidate. Round errors so that summation order does not break ties.
    entry = struct(
        F.round("weighted_error", 9).alias("rounded"), "base", "weighted_error"
    )
    ranking = candidates.agg(sort_array(collect_list(entry)).alias("ranking"))
    return ranking.select(posexplode("ranking")).selectExpr(
        "col.base", "col.weighted_error", "pos + 1 AS place"
    )
