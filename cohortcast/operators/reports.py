"""Forecast reports: curves per cohort, revenue per period, and first-year value.

Every input row gets the forecast for its id, so a duplicate id counts once per row in amounts, but once in volumes.
Totals exclude rows with a null cohort key; `value_reconciliation` accounts for both effects.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    element_at,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    substr,
    when,
    xxhash64,
)

from cohortcast.config import (
    CATALOG_KEYS,
    COHORT_KEYS,
    DEFAULT_MODEL_NAME,
    LEVELS,
    SEGMENT_KEYS,
    Cadence,
)
from cohortcast.functions.calendar import month_key, period_start, count_started_periods
from cohortcast.functions.curves import (
    curve_total,
    final_rate_label,
    or_zero,
    pack_array,
    with_running_totals,
)
from cohortcast.functions.keys import all_not_null
from cohortcast.functions.payments import total_paid
from cohortcast.operators.forecasting import FINAL_LIFETIME, Forecast, final_rates
from cohortcast.operators.payouts import with_payout
from cohortcast.operators.periods import PeriodBlockAggregator, by_period
from cohortcast.operators.relational import SkewAwareLookup, filter_bloom_matches
from cohortcast.runtime import materialize

# Scoring set grain required by `revenue_outlook`.
OUTLOOK_GRAIN = (*SEGMENT_KEYS, "joined_date")
# Scoring set grain and sum columns required by `restate_value`. Apply `with_actuals` to the subscribers first.
RESTATEMENT_GRAIN = (*COHORT_KEYS, "observed")
RESTATEMENT_SUMS = ("collected",)


def _select_by_min_id(df: DataFrame, keys: Sequence[str], value: Column) -> DataFrame:
    """Return the `value` of the minimum tracking id in each group, as the column `chosen`.

    Spark needs a sort-based aggregation for the minimum of a string. Grouping by a hash of the keys first lets that
    sort compare a single number.
    """
    grouped = df.groupBy(xxhash64(*keys).alias("_hash"), *keys)
    return grouped.agg(min_by(value, "tracking_id").alias("chosen")).drop("_hash")


def _filter_min_id_candidates(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Prefilter to rows with their group's minimum id prefix, without sorting. May keep a few false positives."""
    prefixed = df.withColumn(
        "id_start", F.expr("bigint(conv(hex(rpad(binary(tracking_id), 7)), 16, 10))")
    )
    return filter_bloom_matches(
        prefixed,
        prefixed.groupBy(*keys).agg(F.min("id_start").alias("id_start")),
        [*keys, "id_start"],
    )


def curve_catalog(forecast: Forecast) -> DataFrame:
    """Return one curve per vintage, segment and product: the final rates and lifetime of its minimum tracking id."""
    keys = [*forecast.scope, *CATALOG_KEYS]
    candidates = _filter_min_id_candidates(forecast.scoring.rows, keys)
    min_id_rows = _select_by_min_id(
        candidates, keys, struct("tracking_id", "pooled_id", "units")
    )
    selected = materialize(min_id_rows.select(*keys, "chosen.*"))
    return forecast.attach(selected).selectExpr(
        *keys, "tracking_id", *final_rates(forecast.cadence), FINAL_LIFETIME
    )


def build_published_curves(catalog: DataFrame, cadence: Cadence) -> DataFrame:
    """Explode the catalog into curve points for the serving tables, ordered by cohort and period.

    Curves without revenue in period 2 are dropped first. Each cohort then keeps the curve of its minimum id.
    `lifetime` is the running sum of `rates`, and null for a cohort with a null key.
    """
    nonzero_curves = catalog.filter(col(cadence.final_rate_columns[0]) != 0)
    # Sort before exploding: the points end up in the same order, with far fewer rows to sort.
    curves = _select_by_min_id(
        nonzero_curves, COHORT_KEYS, pack_array(["1D", *cadence.final_rate_columns])
    ).orderBy(*COHORT_KEYS)
    cumulative = with_running_totals(curves, "running", "chosen", cadence.horizon)
    points = by_period(
        cumulative,
        COHORT_KEYS,
        rates="chosen",
        lifetime=when(all_not_null(COHORT_KEYS), col("running")),
    )
    return points.select(
        *COHORT_KEYS,
        final_rate_label(col("period")).alias("period_label"),
        "rates",
        "lifetime",
    )


def aggregate_cohort_blocks(forecast: Forecast) -> DataFrame:
    """Sum forecast revenue into a `prediction` array per cohort and period `block`."""
    aggregator = PeriodBlockAggregator(forecast.cadence.horizon)
    return (
        aggregator.split(forecast.groups().filter(all_not_null(COHORT_KEYS)))
        .groupBy(*forecast.scope, *COHORT_KEYS, "block")
        .agg(aggregator.of_curves("sum(units * get(curve, {0}))").alias("prediction"))
    )


def period_totals(
    forecast: Forecast, model_version: str = DEFAULT_MODEL_NAME
) -> DataFrame:
    """Return forecast revenue per cohort and period. The sums are materialized, so each use only explodes them."""
    keys = [*forecast.scope, *COHORT_KEYS]
    points = PeriodBlockAggregator(forecast.cadence.horizon).to_points(
        materialize(aggregate_cohort_blocks(forecast)), keys, ["prediction"]
    )
    return points.select(
        *keys, "period", lit(model_version).alias("model_version"), "prediction"
    )


def _build_payout_lookup(forecast: Forecast, costs: DataFrame) -> SkewAwareLookup:
    """Build a lookup of the payout for each scored segment."""
    segments = forecast.scoring.groups.select(*LEVELS).distinct()
    return SkewAwareLookup(
        with_payout(segments, costs).select(*LEVELS, "payout"), LEVELS
    )


def segment_value(
    forecast: Forecast, costs: DataFrame | None, model_version: str = DEFAULT_MODEL_NAME
) -> DataFrame:
    """Return first-year revenue (`amount`), distinct subscribers (`volume`) and `payout` per cohort.

    `payout` is 0 when `costs` is None.
    """
    # Unpooled rows have unique ids, so only the pooled ids need a distinct count.
    volume = or_zero(
        F.sum(when(col("pooled_id").isNull(), col("row_count")))
    ) + count_distinct("pooled_id")
    keyed = forecast.values().filter(all_not_null(COHORT_KEYS))
    cohorts = keyed.groupBy(*forecast.scope, *COHORT_KEYS).agg(
        F.sum("value").alias("amount"), volume.alias("volume")
    )
    cohorts_with_payout = (
        cohorts.withColumn("payout", lit(0.0))
        if costs is None
        else _build_payout_lookup(forecast, costs).join_to(cohorts)
    )
    version = lit(model_version).alias("model_version")
    return cohorts_with_payout.select(
        *forecast.scope, *COHORT_KEYS, "amount", version, "volume", "payout"
    )


def with_actuals(subscribers: DataFrame, cadence: Cadence) -> DataFrame:
    """Add `collected` (total paid) and `observed` (a mask with one digit per period, 1 for a non-null payment)."""
    flags_sql = ", ".join(
        f"if({name} IS NULL, '0', '1')" for name in cadence.payment_columns
    )
    return subscribers.withColumns(
        {"collected": total_paid(cadence), "observed": F.expr(f"concat({flags_sql})")}
    )


def restate_value(forecast: Forecast, costs: DataFrame | None) -> DataFrame:
    """Restate each cohort's first-year value and max CPA, replacing forecasts with actual payments where known.

    Actuals include zeros and refunds. `forecast_to_date` is the forecast for the periods in `collected`, and
    `remaining` is the forecast for all others. Rows with the same observed periods are aggregated before the join to
    their curve.
    """

    def sum_forecast(observed_flag: str) -> Column:
        matching_rates = F.filter(
            "curve",
            lambda _, index: substr("observed", index + 1, lit(1)) == observed_flag,
        )
        return F.sum(col("units") * curve_total(matching_rates))

    keys = [*forecast.scope, *COHORT_KEYS]
    cohort_totals = (
        forecast.groups()
        .groupBy(*keys)
        .agg(
            F.sum("collected").alias("collected"),
            sum_forecast("1").alias("forecast_to_date"),
            sum_forecast("0").alias("remaining"),
        )
    )
    return cohort_totals.join(segment_value(forecast, costs), keys).selectExpr(
        *keys,
        *("volume", "collected", "forecast_to_date", "remaining"),
        "collected + remaining AS restated_amount",
        "amount * payout / volume AS maxcpa",
        "(collected + remaining) * payout / volume AS restated_maxcpa",
    )


def value_reconciliation(forecast: Forecast) -> DataFrame:
    """Reconcile value per vintage: the amounts reported, excluded for null keys, and overcounted for duplicate ids."""
    is_keyed = all_not_null(COHORT_KEYS)
    groups = (
        forecast.values()
        .groupBy(*forecast.scope, *COHORT_KEYS, "pooled_id")
        .agg(F.sum("row_count").alias("row_count"), F.sum("value").alias("value"))
    )
    row_count = col("row_count")
    value = col("value")
    duplicate_count = when(is_keyed & col("pooled_id").isNotNull(), row_count - 1)
    metrics = {
        "row_count": row_count,
        "unkeyed_rows": when(~is_keyed, row_count),
        "surplus_rows": duplicate_count,
        "reported_value": when(is_keyed, value),
        "unkeyed_value": when(~is_keyed, value),
        "surplus_value": value * duplicate_count / row_count,
    }
    totals = [or_zero(F.sum(expr)).alias(name) for name, expr in metrics.items()]
    return groups.groupBy(*forecast.scope, "vintage").agg(*totals)


def revenue_outlook(
    forecast: Forecast, costs: DataFrame, cutoff_date: date
) -> DataFrame:
    """Count billing periods starting after `cutoff_date` and sum their gross and net forecast, by country and month."""
    cadence = forecast.cadence
    joined_date = col("joined_date")
    next_period = count_started_periods(lit(cutoff_date), joined_date, cadence) + 1
    active_groups = _build_payout_lookup(forecast, costs).join_to(
        forecast.groups().filter(next_period <= cadence.horizon)
    )
    future_periods = active_groups.withColumn(
        "period", explode(sequence(next_period, lit(cadence.horizon)))
    )
    revenue = col("units") * element_at("curve", col("period"))
    month = month_key(period_start(joined_date, col("period"), cadence)).alias(
        "calendar_month"
    )
    return future_periods.groupBy(*forecast.scope, "country", month).agg(
        F.sum("row_count").alias("periods_due"),
        F.sum(revenue).alias("expected_revenue"),
        F.sum(revenue * col("payout")).alias("expected_net"),
    )
