"""Forecast a year of payments from each subscriber's first payment.

A subscriber has several *sources*: the regional prior and the trained curve at each depth. The forecast for a period
is the first payment times the weighted average of the source rates. Rows that share a tracking id are *pooled*: the
id gets one forecast from all sources of all its rows, and that forecast is assigned to each of those rows.

The blend depends only on the segment, so it is computed once per segment, and only duplicate ids need their own
curve. A row's forecast is `units` times a shared `curve`, and a group's forecast is its total units times that
curve. Reports therefore never need to explode subscribers into one row per period.
"""

from __future__ import annotations

import copy
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    array_prepend,
    array_repeat,
    col,
    count,
    lit,
    struct,
    transform,
    when,
    zip_with,
)

from cohortcast.config import SEGMENT_KEYS, Cadence
from cohortcast.functions.curves import array_of, curve_total, or_zero, ratio_or_zero
from cohortcast.functions.keys import all_not_null
from cohortcast.operators.models import model_levels, model_scope
from cohortcast.operators.periods import PeriodBlockAggregator
from cohortcast.operators.quality import find_duplicate_ids
from cohortcast.operators.relational import SkewAwareLookup, explode_constants
from cohortcast.runtime import materialize, map_concurrently

CURVE_COLUMNS = ("curve", "curve_total")
# SQL expression for lifetime (1 plus the sum of the final rates), for `selectExpr` on rows with a curve.
FINAL_LIFETIME = (
    "if(units * curve[0] = 0, 1D, try_divide(curve_total, curve[0])) AS lifetime"
)


def segment_keys(model: DataFrame, *extra_keys: str) -> list[str]:
    """Return the columns that determine a subscriber's blend under this model, plus `extra_keys`, deduplicated."""
    return list(dict.fromkeys(["region", *model_levels(model), *extra_keys]))


def match_sources(
    segments: DataFrame, model: DataFrame, priors: DataFrame | None, cadence: Cadence
) -> DataFrame:
    """Add a `sources` array with the rates and weights of the prior (index 0) and each depth, null where unmatched.

    Priors can have one column per period or `rates` and `weights` arrays like a model. They may share its scope.
    """
    scope = model_scope(model)
    levels = model_levels(model)
    depths = range(1, len(levels) + 1)
    sources = {
        depth: (model.filter(col("depth") == depth), [*scope, *levels[:depth]])
        for depth in depths
    }
    if priors is not None:
        if "rates" not in priors.columns:
            wide_columns = {
                "rates": cadence.rate_columns,
                "weights": cadence.weight_columns,
            }
            priors = priors.withColumns(
                {
                    name: array_of("coalesce({0}, 0D)", wide_columns[name])
                    for name in wide_columns
                }
            )
        sources[0] = (
            priors,
            [key for key in (*scope, "region") if key in priors.columns],
        )

    def prepare_source(depth: int) -> tuple[DataFrame, list[str]]:
        curves, join_keys = sources[depth]
        return (
            curves.filter(all_not_null(join_keys)).select(
                *join_keys, struct("rates", "weights").alias(f"source{depth}")
            ),
            join_keys,
        )

    # Region and country keys can be heavily skewed. The deepest level has about one curve per segment, so a plain join works.
    matched = segments.join(*prepare_source(len(levels)), "left")
    for lookup in map_concurrently(
        model.sparkSession,
        lambda depth: SkewAwareLookup(*prepare_source(depth)),
        sources.keys() - {len(levels)},
    ):
        matched = lookup.join_to(matched if lookup.is_small else materialize(matched))
    if priors is None:
        matched = matched.withColumn("source0", lit(None))
    return matched.select(
        *segments.columns,
        array_of("source{0}", range(len(levels) + 1)).alias("sources"),
    )


def blend_sources(matched: DataFrame, cadence: Cadence) -> DataFrame:
    """Add the per-period sums over `sources` of weight (`weight`) and of rate times weight (`weighted_rate`)."""

    def sum_elementwise(curves: Column) -> Column:
        zeros = array_repeat(lit(0.0), cadence.horizon - 1)
        return aggregate(
            curves, zeros, lambda acc, curve: zip_with(acc, curve, lambda a, b: a + b)
        )

    non_null_sources = array_compact("sources")
    weighted_rates = transform(
        non_null_sources,
        lambda source: zip_with(source["rates"], source["weights"], lambda r, w: r * w),
    )
    return matched.withColumns(
        {
            "weight": sum_elementwise(non_null_sources["weights"]),
            "weighted_rate": sum_elementwise(weighted_rates),
        }
    )


def blended_curve() -> Column:
    """Return each period's payment per unit of first payment. Requires the columns added by `blend_sources`."""
    return array_prepend(zip_with("weighted_rate", "weight", ratio_or_zero), 1.0)


def final_rates(cadence: Cadence) -> list[str]:
    """Return SQL expressions over `units` and `curve` dividing each later forecast by the first (0 if that is 0)."""
    return [
        f"if(units * curve[0] = 0, 0D, try_divide(curve[{index}], curve[0])) AS {name}"
        for index, name in enumerate(cadence.final_rate_columns, start=1)
    ]


def score_rows(
    subscribers: DataFrame, model: DataFrame, priors: DataFrame | None, cadence: Cadence
) -> DataFrame:
    """Compute each row's first-year `forecast_value` independently, without pooling, as streaming requires.

    `deepest_source` is the largest matched depth, 0 if only the prior matched, and null if nothing matched.
    """
    segment_columns = segment_keys(model)
    blends = blend_sources(
        match_sources(
            subscribers.select(*segment_columns).distinct(), model, priors, cadence
        ),
        cadence,
    )
    deepest_source = array_max(
        transform("sources", lambda source, depth: when(source.isNotNull(), depth))
    )
    segment_lifetimes = blends.select(
        *segment_columns,
        deepest_source.alias("deepest_source"),
        curve_total(blended_curve()).alias("lifetime"),
    )
    first_amount = or_zero(cadence.first_payment)
    scored = SkewAwareLookup(segment_lifetimes, segment_columns).join_to(subscribers)
    return scored.select(
        "tracking_id",
        cadence.vintage_column,
        first_amount.alias("first_amount"),
        "deepest_source",
        (first_amount * col("lifetime")).alias("forecast_value"),
    )


class ScoringSet:
    """Subscribers prepared for forecasting. The set is model-independent, so several models can score it.

    Args:
        grain: The finest keys that reports will group by; they must include the region and the model's levels.
        scope: Columns that identify independent sets, such as backtest folds. Ids are pooled only within a set.
        keep_rows: Whether `rows` will be reused. If so, it is materialized when flagging duplicates needs a shuffle.
        sums: Additional columns to sum in `groups`.

    Attributes:
        rows: The subscribers with `first_amount` (null treated as 0), `pooled_id` (null unless the id is duplicated)
            and `units`: the first payment, or 1 for a pooled row, whose curve already holds monetary amounts.
        groups: The rows aggregated by grain and pooled id, with `row_count`, `first_amount` and `units`.
    """

    def __init__(
        self,
        subscribers: DataFrame,
        cadence: Cadence,
        grain: Sequence[str] = SEGMENT_KEYS,
        scope: Sequence[str] = (),
        keep_rows: bool = False,
        sums: Sequence[str] = (),
    ):
        self.cadence, self.scope = cadence, list(scope)
        first_amount = or_zero(cadence.first_payment)
        is_pooled = all_not_null(["id_rows", "tracking_id"])
        duplicate_ids = find_duplicate_ids(subscribers, scope)
        self.rows = (
            duplicate_ids.join_to(subscribers)
            .withColumnRenamed(cadence.vintage_column, "vintage")
            .withColumns(
                {
                    "first_amount": first_amount,
                    "pooled_id": when(is_pooled, col("tracking_id")),
                    "units": when(is_pooled, 1.0).otherwise(first_amount),
                }
            )
            .drop("id_rows")
        )
        if keep_rows and not duplicate_ids.is_small:
            self.rows = materialize(self.rows)
        self.groups = materialize(
            self.rows.groupBy(*scope, *grain, "pooled_id").agg(
                count("*").alias("row_count"),
                *(F.sum(name).alias(name) for name in ("first_amount", "units", *sums)),
            )
        )

    def for_variants(
        self, variant_column: str, variants: Sequence[object]
    ) -> ScoringSet:
        """Return a copy replicated once per model variant, with `variant_column` added to its scope."""
        replicated = copy.copy(self)
        replicated.scope = [*self.scope, variant_column]
        replicated.rows, replicated.groups = explode_constants(
            self.rows, variant_column, variants
        ), explode_constants(self.groups, variant_column, variants)
        return replicated


class Forecast:
    """Forecasts for a scoring set, given a model and optional priors."""

    def __init__(
        self, scoring_set: ScoringSet, model: DataFrame, priors: DataFrame | None = None
    ):
        self.scoring = scoring_set
        self.cadence = scoring_set.cadence
        self.scope = scoring_set.scope
        segment_columns = segment_keys(model, *self.scope)
        segments = scoring_set.groups.groupBy(*segment_columns).agg(
            F.sum("row_count").alias("segment_rows"), count("pooled_id").alias("pools")
        )
        blends = blend_sources(
            match_sources(segments, model, priors, self.cadence), self.cadence
        )
        # The intermediate sums are only needed for pooling, so set them to null for segments without duplicate ids.
        pooling_sums = {
            name: when(col("pools") > 0, col(name))
            for name in ("weight", "weighted_rate")
        }
        curves = (
            self._with_curve(blends, blended_curve())
            .withColumns(pooling_sums)
            .drop("sources", "pools")
        )
        self._segments = SkewAwareLookup(
            curves, segment_columns, row_counts="segment_rows"
        )
        self._pooled = SkewAwareLookup(
            self._pool(), [*self.scope, "pooled_id"], row_counts="id_rows"
        )

    @staticmethod
    def _with_curve(df: DataFrame, curve: Column) -> DataFrame:
        return df.withColumn("curve", curve).withColumn(
            "curve_total", curve_total("curve")
        )

    def _pool(self) -> DataFrame:
        pooled_groups = self.scoring.groups.filter(col("pooled_id").isNotNull())
        weighted_groups = self._segments.only("weight", "weighted_rate").join_to(
            pooled_groups, "inner"
        )
        keys = [*self.scope, "pooled_id"]
        aggregator = PeriodBlockAggregator(self.cadence.horizon - 1)
        later_amount_template = "try_divide(sum(first_amount * get(weighted_rate, {0})), sum(row_count * get(weight, {0})))"
        block_aggregates = (
            aggregator.split(weighted_groups)
            .groupBy(*keys, "block")
            .agg(
                F.sum("row_count").alias("id_rows"),
                (F.sum("first_amount") / F.sum("row_count")).alias("first"),
                aggregator.of_curves(f"coalesce({later_amount_template}, 0D)").alias(
                    "later"
                ),
            )
        )
        pooled = aggregator.to_curves(block_aggregates, keys, "later")
        return self._with_curve(pooled, array_prepend("later", col("first"))).drop(
            "first", "later"
        )

    def attach(
        self, df: DataFrame, columns: Sequence[str] = CURVE_COLUMNS
    ) -> DataFrame:
        """Join `curve`, its sum `curve_total`, or both to rows or groups of the scoring set."""
        is_pooled = col("pooled_id").isNotNull()
        unpooled = self._segments.only(*columns).join_to(df.filter(~is_pooled), "inner")
        return unpooled.unionByName(
            self._pooled.only(*columns).join_to(df.filter(is_pooled), "inner")
        )

    def groups(self) -> DataFrame:
        """Return the scoring set's groups with their `curve`."""
        return self.attach(self.scoring.groups, ["curve"])

    def values(self) -> DataFrame:
        """Return the scoring set's groups with `value`, the forecast summed over rows and periods."""
        totals = self.attach(self.scoring.groups, ["curve_total"])
        return totals.withColumn("value", col("units") * col("curve_total"))

    def _ids(self) -> DataFrame:
        columns = [*self.scope, "tracking_id", "units", *CURVE_COLUMNS]
        unpooled_rows = self.scoring.rows.filter(col("pooled_id").isNull())
        unpooled = self._segments.only(*CURVE_COLUMNS).join_to(unpooled_rows, "inner")
        pooled = self._pooled.table.withColumns(
            {"tracking_id": col("pooled_id"), "units": lit(1.0)}
        )
        return unpooled.select(*columns).unionByName(pooled.select(*columns))

    def summary(self) -> DataFrame:
        """Return one row per id with its first two payments, first-year `forecast_value` and `lifetime`."""
        return self._ids().selectExpr(
            *self.scope,
            "tracking_id",
            "units * curve[0] AS first_amount",
            "units * curve[1] AS second_amount",
            "units * curve_total AS forecast_value",
            FINAL_LIFETIME,
        )

    def wide(self) -> DataFrame:
        """Return one row per id, with amount and final rate columns for each period."""
        amount_exprs = [
            f"units * curve[{index}] AS {name}"
            for index, name in enumerate(self.cadence.payment_columns)
        ]
        return self._ids().selectExpr(
            *self.scope, "tracking_id", *amount_exprs, *final_rates(self.cadence)
        )
