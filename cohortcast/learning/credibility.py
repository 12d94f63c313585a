"""Retention curves with blend weights learned from the data instead of fixed per level.

This is a hierarchical credibility model. In each period, an advertiser's true rate is distributed around its
operator's, the operator's around its country's, the country's around its region's, and the region's around the expert
prior. The between-segment variance at each level (`spread`) and the sampling variance are estimated by the method of
moments. An upward pass then aggregates the estimates and a downward pass computes the Gaussian posterior given those
variances. The larger the between-segment variance relative to a segment's sampling variance, the more weight the
segment's own data gets.

`scope` lists grouping columns, such as a backtest fold, that separate independent fits within one query plan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from statistics import NormalDist

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    expr,
    get,
    greatest,
    lit,
    max_by,
    sqrt,
    struct,
    try_divide,
    when,
)

from cohortcast.config import LEVELS, SEGMENT_KEYS, Cadence
from cohortcast.functions.curves import (
    curve_total,
    fill_missing_periods,
    or_zero,
    pack_array,
    scale_curve,
    unpack_array,
)
from cohortcast.functions.keys import all_not_null
from cohortcast.operators.actuals import observed_rates, unpivot_priors
from cohortcast.operators.backtesting import FOLD, fold_errors, prepare_folds
from cohortcast.operators.extracts import snapshot_as_of
from cohortcast.operators.relational import (
    explode_constants,
    join_null_safe,
    union_by_name,
)
from cohortcast.runtime import materialize, run_concurrently, map_concurrently
from cohortcast.task_sizes import small_tasks

SOURCES = ("prior", *SEGMENT_KEYS)

# Variances change slowly along a curve, so each period is pooled with this many neighbours on either side.
_NEIGHBOURS = 3
# Fallback when no segment has two cohorts to compare: the variance of a Bernoulli(0.5) outcome per subscriber.
_DEFAULT_NOISE_VARIANCE = 0.25
# Fallback when there are no two siblings to compare: a standard deviation of 0.05 around the parent rate.
_DEFAULT_BETWEEN_VARIANCE = 0.05**2
# Floor for variance estimates, since a variance of 0 would imply certainty.
_MIN_VARIANCE = 1e-5


def _with_variance(
    nodes: DataFrame,
    moments: DataFrame,
    output_column: str,
    scope: Sequence[str],
    default: float = _DEFAULT_BETWEEN_VARIANCE,
) -> DataFrame:
    """Add a variance estimate per period: sum(`excess`) / sum(`capacity`), pooled over neighbouring periods."""
    sums = [F.sum(column).alias(column) for column in ("excess", "capacity")]
    exploded = explode_constants(
        moments.groupBy(*scope, "period").agg(*sums),
        "offset",
        range(-_NEIGHBOURS, _NEIGHBOURS + 1),
    )
    pooled = exploded.groupBy(
        *scope, (col("period") + col("offset")).alias("period")
    ).agg(*sums)
    variance = greatest(
        coalesce(try_divide("excess", "capacity"), lit(default)), lit(_MIN_VARIANCE)
    )
    # Small enough to broadcast: one row per period and scope.
    joined = nodes.join(broadcast(pooled), [*scope, "period"], "left")
    return materialize(joined.select(*nodes.columns, variance.alias(output_column)))


def _estimate_segment_rates(
    subscribers: DataFrame, cadence: Cadence, scope: Sequence[str]
) -> DataFrame:
    """Estimate `own_rate` per leaf segment and period, and its sampling `variance` from the variation across cohorts.

    Both are null where the segment has no usable observations.
    """
    vintage = cadence.vintage_column
    valid_rows = subscribers.filter(all_not_null(["country"]))
    # If a country changed region, assign its entire history to the region of its most recent subscribers.
    latest_regions = (
        valid_rows.filter(all_not_null(["region"]))
        .groupBy(*scope, "country", "region")
        .agg(struct(F.max(vintage), count("*"), "region").alias("recency"))
        .groupBy(*scope, "country")
        .agg(max_by("region", "recency").alias("region"))
    )
    segments = materialize(
        observed_rates(
            valid_rows, cadence, [*scope, *LEVELS, vintage], together=[*scope, *LEVELS]
        )
        .groupBy(*scope, *LEVELS, "period")
        .agg(
            expr("sum(observed) AS observed"),
            expr("count(paid) - 1 AS capacity"),
            expr("try_divide(sum(first_paid), sum(observed)) AS mean_first"),
            expr("try_divide(sum(paid), greatest(sum(first_paid), 0)) AS own_rate"),
            expr("sum(try_divide(paid * paid, observed)) AS paid_squares"),
            expr("sum(try_divide(paid * first_paid, observed)) AS products"),
            expr("sum(try_divide(first_paid * first_paid, observed)) AS first_squares"),
        )
        .join(latest_regions, [*scope, "country"], "left")
    )
    residual_squares = expr(
        "paid_squares - 2 * own_rate * products + pow(own_rate, 2) * first_squares"
    )
    scaled_residual_squares = residual_squares / col("mean_first") ** 2
    nodes = segments.select(*scope, *SEGMENT_KEYS, "period", "observed", "own_rate")
    has_rate = col("own_rate").isNotNull()
    moments = segments.filter(has_rate).withColumn("excess", scaled_residual_squares)
    with_noise = _with_variance(nodes, moments, "noise", scope, _DEFAULT_NOISE_VARIANCE)
    return with_noise.withColumn(
        "variance", when(has_rate, try_divide("noise", "observed"))
    ).drop("noise")


def _with_between_variance(
    nodes: DataFrame, parent_keys: list[str], scope: Sequence[str]
) -> DataFrame:
    """Add `spread`, the DerSimonian-Laird estimate of the variance between siblings, net of sampling noise."""
    cochran_q = "sum(own_rate * own_rate / variance) - pow(sum(own_rate / variance), 2) / sum(1 / variance)"
    siblings = nodes.filter(col("variance").isNotNull())
    moments = siblings.groupBy(*parent_keys).agg(
        expr(f"{cochran_q} - (count(*) - 1) AS excess"),
        expr(
            "if(count(*) > 1, sum(1 / variance) - sum(pow(variance, -2)) / sum(1 / variance), 0D) AS capacity"
        ),
    )
    return _with_variance(nodes, moments, "spread", scope)


def _estimate_parent_rates(nodes: DataFrame, parent_keys: list[str]) -> DataFrame:
    precision = 1 / (col("variance") + col("spread"))
    return nodes.groupBy(*parent_keys).agg(
        F.sum("observed").alias("observed"),
        (F.sum(precision * col("own_rate")) / F.sum(precision)).alias("own_rate"),
        (1 / F.sum(precision)).alias("variance"),
    )


def _with_region_priors(
    regions: DataFrame, priors: DataFrame, cadence: Cadence, scope: Sequence[str]
) -> DataFrame:
    """Add each region's parent rate (its prior, else the mean of all regions) and the variance around it, `spread`."""
    keys = [*scope, "period"]
    # Small enough to broadcast: one row per period and scope.
    global_means = regions.groupBy(*keys).agg(
        avg("own_rate").alias("overall"), avg("variance").alias("doubt")
    )
    with_priors = (
        regions.join(broadcast(global_means), keys)
        .join(unpivot_priors(priors, cadence), ["region", "period"], "left")
        .selectExpr(
            *regions.columns,
            "coalesce(prior_rate, overall, 0D) AS parent_rate",
            f"if(prior_rate IS NULL, coalesce(doubt, {_DEFAULT_NOISE_VARIANCE}D), 0D) AS parent_variance",
            "if(prior_rate IS NULL, array(0D), array(1D)) AS parent_shares",
        )
    )
    observed_regions = with_priors.filter(col("variance").isNotNull())
    moments = observed_regions.selectExpr(
        *keys, "pow(own_rate - parent_rate, 2) - variance AS excess", "1D AS capacity"
    )
    return _with_variance(with_priors, moments, "spread", scope)


def _compute_posterior(nodes: DataFrame) -> DataFrame:
    """Shrink each node's rate towards its parent's. A node without data inherits that rate with a larger variance."""
    credibility = or_zero(col("spread") / (col("spread") + col("variance")))
    has_parent = curve_total("parent_shares") > 0
    return nodes.withColumn(
        "inherited", scale_curve("parent_shares", 1 - credibility)
    ).withColumns(
        {
            "rate": credibility * or_zero("own_rate")
            + (1 - credibility) * col("parent_rate"),
            "rate_variance": (1 - credibility) * col("spread")
            + (1 - credibility) ** 2 * col("parent_variance"),
            "shares": array_append(
                "inherited", when(has_parent, credibility).otherwise(1.0)
            ),
        }
    )


def fit_credibility_curves(
    subscribers: DataFrame,
    priors: DataFrame,
    cadence: Cadence,
    coverage: float = 0.9,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Fit a rate for each region (depth 0), country, operator and advertiser, for every period from 2 onwards.

    The result has the `observed` row count, the empirical `own_rate` if any, the posterior `rate` with its credible
    interval (`lower_bound`, `upper_bound`), and each source's share of that rate; the shares sum to 1. Rows with a null
    operator or advertiser still contribute to the higher levels. The lower bound is clipped at 0 unless refunds make
    the rate itself negative.
    """
    parent_keys_by_depth = {
        depth: [*scope, *SEGMENT_KEYS[:depth], "period"]
        for depth in range(1, len(SEGMENT_KEYS))
    }
    estimates = _estimate_segment_rates(subscribers, cadence, scope)
    nodes = {}
    for depth in reversed(parent_keys_by_depth):
        nodes[depth] = _with_between_variance(
            estimates, parent_keys_by_depth[depth], scope
        )
        estimates = _estimate_parent_rates(nodes[depth], parent_keys_by_depth[depth])

    posteriors = [
        _compute_posterior(_with_region_priors(estimates, priors, cadence, scope))
    ]
    for depth, parent_keys in parent_keys_by_depth.items():
        parent_posterior = posteriors[-1].selectExpr(
            *parent_keys,
            "rate AS parent_rate",
            "rate_variance AS parent_variance",
            "shares AS parent_shares",
        )
        posteriors.append(
            materialize(
                _compute_posterior(
                    join_null_safe(nodes[depth], parent_posterior, parent_keys)
                )
            )
        )

    margin = NormalDist().inv_cdf((1 + coverage) / 2) * sqrt("rate_variance")
    return union_by_name(
        posterior.filter(all_not_null(LEVELS[:depth] or ["region"])).select(
            *scope,
            lit(depth).alias("depth"),
            *SEGMENT_KEYS[: depth + 1],
            *(lit(None).cast("string").alias(key) for key in LEVELS[depth:]),
            *("period", "observed", "own_rate", "rate"),
            greatest(col("rate") - margin, when(col("rate") >= 0, 0.0)).alias(
                "lower_bound"
            ),
            (col("rate") + margin).alias("upper_bound"),
            *(
                or_zero(get("shares", index)).alias(f"{source}_share")
                for index, source in enumerate(SOURCES)
            ),
        )
        for depth, posterior in enumerate(posteriors)
    )


def build_learned_model(
    curves: DataFrame, cadence: Cadence, scope: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Convert the output of `fit_credibility_curves` to a drop-in model and priors for forecasts and reports.

    A posterior rate is a weighted mean of the rates of the segment and its ancestors. With the region's curve as a
    prior of weight 1 and each segment's relative share as its weight, the standard blend reproduces the learned rate
    exactly, and an unseen advertiser falls back to its operator's rate.
    """
    own_share = element_at(
        pack_array(f"{level}_share" for level in SEGMENT_KEYS), col("depth") + 1
    )
    is_region = col("depth") == 0
    rate = when(is_region, col("rate")).otherwise(or_zero("own_rate"))
    weight = when(is_region, 1.0).otherwise(
        own_share / (col("prior_share") + col("region_share"))
    )
    packed = materialize(
        curves.groupBy(*scope, "depth", *SEGMENT_KEYS)
        .agg(
            collect_list(
                struct("period", rate.alias("rate"), weight.alias("weight"))
            ).alias("points")
        )
        .withColumn(
            "points",
            fill_missing_periods("points", cadence.later_periods, ["rate", "weight"]),
        )
        .selectExpr(
            *scope,
            "depth",
            *SEGMENT_KEYS,
            "points.rate AS rates",
            "points.weight AS weights",
        )
    )
    wide_columns = [
        *unpack_array("rates", cadence.rate_columns),
        *unpack_array("weights", cadence.weight_columns),
    ]
    return packed.filter(~is_region).drop("region"), packed.filter(
        is_region
    ).selectExpr(*scope, "region", *wide_columns)


def fit_fold_curves(
    subscribers: DataFrame,
    priors: DataFrame,
    cadence: Cadence,
    as_of_dates: Sequence[date],
) -> DataFrame:
    """Run `fit_credibility_curves` for each as-of date, using only the data available on that date."""
    snapshots = snapshot_as_of(
        explode_constants(subscribers, "as_of", as_of_dates), cadence, col("as_of")
    )
    with small_tasks(subscribers, len(as_of_dates)):
        return fit_credibility_curves(snapshots, priors, cadence, scope=FOLD)


def compare_weightings(
    subscribers: DataFrame,
    priors: DataFrame,
    cadence: Cadence,
    as_of_dates: Sequence[date],
) -> DataFrame:
    """Return the backtest error per fold for the 'fixed' level weights and the 'learned' curves."""
    with small_tasks(subscribers, len(as_of_dates)):
        (scoring, fixed), learned = run_concurrently(
            subscribers.sparkSession,
            lambda: prepare_folds(subscribers, cadence, as_of_dates),
            lambda: build_learned_model(
                fit_fold_curves(subscribers, priors, cadence, as_of_dates),
                cadence,
                FOLD,
            ),
        )
        candidates = {"fixed": (fixed, priors), "learned": learned}

        def compute_errors(name: str) -> DataFrame:
            return materialize(
                fold_errors(scoring, *candidates[name], "weighting", [name])
            )

        return union_by_name(
            map_concurrently(subscribers.sparkSession, compute_errors, candidates)
        )
