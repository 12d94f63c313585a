"""A proportional-hazards model of cancellation: a base rate times multipliers for country, advertiser and plan.

This is a Poisson regression with a ridge penalty. Factors can have unbounded cardinality, so all effects stay in
DataFrames. The fit uses block coordinate descent: with the other factors fixed, each effect is a univariate problem,
solved from a grouped sum over the cells (combinations of factor values). A *sweep* updates each factor in turn. Sweeps
alone converge slowly when factors are correlated, as with an advertiser active in only one country, so each starts from
the combination of recent iterates that minimizes the residual (Anderson acceleration). Only summary statistics, such as
the inner products of the residuals, are collected to the driver.

The intercept is absorbed into the effects: each factor is penalised around its own mean, and the means sum to the log
of the base rate.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    array_repeat,
    coalesce,
    col,
    count,
    count_if,
    exp,
    expr,
    greatest,
    lit,
    log,
    posexplode,
    when,
    zip_with,
)

from cohortcast.functions.curves import array_of, curve_total, or_zero
from cohortcast.operators.relational import SkewAwareLookup, union_by_name
from cohortcast.runtime import materialize, map_concurrently, tabulate

FACTORS = ("advertiser", "country", "periodicity")
# Number of recent sweeps used for Anderson acceleration.
_HISTORY_SIZE = 12
# Convergence threshold on the gradient norm. With the ridge penalty, this norm also bounds the error of every effect.
_TOLERANCE = 1e-3
_MAX_SWEEPS = 500
_NEWTON_STEPS = 40


def _solve_effect(mean: float) -> Column:
    """Solve for the effect at which `cancelled` minus the count expected from `exposure` equals the penalty gradient."""
    cancelled = col("cancelled")
    exposure = col("exposure")

    def newton_step(effect: Column, _: Column) -> Column:
        expected = exposure * exp(effect)
        return effect + (cancelled - expected - (effect - mean)) / (expected + 1)

    # Start above the root so that Newton's method converges without overshooting.
    initial_effect = greatest(log((cancelled + 1) / exposure), lit(mean))
    return aggregate(array_repeat(lit(0), _NEWTON_STEPS), initial_effect, newton_step)


class _FactorEffects:
    """The recent iterates (`results`) and residuals (`changes`) for each value of one factor, newest first."""

    def __init__(self, factor: str, table: DataFrame):
        self.factor = factor
        self.lookup = SkewAwareLookup(
            table, [factor], row_counts="cells", store=tabulate
        )

    def mixed(self, weights: np.ndarray) -> Column:
        weight_array = lit(weights.tolist())
        return curve_total(
            zip_with(
                f"{self.factor}_results",
                weight_array,
                lambda effect, weight: effect * weight,
            )
        )

    def refitted(
        self, adjusted_cells: DataFrame, mean: float, weights: np.ndarray
    ) -> _FactorEffects:
        """Refit the effect of every value, given cells whose `exposure` is adjusted for the other factors."""
        results_column = f"{self.factor}_results"
        exposures = adjusted_cells.groupBy(self.factor).agg(
            F.sum("exposure").alias("exposure")
        )
        solved = self.lookup.join_to(exposures, "inner").withColumn(
            "effect", _solve_effect(mean)
        )
        latest = {
            results_column: col("effect"),
            "changes": col("effect") - self.mixed(weights),
        }
        history = {
            name: F.slice(array_prepend(name, value), 1, _HISTORY_SIZE)
            for name, value in latest.items()
        }
        return _FactorEffects(
            self.factor, solved.withColumns(history).drop("exposure", "effect")
        )


def _run_sweep(
    cells: DataFrame,
    effects: list[_FactorEffects],
    means: Mapping[str, float],
    weights: np.ndarray,
) -> list[_FactorEffects]:
    updated: list[_FactorEffects] = []
    for index, current in enumerate(effects):
        adjusted_cells, offsets = cells, []
        for other in (*updated, *effects[index + 1 :]):
            adjusted_cells = other.lookup.only(f"{other.factor}_results").join_to(
                adjusted_cells, "inner"
            )
            offsets.append(other.mixed(np.ones(1) if other in updated else weights))
        adjusted_cells = adjusted_cells.withColumn(
            "exposure", col("days") * exp(sum(offsets))
        )
        updated.append(current.refitted(adjusted_cells, means[current.factor], weights))
    return updated


def _union_effects(effects: list[_FactorEffects]) -> DataFrame:
    return union_by_name(
        effect.lookup.table.withColumnsRenamed(
            {effect.factor: "factor_value", f"{effect.factor}_results": "results"}
        ).select(lit(effect.factor).alias("factor"), "*")
        for effect in effects
    )


def _convergence_stats(
    effects: list[_FactorEffects], history_length: int
) -> tuple[float, np.ndarray, dict[str, np.ndarray]]:
    """Return the estimated gradient norm, the Gram matrix of recent residuals, and each factor's mean per sweep."""
    rows = (
        _union_effects(effects)
        .select(
            "*",
            posexplode(F.slice("changes", 1, history_length)).alias("age", "change"),
        )
        .groupBy("factor", "age")
        .agg(
            array_of(
                "sum((cancelled + 1) * change * get(changes, {0}))",
                range(_HISTORY_SIZE),
            ).alias("products"),
            expr("avg(results[age]) AS mean"),
            # Ignore floating-point rounding error, which a large cancellation count would otherwise amplify.
            expr(
                "sum(pow((cancelled + 1) * greatest(abs(change) - 1e-12, 0), 2)) AS slopes"
            ),
        )
        .collect()
    )
    stats_by_factor = {
        factor: sorted(row for row in rows if row.factor == factor)
        for factor in FACTORS
    }
    gram_matrix = sum(
        np.array([row.products[:history_length] for row in stats])
        for stats in stats_by_factor.values()
    )
    means = {
        factor: np.array([row.mean for row in stats])
        for factor, stats in stats_by_factor.items()
    }
    return (
        math.sqrt(sum(stats[0].slopes for stats in stats_by_factor.values())),
        gram_matrix,
        means,
    )


def _solve_mixing_weights(gram_matrix: np.ndarray) -> np.ndarray:
    """Return the Anderson mixing weights, which sum to 1 and minimize the norm of the combined residual."""
    scale = 1 / np.sqrt(np.diag(gram_matrix))
    weights = scale * np.linalg.solve(
        gram_matrix * np.outer(scale, scale) + 1e-12 * np.eye(len(scale)), scale
    )
    return weights / weights.sum()


def _fit(
    cells: DataFrame, effects: list[_FactorEffects], initial_effect: float
) -> tuple[list[_FactorEffects], dict[str, float]]:
    """Run sweeps until convergence and return the fitted effects and each factor's mean."""
    means, weights, history_length = (
        dict.fromkeys(FACTORS, initial_effect),
        np.ones(1),
        0,
    )
    for _ in range(_MAX_SWEEPS):
        effects = _run_sweep(cells, effects, means, weights)
        history_length = min(history_length + 1, _HISTORY_SIZE)
        gradient_norm, gram_matrix, mean_history = _convergence_stats(
            effects, history_length
        )
        if gradient_norm < _TOLERANCE:
            return effects, {
                factor: float(history[0]) for factor, history in mean_history.items()
            }
        squared_norms = np.diag(gram_matrix)
        if squared_norms[0] > 100 * squared_norms.min():
            # The accelerated step overshot. Restart from the best iterate and discard the history.
            weights, history_length = np.eye(history_length)[squared_norms.argmin()], 0
        else:
            weights = _solve_mixing_weights(gram_matrix)
        means = {
            factor: float(history @ weights) for factor, history in mean_history.items()
        }
    raise RuntimeError(f"the hazard model did not converge in {_MAX_SWEEPS} sweeps")


def fit_cancellation_hazard(terms: DataFrame) -> DataFrame:
    """Fit a `multiplier` of the daily cancellation rate for each factor value. The 'base' row holds the base rate."""
    cells = materialize(
        terms.groupBy(*FACTORS).agg(
            count("*").alias("subscriptions"),
            count_if("is_cancelled").alias("cancelled"),
            F.sum("days").alias("days"),
        )
    )
    counts = [
        or_zero(F.sum(name)).alias(name) for name in ("subscriptions", "cancelled")
    ]
    cancelled, days = cells.agg(F.sum("cancelled"), F.sum("days")).first()
    initial_effect = math.log(cancelled / days) / len(FACTORS) if cancelled else 0.0

    def init_effects(factor: str) -> _FactorEffects:
        values = cells.groupBy(factor).agg(*counts, count("*").alias("cells"))
        return _FactorEffects(
            factor,
            values.withColumns(
                {f"{factor}_results": lit([initial_effect]), "changes": lit([0.0])}
            ),
        )

    effects, means = map_concurrently(
        terms.sparkSession, init_effects, FACTORS
    ), dict.fromkeys(FACTORS, initial_effect)
    if cancelled:
        effects, means = _fit(cells.select(*FACTORS, "days"), effects, initial_effect)
    factor_mean = coalesce(
        *(when(col("factor") == factor, mean) for factor, mean in means.items())
    )
    base = cells.agg(*counts).select(
        lit("base").alias("factor"),
        lit(None).cast("string").alias("factor_value"),
        "*",
        lit(math.exp(sum(means.values())) if cancelled else 0.0).alias("multiplier"),
    )
    fitted = _union_effects(effects).withColumn(
        "multiplier", exp(col("results")[0] - factor_mean)
    )
    return base.unionByName(fitted.select(*base.columns))
