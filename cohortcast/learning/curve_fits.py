"""Per-group curve fitting: isotonic regression, power-law decay, beta-geometric, and vintage-by-period factors."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import pandas_udf

from cohortcast.config import Cadence
from cohortcast.functions.curves import array_of, curve_total
from cohortcast.functions.keys import all_not_null
from cohortcast.operators.actuals import observed_rates
from cohortcast.operators.ledger import PLAN_KEYS, life_table
from cohortcast.operators.models import model_levels
from cohortcast.operators.periods import by_period

OPERATOR_KEYS = ("country", "network_operator")
DECAY_RANGE = (0.0, 5.0)
SHAPE_RANGE = (0.01, 100.0)


def _minimize(
    loss: Callable[[np.ndarray], np.ndarray], low: float, high: float
) -> float:
    """Find the minimizer on an interval by coarse-to-fine grid search, which is less prone to local minima than descent."""
    for _ in range(4):
        grid = np.linspace(low, high, 101)
        best_index = int(np.argmin(loss(grid)))
        low = grid[max(best_index - 1, 0)]
        high = grid[min(best_index + 1, len(grid) - 1)]
    return float(grid[best_index])


def _isotonic_regression(rates: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit a weighted non-increasing curve by pooling adjacent violators. Zero-weight periods keep their rate."""
    has_weight = weights > 0
    pools: list[tuple[float, float, int]] = []
    for mean, weight in zip(rates[has_weight].tolist(), weights[has_weight].tolist()):
        length = 1
        while pools and pools[-1][0] < mean:
            left_mean, left_weight, left_length = pools.pop()
            mean = (left_mean * left_weight + mean * weight) / (left_weight + weight)
            weight, length = weight + left_weight, length + left_length
        pools.append((mean, weight, length))
    smoothed = rates.copy()
    smoothed[has_weight] = [mean for mean, _, length in pools for _ in range(length)]
    return smoothed


def monotone_curves(model: DataFrame) -> DataFrame:
    """Return the model's positive-weight points with `smooth_rate`, the non-increasing weighted least-squares fit."""

    @pandas_udf("array<double>")
    def smooth_rates(rates: pd.Series, weights: pd.Series) -> pd.Series:
        return pd.Series(map(_isotonic_regression, rates, weights), dtype=object)

    keys = ["depth", *model_levels(model)]
    curves = {
        "rate": "rates",
        "weight": "weights",
        "smooth_rate": smooth_rates("rates", "weights"),
    }
    return by_period(model, keys, first_period=2, **curves).where("weight > 0")


def fit_decay(subscribers: DataFrame, cadence: Cadence) -> DataFrame:
    """Fit `height * (t - 1) ^ -decay` to each operator's observed rates and extrapolate the lifetime to two years.

    The loss is the mean squared error, weighted by row count. Operators with fewer than three positive rates are skipped.
    """
    two_year_periods = np.arange(1.0, 2 * cadence.horizon)
    schema = (
        "country string, network_operator string, points bigint, height double, decay double, loss double, "
        "two_year_lifetime double"
    )

    def fit_group(key: tuple, points: pd.DataFrame) -> pd.DataFrame:
        rates = points["rate"].to_numpy()
        elapsed = points["period"].to_numpy() - 1.0
        if (rates > 0).sum() < 3:
            return pd.DataFrame()
        weights = points["observed"].to_numpy() / points["observed"].sum()

        def fit_heights(decays: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Return the optimal height for each decay, solved by linear regression, along with its loss."""
            basis = elapsed ** -decays[:, None]
            heights = np.maximum((basis * rates) @ weights / (basis**2 @ weights), 0)
            return heights, (rates - heights[:, None] * basis) ** 2 @ weights

        decay = _minimize(lambda decays: fit_heights(decays)[1], *DECAY_RANGE)
        (height,), (loss,) = fit_heights(np.array([decay]))
        return pd.DataFrame(
            [
                (
                    *key,
                    len(points),
                    height,
                    decay,
                    loss,
                    1 + height * (two_year_periods**-decay).sum(),
                )
            ]
        )

    rates = observed_rates(
        subscribers.where(all_not_null(OPERATOR_KEYS)), cadence, OPERATOR_KEYS
    )
    return (
        rates.where("first_paid > 0")
        .groupBy(*OPERATOR_KEYS)
        .applyInPandas(fit_group, schema)
    )


def fit_beta_geometric(terms: DataFrame, weeks_ahead: int = 104) -> DataFrame:
    """Fit a maximum-likelihood beta-geometric model for each country and plan with at least one cancellation.

    Each subscriber has a constant weekly cancellation probability drawn from Beta(alpha, beta), so the hazard in week t
    is alpha / (alpha + beta + t - 1). `expected_weeks` is the sum of the survival curve over `weeks_ahead`.
    """
    schema = (
        "country string, periodicity string, subscriptions bigint, cancelled bigint, alpha double, beta double, "
        "log_likelihood double, expected_weeks double"
    )
    log_range = np.log(SHAPE_RANGE)

    def fit_group(key: tuple, weekly_counts: pd.DataFrame) -> pd.DataFrame:
        at_risk, cancelled = (
            weekly_counts.sort_values("week_no")[["at_risk", "cancelled"]].to_numpy().T
        )
        elapsed = np.arange(len(weekly_counts))
        total_cancelled = cancelled.sum()
        if total_cancelled == 0:
            return pd.DataFrame()
        # Active subscriptions are right-censored: their last week is incomplete, so it is excluded from the likelihood.
        survived = np.append(at_risk[1:], 0)
        uncensored = survived + cancelled

        def fit_alphas(betas: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            """Return each beta's optimal alpha and log-likelihood, bisecting until expected cancellations match actuals."""
            posterior_betas = betas[:, None] + elapsed
            low, high = (np.full((len(betas), 1), bound) for bound in SHAPE_RANGE)
            for _ in range(32):
                alphas = np.sqrt(low * high)
                is_too_low = (
                    (alphas / (alphas + posterior_betas)) @ uncensored < total_cancelled
                )[:, None]
                low = np.where(is_too_low, alphas, low)
                high = np.where(is_too_low, high, alphas)
            hazards = alphas / (alphas + posterior_betas)
            return (
                alphas[:, 0],
                np.log(hazards) @ cancelled + np.log1p(-hazards) @ survived,
            )

        beta = np.clip(
            np.exp(
                _minimize(
                    lambda log_betas: -fit_alphas(np.exp(log_betas))[1], *log_range
                )
            ),
            *SHAPE_RANGE,
        )
        (alpha,), (log_likelihood,) = fit_alphas(np.array([beta]))
        survival = np.cumprod(1 - alpha / (alpha + beta + np.arange(weeks_ahead - 1)))
        return pd.DataFrame(
            [
                (
                    *key,
                    at_risk[0],
                    total_cancelled,
                    alpha,
                    beta,
                    log_likelihood,
                    1 + survival.sum(),
                )
            ]
        )

    return (
        life_table(terms)
        .drop("survival")
        .groupBy(*PLAN_KEYS)
        .applyInPandas(fit_group, schema)
    )


def _divide_or_zero(numerators: np.ndarray, denominators: np.ndarray) -> np.ndarray:
    return np.divide(
        numerators, denominators, out=np.zeros_like(numerators), where=denominators != 0
    )


def fit_vintage_period_factors(
    subscribers: DataFrame, cadence: Cadence, iterations: int = 20
) -> DataFrame:
    """Model each operator's mean payments as a vintage factor times a period factor, as in the chain-ladder method.

    The two sets of factors are fitted alternately. Their product also imputes the periods that recent vintages have not
    reached, so `fitted_value` covers a full first year for every cohort.
    """
    vintage = cadence.vintage_column
    keys = [*OPERATOR_KEYS, vintage]
    schema = f"country string, network_operator string, {vintage} bigint, observed array<bigint>, fitted array<double>"

    def fit_group(cohorts: pd.DataFrame) -> pd.DataFrame:
        observed = np.stack(cohorts["observed"])
        revenue = np.stack(cohorts["revenue"])
        period_factors = np.ones(observed.shape[1])
        for _ in range(iterations):
            vintage_factors = _divide_or_zero(
                revenue.sum(axis=1), observed @ period_factors
            )
            period_factors = _divide_or_zero(
                revenue.sum(axis=0), vintage_factors @ observed
            )
        return cohorts.drop(columns="revenue").assign(
            fitted=list(np.outer(vintage_factors, period_factors))
        )

    fitted = (
        subscribers.where(all_not_null(OPERATOR_KEYS))
        .groupBy(*keys)
        .agg(
            array_of("count({0})", cadence.payment_columns).alias("observed"),
            array_of("greatest(sum({0}), 0D)", cadence.payment_columns).alias(
                "revenue"
            ),
        )
        .groupBy(*OPERATOR_KEYS)
        .applyInPandas(fit_group, schema)
        .withColumn("fitted_value", curve_total("fitted"))
    )
    points = by_period(
        fitted, [*keys, "fitted_value"], observed="observed", fitted_amount="fitted"
    )
    return points.select(*keys, "period", "observed", "fitted_amount", "fitted_value")
