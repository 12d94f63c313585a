"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log-odds are a sum of lookup tables: one per binned feature and one per selected feature pair. Cyclic gradient
boosting updates each table in turn with a shallow tree and a low learning rate, so that no feature dominates the
features it is correlated with.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np


@dataclass(frozen=True)
class BoostingConfig:
    """Hyperparameters for fitting an additive model.

    Attributes:
        bins, pair_bins: Number of quantile bins per feature, for main effects and interactions respectively.
        pairs: Number of interaction terms, selected by their gain on the residuals of the main effects.
        cycles, pair_cycles: Number of boosting rounds, for main effects and interactions respectively.
        leaves: Maximum leaves per main-effect tree. An interaction tree splits once on one feature, then splits each
            branch on the other.
        step: Learning rate applied to each tree's Newton step.
        ridge: L2 regularisation strength, which shrinks leaves with little supporting data.
    """

    bins: int = 64
    pair_bins: int = 16
    pairs: int = 8
    cycles: int = 100
    pair_cycles: int = 50
    leaves: int = 3
    step: float = 0.03
    ridge: float = 5.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log-odds over the bins of one or two features, identified by column index."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features,
            term_edges,
            np.zeros([len(bin_edges) + 1 for bin_edges in term_edges]),
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            np.searchsorted(edges, values[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probability(self, values: np.ndarray) -> np.ndarray:
        """Return the predicted probability of label 1 for each row of features."""
        contributions = (term.table.take(term.cells(values)) for term in self.terms)
        return _sigmoid(sum(contributions, np.full(len(values), self.intercept)))

    def to_record(self) -> dict:
        """Return the model as a JSON-serialisable dict."""
        terms = [
            [
                term.features,
                [edges.tolist() for edges in term.edges],
                term.table.tolist(),
            ]
            for term in self.terms
        ]
        return {"intercept": self.intercept, "terms": terms}

    @classmethod
    def from_record(cls, record: dict) -> AdditiveModel:
        terms = (
            Term(tuple(features), tuple(map(np.array, edges)), np.array(table))
            for features, edges, table in record["terms"]
        )
        return cls(record["intercept"], tuple(terms))

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        config: BoostingConfig = BoostingConfig(),
    ) -> AdditiveModel:
        """Fit a model to features and 0/1 labels. If either class is missing, it predicts the smoothed base rate."""
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        if len(np.unique(labels)) < 2:
            return cls(intercept, ())
        state = _BoostingState(values, labels, intercept, config)
        features = range(values.shape[1])
        main_edges, pair_edges = (
            [_compute_bin_edges(column, bins) for column in values.T]
            for bins in (config.bins, config.pair_bins)
        )
        main_effects = [Term.blank((feature,), main_edges) for feature in features]
        state.boost(main_effects, config.cycles)
        candidates = [
            Term.blank(pair, pair_edges) for pair in combinations(features, 2)
        ]
        interactions = sorted(candidates, key=state.promise, reverse=True)[
            : config.pairs
        ]
        state.boost(interactions, config.pair_cycles)
        return cls(intercept, (*main_effects, *interactions))


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return midpoints between observed values at the quantiles and the widest gaps, which often separate clusters."""
    distinct = np.unique(column).astype(float)
    quantile_indices = np.searchsorted(
        distinct, np.quantile(column, np.arange(1, num_bins) / num_bins, method="lower")
    )
    bounds = np.searchsorted(
        distinct, np.quantile(column, [0.005, 0.995], method="lower")
    )
    gap_indices = (
        bounds[0]
        + np.argsort(-np.diff(distinct[bounds[0] : bounds[1] + 1]), kind="stable")[
            : num_bins // 8
        ]
    )
    lower_indices = np.union1d(
        quantile_indices[quantile_indices < len(distinct) - 1], gap_indices
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


class _BoostingState:
    """Tracks the log-odds of the training rows and fits trees on log-likelihood gradient and Hessian histograms."""

    def __init__(
        self,
        values: np.ndarray,
        labels: np.ndarray,
        intercept: float,
        config: BoostingConfig,
    ):
        self._values = values
        self._labels = labels
        self._boosting = config
        self._log_odds = np.full(len(labels), intercept)

    def boost(self, terms: list[Term], num_rounds: int) -> None:
        cells_by_term = [term.cells(self._values) for term in terms]
        for _ in range(num_rounds):
            for term, cells in zip(terms, cells_by_term):
                update = self._boosting.step * self._tree(term, cells)[1]
                term.table[...] += update
                self._log_odds += update.take(cells)

    def promise(self, term: Term) -> float:
        """Return the gain from fitting a first tree to this term."""
        return self._tree(term, term.cells(self._values))[0]

    def _tree(self, term: Term, cells: np.ndarray) -> tuple[float, np.ndarray]:
        """Fit the best shallow tree and return its gain and its value for each table cell."""
        probs = _sigmoid(self._log_odds)
        grad, hess = (
            np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
            for weights in (self._labels - probs, probs * (1 - probs))
        )
        if grad.ndim == 1:
            return self._steps(grad, hess, self._boosting.leaves)
        (gain, table), (gain_t, table_t) = self._quadrants(grad, hess), self._quadrants(
            grad.T, hess.T
        )
        return (gain, table) if gain >= gain_t else (gain_t, table_t.T)

    def _worth(self, grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
        return grad**2 / (hess + self._boosting.ridge)

    def _worth_of_cuts(self, grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
        """Return the total leaf score for a split after each bin of the last axis. The final entry means no split."""
        cum_grad = grad.cumsum(-1)
        cum_hess = hess.cumsum(-1)
        return self._worth(cum_grad, cum_hess) + self._worth(
            cum_grad[..., -1:] - cum_grad, cum_hess[..., -1:] - cum_hess
        )

    def _steps(
        self, grad: np.ndarray, hess: np.ndarray, max_leaves: int
    ) -> tuple[float, np.ndarray]:
        bounds = [0, len(grad)]
        for _ in range(max_leaves - 1):
            split_scores = [
                self._worth_of_cuts(grad[start:stop], hess[start:stop])
                for start, stop in pairwise(bounds)
            ]
            gains = np.concatenate([scores - scores[-1] for scores in split_scores])
            bounds = sorted({*bounds, int(gains.argmax()) + 1})
        leaf_grad = np.add.reduceat(grad, bounds[:-1])
        leaf_hess = np.add.reduceat(hess, bounds[:-1])
        leaf_values = leaf_grad / (leaf_hess + self._boosting.ridge)
        return float(self._worth(leaf_grad, leaf_hess).sum()), np.repeat(
            leaf_values, np.diff(bounds)
        )

    def _quadrants(
        self, grad: np.ndarray, hess: np.ndarray
    ) -> tuple[float, np.ndarray]:
        left = grad.cumsum(0), hess.cumsum(0)
        right = left[0][-1] - left[0], left[1][-1] - left[1]
        split_scores = self._worth_of_cuts(*left).max(-1) + self._worth_of_cuts(
            *right
        ).max(-1)
        split = int(split_scores.argmax())
        left_values, right_values = (
            self._steps(g[split], h[split], 2)[1] for g, h in (left, right)
        )
        return float(split_scores[split]), np.where(
            np.arange(len(grad))[:, None] <= split, left_values, right_values
        )
