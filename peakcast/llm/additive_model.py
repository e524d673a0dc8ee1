"""A generalised additive model with pairwise interactions, based on Lou et al. (2013), "Accurate Intelligible Models with
Pairwise Interactions".

The log-odds are a sum of lookup tables: one over the bins of each feature, and one for each selected feature pair.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_N_BINS = 64
# Number of single-feature bins merged into one bin along each axis of an interaction table.
_PAIR_COARSENING_FACTOR = 2
_TREE_DEPTH = 2
_L2_PENALTY = 1.0


@dataclass
class Term:
    """The per-bin log-odds contribution of a single feature or a feature pair."""

    features: tuple[int, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, *features: int) -> Term:
        n_bins = _N_BINS if len(features) == 1 else _N_BINS // _PAIR_COARSENING_FACTOR
        return cls(features, np.zeros((n_bins,) * len(features)))

    def cells(self, bins: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        return np.ravel_multi_index(
            bins[list(self.features)] // (_N_BINS // len(self.table)), self.table.shape
        )


@dataclass
class AdditiveModel:
    """A binary classifier defined by each feature's upper bin ``edges``, an ``intercept`` and additive ``terms``."""

    edges: list[np.ndarray]
    intercept: float
    terms: list[Term]

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        n_pairs: int = 6,
        n_rounds: int = 40,
        learning_rate: float = 0.1,
    ) -> AdditiveModel:
        """Fit on a feature matrix with one row per example and 0/1 labels. With no examples, every prediction is 0.5.

        Main effects are fitted by cyclic boosting of shallow single-feature trees, so no feature absorbs signal shared
        with others. The feature pairs with the highest tree gain on the residuals are then boosted in the same way.
        """
        n_positives = float(labels.sum())
        intercept = float(np.log((n_positives + 1) / (len(labels) - n_positives + 1)))
        model = cls(
            [_compute_bin_edges(column) for column in features.T], intercept, []
        )
        if not len(labels):
            return model
        bins = model._bins(features)
        log_odds = np.full(len(labels), intercept)
        main_effects = [Term.blank(feature) for feature in range(len(bins))]
        _boost(main_effects, bins, labels, log_odds, n_rounds, learning_rate)

        grad_hess = _compute_gradients_and_hessians(labels, log_odds)
        interactions = [Term.blank(*pair) for pair in combinations(range(len(bins)), 2)]
        interactions.sort(
            key=lambda term: -_grow(
                _build_histogram(term, term.cells(bins), grad_hess), _TREE_DEPTH
            )[1]
        )
        _boost(interactions[:n_pairs], bins, labels, log_odds, n_rounds, learning_rate)
        model.terms = main_effects + interactions[:n_pairs]
        return model

    def predict(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of label 1 for each row."""
        bins = self._bins(features)
        log_odds = np.full(len(features), self.intercept)
        for term in self.terms:
            log_odds += term.table.take(term.cells(bins))
        return _sigmoid(log_odds)

    def _bins(self, features: np.ndarray) -> np.ndarray:
        return np.stack(
            [
                np.searchsorted(edges, column)
                for edges, column in zip(self.edges, features.T)
            ]
        )


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Return approximate quantile bin edges, each at the midpoint of two adjacent distinct values."""
    distinct = np.unique(values)
    if len(distinct) <= _N_BINS:
        return (distinct[:-1] + distinct[1:]) / 2
    quantiles = np.quantile(values, np.arange(1, _N_BINS) / _N_BINS, method="lower")
    lower_indices = np.unique(
        np.minimum(np.searchsorted(distinct, quantiles), len(distinct) - 2)
    )
    return (distinct[lower_indices] + distinct[lower_indices + 1]) / 2


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds.clip(-40, 40)))


def _compute_gradients_and_hessians(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each row's log-likelihood."""
    probabilities = _sigmoid(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _build_histogram(
    term: Term, cell_indices: np.ndarray, grad_hess: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    """Return the gradient and Hessian sums for each cell of the term's table, stacked along the last axis."""
    sums = [
        np.bincount(cell_indices, weights, term.table.size) for weights in grad_hess
    ]
    return np.stack(sums, axis=-1).reshape(*term.table.shape, 2)


def _boost(
    terms: list[Term],
    bins: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_rounds: int,
    learning_rate: float,
) -> None:
    """Run ``n_rounds`` of cyclic boosting with shrinkage, updating each term and ``log_odds`` in place."""
    indices_per_term = [term.cells(bins) for term in terms]
    for _ in range(n_rounds):
        for term, cell_indices in zip(terms, indices_per_term):
            step = (
                learning_rate
                * _grow(
                    _build_histogram(
                        term,
                        cell_indices,
                        _compute_gradients_and_hessians(labels, log_odds),
                    ),
                    _TREE_DEPTH,
                )[0]
            )
            term.table += step
            log_odds += step.take(cell_indices)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[..., 0] ** 2 / (sums[..., 1] + _L2_PENALTY)


def _compute_split_gains(histogram: np.ndarray, look_ahead: bool) -> np.ndarray:
    """Return the gain of each candidate split on the first axis.

    No single split reveals a pure interaction, so ``look_ahead`` includes each child's best split on the other axis.
    """
    prefix_sums = histogram.reshape(len(histogram), -1, 2).cumsum(axis=0).cumsum(axis=1)
    if not look_ahead:
        prefix_sums = prefix_sums[:, -1:]
    children = (prefix_sums[:-1], prefix_sums[-1] - prefix_sums[:-1])
    return sum(
        (_gain(child) + _gain(child[:, -1:] - child)).max(axis=1) for child in children
    )


def _grow(histogram: np.ndarray, depth: int) -> tuple[np.ndarray, float]:
    """Grow a tree greedily over a histogram and return the Newton step for each cell and the total leaf gain."""
    axes = range(histogram.ndim - 1)
    total = histogram.sum(axis=tuple(axes))
    best_gain, best_split = float(_gain(total)), None
    for axis in axes if depth else ():
        gains = _compute_split_gains(
            np.moveaxis(histogram, axis, 0), look_ahead=depth > 1
        )
        if len(gains) and gains.max() > best_gain:
            best_gain = float(gains.max())
            best_split = (axis, int(gains.argmax()) + 1)
    if best_split is None:
        return (
            np.full(histogram.shape[:-1], total[0] / (total[1] + _L2_PENALTY)),
            best_gain,
        )
    axis, split_index = best_split
    steps, gains = zip(
        *(_grow(child, depth - 1) for child in np.split(histogram, [split_index], axis))
    )
    return np.concatenate(steps, axis), sum(gains)
