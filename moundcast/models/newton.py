"""Logistic regression using Newton's method, which converges in a few passes regardless of dataset size.

Executors aggregate the loss, gradient and Hessian, and the driver solves for the Newton step.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from moundcast.models.compact import Examples, FeatureLayout, sigmoid, unpack_inputs
from moundcast.operators.tasks import map_batches

# The Hessian grows quadratically with the number of features.
MAX_INPUTS = 1000

# Stop after a step whose predicted reduction in total loss is below this threshold.
_CONVERGENCE_TOLERANCE = 1e-3

# Floating-point sums depend on summation order. Round the weights to keep scores reproducible.
_WEIGHT_DECIMALS = 8


class LinearModel(NamedTuple):
    """Weights for numeric features and for home and away team indices. Index 0 (unknown team) has weight 0."""

    values: np.ndarray
    intercept: np.ndarray
    home: np.ndarray
    away: np.ndarray

    @classmethod
    def from_arrays(cls, groups: list[list[np.ndarray]]) -> "LinearModel":
        return cls(*groups[0])

    def arrays(self) -> list[tuple]:
        return [self]

    @property
    def coefficients(self) -> np.ndarray:
        """The weights in feature vector order."""
        return np.concatenate([self.values, self.home[1:], self.away[1:]])

    def log_odds(self, values: np.ndarray, teams: np.ndarray) -> np.ndarray:
        """Compute log odds one feature at a time, so rounding error does not depend on a row's position in the batch."""
        return sum(
            map(np.multiply, self.values, values),
            self.intercept + self.home[teams[0]] + self.away[teams[1]],
        )

    def chances(self, values: np.ndarray, teams: np.ndarray) -> np.ndarray:
        return sigmoid(self.log_odds(values, teams))


def _get_weight_offsets(layout: FeatureLayout) -> np.ndarray:
    """Return the offsets of the intercept, home team weights and away team weights in the weight vector."""
    return np.cumsum([layout.values, 1, layout.home + 1])


def _compute_loss_and_derivatives(
    examples: Examples, weights: np.ndarray
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the total log loss over all games, with its gradient and Hessian."""
    offsets = _get_weight_offsets(examples.layout)
    num_weights = len(weights)
    model = LinearModel(*np.split(weights, offsets))

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        loss = 0.0
        gradient = np.zeros(num_weights)
        upper_hessian = np.zeros((num_weights, num_weights))
        for batch in batches:
            (values, teams), labels = (
                unpack_inputs(batch["inputs"]),
                batch["label"].to_numpy(),
            )
            log_odds = model.log_odds(values, teams)
            probabilities = sigmoid(log_odds)
            residuals = probabilities - labels
            variances = probabilities * (1 - probabilities)
            dense_features = np.vstack([values, np.ones(len(labels))])
            team_indices = teams + offsets[1:, None]
            weighted_features = dense_features * variances
            loss += (np.logaddexp(0, log_odds) - labels * log_odds).sum()
            gradient[: len(dense_features)] += dense_features @ residuals
            upper_hessian[: len(dense_features), : len(dense_features)] += (
                weighted_features @ dense_features.T
            )
            np.add.at(
                upper_hessian.ravel(),
                team_indices[0] * num_weights + team_indices[1],
                variances,
            )
            for side_indices in team_indices:
                np.add.at(gradient, side_indices, residuals)
                np.add.at(
                    upper_hessian.ravel(), side_indices * (num_weights + 1), variances
                )
                for hessian_row, weighted_feature in zip(
                    upper_hessian, weighted_features
                ):
                    np.add.at(hessian_row, side_indices, weighted_feature)
        totals = np.concatenate([[loss], gradient, np.triu(upper_hessian).ravel()])
        yield pa.record_batch(
            {"index": np.flatnonzero(totals), "total": totals[totals != 0]}
        )

    partial_sums_df = map_batches(
        examples.rows.select("label", "inputs"),
        aggregate_partition,
        "index bigint, total double",
    )
    indices, sums = partial_sums_df.groupBy("index").sum("total").toArrow().columns
    totals = np.bincount(
        indices.to_numpy(), sums.to_numpy(), 1 + num_weights + num_weights**2
    )
    upper_hessian = totals[1 + num_weights :].reshape(num_weights, num_weights)
    return (
        totals[0],
        totals[1 : 1 + num_weights],
        upper_hessian + np.triu(upper_hessian, 1).T,
    )


def fit_linear(examples: Examples, penalty: float, max_iterations: int) -> LinearModel:
    """Fit an L2-regularized logistic regression by minimizing total log loss + ``penalty * ||w||^2 / 2``."""
    offsets = _get_weight_offsets(examples.layout)
    num_weights = sum(examples.layout) + 3
    penalties = np.where(np.arange(num_weights) == offsets[0], 0.0, penalty)
    trainable = np.delete(np.arange(num_weights), offsets[1:])
    weights = np.zeros(num_weights)
    step = np.zeros(num_weights)
    best_loss = np.inf
    for _ in range(max_iterations):
        trial_weights = weights - step
        loss, gradient, hessian = _compute_loss_and_derivatives(examples, trial_weights)
        loss += penalties @ trial_weights**2 / 2
        if loss > best_loss:
            step /= 2
            continue
        weights, best_loss = trial_weights, loss
        gradient = (gradient + penalties * trial_weights)[trainable]
        hessian = (hessian + np.diag(penalties))[np.ix_(trainable, trainable)]
        scale = np.where(hessian.diagonal() > 0, hessian.diagonal(), 1) ** -0.5
        step[trainable] = (
            scale
            * np.linalg.lstsq(hessian * np.outer(scale, scale), gradient * scale)[0]
        )
        if gradient @ step[trainable] / 2 < _CONVERGENCE_TOLERANCE:
            break
    return LinearModel(*np.split((weights - step).round(_WEIGHT_DECIMALS), offsets))
