"""NumPy reference implementations of AUC and logistic regression for small arrays."""

from collections.abc import Sequence

import numpy as np


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float | None:
    """Compute the AUC by comparing every positive example with every negative example."""
    scores = np.round(scores, 9)
    labels = np.asarray(labels)
    pair_signs = np.sign(scores[labels == 1][:, None] - scores[labels == 0])
    return float((pair_signs.mean() + 1) / 2) if pair_signs.size else None


def compute_auc(rows: list[dict]) -> float | None:
    return pairwise_auc([row["score"] for row in rows], [row["label"] for row in rows])


def to_dense_inputs(feature_rows: list[dict]) -> np.ndarray:
    """Convert feature matrix rows to dense feature vectors."""
    features = np.zeros((len(feature_rows), feature_rows[0]["width"]))
    for vector, row in zip(features, feature_rows):
        vector[:26] = row["pitcher_values"]
        vector[
            [
                row[column]
                for column in ("home_position", "away_position")
                if row[column] is not None
            ]
        ] = 1
    return features


def chances(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-features @ weights[:-1] - weights[-1]))


def fit_reference_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Minimise log loss plus half the coefficients' squared L2 norm by Newton's method; return weights, intercept last."""
    design = np.column_stack([features, np.ones(len(features))])
    penalty = np.diag([1.0] * features.shape[1] + [0.0])
    weights = np.zeros(design.shape[1])
    for _ in range(15):
        probabilities = chances(weights, features)
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + penalty
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + penalty @ weights
        )
    return weights
