"""Configurations for the three classifiers, which build Spark ML estimators or, on large data, fit compact models."""

from dataclasses import asdict, dataclass, replace
from typing import ClassVar, Protocol

from pyspark.ml import Estimator
from pyspark.ml.classification import (
    GBTClassifier,
    LogisticRegression,
    RandomForestClassifier,
)

from moundcast.models.compact import CompactModel, Examples
from moundcast.models.ensembles import fit_boosting, fit_forest
from moundcast.models.newton import MAX_INPUTS, fit_linear

SEED = 42

_MAX_TREE_BATCHES = 8
_MIN_TREES_PER_BATCH = 25


class Learner(Protocol):
    """Hyperparameters and training interface for one model type."""

    name: ClassVar[str]

    def estimators(self, games: int) -> list[Estimator]:
        """Build estimators for ``games`` training rows. Their predicted probabilities are averaged when scoring."""

    def fit_compact(self, examples: Examples) -> CompactModel | None:
        """Fit the equivalent compact model on a large training set, or return None to fall back to ``estimators``."""


@dataclass(frozen=True)
class Logistic:
    """L2-regularized logistic regression: minimizes total log loss + ``penalty * ||w||^2 / 2`` on unscaled weights."""

    name: ClassVar[str] = "logistic_regression"
    penalty: float = 1.0
    max_iterations: int = 2000

    def estimators(self, games: int) -> list[Estimator]:
        # Spark minimizes the mean loss, which a rare team's weight barely affects, so tighten the tolerance as data grows.
        tolerance = min(1e-6, max(1e-13, 1e-2 / games))
        reg_params = {"regParam": self.penalty / games, "standardization": False}
        return [
            LogisticRegression(
                family="binomial",
                maxIter=self.max_iterations,
                tol=tolerance,
                **reg_params,
            )
        ]

    def fit_compact(self, examples: Examples) -> CompactModel | None:
        return (
            fit_linear(examples, self.penalty, self.max_iterations)
            if sum(examples.layout) <= MAX_INPUTS
            else None
        )


@dataclass(frozen=True)
class RandomForestLearner:
    """Random forest trained on bootstrap samples. Nodes with fewer than ``min_split`` rows are not split.

    The trees are independent, so they are trained in equal-sized batches, a few concurrently. One large Spark
    forest would leave the cluster idle, bottlenecked on single-threaded node bookkeeping.
    """

    name: ClassVar[str] = "random_forest"
    trees: int = 400
    max_depth: int = 12
    min_split: int = 20
    seed: int = SEED

    def estimators(self, games: int) -> list[Estimator]:
        max_batches = max(1, min(_MAX_TREE_BATCHES, self.trees // _MIN_TREES_PER_BATCH))
        num_batches = max(
            count for count in range(1, max_batches + 1) if self.trees % count == 0
        )
        return [
            RandomForestClassifier(
                numTrees=self.trees // num_batches,
                maxDepth=self.max_depth,
                # Spark applies the minimum to each child of a split rather than to the parent node.
                minInstancesPerNode=(self.min_split + 1) // 2,
                featureSubsetStrategy="sqrt",
                cacheNodeIds=True,
                # Spark adds the partition index to the seed, so space the batch seeds widely to avoid overlap.
                seed=self.seed + batch_index * 10_000_019,
            )
            for batch_index in range(num_batches)
        ]

    def fit_compact(self, examples: Examples) -> CompactModel:
        return fit_forest(
            examples, self.trees, self.max_depth, (self.min_split + 1) // 2, self.seed
        )


@dataclass(frozen=True)
class GradientBoostingLearner:
    """Gradient-boosted trees with log loss, using row and feature subsampling."""

    name: ClassVar[str] = "gradient_boosting"
    rounds: int = 300
    max_depth: int = 5
    learning_rate: float = 0.05
    row_share: float = 0.8
    input_share: float = 0.8
    seed: int = SEED

    def estimators(self, games: int) -> list[Estimator]:
        return [
            GBTClassifier(
                maxIter=self.rounds,
                maxDepth=self.max_depth,
                stepSize=self.learning_rate,
                subsamplingRate=self.row_share,
                featureSubsetStrategy=str(self.input_share),
                seed=self.seed,
            )
        ]

    def fit_compact(self, examples: Examples) -> CompactModel:
        return fit_boosting(examples, **asdict(self))


STANDARD_LEARNERS = {
    learner.name: learner
    for learner in (Logistic(), RandomForestLearner(), GradientBoostingLearner())
}

# Maps commonly tuned hyperparameters to each learner's field names.
_HYPERPARAMETER_FIELDS = {
    Logistic.name: {"iterations": "max_iterations"},
    RandomForestLearner.name: {"trees": "trees", "depth": "max_depth"},
    GradientBoostingLearner.name: {
        "iterations": "rounds",
        "trees": "rounds",
        "depth": "max_depth",
        "rate": "learning_rate",
    },
}


def configure_learner(name: str, **settings: float | None) -> Learner:
    """Return the standard learner ``name`` with optional ``iterations``, ``trees``, ``depth`` or ``rate`` overrides."""
    overrides = {
        setting: value for setting, value in settings.items() if value is not None
    }
    if unsupported := sorted(overrides.keys() - _HYPERPARAMETER_FIELDS[name].keys()):
        raise ValueError(f"{name} has no setting {', '.join(unsupported)}")
    return replace(
        STANDARD_LEARNERS[name],
        **{
            _HYPERPARAMETER_FIELDS[name][setting]: value
            for setting, value in overrides.items()
        },
    )
