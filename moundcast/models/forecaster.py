"""Train, apply and persist a model that predicts home wins."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moundcast.games import GAME_KEY, timestamp_literal
from moundcast.models.compact import (
    CompactModel,
    Examples,
    chance,
    load_arrays,
    save_arrays,
)
from moundcast.models.encoding import Encoder, categorical_metadata
from moundcast.models.ensembles import Ensemble
from moundcast.models.learners import Learner
from moundcast.models.newton import LinearModel
from moundcast.operators.tasks import run_concurrently
from moundcast.storage.journal import Journal
from moundcast.storage.scratch import checkpointed

# At this many games or more, row processing outweighs job startup overhead, so compact models train faster.
COMPACT_THRESHOLD_SETTING = "spark.moundcast.compactFromGames"
DEFAULT_COMPACT_THRESHOLD = 200_000
_COMPACT_MODELS = {
    model_class.__name__: model_class for model_class in (Ensemble, LinearModel)
}

# A training pass over fewer rows than this takes less time than scheduling its task.
_MIN_ROWS_PER_TASK = 20_000
_MOST_ROWS_PER_TASK = 500_000
_DEFAULT_TASKS = 32

# Limit concurrency because each running fit holds a binned copy of all rows on the executors.
_MAX_CONCURRENT_ESTIMATORS = 2


def score_to_prediction(score: Column) -> Column:
    """Return 1 (home win) if the score is above 0.5, otherwise 0."""
    return (score > 0.5).cast("int")


def filter_split(games: DataFrame, split: str) -> DataFrame:
    """Filter games to the ``train`` or ``test`` split."""
    return games.filter(F.col("split") == split)


def num_training_tasks(num_rows: int) -> int:
    """Return the task count per training pass. It ignores cluster size because trees sample per partition."""
    preferred_tasks = min(math.ceil(num_rows / _MIN_ROWS_PER_TASK), _DEFAULT_TASKS)
    return max(2, preferred_tasks, math.ceil(num_rows / _MOST_ROWS_PER_TASK))


@dataclass(frozen=True)
class Forecaster:
    """A feature encoder and the Spark ML models whose outputs are averaged into a home win probability.

    For large training sets, a single ``compact`` model replaces the Spark ML models.

    If the training data does not contain both classes, the forecaster has no models and
    scores every game 0.5.
    """

    encoder: Encoder
    models: PipelineModel
    compact: CompactModel | None = None

    @classmethod
    def fit(cls, learner: Learner, encoder: Encoder, games: DataFrame) -> "Forecaster":
        """Fit on materialized games labelled by ``home_win``. The result is independent of row order."""
        with training_set(encoder, games) as training_data:
            return training_data.fit(learner)

    @property
    def is_fitted(self) -> bool:
        """Whether a model was fitted, which requires both classes in the training data."""
        return self.compact is not None or bool(self.models.stages)

    def score(self, games: DataFrame) -> DataFrame:
        """Add ``score`` (the home win probability) and the corresponding ``prediction``."""
        scored_df, score = games, F.lit(0.5)
        if self.compact is not None:
            scored_df = self.encoder.compact(games)
            score = chance(games.sparkSession, self.compact, F.col("_inputs"))
        elif self.is_fitted:
            probabilities = [
                vector_to_array(F.col(model.getProbabilityCol()))[1]
                for model in self.models.stages
            ]
            scored_df = self.models.transform(self.encoder.encode(games))
            score = sum(probabilities) / len(probabilities)
        return scored_df.select(*games.columns, score.alias("score")).withColumn(
            "prediction", score_to_prediction(F.col("score"))
        )

    def forecast(self, games: DataFrame) -> DataFrame:
        """Like ``score``, but return no rows if the forecaster is not fitted."""
        return self.score(games).filter(F.lit(self.is_fitted))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the models, team lists and feature order. An existing model is never overwritten.

        The save is committed only after all files are written, so an interrupted save can be retried.
        """
        commit_log = Journal(spark, f"{path}/saved")
        attempt = f"attempt-{uuid.uuid4().hex}"
        if commit_log.last():
            raise FileExistsError(f"{path} already holds a model")
        self.models.save(f"{path}/{attempt}/models")
        self.encoder.save(spark, f"{path}/{attempt}/encoder")
        commit = {"attempt": attempt}
        if self.compact is not None:
            save_arrays(spark, self.compact, f"{path}/{attempt}")
            commit["compact"] = type(self.compact).__name__
        commit_log.append(commit)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Forecaster":
        """Load a forecaster written by ``save``, ready to score without refitting."""
        if (commit := Journal(spark, f"{path}/saved").last()) is None:
            raise FileNotFoundError(f"{path} holds no finished model")
        attempt_path = f"{path}/{commit['attempt']}"
        model_type = commit.get("compact")
        compact_model = (
            _COMPACT_MODELS[model_type].from_arrays(load_arrays(spark, attempt_path))
            if model_type
            else None
        )
        return cls(
            Encoder.load(spark, f"{attempt_path}/encoder"),
            PipelineModel.load(f"{attempt_path}/models"),
            compact_model,
        )


@dataclass(frozen=True)
class TrainingSet:
    """Encoded games reusable across fits, with either a compact ``inputs`` column or a deterministic row order."""

    encoder: Encoder
    examples: DataFrame

    def fit(self, learner: Learner, cutoff: str | None = None) -> Forecaster:
        """Fit on all games, or only on those starting before ``cutoff`` if given."""
        train_df = (
            self.examples.filter(F.col("date_start") < timestamp_literal(cutoff))
            if cutoff
            else self.examples
        )
        num_games, home_wins = train_df.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        estimators = (
            [] if home_wins in (0, num_games) else learner.estimators(num_games)
        )
        if estimators and "inputs" in train_df.columns:
            compact_examples = Examples(
                train_df.select("label", "inputs", "key"),
                num_games,
                self.encoder.layout,
            )
            if (compact_model := learner.fit_compact(compact_examples)) is not None:
                return Forecaster(self.encoder, PipelineModel([]), compact_model)
        models = run_concurrently(
            train_df.sparkSession,
            lambda estimator: estimator.fit(train_df),
            estimators,
            _MAX_CONCURRENT_ESTIMATORS,
        )
        for index, model in enumerate(models):
            model.setProbabilityCol(f"_chances_{index}").setPredictionCol(
                ""
            ).setRawPredictionCol("")
        return Forecaster(self.encoder, PipelineModel(models))


@contextmanager
def training_set(encoder: Encoder, games: DataFrame) -> Iterator[TrainingSet]:
    """Encode materialized games once and checkpoint them to shared storage for reuse within the context.

    Large tables skip the sort and checkpoint because compact models do not depend on row order.
    """
    label = (
        F.col("home_win")
        .cast("double")
        .alias("label", metadata=categorical_metadata(2))
    )
    num_games = games.count()
    if num_games >= int(
        games.sparkSession.conf.get(
            COMPACT_THRESHOLD_SETTING, str(DEFAULT_COMPACT_THRESHOLD)
        )
    ):
        compact_cols = F.col("_inputs").alias("inputs"), F.xxhash64(
            *GAME_KEY, "_inputs"
        ).alias("key")
        encoded_df = encoder.encode(encoder.compact(games))
        yield TrainingSet(
            encoder, encoded_df.select(label, "features", "date_start", *compact_cols)
        )
        return
    partitioned_df = encoder.encode(games).repartition(
        num_training_tasks(num_games), *GAME_KEY
    )
    with checkpointed(
        partitioned_df.sortWithinPartitions(*GAME_KEY).select(
            label, "features", "date_start"
        )
    ) as train_df:
        yield TrainingSet(encoder, train_df)


def fit_on_train(learner: Learner, games: DataFrame) -> Forecaster:
    """Fit on the ``train`` split of a materialized feature table, encoding pitcher features and all its teams."""
    return Forecaster.fit(
        learner, Encoder.for_teams_of(games), filter_split(games, "train")
    )


def predict_test_games(learner: Learner, games: DataFrame) -> DataFrame:
    """Fit on the ``train`` split and return predictions for the ``test`` split."""
    return fit_on_train(learner, games).forecast(filter_split(games, "test"))
