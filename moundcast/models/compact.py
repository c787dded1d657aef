"""Compact features for large training sets: each game stores two team indices instead of one-hot vectors."""

import io
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession

from moundcast.operators.tasks import broadcast_value, map_column
from moundcast.storage.stages import publish


class FeatureLayout(NamedTuple):
    """The number of numeric features (``values``) and of one-hot team features for each side."""

    values: int
    home: int
    away: int


@dataclass(frozen=True)
class Examples:
    """A training set of ``count`` games. ``rows`` has ``label``, compact ``inputs`` and a hash ``key`` for sampling."""

    rows: DataFrame
    count: int
    layout: FeatureLayout


class CompactModel(Protocol):
    """A fitted model that can be serialized as groups of arrays."""

    def chances(self, values: np.ndarray, teams: np.ndarray) -> np.ndarray:
        """Predict the home win probability for each game in a batch."""

    def arrays(self) -> Sequence[Sequence[np.ndarray]]:
        """Return the arrays that ``from_arrays`` needs to reconstruct the model."""


def unpack_inputs(inputs: pa.StructArray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack a batch into arrays of numeric features and home/away team indices, with one column per game."""
    *columns, home, away = (column.to_numpy(False) for column in inputs.flatten())
    values = np.array(columns, float).reshape(len(columns), len(inputs))
    if not np.isfinite(values).all():
        raise ValueError("A model's inputs must not be NaN or infinite")
    return values, np.array([home, away], np.intp)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def chance(spark: SparkSession, model: CompactModel, inputs: Column) -> Column:
    """Broadcast the model and return a column of its predicted home win probabilities."""
    broadcast_model = broadcast_value(spark, model)
    return map_column(
        inputs,
        lambda batch: pa.array(broadcast_model.value.chances(*unpack_inputs(batch))),
        "double",
    )


def save_arrays(spark: SparkSession, model: CompactModel, model_dir: str) -> None:
    """Save a model under ``model_dir``, with one row per array group."""
    rows = []
    for index, group in enumerate(model.arrays()):
        np.savez(buffer := io.BytesIO(), *group)
        rows.append((index, buffer.getvalue()))
    publish(
        spark.createDataFrame(rows, "number int, arrays binary"), model_dir, "arrays"
    )


def load_arrays(spark: SparkSession, model_dir: str) -> list[list[np.ndarray]]:
    """Load the array groups written by ``save_arrays``."""
    rows = sorted(spark.read.parquet(f"{model_dir}/arrays").toLocalIterator())
    return [list(np.load(io.BytesIO(row.arrays)).values()) for row in rows]
