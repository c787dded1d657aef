"""Predict home wins from the full sequence of each starter's previous outings.

A small recurrent cell is trained to predict each outing from the preceding ones, across seasons. Its
predictions for the two starters are then used as features in a logistic regression.

Each outing is one time step. Careers too long for one task are split into blocks, which can be chained exactly
because the cell is linear in its state. Mini-batches are assigned by hashing the pitcher key, and gradients are
summed across tasks for one synchronous update, so the model does not depend on the number of tasks.
"""

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundcast.features.pitchers import COUNTING_STATS, OUTING_ORDER
from moundcast.features.starters import feature_name, with_latest_form
from moundcast.functions.numbers import finite
from moundcast.functions.pitching import innings_to_outs
from moundcast.games import SIDES, TEST_FROM, timestamp_literal
from moundcast.models.encoding import Encoder
from moundcast.models.forecaster import Forecaster, filter_split
from moundcast.models.learners import SEED, Logistic
from moundcast.models.recurrent import (
    BOUNDARY_STATE_SHAPE,
    INPUT_SIZE,
    OUTPUT_SIZE,
    ForwardPass,
    propagate_boundary_states,
    initialize_weights,
    compute_block_transitions,
)
from moundcast.operators.joins import broadcast_if_small, null_safe_join
from moundcast.operators.ordered import OrderedGroups, get_block_rows
from moundcast.operators.tasks import map_batches, repartition_by_keys
from moundcast.storage.scratch import materialize, scratch_folder, scratch_scope

OUTLOOK_COLUMNS = tuple(f"{stat}_outlook" for stat in COUNTING_STATS[:OUTPUT_SIZE])

_BLOCK_KEY = ["pitcher_key", "block"]
_NUM_MINI_BATCHES = 4
_LEARNING_RATE = 0.04

# A pass over roughly this many outings fits in the CPU cache.
_OUTINGS_PER_SLICE = 2048

# Floating-point sums depend on summation order. Round the weights to keep scores reproducible.
_WEIGHT_DECIMALS = 7


def build_career_blocks(logs: DataFrame) -> DataFrame:
    """Return one row per ``block`` of a pitcher's consecutive outings, with ``game_date`` and ``step`` arrays."""
    outs = F.when(finite(F.col("ip")).isNotNull(), innings_to_outs(F.col("ip")))
    outings_df = logs.withColumn("outs", outs).select(
        "pitcher_key", *OUTING_ORDER, *COUNTING_STATS
    )
    career_groups = OrderedGroups.balanced(logs, ["pitcher_key"], OUTING_ORDER)
    numbered_df = career_groups.accumulate(
        outings_df, recall=F.struct("game_date"), depth=1
    )
    log_rest_days = F.log1p(
        F.coalesce(F.datediff("game_date", "previous_1.game_date"), F.lit(0))
    )
    step_features = F.array(
        *[
            F.coalesce(F.col(name).cast("double"), F.lit(np.nan))
            for name in COUNTING_STATS
        ],
        log_rest_days,
    ).alias("step")
    block_outings_df = numbered_df.withColumn(
        "block", F.floor((F.col("position") - 1) / get_block_rows(logs.sparkSession))
    )
    sorted_outings = F.sort_array(
        F.collect_list(F.struct("position", "game_date", step_features))
    ).alias("outings")
    blocks_df = (
        repartition_by_keys(block_outings_df, *_BLOCK_KEY)
        .groupBy(*_BLOCK_KEY)
        .agg(sorted_outings)
    )
    return blocks_df.select(*_BLOCK_KEY, "outings.game_date", "outings.step")


def _slice_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into slices of about ``_OUTINGS_PER_SLICE`` outings, keeping blocks intact."""
    for batch in batches:
        slice_ids = (
            batch["step"].value_lengths().to_numpy().cumsum() // _OUTINGS_PER_SLICE
        )
        for start, end in pairwise(
            [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(batch)]
        ):
            yield batch[start:end]


def _extract_outings(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return (
        batch["step"].flatten().flatten().to_numpy().reshape(-1, INPUT_SIZE),
        batch["step"].value_lengths().to_numpy(),
    )


def _to_list_array(values: np.ndarray) -> pa.Array:
    return pa.array(list(values.reshape(len(values), -1)), pa.list_(pa.float64()))


def _with_boundary_states(
    blocks_df: DataFrame, multi_block_df: DataFrame | None, weights: np.ndarray
) -> DataFrame:
    """Add ``edge``, the initial boundary state of each block in ``multi_block_df``. Null for single-block careers."""
    if multi_block_df is None:
        return blocks_df.withColumn("edge", F.lit(None).cast("array<double>"))

    def compute_transitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            yield batch.select(_BLOCK_KEY).append_column(
                "transfer",
                _to_list_array(
                    compute_block_transitions(weights, *_extract_outings(batch))
                ),
            )

    def propagate_career_states(career: pa.Table) -> pa.Table:
        career = career.sort_by("block")
        transitions = (
            career["transfer"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(-1, 2, *BOUNDARY_STATE_SHAPE)
        )
        return career.select(_BLOCK_KEY).append_column(
            "edge", _to_list_array(propagate_boundary_states(transitions))
        )

    transitions_df = map_batches(
        multi_block_df,
        compute_transitions,
        "pitcher_key string, block bigint, transfer array<double>",
    )
    boundary_states_df = transitions_df.groupBy("pitcher_key").applyInArrow(
        propagate_career_states, "pitcher_key string, block bigint, edge array<double>"
    )
    return null_safe_join(
        blocks_df,
        broadcast_if_small(
            boundary_states_df, multi_block_df.count() * BOUNDARY_STATE_SHAPE[0]
        ),
        _BLOCK_KEY,
    )


def _get_multi_block_careers(blocks_df: DataFrame) -> DataFrame | None:
    """Materialize the blocks of all multi-block careers, or return None if there are none."""
    pitchers_df = blocks_df.filter("block = 1").select("pitcher_key")
    return (
        None
        if pitchers_df.isEmpty()
        else materialize(blocks_df.join(pitchers_df, "pitcher_key", "left_semi"))
    )


def _run_forward_pass(weights: np.ndarray, batch: pa.RecordBatch) -> ForwardPass:
    boundary_states = np.zeros((len(batch), *BOUNDARY_STATE_SHAPE))
    boundary_states[batch["edge"].is_valid().to_numpy(False)] = (
        batch["edge"].flatten().to_numpy().reshape(-1, *BOUNDARY_STATE_SHAPE)
    )
    return ForwardPass(weights, *_extract_outings(batch), boundary_states)


def _compute_mean_gradient(blocks_df: DataFrame, weights: np.ndarray) -> np.ndarray:
    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(weights) + 1)
        for forward_pass in map(
            partial(_run_forward_pass, weights), _slice_batches(batches)
        ):
            total += np.append(
                forward_pass.loss_and_gradient()[1], len(forward_pass.states)
            )
        yield pa.record_batch({"index": np.arange(len(total)), "total": total})

    partial_sums_df = map_batches(
        blocks_df.select("step", "edge"),
        aggregate_partition,
        "index bigint, total double",
    )
    *gradient, num_outings = [
        total
        for _, total in sorted(partial_sums_df.groupBy("index").sum("total").collect())
    ] or [0.0, 0.0]
    return np.array(gradient) / max(num_outings, 1)


def _build_mini_batches(logs: DataFrame) -> list[tuple[DataFrame, DataFrame | None]]:
    """Return each mini-batch's blocks and multi-block careers, partitioned so an update reads only its own batch."""
    spark = logs.sparkSession
    path = f"{scratch_folder(spark, 'careers')}/data"
    batch_id = F.pmod(F.xxhash64("pitcher_key"), F.lit(_NUM_MINI_BATCHES))
    blocks_df = (
        build_career_blocks(logs).drop("game_date").withColumn("batch", batch_id)
    )
    blocks_df.write.partitionBy("batch").parquet(path)
    partitioned_df = spark.read.schema(blocks_df.schema).parquet(path)
    batches = [
        partitioned_df.filter(F.col("batch") == index).drop("batch")
        for index in range(_NUM_MINI_BATCHES)
    ]
    return [(batch, _get_multi_block_careers(batch)) for batch in batches]


def train_recurrent_cell(logs: DataFrame, epochs: int, seed: int = SEED) -> np.ndarray:
    """Train the cell on materialized logs with Adam. Only a few hundred gradient values are collected per update."""
    weights = initialize_weights(seed)
    first_moment = 0.0
    second_moment = 0.0
    num_updates = epochs * _NUM_MINI_BATCHES
    if logs.isEmpty():
        return weights
    with scratch_scope():
        mini_batches = _build_mini_batches(logs)
        for update in range(num_updates):
            gradient = _compute_mean_gradient(
                _with_boundary_states(
                    *mini_batches[update % _NUM_MINI_BATCHES], weights
                ),
                weights,
            )
            first_moment, second_moment = (
                0.9 * first_moment + 0.1 * gradient,
                0.99 * second_moment + 0.01 * gradient**2,
            )
            direction = (
                first_moment
                / (1 - 0.9 ** (update + 1))
                / (np.sqrt(second_moment / (1 - 0.99 ** (update + 1))) + 1e-8)
            )
            weights = weights - _LEARNING_RATE * (1 - update / num_updates) * direction
    return weights.round(_WEIGHT_DECIMALS)


def _predict_outlook_batches(
    weights: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield one outlook per block and game date, as of that day's last outing."""
    for batch in _slice_batches(batches):
        row_indices, game_dates = (
            batch["game_date"].value_parent_indices().to_numpy(),
            batch["game_date"].flatten(),
        )
        is_last_of_day = np.append(
            (np.diff(row_indices) != 0) | (np.diff(game_dates.cast(pa.int32())) != 0),
            True,
        )
        outlook = dict(
            zip(
                OUTLOOK_COLUMNS,
                _run_forward_pass(weights, batch).outlook()[is_last_of_day].T,
            )
        )
        block_keys = {
            name: batch[name].take(row_indices[is_last_of_day]) for name in _BLOCK_KEY
        }
        yield pa.record_batch(
            {**block_keys, "game_date": game_dates.filter(is_last_of_day), **outlook}
        )


def with_outlook(
    games: DataFrame, logs: DataFrame, cutoff: str = TEST_FROM, epochs: int = 8
) -> DataFrame:
    """Add both starters' outlook features to materialized games, using a cell trained on logs before ``cutoff``."""
    weights = train_recurrent_cell(
        logs.filter(F.col("game_date") < timestamp_literal(cutoff).cast("date")), epochs
    )
    blocks_df = materialize(build_career_blocks(logs))
    schema = "pitcher_key string, block bigint, game_date date, " + ", ".join(
        f"{name} double" for name in OUTLOOK_COLUMNS
    )
    multi_block_df = _get_multi_block_careers(blocks_df)

    def predict_daily_form(
        careers_df: DataFrame, split_careers_df: DataFrame | None
    ) -> DataFrame:
        outlooks_df = map_batches(
            _with_boundary_states(careers_df, split_careers_df, weights),
            partial(_predict_outlook_batches, weights),
            schema,
        )
        form = F.struct(
            *[
                F.col(name).cast("float").cast("double").alias(name)
                for name in OUTLOOK_COLUMNS
            ]
        )
        return outlooks_df.select(*_BLOCK_KEY, "game_date", form.alias("form"))

    if multi_block_df is None:
        return with_latest_form(
            games, predict_daily_form(blocks_df, None), ["pitcher_key"]
        )
    # Only multi-block careers need deduplication, since one date can span several blocks.
    multi_block_form_df = (
        predict_daily_form(multi_block_df, multi_block_df)
        .groupBy("pitcher_key", "game_date")
        .agg(F.max_by("form", "block"))
    )
    single_block_form_df = predict_daily_form(
        blocks_df.join(
            multi_block_df.select("pitcher_key").distinct(), "pitcher_key", "left_anti"
        ),
        None,
    )
    return with_latest_form(
        games,
        single_block_form_df.drop("block").union(multi_block_form_df),
        ["pitcher_key"],
    )


def predict_from_sequences(
    games: DataFrame, logs: DataFrame, cutoff: str = TEST_FROM, epochs: int = 8
) -> DataFrame:
    """Predict the ``test`` games from ``get_finished_games``, split at ``cutoff``, using outlook and team features."""
    games = materialize(with_outlook(materialize(games), logs, cutoff, epochs))
    encoder = Encoder.for_teams_of(
        games, [feature_name(side, name) for side in SIDES for name in OUTLOOK_COLUMNS]
    )
    return Forecaster.fit(Logistic(), encoder, filter_split(games, "train")).forecast(
        filter_split(games, "test")
    )
