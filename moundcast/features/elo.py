"""Pregame Elo ratings.

Ratings depend on game order, so each task processes games sequentially, with the ratings as its only state.
A league-season too large for one task is split into blocks that are processed in parallel from estimated
opening ratings. The estimates are corrected until each block's opening ratings match the previous block's
closing ratings (the parareal method of Lions, Maday and Turinici, 2001). Each iteration makes one more block
exact; since errors in the opening ratings decay quickly, all blocks usually converge within a few iterations.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundcast.games import LEAGUE_SEASON_KEY, explode_sides, team_column
from moundcast.operators.ordered import OrderedGroups, get_block_rows
from moundcast.operators.tasks import map_batches
from moundcast.storage.scratch import materialize

INITIAL_RATING = 1500.0
K_FACTOR = 4.0
RATING_SCALE = 400.0
ELO_COLUMNS = ("home_rating", "away_rating", "home_expected")

# Rating a game takes microseconds, so blocks must be much larger than usual to justify the extra iterations.
_BLOCK_FACTOR = 20
_TOLERANCE = 1e-9

# Fraction of a rating error removed by one evenly matched game.
_RATING_DECAY_RATE = K_FACTOR * np.log(10) / (4 * RATING_SCALE)

_GAME_ORDER = ("date_start", "src_row")
_BLOCK_KEY = (*LEAGUE_SEASON_KEY, "block")
_OPENING_RATINGS_SCHEMA = "league_id bigint, season int, block int, team string, opening double, correction double"


def _compute_batch_ratings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Append both pregame ratings and the expected home result. Input must be sorted by block and game order."""
    current_key, ratings = None, {}
    for batch in batches:
        block_keys = zip(*(batch[name].to_numpy().tolist() for name in _BLOCK_KEY))
        columns = (
            batch[name].to_numpy(False).tolist()
            for name in ("home", "away", "result", "opening")
        )
        pregame_rows = []
        for block_key, home, away, result, opening in zip(block_keys, *columns):
            if block_key != current_key:
                current_key, ratings = block_key, {}
            home_rating = ratings.get(home, INITIAL_RATING)
            away_rating = ratings.get(away, INITIAL_RATING)
            expected = 1 / (1 + 10 ** ((away_rating - home_rating) / RATING_SCALE))
            pregame_rows.append((home_rating, away_rating, expected))
            if away is None:
                ratings[home] = opening
            else:
                delta = K_FACTOR * (result - expected)
                ratings[home], ratings[away] = home_rating + delta, away_rating - delta
        for name, values in zip(ELO_COLUMNS, np.reshape(pregame_rows, (-1, 3)).T):
            batch = batch.append_column(name, pa.array(values))
        yield batch


def _compute_block_ratings(
    games: DataFrame, opening_ratings: DataFrame | None
) -> DataFrame:
    """Compute ratings per block. Opening ratings are passed as seed rows with no opponent that sort first."""
    rows = games.withColumn("opening", F.lit(None).cast("double"))
    if opening_ratings is not None:
        seed_rows = opening_ratings.select(
            *_BLOCK_KEY, F.col("team").alias("home"), "opening"
        )
        rows = rows.unionByName(seed_rows, allowMissingColumns=True)
    sorted_rows = rows.repartition(*_BLOCK_KEY).sortWithinPartitions(
        *_BLOCK_KEY, *_GAME_ORDER
    )
    schema = f"{rows.schema.toDDL()}, home_rating double, away_rating double, home_expected double"
    return map_batches(sorted_rows, _compute_batch_ratings, schema).filter(
        F.col("away").isNotNull()
    )


def _iter_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.Table]]:
    """Yield each block's league-season key and rows. A block's rows must be contiguous in the input."""

    def split_by_block(batch: pa.RecordBatch) -> Iterator[tuple[tuple, pa.RecordBatch]]:
        offset = 0
        for block_key, rows in groupby(
            zip(*(batch[name].to_pylist() for name in _BLOCK_KEY))
        ):
            chunk = batch.slice(offset, len(list(rows)))
            offset += len(chunk)
            yield block_key, chunk

    for block_key, group in groupby(
        (keyed_chunk for batch in batches for keyed_chunk in split_by_block(batch)),
        itemgetter(0),
    ):
        yield block_key[:-1], pa.Table.from_batches([chunk for _, chunk in group])


def _correct_opening_ratings(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Correct the opening ratings in block order, given one row per block and team.

    A block's closing ratings were computed from stale opening ratings, so the error is propagated forward.
    Each team retains part of its own error, and the rest is redistributed because Elo updates are zero-sum.
    """
    for _, blocks in groupby(_iter_blocks(batches), itemgetter(0)):
        ratings: dict[str, float] = {}
        for _, block in blocks:
            teams = block["team"].to_pylist()
            opening = np.array([ratings.get(team, INITIAL_RATING) for team in teams])
            error = opening - block["opening"].to_numpy()
            retention = (1 - _RATING_DECAY_RATE) ** block["games"].to_numpy()
            propagated_error = retention * error + (1 - retention) * np.average(
                error, weights=1 - retention
            )
            ratings.update(zip(teams, block["closing"].to_numpy() + propagated_error))
            corrected = block.select([*_BLOCK_KEY, "team"]).append_column(
                "opening", pa.array(opening)
            )
            yield from corrected.append_column(
                "correction", pa.array(np.abs(error))
            ).to_batches()


def _solve_opening_ratings(games: DataFrame, season_groups: OrderedGroups) -> DataFrame:
    """Solve for each team's opening rating in every block it plays in, for split league-seasons only."""
    games = games.filter(season_groups.is_cut)
    delta = K_FACTOR * (F.col("result") - F.col("home_expected"))
    postgame_rating = team_column("rating") + F.when(F.col("at_home"), delta).otherwise(
        -delta
    )
    opening_ratings = None
    for _ in range(season_groups.most_blocks):
        by_block_team = explode_sides(
            _compute_block_ratings(games, opening_ratings)
        ).groupBy(*_BLOCK_KEY, team_column("team").alias("team"))
        block_stats = by_block_team.agg(
            F.count("*").alias("games"),
            F.min_by(team_column("rating"), F.struct(*_GAME_ORDER)).alias("opening"),
            F.max_by(postgame_rating, F.struct(*_GAME_ORDER)).alias("closing"),
        )
        sorted_stats = block_stats.repartition(*LEAGUE_SEASON_KEY).sortWithinPartitions(
            *_BLOCK_KEY, "team"
        )
        opening_ratings = materialize(
            map_batches(sorted_stats, _correct_opening_ratings, _OPENING_RATINGS_SCHEMA)
        )
        if opening_ratings.filter(F.col("correction") > _TOLERANCE).isEmpty():
            break
    return opening_ratings


def pregame_elo(games: DataFrame) -> DataFrame:
    """Return both ratings and ``home_expected`` for each game with a start time, a result and two distinct teams."""
    margin = F.col("home_score") - F.col("away_score")
    is_valid = (
        F.col("date_start").isNotNull()
        & margin.isNotNull()
        & (F.col("home") != F.col("away"))
    )
    result = ((F.signum(margin) + 1) / 2).alias("result")
    valid_games = materialize(
        games.filter(is_valid).select(
            *LEAGUE_SEASON_KEY, *_GAME_ORDER, "home", "away", result
        )
    )

    season_groups = OrderedGroups.balanced(
        valid_games,
        LEAGUE_SEASON_KEY,
        _GAME_ORDER,
        _BLOCK_FACTOR * get_block_rows(games.sparkSession),
    )
    blocks = season_groups.with_blocks(valid_games).withColumnRenamed("_block", "block")
    opening_ratings = (
        _solve_opening_ratings(blocks, season_groups)
        if season_groups.block_steps
        else None
    )
    return _compute_block_ratings(blocks.fillna({"block": -1}), opening_ratings).select(
        "src_row", *ELO_COLUMNS
    )
