"""Estimate each team's playoff probability with a Monte Carlo simulation of the remaining season.

Each task simulates its own games and pre-aggregates wins per team, so a league's games are never collected in one
place. Simulations are split into blocks, and teams are then ranked per league-season and block.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundcast.games import (
    GAME_KEY,
    LEAGUE_SEASON_KEY,
    TEAM_SEASON_KEY,
    opponent_column,
    team_column,
    explode_team_sides,
)
from moundcast.models.draws import generate_uniforms
from moundcast.models.learners import SEED
from moundcast.operators.joins import semi_join, null_safe_join
from moundcast.operators.tasks import map_batches, repartition_by_keys
from moundcast.reports.teams import with_playoff_field
from moundcast.session import shuffle_tasks
from moundcast.storage.scratch import materialize

# The standard error of each estimated probability is at most 0.005.
NUM_SIMULATIONS = 10_000

_SIMULATIONS_PER_BLOCK = 1000
_SIDES_PER_CHUNK = 1000
# Small enough for each chunk of random draws to fit in the CPU cache.
_SIMULATIONS_PER_CHUNK = 10
_TEAM_SCHEMA = "league_id bigint, season int, team string"
_LEAGUE_BLOCK_KEY = (*LEAGUE_SEASON_KEY, "block")


def _play(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield partial ``wins`` per simulation from sides sorted by team. Both sides of a game use the same draws."""
    for sides in (
        batch.slice(offset, _SIDES_PER_CHUNK)
        for batch in batches
        for offset in range(0, len(batch), _SIDES_PER_CHUNK)
    ):
        key_changed = [
            pc.not_equal(sides[name][1:], sides[name][:-1]).to_numpy(False)
            for name in TEAM_SEASON_KEY
        ]
        group_starts = np.flatnonzero(np.append(True, np.any(key_changed, axis=0)))
        game, score, at_home = (
            sides[name].to_numpy(False) for name in ("game", "score", "at_home")
        )
        for block, simulation_ids in enumerate(
            np.arange(NUM_SIMULATIONS).reshape(-1, _SIMULATIONS_PER_BLOCK)
        ):
            home_won = [
                generate_uniforms(game, chunk) < score[:, None]
                for chunk in simulation_ids.reshape(-1, _SIMULATIONS_PER_CHUNK)
            ]
            won = np.hstack(home_won) == at_home[:, None]
            wins = pa.array(
                map(
                    np.ndarray.tobytes,
                    np.add.reduceat(won, group_starts, dtype=np.int16),
                ),
                pa.binary(),
            )
            teams = sides.select(TEAM_SEASON_KEY).take(group_starts)
            yield teams.append_column(
                "block", pa.repeat(block, len(group_starts))
            ).append_column("wins", wins)


def _qualify(league: pa.Table, played: pa.Table) -> pa.Table:
    """Count the simulations in a block in which each team qualifies. Tied teams split the remaining spots equally."""
    total_wins = np.repeat(
        league["wins_before"].to_numpy()[:, None], _SIMULATIONS_PER_BLOCK, axis=1
    )
    wins_by_team = dict(zip(league["team"].to_pylist(), total_wins))
    for team, wins in zip(played["team"].to_pylist(), played["wins"].to_pylist()):
        wins_by_team[team] += np.frombuffer(wins, np.int16)
    num_spots = min(league["field_size"][0].as_py(), len(league))
    cutoff = np.sort(total_wins, axis=0)[-max(num_spots, 1)]
    above_cutoff = total_wins > cutoff
    at_cutoff = total_wins == cutoff
    shares = above_cutoff + at_cutoff * (
        num_spots - above_cutoff.sum(axis=0)
    ) / at_cutoff.sum(axis=0)
    return league.select(TEAM_SEASON_KEY).append_column(
        "qualified", pa.array(shares.sum(axis=1))
    )


def estimate_playoff_probabilities(
    played: DataFrame, remaining: DataFrame, playoff_teams: DataFrame, seed: int = SEED
) -> DataFrame:
    """Return standings and playoff probabilities for each league-season that has ``remaining`` games.

    The ``score`` of a remaining game is the home win probability. ``playoff_teams`` determines the number of playoff
    spots, which are awarded by total wins with ties broken at random. Games without two distinct teams are ignored.
    """
    remaining = materialize(remaining.filter("home != away").select(*GAME_KEY, "score"))
    played_sides = explode_team_sides(
        semi_join(played.filter("home != away"), remaining, LEAGUE_SEASON_KEY)
    )
    remaining_sides = explode_team_sides(remaining)
    win_prob = F.when(F.col("at_home"), F.col("score")).otherwise(1 - F.col("score"))
    sides = played_sides.select(
        *TEAM_SEASON_KEY, (team_column("score") > opponent_column("score")).alias("won")
    ).unionByName(
        remaining_sides.select(*TEAM_SEASON_KEY, win_prob.alias("chance")),
        allowMissingColumns=True,
    )
    standings = sides.groupBy(*TEAM_SEASON_KEY).agg(
        F.count_if("won").alias("wins_before"),
        F.count("chance").alias("games_left"),
        (F.count_if("won") + F.coalesce(F.sum("chance"), F.lit(0.0))).alias(
            "expected_wins"
        ),
    )
    teams = materialize(with_playoff_field(standings, playoff_teams))

    seeded_sides = remaining_sides.select(
        *TEAM_SEASON_KEY,
        F.xxhash64(F.lit(seed), *GAME_KEY).alias("game"),
        "score",
        "at_home",
    )
    # Range partitioning colocates a team's games, so few partial sums are shuffled, but can still split a skewed team.
    by_team = seeded_sides.repartitionByRange(
        shuffle_tasks(seeded_sides.sparkSession), *TEAM_SEASON_KEY, "game"
    )
    wins = map_batches(
        by_team.sortWithinPartitions(*TEAM_SEASON_KEY),
        _play,
        f"{_TEAM_SCHEMA}, block bigint, wins binary",
    )
    blocks = F.explode(
        F.sequence(
            F.lit(0).cast("long"), F.lit(NUM_SIMULATIONS // _SIMULATIONS_PER_BLOCK - 1)
        )
    ).alias("block")
    team_blocks = teams.select(*TEAM_SEASON_KEY, "wins_before", "field_size", blocks)
    # Cogroup instead of joining: Spark would underestimate the size of the wins from their input and broadcast them.
    grouped_teams, grouped_wins = (
        repartition_by_keys(df, *_LEAGUE_BLOCK_KEY).groupBy(*_LEAGUE_BLOCK_KEY)
        for df in (team_blocks, wins)
    )
    qualified = grouped_teams.cogroup(grouped_wins).applyInArrow(
        _qualify, f"{_TEAM_SCHEMA}, qualified double"
    )
    probabilities = qualified.groupBy(*TEAM_SEASON_KEY).agg(
        F.round(F.sum("qualified") / NUM_SIMULATIONS, 12).alias("playoff_chance")
    )
    return null_safe_join(teams, probabilities, TEAM_SEASON_KEY).select(
        *standings.columns, "field_size", "playoff_chance", "actual"
    )
