"""Opponent-adjusted team strengths using the Bradley-Terry model.

A team of strength a beats one of strength b with probability a / (a + b).
For regularization, every team gets one win and one loss against a dummy opponent of strength 1. This prior
keeps the solution finite for undefeated teams and unique for disconnected groups of teams.

Games are first aggregated per pairing, and log strengths are fitted by Newton's method with conjugate gradients.
A league-season's pairings almost always fit in one task, regardless of the number of games. Oversized
league-seasons use a distributed version of the same method, with the matrix-vector product implemented as a join.
"""

import math
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from moundcast.games import (
    LEAGUE_SEASON_KEY,
    TEAM_SEASON_KEY,
    opponent_column,
    team_column,
    explode_team_sides,
)
from moundcast.operators.joins import broadcast_if_small, null_safe_join
from moundcast.operators.ordered import get_block_rows
from moundcast.operators.tasks import run_concurrently, repartition_by_keys
from moundcast.storage.scratch import materialize, materialize_with_cleanup

_MOST_STEPS = 500

# Converged when the step, or every team's gradient (actual minus expected wins) relative to the
# highest win count, is below its tolerance.
_STEP_TOLERANCE = 1e-10
_GRADIENT_TOLERANCE = 1e-13

# Conjugate gradient iteration stops when the squared residual falls to this fraction of its initial value.
_RELATIVE_RESIDUAL_TOLERANCE = 1e-12

_STRENGTHS_SCHEMA = "league_id bigint, season int, team string, games bigint, wins bigint, strength double"


def _aggregate_pairings(games: DataFrame) -> DataFrame:
    """Count each team's ``games`` and ``wins`` against each ``opponent``, excluding ties."""
    decided_games = games.where(
        (F.col("home") != F.col("away")) & (F.col("home_score") != F.col("away_score"))
    )
    by_pairing = explode_team_sides(decided_games).groupBy(
        *TEAM_SEASON_KEY, opponent_column("team").alias("opponent")
    )
    return by_pairing.agg(
        F.count("*").alias("games"),
        F.count_if(team_column("score") > opponent_column("score")).alias("wins"),
    )


def _compute_newton_step(
    team_idx: np.ndarray,
    opponent_idx: np.ndarray,
    pair_weights: np.ndarray,
    prior_weights: np.ndarray,
    gradient: np.ndarray,
) -> np.ndarray:
    """Solve for the Newton step with preconditioned conjugate gradients, without building the team-by-team Hessian."""
    diagonal = np.bincount(team_idx, pair_weights) + prior_weights
    step = np.zeros_like(gradient)
    residual = gradient
    direction = gradient / diagonal
    residual_sq = initial_residual_sq = residual @ direction
    for _ in range(2 * len(gradient)):
        if residual_sq <= _RELATIVE_RESIDUAL_TOLERANCE * initial_residual_sq:
            break
        hessian_product = diagonal * direction - np.bincount(
            team_idx, pair_weights * direction[opponent_idx]
        )
        alpha = residual_sq / (direction @ hessian_product)
        step = step + alpha * direction
        residual = residual - alpha * hessian_product
        prev_residual_sq = residual_sq
        residual_sq = residual @ (residual / diagonal)
        direction = residual / diagonal + residual_sq / prev_residual_sq * direction
    return step


def _solve_league(pairings: pd.DataFrame) -> pd.DataFrame:
    """Fit one league-season by applying Newton's method to the log strengths."""
    team_idx, team_names = pd.factorize(pairings["team"], sort=True)
    opponent_idx = team_names.get_indexer(pairings["opponent"])
    games = pairings["games"].to_numpy()
    wins, log_strength = np.bincount(team_idx, pairings["wins"]), np.zeros(
        len(team_names)
    )
    for _ in range(_MOST_STEPS):
        win_prob, dummy_win_prob = (
            0.5 + 0.5 * np.tanh(log_odds / 2)
            for log_odds in (
                log_strength[team_idx] - log_strength[opponent_idx],
                log_strength,
            )
        )
        gradient = (
            wins + 1 - np.bincount(team_idx, games * win_prob) - 2 * dummy_win_prob
        )
        step = _compute_newton_step(
            team_idx,
            opponent_idx,
            games * win_prob * (1 - win_prob),
            2 * dummy_win_prob * (1 - dummy_win_prob),
            gradient,
        )
        step_norm = max(
            np.abs(step).max(), np.abs(step[team_idx] - step[opponent_idx]).max()
        )
        if step_norm < _STEP_TOLERANCE or np.abs(
            gradient
        ).max() < _GRADIENT_TOLERANCE * (wins.max() + 1):
            break
        # This damping guarantees that the likelihood increases, and approaches a full step near the solution.
        log_strength += step * np.log1p(step_norm) / step_norm
    else:
        raise ArithmeticError(f"Strengths did not settle in {_MOST_STEPS} steps")
    league = {name: pairings[name].iloc[0] for name in LEAGUE_SEASON_KEY}
    totals = {
        "games": np.bincount(team_idx, games).astype("int64"),
        "wins": wins.astype("int64"),
    }
    return pd.DataFrame(
        {**league, "team": team_names, **totals, "strength": np.exp(log_strength)}
    )


def _solve_in_tasks(pairings: DataFrame) -> DataFrame:
    return (
        repartition_by_keys(pairings, *LEAGUE_SEASON_KEY)
        .groupBy(*LEAGUE_SEASON_KEY)
        .applyInPandas(_solve_league, _STRENGTHS_SCHEMA)
    )


def _win_probability(log_odds: Column) -> Column:
    return 0.5 + 0.5 * F.tanh(log_odds / 2)


def _compute_newton_step_by_joins(
    pairings: DataFrame, teams: DataFrame, size: int
) -> DataFrame:
    """Add the gradient (``surplus``) and ``step`` to one league's ``size`` teams, as in ``_compute_newton_step``.

    Uses the Chronopoulos and Gear (1989) conjugate gradient variant, so each iteration materializes only one table.
    """

    def join_lookup(
        df: DataFrame, lookup: DataFrame, join_key: str, value_col: str
    ) -> DataFrame:
        return df.join(
            broadcast_if_small(lookup.toDF(join_key, value_col), size), join_key
        )

    log_strength, games, diagonal, residual = map(
        F.col, ("skill", "games", "diagonal", "residual")
    )
    log_strengths = teams.select("team", "skill")
    win_prob = _win_probability(log_strength - F.col("rival"))
    dummy_win_prob = _win_probability(log_strength)
    matchups = join_lookup(
        join_lookup(pairings, log_strengths, "opponent", "rival"),
        log_strengths,
        "team",
        "skill",
    )
    matchups = materialize(
        matchups.withColumns(
            {"expected": games * win_prob, "link": games * win_prob * (1 - win_prob)}
        )
    )
    gradient = F.col("wins") + 1 - F.col("expected") - 2 * dummy_win_prob
    team_totals = matchups.groupBy("team").agg(
        F.sum("expected").alias("expected"), F.sum("link").alias("links")
    )
    state = teams.join(team_totals, "team").withColumns(
        {
            "surplus": gradient,
            "residual": gradient,
            "diagonal": F.col("links") + 2 * dummy_win_prob * (1 - dummy_win_prob),
        }
        | dict.fromkeys(("step", "direction", "response"), F.lit(0.0))
    )
    precond_residual = residual / diagonal
    precond_product = residual - F.col("pull")
    state = materialize(state)
    initial_residual_sq = None
    prev_residual_sq = math.inf
    alpha = 1.0
    for _ in range(2 * size):
        opponent_residuals = join_lookup(
            matchups, state.select("team", precond_residual), "opponent", "scaled"
        )
        off_diagonal_sums = opponent_residuals.groupBy("team").agg(
            F.sum(F.col("link") * F.col("scaled"))
        )
        state = materialize(
            join_lookup(state.drop("pull"), off_diagonal_sums, "team", "pull")
        )
        residual_sq, curvature = state.agg(
            F.sum(precond_residual * residual),
            F.sum(precond_residual * precond_product),
        ).first()
        initial_residual_sq = initial_residual_sq or residual_sq
        if residual_sq <= _RELATIVE_RESIDUAL_TOLERANCE * initial_residual_sq:
            break
        beta = residual_sq / prev_residual_sq
        prev_residual_sq = residual_sq
        alpha = residual_sq / (curvature - beta * residual_sq / alpha)
        direction = precond_residual + beta * F.col("direction")
        hessian_product = precond_product + beta * F.col("response")
        updates = {
            "step": F.col("step") + alpha * direction,
            "residual": residual - alpha * hessian_product,
        }
        state = state.withColumns(
            {"direction": direction, "response": hessian_product} | updates
        )
    return state.select(*teams.columns, "surplus", "step")


def _solve_by_joins(all_pairings: DataFrame, league: Row) -> DataFrame:
    """Fit a league-season too large for one task, using a distributed version of ``_solve_league``."""
    pairings = materialize(
        all_pairings.where(
            (F.col("league_id") == league[0]) & (F.col("season") == league[1])
        )
    )
    totals = pairings.groupBy(*TEAM_SEASON_KEY).agg(
        F.sum("games").alias("games"), F.sum("wins").alias("wins")
    )
    teams = materialize(totals.withColumn("skill", F.lit(0.0)))
    newton_step = partial(
        _compute_newton_step_by_joins,
        pairings.select("team", "opponent", "games"),
        size=teams.count(),
    )
    for _ in range(_MOST_STEPS):
        teams_with_step = materialize_with_cleanup(
            pairings.sparkSession, partial(newton_step, teams)
        )
        convergence_aggs = (
            F.min("step"),
            F.max("step"),
            F.max(F.abs("surplus")) / (F.max("wins") + 1),
        )
        min_step, max_step, relative_gradient = teams_with_step.agg(
            *convergence_aggs
        ).first()
        step_norm = max(max_step, 0) - min(min_step, 0)
        if step_norm < _STEP_TOLERANCE or relative_gradient < _GRADIENT_TOLERANCE:
            return teams.select(
                *TEAM_SEASON_KEY, "games", "wins", F.exp("skill").alias("strength")
            )
        log_strength = F.col("skill") + F.col("step") * (
            math.log1p(step_norm) / step_norm
        )
        teams = teams_with_step.withColumn("skill", log_strength).drop(
            "surplus", "step"
        )
    raise ArithmeticError(f"Strengths did not settle in {_MOST_STEPS} steps")


def fit_team_strengths(games: DataFrame, most_pairings: int | None = None) -> DataFrame:
    """Return each team's ``games`` (excluding ties), ``wins`` and maximum-likelihood ``strength`` per league-season."""
    pairings = materialize(_aggregate_pairings(games))
    pairing_counts = pairings.groupBy(*LEAGUE_SEASON_KEY).count()
    oversized = pairing_counts.where(
        F.col("count") > (most_pairings or 20 * get_block_rows(games.sparkSession))
    )
    if not (large_leagues := oversized.collect()):
        return _solve_in_tasks(pairings)
    large_league_strengths = run_concurrently(
        games.sparkSession, partial(_solve_by_joins, pairings), large_leagues
    )
    small_league_strengths = _solve_in_tasks(
        null_safe_join(pairings, oversized, LEAGUE_SEASON_KEY, "left_anti")
    )
    return reduce(DataFrame.unionByName, large_league_strengths, small_league_strengths)
