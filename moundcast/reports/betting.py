"""Reports on bookmaker line accuracy and betting returns."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundcast.functions.odds import is_valid_price, payout, bet_profit
from moundcast.games import (
    GAME_KEY,
    LEAGUE_SEASON_KEY,
    SIDES,
    START_TIME_KEY,
    opening_odds,
    with_numeric_odds,
)
from moundcast.models.baselines import market_pick, market_scores
from moundcast.operators.joins import null_safe_join


def _get_played_games(games: DataFrame) -> DataFrame:
    """Filter to games with both scores and add the home run differential (``lead``) and ``total`` runs."""
    home_score = F.col("home_score")
    away_score = F.col("away_score")
    return games.filter(home_score.isNotNull() & away_score.isNotNull()).withColumns(
        {"lead": home_score - away_score, "total": home_score + away_score}
    )


def compute_total_line_accuracy(games: DataFrame) -> DataFrame:
    """Aggregate actual runs, mean absolute error and outcome counts for each over/under line."""
    runs_over_line = F.col("total") - F.col("ou_line")
    by_line = (
        _get_played_games(games).filter(F.col("ou_line").isNotNull()).groupBy("ou_line")
    )
    return by_line.agg(
        F.count("*").alias("games"),
        F.avg("total").alias("avg_runs"),
        F.avg(F.abs(runs_over_line)).alias("mean_abs_error"),
        F.count_if(runs_over_line > 0).alias("overs"),
        F.count_if(runs_over_line < 0).alias("unders"),
        F.count_if(runs_over_line == 0).alias("pushes"),
    )


def compute_flat_stake_returns(games: DataFrame) -> DataFrame:
    """Compute returns from one-unit stakes per season and bet type (``kind``, the name of its price column)."""
    market_margins = {
        ("home_ml", "away_ml"): F.col("lead").cast("double"),
        ("over_odds", "under_odds"): F.col("total") - F.col("ou_line"),
        ("rl_home", "rl_away"): F.col("lead") + F.col("home_rl_spread"),
    }
    bet_structs = [
        F.struct(
            F.lit(price_col).alias("kind"),
            F.col(price_col).alias("price"),
            (sign * margin).alias("margin"),
        )
        for price_cols, margin in market_margins.items()
        for price_col, sign in zip(price_cols, (1, -1))
    ]
    price, margin = F.col("price"), F.col("margin")
    valid_bets = (
        _get_played_games(games)
        .select("season", F.inline(F.array(*bet_structs)))
        .filter(is_valid_price(price) & margin.isNotNull())
    )
    return valid_bets.groupBy("season", "kind").agg(
        F.count("*").alias("bets"),
        F.count_if(margin > 0).alias("won"),
        F.count_if(margin == 0).alias("pushed"),
        F.sum(bet_profit(price, margin)).alias("profit"),
        F.avg(bet_profit(price, margin)).alias("roi"),
    )


def compute_line_movement(games: DataFrame, game_quotes: DataFrame) -> DataFrame:
    """Summarize the change in implied home win probability from opening to closing quote, per season.

    Only games with at least two distinct quotes containing both moneylines are included. Duplicate quotes keep
    their first occurrence. The opening and closing Brier scores show whether the market's forecast improved.
    """
    complete_quotes = with_numeric_odds(game_quotes).dropna(
        subset=["home_ml", "away_ml"]
    )
    scored_quotes = market_scores(
        complete_quotes.groupBy(*GAME_KEY, "home_ml", "away_ml").agg(
            F.min("odds_row").alias("odds_row")
        )
    )
    open_close_aggs = [
        F.min_by("score", "odds_row").alias("opening"),
        F.max_by("score", "odds_row").alias("closing"),
    ]
    line_moves = (
        scored_quotes.groupBy(*GAME_KEY)
        .agg(*open_close_aggs, F.count("*").alias("quotes"))
        .filter(F.col("quotes") > 1)
    )
    opening = F.col("opening")
    closing = F.col("closing")
    label = F.col("home_win")
    by_season = null_safe_join(games, line_moves, GAME_KEY, "inner").groupBy("season")
    return by_season.agg(
        F.count("*").alias("games"),
        F.avg(F.abs(closing - opening)).alias("mean_move"),
        F.count_if((opening > 0.5) != (closing > 0.5)).alias("picks_changed"),
        F.avg((opening - label) ** 2).alias("opening_brier"),
        F.avg((closing - label) ** 2).alias("closing_brier"),
    )


def value_bets(scored: DataFrame) -> DataFrame:
    """Bet on the side with the higher expected value under the model's ``score``, if positive, and settle the bet."""
    win_probs = {"home": F.col("score"), "away": 1 - F.col("score")}
    home_ev, away_ev = (
        win_prob * F.col(f"{side}_payout") - (1 - win_prob)
        for side, win_prob in win_probs.items()
    )
    home_margin, bet = F.col("lead"), F.col("bet")
    profit = F.when(bet == "home", bet_profit(F.col("home_ml"), home_margin)).when(
        bet == "away", bet_profit(F.col("away_ml"), -home_margin)
    )
    return (
        _get_played_games(scored)
        .filter(is_valid_price(F.col("home_ml")) & is_valid_price(F.col("away_ml")))
        .withColumns({f"{side}_payout": payout(F.col(f"{side}_ml")) for side in SIDES})
        .withColumn(
            "bet",
            F.when(F.greatest(home_ev, away_ev) <= 0, "none")
            .when(home_ev >= away_ev, "home")
            .otherwise("away"),
        )
        .withColumn(
            "winner",
            F.when(home_margin > 0, "home")
            .when(home_margin < 0, "away")
            .otherwise("tie"),
        )
        .withColumn("profit", profit.otherwise(0.0))
        .select(
            "src_row", "home_payout", "away_payout", "score", "bet", "winner", "profit"
        )
    )


def summarize_bets(bets: DataFrame) -> DataFrame:
    """Aggregate ``value_bets`` output into the number of bets placed, total profit and return per unit staked."""
    return bets.filter(F.col("bet") != "none").agg(
        F.count("*").alias("bets"),
        F.coalesce(F.sum("profit"), F.lit(0.0)).alias("profit"),
        F.avg("profit").alias("roi"),
    )


def audit_odds_pairing(games: DataFrame, positional_quotes: DataFrame) -> DataFrame:
    """Count ``priced_games`` rows that ``align_odds_by_position`` would mismatch, and measure the effect on picks.

    With start time as the join key, every game gets the first quote of its time slot. Aggregating in two stages,
    by quote and then by slot, avoids a join and prevents task skew from slots with many games.
    """
    pick = market_pick(F.col("home_ml"), F.col("away_ml"))
    slot_pick = F.col("slot_pick")
    game_count = F.col("games")
    first_quotes = opening_odds(positional_quotes, START_TIME_KEY).select(
        *START_TIME_KEY, "odds_row", pick.alias("slot_pick")
    )
    game_picks = games.select(
        *START_TIME_KEY, "odds_row", "home_win", pick.alias("own_pick")
    )
    count_aggs = {
        "games": F.count("own_pick"),
        "home_picks": F.count_if(F.col("own_pick") == 1),
        "home_wins": F.count_if(F.col("home_win") == 1),
        "correct_own": F.count_if(F.col("own_pick") == F.col("home_win")),
    }
    by_quote = game_picks.unionByName(first_quotes, allowMissingColumns=True).groupBy(
        *START_TIME_KEY, "odds_row"
    )
    quote_counts = by_quote.agg(
        *[expr.alias(name) for name, expr in count_aggs.items()],
        F.max(slot_pick).alias("slot_pick"),
    )
    slot_counts = quote_counts.groupBy(*START_TIME_KEY).agg(
        *[F.sum(name).alias(name) for name in count_aggs],
        F.max(slot_pick).alias("slot_pick"),
        F.sum(F.when(slot_pick.isNotNull(), game_count).otherwise(0)).alias(
            "with_first_quote"
        ),
        F.sum(F.when(F.col("odds_row").isNull(), game_count).otherwise(0)).alias(
            "without_quote"
        ),
    )
    correctly_paired = F.when(slot_pick.isNull(), F.col("without_quote")).otherwise(
        F.col("with_first_quote")
    )

    def count_slot_pick_mismatches(home_count_col: str) -> Column:
        # A slot without a quote defaults to the away team, the same as for equal prices.
        return F.when(slot_pick == 1, game_count - F.col(home_count_col)).otherwise(
            F.col(home_count_col)
        )

    by_league_season = slot_counts.filter(game_count > 0).groupBy(*LEAGUE_SEASON_KEY)
    return by_league_season.agg(
        F.sum(game_count).alias("games"),
        F.sum(game_count - correctly_paired).alias("mispaired"),
        F.sum(count_slot_pick_mismatches("home_picks")).alias("picks_changed"),
        F.sum("correct_own").alias("correct_own"),
        F.sum(game_count - count_slot_pick_mismatches("home_wins")).alias(
            "correct_positional"
        ),
    )
