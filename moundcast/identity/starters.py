"""Resolve starter names on a schedule to player ids and page URLs.

Both the starter names and the register are aggregated to one row per name before joining. This avoids
skew from a placeholder listed for a third of all games, or from a name shared by thousands of players.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundcast.functions.names import lookup_words, pitcher_key, slug
from moundcast.operators.joins import null_safe_join

PAGE_URL_TEMPLATE = "https://stats.example/player/{slug}?stats=gamelogs&season={season}"

# Join key between starter names and register entries.
MATCH_KEY = ("match_first", "match_last")


def _explode_starters(games: DataFrame) -> DataFrame:
    names = games.select(
        "season", F.explode(F.array("home_starter", "away_starter")).alias("name")
    )
    return names.filter(F.col("name").isNotNull())


def _with_name_keys(names: DataFrame) -> DataFrame:
    name = F.col("name")
    key_columns = {
        "pitcher_key": pitcher_key(name),
        "slug": slug(name),
        "lookup_first": F.try_element_at("words", F.lit(1)),
        "lookup_last": F.try_element_at("words", F.lit(-1)),
    }
    return (
        names.withColumn("words", lookup_words(name))
        .withColumns(key_columns)
        .drop("words")
    )


def get_starter_names(games: DataFrame) -> DataFrame:
    """Return each distinct starter ``name`` with its listing count, log key, slug and lookup words."""
    return _with_name_keys(
        _explode_starters(games).groupBy("name").agg(F.count("*").alias("listings"))
    )


def get_starter_seasons(games: DataFrame) -> DataFrame:
    """Return distinct starter ``name`` and ``season`` pairs, with the same keys as ``get_starter_names``."""
    return _with_name_keys(_explode_starters(games).select("name", "season").distinct())


def with_match_key(
    df: DataFrame,
    first_name_col: str = "lookup_first",
    last_name_col: str = "lookup_last",
) -> DataFrame:
    """Add the ``MATCH_KEY`` columns for case-insensitive, accent-sensitive matching."""
    return df.withColumns(
        {"match_first": F.lower(first_name_col), "match_last": F.lower(last_name_col)}
    )


def get_register_entries(players: DataFrame) -> DataFrame:
    """Return the register entries that have both a first and a last name, with ``MATCH_KEY`` added."""
    return with_match_key(
        players.dropna(subset=["name_first", "name_last"]), "name_first", "name_last"
    )


def with_player_ids(names: DataFrame, players: DataFrame) -> DataFrame:
    """Add the first matching ``player_id``, the number of distinct ``candidates`` and a match ``status``."""
    distinct_players = (
        get_register_entries(players)
        .groupBy(*MATCH_KEY, "player_id")
        .agg(F.min("src_row").alias("src_row"))
    )
    register = distinct_players.groupBy(*MATCH_KEY).agg(
        F.min_by("player_id", "src_row").alias("player_id"),
        F.count("*").alias("candidates"),
    )
    n_candidates = F.coalesce("candidates", F.lit(0))
    status = (
        F.when(n_candidates == 0, "not_found")
        .when(n_candidates == 1, "resolved")
        .otherwise("ambiguous")
    )
    joined = null_safe_join(with_match_key(names), register, MATCH_KEY).drop(*MATCH_KEY)
    return joined.withColumns({"candidates": n_candidates, "status": status})


def page_url(
    page_slug: Column, season: Column, template: str = PAGE_URL_TEMPLATE
) -> Column:
    """Return the URL of a player's game log page, or null if the slug is null."""
    season_template = F.replace(
        F.lit(template), F.lit("{season}"), season.cast("string")
    )
    return F.replace(season_template, F.lit("{slug}"), page_slug)


def slug_with_id() -> Column:
    """Build a page slug from the ``slug`` and ``player_id`` columns. A null id gives null."""
    return F.concat("slug", F.lit("-"), F.col("player_id").cast("string"))


def build_starter_urls(
    games: DataFrame,
    players: DataFrame,
    overrides: DataFrame,
    template: str = PAGE_URL_TEMPLATE,
) -> DataFrame:
    """Build the page URL for each starter and season. Manual ``overrides`` take precedence over the register."""
    override_slugs = overrides.select("name", F.col("slug").alias("listed_slug"))
    source = F.when(F.col("listed_slug").isNotNull(), "override").when(
        F.col("player_id").isNotNull(), "register"
    )
    return (
        with_player_ids(get_starter_seasons(games), players)
        .join(override_slugs, "name", "left")
        .withColumns(
            {
                "source": source.otherwise("none"),
                "page_slug": F.coalesce("listed_slug", slug_with_id()),
            }
        )
        .withColumn("url", page_url(F.col("page_slug"), F.col("season"), template))
        .select("name", "season", "pitcher_key", "source", "page_slug", "url")
    )


def build_override_urls(
    overrides: DataFrame, season: int, template: str = PAGE_URL_TEMPLATE
) -> DataFrame:
    """Build the given season's page URL for each pitcher in ``overrides``."""
    return overrides.select(
        "name",
        F.lit(season).alias("season"),
        pitcher_key(F.col("name")).alias("pitcher_key"),
        page_url(F.col("slug"), F.lit(season), template).alias("url"),
    )
