"""Entity resolution queries for the starting pitchers on the schedule."""

from pyspark.sql import DataFrame, SparkSession

from moundcast.identity import spellings, starters
from moundcast.sources.tables import Tables


def starter_name_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct starters with their join keys for other sources: log key, page slug and lookup tokens."""
    return starters.get_starter_names(Tables(spark, data_dir)["game_schedule"])


def resolve_player_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each starter to an ID in the player register, flagging ambiguous and unmatched names."""
    resolved = starters.with_player_ids(
        starter_name_keys(spark, data_dir), Tables(spark, data_dir)["players"]
    )
    return resolved.select("name", "player_id", "candidates", "status")


def starter_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each starter's page URL per season from manual overrides, falling back to the player register."""
    tables = Tables(spark, data_dir)
    return starters.build_starter_urls(
        tables["game_schedule"], tables["players"], tables["slug_overrides"]
    )


def shared_log_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find starter names with colliding log keys and flag whether they are different registered players."""
    return spellings.find_key_collisions(
        starter_name_keys(spark, data_dir), Tables(spark, data_dir)["players"]
    )


def suggest_slug_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest an override for each unresolved starter from the closest register entry within edit distance 2."""
    tables = Tables(spark, data_dir)
    return spellings.suggest_overrides(
        starter_name_keys(spark, data_dir), tables["players"], tables["slug_overrides"]
    )


def pitcher_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group name variants linked by shared slugs or register IDs, and map each to its group's most frequent name."""
    return spellings.build_identity_groups(
        starter_name_keys(spark, data_dir), Tables(spark, data_dir)["players"]
    )
