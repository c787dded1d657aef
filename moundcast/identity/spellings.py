"""Group name variants, detect key collisions and suggest fuzzy matches for unresolved names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from moundcast.functions.names import slug
from moundcast.identity.starters import (
    MATCH_KEY,
    get_register_entries,
    slug_with_id,
    with_match_key,
    with_player_ids,
)
from moundcast.operators.components import connected_components
from moundcast.operators.joins import null_safe_join
from moundcast.operators.similarity import edit_distance_join
from moundcast.storage.scratch import materialize


def find_key_collisions(names: DataFrame, players: DataFrame) -> DataFrame:
    """Find log keys shared by several ``get_starter_names`` rows, flagging ``conflict`` if they match different players."""
    names_by_key = with_player_ids(names, players).groupBy("pitcher_key")
    key_stats = names_by_key.agg(
        F.sort_array(F.collect_list("name")).alias("names"),
        F.count("*").alias("name_count"),
        F.sum("listings").alias("listings"),
        F.size(F.collect_set("player_id")).cast("long").alias("player_ids"),
    )
    return key_stats.filter(F.col("name_count") > 1).withColumn(
        "conflict", F.col("player_ids") > 1
    )


def suggest_overrides(
    names: DataFrame, players: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Suggest the closest register entry within edit distance 2 for each name in neither the register nor ``overrides``."""
    not_found = with_player_ids(names, players).filter(F.col("status") == "not_found")
    unmatched = materialize(
        not_found.join(overrides, "name", "left_anti").select("name", "slug")
    )
    register = materialize(
        get_register_entries(players)
        .groupBy(slug(F.concat_ws(" ", "name_first", "name_last")).alias("entry_slug"))
        .agg(
            F.min("src_row").alias("src_row"),
            F.min_by("player_id", "src_row").alias("player_id"),
        )
    )
    unmatched_slugs = unmatched.filter(F.col("slug") != "").select("slug").distinct()
    pairs = edit_distance_join(
        unmatched_slugs,
        "slug",
        register.filter(F.col("entry_slug") != ""),
        "entry_slug",
    )
    best_matches = pairs.groupBy("slug").agg(
        F.min(F.struct("distance", "src_row", "player_id")).alias("entry")
    )
    suggestions = null_safe_join(
        unmatched, best_matches.select("slug", "entry.*"), ["slug"]
    )
    return suggestions.select(
        "name", "player_id", "distance", slug_with_id().alias("suggested_slug")
    )


def build_identity_groups(names: DataFrame, players: DataFrame) -> DataFrame:
    """Group ``get_starter_names`` rows that are transitively linked by a slug or a candidate player id.

    To avoid pairwise edges, names with the same slug share a node. Each node links to a hub, its minimum
    candidate node, which in turn links to the other candidates with the same match key.
    """
    node = F.when(F.col("slug") != "", F.concat(F.lit("slug:"), "slug")).otherwise(
        F.concat(F.lit("name:"), "name")
    )
    names = materialize(
        with_match_key(names).select("name", "listings", node.alias("node"), *MATCH_KEY)
    )
    entries = get_register_entries(players).select(
        *MATCH_KEY, F.format_string("id:%d", "player_id").alias("node")
    )
    candidates = null_safe_join(
        entries, names.select(*MATCH_KEY).distinct(), MATCH_KEY, "left_semi"
    )
    hubs = candidates.groupBy(*MATCH_KEY).agg(F.min("node").alias("hub"))
    edges = null_safe_join(
        names.select(*MATCH_KEY, "node").unionByName(candidates),
        hubs,
        MATCH_KEY,
        "inner",
    )

    members = null_safe_join(
        names, connected_components(edges, "node", "hub"), ["node"]
    )
    members = members.select(
        "name", "listings", F.coalesce("component", "node").alias("component")
    )
    groups = members.groupBy("component").agg(
        F.min_by("name", F.struct(-F.col("listings"), "name")).alias("canonical_name"),
        F.count("*").alias("group_size"),
        F.sum("listings").alias("group_listings"),
    )
    return null_safe_join(members, groups, ["component"]).drop("listings", "component")
