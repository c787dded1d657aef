"""The input tables and their fixed schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from moundcast.storage.files import escape_glob

SCHEMAS = {
    "game_schedule": """
        src_row bigint, league_id bigint, season int, game_date date, start_time string,
        away string, away_score bigint, home string, home_score bigint, status string,
        away_starter string, home_starter string, save string, notes string""",
    "betting_odds": """
        src_row bigint, league_id bigint, season int, game_date date, start_time string, away string,
        home string, ou_line double, over_odds string, under_odds string, away_ml string, home_ml string,
        home_rl_spread double, rl_away string, rl_home string""",
    "game_logs": """
        src_row bigint, pitcher_key string, season int, game_date date, league_id bigint, team string,
        opponent string, decision string, ip double, gs bigint, h bigint, r bigint, er bigint, hr bigint,
        bb bigint, so bigint, hbp bigint, bf bigint, pitches bigint, strikes bigint, loaded_at timestamp_ntz""",
    "workbooks": "workbook_id bigint, league_id bigint, season int, file_name string, content binary",
    "log_files": "path string, content string",
    "player_pages": "page_id bigint, url string, fetched_at timestamp_ntz, html string",
    "players": "src_row bigint, player_id bigint, name_first string, name_last string",
    "slug_overrides": "name string, slug string",
    "playoff_teams": "league_id bigint, season int, team string",
}


@dataclass(frozen=True)
class Tables:
    """Reads input tables from a directory in which each is a Parquet file or directory named ``TABLE.parquet``."""

    spark: SparkSession
    folder: str

    def __getitem__(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def named(self, *names: str) -> dict[str, DataFrame]:
        """Return the given tables keyed by name, matching the parameter names of the jobs in ``moundcast.plans``."""
        return {name: self[name] for name in names}

    def feed(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, including files that arrive later."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The streaming file source requires a plain path to be a directory, but a glob can also match a single file.
        return reader.parquet(f"{escape_glob(str(self.folder))}/{{{name}.parquet}}")
