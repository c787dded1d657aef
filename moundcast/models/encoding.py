"""Encode games as feature vectors."""

from collections.abc import Sequence
from dataclasses import dataclass, field, replace

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moundcast.features.starters import feature_name
from moundcast.functions.pitching import RECENT_STATS, SEASON_STATS
from moundcast.games import SIDES, explode_team_sides
from moundcast.models.compact import FeatureLayout
from moundcast.operators.joins import broadcast_if_small, null_safe_join
from moundcast.operators.ordered import number_rows
from moundcast.storage.scratch import materialize
from moundcast.storage.stages import publish

SEASON_INPUTS = tuple(
    feature_name(side, stat) for side in SIDES for stat in SEASON_STATS
)
RECENT_INPUTS = tuple(
    feature_name(side, stat) for side in SIDES for stat in RECENT_STATS
)
PITCHER_INPUTS = SEASON_INPUTS + RECENT_INPUTS


def categorical_metadata(num_categories: int) -> dict:
    """Build metadata declaring a column's cardinality, so Spark ML does not need a pass to compute it."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_categories}}


@dataclass(frozen=True)
class Encoder:
    """A feature encoder that emits ``values`` (unscaled, nulls filled with 0), then one-hot team features.

    Only the listed columns are read, so a game's own runs cannot leak into a model. ``teams`` indexes each
    side's team names from 1 in code-point order; a null or unknown team is encoded as all zeros.
    """

    values: Sequence[str] = PITCHER_INPUTS
    teams: DataFrame | None = None
    team_counts: dict[str, int] = field(default_factory=dict)

    @classmethod
    def for_teams_of(
        cls, games: DataFrame, values: Sequence[str] = PITCHER_INPUTS
    ) -> "Encoder":
        """Build an encoder with a one-hot feature for each distinct home team and away team in ``games``."""
        side = F.when(F.col("at_home"), "home").otherwise("away").alias("side")
        distinct_teams = materialize(
            explode_team_sides(games).select(side, "team").distinct()
        )
        return cls._with_teams(values, number_rows(distinct_teams, ["side"], ["team"]))

    @classmethod
    def _with_teams(cls, values: Sequence[str], teams: DataFrame) -> "Encoder":
        return cls(tuple(values), teams, dict(teams.groupBy("side").count().collect()))

    def with_values(self, values: Sequence[str]) -> "Encoder":
        """Return a copy with different numeric columns and the same team encoding."""
        return replace(self, values=values)

    @property
    def width(self) -> int:
        """The length of the feature vector."""
        return len(self.values) + sum(self.team_counts.values())

    @property
    def layout(self) -> FeatureLayout:
        """The number of numeric and one-hot features in the vector."""
        return FeatureLayout(
            len(self.values), *[self.team_counts.get(side, 0) for side in SIDES]
        )

    def _with_team_numbers(self, games: DataFrame) -> DataFrame:
        for side in SIDES:
            if side in self.team_counts:
                lookup = (
                    self.teams.filter(F.col("side") == side)
                    .select("team", "position")
                    .toDF(side, f"_{side}_no")
                )
                games = null_safe_join(
                    games, broadcast_if_small(lookup, self.team_counts[side]), [side]
                )
            else:
                games = games.withColumn(f"_{side}_no", F.lit(None).cast("long"))
        return games

    def describe(self, games: DataFrame) -> DataFrame:
        """Add the feature vector as plain columns: ``pitcher_values``, the two one-hot positions and ``width``."""
        last_value_index = len(self.values) - 1
        return self._with_team_numbers(games).select(
            *games.columns,
            F.array(*[F.coalesce(name, F.lit(0.0)) for name in self.values]).alias(
                "pitcher_values"
            ),
            (F.col("_home_no") + last_value_index).cast("int").alias("home_position"),
            (F.col("_away_no") + last_value_index + self.team_counts.get("home", 0))
            .cast("int")
            .alias("away_position"),
            F.lit(self.width).alias("width"),
        )

    def inputs(self, spark: SparkSession) -> DataFrame:
        """Return one row per vector ``position``, with its ``feature`` name and, for one-hot features, its ``team``."""
        values = F.posexplode(F.lit(list(self.values)).cast("array<string>")).alias(
            "position", "feature"
        )
        numeric_features = spark.range(1).select(
            values, F.lit(None).cast("string").alias("team")
        )
        if self.teams is None:
            return numeric_features
        offset = len(self.values) + F.when(
            F.col("side") == "away", self.team_counts.get("home", 0)
        ).otherwise(0)
        position = (offset + F.col("position") - 1).cast("int")
        return numeric_features.union(
            self.teams.select(position, F.concat("side", F.lit("_team")), "team")
        )

    def encode(self, games: DataFrame) -> DataFrame:
        """Add the feature vector as the Spark ML column ``features``."""
        inputs = {
            f"_input_{name}": F.coalesce(name, F.lit(0.0)) for name in self.values
        }
        if self.width == 0:
            # Spark ML does not support empty vectors, so use a constant feature that carries no information.
            inputs = {"_input_nothing": F.lit(0.0)}
        df = self._with_team_numbers(games).withColumns(inputs)
        input_cols = list(inputs)
        for side in filter(self.team_counts.get, SIDES):
            # Map unknown teams to an extra last category, which OneHotEncoder drops.
            num_teams = self.team_counts[side]
            index = F.coalesce(F.col(f"_{side}_no") - 1, F.lit(num_teams)).cast(
                "double"
            )
            df = df.select(
                "*",
                index.alias(
                    f"_{side}_index", metadata=categorical_metadata(num_teams + 1)
                ),
            )
            df = (
                OneHotEncoder(inputCol=f"_{side}_index", outputCol=f"_input_{side}")
                .fit(df)
                .transform(df)
            )
            input_cols.append(f"_input_{side}")
        return (
            VectorAssembler(inputCols=input_cols, outputCol="features")
            .transform(df)
            .select(*games.columns, "features")
        )

    def compact(self, games: DataFrame) -> DataFrame:
        """Add the struct ``_inputs``: the numeric features, then each side's team index (0 if unknown)."""
        values = [
            F.coalesce(name, F.lit(0.0)).alias(f"value_{index}")
            for index, name in enumerate(self.values)
        ]
        teams = [
            F.coalesce(f"_{side}_no", F.lit(0)).cast("int").alias(side)
            for side in SIDES
        ]
        return self._with_team_numbers(games).select(
            *games.columns, F.struct(*values, *teams).alias("_inputs")
        )

    def save(self, spark: SparkSession, model_dir: str) -> None:
        """Save the feature order and team indices under ``model_dir``."""
        publish(
            spark.range(1).select(
                F.lit(list(self.values)).cast("array<string>").alias("names")
            ),
            model_dir,
            "values",
        )
        empty_teams = spark.createDataFrame(
            [], "side string, team string, position bigint"
        )
        publish(empty_teams if self.teams is None else self.teams, model_dir, "teams")

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "Encoder":
        """Load an encoder written by ``save``."""
        values = spark.read.parquet(f"{model_dir}/values").first()["names"]
        return cls._with_teams(values, spark.read.parquet(f"{model_dir}/teams"))
