"""Upserts on plain Parquet, for clusters without a table format that supports MERGE."""

import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moundcast.operators.joins import semi_join, null_safe_join
from moundcast.session import limit_listing_parallelism
from moundcast.storage.files import escape_glob, glob_paths
from moundcast.storage.journal import Journal
from moundcast.storage.scratch import materialize

BUCKETS_SETTING = "spark.moundcast.tableBuckets"
DEFAULT_BUCKETS = 4

# Maps each partition to the names of its layers (one per write), oldest first.
_Layers = Mapping[str, list[str]]


@dataclass(frozen=True)
class KeyedTable:
    """A single-writer, merge-on-read table in which an upsert replaces all rows for the incoming keys.

    The table is partitioned by ``period``, a SQL expression over key columns, and by a hash bucket of the key.
    ``spark.moundcast.tableBuckets`` fixes the bucket count at table creation. An upsert adds a layer to each
    affected partition and compacts those that then exceed ``most_layers``. It takes effect once recorded in
    the commit log, so interrupted writes are invisible and existing files are never modified.
    """

    spark: SparkSession
    folder: str
    schema: str
    key: Sequence[str]
    period: str = "'all'"
    most_layers: int = 8

    def periods(self) -> set[str]:
        """Return the periods that contain rows."""
        return {partition.rpartition("_")[0] for partition in self._state()["layers"]}

    def read(
        self, before: int | None = None, periods: Collection[object] | None = None
    ) -> DataFrame:
        """Read the latest snapshot, or the one preceding version ``before``, optionally limited to ``periods``."""
        layers = self._state(before)["layers"]
        if periods is not None:
            selected = set(map(str, periods))
            layers = {
                partition: names
                for partition, names in layers.items()
                if partition.rpartition("_")[0] in selected
            }
        return self._current(layers).drop("_version")

    def rows_for(self, lookup_df: DataFrame, before: int | None = None) -> DataFrame:
        """Return the rows of ``read`` that match the keys in ``lookup_df``, scanning only their partitions."""
        state = self._state(before)
        keys_df = self._typed(lookup_df, self.key)
        if not state["layers"]:
            return self._scan({}).drop("_version")
        partitions = [
            partition
            for (partition,) in keys_df.select(self._partition(state))
            .distinct()
            .collect()
        ]
        layers = {
            partition: state["layers"][partition]
            for partition in partitions
            if partition in state["layers"]
        }
        versions_df = materialize(semi_join(self._scan(layers), keys_df, self.key))
        return self._newest(versions_df, versions_df).drop("_version")

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert ``df`` by key. An already committed ``version`` is skipped, which makes replays idempotent."""
        state = self._state()
        if version is not None and version <= state["version"]:
            return
        state["version"], layers = (
            state["version"] + 1 if version is None else version
        ), state["layers"]
        layer_name = self._write(
            self._typed(df).withColumn(
                "_version", F.lit(state["version"]).cast("long")
            ),
            state,
        )
        written_paths = glob_paths(
            self.spark, f"{escape_glob(self.folder)}/data/{layer_name}/part=*"
        )
        for partition in (location.rpartition("=")[2] for location in written_paths):
            layers.setdefault(partition, []).append(layer_name)
        if to_compact := {
            partition: names
            for partition, names in layers.items()
            if len(names) > self.most_layers
        }:
            layers |= dict.fromkeys(
                to_compact, [self._write(self._current(to_compact), state)]
            )
        self._journal.append(state)

    def superseded_folders(self) -> list[str]:
        """List folders that a retention job can delete: those not needed to read or replay the latest version."""
        latest = self._state()
        states = (latest, self._state(latest["version"]))
        referenced = {
            location
            for state in states
            for location in self._locations(state["layers"])
        }
        listed = (
            path.split("/")[-2:]
            for path in glob_paths(
                self.spark, f"{escape_glob(self.folder)}/data/*/part=*"
            )
        )
        candidates = (
            f"{self.folder}/data/{name}/{part}"
            for name, part in listed
            if int(name[:12]) <= latest["version"]
        )
        return sorted(set(candidates) - referenced)

    @property
    def _journal(self) -> Journal:
        return Journal(self.spark, f"{self.folder}/commits")

    def _state(self, before: int | None = None) -> dict:
        for state in reversed(self._journal):
            if before is None or state["version"] < before:
                return state
        return {
            "version": -1,
            "buckets": int(self.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS))),
            "layers": {},
        }

    def _typed(self, df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
        schema = StructType.fromDDL(self.schema)
        return df.select(
            *[
                F.col(name).cast(schema[name].dataType)
                for name in columns or schema.names
            ]
        )

    def _partition(self, state: dict) -> Column:
        bucket = F.pmod(F.xxhash64(*self.key), F.lit(state["buckets"]))
        return F.concat_ws(
            "_", F.coalesce(F.expr(self.period).cast("string"), F.lit("none")), bucket
        )

    def _write(self, df: DataFrame, state: dict) -> str:
        layer_name = f"{state['version']:012d}-{uuid.uuid4().hex}"
        partitioned_df = df.withColumn("part", self._partition(state)).hint(
            "rebalance", "part"
        )
        partitioned_df.write.partitionBy("part").parquet(
            f"{self.folder}/data/{layer_name}"
        )
        return layer_name

    def _locations(self, layers: _Layers) -> list[str]:
        return [
            f"{self.folder}/data/{name}/part={partition}"
            for partition, names in layers.items()
            for name in names
        ]

    def _scan(self, layers: _Layers) -> DataFrame:
        schema = f"{self.schema}, _version bigint"
        if not layers:
            # The false filter lets the optimizer detect an empty relation and eliminate joins with it.
            return self.spark.createDataFrame([], schema).filter(F.lit(False))
        with limit_listing_parallelism(self.spark):
            return self.spark.read.schema(schema).parquet(
                *map(escape_glob, self._locations(layers))
            )

    def _newest(self, df: DataFrame, changes_df: DataFrame) -> DataFrame:
        latest_df = changes_df.groupBy(*self.key).agg(
            F.max("_version").alias("_newest")
        )
        return (
            null_safe_join(df, latest_df, self.key)
            .filter("_version = coalesce(_newest, _version)")
            .drop("_newest")
        )

    def _current(self, layers: _Layers) -> DataFrame:
        """Return the latest rows per key. Only multi-layer partitions can hold superseded rows and need a join."""
        to_merge = {
            partition: names for partition, names in layers.items() if len(names) > 1
        }
        single_layer_df = self._scan(
            {
                partition: names
                for partition, names in layers.items()
                if partition not in to_merge
            }
        )
        if not to_merge:
            return single_layer_df
        changes_df = self._scan(
            {partition: names[1:] for partition, names in to_merge.items()}
        )
        return single_layer_df.unionByName(
            self._newest(self._scan(to_merge), changes_df)
        )
