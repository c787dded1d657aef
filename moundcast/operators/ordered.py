"""Row numbers, running totals and lags for groups of any size.

A window function processes a whole group in one task. To avoid this, large groups are split into blocks of
consecutive rows. The window runs within each block, and a summary table with one row per block then carries
over the state of the preceding blocks. The result is identical to that of a regular window function.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from moundcast.operators.joins import broadcast_if_small, null_safe_join

BLOCK_ROWS_SETTING = "spark.moundcast.blockRows"
DEFAULT_BLOCK_ROWS = 50_000

# The block size grows if a table would need more blocks than this, which bounds the size of the boundary list.
_MAX_BLOCKS = 32_768
_SAMPLES_PER_BLOCK = 32


def get_block_rows(spark: SparkSession) -> int:
    """Return the configured block size: the number of rows from one group that a single task may process."""
    return int(spark.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS)))


def binary_search(
    sorted_array: Column, length: int, value: Column, index: Column
) -> list[Column]:
    """Build unrolled binary search steps that advance ``index`` from 0 to the number of elements <= ``value``."""
    strides = [1 << power for power in reversed(range(length.bit_length()))]
    return [
        index
        + F.when(F.get(sorted_array, index + stride - 1) <= value, stride).otherwise(0)
        for stride in strides
    ]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys`` and sorted ascending by ``order``, which must be unique within a group.

    ``block_steps`` are expressions assigned to the ``_block`` column in sequence. The resulting block ID is
    non-decreasing within a group, and is null from the first step onward for unsplit groups. With no steps,
    no group is split. ``most_blocks`` is an upper bound on the total number of blocks, if known.
    """

    keys: Sequence[str]
    order: Sequence[str]
    block_steps: Sequence[Column] = ()
    most_blocks: int | None = None

    @classmethod
    def balanced(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        rows_per_block: int | None = None,
    ) -> "OrderedGroups":
        """Split the large groups of a materialized DataFrame into blocks of similar size.

        As in range partitioning, boundaries are chosen by sampling. They do not affect the results,
        so they can be reused for a subset of ``df``.
        """
        total_rows = df.count()
        block_size = max(
            rows_per_block or get_block_rows(df.sparkSession),
            math.ceil(total_rows / _MAX_BLOCKS),
        )
        if total_rows <= block_size:
            return cls(keys, order)
        stride = min(block_size, _SAMPLES_PER_BLOCK)
        group_hash = F.xxhash64(*keys)
        sort_key = F.struct(group_hash.alias("_group"), *order)
        sample = df.sample(stride / block_size, seed=0).select(sort_key.alias("place"))
        boundaries = sorted(
            sample.withColumn(
                "rank",
                F.row_number().over(
                    Window.partitionBy("place._group").orderBy("place")
                ),
            )
            .filter(F.col("rank") % stride == 0)
            .select("place._group", "rank", F.to_json("place").alias("json"))
            .collect()
        )
        if not boundaries:
            return cls(keys, order)
        large_groups = {boundary["_group"] for boundary in boundaries}
        boundaries_json = F.lit(
            f"[{','.join(boundary.json for boundary in boundaries)}]"
        )
        boundary_keys = F.from_json(
            boundaries_json, ArrayType(sample.schema["place"].dataType)
        )
        steps = [
            F.when(group_hash.isin(large_groups), 0),
            *binary_search(boundary_keys, len(boundaries), sort_key, F.col("_block")),
        ]
        return cls(keys, order, steps, len(boundaries) + len(large_groups))

    @property
    def is_cut(self) -> Column:
        """Whether a row's group is split into blocks."""
        return self.block_steps[0].isNotNull() if self.block_steps else F.lit(False)

    def with_blocks(self, df: DataFrame) -> DataFrame:
        """Add the ``_block`` column if it is not already present."""
        if "_block" in df.columns:
            return df
        for step in self.block_steps or [F.lit(None).cast("int")]:
            df = df.withColumn("_block", step)
        return df

    def accumulate(
        self,
        df: DataFrame,
        totals: Mapping[str, Column] | None = None,
        recall: Column | None = None,
        depth: int = 0,
    ) -> DataFrame:
        """Add row numbers, running totals and lagged values within each group.

        ``position`` is the 1-based row number. Each of ``totals`` is summed through the current row, with nulls
        as 0. ``previous_1`` to ``previous_<depth>`` are lags of the ``recall`` struct, or null if no such row exists.
        The ``_block`` column is retained so that a second pass over the result needs no shuffle.
        """
        increments = {
            name: F.coalesce(value, F.lit(0)) for name, value in (totals or {}).items()
        }
        increments["position"] = F.lit(1)
        partition_cols = list(self.keys)
        if self.block_steps:
            df = self.with_blocks(df)
            partition_cols.append("_block")
        if depth:
            df = df.withColumn("_recalled", recall)
        window = Window.partitionBy(*partition_cols).orderBy(*self.order)
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        df = df.withColumns(
            {
                name: F.sum(increment).over(running_window)
                for name, increment in increments.items()
            }
            | {
                f"previous_{lag}": F.lag("_recalled", lag).over(window)
                for lag in range(1, depth + 1)
            }
        )
        if self.block_steps:
            df = self._continue_across_blocks(df, list(increments), depth)
        return df.drop("_recalled")

    def _continue_across_blocks(
        self, df: DataFrame, total_cols: list[str], depth: int
    ) -> DataFrame:
        """Carry running totals and lags across block boundaries so that they cover the whole group."""
        block_window = Window.partitionBy(*self.keys).orderBy("_block")
        prior_blocks = block_window.rowsBetween(Window.unboundedPreceding, -1)
        block_aggs = [F.max_by(name, "position").alias(name) for name in total_cols]
        carryover_cols = [
            F.sum(name).over(prior_blocks).alias(name) for name in total_cols
        ]
        adjusted_cols = {
            name: F.col(name) + F.coalesce(F.col("_before")[name], F.lit(0))
            for name in total_cols
        }
        if depth:
            oldest_first = [f"previous_{lag}" for lag in range(depth - 1, 0, -1)] + [
                "_recalled"
            ]
            block_aggs.append(
                F.array_compact(F.max_by(F.array(*oldest_first), "position")).alias(
                    "_tail"
                )
            )
            # Every block has at least one row, so looking back ``depth`` blocks covers the previous ``depth`` rows.
            tails = F.collect_list("_tail").over(block_window.rowsBetween(-depth, -1))
            carryover_cols.append(F.reverse(F.flatten(tails)).alias("_tail"))
            for lag in range(1, depth + 1):
                carried_value = F.get(
                    F.col("_before._tail"), (lag - F.col("position")).cast("int")
                )
                adjusted_cols[f"previous_{lag}"] = F.coalesce(
                    f"previous_{lag}", carried_value
                )
        block_summaries = (
            df.filter(self.is_cut).groupBy(*self.keys, "_block").agg(*block_aggs)
        )
        carryover = block_summaries.select(
            *self.keys, "_block", F.struct(*carryover_cols).alias("_before")
        )
        if self.most_blocks is not None:
            carryover = broadcast_if_small(carryover, self.most_blocks)
        return (
            null_safe_join(df, carryover, [*self.keys, "_block"])
            .withColumns(adjusted_cols)
            .drop("_before")
        )


def number_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add a 1-based row number, ``position``, per group of a materialized table, or globally if ``keys`` is empty."""
    if not keys:
        return number_rows(df.withColumn("_all", F.lit(0)), ["_all"], order).drop(
            "_all"
        )
    return OrderedGroups.balanced(df, keys, order).accumulate(df).drop("_block")
