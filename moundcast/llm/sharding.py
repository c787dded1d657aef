"""Size-balanced sharding by histogram sort, using only built-in DataFrame functions.

Each pass computes the exact number of bytes below a list of probe keys, on a projection of the keys and sizes.
Probes are refined wherever a shard boundary is still too far from its target. The documents are then shuffled once.
Each key is combined with a document hash as a tiebreaker, so even a hot key can be split across shards.
See Kale and Krishnan, "A Comparison Based Parallel Sorting Algorithm" (1993).
"""

import json
import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundcast.llm.tables import HIGHEST_ID, LOWEST_ID, PassthroughColumns, document_key
from moundcast.llm.text import null_to_empty
from moundcast.operators.ordered import binary_search
from moundcast.session import shuffle_tasks
from moundcast.storage.scratch import materialize, scratch_scope

# Bytes that each record occupies in a shard in addition to its text.
RECORD_OVERHEAD_BYTES = 8

_PROBES_PER_PASS = 2048
_MIN_PROBES_PER_BIN = 8
_PIECE_TOLERANCE = 0.1


class _Splitter(NamedTuple):
    key: int
    rows_below: int


class _Bin(NamedTuple):
    """A histogram bin of composite keys from ``low`` to ``high`` inclusive. The bounds are equal if all keys are."""

    low: int
    high: int
    rows: int
    size: int


def shuffled_order(seed: int = 0) -> Column:
    """Return a seeded pseudorandom sort key that keeps identical texts adjacent."""
    return F.xxhash64(F.lit(seed), null_to_empty("text"))


def _composite_key(key: int, tie: int) -> int:
    """Pack ``key`` and the tiebreaker ``tie`` into one integer with the same sort order."""
    return (key << 64) + tie - LOWEST_ID


def _array_literal(values: Sequence, element_type: str = "bigint") -> Column:
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def _with_bin(rows: DataFrame, probes: Sequence[int]) -> DataFrame:
    """Add ``bin``, the number of sorted ``probes`` less than or equal to each row's composite key."""
    pairs = [
        {"key": probe >> 64, "tie": probe % (1 << 64) + LOWEST_ID} for probe in probes
    ]
    sorted_probes = _array_literal(pairs, "struct<key: bigint, tie: bigint>")
    for step in [
        F.lit(0),
        *binary_search(
            sorted_probes, len(probes), F.struct("key", "tie"), F.col("bin")
        ),
    ]:
        rows = rows.withColumn("bin", step)
    return rows


def _compute_histogram(keys: DataFrame, probes: Sequence[int]) -> list[_Bin]:
    """Return the non-empty bins between consecutive probes, with bounds narrowed to the rows they contain."""
    min_max_aggs = [
        agg_func(name) for agg_func in (F.min, F.max) for name in ("key", "tie")
    ]
    bin_stats = (
        _with_bin(keys, probes)
        .groupBy("bin")
        .agg(F.count("*"), F.sum("size"), *min_max_aggs)
    )
    edges = [
        _composite_key(LOWEST_ID, LOWEST_ID),
        *probes,
        _composite_key(HIGHEST_ID, HIGHEST_ID) + 1,
    ]
    bins = []
    for bin_index, row_count, size, low_key, low_tie, high_key, high_tie in sorted(
        bin_stats.collect()
    ):
        low = _composite_key(low_key, low_tie)
        high = _composite_key(high_key, high_tie)
        bins.append(
            _Bin(
                max(low, edges[bin_index]),
                min(high, edges[bin_index + 1] - 1),
                row_count,
                size,
            )
        )
    return bins


def _find_splitters(
    keys: DataFrame, bins: list[_Bin], targets: Sequence[float], tolerance_bytes: float
) -> list[_Splitter]:
    """Find a splitter for each target byte offset, within ``tolerance_bytes`` or else at the closest key.

    ``bins`` is the initial histogram. A target whose closest boundary is the end of the table needs no splitter.
    """
    while True:
        bytes_below = list(accumulate((bin_.size for bin_ in bins), initial=0))
        edges, ranges_to_refine, probes = [], set(), set()
        for target in targets:
            bin_index = bisect_right(bytes_below, target) - 1
            edges.append(
                min(
                    bin_index,
                    bin_index + 1,
                    key=lambda edge: abs(bytes_below[edge] - target),
                )
            )
            # Probe both edges of the target's bin again so that the bin can only shrink.
            probes.update(bin_.low for bin_ in bins[bin_index : bin_index + 2])
            if (
                abs(bytes_below[edges[-1]] - target) > tolerance_bytes
                and bins[bin_index].low < bins[bin_index].high
            ):
                ranges_to_refine.add((bins[bin_index].low, bins[bin_index].high + 1))
        if not ranges_to_refine:
            rows_below = list(accumulate((bin_.rows for bin_ in bins), initial=0))
            return [
                _Splitter(bins[edge].low, rows_below[edge])
                for edge in edges
                if edge < len(bins)
            ]
        probes_per_bin = max(
            _MIN_PROBES_PER_BIN, _PROBES_PER_PASS // len(ranges_to_refine)
        )
        probes.update(
            start + (end - start) * i // probes_per_bin
            for start, end in ranges_to_refine
            for i in range(probes_per_bin)
        )
        bins = _compute_histogram(keys, sorted(probes))


def _pieces(
    keys: DataFrame, shards: int, tolerance: float
) -> tuple[list[int], list[int], list[int]]:
    """Return the first key, shard id and first slot of each partition (the piece of a shard that one task sorts)."""
    if not (initial_bins := _compute_histogram(keys, [])):
        return [0], [0], [0]
    partitions_per_shard = math.ceil(shuffle_tasks(keys.sparkSession) / shards)
    shard_size = initial_bins[0].size / shards
    partition_size = shard_size / partitions_per_shard
    shard_targets = [shard_size * shard for shard in range(1, shards)]
    partition_targets = [
        partition_size * i
        for i in range(shards * partitions_per_shard)
        if i % partitions_per_shard
    ]
    shard_starts = [
        _Splitter(initial_bins[0].low, 0),
        *_find_splitters(keys, initial_bins, shard_targets, tolerance * shard_size),
    ]
    starts = sorted(
        {
            *shard_starts,
            *_find_splitters(
                keys, initial_bins, partition_targets, _PIECE_TOLERANCE * partition_size
            ),
        }
    )
    shard_ids = [bisect_right(shard_starts, start) - 1 for start in starts]
    first_slots = [
        start.rows_below - shard_starts[shard_id].rows_below
        for start, shard_id in zip(starts, shard_ids)
    ]
    return [start.key for start in starts], shard_ids, first_slots


def assign_shards(
    docs: DataFrame, shards: int, key: Column | None = None, tolerance: float = 0.001
) -> DataFrame:
    """Sort documents into shards, adding ``size``, ``shard`` and ``slot`` (the zero-based position in the shard).

    Shards are contiguous ranges of the integer ``key``, which defaults to ``shuffled_order()``. ``size`` is the text's
    UTF-8 byte length plus 8. Each boundary is within ``tolerance`` times the mean shard size of its target, or else
    at the nearest document boundary. Several tasks sort each shard; the task count does not affect the result.

    Ties on the key are broken by a hash of the id and text, so one key may span several shards. Duplicate rows get
    consecutive slots in the same shard. Null keys sort first. Documents are never split, so a shard may be empty
    if a text is very long or there are few rows.
    """
    if shards < 1:
        raise ValueError("There must be at least one shard")
    passthrough = PassthroughColumns(docs)
    tiebreakers = document_key()
    rows = passthrough.beside(
        key=F.coalesce(
            (shuffled_order() if key is None else key).cast("bigint"), F.lit(LOWEST_ID)
        ),
        size=F.octet_length(null_to_empty("text")).cast("bigint")
        + RECORD_OVERHEAD_BYTES,
        **tiebreakers,
    ).withColumn("tie", F.xxhash64(*tiebreakers))
    with scratch_scope():
        first_keys, shard_ids, first_slots = _pieces(
            materialize(rows.select("key", "tie", "size")), shards, tolerance
        )
    repartitioned = _with_bin(rows, first_keys[1:]).repartitionById(
        len(first_keys), "bin"
    )
    position = F.row_number().over(
        Window.partitionBy("bin").orderBy("key", "tie", *tiebreakers)
    )
    shard = F.get(_array_literal(shard_ids), "bin")
    first_slot = F.get(_array_literal(first_slots), "bin")
    return passthrough.restore(
        repartitioned, "size", shard=shard.cast("int"), slot=first_slot + position - 1
    )


def write_shards(sharded_docs: DataFrame, output_dir: str) -> None:
    """Write the output of ``assign_shards`` to a new directory as Parquet, partitioned by shard and sorted by slot."""
    sharded_docs.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(output_dir)
