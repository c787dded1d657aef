"""Remove word windows that occur in an earlier document, using a count-min sketch as a prefilter.

The documents are shuffled once, into blocks. The sketch grows with the corpus, so it is never broadcast: it is
partitioned into slices by window hash, and blocks exchange packed messages with the slices.

1. Each block sketches its windows. Each slice merges the blocks' sketches and replies with a bitmap marking the
   windows whose estimated count is at least two. Count-min never underestimates, so no duplicate is missed.
2. Blocks resend only those candidates, now with a longer hash and the first document containing each. Each slice
   groups them exactly and clears the bits of windows that occur in no earlier document.
3. Blocks remove the windows that are still marked, and those found in an earlier document of the same block.

Messages with no marked windows are dropped, so after step 1 the shuffle volume scales with duplicates, not corpus size.

Windows are identified by their slice and 96 more hash bits. Among 10^13 windows, the probability of any
collision is below one in a billion. See Cormode and Muthukrishnan, "An Improved Data Stream Summary" (2005).
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from moundcast.llm.batches import (
    Words,
    counts_to_bounds,
    run_start_mask,
    coverage_mask,
    compute_digests,
    flatten_bytes,
    concat_ranges,
    rolling_hash,
)
from moundcast.llm.tables import (
    DOCUMENT_KEY,
    HIGHEST_ID,
    PassthroughColumns,
    document_key,
    named,
)
from moundcast.llm.text import SPANS_SCHEMA, null_to_empty, remove_byte_spans
from moundcast.operators.joins import broadcast_if_small, null_safe_join
from moundcast.session import shuffle_tasks
from moundcast.storage.scratch import materialize

WHITE_SPACE = b" \t\n\v\f\r"
BLOCK_BYTES = 4 << 20

# Odd multipliers: one for each half of a window's hash, and one for each row of the sketch.
_HASH_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_SKETCH_HASH_MULTIPLIERS = (0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D)

_BLOCKS_PER_SLICE = 2
_ROW_OVERHEAD_BYTES = 8
_MESSAGE_HEADER_SCHEMA = "block int, slice int, windows int"
_RESULT_COLUMNS = ["n_words", "n_removed", "spans"]


def _group_by_hash(
    high: np.ndarray, low: np.ndarray, documents: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Group by ascending hash; return each group's representative index and minimum document id, and each entry's group."""
    order = np.argsort(high)
    is_group_start = run_start_mask(high[order])
    if (run_start_mask(low[order]) & ~is_group_start).any():
        order = np.lexsort((low, high))
        is_group_start = run_start_mask(high[order], low[order])
    groups = np.empty(len(order), np.int32)
    groups[order] = np.cumsum(is_group_start) - 1
    return (
        order[is_group_start],
        np.minimum.reduceat(documents[order], np.flatnonzero(is_group_start)),
        groups,
    )


def _pack(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack ``values`` into one binary value per range between consecutive ``bounds``."""
    offsets = pa.py_buffer(np.int32(bounds * values.itemsize))
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, offsets, pa.py_buffer(values)]
    )


def _unpack(messages: pa.Table, column: str, kind: type) -> np.ndarray:
    return flatten_bytes(messages[column].combine_chunks())[0].view(kind)


def _bit_offsets(messages: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return each window's bit offset and each message's byte bounds, with every bitmap byte-aligned."""
    window_counts = messages["windows"].to_numpy()
    bounds = counts_to_bounds((window_counts + 7) // 8)
    return concat_ranges(8 * bounds[:-1], window_counts), bounds


def _unpack_marks(messages: pa.Table) -> np.ndarray:
    return np.unpackbits(_unpack(messages, "marks", np.uint8))[
        _bit_offsets(messages)[0]
    ].view(bool)


def _build_replies(messages: pa.Table, marks: np.ndarray) -> pa.Table:
    """Build a bitmap reply for each message that has at least one marked window."""
    offsets, bounds = _bit_offsets(messages)
    bits = np.zeros(8 * bounds[-1], bool)
    bits[offsets] = marks
    replies = messages.select(["block", "slice", "windows"]).append_column(
        "marks", _pack(np.packbits(bits), bounds)
    )
    return replies.filter(pa.array(np.logical_or.reduceat(bits, 8 * bounds[:-1])))


def estimate_counts(
    sketch_codes: Sequence[np.ndarray], query_codes: np.ndarray, width_bits: int
) -> np.ndarray:
    """Merge sparse count-min sketches, given as their inserted 32-bit codes, and estimate counts for ``query_codes``."""
    estimates = np.full(len(query_codes), np.iinfo(np.uint32).max, np.uint32)
    for multiplier in map(np.uint32, _SKETCH_HASH_MULTIPLIERS):
        counters = np.zeros(1 << width_bits, np.uint32)
        for codes in sketch_codes:
            np.add.at(counters, codes * multiplier >> (32 - width_bits), np.uint32(1))
        np.minimum(
            estimates,
            counters[query_codes * multiplier >> (32 - width_bits)],
            out=estimates,
        )
    return estimates


class _Block:
    """The word windows of a block's documents. The order of distinct windows depends only on their hashes."""

    def __init__(self, rows: pa.Table, passes: "_Passes") -> None:
        self.words = words = Words.split(
            rows[passes.text].combine_chunks(), WHITE_SPACE
        )
        window_counts = np.maximum(np.diff(words.bounds) - passes.window_words + 1, 0)
        self.starts = concat_ranges(words.bounds[:-1], window_counts)
        self.documents = rows["id"].to_numpy().repeat(window_counts)
        high, low = (
            rolling_hash(digest_half[words.ids], passes.window_words, base)[self.starts]
            for digest_half, base in zip(
                compute_digests(words.vocabulary.to_numpy(False)).view(np.uint64),
                _HASH_BASES,
            )
        )
        distinct, self.first_documents, self.groups = _group_by_hash(
            high, low, self.documents
        )
        self.codes = high[distinct].astype(np.uint32)
        self.checks = low[distinct]
        slices = (high[distinct] >> 32) * passes.slices >> 32
        self.bounds = np.append(np.flatnonzero(run_start_mask(slices)), len(slices))
        self.slices = np.int32(slices[self.bounds[:-1]])

    def marked_by(self, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the distinct windows marked in ``replies``, and each reply's bounds within them."""
        window_counts = replies["windows"].to_numpy()
        marked = np.flatnonzero(_unpack_marks(replies))
        slice_starts = self.bounds[
            np.searchsorted(self.slices, replies["slice"].to_numpy())
        ]
        return concat_ranges(slice_starts, window_counts)[marked], np.searchsorted(
            marked, counts_to_bounds(window_counts)
        )


@dataclass(frozen=True)
class _Passes:
    """The per-block and per-slice processing steps, in execution order."""

    text: str
    window_words: int
    slices: int
    counters_per_window: float

    def sketch(self, rows: pa.Table) -> pa.Table:
        """Build a block's sketch for each slice: one code per distinct window, added again if it repeats in the block."""
        block = _Block(rows, self)
        repeated = np.flatnonzero(np.bincount(block.groups) > 1)
        return pa.table(
            {
                "block": pa.repeat(rows["block"][0], len(block.slices)),
                "slice": block.slices,
                "windows": np.int32(np.diff(block.bounds)),
                "codes": _pack(block.codes, block.bounds),
                "repeats": _pack(
                    block.codes[repeated], np.searchsorted(repeated, block.bounds)
                ),
            }
        )

    def estimate(self, sketches: pa.Table) -> pa.Table:
        codes, repeats = (
            _unpack(sketches, column, np.uint32) for column in ("codes", "repeats")
        )
        width_bits = min(
            max(int(len(codes) * self.counters_per_window).bit_length(), 1), 32
        )
        return _build_replies(
            sketches, estimate_counts([codes, repeats], codes, width_bits) > 1
        )

    def nominate(self, rows: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(rows, self)
        marked, bounds = block.marked_by(replies)
        for column in ("codes", "checks", "first_documents"):
            replies = replies.append_column(
                column, _pack(getattr(block, column)[marked], bounds)
            )
        return replies

    def decide(self, candidates: pa.Table) -> pa.Table:
        documents = _unpack(candidates, "first_documents", np.int64)
        marks = _unpack_marks(candidates)
        checks = _unpack(candidates, "checks", np.uint64)
        codes = _unpack(candidates, "codes", np.uint32)
        _, first_documents, groups = _group_by_hash(checks, codes, documents)
        marks[np.flatnonzero(marks)] = first_documents[groups] < documents
        return _build_replies(candidates, marks)

    def cut(self, rows: pa.Table, replies: pa.Table) -> pa.Table:
        block = _Block(rows, self)
        is_cross_block_duplicate = np.zeros(len(block.codes), bool)
        is_cross_block_duplicate[block.marked_by(replies)[0]] = True
        starts = block.starts[
            is_cross_block_duplicate[block.groups]
            | (block.first_documents[block.groups] < block.documents)
        ]
        removal_mask = coverage_mask(
            starts, starts + self.window_words, len(block.words.ids)
        )
        rows = rows.append_column("n_words", pa.array(np.diff(block.words.bounds)))
        rows = rows.append_column(
            "n_removed", pa.array(block.words.count(removal_mask))
        )
        return rows.append_column("spans", block.words.byte_spans(removal_mask))


def _judged(rows: DataFrame, passes: _Passes, n_blocks: int) -> DataFrame:
    """Run the deduplication passes and return ``rows`` with ``_RESULT_COLUMNS`` added."""
    rows = rows.withColumn(
        "block", F.pmod(F.xxhash64(*DOCUMENT_KEY), F.lit(n_blocks)).cast("int")
    )
    # All three passes reuse this shuffle's files, and a recomputed block contains the same rows.
    blocks = rows.repartition(shuffle_tasks(rows.sparkSession), "block").groupBy(
        "block"
    )
    reply_schema = f"{_MESSAGE_HEADER_SCHEMA}, marks binary"

    sketches = blocks.applyInArrow(
        lambda block: passes.sketch(block),
        f"{_MESSAGE_HEADER_SCHEMA}, codes binary, repeats binary",
    )
    estimates = sketches.groupBy("slice").applyInArrow(
        lambda messages: passes.estimate(messages), reply_schema
    )
    candidates = blocks.cogroup(estimates.groupBy("block")).applyInArrow(
        lambda block, replies: passes.nominate(block, replies),
        f"{reply_schema}, codes binary, checks binary, first_documents binary",
    )
    duplicates = candidates.groupBy("slice").applyInArrow(
        lambda messages: passes.decide(messages), reply_schema
    )
    results = blocks.cogroup(duplicates.groupBy("block")).applyInArrow(
        lambda block, replies: passes.cut(block, replies),
        StructType(
            [
                *rows.schema,
                *StructType.fromDDL(
                    f"n_words bigint, n_removed bigint, spans {SPANS_SCHEMA}"
                ),
            ]
        ),
    )
    return results.drop("block")


def _process_with_hot_keys(
    rows: DataFrame, hot_keys: DataFrame, passes: _Passes, n_blocks: int
) -> DataFrame:
    """Like ``_judged``, but process only one row per key in ``hot_keys`` and join its result back to all copies."""
    hot_rows = null_safe_join(rows, hot_keys, DOCUMENT_KEY, "left_semi")
    row_number = F.row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy("id"))
    representatives = (
        hot_rows.withColumn("copy", row_number).filter("copy = 1").drop("copy")
    )
    results = _judged(
        null_safe_join(rows, hot_keys, DOCUMENT_KEY, "left_anti").union(
            representatives
        ),
        passes,
        n_blocks,
    )
    hot_results = null_safe_join(results, hot_keys, DOCUMENT_KEY, "left_semi").select(
        *DOCUMENT_KEY, *_RESULT_COLUMNS
    )
    return null_safe_join(results, hot_keys, DOCUMENT_KEY, "left_anti").unionByName(
        null_safe_join(hot_rows, hot_results, DOCUMENT_KEY)
    )


def remove_repeated_windows(
    docs: DataFrame,
    window_words: int = 13,
    block_bytes: int = BLOCK_BYTES,
    counters_per_window: float = 4.0,
) -> DataFrame:
    """Remove from each row's ``text`` the words in any window that also occurs in a document with a smaller id.

    A window is ``window_words`` consecutive words of the original input. ``n_removed`` of ``n_words`` are removed;
    ``spans`` holds the removed UTF-8 byte ranges, and surrounding whitespace is preserved. A task holds about
    ``block_bytes`` of text at a time, and larger blocks produce fewer messages. Each row of the sketch has at
    least ``counters_per_window`` counters per window. Neither setting affects the result.

    Null, empty and short texts have no windows and are unchanged. Windows are not deduplicated within a document or
    between rows that share an id, including duplicate rows. Null ids sort last. A row whose duplicates would
    overflow a block is processed once, and the result is applied to every copy.
    """
    passthrough = PassthroughColumns(docs)
    text_col = passthrough["text"]
    rows = passthrough.beside(
        **document_key()
        | {"id": F.coalesce(F.col("doc_id").cast("bigint"), F.lit(HIGHEST_ID))}
    )
    size = F.octet_length(null_to_empty(text_col)).cast("bigint")
    overflows = (F.count("*") - 1) * (F.max(size) + _ROW_OVERHEAD_BYTES) > block_bytes
    sizes = materialize(
        rows.groupBy(*DOCUMENT_KEY).agg(*named(size=F.sum(size), overflows=overflows))
    )
    total_bytes, n_hot_keys = sizes.agg(F.sum("size"), F.count_if("overflows")).first()
    n_blocks = max(
        shuffle_tasks(docs.sparkSession), math.ceil((total_bytes or 0) / block_bytes)
    )
    passes = _Passes(
        text_col,
        window_words,
        math.ceil(n_blocks / _BLOCKS_PER_SLICE),
        counters_per_window,
    )
    if n_hot_keys:
        hot_keys = broadcast_if_small(
            sizes.filter("overflows").select(*DOCUMENT_KEY), n_hot_keys
        )
        results = _process_with_hot_keys(rows, hot_keys, passes, n_blocks)
    else:
        results = _judged(rows, passes, n_blocks)
    return passthrough.restore(
        results,
        *_RESULT_COLUMNS,
        text=remove_byte_spans(F.col(text_col), F.col("spans")),
    )
