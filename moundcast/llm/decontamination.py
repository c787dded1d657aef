"""Detect benchmark contamination in training documents using one FM-index per training shard.

Each task splits its documents into shards, indexes the words of each shard, and searches the index for all
benchmark windows (word n-grams). The benchmark is broadcast in blocks of bounded size. No shuffle of the
documents is needed if it fits in a single block.
"""

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundcast.llm.batches import (
    Words,
    counts_to_bounds,
    coverage_mask,
    list_array,
    map_texts,
    bounds_to_part_indices,
    concat_ranges,
    struct_array,
)
from moundcast.llm.fm_index import FMIndex
from moundcast.llm.tables import DOCUMENT_KEY, PassthroughColumns, document_key, named
from moundcast.llm.text import (
    SPANS_SCHEMA,
    let,
    merged,
    total_length,
    remove_byte_spans,
)
from moundcast.operators.tasks import broadcast_value
from moundcast.storage.scratch import materialize

# Words consist of ASCII letters, ASCII digits and any non-ASCII bytes.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

SHARD_BYTES = 4 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

_BETWEEN_DOCUMENTS, _FIRST_WORD = 1, 2
_HITS_SCHEMA = f"struct<n_words: bigint, item_ids: array<string>, word_spans: {SPANS_SCHEMA}, spans: {SPANS_SCHEMA}>"


@dataclass(frozen=True)
class _Windows:
    """Sliding windows over a block of benchmark items, stored as word spans with the index of their source item."""

    vocabulary: pa.Array
    word_ids: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    items: np.ndarray
    item_ids: pa.Array

    @classmethod
    def of(cls, block: pa.Table, window_words: int) -> "_Windows":
        words = Words.split(pc.ascii_lower(block["text"].combine_chunks()), SEPARATORS)
        n_words = np.diff(words.bounds)
        widths = np.minimum(n_words, window_words)
        n_windows = np.where(n_words > 0, n_words - widths + 1, 0)
        starts = np.int32(concat_ranges(words.bounds[:-1], n_windows))
        item_indices = np.int32(bounds_to_part_indices(counts_to_bounds(n_windows)))
        ends = np.int32(starts + widths[item_indices])
        return cls(
            words.vocabulary,
            words.ids,
            starts,
            ends,
            item_indices,
            block["item_id"].combine_chunks(),
        )


def _collect_item_ids_by_document(
    phrase_docs: pa.Table, phrase_items: pa.Table, n_docs: int
) -> pa.Array:
    """Join (``phrase``, ``document``) to (``phrase``, ``item_id``) and return sorted, distinct item ids per document."""
    phrase_docs, phrase_items = (
        table.drop_null().group_by(table.column_names).aggregate([])
        for table in (phrase_docs, phrase_items)
    )
    pairs = phrase_docs.join(
        phrase_items, "phrase", join_type="inner", use_threads=False
    )
    pairs = pairs.group_by(["document", "item_id"]).aggregate([])
    pairs = pairs.sort_by([("document", "ascending"), ("item_id", "ascending")])
    bounds = np.searchsorted(pairs["document"].to_numpy(), np.arange(n_docs + 1))
    return list_array(bounds, pairs["item_id"].combine_chunks())


def _search_shard(texts: pa.Array, windows: _Windows) -> pa.Array:
    words = Words.split(pc.ascii_lower(texts), SEPARATORS)
    index = FMIndex(
        np.insert(words.ids + _FIRST_WORD, words.bounds[1:], _BETWEEN_DOCUMENTS)
    )

    local_ids = (
        pc.index_in(windows.vocabulary, words.vocabulary)
        .fill_null(-1)
        .to_numpy()[windows.word_ids]
    )
    oov_prefix_counts = counts_to_bounds(local_ids < 0)
    in_vocab_windows = np.flatnonzero(
        oov_prefix_counts[windows.starts] == oov_prefix_counts[windows.ends]
    )
    starts = windows.starts[in_vocab_windows]
    ends = windows.ends[in_vocab_windows]
    first_rows, counts = index.search(local_ids + _FIRST_WORD, starts, ends)

    # Identical windows match the same index rows, so deduplicate them and locate each only once.
    has_match = counts > 0
    matches = np.stack([first_rows, counts, ends - starts])[:, has_match]
    (first_rows, counts, lengths), phrase_ids = np.unique(
        matches, axis=1, return_inverse=True
    )
    positions = index.locate(concat_ranges(first_rows, counts))
    doc_indices = (
        np.searchsorted(words.bounds + np.arange(len(words.bounds)), positions, "right")
        - 1
    )
    hit_starts = positions - doc_indices
    hit_mask = coverage_mask(
        hit_starts, hit_starts + lengths.repeat(counts), len(words.ids)
    )

    phrase_docs = pa.table(
        {
            "phrase": bounds_to_part_indices(counts_to_bounds(counts)),
            "document": doc_indices,
        }
    )
    item_ids = windows.item_ids.take(windows.items[in_vocab_windows[has_match]])
    return struct_array(
        n_words=np.diff(words.bounds),
        item_ids=_collect_item_ids_by_document(
            phrase_docs,
            pa.table({"phrase": phrase_ids.ravel(), "item_id": item_ids}),
            len(texts),
        ),
        word_spans=words.word_spans(hit_mask),
        spans=words.byte_spans(hit_mask),
    )


def _partition_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Deduplicate the benchmark items and hash-partition them into blocks with a target size of ``block_bytes``."""
    items = (
        benchmark.select(F.col("item_id").cast("string"), "text")
        .filter("text IS NOT NULL")
        .distinct()
    )
    total_bytes = (
        items.agg(F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text")))).first()[0]
        or 1
    )
    n_blocks = math.ceil(total_bytes / block_bytes)
    return [
        items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block_id)
        for block_id in range(n_blocks)
    ]


def _find_hits(block: DataFrame, window_words: int, shard_bytes: int) -> Column:
    windows = broadcast_value(
        block.sparkSession, _Windows.of(block.toArrow(), window_words)
    )
    return map_texts(
        "text",
        lambda texts: _search_shard(texts, windows.value),
        _HITS_SCHEMA,
        shard_bytes,
    )


def _materialize_hits(docs: DataFrame, hits: Column) -> DataFrame:
    """Materialize the keys of the documents that have hits, with the hits in the ``more`` column."""
    nonempty_hits = F.explode(
        F.filter(F.array("hits"), lambda result: F.size(result["spans"]) > 0)
    ).alias("more")
    return materialize(
        docs.select(*named(**document_key(), hits=hits)).select(
            *DOCUMENT_KEY, nonempty_hits
        )
    )


def _merge_hits(hits: Column) -> Column:
    """Merge a document's array of per-block hits into a single struct."""
    return F.struct(
        *named(
            n_words=hits[0]["n_words"],
            item_ids=F.sort_array(F.array_distinct(F.flatten(hits["item_ids"]))),
            word_spans=merged(F.flatten(hits["word_spans"])),
            spans=merged(F.flatten(hits["spans"]), like=F.flatten(hits["word_spans"])),
        )
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = 13,
    min_hit_percent: int = 5,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Return every row with passages that match ``benchmark`` (``item_id``, ``text``) removed from its ``text``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Matching ignores
    ASCII case and punctuation. ``n_hit`` counts how many of a document's ``n_words`` are covered by matches,
    ``spans`` holds the removed UTF-8 byte ranges, and ``item_ids`` lists the matched items, sorted as strings. A
    document with hits is ``contaminated`` if they cover at least ``min_hit_percent`` percent of its words.

    Rows are evaluated independently, so ids and duplicate rows do not affect the result. Null or empty text has no
    words and is left unchanged, and a very long text enlarges its shard. Items without words produce no windows.
    Items that share an id are reported as one; items with a null id are matched but omitted from ``item_ids``. An
    empty benchmark produces no hits.
    """
    passthrough = PassthroughColumns(docs)
    first_hits, *other_hits = (
        _find_hits(block, window_words, shard_bytes)
        for block in _partition_benchmark(benchmark, block_bytes)
    )
    df = passthrough.beside(**document_key(), hits=first_hits)
    if other_hits:
        materialized_hits = reduce(
            lambda left, right: left.union(right),
            (_materialize_hits(docs, hits) for hits in other_hits),
        )
        df = df.join(
            materialized_hits.groupBy(*DOCUMENT_KEY).agg(
                F.collect_set("more").alias("more")
            ),
            DOCUMENT_KEY,
            "left",
        )
        df = df.withColumn(
            "hits",
            let(F.concat(F.array("hits"), F.coalesce("more", F.array())), _merge_hits),
        )
    # The generator blocks predicate pushdown, so a downstream filter cannot trigger a second search.
    df = df.select(*passthrough.columns, F.inline(F.array("hits"))).withColumn(
        "n_hit", total_length("word_spans")
    )
    return passthrough.restore(
        df,
        "n_words",
        "n_hit",
        "item_ids",
        "spans",
        text=remove_byte_spans(F.col(passthrough["text"]), F.col("spans")),
        contaminated=(F.col("n_hit") > 0)
        & (100 * F.col("n_hit") >= min_hit_percent * F.col("n_words")),
    )
