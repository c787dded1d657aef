"""Corpus-wide line deduplication that range-sorts line hashes to build a keep bitmap per document.

Lines are identified by 128-bit hashes. The hashes are range-partitioned and sorted together with their document
and position, so a very frequent line is spread across tasks instead of causing skew. Each task streams through
its partition, keeps a line in its first document in sort order and drops it from the others.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from moundcast.llm.batches import (
    run_start_mask,
    compute_digests,
    list_array,
    map_texts,
    bounds_to_part_indices,
    struct_array,
)
from moundcast.llm.tables import DOCUMENT_KEY, PassthroughColumns, document_key, named
from moundcast.llm.text import select_lines, spans_excluding
from moundcast.operators.joins import null_safe_join
from moundcast.operators.tasks import map_batches
from moundcast.storage.scratch import materialize, materialize_with_cleanup

_LINE_HASH_KEY = ["high", "low"]
_HASHED_LINES_SCHEMA = "struct<n_lines: int, lines: array<struct<position: int, high: bigint, low: bigint>>>"


def _hash_lines(texts: pa.Array, min_chars: int) -> pa.Array:
    lines = pc.split_pattern(texts, "\n")
    bounds = lines.offsets.to_numpy()
    normalised = pc.ascii_lower(pc.ascii_trim_whitespace(lines.values))
    long_indices = np.flatnonzero(pc.utf8_length(normalised).to_numpy() >= min_chars)
    high, low = compute_digests(
        normalised.take(long_indices).cast(pa.binary()).to_pylist()
    )
    long_bounds = np.searchsorted(long_indices, bounds)
    hashed = struct_array(
        position=np.int32(long_indices - bounds[bounds_to_part_indices(long_bounds)]),
        high=high,
        low=low,
    )
    return struct_array(n_lines=np.diff(bounds), lines=list_array(long_bounds, hashed))


def _find_duplicates_in_batches(
    batches: Iterator[pa.RecordBatch], min_documents: int
) -> Iterator[pa.RecordBatch]:
    """Scan a sorted partition one batch at a time and yield the occurrences to drop, flagged as ``settled``.

    A batch's first and last line hashes may continue in other batches, so their first ``min_documents`` documents
    are yielded with ``settled`` false. Occurrences in any further document are dropped regardless of other batches.
    """
    for batch in filter(len, batches):
        high, low, doc_ids = (
            batch[name].to_numpy() for name in (*_LINE_HASH_KEY, "id")
        )
        is_new_line = run_start_mask(high, low)
        is_new_doc = run_start_mask(high, low, doc_ids)
        line_ids = np.cumsum(is_new_line) - 1
        cumulative_docs = np.cumsum(is_new_doc)
        doc_rank = cumulative_docs - cumulative_docs[is_new_line][line_ids]
        is_frequent = np.bincount(line_ids[is_new_doc])[line_ids] >= min_documents
        is_unresolved = ((line_ids == 0) | (line_ids == line_ids[-1])) & (
            doc_rank < min_documents
        )
        yield batch.append_column("settled", pa.array(~is_unresolved)).filter(
            is_unresolved | is_frequent & (doc_rank > 0)
        )


def _find_boundary_duplicates(unresolved: DataFrame, min_documents: int) -> DataFrame:
    """Return the occurrences to drop at batch boundaries. Each task shuffles only a line's top-ranked documents."""
    rank = F.row_number().over(
        Window.partitionBy(*_LINE_HASH_KEY).orderBy(F.desc("id"))
    )
    top_docs = (
        unresolved.select(*_LINE_HASH_KEY, "id")
        .distinct()
        .withColumn("rank", rank)
        .filter(F.col("rank") <= min_documents)
    )
    line_stats = top_docs.groupBy(*_LINE_HASH_KEY).agg(
        *named(keeper=F.max("id"), common=F.count("*") == min_documents)
    )
    return null_safe_join(
        unresolved, line_stats.filter("common"), _LINE_HASH_KEY, "inner"
    ).filter("id < keeper")


def _find_lines_to_drop(occurrences: DataFrame, min_documents: int) -> DataFrame:
    sort_keys = [*_LINE_HASH_KEY, F.desc("id"), "position", "text_hash"]
    sorted_lines = occurrences.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    find_duplicates = partial(_find_duplicates_in_batches, min_documents=min_documents)
    candidates = materialize(
        map_batches(
            sorted_lines,
            find_duplicates,
            f"{sorted_lines.schema.toDDL()}, settled boolean",
        )
    )
    boundary_duplicates = _find_boundary_duplicates(
        candidates.filter("NOT settled"), min_documents
    )
    output_cols = [*DOCUMENT_KEY, "position"]
    return (
        candidates.filter("settled")
        .select(*output_cols)
        .union(boundary_duplicates.select(*output_cols))
    )


def build_keep_bitmaps(
    docs: DataFrame, min_chars: int = 40, min_documents: int = 5
) -> DataFrame:
    """Return ``n_lines``, ``n_dropped`` and ``keep``, a bitmap of retained lines, for each document key.

    The bitmap is run-length encoded as spans of set bits, so an unchanged document has a single span.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least ``min_chars``
    code points that appears in at least ``min_documents`` documents is kept only in the one with the largest id,
    including any repeats within it. A null or empty text has one empty line. Rows that share an id count as one
    document, and a null id sorts lowest.
    """

    def compute_bitmaps() -> DataFrame:
        hashed = map_texts(
            "text", partial(_hash_lines, min_chars=min_chars), _HASHED_LINES_SCHEMA
        )
        hashes = materialize(
            docs.select(*named(**document_key(), hashed=hashed))
        ).select(*DOCUMENT_KEY, "hashed.*")
        dropped = _find_lines_to_drop(
            hashes.select(*DOCUMENT_KEY, F.inline("lines")), max(min_documents, 2)
        )
        combined = hashes.drop("lines").unionByName(dropped, allowMissingColumns=True)
        n_lines = F.max("n_lines").cast("bigint")
        positions = F.sort_array(F.collect_set("position"))
        return combined.groupBy(*DOCUMENT_KEY).agg(
            *named(
                n_lines=n_lines,
                n_dropped=F.size(positions).cast("bigint"),
                keep=spans_excluding(positions, n_lines),
            )
        )

    return materialize_with_cleanup(docs.sparkSession, compute_bitmaps)


def apply_bitmaps(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Filter each row's ``text`` to its retained lines and add ``n_lines`` and ``n_dropped``.

    A text with no dropped lines or no bitmap is returned unchanged, even if it is null.
    """
    passthrough = PassthroughColumns(docs)
    joined = passthrough.beside(**document_key()).join(
        bitmaps.hint("shuffle_hash"), DOCUMENT_KEY, "left"
    )
    text = F.col(passthrough["text"])
    deduplicated_text = F.when(
        F.col("n_dropped") > 0, select_lines(text, F.col("keep"))
    ).otherwise(text)
    return passthrough.restore(joined, "n_lines", "n_dropped", text=deduplicated_text)
