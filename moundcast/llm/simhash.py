"""Near-duplicate detection by SimHash, with a byte-position inverted index and count filtering.

Two fingerprints within Hamming distance d match in at least 8 - d byte positions. The index maps each
(position, byte) to a posting list of fingerprints. The lists that each pair shares are counted, and only pairs
that reach that threshold are compared bit by bit. Identical fingerprints are indexed once.

A single global index would have only 2,048 posting lists, each growing with the corpus, so it is partitioned
into cells. Near-duplicate fingerprints also match in at least 4 - d of their four 16-bit blocks. A cell fixes
the values of that many blocks and indexes the remaining bytes of its members.
"""

import math
from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from moundcast.llm.batches import map_texts
from moundcast.llm.tables import DOCUMENT_KEY, PassthroughColumns, document_key, named
from moundcast.operators.components import connected_components
from moundcast.operators.joins import skew_aware_join
from moundcast.operators.tasks import map_batches
from moundcast.storage.scratch import materialize, materialize_with_cleanup

HASH_SEED = 42

# Longer posting lists skip pairwise counting; ``_find_edges_by_midpoint`` connects their members exactly.
MAX_POSTING_LIST_LENGTH = 32

_POSTING_LIST_KEY = ["bits", "cell", "position"]
_SHINGLE_BATCH_SIZE = 1 << 16
_LINKS_PER_TASK = 1_000_000


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxhash.xxh64_digest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while packed := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(packed, np.uint8)).reshape(-1, 64)
        bit_counts += bits.sum(axis=0, dtype=np.int32)
        n_shingles += len(bits)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a signed 64-bit SimHash: each bit is set if it is set in over half of the shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than a shingle counts as one shingle; a text with no words yields 0.
    """

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _compute_simhash(value, shingle_words)
                for value in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return map_texts(text, fingerprint_batch, "bigint")


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _build_shared_postings(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return the postings of all lists with multiple entries. Lists are keyed by cell, position and fixed ``bits``."""
    posting_keys = []
    for cell, free_blocks in enumerate(combinations(range(4), max_distance)):
        fixed_mask = sum(
            0xFFFF << 16 * block for block in range(4) if block not in free_blocks
        )
        for position in (
            2 * block + offset for block in free_blocks for offset in range(2)
        ):
            bits = F.col("fingerprint").bitwiseAND(
                _to_signed_int64(fixed_mask | 0xFF << 8 * position)
            )
            posting_keys.append(
                F.struct(*named(cell=F.lit(cell), position=F.lit(position), bits=bits))
            )
    postings = fingerprints.select("fingerprint", F.inline(F.array(*posting_keys)))
    return postings.withColumn(
        "length", F.count("*").over(Window.partitionBy(*_POSTING_LIST_KEY))
    ).filter("length > 1")


def _find_edges_by_postings(postings: DataFrame, max_distance: int) -> DataFrame:
    left, right = (
        postings.select(*_POSTING_LIST_KEY, F.col("fingerprint").alias(name))
        for name in ("one", "other")
    )
    pairs = left.join(right, _POSTING_LIST_KEY).filter("one < other")
    fixed_bytes = 8 - 2 * max_distance
    min_shared_bytes = 8 - max_distance
    pair_counts = pairs.groupBy("cell", "one", "other").agg(
        (F.count("*") + fixed_bytes).alias("shared_bytes")
    )
    candidates = pair_counts.filter(F.col("shared_bytes") >= min_shared_bytes).select(
        "one", "other"
    )
    return candidates.filter(
        F.bit_count(F.col("one").bitwiseXOR(F.col("other"))) <= max_distance
    )


def _find_edges_by_midpoint(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Connect all near duplicates in a dense cluster at a fixed cost per fingerprint, without enumerating pairs.

    Two fingerprints within distance d have a midpoint within floor(d / 2) of one and ceil(d / 2) of the other.
    Each fingerprint within a midpoint's outer radius is connected to the smallest one within its inner radius.
    """
    inner_radius = max_distance // 2
    outer_radius = math.ceil(max_distance / 2)
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(outer_radius + 1)
        for bits in combinations(range(64), count)
    ]
    mask_array = F.from_json(
        F.lit(str([_to_signed_int64(mask) for mask in flip_masks])), "array<bigint>"
    )
    neighbors = fingerprints.select(
        F.col("fingerprint").alias("other"), F.explode(mask_array).alias("flip")
    )
    midpoint_window = Window.partitionBy(F.col("other").bitwiseXOR(F.col("flip")))
    representative = F.min(
        F.when(F.bit_count("flip") <= inner_radius, F.col("other"))
    ).over(midpoint_window)
    return neighbors.select(representative.alias("one"), "other").filter("one != other")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int,
    max_list_length: int = MAX_POSTING_LIST_LENGTH,
) -> DataFrame:
    """Given distinct fingerprints, return edges (``one``, ``other``) that connect all pairs within ``max_distance``."""
    if not 1 <= max_distance <= 3:
        raise ValueError("The distance must be 1, 2 or 3 bits")
    postings = materialize(_build_shared_postings(fingerprints, max_distance))
    is_short_list = F.col("length") <= max_list_length
    # A near-duplicate pair can miss the count threshold only if both fingerprints are in a long posting list.
    dense_fingerprints = (
        postings.filter(~is_short_list).select("fingerprint").distinct()
    )
    return _find_edges_by_postings(postings.filter(is_short_list), max_distance).union(
        _find_edges_by_midpoint(dense_fingerprints, max_distance)
    )


def _reduce_to_star_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one edge per node to its component's root, preserving connectivity."""
    if not (partition_batches := list(batches)):
        return
    edges = pa.Table.from_batches(partition_batches)
    nodes, endpoints = np.unique(
        [edges["one"].to_numpy(), edges["other"].to_numpy()], return_inverse=True
    )
    root = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root != root[root]).any():
            root = root[root]
        endpoints = root[endpoints]
    yield pa.record_batch({"one": nodes[root], "other": nodes})


def _find_components(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Find the ``component`` of each fingerprint with an edge. Per-partition path compression saves global passes."""
    edges = materialize(find_near_duplicate_edges(fingerprints, max_distance))
    partitioned_edges = edges.repartition(edges.count() // _LINKS_PER_TASK + 1)
    star_edges = map_batches(
        partitioned_edges, _reduce_to_star_edges, "one bigint, other bigint"
    )
    return connected_components(star_edges, "one", "other").withColumnRenamed(
        "node", "fingerprint"
    )


def _label_fingerprints(rows: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint with its row count (``copies``), ``component`` and that component's smallest id."""
    fingerprints = materialize(
        rows.groupBy("fingerprint").agg(
            *named(first_id=F.min("doc_id"), copies=F.count("*"))
        )
    )
    members = fingerprints.join(
        _find_components(fingerprints, max_distance), "fingerprint", "left"
    )
    members = materialize(
        members.withColumn("component", F.coalesce("component", "fingerprint"))
    )
    groups = members.groupBy("component").agg(
        *named(group_id=F.min("first_id"), members=F.count("*"))
    )
    labelled = skew_aware_join(
        members, materialize(groups.filter("members > 1")), ["component"], "members"
    )
    component_id = F.coalesce("group_id", "first_id").alias("component_id")
    return labelled.select("fingerprint", "copies", "component", component_id)


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    columns = named(**document_key(), fingerprint=fingerprint("text", shingle_words))
    rows = materialize(docs.select(F.col("doc_id").cast("bigint"), *columns))
    labels = materialize_with_cleanup(
        docs.sparkSession, lambda: _label_fingerprints(rows, max_distance)
    )
    return skew_aware_join(rows, labels, ["fingerprint"], "copies")


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Group near duplicates, returning only ``doc_id``, ``fingerprint`` and ``component_id`` for each row.

    Fingerprints are connected if at most ``max_distance`` bits differ; ``component_id`` is the smallest id in the
    connected component. Null and empty texts have fingerprint 0, which is treated like any other. Duplicate rows are
    kept, and sharing an id does not connect rows. ``component_id`` is null only if every id in the group is null.
    """
    return _assign_duplicate_groups(docs, shingle_words, max_distance).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per group from ``find_near_duplicate_groups``: the one with the smallest id.

    Ties on the id are broken by text hash. Only one copy of a duplicated row is kept.
    """
    min_id_rows = _assign_duplicate_groups(docs, shingle_words, max_distance).filter(
        "doc_id <=> component_id"
    )
    keys_to_keep = (
        min_id_rows.groupBy("component", "id")
        .agg(F.min("text_hash").alias("text_hash"))
        .select(*DOCUMENT_KEY)
    )
    passthrough = PassthroughColumns(docs)
    row_number = F.row_number().over(Window.partitionBy(*DOCUMENT_KEY).orderBy("id"))
    rows = (
        passthrough.beside(**document_key())
        .withColumn("copy", row_number)
        .filter("copy = 1")
    )
    return passthrough.restore(rows.join(keys_to_keep, DOCUMENT_KEY))
