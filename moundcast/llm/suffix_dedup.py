"""Remove every long byte string that occurs more than once in a corpus, using suffix arrays.

The corpus is too large for one suffix array, so texts are split into segments and partitioned by anchor, which
co-locates identical windows (see ``segments``). Only hashes and positions are shuffled until it is known which
segments need sorting: a segment with a unique anchor matches no other segment, and identical segments are sorted
once. The segments of a hot anchor are split again using longer anchors, and ultimately whole windows, so every
suffix array stays small no matter how frequent a passage is.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from moundcast.llm.segments import (
    SEGMENT_SCHEMA,
    DIGEST_COLUMNS,
    REPEATS_SCHEMA,
    Segmenter,
)
from moundcast.llm.tables import DOCUMENT_KEY, PassthroughColumns, document_key, named
from moundcast.llm.text import (
    slice_bytes,
    let,
    merged,
    null_to_empty,
    span,
    total_length,
    remove_byte_spans,
)
from moundcast.operators.joins import skew_aware_join
from moundcast.operators.tasks import map_batches
from moundcast.session import shuffle_tasks
from moundcast.storage.scratch import materialize, materialize_with_cleanup

SEGMENTS_PER_ARRAY = 128

# The range of anchor positions in a window shrinks by this factor each time a hot anchor's segments are re-split.
_NARROWING = 20


def _find_candidate_segments(texts: DataFrame, segmenter: Segmenter) -> DataFrame:
    """Return the segments that may contain a repeat, with their anchor's segment count in ``crowd``.

    If ``contested`` is false, all segments with that anchor are identical and therefore repeated in full.
    """
    segments = materialize(
        map_batches(texts, lambda batches: segmenter.cut(batches), SEGMENT_SCHEMA)
    )
    digests_differ = (F.min("high") != F.max("high")) | (F.min("low") != F.max("low"))
    needs_sort = digests_differ | (F.bool_or("echoes") & (F.count("*") == 1))
    anchors = segments.groupBy("anchor").agg(
        F.count("*").alias("crowd"), needs_sort.alias("contested")
    )
    anchors = materialize(anchors.filter("crowd > 1 OR contested"))
    return skew_aware_join(
        segments.drop("echoes"), anchors, ["anchor"], "crowd", "inner"
    )


def _load_distinct_segments(
    segments: DataFrame, texts: DataFrame, window_bytes: int
) -> DataFrame:
    """Deduplicate segments, counting their ``copies`` and loading ``data`` from an arbitrary occurrence."""
    group_cols = ["anchor", "crowd", "windows", *DIGEST_COLUMNS]
    location_aggs = [F.first(name).alias(name) for name in (*DOCUMENT_KEY, "start")]
    # Materialize to pin the selected occurrence, since a retried task might pick a different one.
    distinct_segments = materialize(
        segments.groupBy(*group_cols).agg(F.count("*").alias("copies"), *location_aggs)
    )
    byte_span = span(
        F.col("start"), F.col("start") + F.col("windows") + window_bytes - 1
    ).alias("part")
    segments_by_doc = distinct_segments.groupBy(*DOCUMENT_KEY).agg(
        F.collect_list(F.struct(*group_cols, "copies", byte_span)).alias("wanted")
    )

    def extract_segments(data: Column) -> Column:
        return F.transform(
            "wanted",
            lambda segment: segment.withField(
                "data", slice_bytes(data, segment["part"])
            ),
        )

    extracted = texts.join(segments_by_doc.hint("shuffle_hash"), DOCUMENT_KEY).select(
        F.inline(let(F.col("data"), extract_segments))
    )
    return extracted.drop("part")


def _full_segment_spans() -> Column:
    return F.array(span(F.lit(0), F.col("windows")))


def _find_segment_repeats(
    distinct_segments: DataFrame, segmenter: Segmenter, segments_per_array: int
) -> DataFrame:
    """Return the ``repeated`` windows of each segment that has any. ``distinct_segments`` must be materialized."""
    needs_split = (F.col("crowd") > segments_per_array) & F.lit(segmenter.slack > 0)
    # Suffix arrays built in the same batch should be similar in size.
    partitioned = distinct_segments.filter(~needs_split).repartitionByRange(
        shuffle_tasks(distinct_segments.sparkSession), "crowd", "anchor"
    )
    results = map_batches(
        partitioned.sortWithinPartitions("crowd", "anchor"),
        lambda batches: segmenter.sort(batches),
        REPEATS_SCHEMA,
    )
    if not (hot_segments := distinct_segments.filter(needs_split)).isEmpty():
        segment_texts = hot_segments.select(*DIGEST_COLUMNS, "data").toDF(
            *DOCUMENT_KEY, "data"
        )
        finer_segmenter = Segmenter(segmenter.length, segmenter.slack // _NARROWING)
        hot_repeats = _find_repeated_windows(
            segment_texts, finer_segmenter, segments_per_array
        ).toDF(*DIGEST_COLUMNS, "repeated")
        results = results.union(
            hot_segments.drop("data")
            .distinct()
            .join(hot_repeats, DIGEST_COLUMNS, "left")
            .select(*results.columns)
        )
    repeated = F.when(F.col("copies") > 1, _full_segment_spans()).otherwise(
        F.col("repeated")
    )
    return results.select(*DIGEST_COLUMNS, "copies", repeated.alias("repeated")).filter(
        F.size("repeated") > 0
    )


def _find_repeated_windows(
    texts: DataFrame, segmenter: Segmenter, segments_per_array: int
) -> DataFrame:
    """Return the key of each text that has repeats, with the spans of offsets where ``repeated`` windows start."""
    spark = texts.sparkSession

    def compute_repeated_spans() -> DataFrame:
        candidates = materialize_with_cleanup(
            spark, lambda: _find_candidate_segments(texts, segmenter)
        )
        segments_to_sort = candidates.filter("contested")
        location_cols = [*DOCUMENT_KEY, "start"]
        distinct_segments = materialize(
            _load_distinct_segments(segments_to_sort, texts, segmenter.length)
        )
        segment_repeats = materialize(
            _find_segment_repeats(distinct_segments, segmenter, segments_per_array)
        )
        matched = skew_aware_join(
            segments_to_sort.select(*location_cols, *DIGEST_COLUMNS),
            segment_repeats,
            DIGEST_COLUMNS,
            "copies",
            "inner",
        )
        segments = matched.select(*location_cols, "repeated").union(
            candidates.filter("NOT contested").select(
                *location_cols, _full_segment_spans()
            )
        )
        runs = segments.select(*location_cols, F.explode("repeated").alias("run"))
        text_span = span(
            F.col("start") + F.col("run.start"), F.col("start") + F.col("run.end")
        )
        return runs.groupBy(*DOCUMENT_KEY).agg(
            merged(F.collect_set(text_span)).alias("repeated")
        )

    return materialize_with_cleanup(spark, compute_repeated_spans)


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, segments_per_array: int = SEGMENTS_PER_ARRAY
) -> DataFrame:
    """Add ``kept`` to each row: its text's UTF-8 bytes with every repeated substring of ``min_bytes`` removed.

    All occurrences are removed, even if they overlap or are in the same document; matches never cross documents.
    ``n_removed`` of ``n_bytes`` are removed, in the maximal ranges ``spans``. ``kept`` is binary because a span may split
    a multibyte character. ``segments_per_array`` limits the size of a suffix array and does not affect the result.

    Null texts are treated as empty. Each row counts as a separate occurrence, so duplicate rows match each other.
    Ids, null or not, do not affect the result.
    """
    if min_bytes < 1:
        raise ValueError("A repeat must have at least one byte")
    texts = docs.select(
        *named(**document_key(), data=null_to_empty("text").cast("binary"))
    )
    repeats = _find_repeated_windows(
        texts, Segmenter(min_bytes, min_bytes * 3 // 4), segments_per_array
    )
    byte_spans = F.transform(
        "repeated", lambda run: span(run["start"], run["end"] + min_bytes - 1)
    )
    removal_spans = repeats.select(
        *DOCUMENT_KEY, let(byte_spans, merged).alias("spans")
    )
    passthrough = PassthroughColumns(docs)
    rows = passthrough.beside(**document_key()).join(
        removal_spans.hint("shuffle_hash"), DOCUMENT_KEY, "left"
    )
    text = null_to_empty(passthrough["text"])
    spans = F.coalesce("spans", F.array())
    return passthrough.restore(
        rows,
        n_bytes=F.octet_length(text).cast("bigint"),
        n_removed=total_length(spans),
        spans=spans,
        kept=remove_byte_spans(text, spans).cast("binary"),
    )
