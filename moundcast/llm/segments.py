"""Executor-side steps of suffix-array deduplication: splitting texts into segments and sorting their suffixes.

The *anchor* (minimizer) of a window is the smallest hash among its fixed-length substrings, and a *segment* is a run
of consecutive windows with the same anchor. Equal windows have equal anchors, so they are adjacent in a suffix
array built over that anchor's segments. See Schleimer, Wilkerson and Aiken, "Winnowing" (2003).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from moundcast.llm.batches import (
    counts_to_bounds,
    run_start_mask,
    chunk_bounds,
    compute_digests,
    concat_ranges,
    rolling_hash,
    rolling_reduce,
    group_spans_by_part,
    find_true_runs,
)
from moundcast.llm.suffix_array import build_suffix_arrays
from moundcast.llm.tables import DOCUMENT_KEY
from moundcast.llm.text import SPANS_SCHEMA

# The high and low 64 bits of a segment's 128-bit hash.
DIGEST_COLUMNS = ["high", "low"]
SEGMENT_SCHEMA = "id bigint, text_hash bigint, start int, windows int, anchor bigint, high bigint, low bigint, echoes boolean"
REPEATS_SCHEMA = (
    f"high bigint, low bigint, copies bigint, windows bigint, repeated {SPANS_SCHEMA}"
)

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BATCH_WINDOWS = 1 << 16
_SORT_BATCH_BYTES = 1 << 20
_COMPARE_BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class Segmenter:
    """Segment texts and find repeated ``length``-byte windows, anchored on substrings ``slack`` bytes shorter."""

    length: int
    slack: int

    def _anchored(self, chunk: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start offset, window count and anchor of each segment in a chunk of text."""
        values = np.frombuffer(chunk, np.uint8) * np.uint64(_HASH_BASE)
        hashes = rolling_hash(values, self.length - self.slack, _HASH_BASE)
        anchors = rolling_reduce(
            hashes, self.slack + 1, lambda left, right, _: np.minimum(left, right)
        )
        bounds = np.append(run_start_mask(anchors), True).nonzero()[0]
        # A run exceeds slack + 1 windows only if its anchor recurs. Split such runs to bound the segment size.
        segments_per_run = (bounds[1:] - bounds[:-1] + self.slack) // (self.slack + 1)
        starts = bounds[:-1].repeat(segments_per_run) + concat_ranges(
            0, segments_per_run
        ) * (self.slack + 1)
        return (
            starts,
            np.append(starts[1:], len(anchors)) - starts,
            anchors[starts].view(np.int64),
        )

    def _segments_of(self, text: bytes) -> Iterator[np.ndarray]:
        length = self.length
        for offset in range(0, len(text) - length + 1, _HASH_BATCH_WINDOWS):
            chunk = text[offset : offset + _HASH_BATCH_WINDOWS + length - 1]
            starts, window_counts, anchors = self._anchored(chunk)
            ends = starts + window_counts + length - 1
            segments = [
                chunk[start:end] for start, end in zip(starts.tolist(), ends.tolist())
            ]
            # Two windows in a segment can be equal only if the bytes shared by all its windows occur again.
            may_repeat = [
                segment.find(segment[-length:length], len(segment) - length + 1) > 0
                for segment in segments
            ]
            yield np.array(
                [
                    starts + offset,
                    window_counts,
                    anchors,
                    *compute_digests(segments),
                    may_repeat,
                ]
            )

    def cut(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Split the texts in ``data`` into segments and yield their metadata, without the segment bytes."""
        for batch in batches:
            for start_row, end_row in chunk_bounds(batch["data"]):
                texts = enumerate(
                    batch["data"][start_row:end_row].to_pylist(), start_row
                )
                if row_segments := [
                    (row, segments)
                    for row, text in texts
                    for segments in self._segments_of(text)
                ]:
                    row_indices = np.repeat(
                        [row for row, _ in row_segments],
                        [segments.shape[1] for _, segments in row_segments],
                    )
                    starts, window_counts, anchors, high, low, may_repeat = np.hstack(
                        [segments for _, segments in row_segments]
                    )
                    columns = {
                        name: batch[name].take(row_indices) for name in DOCUMENT_KEY
                    }
                    columns |= {
                        "start": np.int32(starts),
                        "windows": np.int32(window_counts),
                    }
                    yield pa.record_batch(
                        columns
                        | {
                            "anchor": anchors,
                            "high": high,
                            "low": low,
                            "echoes": may_repeat > 0,
                        }
                    )

    def _repeats_among(self, anchor_groups: list[list[dict]]) -> pa.RecordBatch:
        """Find repeated windows by building a suffix array per anchor group and comparing adjacent windows."""
        segments = [segment for group in anchor_groups for segment in group]
        data = np.frombuffer(
            b"".join(segment["data"] for segment in segments), np.uint8
        )
        bounds = counts_to_bounds([len(segment["data"]) for segment in segments])
        is_window_start = np.zeros(len(data), bool)
        is_window_start[
            concat_ranges(bounds[:-1], np.diff(bounds) - self.length + 1)
        ] = True
        suffix_order = build_suffix_arrays(
            data, bounds[counts_to_bounds([len(group) for group in anchor_groups])]
        )
        suffix_order = suffix_order[is_window_start[suffix_order]]
        is_repeated = np.zeros(len(data), bool)
        windows = sliding_window_view(data, self.length)
        batch_size = _COMPARE_BATCH_BYTES // self.length + 1
        for offset in range(0, len(suffix_order), batch_size):
            starts = suffix_order[offset : offset + batch_size + 1]
            contents = windows[starts]
            equals_next = (contents[1:] == contents[:-1]).all(axis=1)
            is_repeated[starts[1:][equals_next]] = is_repeated[
                starts[:-1][equals_next]
            ] = True
        columns = {
            name: [segment[name] for segment in segments]
            for name in (*DIGEST_COLUMNS, "copies", "windows")
        }
        return pa.record_batch(
            columns
            | {
                "repeated": group_spans_by_part(
                    *find_true_runs(is_repeated, bounds), bounds
                )
            }
        )

    def sort(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each segment's ``repeated`` window spans. Input rows with the same anchor must be contiguous."""
        anchor_groups, buffered_bytes = [], 0
        for _, segments in groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter("anchor"),
        ):
            anchor_groups.append(
                list({segment["data"]: segment for segment in segments}.values())
            )
            buffered_bytes += sum(len(segment["data"]) for segment in anchor_groups[-1])
            if buffered_bytes >= _SORT_BATCH_BYTES:
                yield self._repeats_among(anchor_groups)
                anchor_groups, buffered_bytes = [], 0
        if anchor_groups:
            yield self._repeats_among(anchor_groups)
