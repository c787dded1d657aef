"""Vectorized helpers for processing an Arrow batch of texts within a task."""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column

from moundcast.llm.text import null_to_empty
from moundcast.operators.tasks import map_column

# Intermediate arrays use roughly 30 times as much memory as the text in a chunk.
CHUNK_BYTES = 4 << 20


def chunk_bounds(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    """Return index ranges for chunks of whole texts. A chunk exceeds ``chunk_bytes`` by at most its last text."""
    sizes = pc.binary_length(texts).to_numpy()
    chunk_ids = (np.cumsum(sizes) - sizes) // chunk_bytes
    return pairwise([0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)])


def map_texts(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column in chunks of bounded size, treating nulls as empty strings."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[start:end]) for start, end in chunk_bounds(texts, chunk_bytes)]
        )

    return map_column(null_to_empty(text), apply_in_chunks, result_type)


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def translate(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(table), np.uint8)


def dictionary_encode_parts(
    data: np.ndarray, bounds: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode the byte strings between consecutive ``bounds``, returning the dictionary and indices."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(bounds) - 1, buffers
    ).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def compute_digests(strings: Iterable[bytes]) -> np.ndarray:
    """Return 128-bit hashes as two rows: the high 64 bits and the low 64 bits."""
    return (
        np.frombuffer(b"".join(map(xxhash.xxh3_128_digest, strings)), np.int64)
        .reshape(-1, 2)
        .T.copy()
    )


def counts_to_bounds(counts: np.ndarray | list[int]) -> np.ndarray:
    """Convert the lengths of consecutive parts to their start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def bounds_to_part_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the part that contains each element."""
    return np.arange(len(bounds) - 1).repeat(np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    shifts = (starts + counts - counts.cumsum()).repeat(counts)
    return shifts + np.arange(len(shifts))


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that selects the first row and each row that differs from the previous one."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_true_runs(
    mask: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of the maximal runs of true values, splitting runs at ``bounds``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[bounds] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` that selects the positions covered by at least one span."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )[:-1]
        > 0
    )


def list_array(bounds: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(bounds.astype(np.int32), values)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def group_spans_by_part(
    starts: np.ndarray, ends: np.ndarray, bounds: np.ndarray
) -> pa.Array:
    """Group sorted spans by the parts that ``bounds`` delimits, with offsets relative to each part's start."""
    span_bounds = np.searchsorted(starts, bounds)
    part_starts = bounds[bounds_to_part_indices(span_bounds)]
    return list_array(
        span_bounds,
        struct_array(
            start=np.int32(starts - part_starts), end=np.int32(ends - part_starts)
        ),
    )


def rolling_reduce(
    values: np.ndarray,
    width: int,
    combine: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values by doubling. ``combine`` merges two windows offset by ``step``."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:], step)
        current_width += step
    return values


def rolling_hash(values: np.ndarray, width: int, base: int) -> np.ndarray:
    """Compute a polynomial hash of each sliding window of ``width`` uint64 values. ``base`` must be odd."""
    return rolling_reduce(
        values,
        width,
        lambda left, right, step: left * np.uint64(pow(base, step, 1 << 64)) + right,
    )


@dataclass(frozen=True)
class Words:
    """A tokenized batch of texts, stored as a flat array of ``ids`` into a ``vocabulary``.

    ``bounds`` holds the word offsets of the texts. ``starts``, ``ends`` and ``byte_bounds`` are byte offsets.
    """

    vocabulary: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    byte_bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> "Words":
        """Tokenize ``texts`` into words, defined as runs of bytes not in ``separators``."""
        data, byte_bounds = flatten_bytes(texts)
        is_word_byte = translate(
            data, bytes(byte not in separators for byte in range(256))
        ).view(bool)
        starts, ends = find_true_runs(is_word_byte, byte_bounds)
        vocabulary, ids = dictionary_encode_parts(
            data[is_word_byte], counts_to_bounds(ends - starts)
        )
        return cls(
            vocabulary,
            ids,
            np.searchsorted(starts, byte_bounds),
            starts,
            ends,
            byte_bounds,
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.bounds))

    def word_spans(self, mask: np.ndarray) -> pa.Array:
        """Return the word span of each run of words selected by ``mask``, grouped by text."""
        return group_spans_by_part(*find_true_runs(mask, self.bounds), self.bounds)

    def byte_spans(self, mask: np.ndarray) -> pa.Array:
        """Return the byte span, from first word to last, of each run selected by ``mask``, grouped by text."""
        run_starts, run_ends = find_true_runs(mask, self.bounds)
        return group_spans_by_part(
            self.starts[run_starts], self.ends[run_ends - 1], self.byte_bounds
        )
