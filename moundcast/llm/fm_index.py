"""An FM-index over the word ids of one shard, with batched phrase search.

See Ferragina and Manzini, "Opportunistic Data Structures with Applications" (2000). The wavelet tree is stored
level by level without pointers, as in Claude, Navarro and Ordóñez, "The Wavelet Matrix" (2015).
"""

import numpy as np

from moundcast.llm.batches import counts_to_bounds, run_start_mask

# Suffix array sampling interval, in text positions.
SAMPLE_DISTANCE = 16


class BitVector:
    """A packed bit vector with rank queries, which count the set bits before a position."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.concatenate(
            [packed, np.zeros(8 - len(packed) % 8, np.uint8)]
        ).view("<u8")
        self._ones_before = counts_to_bounds(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._ones_before[-1]

    def __getitem__(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> np.uint64(positions & 63) & np.uint64(1)
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        lower_mask = (np.uint64(1) << np.uint64(positions & 63)) - np.uint64(1)
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & lower_mask
        )


class WaveletTree:
    """A sequence stored as one bit vector per symbol bit, least significant first so that the leaves are sorted."""

    def __init__(self, symbols: np.ndarray) -> None:
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = (symbols & 1 << level) != 0
            self._levels.append(BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return each symbol's occurrence count before its position, plus the total count of smaller symbols.

        If ``symbols`` is omitted, use the symbol stored at each position.
        """
        for level, bits in enumerate(self._levels):
            ones = bits.rank(positions)
            is_set = bits[positions] if symbols is None else symbols >> level & 1
            positions = np.where(is_set, bits.zeros + ones, positions - ones)
        return positions


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling on tied suffixes. ``text`` must end in a unique 0 sentinel."""
    symbol_bits = max(int(text.max()).bit_length(), 1)
    prefix_length = min(63 // symbol_bits, len(text))
    keys = np.zeros(len(text), np.int64)
    for offset in range(prefix_length):
        keys <<= symbol_bits
        keys[: len(text) - offset] |= text[offset:]
    suffix_array, rank = np.empty((2, len(text)), np.int32)
    rows = suffixes = np.arange(len(text), dtype=np.int32)
    while len(rows):
        sort_order = np.argsort(keys)
        suffix_array[rows] = suffixes = suffixes[sort_order]
        is_run_start = run_start_mask(keys[sort_order])
        rank[suffixes] = np.maximum.accumulate(rows * is_run_start)
        is_tied = ~(is_run_start & np.roll(is_run_start, -1))
        rows, suffixes = rows[is_tied], suffixes[is_tied]
        keys = rank[suffixes] * np.int64(len(text)) + rank[suffixes + prefix_length]
        prefix_length *= 2
    return suffix_array


class FMIndex:
    """The Burrows-Wheeler transform of a text of positive symbols, with a sampled suffix array."""

    def __init__(self, symbols: np.ndarray) -> None:
        text = np.append(symbols, 0).astype(np.int32)
        suffix_array = _build_suffix_array(text)
        is_sampled = suffix_array % SAMPLE_DISTANCE == 0
        self._rows = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._sampled = BitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a backward search for each phrase ``symbols[start:end]`` and return its first row and match count."""
        rows = np.repeat([[0], [self._rows]], len(starts), axis=1)
        active, cursors = np.arange(len(starts)), ends - 1
        while len(active):
            rows[:, active] = low, high = self._transform.sorted_rank(
                rows[:, active], symbols[cursors]
            )
            still_active = (low < high) & (cursors > starts[active])
            active = active[still_active]
            cursors = cursors[still_active] - 1
        return rows[0], rows[1] - rows[0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text positions of ``rows`` by applying the LF mapping until a sampled position is reached."""
        positions = np.empty(len(rows), np.int64)
        active = np.arange(len(rows))
        steps = 0
        while len(active):
            is_sampled = self._sampled[rows]
            positions[active[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            active = active[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            steps += 1
        return positions
