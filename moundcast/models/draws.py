"""Counter-based random number generation. Results depend only on a key and a counter, not on partitioning."""

import numpy as np


def generate_uniforms(keys: np.ndarray, counters: np.ndarray) -> np.ndarray:
    """Generate a uniform value in [0, 1) for each combination of 64-bit key and counter, using SplitMix64."""
    bits = keys.view(np.uint64)[:, None] + counters.astype(np.uint64) * np.uint64(
        0x9E3779B97F4A7C15
    )
    bits = (bits ^ bits >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    bits = (bits ^ bits >> 27) * np.uint64(0x94D049BB133111EB)
    return ((bits ^ bits >> 31) >> 11) * 2.0**-53


def poisson(means: np.ndarray, uniforms: np.ndarray) -> np.ndarray:
    """Convert ``uniforms`` to Poisson counts by inverse transform sampling, given one positive mean per row."""
    counts = np.empty(uniforms.shape, np.int64)
    for mean in np.unique(means):
        half_width = int(10 * mean**0.5) + 20
        support = np.arange(max(mean - half_width, 0), mean + half_width)
        cumulative = np.exp(np.append(0, np.log(mean / support[1:]).cumsum())).cumsum()
        counts[means == mean] = support[
            np.searchsorted(cumulative / cumulative[-1], uniforms[means == mean])
        ]
    return counts
