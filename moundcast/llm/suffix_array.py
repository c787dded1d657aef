"""Non-recursive suffix array construction by grouping suffixes on their Lyndon prefixes.

See Baier, "Linear-time Suffix Sorting: A New Approach for Suffix Array Construction" (2016). As in Bertram,
Ellert and Fischer, "Lyndon Words Accelerate Suffix Sorting" (2021), integer sorting is used within each group.

The groups of one text must be processed sequentially, and most are tiny. To keep the work vectorized,
many texts are sorted as a batch, and each step processes the next group of every text.
"""

from typing import NamedTuple

import numpy as np

from moundcast.llm.batches import run_start_mask, bounds_to_part_indices, concat_ranges


class _Step(NamedTuple):
    """One finalized group per text. Its members form runs of consecutive repetitions of their Lyndon prefix."""

    groups: np.ndarray
    sizes: np.ndarray
    members: np.ndarray
    run_lengths: np.ndarray
    after_runs: np.ndarray


def _find_runs(is_run_start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run, given a mask of run starts."""
    bounds = np.concatenate([is_run_start, [True]]).nonzero()[0]
    return bounds[:-1], bounds[1:] - bounds[:-1]


class _SuffixGroups:
    """An ordered partition of the suffixes, initially by text and first byte. A group's id is its first rank."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        self._group_of, self._sizes, self._list_starts, self._list_lengths = np.zeros(
            (4, len(data)), np.int32
        )
        self.ending_at = np.zeros(len(data) + 1, np.int32)
        # Lazy deletion: a moved suffix is added to its new group's list, and its stale entry is skipped on read.
        self._lists = np.empty(2 * len(data), np.int32)
        self._listed = 0
        keys = np.sort(
            (bounds_to_part_indices(bounds) << 8 | data) << 32 | np.arange(len(data))
        )
        starts, sizes = _find_runs(run_start_mask(keys >> 32))
        self._create(starts, keys & 0xFFFFFFFF, starts, sizes)

    def _create(
        self,
        groups: np.ndarray,
        members: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
    ) -> None:
        self._group_of[members] = groups.repeat(sizes)
        self._sizes[groups] = self._list_lengths[groups] = sizes
        self._list_starts[groups] = self._listed + starts
        self.ending_at[groups + sizes] = groups
        self._lists[self._listed : self._listed + len(members)] = members
        self._listed += len(members)

    def members(self, groups: np.ndarray) -> np.ndarray:
        """Return the concatenated suffixes of ``groups``, ordered by position within each group."""
        lengths = self._list_lengths[groups]
        entries = self._lists[concat_ranges(self._list_starts[groups], lengths)]
        return entries[self._group_of[entries] == groups.repeat(lengths)]

    def promote(self, suffixes: np.ndarray, run_lengths: np.ndarray) -> None:
        """Move suffixes into new groups at the upper end of their old ones, ordered by ascending run length."""
        keys = (np.int64(self._group_of[suffixes]) << 32) - run_lengths
        order = keys.argsort(kind="stable")
        suffixes = suffixes[order]
        starts, sizes = _find_runs(run_start_mask(keys[order]))
        old_groups = self._group_of[suffixes[starts]]
        split_starts, split_counts = _find_runs(run_start_mask(old_groups))
        new_groups = (
            old_groups
            + self._sizes[old_groups]
            - (starts + sizes - starts[split_starts].repeat(split_counts))
        )
        old_groups = old_groups[split_starts]
        old_ends = new_groups[split_starts + split_counts - 1]
        self._sizes[old_groups] = old_ends - old_groups
        is_nonempty = old_groups < old_ends
        self.ending_at[old_ends[is_nonempty]] = old_groups[is_nonempty]
        self._create(new_groups, suffixes, starts, sizes)


def _group_by_lyndon_prefix(data: np.ndarray, bounds: np.ndarray) -> list[_Step]:
    """Group suffixes by Lyndon prefix, finalizing the groups in descending order.

    The Lyndon prefix of the highest unfinished group is complete. The nearest unfinished suffix to the left of a run
    of its members is their previous smaller suffix, whose own prefix is extended by that run.
    """
    groups = _SuffixGroups(data, bounds)
    sentinel = len(data)
    prev_index = np.arange(-1, len(data), dtype=np.int32)
    next_index = np.arange(1, len(data) + 2, dtype=np.int32)
    prev_index[bounds[:-1]] = next_index[bounds[1:] - 1] = sentinel
    steps, starts, ends = [], bounds[:-1], bounds[1:]
    while (unfinished := starts < ends).any():
        starts = starts[unfinished]
        ends = ends[unfinished]
        highest_groups = groups.ending_at[ends]
        members = groups.members(highest_groups)
        predecessors = prev_index[members]
        run_starts, run_lengths = _find_runs(
            np.concatenate([[True], predecessors[1:] != members[:-1]])
        )
        previous_smaller = predecessors[run_starts]
        after_runs = next_index[members[run_starts + run_lengths - 1]]
        next_index[previous_smaller], prev_index[after_runs] = (
            after_runs,
            previous_smaller,
        )
        in_bounds = previous_smaller != sentinel
        groups.promote(previous_smaller[in_bounds], run_lengths[in_bounds])
        steps.append(
            _Step(
                highest_groups, ends - highest_groups, members, run_lengths, after_runs
            )
        )
        ends = highest_groups
    return steps


def build_suffix_arrays(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the texts ``data[start:end]`` between consecutive ``bounds``.

    Groups are emitted in ascending order. Within a group, suffixes with fewer repetitions of the Lyndon prefix sort
    first. Ties are broken by the rank of the suffix after the repetitions, whose group has already been emitted.
    """
    suffix_array = np.empty(len(data), np.int32)
    rank_by_position = np.full(len(data) + 1, -1, np.int32)
    for step in reversed(_group_by_lyndon_prefix(data, bounds)):
        repeats = step.run_lengths.cumsum().repeat(step.run_lengths) - np.arange(
            len(step.members)
        )
        keys = ((step.groups.repeat(step.sizes) + repeats) << 32) + rank_by_position[
            step.after_runs
        ].repeat(step.run_lengths)
        ranks = concat_ranges(step.groups, step.sizes)
        suffixes = step.members[keys.argsort(kind="stable")]
        suffix_array[ranks], rank_by_position[suffixes] = suffixes, ranks
    return suffix_array
