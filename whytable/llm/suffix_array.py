"""Linear-time, non-recursive suffix array construction by grouping (GSACA; Baier, 2016).

The first phase groups suffixes by their Lyndon prefix, which extends to the next smaller suffix.
Groups are processed in descending order. Each member points to its previous smaller suffix and
appends its own prefix to that suffix's prefix, which moves that suffix into a new group just above
its old one. The second phase scans the completed part of the array in ascending order and follows
the same pointers to emit each group's members in their final order.

Both phases are sequential within a text, so they are vectorised across texts: each NumPy call
advances all texts by one step. Batches are most efficient when texts have similar lengths.
"""

from __future__ import annotations

import numpy as np

from whytable.llm.arrays import lengths_to_run_ids, concat_ranges, run_offsets


def build_suffix_arrays(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the strings ``data[offsets[i] : offsets[i + 1]]``.

    Entries are positions in ``data``. A suffix sorts before any longer suffix it is a prefix of.
    """
    # End each text with a 0 sentinel, which sorts below all bytes and also stops the next text's
    # pointers.
    symbols = np.insert(data.astype(np.int64) + 1, offsets[1:], 0)
    bounds = offsets + np.arange(len(offsets))
    text_ids = lengths_to_run_ids(np.diff(bounds))
    groups = _SuffixGroups(text_ids << 9 | symbols)
    previous_smaller = _sort_into_lyndon_groups(groups, bounds)
    order = _induce_suffix_order(groups.of, previous_smaller, bounds)
    return np.delete(order - text_ids, bounds[:-1])


class _SuffixGroups:
    """Groups of suffixes, each covering a suffix array range and identified by its start index.

    Member lists are written once, in text order. Suffixes that have since moved to another group
    are skipped on read.
    """

    def __init__(self, first_symbols: np.ndarray):
        n = len(first_symbols)
        self.of, self._end, self._list_start, self._list_size = np.empty(
            (4, n), np.int64
        )
        self.ending_at = np.empty(n + 1, np.int64)
        self._lists = np.empty(2 * n, np.int64)
        self._used = 0
        keys = np.sort(first_symbols << 31 | np.arange(n))
        group_offsets = run_offsets(keys >> 31)
        self._create(group_offsets[:-1], keys & (1 << 31) - 1, group_offsets)

    def members(self, groups: np.ndarray) -> np.ndarray:
        sizes = self._list_size[groups]
        candidates = self._lists[concat_ranges(self._list_start[groups], sizes)]
        return candidates[self.of[candidates] == groups.repeat(sizes)]

    def lift(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Move suffixes to new groups at the top of their old ones, by ascending repeat count."""
        keys = self.of[suffixes] << 31 | repeat_counts
        order = keys.argsort(kind="stable")
        keys, suffixes = keys[order], suffixes[order]
        source_offsets = run_offsets(keys >> 31)
        source_groups = keys[source_offsets[:-1]] >> 31
        moved_counts = source_offsets[1:] - source_offsets[:-1]
        self._end[source_groups] = ends = self._end[source_groups] - moved_counts
        is_nonempty = ends > source_groups
        self.ending_at[ends[is_nonempty]] = source_groups[is_nonempty]
        group_offsets = run_offsets(keys)
        self._create(
            concat_ranges(ends, moved_counts)[group_offsets[:-1]],
            suffixes,
            group_offsets,
        )

    def _create(
        self, groups: np.ndarray, suffixes: np.ndarray, group_offsets: np.ndarray
    ) -> None:
        self._list_size[groups] = sizes = group_offsets[1:] - group_offsets[:-1]
        self._end[groups] = ends = groups + sizes
        self.ending_at[ends] = groups
        self.of[suffixes] = groups.repeat(sizes)
        self._list_start[groups] = self._used + group_offsets[:-1]
        self._lists[self._used : self._used + len(suffixes)] = suffixes
        self._used += len(suffixes)


def _sort_into_lyndon_groups(groups: _SuffixGroups, bounds: np.ndarray) -> np.ndarray:
    """Refine the groups in descending order and return each suffix's previous smaller suffix.

    Unprocessed suffixes form a linked list. Group members that are adjacent in the list share a
    previous smaller suffix, which is the list entry before them.
    """
    positions = np.arange(bounds[-1])
    left = np.roll(positions, 1)
    right = np.roll(positions, -1)
    previous_smaller = positions
    cursors = bounds[1:]
    lower_bounds = bounds[:-1] + 1
    while (is_active := cursors > lower_bounds).any():
        cursors = groups.ending_at[cursors[is_active]]
        lower_bounds = lower_bounds[is_active]
        members = groups.members(cursors)
        predecessors = left[members]
        is_boundary = np.ones(len(members) + 1, bool)
        is_boundary[1:-1] = predecessors[1:] != members[:-1]
        run_bounds = is_boundary.nonzero()[0]
        parents = predecessors[run_bounds[:-1]]
        repeat_counts = run_bounds[1:] - run_bounds[:-1]
        previous_smaller[members] = parents.repeat(repeat_counts)
        right[parents] = successors = right[members[run_bounds[1:] - 1]]
        left[successors] = parents
        groups.lift(parents, repeat_counts)
    return previous_smaller


def _induce_suffix_order(
    group_ids: np.ndarray, previous_smaller: np.ndarray, bounds: np.ndarray
) -> np.ndarray:
    """Induce the final order: each entry inserts the suffixes whose Lyndon prefix it follows."""
    order = np.zeros(len(group_ids), np.int64)
    next_slot = np.arange(len(group_ids))
    is_pending = np.ones(len(group_ids), bool)
    slots, sentinels = bounds[:-1], bounds[1:] - 1
    order[slots], is_pending[sentinels] = sentinels, False
    suffixes = sentinels - 1
    while (is_active := slots < sentinels).any():
        slots = slots[is_active]
        sentinels = sentinels[is_active]
        suffixes = suffixes[is_active]
        is_new = is_pending[suffixes]
        new_suffixes = suffixes[is_new]
        target_groups = group_ids[new_suffixes]
        free_slots = next_slot[target_groups]
        order[free_slots], next_slot[target_groups], is_pending[new_suffixes] = (
            new_suffixes,
            free_slots + 1,
            False,
        )
        slots += ~is_new
        suffixes = np.where(is_new, previous_smaller[suffixes], order[slots] - 1)
    return order
