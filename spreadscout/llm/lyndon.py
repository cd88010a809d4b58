"""Linear-time, non-recursive suffix array construction by grouping suffixes by Lyndon prefix.

Implements Baier, "Linear-time Suffix Sorting" (CPM 2016). Suffixes are initially grouped by their
first byte. Phase 1 processes the groups in descending order: each member gets a pointer to its
previous smaller suffix, and the pointer targets move to new groups directly above their old ones.
Afterwards, each group holds the suffixes with the same longest Lyndon prefix. Phase 2 follows the
same pointers in one ascending pass to emit every group in sorted order.

Both phases are sequential within a string, so strings are sorted in batches and each step is
vectorized across the batch.
"""

import numpy as np

from spreadscout.llm import arrays


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the suffix arrays of the concatenated byte strings in `data`, as indices into it."""
    lengths = lengths[lengths > 0]
    string_ids = arrays.parent_indices(lengths)
    # Each string is delimited by two sentinels, which sort before all of its bytes.
    sentinels = arrays.lengths_to_offsets(lengths + 1)
    symbols = np.empty(sentinels[-1] + 1, dtype=np.int64)
    symbols[sentinels] = np.arange(len(sentinels)) * 257
    symbols[np.arange(len(data)) + string_ids + 1] = string_ids * 257 + data + 1
    groups = _SuffixGroups(symbols)
    prev_smaller = _group_by_lyndon_prefix(groups, sentinels)
    suffixes = _induce_suffix_order(groups.start_of, prev_smaller, sentinels)
    return np.delete(suffixes, sentinels) - string_ids - 1


class _SuffixGroups:
    """Ordered groups of suffixes. Each is a range of `suffixes`, identified by its start index."""

    def __init__(self, symbols: np.ndarray) -> None:
        size = len(symbols)
        self.suffixes = np.sort(symbols << 32 | np.arange(size)) & 0xFFFFFFFF
        starts, lengths = arrays.find_runs(symbols[self.suffixes])
        self.place_of, self.start_of, self.length_at = np.zeros(
            (3, size), dtype=np.int64
        )
        self.place_of[self.suffixes] = np.arange(size)
        self.start_of[self.suffixes] = np.repeat(starts, lengths)
        self.length_at[starts] = lengths

    def promote(self, selected: np.ndarray, ranks: np.ndarray) -> None:
        """Move `selected` suffixes into new groups directly above their old ones, ordered by rank."""
        keys = self.start_of[selected] << 32 | ranks
        order = np.argsort(keys, kind="stable")
        selected, keys = selected[order], keys[order]
        run_starts, counts = arrays.find_runs(keys >> 32)
        old_groups = keys[run_starts] >> 32
        self.length_at[old_groups] -= counts
        tail_starts = old_groups + self.length_at[old_groups]
        targets = arrays.concat_ranges(tail_starts, counts)
        boundaries = np.repeat(tail_starts, counts)
        run_starts, counts = arrays.find_runs(keys)
        self.start_of[selected] = np.repeat(targets[run_starts], counts)
        self.length_at[targets[run_starts]] = counts
        # Swap unselected suffixes from each old group's tail into the vacated positions.
        positions = self.place_of[selected]
        occupants = self.suffixes[targets]
        vacated = positions[positions < boundaries]
        displaced = occupants[self.start_of[occupants] < boundaries]
        self.suffixes[vacated], self.place_of[displaced] = displaced, vacated
        self.suffixes[targets], self.place_of[selected] = selected, targets


def _group_by_lyndon_prefix(groups: _SuffixGroups, sentinels: np.ndarray) -> np.ndarray:
    """Refine the groups in descending order and return each suffix's previous smaller suffix.

    Unprocessed suffixes form a doubly linked list in text order. Consecutive list nodes in the
    current group share one pointer, and the length of that run is the rank of the pointer target.
    """
    size = len(groups.suffixes)
    prev_ptr = np.arange(size) - 1
    next_ptr = np.arange(size) + 1
    is_sentinel = np.zeros(size, dtype=bool)
    is_sentinel[sentinels] = True
    lows, highs = sentinels[:-1] + 1, sentinels[1:]
    while len(highs):
        starts = groups.start_of[groups.suffixes[highs - 1]]
        members = groups.suffixes[arrays.concat_ranges(starts, highs - starts)]
        group_ids = np.repeat(starts, highs - starts)
        is_run_start = groups.start_of[prev_ptr[members]] != group_ids
        members = members[is_run_start]
        group_ids = group_ids[is_run_start]
        prev_smaller = prev_ptr[members]
        successors = next_ptr[members]
        counts = np.ones_like(members)
        active = np.flatnonzero(groups.start_of[successors] == group_ids)
        while len(active):
            prev_ptr[successors[active]] = prev_smaller[active]
            successors[active] = next_ptr[successors[active]]
            counts[active] += 1
            active = active[groups.start_of[successors[active]] == group_ids[active]]
        next_ptr[prev_smaller], prev_ptr[successors] = successors, prev_smaller
        non_sentinel = ~is_sentinel[prev_smaller]
        groups.promote(prev_smaller[non_sentinel], counts[non_sentinel])
        unfinished = starts > lows
        lows, highs = lows[unfinished], starts[unfinished]
    return prev_ptr


def _induce_suffix_order(
    group_starts: np.ndarray, prev_smaller: np.ndarray, sentinels: np.ndarray
) -> np.ndarray:
    """Fill each group from its head, ordered by the suffixes that follow the Lyndon prefixes.

    To find the prefixes that end where a suffix begins, follow `prev_smaller` from the preceding
    position. Each string starts at its trailing sentinel and then visits suffixes in sorted order.
    """
    suffixes = np.zeros_like(group_starts)
    heads = np.arange(len(group_starts))
    emitted = np.zeros(len(group_starts), dtype=bool)
    emitted[sentinels] = True
    cursors, candidates, last_positions = (
        sentinels[:-1].copy(),
        sentinels[1:] - 1,
        sentinels[1:] - 1,
    )
    while len(cursors):
        pending = np.flatnonzero(~emitted[candidates])
        induced = candidates[pending]
        group_ids = group_starts[induced]
        positions = heads[group_ids]
        suffixes[positions], heads[group_ids], emitted[induced] = (
            induced,
            positions + 1,
            True,
        )
        candidates[pending] = prev_smaller[induced]
        advancing = np.flatnonzero(emitted[candidates])
        cursors[advancing] += 1
        candidates[advancing] = suffixes[cursors[advancing]] - 1
        unfinished = cursors < last_positions
        if not unfinished.all():
            cursors, candidates, last_positions = (
                arr[unfinished] for arr in (cursors, candidates, last_positions)
            )
    return suffixes
