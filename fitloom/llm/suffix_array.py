"""Non-recursive suffix sorting by Lyndon grouping (Baier, "Linear-time Suffix Sorting", 2016).

Suffixes are initially grouped by their first symbol. The first phase visits the groups in
descending order and appends each group's prefix to that of its members' previous smaller suffixes,
which splits lower groups. Afterwards, the suffixes in a group share the same longest Lyndon prefix.
The second phase visits the groups in ascending order and sorts each by the suffixes that follow
that prefix, which have already been ranked.

The groups of a single text must be processed sequentially, but texts are independent. Sorting is
therefore vectorised across texts: each step handles the next group of every text in a few array
operations.
"""

from typing import NamedTuple

import numpy as np

from fitloom.llm.arrays import run_start_mask, concat_ranges, find_runs


class _GroupVisit(NamedTuple):
    """One group per text. Each member is its group's prefix repeated ``repeats`` times, then the suffix at ``rest``."""

    groups: np.ndarray
    members: np.ndarray
    repeats: np.ndarray
    rest: np.ndarray


def build_suffix_arrays(data: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated suffix arrays of the byte strings packed in ``data``, as offsets into ``data``."""
    # Delimit the texts with a sentinel that sorts before every byte.
    sentinels = np.concatenate([[0], (lengths + 1).cumsum()])
    is_byte = np.ones(sentinels[-1] + 1, bool)
    is_byte[sentinels] = False
    symbols = np.zeros(len(is_byte), np.uint16)
    symbols[is_byte] = data.astype(np.uint16) + 1
    text_ids = (~is_byte).cumsum()

    by_symbol = np.lexsort((symbols, text_ids.astype(np.min_scalar_type(text_ids[-1]))))
    grouping = _SuffixGroups(
        by_symbol, run_start_mask(text_ids[by_symbol], symbols[by_symbol])
    )
    visits = _group_by_lyndon_prefix(grouping, sentinels)

    rank = np.full(len(symbols), -1)
    for groups, members, repeats, tail_starts in reversed(visits):
        sizes = grouping.size[groups]
        if len(members) > len(groups):
            members = members[
                np.lexsort(
                    (repeats * len(rank) + rank[tail_starts], groups.repeat(sizes))
                )
            ]
        rank[members] = concat_ranges(groups, sizes)

    suffix_array = np.empty(len(data), np.int64)
    suffix_array[(rank - text_ids)[is_byte]] = np.arange(len(data))
    return suffix_array


class _SuffixGroups:
    """Groups of suffixes. Each covers a contiguous range of the suffix array and is identified by its start index.

    A group's member list is written once, in text order, on creation. Members that later move to
    another group are filtered out on read.
    """

    def __init__(self, suffixes: np.ndarray, is_group_start: np.ndarray):
        count = len(suffixes)
        (
            self.group_of,
            self.size,
            self.ending_at,
            self._list_start,
            self._list_length,
        ) = np.zeros((5, count), np.int64)
        self._lists = np.empty(2 * count, np.int64)
        self._listed = 0
        self._make(suffixes, np.arange(count), is_group_start)

    def members(self, groups: np.ndarray) -> np.ndarray:
        lengths = self._list_length[groups]
        candidates = self._lists[concat_ranges(self._list_start[groups], lengths)]
        return candidates[self.group_of[candidates] == groups.repeat(lengths)]

    def promote(self, suffixes: np.ndarray, repeat_counts: np.ndarray) -> None:
        """Split the suffixes into new groups at the end of their current groups, ordered by repeat count."""
        order = (self.group_of[suffixes] * len(self.size) + repeat_counts).argsort(
            kind="stable"
        )
        suffixes = suffixes[order]
        repeat_counts = repeat_counts[order]
        old_groups = self.group_of[suffixes]
        run_starts, moved_counts = find_runs(run_start_mask(old_groups))
        split_groups = old_groups[run_starts]
        remaining = self.size[split_groups] - moved_counts
        self.size[split_groups] = remaining
        self.ending_at[(split_groups + remaining - 1)[remaining > 0]] = split_groups[
            remaining > 0
        ]
        self._make(
            suffixes,
            concat_ranges(split_groups + remaining, moved_counts),
            run_start_mask(old_groups, repeat_counts),
        )

    def _make(
        self, suffixes: np.ndarray, slots: np.ndarray, is_group_start: np.ndarray
    ) -> None:
        run_starts, sizes = find_runs(is_group_start)
        groups = slots[run_starts]
        self.group_of[suffixes] = groups.repeat(sizes)
        self.size[groups] = self._list_length[groups] = sizes
        self.ending_at[groups + sizes - 1] = groups
        self._list_start[groups] = self._listed + run_starts
        self._lists[self._listed : self._listed + len(suffixes)] = suffixes
        self._listed += len(suffixes)


def _group_by_lyndon_prefix(
    grouping: _SuffixGroups, sentinels: np.ndarray
) -> list[_GroupVisit]:
    """Group suffixes by longest Lyndon prefix, visiting each text's groups in descending order.

    Unvisited suffixes form a linked list in text order. All higher groups have already been
    unlinked, so the node before a chain of adjacent members is their previous smaller suffix.
    """
    prev_node = np.arange(-1, sentinels[-1])
    next_node = np.arange(1, sentinels[-1] + 2)
    low, high = sentinels[:-1], sentinels[1:] - 1
    visits = []
    while (is_active := high > low).any():
        low = low[is_active]
        groups = grouping.ending_at[high[is_active]]
        members = grouping.members(groups)
        is_chain_start = np.ones(len(members), bool)
        is_chain_start[1:] = prev_node[members[1:]] != members[:-1]
        chain_starts, lengths = find_runs(is_chain_start)
        prev_smaller = prev_node[members[chain_starts]]
        tail_starts = next_node[members[chain_starts + lengths - 1]]
        next_node[prev_smaller], prev_node[tail_starts] = tail_starts, prev_smaller

        grouping.promote(prev_smaller, lengths)
        visits.append(
            _GroupVisit(
                groups,
                members,
                -concat_ranges(-lengths, lengths),
                tail_starts.repeat(lengths),
            )
        )
        high = groups - 1
    return visits
