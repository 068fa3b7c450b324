"""Non-recursive suffix sorting by Lyndon grouping (Baier, "Linear-time Suffix Sorting", CPM 2016)."""

import numpy as np


def suffix_array(symbols: np.ndarray) -> list[int]:
    """Return the start positions of all suffixes in lexicographic order. `symbols` must be non-negative integers."""
    group, prev_smaller = _lyndon_groups(symbols)
    # Suffixes with the same Lyndon prefix are ordered by the remainder, which is a smaller suffix.
    # Each sorted suffix therefore induces the rank of every suffix whose prefix ends just before it.
    count = len(symbols)
    order, next_slot = [0] * count, list(range(count))
    for rank in range(-1, count):
        position = (order[rank] if rank >= 0 else count) - 1
        while (group_start := group[position]) >= 0:
            order[next_slot[group_start]] = position
            next_slot[group_start] += 1
            group[position] = -1
            position = prev_smaller[position]
    return order


def _lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Group suffixes by their longest Lyndon prefix. Each group is identified by its first rank.

    Return each suffix's group, with a trailing -1 sentinel for the position before the text, and the position of
    its previous smaller suffix.
    """
    sizes = np.bincount(symbols)
    stops = np.cumsum(sizes)
    group = [*(stops - sizes)[symbols].tolist(), -1]
    stop_by_start = dict(
        zip((stops - sizes)[sizes > 0].tolist(), stops[sizes > 0].tolist())
    )
    start_by_stop = {stop: start for start, stop in stop_by_start.items()}
    sorted_positions = np.argsort(symbols, kind="stable").tolist()
    # Members are stored in text order and are not removed when reassigned to a new group.
    members = {
        start: sorted_positions[start:stop] for start, stop in stop_by_start.items()
    }
    prev_smaller = [-1] * len(symbols)

    current_group = len(symbols)
    while current_group:
        current_group = start_by_stop[current_group]
        pointer_counts = {}
        for position in members.pop(current_group):
            if group[position] == current_group:
                candidate = position - 1
                while group[candidate] >= current_group:
                    candidate = prev_smaller[candidate]
                prev_smaller[position] = candidate
                pointer_counts[candidate] = pointer_counts.get(candidate, 0) + 1
        pointer_counts.pop(-1, None)
        # Each pointer appends this group's prefix to its target's prefix, so targets with more pointers sort higher.
        subgroups = {}
        for position, count in pointer_counts.items():
            subgroups.setdefault((count, group[position]), []).append(position)
        for count, old_group in sorted(subgroups, reverse=True):
            subgroup, stop = subgroups[count, old_group], stop_by_start[old_group]
            if (new_group := stop - len(subgroup)) > old_group:
                stop_by_start[old_group], stop_by_start[new_group] = new_group, stop
                start_by_stop[new_group], start_by_stop[stop] = old_group, new_group
                members[new_group] = subgroup
                for position in subgroup:
                    group[position] = new_group
    return group, prev_smaller


def lcp_array(symbols: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Return each sorted suffix's longest common prefix length with its predecessor (Kasai et al., CPM 2001)."""
    count = len(order)
    predecessors = np.full(count, count)
    predecessors[order[1:]] = order[:-1]
    text = [*symbols.tolist(), -1]
    lengths = []
    lcp = 0
    for position, predecessor in enumerate(predecessors.tolist()):
        lcp = lcp - 1 if lcp and predecessor < count else 0
        while text[position + lcp] == text[predecessor + lcp]:
            lcp += 1
        lengths.append(lcp)
    return np.array(lengths, np.int64)[order]
