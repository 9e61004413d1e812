"""Suffix arrays by grouping suffixes under their Lyndon prefixes, in linear time.

The longest Lyndon prefix of a suffix reaches to the next smaller suffix. Groups of suffixes with
equal prefixes so far are processed from the greatest down. Every member points to its nearest
earlier suffix of a lower group, whose prefix grows by the member's; suffixes whose prefixes grew
alike leave their group for a new one right above it. In the end the groups stand in the order of
their Lyndon prefixes, and one pass from the smallest suffix up places every member: the suffix
after its prefix has been placed before. No names are given anew and nothing recurses.
"""

from __future__ import annotations

import numpy as np


def lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Per suffix the start of its final group in the suffix array, and its previous-smaller pointer."""
    n = len(symbols)
    by_symbol = np.argsort(symbols, kind="stable")
    ranked = symbols[by_symbol]
    new = np.ones(n, dtype=bool)
    new[1:] = ranked[1:] != ranked[:-1]
    starts = np.flatnonzero(new)
    first = np.empty(n, dtype=np.int64)
    first[by_symbol] = starts[np.cumsum(new) - 1]
    place = np.empty(n, dtype=np.int64)
    place[by_symbol] = np.arange(n)
    sizes = np.zeros(n + 1, dtype=np.int64)
    sizes[starts] = np.diff(np.append(starts, n))
    members, group, where, size = by_symbol.tolist(), first.tolist(), place.tolist(), sizes.tolist()
    previous = [-1] * n

    end = n
    while end > 0:
        start = group[members[end - 1]]
        if end - start == 1:
            i = members[start]
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = previous[p]
            previous[i] = p
            if p >= 0:
                old = group[p]
                size[old] -= 1
                last, at = old + size[old], where[p]
                other = members[last]
                members[at], members[last], where[other], where[p] = other, p, at, last
                size[last] = 1
                group[p] = last
            end = start
            continue
        grown: dict[int, int] = {}
        for i in sorted(members[start:end]):
            p = i - 1
            while p >= 0 and group[p] >= start:
                p = previous[p]
            previous[i] = p
            if p >= 0:
                grown[p] = grown.get(p, 0) + 1
        by_times: dict[int, list[int]] = {}
        for p, times in grown.items():
            by_times.setdefault(times, []).append(p)
        for times in sorted(by_times, reverse=True):
            left: dict[int, list[int]] = {}
            for p in by_times[times]:
                old = group[p]
                size[old] -= 1
                last, at = old + size[old], where[p]
                other = members[last]
                members[at], members[last], where[other], where[p] = other, p, at, last
                left.setdefault(old, []).append(p)
            for old, moved in left.items():
                above = old + size[old]
                size[above] = len(moved)
                for p in moved:
                    group[p] = above
        end = start
    return group, previous


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """The order of all suffixes. The last symbol must be smaller than every other one."""
    n = len(symbols)
    if n < 2:
        return np.arange(n)
    group, previous = lyndon_groups(symbols)
    order = [0] * n
    slot = list(range(n))
    placed = bytearray(n)
    order[0], placed[n - 1] = n - 1, 1
    for rank in range(n):
        i = order[rank] - 1
        while i >= 0 and not placed[i]:
            placed[i] = 1
            start = group[i]
            order[slot[start]] = i
            slot[start] += 1
            i = previous[i]
    return np.array(order)
