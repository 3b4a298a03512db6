"""Suffix order in linear time by grouping on Lyndon prefixes.

The suffixes start out grouped by their first symbol. Groups are taken from the
greatest down. Each of their suffixes points to the nearest one before it in a
smaller group; what is pointed to has a longer Lyndon prefix than the rest of its
group and moves to a new group just above. In the end a group holds the suffixes
with one longest Lyndon prefix, and one pass from the least suffix up puts every
group in order along the same pointers. Nothing is renamed and nothing recurses.
"""

from __future__ import annotations

import numpy as np


def lyndon_groups(symbols: np.ndarray) -> tuple[list[int], list[int]]:
    """Per suffix: the first place of its group in the order, and the nearest suffix before it in a smaller group (or -1)."""
    order = np.argsort(symbols, kind="stable")
    firsts = np.flatnonzero(np.diff(symbols[order], prepend=-1))
    lasts = np.append(firsts[1:], len(symbols)) - 1
    places = np.empty(len(symbols), np.int64)
    places[order] = np.repeat(firsts, lasts - firsts + 1)
    group, smaller = places.tolist(), [-1] * len(symbols)
    last_of, first_of = dict(zip(firsts.tolist(), lasts.tolist(), strict=True)), dict(zip(lasts.tolist(), firsts.tolist(), strict=True))
    members = {int(part[0]): rows.tolist() for part, rows in zip(np.split(places[order], firsts[1:]), np.split(order, firsts[1:]), strict=True)}

    last = len(symbols) - 1
    while last > 0:
        own = first_of[last]
        pointers: dict[int, int] = {}
        for i in members.pop(own):
            if group[i] != own:
                continue
            j = i - 1
            while j >= 0 and group[j] >= own:
                j = smaller[j]
            smaller[i] = j
            if j >= 0:
                pointers[j] = pointers.get(j, 0) + 1
        moves: dict[tuple[int, int], list[int]] = {}
        for j, count in pointers.items():
            if last_of[group[j]] != group[j]:
                moves.setdefault((count, group[j]), []).append(j)
        # The more pointers, the greater: those suffixes take the top of their group first.
        for count, old in sorted(moves, reverse=True):
            moved = moves[count, old]
            top = last_of[old]
            new = top - len(moved) + 1
            members[new] = moved
            if new != old:
                for j in moved:
                    group[j] = new
                last_of[new], first_of[top] = top, new
                last_of[old], first_of[new - 1] = new - 1, old
        last = own - 1
    return group, smaller


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Starts of all suffixes in ascending order.

    Symbols are integers from 0 on; the last one must be 0 and the only 0.
    """
    group, smaller = lyndon_groups(symbols)
    free, ordered, placed = list(range(len(group))), [-1] * len(group), [False] * len(group)
    ordered[0], placed[-1] = len(group) - 1, True
    for place in range(len(group)):
        j = ordered[place] - 1
        while j >= 0 and not placed[j]:
            ordered[free[group[j]]] = j
            free[group[j]] += 1
            placed[j] = True
            j = smaller[j]
    return np.array(ordered, np.int64)
