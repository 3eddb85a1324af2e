"""Suffix arrays by linear grouping.

Suffixes are first grouped by their longest Lyndon prefix.  Groups are taken
from the greatest down; every suffix of a group is appended to the nearest
earlier suffix of a smaller group (its previous smaller one), which moves that
suffix up within its own group.  A second pass then emits the order inside the
groups from the smallest suffix on, following the same pointers.  Each suffix
is appended once and emitted once; nothing is renamed or sorted again.
"""

from __future__ import annotations

from collections import defaultdict


def suffix_array(text: bytes | list[int]) -> list[int]:
    """Start positions of all suffixes in ascending order; a suffix comes after its own prefixes."""
    n = len(text)
    if n == 0:
        return []
    places = defaultdict(list)
    for i, symbol in enumerate(text):
        places[symbol].append(i)
    order: list[int] = []  # suffixes by group
    group, end = [0] * n, {}  # a group is named by its first place in order
    for symbol in sorted(places):
        start = len(order)
        order += places[symbol]
        end[start] = len(order)
        for i in places[symbol]:
            group[i] = start
    at = [0] * n
    for place, i in enumerate(order):
        at[i] = place
    smaller = [-1] * n

    high = n
    while high:
        low = group[order[high - 1]]
        if high - low == 1:
            i = order[low]
            j = i - 1
            while j >= 0 and group[j] >= low:
                j = smaller[j]
            smaller[i] = j
            moves = ((j,),) if j >= 0 else ()
        else:
            times: dict[int, int] = {}
            for i in sorted(order[low:high]):
                j = i - 1
                while j >= 0 and group[j] >= low:
                    j = smaller[j]
                smaller[i] = j
                if j >= 0:
                    times[j] = times.get(j, 0) + 1
            most = max(times.values(), default=0)
            if most <= 1:
                moves = (times,)
            else:  # more repeats of the prefix make a greater suffix
                by_times = defaultdict(list)
                for j, count in times.items():
                    by_times[count].append(j)
                moves = [by_times[count] for count in sorted(by_times, reverse=True)]
        for moved in moves:
            # The moved suffixes of each group go to its end and become a group of their own.
            tops: dict[int, int] = {}
            for j in moved:
                old = group[j]
                top = tops.get(old)
                if top is None:
                    top = end[old]
                top -= 1
                tops[old] = top
                other, place = order[top], at[j]
                order[place], at[other] = other, place
                order[top], at[j] = j, top
            for old, top in tops.items():
                if top != old:
                    last = end[old]
                    end[old], end[top] = top, last
                    for place in range(top, last):
                        group[order[place]] = top
        high = low

    # The empty suffix is the smallest; each suffix in turn places those that end where it starts.
    out, free = [-1] * n, group[:]
    next_free = {start: start for start in end}
    k, i = -1, n - 1
    while True:
        while i >= 0 and free[i] >= 0:
            start = group[i]
            out[next_free[start]] = i
            next_free[start] += 1
            free[i] = -1
            i = smaller[i]
        k += 1
        if k == n:
            return out
        i = out[k] - 1
