"""Suffix arrays by linear grouping.

Suffixes are first grouped by their longest Lyndon prefix.  Groups are processed
from the highest down: each member points to the nearest earlier suffix that is
still in a lower group, and the suffixes pointed to move up into new groups just
above their old ones, those with more pointers higher.  Then every group's order
is emitted in one pass from the lowest suffix up, following the same pointers;
nothing is renamed or sorted recursively.
"""

from collections import Counter, defaultdict


def suffix_array(text: bytes) -> list[int]:
    """Start positions of the suffixes of ``text`` in lexicographic order."""
    n = len(text)
    # A group is known by a number; it fills the places before ``end``.
    members: list[list[int]] = [[] for _ in range(256)]
    for at, byte in enumerate(text):
        members[byte].append(at)
    group = list(text)
    size = list(map(len, members))
    end, total = [], 0
    for count in size:
        total += count
        end.append(total)
    ending = {end[g]: g for g in range(256) if size[g]}

    # smaller[i] is the pointer of a processed suffix; jump[i] leads from it past
    # suffixes known to be processed too.
    smaller = [-1] * n
    jump = list(range(-1, n - 1))
    done = bytearray(n + 1)
    place = n
    while place:
        g = ending[place]
        place -= size[g]
        here = [at for at in members[g] if group[at] == g]
        for at in here:
            done[at] = 1
        pointed = []
        for at in here:
            before = jump[at]
            if done[before]:
                while done[before]:
                    before = jump[before]
                step = at
                while step != before:
                    jump[step], step = before, jump[step]
            smaller[at] = before
            if before >= 0:
                pointed.append(before)
        if len(pointed) == 1:
            moves = [((1, group[pointed[0]]), pointed)]
        else:
            found = defaultdict(list)
            for at, times in Counter(pointed).items():
                found[times, group[at]].append(at)
            moves = sorted(found.items(), reverse=True) if len(found) > 1 else found.items()
        for (_, old), moved in moves:
            count = len(moved)
            if count == size[old]:
                continue
            new = len(size)
            top = end[old]
            size.append(count)
            end.append(top)
            members.append(moved)
            ending[top] = new
            size[old] -= count
            end[old] = top - count
            ending[top - count] = old
            for at in moved:
                group[at] = new

    # The empty suffix comes first; a suffix follows its next smaller one.
    order = [-1] * n
    front = [end[g] - size[g] for g in range(len(size))]
    placed = bytearray(n + 1)
    placed[-1] = 1
    at = n - 1
    for turn in range(-1, n):
        if turn >= 0:
            at = order[turn] - 1
        while not placed[at]:
            placed[at] = 1
            g = group[at]
            order[front[g]] = at
            front[g] += 1
            at = smaller[at]
    return order
