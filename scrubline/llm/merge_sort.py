"""Merging sorted runs of strings without comparing known common prefixes again.

A run is front-coded: each string is given by the length of the prefix that it
shares with the one before it, and the rest. A tree of losers merges the runs.
Every contender knows how much it shares with the last string that was taken,
so two contenders are compared by these lengths first, and otherwise only from
there on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that are equal in their first ``known`` bytes."""
    low, high = known, min(len(a), len(b))
    if a[low:high] == b[low:high]:
        return high
    while high - low > 1:
        middle = (low + high) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle
    return low


def front_code(strings: Sequence[bytes]) -> tuple[list[int], list[bytes]]:
    """Shared prefix length and rest of each of the sorted ``strings``."""
    shared = [0, *(common_prefix(a, b) for a, b in zip(strings, strings[1:]))][: len(strings)]
    return shared, [s[n:] for s, n in zip(strings, shared)]


def merge_runs(runs: Sequence[tuple[Sequence[int], Sequence[bytes]]]) -> Iterator[tuple[int, int, bytes, int]]:
    """All strings of the front-coded ``runs`` in order: run, place in it, string, length shared with the one before.

    Equal strings come in the order of their runs.
    """
    size = 1
    while size < len(runs):
        size *= 2
    place, text = [-1] * size, [b""] * size
    shared = [-1] * size
    """Length shared with the last string taken; -1 for a run that has ended."""

    def advance(run: int) -> None:
        place[run] += 1
        if run < len(runs) and place[run] < len(runs[run][0]):
            shared[run] = n = int(runs[run][0][place[run]])
            text[run] = text[run][:n] + runs[run][1][place[run]]
        else:
            shared[run] = -1

    def winner(a: int, b: int) -> tuple[int, int]:
        """(winner, loser); the loser's shared length is from now on that with the winner."""
        if shared[a] != shared[b]:
            return (a, b) if shared[a] > shared[b] else (b, a)
        if shared[a] < 0:
            return a, b
        n = common_prefix(text[a], text[b], shared[a])
        x, y = text[a][n : n + 1], text[b][n : n + 1]
        if y < x or x == y and b < a:
            a, b = b, a
        shared[b] = n
        return a, b

    for run in range(size):
        advance(run)
    losers = [0] * size
    level = list(range(size))
    node = size
    while len(level) > 1:
        node //= 2
        played = [winner(a, b) for a, b in zip(level[::2], level[1::2])]
        losers[node : node + len(played)] = [b for _, b in played]
        level = [a for a, _ in played]
    best = level[0]
    while shared[best] >= 0:
        yield best, place[best], text[best], shared[best]
        advance(best)
        node = (best + size) // 2
        while node:
            best, losers[node] = winner(best, losers[node])
            node //= 2
