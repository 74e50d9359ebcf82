"""SuperMinHash signatures with numpy.

For every element the places of a signature are visited in a random order of
the element's own, and the k-th visit offers a rank between k and k + 1. Each
place keeps the least offer of all elements. The ranks of one element are thus
spread over all places, which makes the estimate of a Jaccard similarity vary
less than with independent minima; and once every place holds a rank below k,
the k-th and later visits can be left out.
"""

from __future__ import annotations

import numpy as np

from scrubline.llm.shingles import mix

GROUP = 1 << 16
"""Elements that are worked on together; bounds the table of their visiting orders."""
_RANK_BITS = np.uint64(48)


def signatures(sets: list[np.ndarray], places: int) -> np.ndarray:
    """One row of ``places`` ranks per set of 64-bit hashes; all ones for an empty set.

    Two sets agree at a place with a probability equal to their Jaccard similarity.
    """
    result = np.full((len(sets), places), np.iinfo(np.uint64).max)
    sizes = np.array([len(s) for s in sets], np.int64)
    ends = np.cumsum(sizes)
    start = 0
    while start < len(sets):
        stop = max(start + 1, int(np.searchsorted(ends, ends[start] - sizes[start] + GROUP)))
        _visit(result[start:stop], np.concatenate(sets[start:stop]), np.repeat(np.arange(stop - start), sizes[start:stop]))
        start = stop
    return result


def _visit(rows: np.ndarray, elements: np.ndarray, owner: np.ndarray) -> None:
    """Offer the ranks of ``elements`` to ``rows``; ``owner`` is each element's row."""
    places = rows.shape[1]
    order = np.zeros((0, places), np.uint8)
    for k in range(places):
        draw = mix(elements + np.uint64(k * 0xD1342543DE82EF95 % 2**64))
        swap = k + (draw % np.uint64(places - k)).astype(np.int64)
        rank = (np.uint64(k) << _RANK_BITS) | (mix(draw) >> np.uint64(16))
        each = np.arange(len(elements))
        place = order[each, swap].astype(np.int64) if k else swap
        np.minimum.at(rows.reshape(-1), owner * places + place, rank)
        # A row is done if all its ranks are below the next visit's.
        still = (rows.max(axis=1) >= np.uint64(k + 1) << _RANK_BITS)[owner]
        elements, owner, swap, place = elements[still], owner[still], swap[still], place[still]
        if not len(elements):
            return
        order = order[still] if k else np.tile(np.arange(places, dtype=np.uint8), (len(elements), 1))
        order[np.arange(len(elements)), swap] = order[:, k]
        order[:, k] = place
