"""Suffix array by prefix doubling on whole arrays."""

from __future__ import annotations

import numpy as np

# Bytes that the first sort compares: nine bits each, so that the end of the text sorts before any byte.
FIRST = 7


def suffix_array(text: bytes) -> list[int]:
    """Start positions of all suffixes of ``text`` in ascending order.

    Suffixes are sorted by their first bytes.  Each further round doubles the
    compared length: the rank of a suffix is followed by that of the suffix
    which begins where the compared part ends.  Only suffixes that still share
    a rank are sorted again.
    """
    n = len(text)
    symbols = np.zeros(n + FIRST, np.int64)
    symbols[:n] = np.frombuffer(text, np.uint8)
    symbols[:n] += 1
    key = np.zeros(n, np.int64)
    for i in range(FIRST):
        key = key << 9 | symbols[i : i + n]
    order = np.argsort(key)
    # Ranks beyond the end are 0; the rank of a suffix is one more than the place where its group begins.
    rank = np.zeros(n + 1, np.int64)
    places, tied, key, length = np.arange(n), order, key[order], FIRST
    while len(places):
        new = np.ones(len(places) + 1, bool)
        new[1:-1] = key[1:] != key[:-1]
        rank[tied] = np.maximum.accumulate(np.where(new[:-1], places, 0)) + 1
        open_ = ~(new[:-1] & new[1:])
        places, tied = places[open_], tied[open_]
        key = rank[tied] * (n + 1) + rank[np.minimum(tied + length, n)]
        by_key = np.argsort(key)
        key, tied = key[by_key], tied[by_key]
        order[places] = tied
        length *= 2
    return order.tolist()
