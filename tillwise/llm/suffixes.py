"""Common extensions and order of byte suffixes by prefix hashes."""

from __future__ import annotations

import numpy as np

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 2**64)


def powers(base: int, n: int) -> np.ndarray:
    """``base ** 0 ... base ** (n - 1)`` modulo 2**64."""
    out = np.full(n, np.uint64(base))
    if n:
        out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


class PrefixHashes:
    """Hashes of all substrings of some bytes, each from two entries of one running polynomial."""

    def __init__(self, data: np.ndarray):
        values = (data.astype(np.uint64) + np.uint64(1)) * np.uint64(0xD6E8FEB86659FD93)
        self.data, self.back = data, powers(INVERSE, len(data) + 1)
        self.sums = np.r_[np.uint64(0), np.cumsum(values * powers(BASE, len(data)), dtype=np.uint64)]

    def of(self, start, length):
        """Hash of ``length`` bytes from each ``start``, wherever it lies."""
        mixed = (self.sums[start + length] - self.sums[start]) * self.back[start]
        return (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)

    def common(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """Length of the common extension of the suffixes at ``a`` and ``b``, up to ``most``, by binary search."""
        low, step = np.zeros(len(a), np.int64), 1 << most.bit_length() - 1
        while step:
            fits = low + step <= most
            longer = np.where(fits, low + step, low)
            low = np.where(fits & (self.of(a, longer) == self.of(b, longer)), longer, low)
            step >>= 1
        return low

    def before(self, a: np.ndarray, b: np.ndarray, most: int) -> np.ndarray:
        """-1, 0 or 1 as the ``most`` bytes at ``a`` sort before, equal to or after those at ``b``."""
        same = self.common(a, b, most)
        at = np.minimum(same, most - 1)
        return np.where(same == most, 0, np.sign(self.data[a + at].astype(np.int64) - self.data[b + at]))


def sort_suffixes(hashes: PrefixHashes, starts: np.ndarray, group: np.ndarray, most: int) -> np.ndarray:
    """Order of ``starts`` by group and then by the ``most`` bytes from there.

    A bottom-up mergesort runs in all groups at once: each suffix finds its place in the
    neighbouring run by binary search, and every comparison by prefix hashes.
    """
    order = np.argsort(group, kind="stable")
    sorted_group = group[order]
    first = np.flatnonzero(np.r_[True, np.diff(sorted_group) != 0]) if len(order) else np.zeros(0, np.int64)
    size = np.diff(np.r_[first, len(order)])
    base, total = np.repeat(first, size), np.repeat(size, size)
    place = np.arange(len(order)) - base
    width = 1
    while len(size) and width < size.max():
        run = place // width
        other = (run ^ 1) * width
        active = np.flatnonzero(other < total)
        low = (base + other)[active]
        begin, high = low.copy(), (base + np.minimum(other + width, total))[active]
        own, right = starts[order[active]], (run[active] & 1) == 1
        for _ in range(width.bit_length()):
            open_ = low < high
            middle = np.where(open_, (low + high) // 2, begin)
            sign = hashes.before(starts[order[middle]], own, most)
            after = (sign < 0) | (right & (sign == 0))
            low, high = np.where(open_ & after, middle + 1, low), np.where(open_ & ~after, middle, high)
        new = order.copy()
        to = base[active] + run[active] // 2 * 2 * width + (place[active] - run[active] * width) + low - begin
        new[to] = order[active]
        order, width = new, 2 * width
    return order


def equal_neighbours(hashes: PrefixHashes, starts: np.ndarray, order: np.ndarray, group: np.ndarray, most: int) -> np.ndarray:
    """Which starts have ``most`` bytes that another start of their group has too, confirmed byte by byte."""
    found = np.zeros(len(starts), bool)
    a, b = order[:-1], order[1:]
    alike = np.flatnonzero((group[a] == group[b]) & (hashes.of(starts[a], most) == hashes.of(starts[b], most)))
    windows = np.lib.stride_tricks.sliding_window_view(hashes.data, most) if len(hashes.data) >= most else None
    for k in range(0, len(alike), 1 << 14):
        part = alike[k : k + (1 << 14)]
        same = part[(windows[starts[a[part]]] == windows[starts[b[part]]]).all(axis=1)]
        found[a[same]] = found[b[same]] = True
    return found
