"""Canonical length-limited Huffman codes for token ids, and blocks of coded ids."""

from __future__ import annotations

import numpy as np

#: Longest code in bits; the decoding table has an entry for each value of so many bits.
LONGEST = 18
#: Tokens between two bit-offset checkpoints of a block.
STRIDE = 256


def code_lengths(counts: np.ndarray, longest: int = LONGEST) -> np.ndarray:
    """Code length of each id by the package-merge method; 0 for ids that never occur."""
    lengths = np.zeros(len(counts), np.int64)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << longest:
        raise ValueError(f"{len(used)} ids need codes of more than {longest} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.int64)
    packages, is_leaf = np.zeros(0, np.int64), []
    for _ in range(longest):
        both = np.concatenate([leaves, packages])
        order = np.argsort(both, kind="stable")
        is_leaf.append(order < len(leaves))
        both = both[order]
        packages = both[: len(both) // 2 * 2].reshape(-1, 2).sum(axis=1)
    take = 2 * len(leaves) - 2
    for flags in reversed(is_leaf):
        leaf = int(flags[:take].sum())
        lengths[used[:leaf]] += 1
        take = 2 * (take - leaf)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """Codes in order of length and id; shorter codes come first and no code starts another."""
    used = np.flatnonzero(lengths)
    used = used[np.lexsort((used, lengths[used]))]
    codes = np.zeros(len(lengths), np.uint64)
    if len(used):
        space = np.uint64(1) << (np.uint64(32) - lengths[used].astype(np.uint64))
        codes[used] = np.r_[np.uint64(0), np.cumsum(space)[:-1]] >> (np.uint64(32) - lengths[used].astype(np.uint64))
    return codes


class BlockCoder:
    """Codes and decodes blocks of ids with one set of code lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = np.asarray(lengths, np.int64)
        self.codes = canonical_codes(self.lengths)
        self.width = max(1, int(self.lengths.max(initial=0)))

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The coded bits and the bit offset of every ``STRIDE``-th id."""
        if not len(ids):
            return b"", np.zeros(0, np.int64)
        size = self.lengths[ids]
        ends = np.cumsum(size)
        begins = ends - size
        word, shift = begins >> 5, (64 - size - (begins & 31)).astype(np.uint64)
        placed = self.codes[ids] << shift
        firsts = np.flatnonzero(np.r_[True, np.diff(word) != 0])
        filled = np.zeros(int(word[-1]) + 2, np.uint64)
        filled[word[firsts]] |= np.bitwise_or.reduceat(placed >> np.uint64(32), firsts)
        filled[word[firsts] + 1] |= np.bitwise_or.reduceat(placed & np.uint64(0xFFFFFFFF), firsts)
        return filled.astype(">u4").tobytes()[: -(-int(ends[-1]) // 8)], begins[::STRIDE]

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """Id and code length for every value of the next ``width`` bits."""
        used = np.flatnonzero(self.lengths)
        used = used[np.lexsort((used, self.lengths[used]))]
        spans = 1 << (self.width - self.lengths[used])
        return np.resize(np.repeat(used, spans), 1 << self.width), np.resize(np.repeat(self.lengths[used], spans), 1 << self.width)

    def decode(self, coded: bytes, checkpoints: np.ndarray, count: int, table: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        """The ids of a block; all stretches between checkpoints advance together, one id a step."""
        ids, lengths = table
        raw = np.frombuffer(coded + bytes(16), np.uint8)
        at = np.array(checkpoints, np.int64)
        out = np.zeros((STRIDE, len(at)), "<u4")
        last, down = 8 * len(coded), 32 - self.width
        view = np.ndarray((len(raw) - 7,), ">u8", raw, 0, (1,))
        for step in range(min(STRIDE, count)):
            ahead = view[at >> 3].astype(np.uint64) << (at & 7).astype(np.uint64)
            entry = (ahead >> np.uint64(32 + down)).astype(np.int64)
            out[step] = ids[entry]
            at = np.minimum(at + lengths[entry], last)
        return out.T.reshape(-1)[:count]
