"""Canonical length-limited Huffman codes for integer ids, written and read with numpy."""

from __future__ import annotations

import numpy as np

from tillwise.functions.shipping import ship_with_job

# Longest code in bits; the decoding table has two to this power entries.
MAX_BITS = 18
# Ids between two checkpoints; all stretches of a block are decoded side by side.
STRETCH = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Bits of each id's code, of at most ``max_bits``, that give the shortest total for these
    positive counts (package-merge).

    Each round pairs what the round before left and merges the pairs with the single ids. Of
    the last round the cheapest 2n - 2 entries are taken; a pair among them takes two entries
    of the round before. An id's code has one bit for each round in which it is taken."""
    n = len(counts)
    if n < 2:
        return np.ones(n, np.uint8)
    if n > 1 << max_bits:
        raise ValueError(f"{n} ids do not fit codes of {max_bits} bits")
    order = np.argsort(counts, kind="stable")
    single = counts[order].astype(np.float64)
    entries, is_single = single, []
    for _ in range(max_bits):
        merged_from = np.concatenate((np.ones(n, bool), np.zeros(len(entries) // 2, bool)))
        if not is_single:
            is_single.append(np.ones(n, bool))
            continue
        pairs = entries[:len(entries) // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate((single, pairs))
        by_cost = np.argsort(merged, kind="stable")
        entries = merged[by_cost]
        is_single.append(merged_from[by_cost])
    lengths, taken = np.zeros(n, np.uint8), 2 * n - 2
    for kinds in reversed(is_single):
        singles = int(np.count_nonzero(kinds[:taken]))
        lengths[order[:singles]] += 1
        taken = 2 * (taken - singles)
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The codes that follow from their lengths: counted up by length, then by place."""
    order = np.argsort(lengths, kind="stable")
    shifts = int(lengths.max(initial=1)) - lengths[order].astype(np.int64)
    firsts = np.concatenate(([0], np.cumsum(1 << shifts)[:-1])) if len(order) else shifts
    codes = np.zeros(len(lengths), np.uint32)
    codes[order] = firsts >> shifts
    return codes


class Codebook:
    """Codes for the ids in ``ids``, whose code lengths are ``lengths``."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray):
        self.ids, self.lengths = ids.astype(np.uint32), lengths.astype(np.uint8)
        size = int(self.ids.max(initial=0)) + 1
        codes = canonical_codes(self.lengths)
        self.code_of, self.length_of = np.zeros(size, np.uint64), np.zeros(size, np.int64)
        self.code_of[self.ids], self.length_of[self.ids] = codes, self.lengths
        self.bits = int(self.lengths.max(initial=1))
        order = np.argsort(self.lengths, kind="stable")
        fill = 1 << (self.bits - self.lengths[order].astype(np.int64))
        self.table_id = np.repeat(self.ids[order], fill)
        self.table_length = np.repeat(self.lengths[order].astype(np.int64), fill)

    def encode(self, ids: np.ndarray) -> tuple[bytes, bytes]:
        """The codes of ``ids`` in a row, and the bit at which each stretch of them starts."""
        lengths = self.length_of[ids]
        ends = np.cumsum(lengths)
        starts = ends - lengths
        word = starts >> 5
        shifted = self.code_of[ids] << (64 - (starts & 31) - lengths).astype(np.uint64)
        n_words = (int(ends[-1]) >> 5) + 3 if len(ids) else 0
        # Codes do not overlap, so that sums of their shares of a 32-bit word are exact.
        packed = (np.bincount(word, (shifted >> np.uint64(32)).astype(np.float64), n_words)
                  + np.bincount(word + 1, (shifted & np.uint64(0xFFFFFFFF)).astype(np.float64), n_words))
        return packed.astype(">u4").tobytes(), starts[::STRETCH].astype("<i8").tobytes()

    def decode(self, payload: bytes, checkpoints: bytes, n: int) -> np.ndarray:
        """The ``n`` ids of a block. Each step looks up the next id of every stretch."""
        words = np.frombuffer(payload, ">u4").astype(np.uint64)
        at = np.frombuffer(checkpoints, "<i8").copy()
        out = np.zeros((len(at), STRETCH), np.uint32)
        for step in range(min(STRETCH, n)):
            if step == n - (len(at) - 1) * STRETCH:  # the last stretch is shorter
                at = at[:-1]
            word = at >> 5
            window = (words[word] << np.uint64(32)) | words[word + 1]
            entry = (window << (at & 31).astype(np.uint64)) >> np.uint64(64 - self.bits)
            out[:len(at), step] = self.table_id[entry]
            at = at + self.table_length[entry]
        return out.reshape(-1)[:n]


ship_with_job(__name__)
