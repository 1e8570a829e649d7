"""Order of all windows in many short strings by merging Burrows-Wheeler transforms of shards.

The strings of a shard stand one after the other in a ring, without marks between them: a
window that runs into the next string is left out in the end."""

from __future__ import annotations

from itertools import accumulate

import numpy as np

from tillwise.functions.shipping import ship_with_job

SHARD_BYTES = 1 << 17
MOST_SHARDS = 256
# Bytes of the words that a round of the merge deals suffixes by.
WORD = 8


def words(texts: list[np.ndarray], width: int) -> list[np.ndarray]:
    """For each place in rings of bytes, the number of the word of ``width`` (at most 8) bytes that
    starts there. All words of all rings are numbered through in their order."""
    spelled = []
    for text in texts:
        word = text.astype(np.uint64)
        for reach in range(1, width):
            word = word << np.uint64(8) | np.roll(text, -reach)
        spelled.append(word)
    _, number = np.unique(np.concatenate(spelled), return_inverse=True)
    return np.split(number, np.cumsum([len(t) for t in texts])[:-1])


def sorted_suffixes(word: np.ndarray, length: int) -> np.ndarray:
    """The places of a ring, ordered by the ``length`` bytes or more behind each. ``word`` has the
    numbers of the words of ``WORD`` bytes that start there."""
    rank, reach = word, WORD
    while True:
        key = rank * (int(rank.max()) + 1) + np.roll(rank, -reach)
        reach *= 2
        order = np.argsort(key)
        if reach >= length:
            return order
        ranked = key[order]
        rank = np.zeros(len(word), np.int64)
        rank[order[1:]] = np.cumsum(ranked[1:] != ranked[:-1])


def equal_prefixes(texts: list[np.ndarray], length: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge the suffixes of all shards as far as their first ``length`` bytes order them.

    Returns for each suffix in merged order its place in the texts, counted through, and the
    number of its block: the suffixes whose first ``length`` bytes are the same.

    The merge never compares suffixes. It holds an interleaving of the shards, at first one
    after the other. Each round deals the suffixes into buckets by the words before them, in
    the order of the interleaving: that is the order by so many more bytes. A block splits in
    the round in which its common prefix ends."""
    word = words(texts, WORD)
    orders = [sorted_suffixes(w, length) for w in word]
    # The interleaving names the shard of each suffix; within a shard the order never changes.
    source = np.repeat(np.arange(len(texts), dtype=np.uint8), list(map(len, texts)))
    block = np.zeros(len(source), np.int32)
    new = np.zeros(len(source), bool)
    # Words and a rank in the interleaving are sorted together as one number of 63 bits.
    rank = np.arange(len(source))
    rank_bits = len(source).bit_length()
    at_once = 2 if 3 * rank_bits <= 63 else 1

    def before(word, width, count):
        """The transforms of all shards: the last ``count`` words before each suffix in order."""
        found = [np.roll(w, width)[o] for w, o in zip(word, orders, strict=True)]
        if count == 2:
            found = [np.roll(w, 2 * width)[o] << rank_bits | f for w, o, f in zip(word, orders, found, strict=True)]
        return np.concatenate(found) << rank_bits

    whole, rest = divmod(length, WORD)
    rounds = [(before(words(texts, rest), rest, 1), 1)] if rest else []
    rounds += [(before(word, WORD, at_once), whole // at_once)]
    if whole % at_once:
        rounds += [(before(word, WORD, 1), 1)]
    for transforms, times in rounds:
        for _ in range(times):
            keys = np.empty_like(transforms)
            keys[np.argsort(source, kind="stable")] = transforms
            keys |= rank
            keys.sort()
            order = keys & ((1 << rank_bits) - 1)
            keys >>= rank_bits
            source, block = source[order], block[order]
            new[1:] = (block[1:] != block[:-1]) | (keys[1:] != keys[:-1])
            block = np.cumsum(new, dtype=np.int32)
    places = np.empty(len(source), np.int64)
    firsts = accumulate(map(len, texts[:-1]), initial=0)
    places[np.argsort(source, kind="stable")] = np.concatenate(
        [first + order for first, order in zip(firsts, orders, strict=True)])
    return places, block


def repeated_windows(strings: list[bytes], places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Windows of ``length`` bytes that also stand at an earlier place, as (string, offset).

    ``places`` has a number for the start of each string; a window's place is that number plus
    its offset, and places of different strings may overlap where their texts do."""
    sizes = np.fromiter(map(len, strings), np.int64, len(strings))
    ends = np.cumsum(sizes)
    shard_bytes = max(SHARD_BYTES, 2 * int(ends[-1]) // MOST_SHARDS)
    cuts = np.flatnonzero(np.diff(ends // shard_bytes)) + 1
    shards = [b"".join(strings[a:b]) for a, b in zip([0, *cuts], [*cuts, len(strings)], strict=True)]
    at, block = equal_prefixes([np.frombuffer(s, np.uint8) for s in shards if s], length)

    string = np.repeat(np.arange(len(strings)), sizes)
    offset = np.arange(len(string)) - (ends - sizes)[string]
    inside = (offset + length <= sizes[string])[at]
    at, block = at[inside], block[inside]
    if not len(at):
        return at, at
    place = (places[string] + offset)[at]
    starts = np.flatnonzero(np.concatenate(([True], block[1:] != block[:-1])))
    least = np.repeat(np.minimum.reduceat(place, starts), np.diff(np.append(starts, len(block))))
    again = at[place > least]
    return string[again], offset[again]


ship_with_job(__name__)
