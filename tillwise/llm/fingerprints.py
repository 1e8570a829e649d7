"""SimHash fingerprints of whole texts."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from tillwise.functions.shipping import ship_with_job

# Seed of the XXH64 hash of a shingle.
SEED = 42


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit SimHash of one text, as an unsigned integer.

    Words are runs of characters other than ASCII white space, with A-Z in lower case. A text
    with fewer words than a shingle is one shingle; a text without words (or null) gives 0.
    A bit is 1 when it is set in more than half of the shingle hashes, repeats included."""
    words = text.encode("utf-8").lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in
                       zip(starts[:len(words) - width + 1].tolist(), ends[width - 1:].tolist(), strict=True)],
                      dtype="<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        block = hashes[at:at + (1 << 16)]
        counts += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1,
                                bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The SimHash of a text column as a signed 64-bit integer with the same bits."""
    @pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        prints = np.array([simhash(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(prints.view(np.int64))

    return hashed(text)


ship_with_job(__name__)
