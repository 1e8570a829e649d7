"""Quality rules for documents and the hosts they come from."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from tillwise.functions.shipping import ship_with_job
from tillwise.llm.tables import stored

SYMBOLS = "#*$%&|<>"
ASCII_SPACE = "\x20\t\n\x0b\x0c\r"
# Words in a window that counts as repeated when the text has it twice.
WINDOW = 5

LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
# Further rules, which only count against the host.
MOST_SYMBOLS_PER_WORD = 0.1
MOST_REPEATED_LINES = 0.3
# A host is rejected when so large a share of its documents is expected to fail.
MOST_FAILURES = 0.5

STATS = ("n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long, "
         "n_repeat_words long")


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """How many words lie in a window of ``window`` words that the text has twice or more."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    key, size = ids, len(known)
    for after in range(1, window):
        if size * len(known) >= 1 << 63:  # number the windows anew before the key overflows
            found, key = np.unique(key, return_inverse=True)
            size = len(found)
        key = key[:len(words) - after] * len(known) + ids[after:]
        size *= len(known)
    _, place, count = np.unique(key, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(count[place] > 1)
    edges[starts] += 1
    edges[starts + window] -= 1
    return int(np.count_nonzero(np.cumsum(edges)))


def _stats(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = text.encode("utf-8").split()
    lines = [line for line in text.split("\n") if line.strip(ASCII_SPACE)]
    return (len(words), len(text) - sum(map(text.count, ASCII_SPACE)),
            sum(map(text.count, SYMBOLS)), len(lines), len(lines) - len(set(lines)),
            repeated_words(words))


def text_stats(text: Column) -> Column:
    """Word, symbol and repetition counts of a whole text; all 0 for null."""
    @pandas_udf(STATS)
    def stats(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_stats(t) for t in texts], columns=[c.split()[0] for c in STATS.split(", ")],
                            dtype="int64")

    return stats(text)


def host_verdicts(judged: DataFrame) -> DataFrame:
    """Per host, whether it is rejected: the share of failing documents, shrunk towards the
    share of all hosts, is above ``MOST_FAILURES``.

    The beta prior is fitted to the hosts' own rates by moments, weighted by documents: the
    less hosts differ beyond chance, the more a small host is judged by the others."""
    hosts = stored(judged.groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("failed").cast("long")).alias("failures")), "hosts")
    n, failures, squares, square_n, count = hosts.agg(
        F.sum("n"), F.sum("failures"), F.sum(F.col("failures") * F.col("failures") / F.col("n")),
        F.sum(F.col("n").cast("double") * F.col("n")), F.count("*")).first()
    mean = (failures or 0) / (n or 1)
    chance = mean * (1 - mean)
    between = ((squares or 0.0) - (n or 0) * mean * mean - ((count or 1) - 1) * chance) \
        / max((n or 1) - (square_n or 1.0) / (n or 1), 1.0)
    strength = min(max(chance / between - 1, 1.0), 1e6) if between > 0 else 1e6
    rate = (F.col("failures") + mean * strength) / (F.col("n") + strength)
    return hosts.select("host", (rate > MOST_FAILURES).alias("rejected"))


def judge(documents: DataFrame, carry: list[str], text: str = "text", host: str = "source") -> DataFrame:
    """Judge every document by its own text and by its host.

    Returns the columns in ``carry`` as struct ``row``, the counts as struct ``stats``,
    ``base_failed`` (too few words, or too many in repeated windows) and ``kept``: not failed,
    and from a host that is not rejected. Null hosts are one host; null and empty texts have no
    words and fail; repeated rows are judged alike; an empty table gives an empty result."""
    n_words = F.col("stats.n_words")
    judged = stored(
        documents.select(F.struct(*carry).alias("row"), F.col(host).alias("host"),
                         text_stats(F.col(text)).alias("stats"))
        .withColumn("base_failed", (n_words < LEAST_WORDS)
                    | (100 * F.col("stats.n_repeat_words") > MOST_REPEATED_PERCENT * n_words))
        .withColumn("failed", F.col("base_failed")
                    | (F.col("stats.n_symbols") > MOST_SYMBOLS_PER_WORD * n_words)
                    | (F.col("stats.n_dup_lines") > MOST_REPEATED_LINES * F.col("stats.n_lines"))),
        "judged")
    rejected = stored(host_verdicts(judged).where("rejected"), "rejected-hosts").alias("h")
    return (judged.alias("j").join(rejected, F.expr("j.host <=> h.host"), "left")
            .select("row", "stats", "base_failed",
                    (~F.col("base_failed") & F.col("rejected").isNull()).alias("kept")))


ship_with_job(__name__)
