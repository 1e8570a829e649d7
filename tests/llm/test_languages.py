"""Language models against sums over every written-out cut, and on held-out texts."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillwise.llm import languages

PIECES = sorted(["▁", "a", "b", "ab", "▁a", "▁ab", "ba", "abb", "é"])


def _cuts(word):
    """All ways to cut a word, as lists of piece numbers."""
    if not word:
        return [[]]
    found = []
    for i in range(1, len(word) + 1):
        known = word[:i] in PIECES
        if known or i == 1:
            found += [[PIECES.index(word[:i]) if known else len(PIECES), *rest] for rest in _cuts(word[i:])]
    return found


@pytest.fixture(scope="module")
def chances():
    drawn = np.random.default_rng(6).random((len(PIECES) + 1, 3))
    return drawn / drawn.sum(axis=0)


WORDS = ["▁abba", "▁b", "▁xab", "▁é日", "▁ababab", "▁a"]


def test_word_chances_sum_over_all_cuts(chances):
    expected = [sum(np.prod(chances[cut], axis=0) for cut in _cuts(word)) for word in WORDS]
    assert np.allclose(languages.Cuts(PIECES).chances_of(WORDS, chances), expected)


def test_expected_counts_share_each_word_among_its_cuts(chances):
    times = np.random.default_rng(7).integers(0, 5, (len(WORDS), 3)).astype(float)
    expected = np.zeros_like(chances)
    for word, n in zip(WORDS, times, strict=True):
        cuts = _cuts(word)
        whole = sum(np.prod(chances[cut], axis=0) for cut in cuts)
        for cut in cuts:
            for piece in cut:
                expected[piece] += n * np.prod(chances[cut], axis=0) / whole
    assert np.allclose(languages.Cuts(PIECES).expected_counts(WORDS, times, chances), expected)


# Invented words of three invented languages.
SYLLABLES = {"aa": ["la", "mo", "ti", "ra"], "bb": ["sch", "er", "ung", "ab"], "cc": ["ла", "ми", "ér", "ti"]}


def _text(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=3)).capitalize() + rng.choice(["", ",", "."]) for _ in range(n))


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(8)
    pieces = sorted({"▁", *(s for parts in SYLLABLES.values() for s in parts), *"abcdefghilmnorstuуамил"})
    rows = [(i, _text(rng, lang, rng.randrange(3, 40)), lang, "x", i % 2) for i, lang in enumerate(["aa", "bb", "cc"] * 60)]
    table = spark.createDataFrame(rows, "doc_id long, text string, lang string, score string, found int")
    model = languages.learn(table.where("found = 0"), pieces, 2)
    assert model.languages == ["aa", "bb", "cc"] and np.allclose(model.chances.sum(axis=0), 1)
    seen = table.where("found = 1").withColumn("found", languages.language_of(F.col("text"), model)).collect()
    assert all(r.found.lang == r.lang and 0.5 < r.found.score <= 1 for r in seen)


def test_odd_texts_and_empty_tables(odd_documents, no_documents):
    labelled = odd_documents.withColumn("lang", F.when(F.col("doc_id") % 3 == 0, "b").when(F.col("doc_id") % 3 == 1, "a"))
    model = languages.learn(labelled, PIECES, 2)
    found = labelled.select("text", languages.language_of(F.col("text"), model).alias("found")).collect()
    assert len(found) == odd_documents.count()
    for row in found:
        if any(c.isalpha() for c in row.text or ""):
            assert row.found.lang in ("a", "b") and 0 < row.found.score <= 1
        else:
            assert tuple(row.found) == ("und", 0)
    nothing = languages.learn(no_documents.withColumn("lang", F.lit("a")), PIECES, 2)
    assert {r.found.lang for r in labelled.select(languages.language_of(F.col("text"), nothing).alias("found")).collect()} == {"und"}
    assert no_documents.select(languages.language_of(F.col("text"), model)).count() == 0
