"""Odd documents that every corpus operator must handle."""

import random

import pytest

# All texts are made up for the tests: words, personal data, keys and damaged characters.
WORDS = ("the Of, and tion.\nÉau! naïve ñandú Straße ÆON x--y it's 42 3.14 don't ### $$$ %% été "
         "日本語 テスト привет мир 🙂🙂 a b c d <|endoftext|> <s> ² m². ▁ ▁x ﬁn").split(" ")


def _texts() -> list[str | None]:
    rng = random.Random(5)
    texts = [None, "", " ", "  \n ", "word", " word  ", "a\n\nb ", "\n", "a \n b", "x" * 5000, "ab1" * 4000,
             "0123 4567 " * 300, "tab\there\x1cunit\x85next", "A.B.C ... (see below), [x]{y}~|`"]
    texts += [" ".join(rng.choices(WORDS, k=rng.randrange(1, 200))) for _ in range(40)]
    texts.append("  ".join(rng.choices(WORDS, k=400_000)))
    shared = " ".join(rng.choices(WORDS, k=300))
    texts += [shared, shared, shared + " end", "start " + shared]
    return texts


@pytest.fixture(scope="session")
def odd_texts():
    return _texts()


@pytest.fixture(scope="session")
def odd_documents(spark, odd_texts):
    """The odd texts with a hot source, a null source, repeated rows, null ids, and extra columns
    named like the operators' own."""
    rows = [(i, t, None if i % 11 == 3 else "hot" if i % 3 else f"s{i % 5}", "x", 1.5)
            for i, t in enumerate(odd_texts)]
    rows += rows[10:14] + [(None, "a text without an id", "hot", "x", 1.5)] * 2
    return spark.createDataFrame(
        rows, "doc_id long, text string, source string, email string, size double").repartition(5)


@pytest.fixture(scope="session")
def no_documents(odd_documents):
    return odd_documents.where("1 = 0")
