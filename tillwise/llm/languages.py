"""Language identification by unigram models over all segmentations of a word.

Every language has a probability for each piece of a fixed public vocabulary. A word's probability
is summed over all ways to cut it into pieces, by a forward pass over its letters; a text's is the
product over its words. The piece probabilities are learned from labelled documents: all cuts of
a word share its count in proportion to their probability, round after round.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import regex
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.shipping import ship_with_job
from tillwise.llm.tables import stored
from tillwise.llm.word_tokens import slices

# What stands before a word in the vocabulary.
WORD_START = "▁"
LETTERS = regex.compile(r"\p{L}+")
# Longer runs of letters are scored in parts, so that no product underflows.
LONGEST_WORD = 32
# Makes ASCII letters small and other ASCII characters blank; what is left is taken apart later.
ASCII_LETTERS = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
# Words that pass over their letters together, and bytes of text taken apart at a time.
TOGETHER = 1 << 14
SLICE = 1 << 22
# The share of each language's probability that all pieces divide evenly.
UNSEEN = 0.001
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
FILTER_BITS = 20


def letter_pieces(model: bytes) -> list[str]:
    """The pieces of a SentencePiece model that occur in lower-case words."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    pieces = (library.id_to_piece(i) for i in range(library.get_piece_size())
              if not (library.is_control(i) or library.is_byte(i) or library.is_unknown(i)))
    return sorted({p for p in pieces if p == p.lower() and LETTERS.fullmatch(p.removeprefix(WORD_START) or "a")})


def _parts(text: str) -> list[str]:
    """The words of a text as the vocabulary has them."""
    return [WORD_START + word[i:i + LONGEST_WORD] for word in LETTERS.findall(text.lower())
            for i in range(0, len(word), LONGEST_WORD)]


def _next_key(before: np.ndarray, letters: np.ndarray) -> np.ndarray:
    return before * HASH_BASE + letters


class Cuts:
    """Sums over all cuts of words into pieces, for many words and languages at once.

    A letter that is no piece by itself counts as one unknown piece, the last of all."""

    def __init__(self, pieces: list[str]):
        self.unknown = len(pieces)
        self.tables = {}
        for length in sorted({len(p) for p in pieces}):
            same = np.array([i for i, p in enumerate(pieces) if len(p) == length])
            points = np.frombuffer("".join(pieces[i] for i in same).encode("utf-32-le"), "<u4").reshape(-1, length)
            keys = np.zeros(len(same), np.uint64)
            for letters in points.T:
                keys = _next_key(keys, letters.astype(np.uint64))
            order = np.argsort(keys)
            present = np.zeros(1 << FILTER_BITS, bool)
            present[keys >> np.uint64(64 - FILTER_BITS)] = True
            self.tables[length] = keys[order], same[order], present

    def _find(self, length: int, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where ``keys`` are pieces of this length, and which."""
        known, pieces, present = self.tables[length]
        maybe = np.flatnonzero(present[keys >> np.uint64(64 - FILTER_BITS)])
        at = np.minimum(np.searchsorted(known, keys[maybe]), len(known) - 1)
        hit = known[at] == keys[maybe]
        return maybe[hit], pieces[at[hit]]

    def forward(self, words: list[str], chances: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Summed probabilities of all cuts of each word's first letters, by number of letters,
        and every piece found: (start, end, words, pieces). ``words`` come longest first;
        ``chances`` has a row for each piece and a column for each language."""
        lengths = np.array([len(w) for w in words])
        letters = np.zeros((len(words), lengths[0]), np.uint64)
        letters[np.arange(lengths[0]) < lengths[:, None]] = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
        sums = np.zeros((lengths[0] + 1, len(words), chances.shape[1]))
        sums[0] = 1
        found, keys = [], {}
        for end in range(1, lengths[0] + 1):
            n = int(np.searchsorted(-lengths, -end, side="right"))
            letter = letters[:n, end - 1]
            keys = {length + 1: _next_key(before[:n], letter) for length, before in keys.items() if length + 1 <= max(self.tables)}
            keys[1] = _next_key(np.zeros(n, np.uint64), letter)
            for length in self.tables:
                if length > end:
                    break
                at, pieces = self._find(length, keys[length])
                if length == 1:
                    every = np.full(n, self.unknown)
                    every[at] = pieces
                    at, pieces = np.arange(n), every
                if len(at):
                    sums[end, at] += sums[end - length, at] * chances[pieces]
                    found.append((end - length, end, at, pieces))
        return sums[lengths, np.arange(len(words))], sums, found

    def chances_of(self, words: list[str], chances: np.ndarray) -> np.ndarray:
        """The probability of each word in each language."""
        out = np.zeros((len(words), chances.shape[1]))
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        for i in range(0, len(order), TOGETHER):
            some = order[i:i + TOGETHER]
            out[some] = self.forward([words[w] for w in some], chances)[0]
        return out

    def expected_counts(self, words: list[str], times: np.ndarray, chances: np.ndarray) -> np.ndarray:
        """How often each piece occurs in each language, when all cuts of a word share its
        count (``times``: a row for each word, a column for each language)."""
        counts = np.zeros_like(chances)
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        for i in range(0, len(order), TOGETHER):
            some = order[i:i + TOGETHER]
            whole, sums, found = self.forward([words[w] for w in some], chances)
            after = np.zeros_like(sums)
            after[[len(words[w]) for w in some], np.arange(len(some))] = times[some] / whole
            for start, end, at, pieces in reversed(found):
                share = chances[pieces] * after[end, at]
                after[start, at] += share
                np.add.at(counts, pieces, sums[start, at] * share)
        return counts


class Model(NamedTuple):
    """Languages, pieces, and the probability of each piece (and of an unknown one) in each."""

    languages: list[str]
    pieces: list[str]
    chances: np.ndarray


def learn(documents: DataFrame, pieces: list[str], rounds: int) -> Model:
    """Learn piece probabilities from all of ``documents`` (text, lang), in ``rounds`` passes over
    their distinct words. Null texts and rows without a language teach nothing.

    The driver gets one row for each piece and language, whatever the number of documents."""
    words = stored(documents.where("lang is not null and text is not null")
                   .select(F.col("lang").cast("string").alias("lang"), F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word"))
                   .where("word != ''").groupBy("lang", "word").agg(F.count("*").alias("n")), "words")
    languages = [row.lang for row in words.select("lang").distinct().orderBy("lang").collect()]
    chances = np.full((len(pieces) + 1, len(languages)), 1 / (len(pieces) + 1))

    def expected(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        cuts, counts = Cuts(pieces), np.zeros_like(chances)
        number = {language: i for i, language in enumerate(languages)}
        for batch in batches:
            found = [(part, number[lang], n) for lang, word, n in batch.itertuples(index=False) for part in _parts(word)]
            times = np.zeros((len(found), len(languages)))
            times[np.arange(len(found)), [lang for _, lang, _ in found]] = [n for _, _, n in found]
            counts += cuts.expected_counts([word for word, _, _ in found], times, chances)
        piece, language = np.nonzero(counts)
        yield pd.DataFrame({"piece": piece, "language": language, "n": counts[piece, language]})

    for _ in range(rounds if languages else 0):
        total = (words.mapInPandas(expected, "piece int, language int, n double")
                 .groupBy("piece", "language").agg(F.sum("n").alias("n")).toPandas())
        counts = np.zeros_like(chances)
        counts[total["piece"], total["language"]] = total["n"]
        chances = (1 - UNSEEN) * counts / counts.sum(axis=0) + UNSEEN / len(counts)
    return Model(languages, pieces, chances)


def _log_chances(texts: Iterable[str | None], cuts: Cuts, chances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The logarithm of each text's probability in each language, and its number of words."""
    texts = list(texts)
    logs, n_words = np.zeros((len(texts), chances.shape[1])), np.zeros(len(texts), np.int64)
    waiting: list[tuple[int, list[bytes]]] = []

    def look_up() -> None:
        tokens = list(set().union(*(some for _, some in waiting)))
        place = dict(zip(tokens, range(len(tokens)), strict=True))
        found = [(WORD_START + token.decode("ascii"),) if len(token) <= LONGEST_WORD and token.isalpha()
                 else _parts(token.decode("utf-8")) for token in tokens]
        words = [word for parts in found for word in parts]
        counts = np.fromiter(map(len, found), np.int64, len(found))
        owner, word_logs = np.repeat(np.arange(len(tokens)), counts), np.log(cuts.chances_of(words, chances))
        token_logs = np.stack([np.bincount(owner, column, len(tokens)) for column in word_logs.T], axis=1)
        for text, some in waiting:
            at = np.fromiter(map(place.__getitem__, some), np.int64, len(some))
            logs[text] += token_logs[at].sum(axis=0)
            n_words[text] += counts[at].sum()
        waiting.clear()

    size = 0
    for i, text in enumerate(texts):
        for piece in slices((text or "").encode("utf-8"), SLICE):
            waiting.append((i, piece.translate(ASCII_LETTERS).split()))
            size += len(piece)
            if size > SLICE:
                look_up()
                size = 0
    look_up()
    return logs, n_words


def language_of(text: Column, model: Model) -> Column:
    """The most probable language of a whole text and its probability among the learned ones, all
    equally likely beforehand: a struct of lang and score. A null text, one without a letter, and
    any text where no language was learned give ``und`` and 0; ties go to the first by name."""
    @F.pandas_udf("lang string, score double")
    def classify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        cuts = Cuts(model.pieces)
        names = np.array([*model.languages, "und"], object)
        for texts in batches:
            if not model.languages:
                yield pd.DataFrame({"lang": ["und"] * len(texts), "score": 0.0})
                continue
            logs, n_words = _log_chances(texts, cuts, model.chances)
            best = logs.argmax(axis=1)
            score = 1 / np.exp(logs - logs.max(axis=1, keepdims=True)).sum(axis=1)
            yield pd.DataFrame({"lang": names[np.where(n_words > 0, best, -1)], "score": np.where(n_words > 0, score, 0)})

    return classify(text)


ship_with_job(__name__)
ship_with_job("tillwise.llm.word_tokens")
