"""Token counts of whole texts by a SentencePiece model, with a shortcut for whole tokens."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pandas as pd
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import pandas_udf

from tillwise.functions.shipping import ship_with_job
from tillwise.llm.word_tokens import SLICE, slices

# The model's mark for a space.
SPACE = "▁"
KNOWN_WORDS = 600_000
# ASCII punctuation and the line feed: pieces rarely join them with other characters.
MARKS = "\n!-/:-@\\[-`{-~"


class PieceCounts:
    """Counts the tokens that ``SentencePieceProcessor.encode`` gives for whole texts.

    A merge needs a vocabulary string for what it joins. Where no string spans a kind of
    boundary, text can be cut there: tokens never cross it. The constructor proves for the
    given model at which boundaries that holds, and which vocabulary strings stand as one
    token when they make up a whole pre-token; those are counted without any merging."""

    def __init__(self, model: bytes, whole: frozenset[str] | None = None):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        strings = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())
                   if not (self.library.is_byte(i) or self.library.is_control(i) or self.library.is_unknown(i))]
        if any(SPACE in s.lstrip(SPACE) for s in strings):
            raise ValueError("this model joins words across spaces; its texts can't be counted by word")
        if self.library.encode("a  a") == self.library.encode("a a"):
            raise ValueError("this model drops repeated spaces; its texts can't be counted by word")
        marks = MARKS
        while joined := {c for s in strings for part in [s.lstrip(SPACE)]
                         if re.search(f"[{marks}]", part) for c in re.sub(f"[{marks}]", "", part)}:
            marks += re.escape("".join(sorted(joined)))
        self.runs = re.compile(f"{SPACE}*[{marks}]+|{SPACE}*[^{marks}{SPACE}]+|{SPACE}+")
        self.whole = self._prove_whole(strings) if whole is None else whole
        self.words: dict[bytes, int] = {}

    def _merged(self, runs: list[str]) -> list[int]:
        """Tokens of each run as it stands inside a text. The library puts a space before what
        it encodes: it is the run's own first one, or else a line feed keeps it apart and
        both are taken off again."""
        texts = [r[1:] if r.startswith(SPACE) else "\n" + r for r in runs]
        apart = len(self.library.encode("\n"))
        return [1 if r == SPACE else len(ids) - (0 if r.startswith(SPACE) else apart)
                for r, ids in zip(runs, self.library.encode(texts, num_threads=1), strict=True)]

    def _prove_whole(self, strings: list[str]) -> frozenset[str]:
        return frozenset(s for s, n in zip(strings, self._merged(strings), strict=True) if n == 1)

    def count(self, texts: Iterable[str | None]) -> list[int]:
        """Tokens of each text without begin or end tokens; 0 for null."""
        totals: list[int] = []
        waiting: list[tuple[int, list[bytes]]] = []
        size = 0
        for at, text in enumerate(texts):
            totals.append(0)
            # To the model its own mark in a text is a space.
            for i, data in enumerate(slices((text or "").replace(SPACE, " ").encode("utf-8"))):
                if i and data.startswith(b"\n"):
                    totals[at] -= 1  # the space that every list of words has before its first
                elif i:
                    data = data[1:]
                if data or i:
                    waiting.append((at, self._words(data)))
                    size += len(data)
                if size > SLICE:
                    self._look_up(waiting, totals)
                    waiting, size = [], 0
        self._look_up(waiting, totals)
        return totals

    @staticmethod
    def _words(data: bytes) -> list[bytes]:
        """Words that stand behind one space each; a word keeps further spaces before it."""
        if b"  " in data or data.startswith(b" ") or data.endswith(b" "):
            return [word[1:] for word in re.findall(b" +[^ ]*", b" " + data)]
        return data.split(b" ")

    def _look_up(self, waiting: list[tuple[int, list[bytes]]], totals: list[int]) -> None:
        if len(self.words) > KNOWN_WORDS:
            self.words = {}
        self._learn(list(set().union(*(words for _, words in waiting)).difference(self.words)))
        for at, words in waiting:
            totals[at] += sum(map(self.words.__getitem__, words))

    def _learn(self, words: list[bytes]) -> None:
        runs = [self.runs.findall((" " + w.decode("utf-8")).replace(" ", SPACE)) for w in words]
        rest = list({r for found in runs for r in found if r not in self.whole})
        merged = dict(zip(rest, self._merged(rest), strict=True))
        self.words.update((w, sum(merged.get(r, 1) for r in found))
                          for w, found in zip(words, runs, strict=True))


def piece_count(text: Column, model: bytes) -> Column:
    """The number of tokens of each whole text as a long. ``model`` is the content of the
    SentencePiece model file; the strings that are whole tokens are proved here, once."""
    whole = PieceCounts(model).whole

    @pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counts = PieceCounts(model, whole)
        for texts in batches:
            yield pd.Series(counts.count(texts), dtype="int64")

    return counted(text)


ship_with_job(__name__)
