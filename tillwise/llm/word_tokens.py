"""Token ids of whole texts, each distinct word encoded once."""

from __future__ import annotations

import hashlib
import re
import sys
from collections.abc import Iterable, Iterator
from itertools import filterfalse, islice
from types import ModuleType

import numpy as np
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Sequence, WhitespaceSplit

from tillwise.functions.shipping import ship_with_job

# A word of Latin letters, perhaps with ASCII punctuation behind it (no apostrophe).
LETTERS_THEN_MARKS = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-&(-/:-@\[-`{-~]*)")
CUT = re.compile(rb"(?<! ) |\n")
SMALL_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"
WORD_END = "</w>"
# Words and parts of words that a worker remembers, and bytes of text that it takes apart at a time.
KNOWN_WORDS = 700_000
SLICE = 1 << 20
# New words that the library gets as one text.
TOGETHER = 200


def slices(data: bytes, size: int = SLICE) -> Iterator[bytes]:
    """``data`` in slices of about ``size`` bytes. Each but the first starts with a line feed,
    or with a space that has none before it."""
    at = 0
    while len(data) - at > size and (cut := CUT.search(data, at + size)):
        yield data[at:cut.start()]
        at = cut.start()
    yield data[at:]


def for_letters(library: Tokenizer) -> Tokenizer:
    """A tokenizer with the model of ``library`` for small Latin letters and spaces, which need no
    normalising and no pattern to be taken apart; ``library`` itself if it reads them otherwise."""
    short = Tokenizer(library.model)
    short.pre_tokenizer = Sequence([WhitespaceSplit(), ByteLevel(add_prefix_space=False, use_regex=False)])
    trial = f"{SMALL_LETTERS} {' '.join(SMALL_LETTERS)}"
    same = short.encode(trial).ids == library.encode(trial, add_special_tokens=False).ids
    return short if same else library


class WordTokens:
    """Encodes texts as ``Tokenizer.encode`` does without adding special tokens.

    For tokenizers that drop white space and never join letters with punctuation, such as
    those that mark word ends: the ids of a text are then those of its words, one after the
    other, and of a word those of its letters and marks. Other words go to the library whole."""

    def __init__(self, tokenizer: str):
        """``tokenizer`` is the text of the tokenizer's JSON file."""
        self.library = Tokenizer.from_str(tokenizer)
        self.letters = for_letters(self.library)
        vocabulary = self.library.get_vocab(with_added_tokens=True)
        self.ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends_word[[i for token, i in vocabulary.items() if token.endswith(WORD_END)]] = True
        # The ids of words, and of the letters and marks that words were taken apart into.
        self.known: dict[bytes, bytes] = {}

    def encode(self, texts: Iterable[str | None]) -> list[bytes]:
        """The ids of each text as little-endian unsigned 32-bit integers; none for null."""
        found: list[list[bytes]] = []
        waiting: list[tuple[list[bytes], list[bytes]]] = []
        size = 0
        for text in texts:
            found.append([])
            for piece in slices((text or "").encode("utf-8")):
                waiting.append((found[-1], piece.split()))
                size += len(piece)
                if size > SLICE:
                    self._look_up(waiting)
                    waiting, size = [], 0
        self._look_up(waiting)
        return [b"".join(parts) for parts in found]

    def _look_up(self, waiting: list[tuple[list[bytes], list[bytes]]]) -> None:
        """Add the ids of each list of words to the list beside it."""
        known = self.known
        if len(known) > KNOWN_WORDS:
            for oldest in list(islice(known, len(known) // 2)):
                del known[oldest]
        self._learn({word for _, words in waiting for word in filterfalse(known.__contains__, words)})
        for ids, words in waiting:
            ids.append(b"".join(map(known.__getitem__, words)))

    def _learn(self, words: set[bytes]) -> None:
        """Encode the letters of new words together and everything else by itself."""
        known = self.known
        # Small ASCII letters alone are what most words are, or are taken apart into.
        letters = {word for word in words if word.isalpha() and word.islower()}
        taken_apart, others = [], set()
        for word in words - letters:
            text = word.decode("utf-8")
            match = LETTERS_THEN_MARKS.fullmatch(text)
            if match:
                head, tail = match[1].lower().encode("utf-8"), match[2].encode("utf-8")
                if head not in known:
                    letters.add(head)
                if tail and tail not in known:
                    others.add(tail)
                if head != word:
                    taken_apart.append((word, head, tail))
            else:
                others.add(word)
        if not self._learn_letters(list(letters)):
            others |= letters
        rest = [word.decode("utf-8") for word in others]
        for word, found in zip(others, self.library.encode_batch_fast(rest, add_special_tokens=False), strict=True):
            known[word] = np.array(found.ids, "<u4").tobytes()
        for word, head, tail in taken_apart:
            known[word] = known[head] + known[tail] if tail else known[head]

    def _learn_letters(self, words: list[bytes]) -> bool:
        """Encode many words as one text and cut its ids behind each token that ends a word."""
        parts = []
        # Text by text: threads of the library would wait for each other.
        for i in range(0, len(words), TOGETHER):
            text = b" ".join(words[i:i + TOGETHER]).decode("utf-8")
            parts.append(np.array(self.letters.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4"))
        ids = np.concatenate([np.zeros(0, "<u4"), *parts])
        ends = (np.flatnonzero(self.ends_word[ids]) + 1) * 4
        if len(ends) != len(words) or len(words) and ends[-1] != ids.nbytes:
            return False
        data, start = ids.tobytes(), 0
        for word, end in zip(words, ends.tolist(), strict=True):
            self.known[word] = data[start:end]
            start = end
        return True


def kept_encoder(tokenizer: str) -> WordTokens:
    """The encoder of this worker process, which keeps the words it knows from task to task.

    This module travels with every job and starts anew in each task, so the encoder is kept in a
    module of its own, which stays."""
    kept = sys.modules.setdefault("tillwise_kept_encoder", ModuleType("tillwise_kept_encoder"))
    digest = hashlib.sha256(tokenizer.encode("utf-8")).digest()
    if getattr(kept, "digest", None) != digest:
        kept.digest, kept.encoder = digest, WordTokens(tokenizer)
    return kept.encoder


ship_with_job(__name__)
