"""Token counts, token files and packing against the tokenizer libraries on whole texts."""

import json
import os
import zlib
from collections import defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillwise.llm import huffman, packing, token_files
from tillwise.llm.piece_counts import piece_count
from tillwise.llm.word_tokens import SMALL_LETTERS, WordTokens


@pytest.fixture(scope="module")
def word_json():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as f:
        return f.read()


def _ids(word_json, texts, end):
    library = Tokenizer.from_str(word_json)
    return [library.encode(t or "", add_special_tokens=False).ids + [end] for t in texts]


def test_small_letters_skip_normalising_and_keep_their_ids(word_json):
    words = WordTokens(word_json)
    assert words.letters is not words.library
    texts = [f"{a}{b}{SMALL_LETTERS[i:i + 3]}" for i, a in enumerate(SMALL_LETTERS) for b in SMALL_LETTERS]
    texts += ["The the THE the, The,", "École école. ÉCOLE"]
    for found, ids in zip(words.encode(texts), _ids(word_json, texts, 0), strict=True):
        assert np.frombuffer(found, "<u4").tolist() == ids[:-1]


def test_a_tokenizer_that_reads_letters_otherwise_is_used_whole(word_json):
    # Without byte-level letters, accented ones get other ids.
    other = json.loads(word_json) | {"pre_tokenizer": {"type": "Whitespace"}}
    words = WordTokens(json.dumps(other))
    assert words.letters is words.library


def test_piece_counts_equal_the_library(odd_documents):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    with open(path, "rb") as f:
        counted = odd_documents.select("text", piece_count(F.col("text"), f.read()).alias("n")).collect()
    assert len(counted) == odd_documents.count()
    for row in counted:
        assert row.n == len(library.encode(row.text or "")), repr(row.text and row.text[:80])


@pytest.mark.parametrize("counts", [[5], [1, 1], [1] * 300, [2**i for i in range(40)], [7, 0 + 1, 3, 9, 9, 1]])
def test_codes_round_trip_and_are_short(counts):
    lengths = huffman.code_lengths(np.array(counts), 12)
    assert lengths.max() <= 12
    assert len(counts) == 1 or sum(2.0 ** -lengths.astype(float)) == 1
    ids = np.arange(len(counts)) * 3 + 1
    book = huffman.Codebook(ids, lengths)
    rng = np.random.default_rng(1)
    for n in (1, 255, 256, 257, 5000):
        data = rng.choice(ids, n)
        payload, checkpoints = book.encode(data)
        assert (book.decode(payload, checkpoints, n) == data).all()


def test_code_lengths_are_the_shortest():
    # Without a binding limit, the total must be that of Huffman's own merging.
    import heapq
    counts = np.random.default_rng(3).integers(1, 1000, 60)
    heap, total = counts.tolist(), 0
    heapq.heapify(heap)
    while len(heap) > 1:
        pair = heapq.heappop(heap) + heapq.heappop(heap)
        total += pair
        heapq.heappush(heap, pair)
    assert int((huffman.code_lengths(counts, 18) * counts).sum()) == total


def test_token_files_give_every_id_back(spark, odd_documents, word_json):
    path = token_files.new_token_folder(spark)
    token_files.documents_to_token_files(odd_documents, word_json, 2, path)
    read = token_files.read_token_files(spark, path).orderBy("start").collect()
    rows = odd_documents.select("doc_id", "text").collect()
    expected = defaultdict(list)
    for row, ids in zip(rows, _ids(word_json, [r.text for r in rows], 2), strict=True):
        expected[row.doc_id].append(ids)
    place, last = 0, -1
    for row in read:
        ids = np.frombuffer(row.ids, "<u4").tolist()
        expected[row.doc_id].remove(ids)
        assert (row.start, row.n_tokens) == (place, len(ids))
        assert (-1 if row.doc_id is None else row.doc_id) >= last
        place, last = place + len(ids), -1 if row.doc_id is None else row.doc_id
    assert not any(expected.values())


def test_token_files_of_an_empty_table(spark, no_documents, word_json):
    path = token_files.new_token_folder(spark)
    token_files.documents_to_token_files(no_documents, word_json, 2, path)
    assert token_files.read_token_files(spark, path).count() == 0


def test_cut_uses_class_lengths_only():
    lengths = packing.class_lengths(2048)
    for n in (0, 1, 45, 46, 2047, 2048, 2049, 100_001):
        pieces = packing.cut(n, 2048, lengths)
        assert sum(pieces) == n and set(pieces) <= set(lengths)
        assert len(pieces) <= n // 2048 + 6


def test_packing_places_every_id_once(odd_documents, no_documents, word_json):
    packed = packing.pack(odd_documents, word_json, 1, 512).collect()
    rows = odd_documents.select("doc_id", "text").collect()
    expected = sorted(zlib.crc32(np.array(ids, "<u4").tobytes())
                      for ids in _ids(word_json, [r.text for r in rows], 1))
    sequences = defaultdict(list)
    documents = defaultdict(list)
    for p in packed:
        sequences[p.sequence_id].append((p.offset, p.length))
        documents[(p.doc_id, p.doc_tokens)].append((p.start, p.ids))
        assert len(p.ids) == 4 * p.length
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 512
    found = []
    for pieces in documents.values():  # repeated rows have their pieces repeated
        copies = sum(start == 0 for start, _ in pieces)
        whole = b"".join(ids for _, ids in sorted(pieces)[::copies])
        found += [zlib.crc32(whole)] * copies
    assert sorted(found) == expected
    tokens = sum(p.length for p in packed)
    assert len(sequences) * 512 - tokens < 0.02 * tokens + 512
    assert packing.pack(no_documents, word_json, 1, 512).count() == 0
