"""Removal of repeated passages against a plain look-up of every window."""

import hashlib
import random

import numpy as np

from tillwise.llm import repeats, suffixes


def _expected(documents):
    """Documents by id; {id: (bytes, removed, runs, checksum)}."""
    seen, result = set(), {}
    for doc_id, text in sorted(documents.items()):
        data = (text or "").encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - 99):
            window = data[at:at + 100]
            if window in seen:
                gone[at:at + 100] = True
            seen.add(window)
        kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
        runs = int((np.diff(np.concatenate(([0], gone.astype(int)))) == 1).sum())
        result[doc_id] = (len(data), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())
    return result


def _documents():
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeé \x00", k=6)) for _ in range(500)]

    def prose(n):
        return " ".join(rng.choices(words, k=n))

    passages = [prose(25) for _ in range(4)]
    texts = [None, "", "short", "x" * 99, "x" * 100, "x" * 700, "abc " * 200, "ab" + "abc " * 150]
    for _ in range(60):
        texts.append(prose(rng.randrange(40)) + rng.choice(passages) + prose(rng.randrange(40)))
    base = prose(200)
    for i in range(12):
        copy = list(base)
        copy[rng.randrange(len(copy))] = "Z"
        texts += ["".join(copy), base]
    rng.shuffle(texts)
    return dict(enumerate(texts))


def test_equals_looking_up_every_window(spark, monkeypatch):
    documents = _documents()
    table = spark.createDataFrame(list(documents.items()), "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
             for r in repeats.remove_repeats(table).collect()}
    expected = _expected(documents)
    assert {i: (found[i], expected[i]) for i in expected if found[i] != expected[i]} == {}


def test_split_groups_equal_looking_up_every_window(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MOST_TOGETHER", 2)
    documents = _documents()
    table = spark.createDataFrame(list(documents.items()), "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
             for r in repeats.remove_repeats(table).collect()}
    assert found == _expected(documents)


def test_no_task_gathers_all_texts_beside_a_common_passage(spark, monkeypatch):
    """Every document goes on differently before and behind the same passage."""
    rng = random.Random(3)
    passage = "".join(rng.choices("abcdefgh ", k=150))
    documents = {i: "".join(rng.choices("abcdefgh ", k=70)) + passage + "".join(rng.choices("abcdefgh ", k=70))
                 for i in range(5000)}
    merge = repeats._merge

    def merge_small_groups(group):
        assert group["group"].value_counts().max() < 4500
        return merge(group)

    monkeypatch.setattr(repeats, "_merge", merge_small_groups)
    table = spark.createDataFrame(list(documents.items()), "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256)
             for r in repeats.remove_repeats(table).collect()}
    assert found == _expected(documents)


def test_merged_shards_order_suffixes_like_sorting(monkeypatch):
    monkeypatch.setattr(suffixes, "SHARD_BYTES", 300)
    rng = random.Random(1)
    strings = ["".join(rng.choices("ab", k=rng.randrange(60))).encode() for _ in range(60)]
    places = np.arange(60) << 10
    string, offset = suffixes.repeated_windows(strings, places, 8)
    seen, expected = set(), set()
    for i, s in enumerate(strings):
        for at in range(len(s) - 7):
            if s[at:at + 8] in seen:
                expected.add((i, at))
            seen.add(s[at:at + 8])
    assert set(zip(string.tolist(), offset.tolist(), strict=True)) == expected


def test_odd_rows_and_empty_tables(odd_documents, no_documents):
    rows = repeats.remove_repeats(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    assert repeats.remove_repeats(no_documents).count() == 0
