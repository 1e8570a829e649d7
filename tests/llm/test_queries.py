"""Results of the corpus queries on a small folder, with the expected values written out."""

import hashlib

import pytest

from tillwise.llm import queries as q

# Made-up addresses and keys.
TEXTS = {1: "Write to ann@example.org or call +44 20 7946 0958 from 10.0.0.1", 2: "password = hunter2hunter2", 3: None, 4: "", 5: "é " * 5000}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    spark.createDataFrame(list(TEXTS.items()), "doc_id long, text string").write.parquet(f"{path}/documents.parquet")
    return str(path)


def _by_id(df):
    return {r.doc_id: r for r in df.collect()}


def test_personal_data_is_counted_by_kind_and_hashed(spark, folder):
    found = _by_id(q.personal_data_spans(spark, folder))
    assert {i: (r.n_email, r.n_ip, r.n_card, r.n_phone) for i, r in found.items()} == {
        1: (1, 1, 0, 1), 2: (0, 0, 0, 0), 3: (0, 0, 0, 0), 4: (0, 0, 0, 0), 5: (0, 0, 0, 0)}
    assert found[1].base_sha256 == hashlib.sha256(b"email:9:24,ip:55:63,phone:33:49").hexdigest()
    assert found[3].base_sha256 == hashlib.sha256(b"").hexdigest() and found[3].spans == ""


def test_secrets_are_counted_by_kind_and_hashed(spark, folder):
    found = _by_id(q.secret_spans(spark, folder))
    assert {i: (r.n_assign, r.n_access, r.n_hex) for i, r in found.items()} == {i: (int(i == 2), 0, 0) for i in TEXTS}
    assert found[2].base_sha256 == hashlib.sha256(b"assign:0:25").hexdigest()


def test_fingerprints_are_hex_and_texts_without_words_are_one_group(spark, folder):
    found = _by_id(q.simhash_duplicates(spark, folder))
    assert found[3].fingerprint == found[4].fingerprint == "0" * 16
    assert [found[i].component_id for i in sorted(found)] == [1, 2, 3, 3, 5]


def test_token_counts_mark_long_texts(spark, folder):
    found = _by_id(q.token_counts(spark, folder))
    assert [found[i].n_bytes for i in sorted(found)] == [len((t or "").encode()) for t in TEXTS.values()]
    assert found[3].n_tokens == 0 and [i for i, r in found.items() if r.over_limit] == [5]
