"""Source mix, near duplicates and quality rules against plain Python over odd documents."""

import random
import re
from collections import Counter, defaultdict

import xxhash

from tillwise.llm import host_quality, mixing, near_duplicates

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _simhash(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_link_all_close_fingerprints(odd_documents, no_documents):
    found = near_duplicates.near_duplicates(odd_documents, 4, 4).collect()
    rows = odd_documents.collect()
    prints = {(r.doc_id, _simhash(r.text)) for r in rows}
    assert {(r.doc_id, r.fingerprint % (1 << 64)) for r in found} == prints and len(found) == len(rows)
    for start in {r.doc_id for r in found} - {None}:
        group = {p for p in prints if p[0] == start}
        while more := {p for p in prints - group if any((p[1] ^ g[1]).bit_count() <= 4 for g in group)}:
            group |= more
        least = min(i for i, _ in group if i is not None)
        assert {r.component_id for r in found if r.doc_id == start} == {least}
    kept = near_duplicates.keep_one_of_each(odd_documents, 4, 4)
    assert kept.columns == odd_documents.columns
    assert kept.count() == len({r.component_id for r in found})
    assert near_duplicates.near_duplicates(no_documents, 4, 4).count() == 0


def test_segments_of_any_width_find_the_same_pairs(spark):
    rng = random.Random(2)
    bases = [rng.getrandbits(64) for _ in range(20)]
    prints = {b ^ sum(1 << i for i in rng.sample(range(64), n)) for b in bases for n in (0, 1, 2, 3, 4, 5)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "fingerprint long")
    expected = {frozenset((a, b)) for a in signed for b in signed if 0 < ((a ^ b) % (1 << 64)).bit_count() <= 4}
    for segments in (near_duplicates.SEGMENTS, near_duplicates.WIDE_SEGMENTS):
        found = near_duplicates.close_fingerprints(table, 4, segments).collect()
        assert {frozenset(r) for r in found} == expected


def test_different_texts_that_share_an_id_or_have_none_stay(spark):
    texts = ["one text about rivers and lakes", "quite another one on trains", "prices of tea rose again in May"]
    rows = [(1, texts[0]), (None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]),
            (2, "shops close early on Sundays"), (2, "bread needs flour, water and salt")]
    kept = near_duplicates.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string"), 4, 4).collect()
    assert Counter(map(tuple, kept)) == Counter(set(rows) - {(None, texts[0])})


def test_mix_keeps_a_column_of_its_own_name(spark):
    rows = [(i, f"text number {i}", "s", f"mine {i}") for i in range(9)]
    mixed = mixing.mix(spark.createDataFrame(rows, "doc_id long, text string, source string, mix string"))
    assert mixed.columns == ["doc_id", "text", "source", "mix"]
    assert set(map(tuple, mixed.collect())) == set(rows)


def test_mix_meets_shared_targets(odd_documents, no_documents):
    rows = mixing.repetitions(odd_documents).collect()
    assert len(rows) == odd_documents.count()
    sizes, largest, taken = Counter(), Counter(), Counter()
    for r in rows:
        assert r.mix["size"] == len(WORD.findall(r.text or "")) and 0 <= r.mix["times"] <= 3
        sizes[r.source] += r.mix["size"]
        largest[r.source] = max(largest[r.source], r.mix["size"])
        taken[r.source] += r.mix["size"] * r.mix["times"]
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights, target = {s: i % 3 + 1 for i, s in enumerate(order)}, {}
    while free := [s for s in order if s not in target]:
        level = (sum(sizes.values()) - sum(target.values())) / sum(weights[s] for s in free)
        above = [s for s in free if level * weights[s] > 3 * sizes[s]]
        target |= {s: 3.0 * sizes[s] for s in above} or {s: level * weights[s] for s in free}
    for r in rows:
        assert abs(r.mix["target"] - target[r.source]) < 1e-6 * max(1, target[r.source])
        assert abs(taken[r.source] - target[r.source]) <= largest[r.source]
    assert mixing.mix(no_documents).count() == 0


def test_quality_counts(odd_documents, no_documents):
    rows = host_quality.judge(odd_documents, ["text"]).collect()
    assert len(rows) == odd_documents.count()
    for r in rows:
        text = r.row["text"] or ""
        words = WORD.findall(text)
        windows = defaultdict(list)
        for i in range(len(words) - 4):
            windows[tuple(words[i:i + 5])].append(i)
        repeated = {i + j for at in windows.values() if len(at) > 1 for i in at for j in range(5)}
        assert (r.stats["n_words"], r.stats["word_chars"], r.stats["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(repeated))
        assert r.base_failed == (len(words) < 10 or 100 * len(repeated) > 20 * len(words))
        assert not (r.kept and r.base_failed)
    assert host_quality.judge(no_documents, ["text"]).count() == 0


def _from_hosts(spark, hosts):
    """``hosts``: {host: (clean texts, failing texts)}, all made up here."""
    rows = [(f"{host} {i} " + "one two three four five six seven eight nine ten" if i < good else "too short", host)
            for host, (good, bad) in hosts.items() for i in range(good + bad)]
    judged = host_quality.judge(spark.createDataFrame(rows, "text string, source string"), ["source"]).collect()
    return Counter((r.row["source"], r.base_failed, r.kept) for r in judged)


def test_a_failing_host_loses_its_clean_texts(spark):
    assert _from_hosts(spark, {"fair": (60, 3), "poor": (4, 36), None: (5, 0)}) == {
        ("fair", False, True): 60, ("fair", True, False): 3, (None, False, True): 5,
        ("poor", False, False): 4, ("poor", True, False): 36}


def test_a_few_failures_do_not_condemn_a_small_host(spark):
    hosts = {f"h{i}": (8, 2) for i in range(20)} | {"small": (1, 2)}
    found = _from_hosts(spark, hosts)
    assert found["small", False, True] == 1 and sum(n for k, n in found.items() if k[2]) == 161


def test_symbols_and_repeated_lines_are_counted(spark):
    text = "# a | b\nsame\n\nsame \nsame\n  \n# a | b\n$5 <tag>"
    stats = host_quality.judge(spark.createDataFrame([(text, "h")], "text string, source string"), ["source"]).first().stats
    assert (stats["n_symbols"], stats["n_lines"], stats["n_dup_lines"]) == (7, 6, 2)
