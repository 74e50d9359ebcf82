"""Near-copy groups against all pairs compared in plain Python."""

from __future__ import annotations

import random
import re
import tracemalloc

import numpy as np
import pytest

from scrubline.llm import near_dedup, shingles
from scrubline.llm.components import connected_components
from scrubline.llm.shingles import shingle_sets
from scrubline.llm.superminhash import signatures
from tests.llm.corpus import DOCUMENTS, Largest, document_rows, odd_texts, prose


def plain_set(text, size):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return frozenset()
    return frozenset(tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1)))


def roots(n, links):
    root = list(range(n))
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def edited(rng, text, changes):
    words = text.split(" ")
    for _ in range(changes):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("block_shingles", [near_dedup.BLOCK_SHINGLES, 900])
def test_groups_match_all_pairs(spark, monkeypatch, block_shingles):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", block_shingles)
    monkeypatch.setattr(near_dedup, "PIVOTS", 3)
    rng = random.Random(9)
    base = [" ".join(f"w{rng.randrange(5000)}" for _ in range(150)) for _ in range(6)]
    texts = odd_texts() + [edited(rng, b, k) for b in base for k in range(0, 20, 2)]
    texts += [edited(rng, base[0], rng.randrange(2, 13)) for _ in range(60)]
    texts += [base[1].upper(), base[1].replace(" ", "\n"), base[2], base[2], " ".join(base[3].split()[:130])]
    docs = spark.createDataFrame([*document_rows(texts), (None, base[0], None, None, 1)], DOCUMENTS)
    sets = [plain_set(t, 2) for t in texts]
    near = lambda a, b: a and b and 100 * len(a & b) >= 80 * len(a | b)
    expected = roots(len(texts), [(i, j) for i in range(len(texts)) for j in range(i) if near(sets[i], sets[j])])
    rows = near_dedup.find_near_copies(docs, shingle_words=2).collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(rows) == len(found) == len(texts) + 1
    assert found[None]["component_id"] is None and found[None]["kept"]
    for i, own in enumerate(sets):
        assert (found[i]["n_shingles"], found[i]["component_id"]) == (len(own), expected[i]), i
        assert found[i]["kept"] == (expected[i] == i)


def test_long_copies_in_more_blocks_than_members(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 50)
    text = " ".join(f"w{i}" for i in range(1000))
    docs = spark.createDataFrame(document_rows([text, text + " x"]), DOCUMENTS)
    assert {r["component_id"] for r in near_dedup.find_near_copies(docs).collect()} == {0}


def test_no_task_compares_a_whole_cloud_of_loosely_similar_texts(spark, monkeypatch):
    monkeypatch.setattr(near_dedup, "BLOCK_SHINGLES", 2000)
    monkeypatch.setattr(near_dedup, "PIVOTS", 3)
    rng = random.Random(12)
    site = [f"w{i}" for i in range(140)]
    pages = [" ".join([*site, *(f"p{i}x{k}" for k in range(40))]) for i in range(150)]
    pages += [edited(rng, pages[i], 3) for i in (5, 70, 149)]
    sizes = spark.sparkContext.accumulator(0, Largest())
    compare = near_dedup.links_within

    def watched(nodes, *others):
        sizes.add(len(nodes))
        return compare(nodes, *others)

    monkeypatch.setattr(near_dedup, "links_within", watched)
    docs = spark.createDataFrame(document_rows(pages), DOCUMENTS)
    found = {r["doc_id"]: r["component_id"] for r in near_dedup.find_near_copies(docs, shingle_words=2).collect()}
    assert found == {**{i: i for i in range(150)}, 150: 5, 151: 70, 152: 149}
    assert 0 < sizes.value < 75


def test_one_row_of_each_group_stays(spark):
    text = prose(random.Random(10), 80)
    rows = [(1, text, None, None, 0), (1, text, None, None, 0), (2, text + " x", None, None, 0), (3, "", None, None, 0), (4, None, None, None, 0), (None, text, None, None, 0)]
    kept = near_dedup.drop_near_copies(spark.createDataFrame(rows, DOCUMENTS))
    assert kept.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    assert sorted((r["doc_id"] or 0) for r in kept.collect()) == [0, 1, 3, 4]
    assert near_dedup.drop_near_copies(spark.createDataFrame([], DOCUMENTS)).collect() == []


def test_shingles_equal_plain_sets():
    texts = [t or "" for t in odd_texts()]
    for size in (1, 2, 5):
        sets = shingle_sets([t.encode() for t in texts], size)
        plain = [plain_set(t, size) for t in texts]
        assert [len(s) for s in sets] == [len(p) for p in plain]
        names = {}
        for s, p in zip(sets, plain):
            assert names.setdefault(s.tobytes(), p) == p
        assert len(names) == len(set(plain))


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(1)
    for size in (3, 40, 2000):
        a = [np.unique(rng.integers(0, 1 << 63, size, np.uint64)) for _ in range(200)]
        b = [np.concatenate([x[: len(x) // 3 * 2], rng.integers(0, 1 << 63, size - len(x) // 3 * 2, np.uint64)]) for x in a]
        true = np.mean([len(np.intersect1d(x, y)) / len(np.union1d(x, y)) for x, y in zip(a, b)])
        found = signatures([*a, *b, np.zeros(0, np.uint64)], 64)
        assert abs((found[:200] == found[200:400]).mean() - true) < 0.03
        assert (found[400] == np.iinfo(np.uint64).max).all()


def test_components_of_long_chains(spark):
    edges = [(i, i + 1) for i in range(100)] + [(300, 299), (300, 301), (7, 7), (500, 500), (None, 3), (299, 301)]
    rows = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in rows} == {**{i: 0 for i in range(101)}, 299: 299, 300: 299, 301: 299}
    assert len(rows) == 104


def test_different_texts_under_one_id_all_stay(spark):
    rng = random.Random(12)
    one, two, three = (prose(rng, 60) for _ in range(3))
    rows = [(1, one), (1, two), (1, two), (2, three), (3, two), (None, one), (None, one), (4, ""), (4, None)]
    left = near_dedup.drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    key = lambda r: (r[0] or 0, r[1] or "-")
    assert sorted(map(tuple, left), key=key) == sorted([*rows[:2], rows[3], *rows[5:]], key=key)


def test_long_texts_are_hashed_in_slices(monkeypatch):
    text = prose(random.Random(13), 3_000_000).encode()
    tracemalloc.start()
    whole = shingle_sets([text, b"a b c"], 2)
    assert tracemalloc.get_traced_memory()[1] < 20 * len(text)
    tracemalloc.stop()
    monkeypatch.setattr(shingles, "BLOCK_BYTES", 1000)
    assert all((a == b).all() for a, b in zip(whole, shingle_sets([text, b"a b c"], 2)))
