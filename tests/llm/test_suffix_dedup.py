"""Repeated passages against a search over all 200-byte strings, and the merge against sorting."""

from __future__ import annotations

import random
import tracemalloc
from collections import Counter

import pytest

from scrubline.llm import suffix_dedup
from scrubline.llm.merge_sort import front_code, merge_runs
from tests.llm.corpus import DOCUMENTS, Largest, document_rows, odd_texts, prose


def expected(texts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + 200] for d in data for i in range(len(d) - 199))
    result = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - 199):
            if counts[d[i : i + 200]] > 1:
                gone[i : i + 200] = b"\1" * 200
        spans = sum(1 for i, x in enumerate(gone) if x and not (i and gone[i - 1]))
        result.append((bytes(b for b, x in zip(d, gone) if not x), len(d), sum(gone), spans))
    return result


@pytest.mark.parametrize("run_suffixes", [suffix_dedup.RUN_SUFFIXES, 20])
def test_matches_search_over_all_strings(spark, monkeypatch, run_suffixes):
    monkeypatch.setattr(suffix_dedup, "RUN_SUFFIXES", run_suffixes)
    rng = random.Random(12)
    passages = [prose(rng, 120) for _ in range(4)] + ["ab" * 150, "é" * 130, "x" * 199, "y" * 200]
    texts = odd_texts() + [prose(rng, 60) for _ in range(6)]
    for _ in range(50):
        passage = rng.choice(passages)
        a, b = sorted((rng.randrange(len(passage) // 3), rng.randrange(len(passage) // 2, len(passage) + 1)))
        texts.append(prose(rng, rng.randrange(20)) + passage[a:b] + prose(rng, rng.randrange(20)))
    texts += [passages[0] + "-" + passages[0], passages[1] + passages[2], passages[1] + "z" + passages[2]]
    docs = spark.createDataFrame([*document_rows(texts), (None, texts[-1], None, None, 0)], DOCUMENTS + "")
    rows = suffix_dedup.remove_repeats(docs.repartition(5)).collect()
    assert len(rows) == len(texts) + 1
    plain = expected([*texts, texts[-1]])
    for r in rows:
        i = len(texts) if r["doc_id"] is None else r["doc_id"]
        assert (bytes(r["kept_bytes"]), r["n_bytes"], r["n_removed"], r["n_spans"] or 0) == plain[i], (i, texts[i][:100])


def test_footer_of_all_documents_is_not_one_merge(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "MERGE_SUFFIXES", 40)
    monkeypatch.setattr(suffix_dedup, "COUNTED_WINDOWS", 3000)
    rng = random.Random(15)
    footer, quote = prose(rng, 60), prose(rng, 60)
    texts = [prose(rng, 30) + footer + prose(rng, 30) for _ in range(150)]
    texts += [texts[3][40:], quote + "1", "2" + quote, footer[:-20] + footer, footer[5:230]]
    sizes = spark.sparkContext.accumulator(0, Largest())
    merge = suffix_dedup._merged

    def watched(runs):
        sizes.add(sum(len(ids) for ids in runs["id"]))
        return merge(runs)

    monkeypatch.setattr(suffix_dedup, "_merged", watched)
    rows = suffix_dedup.remove_repeats(spark.createDataFrame(document_rows(texts), DOCUMENTS).repartition(4)).collect()
    plain = expected(texts)
    assert len(rows) == len(texts)
    for r in rows:
        assert (bytes(r["kept_bytes"]), r["n_bytes"], r["n_removed"], r["n_spans"] or 0) == plain[r["doc_id"]], r["doc_id"]
    assert 0 < sizes.value < 100


def test_long_texts_are_hashed_in_blocks(monkeypatch):
    rng = random.Random(13)
    texts = [prose(rng, 3000).encode(), b"", b"a" * 3000, prose(rng, 100).encode()]
    whole = suffix_dedup.anchors(texts)
    monkeypatch.setattr(suffix_dedup, "BLOCK_BITS", 11)
    table = suffix_dedup.anchors(texts)
    for found in (whole, table):
        for row, text in enumerate(texts):
            own = found[found["row"] == row]
            windows = [i for a, b in zip(own["first"], own["last"]) for i in range(a, b + 1)]
            assert windows == list(range(max(0, len(text) - 199)))
            assert ((own["at"] >= own["last"]) & (own["at"] <= own["first"] + 136)).all()
    assert set(zip(whole["row"], whole["at"])) == set(zip(table["row"], table["at"]))


def test_merge_equals_sorting():
    rng = random.Random(14)
    for _ in range(200):
        runs = [sorted(bytes(rng.choices(b"ab\0", k=rng.randrange(9))) for _ in range(rng.randrange(12))) for _ in range(rng.randrange(1, 8))]
        merged = list(merge_runs([front_code(r) for r in runs]))
        assert [m[2] for m in merged] == sorted(s for r in runs for s in r)
        assert all(runs[run][place] == text for run, place, text, _ in merged)
        for a, b in zip(merged, merged[1:]):
            n = b[3]
            assert a[2][:n] == b[2][:n] and (a[2][n : n + 1] != b[2][n : n + 1] or a[2] == b[2])


def test_empty_table(spark):
    assert suffix_dedup.remove_repeats(spark.createDataFrame([], DOCUMENTS + ", n_bytes string")).collect() == []


def test_packed_strings_come_back():
    for parts in ([], [b""], [b"a", b"", b"\xff" * 1000, b"bc"]):
        assert suffix_dedup.unpacked(suffix_dedup.packed(parts), len(parts)) == parts


def test_anchors_need_little_memory_beside_the_texts():
    texts = [bytes(random.Random(i).choices(range(97, 123), k=2000)) for i in range(300)]
    suffix_dedup.anchors(texts[:1])
    tracemalloc.start()
    suffix_dedup.anchors(texts)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 16 << 20
