"""Benchmark passages against a brute-force search over all windows."""

from __future__ import annotations

import hashlib
import random
import re

from pyspark.sql import functions as F

from scrubline.llm import decontamination
from tests.llm.corpus import DOCUMENTS, document_rows, odd_texts, prose


def words(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item_id, item in items:
        w = words(item)
        size = min(13, len(w))
        for i in range(len(w) - size + 1 if w else 0):
            for at in range(len(own) - size + 1):
                if own[at : at + size] == w[i : i + size]:
                    hit.update(range(at, at + size))
                    if item_id is not None:
                        found.add(str(item_id))
    digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
    return len(own), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(own)


def test_matches_brute_force(spark):
    rng = random.Random(4)
    items = [(i, prose(rng, rng.choice([1, 2, 4, 6, 13, 14, 30]))) for i in range(14)]
    items += [(20, items[5][1]), (21, None), (22, ""), (23, "..."), (None, prose(rng, 15)), (0, prose(rng, 15))]
    texts = odd_texts() + [prose(rng, rng.randint(5, 120)) for _ in range(20)]
    for _ in range(40):
        passage = words(rng.choice(items)[1])
        cut = passage[rng.choice([0, 0, 1]) :]
        texts.append(prose(rng, rng.choice([0, 20, 400])) + " " + "-".join(cut).upper() + " " + prose(rng, 5))
    docs = spark.createDataFrame(document_rows(texts) + document_rows(texts)[:1], DOCUMENTS)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = decontamination.contamination(docs, benchmark).collect()
    assert len(rows) == len(texts) + 1
    for r in rows:
        actual = (r["n_words"], r["n_hit"], r["n_items"], r["items_sha256"], r["contaminated"])
        assert actual == expected(texts[r["doc_id"]], items), (r["doc_id"], texts[r["doc_id"]])


def test_empty_tables(spark):
    docs = spark.createDataFrame(document_rows(["a b c"]), DOCUMENTS)
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r["contaminated"] for r in decontamination.contamination(docs, none).collect()] == [False]
    assert decontamination.contamination(docs.limit(0), none).collect() == []


def test_filter_grows_with_the_benchmark(spark):
    hashes = spark.range(1_000_000).select("id", F.xxhash64("id").alias("shingle"))
    packed = decontamination._bit_filter(hashes.where("id < 300000"))
    assert 64 * len(packed) >= 12 * 300_000
    passed = hashes.where(decontamination._passes(F.col("shingle"), packed)).groupBy(F.col("id") < 300_000).count().collect()
    counts = {known: n for known, n in passed}
    assert counts[True] == 300_000
    assert counts.get(False, 0) < 0.02 * 700_000
