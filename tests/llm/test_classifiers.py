"""Language and quality on small invented texts that were not learned from, odd rows included."""

from __future__ import annotations

import random

import numpy as np

from scrubline.llm import language_id, quality_net
from tests.llm.corpus import DOCUMENTS, document_rows, odd_texts, prose


def test_languages_of_unseen_texts(spark):
    rng = random.Random(20)
    rows = [(prose(rng, 80, letters), lang) for _ in range(10) for lang, letters in (("aa", "abcde"), ("zz", "vwxyé"))]
    prototypes = language_id.fit_prototypes(spark.createDataFrame([*rows, (None, "aa"), ("x", None)], "text string, lang string"))
    texts = odd_texts() + [prose(rng, 60, "abcde"), prose(rng, 60, "vwxyé")]
    found = {r["doc_id"]: r for r in language_id.identify(spark.createDataFrame(document_rows(texts), DOCUMENTS), prototypes).collect()}
    assert [found[len(texts) - 2]["lang_pred"], found[len(texts) - 1]["lang_pred"]] == ["aa", "zz"]
    assert [found[i]["lang_pred"] for i in range(3)] == ["und"] * 3
    assert all(0 <= r["score"] <= 1 for r in found.values()) and len(found) == len(texts)


def test_quality_of_unseen_texts(spark):
    rng = random.Random(21)
    make = lambda good: " ".join(w + ("" if good else "$$$") for w in prose(rng, 80).split())
    labels = np.array([i % 2 for i in range(200)])
    weights = quality_net.train([make(x).encode() for x in labels], labels)
    texts = odd_texts() + [make(i % 2) for i in range(40)]
    found = {r["doc_id"]: r["score"] for r in quality_net.score_quality(spark.createDataFrame(document_rows(texts), DOCUMENTS), weights).collect()}
    first = len(odd_texts())
    assert sum((found[first + i] >= 0.5) == bool(i % 2) for i in range(40)) >= 38
    assert len(found) == len(texts) and all(0 <= s <= 1 for s in found.values()) and found[0] == found[1]


def test_quality_is_learned_from_long_texts(spark):
    rng = random.Random(22)
    make = lambda good: " ".join(w + ("" if good else "$$$") for w in prose(rng, 6500).split())
    docs = spark.createDataFrame([(i, make(i % 2)) for i in range(60)], "doc_id long, text string")
    assert docs.where(f"octet_length(text) <= {quality_net.TRAINING_BYTES}").count() == 0
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    found = quality_net.score_quality(docs, quality_net.learned_weights(docs, labels)).collect()
    assert sum((r["score"] >= 0.5) == bool(r["doc_id"] % 2) for r in found) >= 57
    unlearned = quality_net.learned_weights(docs, labels.where("quality = 1"))
    assert {r["score"] for r in quality_net.score_quality(docs, unlearned).collect()} == {0.5}
