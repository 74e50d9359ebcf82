"""Rates reach reachable targets, stay non-negative and keep odd rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from scrubline.llm import mixing
from tests.llm.corpus import DOCUMENTS, document_rows, odd_texts, prose


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(6)
    rows = [(prose(rng, 80, letters), name) for _ in range(15) for name, letters in (("one", "abcd"), ("two", "wxyz"))]
    return spark.createDataFrame([*rows, (None, "one"), ("x", None)], "text string, domain string")


@pytest.mark.parametrize("share", [0.5, 0.1, 0.97])
def test_expected_tokens_reach_their_targets(spark, labelled, share):
    rng = random.Random(7)
    texts = [prose(rng, rng.randint(1, 300), rng.choice(["abcd", "abcd", "wxyz", "abxy"])) for _ in range(80)]
    docs = spark.createDataFrame(document_rows(texts + odd_texts()), DOCUMENTS + "")
    rows = mixing.mix(docs, labelled, {"one": share, "two": 1 - share}).collect()
    assert len(rows) == len(texts) + len(odd_texts())
    tokens, rates = np.array([r["n_tokens"] for r in rows]), np.array([r["rate"] for r in rows])
    p = np.array([r["p"] for r in rows])
    assert (rates >= 0).all() and np.allclose(p.sum(axis=1), 1)
    totals = (rates * tokens) @ p
    assert np.allclose(totals / tokens.sum(), [share, 1 - share], atol=0.005)


def test_classifier_tells_domains_apart(spark, labelled):
    rng = random.Random(8)
    texts = [prose(rng, 50, ["abcd", "wxyz"][i % 2]) for i in range(20)]
    docs = spark.createDataFrame(document_rows(texts), DOCUMENTS)
    found = mixing.posteriors(docs, mixing.learn_domains(labelled, ["one", "two"])).collect()
    assert all(r["p"][r["doc_id"] % 2] > 0.5 for r in found)


def test_tables_without_tokens(spark, labelled):
    docs = spark.createDataFrame([(1, None, None, None, None)], DOCUMENTS)
    assert [r["rate"] for r in mixing.mix(docs, labelled, {"one": 1, "two": 1}).collect()] == [1.0]
    assert mixing.mix(docs.limit(0), labelled.limit(0)).collect() == []


def test_unwanted_domains_become_rarer_by_default(spark):
    rng = random.Random(9)
    letters = {"general": "abcdefgh", "noisy": "ijklmnop", "toxic": "qrstuvwx"}
    labelled = spark.createDataFrame([(prose(rng, 80, x), d) for _ in range(15) for d, x in letters.items()], "text string, domain string")
    texts = [prose(rng, 100, letters[d]) for d in ["general"] * 40 + ["noisy"] * 5 + ["toxic"]]
    rows = mixing.mix(spark.createDataFrame(document_rows(texts), DOCUMENTS), labelled).collect()
    rates = {r["doc_id"]: r["rate"] for r in rows}
    assert min(rates[i] for i in range(40)) > 1
    assert all(abs(rates[i] - mixing.REMAINS["noisy"]) < 0.05 for i in range(40, 46))
    assert rows[0]["off_target"] < 0.001
