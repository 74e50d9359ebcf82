"""Shared lines against a plain count of every line's documents."""

from __future__ import annotations

import random
from collections import defaultdict

from scrubline.llm.line_dedup import drop_shared_lines
from tests.llm.corpus import odd_texts
from tests.rows import assert_same_rows

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _key(line: str) -> str:
    return line.strip(" \t\n\x0b\f\r").translate(LOWER)


def _expected(rows, min_chars, min_documents):
    holders = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            if doc_id is not None:
                holders[_key(line)].add(doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        shared = lambda k: len(k) >= min_chars and len(holders[k]) >= min_documents and max(holders[k]) != doc_id
        kept = [x for x in lines if doc_id is None or not shared(_key(x))]
        yield doc_id, "\n".join(kept), len(lines), len(lines) - len(kept)


def test_lines_of_several_documents_stay_in_one(spark):
    rng = random.Random(3)
    # Made-up lines that differ in case and white space, some of them accented or too short to count.
    pool = ["About Us", " about us\t", "ÉCOLE du soir", "École du soir", "école du soir", "x", "", "\r", "Imprint", "imprint ", "last"]
    texts = ["\n".join(rng.choices(pool, k=rng.randint(1, 7))) for _ in range(60)] + odd_texts()
    rows = [*enumerate(texts), (None, "About us\nImprint"), (None, None), (3, "Imprint\nAnother text with the same id"), (5, texts[5]), (5, texts[5])]
    for min_chars, min_documents in ((5, 3), (1, 2)):
        found = drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string"), min_chars, min_documents)
        assert_same_rows([tuple(r) for r in found.collect()], _expected(rows, min_chars, min_documents))


def test_other_columns_keep_their_names_and_values(spark):
    names = ["row", "lines", "text_hash", "dropped", "position", "key_a", "keeper", "line", "a.b", "n"]
    schema = "doc_id long, text string, " + ", ".join(f"`{n}` string" for n in names)
    docs = spark.createDataFrame([(i, "one\ntwo", *names) for i in range(3)], schema)
    found = drop_shared_lines(docs, 1, 2)
    assert found.columns == ["doc_id", "text", *names, "n_lines", "n_dropped"]
    assert sorted(tuple(r) for r in found.collect()) == [(i, "one\ntwo" if i == 2 else "", *names, 2, 0 if i == 2 else 2) for i in range(3)]
    assert drop_shared_lines(docs.limit(0)).collect() == []
