"""Text statistics and host verdicts against plain Python."""

from __future__ import annotations

import random
import re
from collections import Counter

from scrubline.llm import host_rules
from tests.llm.corpus import DOCUMENTS, document_rows, odd_texts, prose


def statistics(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    counts = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(repeated)


def test_statistics_match_plain_python(spark):
    rng = random.Random(3)
    texts = odd_texts() + [prose(rng, rng.randint(1, 200), "ab") for _ in range(60)] + ["x y z\n" * 40, "x y\n\nx y\n \n "]
    docs = spark.createDataFrame(document_rows(texts), DOCUMENTS)
    rows = host_rules.text_statistics(docs).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert tuple(row[c] for c in host_rules.STATISTICS) == statistics(texts[row["doc_id"]]), row["doc_id"]


def test_bad_host_takes_its_documents_with_it(spark):
    good = " ".join(f"w{i}" for i in range(60))
    rows = [(i, good if i % 10 == 0 else "short", None, "bad", 0) for i in range(100)]
    rows += [(100 + i, good if i else "short", None, f"good{i % 5}", 0) for i in range(100)]
    rows += [(200, good, None, None, 0), (201, good, None, "seen once", 0), (202, None, None, "bad", None)]
    kept = {r["doc_id"]: r["kept"] for r in host_rules.judge(spark.createDataFrame(rows, DOCUMENTS)).collect()}
    assert len(kept) == 203
    assert not any(kept[i] for i in range(100)) and not kept[202]
    assert all(kept[i] for i in range(101, 202))


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], DOCUMENTS + ", kept string, n_words string")
    assert host_rules.judge(docs).collect() == []
