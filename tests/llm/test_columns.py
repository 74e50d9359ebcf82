"""Every operator and stage gives a table's other columns back, whatever their names."""

from __future__ import annotations

import random
import re
from pathlib import Path

import pytest

import corpus_pipeline
from scrubline import llm
from scrubline.llm import decontamination, host_rules, language_id, license_scan, line_dedup, mixing, near_dedup, quality_net, suffix_dedup
from tests.llm.corpus import odd_texts, prose


def _inner_names() -> list[str]:
    """All short lower-case strings in the operators' code, column names among them."""
    code = "".join(p.read_text() for p in Path(llm.__file__).parent.glob("*.py"))
    return sorted(set(re.findall(r'"([a-z_]{2,16})"', code)) - {"doc_id", "text", "source", "_row"})


ADDED = {
    "language": {"lang_pred", "score"},
    "quality": {"score"},
    "mix": {"n_tokens", "p", "rate", "off_target"},
    "hosts": {*host_rules.STATISTICS, "base_failed", "host_rate", "kept"},
    "windows": {"n_words", "n_hit", "n_items", "items_sha256", "contaminated"},
    "passages": {"kept_bytes", "n_bytes", "n_removed", "n_spans"},
    "licences": {"licenses"},
    "copies": set(),
    "lines": {"n_lines", "n_dropped"},
}


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(30)
    texts = [*odd_texts(), *[prose(rng, 80) for _ in range(6)]]
    names = _inner_names()
    schema = "doc_id long, text string, source string, " + ", ".join(f"`{n}` string" for n in names)
    return spark.createDataFrame([(i, t, "host", *names) for i, t in enumerate(texts)], schema).cache()


@pytest.mark.parametrize("name", ADDED)
def test_operators_return_other_columns(spark, docs, name):
    benchmark = spark.createDataFrame([(1, "b b b")], "item_id long, text string")
    operator = {
        "language": lambda: language_id.identify(docs, {}),
        "quality": lambda: quality_net.score_quality(docs, quality_net.train([b"a", b"b"] * 4, [0, 1] * 4, epochs=1)),
        "mix": lambda: mixing.mix(docs, spark.createDataFrame([("a", "toxic")], "text string, domain string")),
        "hosts": lambda: host_rules.judge(docs),
        "windows": lambda: decontamination.contamination(docs, benchmark),
        "passages": lambda: suffix_dedup.remove_repeats(docs),
        "licences": lambda: license_scan.scan_licenses(docs),
        "copies": lambda: near_dedup.drop_near_copies(docs),
        "lines": lambda: line_dedup.drop_shared_lines(docs),
    }[name]
    found = operator()
    others = [n for n in _inner_names() if n not in ADDED[name]]
    assert len(found.columns) == len(set(found.columns))
    assert {tuple(r) for r in found.select(*[f"`{n}`" for n in others]).collect()} == {tuple(others)}


def test_stages_return_other_columns(spark, docs, tmp_path):
    folder = str(tmp_path)
    spark.createDataFrame([(1, "q w e")], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    labelled = docs.drop("lang", "n_chars").selectExpr("*", "'en' AS lang", "1L AS n_chars")
    others = [n for n in labelled.columns if n not in ("doc_id", "text", "source", "lang", "n_chars")]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, labelled, folder)
        assert found.columns == labelled.columns
        assert {tuple(r) for r in found.select(*[f"`{n}`" for n in others]).collect()} == {tuple(others)}
