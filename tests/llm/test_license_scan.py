"""Licence notices against a plain-Python Dice coefficient over all templates."""

from __future__ import annotations

import random
import re

from scrubline.llm import license_scan
from tests.llm.corpus import DOCUMENTS, document_rows, odd_texts, prose


def bigrams(text):
    words = re.findall(r"[^\W_]+", text.lower())
    return [f"{a} {b}" for a, b in zip(words, words[1:])]


def expected(text):
    own, found = bigrams(text or ""), {}
    places, at = [(0, len(own))], 0
    for line in (text or "").split("\n"):
        n = len(re.findall(r"[^\W_]+", line.lower()))
        places, at = places + [(at, at + n - 1)] * (n > 0), at + n
    templates = [(name, set(bigrams(t)), len(bigrams(t))) for name, t in license_scan.TEMPLATES]
    for family in license_scan.families([license_scan.template_bigrams(t) for _, t in license_scan.TEMPLATES]):
        matches = []
        for name, other, n in [templates[i] for i in family]:
            runs = [(i, i + n) for i in range(len(own) - n + 1) if own[i] in other or i == len(own) - n]
            for begin, end in places + runs:
                dice = 2 * len(set(own[begin:end]) & other) / (end - begin + len(other))
                matches += [(begin, end, dice, name)] * (dice >= 0.8)
        groups = []
        for m in sorted(matches):
            best = groups and max(reversed(groups[-1]), key=lambda x: x[2])
            if best and 2 * (min(best[1], m[1]) - max(best[0], m[0])) > min(best[1] - best[0], m[1] - m[0]):
                groups[-1].append(m)
            else:
                groups.append([m])
        for group in groups:
            top = max(m[2] for m in group)
            found |= {m[3]: max(found.get(m[3], 0), top) for m in group if m[2] == top}
    return [(k, round(v, 9)) for k, v in sorted(found.items())]


def test_matches_comparison_with_every_template(spark):
    rng = random.Random(5)
    texts = odd_texts()
    for _, notice in license_scan.TEMPLATES:
        words = notice.split()
        texts += [notice, notice.upper().replace(" ", "  "), prose(rng, 30) + "\n" + notice + "\n" + prose(rng, 9)]
        texts += [" ".join(words[:-1]), "\n".join(words), " ".join(words * 2), "\n".join([notice, "Released under the MIT License."])]
    docs = spark.createDataFrame(document_rows(texts), DOCUMENTS)
    rows = license_scan.scan_licenses(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [(x["license"], round(x["dice"], 9)) for x in r["licenses"]] == expected(texts[r["doc_id"]]), texts[r["doc_id"]]


def test_notices_across_lines_and_inside_paragraphs(spark):
    rng = random.Random(6)
    notices = dict(license_scan.TEMPLATES[::-1]) | {"MIT": license_scan.MIT_TEXT}
    texts, names = [], []
    for name, notice in notices.items():
        words = notice.split()
        wrapped = "\n".join("# " + " ".join(words[i : i + 9]) for i in range(0, len(words), 9))
        texts += [prose(rng, 60) + "\n" + wrapped + "\n" + prose(rng, 300), " ".join(prose(rng, 50).split()) + " " + notice + " " + " ".join(prose(rng, 50).split())]
        names += [name, name]
    rows = license_scan.scan_licenses(spark.createDataFrame(document_rows(texts), DOCUMENTS)).collect()
    for r in rows:
        assert [names[r["doc_id"]]] == [x["license"] for x in r["licenses"]], texts[r["doc_id"]]


def test_close_relatives_are_told_apart(spark):
    rng = random.Random(7)
    notices = [(name, text) for name, text in license_scan.TEMPLATES if name.startswith(("CC", "GPL", "LGPL", "AGPL"))]
    texts = [form for _, n in notices for form in (n, prose(rng, 40) + "\n" + n, prose(rng, 40) + " " + n + " " + prose(rng, 40))]
    texts.append("Creative Commons Attribution 4.0 International Public License\n" + notices[0][1])
    rows = license_scan.scan_licenses(spark.createDataFrame(document_rows(texts), DOCUMENTS)).collect()
    found = {r["doc_id"]: [x["license"] for x in r["licenses"]] for r in rows}
    assert found.pop(len(texts) - 1) == ["CC-BY-4.0", notices[0][0]]
    assert found == {i: [notices[i // 3][0]] for i in range(len(texts) - 1)}


def test_empty_table(spark):
    assert license_scan.scan_licenses(spark.createDataFrame([], DOCUMENTS + ", licenses int")).collect() == []
