"""Licence notices in documents, by similarity to known templates.

Text is normalized to lower-case words. A line, a whole document, or a run of as
many words as the template has, carries a licence if its word bigrams and the
template's have a Dice coefficient of at least 0.8. That needs sets of similar
size, so most lines are ruled out by their number of words alone, and runs are
only compared in documents that have enough of the template's bigrams at all.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.columns import carrying
from scrubline.sources.tables import read_table

MIN_DICE = 0.8
MATCH = "struct<begin:int,end:int,dice:double,names:array<string>>"
MATCHES, PLACES, LICENSES = f"array<{MATCH}>", "array<struct<begin:int,end:int>>", "array<struct<license:string,dice:double>>"

MIT_TEXT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to
whom the Software is furnished to do so, subject to the following conditions: The above copyright notice and this permission
notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT
WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A
PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES
OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE
SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE."""

FREE_SOFTWARE_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU {name}General
Public License as published by the Free Software Foundation, either version {version} of the License, or (at your option) any
later version."""

#: SPDX identifier, full name's beginning and version of the GNU licences.
GNU_LICENSES = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser ", "2.1"),
    ("LGPL-3.0", "Lesser ", "3"),
    ("AGPL-3.0", "Affero ", "3"),
)

#: Short and full names of the Creative Commons licences, all in version 4.0.
CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)

#: Usual notices of common licences: SPDX identifier and text. The full texts of
#: Apache-2.0 and MPL-2.0 hold their own notice; those of the others have a sentence here.
TEMPLATES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.'),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files, to deal in the Software without restriction"),
    ("MIT", MIT_TEXT),
    *((key, f"This work is licensed under the GNU {name}General Public License, version {version}.") for key, name, version in GNU_LICENSES),
    *((key, FREE_SOFTWARE_NOTICE.format(name=name, version=version)) for key, name, version in GNU_LICENSES),
    ("BSD-3-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("BSD-3-Clause", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    *((f"CC-{short}-4.0", f"This work is licensed under a Creative Commons {name} 4.0 International License.") for short, name in CREATIVE_COMMONS),
    *((f"CC-{short}-4.0", f"Creative Commons {name} 4.0 International Public License") for short, name in CREATIVE_COMMONS),
    *((f"CC-{short}-4.0", f"Licensed under CC {short} 4.0.") for short, _ in CREATIVE_COMMONS),
    ("all-rights-reserved", "All rights reserved."),
)


def template_words(text: str) -> list[str]:
    """Normalized words of a template."""
    return re.findall(r"[^\W_]+", text.lower())


def template_bigrams(text: str) -> list[str]:
    """Distinct word bigrams of a template."""
    words = template_words(text)
    return list(dict.fromkeys(f"{a} {b}" for a, b in zip(words, words[1:])))


def size_bounds(size: int, min_dice: float = MIN_DICE) -> tuple[float, float]:
    """Least and greatest size of a set that can reach ``min_dice`` with a set of ``size``."""
    slack = 1e-9  # for rounding
    return size * min_dice / (2 - min_dice) - slack, size * (2 - min_dice) / min_dice + slack


def families(templates: list[list[str]], min_dice: float = MIN_DICE) -> list[list[int]]:
    """Indexes of ``templates`` (their bigrams), those together that one text can match at the same time."""
    bound = min_dice - (1 - min_dice) * (2 - min_dice) / min_dice - 1e-9
    alike = lambda a, b: 2 * len({*a} & {*b}) >= bound * (len(a) + len(b))
    groups: list[list[int]] = []
    for i, bigrams in enumerate(templates):
        near = [g for g in groups if any(alike(bigrams, templates[k]) for k in g)]
        groups = [g for g in groups if g not in near] + [[k for g in near for k in g] + [i]]
    return groups


@carrying("text")
def scan_licenses(docs: DataFrame, templates=TEMPLATES, min_dice: float = MIN_DICE) -> DataFrame:
    """``docs`` with ``licenses``: (license, dice) of every licence found, sorted by name.

    Compared are the document's lines, its text as a whole and all runs of the
    template's number of words, across lines or inside of them; a bigram that the
    text repeats counts each time in the text's size, once as common. Licences
    that are worded alike match the same places, so a place counts only for the
    one that fits best, or for all that fit equally well; it is the same place
    if more than half of the shorter passage is shared. dice is the best over a
    licence's places. A document without notices, or with a null text, has an
    empty list. A column of that name is replaced.
    """
    sets = [(name, template_bigrams(text), len(template_words(text)) - 1) for name, text in templates]
    constant = lambda bigrams: F.split(F.lit("\n".join(bigrams)), "\n")
    text = F.coalesce("text", F.lit(""))
    found = docs.drop("licenses").withColumn("_words", F.split(_normalized(text), " "))
    shifted = F.slice("_words", 2, F.size("_words"))
    pairs = F.zip_with("_words", shifted, lambda a, b: F.concat(a, F.lit(" "), b))
    found = found.withColumn("_pairs", F.slice(pairs, 1, F.size("_words") - 1)).drop("_words")
    found = found.withColumn("_shared", F.array_intersect("_pairs", constant(dict.fromkeys(b for _, bigrams, _ in sets for b in bigrams))))

    # Whatever its size, a passage needs this share of the template's bigrams, and so does the whole document.
    bounds = [size_bounds(len(bigrams), min_dice) for _, bigrams, _ in sets]
    possible = [F.size(F.array_intersect("_shared", constant(bigrams))) >= least for (_, bigrams, _), (least, _) in zip(sets, bounds)]
    found = found.withColumn("_possible", F.when(F.size("_shared") > 0, F.array(*possible)))
    found = found.withColumn("_lines", F.when(F.array_contains("_possible", True), _line_places(text)))

    def matches(i: int) -> Column:
        """Passages that match template ``i``, by their place among the document's bigrams."""
        (name, bigrams, length), template = sets[i], constant(sets[i][1])
        last = F.size("_pairs") - length + 1
        # A run that begins with a bigram foreign to the template is no better than the next one.
        begins = F.filter(F.sequence(F.lit(1), last), lambda at: (at == last) | F.array_contains(template, F.get("_pairs", at - 1)))
        runs = F.when(last >= 1, F.transform(begins, lambda at: F.struct(at.alias("begin"), (at + length).alias("end"))))
        whole = F.array(F.struct(F.lit(1).alias("begin"), (F.size("_pairs") + 1).alias("end")))
        fitting = F.filter(F.concat("_lines", whole), lambda p: (p["end"] - p["begin"]).between(*bounds[i]))
        common = lambda p: F.size(F.array_intersect(F.slice("_pairs", p["begin"], p["end"] - p["begin"]), template))
        dice = lambda p: 2 * common(p) / (p["end"] - p["begin"] + len(bigrams))
        each = F.transform(
            F.concat(fitting, F.coalesce(runs, F.array().cast(PLACES))),
            lambda p: F.struct(p["begin"].alias("begin"), p["end"].alias("end"), dice(p).alias("dice"), F.array(F.lit(name)).alias("names")),
        )
        return F.when(F.get("_possible", F.lit(i)), F.filter(each, lambda m: m["dice"] >= min_dice)).otherwise(F.array().cast(MATCHES))

    best = [_best_by_place(F.array_sort(F.concat(*map(matches, group)))) for group in families([bigrams for _, bigrams, _ in sets], min_dice)]
    found = found.withColumn("_found", F.when(F.col("_lines").isNotNull(), F.concat(*best)))
    highest = lambda name: F.array_max(F.transform(F.filter("_found", lambda m: m["license"] == name), lambda m: m["dice"]))
    names = F.array_sort(F.array_distinct(F.col("_found.license")))
    licenses = F.transform(names, lambda name: F.struct(name.alias("license"), highest(name).alias("dice")))
    found = found.withColumn("licenses", F.coalesce(licenses, F.array().cast(LICENSES)))
    return found.drop("_pairs", "_shared", "_possible", "_lines", "_found")


def _line_places(text: Column) -> Column:
    """Begin and end of every line that has words, among the bigrams of the whole text."""
    words = F.filter(F.transform(F.split(text, "\n"), _normalized), lambda line: line != "")
    line_of = F.flatten(F.transform(words, lambda line, i: F.array_repeat(i, F.size(F.split(line, " ")))))
    # Of each word's line number, the places where it changes.
    follows = F.zip_with(line_of, F.concat(F.array(F.lit(-1)), line_of), lambda a, b: ~a.eqNullSafe(b))
    starts = F.filter(F.transform(follows, lambda new, i: F.when(new, i + 1)), F.isnotnull)
    following = F.slice(starts, 2, F.size(starts))
    return F.slice(F.zip_with(starts, following, lambda a, b: F.struct(a.alias("begin"), (b - 1).alias("end"))), 1, F.size(words))


def _best_by_place(matches: Column) -> Column:
    """Distinct (license, dice) of the best of each group of ``matches`` at one place; these are in order of begin."""
    none = F.array().cast(LICENSES)
    pairs = lambda m: F.transform(m["names"], lambda name: F.struct(name.alias("license"), m["dice"].alias("dice")))
    shared = lambda a, b: F.least(a["end"], b["end"]) - F.greatest(a["begin"], b["begin"])
    shorter = lambda a, b: F.least(a["end"] - a["begin"], b["end"] - b["begin"])
    both = lambda a, b: F.struct(b["begin"], b["end"], b["dice"], F.array_union(a["names"], b["names"]).alias("names"))

    def step(state: Column, m: Column) -> Column:
        now = state["now"]
        better = F.when(m["dice"] > now["dice"], m).when(m["dice"] == now["dice"], both(now, m)).otherwise(now)
        same = now.isNotNull() & (2 * shared(now, m) > shorter(now, m))
        return F.struct(
            F.when(same, state["done"]).otherwise(F.array_union(state["done"], F.coalesce(pairs(now), none))).alias("done"),
            F.when(same, better).otherwise(m).alias("now"),
        )

    nowhere = F.lit(None).cast(MATCH)
    return F.aggregate(matches, F.struct(none.alias("done"), nowhere.alias("now")), step, lambda s: F.array_union(s["done"], F.coalesce(pairs(s["now"]), none)))


def _normalized(text: Column) -> Column:
    return F.btrim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in every document."""
    return scan_licenses(read_table(spark, folder, "documents").select("doc_id", "text")).drop("text")
