"""Quality rules for documents and for the hosts that they come from.

Each document is judged by rules on its own text. The share of failures per
host is shrunk towards a beta prior fitted to all hosts, so that a host with
few documents is not condemned by two bad ones, and the documents of a host
that mostly fails go with it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.columns import carried
from scrubline.llm.storage import stored
from scrubline.sources.tables import read_table

MIN_WORDS, MAX_REPEATED_PERCENT, MAX_HOST_RATE = 50, 50, 0.5
SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"


def _count_of(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` without its text, with n_words and the four counts that the rules use.

    Everything is counted inside the row, so nothing is shuffled. Three-word
    windows are compared by 64-bit hashes. Repeated windows are found by
    sorting them with their positions, in texts that have any.
    """
    others = [c for c in docs.columns if c not in ("text", *STATISTICS)]
    text = F.col("_text")
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACE)) != "")
    trimmed = F.btrim(text, F.lit(SPACE))
    counted = docs.select(*others, F.coalesce("text", F.lit("")).alias("_text")).select(
        *others,
        (F.length(text) - _count_of(text, SPACE)).alias("word_chars"),
        _count_of(text, SYMBOLS).alias("n_symbols"),
        F.transform(
            F.when(trimmed != "", F.split(trimmed, r"[ \t\n\x0B\f\r]+")).otherwise(F.array().cast("array<string>")),
            lambda word: F.xxhash64(word),
        ).alias("_words"),
        lines.alias("_lines"),
    )
    counts = [*others, "word_chars", "n_symbols", "n_words", "n_dup_lines"]
    window = lambda word, i: F.xxhash64(word, F.get("_words", i + 1), F.get("_words", i + 2))
    windows = F.slice(F.transform("_words", window), 1, F.greatest(F.size("_words") - 2, F.lit(0)))
    hashed = counted.select(
        *counts[:-2],
        F.size("_words").alias("n_words"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        windows.alias("_windows"),
    )
    placed = F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    by_hash = hashed.select(*counts, F.when(repeats, placed).alias("_placed"))
    same = lambda w, k: (F.get("_placed", k + 1)["h"] == w["h"]) | (F.get("_placed", k - 1)["h"] == w["h"])
    at = F.sort_array(F.transform(F.filter("_placed", lambda w, k: F.coalesce(same(w, k), F.lit(False))), lambda w: w["i"]))
    found = by_hash.select(*counts, at.alias("_at"))
    covered = lambda i, k: F.least(F.lit(3), F.coalesce(F.get("_at", k + 1) - i, F.lit(3)))
    total = F.aggregate(F.transform("_at", covered), F.lit(0), lambda a, b: a + b)
    return found.select(*others, *[F.col(c).cast("long").alias(c) for c in STATISTICS[:-1]], F.coalesce(total, F.lit(0)).cast("long").alias("n_repeat_words"))


STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def judge(docs: DataFrame, host: str = "source", max_host_rate: float = MAX_HOST_RATE) -> DataFrame:
    """``docs`` without its text, with its statistics, base_failed, host_rate and kept.

    base_failed: fewer than 50 words, or more than half of them in repeated
    three-word windows. host_rate: the host's share of failed documents after
    shrinking; documents of hosts above ``max_host_rate`` are not kept. A
    document without a host has a null rate and is judged by its text alone.
    A null text counts as empty.
    """
    return carried(docs, ["text", host], lambda d: _judged(d, host, max_host_rate))


def _judged(docs: DataFrame, host: str, max_host_rate: float) -> DataFrame:
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    judged = stored(text_statistics(docs).drop("base_failed", "host_rate", "kept").withColumn("base_failed", failed), "text-statistics")
    hosts = judged.where(F.col(host).isNotNull()).groupBy(F.col(host).alias("_host"))
    hosts = stored(hosts.agg(F.count("*").alias("n"), F.count_if("base_failed").alias("bad")), "hosts")
    prior = hosts.agg(F.avg(F.col("bad") / F.col("n")).alias("mean"), F.var_samp(F.col("bad") / F.col("n")).alias("var"))
    bad, good = beta_prior(*prior.first())
    rates = hosts.select("_host", ((F.col("bad") + bad) / (F.col("n") + bad + good)).alias("host_rate"))
    kept = ~F.col("base_failed") & (F.coalesce("host_rate", F.lit(0.0)) <= max_host_rate)
    return judged.join(rates, F.col(host) == F.col("_host"), "left").drop("_host").withColumn("kept", kept)


def beta_prior(mean: float | None, variance: float | None) -> tuple[float, float]:
    """Pseudo-counts of failed and good documents, by the method of moments.

    Hosts that do not differ, or too few hosts to tell, give the weight of 100 documents.
    """
    if mean is None:
        return 1.0, 1.0
    spread = mean * (1 - mean)
    weight = min(100.0, max(1.0, spread / variance - 1)) if variance and spread else 100.0
    return mean * weight, (1 - mean) * weight


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The rules' counts and verdict for every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "source", "text")
    return judge(docs).select("doc_id", *STATISTICS, "base_failed", "kept", "host_rate")
