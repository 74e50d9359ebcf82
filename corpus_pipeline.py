"""A text corpus, filtered, deduplicated and weighed for training language models.

Each stage takes the documents that the one before kept. ``run`` writes every
stage's result as Parquet, so a lost executor costs at most one stage.

Columns other than doc_id and text go through all stages unchanged, whatever their
names (n_chars follows the text). Repeated rows are copies of each other like any
documents: one stays.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm import decontamination, language_id, mixing, near_dedup, suffix_dedup
from scrubline.llm.columns import carried
from scrubline.llm.storage import stored
from scrubline.sources.tables import read_table


TEXTS_PER_BATCH = 250
"""Whole texts are long, so fewer rows than usual go to Python at a time."""


def kept_where(docs: DataFrame, judge: Callable[[DataFrame], DataFrame], wanted: Column) -> DataFrame:
    """Rows of ``docs`` that ``judge`` gives a ``wanted`` verdict; no column of theirs is replaced by one of its own."""
    return carried(docs, ["doc_id", "text"], lambda d: judge(d).where(wanted).select(*d.columns))


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str, languages: tuple[str, ...] | None = None) -> DataFrame:
    """Documents in one of the ``languages``, or in any that the corpus has labels for; those without a letter go."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    prototypes = language_id.learned_prototypes(docs)
    wanted = prototypes if languages is None else languages
    return kept_where(docs, lambda d: language_id.identify(d, prototypes), F.col("lang_pred").isin(*wanted))


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of every group of near-copies."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)
    return near_dedup.drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without the passages that occur elsewhere; those of which nothing is left go."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXTS_PER_BATCH)

    def cut(texts: DataFrame) -> DataFrame:
        found = suffix_dedup.remove_repeats(texts).where("n_removed = 0 OR n_removed < n_bytes")
        # A cut may fall inside a character, whose remaining bytes are no text.
        text = F.when(F.col("n_removed") == 0, F.col("text")).otherwise(F.make_valid_utf8(F.col("kept_bytes").cast("string")))
        return found.withColumn("text", text).select(*texts.columns)

    left = carried(docs, ["doc_id", "text"], cut)
    return left.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else left


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that do not hold benchmark passages."""
    benchmark = read_table(spark, folder, "benchmark")
    return kept_where(docs, lambda d: decontamination.contamination(d, benchmark), ~F.col("contaminated"))


def weigh_domains(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with their rate in the final mix; those with rate 0 go."""
    labelled = mixing.labelled_domains(docs, read_table(spark, folder, "labels"))
    return mixing.mix(docs, labelled).where("rate > 0")


STAGES = [
    ("language", keep_known_languages),
    ("near copies", keep_one_near_copy),
    ("repeated passages", cut_repeated_passages),
    ("benchmark text", drop_benchmark_text),
    ("mix", weigh_domains),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), f"stage-{name.replace(' ', '-')}")
    return docs
