"""Lines that many documents share, such as menus, footers and disclaimers.

Every line is reduced to a key and the key to a hash. Lines whose key occurs in
several documents go, except in one document. Only hashes and positions are
grouped and joined; each text is then put together again from the positions that
stay.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.columns import carrying
from scrubline.llm.storage import stored
from scrubline.sources.tables import read_table

WHITE_SPACE = " \t\n\x0b\f\r"
MIN_CHARS = 20
"""Shorter keys, such as a lone bracket or a bullet, are too common to mean anything."""
MIN_DOCUMENTS = 3


def line_keys(docs: DataFrame, min_chars: int = MIN_CHARS) -> DataFrame:
    """Every line with a key of ``min_chars`` characters or more: doc_id, text_hash, position, key_a and key_b.

    A key is the line in lower case (A to Z only) without white space at its
    ends. It is given as a 128-bit hash in two columns. Rows without a doc_id are
    left out.
    """
    lowered = F.split(F.translate("text", ascii_uppercase, ascii_lowercase), "\n")
    lines = docs.where("doc_id IS NOT NULL").select("doc_id", F.xxhash64("text").alias("text_hash"), F.posexplode(lowered).alias("position", "line"))
    keys = lines.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE))).where(F.char_length("line") >= min_chars)
    return keys.select("doc_id", "text_hash", "position", F.xxhash64("line").alias("key_a"), F.xxhash64(F.lit("b"), "line").alias("key_b"))


@carrying("doc_id", "text")
def drop_shared_lines(docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS) -> DataFrame:
    """``docs`` without the lines that ``min_documents`` or more documents share, plus n_lines and n_dropped.

    The document with the greatest doc_id keeps such a line, as often as it has
    it. The other lines stay in their order. n_lines counts the lines before
    any are dropped; a null or empty text is one empty line and becomes ''. Rows
    with the same doc_id count as one document. A row without a doc_id counts as
    none and keeps all its lines. Other columns stay as they are, but columns
    named n_lines or n_dropped are replaced.
    """
    # Both stored, so that the join deals the lines out anew and Spark can split one that very many documents share.
    keys = stored(line_keys(docs, min_chars), "line-keys")
    shared = keys.groupBy("key_a", "key_b").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
    shared = stored(shared.where(F.col("n") >= min_documents).drop("n"), "shared-lines")
    # A set, since a row may be repeated any number of times.
    dropped = (
        keys.join(shared, ["key_a", "key_b"])
        .where("doc_id < keeper")
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("position").alias("dropped"))
    )

    lines = F.split(F.coalesce("text", F.lit("")), "\n").alias("lines")
    rows = docs.select(*[c for c in docs.columns if c != "text"], F.xxhash64("text").alias("text_hash"), lines)
    found = rows.join(dropped, ["doc_id", "text_hash"], "left")
    positions = F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), "dropped")
    kept = F.when(F.col("dropped").isNull(), F.col("lines")).otherwise(F.transform(positions, lambda i: F.get("lines", i)))
    columns = [F.array_join(kept, "\n").alias(c) if c == "text" else F.col(c) for c in docs.columns]
    n_dropped = F.when(F.col("dropped").isNull(), 0).otherwise(F.size("dropped"))
    return found.select(*columns, F.size("lines").cast("long").alias("n_lines"), n_dropped.cast("long").alias("n_dropped"))


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines, those dropped as shared with others, and a digest of what is left."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_shared_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
