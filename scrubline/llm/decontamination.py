"""Benchmark passages in training documents, by a prefix-filtered join.

A benchmark item is cut into windows of 13 words. A document can hold a window
only if it holds all of the window's five-word shingles, so it is enough to
look where the document has the rarest of them: a prefix of length one in the
order of rarity. Positions that fit are verified word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.columns import carrying
from scrubline.llm.literals import array_literal
from scrubline.llm.storage import stored
from scrubline.sources.tables import read_table

WINDOW, SHINGLE = 13, 5
FILTER_BITS, MAX_FILTER_BITS = 1 << 20, 1 << 26
"""Least and greatest size of the bit filter that spares most document positions the join.

It has at least 12 bits for each of the benchmark's shingles, up to 5.6 million of them
(8 MB); beyond, more positions pass and are sorted out by the join.
"""
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Runs of ASCII letters, digits and any non-ASCII characters, with A to Z in lower case; none for null."""
    lowered = F.translate(F.coalesce(text, F.lit("")), CAPITALS, SMALL)
    return F.array_remove(F.split(lowered, r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"), "")


def _shingle(hashes: str, first: Column, i: Column, size: int) -> Column:
    return F.xxhash64(first, *[F.get(hashes, i + k) for k in range(1, size)])


def _shingles(hashes: str, size: int) -> Column:
    """Hash of every run of ``size`` words, in order, from the words' hashes."""
    every = F.transform(hashes, lambda first, i: _shingle(hashes, first, i, size))
    return F.slice(every, 1, F.greatest(F.size(hashes) - (size - 1), F.lit(0)))


def benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """Windows of all items: item_id, window (its words, joined), size, hashes (of its words)."""
    items = benchmark.select("item_id", words_of(F.col("text")).alias("_words")).where(F.size("_words") > 0)
    size = F.least(F.lit(WINDOW), F.size("_words"))
    placed = items.select("item_id", "_words", size.alias("size"), F.explode(F.sequence(F.lit(1), F.size("_words") - size + 1)).alias("_at"))
    window = placed.select("item_id", "size", F.slice("_words", F.col("_at"), F.col("size")).alias("_window"))
    return window.select(
        "item_id", "size", F.array_join("_window", " ").alias("window"), F.transform("_window", lambda w: F.xxhash64(w)).alias("hashes")
    ).distinct()


def _window_shingles(windows: DataFrame, length: int) -> DataFrame:
    """Shingles of ``length`` words of the windows that are looked for with that length."""
    fits = F.least(F.col("size"), F.lit(SHINGLE)) == length
    own = windows.where(fits).select("window", "size", "hashes").distinct()
    return own.select("window", "size", F.posexplode(_shingles("hashes", length)).alias("offset", "shingle"))


def _filter_places(shingle: Column, size: int) -> list[Column]:
    """The three bits that stand for a shingle, from different parts of its hash."""
    return [F.pmod(F.shiftrightunsigned(shingle, shift), F.lit(size)) for shift in (0, 19, 38)]


def _bit_filter(shingles: DataFrame) -> list[int]:
    """Bits of all shingles, packed into longs; at most MAX_FILTER_BITS / 64 rows reach the driver, one after another."""
    distinct = shingles.select("shingle").distinct()
    size = min(max(FILTER_BITS, 1 << (12 * distinct.count()).bit_length()), MAX_FILTER_BITS)
    places = distinct.select(F.explode(F.array(*_filter_places(F.col("shingle"), size))).alias("place"))
    rows = places.groupBy(F.shiftright("place", 6).alias("at")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 AS INT))")).alias("bits")
    )
    packed = [0] * (size // 64)
    for row in rows.toLocalIterator():
        packed[row["at"]] = row["bits"]
    return packed


def _passes(shingle: Column, packed: list[int]) -> Column:
    """Whether all bits of a shingle are set: true for those in the filter, and for few others."""
    bits = array_literal(packed, "bigint")
    is_set = lambda place: F.getbit(F.get(bits, F.shiftright(place, 6).cast("int")), F.pmod(place, F.lit(64)).cast("int")) == 1
    return F.forall(F.array(*_filter_places(shingle, 64 * len(packed))), is_set)


def _positions(words: DataFrame, shingles: DataFrame, length: int) -> DataFrame:
    """Document positions of the windows' shingles, each with the words around it."""
    packed = _bit_filter(shingles)
    hashed = words.withColumn("_hashes", F.transform("_words", lambda w: F.xxhash64(w)))
    every = F.transform(_shingles("_hashes", length), lambda h, i: F.struct(h.alias("shingle"), i.alias("at")))
    near = hashed.withColumn("_near", F.filter(every, lambda s: _passes(s["shingle"], packed))).drop("_hashes")
    first = lambda at: F.greatest(at - (WINDOW - 1), F.lit(0))
    around = lambda s: F.struct(s["shingle"], s["at"], first(s["at"]).alias("begin"), F.slice("_words", first(s["at"]) + 1, F.lit(2 * WINDOW)).alias("around"))
    rows = near.select("doc_id", "_text", F.inline(F.transform("_near", around)))
    return rows.join(shingles.select("shingle").distinct(), "shingle")


def find_windows(docs: DataFrame, benchmark: DataFrame) -> tuple[DataFrame, DataFrame]:
    """All occurrences of benchmark windows in ``docs``: (occurrences, windows).

    Occurrences have doc_id, _text (hash of the text, which tells rows with a
    repeated id apart), begin (word index), size and window.
    """
    windows = stored(benchmark_windows(benchmark), "benchmark-windows")
    words = docs.select("doc_id", F.xxhash64("text").alias("_text"), words_of(F.col("text")).alias("_words"))
    found = None
    lengths = windows.select(F.least(F.col("size"), F.lit(SHINGLE)).alias("length")).distinct().collect()
    for length in sorted(r["length"] for r in lengths) or [SHINGLE]:
        shingles = _window_shingles(windows, length)
        positions = stored(_positions(words, shingles, length), "shingle-positions")
        counts = positions.groupBy("shingle").agg(F.count("*").alias("n"))
        # A window with a shingle that no document has cannot occur: the left join leaves its count null, and so least.
        rarity = F.struct(F.coalesce("n", F.lit(0)).alias("n"), "shingle", "offset")
        prefix = shingles.join(counts, "shingle", "left").groupBy("window", "size").agg(F.min(rarity).alias("_rarest"))
        prefix = prefix.where("_rarest.n > 0").select("window", "size", "_rarest.shingle", "_rarest.offset")
        start = F.col("at") - F.col("offset")
        same = F.array_join(F.slice("around", start - F.col("begin") + 1, F.col("size")), " ") == F.col("window")
        part = positions.join(prefix, "shingle").where(start >= 0).where(same)
        part = part.select("doc_id", "_text", start.alias("begin"), "size", "window")
        found = part if found is None else found.unionByName(part)
    return found, windows


@carrying("doc_id", "text")
def contamination(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with n_words, n_hit, n_items, items_sha256 and contaminated.

    n_hit counts the words inside any occurrence of a window; an item of fewer
    than 13 words is one window, an item without words none. A document is
    contaminated if at least a twentieth of its words are hit. items_sha256
    digests the sorted ids of the items found; items without an id count for
    hits only. A null text has no words. Columns of these names are replaced.
    """
    occurrences, windows = find_windows(docs, benchmark)
    occurrences = stored(occurrences.distinct(), "benchmark-hits")
    key = ["doc_id", "_text"]
    spans = occurrences.groupBy(*key).agg(F.sort_array(F.collect_set(F.struct("begin", "size"))).alias("_spans"))
    none = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
    end = lambda s: s["begin"] + s["size"]
    fold = lambda a, s: F.struct(
        F.greatest(a["end"], end(s)).alias("end"),
        (a["n"] + F.greatest(end(s) - F.greatest(a["end"], s["begin"]), F.lit(0))).alias("n"),
    )
    hits = spans.select(*key, F.aggregate("_spans", none, fold, lambda a: a["n"]).cast("long").alias("n_hit"))
    ids = windows.where(F.col("item_id").isNotNull()).select("window", F.col("item_id").cast("string").alias("_item"))
    items = occurrences.select(*key, "window").distinct().join(ids, "window").groupBy(*key)
    items = items.agg(F.sort_array(F.collect_set("_item")).alias("_items"))

    kept = [c for c in docs.columns if c not in ("n_words", "n_hit", "n_items", "items_sha256", "contaminated")]
    result = docs.select(*kept, F.size(words_of(F.col("text"))).cast("long").alias("n_words"), F.xxhash64("text").alias("_hash"))
    for found in (hits, items):
        found = found.withColumnsRenamed({"doc_id": "_id", "_text": "_key"})
        same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_hash") == F.col("_key"))
        result = result.join(found, same, "left").drop("_id", "_key")
    result = result.withColumns(
        {
            "n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"),
            "n_items": F.when(F.col("_items").isNull(), 0).otherwise(F.size("_items")).cast("long"),
            "items_sha256": F.sha2(F.coalesce(F.array_join("_items", ","), F.lit("")).cast("binary"), 256),
        }
    )
    judged = (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))
    return result.withColumn("contaminated", judged).drop("_hash", "_items")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document is benchmark text."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return contamination(docs, read_table(spark, folder, "benchmark")).drop("text")
