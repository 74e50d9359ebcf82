"""Groups of near-copies among documents.

Documents are compared by their sets of word shingles. Equal sets are merged
first. SuperMinHash signatures, cut into bands, then find the sets that can be
similar; every link is confirmed on the full sets, and linked documents form
groups, from which the one with the least id stays.

Sets that share a band, directly or through others, form a cloud. A small
cloud is compared completely in one task. A large one, such as thousands of
copies of one page, is dealt out to many tasks and compared in two steps: all
with a few members, which joins most of it to one group, and then what is still
outside of that group with all that share a band with it. Both sides are dealt
to blocks of bounded size, so no task grows with the cloud, and no pairs are listed.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.columns import carrying
from scrubline.llm.components import connected_components
from scrubline.llm.shingles import mix, shingle_sets
from scrubline.llm.storage import narrowed, stored
from scrubline.llm.superminhash import signatures
from scrubline.sources.tables import read_table

SHINGLE_WORDS, PERCENT = 5, 80
BANDS, BAND_ROWS = 28, 5
"""Sets with a similarity of 0.8 share none of the 28 bands once in 60,000 times."""
BLOCK_SHINGLES = 1 << 16
"""A cloud with more shingles in all is dealt out to several tasks."""
SKETCHED_TEXTS = 500
"""Texts whose sets are in memory together."""
BROADCAST_COPIES = 500_000
"""At most so many ids and hashes of copies, some 50 MB in an executor, are broadcast."""
PIVOTS = 32
"""Members with which all of a large cloud is compared at first."""


def _encoded(texts: pd.Series) -> list[bytes]:
    return [t.encode("utf-8", "surrogatepass") for t in texts.fillna("")]


def sketches(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, text_hash, n_shingles, set_a and set_b (a 128-bit digest of the set) and bands."""

    def sketch_some(texts: pd.Series) -> pd.DataFrame:
        sets = shingle_sets(_encoded(texts), shingle_words)
        rows = signatures(sets, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
        bands = np.zeros(rows.shape[:2], np.uint64)
        for k in range(BAND_ROWS):
            bands = mix(bands * np.uint64(3) + rows[:, :, k])
        digest = lambda seed: np.array([mix(s ^ np.uint64(seed)).sum(dtype=np.uint64) for s in sets], np.uint64)
        return pd.DataFrame(
            {
                "n_shingles": np.array([len(s) for s in sets], np.int64),
                "set_a": digest(1).view(np.int64),
                "set_b": digest(2).view(np.int64),
                "bands": list(bands.view(np.int64)),
            }
        )

    @F.pandas_udf("n_shingles long, set_a long, set_b long, bands array<long>")
    def sketch(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([sketch_some(texts[i : i + SKETCHED_TEXTS]) for i in range(0, max(1, len(texts)), SKETCHED_TEXTS)])

    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), sketch("text").alias("s")).select("doc_id", "text_hash", "s.*")


def _clouds(sets: DataFrame) -> DataFrame:
    """Sets that share a band, directly or through others: node, cloud."""
    banded = sets.select("node", F.posexplode("bands").alias("band", "value"))
    first = banded.groupBy("band", "value").agg(F.min("node").alias("first"), F.max("node").alias("last"))
    # Stored, so that the join deals both sides out anew and Spark can split a band that many sets share.
    first = stored(first.where("first < last").drop("last"), "shared-bands")
    pairs = banded.join(first, ["band", "value"]).where("node <> first")
    return connected_components(pairs.select("node", "first")).withColumnRenamed("root", "cloud")


def _matches(index: tuple[np.ndarray, np.ndarray, int], values: np.ndarray) -> np.ndarray:
    """Number of ``values`` in each of the indexed sets."""
    flat, owner, n = index
    low, high = np.searchsorted(flat, values, "left"), np.searchsorted(flat, values, "right")
    counts = high - low
    ends = np.cumsum(counts)
    places = np.arange(ends[-1] if len(ends) else 0) + np.repeat(low - ends + counts, counts)
    return np.bincount(owner[places], minlength=n)


def links_within(nodes: np.ndarray, groups: np.ndarray, sets: list[np.ndarray], native: np.ndarray, visits: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Enough links between visiting and native sets to join all that belong together.

    ``groups``: sets with the same number are known to be linked and are not compared again.
    """
    parent: dict[int, int] = {}

    def find(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    at_home = np.flatnonzero(native)
    if not len(at_home):  # long texts can be fewer than the blocks of their cloud
        return []
    flat = np.concatenate([sets[i] for i in at_home])
    sizes = np.array([len(sets[i]) for i in at_home])
    order = np.argsort(flat)
    index = flat[order], np.repeat(np.arange(len(at_home)), sizes)[order], len(at_home)
    found = []
    for i in np.flatnonzero(visits):
        common = _matches(index, sets[i])
        near = (100 * common >= percent * (len(sets[i]) + sizes - common)) & (groups[at_home] != groups[i])
        for j in at_home[near]:
            a, b = find(int(groups[i])), find(int(groups[j]))
            if a != b:
                parent[a] = b
                found.append((int(nodes[i]), int(nodes[j])))
    return found


def _links(members: DataFrame, docs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """Confirmed links (a, b) of ``members``: node, text_hash, known and shares.

    A share is a set of members to compare: share (its number), natives and
    visitors (numbers of blocks) and visits. Each block of visitors meets each
    block of natives in a group of its own.
    """
    texts = narrowed(docs.select(F.col("doc_id").alias("node"), "text"), members.select("node"), "node")
    known = members.join(texts.withColumn("text_hash", F.xxhash64("text")), ["node", "text_hash"])
    dealt = known.select("node", "known", "text", F.inline("shares"))
    home = F.pmod(F.xxhash64("node"), F.col("natives")).cast("int")
    away = F.pmod(F.xxhash64(F.lit("visitor"), "node"), F.col("visitors")).cast("int")
    meeting = lambda i, j: F.struct(i.alias("at"), j.alias("guests"), (i == home).alias("native"), (F.col("visits") & (j == away)).alias("visiting"))
    as_native = F.transform(F.sequence(F.lit(0), F.col("visitors") - 1), lambda j: meeting(home, j))
    as_visitor = F.transform(F.filter(F.sequence(F.lit(0), F.col("natives") - 1), lambda i: F.col("visits") & (i != home)), lambda i: meeting(i, away))
    dealt = dealt.select("node", "known", "text", "share", (F.col("natives") * F.col("visitors")).alias("n"), F.inline(F.concat(as_native, as_visitor)))
    # Small shares are compared together in one task call; large ones have several.
    packs = max(16, dealt.sparkSession.sparkContext.defaultParallelism * 8)
    key = F.when(F.col("n") == 1, F.pmod(F.xxhash64("share"), F.lit(packs))).otherwise(F.xxhash64("share", "at", "guests"))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        found: list[tuple[int, int]] = []
        for _, own in group.groupby(["share", "at", "guests"]):
            if not (own["native"].any() and own["visiting"].any()):
                continue
            sets = shingle_sets(_encoded(own["text"]), shingle_words)
            columns = (own[c].to_numpy() for c in ("native", "visiting"))
            found += links_within(own["node"].to_numpy(), own["known"].to_numpy(), sets, *columns, percent)
        return pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    columns = ["node", "share", "at", "guests", "native", "visiting", "known", "text"]
    return dealt.select(key.alias("key"), *columns).groupBy("key").applyInPandas(compare, "a long, b long")


def _shares_outside(rest: DataFrame) -> DataFrame:
    """Members with the shares that compare those who visit with all that can be similar to them.

    ``rest``: node, text_hash, n_shingles, bands, cloud, known and visits. Only
    sets that share a band can be similar, so each band value makes a share.
    Where many values are common to the same members, the cloud as a whole is
    one share instead, if fewer shingles are sent that way.
    """
    own = ["node", "text_hash", "n_shingles", "cloud", "known", "visits"]
    whole = rest.select(*own, F.lit(-1).alias("band"), F.col("cloud").alias("value"))
    every = whole.union(rest.select(*own, F.posexplode("bands").alias("band", "value")))
    every = every.withColumn("share", F.xxhash64("cloud", "band", "value")).withColumn("banded", F.col("band") >= 0)
    blocks = lambda shingles: F.ceil(F.col(shingles) / BLOCK_SHINGLES).cast("int")
    sizes = (
        every.groupBy("cloud", "banded", "share")
        .agg(
            F.sum("n_shingles").alias("all"),
            F.sum(F.when(F.col("visits"), F.col("n_shingles"))).alias("visiting"),
            F.min("known").alias("least"),
            F.max("known").alias("most"),
        )
        .where("visiting > 0 AND least < most")
        .withColumns({"natives": blocks("all"), "visitors": blocks("visiting")})
    )
    sizes = stored(sizes.select("cloud", "banded", "share", "all", "visiting", "natives", "visitors"), "share-sizes")
    sent = F.col("all").cast("double") * F.col("visitors") + F.col("visiting").cast("double") * F.col("natives")
    sums = sizes.groupBy("cloud").agg(*[F.coalesce(F.sum(F.when(F.col("banded") == b, sent)), F.lit(0.0)).alias(n) for b, n in ((True, "by_band"), (False, "as_whole"))])
    chosen = sizes.join(sums, "cloud").where(F.col("banded") == (F.col("by_band") < F.col("as_whole")))
    chosen = stored(chosen.select("share", "natives", "visitors"), "shares")
    dealt = every.select("node", "text_hash", "known", "visits", "share").join(chosen, "share")
    return dealt.groupBy("node", "text_hash", "known").agg(F.collect_list(F.struct("share", "natives", "visitors", "visits")).alias("shares"))


def find_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of near-copies: doc_id, text_hash, n_shingles, component_id and kept for every row of ``docs``.

    Two documents are linked if their sets of distinct shingles have at least
    ``percent`` hundredths of their union in common. A text with fewer words
    than a shingle has the whole of it as its only one; null texts and texts
    without words have none and are linked with nothing. component_id is the
    least doc_id reachable over links, kept marks the document that has it.
    Rows that share a doc_id count as one document with several texts; text_hash
    tells these apart. A row without a doc_id is linked with nothing: its
    component_id is null, and it is kept.
    """
    sketched = stored(sketches(docs, shingle_words), "sketches")
    same_set = ["n_shingles", "set_a", "set_b"]
    usable = sketched.where((F.col("n_shingles") > 0) & F.col("doc_id").isNotNull())
    sets = usable.groupBy(*same_set).agg(F.min(F.struct("doc_id", "text_hash")).alias("first"), F.any_value("bands").alias("bands"))
    sets = stored(sets.select(*same_set, F.col("first.doc_id").alias("node"), "first.text_hash", "bands"), "shingle-sets")

    clouds = _clouds(sets).join(sets.select("node", "text_hash", "n_shingles"), "node")
    sizes = clouds.groupBy("cloud").agg(F.count("*").alias("size"), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    chance = F.pmod(F.xxhash64(F.lit("pivot"), "node"), F.lit(1 << 20)) / float(1 << 20)
    visits = (F.col("blocks") == 1) | (chance * F.col("size") < PIVOTS)
    share = F.struct(F.col("cloud").alias("share"), F.col("blocks").alias("natives"), F.lit(1).alias("visitors"), visits.alias("visits"))
    members = stored(clouds.join(sizes, "cloud").select("node", "text_hash", "cloud", "blocks", F.array(share).alias("shares")), "clouds")
    links = stored(_links(members.withColumn("known", F.col("node")), docs, shingle_words, percent), "near-links")
    groups = connected_components(links)

    large = members.where("blocks > 1").select("node", "cloud").join(groups, "node", "left").withColumn("known", F.coalesce("root", "node")).drop("root")
    main = large.groupBy("cloud", "known").count().groupBy("cloud").agg(F.max_by("known", F.struct("count", "known")).alias("main"))
    rest = stored(large.join(main, "cloud").withColumn("visits", F.col("known") != F.col("main")).drop("main"), "clouds")
    if rest.where("visits").limit(1).count():
        touched = rest.where("visits").select("cloud").distinct()
        rest = rest.join(touched, "cloud", "left_semi").join(sets.select("node", "text_hash", "n_shingles", "bands"), "node")
        late = _links(stored(_shares_outside(stored(rest, "clouds")), "clouds"), docs, shingle_words, percent)
        groups = connected_components(groups.toDF("a", "b").union(links).union(late))

    roots = groups.withColumnRenamed("root", "component")
    merged = sets.select(*same_set, "node").join(roots, "node", "left").select(*same_set, F.coalesce("component", "node").alias("component"))
    found = sketched.select("doc_id", "text_hash", *same_set).join(merged, same_set, "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")
    return found.select("doc_id", "text_hash", "n_shingles", component).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))
    )


@carrying("doc_id", "text")
def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one document of every group of near-copies, the one with the least doc_id.

    Rows that agree in doc_id and text become one; different texts under one
    doc_id all stay, unless they are near-copies of a document with a lesser one.
    Documents without words and rows without a doc_id all stay.
    """
    found = find_near_copies(docs, shingle_words, percent).where("doc_id IS NOT NULL")
    verdicts = found.groupBy("doc_id", "text_hash").agg(F.bool_and("kept").alias("kept"), F.count("*").alias("rows"))
    # Most documents stay as they are, so only the others are looked up.
    touched = stored(verdicts.where("NOT kept OR rows > 1").drop("rows"), "copied-documents").toDF("_id", "_hash", "_kept")
    if touched.limit(BROADCAST_COPIES + 1).count() <= BROADCAST_COPIES:
        touched = F.broadcast(touched)
    same = (F.col("doc_id") == F.col("_id")) & (F.xxhash64("text") == F.col("_hash"))
    others = docs.join(touched, same, "left_anti")
    if not touched.where("_kept").limit(1).count():
        return others
    repeated = docs.join(touched.where("_kept"), same, "left_semi")
    return others.union(repeated.withColumn("_hash", F.xxhash64("text")).dropDuplicates(["doc_id", "_hash"]).drop("_hash"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80 % of their two-word shingles: doc_id, n_shingles, component_id, kept."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return find_near_copies(docs, shingle_words=2).drop("text_hash")
