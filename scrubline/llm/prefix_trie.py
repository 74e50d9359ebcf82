"""The trie of conversations: every beginning that occurs, with its place in the tree and who shares it.

Training on conversations that begin alike repeats work, which the trie measures.
A conversation becomes the row of its prefixes' hashes. Sorted by these rows,
conversations that share a prefix stand side by side, and the numbers of prefixes
that neighbours have in common tell how far each group reaches: a sparse table
gives the least of any run of these numbers at once, so the two ends of a group
are found by binary search, each prefix on its own.

The sorted rows are cut into parts of bounded size. A prefix that reaches over
several parts gets a partial result in each, and these are added up.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from scrubline.llm.shingles import mix
from scrubline.llm.storage import stored

PART_NODES = 1 << 19
"""Prefixes in one part of the sorted conversations."""
ID_BYTES = 16
ROOT = bytes(ID_BYTES)
WORD = r"[^\x20\x09-\x0D]+"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: conv_id, path and words.

    ``turns`` has conv_id, turn, role and text. They are put in order by turn, a
    null one first and equal ones by a hash of role and text; a null role or text
    counts as ''. Rows without a conv_id are left out. ``conversations`` (conv_id) adds
    those without any turn.

    path holds the ids of the conversation's prefixes, the empty one first, each
    a hash of ``ID_BYTES`` bytes over role and text of all turns so far. words has
    the number of words of each turn.
    """
    said = [F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    words = F.regexp_count(said[1], F.lit(WORD)).cast("long")
    turn = F.struct("turn", F.xxhash64(*said).alias("a"), F.xxhash64(F.lit("b"), *said).alias("b"), words.alias("words"))
    rows = turns.where("conv_id IS NOT NULL").select("conv_id", turn.alias("turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.where("conv_id IS NOT NULL").select("conv_id").distinct(), allowMissingColumns=True)
    # collect_list leaves out the null turn of a conversation that was only named.
    dialogues = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    @F.pandas_udf("binary")
    def path(firsts: pd.Series, seconds: pd.Series) -> pd.Series:
        return pd.Series([prefix_ids(a, b) for a, b in zip(firsts, seconds)], dtype=object)

    return dialogues.select("conv_id", path("turns.a", "turns.b").alias("path"), F.col("turns.words").alias("words"))


def prefix_ids(first: np.ndarray, second: np.ndarray) -> bytes:
    """Ids of all prefixes of one conversation, from two 64-bit hashes of each turn.

    Each turn's hashes are scrambled with its place and added up, so a prefix's id
    tells the order of its turns.
    """
    places = mix(np.arange(1, len(first) + 1, dtype=np.uint64))
    sums = [np.cumsum(mix(np.asarray(h, np.int64).view(np.uint64) ^ places)) for h in (first, second)]
    return ROOT + np.stack(sums, axis=1).astype(">u8").tobytes()


class RangeMinimum:
    """A sparse table: the least value of every run whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self.levels = [values]
        while (step := 1 << (len(self.levels) - 1)) * 2 <= len(values):
            last = self.levels[-1]
            self.levels.append(np.minimum(last[:-step], last[step:]))

    def least(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Least value from ``first`` to ``last``, both included, for each pair."""
        level = np.frexp(last - first + 1)[1] - 1
        found = np.empty(len(first), self.levels[0].dtype)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.levels[k][first[at]], self.levels[k][last[at] - (1 << k) + 1])
        return found

    def reach(self, start: np.ndarray, above: np.ndarray, step: int) -> np.ndarray:
        """How many values from ``start`` on, going by ``step`` (1 or -1), are all greater than ``above``."""
        count = np.zeros(len(start), np.int64)
        for k in range(len(self.levels) - 1, -1, -1):
            begin = start + step * count - (0 if step > 0 else (1 << k) - 1)
            fits = (begin >= 0) & (begin < len(self.levels[k]))
            fits[fits] = self.levels[k][begin[fits]] > above[fits]
            count += fits.astype(np.int64) << k
        return count


def _within(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, ``length`` numbers of it, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)


def part_nodes(part: pd.DataFrame) -> pd.DataFrame:
    """Partial results of all prefixes in one part of the sorted conversations.

    ``part`` has path, words, n (conversations with this path) and conv_id (the
    least of them). The row before the part, if there is one, comes with n = 0: it
    only tells which prefixes began in an earlier part.
    """
    part = part.iloc[sorted(range(len(part)), key=part["path"].to_list().__getitem__)]
    paths, n = part["path"].to_list(), part["n"].to_numpy(np.int64)
    guest = int(n[0] == 0)
    sizes = np.array([len(p) // ID_BYTES for p in paths])
    begins = np.cumsum(sizes) - sizes
    ids = np.frombuffer(b"".join(paths), np.uint64).reshape(-1, 2)
    # words[begins[i] + k] belongs to the turn that ends prefix k of row i; the empty prefix has none.
    words = np.fromiter(chain.from_iterable(chain((0,), w) for w in part["words"]), np.int64, len(ids))
    told = np.concatenate(([0], np.cumsum(words)))
    before = lambda row, k: told[begins[row] + k] - told[begins[row]]
    total = before(np.arange(len(sizes)), sizes)

    # Prefixes that each row has in common with the one above it.
    both = np.minimum(sizes[1:], sizes[:-1])
    same = (ids[_within(begins[1:], both)] == ids[_within(begins[:-1], both)]).all(axis=1)
    row = np.repeat(np.arange(len(both)), both)
    shared = np.concatenate(([0], np.bincount(row[same], minlength=len(both)))).astype(np.int64)

    # Every prefix once, with one row that has it. Those that only the row before the part has are not asked for.
    fresh = sizes - shared
    if guest:
        fresh[0] = shared[1]
    owner = np.repeat(np.arange(len(sizes)), fresh)
    depth = _within(shared, fresh)
    table = RangeMinimum(shared)
    first = owner - table.reach(owner, depth, -1)
    last = owner + table.reach(owner + 1, depth, 1)

    begun = first >= guest  # the prefix begins in this part
    # What rows add to the prefixes they share with the row above: words of new prefixes, leaves, children.
    new_words = total - before(np.arange(len(sizes)), shared)
    leaves = 1 - np.concatenate(([0], (shared[1:] == sizes[:-1]).astype(np.int64)))
    if guest:
        new_words[0] = leaves[0] = 0
    up_to = lambda values: np.cumsum(values)[last] - np.cumsum(values)[first]
    members = up_to(n) + n[first]
    # For each pair of a row and the number it shares, how many rows up to it share just as many.
    keys = np.sort(shared * len(sizes) + np.arange(len(sizes)))
    branches = lambda row: np.searchsorted(keys, (depth + 1) * len(sizes) + row, "right")
    words_before = before(last, depth)
    conv_ids = np.where(n > 0, part["conv_id"].fillna(0).to_numpy(np.int64), np.iinfo(np.int64).max)
    tokens = up_to(n * total) + (n * total)[first] - members * words_before
    once = up_to(new_words) + np.where(begun, total[first] - words_before, 0)
    at = begins[last] + depth
    names = lambda places: [i.tobytes() for i in ids[places]]
    return pd.DataFrame(
        {
            "node": names(at),
            "parent": [name if k else None for name, k in zip(names(at - 1), depth)],
            "depth": depth,
            "conv_id": RangeMinimum(conv_ids).least(first, last),
            "n_convs": members,
            "n_children": branches(last) - branches(first) + (begun & (sizes[first] > depth + 1)),
            "n_leaves": up_to(leaves) + begun,
            "saved_tokens": tokens - once,
        }
    )


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """One row per distinct prefix of the conversations in ``paths``.

    ``node`` is its id and ``parent`` that of the prefix without its last turn (null
    for the empty one, the root). conv_id is the least conversation that begins with
    it, parent_conv_id the parent's. n_convs counts the conversations that begin with
    it, n_children the prefixes one turn longer, n_leaves those in its subtree that
    none continues. saved_tokens adds up over its subtree the words that need not be
    read again: those of each prefix's last turn, for all conversations but one.
    Without conversations there are no rows, not even the root's.
    """
    # Equal conversations first become one row, so that no number of copies makes a part larger.
    distinct = stored(paths.groupBy("path", "words").agg(F.count("*").alias("n"), F.min("conv_id").alias("conv_id")), "paths")
    prefixes = distinct.agg(F.sum(F.octet_length("path") / ID_BYTES)).first()[0] or 0
    ranged = distinct.repartitionByRange(int(prefixes // PART_NODES) + 1, "path").withColumn("part", F.spark_partition_id())
    ranged = stored(ranged, "sorted-paths")
    ends = ranged.groupBy("part").agg(F.max(F.struct("path", "words")).alias("end"))
    # One row per part.
    guests = ends.select(F.lead("part").over(Window.orderBy("part")).alias("part"), "end.*").where("part IS NOT NULL")
    guests = guests.withColumns({"n": F.lit(0).cast("long"), "conv_id": F.lit(None).cast("long")})
    schema = "node binary, parent binary, depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
    partial = ranged.unionByName(guests).groupBy("part").applyInPandas(part_nodes, schema)
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    # Stored, so that Spark can split the join with a parent that very many prefixes have.
    nodes = stored(partial.groupBy("node", "parent", "depth").agg(F.min("conv_id").alias("conv_id"), *sums), "nodes")
    parents = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return nodes.join(parents, "parent", "left")
