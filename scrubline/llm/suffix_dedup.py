"""Removal of passages that occur elsewhere, by merging sorted suffixes.

Every byte inside a string of 200 bytes that also starts at another place is
removed. Instead of all suffixes, only those at anchors are sorted. The anchor
of a 200-byte window is the place in it where the hash of the next 64 bytes is
least, so equal windows have their anchors at the same place, and neighbouring
windows mostly share one. Anchors whose 64 bytes occur once in the corpus need
no sorting at all.

Each task sorts the suffixes at its anchors and sends them on front-coded; the
runs are then merged, see ``merge_sort``. Suffixes with a common start stand
together in the merged order, and the lengths that neighbours share, to the
right and to the left of the anchor, tell which windows occur twice.

A start that too many anchors have for one merge, such as that of a footer on
most pages, is left out of it. The windows around those anchors are counted by
their hashes instead, which spreads over any number of tasks.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.columns import carrying
from scrubline.llm.merge_sort import common_prefix, front_code, merge_runs
from scrubline.llm.shingles import mix
from scrubline.llm.storage import narrowed, stored
from scrubline.sources.tables import read_table

WINDOW, START = 200, 64
PLACES = WINDOW - START + 1
"""Places of a window where its anchor can be."""
BLOCK_BITS = 16
"""Texts are hashed in blocks of up to 64 KiB, since the arrays for a block take some 100 times its size."""
RUN_SUFFIXES, MERGE_SUFFIXES = 50_000, 20_000
"""Suffixes in a sorted run at most, and in a merge on average; a start with more than a merge's is crowded."""
COUNTED_WINDOWS = 100_000
"""Windows at crowded starts that a task holds before it sends them on."""
_ODD = 0x9E3779B97F4A7C15


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random numbers for bytes; powers and inverse powers of an odd number."""
    powers = np.full((2, (1 << BLOCK_BITS) + WINDOW + 1), _ODD, np.uint64)
    powers[1] = pow(_ODD, -1, 1 << 64)
    return np.random.default_rng(17).integers(1, 1 << 63, 256, np.uint64), *np.cumprod(powers, axis=1)


def _blocks(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bytes]]:
    """Texts joined to blocks, long ones in overlapping slices: rows, offsets in their texts, lengths, bytes."""
    limit = 1 << BLOCK_BITS
    parts, size = [], 0
    for row, text in enumerate(texts):
        step = limit - WINDOW
        for start in range(0, max(len(text) - WINDOW + 1, 0), step):
            part = text[start : start + step + WINDOW - 1]
            if size + len(part) > limit:
                yield *np.array([(r, s, len(p)) for r, s, p in parts]).T, b"".join(p for _, _, p in parts)
                parts, size = [], 0
            parts.append((row, start, part))
            size += len(part)
    if parts:
        yield *np.array([(r, s, len(p)) for r, s, p in parts]).T, b"".join(p for _, _, p in parts)


def anchors(texts: list[bytes]) -> pd.DataFrame:
    """Anchors of all windows: row, at, first and last (begins of the windows that share it), start (hash)."""
    values, powers, inverse = _tables()
    found = []
    for rows, offsets, lengths, joined in _blocks(texts):
        data = np.frombuffer(joined, np.uint8)
        sums = np.concatenate(([np.uint64(0)], np.cumsum(values[data] * powers[: len(data)])))
        starts = mix((sums[START:] - sums[:-START]) * inverse[: len(data) - START + 1])
        # The place in the low bits makes the leftmost of equal hashes the least.
        mask = np.uint64((1 << BLOCK_BITS) - 1)
        keys = (starts & ~mask) | np.arange(len(starts), dtype=np.uint64)
        padded = np.full(-(-len(keys) // PLACES) * PLACES, np.iinfo(np.uint64).max)
        padded[: len(keys)] = keys
        padded = padded.reshape(-1, PLACES)
        ahead = np.minimum.accumulate(padded[:, ::-1], axis=1)[:, ::-1].ravel()
        behind = np.minimum.accumulate(padded, axis=1).ravel()
        n = len(data) - WINDOW + 1
        least = np.minimum(ahead[:n], behind[PLACES - 1 : PLACES - 1 + n])
        ends = np.cumsum(lengths)
        part = np.repeat(np.arange(len(rows)), lengths)[:n]
        inside = np.arange(n) + WINDOW <= ends[part]
        change = np.concatenate(([True], (least[1:] != least[:-1]) | (part[1:] != part[:-1])))
        first = np.flatnonzero(change & inside)
        breaks = np.flatnonzero(np.concatenate((change | ~inside, [True])))
        last = breaks[np.searchsorted(breaks, first, "right")] - 1
        at = (least[first] & mask).astype(np.int64)
        shift = (offsets - (ends - lengths))[part[first]]
        found.append(np.stack([rows[part[first]], at + shift, first + shift, last + shift, starts[at].view(np.int64)]))
    table = np.concatenate(found, axis=1) if found else np.zeros((5, 0), np.int64)
    return pd.DataFrame(dict(zip(("row", "at", "first", "last", "start"), table)))


def _encoded(texts: pd.Series) -> list[bytes]:
    return [t.encode("utf-8", "surrogatepass") for t in texts.fillna("")]


def _repeated_starts(texts: DataFrame) -> DataFrame:
    """Hashes of the 64 bytes after each text's anchors, where they stand at several anchors: id, text_hash, starts, crowded."""

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            table = anchors(_encoded(batch["text"]))
            rows = table["row"].to_numpy()
            yield batch[["id", "text_hash"]].iloc[rows].assign(start=table["start"].to_numpy())

    every = stored(texts.mapInPandas(find, "id long, text_hash long, start long"), "anchors")
    # Stored, so that the join deals both sides out anew and Spark can split a start that many texts have.
    repeated = stored(every.groupBy("start").count().where("count > 1"), "repeated-starts")
    many = F.col("count") > MERGE_SUFFIXES
    sets = [F.collect_set(F.when(which, F.col("start"))).alias(name) for name, which in (("starts", ~many), ("crowded", many))]
    return every.join(repeated, "start").groupBy("id", "text_hash").agg(*sets)


Suffix = tuple[bytes, bytes, int, int, int]
"""What stands right and left of an anchor, the text's id and text_hash, and the anchor's place; -1 as place: already decided."""


def packed(parts: list[bytes]) -> bytes:
    """Strings in one compressed piece, since runs are mostly text; undone by :func:`unpacked`."""
    lengths = np.array([len(p) for p in parts], np.int32)
    return zlib.compress(lengths.tobytes() + b"".join(parts), 1)


def unpacked(data: bytes, n: int) -> list[bytes]:
    """The ``n`` strings of a compressed piece."""
    raw = zlib.decompress(data)
    ends = (4 * n + np.cumsum(np.frombuffer(raw, np.int32, n), dtype=np.int64)).tolist()
    return [raw[a:b] for a, b in zip([4 * n, *ends], ends)]


def _sorted_runs(batches: Iterator[pd.DataFrame], merges: int) -> Iterator[pd.DataFrame]:
    """Sort the suffixes at anchors with repeated starts; one row per run and merge, and the passages that repeat within a run."""
    pending: dict[int, list[Suffix]] = {}
    size = 0

    def flush() -> pd.DataFrame:
        rows = []
        while pending:
            merge, suffixes = pending.popitem()
            suffixes.sort()
            kept, doubles = [], []
            for x in suffixes:
                if kept and kept[-1][:2] == x[:2]:
                    doubles += [kept[-1], x] if kept[-1][4] >= 0 else [x]
                    kept[-1] = (*x[:2], 0, 0, -1)
                else:
                    kept.append(x)
            shared, rest = front_code([x[0] for x in kept])
            left, ids, hashes, at = (list(c) for c in list(zip(*kept))[1:])
            rows.append((merge, shared, packed(rest), packed(left), ids, hashes, at, None, None))
            if doubles:
                ids, hashes = [x[2] for x in doubles], [x[3] for x in doubles]
                spans = [x[4] - len(x[1]) for x in doubles], [x[4] + len(x[0]) for x in doubles]
                rows.append((None, None, None, None, ids, hashes, None, *spans))
        return pd.DataFrame(rows, columns=["merge", "shared", "rest", "left", "id", "text_hash", "at", "begin", "stop"])

    for batch in batches:
        texts = _encoded(batch["text"])
        table = anchors(texts)
        ends = np.searchsorted(table["row"], np.arange(len(texts) + 1))
        keys = zip(texts, batch["id"], batch["text_hash"], batch["starts"], ends, ends[1:])
        for text, doc, text_hash, starts, begin, end in keys:
            own = table.iloc[begin:end]
            own = own[np.isin(own["start"], starts)]
            for at, first, last, start in zip(*(own[c].tolist() for c in ("at", "first", "last", "start"))):
                pending.setdefault(start % merges, []).append((text[at : last + WINDOW], text[first:at], doc, text_hash, at))
            size += len(own)
            if size >= RUN_SUFFIXES:
                yield flush()
                size = 0
    if pending:
        yield flush()


def _counted_windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Windows around anchors with crowded starts: window (a 128-bit hash), id, text_hash, begin and stop.

    Each window comes once per flush. One that was found repeatedly by then has
    no place; its passages come in rows of their own, without a hash.
    """
    pending: list[tuple[bytes, int, int, int]] = []

    def flush() -> pd.DataFrame:
        every = pd.DataFrame(pending, columns=["window", "id", "text_hash", "begin"])
        every["stop"] = every["begin"] + WINDOW
        pending.clear()
        double = every.duplicated("window", keep=False)
        known = every[double].drop_duplicates("window").assign(begin=-1)
        passages = every[double]
        same = (passages[["id", "text_hash"]] == passages[["id", "text_hash"]].shift()).all(axis=1)
        passage = (~same | (passages["begin"].diff() != 1)).cumsum()
        passages = passages.groupby(passage).agg({"id": "first", "text_hash": "first", "begin": "first", "stop": "last"})
        return pd.concat([every[~double], known, passages.assign(window=None)[every.columns]])

    for batch in batches:
        texts = _encoded(batch["text"])
        table = anchors(texts)
        ends = np.searchsorted(table["row"], np.arange(len(texts) + 1))
        for text, doc, text_hash, crowded, a, b in zip(texts, batch["id"], batch["text_hash"], batch["crowded"], ends, ends[1:]):
            own = table.iloc[a:b]
            own = own[np.isin(own["start"], crowded)]
            for first, last in zip(own["first"].tolist(), own["last"].tolist()):
                for i in range(first, last + 1):
                    pending.append((hashlib.blake2b(text[i : i + WINDOW], digest_size=16).digest(), doc, text_hash, i))
                if len(pending) >= COUNTED_WINDOWS:
                    yield flush()
    if pending:
        yield flush()


def _crowded_repeats(texts: DataFrame) -> DataFrame:
    """Passages around anchors with crowded starts that occur elsewhere: id, text_hash, begin, stop."""
    windows = stored(texts.mapInPandas(_counted_windows, "window binary, id long, text_hash long, begin long, stop long"), "windows")
    # Stored, so that Spark can split a window that many tasks have found.
    repeated = stored(windows.where("window IS NOT NULL").groupBy("window").count().where("count > 1").select("window"), "repeated-windows")
    found = windows.where("begin >= 0").join(repeated, "window").union(windows.where("window IS NULL"))
    return found.select("id", "text_hash", "begin", "stop")


def repeated_spans(group: list[tuple[bytes, bytes]], shared: list[int], wanted: list[bool]) -> list[list[tuple[int, int]]]:
    """For every wanted (right, left) of an anchor, spans around it whose windows occur in another one of the group.

    ``group`` is sorted by right and has no pair twice; ``shared`` has the
    common prefix of each right with the one before. A span (x, y) starts x
    bytes before the anchor and ends y bytes after it. A window that starts d
    bytes before the anchor occurs again if another suffix shares d bytes to
    the left and the other 200 - d to the right. The others are visited from
    the nearest on, in the order of rights and in that of lefts at once. Those
    left share at most ``right`` and ``left`` bytes, and the search ends when
    that is too little, or when a visited one has already shown as much.
    """
    n = len(group)
    backwards = [left[::-1] for _, left in group]
    by_left = sorted(range(n), key=backwards.__getitem__)
    rank = [0] * n
    for k, i in enumerate(by_left):
        rank[i] = k
    left_shared = [0, *(common_prefix(backwards[a], backwards[b]) for a, b in zip(by_left, by_left[1:]))]
    result: list[list[tuple[int, int]]] = []
    for i, (own, _) in enumerate(group):
        spans: list[tuple[int, int]] = []
        result.append(spans)
        if not wanted[i]:
            continue
        rights, lefts = _Neighbours(shared, i, len(own)), _Neighbours(left_shared, rank[i], len(backwards[i]))
        most_left = most_right = -1
        while True:
            right, left = rights.next_shared(), lefts.next_shared()
            if right < 0 or WINDOW - right > left or most_left >= left or most_right >= right:
                break
            other = rights.visit()
            reach = common_prefix(backwards[i], backwards[other])
            most_left = max(most_left, reach)
            spans.append((reach, right))
            other = by_left[lefts.visit()]
            reach = common_prefix(own, group[other][0])
            most_right = max(most_right, reach)
            spans.append((left, reach))
        result[-1] = [(x, y) for x, y in spans if x + y >= WINDOW]
    return result


class _Neighbours:
    """The other strings of a sorted list, in falling order of the prefix that they share with one of them."""

    def __init__(self, shared: list[int], at: int, length: int):
        self.shared, self.up, self.down = shared, at, at
        self.up_shared = self.down_shared = length
        self._look()

    def _look(self) -> None:
        self.next_up = min(self.up_shared, self.shared[self.up]) if self.up else -1
        self.next_down = min(self.down_shared, self.shared[self.down + 1]) if self.down + 1 < len(self.shared) else -1

    def next_shared(self) -> int:
        """Length that the next string shares; -1 if there is none."""
        return max(self.next_up, self.next_down)

    def visit(self) -> int:
        """Place of the next string."""
        if self.next_up >= self.next_down:
            self.up_shared, self.up = self.next_up, self.up - 1
            found = self.up
        else:
            self.down_shared, self.down = self.next_down, self.down + 1
            found = self.down
        self._look()
        return found


def _merged(runs: pd.DataFrame) -> pd.DataFrame:
    """Merge the runs of one share of the anchors and find the passages that occur in several places."""
    found: list[tuple[int, int, int, int]] = []
    group: dict[tuple[bytes, bytes], list[tuple[int, int, int]]] = {}
    shared: list[int] = []

    def finish() -> None:
        if len(group) > 1 or any(len(places) > 1 for places in group.values()):
            # A pair that stands at several places, or did in its run, repeats as a whole.
            wanted = [len(places) == 1 and places[0][2] >= 0 for places in group.values()]
            spans = repeated_spans(list(group), shared, wanted) if any(wanted) else [[]] * len(group)
            for (right, left), places, own in zip(group, group.values(), spans):
                for doc, text_hash, at in places if len(places) > 1 else []:
                    if at >= 0:
                        found.append((doc, text_hash, at - len(left), at + len(right)))
                for x, y in own:
                    doc, text_hash, at = places[0]
                    found.append((doc, text_hash, at - x, at + y))
        group.clear()
        shared.clear()

    columns = {c: runs[c].tolist() for c in ("shared", "id", "text_hash", "at")}
    rests, lefts = ([unpacked(p, len(s)) for p, s in zip(runs[c], columns["shared"])] for c in ("rest", "left"))
    least = 0
    for run, k, right, n in merge_runs(list(zip(columns["shared"], rests))):
        if n < START:
            finish()
        least = min(least, n) if group else n
        pair = right, lefts[run][k]
        if pair not in group:
            group[pair] = []
            shared.append(least)
            least = len(right)
        group[pair].append(tuple(columns[c][run][k] for c in ("id", "text_hash", "at")))
    finish()
    return pd.DataFrame(found, columns=["id", "text_hash", "begin", "stop"], dtype="int64")


def _keyed(docs: DataFrame) -> DataFrame:
    """With id and text_hash, which tell texts apart; rows that agree in both have the same text."""
    return docs.withColumns({"id": F.coalesce("doc_id", F.lit(-1)).cast("long"), "text_hash": F.xxhash64("text")})


def find_repeats(docs: DataFrame) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) made of 200-byte strings that occur elsewhere: id, text_hash, begins, stops.

    Both are sorted lists of byte offsets; passages may overlap.
    """
    texts = _keyed(docs.select("doc_id", "text").where(F.octet_length("text") >= WINDOW)).select("id", "text_hash", "text")
    starts = stored(_repeated_starts(texts), "starts-by-text")
    total, crowded = starts.agg(F.sum(F.size("starts")), F.sum(F.size("crowded"))).first()
    merges = max(1, (total or 0) // MERGE_SUFFIXES)
    schema = (
        "merge long, shared array<int>, rest binary, left binary, id array<long>, text_hash array<long>,"
        "at array<int>, begin array<long>, stop array<long>"
    )
    with_starts = lambda column: narrowed(texts, starts.where(F.size(column) > 0).select("id"), "id").join(
        starts.where(F.size(column) > 0).select("id", "text_hash", column), ["id", "text_hash"]
    )
    runs = stored(with_starts("starts").mapInPandas(lambda batches: _sorted_runs(batches, merges), schema), "suffix-runs")
    spans = "id long, text_hash long, begin long, stop long"
    between = runs.where("merge IS NOT NULL").drop("begin", "stop").groupBy("merge").applyInPandas(_merged, spans)
    within = runs.where("merge IS NULL").select(F.inline(F.arrays_zip("id", "text_hash", "begin", "stop")))
    found = between.union(within)
    if crowded:
        found = found.union(_crowded_repeats(with_starts("crowded")))
    every = found.groupBy("id", "text_hash").agg(F.sort_array(F.collect_set(F.struct("begin", "stop"))).alias("spans"))
    return every.select("id", "text_hash", F.col("spans.begin").alias("begins"), F.col("spans.stop").alias("stops"))


def cut(text: bytes, begins: np.ndarray, stops: np.ndarray) -> tuple[bytes, int]:
    """``text`` without the given passages, sorted by begin, and the number of gaps that this leaves."""
    kept, end, gaps = [], 0, 0
    for begin, stop in zip(begins.tolist(), stops.tolist()):
        if begin > end or not gaps:
            kept.append(text[end:begin])
            gaps += 1
        end = max(end, stop)
    return b"".join([*kept, text[end:]]), gaps


@carrying("doc_id", "text")
def remove_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with kept_bytes, n_bytes, n_removed and n_spans.

    kept_bytes is the text's UTF-8 form without every byte that a 200-byte
    string covers which also starts anywhere else, in the same or another
    document, before anything is removed. n_spans counts the removed stretches.
    Repeated rows are copies of each other like any documents. A null text
    counts as empty. Columns of these names are replaced.
    """
    docs = docs.drop("kept_bytes", "n_bytes", "n_removed", "n_spans")
    spans = find_repeats(docs).withColumnsRenamed({"id": "_id", "text_hash": "_hash"})
    keyed = docs.withColumn("_own", F.coalesce("doc_id", F.lit(-1)).cast("long"))
    found = keyed.join(spans, (F.col("_own") == F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")

    @F.pandas_udf("kept binary, gaps long")
    def without(texts: pd.Series, begins: pd.Series, stops: pd.Series) -> pd.DataFrame:
        rows = [(None, 0) if b is None else cut(t, b, s) for t, b, s in zip(_encoded(texts), begins, stops)]
        return pd.DataFrame(rows, columns=["kept", "gaps"])

    # Only texts with repeats go to Python.
    changed = found.withColumn("_cut", without(F.when(F.col("_id").isNotNull(), F.col("text")), "begins", "stops"))
    whole = F.coalesce("text", F.lit("")).cast("binary")
    result = changed.withColumns({"kept_bytes": F.coalesce("_cut.kept", whole), "n_bytes": F.octet_length(whole).cast("long"), "n_spans": F.col("_cut.gaps")})
    result = result.withColumn("n_removed", F.col("n_bytes") - F.octet_length("kept_bytes"))
    return result.drop("_own", "_id", "_hash", "begins", "stops", "_cut")


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    found = remove_repeats(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
