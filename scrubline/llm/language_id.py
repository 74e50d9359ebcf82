"""Language identification with hyperdimensional letter profiles.

Every letter has a random vector of +1 and -1. A trigram's vector binds the
vectors of its three letters, each rotated by its place, by multiplication; a
text's profile is the sum over its trigrams. Languages get a prototype, the
summed profile of their labelled texts, and a text gets the language whose
prototype has the greatest cosine with its profile.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.llm.columns import carrying
from scrubline.llm.samples import bounded_sample, id_remainder
from scrubline.sources.tables import read_table

DIMENSIONS = 1024
SYMBOLS = 64
"""Letter classes: 0 for anything but a letter, 1 to 26 for a to z, the rest shared by all other letters."""
BLOCK_CHARS = 1 << 19
"""Characters that are encoded at a time, which bounds the memory for texts of any length."""
PROFILED_TEXTS = 500
"""Texts whose profiles are in memory together."""
TRAINING_DOCUMENTS = 20_000
UNDETERMINED = "und"


@lru_cache(maxsize=1)
def _letter_classes() -> np.ndarray:
    """Class of every code point; upper and lower case share one."""
    classes = np.zeros(0x110000, np.uint8)
    for code in range(0x110000):
        if (char := chr(code)).isalpha():
            lower = ord(char.lower()[0])
            classes[code] = lower - 96 if 97 <= lower <= 122 else 27 + lower % (SYMBOLS - 27)
    return classes


@lru_cache(maxsize=1)
def _letter_vectors() -> np.ndarray:
    """Each symbol's random vector, rotated for the three places of a trigram."""
    base = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (SYMBOLS, DIMENSIONS))
    return np.stack([np.roll(base, shift, axis=1) for shift in (2, 1, 0)])


def _blocks(texts: list[str]) -> Iterator[tuple[list[tuple[int, int]], str]]:
    """Texts, long ones in slices, joined to blocks: (row and length of each slice, joined text)."""
    slices, parts, size = [], [], 0
    for row, text in enumerate(texts):
        for start in range(0, len(text), BLOCK_CHARS):
            part = text[start : start + BLOCK_CHARS] + "\n"
            slices.append((row, len(part)))
            parts.append(part)
            size += len(part)
            if size >= BLOCK_CHARS:
                yield slices, "".join(parts)
                slices, parts, size = [], [], 0
    if parts:
        yield slices, "".join(parts)


def profiles(texts: list[str]) -> np.ndarray:
    """One summed trigram vector per text; all zero for a text without letters."""
    sums = np.zeros((len(texts), DIMENSIONS), np.float32)
    first, second, third = _letter_vectors()
    for slices, joined in _blocks(texts):
        rows, lengths = np.array(slices).T
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        symbols = np.pad(_letter_classes()[codes].astype(np.int32), 1)
        letter = symbols[1:-1] > 0
        grams = ((symbols[:-2] * SYMBOLS + symbols[1:-1]) * SYMBOLS + symbols[2:])[letter]
        used = np.flatnonzero(np.bincount(grams, minlength=SYMBOLS**3))
        place = np.zeros(SYMBOLS**3, np.int64)
        place[used] = np.arange(len(used))
        cells = np.repeat(np.arange(len(rows)) * len(used), lengths)[letter] + place[grams]
        counts = np.bincount(cells, minlength=len(rows) * len(used)).reshape(len(rows), -1)
        bound = first[used // SYMBOLS**2] * second[used // SYMBOLS % SYMBOLS] * third[used % SYMBOLS]
        np.add.at(sums, rows, counts.astype(np.float32) @ bound.astype(np.float32))
    return sums


def fit_prototypes(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Unit-length prototype of each language in ``labelled`` (text, lang).

    Every task sums the profiles of its texts; what reaches the driver is one
    vector per language. Rows with a null text or language are left out.
    """

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            for start in range(0, len(batch), PROFILED_TEXTS):
                part = batch[start : start + PROFILED_TEXTS]
                vectors = profiles(part["text"].tolist())
                for lang, rows in part.groupby("lang").indices.items():
                    total[lang] = total.get(lang, 0) + vectors[rows].sum(axis=0, dtype=np.float64).astype(np.int64)
        for lang, vector in total.items():
            yield pd.DataFrame({"lang": lang, "place": np.arange(DIMENSIONS), "value": vector})

    parts = labelled.select("text", "lang").dropna().mapInPandas(sums, "lang string, place int, value long")
    found: dict[str, np.ndarray] = {}
    for row in parts.groupBy("lang", "place").agg(F.sum("value").alias("value")).toLocalIterator():
        found.setdefault(row["lang"], np.zeros(DIMENSIONS))[row["place"]] = row["value"]
    return {lang: vector / np.linalg.norm(vector) for lang, vector in sorted(found.items()) if vector.any()}


@carrying("text")
def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the cosine with that language's prototype.

    A null text or one without letters gets ``und`` and score 0; so does every
    text if there are no prototypes. Columns of these two names are replaced,
    all others are kept.
    """
    names = np.array([*prototypes, UNDETERMINED], object)
    matrix = np.array([*prototypes.values(), np.zeros(DIMENSIONS)], np.float32)

    def predict_some(texts: pd.Series) -> pd.DataFrame:
        vectors = profiles(texts.fillna("").tolist())
        length = np.linalg.norm(vectors, axis=1)
        cosines = vectors @ matrix.T / np.maximum(length, 1e-9)[:, None]
        if len(prototypes):
            cosines[length > 0, -1] = -2
        best = cosines.argmax(axis=1)
        best[length == 0] = len(names) - 1
        score = cosines[np.arange(len(best)), best].clip(0, 1).astype(float)
        return pd.DataFrame({"lang_pred": names[best], "score": score})

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.concat([predict_some(texts[i : i + PROFILED_TEXTS]) for i in range(0, max(1, len(texts)), PROFILED_TEXTS)])

    found = docs.withColumn("_language", predict("text"))
    return found.withColumns({c: F.col("_language")[c] for c in ("lang_pred", "score")}).drop("_language")


def learned_prototypes(docs: DataFrame, sample_rows: int = TRAINING_DOCUMENTS) -> dict[str, np.ndarray]:
    """Prototypes from at most ``sample_rows`` labelled documents, none of them held out."""
    labelled = docs.where(F.col("lang").isNotNull() & (id_remainder("doc_id", 5) != 0))
    chosen = bounded_sample(labelled.select("doc_id"), sample_rows)
    return fit_prototypes(labelled.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document: doc_id, held_out (not used for learning), lang_pred, score."""
    docs = read_table(spark, folder, "documents")
    held_out = (id_remainder("doc_id", 5) == 0).alias("held_out")
    found = identify(docs.select("doc_id", "text"), learned_prototypes(docs))
    return found.select("doc_id", held_out, "lang_pred", "score")
