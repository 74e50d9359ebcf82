"""Small invented documents for the tests of corpus operators, odd rows included."""

from __future__ import annotations

import random

from pyspark import AccumulatorParam

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


class Largest(AccumulatorParam):
    """Keeps the greatest number that any task adds."""

    def zero(self, value):
        return 0

    def addInPlace(self, a, b):
        return max(a, b)


def prose(rng: random.Random, words: int, letters: str = "abcdefgh") -> str:
    """Made-up words, some repeated, with a few line breaks and symbols."""
    pool = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 6))) for _ in range(60)]
    return "".join(rng.choice(pool) + rng.choice([" ", " ", " ", ", ", "\n", "\t", " # "]) for _ in range(words))


def odd_texts() -> list[str | None]:
    """Null, empty, blank, very long, non-ASCII and repeated texts."""
    long = prose(random.Random(1), 4000)
    same = prose(random.Random(2), 90)
    return [None, "", " \n\t ", "a", "É ñ ü", "一 二 三", "\x00 b\x0bc", " x y", long, same, same, same + " more", "b b b b b b"]


def document_rows(texts: list[str | None]) -> list[tuple]:
    """Rows of the documents table around ``texts``, with nulls in the other columns now and then."""
    rows = []
    for i, text in enumerate(texts):
        rows.append((i, text, [None, "en", "de"][i % 3], [None, "a", "b", "a"][i % 4], None if text is None else len(text)))
    return rows
