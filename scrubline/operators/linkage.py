"""Names that are equal or one typing error apart, without comparing all pairs.

Two such names have a form in common when at most one letter is left out of each:
a letter added to one of them is left out there, a replaced or swapped one in
both. Names are joined on these forms and then compared letter by letter.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


@pandas_udf(T.StringType())
def folded(names: pd.Series) -> pd.Series:
    """Names in lower case without accents and with single spaces; Spark has no function for decomposed Unicode."""

    def fold(name: str | None) -> str | None:
        if name is None:
            return None
        letters = (c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
        return " ".join("".join(letters).lower().split())

    return names.map(fold).astype(object)


def one_error_apart(a: str, b: str) -> Column:
    """Whether one letter was added, left out or replaced, or two neighbours swapped; ``a`` and ``b`` are columns."""
    swap = lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a)))
    places = F.sequence(F.lit(1), F.greatest(F.length(a) - 1, F.lit(1)))
    swapped = (F.length(a) == F.length(b)) & F.exists(places, lambda i: swap(i) == F.col(b))
    return (F.levenshtein(a, b) == 1) | ((F.levenshtein(a, b) == 2) & swapped)


def similar_names(names: DataFrame) -> DataFrame:
    """All pairs (a, b) and (b, a) of ids whose names are one error apart.

    ``names`` has distinct ids and distinct names. A form is met only by names
    with one letter more, so no form gathers many however large the table is.
    """
    without = lambda i: F.xxhash64(F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))))
    forms = F.array_distinct(F.concat(F.array(F.xxhash64("name")), F.transform(F.sequence(F.lit(1), F.greatest(F.length("name"), F.lit(1))), without)))
    formed = names.select("id", F.explode(forms).alias("form"))
    pairs = formed.withColumnRenamed("id", "a").join(formed.withColumnRenamed("id", "b"), "form").where("a < b").select("a", "b").distinct()
    named = pairs.join(names.toDF("a", "name_a"), "a").join(names.toDF("b", "name_b"), "b").where(one_error_apart("name_a", "name_b"))
    return named.select("a", "b").union(named.select("b", "a"))
