"""Other columns of a table, carried past an operator that has names of its own."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def carried(docs: DataFrame, needed: Sequence[str], operator: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``operator`` applied to the ``needed`` columns of ``docs``, with the other columns unchanged beside them.

    These go along as one struct, so no name of theirs can clash with one that the
    operator uses inside. Columns that it adds replace those of the same name.
    """
    others = [c for c in docs.columns if c not in needed]
    if not others:
        return operator(docs)
    struct = F.struct(*[F.col(f"`{c.replace('`', '``')}`") for c in others]).alias("_row")
    found = operator(docs.select(*[c for c in docs.columns if c in needed], struct))
    kept = [c for c in found.columns if c in needed]
    added = [c for c in found.columns if c not in (*needed, "_row")]
    back = [F.col(c) if c in kept else F.col("_row")[c].alias(c) for c in docs.columns if c in kept or c in others and c not in added]
    return found.select(*back, *[F.col(c) for c in added])


def carrying(*needed: str) -> Callable:
    """Decorator for an operator whose first argument is a table, of which it needs these columns."""

    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def apply(docs: DataFrame, *args, **kwargs) -> DataFrame:
            return carried(docs, needed, lambda d: operator(d, *args, **kwargs))

        return apply

    return decorate
