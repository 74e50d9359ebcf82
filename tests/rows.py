"""Order-insensitive comparison of result rows."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", float(f"{v:.9g}"))
    if isinstance(v, Decimal):
        return ("d", v.normalize())
    if isinstance(v, (list, tuple)):
        return ("l", tuple(_norm(x) for x in v))
    if isinstance(v, dict):
        return ("m", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, dt.datetime):
        return ("t", v.replace(tzinfo=None))
    return ("v", v)


def _key(row):
    return tuple((0, "") if x is None else (1, repr(_norm(x))) for x in row)


def canonical(rows) -> list:
    """Rows as sorted tuples of normalized values; floats compared to nine significant digits."""
    return sorted((tuple(_norm(v) if v is not None else None for v in r) for r in rows), key=_key)


def assert_same_rows(actual, expected) -> None:
    a, e = canonical(actual), canonical(expected)
    assert len(a) == len(e), f"{len(a)} rows, expected {len(e)}"
    for i, (x, y) in enumerate(zip(a, e)):
        assert x == y, f"row {i} differs:\n  got      {x}\n  expected {y}"
