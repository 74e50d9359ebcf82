"""Resolving links against the address of their page, as RFC 3986 section 5.2 defines."""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# Scheme, authority, path, query and fragment; a part that is absent is None, unlike an empty one.
_PARTS = re.compile(r"(?:([A-Za-z][A-Za-z0-9+.-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?", re.DOTALL)


def _without_dots(path: str) -> str:
    """The path with its '.' and '..' segments applied."""
    segments = path.split("/")
    kept: list[str] = []
    for segment in segments:
        if segment == "..":
            kept[-1:] = [""] if len(kept) == 1 else []
        elif segment != ".":
            kept.append(segment)
    if segments[-1] in (".", ".."):
        kept.append("")
    return "/".join(kept)


def resolve(base: str, link: str) -> str:
    """Address that ``link`` means on the page ``base``, without its fragment."""
    scheme, host, path, query, _ = _PARTS.fullmatch(link).groups()
    if scheme is None:
        scheme, base_host, base_path, base_query, _ = _PARTS.fullmatch(base).groups()
        if host is None:
            host = base_host
            if not path:
                path, query = base_path, base_query if query is None else query
            elif not path.startswith("/"):
                folder = "/" if host is not None and not base_path else base_path[: base_path.rfind("/") + 1]
                path = _without_dots(folder + path)
            else:
                path = _without_dots(path)
        else:
            path = _without_dots(path)
    else:
        path = _without_dots(path)
    return "".join(
        [f"{scheme}:" if scheme else "", "" if host is None else f"//{host}", path, "" if query is None else f"?{query}"]
    )


@pandas_udf(T.StringType())
def resolved(base: pd.Series, link: pd.Series) -> pd.Series:
    """Column of links resolved against their pages' addresses; neither may be null."""
    return pd.Series([resolve(b, k) for b, k in zip(base, link)], dtype=object)
