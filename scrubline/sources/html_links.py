"""Anchor links of fetched web pages.

HTML needs a real tokenizer: comments and the raw text of script and style
elements hold no tags, attribute values may be quoted either way or not at
all, and character references must be decoded. Spark has no HTML parser, so
each page is tokenized by Python's standard ``html.parser`` inside an
Arrow-batched pandas UDF; Spark spreads the pages over tasks and explodes
the per-page link lists into rows.
"""

from __future__ import annotations

from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf


class _AnchorCollector(HTMLParser):
    """Collects the href of every ``a`` start tag, in document order."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.hrefs: list[str | None] = []

    def _anchor(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag != "a":
            return
        href = None
        for name, value in attrs:
            if name == "href":
                # The last occurrence of a repeated attribute counts; a bare attribute is ''.
                href = "" if value is None else value
        self.hrefs.append(href)

    def handle_starttag(self, tag, attrs):
        self._anchor(tag, attrs)

    def handle_startendtag(self, tag, attrs):
        self._anchor(tag, attrs)


def anchor_hrefs(html: str | None) -> list[str | None] | None:
    """The href of each anchor of one page, in order; None for a page without html."""
    if html is None:
        return None
    parser = _AnchorCollector()
    parser.feed(html)
    parser.close()
    return parser.hrefs


@pandas_udf(T.ArrayType(T.StringType()))
def _hrefs_udf(pages: pd.Series) -> pd.Series:
    return pages.map(anchor_hrefs)


def hrefs(html: Column) -> Column:
    """Column of the anchors' hrefs of each page (array, in page order)."""
    return _hrefs_udf(html)


def page_links(pages: DataFrame) -> DataFrame:
    """One row per anchor of every page: page_id, pos (0-based among the page's anchors), href."""
    return pages.select("page_id", F.posexplode(hrefs(F.col("html"))).alias("pos", "href")).select(
        "page_id", F.col("pos").cast("int").alias("pos"), "href"
    )
