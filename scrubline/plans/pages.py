"""Web page jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.functions import urls
from scrubline.sources import html_links
from scrubline.sources.tables import read_table


HTML_PER_BATCH = 4 << 20
"""Bytes of html that go to Python at a time; as many pages as usual rows would fill its memory."""


def fetched_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages fetched with status 200 that have html."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", HTML_PER_BATCH)
    pages = read_table(spark, folder, "scraped_pages")
    return pages.where((F.col("status_code") == 200) & F.col("html").isNotNull())


def page_links(spark: SparkSession, folder: str) -> DataFrame:
    """Every anchor's href of the successfully fetched pages, in page order."""
    return html_links.page_links(fetched_pages(spark, folder).select("page_id", "html"))


def link_targets(links: DataFrame) -> DataFrame:
    """url, href, count and target: the web address, without fragment, that each page's links mean."""
    found = links.where("href IS NOT NULL").groupBy("url", F.btrim("href", F.lit(" \t\n\r\f\v")).alias("href")).count()
    return found.withColumn("target", urls.resolved("url", "href")).where(F.col("target").rlike("^(?i:https?):"))


def link_status(links: DataFrame, fetches: DataFrame) -> DataFrame:
    """Every web address linked to: links, linking pages and the status of its latest fetch.

    ``links`` has url, the linking page's address, and href. Links are resolved
    against it and lose their fragment; apart from that, addresses are compared
    as they are. The status is null for an address that was never fetched.
    """
    targets = link_targets(links)
    # Counted per page first, since many pages may link to one address.
    linked = targets.groupBy("target", "url").agg(F.sum("count").alias("n")).groupBy("target").agg(
        F.sum("n").alias("n_links"), F.count(F.lit(1)).alias("n_pages")
    )
    latest = fetches.groupBy(F.col("url").alias("target")).agg(
        F.max(F.struct("fetched_at", "page_id", "status_code"))["status_code"].alias("status_code")
    )
    return linked.join(latest, "target", "left")


def page_link_status(spark: SparkSession, folder: str) -> DataFrame:
    """Dead links and pages still to fetch: every address linked to, with its last known status."""
    pages = fetched_pages(spark, folder)
    links = pages.select("url", F.explode(html_links.hrefs(F.col("html"))).alias("href"))
    return link_status(links, read_table(spark, folder, "scraped_pages"))
