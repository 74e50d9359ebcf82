"""How deep a site buries its pages: clicks from the start page, searched breadth first."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scrubline.plans.pages import fetched_pages, link_targets
from scrubline.session import checkpoint_dir
from scrubline.sources import html_links
from scrubline.sources.tables import read_table


def _site(url: str) -> Column:
    """Scheme and authority, as they are written."""
    return F.regexp_extract(url, "^[^:/?#]+:(?://[^/?#]*)?", 0)


def click_depths(addresses: DataFrame, links: DataFrame) -> DataFrame:
    """Every distinct url of ``addresses`` with the least number of ``links`` (url, target) from its site's start page.

    A start page has no query and no path but '/'. clicks is null where no chain of
    links within the site leads. Each round follows the links of the pages found in
    the last one, so there are as many rounds as the longest shortest chain has links.
    """
    checkpoint_dir(addresses.sparkSession)  # makes sure that there is one
    inside = links.where((F.col("url") != F.col("target")) & (_site("url") == _site("target"))).distinct().checkpoint()
    unseen = addresses.select("url").distinct().checkpoint()
    start = F.col("url").rlike("^[^:/?#]+:(?://[^/?#]*)?/?$")
    front, rounds, found = unseen.where(start), 0, None
    while True:
        reached = front.withColumn("clicks", F.lit(rounds)).checkpoint()
        found = reached if found is None else found.union(reached)
        if not reached.limit(1).count():
            return unseen.withColumn("clicks", F.lit(None).cast("int")).union(found)
        unseen = unseen.join(reached, "url", "left_anti").checkpoint()
        targets = inside.join(reached, "url", "left_semi").select(F.col("target").alias("url")).distinct()
        front, rounds = unseen.join(targets, "url", "left_semi"), rounds + 1


def page_click_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Clicks from its site's start page to every address, fetched or only linked to."""
    pages = fetched_pages(spark, folder)
    links = link_targets(pages.select("url", F.explode(html_links.hrefs(F.col("html"))).alias("href"))).select(
        F.regexp_replace("url", "(?s)#.*", "").alias("url"), "target"
    )
    checkpoint_dir(spark)  # makes sure that there is one
    links = links.distinct().checkpoint()
    fetched = read_table(spark, folder, "scraped_pages").where(F.col("url").rlike("^(?i:https?):"))
    addresses = fetched.select(F.regexp_replace("url", "(?s)#.*", "").alias("url")).union(links.select("target"))
    return click_depths(addresses, links)
