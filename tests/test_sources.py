"""Page links, API responses and CSV round trips on small made-up inputs."""

from __future__ import annotations

import json
import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from scrubline.plans import pages as page_jobs
from scrubline.sources import api_responses as api
from scrubline.sources import csv_files, html_links
from scrubline.operators.tables import Table
from scrubline.session import run_database

# A made-up page with the anchor forms a tokenizer must handle.
PAGE = """<html><body>
<A HREF="/one">1</A> <a href='two.html'>2</a> <a href=three>3</a>
<a name="x">no href</a> <a href="">empty</a> <a href="#top">f</a>
<a href="mailto:a@b.example">m</a> <a href="javascript:void(0)">j</a>
<a href="/q?a=1&amp;b=2">e</a> <a href="  padded  ">p</a>
<!-- <a href="/in-comment">c</a> -->
<script>var s = "<a href='/in-script'>x</a>";</script>
<style>a[href] { color: red }</style>
<a
 href="/split">s</a> <a href="/first" href="/second">two</a>
<a href="/café"><img src="i.png"></a>
</body></html>"""
EXPECTED = [
    "/one", "two.html", "three", None, "", "#top", "mailto:a@b.example", "javascript:void(0)",
    "/q?a=1&b=2", "  padded  ", "/split", "/second", "/café",
]


def test_anchor_hrefs_tokenize_like_a_parser():
    assert html_links.anchor_hrefs(PAGE) == EXPECTED
    assert html_links.anchor_hrefs(None) is None


def test_large_pages_go_to_python_a_few_at_a_time(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    pages = spark.range(0, 40, 1, 1).selectExpr("id AS page_id", "200 AS status_code", "repeat('<p>', 350000) AS html")
    pages.write.parquet(f"{folder}/scraped_pages.parquet")

    @F.pandas_udf("int")
    def batch_size(html: pd.Series) -> pd.Series:
        return pd.Series([len(html)] * len(html))

    sizes = page_jobs.fetched_pages(spark, folder).select(batch_size("html").alias("n"))
    largest, count = sizes.agg(F.max("n"), F.count("n")).first()
    assert largest <= 6 and count == 40


def test_page_links_rows_in_page_order(spark):
    pages = spark.createDataFrame([(1, PAGE), (2, "<p>no links</p>"), (3, None)], "page_id bigint, html string")
    got = [(r["page_id"], r["pos"], r["href"]) for r in html_links.page_links(pages).orderBy("page_id", "pos").collect()]
    assert got == [(1, i, h) for i, h in enumerate(EXPECTED)]


def _response(rid, status, body, ts="2025-01-01 00:00:00"):
    return (rid, ts, "/v3/exchanges", status, body)


def test_envelopes_parse_to_typed_records(spark):
    good = json.dumps({"data": [
        {"exchangeId": "a", "name": "Éx", "rank": "1", "percentTotalVolume": "", "volumeUsd": "0",
         "tradingPairs": "5", "socket": None, "exchangeUrl": "u", "updated": 0, "extra": 1},
        {"exchangeId": "b", "name": "B", "rank": 2, "tradingPairs": "7", "updated": 17},
        {"exchangeId": "a", "name": "A2", "rank": "3", "volumeUsd": "12.5", "updated": 9},
    ], "timestamp": 1})
    escaped = '{"data": [{"exchangeId": "c", "name": "\\u00c9x", "rank": "4", "updated": 1}]}'
    rows = [
        _response(1, 200, good),
        _response(2, 200, good[:40]),
        _response(3, 429, '{"error": "rate limit"}'),
        _response(4, 500, None),
        _response(5, 200, escaped),
        _response(6, 200, '{"error": "no data"}'),
    ]
    df = spark.createDataFrame(rows, "response_id bigint, requested_at string, endpoint string, status_code int, body string")
    df = df.withColumn("requested_at", F.to_timestamp_ntz("requested_at"))
    recs = api.typed_records(api.raw_records(df)).orderBy("response_id", "pos").collect()
    got = [(r["response_id"], r["pos"], r["id"], r["name"], r["rank"], r["percentTotalVolume"], r["volumeUsd"],
            r["socket"], r["updated"]) for r in recs]
    assert got == [
        (1, 0, "a", "Éx", 1, None, 0.0, None, 0),
        (1, 1, "b", "B", 2, None, None, None, 17),
        (1, 2, "a", "A2", 3, None, 12.5, None, 9),
        (5, 0, "c", "Éx", 4, None, None, None, 1),
    ]
    assert api.invalid_envelopes(df).first()[0] == 2
    assert sorted(r["response_id"] for r in api.failed(df).collect()) == [3, 4]


def test_csv_export_round_trip(spark):
    rows = [(1, "01234", "a, b", None, 'say "hi"', "  pad  "), (2, "", "café", "x", "line\nbreak", None)]
    schema = "customer_id bigint, zipcode string, city string, state_code string, datetime_created string, datetime_updated string"
    df = spark.createDataFrame(rows, schema)
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/export"
    csv_files.write_csv(df, folder, df.columns)
    back = csv_files.read_csv_text(spark, folder).orderBy("customer_id").collect()
    assert [tuple(r) for r in back] == [
        ("1", "01234", "a, b", "", 'say "hi"', "  pad  "),
        ("2", "", "café", "x", "line\nbreak", ""),
    ]
    part = [f for f in os.listdir(folder) if f.endswith(".csv")][0]
    with open(f"{folder}/{part}", encoding="utf-8") as fh:
        assert fh.readline().startswith("customer_id,zipcode,city")


def test_station_files_keep_null_and_empty(spark):
    from scrubline.plans import weather

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/stations"
    rows = [("S1", "20240101", "TMAX", 10, None, "", "a", "0700"), ("S1", "20240101", "TMAX", -9999, "x", None, None, None)]
    df = spark.createDataFrame(rows, weather.WEATHER_SCHEMA)
    df.write.csv(folder, compression="gzip", nullValue="", emptyValue='""')
    table = Table(spark, run_database(spark, "station_test"), "weather").create(weather.WEATHER_SCHEMA)
    weather.load_station_files(table, f"{folder}/*.csv.gz")
    assert sorted(tuple(r) for r in table.read().collect()) == sorted(rows, key=lambda r: r[3])


def test_first_lines_of_each_station_file(spark):
    from scrubline.plans import weather

    rows = [("S1", "20240101", "TMAX", 1, None, None, None, None, n) for n in (1, 99_999, 100_000, 100_000, 100_001)]
    rows += [("S2", "20240101", "TMIN", 2, None, None, None, None, 5)]
    obs = spark.createDataFrame(
        rows,
        "station_id string, obs_date string, element string, value int, m_flag string, q_flag string, "
        "s_flag string, obs_time string, line_no bigint",
    )
    got = sorted((r["id"], r["line_no"]) for r in weather.first_lines(obs).collect())
    assert got == [("S1", 1), ("S1", 99_999), ("S1", 100_000), ("S1", 100_000), ("S2", 5)]
    assert weather.first_lines(obs).columns == [
        "id", "date", "element", "value", "m_flag", "q_flag", "s_flag", "obs_time", "line_no"]


def test_station_files_keep_quoted_text(spark):
    from scrubline.plans import weather

    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/stations"
    # Made-up flag values with separators and quotes.
    rows = [("S9", "20240102", "PRCP", 0, "a,b", 'q"x', " s ", "0700")]
    df = spark.createDataFrame(rows, weather.WEATHER_SCHEMA)
    df.write.csv(folder, compression="gzip", escape='"', nullValue="", emptyValue='""',
                 ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False)
    got = [tuple(r) for r in weather.read_station_files(spark, f"{folder}/*.csv.gz").collect()]
    assert got == rows
