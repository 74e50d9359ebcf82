"""Results do not depend on the caller's ANSI mode, time zone or shuffle settings."""

from __future__ import annotations

import pytest

from scrubline.plans import customers, purchases, weather
from tests.rows import assert_same_rows

JOBS = [
    purchases.purchase_report,
    purchases.purchase_report_raw,
    purchases.dedup_keep_first,
    purchases.duplicate_purchase_rows,
    purchases.purchase_date_format,
    customers.customer_copy,
    customers.customer_upsert_latest,
    weather.weather_daily_wide,
]


@pytest.fixture(scope="module")
def other_session(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    return session


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_same_rows_in_another_session(spark, other_session, data_dir, job):
    folder = f"{data_dir}/odd"
    expected = [tuple(r) for r in job(spark, folder).collect()]
    actual = [tuple(r) for r in job(other_session, folder).collect()]
    assert_same_rows(actual, expected)
