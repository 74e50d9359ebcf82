"""The command line lists and runs jobs."""

from __future__ import annotations

import tempfile

from scrubline import __main__ as cli


def test_lists_every_job(capsys):
    assert cli.main(["list"]) == 0
    out = capsys.readouterr().out
    for name in ("purchase_report", "clean_purchases", "page_links", "weather_daily_wide", "customer_clean"):
        assert name in out


def test_runs_a_job_to_a_new_folder(spark, data_dir):
    target = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/report"
    assert cli.main(["run", "purchase_report", f"{data_dir}/sf0.001", "--output", target]) == 0
    assert spark.read.parquet(target).columns == ["report", "bucket", "value"]


def test_unknown_job_is_refused(capsys):
    import pytest

    with pytest.raises(SystemExit) as stop:
        cli.main(["run", "no_such_job", "/nowhere"])
    assert stop.value.code == 2
    assert "unknown job" in capsys.readouterr().err
