"""The command line lists every job with its description and runs one query."""

from __future__ import annotations

import os

from reelpulse.__main__ import main


def test_list_names_every_job_with_a_description(capsys):
    assert main(["list"]) == 0
    lines = capsys.readouterr().out.strip().splitlines()
    names = {line.split()[0] for line in lines}
    assert {"watch_summary", "etl_marts_refresh", "co_watched_movies", "analysis_report"} <= names
    assert all(len(line.split(maxsplit=1)) == 2 for line in lines)


def test_query_writes_parquet(spark, sf001, scratch):
    out = os.path.join(scratch, "cli-peak-hour")
    assert main(["query", "peak_hour", "--data", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() == 1
