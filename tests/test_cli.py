"""The command line lists and runs jobs."""

from __future__ import annotations

import os

from tillroll.__main__ import jobs, main


def test_lists_every_job(capsys):
    assert main(["--list"]) == 0
    listed = capsys.readouterr().out
    for name in ("category_summary", "curated_reports", "continuous_export", "product_correlation"):
        assert name in listed
    assert len(jobs()) >= 60


def test_runs_a_job_to_a_file(spark, sf001, scratch):
    out = os.path.join(scratch, "summary")
    assert main(["category_summary", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
