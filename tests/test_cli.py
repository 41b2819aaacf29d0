"""The command-line runner finds the jobs and writes a job's result."""

import os

from feedweave.__main__ import jobs, main


def test_runner_lists_and_runs(spark, sf0001, scratch):
    registry = jobs()
    assert "topic.hourly_price_range" in registry and "landed.stale_tip_runs" in registry
    out = os.path.join(scratch, "hourly")
    main(["run", "topic.hourly_price_range", sf0001, "--output", out])
    assert spark.read.parquet(out).count() == registry["topic.hourly_price_range"](spark, sf0001).count()
