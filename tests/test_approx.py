"""Approximate reports stay within their stated tolerances of the exact answers."""

import math
import os
from collections import defaultdict

from feedweave.plans import landed
from tests.conftest import data_root


def test_fee_quantiles_within_rank_tolerance(spark):
    folder = os.path.join(data_root(), "sf0.1")
    vals = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/mempool_fee.parquet").where("fastest_fee IS NOT NULL").collect():
        vals[r["event_hour"]].append(r["fastest_fee"])
    rows = landed.approx_fee_quantiles_hourly(spark, folder).collect()
    assert len(rows) == len(vals)
    for row in rows:
        v = sorted(vals[row["event_hour"]])
        n = len(v)
        assert row["observations"] == n
        for q, col in ((0.5, "median_fastest_fee"), (0.9, "p90_fastest_fee")):
            rank = math.ceil(q * n)
            lo, hi = max(1, math.floor(rank - 0.01 * n)), min(n, math.ceil(rank + 0.01 * n))
            assert row[col] in v[lo - 1 : hi]


def test_distinct_hashes_within_five_percent(spark):
    folder = os.path.join(data_root(), "sf0.1")
    exact = defaultdict(set)
    obs = defaultdict(int)
    for r in spark.read.parquet(f"{folder}/mempool_blocktip.parquet").where("block_hash IS NOT NULL AND block_hash <> ''").collect():
        exact[r["event_time"].date()].add(r["block_hash"])
        obs[r["event_time"].date()] += 1
    rows = landed.approx_distinct_hashes_per_day(spark, folder).collect()
    assert len(rows) == len(exact)
    for row in rows:
        n = len(exact[row["day"]])
        assert row["observations"] == obs[row["day"]]
        assert abs(row["distinct_hashes_approx"] - n) <= 0.05 * n
