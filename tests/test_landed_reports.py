"""Landed-table reports against their DuckDB reference SQL, on generated tables and the odd ones."""

import os

import pytest

from feedweave.plans import landed
from feedweave.plans.landed_sql import REFERENCE_SQL
from tests.compare import assert_same_rows, duckdb_result
from tests.conftest import data_root

TABLES = ("mempool_price", "mempool_blocktip", "mempool_fee", "table_columns")


@pytest.mark.parametrize("folder_name", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, name, folder_name):
    folder = os.path.join(data_root(), folder_name)
    df = getattr(landed, name)(spark, folder)
    rows = df.collect()
    cols, duck = duckdb_result(folder, REFERENCE_SQL[name], TABLES)
    assert_same_rows(rows, df.columns, duck, cols, rel=1e-9)
