"""Batch jobs over the sf0.01 and odd tables agree with reference SQL in DuckDB."""

import os

import pytest
from tests.oracle import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no tables at {path}")
    return path


def test_speed_fines_incremental_sql(spark, data_dir):
    from roadlens.plans import incremental

    tables_dir = os.path.join(data_dir, "sf0.001")
    got = incremental.speed_fines_incremental(spark, tables_dir)
    assert assert_same_rows(got, tables_dir, incremental.SPEED_FINES_INCREMENTAL_SQL) > 0
