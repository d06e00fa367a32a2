import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roadlens.functions.expressions import hour_of_arrival
from roadlens.operators import detectors, sessions
from roadlens.plans import incremental
from tests.oracle import as_multiset


def multiset(df):
    return as_multiset(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def test_speed_fines_incremental(spark, tables_dir):
    got = incremental.speed_fines_incremental(spark, tables_dir)
    reports = spark.read.parquet(f"{tables_dir}/position_reports.parquet")
    expected = reports.where("speed > 90").select(
        hour_of_arrival(F.col("received_at")).alias("batch_start"), *detectors.SPEED_FINE_COLUMNS
    )
    assert got.columns == incremental.SPEED_FINE_BATCH_COLUMNS
    assert multiset(got) == multiset(expected)


def test_avg_speed_fines_incremental_final(spark, tables_dir):
    got = incremental.avg_speed_fines_incremental(spark, tables_dir)
    expected = sessions.avg_speed_fines(spark.read.parquet(f"{tables_dir}/position_reports.parquet"))
    assert multiset(got) == multiset(expected)


def test_avg_speed_fines_after_each_batch(spark, tables_dir):
    reports = spark.read.parquet(f"{tables_dir}/position_reports.parquet")
    folder = tempfile.mkdtemp(prefix="run-")
    hours = incremental.arrival_hours(reports)
    previous = None
    for hour in hours:
        incremental.merge_avg_speed_fines(spark, reports, folder, hour, previous)
        previous = hour
        table = spark.read.parquet(f"{folder}/v={hour}/fines")
        received = reports.where(incremental.arrival_hour(F.col("received_at")) <= hour)
        assert multiset(table) == multiset(sessions.avg_speed_fines(received))
    assert incremental.done_batches(spark, folder) == hours
