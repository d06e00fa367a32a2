"""Wide zones, reruns without results, empty tables, unlisted files and chosen output folders."""

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roadlens import schema
from roadlens.operators import quality, sessions, zones
from roadlens.plans import batch, incremental, outputs
from roadlens.sources import tables
from roadlens.streaming import jobs, steps
from roadlens.streaming.runner import MicroBatchJob
from tests.conftest import reports_from_csv, rows_of

ZONE = {"first_segment": 10, "last_segment": 79}


@pytest.fixture(scope="module")
def long_pass(spark):
    """One made-up vehicle that reports from each of 70 segments, and one that misses a segment."""
    lines = [f"{30 * i},{v},80,0,1,0,{10 + i},{(10 + i) * 5280}" for i in range(70) for v in (1, 2) if (i, v) != (40, 2)]
    lines.append("1200,2,80,0,1,0,49,263000")
    return reports_from_csv(spark, "\n".join(lines))


def test_wide_zone_is_fined_alike_everywhere(spark, long_pass):
    expected = rows_of(sessions.avg_speed_fines(long_pass, **ZONE))
    assert [r[2] for r in expected] == [1]
    zone = spark.createDataFrame([(7, 0, None, 10, 79, 60)], "zone_id int, highway_id int, direction int, first_segment int, last_segment int, avg_speed_limit int")
    assert rows_of(zones.zone_avg_speed_fines(long_pass, zone).drop("zone_id")) == expected
    job = MicroBatchJob(spark, tempfile.mkdtemp(prefix="run-"), [steps.avg_speed_fines_step(**ZONE)])
    job.process(long_pass.where("time < 900"), 0)
    job.process(long_pass.where("time >= 900"), 1)
    job.flush()
    assert rows_of(job.results(schema.AVG_SPEED_FINES_RESULT, schema.AVG_SPEED_FINE)) == expected
    folder = tempfile.mkdtemp(prefix="run-")
    hour = incremental.arrival_hours(long_pass)[0]
    incremental.merge_avg_speed_fines(spark, long_pass, folder, hour, None, **ZONE)
    assert rows_of(spark.read.parquet(f"{folder}/v={hour}/fines")) == expected


def test_rerun_without_fines_removes_earlier_ones(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    fast, slow = (reports_from_csv(spark, f"5,1,{speed},0,1,0,1,5300") for speed in (99, 50))
    hour = incremental.arrival_hours(fast)[0]
    assert incremental.speed_fines_table(spark, folder).count() == 0
    incremental.append_speed_fines(spark, fast, folder, hour)
    assert incremental.speed_fines_table(spark, folder).count() == 1
    incremental.append_speed_fines(spark, slow, folder, hour)
    assert incremental.speed_fines_table(spark, folder).count() == 0


def write_tables(spark, data_dir, reports=None, lines=None, files=None):
    folder = tempfile.mkdtemp(prefix="run-")
    for name, rows in (("position_reports", reports), ("report_lines", lines), ("feed_files", files)):
        rows = rows if rows is not None else spark.read.parquet(f"{data_dir}/sf0.001/{name}.parquet").limit(0)
        rows.write.parquet(tables.table_path(folder, name))
    return folder


@pytest.mark.parametrize(
    "job",
    [
        incremental.speed_fines_incremental,
        incremental.avg_speed_fines_incremental,
        jobs.stream_speed_fines,
        jobs.stream_accidents,
        jobs.stream_avg_speed_fines,
        jobs.stream_ingest_lines,
        jobs.stream_dedupe_reports,
        jobs.stream_fine_counts_per_quarter_hour,
    ],
)
def test_empty_tables_give_empty_results(spark, data_dir, job):
    assert job(spark, write_tables(spark, data_dir)).count() == 0


def test_lines_of_unlisted_files_are_streamed(spark, data_dir):
    # Made-up feed lines; only file 1 has a manifest entry.
    line = "3600,7,64,3,2,0,52,276410"
    lines = spark.createDataFrame([(1, 1, 1, line), (2, 2, 1, line)], tables.REPORT_LINE_SCHEMA)
    files = spark.createDataFrame([(1, dt.datetime(2026, 3, 2, 6))], "file_id long, delivered_at timestamp")
    folder = write_tables(spark, data_dir, lines=lines, files=files)
    assert rows_of(jobs.stream_ingest_lines(spark, folder)) == rows_of(batch.ingest_report_lines(spark, folder))
    assert jobs.stream_ingest_lines(spark, folder).count() == 2


def test_exports_replace_what_is_there(spark, data_dir):
    folder, out = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="run-")
    for single in (False, True):
        csv = outputs.export_results_csv(spark, folder, output_dir=out, single_file=single)
        text = outputs.export_speed_fines_text(spark, folder, output_dir=out, single_file=single)
        assert rows_of(csv) == rows_of(outputs.export_results_csv(spark, folder))
        assert rows_of(text) == rows_of(outputs.export_speed_fines_text(spark, folder))
    for name in (schema.ACCIDENTS_RESULT, schema.AVG_SPEED_FINES_RESULT, schema.SPEED_FINES_RESULT):
        assert len(glob.glob(os.path.join(out, name, "part-*"))) == 1


def test_untrusted_reports_are_written(spark, data_dir):
    folder, out = f"{data_dir}/sf0.001", tempfile.mkdtemp(prefix="run-")
    found = batch.validate_reports(spark, folder, output_dir=out)
    wanted = quality.validate_reports(tables.position_reports(spark, folder))
    assert found.exceptAll(wanted).count() == wanted.exceptAll(found).count() == 0
    assert spark.read.parquet(f"{out}/quarantine").count() == found.count() > 0
