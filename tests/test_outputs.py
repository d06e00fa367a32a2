import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from roadlens import schema
from roadlens.operators import detectors, sessions
from roadlens.plans import outputs
from roadlens.sources import sinks
from tests.conftest import reports_from_csv
from tests.fixtures import ACCIDENT_CASES, ZONE_CASES
from tests.oracle import as_multiset


@pytest.fixture(scope="module")
def tables_dir(data_dir):
    return os.path.join(data_dir, "sf0.01")


def multiset(df):
    return as_multiset(tuple(r) for r in df.collect())


def test_export_speed_fines_text_round_trip(spark, tables_dir):
    lines = outputs.export_speed_fines_text(spark, tables_dir)
    assert lines.columns == ["value"]
    parsed = lines.select(
        *[F.split("value", ",")[i].cast(t).alias(n) for i, (n, t) in enumerate(
            [("time", "long"), ("vehicle_id", "long"), ("highway_id", "int"),
             ("segment", "int"), ("direction", "int"), ("speed", "int")])]
    )
    fines = detectors.speed_fines(spark.read.parquet(f"{tables_dir}/position_reports.parquet"))
    assert multiset(parsed) == multiset(fines)
    assert lines.where(~F.col("value").rlike(r"^-?[0-9]+(,-?[0-9]+){5}$")).count() == 0


def test_csv_round_trip_with_infinity_and_rerun(spark):
    out = tempfile.mkdtemp(prefix="run-")
    reports = reports_from_csv(spark, ZONE_CASES)
    fines = sessions.avg_speed_fines(reports)
    for _ in range(2):  # the second write replaces the first
        path = sinks.write_csv(fines, out, schema.AVG_SPEED_FINES_RESULT, single_file=True)
    back = sinks.read_csv(spark, path, schema.AVG_SPEED_FINE)
    assert multiset(back) == multiset(fines)
    assert any(r.avg_speed == float("inf") for r in back.collect())
    assert len(glob.glob(os.path.join(path, "part-*"))) == 1


def test_empty_result_writes_empty(spark):
    out = tempfile.mkdtemp(prefix="run-")
    none = detectors.accidents(reports_from_csv(spark, "0,1,50,0,1,0,1,10"))
    path = sinks.write_csv(none, out, schema.ACCIDENTS_RESULT)
    assert sinks.read_csv(spark, path, schema.ACCIDENT).count() == 0


def test_export_results_csv(spark, tables_dir):
    lines = outputs.export_results_csv(spark, tables_dir)
    reports = spark.read.parquet(f"{tables_dir}/position_reports.parquet")
    for name, sch, expected in (
        (schema.ACCIDENTS_RESULT, schema.ACCIDENT, detectors.accidents(reports)),
        (schema.AVG_SPEED_FINES_RESULT, schema.AVG_SPEED_FINE, sessions.avg_speed_fines(reports)),
    ):
        text = [r.value for r in lines.where(F.col("output") == name).collect()]
        back = spark.read.schema(sch).option("positiveInf", "Infinity").csv(
            spark.sparkContext.parallelize(text, 2)
        )
        assert multiset(back) == multiset(expected)


def test_detect_all_reports(spark, tables_dir):
    counts = {r.output: r.rows for r in outputs.detect_all_reports(spark, tables_dir).collect()}
    reports = spark.read.parquet(f"{tables_dir}/position_reports.parquet")
    assert counts == {
        "speedfines": detectors.speed_fines(reports).count(),
        "accidents": detectors.accidents(reports).count(),
        "avgspeedfines": sessions.avg_speed_fines(reports).count(),
    }


def test_detect_all_rerun_replaces(spark):
    out = tempfile.mkdtemp(prefix="run-")
    reports = reports_from_csv(spark, ACCIDENT_CASES + ZONE_CASES)
    first = {r.output: r.rows for r in outputs.detect_all(spark, reports, out).collect()}
    second = {r.output: r.rows for r in outputs.detect_all(spark, reports, out).collect()}
    assert first == second and first["accidents"] == 6 and first["avgspeedfines"] == 6
    back = spark.read.parquet(os.path.join(out, "accidents"))
    assert back.columns == detectors.ACCIDENT_COLUMNS
    assert multiset(back) == multiset(detectors.accidents(reports))


def test_telematics_job_from_text_files(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    feed_dir = os.path.join(folder, "feed")
    os.makedirs(feed_dir)
    # A feed file made up for the test, with a carriage return and a junk line.
    lines = [line for line in ACCIDENT_CASES.strip().splitlines()] + ["0,1,91,0,1,0,5,9\r", "bad line", "0,2,95,0,x,0,5,9,extra"]
    with open(os.path.join(feed_dir, "part-1.csv"), "w", newline="") as f:
        f.write("\n".join(lines) + "\n")
    out = os.path.join(folder, "out")
    counts = {r.output: r.rows for r in outputs.telematics_job(spark, feed_dir, out, text=True, single_file=True).collect()}
    assert counts == {"speedfines": 1, "accidents": 6, "avgspeedfines": 0}
    quarantined = spark.read.parquet(os.path.join(out, "quarantine")).collect()
    assert sorted(r.line for r in quarantined) == ["0,1,91,0,1,0,5,9\r", "bad line"]
    assert len(glob.glob(os.path.join(out, "accidents", "part-*"))) == 1
