"""The live text job equals the batch detectors however its files arrive."""

import os

from pyspark.sql import functions as F

from roadlens import schema
from roadlens.operators import detectors, sessions
from roadlens.plans import batch, outputs
from roadlens.streaming import jobs
from roadlens.streaming.corrections import CorrectedResults
from tests.conftest import rows_of


def assert_equals_batch(job, reports):
    assert rows_of(job.results(schema.SPEED_FINES_RESULT)) == rows_of(detectors.speed_fines(reports))
    assert rows_of(job.results(schema.ACCIDENTS_RESULT)) == rows_of(detectors.accidents(reports))
    assert rows_of(job.results(schema.AVG_SPEED_FINES_RESULT)) == rows_of(sessions.avg_speed_fines(reports))


def test_interrupted_text_stream_equals_batch(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    job = jobs.text_telematics(spark, folder, stop_after=lambda index: index % 2 == 0)
    assert_equals_batch(job, batch.ingest_report_lines(spark, folder))
    assert rows_of(job.quarantined(), ["line", "reason"]) == rows_of(batch.quarantine_lines(spark, folder), ["line", "reason"])
    counts = rows_of(job.all_results().groupBy("output").count())
    assert counts == rows_of(outputs.run_telematics_job(spark, folder).where("rows > 0"))


def test_late_lines_withdraw_an_alert(spark, tmp_path):
    # Made-up stop of vehicle 5: the report at 45 comes last and breaks the run of four that spans 90 s.
    lines = [f"{t},5,0,0,1,0,1,6000" for t in (0, 30, 60, 90, 45)]
    table = spark.createDataFrame([("a", x) for x in lines], "file_name string, line string")
    job = CorrectedResults(spark, f"{tmp_path}/job")
    assert job.all_results().count() == 0
    job.process(table.where(~F.col("line").startswith("45,")), 0)
    assert job.results(schema.ACCIDENTS_RESULT).count() == 1
    for _ in range(2):  # a batch that is run again changes nothing
        job.process(table.where(F.col("line").startswith("45,")), 1)
        assert job.results(schema.ACCIDENTS_RESULT).count() == 0


def test_vehicles_are_not_gathered_in_one_place(spark, tmp_path):
    job = CorrectedResults(spark, f"{tmp_path}/job")
    plan = job.results(schema.ACCIDENTS_RESULT)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
