"""Streaming jobs agree with brute-force replays of their rules and with batch jobs."""

import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadlens import schema
from roadlens.plans import batch
from roadlens.streaming import jobs, runner, steps
from tests.conftest import reports_from_csv
from tests.oracle import as_multiset, assert_same_rows

ARRIVAL = ("received_at", "time", "highway_id", "segment")


def multiset(df):
    return as_multiset(tuple(r) for r in df.collect())


def in_arrival_order(df):
    rows = [r.asDict() for r in df.collect()]
    return sorted(rows, key=lambda r: tuple(r[c] for c in ARRIVAL))


def brute_accidents(rows):
    """Runs of four stopped reports per place in arrival order, spanning exactly 90."""
    last = {}
    out = []
    for r in rows:
        if r["speed"] != 0:
            continue
        key = (r["vehicle_id"], r["direction"], r["position"])
        seen = last.setdefault(key, [])
        seen.append(r)
        if len(seen) >= 4 and seen[-1]["time"] - seen[-4]["time"] == 90:
            a = seen[-4]
            out.append((a["time"], r["time"], r["vehicle_id"], a["highway_id"], a["segment"], r["direction"], r["position"]))
        del seen[:-3]
    return Counter(out)


def brute_avg_speed(rows, gap=31):
    """The frontier rule replayed row by row over zone rows in arrival order."""
    frontier = None
    open_sessions = {}
    closed, late = [], []
    for r in rows:
        if not 52 <= r["segment"] <= 56:
            continue
        if frontier is not None:
            for key, sessions in open_sessions.items():
                keep = []
                for s in sessions:
                    (closed if s["end"] + gap <= frontier else keep).append(s)
                open_sessions[key] = keep
            if r["time"] + gap <= frontier:
                late.append(r)
                continue
        key = (r["vehicle_id"], r["highway_id"], r["direction"])
        sessions = open_sessions.setdefault(key, [])
        t = r["time"]
        touching = [s for s in sessions if s["start"] - gap <= t <= s["end"] + gap]
        merged = {"key": key, "start": t, "end": t, "n": 1, "segs": {r["segment"]}, "pos": [r["position"]]}
        for s in touching:
            merged["start"] = min(merged["start"], s["start"])
            merged["end"] = max(merged["end"], s["end"])
            merged["n"] += s["n"]
            merged["segs"] |= s["segs"]
            merged["pos"] += s["pos"]
        open_sessions[key] = [s for s in sessions if s not in touching] + [merged]
        frontier = t if frontier is None else max(frontier, t)
    for sessions in open_sessions.values():
        closed += sessions
    fines = []
    for s in closed:
        if s["n"] < 5 or len(s["segs"]) < 5:
            continue
        metres = max(s["pos"]) - min(s["pos"])
        if s["end"] > s["start"]:
            speed = metres / (s["end"] - s["start"]) * 2.23693629
        elif metres > 0:
            speed = float("inf")
        else:
            continue
        if speed > 60:
            fines.append((s["start"], s["end"], *s["key"], speed))
    return as_multiset(fines), as_multiset(tuple(r[c] for c in schema.REPORT_COLUMNS) for r in late)


def table_dir_of(spark, reports):
    folder = tempfile.mkdtemp(prefix="run-")
    reports.write.parquet(os.path.join(folder, "position_reports.parquet"))
    return folder


@pytest.fixture(scope="module")
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_stream_speed_fines_equal_batch(spark, small):
    assert multiset(jobs.stream_speed_fines(spark, small)) == multiset(batch.speed_fines(spark, small))


def test_stream_dedupe_equals_batch(spark, small):
    expected = batch.dedupe_reports(spark, small).drop("copies")
    assert multiset(jobs.stream_dedupe_reports(spark, small)) == multiset(expected)


def test_copies_in_later_batches_are_dropped(spark):
    # Made-up reports; the first one has no speed. Copies come two batches later, after a restart.
    folder = tempfile.mkdtemp(prefix="run-")
    reports = reports_from_csv(spark, "0,9,,0,1,0,1,1000\n30,9,0,0,1,0,1,1000\n60,9,0,0,1,0,1,1000").coalesce(1)
    for i, times in enumerate(([0, 30], [60], [0, 60])):
        reports.where(F.col("time").isin(times)).write.parquet(f"{folder}/source/{i}")
        stream = spark.readStream.schema(schema.POSITION_REPORT).parquet(f"{folder}/source/*")
        query = jobs.dedupe_stream(stream, f"{folder}/out", f"{folder}/checkpoint").trigger(availableNow=True).start()
        query.awaitTermination()
    got = spark.read.schema(schema.POSITION_REPORT).parquet(f"{folder}/out").select(reports.columns)
    assert multiset(got) == multiset(reports)
    # What was passed on is remembered once, by the results themselves.
    assert not os.path.exists(f"{folder}/checkpoint/state")


def test_stream_fine_counts(spark, small):
    fines = batch.speed_fines(spark, small)
    expected = fines.groupBy(
        (F.floor(F.col("time") / 900) * 900).cast("long").alias("window_start"), "highway_id"
    ).agg(F.count(F.lit(1)).alias("fines"), F.countDistinct("vehicle_id").alias("vehicles"))
    got = jobs.stream_fine_counts_per_quarter_hour(spark, small)
    assert got.columns == ["window_start", "highway_id", "fines", "vehicles"]
    assert multiset(got) == multiset(expected)


def test_stream_ingest_equals_batch(spark, small):
    got = jobs.stream_ingest_lines(spark, small)
    assert multiset(got) == multiset(batch.ingest_report_lines(spark, small))


def test_telematics_stream_with_interruptions(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.01")
    job = jobs._micro_batch(
        spark, tables_dir, "test_restart", jobs.telematics_steps(), slice_seconds=1800, stop_after=lambda index: index in (1, 3, 4)
    )
    reports = spark.read.parquet(os.path.join(tables_dir, "position_reports.parquet"))
    rows = in_arrival_order(reports)
    assert multiset(job.results(schema.SPEED_FINES_RESULT, schema.SPEED_FINE)) == multiset(
        batch.speed_fines(spark, tables_dir)
    )
    assert multiset(job.results(schema.ACCIDENTS_RESULT, schema.ACCIDENT)) == brute_accidents(rows)
    fines, late = brute_avg_speed(rows)
    assert multiset(job.results(schema.AVG_SPEED_FINES_RESULT, schema.AVG_SPEED_FINE)) == fines
    assert multiset(job.results(steps.LATE_ZONE_ROWS, schema.POSITION_REPORT)) == late
    assert sum(late.values()) > 0
    # The same rules as window SQL in DuckDB.
    for name, shape, sql in (
        (schema.ACCIDENTS_RESULT, schema.ACCIDENT, steps.STREAM_ACCIDENTS_SQL),
        (schema.AVG_SPEED_FINES_RESULT, schema.AVG_SPEED_FINE, steps.STREAM_AVG_SPEED_FINES_SQL),
        (steps.LATE_ZONE_ROWS, schema.POSITION_REPORT, steps.STREAM_LATE_ZONE_ROWS_SQL),
    ):
        assert_same_rows(job.results(name, shape), tables_dir, sql)
    assert_same_rows(jobs._three_results(job), tables_dir, steps.STREAM_TELEMATICS_JOB_SQL)


# Made-up reports of two vehicles in the zone: vehicle 1 passes at 30 s
# intervals, then rows at 115 and 180 arrive after the one at 220; vehicle 2's
# row at 50 arrives last. Lines are in arrival order.
LATE_CASE = """
100,1,50,0,1,0,52,275000
130,1,50,0,1,0,53,281000
160,1,50,0,1,0,54,287000
190,1,50,0,1,0,55,293000
220,1,50,0,1,0,56,299000
115,1,50,0,1,0,53,278000
180,1,50,0,1,0,55,290000
50,2,50,0,1,0,52,275000
"""


def test_late_copies_are_reported_once_each(spark):
    # The late report at 115 arrives three times, identical (made-up retransmissions).
    reports = reports_from_csv(spark, LATE_CASE)
    copy = reports.where("time = 115")
    reports = reports.unionByName(copy).unionByName(copy)
    late = jobs.stream_late_zone_rows(spark, table_dir_of(spark, reports), slice_seconds=2)
    assert sorted((r.vehicle_id, r.time) for r in late.collect()) == [(1, 115), (1, 115), (1, 115), (1, 180), (2, 50)]


def test_late_rows_are_dropped(spark):
    reports = reports_from_csv(spark, LATE_CASE)
    folder = table_dir_of(spark, reports)
    late = jobs.stream_late_zone_rows(spark, folder, slice_seconds=2)
    assert sorted((r.vehicle_id, r.time) for r in late.collect()) == [(1, 115), (1, 180), (2, 50)]
    fines = jobs.stream_avg_speed_fines(spark, folder, slice_seconds=2).collect()
    assert [(r.vehicle_id, r.start_time, r.end_time) for r in fines] == [(1, 100, 220)]


def test_frontier_closes_sessions_of_other_vehicles(spark):
    # Vehicle 1 reports at 100, then vehicle 2's report at 131 arrives before
    # vehicle 1's next one at 130: the frontier has passed 100 + 31, so
    # vehicle 1's session closes and 130 starts a new one.
    lines = """
100,1,50,0,1,0,52,275000
131,2,50,0,1,0,52,275000
130,1,50,0,1,0,53,281000
"""
    reports = reports_from_csv(spark, lines)
    job = jobs._micro_batch(
        spark, table_dir_of(spark, reports), "test_frontier", [steps.avg_speed_fines_step()], slice_seconds=1
    )
    step = job.steps[0]
    state_rows = steps.open_sessions(job.state(step, job.last_batch(step))).where("vehicle_id = 1").collect()
    assert sorted((r.start_time, r.end_time) for r in state_rows) == [(130, 130)]
    _, late = brute_avg_speed(in_arrival_order(reports))
    assert not late


def test_stream_accidents_follow_arrival_order(spark):
    # Made-up stop of vehicle 5: the report at 60 arrives after the one at 90,
    # so in arrival order no four consecutive reports span exactly 90.
    lines = """
0,5,0,0,1,0,1,6000
30,5,0,0,1,0,1,6000
90,5,0,0,1,0,1,6000
60,5,0,0,1,0,1,6000
120,5,0,0,1,0,1,6000
"""
    reports = reports_from_csv(spark, lines)
    got = jobs.stream_accidents(spark, table_dir_of(spark, reports), slice_seconds=2)
    assert multiset(got) == brute_accidents(in_arrival_order(reports))
    assert batch.accidents(spark, table_dir_of(spark, reports)).count() == 2


def test_ingest_text_files_as_they_arrive(spark):
    folder = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(folder, "incoming")
    os.makedirs(source)
    # Made-up feed files: two good lines, one with a carriage return, one blank.
    with open(os.path.join(source, "a.csv"), "w", newline="") as f:
        f.write("0,1,91,0,1,0,5,9\n30,1,92,0,x,0,5,9,extra\n0,2,50,0,1,0,5,9\r\n\n")
    query = jobs.start_ingest(spark, source, os.path.join(folder, "job"), text=True, trigger={"availableNow": True})
    query.awaitTermination()
    out = spark.read.parquet(os.path.join(folder, "job", "results"))
    assert out.where("result = 'decoded'").count() == 2
    assert sorted(r.line for r in out.where("result = 'quarantine'").collect()) == ["", "0,2,50,0,1,0,5,9\r"]
    assert all(r.file_name.endswith("a.csv") for r in out.collect())


def test_live_telematics_stream_and_slicing(spark, small):
    # The same reports cut into hour and quarter-hour micro-batches give the same results.
    reports = spark.read.parquet(os.path.join(small, "position_reports.parquet"))
    coarse = jobs._micro_batch(spark, small, "test_coarse", jobs.telematics_steps(), slice_seconds=3600)
    fine = jobs._micro_batch(spark, small, "test_fine", jobs.telematics_steps(), slice_seconds=900)
    for name, shape in (
        (schema.SPEED_FINES_RESULT, schema.SPEED_FINE),
        (schema.ACCIDENTS_RESULT, schema.ACCIDENT),
        (schema.AVG_SPEED_FINES_RESULT, schema.AVG_SPEED_FINE),
    ):
        assert multiset(coarse.results(name, shape)) == multiset(fine.results(name, shape))
    # A live job over a folder of report files.
    folder = tempfile.mkdtemp(prefix="run-")
    source = os.path.join(folder, "incoming")
    reports.write.parquet(source)
    query, job = jobs.start_telematics(spark, source, os.path.join(folder, "job"), trigger={"availableNow": True})
    query.awaitTermination()
    job.flush()
    assert multiset(job.results(schema.AVG_SPEED_FINES_RESULT, schema.AVG_SPEED_FINE)) == multiset(
        coarse.results(schema.AVG_SPEED_FINES_RESULT, schema.AVG_SPEED_FINE)
    )
    for name, shape in (
        (schema.SPEED_FINES_RESULT, schema.SPEED_FINE),
        (schema.ACCIDENTS_RESULT, schema.ACCIDENT),
    ):
        assert multiset(job.results(name, shape)) == multiset(coarse.results(name, shape))


def test_a_batch_writes_only_what_it_changes(spark, data_dir, monkeypatch):
    # Each hour's reports in many small batches, with all keys written every third one.
    monkeypatch.setattr(runner, "WHOLE_EVERY", 3)
    reports = spark.read.parquet(os.path.join(data_dir, "sf0.001", "position_reports.parquet"))
    job = runner.MicroBatchJob(spark, tempfile.mkdtemp(prefix="run-"), jobs.telematics_steps())
    arrival = reports.selectExpr("percentile_approx(received_at, array(0.2, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9)) as cuts").first().cuts
    stops, zone = job.steps[1:]
    for i, (start, end) in enumerate(zip([None, *arrival], [*arrival, None])):
        rows = reports if start is None else reports.where(F.col("received_at") >= F.lit(start))
        rows = rows if end is None else rows.where(F.col("received_at") < F.lit(end))
        # A new job object for every batch, as after a restart; the last one runs twice.
        for _ in range(2 if end is None else 1):
            job = runner.MicroBatchJob(spark, job.folder, jobs.telematics_steps())
            job.process(rows, i)
        written = spark.read.parquet(f"{job.folder}/state/{stops.name}/batch={i}")
        places = lambda x: {tuple(r) for r in x.select("vehicle_id", "direction", "position").distinct().collect()}
        before = reports if end is None else reports.where(F.col("received_at") < F.lit(end))
        assert places(written) == places((before if i and i % 3 == 0 else rows).where("speed = 0"))
    job.flush()
    ordered = in_arrival_order(reports)
    assert multiset(job.results(schema.ACCIDENTS_RESULT, schema.ACCIDENT)) == brute_accidents(ordered)
    assert multiset(job.results(schema.AVG_SPEED_FINES_RESULT, schema.AVG_SPEED_FINE)) == brute_avg_speed(ordered)[0]


def test_text_results_survive_interruptions(spark, data_dir):
    tables_dir = os.path.join(data_dir, "sf0.001")
    assert assert_same_rows(jobs.stream_export_text(spark, tables_dir), tables_dir, steps.STREAM_EXPORT_TEXT_SQL) > 0
    job = jobs.text_results(spark, tables_dir, stop_after=lambda index: True)
    lines = spark.read.text(f"{job.folder}/results/{schema.SPEED_FINES_RESULT}").select("value")
    fines = batch.speed_fines(spark, tables_dir).collect()
    assert multiset(lines) == Counter((",".join(map(str, r)),) for r in fines)
