import math

from pyspark.sql import functions as F

from roadlens.operators import detectors, sessions
from tests.conftest import reports_from_csv, rows_of
from tests.fixtures import (
    ACCIDENT_CASES,
    ACCIDENT_EXPECTED,
    SPEED_CASES,
    SPEED_EXPECTED,
    ZONE_CASES,
    ZONE_EXPECTED,
)


def test_speed_fines_golden(spark):
    fines = detectors.speed_fines(reports_from_csv(spark, SPEED_CASES))
    assert fines.columns == detectors.SPEED_FINE_COLUMNS
    assert rows_of(fines) == sorted(SPEED_EXPECTED)


def test_speed_fines_skip_null_and_fault_speeds(spark):
    reports = reports_from_csv(spark, "0,1,,0,1,0,1,10\n0,2,-1,0,1,0,1,10\n0,3,91,0,1,0,1,10")
    assert [r.vehicle_id for r in detectors.speed_fines(reports).collect()] == [3]


def test_accidents_golden(spark):
    alerts = detectors.accidents(reports_from_csv(spark, ACCIDENT_CASES))
    assert alerts.columns == detectors.ACCIDENT_COLUMNS
    assert rows_of(alerts) == sorted(ACCIDENT_EXPECTED)


def test_stopped_windows_count_and_law(spark):
    reports = reports_from_csv(spark, ACCIDENT_CASES)
    runs = detectors.stopped_windows(reports)
    # n stopped reports at a place give max(0, n - 3) runs.
    stopped = reports.where("speed = 0").groupBy("vehicle_id", "direction", "position").count()
    expected = sum(max(0, r["count"] - 3) for r in stopped.collect())
    assert runs.count() == expected
    span90 = runs.where("span = 90").drop("span").select(*detectors.ACCIDENT_COLUMNS)
    assert rows_of(span90) == sorted(ACCIDENT_EXPECTED)


def brute_force_runs(rows, size=4):
    """Reference implementation: sort each place's stopped rows and slide a window."""
    places = {}
    for r in rows:
        if r["speed"] == 0:
            places.setdefault((r["vehicle_id"], r["direction"], r["position"]), []).append(r)
    out = []
    for (v, d, p), group in places.items():
        group.sort(key=lambda r: (r["time"], r["highway_id"], r["segment"]))
        for i in range(size - 1, len(group)):
            a, b = group[i - size + 1], group[i]
            out.append((a["time"], b["time"], b["time"] - a["time"], v, a["highway_id"], a["segment"], d, p))
    return sorted(out)


def test_stopped_windows_match_brute_force_with_many_copies(spark):
    # Many exact copies and tied times at one place, plus a second highway.
    lines = []
    for t in (0, 0, 0, 30, 30, 60, 90, 90, 90, 90, 120, 150, 150, 180):
        lines.append(f"{t},7,0,1,1,0,3,500")
    lines += ["30,7,0,0,1,0,2,500", "60,7,0,2,1,0,9,500", "45,7,0,1,1,0,3,501"]
    reports = reports_from_csv(spark, "\n".join(lines))
    got = rows_of(detectors.stopped_windows(reports))
    assert got == brute_force_runs(reports.collect())


def test_zone_avg_speed_fines_golden(spark):
    fines = sessions.avg_speed_fines(reports_from_csv(spark, ZONE_CASES))
    assert fines.columns == sessions.AVG_SPEED_FINE_COLUMNS
    got = rows_of(fines)
    expected = sorted(ZONE_EXPECTED)
    assert [g[:5] for g in got] == [e[:5] for e in expected]
    for g, e in zip(got, expected):
        if math.isinf(e[5]):
            assert math.isinf(g[5])
        else:
            assert math.isclose(g[5], e[5], rel_tol=1e-9)


def test_zone_passes_law_and_null_speed(spark):
    passes = sessions.zone_passes(reports_from_csv(spark, ZONE_CASES))
    by_vehicle = {r.vehicle_id: r for r in passes.collect()}
    assert by_vehicle[28].avg_speed is None and by_vehicle[28].fined is False
    assert by_vehicle[25].fined is False
    fined = passes.where("fined").select(*sessions.AVG_SPEED_FINE_COLUMNS)
    assert rows_of(fined) == rows_of(sessions.avg_speed_fines(reports_from_csv(spark, ZONE_CASES)))


def test_zone_sessions_keep_every_row(spark):
    reports = reports_from_csv(spark, ZONE_CASES)
    zs = sessions.zone_sessions(reports)
    zone_rows = reports.where(F.col("segment").between(52, 56)).count()
    assert zs.agg(F.sum("reports")).first()[0] == zone_rows
    v23 = sorted((r.start_time, r.end_time) for r in zs.where("vehicle_id = 23").collect())
    assert v23 == [(0, 30), (62, 120)]


def test_stopped_windows_emit_many_copies_in_chunks(spark):
    # 23 copies of one stopped report, then three more at later times: made up for the test.
    lines = ["0,8,0,0,1,0,1,700"] * 23 + ["30,8,0,0,1,0,1,700", "60,8,0,0,1,0,1,700", "90,8,0,0,1,0,1,700"]
    reports = reports_from_csv(spark, "\n".join(lines))
    got = rows_of(detectors.stopped_windows(reports, emit_chunk=4))
    assert got == brute_force_runs(reports.collect())
    assert len(got) == 26 - 3
