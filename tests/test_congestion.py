"""Jams, rolling percentiles and traffic before fines against plain Python."""

import math
import os
from collections import defaultdict

import pytest

from roadlens.operators import congestion, traffic
from roadlens.plans import batch
from tests.conftest import reports_from_csv


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def areas_by_hand(rows):
    """Jams found by walking from cell to cell over the whole time."""
    cells = defaultdict(list)
    for r in rows:
        if r.speed is not None and r.speed >= 0:
            cells[r.highway_id, r.direction, r.time // 60, r.segment].append(r)
    slow = {k: own for k, own in cells.items() if sum(r.speed for r in own) / len(own) < 40}
    seen, out = set(), {}
    for start in sorted(slow):
        if start in seen:
            continue
        seen.add(start)
        area = [start]
        for h, d, m, s in area:
            for near in ((h, d, m - 1, s), (h, d, m + 1, s), (h, d, m, s - 1), (h, d, m, s + 1)):
                if near in slow and near not in seen:
                    seen.add(near)
                    area.append(near)
        own = [r for k in area for r in slow[k]]
        segments = [k[3] for k in area]
        out[start] = (
            max(k[2] for k in area), min(segments), max(segments), len(area), len(own),
            len({r.vehicle_id for r in own}), pytest.approx(sum(r.speed for r in own) / len(own)),
        )
    return out


def test_congestion_areas(spark, tables_dir):
    got = {tuple(r)[:4]: tuple(r)[4:] for r in batch.congestion_areas(spark, tables_dir).collect()}
    assert got and got == areas_by_hand(spark.read.parquet(f"{tables_dir}/position_reports.parquet").collect())


def test_a_jam_crosses_many_blocks(spark):
    # Made-up reports: one stopped vehicle for 40 minutes, another that joins the two roads' parts late.
    lines = [f"{60 * m},1,0,0,1,0,5,27000" for m in range(40)] + [f"{60 * m},2,0,0,1,0,7,37000" for m in range(40)]
    reports = reports_from_csv(spark, "\n".join([*lines, f"{60 * 39},3,0,0,1,0,6,32000"]))
    for minutes in (1, 3, 100):
        rows = congestion.congestion_areas(reports, block_minutes=minutes).collect()
        assert [(r.start_minute, r.start_segment, r.end_minute, r.cells, r.vehicles) for r in rows] == [(0, 5, 39, 81, 3)]
    assert congestion.congestion_areas(reports.limit(0)).collect() == []


def test_rolling_percentiles(spark, tables_dir):
    speeds = defaultdict(list)
    for r in spark.read.parquet(f"{tables_dir}/position_reports.parquet").where("speed >= 0").collect():
        speeds[r.highway_id, r.direction, r.segment, r.time // 900].append(r.speed)
    last = max(k[3] for k in speeds)
    hours = defaultdict(list)
    for (*road, q), own in speeds.items():
        for later in range(q, min(q + 4, last + 1)):
            hours[*road, later] += own
    got = {tuple(r)[:4]: r for r in batch.rolling_speed_percentiles(spark, tables_dir).collect()}
    assert got.keys() == hours.keys()
    for key, values in hours.items():
        values.sort()
        n = len(values)
        assert got[key].speeds == n
        for p, value in ((0.5, got[key].median_speed), (0.85, got[key].p85_speed)):
            first, end = values.index(value) + 1, n - values[::-1].index(value)
            rank = math.ceil(p * n)
            assert first - 0.01 * n <= rank <= end + 0.01 * n


def test_traffic_before_fines_skips_the_fined_vehicle(spark):
    # Made-up reports: vehicle 2 passes in minute 0, then only vehicle 1 is seen until its fine in minute 4.
    reports = reports_from_csv(
        spark, "5,2,40,0,1,0,5,1\n9,1,60,0,1,0,5,1\n70,1,70,0,1,0,5,1\n130,1,75,0,1,0,5,1\n245,1,95,0,1,0,5,1\n246,3,99,0,1,0,5,1\n4,4,99,0,1,0,5,1"
    )
    rows = {r.vehicle_id: tuple(r)[6:] for r in traffic.traffic_before_fines(reports).collect()}
    assert rows == {1: (0, 2, 69.5), 3: (2, 1, 75.0), 4: (None, 0, None)}
