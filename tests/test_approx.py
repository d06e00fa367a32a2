"""The approximate per-segment statistics stay within their stated error."""

import math
import os
from collections import defaultdict

import pytest

from roadlens.plans import batch


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables_dir(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_distinct_vehicle_estimates(spark, tables_dir):
    reports = spark.read.parquet(os.path.join(tables_dir, "position_reports.parquet"))
    rows = defaultdict(int)
    distinct = defaultdict(set)
    for r in reports.select("highway_id", "direction", "segment", "vehicle_id").collect():
        rows[(r.highway_id, r.direction, r.segment)] += 1
        distinct[(r.highway_id, r.direction, r.segment)].add(r.vehicle_id)
    got = batch.approx_distinct_vehicles_per_segment(spark, tables_dir).collect()
    assert len(got) == len(rows)
    within5 = 0
    for r in got:
        key = (r.highway_id, r.direction, r.segment)
        true = len(distinct[key])
        assert r.reports == rows[key]
        assert r.vehicles_estimate <= r.reports
        if true < 100:
            assert abs(r.vehicles_estimate - true) <= 1
        assert abs(r.vehicles_estimate - true) <= 0.10 * true
        within5 += abs(r.vehicles_estimate - true) <= 0.05 * true
    assert within5 >= 0.95 * len(got)


def test_speed_quantiles(spark, tables_dir):
    reports = spark.read.parquet(os.path.join(tables_dir, "position_reports.parquet"))
    speeds = defaultdict(list)
    for r in reports.where("speed >= 0").select("highway_id", "direction", "segment", "speed").collect():
        speeds[(r.highway_id, r.direction, r.segment)].append(r.speed)
    got = batch.approx_speed_quantiles_per_segment(spark, tables_dir).collect()
    assert len(got) == len(speeds)
    for r in got:
        values = sorted(speeds[(r.highway_id, r.direction, r.segment)])
        n = len(values)
        assert r.speeds == n
        for q, value in ((0.5, r.median_speed), (0.95, r.p95_speed)):
            exact_rank = math.ceil(q * n)
            assert value in values
            first = values.index(value) + 1
            last = n - values[::-1].index(value)
            distance = 0 if first <= exact_rank <= last else min(abs(first - exact_rank), abs(last - exact_rank))
            assert distance <= 0.01 * n
