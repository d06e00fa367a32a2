"""Track splitting recovers vehicles hidden behind one shared id."""

import os
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadlens.operators import tracks
from roadlens.plans import batch
from tests.conftest import reports_from_csv

SHARED_ID = 4294967295


def test_links_follow_reported_speed(spark):
    # Made-up shared id: two vehicles on one highway, 30 s apart in time
    # order; vehicle A drives at 60 mph (804.67 m per 30 s), B is stopped.
    lines = """
0,9,60,0,1,0,1,10000
30,9,60,0,1,0,1,10805
60,9,60,0,1,0,2,11610
0,9,0,0,1,0,1,10800
30,9,0,0,1,0,1,10800
60,9,0,0,1,0,2,10800
60,9,0,0,1,0,2,10800
"""
    reports = reports_from_csv(spark, lines)
    got = tracks.split_tracks(reports).collect()
    by_track = defaultdict(list)
    for r in got:
        by_track[r.track_id].append((r.time, r.position))
    assert sorted(sorted(v) for v in by_track.values()) == [
        [(0, 10000), (30, 10805), (60, 11610)],
        [(0, 10800), (30, 10800), (60, 10800), (60, 10800)],
    ]


def test_hidden_vehicles_are_recovered(spark, data_dir):
    # Held-out check: real vehicles of three highways are relabelled with one
    # shared id; the tracks must not mix vehicles and must not break them up
    # much more than their own gaps do.
    path = os.path.join(data_dir, "sf0.01", "position_reports.parquet")
    real = (
        spark.read.parquet(path)
        .where((F.col("vehicle_id") != SHARED_ID) & (F.col("highway_id") < 3))
        .dropDuplicates(["vehicle_id", "time", "highway_id", "direction", "position"])
    )
    hidden = real.withColumn("true_id", F.col("vehicle_id")).withColumn("vehicle_id", F.lit(SHARED_ID).cast("long"))
    labelled = tracks.split_tracks(hidden.drop("true_id")).join(
        hidden.select("time", "highway_id", "direction", "position", "received_at", "true_id"),
        ["time", "highway_id", "direction", "position", "received_at"],
    )
    rows = labelled.select("track_id", "true_id").collect()
    per_track = defaultdict(Counter)
    for r in rows:
        per_track[r.track_id][r.true_id] += 1
    pure = sum(c.most_common(1)[0][1] for c in per_track.values())
    assert pure / len(rows) >= 0.99
    tracks_per_vehicle = Counter()
    for c in per_track.values():
        tracks_per_vehicle[c.most_common(1)[0][0]] += 1
    trips = real.select("vehicle_id", "highway_id", "direction").distinct().count()
    assert len(per_track) <= 2 * trips


def tracks_by_hand(rows, per_metre=2.23693629):
    """Chains of points linked pair by pair in plain Python."""
    points = {}
    for r in rows:
        if r.speed is not None and r.speed >= 0:
            key = (r.vehicle_id, r.highway_id, r.direction, r.time, r.position)
            points[key] = max(points.get(key, 0), r.speed)

    def links(earlier, later, gap, tolerance):
        at, pairs = defaultdict(list), []
        for b in later:
            at[b[:4]].append(b)
        for a in earlier:
            moved = points[a] * gap / per_metre
            expected = a[4] - moved if a[2] == 1 else a[4] + moved
            pairs += [(abs(b[4] - expected), a, b) for b in at[(*a[:3], a[3] + gap)] if abs(b[4] - expected) <= tolerance]
        best = defaultdict(list)
        for error, a, b in pairs:
            best["a", a].append(error)
            best["b", b].append(error)
        alone = lambda error, own: min(own) == error and own.count(error) == 1
        return {a: b for error, a, b in pairs if alone(error, best["a", a]) and alone(error, best["b", b])}

    near = links(points, points, 30, 10)
    far = links([p for p in points if p not in near], points.keys() - near.values(), 60, 300)
    follower, out = near | far, Counter()
    for head in points.keys() - follower.values():
        tail, n, gaps = head, 1, 0
        while tail in follower:
            gaps += tail in far
            tail, n = follower[tail], n + 1
        out[(*head[:4], head[4], tail[3], tail[4], n, gaps)] += 1
    return out


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_stitched_tracks_equal_plain_python(spark, data_dir, name):
    tables_dir = os.path.join(data_dir, name)
    got = batch.track_gap_stitching(spark, tables_dir).collect()
    assert all(r.end_time - r.start_time == 30 * (r.points - 1 + r.bridged_gaps) for r in got)
    assert any(r.bridged_gaps for r in got)
    reports = spark.read.parquet(f"{tables_dir}/position_reports.parquet").collect()
    assert Counter(map(tuple, got)) == tracks_by_hand(reports)


def long_drive(spark):
    """Made-up reports of five hours: a standing vehicle that misses every tenth report, and one standing 5 km on."""
    times = [(30 * i + 7, place) for i in range(600) for place in (1000, 6000) if place == 6000 or i % 10]
    return reports_from_csv(spark, "\n".join(f"{time},9,0,0,1,0,1,{place}" for time, place in times))


def test_tracks_go_on_across_blocks_of_time(spark):
    reports = long_drive(spark)
    got = tracks.stitched_tracks(reports).collect()
    assert Counter(map(tuple, got)) == tracks_by_hand(reports.collect())
    assert sorted((r.start_position, r.points, r.bridged_gaps) for r in got) == [(1000, 540, 59), (6000, 600, 0)]
    whole = tracks.split_tracks(reports).where("position = 6000")
    assert [tuple(r) for r in whole.select("track_start").groupBy("track_start").count().collect()] == [(7, 600)]


def test_stitching_stores_pieces_and_not_points(spark, monkeypatch):
    rows = []

    def counted(table, label, store=tracks.stored):
        kept = store(table, label)
        rows.append(kept.count())
        return kept

    monkeypatch.setattr(tracks, "stored", counted)
    reports = long_drive(spark)
    assert len(tracks.stitched_tracks(reports).collect()) == 2
    assert sum(rows) < reports.count() / 10


def test_reports_of_a_shared_id_are_spread(spark, monkeypatch):
    found = []
    split = tracks.split_tracks
    monkeypatch.setattr(tracks, "split_tracks", lambda reports, **options: found.append(reports) or split(reports, **options))
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false", "spark.sql.files.openCostInBytes": "1g"}
    before = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        reports = long_drive(spark)
        assert tracks.split_shared_transponder_tracks(reports).count() == reports.count()
        sizes = [r["count"] for r in found[0].groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)
    assert sum(sizes) == reports.count() and max(sizes) < reports.count() / 2


def test_equally_good_followers_link_nothing(spark):
    # Made-up reports: two places equally far from where the first vehicle should be.
    reports = reports_from_csv(spark, "0,9,0,0,1,0,1,1000\n30,9,0,0,1,0,1,995\n30,9,0,0,1,0,1,1005")
    assert [r.points for r in tracks.stitched_tracks(reports).collect()] == [1, 1, 1]
    assert tracks.stitched_tracks(reports.limit(0)).collect() == []
