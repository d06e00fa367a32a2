"""Rebuilding the tracks of vehicles that report under one transponder id.

Unprovisioned transponders share one id, so many vehicles report under it
at once. A vehicle reports every ``step`` seconds and moves by its reported
speed in between, so the report that follows one at ``(time, position)`` lies
at ``time + step`` and ``position + speed * step / 2.23693629`` (minus in
direction 1). Tracks are chains of reports that fit each other best:

1. Reports are dealt by id, highway, direction and block of time. A block also gets the
   first two steps of the next one, which is all that its links depend on. So one
   sorted pass links all reports, and a shared id is spread over many blocks.
2. The pass joins each block's links to pieces of track. Only pieces that go on in
   another block meet again: each learns its track's first report by pointer
   jumping, in about log2(blocks) rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.quality import shared_transponder_ids
from roadlens.schema import MPS_TO_MPH, REPORT_COLUMNS
from roadlens.workspace import stored

PLACE = ["vehicle_id", "highway_id", "direction"]
POINT = [*PLACE, "time", "position"]
HEAD = ["head_time", "head_position"]

#: Steps in a block of time: an hour of reports.
BLOCK_STEPS = 120

#: Parts that the reports of one id are dealt into while shared ids are looked up.
ID_PARTS = 64

_LINKED = "vehicle_id long, highway_id int, direction int, time long, position int, head_time long, head_position int, next_time long, next_position int, bridged boolean"


def _whole_blocks(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[pa.Table]:
    """Sorted rows, cut so that rows with equal keys stay together."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        values = [batch[key].fill_null(0).to_numpy() for key in keys]
        other = np.flatnonzero(np.any([x != x[-1] for x in values], axis=0))
        if len(other):
            cut = int(other[-1]) + 1
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = [batch.slice(cut)]
        else:
            held.append(batch)
    if held:
        yield pa.Table.from_batches(held)


def _closest(slot, position, expected, sources, targets, ahead: int, tolerance: float, ties: bool) -> tuple[np.ndarray, np.ndarray]:
    """Sources and targets, ``ahead`` steps apart, that are each other's closest.

    Both are row numbers in the order of slot and position. Among equally close
    rows, the one with the smallest position counts if ``ties``, or else none.
    """
    if not len(sources) or not len(targets):
        return sources[:0], targets[:0]
    # One whole number orders rows by slot, then by whole metres; no position is near the bounds.
    key = lambda slots, metres: (slots << 34) + np.floor(np.clip(metres, -(2.0**32), 2.0**32)).astype(np.int64) + 2**32

    def best(own, others, at, offsets, error, steps):
        found, least, alone = np.zeros(len(own), np.int64), np.full(len(own), np.inf), np.zeros(len(own), bool)
        for offset in offsets:
            place = at + offset
            other = others[np.clip(place, 0, len(others) - 1)]
            fits = (place >= 0) & (place < len(others)) & (slot[other] == slot[own] + steps)
            off = np.where(fits, error(own, other), np.inf)
            nearer = (off < least) | ((off == least) & (position[other] < position[found]))
            alone = (off != least) & ((off < least) | alone)
            found, least = np.where(nearer, other, found), np.minimum(off, least)
        return found, (least <= tolerance) & (alone | ties)

    goals = key(slot[targets], position[targets])
    at = np.searchsorted(goals, key(slot[sources] + ahead, expected[sources]), "right")
    to, fit = best(sources, targets, at, (-1, 0), lambda a, b: np.abs(position[b] - expected[a]), ahead)
    ordered = sources[np.lexsort((expected[sources], slot[sources]))]
    at = np.searchsorted(key(slot[ordered] + ahead, expected[ordered]), goals, "left")
    back, wanted = best(targets, ordered, at, (-2, -1, 0, 1), lambda b, a: np.abs(position[b] - expected[a]), -ahead)
    chosen = np.full(len(slot), -1)
    chosen[targets[wanted]] = back[wanted]
    mutual = fit & (chosen[to] == sources)
    return sources[mutual], to[mutual]


def _linked(points: DataFrame, step: int, tolerance: float, gap_tolerance: float | None = None, *, ties: bool = False) -> DataFrame:
    """Each point with the first one of its piece of track, ``head_*``.

    ``next_*`` is the point in a later block that follows it, and ``bridged`` tells
    whether the following one is two steps away. Points with a null in their place or
    time are linked with nothing; those without a speed only follow others.
    """
    part = lambda time: F.floor(time / F.lit(step * BLOCK_STEPS)) * step + F.pmod(time, F.lit(step))
    parts = F.array_distinct(F.array(part(F.col("time")), part(F.col("time") - 2 * step)))
    keys = [*PLACE, "part"]

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _whole_blocks(batches, keys):
            table = table.combine_chunks()
            known = np.all([table[c].is_valid().to_numpy() for c in POINT], axis=0)
            value = {c: table[c].fill_null(-1).to_numpy().astype(np.int64) for c in table.column_names}
            time, position, speed = value["time"], value["position"], value["speed"]
            begins = np.any([np.diff(value[c], prepend=value[c][0]) != 0 for c in keys], axis=0)
            nth = time // step - value["part"] // step * BLOCK_STEPS
            slot = np.cumsum(begins) * (BLOCK_STEPS + 4) + nth
            forward = np.where(value["direction"] == 1, -1, 1)

            follower = np.full(len(time), -1)
            sources, targets = np.flatnonzero(known & (speed >= 0)), np.flatnonzero(known)
            a, b = _closest(slot, position, position + forward * (speed * step / MPS_TO_MPH), sources, targets, 1, tolerance, ties)
            follower[a] = b
            bridged = np.zeros(len(time), bool)
            if gap_tolerance is not None:
                sources, targets = sources[follower[sources] < 0], np.setdiff1d(targets, b, assume_unique=True)
                expected = position + forward * (speed * (2 * step) / MPS_TO_MPH)
                a, b = _closest(slot, position, expected, sources, targets, 2, gap_tolerance, ties)
                follower[a], bridged[a] = b, True

            own = ~known | (nth < BLOCK_STEPS)
            inside = np.flatnonzero(own & (follower >= 0) & own[follower])
            head = np.arange(len(time))
            head[follower[inside]] = inside
            while not np.array_equal(head, head[head]):
                head = head[head]
            follower[inside] = -1
            rows = np.flatnonzero(own)
            after = pa.array(follower[rows], mask=follower[rows] < 0)
            columns = [table[c].take(rows) for c in POINT]
            columns += [table[c].take(x) for x in (pa.array(head[rows]), after) for c in ("time", "position")]
            names = [*POINT, *HEAD, "next_time", "next_position", "bridged"]
            yield from pa.table([*columns, pa.array(bridged[rows])], names).to_batches()

    dealt = points.select(*POINT, "speed", F.explode(parts).alias("part")).repartition(*keys)
    return dealt.sortWithinPartitions(*keys, "time", "position").mapInArrow(link, _LINKED)


def _track_heads(linked: DataFrame) -> DataFrame:
    """For each piece that continues another one, by its ``head_*``: the first point of its track, ``first_*``."""
    pieces = linked.where("next_time is not null").select(
        *PLACE,
        F.col("next_time").alias("head_time"),
        F.col("next_position").alias("head_position"),
        F.col("head_time").alias("first_time"),
        F.col("head_position").alias("first_position"),
        F.lit(True).alias("open"),
    )
    pieces = stored(pieces, "pieces")
    while pieces.where("open").limit(1).count():
        before = pieces.select(
            *PLACE,
            F.col("head_time").alias("first_time"),
            F.col("head_position").alias("first_position"),
            F.col("first_time").alias("_time"),
            F.col("first_position").alias("_position"),
        )
        jumped = pieces.join(before, [*PLACE, "first_time", "first_position"], "left").select(
            *PLACE,
            *HEAD,
            F.coalesce("_time", "first_time").alias("first_time"),
            F.coalesce("_position", "first_position").alias("first_position"),
            F.col("_time").isNotNull().alias("open"),
        )
        pieces = stored(jumped, "pieces")
    return pieces.drop("open")


def _with_first(linked: DataFrame) -> DataFrame:
    """Rows with the first point of their whole track as ``first_*``."""
    found = linked.join(_track_heads(linked), [*PLACE, *HEAD], "left")
    return found.withColumns({f"first_{c}": F.coalesce(f"first_{c}", f"head_{c}") for c in ("time", "position")})


def split_tracks(reports: DataFrame, *, step: int = 30, tolerance: float = 3.0) -> DataFrame:
    """Every report of the given rows with ``track_id`` and ``track_start`` (time of its first report).

    ``track_id`` is a 64-bit hash of the track's first report. A report with no usable
    speed (NULL or negative) cannot predict its successor, and a missing report leaves a
    gap; either ends a track there. Exact copies of a report belong to the same track.
    """
    speed = F.max(F.when(F.col("speed") >= 0, F.col("speed"))).alias("speed")
    linked = stored(_linked(reports.groupBy(*POINT).agg(speed), step, tolerance, ties=True), "linked")
    first = _with_first(linked).select(*POINT, "first_time", "first_position")
    return reports.join(first, POINT).select(
        *REPORT_COLUMNS,
        F.xxhash64(*PLACE, "first_time", "first_position").alias("track_id"),
        F.col("first_time").alias("track_start"),
    )


def split_shared_transponder_tracks(reports: DataFrame, *, step: int = 30, tolerance: float = 3.0) -> DataFrame:
    """Tracks of every id that reports from two places at one time; other ids are left out."""
    # One id may have a large part of all reports, so they are matched in parts.
    shared = shared_transponder_ids(reports).select("vehicle_id", F.explode(F.sequence(F.lit(0), F.lit(ID_PARTS - 1))).alias("_part"))
    dealt = reports.withColumn("_part", F.pmod(F.xxhash64("time", "position"), F.lit(ID_PARTS)).cast("int"))
    found = dealt.join(shared, ["vehicle_id", "_part"], "left_semi").select(*REPORT_COLUMNS)
    return split_tracks(stored(found, "shared_reports"), step=step, tolerance=tolerance)


def stitched_tracks(
    reports: DataFrame, *, step: int = 30, tolerance: float = 10.0, gap_tolerance: float = 300.0
) -> DataFrame:
    """Tracks of the vehicles behind each id, one row each, across single missing reports.

    A vehicle reports every ``step`` seconds, so its next report lies where its speed
    takes it. Two reports are linked if they fit each other better than any third one;
    equally good ones link nothing. Where a track ends, it goes on at one that begins
    two steps later, within ``gap_tolerance``. Reports without a valid speed count as missing.
    """
    points = reports.where("speed >= 0").groupBy(*POINT).agg(F.max("speed").alias("speed"))
    pieces = _linked(points, step, tolerance, gap_tolerance).groupBy(*PLACE, *HEAD).agg(
        F.max(F.struct("time", "position")).alias("tail"),
        F.count(F.lit(1)).alias("points"),
        F.count_if("bridged").alias("bridged_gaps"),
        F.max("next_time").alias("next_time"),
        F.max("next_position").alias("next_position"),
    )
    tracks = _with_first(stored(pieces, "pieces")).groupBy(*PLACE, "first_time", "first_position")
    return tracks.agg(F.max("tail").alias("tail"), F.sum("points").alias("points"), F.sum("bridged_gaps").alias("bridged_gaps")).select(
        *PLACE,
        F.col("first_time").alias("start_time"),
        F.col("first_position").alias("start_position"),
        F.col("tail.time").alias("end_time"),
        F.col("tail.position").alias("end_position"),
        "points",
        "bridged_gaps",
    )
