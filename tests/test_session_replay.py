"""The distributed session scan of the streaming average-speed job follows the row-by-row rule."""

import datetime as dt
import random

from pyspark.sql.types import IntegerType, LongType, StructField, StructType, TimestampType

from roadlens.streaming import steps

GAP = 31
TIMELY = StructType(
    [
        StructField("vehicle_id", LongType()),
        StructField("highway_id", IntegerType()),
        StructField("direction", IntegerType()),
        StructField("received_at", TimestampType()),
        StructField("time", LongType()),
        StructField("segment", IntegerType()),
        StructField("position", IntegerType()),
        StructField("_chunk", LongType()),
        StructField("frontier", LongType()),
    ]
)


def arrival_stream(seed, n, keys, jitter):
    """Rows of several vehicles at ~30 s steps arriving with random delays, made up for the test.

    Returns the rows that are not late, in arrival order, with their frontier.
    """
    rng = random.Random(seed)
    rows = []
    for k in range(keys):
        t = rng.randint(0, 40)
        for _ in range(n):
            rows.append((t + rng.choice([0, 0, 0, rng.randint(0, jitter)]), k, t, rng.randint(52, 56), rng.randint(0, 5000)))
            t += rng.choice([30, 30, 30, 60, 29, 31, 32, 90])
    rows.sort()
    frontier, out = None, []
    for _, k, t, seg, pos in rows:
        m = steps.NO_FRONTIER if frontier is None else frontier
        if t + GAP > m:
            out.append((k, t, seg, pos, m))
        frontier = t if frontier is None else max(frontier, t)
    return out


def literal_rule(rows, sessions=None):
    """Row by row: close sessions the frontier has passed, then join every touching one or open one."""
    sessions = {k: list(v) for k, v in (sessions or {}).items()}
    closed = []
    for k, t, seg, pos, m in rows:
        for key in sessions:
            keep = []
            for s in sessions[key]:
                (closed if s[1] + GAP <= m else keep).append(s)
            sessions[key] = keep
        own = sessions.setdefault(k, [])
        touching = [s for s in own if s[0] - GAP <= t <= s[1] + GAP]
        merged = (t, t, 1, frozenset([seg]), pos, pos, k)
        for s in touching:
            merged = (min(merged[0], s[0]), max(merged[1], s[1]), merged[2] + s[2], merged[3] | s[3],
                      min(merged[4], s[4]), max(merged[5], s[5]), k)
        sessions[k] = [s for s in own if s not in touching] + [merged]
    return sessions, closed


def to_frame(spark, rows, first_arrival, chunk_every):
    """Rows one millisecond apart in arrival order, in chunks of ``chunk_every`` arrivals."""
    base = dt.datetime(2026, 3, 2, 6, 0, 0)
    data = []
    for i, (k, t, seg, pos, m) in enumerate(rows):
        arrival = first_arrival + i
        data.append((k, 0, 0, base + dt.timedelta(milliseconds=arrival), t, seg, pos, arrival // chunk_every, m))
    return spark.createDataFrame(data, TIMELY)


def state_frame(spark, sessions, frontier):
    data = [(k, 0, 0, s[0], s[1], s[2], list(s[3]), s[4], s[5], frontier) for k, ss in sessions.items() for s in ss]
    return spark.createDataFrame(data, steps.SESSION_STATE)


def as_tuples(rows):
    return sorted((r.vehicle_id, r.start_time, r.end_time, r.reports, sorted(r.segments), r.min_position, r.max_position) for r in rows)


def test_scan_follows_rule_over_two_batches(spark):
    rng = random.Random(7)
    for case in range(6):
        rows = arrival_stream(case, rng.randint(5, 30), rng.randint(1, 10), rng.choice([1, 5, 40, 120]))
        cut = rng.randint(0, len(rows))
        first, second = rows[:cut], rows[cut:]
        end_first = max([r[1] for r in first] + [r[4] for r in first] + [steps.NO_FRONTIER])
        end_second = max([end_first] + [r[1] for r in second])

        open_one, closed_one = literal_rule(first)
        open_two, closed_two = literal_rule(second, open_one)
        expected = [(k, *s[:3], sorted(s[3]), *s[4:6]) for s in closed_one + closed_two for k in [s[6]]]
        expected += [(k, *s[:3], sorted(s[3]), *s[4:6]) for k, ss in open_two.items() for s in ss]

        got_one = steps.scan_sessions(
            to_frame(spark, first, 0, 3), state_frame(spark, {}, end_first), end_first, GAP
        ).collect()
        carried = {}
        for r in got_one:
            if not r.closed:
                carried.setdefault(r.vehicle_id, []).append(
                    (r.start_time, r.end_time, r.reports, frozenset(r.segments), r.min_position, r.max_position, r.vehicle_id)
                )
        assert all(len(v) == 1 for v in carried.values())
        got_two = steps.scan_sessions(
            to_frame(spark, second, len(first), 4), state_frame(spark, carried, end_first), end_second, GAP
        ).collect()
        got = [r for r in got_one if r.closed] + got_two
        assert as_tuples(got) == sorted(expected), case
