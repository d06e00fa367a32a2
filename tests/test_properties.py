"""Properties of the detectors over generated reports."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roadlens.operators import detectors, sessions
from roadlens.schema import POSITION_REPORT
from tests.oracle import as_multiset

BASE = dt.datetime(2026, 3, 2, 6, 0, 0)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])

report = st.tuples(
    st.integers(0, 400),  # time
    st.integers(1, 3),  # vehicle
    st.sampled_from([0, 0, 0, 50, 95, None]),  # speed
    st.integers(0, 1),  # highway
    st.integers(0, 1),  # direction
    st.integers(50, 58),  # segment
    st.sampled_from([6000, 6001, 275000, 281000, 299000]),  # position
)


def frame(spark, rows, partitions=1):
    data = [(t, v, s, h, 1, d, seg, p, BASE + dt.timedelta(seconds=t)) for t, v, s, h, d, seg, p in rows]
    return spark.createDataFrame(data, POSITION_REPORT).repartition(partitions)


def multiset(df):
    return as_multiset(tuple(r) for r in df.collect())


@SETTINGS
@given(rows=st.lists(report, max_size=40), partitions=st.integers(1, 5))
def test_results_ignore_row_order_and_partitioning(spark, rows, partitions):
    one = frame(spark, rows)
    other = frame(spark, list(reversed(rows)), partitions)
    for detector in (detectors.speed_fines, detectors.stopped_windows, sessions.zone_sessions):
        assert multiset(detector(one)) == multiset(detector(other))


@SETTINGS
@given(n=st.integers(0, 9), offset=st.integers(0, 29))
def test_regular_stop_gives_n_minus_three_alerts(spark, n, offset):
    rows = [(offset + 30 * i, 7, 0, 0, 0, 52, 6000) for i in range(n)]
    assert detectors.accidents(frame(spark, rows)).count() == max(0, n - 3)


@SETTINGS
@given(rows=st.lists(report, max_size=40))
def test_mirrored_positions_leave_average_speed_fines(spark, rows):
    reports = frame(spark, rows)
    mirrored = reports.withColumn("position", F.lit(527999) - F.col("position"))
    assert multiset(sessions.avg_speed_fines(reports)) == multiset(sessions.avg_speed_fines(mirrored))


@SETTINGS
@given(left=st.lists(report, max_size=20), right=st.lists(report, max_size=20))
def test_speed_fines_of_a_union(spark, left, right):
    union = detectors.speed_fines(frame(spark, left + right))
    parts = detectors.speed_fines(frame(spark, left)).unionByName(detectors.speed_fines(frame(spark, right)))
    assert multiset(union) == multiset(parts)
