"""Tolls of a small made-up stretch of road."""

from roadlens.operators.tolls import congestion_tolls
from tests.conftest import reports_from_csv, rows_of

# Two slow vehicles on segment 7 in minute 0; two followers enter a minute later, one each way.
SLOW = """
10,1,20,0,2,0,7,37000
40,1,20,0,2,0,7,37100
20,2,30,0,2,0,7,37200
65,3,50,0,2,0,7,37000
65,4,50,0,2,1,7,37500
95,3,50,0,2,0,7,37400
"""
# Vehicle 9 stands still on segment {segment} until second 50.
STOPPED = "\n".join(f"{time},9,0,0,2,0,{{segment}},{{position}}" for time in (-40, -10, 20, 50))


def tolls(spark, text):
    found = rows_of(congestion_tolls(reports_from_csv(spark, text)), ["vehicle_id", "vehicles", "mean_speed", "accident_ahead", "toll"])
    return {x[0]: x[1:] for x in found}


def test_toll_follows_the_minute_before_in_the_same_direction(spark):
    found = tolls(spark, SLOW)
    assert found[3] == (2, 70 / 3, False, 2)
    assert found[4] == (0, None, False, 0)
    assert found[1] == (0, None, False, 0)


def test_accident_ahead_waives_the_toll_but_one_behind_does_not(spark):
    for segment, waived in ((11, True), (12, False), (6, False)):
        found = tolls(spark, SLOW + STOPPED.format(segment=segment, position=segment * 5280))
        assert found[3] == (2, 70 / 3, waived, 0 if waived else 2), segment
