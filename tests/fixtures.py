"""Small report sets with known results, one case per vehicle.

Lines are time,vehicle_id,speed,highway_id,lane,direction,segment,position.
All of them are made up for the tests; they are minimal and not physically
plausible.
"""

# Vehicle 1 drives exactly 90 (legal), 2 speeds twice, 3 has text in the lane
# cell, 4 sends a duplicate that is fined twice.
SPEED_CASES = """
0,1,90,0,1,0,10,52900
0,2,91,1,2,1,20,105700
30,2,100,1,2,1,19,104400
30,3,95,2,x,0,5,26500
60,4,92,0,1,0,7,37000
60,4,92,0,1,0,7,37000
"""

SPEED_EXPECTED = [
    (0, 2, 1, 20, 1, 91),
    (30, 2, 1, 19, 1, 100),
    (30, 3, 2, 5, 0, 95),
    (60, 4, 0, 7, 0, 92),
    (60, 4, 0, 7, 0, 92),
]

# 10: four stops from time 0; 11: five stops, windows overlap; 12: only three;
# 13: spans 120; 14: position changes; 15: highway and segment change, the
# first row's are reported; 16: uneven spacing that still spans 90; 17: a
# duplicate shrinks every span to 60; 18: a moving report does not reset the
# run; 19: direction changes.
ACCIDENT_CASES = """
0,10,0,0,1,0,1,6000
30,10,0,0,1,0,1,6000
60,10,0,0,1,0,1,6000
90,10,0,0,1,0,1,6000
5,11,0,2,1,1,3,16000
35,11,0,2,1,1,3,16000
65,11,0,2,1,1,3,16000
95,11,0,2,1,1,3,16000
125,11,0,2,1,1,3,16000
0,12,0,0,1,0,1,6000
30,12,0,0,1,0,1,6000
90,12,0,0,1,0,1,6000
0,13,0,0,1,0,1,6000
30,13,0,0,1,0,1,6000
60,13,0,0,1,0,1,6000
120,13,0,0,1,0,1,6000
0,14,0,0,1,0,1,6000
30,14,0,0,1,0,1,6000
60,14,0,0,1,0,1,6000
90,14,0,0,1,0,1,6001
0,15,0,1,1,0,2,6000
30,15,0,0,1,0,1,6000
60,15,0,2,1,0,3,6000
90,15,0,2,1,0,3,6000
0,16,0,0,1,0,1,6000
10,16,0,0,1,0,1,6000
20,16,0,0,1,0,1,6000
90,16,0,0,1,0,1,6000
0,17,0,0,1,0,1,6000
30,17,0,0,1,0,1,6000
30,17,0,0,1,0,1,6000
60,17,0,0,1,0,1,6000
90,17,0,0,1,0,1,6000
0,18,0,0,1,0,1,6000
30,18,0,0,1,0,1,6000
45,18,5,0,1,0,1,6010
60,18,0,0,1,0,1,6000
90,18,0,0,1,0,1,6000
0,19,0,0,1,0,1,6000
30,19,0,0,1,0,1,6000
60,19,0,0,1,1,1,6000
90,19,0,0,1,1,1,6000
"""

ACCIDENT_EXPECTED = [
    (0, 90, 10, 0, 1, 0, 6000),
    (5, 95, 11, 2, 3, 1, 16000),
    (35, 125, 11, 2, 3, 1, 16000),
    (0, 90, 15, 1, 2, 0, 6000),
    (0, 90, 16, 0, 1, 0, 6000),
    (0, 90, 18, 0, 1, 0, 6000),
]

# Every row reports speed 50: the average-speed rule ignores it.
# 20: full pass, rows in 51 and 57 ignored; 21: opposite direction twice;
# 22: five rows, four segments; 23: a gap of 32 splits; 24: a gap of 31 does
# not; 25: 59.99 mph; 26: 60.01 mph with extreme positions inside the pass;
# 27: zero duration with distance; 28: zero duration, zero distance;
# 29: highway changes.
ZONE_CASES = """
0,20,50,0,1,0,51,270000
30,20,50,0,1,0,52,275000
60,20,50,0,1,0,53,281000
90,20,50,0,1,0,54,287000
120,20,50,0,1,0,55,293000
150,20,50,0,1,0,56,299000
180,20,50,0,1,0,57,305000
0,21,50,2,1,1,56,299000
30,21,50,2,1,1,55,293000
60,21,50,2,1,1,54,287000
90,21,50,2,1,1,53,281000
120,21,50,2,1,1,52,275000
300,21,50,2,1,1,56,299000
330,21,50,2,1,1,55,293000
360,21,50,2,1,1,54,287000
390,21,50,2,1,1,53,281000
420,21,50,2,1,1,52,275000
0,22,50,0,1,0,52,275000
30,22,50,0,1,0,53,281000
60,22,50,0,1,0,53,285000
90,22,50,0,1,0,55,293000
120,22,50,0,1,0,56,299000
0,23,50,0,1,0,52,275000
30,23,50,0,1,0,53,281000
62,23,50,0,1,0,54,287000
90,23,50,0,1,0,55,293000
120,23,50,0,1,0,56,299000
0,24,50,0,1,0,52,275000
30,24,50,0,1,0,53,281000
61,24,50,0,1,0,54,287000
90,24,50,0,1,0,55,293000
120,24,50,0,1,0,56,299000
0,25,50,0,1,0,52,0
30,25,50,0,1,0,53,800
60,25,50,0,1,0,54,1600
90,25,50,0,1,0,55,2400
120,25,50,0,1,0,56,3218
0,26,50,0,1,0,52,800
30,26,50,0,1,0,53,0
60,26,50,0,1,0,54,1600
90,26,50,0,1,0,55,3219
120,26,50,0,1,0,56,2400
60,27,50,0,1,0,52,275000
60,27,50,0,1,0,53,281000
60,27,50,0,1,0,54,287000
60,27,50,0,1,0,55,293000
60,27,50,0,1,0,56,299000
60,28,50,0,1,0,52,275000
60,28,50,0,1,0,53,275000
60,28,50,0,1,0,54,275000
60,28,50,0,1,0,55,275000
60,28,50,0,1,0,56,275000
0,29,50,0,1,0,52,275000
30,29,50,0,1,0,53,281000
60,29,50,0,1,0,54,287000
90,29,50,1,1,0,55,293000
120,29,50,1,1,0,56,299000
"""

ZONE_EXPECTED = [
    (30, 150, 20, 0, 0, 447.387258),
    (0, 120, 21, 2, 1, 447.387258),
    (300, 420, 21, 2, 1, 447.387258),
    (0, 120, 24, 0, 0, 447.387258),
    (0, 120, 26, 0, 0, 60.00581597925),
    (60, 60, 27, 0, 0, float("inf")),
]
