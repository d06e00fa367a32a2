"""Column names, schemas and the default thresholds of the detectors."""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# Default thresholds of the three detectors.
SPEED_LIMIT = 90  # mph; a speed fine needs a speed strictly above it
STOPPED_REPORTS = 4  # consecutive stopped reports that make an accident
STOPPED_SPAN = 90  # seconds from the first to the last of them, exactly
FIRST_SEGMENT = 52  # first segment of the average-speed zone
LAST_SEGMENT = 56  # last segment of the zone, inclusive
SESSION_GAP = 31  # seconds; a larger gap between two reports ends a session
AVG_SPEED_LIMIT = 60  # mph; an average-speed fine needs an average above it
MPS_TO_MPH = 2.23693629  # metres per second to miles per hour

# The transponder id that unprovisioned devices share.
PLACEHOLDER_VEHICLE_ID = 4294967295

# Nominal length of a segment in metres: segment s covers s*5280 .. s*5280+5279.
SEGMENT_LENGTH = 5280

REPORT_COLUMNS = [
    "time",
    "vehicle_id",
    "speed",
    "highway_id",
    "lane",
    "direction",
    "segment",
    "position",
    "received_at",
]

POSITION_REPORT = StructType(
    [
        StructField("time", LongType()),
        StructField("vehicle_id", LongType()),
        StructField("speed", IntegerType()),
        StructField("highway_id", IntegerType()),
        StructField("lane", IntegerType()),
        StructField("direction", IntegerType()),
        StructField("segment", IntegerType()),
        StructField("position", IntegerType()),
        StructField("received_at", TimestampType()),
    ]
)

# Reports decoded from text lines carry no lane and no arrival time.
DECODED_REPORT = StructType(
    [
        StructField("line_id", LongType()),
        StructField("time", LongType()),
        StructField("vehicle_id", LongType()),
        StructField("speed", IntegerType()),
        StructField("highway_id", IntegerType()),
        StructField("direction", IntegerType()),
        StructField("segment", IntegerType()),
        StructField("position", IntegerType()),
    ]
)

SPEED_FINE = StructType(
    [
        StructField("time", LongType()),
        StructField("vehicle_id", LongType()),
        StructField("highway_id", IntegerType()),
        StructField("segment", IntegerType()),
        StructField("direction", IntegerType()),
        StructField("speed", IntegerType()),
    ]
)

ACCIDENT = StructType(
    [
        StructField("start_time", LongType()),
        StructField("end_time", LongType()),
        StructField("vehicle_id", LongType()),
        StructField("highway_id", IntegerType()),
        StructField("segment", IntegerType()),
        StructField("direction", IntegerType()),
        StructField("position", IntegerType()),
    ]
)

AVG_SPEED_FINE = StructType(
    [
        StructField("start_time", LongType()),
        StructField("end_time", LongType()),
        StructField("vehicle_id", LongType()),
        StructField("highway_id", IntegerType()),
        StructField("direction", IntegerType()),
        StructField("avg_speed", DoubleType()),
    ]
)

ZONE_PASS = StructType(
    [
        StructField("vehicle_id", LongType()),
        StructField("highway_id", IntegerType()),
        StructField("direction", IntegerType()),
        StructField("start_time", LongType()),
        StructField("end_time", LongType()),
        StructField("metres", LongType()),
        StructField("avg_speed", DoubleType()),
        StructField("fined", BooleanType()),
    ]
)

RESULT_COUNT = StructType(
    [StructField("output", StringType()), StructField("rows", LongType())]
)

# Names of the three results of the telematics job.
SPEED_FINES_RESULT = "speedfines"
ACCIDENTS_RESULT = "accidents"
AVG_SPEED_FINES_RESULT = "avgspeedfines"
