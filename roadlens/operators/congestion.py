"""Traffic jams as areas of road and time, and speed summaries that answer for any period."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlens.operators.traffic import ROAD, VALID
from roadlens.workspace import stored

JAM_SPEED = 40
#: Minutes whose cells one task connects: a cell for each of them and each segment at most.
BLOCK_MINUTES = 60
QUARTER = 900
#: Size of a summary; ranks are off by about 0.3 % of the speeds.
SUMMARY_SIZE = 800

_AREA = "struct<minute:long,segment:int>"


def _connect(cells: pd.DataFrame) -> pd.DataFrame:
    """Gives each cell of a block the first cell, by minute and segment, that it is connected with."""
    left = sorted(zip(cells["minute"], cells["segment"]))
    open_cells, first = set(left), {}
    for start in left:
        if start not in open_cells:
            continue
        open_cells.remove(start)
        found = [start]
        for minute, segment in found:
            first[minute, segment] = start
            for near in ((minute - 1, segment), (minute + 1, segment), (minute, segment - 1), (minute, segment + 1)):
                if near in open_cells:
                    open_cells.remove(near)
                    found.append(near)
    own = [first[x] for x in zip(cells["minute"], cells["segment"])]
    return cells[["highway_id", "direction", "segment", "minute"]].assign(
        first_minute=[x[0] for x in own], first_segment=[x[1] for x in own]
    )


def _merged(areas: DataFrame, borders: DataFrame) -> DataFrame:
    """The first area, ``root``, of all that touch each other across block borders.

    ``borders`` lists pairs of areas. Each round an area takes the first root around it,
    and then that one's own root, so long chains of blocks shrink quickly.
    """
    side = ["highway_id", "direction"]
    pairs = stored(borders.unionByName(borders.select(*side, F.col("b").alias("a"), F.col("a").alias("b"))), "borders")
    roots = stored(pairs.select(*side, F.col("a").alias("area"), F.col("a").alias("root")).distinct(), "roots")
    while True:
        near = pairs.join(roots.withColumnRenamed("area", "b"), [*side, "b"]).groupBy(*side, F.col("a").alias("area")).agg(F.min("root").alias("_near"))
        found = roots.join(near, [*side, "area"]).withColumn("_next", F.least("root", "_near"))
        known = roots.select(*side, F.col("area").alias("_next"), F.col("root").alias("_root"))
        found = found.join(known, [*side, "_next"], "left").select(
            *side, "area", F.coalesce(F.least("_next", "_root"), "_next").alias("root"), (F.col("_next") != F.col("root")).alias("_changed")
        )
        found = stored(found, "roots")
        roots = found.drop("_changed")
        if found.where("_changed").isEmpty():
            break
    return areas.join(roots, [*side, "area"], "left").withColumn("area", F.coalesce("root", "area")).drop("root")


def congestion_areas(reports: DataFrame, *, jam_speed: int = JAM_SPEED, block_minutes: int = BLOCK_MINUTES) -> DataFrame:
    """Connected areas of slow traffic, one row each.

    A segment is slow in a minute if its mean speed is below ``jam_speed``; it is connected
    with itself in the minutes beside and with the next segments in the same minute.
    Blocks of time, whose size does not depend on the traffic, are connected by themselves
    and then with each other.
    """
    minute = F.floor(F.col("time") / 60)
    own = reports.where(VALID).groupBy(*ROAD, minute.alias("minute"), "vehicle_id").agg(F.count("*").alias("n"), F.sum("speed").alias("sum"))
    own = stored(own, "vehicle-minutes")
    cells = own.groupBy(*ROAD, "minute").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum")).where(F.col("sum") / F.col("n") < jam_speed)
    shape = "highway_id int, direction int, segment int, minute long, first_minute long, first_segment int"
    block = F.floor(F.col("minute") / block_minutes).alias("block")
    labelled = cells.select(*ROAD, "minute").groupBy("highway_id", "direction", block).applyInPandas(_connect, shape)
    area = F.struct(F.col("first_minute").alias("minute"), F.col("first_segment").alias("segment")).cast(_AREA)
    areas = stored(labelled.select(*ROAD, "minute", area.alias("area")), "areas")
    before = areas.where(F.pmod(F.col("minute") + 1, F.lit(block_minutes)) == 0).select(*ROAD, (F.col("minute") + 1).alias("minute"), F.col("area").alias("a"))
    borders = before.join(areas.withColumnRenamed("area", "b"), [*ROAD, "minute"]).select("highway_id", "direction", "a", "b").distinct()
    slow = own.join(_merged(areas, borders), [*ROAD, "minute"])
    per_cell = slow.groupBy("highway_id", "direction", "area", "segment", "minute").agg(F.sum("n").alias("n"), F.sum("sum").alias("sum"))
    extent = per_cell.groupBy("highway_id", "direction", "area").agg(
        F.max("minute").alias("end_minute"),
        F.min("segment").alias("first_segment"),
        F.max("segment").alias("last_segment"),
        F.count("*").alias("cells"),
        F.sum("n").alias("reports"),
        (F.sum("sum") / F.sum("n")).alias("mean_speed"),
    )
    vehicles = slow.select("highway_id", "direction", "area", "vehicle_id").distinct().groupBy("highway_id", "direction", "area").agg(F.count("*").alias("vehicles"))
    return extent.join(vehicles, ["highway_id", "direction", "area"]).select(
        "highway_id",
        "direction",
        F.col("area.minute").alias("start_minute"),
        F.col("area.segment").alias("start_segment"),
        *["end_minute", "first_segment", "last_segment", "cells", "reports", "vehicles", "mean_speed"],
    )


def speed_summaries(reports: DataFrame) -> DataFrame:
    """A summary of limited size for the speeds of each segment and quarter hour, to be stored."""
    quarter = F.floor(F.col("time") / QUARTER).alias("quarter")
    return reports.where(VALID).groupBy(*ROAD, quarter).agg(
        F.count("*").alias("speeds"), F.kll_sketch_agg_bigint(F.col("speed").cast("long"), SUMMARY_SIZE).alias("summary")
    )


def rolling_speed_percentiles(summaries: DataFrame, *, quarters: int = 4) -> DataFrame:
    """Median and 85th percentile speed of the last ``quarters`` quarter hours, from summaries alone.

    There is a row for each segment and quarter hour up to the last one of the table
    with a speed in that time.
    """
    last = summaries.agg(F.max("quarter")).first()[0]
    until = F.least(F.col("quarter") + quarters - 1, F.lit(last))
    spread = summaries.withColumn("quarter", F.explode(F.sequence("quarter", until)))
    merged = spread.groupBy(*ROAD, "quarter").agg(F.sum("speeds").alias("speeds"), F.kll_merge_agg_bigint("summary", SUMMARY_SIZE).alias("summary"))
    at = lambda p: F.kll_sketch_get_quantile_bigint("summary", F.lit(p)).cast("int")
    return merged.select(*ROAD, "quarter", "speeds", at(0.5).alias("median_speed"), at(0.85).alias("p85_speed"))
