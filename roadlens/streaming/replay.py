"""Replaying a table as a stream in arrival order.

Backfills, and checks of a streaming job against its batch version, feed a
stored table to the job as if it were arriving live. The table is cut into
slices of arrival time; each slice becomes one folder under the stream's
source folder, published only after the previous slice has been processed.
A file-source query started with ``trigger(availableNow=True)`` after each
publication therefore sees the slices in order, one micro-batch per slice,
and resumes from its checkpoint every time.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

_MICROS = 1_000_000


def arrival_slice(arrival: Column, slice_seconds: int) -> Column:
    """Index of the slice of arrival time a timestamp falls in (UTC, independent of time zone)."""
    return F.floor(F.unix_micros(arrival) / F.lit(slice_seconds * _MICROS)).cast("long")


@dataclass
class Replay:
    """A table cut into arrival slices, published slice by slice.

    Rows without an arrival time form the last slice, ``None``.
    """

    spark: SparkSession
    table: DataFrame
    arrival: Column
    slice_seconds: int
    source: str
    slices: list[int | None]

    def _part(self, index: int) -> DataFrame:
        value = self.slices[index]
        if value is None:
            return self.table.where(self.arrival.isNull())
        # A range on the arrival time itself, which the scan can use to skip data.
        start, end = (F.timestamp_micros(F.lit((value + i) * self.slice_seconds * _MICROS)) for i in (0, 1))
        return self.table.where((self.arrival >= start) & (self.arrival < end))

    def publish(self, index: int) -> None:
        """Writes slice ``self.slices[index]`` into the source folder."""
        self._part(index).write.mode("overwrite").parquet(f"{self.source}/slice-{index:012d}")

    def read_stream(self) -> DataFrame:
        """The streaming DataFrame over the published slices."""
        return self.spark.readStream.schema(self.table.schema).parquet(f"{self.source}/slice-*")


class TextReplay(Replay):
    """Replays feed lines (``file_id``, ``line_no``, ``line``) as the text files that they came in.

    Each file begins with a byte-order mark. Readers skip that one, and so keep
    one that belongs to the first line.
    """

    def publish(self, index: int) -> None:
        first = F.row_number().over(Window.partitionBy("file_id").orderBy("line_no")) == 1
        marked = F.when(first, F.concat(F.lit("\ufeff"), "line")).otherwise(F.col("line"))
        self._part(index).select("file_id", marked.alias("line")).write.mode("overwrite").partitionBy("file_id").text(f"{self.source}/slice-{index:012d}")


def stage(
    spark: SparkSession, table: DataFrame, arrival: Column, folder: str, *, slice_seconds: int = 3600, kind: type[Replay] = Replay
) -> Replay:
    """Prepares ``table`` for replay under ``folder``, in slices of ``arrival`` time.

    There are at most as many slices as the covered arrival period has times
    ``slice_seconds``. A table without rows has one empty slice.
    """
    found = table.select(arrival_slice(arrival, slice_seconds).alias("slice")).distinct().collect()
    dated = sorted(r.slice for r in found if r.slice is not None)
    slices = dated if len(dated) == len(found) and dated else [*dated, None]
    return kind(spark, table, arrival, slice_seconds, f"{folder}/source", slices)
