"""Results over a live text feed that late files correct.

Every micro-batch stores its decoded reports and recomputes accidents and
average-speed fines for the vehicles it has reports of, from all their reports
so far. A vehicle's current results are those of the last batch that had
reports of it, so a late file can add, change or withdraw them, and results of
other vehicles are never rewritten. Tables are kept by batch id:

    <folder>/reports/batch=<id>      decoded reports that some detector looks at
    <folder>/quarantine/batch=<id>   malformed lines with their reason
    <folder>/<result>/batch=<id>     results found by that batch

Spark runs an interrupted batch again with the same id and input, and its
folders are then overwritten, so nothing is lost or repeated.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from roadlens import schema
from roadlens.operators import detectors, sessions
from roadlens.plans.outputs import DETECTOR_COLUMNS, decoded_lines

BATCH = StructField("batch", LongType())
TABLES = {
    "reports": StructType([f for f in schema.DECODED_REPORT.fields if f.name in DETECTOR_COLUMNS]),
    "quarantine": StructType([StructField(name, StringType()) for name in ("file_name", "line", "reason")]),
    schema.SPEED_FINES_RESULT: schema.SPEED_FINE,
    schema.ACCIDENTS_RESULT: schema.ACCIDENT,
    schema.AVG_SPEED_FINES_RESULT: schema.AVG_SPEED_FINE,
}
CORRECTED = (schema.ACCIDENTS_RESULT, schema.AVG_SPEED_FINES_RESULT)
RESULT_COLUMNS = [
    "output", "time", "start_time", "end_time", "vehicle_id", "highway_id", "segment", "direction", "position", "speed", "avg_speed",
]


@dataclass
class CorrectedResults:
    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        # Lets every table be read before the first batch.
        for name, shape in TABLES.items():
            self.spark.createDataFrame([], shape).write.mode("ignore").parquet(f"{self.folder}/{name}/batch=-1")

    def _write(self, rows: DataFrame, name: str, batch_id: int) -> None:
        rows.select(TABLES[name].fieldNames()).write.mode("overwrite").parquet(f"{self.folder}/{name}/batch={batch_id}")

    def _stored(self, name: str) -> DataFrame:
        return self.spark.read.schema(StructType([*TABLES[name].fields, BATCH])).parquet(f"{self.folder}/{name}")

    def process(self, lines: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` function over lines with their ``file_name``."""
        kept = decoded_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._write(kept.where("reason is not null"), "quarantine", batch_id)
            new = kept.where("reason is null")
            self._write(new, "reports", batch_id)
            self._write(detectors.speed_fines(new), schema.SPEED_FINES_RESULT, batch_id)
        finally:
            kept.unpersist()
        reports = self._stored("reports")
        # Merge joins: the vehicles of a batch may be too many to gather in one place.
        touched = reports.where(F.col("batch") == batch_id).select("vehicle_id").distinct().hint("merge")
        known = reports.join(touched, "vehicle_id", "left_semi").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            self._write(detectors.accidents(known), schema.ACCIDENTS_RESULT, batch_id)
            self._write(sessions.avg_speed_fines(known), schema.AVG_SPEED_FINES_RESULT, batch_id)
        finally:
            known.unpersist()

    def results(self, name: str) -> DataFrame:
        """The rows of a result that hold after all files read so far."""
        rows = self._stored(name)
        if name in CORRECTED:
            latest = self._stored("reports").groupBy("vehicle_id").agg(F.max("batch").alias("batch"))
            rows = rows.join(latest.hint("merge"), ["vehicle_id", "batch"], "left_semi")
        return rows.select(TABLES[name].fieldNames())

    def quarantined(self) -> DataFrame:
        """The malformed lines read so far."""
        return self._stored("quarantine").drop("batch")

    def all_results(self) -> DataFrame:
        """The rows of all three results with their result's name; columns that a result lacks are null."""
        speeding, *corrected = (
            self.results(name).withColumn("output", F.lit(name)) for name in (schema.SPEED_FINES_RESULT, *CORRECTED)
        )
        for rows in corrected:
            speeding = speeding.unionByName(rows, allowMissingColumns=True)
        return speeding.select(RESULT_COLUMNS)
