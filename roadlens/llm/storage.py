"""Intermediate tables of jobs with several rounds."""

from __future__ import annotations

import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from roadlens.workspace import run_folder


def saved(table: DataFrame, label: str) -> DataFrame:
    """``table`` written once under the checkpoint folder and read back.

    Later rounds then neither compute it again nor depend on any executor's disk.
    """
    return _written(table, run_folder(table.sparkSession, label))


@contextmanager
def passing(spark: SparkSession, label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """A function that writes tables and reads them back; their files go when the block ends."""
    folder = run_folder(spark, label)
    numbers = count()
    try:
        yield lambda table: _written(table, f"{folder}/{next(numbers)}")
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def _written(table: DataFrame, path: str) -> DataFrame:
    """``table`` written to ``path`` and read back.

    Spark deletes the shuffle files behind a table once the driver has collected the
    plans that used them, so this asks for it; else the files of all rounds pile up.
    """
    spark = table.sparkSession
    table.write.parquet(path)
    found = spark.read.schema(table.schema).parquet(path)
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    return found
