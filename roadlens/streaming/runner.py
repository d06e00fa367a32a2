"""Exactly-once micro-batch processing with explicit, versioned state.

Some detectors need state that Spark's built-in stateful operators cannot
express, such as a frontier shared by all keys. They run as *steps* inside
``foreachBatch``. A step turns one micro-batch and what it remembers of the
earlier ones into result rows and the changes of its state. The runner stores
them under the job folder, keyed by the batch id Spark assigns:

    <folder>/results/<name>/batch=<id>    rows of a result emitted by that batch
    <folder>/state/<step>/batch=<id>      state of the keys that the batch changed
    <folder>/progress/<step>/batch=<id>   one row once the step has done the batch

A key's state is its latest row. So a batch writes as much as it changes, however
many keys there are; every ``WHOLE_EVERY`` batches a step writes the state of all
keys, and earlier changes are no longer read.

Spark re-runs a batch that did not commit with the same id and the same
input, and the runner overwrites that batch's folders, so every result row
is written exactly once however often the job is stopped and restarted.
At the end of input each step may *flush* its state into final results.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from functools import reduce
from typing import Callable, NamedTuple, Optional

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from roadlens.sources.sinks import csv_lines, read_csv
from roadlens.workspace import checkpoint_root

FINAL = "final"
#: Batches after which a step writes the state of all its keys.
WHOLE_EVERY = 16
#: A finished batch, the batch that last wrote all keys, and the step's number.
PROGRESS = StructType([StructField(name, LongType()) for name in ("batch_id", "first", "number")])


class State(NamedTuple):
    """What a step remembers: the changes since all keys were last written, and one number.

    ``changes`` has the state's columns and the ``batch`` that wrote each row. If
    ``whole``, the step has to return the state of all keys and not of changed ones only.
    """

    changes: DataFrame
    number: Optional[int]
    whole: bool = False

    def latest(self, key: list[str], wanted: Optional[Column] = None) -> DataFrame:
        """The current row of each key; ``wanted`` filters the changes where they are read.

        It must keep a key's latest row if it keeps an earlier one.
        """
        rows = self.changes if wanted is None else self.changes.where(wanted)
        columns = [c for c in rows.columns if c != "batch"]
        newest = rows.groupBy(*key).agg(F.max_by(F.struct(*columns), "batch").alias("row"))
        return newest.select("row.*")


class Done(NamedTuple):
    """What a step made of a batch: rows by result name, state of changed keys, and its number."""

    results: dict[str, DataFrame]
    changes: Optional[DataFrame] = None
    number: Optional[int] = None


@dataclass
class Step:
    """One stateful stage of a micro-batch job.

    ``run(batch, state, spark)`` returns what is ``Done``; ``flush(state, spark)``
    returns final results at the end of input. ``state_schema`` describes the rows of
    the state, or is None for a step that keeps a number at most. ``needs`` selects
    the input rows the step looks at (all when None); a job reads only the rows some
    step needs.
    """

    name: str
    state_schema: Optional[StructType]
    run: Callable[[DataFrame, State, SparkSession], Done]
    flush: Optional[Callable[[State, SparkSession], dict[str, DataFrame]]] = None
    needs: Optional[Column] = None


@dataclass
class MicroBatchJob:
    """The steps of one streaming job; results named in ``text`` are comma-separated text, the others Parquet."""

    spark: SparkSession
    folder: str
    steps: list[Step] = field(default_factory=list)
    text: tuple[str, ...] = ()
    _last: dict[str, Row] = field(default_factory=dict, repr=False)

    def __post_init__(self) -> None:
        checkpoint_root(self.spark)

    def input_filter(self) -> Optional[Column]:
        """The rows any step needs, or None when some step needs every row."""
        needs = [step.needs for step in self.steps]
        if not needs or any(n is None for n in needs):
            return None
        return reduce(lambda a, b: a | b, needs)

    def read(self, stream: DataFrame) -> DataFrame:
        """The stream reduced to the rows the steps need, filtered at the source."""
        wanted = self.input_filter()
        return stream if wanted is None else stream.where(wanted)

    def _path(self, kind: str, step: str, batch) -> str:
        return f"{self.folder}/{kind}/{step}/batch={batch}"

    def _write_result(self, name: str, rows: DataFrame, batch) -> None:
        path = self._path("results", name, batch)
        if name in self.text:
            csv_lines(rows).write.mode("overwrite").text(path)
        else:
            rows.write.mode("overwrite").parquet(path)

    def _progress(self, step: Step, batch_id: int) -> Row:
        """The row of a finished batch; the last one is remembered."""
        known = self._last.get(step.name)
        if known is None or known.batch_id != batch_id:
            known = self.spark.read.schema(PROGRESS).parquet(self._path("progress", step.name, batch_id)).first()
        return known

    def state(self, step: Step, batch_id: int) -> State:
        """The step's state after a batch; empty before the first one, -1."""
        last = self._progress(step, batch_id) if batch_id >= 0 else Row(first=0, number=None)
        shape = StructType([*(step.state_schema or StructType()).fields, StructField("batch", LongType())])
        if batch_id < 0 or step.state_schema is None:
            changes = self.spark.createDataFrame([], shape)
        else:
            paths = [self._path("state", step.name, i) for i in range(last["first"], batch_id + 1)]
            root = f"{self.folder}/state/{step.name}"
            changes = self.spark.read.schema(shape).option("basePath", root).parquet(*paths)
        return State(changes, last.number, batch_id + 1 - last["first"] >= WHOLE_EVERY)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """The ``foreachBatch`` function."""
        batch = batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for step in self.steps:
                state = self.state(step, batch_id - 1)
                done = step.run(batch, state, self.spark)
                for name, rows in done.results.items():
                    self._write_result(name, rows, batch_id)
                if done.changes is not None:
                    done.changes.write.mode("overwrite").parquet(self._path("state", step.name, batch_id))
                first = batch_id if state.whole or batch_id == 0 else self._progress(step, batch_id - 1)["first"]
                row = Row(batch_id=batch_id, first=first, number=done.number)
                self.spark.createDataFrame([row], PROGRESS).coalesce(1).write.mode("overwrite").parquet(
                    self._path("progress", step.name, batch_id)
                )
                self._last[step.name] = row
        finally:
            batch.unpersist()

    def last_batch(self, step: Step) -> int:
        """The last batch that a step has finished, or -1."""
        if step.name in self._last:
            return self._last[step.name].batch_id
        try:
            return self.spark.read.schema(PROGRESS).parquet(f"{self.folder}/progress/{step.name}").agg(F.max("batch_id")).first()[0]
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":
                return -1
            raise

    def flush(self) -> None:
        """Closes the input: each step turns its last state into final results."""
        for step in self.steps:
            if step.flush is None:
                continue
            for name, rows in step.flush(self.state(step, self.last_batch(step)), self.spark).items():
                self._write_result(name, rows, FINAL)

    def results(self, name: str, schema: StructType) -> DataFrame:
        """Every row of a result emitted so far, without the batch column."""
        path = f"{self.folder}/results/{name}"
        try:
            if name in self.text:
                return read_csv(self.spark, path, schema).select(*schema.fieldNames())
            return self.spark.read.schema(schema).parquet(path).select(*schema.fieldNames())
        except Exception as exc:
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], schema)
            raise
