"""Per-batch state snapshots for ``foreachBatch`` jobs, kept in the shared checkpoint folder.

Batch ``N`` reads the snapshot written by batch ``N - 1`` and writes its own
snapshot and output under ``batch_id=N``. A batch that is replayed after a
failure reads the same input snapshot and overwrites the same folders, so the
result is the same as if it had run once.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

SEEN = StructType([StructField("seq", LongType())])


class MissingState(Exception):
    """State that an earlier batch wrote is gone."""


class BatchState:
    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.written: set[str] = set()

    def path(self, name: str, batch_id) -> str:
        return os.path.join(self.folder, name, f"batch_id={batch_id}")

    def load(self, name: str, batch_id: int, schema: StructType) -> DataFrame:
        """The snapshot ``name`` as left by the batch before ``batch_id`` (empty for the first).

        A lost snapshot is an error: going on from empty state would give wrong values.
        """
        if batch_id > 0:
            self._require(name, batch_id)
            return self.spark.read.schema(schema).parquet(self.path(name, batch_id - 1))
        return self.spark.createDataFrame([], schema)

    def _require(self, name: str, batch_id: int) -> None:
        """Raise unless the batch before ``batch_id`` left ``name``."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name, batch_id - 1))
        if not path.getFileSystem(self.spark._jsc.hadoopConfiguration()).exists(path):
            raise MissingState(f"{path} is missing; restore it or start again in a new folder")

    def unseen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The batch's rows, persisted, without those whose ``seq`` an earlier batch had.

        Records may arrive in any order: only a number that was really seen marks a
        copy. Seen numbers are written in order, so that a batch reads only the row groups
        between its smallest and largest number.
        """
        if batch_id > 0:
            span = batch.agg(F.min("seq").alias("low"), F.max("seq").alias("high")).first()
            seen = self.load_before("seen", batch_id, SEEN).where(F.col("seq").between(span["low"], span["high"]))
            batch = batch.join(seen, "seq", "left_anti").select(batch.columns)
        records = batch.persist()
        self.save("seen", batch_id, records.where("seq IS NOT NULL").select("seq").sort("seq"))
        return records

    def load_before(self, name: str, batch_id: int, schema: StructType) -> DataFrame:
        """Everything appended to ``name`` by batches before ``batch_id`` (for append-only state).

        Sets that only grow (seen users, seen devices) are kept as one delta
        per batch instead of being rewritten whole every batch.
        """
        if batch_id == 0:
            return self.spark.createDataFrame([], schema)
        self._require(name, batch_id)
        try:
            found = self.spark.read.parquet(os.path.join(self.folder, name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        return found.where(found["batch_id"] < batch_id).select(*schema.fieldNames())

    def save(self, name: str, batch_id, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(self.path(name, batch_id))
        self.written.add(self.path(name, batch_id))

    def replace(self, name: str, batch_id: int, df: DataFrame) -> None:
        """Save a whole snapshot and remove the one before the last, if this run wrote it.

        A batch that is repeated reads the snapshot of the batch before it, never an older one.
        """
        self.save(name, batch_id, df)
        old = self.path(name, batch_id - 2)
        if old in self.written:
            path = self.spark._jvm.org.apache.hadoop.fs.Path(old)
            path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)
            self.written.remove(old)

    def last_batch(self, name: str) -> int | None:
        """Largest batch id with a snapshot ``name``, or None."""
        try:
            ids = self.spark.read.parquet(os.path.join(self.folder, name)).select("batch_id").distinct()
        except AnalysisException:
            return None
        row = ids.agg({"batch_id": "max"}).first()
        return None if row is None else row[0]

    def outputs(self, name: str, schema: StructType) -> DataFrame:
        """Every batch's output ``name`` together (empty when nothing was written)."""
        try:
            found = self.spark.read.parquet(os.path.join(self.folder, name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)
        return found.select(*schema.fieldNames())
