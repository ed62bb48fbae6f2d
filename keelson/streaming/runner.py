"""Starting streams over feed tables and running them until the available input is consumed."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from keelson.sources.tables import table_path


def table_stream(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A feed table read as a stream of its files.

    The table may be a single Parquet file ``{base}/{name}.parquet`` (the
    folder is then filtered to that file name) or a folder of Parquet files.
    """
    path = table_path(base, name)
    schema = spark.read.parquet(path).schema
    if os.path.isdir(path):
        return folder_stream(spark, path, schema, max_files_per_trigger)
    reader = spark.readStream.schema(schema).option("pathGlobFilter", os.path.basename(path))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.dirname(path))


def folder_stream(spark: SparkSession, folder: str, schema: StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A folder of Parquet files read as a stream, oldest file first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, however long it takes, then stop; resume from ``checkpoint`` on the next call."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        if query.isActive:
            query.stop()
    return query
