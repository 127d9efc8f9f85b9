"""Shared plumbing of the streaming jobs.

Sources are Parquet file streams with explicit schemas. Sinks are written
from `foreachBatch` with idempotent writes (keyed anti-joins, or versions
stamped with the batch id, which a repeated batch replaces), so a query
restarted from its checkpoint after a failure neither loses nor duplicates
rows. Bounded runs use the availableNow trigger, which processes everything
present at start and stops, in as many micro-batches as the rate limits ask.
Lasting runs look for new input at fixed times until they are told to stop.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from strikeline import sinks
from strikeline.schemas import TABLES


def read_stream(
    spark: SparkSession,
    directory: str,
    table: str,
    schema: StructType | None = None,
    max_files_per_trigger: int | None = None,
    glob: str | None = None,
) -> DataFrame:
    """A file stream of one landed table under `directory`.

    By default only what is named after the table is picked up, so a folder
    holding several landed tables can feed several streams. A table may be one
    file, several, or a folder of part files as Spark writes it.
    """
    reader = spark.readStream.schema(schema or TABLES[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(os.path.join(directory, glob or f"{table}*.parquet"))


def checkpoint_dir(spark: SparkSession, source_dir: str, query: str) -> str:
    return os.path.join(sinks.store_for(spark, source_dir), "_checkpoints", query)


def run(writer: DataStreamWriter, checkpoint: str, stop: Callable[[], bool] | None = None, every_seconds: float = 60) -> None:
    """Process what is there and return; or, given `stop`, go on until that is true.

    The micro-batch that runs when the stop is asked for is finished first, so
    a later run goes on behind it.
    """
    if stop is None:
        run_available(writer, checkpoint)
        return
    query = writer.option("checkpointLocation", checkpoint).trigger(processingTime=f"{int(every_seconds * 1000)} milliseconds").start()
    while query.isActive and not stop():
        query.awaitTermination(1)

    def done() -> int:
        return query.lastProgress["batchId"] if query.lastProgress else -1

    before = done()
    while query.isActive and query.status["isTriggerActive"] and done() == before:
        query.awaitTermination(1)
    query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def run_available(writer: DataStreamWriter, checkpoint: str, name: str | None = None) -> None:
    """Process all input available now, then stop; raises if the query failed."""
    w = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if name:
        w = w.queryName(name)
    q = w.start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))
