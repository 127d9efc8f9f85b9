"""Continuous tick ingestion and the short-horizon duplicate filter.

Both run as file streams processed in micro-batches. Within a batch the
least msg_id per storage key wins; across batches the stored table is the
deduplication state, consulted through a keyed anti-join restricted to the
touched trade dates, so the lookup doesn't grow with the history.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline import sinks
from strikeline.functions.timecols import ist_date
from strikeline.operators import instruments, ticks
from strikeline.plans import jobs
from strikeline.plans.pipeline import Landed
from strikeline.schemas import TICK_MESSAGES
from strikeline.streaming.common import checkpoint_dir, read_stream, run, run_available


def stream_tick_ingest(
    spark: SparkSession,
    source_dir: str,
    stream_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    stop: Callable[[], bool] | None = None,
    every_seconds: float = 10,
) -> DataFrame:
    """Ingest pushed feed messages continuously into the validated, deduplicated tick table.

    `stream_dir` is the folder the messages land in (default: the source
    folder); the instrument master and chain legs of `source_dir` label them.
    Returns the stored table once all available input is processed; given
    `stop`, runs on while messages land, until that is true.
    """
    symbols = sinks.cut_lineage(Landed(spark, source_dir).symbols)
    stream = read_stream(spark, stream_dir or source_dir, "tick_messages", TICK_MESSAGES, max_files_per_trigger)

    def store(batch: DataFrame, batch_id: int) -> None:
        labelled = instruments.symbol_enrich(ticks.tick_normalize(batch), symbols)
        jobs.store_tick_batch(spark, source_dir, labelled, table="stream_ticks", batch_ref=f"batch {batch_id}")

    checkpoint = checkpoint_dir(spark, source_dir, "stream_tick_ingest")
    run(stream.writeStream.foreachBatch(store), checkpoint, stop, every_seconds)
    return jobs.stored_ticks(spark, source_dir, "stream_ticks").select(*ticks.TICK_COLUMNS, "trade_date")


DEDUP_COLUMNS = ("security_id", "source_account", "fetched_at", "msg_id", "ltp", "ltt_epoch", "volume", "oi")


def stream_dedup(
    spark: SparkSession,
    source_dir: str,
    stream_dir: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Drop stream records that repeat a key; the one with the least msg_id stays.

    The key holds the event time, so repeats lie on one stored date, and only
    the dates of a batch are looked up. A repeat with a smaller msg_id may come
    in a later batch: it is stored beside the first, and the result has the least.
    """
    store = sinks.store_for(spark, source_dir)
    path = os.path.join(store, "stream_dedup")
    stream = read_stream(spark, stream_dir or source_dir, "tick_messages", TICK_MESSAGES, max_files_per_trigger)

    def keep(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("security_id").isNotNull()).select(*DEDUP_COLUMNS)
        first = ticks.dedup_ticks(rows, "msg_id").withColumn("ist_date", ist_date("fetched_at"))
        sinks.append_new(first, path, [*ticks.TICK_KEY, "msg_id", "ist_date"], ["ist_date"])

    run_available(stream.writeStream.foreachBatch(keep), checkpoint_dir(spark, source_dir, "stream_dedup"))
    return ticks.dedup_ticks(sinks.read_stored(spark, path), "msg_id").select(*DEDUP_COLUMNS)
