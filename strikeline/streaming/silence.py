"""Watching the feeds by the clock: streams that fall silent are noticed even if nothing arrives at all."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline import config, sinks
from strikeline.functions.timecols import ist_date
from strikeline.operators import monitor
from strikeline.operators.silence import silences
from strikeline.plans import jobs
from strikeline.sources.tables import exchange_holidays
from strikeline.streaming.common import checkpoint_dir, read_stream, run
from strikeline.streaming.monitor import FeedWrites, days_to_check, replace_days

SILENCE = "stream string, trade_date date, silent_from timestamp, detected_at timestamp, resumed_at timestamp, severity string"
#: Makes a stream with a column clock, the times at which the feeds are checked.
Clock = Callable[[SparkSession], DataFrame]


def wall_clock(spark: SparkSession) -> DataFrame:
    """A stream of the present time, one row a second, in column clock."""
    return spark.readStream.format("rate").option("rowsPerSecond", 1).load().select(F.col("timestamp").alias("clock"))


def _due(found: DataFrame, until: dt.datetime | None) -> DataFrame:
    """When each silent stretch is to be reported: as it is noticed, and again after each cooldown while it lasts."""
    step = config.GAP_ALERT_COOLDOWN_SECONDS
    close = F.timestamp_seconds(F.unix_date("trade_date") * F.lit(86_400) + F.lit(config.SESSION_CLOSE_SECONDS - config.IST_OFFSET_SECONDS))
    ends = F.coalesce("resumed_at", close if until is None else F.least(close, F.lit(until)))
    times = F.sequence("detected_at", F.greatest("detected_at", ends), F.make_dt_interval(secs=F.lit(step)))
    alerts = found.withColumn("alert_at", F.explode(times)).where("resumed_at is null or alert_at < resumed_at")
    return monitor.once_per_cooldown(alerts, ["stream"], "alert_at", step)


def feed_silence(
    spark: SparkSession,
    source_dir: str,
    stream_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    stop: Callable[[], bool] | None = None,
    every_seconds: float = 60,
    clock: Clock | None = None,
    news_enabled: bool = True,
) -> DataFrame:
    """Find every stretch in which a watched stream is silent in a session, and alert while it lasts.

    Given `stop`, the watch goes on until that is true and checks the streams
    by the clock every so many seconds; without it, what has landed is
    processed as of the session's close. Returns the stored stretches.

    Each micro-batch works on the days from its first to the latest known,
    which is one day while feeds are on time. It needs their writes, one per
    stream and minute, and each stream's first write on any other day. The
    stretches replace those stored for the same days, so a late write, a
    resumed stream or a repeated batch leaves the right ones.
    """
    feed = FeedWrites(spark, source_dir, "feed_silence")
    store = sinks.store_for(spark, source_dir)
    found_path, days_path = (os.path.join(store, name) for name in ("silences", "silence_days"))
    holidays = sinks.cut_lineage(exchange_holidays(spark, source_dir))
    clock = clock or (wall_clock if stop else None)

    def record(batch: DataFrame, batch_id: int) -> None:
        now = batch.agg(F.max("clock")).first()[0] if clock else None
        feed.store(batch.where("clock is null").drop("clock") if clock else batch, batch_id)
        # Up to the latest day known: whether a stream has ever written may change for days that follow.
        listed = days_to_check(batch, ["written_at", "leg.fetched_at", *(["clock"] if clock else [])], days_path)
        if not listed:
            return
        days = spark.createDataFrame([(day,) for day in listed], "trade_date date")
        writes = sinks.cut_lineage(feed.writes(listed))
        firsts = writes.groupBy("stream", ist_date("written_at").alias("trade_date")).agg(F.min("written_at").alias("first_at"))
        replace_days(firsts, days_path, days)
        first_writes = sinks.read_stored(spark, days_path).where("stream is not null").groupBy("stream").agg(F.min("first_at").alias("first_at"))
        replace_days(silences(writes, days, first_writes, holidays, now, news_enabled), found_path, days)
        found = sinks.read_stored(spark, found_path).where(F.col("stream").isNotNull() & F.col("trade_date").isin(listed))
        jobs.log_silence_alerts(spark, source_dir, _due(found, now))

    rows = feed.landed(stream_dir, max_files_per_trigger)
    if clock:
        rows = rows.unionByName(clock(spark), allowMissingColumns=True)
    run(rows.writeStream.foreachBatch(record), checkpoint_dir(spark, source_dir, "feed_silence"), stop, every_seconds)
    columns = [c.split()[0] for c in SILENCE.split(", ")]
    if not sinks.table_exists(spark, found_path):
        return spark.createDataFrame([], SILENCE)
    return sinks.read_stored(spark, found_path).where("stream is not null").select(columns)
