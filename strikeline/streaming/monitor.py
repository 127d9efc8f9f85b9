"""Live gap alerts while the feeds run.

One query reads all landed tables as streams, so the feeds advance together.
Every row is a write of its monitored stream, by the same rules as the batch
heartbeats. Writes are kept per stream and minute, a table that grows with time
and not with the data; of chain snapshots, which several accounts may poll at
the same instant, the accounts that got legs stored are kept per snapshot.
After each micro-batch the gap checks run from its first day up to the latest
write of any feed; of the days before, only each stream's last write and last
alert matter. New alerts go to the gap log and the application log at once.
Rows that come late for earlier minutes revise the result, not the logs.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline import config, sinks
from strikeline.functions.timecols import ist_date, ist_instant, minute_ceil, minute_floor
from strikeline.operators import chain, feeds, instruments, monitor, quality, ticks
from strikeline.plans import jobs
from strikeline.plans.pipeline import Landed
from strikeline.schemas import CHAIN_LEGS, GLOBAL_QUOTES, NEWS_BATCHES, REST_RESPONSES, TICK_MESSAGES
from strikeline.sources import payloads
from strikeline.streaming.chain import latest_batch
from strikeline.streaming.common import checkpoint_dir, read_stream, run_available

LEG_COLUMNS = (*chain.LEG_KEY, "landed_at", "poll_id", "pos", "source_account")


def _write(stream: Column, *more: Column) -> list[Column]:
    return [stream.alias("stream"), F.col("fetched_at").alias("written_at"), *more]


def _tick_writes(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    valid = ticks.with_tick_validity(instruments.symbol_enrich(rows, symbols)).filter("valid")
    return valid.select(_write(F.concat_ws(":", F.lit("tick_data"), F.col("source_account"), F.col("symbol"))))


def _reduced(writes: DataFrame) -> DataFrame:
    """The first and last write per stream and minute: all that checks at whole minutes look at.

    Overseas quotes are stored once per symbol and UTC minute, the first one;
    of other streams those between two whole minutes belong together.
    """
    first_wins = F.col("stream") == "global_indices"
    minute = F.when(first_wins, minute_floor("written_at")).otherwise(minute_ceil("written_at"))
    ends = writes.filter(F.col("written_at").isNotNull()).groupBy("stream", "symbol", minute.alias("minute")).agg(
        F.min("written_at").alias("low"), F.max("written_at").alias("high")
    )
    kept = F.when(first_wins, F.array("low")).otherwise(F.array_distinct(F.array("low", "high")))
    return ends.select("stream", "symbol", F.explode(kept).alias("written_at"))


class FeedWrites:
    """The writes of all monitored streams, kept while the landed tables stream in.

    `name` keeps the tables of different queries apart. All are partitioned by
    trade date and batch, so a batch that runs again replaces its own rows.
    """

    def __init__(self, spark: SparkSession, source_dir: str, name: str):
        self.spark, self.source_dir = spark, source_dir
        store = sinks.store_for(spark, source_dir)
        self.legs, self.snapshots, self.others = (os.path.join(store, f"{name}_{part}") for part in ("legs", "snapshots", "writes"))

    def landed(self, stream_dir: str | None, max_files_per_trigger: int | None) -> DataFrame:
        """All feeds as one stream: valid legs in `leg`, other writes as stream, symbol and written_at."""
        symbols = sinks.cut_lineage(Landed(self.spark, self.source_dir).symbols)

        def table(name: str, schema) -> DataFrame:
            return read_stream(self.spark, stream_dir or self.source_dir, name, schema, max_files_per_trigger)

        legs = quality.with_chain_validation(table("chain_legs", CHAIN_LEGS)).filter("valid")
        parts = [
            legs.select(F.struct(*LEG_COLUMNS).alias("leg")),
            _tick_writes(ticks.tick_normalize(table("tick_messages", TICK_MESSAGES)), symbols),
            _tick_writes(payloads.quote_flatten(table("rest_responses", REST_RESPONSES)), symbols),
            feeds.global_quote_changes(table("global_quotes", GLOBAL_QUOTES)).select(_write(F.lit("global_indices"), F.col("symbol"))),
            table("news_batches", NEWS_BATCHES).select(_write(F.lit("news_sentiment"))),
        ]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part, allowMissingColumns=True)
        return rows

    def store(self, batch: DataFrame, batch_id: int) -> None:
        stamp, keys = F.lit(batch_id).alias("batch_id"), ["trade_date", "batch_id"]
        new = batch.filter("leg is not null").select("leg.*", ist_date("leg.fetched_at").alias("trade_date"), stamp)
        sinks.overwrite_partitions(new, self.legs, keys)
        others = _reduced(batch.filter("leg is null").select("stream", "symbol", "written_at"))
        # An empty batch still leaves the table, with a row that no check counts.
        none = self.spark.createDataFrame([(None, None, None)], others.schema)
        others = others.unionByName(none).select("*", ist_date("written_at").alias("trade_date"), stamp)
        sinks.overwrite_partitions(others, self.others, keys)
        dates = sinks.touched(new, "trade_date")
        if dates:
            stored = sinks.read_stored(self.spark, self.legs, new.schema).filter(F.col("trade_date").isin(dates))
            polls = new.select(*chain.SNAPSHOT).distinct()
            polled = stored.join(polls, [stored[c].eqNullSafe(polls[c]) for c in chain.SNAPSHOT], "left_semi")
            first = chain.dedup_first_arrival(polled, ("landed_at", "poll_id", "pos"))
            accounts = first.select(*chain.SNAPSHOT, "source_account").distinct()
            sinks.overwrite_partitions(accounts.select("*", ist_date("fetched_at").alias("trade_date"), stamp), self.snapshots, keys)

    def writes(self, dates: list | None = None) -> DataFrame:
        """Stored writes as (stream, written_at), of all days or of some trade dates, which are all that is read then."""

        def read(path: str) -> DataFrame:
            rows = sinks.read_stored(self.spark, path)
            return rows if dates is None else rows.filter(F.col("trade_date").isin(dates))

        found = _reduced(read(self.others)).select("stream", "written_at")
        if not sinks.table_exists(self.spark, self.snapshots):
            return found
        # Every stored snapshot has derived metrics.
        polls = latest_batch(read(self.snapshots), list(chain.SNAPSHOT))
        streams = F.array(F.concat(F.lit("option_chain_snapshots:"), F.col("source_account")), F.lit("derived_analytics"))
        return found.unionByName(polls.select(F.explode(streams).alias("stream"), F.col("fetched_at").alias("written_at")))


def days_to_check(batch: DataFrame, times: list[str], days_path: str) -> list[dt.date]:
    """All days from the first that a micro-batch touches to the latest one known, from `days_path` or the batch."""
    at = batch.select(F.explode(F.array(*times)).alias("at"))
    dates = sinks.touched(at.select(ist_date("at").alias("day")), "day")
    if not dates:
        return []
    if sinks.table_exists(batch.sparkSession, days_path):
        known = sinks.read_stored(batch.sparkSession, days_path)
        dates += sinks.touched(known.agg(F.max("trade_date").alias("day")), "day")
    return [min(dates) + dt.timedelta(days=i) for i in range((max(dates) - min(dates)).days + 1)]


def replace_days(rows: DataFrame, path: str, days: DataFrame) -> None:
    """Store rows by trade date; a day without any keeps an empty one, so that older ones go."""
    rows = sinks.cut_lineage(rows.unionByName(days, allowMissingColumns=True))
    sinks.overwrite_partitions(rows, path, ["trade_date"])


def stream_gap_alerts(
    spark: SparkSession,
    source_dir: str,
    stream_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    news_enabled: bool = True,
    cooldown_seconds: int = config.GAP_ALERT_COOLDOWN_SECONDS,
) -> DataFrame:
    """Gap alerts that survive the cooldown, raised while the landed tables stream in.

    Each micro-batch checks the days from its first to the latest known, which
    is one day while feeds are on time, and replaces their alerts. What it needs
    of earlier days is one row per watched stream and day, and the alerts of the
    last cooldown.
    """
    feed = FeedWrites(spark, source_dir, "stream_gap")
    store = sinks.store_for(spark, source_dir)
    alerts_path, days_path = (os.path.join(store, name) for name in ("stream_gap_alerts", "stream_gap_days"))
    watched = [name for name, *_ in config.WATCH_LIST]

    def record(batch: DataFrame, batch_id: int) -> None:
        feed.store(batch, batch_id)
        listed = days_to_check(batch, ["written_at", "leg.fetched_at"], days_path)
        if not listed:
            return
        days = spark.createDataFrame([(day,) for day in listed], "trade_date date")
        writes = sinks.cut_lineage(feed.writes(listed))
        # Streams that nobody watches only tell when monitoring began.
        stream = F.when(F.col("stream").isin(watched), F.col("stream")).alias("stream")
        ends = writes.groupBy(stream, ist_date("written_at").alias("trade_date"))
        replace_days(ends.agg(F.min("written_at").alias("first_at"), F.max("written_at").alias("last_at")), days_path, days)
        before = sinks.read_stored(spark, days_path).where(F.col("trade_date") < F.lit(listed[0]))
        begun = before.agg(F.min("first_at").alias("written_at")).select(F.lit(None).cast("string").alias("stream"), "written_at")
        last = before.where("stream is not null").groupBy("stream").agg(F.max("last_at").alias("written_at"))
        known = writes.unionByName(last).unionByName(begun.where("written_at is not null"))
        earlier = None
        if sinks.table_exists(spark, alerts_path):
            recent = listed[0] - dt.timedelta(days=1 + cooldown_seconds // 86_400)
            earlier = sinks.read_stored(spark, alerts_path).where((F.col("trade_date") >= F.lit(recent)) & (F.col("trade_date") < F.lit(listed[0])))
        found = monitor.gap_alerts(known, news_enabled, cooldown_seconds, ist_instant(F.lit(listed[0]), 0), earlier)
        alerts = sinks.cut_lineage(found)
        jobs.log_gap_alerts(spark, source_dir, alerts)
        replace_days(alerts.withColumn("trade_date", ist_date("check_time")), alerts_path, days)

    rows = feed.landed(stream_dir, max_files_per_trigger)
    run_available(rows.writeStream.foreachBatch(record), checkpoint_dir(spark, source_dir, "stream_gap_alerts"))
    if not sinks.table_exists(spark, alerts_path):
        return spark.createDataFrame([], monitor.GAP_SCHEMA).select(*monitor.ALERT_COLUMNS)
    return sinks.read_stored(spark, alerts_path).where("data_type is not null").select(*monitor.ALERT_COLUMNS)
