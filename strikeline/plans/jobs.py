"""Storing jobs: validate, deduplicate and append landed data, with their side logs.

Every job writes under the store folder of its source folder (see
`strikeline.sinks`) and returns the stored table read back, so the result is
what a downstream reader sees. All appends are idempotent: a rerun, or a
rerun after a failure part-way, stores nothing twice.

Stored tables, relative to the store folder:

- chain/                 clean option legs, partitioned by trade_date
- chain_rejects/         rejected landed legs with their error count
- derived/               long derived metrics, partitioned by trade_date
- market_packet/         latest packet per underlying and expiry
- ticks/                 pushed ticks, partitioned by trade_date
- quote_ticks/           polled quote ticks, partitioned by trade_date
- futures_latest/        latest usable futures quote per underlying
- futures_current/       current point of each underlying's continuous future
- global_indices/        overseas quotes, one per symbol and minute
- instruments/           the instrument dimension
- bars/                  price bars, partitioned by trade_date
- news/                  news articles, one per URL, partitioned by a hash of it
- app_log/               warning and info rows written by the jobs
- gap_log/               gap alerts as they were raised
- silences/              silent stretches of watched streams, partitioned by trade_date
- bad_payloads/          quarantined polls
- heartbeats/            (stream, written_at) write events
- day_cycles/            stored rows and poll cycles per IST day, for the reports
- daily_report/          one JSON record per IST day
- day_report/            the full report of single days, as JSON
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strikeline import config, sinks
from strikeline.functions.timecols import ist_date
from strikeline.operators import bars, chain, feeds, instruments, quality, rolling, ticks
from strikeline.plans import queries
from strikeline.plans.pipeline import LOOKBACK_DAYS, METRIC_COLUMNS, Landed, market_packet
from strikeline.sources import payloads

#: Stored news lie in so many folders by their URL; an append looks for its URLs in their own.
NEWS_BUCKETS = 64
APP_LOG_KEY = ["component", "ref", "trade_date"]


def _path(spark: SparkSession, source_dir: str, table: str) -> str:
    return os.path.join(sinks.store_for(spark, source_dir), table)


def _log_rows(df: DataFrame, component: str, severity: str, ref: str, message: str) -> DataFrame:
    """Application-log rows keyed by (component, ref) so reruns add nothing."""
    return df.select(
        F.lit(component).alias("component"),
        F.lit(severity).alias("severity"),
        F.col(ref).cast("string").alias("ref"),
        F.col(message).alias("error_message"),
        F.col("fetched_at").alias("fetched_at"),
        ist_date("fetched_at").alias("trade_date"),
    )


def _append_log(spark: SparkSession, source_dir: str, rows: DataFrame) -> None:
    sinks.append_new(rows, _path(spark, source_dir, "app_log"), APP_LOG_KEY, ["trade_date"])


def _heartbeats(spark: SparkSession, source_dir: str, writes: DataFrame) -> None:
    """Record the latest write per stream of this run as a heartbeat event."""
    beats = writes.groupBy("stream").agg(F.max("written_at").alias("written_at"))
    sinks.append_new(beats, _path(spark, source_dir, "heartbeats"), ["stream", "written_at"])


def _partial_warnings(clean: DataFrame, job: str = "") -> DataFrame:
    """A warning per partial snapshot; `job` keeps the warnings of two jobs in one store apart."""
    p = rolling.partial_snapshot(clean).filter("partial")
    msg = F.format_string(
        "partial snapshot: %s %s stored %d legs, recent median %d",
        F.col("underlying"), F.col("expiry").cast("string"), F.col("stored_count"), F.col("history_median"),
    )
    ref = F.concat_ws("|", *([F.lit(job)] if job else []), F.col("underlying"), F.col("expiry").cast("string"), F.col("fetched_at").cast("string"))
    return _log_rows(p.withColumn("_msg", msg).withColumn("_ref", ref), "option_chain_snapshots", "warning", "_ref", "_msg")


def _log_partial(spark: SparkSession, source_dir: str, stored: DataFrame, landed: DataFrame, job: str = "") -> None:
    """Warn of partial snapshots from the first day that `landed` touches on, reading only the stored legs they look back on."""
    days = sinks.touched(landed.select(ist_date("fetched_at").alias("trade_date")), "trade_date")
    if days:
        recent = stored.filter(F.col("trade_date") >= F.lit(min(days) - timedelta(days=LOOKBACK_DAYS)))
        _append_log(spark, source_dir, _partial_warnings(recent, job).filter(F.col("trade_date") >= F.lit(min(days))))


# Option chain ---------------------------------------------------------------------------

def _store_clean_legs(spark: SparkSession, source_dir: str, clean: DataFrame, validated: DataFrame) -> None:
    """Clean legs and rejected ones go to their own tables, by trade date."""
    sinks.append_new(
        clean, _path(spark, source_dir, "chain"), list(chain.LEG_KEY) + ["trade_date"], ["trade_date"]
    )
    rejects = validated.filter(~F.col("valid")).select(
        *chain.CHAIN_COLUMNS, "error_count", F.coalesce(ist_date("fetched_at"), ist_date("landed_at")).alias("trade_date")
    )
    sinks.append_new(rejects, _path(spark, source_dir, "chain_rejects"), ["poll_id", "pos", "trade_date"], ["trade_date"])


def _log_rejects(spark: SparkSession, source_dir: str, summary: DataFrame, legs: DataFrame) -> None:
    """One warning per poll that had legs rejected."""
    timed = summary.join(legs.groupBy("poll_id").agg(F.max("landed_at").alias("fetched_at")), "poll_id")
    _append_log(spark, source_dir, _log_rows(timed, "option_chain_snapshots", "warning", "poll_id", "message"))


def _store_quarantined(spark: SparkSession, source_dir: str, polls: DataFrame, legs: DataFrame) -> None:
    """Polls that failed as a whole go to the bad-payload table."""
    timed = polls.join(legs.groupBy("poll_id").agg(F.max("landed_at").alias("landed_at")), "poll_id")
    rows = timed.withColumn("component", F.lit("option_chain_snapshots"))
    sinks.append_new(rows, _path(spark, source_dir, "bad_payloads"), ["poll_id"])


def store_chain_batch(spark: SparkSession, source_dir: str, legs: DataFrame) -> None:
    """Store one arrival batch of landed legs.

    Batches must be processed in landed_at order: a leg already stored by an
    earlier batch keeps its first arrival.
    """
    validated = quality.with_chain_validation(legs)
    clean = chain.clean_legs(legs, chain.tasks_for(legs))
    _store_clean_legs(spark, source_dir, clean, validated)
    _log_rejects(spark, source_dir, quality.reject_summary(validated), legs)
    _store_quarantined(spark, source_dir, quality.quarantine(validated), legs)
    stored = sinks.read_stored(spark, _path(spark, source_dir, "chain"), clean.schema)
    _log_partial(spark, source_dir, stored, legs)
    _heartbeats(
        spark, source_dir,
        clean.select(F.concat(F.lit("option_chain_snapshots:"), F.col("source_account")).alias("stream"),
                     F.col("fetched_at").alias("written_at")),
    )


# Single steps of the chain and report jobs, each with the table it keeps ---------------------

def chain_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the clean, deduplicated legs and the rejected ones; returns the clean legs."""
    legs = Landed(spark, source_dir).table("chain_legs")
    clean = chain.clean_legs(legs, chain.tasks_for(legs))
    _store_clean_legs(spark, source_dir, clean, quality.with_chain_validation(legs))
    return sinks.read_stored(spark, _path(spark, source_dir, "chain"), clean.schema).select(*clean.columns)


def reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log a warning per poll with rejected legs; returns the warnings."""
    summary = queries.reject_summary(spark, source_dir)
    _log_rejects(spark, source_dir, summary, Landed(spark, source_dir).table("chain_legs"))
    return summary


def quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store and return the polls that failed as a whole."""
    polls = queries.quarantine(spark, source_dir)
    _store_quarantined(spark, source_dir, polls, Landed(spark, source_dir).table("chain_legs"))
    return polls


def partial_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log a warning per partial snapshot; returns the verdict on every snapshot."""
    clean = Landed(spark, source_dir, share_clean=METRIC_COLUMNS).clean
    _append_log(spark, source_dir, _partial_warnings(clean))
    return rolling.partial_snapshot(clean)


def metrics_long(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the derived metrics by trade date, replacing the dates that are computed anew; returns them."""
    rows = queries.metrics_long(spark, source_dir)
    dated = rows.withColumn("trade_date", ist_date("fetched_at"))
    path = _path(spark, source_dir, "derived")
    sinks.overwrite_partitions(dated, path, ["trade_date"])
    return sinks.read_stored(spark, path, dated.schema).select(*rows.columns)


def tick_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the valid, deduplicated ticks by trade date; returns them."""
    rows = queries.tick_dedup(spark, source_dir)
    sinks.append_new(rows, _path(spark, source_dir, "ticks"), [*ticks.TICK_KEY, "msg_id", "trade_date"], ["trade_date"])
    return stored_ticks(spark, source_dir).select(*rows.columns)


def daily_verdict(spark: SparkSession, source_dir: str, mode: str = "safe") -> DataFrame:
    """Write one JSON record per day with its verdict; returns the records."""
    rows = queries.daily_verdict(spark, source_dir, mode)
    path = _path(spark, source_dir, f"daily_verdict/mode={mode}")
    rows.write.mode("overwrite").option("ignoreNullFields", "false").json(path)
    return spark.read.schema(rows.schema).json(path)


def outage_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log an alert for each outage that lasted long enough for one; returns all outages."""
    outages = queries.outage_episodes(spark, source_dir)
    alerts = outages.filter(F.col("alert_at").isNotNull()).select(
        F.col("alert_at").alias("fetched_at"),
        F.concat_ws("|", "source_account", F.col("started_at").cast("string")).alias("_ref"),
        F.format_string("%s: no market feed since %s", "source_account", F.col("started_at").cast("string")).alias("_msg"),
    )
    _append_log(spark, source_dir, _log_rows(alerts, "market_feed", "critical", "_ref", "_msg"))
    return outages


def log_gap_alerts(spark: SparkSession, source_dir: str, alerts: DataFrame) -> None:
    """Append gap alerts that aren't logged yet to the gap log, and a row for each to the application log."""
    dated = alerts.withColumn("trade_date", ist_date("check_time"))
    sinks.append_new(dated, _path(spark, source_dir, "gap_log"), ["data_type", "check_time", "trade_date"], ["trade_date"])
    quiet = F.format_string("%s has been silent for %.0f seconds", "data_type", "gap_seconds")
    ref = F.concat_ws("|", "data_type", F.col("check_time").cast("string"))
    _append_log(spark, source_dir, alerts.select(
        F.lit("gap_watch").alias("component"), "severity", ref.alias("ref"), quiet.alias("error_message"),
        F.col("check_time").alias("fetched_at"), ist_date("check_time").alias("trade_date"),
    ))


def log_silence_alerts(spark: SparkSession, source_dir: str, alerts: DataFrame) -> None:
    """Log alerts (stream, alert_at, silent_from, severity) of streams that are silent in a session.

    Of each stream only those count that come a full cooldown after the last one logged on that day.
    """
    path = _path(spark, source_dir, "app_log")
    alerts = alerts.withColumn("trade_date", ist_date("alert_at"))
    if sinks.table_exists(spark, path):
        dates = sinks.touched(alerts, "trade_date")
        logged = sinks.read_stored(spark, path).where((F.col("component") == "feed_silence") & F.col("trade_date").isin(dates))
        last = logged.groupBy(F.split("ref", r"\|")[0].alias("stream"), "trade_date").agg(F.max("fetched_at").alias("last_at"))
        due = F.col("alert_at") >= F.col("last_at") + F.make_dt_interval(secs=F.lit(config.GAP_ALERT_COOLDOWN_SECONDS))
        alerts = alerts.join(last, ["stream", "trade_date"], "left").where(F.col("last_at").isNull() | due)
    silent = F.unix_timestamp("alert_at") - F.unix_timestamp("silent_from")
    _append_log(spark, source_dir, alerts.select(
        F.lit("feed_silence").alias("component"), "severity",
        F.concat_ws("|", "stream", F.col("alert_at").cast("string")).alias("ref"),
        F.format_string("%s has written nothing for %d seconds of the session", "stream", silent).alias("error_message"),
        F.col("alert_at").alias("fetched_at"), "trade_date",
    ))


def alert_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every operational alert in one timeline, each also logged once."""
    rows = sinks.cut_lineage(queries.alert_timeline(spark, source_dir))
    logged = rows.select(
        F.concat(F.lit("alert:"), F.col("kind")).alias("component"), "severity",
        F.concat_ws("|", "subject", F.col("alert_at").cast("string")).alias("ref"), F.col("message").alias("error_message"),
        F.col("alert_at").alias("fetched_at"), ist_date("alert_at").alias("trade_date"),
    )
    _append_log(spark, source_dir, logged.dropDuplicates(APP_LOG_KEY))
    return rows


def chain_snapshot_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate, deduplicate, flag and append the landed chain legs."""
    legs = Landed(spark, source_dir).table("chain_legs")
    store_chain_batch(spark, source_dir, legs)
    stored = sinks.read_stored(spark, _path(spark, source_dir, "chain"))
    return stored.select(
        "underlying", "expiry", "strike", "option_type", "fetched_at", "poll_id", "pos", "source_account", "ltp",
        "oi", "volume", "iv", "underlying_ltp", "security_id", "data_quality_flags", "trade_date",
    )


def chain_response_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole chain cycle from raw responses to the stored response-leg table."""
    responses = Landed(spark, source_dir).table("rest_responses")
    flat = payloads.chain_flatten(responses)
    validated = quality.with_chain_validation(flat)
    valid = validated.filter("valid").drop("error_count", "errors", "valid")
    first = chain.dedup_first_arrival(valid, ("landed_at", "response_id"))
    clean = first.withColumn("data_quality_flags", quality.quality_flags_column()).withColumn(
        "trade_date", ist_date("fetched_at")
    ).drop("landed_at")
    path = _path(spark, source_dir, "response_chain")
    sinks.append_new(clean, path, list(chain.LEG_KEY) + ["trade_date"], ["trade_date"])
    by_resp = validated.withColumnRenamed("response_id", "poll_id").withColumn(
        "pos", F.row_number().over(Window.partitionBy("poll_id").orderBy("strike", "option_type")) - 1
    )
    summary = quality.reject_summary(by_resp).join(
        responses.select(F.col("response_id").alias("poll_id"), "fetched_at"), "poll_id"
    ).withColumn("_ref", F.concat(F.lit("response|"), F.col("poll_id")))
    _append_log(spark, source_dir, _log_rows(summary, "option_chain_snapshots", "warning", "_ref", "message"))
    quarantined = quality.quarantine(by_resp).join(
        responses.select(F.col("response_id").alias("poll_id"), "landed_at"), "poll_id"
    ).withColumn("component", F.lit("option_chain_snapshots"))
    sinks.append_new(quarantined, _path(spark, source_dir, "bad_payloads_responses"), ["poll_id"])
    stored = sinks.read_stored(spark, path, clean.schema)
    _log_partial(spark, source_dir, stored, responses, "response")
    _heartbeats(
        spark, source_dir,
        clean.select(F.concat(F.lit("option_chain_snapshots:"), F.col("source_account")).alias("stream"),
                   F.col("fetched_at").alias("written_at")),
    )
    return stored.select(
        "response_id", "fetched_at", "source_account", "underlying", "expiry", "strike", "option_type", "ltp", "oi",
        "prev_oi", "volume", "iv", "delta", "theta", "gamma", "vega", "bid", "ask", "underlying_ltp", "security_id",
        "data_quality_flags", "trade_date",
    )


def derived_metrics_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute and store all derived metrics and the latest market packet per chain."""
    t = Landed(spark, source_dir, share_clean=METRIC_COLUMNS)
    long = t.metrics_long.withColumn("trade_date", ist_date("fetched_at"))
    path = _path(spark, source_dir, "derived")
    # Rerun dates are replaced as a whole, so reruns never duplicate metric rows.
    sinks.overwrite_partitions(long, path, ["trade_date"])
    packets = market_packet(t.wide)
    w = Window.partitionBy("underlying", "expiry").orderBy(F.col("fetched_at").desc())
    latest = packets.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")
    sinks.overwrite(latest, _path(spark, source_dir, "market_packet"))
    _heartbeats(spark, source_dir, t.metrics.select(F.lit("derived_analytics").alias("stream"),
                                                    F.col("fetched_at").alias("written_at")))
    stored = sinks.read_stored(spark, path, long.schema)
    return stored.drop("trade_date")


# Ticks and quotes -------------------------------------------------------------------------

def _tick_writes(rows: DataFrame) -> DataFrame:
    return rows.select(
        F.concat_ws(":", F.lit("tick_data"), F.col("source_account"), F.col("symbol")).alias("stream"),
        F.col("fetched_at").alias("written_at"),
    )


def store_tick_batch(spark: SparkSession, source_dir: str, labelled: DataFrame, component: str = "tick_data",
                     table: str = "ticks", batch_ref: str | None = None) -> None:
    """Validate, deduplicate and append one batch of labelled ticks.

    A later batch may bring a repeat with a smaller msg_id; it is stored too,
    and `stored_ticks` returns the least. Rejects are logged once per IST day,
    or once for the batch when `batch_ref` names it.
    """
    checked = ticks.with_tick_validity(labelled)
    clean = ticks.tick_dedup(labelled)
    sinks.append_new(
        clean, _path(spark, source_dir, table), [*ticks.TICK_KEY, "msg_id", "trade_date"], ["trade_date"]
    )
    ref = F.lit(batch_ref) if batch_ref else ist_date("fetched_at").cast("string")
    rejects = checked.filter(~F.col("valid")).groupBy(ref.alias("_ref")).agg(
        F.count(F.lit(1)).alias("n"), F.min("fetched_at").alias("fetched_at")
    )
    msg = F.format_string("%s: %d record(s) rejected on validation", F.lit(component), F.col("n"))
    _append_log(spark, source_dir, _log_rows(rejects.withColumn("_msg", msg), component, "warning", "_ref", "_msg"))
    _heartbeats(spark, source_dir, _tick_writes(clean))


def stored_ticks(spark: SparkSession, source_dir: str, table: str = "ticks") -> DataFrame:
    """The stored ticks, of repeats the one with the least msg_id, in whatever order they arrived."""
    return ticks.dedup_ticks(sinks.read_stored(spark, _path(spark, source_dir, table)), "msg_id")


def tick_feed_backfill(spark: SparkSession, source_dir: str) -> DataFrame:
    store_tick_batch(spark, source_dir, Landed(spark, source_dir).ticks_labelled)
    stored = stored_ticks(spark, source_dir)
    return stored.select(
        "msg_id", "fetched_at", "source_account", "security_id", "symbol", "ltp", "ltt", "volume", "oi", "trade_date"
    )


def quote_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store polled quotes as ticks and keep the latest usable futures quote per underlying."""
    t = Landed(spark, source_dir)
    q = t.quote_ticks
    path = _path(spark, source_dir, "quote_ticks")
    sinks.append_new(q, path, list(ticks.TICK_KEY) + ["trade_date"], ["trade_date"])
    futures = t.scan.filter(F.col("instrument_type").isin(*instruments.FUTURE_TYPES)).select(
        "security_id", F.col("underlying_symbol").alias("underlying")
    ).distinct()
    quotes = t.futures_quotes.withColumn("trade_date", ist_date("fetched_at")).join(futures, "security_id")
    nearest = instruments.nearest_future(quotes.select("underlying", "trade_date"), t.scan)
    nearest = nearest.select("underlying", "trade_date", F.col("future_id").alias("security_id"))
    usable = quotes.join(nearest, ["underlying", "trade_date", "security_id"])
    latest = usable.groupBy("underlying").agg(
        F.max_by(F.struct("security_id", "fetched_at", "price"), F.struct("fetched_at", "price")).alias("_q")
    ).select("underlying", "_q.*")
    sinks.overwrite(latest, _path(spark, source_dir, "futures_latest"))
    _heartbeats(spark, source_dir, _tick_writes(q))
    stored = sinks.read_stored(spark, path, q.schema)
    return stored.select(*ticks.QUOTE_TICK_COLUMNS, "trade_date")


def continuous_future(spark: SparkSession, source_dir: str) -> DataFrame:
    """Keep each underlying's current futures quote; returns the whole price history."""
    rows = queries.continuous_future(spark, source_dir)
    latest = rows.groupBy("underlying").agg(F.max(F.struct("fetched_at", "future_id", "future_expiry", "price")).alias("_q"))
    sinks.overwrite(latest.select("underlying", "_q.*"), _path(spark, source_dir, "futures_current"))
    return rows


# Overseas quotes, instruments, bars and news -------------------------------------------

def global_indices_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    rows = feeds.global_indices(t.global_changes, t.table("global_quotes")).withColumn(
        "trade_date", ist_date("fetched_at")
    )
    path = _path(spark, source_dir, "global_indices")
    sinks.append_new(rows, path, ["symbol", "minute", "trade_date"], ["trade_date"])
    _heartbeats(spark, source_dir, rows.select(F.lit("global_indices").alias("stream"),
                                               F.col("fetched_at").alias("written_at")))
    stored = sinks.read_stored(spark, path, rows.schema)
    return stored.select("symbol", "minute", "quote_id", "fetched_at", "value", "change_pct")


class InstrumentDriftError(RuntimeError):
    """Known security ids no longer resolve as expected."""


def instrument_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the instrument dimension after checking the known ids for drift."""
    t = Landed(spark, source_dir)
    drift = queries.id_drift(spark, source_dir)
    bad = drift.filter(F.col("status") != "ok").collect()
    if bad:
        raise InstrumentDriftError(
            "instrument ids drifted: " + ", ".join(f"{r['name']}={r['status']}" for r in bad)
        )
    dim = t.scan.distinct()
    path = _path(spark, source_dir, "instruments")
    sinks.overwrite(dim, path)
    beat = spark.range(1).select(F.lit("instrument_master").alias("stream"), F.current_timestamp().alias("written_at"))
    _heartbeats(spark, source_dir, beat)
    return sinks.read_stored(spark, path, dim.schema)


def bars_append_new(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append downloaded bars, inserting only bars whose key is not stored yet."""
    downloaded = payloads.candles_unzip(Landed(spark, source_dir).table("rest_responses"))
    rows = bars.first_bars(downloaded).withColumn("trade_date", ist_date("bar_timestamp"))
    path = _path(spark, source_dir, "bars")
    sinks.append_new(rows, path, [*bars.BAR_KEY, "trade_date"], ["trade_date"])
    stored = sinks.read_stored(spark, path, rows.schema)
    return stored.select(
        *bars.BAR_KEY, "security_id", "response_id", "fetched_at", "open", "high", "low", "close", "volume", "oi"
    )


def news_append_new(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store unseen news URLs, log skipped duplicates per poll, and beat per poll."""
    t = Landed(spark, source_dir)
    firsts = feeds.first_per_url(t.news)
    firsts = firsts.withColumn("bucket", F.expr(f"cast(pmod(xxhash64(url), {NEWS_BUCKETS}) as int)"))
    path = _path(spark, source_dir, "news")
    sinks.append_new(firsts, path, ["url", "bucket"], ["bucket"])
    stored = sinks.read_stored(spark, path, firsts.schema)
    skipped = feeds.skipped_per_poll(t.news, stored).filter(F.col("skipped") > 0)
    msg = F.format_string("poll brought known articles: skipped %d duplicate(s)", F.col("skipped"))
    _append_log(spark, source_dir, _log_rows(skipped.withColumn("_msg", msg), "news_connector", "info", "batch_id", "_msg"))
    polls = t.table("news_batches").select(F.lit("news_sentiment").alias("stream"), F.col("fetched_at").alias("written_at"))
    sinks.append_new(polls.distinct(), _path(spark, source_dir, "heartbeats"), ["stream", "written_at"])
    return stored.select(*feeds.NEWS_COLUMNS)


def daily_report(spark: SparkSession, source_dir: str, mode: str = "safe") -> DataFrame:
    """One summary record per IST day, also written as JSON lines."""
    rows = queries.daily_report_rows(spark, source_dir, mode)
    path = _path(spark, source_dir, f"daily_report/mode={mode}")
    rows.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(rows.schema).json(path)


def day_report(spark: SparkSession, source_dir: str, day: str = config.FIRST_DAY, mode: str = "safe") -> DataFrame:
    """The full report of one trading day, also written as JSON; other days' reports stay."""
    rows = queries.day_report_rows(spark, source_dir, day, mode)
    path = _path(spark, source_dir, f"day_report/mode={mode}/day={day}")
    rows.coalesce(1).write.mode("overwrite").json(path)
    return spark.read.schema(rows.schema).json(path)
