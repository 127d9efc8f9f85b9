"""Read-only analytical queries over one folder of landed tables.

Each function takes a SparkSession and the folder holding the landed Parquet
tables, and returns a lazily evaluated DataFrame. Jobs that also write stored
tables are in `strikeline.plans.jobs`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline.functions.timecols import in_market_hours, is_market_day, ist_date, ist_instant
from strikeline import config, sinks
from strikeline.operators import asof, bars, chain, context, feeds, instruments, monitor, report, rolling, ticks, universe, vendor
from strikeline.operators.quality import validate_chain as _validate_chain
from strikeline.operators.quality import with_chain_validation, reject_summary as _reject_summary
from strikeline.operators.quality import quarantine as _quarantine
from strikeline.operators.quality import reject_rule_counts as _reject_rule_counts
from strikeline.plans.day_cycles import day_cycles
from strikeline.plans.pipeline import METRIC_COLUMNS, WRITE_COLUMNS, Landed, market_packet as _market_packet
from strikeline.sources import payloads


# Option-chain analytics -------------------------------------------------------

def put_call_ratio(spark: SparkSession, source_dir: str) -> DataFrame:
    return chain.put_call_ratio(Landed(spark, source_dir).metrics)


def max_pain(spark: SparkSession, source_dir: str) -> DataFrame:
    return chain.max_pain(Landed(spark, source_dir).metrics)


def atm_strike(spark: SparkSession, source_dir: str) -> DataFrame:
    return chain.atm_strike(Landed(spark, source_dir).metrics)


def moneyness(spark: SparkSession, source_dir: str) -> DataFrame:
    return Landed(spark, source_dir).moneyness


def iv_skew(spark: SparkSession, source_dir: str) -> DataFrame:
    return chain.iv_skew(Landed(spark, source_dir).metrics)


def chain_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return chain.chain_totals(Landed(spark, source_dir).metrics)


def peak_strikes(spark: SparkSession, source_dir: str) -> DataFrame:
    return chain.peak_strikes(Landed(spark, source_dir).metrics)


def futures_basis(spark: SparkSession, source_dir: str) -> DataFrame:
    return Landed(spark, source_dir).basis


def market_packet(spark: SparkSession, source_dir: str) -> DataFrame:
    return _market_packet(Landed(spark, source_dir).wide)


def metrics_long(spark: SparkSession, source_dir: str) -> DataFrame:
    return Landed(spark, source_dir, share_clean=METRIC_COLUMNS).metrics_long


def oi_change(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return rolling.oi_change(t.clean, tasks=t.leg_tasks)


def volume_zscore(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return rolling.volume_zscore(t.clean, tasks=t.leg_tasks)


def partial_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    return rolling.partial_snapshot(Landed(spark, source_dir).clean)


def option_day_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-of-day record of every option contract."""
    return chain.option_day_summary(Landed(spark, source_dir).clean)


def market_context(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each chain snapshot's summary with what was then known of the index, overseas markets and news."""
    t = Landed(spark, source_dir)
    polls = with_chain_validation(t.table("chain_legs")).filter("valid")
    index_ticks = t.ticks_by_id.filter(F.col("security_id") == config.INDEX_EXPECTED_ID)
    overseas = feeds.global_indices(t.global_changes, t.table("global_quotes"))
    known = context.known_at(polls, index_ticks, overseas, t.news_stored)
    packet = t.wide.select(
        *chain.SNAPSHOT, F.col("spot").alias("underlying_ltp"), "pcr_oi", F.col("max_pain").cast("double").alias("max_pain"), "futures_basis"
    )
    return packet.join(known, "fetched_at").select(
        *packet.columns, "index_ltp", "global_changes", "news_count", "news_sentiment"
    )


# Chain storage rules -------------------------------------------------------------

def validate_chain(spark: SparkSession, source_dir: str) -> DataFrame:
    return _validate_chain(Landed(spark, source_dir).table("chain_legs"))


def chain_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return Landed(spark, source_dir).clean


def reject_rule_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which input rule the landed chain legs break, per IST day: failing legs per rule."""
    return _reject_rule_counts(Landed(spark, source_dir).table("chain_legs"))


def quality_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return chain.quality_flags(Landed(spark, source_dir).clean)


def reject_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    legs = Landed(spark, source_dir).table("chain_legs")
    return _reject_summary(with_chain_validation(legs))


def quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    legs = Landed(spark, source_dir).table("chain_legs")
    return _quarantine(with_chain_validation(legs))


def chain_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    return payloads.chain_flatten(Landed(spark, source_dir).table("rest_responses")).drop("landed_at")


# Calendar -------------------------------------------------------------------------

def market_hours(spark: SparkSession, source_dir: str, holidays: tuple[str, ...] = ()) -> DataFrame:
    t = Landed(spark, source_dir).table("tick_messages")
    day = ist_date("fetched_at")
    return t.select(
        "msg_id",
        "fetched_at",
        day.alias("ist_date"),
        is_market_day(day, holidays).alias("market_day"),
        in_market_hours("fetched_at", holidays).alias("in_hours"),
    )


def trading_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    legs = Landed(spark, source_dir).table("chain_legs")
    polls = legs.select("fetched_at").filter(F.col("fetched_at").isNotNull()).distinct()
    day = ist_date("fetched_at")
    df = polls.withColumn("trade_date", day)
    df = df.select(
        "fetched_at",
        "trade_date",
        ist_instant(F.col("trade_date"), config.SESSION_OPEN_SECONDS).alias("session_open"),
        ist_instant(F.col("trade_date"), config.SESSION_CLOSE_SECONDS).alias("session_close"),
        ist_instant(F.col("trade_date"), 0).alias("day_start"),
        ist_instant(F.date_add(F.col("trade_date"), 1), 0).alias("day_end"),
    )
    return df.withColumn(
        "in_session", (F.col("fetched_at") >= F.col("session_open")) & (F.col("fetched_at") <= F.col("session_close"))
    )


# Instruments ------------------------------------------------------------------------

def instrument_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    return Landed(spark, source_dir).scan


def resolve_security(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return instruments.resolve_security(t.table("chain_legs"), t.table("instruments"))


def nearest_future(spark: SparkSession, source_dir: str) -> DataFrame:
    return Landed(spark, source_dir).futures


def id_drift(spark: SparkSession, source_dir: str) -> DataFrame:
    return instruments.id_drift(Landed(spark, source_dir).table("instruments"))


def symbol_enrich(spark: SparkSession, source_dir: str) -> DataFrame:
    return Landed(spark, source_dir).ticks_labelled.select("msg_id", "security_id", "symbol")


def continuous_future(spark: SparkSession, source_dir: str) -> DataFrame:
    """Price of each underlying's nearest future over time, with the rolls marked."""
    t = Landed(spark, source_dir)
    return instruments.continuous_future(t.futures_quotes, t.scan)


# Ticks and quotes ---------------------------------------------------------------------

def tick_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    return ticks.tick_normalize(Landed(spark, source_dir).table("tick_messages"))


def validate_ticks(spark: SparkSession, source_dir: str) -> DataFrame:
    plain = ticks.tick_normalize(Landed(spark, source_dir).table("tick_messages"))
    return ticks.with_tick_validity(plain.withColumn("symbol", F.col("security_id"))).select("msg_id", "valid")


def tick_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return Landed(spark, source_dir).clean_ticks


def quote_flatten(spark: SparkSession, source_dir: str) -> DataFrame:
    return Landed(spark, source_dir).quotes


def feed_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return asof.feed_reconcile(t.quotes, t.ticks_by_id)


def latest_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return ticks.latest_state(Landed(spark, source_dir).ticks_by_id)


def candles_unzip(spark: SparkSession, source_dir: str) -> DataFrame:
    return payloads.candles_unzip(Landed(spark, source_dir).table("rest_responses")).drop("entry")


def bar_reconcile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Downloaded price bars beside the bars that live ticks make."""
    t = Landed(spark, source_dir)
    downloaded = bars.first_bars(payloads.candles_unzip(t.table("rest_responses")))
    return bars.bar_reconcile(downloaded, t.ticks_by_id)


def nearest_expiry(spark: SparkSession, source_dir: str) -> DataFrame:
    lists = payloads.expiry_lists(Landed(spark, source_dir).table("rest_responses"))
    return payloads.nearest_expiry(lists)


# News and overseas quotes -------------------------------------------------------------

def news_normalize(spark: SparkSession, source_dir: str) -> DataFrame:
    return Landed(spark, source_dir).news


def news_sentiment_score(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.news_sentiment_score(Landed(spark, source_dir).table("news_batches"))


def duplicate_key_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.duplicate_key_audit(Landed(spark, source_dir).news)


def global_quote_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    return Landed(spark, source_dir).global_changes


def minute_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    return Landed(spark, source_dir).global_minutes


def usdinr_fallback(spark: SparkSession, source_dir: str) -> DataFrame:
    return feeds.usdinr_fallback(Landed(spark, source_dir).table("global_quotes")).drop("fetched_at")


# Universe ------------------------------------------------------------------------------

def atm_universe(spark: SparkSession, source_dir: str) -> DataFrame:
    return universe.atm_universe(Landed(spark, source_dir).clean).drop("trade_date")


def universe_hysteresis(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return universe.universe_hysteresis(t.clean, tasks=t.leg_tasks).drop("trade_date")


def universe_diff(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    return universe.universe_diff(t.clean, tasks=t.leg_tasks)


def universe_tick_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether subscribed live options really deliver ticks."""
    t = Landed(spark, source_dir)
    return universe.tick_coverage(universe.universe_diff(t.clean, tasks=t.leg_tasks), t.ticks_by_id)


# Vendor calls and feed connections ---------------------------------------------------------

def rate_limit_classify(spark: SparkSession, source_dir: str) -> DataFrame:
    return vendor.rate_limit_classify(Landed(spark, source_dir).table("request_log"))


def incident_tiers(spark: SparkSession, source_dir: str) -> DataFrame:
    return vendor.incident_tiers(Landed(spark, source_dir).table("request_log"))


def call_spacing_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return vendor.call_spacing_audit(Landed(spark, source_dir).table("request_log"))


def outage_episodes(spark: SparkSession, source_dir: str) -> DataFrame:
    return vendor.outage_episodes(Landed(spark, source_dir).table("feed_events"))


# Monitoring ----------------------------------------------------------------------------------

def heartbeats(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitor.heartbeats(Landed(spark, source_dir, share_clean=WRITE_COLUMNS).writes)


def watch_coverage(spark: SparkSession, source_dir: str, news_enabled: bool = True) -> DataFrame:
    return monitor.watch_coverage(spark, Landed(spark, source_dir).watched_writes, news_enabled)


def gap_detect(spark: SparkSession, source_dir: str, news_enabled: bool = True) -> DataFrame:
    return monitor.gap_detect(Landed(spark, source_dir).watched_writes, news_enabled)


def basis_stale_warnings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Warnings for snapshots whose futures basis was skipped, at most one per
    underlying every 300 seconds counted from the last warning logged.

    Each row gives the snapshot, why the basis was skipped (no quote of the
    nearest future yet, or its latest quote older than 60 seconds), the quote
    age and the log message. Snapshots of several expiries polled at the same
    instant compete for one warning; the nearest expiry wins.
    """
    t = Landed(spark, source_dir)
    skipped = asof.basis_staleness(t.wide_with_future, t.futures_quotes)
    # One candidate per underlying and poll instant: the others at that instant
    # can never be logged, so they are dropped before the sequential rule.
    first = skipped.groupBy("underlying", "fetched_at").agg(
        F.min_by(F.struct("expiry", "reason", "quote_age_seconds", "message"), F.col("expiry")).alias("s")
    ).select("underlying", "fetched_at", "s.*")
    out = monitor.once_per_cooldown(first, ["underlying"], "fetched_at", config.BASIS_WARN_COOLDOWN_SECONDS)
    return out.select("underlying", "expiry", "fetched_at", "reason", "quote_age_seconds", "message")


def alert_cooldown(spark: SparkSession, source_dir: str) -> DataFrame:
    return monitor.gap_alerts(Landed(spark, source_dir).watched_writes)


# Daily report --------------------------------------------------------------------------------

def cycle_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts per IST day; only days with newly landed rows are counted, the others are read back."""
    return day_cycles(spark, source_dir)


def tick_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.tick_counts(Landed(spark, source_dir).stored_ticks)


def feed_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    t = Landed(spark, source_dir)
    app = t.table("app_log")
    return report.feed_counts(report.day_spine(app), t.global_minutes, t.news_stored, app)


def api_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.api_counts(Landed(spark, source_dir).table("request_log"))


def api_latency(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.api_latency(Landed(spark, source_dir).table("request_log"))


def reject_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.reject_counts(Landed(spark, source_dir).table("app_log"))


def duplicate_news_count(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.duplicate_news_count(Landed(spark, source_dir).table("app_log"))


def longest_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return report.longest_gaps(Landed(spark, source_dir).table("gap_log"))


def completeness(spark: SparkSession, source_dir: str, mode: str = "safe") -> DataFrame:
    return report.completeness(day_cycles(spark, source_dir), mode)


def daily_verdict(spark: SparkSession, source_dir: str, mode: str = "safe") -> DataFrame:
    t = Landed(spark, source_dir)
    api = report.api_counts(t.table("request_log"))
    return report.daily_verdict(day_cycles(spark, source_dir), api, t.table("gap_log"), mode)


def soak_summary(spark: SparkSession, source_dir: str, first_day: str | None = None) -> DataFrame:
    """Each trading day of seven-day soak runs graded against the soak targets."""
    t = Landed(spark, source_dir)
    outages = vendor.outage_episodes(t.table("feed_events"))
    return report.soak_summary(day_cycles(spark, source_dir), report.api_counts(t.table("request_log")), outages, first_day)


def daily_report_rows(spark: SparkSession, source_dir: str, mode: str = "safe") -> DataFrame:
    """The daily summary records, without writing them."""
    t = Landed(spark, source_dir)
    app = t.table("app_log")
    cycles = day_cycles(spark, source_dir)
    api = report.api_counts(t.table("request_log"))
    gap_log = t.table("gap_log")
    return report.daily_report(
        cycles,
        api,
        report.api_latency(t.table("request_log")),
        report.reject_counts(app),
        report.duplicate_news_count(app),
        report.feed_counts(report.day_spine(app), t.global_minutes, t.news_stored, app),
        report.longest_gaps(gap_log),
        report.daily_verdict(cycles, api, gap_log, mode),
        mode,
    )


def day_report_rows(spark: SparkSession, source_dir: str, day: str = config.FIRST_DAY, mode: str = "safe") -> DataFrame:
    """Every section of one trading day's report, reading no more days than it needs."""
    t = Landed(spark, source_dir, share_clean=True, day=day)
    that_day = F.lit(day).cast("date")
    on_day = ist_date("fetched_at") == that_day
    spine = spark.range(1).select(that_day.alias("day"))
    stored = t.stored_ticks.filter(on_day)
    cycles = sinks.cut_lineage(report.cycle_counts(spine, t.clean.filter(on_day), t.metrics_long.filter(on_day), stored))
    app = t.table("app_log")
    feed_rows = report.feed_counts(spine, t.global_minutes, t.news_stored.filter(on_day), app)
    return report.day_sections(cycles, stored, feed_rows, t.table("request_log"), app, t.table("gap_log"), mode)


# Alerts of all kinds ---------------------------------------------------------------------------

def alert_timeline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gaps, feed outages, partial snapshots, rejects, rate limits and failed calls, one row per alert."""
    t = Landed(spark, source_dir, share_clean=True)
    legs, log = t.table("chain_legs"), t.table("request_log")

    def alerts(df: DataFrame, kind: str, at: str, subject: Column, severity: Column, message: Column) -> DataFrame:
        return df.select(
            F.col(at).alias("alert_at"), F.lit(kind).alias("kind"), subject.cast("string").alias("subject"),
            severity.alias("severity"), message.alias("message"),
        )

    gaps = monitor.gap_alerts(t.watched_writes)
    down = vendor.outage_episodes(t.table("feed_events")).filter("alert_at is not null")
    partial = rolling.partial_snapshot(t.clean).filter("partial")
    arrivals = legs.groupBy("poll_id").agg(F.min("landed_at").alias("landed_at"))
    rejects = _reject_summary(with_chain_validation(legs)).join(arrivals, "poll_id")
    finished = log.groupBy("request_id").agg(F.min("fetched_at").alias("fetched_at"))
    limited = vendor.incident_tiers(log).join(finished, "request_id")
    failed = log.filter(~F.col("success") & (F.col("attempt") == config.LAST_ATTEMPT) & ~vendor.rate_limit_signal())
    chain_name = F.concat_ws(" ", "underlying", F.col("expiry").cast("string"))
    parts = [
        alerts(gaps, "gap", "check_time", F.col("data_type"), F.col("severity"),
               F.format_string("%s has been silent for %.0f seconds", "data_type", "gap_seconds")),
        alerts(down, "feed_down", "alert_at", F.col("source_account"), F.lit("error"),
               F.format_string("%s: no market feed since %s", "source_account", F.col("started_at").cast("string"))),
        alerts(partial, "partial_snapshot", "fetched_at", chain_name, F.lit("warning"),
               F.format_string("%s: %d legs where %.0f are usual", chain_name, "stored_count", F.col("history_median").cast("double"))),
        alerts(rejects, "rejects", "landed_at", F.col("poll_id"), F.lit("warning"), F.col("message")),
        alerts(limited, "rate_limit", "fetched_at", F.col("request_id"), F.lit("critical"),
               F.format_string("%s: rate limit number %d in this run", "source_account", "incident_no")),
        alerts(failed, "call_failed", "fetched_at", F.col("request_id"), F.lit("error"),
               F.concat_ws(" ", F.col("endpoint_name"), F.lit("failed on its last attempt:"), F.coalesce("remarks", "vendor_status"))),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
