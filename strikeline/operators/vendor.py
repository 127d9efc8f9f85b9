"""Vendor-call and feed-connection logs: rate-limit signals, escalation, spacing, outages.

These logs are one row per call or connection event, so they are orders of
magnitude smaller than the market data. Sequential rules are expressed as
window frames per account and day; what one day hands to the next comes from a
table with one row per account and day, so no task holds an account's history.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikeline import config
from strikeline.functions.timecols import micros_between, seconds_between

_MICROS = 1_000_000


def rate_limit_signal(
    success: Column | None = None,
    remarks: Column | None = None,
    phrases: tuple[str, ...] = config.RATE_LIMIT_PHRASES,
) -> Column:
    """A failed call whose lower-cased remarks contain any rate-limit phrase."""
    success = F.col("success") if success is None else success
    remarks = F.col("remarks") if remarks is None else remarks
    low = F.lower(remarks)
    hit = reduce(lambda a, b: a | b, [F.contains(low, F.lit(p)) for p in phrases])
    return F.coalesce(~success & hit, F.lit(False))


def rate_limit_classify(log: DataFrame) -> DataFrame:
    return log.select("request_id", rate_limit_signal().alias("rate_limit_signal"))


def incident_tiers(log: DataFrame) -> DataFrame:
    """Number rate-limit incidents per account and collector run; tier 1, 2, then 3 and beyond."""
    hits = log.filter(rate_limit_signal())
    w = Window.partitionBy("source_account", "run_id").orderBy("fetched_at", "request_id")
    n = F.row_number().over(w).cast("long")
    df = hits.withColumn("incident_no", n).withColumn("tier", F.least(F.col("incident_no"), F.lit(3)).cast("int"))
    pause = F.when(F.col("tier") == 1, F.lit(config.INCIDENT_PAUSE_SECONDS[1])).when(
        F.col("tier") == 2, F.lit(config.INCIDENT_PAUSE_SECONDS[2])
    )
    scope = F.when(F.col("tier") == 1, "none").when(F.col("tier") == 2, "other_families").otherwise("all")
    return df.select(
        "request_id", "source_account", "run_id", "endpoint_family", "incident_no", "tier",
        pause.cast("int").alias("pause_seconds"), scope.alias("disabled_scope"),
    )


def _with_other_days(rows: DataFrame, key: list[str], at: str, per_day: dict[str, Column], carried: dict[str, Column]) -> DataFrame:
    """Add `_day`, the UTC day of `at`, and what other days of the same key hand over.

    `per_day` aggregates a key's rows of one day; `carried` are windows over
    those, one row per day. Null keys are equal.
    """
    rows = rows.withColumn("_day", F.floor(F.unix_micros(at) / F.lit(86_400 * _MICROS)).cast("long"))
    keys = [*key, "_day"]
    days = rows.groupBy(*keys).agg(*[c.alias(n) for n, c in per_day.items()])
    days = days.select(*[F.col(k).alias(f"_of_{k}") for k in keys], *[c.alias(n) for n, c in carried.items()])
    return rows.join(days, [rows[k].eqNullSafe(days[f"_of_{k}"]) for k in keys]).drop(*[f"_of_{k}" for k in keys])


def call_spacing_audit(log: DataFrame, spacing: dict[str, float] | None = None) -> DataFrame:
    """Calls that started closer to the previous call of their family than its minimum spacing."""
    spacing = spacing or config.CALL_MIN_SPACING_SECONDS
    limit = reduce(
        lambda acc, kv: acc.when(F.col("endpoint_family") == kv[0], F.lit(float(kv[1]))),
        list(spacing.items())[1:],
        F.when(F.col("endpoint_family") == list(spacing)[0], F.lit(float(list(spacing.values())[0]))),
    )
    calls = log.filter(F.col("endpoint_family").isin(*spacing) & F.col("latency_ms").isNotNull())
    start = F.timestamp_micros(F.unix_micros("fetched_at") - F.col("latency_ms") * F.lit(1000))
    df = calls.withColumn("start_at", start)
    key = ["source_account", "endpoint_family"]
    day_before = F.lag("_last").over(Window.partitionBy(*key).orderBy("_day"))
    df = _with_other_days(df, key, "start_at", {"_last": F.max("start_at")}, {"_carry": day_before})
    w = Window.partitionBy(*key, "_day").orderBy("start_at", "request_id")
    df = df.withColumn("_prev", F.coalesce(F.lag("start_at").over(w), "_carry")).filter(F.col("_prev").isNotNull())
    gap = seconds_between(F.col("start_at"), F.col("_prev"))
    return df.select(
        "request_id", "source_account", "endpoint_family", "start_at",
        gap.alias("gap_seconds"), limit.alias("min_seconds"),
        (gap < limit).alias("too_close"),
    )


def outage_episodes(events: DataFrame, alert_after_seconds: int = config.OUTAGE_ALERT_SECONDS) -> DataFrame:
    """Feed outages: from the first close or error to the next connect, with the down alert time.

    The connects seen so far number the stretches between reconnects; the
    closes and errors of a stretch form its outage, ended by the next connect.
    """
    connects = F.count_if(F.col("event") == "connect")
    connect_at = F.min(F.when(F.col("event") == "connect", F.col("fetched_at")))
    days = Window.partitionBy("source_account").orderBy("_day")
    df = _with_other_days(
        events, ["source_account"], "fetched_at", {"_connects": connects, "_first": connect_at},
        {
            "_connects_before": F.coalesce(F.sum("_connects").over(days.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)),
            "_later_connect": F.min("_first").over(days.rowsBetween(1, Window.unboundedFollowing)),
        },
    )
    w = Window.partitionBy("source_account", "_day").orderBy("fetched_at", "event_id")
    df = df.withColumn("_stretch", F.col("_connects_before") + connects.over(w.rowsBetween(Window.unboundedPreceding, 0)))
    df = df.withColumn(
        "_next_connect", F.coalesce(connect_at.over(w.rowsBetween(1, Window.unboundedFollowing)), "_later_connect")
    )
    down = df.filter(F.col("event").isin("close", "error"))
    down = down.withColumn("_start", F.min("fetched_at").over(Window.partitionBy("source_account", "_stretch")))
    late_error = (F.col("event") == "error") & (
        micros_between(F.col("fetched_at"), F.col("_start")) > F.lit(alert_after_seconds * _MICROS)
    )
    ep = down.groupBy("source_account", "_stretch").agg(
        F.min("_start").alias("started_at"),
        F.max("_next_connect").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.min(F.when(late_error, F.col("fetched_at"))).alias("alert_at"),
    )
    return ep.select(
        "source_account",
        "started_at",
        "ended_at",
        seconds_between(F.col("ended_at"), F.col("started_at")).alias("duration_seconds"),
        F.col("events").cast("long").alias("events"),
        "alert_at",
    )
