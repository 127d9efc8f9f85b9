"""Backward as-of joins with a bounded look-back.

Spark has no as-of join in the DataFrame API. Because every consumer here
accepts a match only within a fixed tolerance, the join is an equi-join on
(key, time bucket) with buckets one tolerance wide: each right-hand row is
emitted into its own bucket and the next one, so every candidate within the
tolerance meets its left row with exactly two copies per right row. Hot keys
are spread over time buckets, no key's history lands in one task, and the
result is exact: the latest candidate is picked per left row with max_by.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikeline import config, sinks
from strikeline.functions.timecols import ist_date, micros_between

_MICROS = 1_000_000


def _bucket(ts: Column, width_micros: int) -> Column:
    return F.floor(F.unix_micros(ts) / F.lit(width_micros)).cast("long")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    left_id: list[str],
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    tolerance_seconds: float,
    right_fields: list[str],
    right_tiebreak: list[Column] | None = None,
) -> DataFrame:
    """Attach to each left row the latest right row of the same key at or before
    its time and at most `tolerance_seconds` older (the boundary is kept).

    Returns the left rows unchanged plus `right_fields` (null without a match).
    `left_id` must identify a left row; `right_tiebreak` orders right rows with
    equal times, greatest first.
    """
    width = max(int(tolerance_seconds * _MICROS), 1)
    tiebreak = right_tiebreak or []
    r = right.select(
        F.col(right_key).alias("_rk"),
        F.col(right_time).alias("_rt"),
        F.struct(*[F.col(c) for c in right_fields]).alias("_rv"),
        F.struct(F.col(right_time), *tiebreak).alias("_ro"),
        F.explode(F.array(_bucket(F.col(right_time), width), _bucket(F.col(right_time), width) + 1)).alias("_rb"),
    )
    lcols = left.columns
    l = left.withColumn("_lb", _bucket(F.col(left_time), width))
    cond = (
        (l[left_key] == r["_rk"])
        & (l["_lb"] == r["_rb"])
        & (r["_rt"] <= l[left_time])
        & (micros_between(l[left_time], r["_rt"]) <= F.lit(width))
    )
    joined = l.join(r, cond, "left")
    others = [c for c in lcols if c not in left_id]
    best = joined.groupBy(*left_id).agg(
        *[F.first(c).alias(c) for c in others],
        F.max_by(F.col("_rv"), F.col("_ro")).alias("_best"),
    )
    return best.select(*lcols, *[F.col("_best")[c].alias(c) for c in right_fields])


def with_futures_basis(snapshots: DataFrame, quotes: DataFrame,
                       max_age_seconds: float = config.BASIS_MAX_AGE_SECONDS) -> DataFrame:
    """Add futures_basis: latest fresh polled futures price minus spot, per snapshot.

    `snapshots` carries (underlying, expiry, fetched_at, spot, future_id) and
    any other snapshot columns, which pass through; `quotes` is
    (security_id, fetched_at, price) with usable prices only.
    """
    q = quotes.select("security_id", F.col("fetched_at").alias("_quote_at"), F.col("price").alias("_price"))
    m = asof_join(
        snapshots,
        q,
        left_id=["underlying", "expiry", "fetched_at"],
        left_key="future_id",
        right_key="security_id",
        left_time="fetched_at",
        right_time="_quote_at",
        tolerance_seconds=max_age_seconds,
        right_fields=["_price"],
        right_tiebreak=[F.col("_price")],
    )
    return m.withColumn("futures_basis", F.col("_price") - F.col("spot")).drop("_price")


def futures_basis(snapshots: DataFrame, futures: DataFrame, quotes: DataFrame,
                  max_age_seconds: float = config.BASIS_MAX_AGE_SECONDS) -> DataFrame:
    """futures_basis per snapshot, given the nearest future per (underlying, trade_date)."""
    s = snapshots.join(futures.select("underlying", "trade_date", "future_id"), ["underlying", "trade_date"], "left")
    return with_futures_basis(s, quotes, max_age_seconds).select(
        "underlying", "expiry", "fetched_at", "futures_basis"
    )


def feed_reconcile(quotes: DataFrame, ticks: DataFrame,
                   max_age_seconds: float = config.RECONCILE_MAX_AGE_SECONDS) -> DataFrame:
    """Each usable polled quote beside the latest pushed tick of the same id within the tolerance."""
    q = quotes.filter(F.col("ltp").isNotNull() & (F.col("ltp") != 0)).select(
        "response_id", "segment", "security_id", "fetched_at", F.col("ltp").alias("quote_ltp")
    )
    t = ticks.filter(F.col("ltp").isNotNull()).select(
        F.col("security_id").alias("tick_security_id"),
        F.col("fetched_at").alias("tick_fetched_at"),
        F.col("ltp").alias("tick_ltp"),
        "msg_id",
    )
    m = asof_join(
        q, t,
        left_id=["response_id", "segment", "security_id"],
        left_key="security_id",
        right_key="tick_security_id",
        left_time="fetched_at",
        right_time="tick_fetched_at",
        tolerance_seconds=max_age_seconds,
        right_fields=["tick_ltp", "tick_fetched_at"],
        right_tiebreak=[F.col("msg_id")],
    )
    return m.select(
        "response_id", "segment", "security_id", "fetched_at", "quote_ltp", "tick_ltp", "tick_fetched_at",
        (F.col("quote_ltp") - F.col("tick_ltp")).alias("diff"),
    )


def basis_staleness(snapshots: DataFrame, quotes: DataFrame) -> DataFrame:
    """Snapshots with a spot but no fresh futures quote, and why the basis was skipped.

    `snapshots` carries (underlying, expiry, fetched_at, spot, future_id,
    trade_date, futures_basis), futures_basis being null when no quote of
    the future is fresh enough; `quotes` is (security_id, fetched_at, price)
    with usable prices only. Reason is 'missing' when the future has no quote
    at or before the snapshot, else 'stale' with the age of its latest quote.

    The latest quote at any age is found without scanning one future's whole
    history in a task: within an IST trade date it is a running maximum over
    (future, date), and the carry from earlier dates comes from a small
    per-(future, date) table of last quote times. Skipped snapshots and
    quotes form one event table, materialised once in the shared checkpoint
    folder because both steps read it.
    """
    skipped = snapshots.filter(F.col("spot").isNotNull() & F.col("futures_basis").isNull()).select(
        "underlying", "expiry", "fetched_at", "future_id", "trade_date",
        F.lit(None).cast("timestamp").alias("_quote_at"), F.lit(1).alias("_kind"),
    )
    q = quotes.select(
        F.lit(None).cast("string").alias("underlying"),
        F.lit(None).cast("date").alias("expiry"),
        "fetched_at",
        F.col("security_id").alias("future_id"),
        ist_date("fetched_at").alias("trade_date"),
        F.col("fetched_at").alias("_quote_at"),
        F.lit(0).alias("_kind"),
    )
    events = sinks.cut_lineage(skipped.unionByName(q))
    earlier = (
        Window.partitionBy("future_id").orderBy(F.unix_date("trade_date"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    carry = events.groupBy("future_id", "trade_date").agg(F.max("_quote_at").alias("_day_last")).select(
        "future_id", "trade_date", F.max("_day_last").over(earlier).alias("_carry")
    )
    within = Window.partitionBy("future_id", "trade_date").orderBy("fetched_at", "_kind").rowsBetween(
        Window.unboundedPreceding, 0
    )
    latest = events.withColumn("_latest", F.max("_quote_at").over(within)).filter(F.col("_kind") == 1)
    out = latest.join(carry, ["future_id", "trade_date"], "left").select(
        "underlying", "expiry", "fetched_at", F.coalesce("_latest", "_carry").alias("latest_quote_at")
    )
    age = micros_between(F.col("fetched_at"), F.col("latest_quote_at")) / F.lit(float(_MICROS))
    stale = F.col("latest_quote_at").isNotNull()
    message = F.when(
        stale,
        F.concat(
            F.col("underlying"), F.lit(": no futures basis, the nearest contract last traded "),
            F.bround(F.col("quote_age_seconds"), 0).cast("long").cast("string"), F.lit(" seconds earlier"),
        ),
    ).otherwise(F.concat(F.col("underlying"), F.lit(": no futures basis, the nearest contract has no price")))
    return (
        out.withColumn("reason", F.when(stale, F.lit("stale")).otherwise(F.lit("missing")))
        .withColumn("quote_age_seconds", F.when(stale, age))
        .withColumn("message", message)
    )
