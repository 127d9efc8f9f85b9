"""Rolling per-contract and per-expiry chain metrics.

History is kept in window frames. Per-contract series are partitioned by the
contract key, so a hot underlying spreads over its strikes and sides. Activity
sessions break after six idle hours; the session number is a running sum over
the same partitioning, so the bounded frames that follow add a sort but no
shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strikeline import config
from strikeline.functions.timecols import micros_between
from strikeline.operators.chain import CONTRACT, SNAPSHOT, deal_out

_MICROS = 1_000_000


def with_sessions(df: DataFrame, keys: tuple[str, ...], ttl_seconds: int = config.ROLLING_TTL_SECONDS) -> DataFrame:
    """Number activity sessions per key: a new one starts after more than `ttl_seconds` idle."""
    w = Window.partitionBy(*keys).orderBy("fetched_at")
    gap = micros_between(F.col("fetched_at"), F.lag("fetched_at").over(w))
    starts = F.when(gap.isNull() | (gap > F.lit(ttl_seconds * _MICROS)), 1).otherwise(0)
    return df.withColumn("_session", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))


def rolling_leg_metrics(
    clean: DataFrame,
    history: int = config.ROLLING_HISTORY,
    min_history: int = config.ROLLING_MIN_HISTORY,
    ttl_seconds: int = config.ROLLING_TTL_SECONDS,
    tasks: int = 1,
) -> DataFrame:
    """oi_change and volume_zscore of every clean leg, from one contract partitioning over `tasks` tasks.

    oi_change: oi minus the contract's previous non-null oi, if at most
    `ttl_seconds` older (oi 0 is a value; null oi gives null and is not
    remembered). volume_zscore: z of the volume (null as 0) against up to
    `history` preceding volumes of the contract session, population
    deviation, null below `min_history` values or at zero deviation.
    """
    # A hash stands for the contract when legs are dealt out, as Spark matches no partitioning by a double
    # with a window over it, and comes first when they are sorted, as it tells contracts apart at once.
    key = ("_contract", *CONTRACT)
    w = Window.partitionBy(*key).orderBy("fetched_at")
    prev = F.last(F.when(F.col("oi").isNotNull(), F.struct("oi", "fetched_at")), ignorenulls=True).over(
        w.rowsBetween(Window.unboundedPreceding, -1)
    )
    volume = F.coalesce(F.col("volume"), F.lit(0)).cast("double")
    df = clean.select(*CONTRACT, "fetched_at", "oi", volume.alias("_v"), F.xxhash64(*CONTRACT).alias("_contract"))
    df = deal_out(df, tasks, "_contract").withColumn("_prev", prev)
    fresh = micros_between(F.col("fetched_at"), F.col("_prev.fetched_at")) <= F.lit(ttl_seconds * _MICROS)
    df = df.withColumn("oi_change", F.when(F.col("oi").isNotNull() & fresh, F.col("oi") - F.col("_prev.oi")).cast("long"))
    df = with_sessions(df, key, ttl_seconds)
    ws = Window.partitionBy(*key, "_session").orderBy("fetched_at").rowsBetween(-history, -1)
    n = F.count("_v").over(ws)
    mean = F.avg("_v").over(ws)
    sd = F.stddev_pop("_v").over(ws)
    z = F.when((n >= min_history) & (sd != 0), (F.col("_v") - mean) / sd)
    return df.select(*CONTRACT, "fetched_at", "oi_change", z.alias("volume_zscore"))


def oi_change(clean: DataFrame, ttl_seconds: int = config.ROLLING_TTL_SECONDS, tasks: int = 1) -> DataFrame:
    return rolling_leg_metrics(clean, ttl_seconds=ttl_seconds, tasks=tasks).select(*CONTRACT, "fetched_at", "oi_change")


def volume_zscore(clean: DataFrame, history: int = config.ROLLING_HISTORY,
                  min_history: int = config.ROLLING_MIN_HISTORY,
                  ttl_seconds: int = config.ROLLING_TTL_SECONDS, tasks: int = 1) -> DataFrame:
    return rolling_leg_metrics(clean, history, min_history, ttl_seconds, tasks).select(
        *CONTRACT, "fetched_at", "volume_zscore"
    )


def partial_snapshot(
    clean: DataFrame,
    history: int = config.ROLLING_HISTORY,
    min_history: int = config.ROLLING_MIN_HISTORY,
    ratio: float = config.PARTIAL_SNAPSHOT_RATIO,
    ttl_seconds: int = config.ROLLING_TTL_SECONDS,
) -> DataFrame:
    """Flag snapshots storing fewer than `ratio` x the upper median of recent stored counts.

    Works on one row per snapshot (legs are pre-aggregated), so the
    per-expiry series is two orders of magnitude smaller than the leg table.
    """
    counts = clean.groupBy(*SNAPSHOT).agg(F.count(F.lit(1)).alias("stored_count"))
    counts = with_sessions(counts, ("underlying", "expiry"), ttl_seconds)
    w = Window.partitionBy("underlying", "expiry", "_session").orderBy("fetched_at").rowsBetween(-history, -1)
    hist = F.array_sort(F.collect_list("stored_count").over(w))
    df = counts.withColumn("_hist", hist)
    n = F.size("_hist")
    median = F.when(n >= min_history, F.get(F.col("_hist"), (n / 2).cast("int")))
    df = df.withColumn("history_median", median.cast("long"))
    partial = F.coalesce(
        (F.col("history_median") > 0) & (F.col("stored_count") < F.lit(ratio) * F.col("history_median")),
        F.lit(False),
    )
    return df.select(
        *SNAPSHOT, F.col("stored_count").cast("long").alias("stored_count"), "history_median", partial.alias("partial")
    )
