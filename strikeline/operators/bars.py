"""Price bars: the downloaded ones, and the same bars built from live ticks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strikeline.functions.timecols import floor_seconds

BAR_KEY = ("source_account", "symbol", "interval", "bar_timestamp")
#: Intervals that are checked against ticks, with their seconds; each is a multiple of the first.
TICK_INTERVALS = (("1min", 60), ("5min", 300), ("15min", 900))


def first_bars(bars: DataFrame) -> DataFrame:
    """The first response's bar per key, in response order (fetched_at, response_id, entry)."""
    w = Window.partitionBy(*BAR_KEY).orderBy("fetched_at", "response_id", "entry")
    return bars.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn", "entry")


def tick_bars(ticks: DataFrame) -> DataFrame:
    """Bars of every interval from clean ticks with a price and a trade time.

    Ticks are reduced to bars of the shortest interval once; the longer ones
    are put together from those, so a busy security's ticks are read and
    shuffled once and only after partial aggregation.
    """
    order = F.struct("ltt", "fetched_at", "msg_id", "ltp")
    base = TICK_INTERVALS[0][1]
    shortest = (
        ticks.filter(F.col("ltt").isNotNull() & (F.col("ltp") != 0))
        .groupBy("security_id", floor_seconds("ltt", base).alias("_at"))
        .agg(
            F.min(order).alias("_first"), F.max(order).alias("_last"),
            F.max("ltp").alias("_high"), F.min("ltp").alias("_low"), F.count(F.lit(1)).alias("_n"),
        )
    )
    intervals = F.array(*[
        F.struct(F.lit(name).alias("interval"), floor_seconds("_at", seconds).alias("bar_timestamp"))
        for name, seconds in TICK_INTERVALS
    ])
    return (
        shortest.withColumn("_i", F.explode(intervals))
        .groupBy("security_id", F.col("_i.interval").alias("interval"), F.col("_i.bar_timestamp").alias("bar_timestamp"))
        .agg(
            F.min("_first").getField("ltp").alias("tick_open"),
            F.max("_high").alias("tick_high"),
            F.min("_low").alias("tick_low"),
            F.max("_last").getField("ltp").alias("tick_close"),
            F.sum("_n").alias("ticks"),
        )
    )


def bar_reconcile(bars: DataFrame, ticks: DataFrame) -> DataFrame:
    """Stored bars beside the bars their live ticks make, with what either side lacks.

    Several accounts or symbols may have stored a security's bar; the one of
    the earliest response counts.
    """
    fields = ["open", "high", "low", "close"]
    key = ["security_id", "interval", "bar_timestamp"]
    stored = (
        bars.filter(F.col("security_id").isNotNull() & F.col("interval").isin([name for name, _ in TICK_INTERVALS]))
        .groupBy(*key)
        .agg(F.min_by(F.struct(*fields), F.struct("fetched_at", "response_id")).alias("_b"))
        .select(*key, *[F.col(f"_b.{f}").alias(f"bar_{f}") for f in fields], F.lit(True).alias("_stored"))
    )
    both = stored.join(tick_bars(ticks), key, "full")
    status = F.when(F.col("_stored").isNull(), "tick_only").when(F.col("ticks").isNull(), "bar_only").otherwise("both")
    return both.select(
        *key,
        status.alias("status"),
        *[f"bar_{f}" for f in fields],
        *[f"tick_{f}" for f in fields],
        F.coalesce("ticks", F.lit(0)).cast("long").alias("ticks"),
        (F.col("tick_close") - F.col("bar_close")).alias("close_diff"),
    )
