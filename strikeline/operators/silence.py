"""Stretches in which a watched stream was silent during an exchange session."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strikeline import config
from strikeline.functions.timecols import is_market_day, ist_date, ist_instant, minute_ceil
from strikeline.operators.monitor import watched_streams

_MICROS = 1_000_000
_MINUTE = 60 * _MICROS


def silences(
    writes: DataFrame,
    days: DataFrame,
    first_writes: DataFrame,
    holidays: DataFrame,
    until: dt.datetime | None = None,
    news_enabled: bool = True,
    stale_factor: int = config.GAP_STALE_FACTOR,
) -> DataFrame:
    """Silent stretches of the watched streams in the sessions of some days, checked at every whole minute.

    A stream that has written before is silent once more than `stale_factor`
    intervals have passed since the session's opening or its last write,
    whichever is later; one that never wrote, once its grace has passed since
    the opening. Only the writes of those days are needed, besides the time of
    each stream's first write ever (`first_writes`: stream, first_at).
    `until` is the time of the last check so far, if the session still runs.

    Weekends and the days in `holidays` (a column day) have no session.
    Returns stream, trade_date, silent_from, detected_at, resumed_at (null
    while silent, or if nothing came before the close) and severity.
    """
    key = ["stream", "trade_date"]
    open_days = days.select("trade_date").distinct().where(is_market_day(F.col("trade_date")))
    open_days = open_days.join(holidays.select(F.col("day").alias("trade_date")), "trade_date", "left_anti")
    closes = F.unix_micros(ist_instant("trade_date", config.SESSION_CLOSE_SECONDS))
    sessions = open_days.select(
        "trade_date",
        F.unix_micros(ist_instant("trade_date", config.SESSION_OPEN_SECONDS)).alias("opens"),
        (closes if until is None else F.least(closes, F.unix_micros(F.lit(until)))).alias("closes"),
        F.explode(watched_streams(news_enabled)).alias("w"),
    ).select("trade_date", "opens", "closes", "w.*")

    # Between writes that the same check sees first there is no check, so their ends stand for them.
    marks = writes.withColumn("trade_date", ist_date("written_at")).join(sessions, key)
    micros = F.unix_micros("written_at")
    marks = marks.where((micros > F.col("opens")) & (micros <= F.col("closes")))
    marks = marks.groupBy(*key, minute_ceil("written_at").alias("seen")).agg(F.min(micros).alias("low"), F.max(micros).alias("since"))
    marks = marks.drop("seen").union(sessions.select(*key, F.col("opens").alias("low"), F.col("opens").alias("since")))
    marks = marks.withColumn("resumed", F.lead("low").over(Window.partitionBy(*key).orderBy("since")))

    rows = marks.join(sessions, key).join(first_writes, "stream", "left")
    written = (F.col("since") > F.col("opens")) | F.coalesce(F.unix_micros("first_at") <= F.col("opens"), F.lit(False))
    late = F.col("since") + F.col("interval_seconds") * F.lit(stale_factor * _MICROS)
    stale = (F.floor(late / F.lit(_MINUTE)) + 1) * F.lit(_MINUTE)
    missing = F.ceil((F.col("opens") + F.col("grace_seconds") * F.lit(_MICROS)) / F.lit(_MINUTE)) * F.lit(_MINUTE)
    rows = rows.withColumn("written", written).withColumn("detected", F.when(written, stale).otherwise(missing))
    rows = rows.where((F.col("detected") <= F.col("closes")) & (F.col("resumed").isNull() | (F.col("detected") < F.col("resumed"))))
    return rows.select(
        *key,
        F.timestamp_micros("since").alias("silent_from"),
        F.timestamp_micros(F.col("detected").cast("long")).alias("detected_at"),
        F.timestamp_micros("resumed").alias("resumed_at"),
        F.when(F.col("written"), "warning").otherwise("critical").alias("severity"),
    )
