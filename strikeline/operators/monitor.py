"""Stream heartbeats, the watch list, minute gap checks and alert cooldown.

Writes are derived from the stored tables, one heartbeat event per stored
row. Gap checks look at the stretches between neighbouring writes of a stream,
one write per stream and minute, and list single checks only where it is stale.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strikeline import config, sinks
from strikeline.functions.shipping import ship_by_value

_MICROS = 1_000_000
_MINUTE = 60 * _MICROS

ship_by_value(__name__)


def watch_list(spark: SparkSession, news_enabled: bool = True) -> DataFrame:
    """The monitored streams with interval, grace, and whether each is enabled."""
    rows = []
    for name, interval, grace, optional in config.WATCH_LIST:
        enabled = not (optional and not news_enabled)
        reason = None if enabled else config.NEWS_DISABLED_REASON
        rows.append((name, interval, grace, enabled, reason))
    return spark.createDataFrame(
        rows, "stream string, interval_seconds int, grace_seconds int, enabled boolean, disabled_reason string"
    )


def watched_streams(news_enabled: bool) -> Column:
    """The enabled watch list as a literal array, for exploding into a check grid."""
    items = [
        F.struct(F.lit(n).alias("stream"), F.lit(i).alias("interval_seconds"), F.lit(g).alias("grace_seconds"))
        for n, i, g, optional in config.WATCH_LIST
        if news_enabled or not optional
    ]
    return F.array(*items)


def heartbeats(writes: DataFrame) -> DataFrame:
    """Latest write time and write count per stream name; `writes` is (stream, written_at)."""
    return writes.groupBy("stream").agg(
        F.max("written_at").alias("last_write"), F.count(F.lit(1)).cast("long").alias("writes")
    )


def watch_coverage(spark: SparkSession, beats: DataFrame, news_enabled: bool = True) -> DataFrame:
    w = watch_list(spark, news_enabled)
    seen = beats.select("stream").distinct().withColumn("ever_written", F.lit(True))
    out = w.join(seen, "stream", "left")
    return out.select(
        "stream", "interval_seconds", "grace_seconds", "enabled", "disabled_reason",
        F.coalesce(F.col("ever_written"), F.lit(False)).alias("ever_written"),
    )


def stale_stretches(
    writes: DataFrame, news_enabled: bool = True, stale_factor: int = config.GAP_STALE_FACTOR
) -> DataFrame:
    """Stretches of minute checks that find a watched stream stale or never written.

    Checks run at whole UTC minutes from the first to the last write of any
    stream. Between two neighbouring writes the stale checks are those from a
    fixed time after the first on, so a stretch is one row however long it is.
    Columns: stream, first and last stale check (minutes since the epoch),
    since (microseconds: the last write, or the first check if there is none),
    written and interval_seconds.
    """
    micros = F.unix_micros("written_at")
    # The check that first sees a write is the first whole minute at or after it.
    seen = (-F.floor(-micros / F.lit(_MINUTE))).cast("long")
    marks = sinks.cut_lineage(
        writes.withColumn("seen", seen).groupBy("stream", "seen").agg(F.min(micros).alias("low"), F.max(micros).alias("since"))
    )
    bounds = marks.agg(F.min("seen").alias("begin"), F.expr(f"max(since) div {_MINUTE}").alias("end")).where("begin <= end")
    watched = bounds.select("begin", "end", F.explode(watched_streams(news_enabled)).alias("w")).select("begin", "end", "w.*")
    own = marks.select("stream", "seen", "since").join(watched, "stream")
    following = F.coalesce(F.lead("seen").over(Window.partitionBy("stream").orderBy("seen")) - 1, F.col("end"))
    limit = F.col("interval_seconds") * F.lit(stale_factor * _MICROS)
    late = F.floor((F.col("since") + limit) / F.lit(_MINUTE)).cast("long") + 1
    stale = own.withColumns({"last": F.least(following, F.col("end")), "first": F.greatest(F.col("seen"), late), "written": F.lit(True)})
    started = marks.groupBy("stream").agg(F.min("seen").alias("seen"))
    never = watched.join(started, "stream", "left").withColumns({
        "last": F.least(F.coalesce(F.col("seen") - 1, F.col("end")), F.col("end")),
        "first": F.col("begin") + F.ceil(F.col("grace_seconds") / 60),
        "since": F.col("begin") * F.lit(_MINUTE),
        "written": F.lit(False),
    })
    columns = ["stream", "first", "last", "since", "written", "interval_seconds"]
    return stale.select(columns).union(never.select(columns)).where("first <= last")


def _gap_rows(stretches: DataFrame, minutes: int) -> DataFrame:
    """One row for every so many minutes of each stretch, from its first check on."""
    rows = stretches.withColumn("at", F.explode(F.expr(f"sequence(first, last, {minutes}L)")))
    rows = rows.withColumn("at", F.col("at") * F.lit(_MINUTE))
    check = F.timestamp_micros("at")
    parts = F.split(F.col("stream"), ":")
    expected = F.when(F.col("written"), F.timestamp_micros(F.col("since") + F.col("interval_seconds") * F.lit(_MICROS)))
    return rows.select(
        check.alias("check_time"),
        F.col("stream").alias("data_type"),
        F.when(F.col("written"), "warning").otherwise("critical").alias("severity"),
        ((F.col("at") - F.col("since")) / F.lit(float(_MICROS))).alias("gap_seconds"),
        F.coalesce(expected, check).alias("expected_fetch_time"),
        check.alias("actual_fetch_time"),
        F.get(parts, 1).alias("source_account"),
        F.get(parts, 2).alias("symbol"),
    )


def gap_detect(writes: DataFrame, news_enabled: bool = True,
               stale_factor: int = config.GAP_STALE_FACTOR) -> DataFrame:
    """Stale and never-written streams at every whole UTC minute of the monitored period."""
    return _gap_rows(stale_stretches(writes, news_enabled, stale_factor), 1)


def _first_alerts(pdf: pd.DataFrame, minutes: int) -> pd.DataFrame:
    """Move the beginning of each stretch to its first alert; stretches without one go."""
    pdf = pdf.sort_values("first", ignore_index=True)
    before = pdf["alerted"].dropna()
    begins, last = [], int(before.iloc[0]) if len(before) else None
    for first, end in zip(pdf["first"].tolist(), pdf["last"].tolist()):
        first = first if last is None else max(first, last + minutes)
        begins.append(first)
        if first <= end:
            last = end - (end - first) % minutes
    pdf["first"] = begins
    return pdf[pdf["first"] <= pdf["last"]]


def gap_alerts(
    writes: DataFrame,
    news_enabled: bool = True,
    cooldown_seconds: int = config.GAP_ALERT_COOLDOWN_SECONDS,
    start: Column | None = None,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """The rows of `gap_detect` that survive the cooldown, found without listing the others.

    Inside a stale stretch alerts come at fixed steps, so only where each
    stretch begins to alert depends on the one before: a fold over one row per stretch.

    Given `start`, a whole minute, only alerts from then on are found, as they
    follow on those in `earlier` (data_type, check_time). Of the writes before
    `start` it then takes no more than each stream's last one and the first of all.
    """
    minutes = -(-cooldown_seconds // 60)
    stretches = stale_stretches(writes, news_enabled)
    if start is not None:
        begin = F.floor(F.unix_micros(start) / F.lit(_MINUTE)).cast("long")
        stretches = stretches.withColumn("first", F.greatest("first", begin)).where("first <= last")
    if earlier is None:
        stretches = stretches.withColumn("alerted", F.lit(None).cast("long"))
    else:
        minute = F.floor(F.unix_micros(F.max("check_time")) / F.lit(_MINUTE)).cast("long")
        stretches = stretches.join(earlier.groupBy(F.col("data_type").alias("stream")).agg(minute.alias("alerted")), "stream", "left")
    begun = stretches.groupBy("stream").applyInPandas(lambda pdf: _first_alerts(pdf, minutes), stretches.schema)
    return _gap_rows(begun, minutes).select(*ALERT_COLUMNS)


GAP_SCHEMA = (
    "check_time timestamp, data_type string, severity string, gap_seconds double, "
    "expected_fetch_time timestamp, actual_fetch_time timestamp, source_account string, symbol string"
)


ALERT_COLUMNS = ("check_time", "data_type", "severity", "gap_seconds", "expected_fetch_time")


def _cooldown_fold(pdf: pd.DataFrame, order: list[str], cooldown_micros: int) -> pd.DataFrame:
    pdf = pdf.sort_values(order, kind="mergesort")
    times = pdf[order[0]].astype("int64").to_numpy() // 1000  # nanoseconds to microseconds
    keep = []
    last = None
    for t in times:
        ok = last is None or t - last >= cooldown_micros
        keep.append(ok)
        if ok:
            last = t
    return pdf[keep]


def once_per_cooldown(
    rows: DataFrame, key: list[str], time_col: str, cooldown_seconds: int, tiebreak: list[str] | None = None
) -> DataFrame:
    """Per key, emit the first row, then only rows at least `cooldown_seconds`
    after the last emitted one; suppressed rows never restart the period.

    Each decision depends on the previous emitted row, so the rule is a
    sequential fold. To keep a busy key's history out of one task, rows are
    cut into segments that cannot influence each other: a UTC day whose first
    row comes at least one cooldown after the previous non-empty day's last row
    always emits that first row, so the fold restarts there exactly. The cut
    points come from a per-(key, day) table of first and last times; only days
    that run into each other are folded together. Rows with equal times are
    ordered by `tiebreak`.
    """
    order = [time_col, *(tiebreak or [])]
    micros = cooldown_seconds * _MICROS
    cols = rows.columns
    day = F.floor(F.unix_micros(F.col(time_col)) / F.lit(86_400 * _MICROS)).cast("long")
    r = rows.withColumn("_day", day)
    days = r.groupBy(*key, "_day").agg(
        F.unix_micros(F.min(time_col)).alias("_first"), F.unix_micros(F.max(time_col)).alias("_last")
    )
    w = Window.partitionBy(*key).orderBy("_day")
    prev_last = F.lag("_last").over(w)
    starts = F.when(prev_last.isNull() | (F.col("_first") - prev_last >= F.lit(micros)), 1).otherwise(0)
    days = days.withColumn("_segment", F.sum(starts).over(w.rowsBetween(Window.unboundedPreceding, 0)))
    seg = r.join(days.select(*key, "_day", "_segment"), [*key, "_day"])
    schema = rows.select(*cols).schema
    return seg.groupBy(*key, "_segment").applyInPandas(
        lambda p: _cooldown_fold(p, order, micros)[cols], schema
    )


def alert_cooldown(gaps: DataFrame, cooldown_seconds: int = config.GAP_ALERT_COOLDOWN_SECONDS) -> DataFrame:
    """Emit a stream's first gap row, then only rows at least `cooldown_seconds` after the last emitted one."""
    return once_per_cooldown(gaps.select(*ALERT_COLUMNS), ["data_type"], "check_time", cooldown_seconds)
