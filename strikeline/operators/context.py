"""What was known of the index, overseas markets and news at given instants.

All feeds and the instants asked about form one event table, cut into hours.
Within an hour a running aggregate follows the events; what earlier hours
left comes from a table with one row per hour. So every instant is answered
exactly, however old the latest event is, and no task holds more than an hour
of the busiest feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikeline import config, sinks
from strikeline.functions.timecols import ist_micros, micros_between

_MICROS = 1_000_000


def known_at(times: DataFrame, index_ticks: DataFrame, overseas: DataFrame, news: DataFrame,
             max_age_seconds: int = config.CONTEXT_INDEX_MAX_AGE_SECONDS) -> DataFrame:
    """Market context per distinct `fetched_at` of `times`.

    Returns index_ltp (the latest tick, if not older than `max_age_seconds`),
    global_changes (latest change per overseas symbol), news_count and
    news_sentiment of the IST day so far. Events at the very instant count.

    `overseas` has few distinct symbols, a watched list; each gets a running
    maximum of its own.
    """
    symbols = sorted(sinks.touched(overseas, "symbol"))
    parts = [
        times.select("fetched_at").distinct().withColumn("asked", F.lit(1)),
        index_ticks.filter(F.col("ltp").isNotNull()).select(
            "fetched_at", F.lit(0).alias("asked"), F.struct("fetched_at", "msg_id", "ltp").alias("tick")),
        overseas.select("fetched_at", F.lit(0).alias("asked"), "symbol", F.struct("fetched_at", "change_pct").alias("change")),
        news.select("fetched_at", F.lit(0).alias("asked"), F.lit(1).alias("article"), F.col("sentiment_score").alias("score")),
    ]
    events = parts[0]
    for part in parts[1:]:
        events = events.unionByName(part, allowMissingColumns=True)
    hour = F.floor(ist_micros("fetched_at") / F.lit(3600 * _MICROS)).cast("long")
    events = sinks.cut_lineage(events.withColumn("hour", hour))

    latest: dict[str, Column] = {"tick": F.max("tick")}
    latest |= {f"change_{i}": F.max(F.when(F.col("symbol") == s, F.col("change"))) for i, s in enumerate(symbols)}
    sums: dict[str, Column] = {"articles": F.sum("article"), "scored": F.count("score"), "total": F.sum("score")}

    hours = events.groupBy("hour").agg(*[c.alias(n) for n, c in (latest | sums).items()])
    earlier = Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    same_day = Window.partitionBy(F.floor(F.col("hour") / 24)).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carry = hours.select(
        "hour",
        *[F.max(n).over(earlier).alias(f"_{n}") for n in latest],
        *[F.sum(n).over(same_day).alias(f"_{n}") for n in sums],
    )
    so_far = Window.partitionBy("hour").orderBy("fetched_at", "asked").rowsBetween(Window.unboundedPreceding, 0)
    running = events.select("hour", "fetched_at", "asked", *[c.over(so_far).alias(n) for n, c in (latest | sums).items()])
    known = running.filter("asked = 1").join(carry, "hour")

    def last(name: str) -> Column:
        return F.coalesce(F.col(name), F.col(f"_{name}"))

    def both(name: str) -> Column:
        return F.coalesce(F.col(name), F.lit(0)) + F.coalesce(F.col(f"_{name}"), F.lit(0))

    fresh = micros_between(F.col("fetched_at"), last("tick")["fetched_at"]) <= F.lit(max_age_seconds * _MICROS)
    entries = F.array_compact(F.array(*[
        F.when(last(f"change_{i}").isNotNull(), F.struct(F.lit(s).alias("key"), last(f"change_{i}")["change_pct"].alias("value")))
        for i, s in enumerate(symbols)
    ])) if symbols else F.expr("cast(array() as array<struct<key: string, value: double>>)")
    return known.select(
        "fetched_at",
        F.when(fresh, last("tick")["ltp"]).alias("index_ltp"),
        F.map_from_entries(entries).alias("global_changes"),
        both("articles").cast("long").alias("news_count"),
        F.when(both("scored") > 0, both("total") / both("scored")).alias("news_sentiment"),
    )
