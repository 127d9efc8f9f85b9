"""The live option universe: legs near at-the-money, its re-centring and id changes.

Per-snapshot selection is a window over the snapshot. Re-centring depends on
its own previous decision, which no window function can express, so it runs
as a grouped pandas fold over one chain's snapshots of one IST day; the
anchor resets every day, so each group is bounded by a day's polls.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strikeline import config
from strikeline.functions.shipping import ship_by_value
from strikeline.functions.timecols import ist_instant, micros_between
from strikeline.operators.chain import BY_POLL, SNAPSHOT, deal_out, with_snapshot_atm

DAY_CHAIN = ("underlying", "expiry", "trade_date")

ship_by_value(__name__)


def with_strike_numbers(clean: DataFrame) -> DataFrame:
    """Clean legs with atm_strike, the strike's number and the ATM strike's number."""
    legs = with_snapshot_atm(clean)
    w = Window.partitionBy(*BY_POLL)
    legs = legs.withColumn("strike_no", F.dense_rank().over(w.orderBy("strike")))
    return legs.withColumn(
        "atm_no", F.max(F.when(F.col("strike") == F.col("atm_strike"), F.col("strike_no"))).over(w)
    )


def atm_universe(clean: DataFrame, half_width: int = config.UNIVERSE_HALF_WIDTH) -> DataFrame:
    legs = with_strike_numbers(clean)
    keep = (
        F.col("security_id").isNotNull()
        & F.col("atm_no").isNotNull()
        & (F.abs(F.col("strike_no") - F.col("atm_no")) <= half_width)
    )
    return legs.filter(keep).select(*SNAPSHOT, "strike", "option_type", "security_id", "trade_date")


def _hysteresis_fold(pdf: pd.DataFrame, max_shift: int) -> pd.DataFrame:
    pdf = pdf.sort_values("fetched_at", kind="mergesort")
    anchor = None
    anchors, flags = [], []
    for atm, strikes in zip(pdf["atm_strike"], pdf["strikes"]):
        recentre = False
        if atm is not None and not pd.isna(atm):
            listed = list(strikes)
            if anchor is None or anchor not in listed:
                recentre = True
            else:
                recentre = abs(listed.index(atm) - listed.index(anchor)) > max_shift
            if recentre:
                anchor = atm
        anchors.append(anchor)
        flags.append(recentre)
    return pd.DataFrame(
        {
            "underlying": pdf["underlying"].values,
            "expiry": pdf["expiry"].values,
            "trade_date": pdf["trade_date"].values,
            "fetched_at": pdf["fetched_at"].values,
            "atm_strike": pdf["atm_strike"].values,
            "anchor_strike": pd.Series(anchors, dtype="float64").values,
            "recentred": flags,
        }
    )


def universe_hysteresis(clean: DataFrame, max_shift: int = config.UNIVERSE_RECENTRE_POSITIONS, tasks: int = 1) -> DataFrame:
    """Re-centre only when the anchor is unset or unlisted, or ATM moved more than `max_shift` strikes.

    `tasks` tasks share the chains and days.
    """
    legs = with_snapshot_atm(clean)
    snaps = legs.groupBy(*SNAPSHOT, "trade_date").agg(
        F.max("atm_strike").alias("atm_strike"),
        F.array_sort(F.collect_set("strike")).alias("strikes"),
    )
    schema = (
        "underlying string, expiry date, trade_date date, fetched_at timestamp, atm_strike double, "
        "anchor_strike double, recentred boolean"
    )
    return deal_out(snaps, tasks, *DAY_CHAIN).groupBy(*DAY_CHAIN).applyInPandas(lambda pdf: _hysteresis_fold(pdf, max_shift), schema)


def universe_diff(clean: DataFrame, half_width: int = config.UNIVERSE_HALF_WIDTH,
                  max_shift: int = config.UNIVERSE_RECENTRE_POSITIONS, tasks: int = 1) -> DataFrame:
    """Ids to subscribe and unsubscribe at each re-centring, the universe starting empty each day."""
    rec = universe_hysteresis(clean, max_shift, tasks).filter("recentred")
    w = Window.partitionBy(*DAY_CHAIN).orderBy("fetched_at")
    rec = rec.withColumn("k", F.row_number().over(w)).withColumn("next_at", F.lead("fetched_at").over(w))
    uni = atm_universe(clean, half_width).select(*SNAPSHOT, "security_id").distinct()
    sets = uni.join(rec.select(*SNAPSHOT, "trade_date", "k", "next_at"), list(SNAPSHOT))
    new = sets.select(*DAY_CHAIN, "k", "fetched_at", "security_id")
    old = sets.filter(F.col("next_at").isNotNull()).select(
        *DAY_CHAIN, (F.col("k") + 1).alias("k"), F.col("next_at").alias("fetched_at"), "security_id",
        F.lit(True).alias("_old"),
    )
    both = new.withColumn("_new", F.lit(True)).join(
        old, [*DAY_CHAIN, "k", "fetched_at", "security_id"], "full"
    )
    action = F.when(F.col("_old").isNull(), "subscribe").when(F.col("_new").isNull(), "unsubscribe")
    return both.select(
        "underlying", "expiry", "trade_date", "fetched_at", "security_id", action.alias("action")
    ).filter(F.col("action").isNotNull())


def tick_coverage(changes: DataFrame, ticks: DataFrame) -> DataFrame:
    """Ticks and the longest silence of every subscribed option while it was subscribed.

    `changes` are the rows of `universe_diff`. A subscription lasts until the
    id leaves the universe or the session closes. It lies within one trade
    date, so ticks meet it by security and date.
    """
    close = ist_instant("trade_date", config.SESSION_CLOSE_SECONDS)
    # Entering and leaving alternate, so the next change of an id ends its subscription.
    leaves = F.lead("fetched_at").over(Window.partitionBy(*DAY_CHAIN, "security_id").orderBy("fetched_at"))
    spans = changes.withColumn("until_at", F.least(leaves, close)).filter((F.col("action") == "subscribe") & (F.col("fetched_at") < close))
    key = ["underlying", "expiry", "security_id", "subscribed_at", "until_at"]
    spans = spans.withColumnRenamed("fetched_at", "subscribed_at").select(*key, "trade_date")
    t = ticks.select(F.col("security_id").alias("_id"), F.col("trade_date").alias("_date"), F.col("fetched_at").alias("_at"))
    during = (
        (spans["security_id"] == t["_id"]) & (spans["trade_date"] == t["_date"])
        & (t["_at"] >= spans["subscribed_at"]) & (t["_at"] < spans["until_at"])
    )
    before = F.lag("_at", 1).over(Window.partitionBy(*key).orderBy("_at"))
    heard = spans.join(t, during, "left").withColumn("_quiet", micros_between(F.col("_at"), F.coalesce(before, F.col("subscribed_at"))))
    total = heard.groupBy(*key).agg(F.count("_at").alias("ticks"), F.max("_quiet").alias("_quiet"), F.max("_at").alias("_last"))
    tail = micros_between(F.col("until_at"), F.coalesce("_last", "subscribed_at"))
    return total.select(*key, "ticks", (F.greatest("_quiet", tail) / F.lit(1_000_000.0)).alias("longest_silence_seconds"))
