"""Stored rows and poll cycles per IST day, kept from run to run.

Reports over a long history need a handful of counts for each day. They are
counted once and stored; a later run counts only the days for which rows have
landed since, or whose instruments have changed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline import sinks
from strikeline.functions.timecols import ist_date, ist_instant
from strikeline.operators import report
from strikeline.plans.pipeline import LOOKBACK_DAYS, METRIC_COLUMNS, Landed

#: The landed tables that the counts rest on, the columns that tell their rows apart,
#: and for how many days after its own a row can matter.
INPUTS = (
    ("chain_legs", ("poll_id", "pos", "landed_at"), LOOKBACK_DAYS),
    ("rest_responses", ("response_id", "landed_at"), LOOKBACK_DAYS),
    ("tick_messages", ("msg_id",), 0),
)


def input_marks(t: Landed) -> DataFrame:
    """A number (`mark`) per IST day that changes when rows land that the day's counts rest on."""
    parts = []
    for name, columns, reach in INPUTS:
        per_day = t.table(name).groupBy(ist_date("fetched_at").alias("of")).agg(
            F.count("*").alias("n"), F.bit_xor(F.xxhash64(*columns)).alias("x")
        )
        after = per_day.where("of is not null").withColumn("after", F.explode(F.sequence(F.lit(0), F.lit(reach))))
        parts.append(after.select(F.date_add("of", F.col("after")).alias("day"), F.xxhash64(F.lit(name), "after", "n", "x").alias("part")))
    marks = parts[0].union(parts[1]).union(parts[2]).groupBy("day").agg(F.bit_xor("part").alias("part"))
    master = t.table("instruments")
    known = master.agg(F.count("*"), F.bit_xor(F.xxhash64(*master.columns))).first()
    return marks.select("day", F.xxhash64("part", *(F.lit(x).cast("long") for x in known)).alias("mark"))


def day_cycles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The counts of `report.cycle_counts` for every day from the first to the last chain leg."""
    t = Landed(spark, source_dir)
    path = os.path.join(sinks.store_for(spark, source_dir), "day_cycles")
    spine = sinks.cut_lineage(report.day_spine(t.table("chain_legs")).join(input_marks(t), "day", "left").fillna(0, "mark"))
    due = spine
    if sinks.table_exists(spark, path):
        due = spine.join(sinks.read_stored(spark, path).select("day", "mark"), ["day", "mark"], "left_anti")
    days = sorted(sinks.touched(due, "day"))
    if days:
        part = Landed(spark, source_dir, share_clean=METRIC_COLUMNS, day=str(days[0]), last_day=str(days[-1]))
        wanted = F.col("fetched_at") >= ist_instant(F.lit(days[0]), 0)
        counts = report.cycle_counts(
            due.select("day"), part.clean.filter(wanted), part.metrics_long.filter(wanted), part.named_ticks
        )
        sinks.overwrite_partitions(counts.join(due, "day"), path, ["day"])
    elif not sinks.table_exists(spark, path):
        return report.cycle_counts(spine.select("day"), t.clean, t.metrics_long, t.named_ticks)
    stored = sinks.read_stored(spark, path).drop("mark")
    return stored.join(spine.select("day"), "day", "left_semi").select("day", *(c for c in stored.columns if c != "day"))
