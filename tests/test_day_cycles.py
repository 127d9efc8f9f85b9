"""Daily counts are kept: when a day lands, only it and the days it reaches are counted."""

import os

from pyspark.sql import functions as F

import compare
from strikeline import sinks
from strikeline.plans.day_cycles import INPUTS, day_cycles
from strikeline.plans.pipeline import Landed


def test_a_new_day_is_counted_alone(spark, data_root, scratch, monkeypatch):
    landed = Landed(spark, os.path.join(data_root, "sf0.001"))
    source = os.path.join(scratch, "landed")
    for name in ("instruments", *(name for name, _, _ in INPUTS)):
        landed.table(name).write.parquet(os.path.join(source, f"{name}.parquet"))
    kept = "kept"
    monkeypatch.setattr(sinks, "store_for", lambda *_: os.path.join(scratch, kept))

    def files(day):
        folder = os.path.join(scratch, kept, "day_cycles", f"day={day}")
        return sorted(f for f in os.listdir(folder) if f.endswith(".parquet"))

    before = {r.day: r for r in day_cycles(spark, source).collect()}
    old = {day: files(day) for day in before}
    later = F.make_dt_interval(days=F.lit(20))
    for name, _, _ in INPUTS:
        rows = landed.table(name)
        times = {c: F.col(c) + later for c in ("fetched_at", "landed_at") if c in rows.columns}
        rows.withColumns(times).write.mode("append").parquet(os.path.join(source, f"{name}.parquet"))

    after = day_cycles(spark, source)
    counted = {r.day: r for r in after.collect()}
    assert len(counted) >= 20 + len(before)
    assert all(counted[day] == row and files(day) == old[day] for day, row in before.items())
    assert counted[max(counted)].option_chain_rows == before[max(before)].option_chain_rows > 0
    again = compare.rows_of_spark(after)
    kept = "fresh"
    assert compare.diff(again, compare.rows_of_spark(day_cycles(spark, source))) is None
