"""Silent feeds: stretches against a direct minute-by-minute check, alerts by the clock, and runs that last."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from builders import at, leg, legs_df
from strikeline import config, sinks
from strikeline.plans.pipeline import Landed
from strikeline.schemas import TABLES
from strikeline.sources.tables import exchange_holidays
from strikeline.streaming import ticks as stream_ticks
from strikeline.streaming.silence import feed_silence

IST = dt.timedelta(hours=5, minutes=30)


@pytest.fixture()
def isolated_store(spark, scratch):
    spark.conf.set(sinks.STORE_CONF, os.path.join(scratch, "store"))
    yield scratch
    spark.conf.unset(sinks.STORE_CONF)


def checked_by_hand(writes, closed):
    """Walks through all whole minutes of all sessions."""
    by_stream = {}
    for stream, moment in writes:
        by_stream.setdefault(stream, []).append(moment + IST)
    dates = sorted(t.date() for times in by_stream.values() for t in times)
    day = dates[0]
    while day <= dates[-1]:
        opens = dt.datetime.combine(day, dt.time(9))
        for stream, interval, grace, _ in config.WATCH_LIST if day.weekday() < 5 and day not in closed else ():
            times, seen = sorted(by_stream.get(stream, [])), set()
            for minute in range(396):
                check = opens + dt.timedelta(minutes=minute)
                before = [t for t in times if t <= check]
                since = max(opens, before[-1]) if before else opens
                age = (check - since).total_seconds()
                if since not in seen and (age > 3 * interval if before else age >= grace):
                    seen.add(since)
                    resumed = next((t for t in times if check < t <= opens + dt.timedelta(minutes=395)), None)
                    yield stream, day, since - IST, check - IST, resumed and resumed - IST, "warning" if before else "critical"
        day += dt.timedelta(days=1)


def test_silent_stretches_match_a_check_of_every_minute(spark, data_root, isolated_store):
    source = os.path.join(data_root, "sf0.001")
    reduced = Landed(spark, source).writes.distinct().collect()
    closed = {r.day for r in exchange_holidays(spark, source).collect()}
    got = sorted(map(tuple, feed_silence(spark, source).collect()), key=repr)
    assert got and got == sorted(checked_by_hand([tuple(r) for r in reduced], closed), key=repr)


def land(spark, folder, name, df, part):
    path = os.path.join(folder, "written", f"{name}-{part}")
    df.coalesce(1).write.parquet(path)
    (found,) = [f for f in os.listdir(path) if f.endswith(".parquet")]
    os.makedirs(os.path.join(folder, "landed"), exist_ok=True)
    os.rename(os.path.join(path, found), os.path.join(folder, "landed", f"{name}-{part}.parquet"))


def test_alerts_come_while_all_feeds_are_silent(spark, isolated_store):
    """Nothing is written after 09:31 IST; the clock goes on to 10:00, and at 10:05 a poll arrives."""
    folder = isolated_store
    for name in ("instruments", "chain_legs", "holidays"):
        spark.createDataFrame([], TABLES[name]).write.parquet(os.path.join(folder, f"{name}.parquet"))

    def watch():
        times = lambda spark: spark.readStream.schema("clock timestamp").option("pathGlobFilter", "clock*").parquet(os.path.join(folder, "landed"))
        rows = feed_silence(spark, folder, stream_dir=os.path.join(folder, "landed"), clock=times).where("stream = 'derived_analytics'").collect()
        logged = spark.read.parquet(os.path.join(sinks.store_for(spark, folder), "app_log"))
        alerts = logged.where("component = 'feed_silence' and ref like 'derived_analytics|%'").orderBy("fetched_at").collect()
        return sorted(rows, key=lambda r: r.silent_from), [r.fetched_at for r in alerts]

    naive = lambda seconds: at(seconds).replace(tzinfo=None)
    land(spark, folder, "chain_legs", legs_df(spark, [leg(100.0, "CE", t=t, poll_id=t) for t in range(0, 61, 3)]), 1)
    land(spark, folder, "clock", spark.createDataFrame([(at(1800),)], "clock timestamp"), 1)
    rows, alerts = watch()
    assert [tuple(r)[2:] for r in rows] == [(naive(-1800), naive(-1740), naive(0), "critical"), (naive(60), naive(120), None, "warning")]
    assert alerts == [naive(s) for s in (-1740, -1140, -540, 120, 720, 1320)]

    land(spark, folder, "chain_legs", legs_df(spark, [leg(100.0, "CE", t=2100, poll_id=9999)]), 2)
    land(spark, folder, "clock", spark.createDataFrame([(at(2101),)], "clock timestamp"), 2)
    rows, alerts = watch()
    assert rows[1].resumed_at == naive(2100) and alerts == [naive(s) for s in (-1740, -1140, -540, 120, 720, 1320, 1920)]
    assert watch() == (rows, alerts)


def test_tick_ingest_goes_on_while_messages_land(spark, data_root, isolated_store):
    source, folder = os.path.join(data_root, "sf0.001"), isolated_store
    messages = Landed(spark, source).table("tick_messages")
    early = F.pmod("msg_id", F.lit(2)) == 0
    land(spark, folder, "tick_messages", messages.where(early), 1)
    stored = os.path.join(sinks.store_for(spark, source), "stream_ticks")
    asked = []

    def stop():
        asked.append(sinks.table_exists(spark, stored))
        if asked[-1] and asked.count(True) == 1:
            land(spark, folder, "tick_messages", messages.where(~early), 2)
        return asked.count(True) > 1 and spark.read.parquet(stored).where("msg_id % 2 = 1").count() > 0

    got = stream_ticks.stream_tick_ingest(spark, source, stream_dir=os.path.join(folder, "landed"), stop=stop, every_seconds=1)
    again = stream_ticks.stream_tick_ingest(spark, source, stream_dir=os.path.join(folder, "landed"))
    assert got.count() == again.count() == Landed(spark, source).clean_ticks.count()
