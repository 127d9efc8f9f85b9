"""Rolling contract metrics and sequential rules on small inputs."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from builders import UTC, at, leg, legs_df
from strikeline.operators import chain, monitor, rolling, universe, vendor


def series(spark, values, field, gaps=None):
    rows = []
    t = 0.0
    for i, v in enumerate(values):
        t += (gaps[i] if gaps else 3.0) if i else 0.0
        kw = {field: v}
        rows.append(leg(24000.0, "CE", t=t, poll_id=i + 1, **({"oi": None, "volume": None} | kw)))
    clean = chain.clean_legs(legs_df(spark, rows))
    out = rolling.rolling_leg_metrics(clean).orderBy("fetched_at").collect()
    return out


def test_oi_change_examples(spark):
    assert [r["oi_change"] for r in series(spark, [100, 150], "oi")] == [None, 50]
    assert [r["oi_change"] for r in series(spark, [100, None, 150], "oi")] == [None, None, 50]
    assert [r["oi_change"] for r in series(spark, [100, 0, 30], "oi")] == [None, -100, 30]


def test_oi_change_forgets_after_six_hours(spark):
    got = series(spark, [100, 150, 170], "oi", gaps=[0, 21600, 21601])
    assert [r["oi_change"] for r in got] == [None, 50, None]


def test_volume_zscore_example(spark):
    got = [r["volume_zscore"] for r in series(spark, [10, 20, 15, 25, 12, 100], "volume")]
    assert got[:5] == [None] * 5
    assert got[5] == pytest.approx(15.304067, abs=1e-6)


def test_volume_zscore_zero_deviation_nulls_and_session_break(spark):
    got = [r["volume_zscore"] for r in series(spark, [5, 5, 5, 5, 5, 9], "volume")]
    assert got[5] is None
    vols = [10, 20, 15, 25, 12, 100]
    got = series(spark, vols, "volume", gaps=[0, 3, 3, 3, 21601, 3])
    assert all(r["volume_zscore"] is None for r in got)
    got = [r["volume_zscore"] for r in series(spark, [None, 0, 0, 0, 0, 3, 0], "volume")]
    assert got[5] is None  # history all zero: deviation 0


def test_partial_snapshot_upper_median(spark):
    rows = []
    counts = [1, 2, 3, 4, 5, 6, 2, 3]
    for i, n in enumerate(counts):
        rows += [leg(24000.0 + 50 * k, "CE", 1, t=i * 3.0, poll_id=i + 1) for k in range(n)]
    out = rolling.partial_snapshot(chain.clean_legs(legs_df(spark, rows))).orderBy("fetched_at").collect()
    assert [r["history_median"] for r in out] == [None] * 5 + [3, 4, 3]
    assert [r["partial"] for r in out] == [False] * 6 + [True, False]


def test_alert_cooldown_example(spark):
    t0 = dt.datetime(2026, 3, 2, 4, 0, tzinfo=UTC)
    rows = [(t0 + dt.timedelta(seconds=s), "x", "warning", 1.0, t0) for s in (0, 300, 600, 900, 1300)]
    rows += [(t0 + dt.timedelta(seconds=s), "y", "critical", 1.0, t0) for s in (0, 599, 600)]
    gaps = spark.createDataFrame(
        rows, "check_time timestamp, data_type string, severity string, gap_seconds double, expected_fetch_time timestamp"
    )
    got = sorted((r["data_type"], int((r["check_time"].replace(tzinfo=UTC) - t0).total_seconds()))
                 for r in monitor.alert_cooldown(gaps).collect())
    assert got == [("x", 0), ("x", 600), ("x", 1300), ("y", 0), ("y", 600)]


def test_hysteresis_recentres_only_beyond_one_strike(spark):
    strikes = [100.0, 110.0, 120.0, 130.0, 140.0]
    spots = [100.0, 110.0, 120.0, 130.0, 120.0, 140.0]
    rows = []
    for i, s in enumerate(spots):
        rows += [leg(k, "CE", 1, t=i * 3.0, spot=s, poll_id=i + 1, security_id=f"{int(k)}") for k in strikes]
    out = universe.universe_hysteresis(chain.clean_legs(legs_df(spark, rows))).orderBy("fetched_at").collect()
    assert [r["recentred"] for r in out] == [True, False, True, False, False, True]
    assert [r["anchor_strike"] for r in out] == [100.0, 100.0, 120.0, 120.0, 120.0, 140.0]


def test_outage_episodes(spark):
    t0 = dt.datetime(2026, 3, 2, 4, 0, tzinfo=UTC)
    ev = [("connect", 0), ("close", 10), ("error", 100), ("error", 130), ("error", 131), ("connect", 200),
          ("error", 300), ("close", 421)]
    rows = [(i, t0 + dt.timedelta(seconds=s), "acct1_ws", e, None) for i, (e, s) in enumerate(ev)]
    df = spark.createDataFrame(rows, "event_id long, fetched_at timestamp, source_account string, event string, detail string")
    out = sorted(vendor.outage_episodes(df).collect(), key=lambda r: r["started_at"])
    assert [(r["events"], r["duration_seconds"]) for r in out] == [(4, 190.0), (2, None)]
    assert out[0]["alert_at"].replace(tzinfo=UTC) == t0 + dt.timedelta(seconds=131)
    assert out[1]["alert_at"] is None


def test_rate_limit_phrases(spark):
    rows = [(1, False, "Too many requests"), (2, False, "HTTP 429 from upstream"), (3, False, "Invalid Request"),
            (4, True, "rate limit"), (5, False, None), (6, False, "temporarily BLOCKED")]
    df = spark.createDataFrame(rows, "request_id long, success boolean, remarks string")
    got = {r["request_id"]: r["rate_limit_signal"] for r in vendor.rate_limit_classify(df).collect()}
    assert got == {1: True, 2: True, 3: False, 4: False, 5: False, 6: True}


def test_atm_universe_clips_at_chain_ends(spark):
    rows = [leg(100.0 + 10 * k, side, 1, spot=100.0, security_id=f"{k}{side}") for k in range(30) for side in ("CE", "PE")]
    out = universe.atm_universe(chain.clean_legs(legs_df(spark, rows))).collect()
    assert len(out) == 22
    assert max(r["strike"] for r in out) == 200.0
    assert at(0)


def test_alert_cooldown_matches_a_greedy_walk_at_small_scale(spark, data_root):
    import os
    from collections import defaultdict

    from strikeline.plans import queries

    source = os.path.join(data_root, "sf0.01")
    candidates = defaultdict(list)
    for r in queries.gap_detect(spark, source).select("data_type", "check_time").collect():
        candidates[r["data_type"]].append(r["check_time"])
    want = set()
    for name, times in candidates.items():
        last = None
        for t in sorted(times):
            if last is None or (t - last).total_seconds() >= 600:
                want.add((name, t))
                last = t
    got = {(r["data_type"], r["check_time"])
           for r in queries.alert_cooldown(spark, source).select("data_type", "check_time").collect()}
    assert got == want


def test_cooldown_carries_across_midnight_and_restarts_after_a_quiet_day(spark):
    t0 = dt.datetime(2026, 3, 2, 23, 58, tzinfo=UTC)
    offsets = (0, 180, 630, 700, 86_400 * 2, 86_400 * 2 + 599, 86_400 * 2 + 600)
    rows = [(t0 + dt.timedelta(seconds=s), "k", float(i)) for i, s in enumerate(offsets)]
    df = spark.createDataFrame(rows, "at timestamp, key string, v double")
    got = sorted(r["v"] for r in monitor.once_per_cooldown(df, ["key"], "at", 600).collect())
    # 180 s after midnight's emit is suppressed although it falls on the next day.
    assert got == [0.0, 2.0, 4.0, 6.0]


def test_universe_diff_matches_set_differences_of_successive_universes(spark, data_root):
    import os
    from collections import defaultdict

    from strikeline.plans import queries
    from strikeline.plans.pipeline import Landed

    source = os.path.join(data_root, "sf0.01")
    clean = Landed(spark, source).clean
    recentred = defaultdict(list)
    for r in universe.universe_hysteresis(clean).filter("recentred").collect():
        recentred[(r["underlying"], r["expiry"], r["trade_date"])].append(r["fetched_at"])
    ids = defaultdict(set)
    for r in universe.atm_universe(clean).collect():
        ids[(r["underlying"], r["expiry"], r["fetched_at"])].add(r["security_id"])
    want = set()
    for (underlying, expiry, day), times in recentred.items():
        current = set()
        for t in sorted(times):
            new = ids[(underlying, expiry, t)]
            want |= {(underlying, expiry, day, t, i, "subscribe") for i in new - current}
            want |= {(underlying, expiry, day, t, i, "unsubscribe") for i in current - new}
            current = new
    got = [tuple(r) for r in queries.universe_diff(spark, source).collect()]
    assert want, "the tables should re-centre at least once"
    assert len(got) == len(set(got))
    assert set(got) == want


def test_gap_alerts_of_a_day_need_only_the_last_writes_and_alerts_before_it(spark):
    start = dt.datetime(2026, 3, 3, 18, 30)  # midnight in India
    news, legs = "news_sentiment", "option_chain_snapshots:acct1"
    old = [(news, start - dt.timedelta(minutes=m)) for m in (3000, 1500, 47)] + [(legs, start - dt.timedelta(seconds=s)) for s in (90_000, 185, 30)]
    new = [(news, start + dt.timedelta(minutes=m)) for m in (95, 96, 300)] + [(legs, start + dt.timedelta(minutes=7))]
    schema = "stream string, written_at timestamp"
    alerts = monitor.gap_alerts(spark.createDataFrame(old + new, schema))
    state = [(None, old[0][1]), old[2], old[5]]
    later = monitor.gap_alerts(spark.createDataFrame(state + new, schema), start=F.lit(start), earlier=alerts.filter(F.col("check_time") < F.lit(start)))
    want = sorted(map(tuple, alerts.filter(F.col("check_time") >= F.lit(start)).collect()))
    assert len(want) > 100 and sorted(map(tuple, later.collect())) == want
