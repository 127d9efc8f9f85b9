"""Queries that bring several feeds together, against direct walks over the rows they are made of."""

import os
from datetime import date, datetime, timedelta

import pytest

import compare
from builders import leg, legs_df
from strikeline.operators import chain, instruments
from strikeline.plans import jobs, queries
from strikeline.plans.pipeline import Landed
from strikeline.operators import feeds

IST = timedelta(hours=5, minutes=30)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_market_context_is_what_was_known_at_each_snapshot(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    if not os.path.isdir(source):
        pytest.skip(f"{folder} tables not present")
    t = Landed(spark, source)
    ticks = [r for r in queries.tick_dedup(spark, source).filter("security_id = '26001' and ltp is not null").collect()]
    overseas = feeds.global_indices(t.global_changes, t.table("global_quotes")).filter("symbol is not null").collect()
    news = t.news_stored.collect()
    pain = {(r.underlying, r.expiry, r.fetched_at): r.max_pain for r in queries.max_pain(spark, source).collect()}
    want = []
    for p in queries.market_packet(spark, source).collect():
        at = p.fetched_at
        past = [r for r in ticks if at - timedelta(hours=2) <= r.fetched_at <= at]
        index = max(past, key=lambda r: (r.fetched_at, r.msg_id)).ltp if past else None
        changes = {r.symbol: r.change_pct for r in sorted(overseas, key=lambda r: r.fetched_at) if r.fetched_at <= at}
        today = [r for r in news if r.fetched_at <= at and (r.fetched_at + IST).date() == (at + IST).date()]
        scores = [r.sentiment_score for r in today if r.sentiment_score is not None]
        want.append(compare.norm_row((
            p.underlying, p.expiry, at, p.underlying_ltp, p.pcr_oi, pain[p.underlying, p.expiry, at], p.futures_basis, index,
            changes, len(today), sum(scores) / len(scores) if scores else None,
        )))
    assert want
    assert compare.diff(compare.rows_of_spark(queries.market_context(spark, source)), want) is None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_tick_coverage_follows_each_subscription(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    if not os.path.isdir(source):
        pytest.skip(f"{folder} tables not present")
    heard = {}
    for r in queries.tick_dedup(spark, source).select("security_id", "fetched_at").collect():
        heard.setdefault(r.security_id, []).append(r.fetched_at)
    changes = queries.universe_diff(spark, source).collect()
    ends = {}
    for r in changes:
        if r.action == "unsubscribe":
            ends.setdefault((r.underlying, r.expiry, r.trade_date, r.security_id), []).append(r.fetched_at)
    want = []
    for r in changes:
        close = datetime(r.trade_date.year, r.trade_date.month, r.trade_date.day, 15, 35) - IST
        if r.action != "subscribe" or r.fetched_at >= close:
            continue
        left = [e for e in ends.get((r.underlying, r.expiry, r.trade_date, r.security_id), []) if e > r.fetched_at]
        until = min([*left, close])
        ticks = sorted(x for x in heard.get(r.security_id, []) if r.fetched_at <= x < until)
        marks = [r.fetched_at, *ticks, until]
        silence = max((b - a).total_seconds() for a, b in zip(marks, marks[1:]))
        want.append(compare.norm_row((r.underlying, r.expiry, r.security_id, r.fetched_at, until, len(ticks), silence)))
    assert compare.diff(compare.rows_of_spark(queries.universe_tick_coverage(spark, source)), want) is None


def test_futures_roll_after_expiry_and_skip_later_contracts(spark):
    scan = spark.createDataFrame(
        [("NSE", "D", "X", "FUTSTK", "1", date(2026, 3, 3)), ("NSE", "D", "X", "FUTSTK", "2", date(2026, 3, 31))],
        "exch_id string, segment string, underlying_symbol string, instrument_type string, security_id string, expiry date",
    )
    quotes = spark.createDataFrame(
        [("1", datetime(2026, 3, 2, 5), 10.0), ("2", datetime(2026, 3, 2, 5), 11.0), ("1", datetime(2026, 3, 3, 5), 12.0),
         ("2", datetime(2026, 3, 4, 5), 13.0), ("2", datetime(2026, 3, 4, 5), 14.0), ("2", datetime(2026, 3, 4, 6), 15.0)],
        "security_id string, fetched_at timestamp, price double",
    )
    rows = instruments.continuous_future(quotes, scan).orderBy("fetched_at").collect()
    assert [(r.future_id, r.price, r.rolled) for r in rows] == [("1", 10.0, False), ("1", 12.0, False), ("2", 14.0, True), ("2", 15.0, False)]


def test_open_interest_changes_against_the_latest_day_that_has_one(spark):
    day = 86400
    legs = legs_df(spark, [
        leg(100.0, "CE", 50, 1, t=0, ltp=0.0), leg(100.0, "CE", 60, 2, t=60, ltp=4.0), leg(100.0, "CE", None, 0, t=day, ltp=None),
        leg(100.0, "CE", 45, None, t=2 * day, ltp=3.0, iv=0.0),
    ])
    rows = chain.option_day_summary(chain.clean_legs(legs)).orderBy("trade_date").collect()
    assert [(r.open, r.close, r.volume, r.close_oi, r.oi_change, r.close_iv) for r in rows] == [
        (4.0, 4.0, 2, 60, None, 12.0), (None, None, 0, None, None, 12.0), (3.0, 3.0, None, 45, -15, None),
    ]


def test_the_current_future_quote_is_replaced(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    for _ in range(2):
        rows = jobs.continuous_future(spark, source).collect()
        current = spark.read.parquet(jobs._path(spark, source, "futures_current")).collect()
        assert {r.underlying: r.fetched_at for r in current} == {
            u: max(r.fetched_at for r in rows if r.underlying == u) for u in {r.underlying for r in rows}
        }


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_a_days_report_equals_that_day_in_the_full_results(spark, data_root, folder):
    source = os.path.join(data_root, folder)
    if not os.path.isdir(source):
        pytest.skip(f"{folder} tables not present")
    day = "2026-03-02"
    got = {(r.section, r.account, r.item): r.value for r in jobs.day_report(spark, source, day).collect()}

    def full(query):
        return [r for r in query(spark, source).collect() if str(r.day) == day]

    want = {}
    for r in full(queries.completeness):
        want |= {("actual", None, r.stream): r.actual, ("expected", None, r.stream): r.expected}
    for r in full(queries.cycle_counts):
        want |= {("rows", None, c): r[c] for c in ("option_chain_rows", "derived_rows", "derived_cycles")}
    want |= {("rows", None, r.feed): r.rows for r in full(queries.feed_counts)}
    want |= {("ticks", r.source_account, r.symbol): r.ticks for r in full(queries.tick_counts)}
    for r in full(queries.api_counts):
        want |= {("requests", r.source_account, r.endpoint_family): r.requests, ("rate_limited", r.source_account, r.endpoint_family): r.rate_limited}
    for r in full(queries.api_latency):
        want |= {("latency_ms", None, "mean"): r.mean_latency_ms, ("latency_ms", None, "max"): r.max_latency_ms}
    rejects = full(queries.reject_counts)
    want |= {("rejects", None, r.component): r.rows for r in rejects if r.component is not None}
    want["totals", None, "reject_rows"] = max([r.rows for r in rejects if r.component is None], default=0)
    want["totals", None, "skipped_news"] = sum(r.skipped for r in full(queries.duplicate_news_count))
    want |= {("longest_gap", None, r.data_type): r.longest_gap_seconds for r in full(queries.longest_gaps)}
    for r in full(queries.daily_verdict):
        want |= {("verdict", None, r.verdict): 1} | {("reasons", None, x): i + 1 for i, x in enumerate(r.reasons)}
    assert got == {k: pytest.approx(v) for k, v in want.items() if v is not None}


def test_a_day_without_data_is_graded_and_leaves_other_reports_alone(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    jobs.day_report(spark, source)
    got = {(r.section, r.item): r.value for r in jobs.day_report(spark, source, "2025-01-06").collect()}
    assert got["actual", "option_chain"] == got["totals", "reject_rows"] == got["totals", "skipped_news"] == 0
    assert got["verdict", "WARN"] == 1
    assert spark.read.json(jobs._path(spark, source, "day_report")).select("day").distinct().count() == 2


def test_every_alert_is_on_the_timeline_and_logged_once(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    for _ in range(2):
        rows = jobs.alert_timeline(spark, source).collect()
        logged = spark.read.parquet(jobs._path(spark, source, "app_log")).filter("component like 'alert:%'")
        assert logged.count() == len({(r.kind, r.subject, r.alert_at) for r in rows})
    kinds = {}
    for r in rows:
        kinds[r.kind] = kinds.get(r.kind, 0) + 1
    want = {
        "gap": queries.alert_cooldown(spark, source).count(),
        "feed_down": queries.outage_episodes(spark, source).filter("alert_at is not null").count(),
        "partial_snapshot": queries.partial_snapshot(spark, source).filter("partial").count(),
        "rejects": queries.reject_summary(spark, source).count(),
        "rate_limit": queries.incident_tiers(spark, source).count(),
    }
    assert {k: v for k, v in kinds.items() if k != "call_failed"} == {k: v for k, v in want.items() if v}
