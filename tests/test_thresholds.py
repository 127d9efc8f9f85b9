"""Each threshold rule checked with one input on each side of its boundary."""

import datetime as dt

from pyspark.sql import functions as F

from builders import UTC, at, leg, legs_df
from strikeline.functions.timecols import in_market_hours
from strikeline.operators import asof, feeds, monitor, vendor
from strikeline.operators.quality import quarantine, with_chain_validation

IST = dt.timezone(dt.timedelta(hours=5, minutes=30))


def test_market_hours_include_both_session_ends(spark):
    monday = dt.datetime(2026, 3, 2, tzinfo=IST)
    times = {
        "before_open": monday.replace(hour=8, minute=59, second=59, microsecond=999_999),
        "open": monday.replace(hour=9),
        "close": monday.replace(hour=15, minute=35),
        "after_close": monday.replace(hour=15, minute=35, microsecond=1),
        "saturday_open": (monday + dt.timedelta(days=5)).replace(hour=10),
        "holiday_open": (monday + dt.timedelta(days=1)).replace(hour=10),
    }
    df = spark.createDataFrame([(k, v.astimezone(UTC)) for k, v in times.items()], "name string, ts timestamp")
    got = {r["name"]: r["ok"] for r in df.select("name", in_market_hours("ts", ["2026-03-03"]).alias("ok")).collect()}
    assert got == {
        "before_open": False, "open": True, "close": True, "after_close": False,
        "saturday_open": False, "holiday_open": False,
    }


def test_sentiment_labels_at_the_threshold_and_half_even_rounding(spark):
    cases = [
        ("at_plus", [0.1]), ("above_plus", [0.10006]), ("at_minus", [-0.1]), ("below_minus", [-0.10006]),
        ("mean_skips_null", [0.3, None, -0.1]), ("no_scores", [None]), ("binary_tie", [0.14005]),
    ]
    df = spark.createDataFrame(
        [(k, [{"sentiment_score": s} for s in v]) for k, v in cases],
        "name string, entities array<struct<sentiment_score: double>>",
    )
    score, label = feeds.sentiment_columns(F.col("entities"))
    got = {r["name"]: (r["s"], r["l"]) for r in df.select("name", score.alias("s"), label.alias("l")).collect()}
    assert got["at_plus"] == (0.1, "neutral")
    assert got["above_plus"] == (0.1001, "positive")
    assert got["at_minus"] == (-0.1, "neutral")
    assert got["below_minus"] == (-0.1001, "negative")
    assert got["mean_skips_null"] == (0.1, "neutral")
    assert got["no_scores"] == (None, None)
    # 0.14005 is stored just above the tie, so it rounds up.
    assert got["binary_tie"] == (0.1401, "positive")


def test_futures_basis_keeps_a_quote_exactly_sixty_seconds_old(spark):
    snaps = spark.createDataFrame(
        [("IDX50", dt.date(2026, 3, 26), at(100), 24000.0, "F1"),
         ("IDX50", dt.date(2026, 4, 2), at(100.000001), 24000.0, "F1"),
         ("IDX50", dt.date(2026, 4, 9), at(100), 24000.0, "F2")],
        "underlying string, expiry date, fetched_at timestamp, spot double, future_id string",
    )
    quotes = spark.createDataFrame([("F1", at(40), 24100.0)], "security_id string, fetched_at timestamp, price double")
    got = {r["expiry"]: r["futures_basis"] for r in asof.with_futures_basis(snaps, quotes).collect()}
    assert got == {dt.date(2026, 3, 26): 100.0, dt.date(2026, 4, 2): None, dt.date(2026, 4, 9): None}


def test_quarantine_needs_more_than_a_fifth_rejected(spark):
    rows = [leg(24000.0 + 50 * i, "CE", 10, 1, poll_id=1) for i in range(4)]
    rows.append(leg(24250.0, "CE", -1, 1, poll_id=1))  # 1 of 5 rejected: exactly a fifth
    rows += [leg(24000.0 + 50 * i, "PE", 10, 1, poll_id=2) for i in range(3)]
    rows.append(leg(24200.0, "PE", -1, 1, poll_id=2))  # 1 of 4 rejected
    got = quarantine(with_chain_validation(legs_df(spark, rows))).collect()
    assert [(r["poll_id"], r["total"], r["rejected"]) for r in got] == [(2, 4, 1)]


def test_a_stream_exactly_three_intervals_old_is_not_stale(spark):
    base = dt.datetime(2026, 3, 2, 0, 0, tzinfo=UTC)
    writes = spark.createDataFrame(
        [("global_indices", base), ("elsewhere", base + dt.timedelta(minutes=16))],
        "stream string, written_at timestamp",
    )
    got = monitor.gap_detect(writes).filter(F.col("data_type") == "global_indices").collect()
    # Interval 300 s: the 00:15 check is exactly 900 s after the write, 00:16 is past it.
    assert [(r["check_time"].replace(tzinfo=UTC), r["gap_seconds"], r["severity"]) for r in got] == [
        (base + dt.timedelta(minutes=16), 960.0, "warning")
    ]


def test_outage_alert_needs_an_error_past_two_minutes(spark):
    t0 = dt.datetime(2026, 3, 2, 4, 0, tzinfo=UTC)
    events = [
        (1, "a", "close", t0), (2, "a", "error", t0 + dt.timedelta(seconds=120)),
        (3, "a", "connect", t0 + dt.timedelta(seconds=200)),
        (4, "b", "close", t0), (5, "b", "error", t0 + dt.timedelta(seconds=120, microseconds=1)),
        (6, "b", "connect", t0 + dt.timedelta(seconds=200)),
    ]
    df = spark.createDataFrame(events, "event_id long, source_account string, event string, fetched_at timestamp")
    got = {r["source_account"]: r["alert_at"] for r in vendor.outage_episodes(df).collect()}
    assert got["a"] is None
    assert got["b"].replace(tzinfo=UTC) == t0 + dt.timedelta(seconds=120, microseconds=1)


def test_nearest_expiry_counts_the_ist_date_and_skips_junk(spark):
    from strikeline.sources.payloads import nearest_expiry

    # 20:00 UTC on 1 March is already 2 March in IST.
    late = dt.datetime(2026, 3, 1, 20, 0, tzinfo=UTC)
    lists = spark.createDataFrame(
        [(1, "IDX50", late, ["2026-03-05", "junk", "2026-03-01", "2026-03-02", "2026-3-9", ""]),
         (2, "IDX50", late, ["not a date", "2026-02-27"]),
         (3, "IDX50", late, [])],
        "response_id long, underlying string, fetched_at timestamp, expiries array<string>",
    )
    got = {r["response_id"]: r["nearest_expiry"] for r in nearest_expiry(lists).collect()}
    assert got == {1: dt.date(2026, 3, 2), 2: None, 3: None}


def test_nearest_future_keeps_the_contract_on_its_expiry_day_and_rolls_after(spark):
    from strikeline.operators.instruments import nearest_future

    scan = spark.createDataFrame(
        [("NSE", "D", "IDX50", "FUTIDX", "F1", dt.date(2026, 3, 26)),
         ("NSE", "D", "IDX50", "FUTIDX", "F2", dt.date(2026, 4, 30)),
         ("NSE", "D", "IDX50", "OPTIDX", "O1", dt.date(2026, 3, 27)),
         ("BSE", "D", "IDX50", "FUTIDX", "B1", dt.date(2026, 3, 27))],
        "exch_id string, segment string, underlying_symbol string, instrument_type string, "
        "security_id string, expiry date",
    )
    dates = spark.createDataFrame(
        [("IDX50", dt.date(2026, 3, 26)), ("IDX50", dt.date(2026, 3, 27)), ("IDX50", dt.date(2026, 5, 1))],
        "underlying string, trade_date date",
    )
    got = {r["trade_date"]: r["future_id"] for r in nearest_future(dates, scan).collect()}
    assert got == {dt.date(2026, 3, 26): "F1", dt.date(2026, 3, 27): "F2", dt.date(2026, 5, 1): None}


def test_latest_state_keeps_a_tick_exactly_two_hours_before_the_close(spark):
    from strikeline.operators.ticks import latest_state

    close = dt.datetime(2026, 3, 2, 15, 35, tzinfo=IST).astimezone(UTC)
    day = dt.date(2026, 3, 2)
    two_hours = dt.timedelta(hours=2)
    ticks = spark.createDataFrame(
        [(day, "A", close - two_hours, 1, 10.0), (day, "B", close - two_hours - dt.timedelta(microseconds=1), 2, 11.0),
         (day, "C", close + dt.timedelta(seconds=1), 3, 12.0)],
        "trade_date date, security_id string, fetched_at timestamp, msg_id long, ltp double",
    ).withColumn("volume", F.lit(None).cast("long")).withColumn("oi", F.lit(None).cast("long"))
    got = {r["security_id"]: r["age_seconds"] for r in latest_state(ticks).collect()}
    # A tick after the close is not yet known at the close.
    assert got == {"A": 7200.0}


def test_published_times_may_have_long_fractions_and_plain_offsets(spark):
    from datetime import datetime

    from strikeline.operators.feeds import _parse_iso

    texts = ["2026-03-02T10:00:00.1234567Z", "2026-03-02T15:30:00+0530", "2026-03-02T15:30:00+05:30", "2026-03-02", "2026-03-02T10:00:00"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i").select(_parse_iso(F.col("t"))).collect()
    day = datetime(2026, 3, 2, 10)
    assert [r[0] for r in rows] == [day.replace(microsecond=123456), day, day, None, None]


def test_counts_written_with_a_point_are_read(spark):
    from strikeline.schemas import REST_RESPONSES
    from strikeline.sources import payloads

    body = '{"data":{"data":{"last_price":100.0,"oc":{"100.0":{"ce":{"last_price":1.5,"oi":5.0,"volume":7}}}}}}'
    known = {"response_id": 1, "endpoint": "optionchain", "request": '{"underlying":"X","expiry":"2026-03-26"}', "status_code": 200, "body": body}
    row = payloads.chain_flatten(spark.createDataFrame([tuple(known.get(n) for n in REST_RESPONSES.fieldNames())], REST_RESPONSES)).first()
    assert (row.oi, row.volume) == (5, 7)


def test_spacing_and_outages_carry_over_midnight(spark):
    def t(day, hour, minute=0, second=0):
        return dt.datetime(2026, 3, day, hour, minute, second)

    calls = spark.createDataFrame(
        [(1, t(2, 23, 59, 59), None, "option_chain", 0), (2, t(3, 0, 0, 0), None, "option_chain", 0), (3, t(6, 1), None, "option_chain", 0)],
        "request_id long, fetched_at timestamp, source_account string, endpoint_family string, latency_ms long",
    )
    gaps = vendor.call_spacing_audit(calls, {"option_chain": 3.0}).orderBy("request_id").collect()
    assert [(r.request_id, r.gap_seconds, r.too_close) for r in gaps] == [(2, 1.0, True), (3, 262800.0, False)]

    events = spark.createDataFrame(
        [(1, t(2, 10), "a", "connect"), (2, t(2, 23, 50), "a", "close"), (3, t(3, 0, 10), "a", "error"), (4, t(5, 9), "a", "connect"),
         (5, t(5, 10), "a", "error")],
        "event_id long, fetched_at timestamp, source_account string, event string",
    )
    out = vendor.outage_episodes(events).orderBy("started_at").collect()
    assert [(r.started_at, r.ended_at, r.events, r.alert_at) for r in out] == [
        (t(2, 23, 50), t(5, 9), 2, t(3, 0, 10)), (t(5, 10), None, 1, None),
    ]
