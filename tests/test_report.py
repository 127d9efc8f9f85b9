"""Soak grading over a hand-built fortnight of daily counts, rate limits and outages."""

import datetime as dt

from strikeline.operators import report

IST = dt.timezone(dt.timedelta(hours=5, minutes=30))
UTC = dt.timezone.utc


def ist(day, h, m, s=0):
    return dt.datetime(2026, 3, day, h, m, s, tzinfo=IST).astimezone(UTC)


def test_soak_runs_number_trading_days_and_grade_each_against_its_mode(spark):
    days = [dt.date(2026, 3, d) for d in range(2, 12)]  # Monday 2 March to Wednesday 11 March
    full = {"option_chain_cycles": 7181, "quote_cycles": 3385, "ws_index_rows": 4740}
    rows = []
    for d in days:
        c = dict(full)
        if d.day == 4:
            c["quote_cycles"] = 3283  # 97% of the production expectation
        rows.append((d, 0, c["option_chain_cycles"], 0, 0, c["quote_cycles"], c["ws_index_rows"]))
    cycles = spark.createDataFrame(
        rows,
        "day date, option_chain_rows long, option_chain_cycles long, derived_rows long, derived_cycles long, "
        "quote_cycles long, ws_index_rows long",
    )
    api = spark.createDataFrame(
        [(dt.date(2026, 3, 2), "acct1", "data", 10, 1), (dt.date(2026, 3, 3), "acct1", "data", 10, 2)],
        "day date, source_account string, endpoint_family string, requests long, rate_limited long",
    )
    outages = spark.createDataFrame(
        [("ws", ist(5, 10, 0), ist(5, 10, 2)),      # exactly two minutes
         ("ws", ist(6, 15, 34), ist(9, 9, 1)),      # across the weekend: a minute each side
         ("ws", ist(10, 15, 34, 30), None)],        # never reconnects: to that day's close
        "source_account string, started_at timestamp, ended_at timestamp",
    )
    got = {r["day"]: r for r in report.soak_summary(cycles, api, outages).collect()}
    assert sorted(got) == [d for d in days if d.weekday() < 5]
    summary = {d.day: (r["run"], r["day_in_run"], r["mode"], r["reasons"], r["downtime_seconds"], r["run_ready"])
               for d, r in got.items()}
    assert summary == {
        2: (1, 1, "safe", [], 0.0, False),
        3: (1, 2, "normal", ["rate_limited"], 0.0, False),
        4: (1, 3, "production", ["quote_cycles_below_target"], 0.0, False),
        5: (1, 4, "production", ["feed_downtime_over_target"], 120.0, False),
        6: (1, 5, "production", [], 60.0, False),
        9: (1, 6, "production", [], 60.0, False),
        10: (1, 7, "production", [], 30.0, False),
        11: (2, 1, "safe", [], 0.0, False),
    }
    assert got[dt.date(2026, 3, 2)]["run_days"] == 7 and got[dt.date(2026, 3, 11)]["run_days"] == 1
    assert got[dt.date(2026, 3, 4)]["quote_complete"] < 0.98 <= got[dt.date(2026, 3, 2)]["quote_complete"]


def test_a_clean_run_of_seven_days_is_ready(spark):
    days = [dt.date(2026, 3, d) for d in (2, 3, 4, 5, 6, 9, 10)]
    cycles = spark.createDataFrame(
        [(d, 0, 7181, 0, 0, 3385, 4740) for d in days],
        "day date, option_chain_rows long, option_chain_cycles long, derived_rows long, derived_cycles long, "
        "quote_cycles long, ws_index_rows long",
    )
    api = spark.createDataFrame(
        [], "day date, source_account string, endpoint_family string, requests long, rate_limited long"
    )
    outages = spark.createDataFrame(
        [("ws", ist(3, 11, 0), ist(3, 11, 1, 59))], "source_account string, started_at timestamp, ended_at timestamp"
    )
    out = report.soak_summary(cycles, api, outages).collect()
    assert len(out) == 7 and all(r["run_ready"] and r["day_ok"] for r in out)
