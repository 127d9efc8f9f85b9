"""Snapshot analytics on small hand-built chains, including odd rows."""

import pytest

from builders import UTC, at, leg, legs_df, six_leg_chain
from strikeline.operators import chain


def metrics_of(spark, rows):
    clean = chain.clean_legs(legs_df(spark, rows))
    return {r["fetched_at"].replace(tzinfo=UTC): r.asDict() for r in chain.snapshot_metrics(clean).collect()}


def one(spark, rows):
    m = metrics_of(spark, rows)
    assert len(m) == 1
    return next(iter(m.values()))


def test_put_call_ratio_and_totals(spark):
    m = one(spark, six_leg_chain())
    assert m["pcr_oi"] == pytest.approx(600 / 1700)
    assert m["pcr_volume"] == pytest.approx(50 / 165)
    assert (m["total_call_oi"], m["total_put_oi"], m["total_call_volume"], m["total_put_volume"]) == (1700, 600, 165, 50)


def test_ratio_is_null_without_call_totals_and_null_counts_as_zero(spark):
    rows = [leg(24000.0, "CE", None, 0), leg(24000.0, "PE", 10, 5), leg(24050.0, "CE", 0, None)]
    m = one(spark, rows)
    assert m["pcr_oi"] is None and m["pcr_volume"] is None
    assert m["total_call_oi"] == 0 and m["total_put_volume"] == 5


def test_max_pain_example_and_ties(spark):
    assert one(spark, six_leg_chain())["max_pain"] == 24000.0
    # All oi null or zero: every payout is zero, the lowest strike wins.
    rows = [leg(24100.0, "CE", None), leg(24000.0, "PE", 0), leg(24050.0, "CE", 0)]
    assert one(spark, rows)["max_pain"] == 24000.0
    # Symmetric chain: 100 and 300 tie, the lower one wins.
    rows = [leg(100.0, "PE", 10), leg(200.0, "CE", 0), leg(300.0, "CE", 10)]
    assert one(spark, rows)["max_pain"] == 100.0


def test_max_pain_matches_brute_force_on_random_chains(spark):
    import random

    rnd = random.Random(7)
    rows, expected = [], {}
    for snap in range(40):
        strikes = sorted(rnd.sample(range(100, 140), rnd.randint(1, 12)))
        legs = []
        for k in strikes:
            for side in ("CE", "PE"):
                if rnd.random() < 0.8:
                    oi = rnd.choice([None, 0, rnd.randint(0, 5) * 100])
                    legs.append((float(k) * 2.5, side, oi))
        if not legs:
            continue
        ks = sorted({k for k, _, _ in legs})
        c = {k: sum((o or 0) for kk, s, o in legs if kk == k and s == "CE") for k in ks}
        p = {k: sum((o or 0) for kk, s, o in legs if kk == k and s == "PE") for k in ks}
        pay = {K: sum(max(K - s, 0) * c[s] + max(s - K, 0) * p[s] for s in ks) for K in ks}
        expected[at(snap)] = min(ks, key=lambda K: (pay[K], K))
        rows += [leg(k, side, oi, t=snap) for k, side, oi in legs]
    got = metrics_of(spark, rows)
    assert {t: m["max_pain"] for t, m in got.items()} == expected


def test_atm_examples_ties_and_missing_spot(spark):
    base = [leg(k, "CE", 1) for k in (24000.0, 24050.0, 24100.0)]
    assert one(spark, [dict(r, underlying_ltp=24025.0) for r in base])["atm_strike"] == 24000.0
    assert one(spark, [dict(r, underlying_ltp=24030.0) for r in base])["atm_strike"] == 24050.0
    m = one(spark, [dict(r, underlying_ltp=0.0) for r in base])
    assert m["atm_strike"] is None and m["spot"] == 0.0
    assert one(spark, [dict(r, underlying_ltp=None) for r in base])["atm_strike"] is None
    # Legs disagreeing on spot: the largest non-null value is used.
    rows = [dict(base[0], underlying_ltp=24000.0), dict(base[1], underlying_ltp=None), dict(base[2], underlying_ltp=24090.0)]
    assert one(spark, rows)["atm_strike"] == 24100.0


def test_iv_skew_example_and_no_search_further_out(spark):
    rows = [
        leg(24000.0, "PE", 1, iv=14.5, spot=24030.0),
        leg(24050.0, "CE", 1, iv=13.5, spot=24030.0),
        leg(24050.0, "PE", 1, iv=15.5, spot=24030.0),
    ]
    m = one(spark, rows)
    assert m["otm_call_skew"] == pytest.approx(-1.0) and m["otm_put_skew"] == pytest.approx(0.0)
    # Zero iv at the nearest call strike gives null even if a farther strike has one.
    rows += [leg(24100.0, "CE", 1, iv=20.0, spot=24030.0)]
    rows[1] = dict(rows[1], iv=0.0)
    m = one(spark, rows)
    assert m["otm_call_skew"] is None
    assert m["otm_put_skew"] == pytest.approx(14.5 - 15.5)


def test_peak_strikes_skip_nulls_and_take_lowest_on_ties(spark):
    m = one(spark, six_leg_chain())
    assert m["highest_call_oi_strike"] == 24100.0
    assert m["highest_put_volume_strike"] == 24050.0
    rows = [leg(24000.0, "CE", 5), leg(24050.0, "CE", 5), leg(24100.0, "CE", None), leg(24000.0, "PE", None)]
    m = one(spark, rows)
    assert m["highest_call_oi_strike"] == 24000.0
    assert m["highest_put_oi_strike"] is None


def test_moneyness_example(spark):
    clean = chain.clean_legs(legs_df(spark, six_leg_chain(spot=24050.0)))
    got = {(r["strike"], r["option_type"]): r["moneyness"] for r in chain.moneyness(clean).collect()}
    assert got == {
        (24000.0, "CE"): "ITM", (24000.0, "PE"): "OTM",
        (24050.0, "CE"): "ATM", (24050.0, "PE"): "ATM",
        (24100.0, "CE"): "OTM", (24100.0, "PE"): "ITM",
    }


def test_dedup_keeps_first_arrival_and_rejects_odd_rows(spark):
    good = leg(24000.0, "CE", 100, poll_id=2, landed=at(5))
    later_copy = leg(24000.0, "CE", 999, poll_id=3, landed=at(9), account="acct2")
    odd = [
        leg(24000.0, "ce", 1), leg(24000.0, "PE ", 1), leg(24000.0, "CE\n", 1), leg(24000.0, None, 1),
        leg(0.0, "CE", 1), leg(-5.0, "CE", 1), leg(float("nan"), "PE", 1), leg(24000.0, "PE", -1),
        leg(24000.0, "PE", 1, iv=float("nan")), leg(24000.0, "PE", 1, ltp=-1.0),
    ]
    clean = chain.clean_legs(legs_df(spark, [later_copy, good] + odd)).collect()
    assert [(r["poll_id"], r["oi"]) for r in clean] == [(2, 100)]
    assert clean[0]["data_quality_flags"] == {"zero_volume": True}


def test_quality_flags_keep_only_true_entries(spark):
    rows = [
        leg(100.0, "CE", None, 0, ltp=0.0, delta=None, bid=5.0, ask=4.0),
        leg(110.0, "CE", 10, 10, ltp=1.0),
        leg(120.0, "CE", 10, 10, ltp=1.0, bid=0.0, ask=4.0),
    ]
    got = {r["strike"]: r["flags"] for r in chain.quality_flags(chain.clean_legs(legs_df(spark, rows))).collect()}
    assert got[100.0] == {
        "missing_ltp": True, "missing_oi": True, "zero_volume": True, "missing_greeks": True,
        "bid_gt_ask": True, "stale_snapshot": True,
    }
    assert got[110.0] is None and got[120.0] is None


def test_market_packet_json_round_trips_to_its_columns(spark, data_root):
    import datetime as dt
    import json
    import os

    from strikeline.plans import queries
    from strikeline.plans.pipeline import PACKET_FIELDS

    rows = queries.market_packet(spark, os.path.join(data_root, "sf0.01")).collect()
    assert rows
    for r in rows:
        packet = json.loads(r["packet"])
        assert list(packet) == ["fetched_at", "expiry", *PACKET_FIELDS]
        assert packet["expiry"] == r["expiry"].isoformat()
        assert dt.datetime.fromisoformat(packet["fetched_at"]) == r["fetched_at"].replace(tzinfo=UTC)
        for f in PACKET_FIELDS:
            assert packet[f] == r[f], (f, packet[f], r[f])
