"""Small hand-built inputs with the landed schemas."""

from __future__ import annotations

import datetime as dt

from strikeline.schemas import CHAIN_LEGS

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 2, 4, 0, 0, tzinfo=UTC)  # 09:30 IST on a Monday
EXPIRY = dt.date(2026, 3, 26)


def at(seconds: float) -> dt.datetime:
    return T0 + dt.timedelta(seconds=seconds)


def leg(strike, option_type, oi=None, volume=None, *, t=0.0, spot=24050.0, iv=12.0, poll_id=1, pos=0,
        underlying="IDX50", expiry=EXPIRY, ltp=10.0, landed=None, security_id=None, account="acct1", **extra):
    row = dict(
        poll_id=poll_id, pos=pos, fetched_at=at(t), landed_at=landed or at(t + 1), source_account=account,
        underlying=underlying, expiry=expiry, strike=strike, option_type=option_type, ltp=ltp, oi=oi,
        prev_oi=None, volume=volume, iv=iv, delta=0.5, theta=-1.0, gamma=0.01, vega=1.0, bid=None, ask=None,
        underlying_ltp=spot, security_id=security_id,
    )
    row.update(extra)
    return row


def legs_df(spark, rows):
    fields = [f.name for f in CHAIN_LEGS.fields]
    numbered = []
    for i, r in enumerate(rows):
        r = dict(r)
        r.setdefault("pos", i)
        if r["pos"] == 0 and i:
            r["pos"] = i
        numbered.append(tuple(r[f] for f in fields))
    return spark.createDataFrame(numbered, CHAIN_LEGS)


SIX_LEGS = [
    ("CE", 24000.0, 500, 50), ("PE", 24000.0, 300, 20),
    ("CE", 24050.0, 200, 15), ("PE", 24050.0, 250, 25),
    ("CE", 24100.0, 1000, 100), ("PE", 24100.0, 50, 5),
]


def six_leg_chain(spot=24050.0, t=0.0, **kw):
    return [leg(k, side, oi, vol, spot=spot, t=t, **kw) for side, k, oi, vol in SIX_LEGS]
