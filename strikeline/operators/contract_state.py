"""Rolling contract metrics from keyed state, for legs that arrive in micro-batches.

Each contract carries its last few observations from batch to batch, so a
batch reads the state of its own contracts and nothing else, however long the
history is. The results equal those of `rolling.rolling_leg_metrics` over all
legs: one that comes late revises the results of the legs after it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from strikeline import config
from strikeline.functions.shipping import ship_by_value
from strikeline.operators.chain import CONTRACT

_MICROS = 1_000_000

#: What is kept of an observation: when it was polled, its rank among repeats, and its values (no oi: NaN).
_KINDS = {"at": np.int64, "landed": np.int64, "poll_id": np.int64, "pos": np.int64, "oi": np.float64, "volume": np.float64}
_STATE = ", ".join(f"{name} array<{'long' if kind is np.int64 else 'double'}>" for name, kind in _KINDS.items())
_RESULT = "underlying string, expiry date, strike double, option_type string, at long, oi_change double, volume_zscore double"

ship_by_value(__name__)


def contract_metrics(seen: dict[str, np.ndarray], first: int, history: int, min_history: int, ttl: int) -> tuple[np.ndarray, np.ndarray]:
    """oi_change and volume_zscore of a contract's observations from number `first` on; NaN where there is none.

    `seen` holds observations in order of time. A session ends after `ttl` idle
    microseconds; the volume is set against up to `history` before it in its session.
    """
    at, oi, volume = seen["at"], seen["oi"], seen["volume"]
    rows = np.arange(first, len(at))
    known = np.maximum.accumulate(np.where(np.isnan(oi), -1, np.arange(len(at))))
    before = np.where(rows > 0, known[rows - 1], -1)
    fresh = (before >= 0) & (at[rows] - at[before] <= ttl)
    change = np.where(fresh, oi[rows] - oi[before], np.nan)

    begins = np.append(True, np.diff(at) > ttl)
    session = np.maximum.accumulate(np.where(begins, np.arange(len(at)), 0))
    window = rows[:, None] - np.arange(history, 0, -1)
    inside = window >= session[rows][:, None]
    values = np.where(inside, volume[np.maximum(window, 0)], 0.0)
    n = inside.sum(axis=1)
    mean = values.sum(axis=1) / np.maximum(n, 1)
    spread = np.sqrt((np.where(inside, values - mean[:, None], 0.0) ** 2).sum(axis=1) / np.maximum(n, 1))
    usable = (n >= min_history) & (spread > 0)
    return change, np.where(usable, (volume[rows] - mean) / np.where(usable, spread, 1.0), np.nan)


def _fold(history: int, min_history: int, ttl: int, late: int) -> Callable:
    """The update of one contract by a micro-batch; all times in microseconds."""

    def run(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        if state.hasTimedOut:
            state.remove()
            return
        old = [np.array(x, dtype=kind) for x, kind in zip(state.get, _KINDS.values())] if state.exists else None
        new = [batch[list(_KINDS)] for batch in batches]
        seen = {
            name: np.concatenate([*([old[i]] if old else []), *(batch[name].to_numpy(dtype=kind) for batch in new)])
            for i, (name, kind) in enumerate(_KINDS.items())
        }
        came = np.arange(len(seen["at"])) >= (len(old[0]) if old else 0)
        # Of repeats of a leg the first arrival counts, whichever batch brings it.
        order = np.lexsort([came, seen["pos"], seen["poll_id"], seen["landed"], seen["at"]])
        order = order[np.append(True, np.diff(seen["at"][order]) != 0)]
        seen, came = {name: values[order] for name, values in seen.items()}, came[order]
        if came.any():
            first = int(came.argmax())
            change, zscore = contract_metrics(seen, first, history, min_history, ttl)
            names = ("underlying", "expiry", "strike", "option_type")
            columns = {name: [value] * len(change) for name, value in zip(names, key)}
            yield pd.DataFrame({**columns, "at": seen["at"][first:], "oi_change": change, "volume_zscore": zscore})
        # The next batch has legs that land after the watermark, so none older than this.
        begin = int(np.searchsorted(seen["at"], seen["landed"].max() - 2 * late))
        keep = np.arange(len(seen["at"])) >= begin - history
        known = np.flatnonzero(~np.isnan(seen["oi"][:begin]))
        keep[known[-1:]] = True
        state.update(tuple(values[keep].tolist() for values in seen.values()))
        state.setTimeoutTimestamp(int(seen["at"].max() + ttl + 2 * late) // 1000 + 1)

    return run


def rolling_updates(
    valid: DataFrame,
    late_seconds: int = config.STREAM_LATE_SECONDS,
    history: int = config.ROLLING_HISTORY,
    min_history: int = config.ROLLING_MIN_HISTORY,
    ttl_seconds: int = config.ROLLING_TTL_SECONDS,
) -> DataFrame:
    """oi_change and volume_zscore of every leg of a stream that is new or follows a new one.

    `valid` is a stream of valid legs in order of landed_at, give or take
    `late_seconds`; none landed longer than that after it was polled. A
    contract that stays idle for `ttl_seconds` is forgotten, as nothing after
    that looks back on it.
    """
    legs = valid.withWatermark("landed_at", f"{late_seconds} seconds").select(
        *CONTRACT, "landed_at", F.unix_micros("fetched_at").alias("at"), F.unix_micros("landed_at").alias("landed"),
        *(F.coalesce(c, F.lit(-(2**63))).alias(c) for c in ("poll_id", "pos")), F.col("oi").cast("double").alias("oi"), F.coalesce("volume", F.lit(0)).cast("double").alias("volume"),
    )
    fold = _fold(history, min_history, ttl_seconds * _MICROS, late_seconds * _MICROS)
    out = legs.groupBy(*CONTRACT).applyInPandasWithState(fold, _RESULT, _STATE, "update", GroupStateTimeout.EventTimeTimeout)
    return out.select(*CONTRACT, F.timestamp_micros("at").alias("fetched_at"), F.col("oi_change").cast("long"), "volume_zscore")
