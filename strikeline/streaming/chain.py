"""Streaming option-chain jobs: per-response metrics, rolling per-contract state, the live universe.

Rolling metrics keep their state by contract in the stream's own checkpoint.
In the other jobs each micro-batch appends its new clean legs to a stored leg
table, which is the keyed state of the query, then recomputes the results of the keys the
batch touched with the batch operators, reading the stored state only for
those keys and their trade dates (partition pruning).
Results are written as versions stamped with the batch id; the current
result of a key is its latest version. Out-of-order arrivals therefore
revise earlier answers instead of leaving them wrong, and a batch that runs
again after a failure replaces its own version.
"""

from __future__ import annotations

import os
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strikeline import config, sinks
from strikeline.functions.timecols import ist_date, micros_between
from strikeline.operators import asof, chain, contract_state, instruments, quality, rolling, universe
from strikeline.plans.pipeline import Landed, unpivot_snapshot_metrics
from strikeline.schemas import CHAIN_LEGS, REST_RESPONSES
from strikeline.sources import payloads
from strikeline.streaming.common import checkpoint_dir, read_stream, run_available

_MICROS = 1_000_000


def latest_versions(path: str, spark: SparkSession, key: list[str]) -> DataFrame:
    """The rows of the latest committed batch per key of a versioned table."""
    return latest_batch(sinks.read_stored(spark, path), key)


def latest_batch(v: DataFrame, key: list[str]) -> DataFrame:
    """Of each key the rows of its latest batch."""
    w = Window.partitionBy(*key)
    return v.withColumn("_last", F.max("batch_id").over(w)).filter(F.col("batch_id") == F.col("_last")).drop("_last")


def _write_version(rows: DataFrame, path: str, batch_id: int) -> None:
    """Write a batch's results as its version; a batch that runs again replaces what it had written."""
    sinks.overwrite_partitions(rows.withColumn("batch_id", F.lit(batch_id)), path, ["batch_id"])


# Per-response snapshot metrics ------------------------------------------------------------------

def stream_chain_metrics(
    spark: SparkSession,
    source_dir: str,
    stream_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    max_age_seconds: float = config.BASIS_MAX_AGE_SECONDS,
) -> DataFrame:
    """Flatten, validate and store each new option-chain response and emit its snapshot metrics.

    A response is one record, so a micro-batch never splits it. Futures
    quotes arriving in the same stream revise the basis of the snapshots
    they are fresh for.
    """
    store = sinks.store_for(spark, source_dir)
    legs_path = os.path.join(store, "stream_chain")
    quotes_path = os.path.join(store, "stream_futures_quotes")
    metrics_path = os.path.join(store, "stream_chain_metrics")
    arrival = ("landed_at", "response_id")
    scan = Landed(spark, source_dir).scan
    stream = read_stream(spark, stream_dir or source_dir, "rest_responses", REST_RESPONSES, max_files_per_trigger)

    def process(batch: DataFrame, batch_id: int) -> None:
        flat = payloads.chain_flatten(batch)
        valid = quality.with_chain_validation(flat).filter("valid").drop("error_count", "errors", "valid")
        first = chain.dedup_first_arrival(valid, arrival)
        clean = first.withColumn("data_quality_flags", quality.quality_flags_column()).withColumn(
            "trade_date", ist_date("fetched_at")
        )
        sinks.append_new(clean, legs_path, [*chain.LEG_KEY, *arrival, "trade_date"], ["trade_date"])
        quotes = payloads.futures_quotes(batch).withColumn("trade_date", ist_date("fetched_at"))
        sinks.append_new(
            quotes, quotes_path, ["security_id", "fetched_at", "response_id", "trade_date"], ["trade_date"]
        )
        # Keys come from the batch, not from the rows newly stored: when a batch runs again
        # after a failure its rows are stored already, but its results may be missing.
        fresh = F.expr(f"timestampadd(microsecond, {int(max_age_seconds * _MICROS)}, fetched_at)")
        reached = quotes.select("trade_date").union(quotes.select(ist_date(fresh)))
        dates = sinks.touched(clean.select("trade_date").union(reached), "trade_date")
        arrived = sinks.read_stored(spark, legs_path, clean.schema).filter(F.col("trade_date").isin(dates))
        # A repeat that landed earlier may be read later: it is stored too, and the first arrival counts.
        stored = chain.dedup_first_arrival(arrived, arrival)
        snaps = stored.select(*chain.SNAPSHOT, "trade_date").distinct()
        futs = instruments.nearest_future(snaps.select("underlying", "trade_date"), scan)
        cand = snaps.join(futs, ["underlying", "trade_date"])
        q = quotes.select(F.col("security_id").alias("_fid"), F.col("fetched_at").alias("_qt"))
        hit = cand.join(
            q,
            (cand["future_id"] == q["_fid"])
            & (micros_between(cand["fetched_at"], q["_qt"]) >= 0)
            & (micros_between(cand["fetched_at"], q["_qt"]) <= int(max_age_seconds * _MICROS)),
        ).select(*chain.SNAPSHOT, "trade_date")
        touched = clean.select(*chain.SNAPSHOT, "trade_date").unionByName(hit).distinct()
        legs = stored.join(touched, [*chain.SNAPSHOT, "trade_date"], "left_semi")
        metrics = chain.snapshot_metrics(legs)
        snaps = metrics.select(*chain.SNAPSHOT, "spot").withColumn("trade_date", ist_date("fetched_at"))
        futures = instruments.nearest_future(snaps.select("underlying", "trade_date"), scan)
        day_before = [d - timedelta(days=1) for d in dates]
        all_quotes = sinks.read_stored(spark, quotes_path, quotes.schema).filter(F.col("trade_date").isin(dates + day_before))
        basis = asof.futures_basis(snaps, futures, all_quotes.drop("trade_date"), max_age_seconds)
        wide = metrics.join(basis, list(chain.SNAPSHOT), "left")
        _write_version(unpivot_snapshot_metrics(wide), metrics_path, batch_id)

    run_available(stream.writeStream.foreachBatch(process), checkpoint_dir(spark, source_dir, "stream_chain_metrics"))
    if not sinks.table_exists(spark, metrics_path):
        return spark.createDataFrame([], "underlying string, expiry date, fetched_at timestamp, metric_name string, value double")
    latest = latest_versions(metrics_path, spark, list(chain.SNAPSHOT))
    return latest.select(*chain.SNAPSHOT, "metric_name", "value")


# Rolling per-contract state ---------------------------------------------------------------------

def stream_rolling_state(
    spark: SparkSession,
    source_dir: str,
    stream_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    late_seconds: int = config.STREAM_LATE_SECONDS,
) -> DataFrame:
    """oi_change, volume_zscore and the snapshot's partial flag for every clean, non-late leg.

    The state is kept by contract, so a batch costs as much as its own legs,
    whatever came before. A late leg revises the results of those after it.
    The partial flag needs one count per snapshot, taken from the results.
    """
    out_path = os.path.join(sinks.store_for(spark, source_dir), "stream_rolling_state")
    stream = read_stream(spark, stream_dir or source_dir, "chain_legs", CHAIN_LEGS, max_files_per_trigger)
    on_time = micros_between(F.col("landed_at"), F.col("fetched_at")) <= late_seconds * _MICROS
    valid = quality.with_chain_validation(stream.filter(on_time)).filter("valid")
    updates = contract_state.rolling_updates(valid, late_seconds)

    def process(batch: DataFrame, batch_id: int) -> None:
        _write_version(batch, out_path, batch_id)

    checkpoint = checkpoint_dir(spark, source_dir, "stream_rolling_state")
    run_available(updates.writeStream.outputMode("update").foreachBatch(process), checkpoint)
    if not sinks.table_exists(spark, out_path):
        return spark.createDataFrame(
            [], "underlying string, expiry date, strike double, option_type string, fetched_at timestamp, "
                "oi_change bigint, volume_zscore double, partial boolean")
    latest = latest_versions(out_path, spark, list(chain.LEG_KEY)).drop("batch_id")
    partial = rolling.partial_snapshot(latest).select(*chain.SNAPSHOT, "partial")
    return latest.join(partial, list(chain.SNAPSHOT), "left").select(*chain.LEG_KEY, "oi_change", "volume_zscore", "partial")


# Live option universe ---------------------------------------------------------------------------

def stream_universe(
    spark: SparkSession,
    source_dir: str,
    stream_dir: str | None = None,
    max_files_per_trigger: int | None = None,
    late_seconds: int = config.STREAM_LATE_SECONDS,
) -> DataFrame:
    """Subscription changes of the live option universe as chain legs arrive.

    A universe starts empty on each trade date, so a batch concerns only the
    chains and dates it has legs of. Their changes are computed anew from the
    stored legs and replace the earlier answer: a snapshot whose legs are split
    over batches, or that comes late, ends up as if it had come at once.
    """
    store = sinks.store_for(spark, source_dir)
    legs_path = os.path.join(store, "stream_universe_legs")
    out_path = os.path.join(store, "stream_universe")
    stream = read_stream(spark, stream_dir or source_dir, "chain_legs", CHAIN_LEGS, max_files_per_trigger)
    on_time = micros_between(F.col("landed_at"), F.col("fetched_at")) <= late_seconds * _MICROS

    def process(batch: DataFrame, batch_id: int) -> None:
        valid = quality.with_chain_validation(batch.filter(on_time)).filter("valid").select(*chain.CHAIN_COLUMNS)
        dated = valid.withColumns({"trade_date": ist_date("fetched_at"), "batch_id": F.lit(batch_id)})
        sinks.overwrite_partitions(dated, legs_path, ["trade_date", "batch_id"])
        dates = sinks.touched(dated, "trade_date")
        if not dates:
            return
        stored = sinks.read_stored(spark, legs_path, dated.schema).filter(F.col("trade_date").isin(dates))
        chains = dated.select(*universe.DAY_CHAIN).distinct()
        met = [stored[c].eqNullSafe(chains[c]) for c in universe.DAY_CHAIN]
        legs = stored.join(chains, met, "left_semi").drop("trade_date", "batch_id")
        changes = universe.universe_diff(chain.clean_legs(legs, chain.tasks_for(stored)))
        # A chain without changes gets an empty row, so that its earlier answer is replaced all the same.
        answered = chains.select(*universe.DAY_CHAIN, *[F.lit(None).cast(k).alias(c) for c, k in (
            ("fetched_at", "timestamp"), ("security_id", "string"), ("action", "string"))])
        _write_version(changes.unionByName(answered), out_path, batch_id)

    run_available(stream.writeStream.foreachBatch(process), checkpoint_dir(spark, source_dir, "stream_universe"))
    if not sinks.table_exists(spark, out_path):
        return spark.createDataFrame(
            [], "underlying string, expiry date, trade_date date, fetched_at timestamp, security_id string, action string")
    latest = latest_versions(out_path, spark, list(universe.DAY_CHAIN)).filter(F.col("action").isNotNull())
    return latest.select(*universe.DAY_CHAIN, "fetched_at", "security_id", "action")
