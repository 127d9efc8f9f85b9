"""Storing jobs: idempotent reruns and batch splits leave the same stored tables."""

import os

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

import compare
from strikeline import sinks
from strikeline.plans import jobs, queries
from strikeline.plans.pipeline import Landed


@pytest.fixture()
def isolated_store(spark, scratch):
    spark.conf.set(sinks.STORE_CONF, scratch)
    yield scratch
    spark.conf.unset(sinks.STORE_CONF)


def rows(df):
    return compare.rows_of_spark(df)


def test_chain_store_is_idempotent_and_batch_split_invariant(spark, data_root, isolated_store):
    source = os.path.join(data_root, "sf0.01")
    legs = Landed(spark, source).table("chain_legs")
    ranked = legs.withColumn("_b", F.ntile(3).over(Window.orderBy("landed_at", "poll_id", "pos")))
    for b in (1, 2, 3):
        jobs.store_chain_batch(spark, source, ranked.filter(F.col("_b") == b).drop("_b"))
    split = jobs.chain_snapshot_store(spark, source)
    assert compare.diff(rows(split), rows(split)) is None
    want = queries.chain_dedup(spark, source).select(*split.columns)
    assert compare.diff(rows(split), rows(want)) is None
    again = jobs.chain_snapshot_store(spark, source)
    assert again.count() == split.count()


def test_bars_and_news_reruns_add_nothing(spark, data_root, isolated_store):
    source = os.path.join(data_root, "sf0.01")
    bars = rows(jobs.bars_append_new(spark, source))
    assert rows(jobs.bars_append_new(spark, source)) and len(rows(jobs.bars_append_new(spark, source))) == len(bars)
    news = jobs.news_append_new(spark, source)
    n = news.count()
    assert jobs.news_append_new(spark, source).count() == n
    assert news.select("url").distinct().count() == n


def test_derived_metrics_rerun_replaces_dates(spark, data_root, isolated_store):
    source = os.path.join(data_root, "sf0.001")
    first = jobs.derived_metrics_run(spark, source).count()
    assert jobs.derived_metrics_run(spark, source).count() == first
    assert first == queries.metrics_long(spark, source).count()


def test_tick_backfill_stores_the_clean_ticks_and_reruns_add_nothing(spark, data_root, isolated_store):
    source = os.path.join(data_root, "sf0.01")
    stored = jobs.tick_feed_backfill(spark, source)
    want = queries.tick_dedup(spark, source).select(*[c for c in stored.columns if c != "trade_date"])
    assert compare.diff(rows(stored.drop("trade_date")), rows(want)) is None
    assert jobs.tick_feed_backfill(spark, source).count() == stored.count()


def test_quote_and_overseas_ingest_reruns_add_nothing(spark, data_root, isolated_store):
    source = os.path.join(data_root, "sf0.01")
    quotes = jobs.quote_ingest(spark, source).count()
    assert quotes > 0 and jobs.quote_ingest(spark, source).count() == quotes
    overseas = jobs.global_indices_ingest(spark, source)
    n = overseas.count()
    assert n > 0 and jobs.global_indices_ingest(spark, source).count() == n
    assert overseas.select("symbol", "minute").distinct().count() == n


def test_daily_report_round_trips_through_json_and_agrees_with_its_parts(spark, data_root, isolated_store):
    source = os.path.join(data_root, "sf0.01")
    written = jobs.daily_report(spark, source)
    in_memory = queries.daily_report_rows(spark, source)
    assert compare.diff(rows(written), rows(in_memory.select(*written.columns))) is None
    got = {r["day"]: r for r in written.collect()}
    cycles = {r["day"]: r for r in queries.cycle_counts(spark, source).collect()}
    verdicts = {r["day"]: r for r in queries.daily_verdict(spark, source).collect()}
    assert set(got) == set(cycles) == set(verdicts)
    for day, r in got.items():
        assert r["option_chain_cycles"] == cycles[day]["option_chain_cycles"]
        assert r["quote_cycles"] == cycles[day]["quote_cycles"]
        assert (r["verdict"], list(r["reasons"])) == (verdicts[day]["verdict"], list(verdicts[day]["reasons"]))


def test_instrument_refresh_publishes_the_dimension_and_stops_on_drift(spark, data_root, isolated_store, scratch):
    source = os.path.join(data_root, "sf0.01")
    published = jobs.instrument_refresh(spark, source)
    want = Landed(spark, source).scan.distinct()
    assert compare.diff(rows(published), rows(want.select(*published.columns))) is None

    # A made-up master whose index id differs from the expected one.
    drifted = os.path.join(scratch, "drifted")
    master = Landed(spark, source).table("instruments").withColumn(
        "security_id",
        F.when((F.col("underlying_symbol") == "IDX50") & (F.col("instrument_type") == "INDEX"), F.lit("99999"))
        .otherwise(F.col("security_id")),
    )
    master.write.parquet(os.path.join(drifted, "instruments.parquet"))
    with pytest.raises(jobs.InstrumentDriftError, match="IDX50=drift"):
        jobs.instrument_refresh(spark, drifted)


def test_chain_response_ingest_stores_first_valid_legs_and_reruns_add_nothing(spark, data_root, isolated_store):
    from strikeline.operators import chain, quality
    from strikeline.sources import payloads

    source = os.path.join(data_root, "sf0.01")
    stored = jobs.chain_response_ingest(spark, source)
    flat = payloads.chain_flatten(Landed(spark, source).table("rest_responses"))
    valid = quality.with_chain_validation(flat).filter("valid").drop("error_count", "errors", "valid")
    want = chain.dedup_first_arrival(valid, ("landed_at", "response_id"))
    cols = [c for c in stored.columns if c in want.columns]
    assert {"underlying", "expiry", "strike", "option_type", "fetched_at"} <= set(cols)
    assert compare.diff(rows(stored.select(*cols)), rows(want.select(*cols))) is None
    assert jobs.chain_response_ingest(spark, source).count() == stored.count()


STEPS = {
    "chain_dedup": "chain_rejects", "tick_dedup": "ticks", "metrics_long": "derived", "reject_summary": "app_log",
    "quarantine": "bad_payloads", "partial_snapshot": "app_log", "outage_episodes": "app_log",
}


@pytest.mark.parametrize("name", [*STEPS, "daily_verdict"])
def test_a_step_keeps_its_table_and_a_rerun_adds_nothing(spark, data_root, scratch, name):
    source = os.path.join(data_root, "sf0.01" if name in ("outage_episodes", "partial_snapshot", "quarantine") else "sf0.001")
    spark.conf.set(sinks.STORE_CONF, scratch)
    try:
        want = compare.rows_of_spark(getattr(queries, name)(spark, source))
        assert compare.diff(compare.rows_of_spark(getattr(jobs, name)(spark, source)), want) is None
        if name in STEPS:
            path = os.path.join(sinks.store_for(spark, source), STEPS[name])
            kept = spark.read.parquet(path).count()
            getattr(jobs, name)(spark, source)
            assert spark.read.parquet(path).count() == kept > 0
    finally:
        spark.conf.unset(sinks.STORE_CONF)
