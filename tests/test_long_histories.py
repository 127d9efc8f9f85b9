"""Long histories: chain legs go to more tasks, so that none holds more of them, and are sorted no more than needed."""

import re

import pytest
from pyspark.sql import functions as F

import builders
import compare
from strikeline import sinks
from strikeline.operators import chain, rolling, ticks, universe
from strikeline.plans import jobs, queries
from strikeline.plans.pipeline import METRIC_COLUMNS, Landed
from strikeline.schemas import TABLES


@pytest.fixture()
def source(spark, scratch):
    """Forty polls of six legs, among them a repeated one, and no other landed rows."""
    legs = [leg for i in range(40) for leg in builders.six_leg_chain(24000.0 + 50 * (i % 3), t=60.0 * i, poll_id=i, security_id=str(i % 5))]
    for name in ("chain_legs", "rest_responses", "instruments", "tick_messages"):
        rows = builders.legs_df(spark, legs + legs[:6]) if name == "chain_legs" else spark.createDataFrame([], TABLES[name])
        rows.write.parquet(f"{scratch}/{name}.parquet")
    return scratch


@pytest.mark.parametrize("view", ["clean", "rolling_legs", "moneyness"])
def test_no_task_gets_a_long_history(spark, source, monkeypatch, view):
    monkeypatch.setattr(chain, "LEGS_PER_TASK", 10)
    rows = getattr(Landed(spark, source, share_clean=METRIC_COLUMNS), view)
    sizes = [r["count"] for r in rows.groupBy(F.spark_partition_id()).count().collect()]
    assert sum(sizes) == 240 and max(sizes) <= 120


@pytest.mark.parametrize("query", [
    queries.cycle_counts, jobs.derived_metrics_run, queries.metrics_long,
    queries.universe_diff, queries.universe_tick_coverage, queries.atm_universe,
])
def test_the_number_of_tasks_changes_no_result(spark, source, monkeypatch, query):
    want = compare.rows_of_spark(query(spark, source))
    monkeypatch.setattr(chain, "LEGS_PER_TASK", 10)
    monkeypatch.setattr(sinks, "store_for", lambda *_: f"{source}/second")  # so that nothing stored is read back
    assert want and compare.diff(compare.rows_of_spark(query(spark, source)), want) is None


def _plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_calls_and_puts_share_one_order_of_strikes(spark):
    legs = builders.legs_df(spark, builders.six_leg_chain())
    assert len(re.findall(r"Sort \[.*strike#", _plan(chain.snapshot_metrics(legs)))) == 1


def test_contracts_are_told_apart_by_one_number(spark):
    legs = builders.legs_df(spark, builders.six_leg_chain())
    assert set(re.findall(r"Sort \[(\w+)#", _plan(rolling.rolling_leg_metrics(legs)))) == {"_contract"}


def test_snapshots_are_sorted_by_time_first(spark):
    dated = builders.legs_df(spark, builders.six_leg_chain()).withColumn("trade_date", F.to_date("fetched_at"))
    assert set(re.findall(r"Sort \[(\w+)#", _plan(universe.atm_universe(dated)))) == {"fetched_at"}


def test_the_text_of_a_price_is_matched_once_per_result(spark):
    texts = spark.createDataFrame([("12.5",), (" 7 ",), ("",), (None,), ("x",), ("1e999",), ("-3",)], "t string")
    price, bad = ticks.parse_price_text(F.col("t"))
    rows = texts.select(price.alias("price"), bad.alias("bad"))
    got = [(r["price"], r["bad"]) for r in rows.collect()]
    assert got == [(12.5, False), (7.0, False), (None, False), (None, False), (None, True), (None, True), (-3.0, False)]
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 2
