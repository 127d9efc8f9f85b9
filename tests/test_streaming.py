"""Streaming jobs give their batch results, whatever the file split, micro-batching or restart."""

import os

import pytest
from pyspark.sql import functions as F

import compare
from strikeline import sinks
from strikeline.operators import chain, rolling
from strikeline.functions.timecols import micros_between
from strikeline.plans import queries
from strikeline.plans.pipeline import Landed
from strikeline.streaming import chain as stream_chain
from strikeline.streaming import ticks as stream_ticks


def same(a, b):
    problem = compare.diff(compare.rows_of_spark(a), compare.rows_of_spark(b.select(*a.columns)))
    assert problem is None, problem


@pytest.fixture()
def isolated_store(spark, scratch):
    """Point the stores at a fresh folder so each streaming run starts with no state."""
    spark.conf.set(sinks.STORE_CONF, scratch)
    yield scratch
    spark.conf.unset(sinks.STORE_CONF)


def split_files(spark, source, table, folder, parts, order):
    """Land one table as `parts` files in arrival order, oldest first."""
    df = Landed(spark, source).table(table)
    os.makedirs(folder, exist_ok=True)
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(*order)))
    for i in range(1, parts + 1):
        written = os.path.join(folder, f"part{i:03d}-{table}")
        ranked.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(written)
        for f in os.listdir(written):
            if f.endswith(".parquet"):
                os.rename(os.path.join(written, f), os.path.join(folder, f"{table}-{i:03d}.parquet"))
    return folder


def test_tick_ingest_split_and_restart(spark, data_root, isolated_store, scratch):
    source = os.path.join(data_root, "sf0.01")
    landed = split_files(spark, source, "tick_messages", os.path.join(scratch, "landing"), 4, ["fetched_at", "msg_id"])
    first = stream_ticks.stream_tick_ingest(spark, source, stream_dir=landed, max_files_per_trigger=1)
    same(first, queries.tick_dedup(spark, source))
    again = stream_ticks.stream_tick_ingest(spark, source, stream_dir=landed, max_files_per_trigger=1)
    assert again.count() == first.count()


def test_stream_dedup_keeps_least_msg_id(spark, data_root, isolated_store):
    source = os.path.join(data_root, "sf0.01")
    got = stream_ticks.stream_dedup(spark, source)
    raw = Landed(spark, source).table("tick_messages").filter(F.col("security_id").isNotNull())
    want = raw.groupBy("security_id", "source_account", "fetched_at").agg(F.min("msg_id").alias("msg_id"))
    same(got.select("security_id", "source_account", "fetched_at", "msg_id"), want)


@pytest.mark.parametrize("run", [stream_ticks.stream_dedup, stream_ticks.stream_tick_ingest])
def test_streams_read_tables_that_are_folders_of_part_files(spark, isolated_store, scratch, run):
    from builders import at
    from strikeline.schemas import TABLES

    names = TABLES["tick_messages"].fieldNames()
    known = [{"msg_id": i, "fetched_at": at(i % 3), "source_account": "acct1_ws", "security_id": "13", "ltp": "5.0"} for i in range(6)]
    ticks = spark.createDataFrame([tuple(row.get(n) for n in names) for row in known], TABLES["tick_messages"])
    ticks.repartition(2).write.parquet(os.path.join(scratch, "tick_messages.parquet"))
    for name in ("instruments", "chain_legs"):
        spark.createDataFrame([], TABLES[name]).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    assert sorted(r.msg_id for r in run(spark, scratch).collect()) == [0, 1, 2]


def test_rolling_state_over_micro_batches(spark, data_root, isolated_store, scratch):
    source = os.path.join(data_root, "sf0.01")
    landed = split_files(spark, source, "chain_legs", os.path.join(scratch, "legs"), 3, ["landed_at", "poll_id", "pos"])
    got = stream_chain.stream_rolling_state(spark, source, stream_dir=landed, max_files_per_trigger=1)
    legs = Landed(spark, source).table("chain_legs")
    clean = chain.clean_legs(legs.filter(micros_between(F.col("landed_at"), F.col("fetched_at")) <= 600_000_000))
    want = rolling.rolling_leg_metrics(clean).join(
        rolling.partial_snapshot(clean).select(*chain.SNAPSHOT, "partial"), list(chain.SNAPSHOT)
    )
    same(got, want)


def test_gap_alerts_stream_gives_the_batch_alerts(spark, data_root, isolated_store):
    from strikeline.streaming import monitor as stream_monitor

    source = os.path.join(data_root, "sf0.01")
    got = stream_monitor.stream_gap_alerts(spark, source)
    same(got, queries.alert_cooldown(spark, source))


@pytest.mark.parametrize("direction", ["asc", "desc"])
def test_chain_metrics_stream_over_micro_batches_gives_the_batch_metrics(spark, data_root, isolated_store, scratch, direction):
    from strikeline.functions.timecols import ist_date
    from strikeline.operators import asof, instruments, quality
    from strikeline.plans.pipeline import unpivot_snapshot_metrics
    from strikeline.sources import payloads

    source = os.path.join(data_root, "sf0.01")
    landed = split_files(spark, source, "rest_responses", os.path.join(scratch, "responses"), 3,
                         [getattr(F, direction)(c) for c in ("landed_at", "response_id")])
    got = stream_chain.stream_chain_metrics(spark, source, stream_dir=landed, max_files_per_trigger=1)

    t = Landed(spark, source)
    responses = t.table("rest_responses")
    valid = quality.with_chain_validation(payloads.chain_flatten(responses)).filter("valid")
    clean = chain.dedup_first_arrival(valid.drop("error_count", "errors", "valid"), ("landed_at", "response_id"))
    metrics = chain.snapshot_metrics(clean)
    snaps = metrics.select(*chain.SNAPSHOT, "spot").withColumn("trade_date", ist_date("fetched_at"))
    futures = instruments.nearest_future(snaps.select("underlying", "trade_date"), t.scan)
    basis = asof.futures_basis(snaps, futures, payloads.futures_quotes(responses))
    want = unpivot_snapshot_metrics(metrics.join(basis, list(chain.SNAPSHOT), "left"))
    assert want.count() > 0
    same(got, want)


@pytest.mark.parametrize("run", [stream_chain.stream_rolling_state, stream_chain.stream_chain_metrics])
def test_a_batch_that_fails_between_its_writes_is_made_good(spark, data_root, isolated_store, monkeypatch, run):
    source = os.path.join(data_root, "sf0.001")

    def fail(*_):
        raise OSError("made up: the store is full")

    with monkeypatch.context() as broken:
        broken.setattr(stream_chain, "_write_version", fail)
        with pytest.raises(Exception):
            run(spark, source)
    got = run(spark, source).collect()
    spark.conf.set(sinks.STORE_CONF, os.path.join(isolated_store, "undisturbed"))
    want = run(spark, source).collect()
    assert want and sorted(map(str, got)) == sorted(map(str, want))


def test_rolling_state_reaches_back_over_slow_polls(spark, isolated_store, scratch):
    """Polls just under six hours apart: twenty of them span five days."""
    from datetime import datetime, timedelta

    from strikeline.schemas import CHAIN_LEGS

    polls = [datetime(2026, 3, 2, 4) + timedelta(hours=5, minutes=50) * i for i in range(26)]
    names = CHAIN_LEGS.fieldNames()

    def leg(i, at):
        known = {
            "poll_id": i, "pos": 0, "fetched_at": at, "landed_at": at, "source_account": "acct1", "underlying": "X",
            "expiry": datetime(2026, 3, 26).date(), "strike": 100.0, "option_type": "CE", "ltp": 5.0, "oi": 10 + i,
            "prev_oi": 1, "volume": 100 + i * i % 17, "iv": 12.0, "underlying_ltp": 101.0, "security_id": "9",
        }
        return tuple(known.get(n) for n in names)

    for i, at in enumerate(polls):
        folder = os.path.join(scratch, f"p{i}")
        spark.createDataFrame([leg(i, at)], CHAIN_LEGS).coalesce(1).write.parquet(folder)
        part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
        os.rename(os.path.join(folder, part), os.path.join(scratch, f"chain_legs-{i:03d}.parquet"))
    got = stream_chain.stream_rolling_state(spark, scratch, max_files_per_trigger=13)
    legs = spark.createDataFrame([leg(i, at) for i, at in enumerate(polls)], CHAIN_LEGS)
    want = rolling.rolling_leg_metrics(chain.clean_legs(legs))
    same(want, got)


def test_late_and_repeated_legs_revise_what_a_contract_had(spark, isolated_store, scratch):
    """Made-up polls: one lands nine minutes late, one comes twice, one has no oi, and one follows an idle night."""
    from datetime import datetime, timedelta

    from strikeline.schemas import CHAIN_LEGS

    start = datetime(2026, 3, 2, 4)
    # (minute polled, minute landed, oi), in three files
    files = [
        [(m, m, 100 + m * m % 7) for m in range(0, 12)],
        [(13, 13, None), (15, 15, 140), (6.5, 15.2, 90), (15, 15.3, 999)],
        [(16, 16, 150), (900, 900, 160), (901, 901, 170)],
    ]
    rows = []
    for i, polls in enumerate(files):
        for polled, landed, oi in polls:
            known = {
                "poll_id": len(rows), "pos": 0, "fetched_at": start + timedelta(minutes=polled),
                "landed_at": start + timedelta(minutes=landed), "source_account": "acct1", "underlying": "X",
                "expiry": datetime(2026, 3, 26).date(), "strike": 100.0, "option_type": "CE", "ltp": 5.0, "oi": oi,
                "volume": len(rows) ** 2 % 23, "iv": 12.0, "underlying_ltp": 101.0, "security_id": "9",
            }
            rows.append(tuple(known.get(n) for n in CHAIN_LEGS.fieldNames()))
        folder = os.path.join(scratch, f"part{i}")
        spark.createDataFrame(rows[-len(polls):], CHAIN_LEGS).coalesce(1).write.parquet(folder)
        part = next(f for f in os.listdir(folder) if f.endswith(".parquet"))
        os.rename(os.path.join(folder, part), os.path.join(scratch, f"chain_legs-{i}.parquet"))
    got = stream_chain.stream_rolling_state(spark, scratch, max_files_per_trigger=1)
    clean = chain.clean_legs(spark.createDataFrame(rows, CHAIN_LEGS))
    assert clean.count() == len(rows) - 1
    same(rolling.rolling_leg_metrics(clean), got)


def test_least_msg_id_wins_when_files_arrive_in_reverse(spark, data_root, isolated_store, scratch):
    source = os.path.join(data_root, "sf0.01")
    landed = split_files(spark, source, "tick_messages", os.path.join(scratch, "late"), 3, [F.desc("msg_id")])
    same(stream_ticks.stream_tick_ingest(spark, source, stream_dir=landed, max_files_per_trigger=1), queries.tick_dedup(spark, source))


def test_appends_take_null_keys_as_equal_and_read_touched_partitions_only(spark, scratch):
    path = os.path.join(scratch, "table")
    rows = spark.createDataFrame([(None, "a", 1), ("x", "a", 1), ("x", None, 1)], "k string, day string, v int")
    for _ in range(2):
        sinks.append_new(rows, path, ["k", "day"], ["day"])
    assert spark.read.parquet(path).count() == 3
    sinks.append_new(rows.limit(0), path, ["k", "day"], ["day"])
    assert sinks.touched(rows, "day") == ["a"]


def test_universe_stream_equals_the_batch_however_snapshots_are_split(spark, data_root, isolated_store, scratch, monkeypatch):
    from strikeline.operators import universe

    source = os.path.join(data_root, "sf0.001")
    legs = Landed(spark, source).table("chain_legs")
    landed = split_files(spark, source, "chain_legs", os.path.join(scratch, "legs"), 3, ["landed_at", "poll_id", "pos"])
    with monkeypatch.context() as broken:
        broken.setattr(stream_chain, "_write_version", lambda *_: 1 / 0)
        with pytest.raises(Exception):
            stream_chain.stream_universe(spark, source, stream_dir=landed, max_files_per_trigger=1)
    got = stream_chain.stream_universe(spark, source, stream_dir=landed, max_files_per_trigger=1)
    on_time = legs.filter("timestampdiff(microsecond, fetched_at, landed_at) <= 600000000")
    want = universe.universe_diff(chain.clean_legs(on_time))
    assert want.count() > 0
    same(got, want)
    same(stream_chain.stream_universe(spark, source, stream_dir=landed), want)


def test_gap_alerts_are_logged_before_the_input_ends(spark, data_root, isolated_store, scratch, monkeypatch):
    """Every feed lands in two files; after the first batch its alerts are in the log already."""
    from strikeline.plans import jobs
    from strikeline.streaming import monitor as stream_monitor

    source = os.path.join(data_root, "sf0.001")
    landed = os.path.join(scratch, "feeds")
    for table, tie in (("chain_legs", "poll_id"), ("tick_messages", "msg_id"), ("rest_responses", "response_id"),
                       ("global_quotes", "quote_id"), ("news_batches", "batch_id")):
        split_files(spark, source, table, landed, 2, ["fetched_at", tie])
    logged = []
    log = jobs.log_gap_alerts

    def counted(spark, source_dir, alerts):
        log(spark, source_dir, alerts)
        logged.append(spark.read.parquet(jobs._path(spark, source_dir, "gap_log")).count())

    monkeypatch.setattr(jobs, "log_gap_alerts", counted)
    got = stream_monitor.stream_gap_alerts(spark, source, stream_dir=landed, max_files_per_trigger=1)
    same(got, queries.alert_cooldown(spark, source))
    assert len(logged) == 2 and 0 < logged[0] < logged[1]


def test_days_that_land_late_revise_the_gap_alerts(spark, data_root, isolated_store, scratch):
    """The last days land first, then the earlier ones in order."""
    from strikeline.streaming import monitor as stream_monitor

    source = os.path.join(data_root, "sf0.001")
    landed = os.path.join(scratch, "feeds")
    for table, tie in (("chain_legs", "poll_id"), ("tick_messages", "msg_id"), ("rest_responses", "response_id"),
                       ("global_quotes", "quote_id"), ("news_batches", "batch_id")):
        files = split_files(spark, source, table, landed, 3, ["fetched_at", tie])
        for age, part in enumerate((3, 1, 2)):
            os.utime(os.path.join(files, f"{table}-{part:03d}.parquet"), (1_000_000 + age, 1_000_000 + age))
    got = stream_monitor.stream_gap_alerts(spark, source, stream_dir=landed, max_files_per_trigger=1)
    same(got, queries.alert_cooldown(spark, source))


def test_an_account_whose_legs_all_came_second_has_not_written(spark, isolated_store, scratch):
    from builders import at, leg, legs_df
    from strikeline.schemas import TABLES
    from strikeline.streaming import monitor as stream_monitor

    rows = [leg(100.0, "CE", account="acct1", poll_id=1, landed=at(1)), leg(100.0, "CE", account="acct2", poll_id=2, landed=at(2)),
            leg(100.0, "CE", account="acct1", poll_id=3, t=3600)]
    for name in ("tick_messages", "rest_responses", "global_quotes", "news_batches", "instruments", "chain_legs"):
        df = legs_df(spark, rows) if name == "chain_legs" else spark.createDataFrame([], TABLES[name])
        df.coalesce(1).write.parquet(os.path.join(scratch, f"{name}.parquet"))
    landed = split_files(spark, scratch, "chain_legs", os.path.join(scratch, "landed"), 1, ["landed_at"])
    got = stream_monitor.stream_gap_alerts(spark, scratch, stream_dir=landed)
    same(got, queries.alert_cooldown(spark, scratch))
    assert got.filter("data_type like '%acct2' and severity = 'warning'").count() == 0
