"""The landed tables of one source folder and the derived views every job shares.

Each property is a lazily built DataFrame; nothing is computed until a job
asks for a result, so Catalyst sees the whole plan from scan to sink and
prunes columns and pushes filters into the Parquet scans.
"""

from __future__ import annotations

import math
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strikeline import config, sinks
from strikeline.functions.timecols import ist_date, ist_instant
from strikeline.operators import asof, chain, feeds, instruments, rolling, ticks
from strikeline.sources import payloads
from strikeline.sources.tables import read_table

#: Days before a leg that its rolling metrics can reach: so many observations with limited gaps.
LOOKBACK_DAYS = math.ceil(config.ROLLING_HISTORY * config.ROLLING_TTL_SECONDS / 86_400) + 1

#: What metrics and counts need of a clean leg.
METRIC_COLUMNS = (*chain.LEG_KEY, "trade_date", "oi", "volume", "iv", "underlying_ltp")
#: What heartbeats need of a clean leg.
WRITE_COLUMNS = (*chain.LEG_KEY, "source_account", "security_id")

SNAPSHOT_METRICS = (
    ("pcr_oi", "pcr_oi"),
    ("pcr_volume", "pcr_volume"),
    ("max_pain", "max_pain"),
    ("iv_skew_otm_put", "otm_put_skew"),
    ("iv_skew_otm_call", "otm_call_skew"),
    ("futures_basis", "futures_basis"),
    ("atm_strike", "atm_strike"),
    ("highest_call_oi_strike", "highest_call_oi_strike"),
    ("highest_put_oi_strike", "highest_put_oi_strike"),
    ("highest_call_volume_strike", "highest_call_volume_strike"),
    ("highest_put_volume_strike", "highest_put_volume_strike"),
    ("total_call_oi", "total_call_oi"),
    ("total_put_oi", "total_put_oi"),
    ("total_call_volume", "total_call_volume"),
    ("total_put_volume", "total_put_volume"),
)

PACKET_FIELDS = (
    "underlying_ltp", "pcr_oi", "pcr_volume", "futures_basis", "atm_strike", "total_call_oi", "total_put_oi",
    "total_call_volume", "total_put_volume", "highest_call_oi_strike", "highest_put_oi_strike",
    "highest_call_volume_strike", "highest_put_volume_strike",
)


def unpivot_snapshot_metrics(wide: DataFrame) -> DataFrame:
    """Long rows (metric_name, value) of the non-null snapshot metrics."""
    cols = [F.col(src).cast("double").alias(name) for name, src in SNAPSHOT_METRICS]
    w = wide.select(*chain.SNAPSHOT, *cols)
    long = w.unpivot(list(chain.SNAPSHOT), [n for n, _ in SNAPSHOT_METRICS], "metric_name", "value")
    return long.filter(F.col("value").isNotNull())


def metrics_long(wide: DataFrame, rolling_legs: DataFrame, money: DataFrame) -> DataFrame:
    """All derived metrics in the long layout of the derived-metrics table."""
    snap = unpivot_snapshot_metrics(wide).select(
        *chain.SNAPSHOT,
        "metric_name",
        F.lit(None).cast("double").alias("strike"),
        F.lit(None).cast("string").alias("option_type"),
        "value",
        F.lit(None).cast("string").alias("label"),
    )
    legs = rolling_legs.select(
        *chain.SNAPSHOT, "strike", "option_type",
        F.col("oi_change").cast("double").alias("oi_change"), "volume_zscore",
    ).unpivot([*chain.SNAPSHOT, "strike", "option_type"], ["oi_change", "volume_zscore"], "metric_name", "value")
    legs = legs.filter(F.col("value").isNotNull()).withColumn("label", F.lit(None).cast("string"))
    m = money.filter(F.col("moneyness").isNotNull()).select(
        *chain.SNAPSHOT,
        F.lit("moneyness").alias("metric_name"),
        "strike",
        "option_type",
        F.lit(None).cast("double").alias("value"),
        F.col("moneyness").alias("label"),
    )
    cols = [*chain.SNAPSHOT, "metric_name", "strike", "option_type", "value", "label"]
    return snap.select(*cols).unionByName(legs.select(*cols)).unionByName(m.select(*cols))


def market_packet(wide: DataFrame) -> DataFrame:
    """One wide record per snapshot plus the same fields as JSON text."""
    w = wide.withColumnRenamed("spot", "underlying_ltp")
    packet = F.to_json(
        F.struct(
            F.date_format(F.col("fetched_at"), "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").alias("fetched_at"),
            F.col("expiry").cast("string").alias("expiry"),
            *[F.col(c) for c in PACKET_FIELDS],
        ),
        {"ignoreNullFields": "false"},
    )
    return w.select(*chain.SNAPSHOT, *PACKET_FIELDS, packet.alias("packet"))


class Landed:
    """The landed tables under one folder and the views derived from them."""

    def __init__(self, spark: SparkSession, source_dir: str, share_clean: bool | tuple[str, ...] = False,
                 day: str | None = None, last_day: str | None = None):
        """`share_clean` materialises the clean legs once in the checkpoint folder, given columns only those.

        Jobs that feed several outputs from the clean legs (per-snapshot,
        per-contract and per-leg metrics, reports, heartbeats) set it, so the
        scan, validation and deduplication shuffle run once instead of once
        per consumer; single-output queries keep the fully pipelined plan.

        `day` narrows the scans to what the results of that IST day need: the
        day itself, of chain legs and quotes also the days that rolling
        metrics look back on, of news everything before, as a URL counts once.
        With `last_day` the results are those of all days from `day` to that one.
        """
        self.spark = spark
        self.source_dir = source_dir
        self.share_clean = share_clean
        self.day = day
        self.last_day = last_day or day

    def table(self, name: str) -> DataFrame:
        rows = read_table(self.spark, self.source_dir, name)
        if self.day is None or name == "instruments":
            return rows
        day, last = (F.lit(d).cast("date") for d in (self.day, self.last_day))
        rows = rows.filter(F.col("fetched_at") < ist_instant(F.date_add(last, 1), 0))
        if name == "news_batches":
            return rows
        back = LOOKBACK_DAYS if name in ("chain_legs", "rest_responses") else 0
        return rows.filter(F.col("fetched_at") >= ist_instant(F.date_sub(day, back), 0))

    # Option chain -------------------------------------------------------
    @cached_property
    def leg_tasks(self) -> int:
        """How many tasks share the chain legs: the longer the history, the more."""
        return chain.tasks_for(self.table("chain_legs"))

    @cached_property
    def clean(self) -> DataFrame:
        clean = chain.clean_legs(self.table("chain_legs"), self.leg_tasks)
        if isinstance(self.share_clean, tuple):
            clean = clean.select(*self.share_clean)
        return sinks.cut_lineage(clean) if self.share_clean else clean

    @cached_property
    def clean_by_snapshot(self) -> DataFrame:
        """The clean legs with each snapshot in one task; those read back from the checkpoint folder are dealt out anew."""
        return chain.deal_out(self.clean, self.leg_tasks, *chain.SNAPSHOT) if self.share_clean else self.clean

    @cached_property
    def metrics(self) -> DataFrame:
        return chain.snapshot_metrics(self.clean_by_snapshot)

    @cached_property
    def scan(self) -> DataFrame:
        return instruments.instrument_scan(self.table("instruments"))

    @cached_property
    def futures(self) -> DataFrame:
        dates = self.clean.select("underlying", "trade_date")
        return instruments.nearest_future(dates, self.scan)

    @cached_property
    def futures_quotes(self) -> DataFrame:
        return payloads.futures_quotes(self.table("rest_responses"))

    @cached_property
    def wide_with_future(self) -> DataFrame:
        """Snapshot metrics with trade_date, the nearest future and the futures basis, in one pass."""
        m = self.metrics.withColumn("trade_date", ist_date("fetched_at"))
        m = instruments.with_nearest_future(m, self.scan, list(chain.SNAPSHOT))
        return asof.with_futures_basis(m, self.futures_quotes)

    @cached_property
    def wide(self) -> DataFrame:
        return self.wide_with_future.drop("trade_date", "future_id")

    @cached_property
    def basis(self) -> DataFrame:
        return self.wide.select(*chain.SNAPSHOT, "futures_basis")

    @cached_property
    def rolling_legs(self) -> DataFrame:
        return rolling.rolling_leg_metrics(self.clean, tasks=self.leg_tasks)

    @cached_property
    def moneyness(self) -> DataFrame:
        return chain.moneyness(self.clean_by_snapshot)

    @cached_property
    def metrics_long(self) -> DataFrame:
        return metrics_long(self.wide, self.rolling_legs, self.moneyness)

    # Ticks and quotes ---------------------------------------------------
    @cached_property
    def symbols(self) -> DataFrame:
        # An option's label comes from its latest leg of all days.
        clean = self.clean if self.day is None else Landed(self.spark, self.source_dir).clean
        return instruments.symbol_map(self.table("instruments"), clean)

    @cached_property
    def ticks_labelled(self) -> DataFrame:
        norm = ticks.tick_normalize(self.table("tick_messages"))
        return instruments.symbol_enrich(norm, self.symbols)

    @cached_property
    def clean_ticks(self) -> DataFrame:
        return ticks.tick_dedup(self.ticks_labelled)

    @cached_property
    def ticks_by_id(self) -> DataFrame:
        """The clean ticks labelled by their security id alone, for results that show no display symbol."""
        plain = ticks.tick_normalize(self.table("tick_messages")).withColumn("symbol", F.col("security_id"))
        return ticks.tick_dedup(plain)

    @cached_property
    def quotes(self) -> DataFrame:
        return payloads.quote_flatten(self.table("rest_responses"))

    @cached_property
    def quotes_labelled(self) -> DataFrame:
        return instruments.symbol_enrich(self.quotes, self.symbols)

    @cached_property
    def quote_ticks(self) -> DataFrame:
        return ticks.quote_ticks(self.quotes_labelled)

    @cached_property
    def stored_ticks(self) -> DataFrame:
        return ticks.stored_ticks(self.clean_ticks, self.quote_ticks)

    @cached_property
    def named_ticks(self) -> DataFrame:
        """The stored ticks labelled by the instrument master alone, so no chain leg is read.

        For results that show indices, futures and stocks only: options keep their security id.
        """
        names = instruments.symbol_map(self.table("instruments"), self.table("chain_legs").limit(0))
        pushed = instruments.symbol_enrich(ticks.tick_normalize(self.table("tick_messages")), names)
        return ticks.stored_ticks(ticks.tick_dedup(pushed), ticks.quote_ticks(instruments.symbol_enrich(self.quotes, names)))

    # News and overseas quotes ------------------------------------------
    @cached_property
    def news(self) -> DataFrame:
        return feeds.news_normalize(self.table("news_batches"))

    @cached_property
    def news_stored(self) -> DataFrame:
        return feeds.first_per_url(self.news)

    @cached_property
    def global_changes(self) -> DataFrame:
        return feeds.global_quote_changes(self.table("global_quotes"))

    @cached_property
    def global_minutes(self) -> DataFrame:
        return feeds.minute_dedup(self.global_changes)

    # Heartbeats ---------------------------------------------------------
    @cached_property
    def writes(self) -> DataFrame:
        """One heartbeat event (stream, written_at) per stored row of every table."""
        legs = self.clean.select(
            F.concat(F.lit("option_chain_snapshots:"), F.col("source_account")).alias("stream"),
            F.col("fetched_at").alias("written_at"),
        )
        # Every snapshot stores its totals, which are never null, so each
        # snapshot writes derived metrics.
        snapshots = self.clean.select(*chain.SNAPSHOT).distinct()
        derived = snapshots.select(F.lit("derived_analytics").alias("stream"), F.col("fetched_at").alias("written_at"))
        return self._with_other_writes(legs.unionByName(derived), self.stored_ticks)

    @cached_property
    def watched_writes(self) -> DataFrame:
        """When each stream wrote, without the number of rows: enough for gap checks, in one pass over the legs.

        Streams of options are named by security id, as none of them is watched.
        """
        streams = F.array(F.concat(F.lit("option_chain_snapshots:"), F.col("source_account")), F.lit("derived_analytics"))
        legs = self.clean.select(F.explode(streams).alias("stream"), F.col("fetched_at").alias("written_at"))
        return self._with_other_writes(legs, self.named_ticks)

    def _with_other_writes(self, legs: DataFrame, stored_ticks: DataFrame) -> DataFrame:
        w = [
            legs,
            stored_ticks.select(
                F.concat_ws(":", F.lit("tick_data"), F.col("source_account"), F.col("symbol")).alias("stream"),
                F.col("fetched_at").alias("written_at"),
            ),
            self.global_minutes.select(F.lit("global_indices").alias("stream"), F.col("fetched_at").alias("written_at")),
            self.table("news_batches").select(
                F.lit("news_sentiment").alias("stream"), F.col("fetched_at").alias("written_at")
            ),
        ]
        out = w[0]
        for x in w[1:]:
            out = out.unionByName(x)
        return out.filter(F.col("written_at").isNotNull())
