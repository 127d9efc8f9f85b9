"""Option-chain storage rules and per-snapshot analytics.

A snapshot is one poll of one chain: (underlying, expiry, fetched_at). Clean
legs are hash-partitioned by that key once, and every snapshot metric is then
computed with narrow operators on top of that single exchange: a per-strike
aggregate, window frames over the snapshot, and a final per-snapshot
aggregate. Snapshots are bounded (one vendor payload), so the partitioning
cannot concentrate a hot underlying in one task.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikeline.functions.timecols import ist_date
from strikeline.operators.quality import quality_flags_column, with_chain_validation

SNAPSHOT = ("underlying", "expiry", "fetched_at")
CONTRACT = ("underlying", "expiry", "strike", "option_type")
LEG_KEY = CONTRACT + ("fetched_at",)

#: The snapshot key as windows and groups take it: rows are sorted by it, and the poll time tells most of them
#: apart at once, while names and expiries are nearly always equal.
BY_POLL = ("fetched_at", "underlying", "expiry")

#: So many legs go to one task. Legs compress well when they are shuffled, so that tasks of equal
#: shuffled size would hold millions of them, several times over, in their sorts and windows.
LEGS_PER_TASK = 200_000

CHAIN_COLUMNS = (
    "poll_id", "pos", "fetched_at", "landed_at", "source_account", "underlying", "expiry", "strike",
    "option_type", "ltp", "oi", "prev_oi", "volume", "iv", "delta", "theta", "gamma", "vega", "bid", "ask",
    "underlying_ltp", "security_id",
)


def _is_call() -> Column:
    return F.col("option_type") == "CE"


def _is_put() -> Column:
    return F.col("option_type") == "PE"


def tasks_for(legs: DataFrame) -> int:
    """How many tasks should share these legs, 1 if they are few; counts them, so best asked of a stored table."""
    tasks = math.ceil(legs.count() / LEGS_PER_TASK)
    return max(tasks, legs.sparkSession.sparkContext.defaultParallelism) if tasks > 1 else 1


def deal_out(legs: DataFrame, tasks: int, *key: str) -> DataFrame:
    """Legs partitioned by a key, over just so many tasks; with 1 Spark chooses the number by size."""
    return legs.repartition(tasks, *key) if tasks > 1 else legs.repartition(*key)


def dedup_first_arrival(valid: DataFrame, order: tuple[str, ...], tasks: int = 1) -> DataFrame:
    """Keep the first row per leg key, by `order`, partitioned by snapshot (see `deal_out` for `tasks`).

    Repartitioning by the snapshot key (a subset of the leg key) satisfies the
    window's distribution, so downstream snapshot aggregates reuse this one
    exchange instead of shuffling again.
    """
    w = Window.partitionBy(*BY_POLL, "strike", "option_type").orderBy(*order)
    return (
        deal_out(valid, tasks, *SNAPSHOT)
        .withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn")
    )


def clean_legs(legs: DataFrame, tasks: int = 1) -> DataFrame:
    """The stored chain table: first valid arrival per contract and poll time.

    The account is not in the key. Adds data_quality_flags and the IST
    trade_date; duplicates are not rejects.
    """
    valid = with_chain_validation(legs).filter(F.col("valid")).select(*CHAIN_COLUMNS)
    first = dedup_first_arrival(valid, ("landed_at", "poll_id", "pos"), tasks)
    return first.withColumn("data_quality_flags", quality_flags_column()).withColumn(
        "trade_date", ist_date("fetched_at")
    )


def quality_flags(clean: DataFrame) -> DataFrame:
    return clean.select(*CONTRACT, "fetched_at", F.col("data_quality_flags").alias("flags"))


def _spot_and_atm(spot_col: str = "underlying_ltp") -> tuple[Column, Column]:
    """Window expressions for the snapshot spot and ATM strike.

    Spot is the largest non-null value among the legs; a zero spot means
    missing. ATM is the listed strike nearest spot, ties to the lower strike.
    """
    w = Window.partitionBy(*BY_POLL)
    spot = F.max(spot_col).over(w)
    usable = F.when(spot != 0, spot)
    atm = F.min_by(F.col("strike"), F.struct(F.abs(F.col("strike") - usable), F.col("strike"))).over(w)
    return spot, F.when(usable.isNotNull(), atm)


def with_snapshot_atm(clean: DataFrame) -> DataFrame:
    """Clean legs with the snapshot's spot and atm_strike."""
    spot, atm = _spot_and_atm()
    return clean.withColumn("spot", spot).withColumn("atm_strike", atm)


def strike_table(clean: DataFrame) -> DataFrame:
    """One row per snapshot strike with its call and put sides side by side.

    A clean snapshot holds at most one leg per strike and side, so the
    side-specific maxima below are that leg's values.
    """
    ce, pe = _is_call(), _is_put()
    return clean.groupBy(*BY_POLL, "strike").agg(
        F.max("underlying_ltp").alias("spot_s"),
        F.sum(F.when(ce, F.coalesce(F.col("oi"), F.lit(0)))).alias("c_oi"),
        F.sum(F.when(pe, F.coalesce(F.col("oi"), F.lit(0)))).alias("p_oi"),
        F.sum(F.when(ce, F.coalesce(F.col("volume"), F.lit(0)))).alias("c_vol"),
        F.sum(F.when(pe, F.coalesce(F.col("volume"), F.lit(0)))).alias("p_vol"),
        F.max(F.when(ce, F.col("oi"))).alias("ce_oi"),
        F.max(F.when(pe, F.col("oi"))).alias("pe_oi"),
        F.max(F.when(ce, F.col("volume"))).alias("ce_volume"),
        F.max(F.when(pe, F.col("volume"))).alias("pe_volume"),
        F.max(F.when(ce & (F.col("iv") != 0), F.col("iv"))).alias("ce_iv"),
        F.max(F.when(pe & (F.col("iv") != 0), F.col("iv"))).alias("pe_iv"),
        F.count(F.lit(1)).alias("legs"),
    )


def _with_payout(strikes: DataFrame) -> DataFrame:
    """Writers' payout at expiry if the underlying settles at each strike.

    payout(K) = K*Q(<=K) - SQ(<=K) + SP - K*P with running sums of the oi of
    both sides (Q) and of strike-weighted oi (SQ), and the snapshot's totals of
    put oi (P) and strike-weighted put oi (SP): one order of strikes serves
    calls and puts. Exact decimal arithmetic keeps ties exact, so "ties go to
    the lowest strike" holds; the linear scan replaces a quadratic search.
    """
    k = F.col("strike").cast("decimal(24,6)")
    c = F.coalesce(F.col("c_oi"), F.lit(0)).cast("decimal(24,0)")
    p = F.coalesce(F.col("p_oi"), F.lit(0)).cast("decimal(24,0)")
    snapshot = Window.partitionBy(*BY_POLL)
    up = snapshot.orderBy("strike").rowsBetween(Window.unboundedPreceding, 0)
    return (
        strikes.withColumn("_k", k)
        .withColumn("_q_le", F.sum(c + p).over(up))
        .withColumn("_sq_le", F.sum((c + p) * k).over(up))
        .withColumn("_p", F.sum(p).over(snapshot))
        .withColumn("_sp", F.sum(p * k).over(snapshot))
        .withColumn("payout", F.col("_k") * F.col("_q_le") - F.col("_sq_le") + F.col("_sp") - F.col("_k") * F.col("_p"))
    )


def snapshot_metrics(clean: DataFrame) -> DataFrame:
    """Every per-snapshot metric in one pass over the strike table.

    Columns: spot (as reported), pcr_oi, pcr_volume, max_pain, atm_strike,
    the four totals, the four peak strikes and both iv skews.
    """
    strikes = strike_table(clean)
    spot, atm = _spot_and_atm("spot_s")
    s = _with_payout(strikes).withColumn("spot", spot).withColumn("atm_strike", atm)
    strike = F.col("strike")
    usable_spot = F.when(F.col("spot") != 0, F.col("spot"))
    at_atm = strike == F.col("atm_strike")

    def peak(value: str) -> Column:
        has = F.col(value).isNotNull()
        return F.max_by(F.when(has, strike), F.when(has, F.struct(F.col(value), -strike)))

    agg = s.groupBy(*BY_POLL).agg(
        F.max("spot").alias("spot"),
        F.max("atm_strike").alias("atm_strike"),
        F.coalesce(F.sum("c_oi"), F.lit(0)).cast("long").alias("total_call_oi"),
        F.coalesce(F.sum("p_oi"), F.lit(0)).cast("long").alias("total_put_oi"),
        F.coalesce(F.sum("c_vol"), F.lit(0)).cast("long").alias("total_call_volume"),
        F.coalesce(F.sum("p_vol"), F.lit(0)).cast("long").alias("total_put_volume"),
        F.min_by(strike, F.struct(F.col("payout"), strike)).alias("max_pain"),
        peak("ce_oi").alias("highest_call_oi_strike"),
        peak("pe_oi").alias("highest_put_oi_strike"),
        peak("ce_volume").alias("highest_call_volume_strike"),
        peak("pe_volume").alias("highest_put_volume_strike"),
        F.sum(F.when(at_atm, F.coalesce(F.col("ce_iv"), F.lit(0.0)) + F.coalesce(F.col("pe_iv"), F.lit(0.0)))).alias(
            "_atm_iv_sum"
        ),
        F.sum(
            F.when(at_atm, F.col("ce_iv").isNotNull().cast("int") + F.col("pe_iv").isNotNull().cast("int"))
        ).alias("_atm_iv_n"),
        F.min_by(F.col("ce_iv"), F.when(strike > usable_spot, strike)).alias("_call_iv"),
        F.max_by(F.col("pe_iv"), F.when(strike < usable_spot, strike)).alias("_put_iv"),
    )
    atm_iv = F.when(F.col("_atm_iv_n") > 0, F.col("_atm_iv_sum") / F.col("_atm_iv_n"))
    return agg.select(
        *SNAPSHOT,
        "spot",
        F.try_divide(F.col("total_put_oi"), F.col("total_call_oi")).alias("pcr_oi"),
        F.try_divide(F.col("total_put_volume"), F.col("total_call_volume")).alias("pcr_volume"),
        "max_pain",
        "atm_strike",
        "total_call_oi",
        "total_put_oi",
        "total_call_volume",
        "total_put_volume",
        "highest_call_oi_strike",
        "highest_put_oi_strike",
        "highest_call_volume_strike",
        "highest_put_volume_strike",
        (F.col("_call_iv") - atm_iv).alias("otm_call_skew"),
        (F.col("_put_iv") - atm_iv).alias("otm_put_skew"),
    )


def put_call_ratio(metrics: DataFrame) -> DataFrame:
    return metrics.select(*SNAPSHOT, "pcr_oi", "pcr_volume")


def max_pain(metrics: DataFrame) -> DataFrame:
    return metrics.select(*SNAPSHOT, "max_pain")


def atm_strike(metrics: DataFrame) -> DataFrame:
    return metrics.select(*SNAPSHOT, "spot", "atm_strike")


def iv_skew(metrics: DataFrame) -> DataFrame:
    return metrics.select(*SNAPSHOT, "otm_call_skew", "otm_put_skew")


def chain_totals(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        *SNAPSHOT, "total_call_oi", "total_put_oi", "total_call_volume", "total_put_volume", "atm_strike"
    )


def peak_strikes(metrics: DataFrame) -> DataFrame:
    return metrics.select(
        *SNAPSHOT,
        "highest_call_oi_strike",
        "highest_put_oi_strike",
        "highest_call_volume_strike",
        "highest_put_volume_strike",
    )


def moneyness(clean: DataFrame) -> DataFrame:
    """ATM, ITM or OTM label of every clean leg."""
    legs = with_snapshot_atm(clean)
    strike, spot = F.col("strike"), F.col("spot")
    label = (
        F.when(F.col("atm_strike").isNull(), F.lit(None).cast("string"))
        .when(strike == F.col("atm_strike"), F.lit("ATM"))
        .when((_is_call() & (strike < spot)) | (_is_put() & (strike > spot)), F.lit("ITM"))
        .otherwise(F.lit("OTM"))
    )
    return legs.select(*SNAPSHOT, "strike", "option_type", label.alias("moneyness"))


def option_day_summary(clean: DataFrame) -> DataFrame:
    """End-of-day record per contract and trade date: price range, closing figures, change of open interest.

    A price or volatility of 0 means missing, a volume or open interest of 0
    is real. The change is against the latest earlier day that has a closing
    open interest, however long ago. Days are reduced first, so the window over
    a contract holds one row per day.
    """
    def known(name: str) -> Column:
        return F.when(F.col(name) != 0, F.col(name))

    def last(value: Column) -> Column:
        return F.max_by(value, F.when(value.isNotNull(), F.col("fetched_at")))

    price = known("ltp")
    days = clean.groupBy(*CONTRACT, "trade_date").agg(
        F.min_by(price, F.when(price.isNotNull(), F.col("fetched_at"))).alias("open"),
        F.max(price).alias("high"),
        F.min(price).alias("low"),
        last(price).alias("close"),
        last(F.col("volume")).alias("volume"),
        last(F.col("oi")).alias("close_oi"),
        last(known("iv")).alias("close_iv"),
        F.count(F.lit(1)).alias("snapshots"),
    )
    earlier = Window.partitionBy(*CONTRACT).orderBy("trade_date").rowsBetween(Window.unboundedPreceding, -1)
    change = F.col("close_oi") - F.last("close_oi", ignorenulls=True).over(earlier)
    return days.withColumn("oi_change", change).select(
        *CONTRACT, "trade_date", "open", "high", "low", "close", "volume", "close_oi", "oi_change", "close_iv", "snapshots"
    )
