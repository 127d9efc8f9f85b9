"""Instrument-master lookups: typed scan, id resolution, futures roll, labels.

The instrument master is a dimension: its size follows the listed universe,
not the market data. Lookups are plain joins and Spark's adaptive execution
turns them into broadcast joins when the measured side is under the
broadcast threshold; no side is forced into memory by a hint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strikeline import config
from strikeline.functions.timecols import ist_date

CASH_TYPES = ("INDEX", "EQUITY")
FUTURE_TYPES = ("FUTIDX", "FUTSTK", "FUTCUR")


def instrument_scan(instruments: DataFrame) -> DataFrame:
    """The six used columns with a typed expiry from the leading YYYY-MM-DD."""
    lead = F.regexp_extract(F.col("sm_expiry_date"), r"^(\d{4}-\d{2}-\d{2})", 1)
    expiry = F.when(lead != "", F.try_to_date(lead, "yyyy-MM-dd"))
    return instruments.select(
        "exch_id", "segment", "underlying_symbol", "instrument_type", "security_id", expiry.alias("expiry")
    )


def resolve_ids(symbols: DataFrame, instruments: DataFrame, types: tuple[str, ...] = CASH_TYPES,
                exch_id: str = "NSE", symbol_col: str = "underlying") -> DataFrame:
    """Resolve each symbol to its unique security id among `types` on one exchange.

    status is ok (one distinct id), missing (none) or ambiguous (several);
    repeated master rows do not count twice.
    """
    candidates = (
        instruments.filter((F.col("exch_id") == exch_id) & F.col("instrument_type").isin(*types))
        .select(F.col("underlying_symbol").alias("_sym"), "security_id")
        .distinct()
    )
    ids = candidates.groupBy("_sym").agg(
        F.count("security_id").alias("n_ids"), F.min("security_id").alias("_only")
    )
    joined = symbols.join(ids, symbols[symbol_col] == ids["_sym"], "left")
    n = F.coalesce(F.col("n_ids"), F.lit(0)).cast("long")
    status = F.when(n == 1, "ok").when(n == 0, "missing").otherwise("ambiguous")
    return joined.select(
        *symbols.columns,
        F.when(n == 1, F.col("_only")).alias("security_id"),
        status.alias("status"),
        n.alias("n_ids"),
    )


def resolve_security(legs: DataFrame, instruments: DataFrame) -> DataFrame:
    underlyings = legs.select("underlying").distinct()
    return resolve_ids(underlyings, instruments)


def nearest_future(dates: DataFrame, scan: DataFrame, exch_id: str = "NSE", segment: str = "D") -> DataFrame:
    """Nearest-expiring future per (underlying, trade_date), rolling on expiry.

    A range join on expiry >= trade_date, equi-keyed by underlying; the
    candidate list per underlying is a handful of listed contracts.
    """
    futs = scan.filter(
        (F.col("exch_id") == exch_id)
        & (F.col("segment") == segment)
        & F.col("instrument_type").startswith("FUT")
        & F.col("expiry").isNotNull()
    ).select(F.col("underlying_symbol").alias("_u"), F.col("security_id").alias("_id"), F.col("expiry").alias("_exp"))
    d = dates.select("underlying", "trade_date").distinct()
    cand = d.join(futs, (d["underlying"] == futs["_u"]) & (futs["_exp"] >= d["trade_date"]), "left")
    best = cand.groupBy("underlying", "trade_date").agg(
        F.min(F.when(F.col("_id").isNotNull(), F.struct(F.col("_exp"), F.col("_id")))).alias("_b")
    )
    return best.select(
        "underlying", "trade_date", F.col("_b._id").alias("future_id"), F.col("_b._exp").alias("future_expiry")
    )


def futures_candidates(scan: DataFrame, exch_id: str = "NSE", segment: str = "D") -> DataFrame:
    """Listed futures with a usable expiry: (_u underlying, _id, _exp)."""
    return scan.filter(
        (F.col("exch_id") == exch_id)
        & (F.col("segment") == segment)
        & F.col("instrument_type").startswith("FUT")
        & F.col("expiry").isNotNull()
    ).select(F.col("underlying_symbol").alias("_u"), F.col("security_id").alias("_id"), F.col("expiry").alias("_exp"))


def with_nearest_future(rows: DataFrame, scan: DataFrame, row_key: list[str]) -> DataFrame:
    """Add future_id, the nearest future of each row's underlying on its trade_date.

    The candidate table is the listed futures, a dimension; after the join
    the choice is a window over the rows' own key, which reuses the rows'
    existing partitioning instead of joining a per-date table back.
    """
    futs = futures_candidates(scan)
    cand = rows.join(futs, (rows["underlying"] == futs["_u"]) & (futs["_exp"] >= rows["trade_date"]), "left")
    w = Window.partitionBy(*row_key).orderBy(F.col("_exp").asc_nulls_last(), F.col("_id"))
    return (
        cand.withColumn("_rn", F.row_number().over(w))
        .filter(F.col("_rn") == 1)
        .drop("_rn", "_u", "_exp")
        .withColumnRenamed("_id", "future_id")
    )


def continuous_future(quotes: DataFrame, scan: DataFrame) -> DataFrame:
    """The price of each underlying's nearest future over time, rolling to the next contract after expiry.

    Each contract serves the dates after the previous expiry up to its own, so
    a quote meets its underlying by security id and date. A roll can only
    happen between two days with quotes: contracts are compared day by day, not
    over an underlying's whole history. Prices are not adjusted at a roll.
    """
    listed = futures_candidates(scan).filter(F.col("_u").isNotNull()).groupBy("_u", "_exp").agg(F.min("_id").alias("_id"))
    before = F.lag("_exp").over(Window.partitionBy("_u").orderBy("_exp"))
    served = listed.withColumn("_after", before)
    q = quotes.withColumn("day", ist_date("fetched_at"))
    on_duty = (
        (q["security_id"] == served["_id"]) & (q["day"] <= served["_exp"]) & (served["_after"].isNull() | (q["day"] > served["_after"]))
    )
    prices = q.join(served, on_duty).groupBy(F.col("_u").alias("underlying"), "day", "fetched_at").agg(
        F.first("_id").alias("future_id"), F.first("_exp").alias("future_expiry"), F.max("price").alias("price")
    )
    days = prices.groupBy("underlying", "day").agg(F.min("fetched_at").alias("fetched_at"), F.first("future_id").alias("_new"))
    old = F.lag("_new").over(Window.partitionBy("underlying").orderBy("day"))
    rolls = days.withColumn("_old", old).filter(F.col("_old") != F.col("_new")).select("underlying", "fetched_at", F.lit(True).alias("_rolled"))
    return prices.join(rolls, ["underlying", "fetched_at"], "left").select(
        "underlying", "fetched_at", "future_id", "future_expiry", "price", F.coalesce("_rolled", F.lit(False)).alias("rolled")
    )


def id_drift(
    instruments: DataFrame,
    index_symbol: str = config.INDEX_SYMBOL,
    index_expected_id: str = config.INDEX_EXPECTED_ID,
    stocks: tuple[str, ...] = config.HEAVYWEIGHT_STOCKS,
) -> DataFrame:
    """Start-up check of the known ids: the index must match, the stocks must resolve."""
    spark = instruments.sparkSession
    idx = resolve_ids(
        spark.createDataFrame([(index_symbol, index_expected_id)], "name string, expected_id string"),
        instruments, ("INDEX",), symbol_col="name",
    )
    stk = resolve_ids(
        spark.createDataFrame([(s, None) for s in stocks], "name string, expected_id string"),
        instruments, ("EQUITY",), symbol_col="name",
    )
    both = idx.unionByName(stk)
    status = F.when(
        (F.col("status") == "ok") & F.col("expected_id").isNotNull() & (F.col("security_id") != F.col("expected_id")),
        F.lit("drift"),
    ).otherwise(F.col("status"))
    return both.select("name", "expected_id", F.col("security_id").alias("resolved_id"), status.alias("status"))


def symbol_map(instruments: DataFrame, clean: DataFrame) -> DataFrame:
    """security_id -> display symbol, from the master, else from chain legs.

    Cash and index ids map to their symbol, futures to `<symbol>_FUT`, option
    ids to strike text and side of their latest clean leg, e.g. 24000.0CE.
    """
    m = instruments.groupBy("security_id").agg(
        F.min(F.when(F.col("instrument_type").isin(*CASH_TYPES), F.col("underlying_symbol"))).alias("_cash"),
        F.min(F.when(F.col("instrument_type").isin(*FUTURE_TYPES), F.col("underlying_symbol"))).alias("_fut"),
    )
    m = m.select(
        "security_id",
        F.coalesce(F.col("_cash"), F.concat(F.col("_fut"), F.lit("_FUT"))).alias("_master_symbol"),
    ).filter(F.col("_master_symbol").isNotNull())
    opts = (
        clean.filter(F.col("security_id").isNotNull())
        .groupBy("security_id")
        .agg(F.max_by(F.struct("strike", "option_type"), F.col("fetched_at")).alias("_leg"))
        .select(
            "security_id",
            F.concat(F.col("_leg.strike").cast("string"), F.col("_leg.option_type")).alias("_option_symbol"),
        )
    )
    return m.join(opts, "security_id", "full").select(
        "security_id", F.coalesce(F.col("_master_symbol"), F.col("_option_symbol")).alias("mapped_symbol")
    )


def symbol_enrich(rows: DataFrame, symbols: DataFrame) -> DataFrame:
    """Add `symbol` to rows keyed by security_id, falling back to the id itself."""
    out = rows.join(symbols, "security_id", "left")
    return out.withColumn("symbol", F.coalesce(F.col("mapped_symbol"), F.col("security_id"))).drop("mapped_symbol")
