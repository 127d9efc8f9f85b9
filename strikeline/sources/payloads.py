"""Flatten landed broker REST responses into typed rows.

Each response body is parsed once with an explicit JSON schema (`from_json`,
permissive: malformed or truncated text gives null) and exploded with
generators, so flattening is a narrow, per-row transformation that scales
with the number of responses and never leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikeline import schemas


def _ok(responses: DataFrame, endpoint: str) -> DataFrame:
    return responses.filter((F.col("endpoint") == endpoint) & (F.col("status_code") == 200))


def chain_flatten(responses: DataFrame) -> DataFrame:
    """One row per non-empty option leg of every option-chain response."""
    parsed = _ok(responses, "optionchain").select(
        "response_id",
        "fetched_at",
        "landed_at",
        "source_account",
        F.from_json("request", schemas.CHAIN_REQUEST).alias("req"),
        F.from_json("body", schemas.CHAIN_BODY).alias("b"),
    )
    chain = parsed.select(
        "*",
        F.col("b.data.data.last_price").alias("spot"),
        F.col("b.data.data.oc").alias("oc"),
    ).filter(F.col("b.data.data").isNotNull())
    strikes = chain.select("*", F.explode("oc").alias("strike_key", "sides"))
    sides = strikes.select("*", F.explode("sides").alias("side", "leg_text"))
    legs = sides.filter(F.col("side").isin("ce", "pe") & F.col("leg_text").isNotNull()).withColumn(
        "leg", F.from_json("leg_text", schemas.CHAIN_LEG_PAYLOAD)
    )
    legs = legs.filter(F.col("leg_text").startswith("{") & (F.trim(F.regexp_replace("leg_text", r"\s", "")) != "{}"))
    return legs.select(
        "response_id",
        "fetched_at",
        "landed_at",
        "source_account",
        F.col("req.underlying").alias("underlying"),
        F.try_to_date(F.col("req.expiry"), "yyyy-MM-dd").alias("expiry") if hasattr(F, "try_to_date") else F.expr(
            "try_to_timestamp(req.expiry, 'yyyy-MM-dd')"
        ).cast("date").alias("expiry"),
        F.col("strike_key").try_cast("double").alias("strike"),
        F.when(F.col("side") == "ce", F.lit("CE")).otherwise(F.lit("PE")).alias("option_type"),
        F.col("leg.last_price").alias("ltp"),
        F.col("leg.oi").cast("long").alias("oi"),
        F.col("leg.previous_oi").cast("long").alias("prev_oi"),
        F.col("leg.volume").cast("long").alias("volume"),
        F.col("leg.implied_volatility").alias("iv"),
        F.col("leg.greeks.delta").alias("delta"),
        F.col("leg.greeks.theta").alias("theta"),
        F.col("leg.greeks.gamma").alias("gamma"),
        F.col("leg.greeks.vega").alias("vega"),
        F.col("leg.top_bid_price").alias("bid"),
        F.col("leg.top_ask_price").alias("ask"),
        F.col("spot").alias("underlying_ltp"),
        F.col("leg.security_id").alias("security_id"),
    )


def ist_wall_text_to_instant(text: Column, pattern: str = "dd/MM/yyyy HH:mm:ss") -> Column:
    """Parse IST wall-clock text into an instant; malformed text gives null.

    The offset is appended to the text, so parsing is independent of the
    session time zone.
    """
    return F.try_to_timestamp(F.concat(text, F.lit(" +05:30")), F.lit(pattern + " XXX"))


def quote_flatten(responses: DataFrame) -> DataFrame:
    """One tick per instrument of every market-quote response."""
    parsed = _ok(responses, "marketquote").select(
        "response_id",
        "fetched_at",
        "source_account",
        F.from_json("body", schemas.QUOTE_BODY).alias("b"),
    )
    segments = parsed.select("*", F.explode(F.col("b.data.data")).alias("segment", "instruments"))
    quotes = segments.select("*", F.explode("instruments").alias("security_id", "q"))

    def depth(side: str) -> Column:
        return F.transform(
            F.col(f"q.depth.{side}"),
            lambda lv: F.struct(lv["price"].alias("price"), lv["quantity"].alias("quantity"), lv["orders"].alias("orders")),
        )

    return quotes.select(
        "response_id",
        "fetched_at",
        F.concat(F.col("source_account"), F.lit("_quote")).alias("source_account"),
        "segment",
        "security_id",
        F.col("q.last_price").alias("ltp"),
        ist_wall_text_to_instant(F.col("q.last_trade_time")).alias("ltt"),
        F.col("q.volume").cast("long").alias("volume"),
        F.col("q.oi").cast("long").alias("oi"),
        depth("buy").alias("bid_depth"),
        depth("sell").alias("ask_depth"),
    )


def futures_quotes(responses: DataFrame, segment: str = "NSE_FNO") -> DataFrame:
    """Usable polled futures prices: (security_id, fetched_at, price), price non-null and non-zero."""
    q = quote_flatten(responses)
    return q.filter((F.col("segment") == segment) & F.col("ltp").isNotNull() & (F.col("ltp") != 0)).select(
        "security_id", "fetched_at", F.col("ltp").alias("price"), "response_id"
    )


def expiry_lists(responses: DataFrame) -> DataFrame:
    """Expiry-list responses with the requested underlying and the raw date texts."""
    parsed = _ok(responses, "expirylist").select(
        "response_id",
        "fetched_at",
        F.from_json("request", schemas.EXPIRY_REQUEST).alias("req"),
        F.from_json("body", schemas.EXPIRY_BODY).alias("b"),
    )
    return parsed.filter(F.col("b.data").isNotNull()).select(
        "response_id", "fetched_at", F.col("req.underlying").alias("underlying"), F.col("b.data").alias("expiries")
    )


def candles_unzip(responses: DataFrame) -> DataFrame:
    """One price bar per timestamp entry of every intraday candle response.

    Arrays are indexed by the timestamp position with `get`, so a short array
    pads with null and surplus entries are ignored.
    """
    parsed = _ok(responses, "intraday").select(
        "response_id",
        "fetched_at",
        "landed_at",
        "source_account",
        F.from_json("request", schemas.CANDLE_REQUEST).alias("req"),
        F.from_json("body", schemas.CANDLE_BODY).alias("b"),
    )
    bars = parsed.filter(F.col("b.data").isNotNull()).select(
        "*", F.posexplode(F.col("b.data.timestamp")).alias("i", "ts")
    )

    def at(name: str) -> Column:
        return F.get(F.col(f"b.data.{name}"), F.col("i"))

    return bars.select(
        "response_id",
        "fetched_at",
        "source_account",
        F.col("req.security_id").alias("security_id"),
        F.col("req.symbol").alias("symbol"),
        F.col("req.interval").alias("interval"),
        F.timestamp_micros((F.col("ts") * F.lit(1_000_000)).cast("long")).alias("bar_timestamp"),
        at("open").alias("open"),
        at("high").alias("high"),
        at("low").alias("low"),
        at("close").alias("close"),
        at("volume").cast("long").alias("volume"),
        at("open_interest").cast("long").alias("oi"),
        F.col("i").alias("entry"),
    )


def nearest_expiry(lists: DataFrame) -> DataFrame:
    """Earliest valid YYYY-MM-DD entry on or after the IST date of the poll; junk is skipped."""
    from strikeline.functions.timecols import ist_date

    dates = F.transform(
        F.col("expiries"),
        lambda e: F.when(e.rlike(r"^\d{4}-\d{2}-\d{2}$"), F.try_to_date(e, "yyyy-MM-dd")),
    )
    today = ist_date("fetched_at")
    usable = F.filter(dates, lambda d: d.isNotNull() & (d >= today))
    return lists.select("response_id", "underlying", "fetched_at", F.array_min(usable).alias("nearest_expiry"))
