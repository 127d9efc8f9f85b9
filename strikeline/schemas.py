"""Explicit schemas of the landed tables and of the JSON payloads inside them."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


DEPTH_LEVEL = _struct(("price", DoubleType()), ("quantity", LongType()), ("orders", LongType()))
DEPTH_LIST = ArrayType(DEPTH_LEVEL)
FLAGS = MapType(StringType(), BooleanType())

CHAIN_LEGS = _struct(
    ("poll_id", LongType()),
    ("pos", IntegerType()),
    ("fetched_at", TimestampType()),
    ("landed_at", TimestampType()),
    ("source_account", StringType()),
    ("underlying", StringType()),
    ("expiry", DateType()),
    ("strike", DoubleType()),
    ("option_type", StringType()),
    ("ltp", DoubleType()),
    ("oi", LongType()),
    ("prev_oi", LongType()),
    ("volume", LongType()),
    ("iv", DoubleType()),
    ("delta", DoubleType()),
    ("theta", DoubleType()),
    ("gamma", DoubleType()),
    ("vega", DoubleType()),
    ("bid", DoubleType()),
    ("ask", DoubleType()),
    ("underlying_ltp", DoubleType()),
    ("security_id", StringType()),
)

REST_RESPONSES = _struct(
    ("response_id", LongType()),
    ("fetched_at", TimestampType()),
    ("landed_at", TimestampType()),
    ("source_account", StringType()),
    ("endpoint", StringType()),
    ("request", StringType()),
    ("status_code", IntegerType()),
    ("body", StringType()),
)

FEED_DEPTH_LEVEL = _struct(
    ("bid_price", DoubleType()),
    ("bid_quantity", LongType()),
    ("bid_orders", LongType()),
    ("ask_price", DoubleType()),
    ("ask_quantity", LongType()),
    ("ask_orders", LongType()),
)

TICK_MESSAGES = _struct(
    ("msg_id", LongType()),
    ("fetched_at", TimestampType()),
    ("source_account", StringType()),
    ("security_id", StringType()),
    ("ltp", StringType()),
    ("ltt_epoch", LongType()),
    ("volume", LongType()),
    ("oi", LongType()),
    ("depth", ArrayType(FEED_DEPTH_LEVEL)),
)

ARTICLE = _struct(
    ("title", StringType()),
    ("description", StringType()),
    ("snippet", StringType()),
    ("source", StringType()),
    ("url", StringType()),
    ("published_at", StringType()),
    ("entities", ArrayType(_struct(("sentiment_score", DoubleType())))),
)

NEWS_BATCHES = _struct(
    ("batch_id", LongType()),
    ("fetched_at", TimestampType()),
    ("source_account", StringType()),
    ("articles", ArrayType(ARTICLE)),
)

GLOBAL_QUOTES = _struct(
    ("quote_id", LongType()),
    ("fetched_at", TimestampType()),
    ("source_account", StringType()),
    ("name", StringType()),
    ("ticker", StringType()),
    ("last_price", DoubleType()),
    ("previous_close", DoubleType()),
)

INSTRUMENTS = _struct(
    ("security_id", StringType()),
    ("exch_id", StringType()),
    ("segment", StringType()),
    ("underlying_symbol", StringType()),
    ("instrument_type", StringType()),
    ("sm_expiry_date", StringType()),
    ("display_name", StringType()),
)

REQUEST_LOG = _struct(
    ("request_id", LongType()),
    ("fetched_at", TimestampType()),
    ("source_account", StringType()),
    ("run_id", LongType()),
    ("endpoint_family", StringType()),
    ("endpoint_name", StringType()),
    ("success", BooleanType()),
    ("status_code", IntegerType()),
    ("vendor_status", StringType()),
    ("remarks", StringType()),
    ("latency_ms", LongType()),
    ("attempt", IntegerType()),
    ("rate_limited", BooleanType()),
    ("circuit_state", StringType()),
    ("cooldown_until", TimestampType()),
)

APP_LOG = _struct(
    ("log_id", LongType()),
    ("fetched_at", TimestampType()),
    ("source_account", StringType()),
    ("component", StringType()),
    ("error_message", StringType()),
    ("severity", StringType()),
    ("resolved", BooleanType()),
)

FEED_EVENTS = _struct(
    ("event_id", LongType()),
    ("fetched_at", TimestampType()),
    ("source_account", StringType()),
    ("event", StringType()),
    ("detail", StringType()),
)

GAP_LOG = _struct(
    ("gap_id", LongType()),
    ("fetched_at", TimestampType()),
    ("expected_fetch_time", TimestampType()),
    ("actual_fetch_time", TimestampType()),
    ("data_type", StringType()),
    ("gap_seconds", DoubleType()),
    ("symbol", StringType()),
    ("security_id", StringType()),
    ("severity", StringType()),
    ("resolved_at", TimestampType()),
)

HOLIDAYS = _struct(
    ("holiday_id", LongType()),
    ("exch_id", StringType()),
    ("day", DateType()),
    ("name", StringType()),
)

TABLES: dict[str, StructType] = {
    "chain_legs": CHAIN_LEGS,
    "rest_responses": REST_RESPONSES,
    "tick_messages": TICK_MESSAGES,
    "news_batches": NEWS_BATCHES,
    "global_quotes": GLOBAL_QUOTES,
    "instruments": INSTRUMENTS,
    "request_log": REQUEST_LOG,
    "app_log": APP_LOG,
    "feed_events": FEED_EVENTS,
    "gap_log": GAP_LOG,
    "holidays": HOLIDAYS,
}

# JSON payload schemas: only the fields the jobs read.
CHAIN_LEG_PAYLOAD = _struct(
    ("last_price", DoubleType()),
    ("oi", DoubleType()),
    ("previous_oi", DoubleType()),
    ("volume", DoubleType()),
    ("implied_volatility", DoubleType()),
    (
        "greeks",
        _struct(("delta", DoubleType()), ("theta", DoubleType()), ("gamma", DoubleType()), ("vega", DoubleType())),
    ),
    ("top_bid_price", DoubleType()),
    ("top_ask_price", DoubleType()),
    ("security_id", StringType()),
)

CHAIN_BODY = _struct(
    (
        "data",
        _struct(
            (
                "data",
                _struct(
                    ("last_price", DoubleType()),
                    ("oc", MapType(StringType(), MapType(StringType(), StringType()))),
                ),
            )
        ),
    )
)

CHAIN_REQUEST = _struct(("underlying", StringType()), ("expiry", StringType()))

QUOTE_PAYLOAD = _struct(
    ("last_price", DoubleType()),
    ("last_trade_time", StringType()),
    ("volume", DoubleType()),
    ("oi", DoubleType()),
    ("depth", _struct(("buy", DEPTH_LIST), ("sell", DEPTH_LIST))),
)

QUOTE_BODY = _struct(
    ("data", _struct(("data", MapType(StringType(), MapType(StringType(), QUOTE_PAYLOAD)))))
)

EXPIRY_BODY = _struct(("data", ArrayType(StringType())))
EXPIRY_REQUEST = _struct(("underlying", StringType()))

CANDLE_BODY = _struct(
    (
        "data",
        _struct(
            ("timestamp", ArrayType(DoubleType())),
            ("open", ArrayType(DoubleType())),
            ("high", ArrayType(DoubleType())),
            ("low", ArrayType(DoubleType())),
            ("close", ArrayType(DoubleType())),
            ("volume", ArrayType(DoubleType())),
            ("open_interest", ArrayType(DoubleType())),
        ),
    )
)

CANDLE_REQUEST = _struct(("security_id", StringType()), ("symbol", StringType()), ("interval", StringType()))
