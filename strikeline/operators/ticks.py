"""Pushed feed messages and polled quotes as validated, deduplicated ticks.

Normalising, labelling and validating are per-row expressions; the only
exchange is the deduplication on the storage key (security_id, account,
arrival time), whose groups are repeats of one message and so stay tiny even
for the hottest security.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikeline import config
from strikeline.functions.timecols import ist_date, ist_instant, seconds_between
from strikeline.operators.quality import validate_ticks_column

TICK_KEY = ("security_id", "source_account", "fetched_at")
_NUMBER = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def _side(depth: Column, side: str) -> Column:
    return F.transform(
        depth,
        lambda d: F.struct(
            d[f"{side}_price"].alias("price"), d[f"{side}_quantity"].alias("quantity"), d[f"{side}_orders"].alias("orders")
        ),
    )


def parse_price_text(text: Column) -> tuple[Column, Column]:
    """(price, bad): empty or null text is a missing price; other non-numbers are bad."""
    t = F.trim(text)
    present = text.isNotNull() & (t != "")
    # Spark works out each mention of the match anew, so there is just one.
    finite = present & t.rlike(_NUMBER) & (F.abs(t.try_cast("double")) < F.lit(float("inf")))
    return F.when(finite, t.try_cast("double")), present & ~F.coalesce(finite, F.lit(False))


def tick_normalize(messages: DataFrame) -> DataFrame:
    """Typed price, corrected trade time and split depth for every message with an id."""
    ltp, bad = parse_price_text(F.col("ltp"))
    e = F.col("ltt_epoch")
    ltt = F.when(e > 0, F.timestamp_seconds(e - F.lit(config.IST_OFFSET_SECONDS)))
    return messages.filter(F.col("security_id").isNotNull()).select(
        "msg_id",
        "fetched_at",
        "source_account",
        "security_id",
        ltp.alias("ltp"),
        bad.alias("ltp_bad"),
        ltt.alias("ltt"),
        "volume",
        "oi",
        _side(F.col("depth"), "bid").alias("bid_depth"),
        _side(F.col("depth"), "ask").alias("ask_depth"),
    )


def with_tick_validity(labelled: DataFrame) -> DataFrame:
    if "ltp_bad" not in labelled.columns:
        labelled = labelled.withColumn("ltp_bad", F.lit(False))
    return labelled.withColumn("valid", validate_ticks_column())


def dedup_ticks(valid: DataFrame, order: str) -> DataFrame:
    """One row per storage key: the least `order` value wins."""
    w = Window.partitionBy(*TICK_KEY).orderBy(F.col(order))
    return valid.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


TICK_COLUMNS = (
    "msg_id", "fetched_at", "source_account", "security_id", "symbol", "ltp", "ltt", "volume", "oi",
    "bid_depth", "ask_depth",
)

QUOTE_TICK_COLUMNS = (
    "response_id", "fetched_at", "source_account", "segment", "security_id", "symbol", "ltp", "ltt", "volume", "oi",
)


def tick_dedup(labelled: DataFrame) -> DataFrame:
    """Valid pushed ticks, first message per key, with the IST trade_date."""
    valid = with_tick_validity(labelled).filter("valid")
    return dedup_ticks(valid, "msg_id").select(*TICK_COLUMNS).withColumn("trade_date", ist_date("fetched_at"))


def quote_ticks(labelled_quotes: DataFrame) -> DataFrame:
    """Valid polled quote ticks, least response id per key, with the IST trade_date."""
    valid = with_tick_validity(labelled_quotes).filter("valid")
    return dedup_ticks(valid, "response_id").select(*QUOTE_TICK_COLUMNS).withColumn(
        "trade_date", ist_date("fetched_at")
    )


def stored_ticks(ticks: DataFrame, quotes: DataFrame) -> DataFrame:
    """Pushed and polled ticks as the tick table holds them."""
    cols = ["fetched_at", "source_account", "security_id", "symbol", "ltp", "volume", "oi", "trade_date"]
    return ticks.select(*cols).unionByName(quotes.select(*cols))


def latest_state(ticks: DataFrame, lifetime_seconds: int = config.TICK_LIFETIME_SECONDS) -> DataFrame:
    """Latest clean tick per security as of each session close, within the lifetime.

    The look-back window lies inside the close's own IST date, so it is a
    filter on each tick's own trade_date followed by a keyed arg-max.
    """
    as_of = ist_instant(F.col("trade_date"), config.SESSION_CLOSE_SECONDS)
    df = ticks.withColumn("as_of", as_of)
    age = seconds_between(F.col("as_of"), F.col("fetched_at"))
    df = df.filter((age >= 0) & (age <= lifetime_seconds))
    best = df.groupBy("trade_date", "security_id").agg(
        F.max_by(
            F.struct("as_of", "msg_id", "fetched_at", "ltp", "volume", "oi"), F.struct("fetched_at", "msg_id")
        ).alias("_b")
    )
    return best.select(
        "trade_date",
        "security_id",
        F.col("_b.as_of").alias("as_of"),
        F.col("_b.msg_id").alias("msg_id"),
        F.col("_b.fetched_at").alias("fetched_at"),
        F.col("_b.ltp").alias("ltp"),
        F.col("_b.volume").alias("volume"),
        F.col("_b.oi").alias("oi"),
        seconds_between(F.col("_b.as_of"), F.col("_b.fetched_at")).alias("age_seconds"),
    )
