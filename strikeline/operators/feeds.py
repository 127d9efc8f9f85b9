"""News articles and overseas market quotes.

All per-article and per-quote work is column expressions over exploded
arrays; deduplication is a keyed arg-min, so each step is one narrow stage
plus at most one shuffle on its own key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strikeline import config
from strikeline.functions.numeric import round_half_even_exact
from strikeline.functions.timecols import floor_seconds, in_market_hours, minute_floor


def sentiment_columns(entities: Column, threshold: float = config.SENTIMENT_THRESHOLD) -> tuple[Column, Column]:
    """Mean of the non-null entity scores to 4 places, and its label."""
    scores = F.filter(F.transform(entities, lambda e: e["sentiment_score"]), lambda s: s.isNotNull())
    n = F.size(scores)
    total = F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + s)
    score = F.when(entities.isNotNull() & (n > 0), round_half_even_exact(total / n, 4))
    label = (
        F.when(score > threshold, F.lit("positive"))
        .when(score < -threshold, F.lit("negative"))
        .when(score.isNotNull(), F.lit("neutral"))
    )
    return score, label


def articles(batches: DataFrame) -> DataFrame:
    """One row per landed article with its position in the poll."""
    return batches.select(
        "batch_id", "fetched_at", "source_account", F.posexplode("articles").alias("idx", "a")
    )


def news_sentiment_score(batches: DataFrame) -> DataFrame:
    a = articles(batches)
    score, label = sentiment_columns(F.col("a.entities"))
    return a.select("batch_id", "idx", score.alias("sentiment_score"), label.alias("sentiment"))


def _parse_iso(text: Column) -> Column:
    """ISO-8601 date-time text with a zone (Z or an offset); anything else gives null."""
    t = F.trim(text)
    ok = t.rlike(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}:?\d{2})$")
    # In the form that Spark reads: microseconds at most, and a colon in the offset.
    plain = F.regexp_replace(F.regexp_replace(t, r"(\.\d{6})\d+", "$1"), r"([+-]\d{2})(\d{2})$", "$1:$2")
    return F.when(ok, F.try_to_timestamp(plain))


def news_normalize(batches: DataFrame) -> DataFrame:
    """Articles with a URL: cut headline and summary, parsed time and sentiment."""
    a = articles(batches).filter(F.col("a.url").isNotNull() & (F.col("a.url") != ""))
    score, label = sentiment_columns(F.col("a.entities"))
    desc, snip = F.col("a.description"), F.col("a.snippet")
    summary = F.coalesce(F.when(desc != "", desc), F.when(snip != "", snip), F.lit(""))
    return a.select(
        "batch_id",
        "idx",
        "fetched_at",
        F.substring(F.col("a.title"), 1, config.HEADLINE_CHARS).alias("headline"),
        F.substring(summary, 1, config.SUMMARY_CHARS).alias("summary"),
        F.col("a.source").alias("source"),
        F.col("a.url").alias("url"),
        _parse_iso(F.col("a.published_at")).alias("published_at"),
        score.alias("sentiment_score"),
        label.alias("sentiment"),
    )


NEWS_COLUMNS = (
    "url", "batch_id", "idx", "fetched_at", "headline", "summary", "source", "published_at", "sentiment_score",
    "sentiment",
)


def first_per_url(normalized: DataFrame) -> DataFrame:
    """The first article carrying each URL, in poll order (fetched_at, batch, position)."""
    best = normalized.groupBy("url").agg(
        F.min(F.struct("fetched_at", "batch_id", "idx", *[c for c in NEWS_COLUMNS if c not in
                                                          ("url", "fetched_at", "batch_id", "idx")])).alias("_f")
    )
    return best.select("url", *[F.col(f"_f.{c}").alias(c) for c in NEWS_COLUMNS if c != "url"])


def skipped_per_poll(normalized: DataFrame, stored: DataFrame) -> DataFrame:
    """Per poll, articles whose URL was already stored by an earlier article."""
    firsts = stored.select("url", F.col("batch_id").alias("_fb"), F.col("idx").alias("_fi"))
    j = normalized.join(firsts, "url")
    dup = ~((F.col("batch_id") == F.col("_fb")) & (F.col("idx") == F.col("_fi")))
    return j.groupBy("batch_id").agg(
        F.first("fetched_at").alias("fetched_at"), F.count_if(dup).alias("skipped")
    )


def duplicate_key_audit(normalized: DataFrame) -> DataFrame:
    per_url = normalized.groupBy("url").agg(F.count(F.lit(1)).alias("n"))
    return per_url.agg(
        F.count_if(F.col("n") > 1).cast("long").alias("duplicate_urls"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("rows"),
    )


def change_pct(value: Column, prev: Column) -> Column:
    return F.when(prev.isNotNull() & (prev != 0), (value - prev) / prev * 100)


def global_quote_changes(quotes: DataFrame) -> DataFrame:
    q = quotes.filter(F.col("last_price").isNotNull())
    return q.select(
        "quote_id",
        "fetched_at",
        "source_account",
        F.col("name").alias("symbol"),
        F.col("last_price").alias("value"),
        change_pct(F.col("last_price"), F.col("previous_close")).alias("change_pct"),
    )


def minute_dedup(changes: DataFrame) -> DataFrame:
    """First quote per symbol and UTC minute."""
    df = changes.withColumn("minute", minute_floor("fetched_at"))
    best = df.groupBy("symbol", "minute").agg(
        F.min(F.struct("fetched_at", "quote_id", "source_account", "value", "change_pct")).alias("_f")
    )
    return best.select(
        "symbol",
        "minute",
        F.col("_f.quote_id").alias("quote_id"),
        F.col("_f.fetched_at").alias("fetched_at"),
        F.col("_f.source_account").alias("source_account"),
        F.col("_f.value").alias("value"),
        F.col("_f.change_pct").alias("change_pct"),
    )


def usdinr_fallback(quotes: DataFrame, symbol: str = config.CURRENCY_SYMBOL,
                    holidays: tuple[str, ...] = ()) -> DataFrame:
    """Per five-minute cycle: the broker's quote outside market hours if usable, else the external one."""
    q = quotes.filter(F.col("name") == symbol).withColumn("cycle", floor_seconds("fetched_at", 300))
    broker_ok = (F.col("source_account") == "acct1") & F.col("last_price").isNotNull() & (F.col("last_price") != 0)
    ext_ok = (F.col("source_account") == "ext") & F.col("last_price").isNotNull()
    row = F.struct("fetched_at", "quote_id", "last_price", "previous_close")
    per = q.groupBy("cycle").agg(
        F.min(F.when(broker_ok, row)).alias("_b"),
        F.min(F.when(ext_ok, row)).alias("_e"),
    )
    use_broker = ~in_market_hours(F.col("cycle"), holidays) & F.col("_b").isNotNull()
    win = F.when(use_broker, F.col("_b")).otherwise(F.col("_e"))
    out = per.select(
        "cycle",
        win.alias("_w"),
        F.when(use_broker, F.lit("broker")).when(F.col("_e").isNotNull(), F.lit("external")).alias("source"),
    ).filter(F.col("_w").isNotNull())
    return out.select(
        "cycle",
        F.col("_w.quote_id").alias("quote_id"),
        "source",
        F.col("_w.last_price").alias("value"),
        F.col("_w.previous_close").alias("previous_close"),
        change_pct(F.col("_w.last_price"), F.col("_w.previous_close")).alias("change_pct"),
        F.col("_w.fetched_at").alias("fetched_at"),
    )


def global_indices(changes: DataFrame, quotes: DataFrame, symbol: str = config.CURRENCY_SYMBOL) -> DataFrame:
    """Stored overseas rows: per-minute firsts, USD/INR from the preferred source."""
    others = minute_dedup(changes.filter(F.col("symbol") != symbol)).select(
        "symbol", "minute", "quote_id", "fetched_at", "value", "change_pct"
    )
    fx = usdinr_fallback(quotes, symbol).select(
        F.lit(symbol).alias("symbol"),
        minute_floor("fetched_at").alias("minute"),
        "quote_id",
        "fetched_at",
        "value",
        "change_pct",
    )
    return others.unionByName(fx)
