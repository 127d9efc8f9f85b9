"""Daily operations report: counts, completeness and a verdict per IST day.

Every part is one grouped aggregate keyed by IST day, left-joined onto a day
spine so that empty days are still reported and graded. Spines hold one row
per calendar day and are built from the data's own date range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikeline import config
from strikeline.functions.timecols import ist_date, ist_instant, is_market_day, micros_between

SESSION_SECONDS = config.SESSION_LENGTH_SECONDS


def day_spine(df: DataFrame, ts: str = "fetched_at") -> DataFrame:
    """Every IST date from the earliest to the latest IST date of `ts`."""
    b = df.agg(F.min(ist_date(ts)).alias("lo"), F.max(ist_date(ts)).alias("hi"))
    return b.filter(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("day"))


def _day(ts: str = "fetched_at") -> Column:
    return ist_date(ts).alias("day")


def cycle_counts(spine: DataFrame, clean: DataFrame, metrics_long: DataFrame, ticks: DataFrame) -> DataFrame:
    """Stored chain rows and cycles, derived rows and cycles, quote cycles and index ticks per day."""
    chain = clean.groupBy(_day()).agg(
        F.count(F.lit(1)).alias("option_chain_rows"), F.count_distinct("fetched_at").alias("option_chain_cycles")
    )
    derived = metrics_long.groupBy(_day()).agg(
        F.count(F.lit(1)).alias("derived_rows"), F.count_distinct("fetched_at").alias("derived_cycles")
    )
    t = ticks.groupBy(_day()).agg(
        F.count_distinct(F.when(F.col("source_account") == "acct1_quote", F.col("fetched_at"))).alias("quote_cycles"),
        F.count_if((F.col("source_account") == "acct1_ws") & (F.col("symbol") == config.INDEX_SYMBOL)).alias(
            "ws_index_rows"
        ),
    )
    out = spine.join(chain, "day", "left").join(derived, "day", "left").join(t, "day", "left")
    cols = ["option_chain_rows", "option_chain_cycles", "derived_rows", "derived_cycles", "quote_cycles", "ws_index_rows"]
    return out.select("day", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def tick_counts(ticks: DataFrame) -> DataFrame:
    return ticks.groupBy(_day(), "source_account", "symbol").agg(F.count(F.lit(1)).cast("long").alias("ticks"))


def feed_counts(spine: DataFrame, globals_dedup: DataFrame, news_stored: DataFrame, app_log: DataFrame) -> DataFrame:
    g = globals_dedup.groupBy(_day(), "symbol").agg(F.count(F.lit(1)).alias("rows")).select(
        "day", F.concat(F.lit("global_indices:"), F.col("symbol")).alias("feed"), "rows"
    )
    news = spine.join(news_stored.groupBy(_day()).agg(F.count(F.lit(1)).alias("rows")), "day", "left").select(
        "day", F.lit("news").alias("feed"), F.coalesce(F.col("rows"), F.lit(0)).alias("rows")
    )
    errs = spine.join(app_log.groupBy(_day()).agg(F.count(F.lit(1)).alias("rows")), "day", "left").select(
        "day", F.lit("error_rows").alias("feed"), F.coalesce(F.col("rows"), F.lit(0)).alias("rows")
    )
    out = g.unionByName(news).unionByName(errs)
    return out.select("day", "feed", F.col("rows").cast("long").alias("rows"))


def api_counts(log: DataFrame) -> DataFrame:
    return log.groupBy(_day(), "source_account", "endpoint_family").agg(
        F.count(F.lit(1)).cast("long").alias("requests"),
        F.count_if(F.col("rate_limited")).cast("long").alias("rate_limited"),
    )


def api_latency(log: DataFrame) -> DataFrame:
    per = log.groupBy(_day()).agg(F.avg("latency_ms").alias("_m"), F.max("latency_ms").alias("max_latency_ms"))
    return day_spine(log).join(per, "day", "left").select(
        "day", F.round(F.col("_m"), 1).alias("mean_latency_ms"), F.col("max_latency_ms").cast("long")
    )


REJECT_PATTERN = "%rejected on validation%"


def reject_counts(app_log: DataFrame) -> DataFrame:
    spine = day_spine(app_log)
    hits = app_log.filter(F.col("error_message").ilike(REJECT_PATTERN))
    per_comp = hits.groupBy(_day(), "component").agg(F.count(F.lit(1)).alias("rows"))
    total = spine.join(hits.groupBy(_day()).agg(F.count(F.lit(1)).alias("rows")), "day", "left").select(
        "day", F.lit(None).cast("string").alias("component"), F.coalesce(F.col("rows"), F.lit(0)).alias("rows")
    )
    return total.unionByName(per_comp).select("day", "component", F.col("rows").cast("long").alias("rows"))


def duplicate_news_count(app_log: DataFrame, component: str = "news_connector") -> DataFrame:
    spine = day_spine(app_log)
    cand = app_log.filter(
        (F.col("component") == component) & F.col("error_message").ilike("%skipped%duplicate%")
    )
    n = F.regexp_extract(F.col("error_message"), r"skipped (\d+) duplicate", 1)
    per = cand.groupBy(_day()).agg(
        F.sum(F.coalesce(F.when(n != "", n.try_cast("long")), F.lit(0))).alias("skipped")
    )
    return spine.join(per, "day", "left").select(
        "day", F.coalesce(F.col("skipped"), F.lit(0)).cast("long").alias("skipped")
    )


def longest_gaps(gap_log: DataFrame) -> DataFrame:
    g = gap_log.groupBy(_day(), "data_type").agg(
        F.count(F.lit(1)).cast("long").alias("gaps"),
        F.count_if(F.col("severity") == "critical").cast("long").alias("critical"),
        F.max(F.when(F.col("gap_seconds") != 0, F.col("gap_seconds"))).alias("longest_gap_seconds"),
    )
    return g.orderBy(F.col("day"), F.col("longest_gap_seconds").desc_nulls_last(), F.col("data_type"))


STREAMS = (("option_chain", "option_chain_cycles"), ("quote", "quote_cycles"), ("ws_index", "ws_index_rows"))


def completeness(cycles: DataFrame, mode: str = "safe") -> DataFrame:
    parts = []
    for stream, col in STREAMS:
        cadence = config.CADENCE_SECONDS[stream][mode]
        expected = int(SESSION_SECONDS / cadence)
        missing = (
            F.greatest(F.lit(0.0), (F.lit(expected) - F.col(col)) / F.lit(float(expected)))
            if expected > 0
            else F.lit(0.0)
        )
        parts.append(
            cycles.select(
                "day",
                F.lit(stream).alias("stream"),
                F.lit(mode).alias("mode"),
                F.lit(expected).cast("long").alias("expected"),
                F.col(col).cast("long").alias("actual"),
                missing.cast("double").alias("missing_pct"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_verdict(cycles: DataFrame, api: DataFrame, gap_log: DataFrame, mode: str = "safe") -> DataFrame:
    """Reasons in a fixed order and a PASS / WARN / FAIL verdict per day of the spine."""
    comp = completeness(cycles, mode).groupBy("day").pivot("stream", [s for s, _ in STREAMS]).agg(
        F.first("missing_pct")
    )
    r = api.groupBy("day").agg(F.sum("rate_limited").alias("_r"))
    crit = gap_log.filter(F.col("severity") == "critical").groupBy(_day()).agg(F.lit(True).alias("_crit"))
    d = cycles.select("day").join(comp, "day", "left").join(r, "day", "left").join(crit, "day", "left")
    rl = F.coalesce(F.col("_r"), F.lit(0)).cast("long")
    hard = mode in ("normal", "production")
    warn = config.MISSING_WARN_SHARE
    reasons = F.array_compact(
        F.array(
            F.when(F.lit(hard) & (rl > 0), F.lit("rate_limit_fail")),
            F.when(F.col("option_chain") > warn, F.lit("chain_cycles_missing")),
            F.when(F.col("quote") > warn, F.lit("quote_cycles_missing")),
            F.when(F.col("ws_index") > warn, F.lit("index_ticks_missing")),
            F.when(F.coalesce(F.col("_crit"), F.lit(False)), F.lit("critical_gap")),
            F.when(F.lit(mode == "safe") & (rl > 0), F.lit("rate_limit_warn")),
        )
    )
    d = d.withColumn("reasons", reasons)
    verdict = (
        F.when(F.array_contains("reasons", "rate_limit_fail"), "FAIL")
        .when(F.size("reasons") > 0, "WARN")
        .otherwise("PASS")
    )
    return d.select("day", F.lit(mode).alias("mode"), rl.alias("rate_limited"), "reasons", verdict.alias("verdict"))


def daily_report(
    cycles: DataFrame,
    api: DataFrame,
    latency: DataFrame,
    rejects: DataFrame,
    dup_news: DataFrame,
    feeds: DataFrame,
    gaps: DataFrame,
    verdict: DataFrame,
    mode: str = "safe",
) -> DataFrame:
    comp = completeness(cycles, mode).groupBy("day").pivot("stream", [s for s, _ in STREAMS]).agg(
        F.first("missing_pct")
    )
    req = api.groupBy("day").agg(F.sum("requests").alias("requests"), F.sum("rate_limited").alias("_rl"))
    rej = rejects.filter(F.col("component").isNull()).select("day", F.col("rows").alias("reject_rows"))
    errs = feeds.filter(F.col("feed") == "error_rows").select("day", F.col("rows").alias("error_rows"))
    gmax = gaps.groupBy("day").agg(F.max("longest_gap_seconds").alias("longest_gap_seconds"))
    d = (
        cycles.join(comp, "day", "left")
        .join(req, "day", "left")
        .join(latency, "day", "left")
        .join(rej, "day", "left")
        .join(dup_news.withColumnRenamed("skipped", "duplicate_news"), "day", "left")
        .join(errs, "day", "left")
        .join(gmax, "day", "left")
        .join(verdict.select("day", "reasons", "verdict"), "day", "left")
    )

    def n(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)

    return d.select(
        "day",
        F.lit(mode).alias("mode"),
        n("option_chain_rows"),
        n("option_chain_cycles"),
        n("derived_rows"),
        n("quote_cycles"),
        n("ws_index_rows"),
        F.col("option_chain").alias("chain_missing_pct"),
        F.col("quote").alias("quote_missing_pct"),
        F.col("ws_index").alias("index_missing_pct"),
        n("requests"),
        F.coalesce(F.col("_rl"), F.lit(0)).cast("long").alias("rate_limited"),
        F.col("mean_latency_ms").cast("double").alias("mean_latency_ms"),
        F.col("max_latency_ms").cast("long").alias("max_latency_ms"),
        n("reject_rows"),
        n("duplicate_news"),
        n("error_rows"),
        F.col("longest_gap_seconds").cast("double").alias("longest_gap_seconds"),
        "reasons",
        "verdict",
    )


def session_downtime(outages: DataFrame) -> DataFrame:
    """Seconds of feed outage inside each IST day's session, per day.

    Each outage is cut at the session open and close of every IST date it
    spans (one row per spanned date, so a long outage is spread over days).
    An outage with no reconnect in the data counts to the close of the day
    it started on.
    """
    o = outages.filter(F.col("started_at").isNotNull()).select(
        "started_at",
        F.coalesce(
            F.col("ended_at"), ist_instant(ist_date("started_at"), config.SESSION_CLOSE_SECONDS)
        ).alias("_end"),
    )
    o = o.filter(F.col("_end") > F.col("started_at"))
    spans = o.select(
        "started_at", "_end", F.explode(F.sequence(ist_date("started_at"), ist_date("_end"))).alias("day")
    )
    lo = F.greatest(F.col("started_at"), ist_instant(F.col("day"), config.SESSION_OPEN_SECONDS))
    hi = F.least(F.col("_end"), ist_instant(F.col("day"), config.SESSION_CLOSE_SECONDS))
    overlap = F.greatest(micros_between(hi, lo), F.lit(0)) / F.lit(1_000_000.0)
    return spans.groupBy("day").agg(F.sum(overlap).alias("downtime_seconds"))


def soak_summary(
    cycles: DataFrame,
    api: DataFrame,
    outages: DataFrame,
    first_day: str | None = None,
    holidays: list[str] | tuple[str, ...] = (),
) -> DataFrame:
    """Grade the trading days of seven-day soak runs against the soak targets.

    Trading days (weekdays that are not holidays) from `first_day` on, or from
    the first day with data, are numbered in order; each run of seven takes
    the modes safe, normal, then production for five days. A day meets the
    targets when each critical stream (chain cycles, quote cycles, index
    ticks) reaches 98% of the cycles expected in that day's mode, feed
    downtime inside the session is under two minutes, and, in normal or
    production mode, no request was rate limited. A run is ready when it has
    all seven days and every one meets the targets.

    The day spine holds one row per calendar day, so numbering the days is a
    window over a table of at most a few hundred rows.
    """
    days = cycles.select("day").filter(is_market_day(F.col("day"), holidays))
    if first_day is not None:
        days = days.filter(F.col("day") >= F.lit(first_day).cast("date"))
    idx = F.row_number().over(Window.orderBy("day")) - 1
    modes = F.array(*[F.lit(m) for m in config.SOAK_DAY_MODES])
    n = len(config.SOAK_DAY_MODES)
    days = days.withColumn("_i", idx).select(
        "day",
        (F.floor(F.col("_i") / n) + 1).cast("int").alias("run"),
        (F.col("_i") % n + 1).cast("int").alias("day_in_run"),
        F.element_at(modes, (F.col("_i") % n + 1).cast("int")).alias("mode"),
    )
    comp = None
    for mode in sorted(set(config.SOAK_DAY_MODES)):
        part = completeness(cycles, mode)
        comp = part if comp is None else comp.unionByName(part)
    share = comp.groupBy("day", "mode").pivot("stream", [s for s, _ in STREAMS]).agg(
        F.first(F.lit(1.0) - F.col("missing_pct"))
    )
    rl = api.groupBy("day").agg(F.sum("rate_limited").alias("_rl"))
    down = session_downtime(outages)
    d = (
        days.join(share, ["day", "mode"], "left")
        .join(rl, "day", "left")
        .join(down, "day", "left")
        .select(
            "run", "day_in_run", "day", "mode",
            F.col("option_chain").alias("chain_complete"),
            F.col("quote").alias("quote_complete"),
            F.col("ws_index").alias("index_ticks_complete"),
            F.coalesce(F.col("_rl"), F.lit(0)).cast("long").alias("rate_limited"),
            F.coalesce(F.col("downtime_seconds"), F.lit(0.0)).alias("downtime_seconds"),
        )
    )
    target = config.SOAK_MIN_COMPLETE_SHARE
    reasons = F.array_compact(
        F.array(
            F.when(F.col("mode").isin("normal", "production") & (F.col("rate_limited") > 0), F.lit("rate_limited")),
            F.when(F.col("chain_complete") < target, F.lit("chain_cycles_below_target")),
            F.when(F.col("quote_complete") < target, F.lit("quote_cycles_below_target")),
            F.when(F.col("index_ticks_complete") < target, F.lit("index_ticks_below_target")),
            F.when(
                F.col("downtime_seconds") >= config.SOAK_MAX_DOWNTIME_SECONDS, F.lit("feed_downtime_over_target")
            ),
        )
    )
    d = d.withColumn("reasons", reasons).withColumn("day_ok", F.size("reasons") == 0)
    per_run = Window.partitionBy("run")
    return d.withColumn("run_days", F.count(F.lit(1)).over(per_run).cast("int")).withColumn(
        "run_ready", (F.col("run_days") == n) & F.min(F.col("day_ok").cast("int")).over(per_run).cast("boolean")
    )


def day_sections(cycles: DataFrame, ticks: DataFrame, feeds: DataFrame, log: DataFrame, app_log: DataFrame,
                 gap_log: DataFrame, mode: str = "safe") -> DataFrame:
    """One day's report in long form: a value per section, account and item.

    `cycles` holds the counts of the one day that is reported, and the other
    inputs the rows of that day only.
    """
    def values(df: DataFrame, section: str, item: Column, value: Column | str, account: Column | None = None) -> DataFrame:
        value = F.col(value) if isinstance(value, str) else value
        account = F.lit(None).cast("string") if account is None else account
        return df.select(F.lit(section).alias("section"), account.alias("account"), item.alias("item"), value.cast("double").alias("value"))

    comp, api, latency = completeness(cycles, mode), api_counts(log), api_latency(log)
    verdict = daily_verdict(cycles, api, gap_log, mode)
    rejects = reject_counts(app_log)
    day = cycles.select("day")
    totals = day.join(rejects.filter("component is null").groupBy("day").agg(F.max("rows").alias("rejects")), "day", "left").join(
        duplicate_news_count(app_log), "day", "left"
    )
    account, family = F.col("source_account"), F.col("endpoint_family")
    parts = [
        values(comp, "actual", F.col("stream"), "actual"),
        values(comp, "expected", F.col("stream"), "expected"),
        *[values(cycles, "rows", F.lit(c), c) for c in ("option_chain_rows", "derived_rows", "derived_cycles")],
        values(feeds, "rows", F.col("feed"), "rows"),
        values(tick_counts(ticks), "ticks", F.col("symbol"), "ticks", account),
        values(api, "requests", family, "requests", account),
        values(api, "rate_limited", family, "rate_limited", account),
        values(latency, "latency_ms", F.lit("mean"), "mean_latency_ms"),
        values(latency, "latency_ms", F.lit("max"), "max_latency_ms"),
        values(rejects.filter("component is not null"), "rejects", F.col("component"), "rows"),
        values(totals, "totals", F.lit("reject_rows"), F.coalesce("rejects", F.lit(0))),
        values(totals, "totals", F.lit("skipped_news"), F.coalesce("skipped", F.lit(0))),
        values(longest_gaps(gap_log), "longest_gap", F.col("data_type"), "longest_gap_seconds"),
        values(verdict, "verdict", F.col("verdict"), F.lit(1)),
        values(verdict.select(F.posexplode("reasons")), "reasons", F.col("col"), F.col("pos") + 1),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.filter(F.col("value").isNotNull())
