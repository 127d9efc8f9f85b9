"""Input-contract checks, data-quality flags and reject bookkeeping.

A bad row is rejected alone: checks are per-row column expressions, so they
run in the scan's codegen stage with no shuffle. Per-poll reject summaries
and quarantine are one partial aggregate keyed by poll.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strikeline import config
from strikeline.functions.timecols import ist_date

TICK_NON_NEGATIVE = ("ltp", "volume", "oi")
OPTION_TYPES = ("CE", "PE")


# Chain input contract: (failure message, SQL condition that fails the rule).
# Stated as SQL text so the whole rule set is built in one call per column.
CHAIN_RULES: tuple[tuple[str, str], ...] = (
    ("fetched_at is missing", "fetched_at IS NULL"),
    ("expiry is missing", "expiry IS NULL"),
    ("strike must be a positive number", "strike IS NULL OR isnan(strike) OR strike <= 0"),
    ("option_type must be CE or PE", "NOT coalesce(option_type IN ('CE', 'PE'), false)"),
    *[(f"{c} must be a non-negative number", f"coalesce({c} < 0 OR isnan({c}), false)") for c in ("ltp",)],
    *[(f"{c} must be a non-negative integer", f"coalesce({c} < 0, false)") for c in ("oi", "prev_oi", "volume")],
    *[(f"{c} must be a non-negative number", f"coalesce({c} < 0 OR isnan({c}), false)")
      for c in ("iv", "bid", "ask", "underlying_ltp")],
)


def _rule_sql(rules: tuple[tuple[str, str], ...]) -> tuple[str, str]:
    count = " + ".join(f"CASE WHEN {cond} THEN 1 ELSE 0 END" for _, cond in rules)
    messages = ", ".join(f"CASE WHEN {cond} THEN '{msg}' END" for msg, cond in rules)
    return f"CAST({count} AS INT)", f"array_compact(array({messages}))"


_CHAIN_COUNT_SQL, _CHAIN_ERRORS_SQL = _rule_sql(CHAIN_RULES)


def with_chain_validation(df: DataFrame) -> DataFrame:
    """Add error_count, the failed-rule messages and valid to chain legs.

    A bad row is rejected alone: the checks are per-row expressions that run
    in the scan's codegen stage with no shuffle.
    """
    return df.select(
        "*",
        F.expr(_CHAIN_COUNT_SQL).alias("error_count"),
        F.expr(_CHAIN_ERRORS_SQL).alias("errors"),
    ).withColumn("valid", F.col("error_count") == 0)


def validate_chain(legs: DataFrame) -> DataFrame:
    """One row per landed leg with its rule-failure count."""
    return with_chain_validation(legs).select("poll_id", "pos", "valid", "error_count")


def reject_rule_counts(legs: DataFrame) -> DataFrame:
    """Per IST day and chain rule, how many distinct landed legs failed it.

    A leg is (poll_id, pos); landed copies of a leg count once. The day is
    that of fetched_at, or of landed_at when fetched_at itself is missing.
    Only failing legs are exploded, and both counts are partial aggregates.
    """
    failed = with_chain_validation(legs).filter(~F.col("valid")).select(
        ist_date(F.coalesce(F.col("fetched_at"), F.col("landed_at"))).alias("day"),
        "poll_id", "pos", F.explode("errors").alias("rule"),
    )
    per_leg = failed.dropDuplicates(["day", "rule", "poll_id", "pos"])
    return per_leg.groupBy("day", "rule").agg(F.count(F.lit(1)).alias("failed_legs"))


# Data-quality flags of a stored leg: (flag, SQL condition). Only true flags are kept.
QUALITY_FLAGS: tuple[tuple[str, str], ...] = (
    ("missing_ltp", "coalesce(ltp = 0, true)"),
    ("missing_oi", "oi IS NULL"),
    ("zero_volume", "coalesce(volume = 0, true)"),
    ("missing_greeks", "delta IS NULL OR theta IS NULL OR gamma IS NULL OR vega IS NULL"),
    ("bid_gt_ask", "coalesce(bid <> 0 AND ask <> 0 AND bid > ask, false)"),
    ("stale_snapshot", "coalesce(ltp = 0, true) AND coalesce(oi = 0, true) AND coalesce(volume = 0, true)"),
)

_FLAGS_SQL = "map_filter(map({}), (k, v) -> v)".format(
    ", ".join(f"'{name}', {cond}" for name, cond in QUALITY_FLAGS)
)


def quality_flags_column() -> Column:
    """Map of the data-quality flags that hold, or null when none holds."""
    return F.expr(f"CASE WHEN cardinality({_FLAGS_SQL}) > 0 THEN {_FLAGS_SQL} END")


def validate_ticks_column() -> Column:
    """True when a normalised, labelled tick passes the tick input contract."""
    bad = (
        F.col("fetched_at").isNull()
        | F.col("security_id").isNull()
        | F.col("symbol").isNull()
        | F.coalesce(F.col("ltp_bad"), F.lit(False))
    )
    for name in TICK_NON_NEGATIVE:
        c = F.col(name)
        cond = (c < 0) | F.isnan(c) if name == "ltp" else (c < 0)
        bad = bad | F.coalesce(cond, F.lit(False))
    return ~bad


def first_error_text(errors: Column, limit: int) -> Column:
    return F.substring(F.array_join(errors, "; "), 1, limit)


def reject_summary(validated: DataFrame, key: str = "poll_id", component: str = "option_chain_snapshots") -> DataFrame:
    """One warning per poll with rejects: the count and the first rejected row's errors.

    `validated` carries error_count/errors/valid (see with_chain_validation).
    """
    rejected = validated.filter(~F.col("valid"))
    per_poll = rejected.groupBy(key).agg(
        F.count(F.lit(1)).alias("rejected"),
        F.min_by(F.struct("pos", "strike", "option_type", "errors"), F.col("pos")).alias("first"),
    )
    first = F.format_string(
        "pos %s strike %s type %s: %s",
        F.col("first.pos"),
        F.col("first.strike"),
        F.coalesce(F.col("first.option_type"), F.lit("null")),
        F.array_join(F.col("first.errors"), "; "),
    )
    message = F.concat(
        F.lit(f"{component}: "),
        F.col("rejected").cast("string"),
        F.lit(" record(s) rejected on validation. First error: "),
        F.substring(first, 1, config.REJECT_FIRST_ERROR_CHARS),
    )
    return per_poll.select(
        key,
        F.lit(component).alias("component"),
        F.lit("warning").alias("severity"),
        F.col("rejected").cast("long").alias("rejected"),
        F.substring(message, 1, config.LOG_MESSAGE_CHARS).alias("message"),
    )


def quarantine(
    validated: DataFrame,
    key: str = "poll_id",
    share: float = config.QUARANTINE_REJECT_SHARE,
    sample_rows: int = config.QUARANTINE_SAMPLE_ROWS,
) -> DataFrame:
    """Polls with more than `share` of rows rejected, with a sample of their first rows.

    A poll is one vendor payload, so its rows are bounded; the window that
    numbers them by position shares the aggregate's shuffle, and only the
    first `sample_rows` of each poll are collected.
    """
    raw_cols = [c for c in validated.columns if c not in ("error_count", "errors", "valid")]
    order = Window.partitionBy(key).orderBy("pos", "landed_at") if "landed_at" in raw_cols else Window.partitionBy(
        key
    ).orderBy("pos")
    ranked = validated.withColumn("raw", F.struct(*raw_cols)).withColumn("rn", F.row_number().over(order))
    per_poll = ranked.groupBy(key).agg(
        F.first("source_account", ignorenulls=True).alias("source_account"),
        F.count(F.lit(1)).alias("total"),
        F.count_if(~F.col("valid")).alias("rejected"),
        F.min_by(F.when(~F.col("valid"), F.col("errors")), F.when(~F.col("valid"), F.col("pos"))).alias(
            "first_errors"
        ),
        F.array_sort(F.collect_list(F.when(F.col("rn") <= sample_rows, F.struct("rn", "raw")))).alias("sample_rows"),
    )
    reason = F.concat(
        F.col("rejected").cast("string"),
        F.lit("/"),
        F.col("total").cast("string"),
        F.lit(" rows rejected on validation. First error: "),
        F.substring(F.array_join(F.col("first_errors"), "; "), 1, config.QUARANTINE_ERROR_CHARS),
    )
    return per_poll.filter(F.col("rejected") > F.lit(share) * F.col("total")).select(
        key,
        "source_account",
        F.col("total").cast("long").alias("total"),
        F.col("rejected").cast("long").alias("rejected"),
        reason.alias("reason"),
        F.substring(F.to_json(F.transform("sample_rows", lambda r: r["raw"])), 1, config.QUARANTINE_SAMPLE_CHARS).alias("sample"),
    )
