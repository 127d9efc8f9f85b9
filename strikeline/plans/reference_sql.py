"""Brute-force SQL statements of the query results, for DuckDB.

Each constant is a complete statement over the landed tables registered as
views under their own names. They restate each result by its definition
(quadratic max pain, correlated look-ups, plain row numbering), independently
of the Spark plans, and the tests compare the two on small inputs.
"""

from __future__ import annotations

_VALID_LEG = """
    fetched_at IS NOT NULL AND expiry IS NOT NULL
    AND strike IS NOT NULL AND NOT isnan(strike) AND strike > 0
    AND option_type IS NOT NULL AND option_type IN ('CE', 'PE')
    AND (ltp IS NULL OR (NOT isnan(ltp) AND ltp >= 0))
    AND (oi IS NULL OR oi >= 0)
    AND (prev_oi IS NULL OR prev_oi >= 0)
    AND (volume IS NULL OR volume >= 0)
    AND (iv IS NULL OR (NOT isnan(iv) AND iv >= 0))
    AND (bid IS NULL OR (NOT isnan(bid) AND bid >= 0))
    AND (ask IS NULL OR (NOT isnan(ask) AND ask >= 0))
    AND (underlying_ltp IS NULL OR (NOT isnan(underlying_ltp) AND underlying_ltp >= 0))
"""

# The clean legs: first valid arrival per contract and poll time.
CLEAN_LEGS_CTE = f"""
clean AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (
            PARTITION BY underlying, expiry, strike, option_type, fetched_at
            ORDER BY landed_at, poll_id, pos) AS rn
        FROM chain_legs WHERE {_VALID_LEG}
    ) WHERE rn = 1
)"""

# Snapshot spot (largest non-null) and ATM strike (nearest spot, lower on ties).
SNAPSHOT_ATM_CTE = """
spot AS (
    SELECT underlying, expiry, fetched_at, max(underlying_ltp) AS spot
    FROM clean GROUP BY ALL
),
atm AS (
    SELECT s.underlying, s.expiry, s.fetched_at, s.spot,
        CASE WHEN s.spot IS NULL OR s.spot = 0 THEN NULL ELSE (
            SELECT c.strike FROM clean c
            WHERE c.underlying = s.underlying AND c.expiry = s.expiry AND c.fetched_at = s.fetched_at
            ORDER BY abs(c.strike - s.spot), c.strike LIMIT 1) END AS atm_strike
    FROM spot s
)"""

PUT_CALL_RATIO_SQL = f"""
WITH {CLEAN_LEGS_CTE},
t AS (
    SELECT underlying, expiry, fetched_at,
        sum(CASE WHEN option_type = 'CE' THEN coalesce(oi, 0) ELSE 0 END) AS c_oi,
        sum(CASE WHEN option_type = 'PE' THEN coalesce(oi, 0) ELSE 0 END) AS p_oi,
        sum(CASE WHEN option_type = 'CE' THEN coalesce(volume, 0) ELSE 0 END) AS c_v,
        sum(CASE WHEN option_type = 'PE' THEN coalesce(volume, 0) ELSE 0 END) AS p_v
    FROM clean GROUP BY ALL
)
SELECT underlying, expiry, fetched_at,
    CASE WHEN c_oi = 0 THEN NULL ELSE p_oi::DOUBLE / c_oi END AS pcr_oi,
    CASE WHEN c_v = 0 THEN NULL ELSE p_v::DOUBLE / c_v END AS pcr_volume
FROM t
"""

MAX_PAIN_SQL = f"""
WITH {CLEAN_LEGS_CTE},
s AS (
    SELECT underlying, expiry, fetched_at, strike,
        sum(CASE WHEN option_type = 'CE' THEN coalesce(oi, 0) ELSE 0 END) AS c,
        sum(CASE WHEN option_type = 'PE' THEN coalesce(oi, 0) ELSE 0 END) AS p
    FROM clean GROUP BY ALL
),
pay AS (
    SELECT k.underlying, k.expiry, k.fetched_at, k.strike AS k,
        sum(greatest(k.strike - x.strike, 0) * x.c + greatest(x.strike - k.strike, 0) * x.p) AS payout
    FROM s k JOIN s x
      ON k.underlying = x.underlying AND k.expiry = x.expiry AND k.fetched_at = x.fetched_at
    GROUP BY ALL
)
SELECT underlying, expiry, fetched_at, k AS max_pain FROM (
    SELECT *, row_number() OVER (PARTITION BY underlying, expiry, fetched_at ORDER BY payout, k) AS rn FROM pay
) WHERE rn = 1
"""

ATM_STRIKE_SQL = f"""
WITH {CLEAN_LEGS_CTE}, {SNAPSHOT_ATM_CTE}
SELECT underlying, expiry, fetched_at, spot, atm_strike FROM atm
"""

MONEYNESS_SQL = f"""
WITH {CLEAN_LEGS_CTE}, {SNAPSHOT_ATM_CTE}
SELECT c.underlying, c.expiry, c.fetched_at, c.strike, c.option_type,
    CASE WHEN a.atm_strike IS NULL THEN NULL
         WHEN c.strike = a.atm_strike THEN 'ATM'
         WHEN (c.option_type = 'CE' AND c.strike < a.spot) OR (c.option_type = 'PE' AND c.strike > a.spot) THEN 'ITM'
         ELSE 'OTM' END AS moneyness
FROM clean c JOIN atm a USING (underlying, expiry, fetched_at)
"""

IV_SKEW_SQL = f"""
WITH {CLEAN_LEGS_CTE}, {SNAPSHOT_ATM_CTE},
iv AS (
    SELECT a.*,
        (SELECT avg(c.iv) FROM clean c WHERE c.underlying = a.underlying AND c.expiry = a.expiry
            AND c.fetched_at = a.fetched_at AND c.strike = a.atm_strike AND c.iv IS NOT NULL AND c.iv <> 0) AS atm_iv,
        (SELECT min(c.strike) FROM clean c WHERE c.underlying = a.underlying AND c.expiry = a.expiry
            AND c.fetched_at = a.fetched_at AND c.strike > a.spot) AS call_k,
        (SELECT max(c.strike) FROM clean c WHERE c.underlying = a.underlying AND c.expiry = a.expiry
            AND c.fetched_at = a.fetched_at AND c.strike < a.spot) AS put_k
    FROM atm a
)
SELECT underlying, expiry, fetched_at,
    (SELECT CASE WHEN c.iv IS NULL OR c.iv = 0 THEN NULL ELSE c.iv END FROM clean c
        WHERE c.underlying = iv.underlying AND c.expiry = iv.expiry AND c.fetched_at = iv.fetched_at
          AND c.strike = iv.call_k AND c.option_type = 'CE') - atm_iv AS otm_call_skew,
    (SELECT CASE WHEN c.iv IS NULL OR c.iv = 0 THEN NULL ELSE c.iv END FROM clean c
        WHERE c.underlying = iv.underlying AND c.expiry = iv.expiry AND c.fetched_at = iv.fetched_at
          AND c.strike = iv.put_k AND c.option_type = 'PE') - atm_iv AS otm_put_skew
FROM iv
"""

CHAIN_TOTALS_SQL = f"""
WITH {CLEAN_LEGS_CTE}, {SNAPSHOT_ATM_CTE},
t AS (
    SELECT underlying, expiry, fetched_at,
        sum(CASE WHEN option_type = 'CE' THEN coalesce(oi, 0) ELSE 0 END)::BIGINT AS total_call_oi,
        sum(CASE WHEN option_type = 'PE' THEN coalesce(oi, 0) ELSE 0 END)::BIGINT AS total_put_oi,
        sum(CASE WHEN option_type = 'CE' THEN coalesce(volume, 0) ELSE 0 END)::BIGINT AS total_call_volume,
        sum(CASE WHEN option_type = 'PE' THEN coalesce(volume, 0) ELSE 0 END)::BIGINT AS total_put_volume
    FROM clean GROUP BY ALL
)
SELECT t.*, a.atm_strike FROM t JOIN atm a USING (underlying, expiry, fetched_at)
"""


def _peak(side: str, field: str) -> str:
    return f"""(SELECT c.strike FROM clean c WHERE c.underlying = s.underlying AND c.expiry = s.expiry
            AND c.fetched_at = s.fetched_at AND c.option_type = '{side}' AND c.{field} IS NOT NULL
            ORDER BY c.{field} DESC, c.strike LIMIT 1)"""


PEAK_STRIKES_SQL = f"""
WITH {CLEAN_LEGS_CTE},
s AS (SELECT DISTINCT underlying, expiry, fetched_at FROM clean)
SELECT underlying, expiry, fetched_at,
    {_peak('CE', 'oi')} AS highest_call_oi_strike,
    {_peak('PE', 'oi')} AS highest_put_oi_strike,
    {_peak('CE', 'volume')} AS highest_call_volume_strike,
    {_peak('PE', 'volume')} AS highest_put_volume_strike
FROM s
"""

OI_CHANGE_SQL = f"""
WITH {CLEAN_LEGS_CTE}
SELECT c.underlying, c.expiry, c.strike, c.option_type, c.fetched_at,
    CASE WHEN c.oi IS NULL THEN NULL ELSE (
        SELECT CASE WHEN epoch_us(c.fetched_at) - epoch_us(p.fetched_at) <= 21600000000 THEN c.oi - p.oi END
        FROM clean p
        WHERE p.underlying = c.underlying AND p.expiry = c.expiry AND p.strike = c.strike
          AND p.option_type = c.option_type AND p.fetched_at < c.fetched_at AND p.oi IS NOT NULL
        ORDER BY p.fetched_at DESC LIMIT 1) END AS oi_change
FROM clean c
"""

VOLUME_ZSCORE_SQL = f"""
WITH {CLEAN_LEGS_CTE},
v AS (
    SELECT underlying, expiry, strike, option_type, fetched_at, coalesce(volume, 0)::DOUBLE AS v,
        epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w) AS gap
    FROM clean WINDOW w AS (PARTITION BY underlying, expiry, strike, option_type ORDER BY fetched_at)
),
sess AS (
    SELECT *, sum(CASE WHEN gap IS NULL OR gap > 21600000000 THEN 1 ELSE 0 END) OVER (
        PARTITION BY underlying, expiry, strike, option_type ORDER BY fetched_at
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS s
    FROM v
),
h AS (
    SELECT *,
        count(v) OVER w AS n, avg(v) OVER w AS m, stddev_pop(v) OVER w AS sd
    FROM sess WINDOW w AS (PARTITION BY underlying, expiry, strike, option_type, s ORDER BY fetched_at
        ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)
)
SELECT underlying, expiry, strike, option_type, fetched_at,
    CASE WHEN n >= 5 AND sd <> 0 THEN (v - m) / sd END AS volume_zscore
FROM h
"""

PARTIAL_SNAPSHOT_SQL = f"""
WITH {CLEAN_LEGS_CTE},
c AS (
    SELECT underlying, expiry, fetched_at, count(*) AS stored_count FROM clean GROUP BY ALL
),
g AS (
    SELECT *, epoch_us(fetched_at) - epoch_us(lag(fetched_at) OVER w) AS gap
    FROM c WINDOW w AS (PARTITION BY underlying, expiry ORDER BY fetched_at)
),
s AS (
    SELECT *, sum(CASE WHEN gap IS NULL OR gap > 21600000000 THEN 1 ELSE 0 END) OVER (
        PARTITION BY underlying, expiry ORDER BY fetched_at ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess
    FROM g
),
h AS (
    SELECT *, list_sort(list(stored_count) OVER (PARTITION BY underlying, expiry, sess ORDER BY fetched_at
        ROWS BETWEEN 20 PRECEDING AND 1 PRECEDING)) AS hist
    FROM s
)
SELECT underlying, expiry, fetched_at, stored_count::BIGINT AS stored_count,
    CASE WHEN len(hist) >= 5 THEN hist[len(hist) // 2 + 1] END::BIGINT AS history_median,
    coalesce(len(hist) >= 5 AND hist[len(hist) // 2 + 1] > 0 AND stored_count < 0.7 * hist[len(hist) // 2 + 1], false)
        AS partial
FROM h
"""

VALIDATE_CHAIN_SQL = """
SELECT poll_id, pos, n = 0 AS valid, n AS error_count FROM (
SELECT poll_id, pos,
    (CASE WHEN fetched_at IS NULL THEN 1 ELSE 0 END
     + CASE WHEN expiry IS NULL THEN 1 ELSE 0 END
     + CASE WHEN strike IS NULL OR isnan(strike) OR strike <= 0 THEN 1 ELSE 0 END
     + CASE WHEN option_type IS NULL OR option_type NOT IN ('CE', 'PE') THEN 1 ELSE 0 END
     + CASE WHEN ltp < 0 OR isnan(ltp) THEN 1 ELSE 0 END
     + CASE WHEN oi < 0 THEN 1 ELSE 0 END
     + CASE WHEN prev_oi < 0 THEN 1 ELSE 0 END
     + CASE WHEN volume < 0 THEN 1 ELSE 0 END
     + CASE WHEN iv < 0 OR isnan(iv) THEN 1 ELSE 0 END
     + CASE WHEN bid < 0 OR isnan(bid) THEN 1 ELSE 0 END
     + CASE WHEN ask < 0 OR isnan(ask) THEN 1 ELSE 0 END
     + CASE WHEN underlying_ltp < 0 OR isnan(underlying_ltp) THEN 1 ELSE 0 END)::INTEGER AS n
FROM chain_legs)
"""

REJECT_RULE_COUNTS_SQL = """
WITH failed AS (
    SELECT poll_id, pos, (timezone('Asia/Kolkata', coalesce(fetched_at, landed_at)))::DATE AS day,
        unnest(list_filter([
            CASE WHEN fetched_at IS NULL THEN 'fetched_at is missing' END,
            CASE WHEN expiry IS NULL THEN 'expiry is missing' END,
            CASE WHEN strike IS NULL OR isnan(strike) OR strike <= 0 THEN 'strike must be a positive number' END,
            CASE WHEN option_type IS NULL OR option_type NOT IN ('CE', 'PE') THEN 'option_type must be CE or PE' END,
            CASE WHEN ltp < 0 OR isnan(ltp) THEN 'ltp must be a non-negative number' END,
            CASE WHEN oi < 0 THEN 'oi must be a non-negative integer' END,
            CASE WHEN prev_oi < 0 THEN 'prev_oi must be a non-negative integer' END,
            CASE WHEN volume < 0 THEN 'volume must be a non-negative integer' END,
            CASE WHEN iv < 0 OR isnan(iv) THEN 'iv must be a non-negative number' END,
            CASE WHEN bid < 0 OR isnan(bid) THEN 'bid must be a non-negative number' END,
            CASE WHEN ask < 0 OR isnan(ask) THEN 'ask must be a non-negative number' END,
            CASE WHEN underlying_ltp < 0 OR isnan(underlying_ltp) THEN 'underlying_ltp must be a non-negative number' END
        ], lambda x: x IS NOT NULL)) AS rule
    FROM chain_legs
)
SELECT day, rule, count(*) AS failed_legs FROM (SELECT DISTINCT * FROM failed) GROUP BY ALL
"""

_FLAGS = """
    list_filter([
        {'k': 'missing_ltp', 'v': ltp IS NULL OR ltp = 0},
        {'k': 'missing_oi', 'v': oi IS NULL},
        {'k': 'zero_volume', 'v': volume IS NULL OR volume = 0},
        {'k': 'missing_greeks', 'v': delta IS NULL OR theta IS NULL OR gamma IS NULL OR vega IS NULL},
        {'k': 'bid_gt_ask', 'v': coalesce(bid <> 0 AND ask <> 0 AND bid > ask, false)},
        {'k': 'stale_snapshot', 'v': coalesce(ltp = 0, true) AND coalesce(oi = 0, true) AND coalesce(volume = 0, true)}
    ], lambda e: e.v)"""

_FLAG_MAP = f"CASE WHEN len({_FLAGS}) = 0 THEN NULL ELSE map_from_entries({_FLAGS}) END"

CHAIN_DEDUP_SQL = f"""
WITH {CLEAN_LEGS_CTE}
SELECT poll_id, pos, fetched_at, landed_at, source_account, underlying, expiry, strike, option_type, ltp, oi,
    prev_oi, volume, iv, delta, theta, gamma, vega, bid, ask, underlying_ltp, security_id,
    {_FLAG_MAP} AS data_quality_flags,
    (timezone('Asia/Kolkata', fetched_at))::DATE AS trade_date
FROM clean
"""

QUALITY_FLAGS_SQL = f"""
WITH {CLEAN_LEGS_CTE}
SELECT underlying, expiry, strike, option_type, fetched_at, {_FLAG_MAP} AS flags FROM clean
"""

MARKET_HOURS_SQL = """
SELECT msg_id, fetched_at,
    (timezone('Asia/Kolkata', fetched_at))::DATE AS ist_date,
    isodow((timezone('Asia/Kolkata', fetched_at))::DATE) <= 5 AS market_day,
    isodow((timezone('Asia/Kolkata', fetched_at))::DATE) <= 5
      AND (timezone('Asia/Kolkata', fetched_at))::TIME BETWEEN TIME '09:00:00' AND TIME '15:35:00' AS in_hours
FROM tick_messages
"""

TRADING_SESSIONS_SQL = """
WITH p AS (
    SELECT DISTINCT fetched_at, (timezone('Asia/Kolkata', fetched_at))::DATE AS trade_date
    FROM chain_legs WHERE fetched_at IS NOT NULL
),
b AS (
    SELECT *,
        timezone('Asia/Kolkata', trade_date + INTERVAL 9 HOUR) AS session_open,
        timezone('Asia/Kolkata', trade_date + INTERVAL 15 HOUR + INTERVAL 35 MINUTE) AS session_close,
        timezone('Asia/Kolkata', trade_date::TIMESTAMP) AS day_start,
        timezone('Asia/Kolkata', (trade_date + 1)::TIMESTAMP) AS day_end
    FROM p
)
SELECT *, fetched_at >= session_open AND fetched_at <= session_close AS in_session FROM b
"""

INSTRUMENT_SCAN_SQL = """
SELECT exch_id, segment, underlying_symbol, instrument_type, security_id,
    try_strptime(regexp_extract(sm_expiry_date, '^(\\d{4}-\\d{2}-\\d{2})', 1), '%Y-%m-%d')::DATE AS expiry
FROM instruments
"""

RESOLVE_SECURITY_SQL = """
WITH u AS (SELECT DISTINCT underlying FROM chain_legs),
c AS (
    SELECT DISTINCT underlying_symbol, security_id FROM instruments
    WHERE exch_id = 'NSE' AND instrument_type IN ('INDEX', 'EQUITY')
),
n AS (
    SELECT u.underlying, count(c.security_id) AS n_ids, min(c.security_id) AS one
    FROM u LEFT JOIN c ON c.underlying_symbol = u.underlying GROUP BY ALL
)
SELECT underlying, CASE WHEN n_ids = 1 THEN one END AS security_id,
    CASE WHEN n_ids = 1 THEN 'ok' WHEN n_ids = 0 THEN 'missing' ELSE 'ambiguous' END AS status,
    n_ids::BIGINT AS n_ids
FROM n
"""

NEAREST_FUTURE_SQL = f"""
WITH {CLEAN_LEGS_CTE},
d AS (SELECT DISTINCT underlying, (timezone('Asia/Kolkata', fetched_at))::DATE AS trade_date FROM clean),
f AS (
    SELECT underlying_symbol, security_id,
        try_strptime(regexp_extract(sm_expiry_date, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '%Y-%m-%d')::DATE AS expiry
    FROM instruments
    WHERE exch_id = 'NSE' AND segment = 'D' AND starts_with(instrument_type, 'FUT')
),
c AS (
    SELECT d.underlying, d.trade_date, f.security_id, f.expiry,
        row_number() OVER (PARTITION BY d.underlying, d.trade_date ORDER BY f.expiry, f.security_id) AS rn
    FROM d LEFT JOIN f ON f.underlying_symbol = d.underlying AND f.expiry IS NOT NULL AND f.expiry >= d.trade_date
)
SELECT underlying, trade_date, security_id AS future_id, expiry AS future_expiry FROM c WHERE rn = 1
"""

RATE_LIMIT_CLASSIFY_SQL = """
SELECT request_id,
    coalesce(NOT success AND (
        contains(lower(remarks), '429') OR contains(lower(remarks), 'too many requests')
        OR contains(lower(remarks), 'rate limit') OR contains(lower(remarks), 'blocked')
        OR contains(lower(remarks), 'temporarily blocked')
        OR contains(lower(remarks), 'further requests may result')), false) AS rate_limit_signal
FROM request_log
"""

INCIDENT_TIERS_SQL = f"""
WITH r AS ({RATE_LIMIT_CLASSIFY_SQL}),
h AS (
    SELECT l.*, row_number() OVER (PARTITION BY source_account, run_id ORDER BY fetched_at, request_id) AS incident_no
    FROM request_log l JOIN r USING (request_id) WHERE r.rate_limit_signal
)
SELECT request_id, source_account, run_id, endpoint_family, incident_no::BIGINT AS incident_no,
    least(incident_no, 3)::INTEGER AS tier,
    CASE least(incident_no, 3) WHEN 1 THEN 60 WHEN 2 THEN 300 END::INTEGER AS pause_seconds,
    CASE least(incident_no, 3) WHEN 1 THEN 'none' WHEN 2 THEN 'other_families' ELSE 'all' END AS disabled_scope
FROM h
"""

CALL_SPACING_AUDIT_SQL = """
WITH c AS (
    SELECT *, make_timestamp(epoch_us(fetched_at) - latency_ms * 1000) AS start_at,
        CASE endpoint_family WHEN 'optionchain' THEN 3.3 WHEN 'quote' THEN 1.2 WHEN 'historical' THEN 0.25 END::DOUBLE
            AS min_seconds
    FROM request_log
    WHERE endpoint_family IN ('optionchain', 'quote', 'historical') AND latency_ms IS NOT NULL
),
p AS (
    SELECT *, lag(start_at) OVER (PARTITION BY source_account, endpoint_family ORDER BY start_at, request_id) AS prev
    FROM c
)
SELECT request_id, source_account, endpoint_family, start_at::TIMESTAMPTZ AS start_at,
    (epoch_us(start_at) - epoch_us(prev)) / 1e6 AS gap_seconds, min_seconds,
    (epoch_us(start_at) - epoch_us(prev)) / 1e6 < min_seconds AS too_close
FROM p WHERE prev IS NOT NULL
"""

API_COUNTS_SQL = """
SELECT (timezone('Asia/Kolkata', fetched_at))::DATE AS day, source_account, endpoint_family,
    count(*)::BIGINT AS requests, count(*) FILTER (WHERE rate_limited)::BIGINT AS rate_limited
FROM request_log GROUP BY ALL
"""

_APP_SPINE = """
spine AS (
    SELECT unnest(generate_series(min((timezone('Asia/Kolkata', fetched_at))::DATE),
                                  max((timezone('Asia/Kolkata', fetched_at))::DATE), INTERVAL 1 DAY))::DATE AS day
    FROM app_log
)"""

DUPLICATE_NEWS_COUNT_SQL = f"""
WITH {_APP_SPINE},
c AS (
    SELECT (timezone('Asia/Kolkata', fetched_at))::DATE AS day,
        coalesce(try_cast(nullif(regexp_extract(error_message, 'skipped (\\d+) duplicate', 1), '') AS BIGINT), 0) AS n
    FROM app_log
    WHERE component = 'news_connector' AND error_message ILIKE '%skipped%duplicate%'
)
SELECT s.day, coalesce(sum(c.n), 0)::BIGINT AS skipped FROM spine s LEFT JOIN c USING (day) GROUP BY ALL
"""

REJECT_COUNTS_SQL = f"""
WITH {_APP_SPINE},
h AS (
    SELECT (timezone('Asia/Kolkata', fetched_at))::DATE AS day, component FROM app_log
    WHERE error_message ILIKE '%rejected on validation%'
)
SELECT s.day, NULL::VARCHAR AS component, count(h.day)::BIGINT AS rows FROM spine s LEFT JOIN h USING (day) GROUP BY ALL
UNION ALL
SELECT day, component, count(*)::BIGINT FROM h GROUP BY ALL
"""

LONGEST_GAPS_SQL = """
SELECT (timezone('Asia/Kolkata', fetched_at))::DATE AS day, data_type, count(*)::BIGINT AS gaps,
    count(*) FILTER (WHERE severity = 'critical')::BIGINT AS critical,
    max(nullif(gap_seconds, 0)) AS longest_gap_seconds
FROM gap_log GROUP BY ALL
"""

API_LATENCY_SQL = """
WITH spine AS (
    SELECT unnest(generate_series(min((timezone('Asia/Kolkata', fetched_at))::DATE),
                                  max((timezone('Asia/Kolkata', fetched_at))::DATE), INTERVAL 1 DAY))::DATE AS day
    FROM request_log
),
a AS (
    SELECT (timezone('Asia/Kolkata', fetched_at))::DATE AS day, avg(latency_ms) AS m, max(latency_ms) AS mx
    FROM request_log GROUP BY ALL
)
SELECT s.day, round(a.m, 1) AS mean_latency_ms, a.mx::BIGINT AS max_latency_ms FROM spine s LEFT JOIN a USING (day)
"""

GLOBAL_QUOTE_CHANGES_SQL = """
SELECT quote_id, fetched_at, source_account, name AS symbol, last_price AS value,
    CASE WHEN previous_close IS NULL OR previous_close = 0 THEN NULL
         ELSE (last_price - previous_close) / previous_close * 100 END AS change_pct
FROM global_quotes WHERE last_price IS NOT NULL
"""

MINUTE_DEDUP_SQL = f"""
WITH g AS ({GLOBAL_QUOTE_CHANGES_SQL}),
r AS (
    SELECT *, date_trunc('minute', fetched_at) AS minute,
        row_number() OVER (PARTITION BY symbol, date_trunc('minute', fetched_at) ORDER BY fetched_at, quote_id) AS rn
    FROM g
)
SELECT symbol, minute, quote_id, fetched_at, source_account, value, change_pct FROM r WHERE rn = 1
"""

USDINR_FALLBACK_SQL = """
WITH q AS (
    SELECT *, make_timestamp((epoch_us(fetched_at) // 300000000) * 300000000)::TIMESTAMPTZ AS cycle
    FROM global_quotes WHERE name = 'USDINR'
),
c AS (
    SELECT DISTINCT cycle,
        isodow((timezone('Asia/Kolkata', cycle))::DATE) <= 5
          AND (timezone('Asia/Kolkata', cycle))::TIME BETWEEN TIME '09:00:00' AND TIME '15:35:00' AS in_hours
    FROM q
),
b AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cycle ORDER BY fetched_at, quote_id) AS rn FROM q
        WHERE source_account = 'acct1' AND last_price IS NOT NULL AND last_price <> 0) WHERE rn = 1
),
e AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY cycle ORDER BY fetched_at, quote_id) AS rn FROM q
        WHERE source_account = 'ext' AND last_price IS NOT NULL) WHERE rn = 1
),
w AS (
    SELECT c.cycle,
        CASE WHEN NOT c.in_hours AND b.quote_id IS NOT NULL THEN 'broker'
             WHEN e.quote_id IS NOT NULL THEN 'external' END AS source,
        CASE WHEN NOT c.in_hours AND b.quote_id IS NOT NULL THEN b.quote_id ELSE e.quote_id END AS quote_id,
        CASE WHEN NOT c.in_hours AND b.quote_id IS NOT NULL THEN b.last_price ELSE e.last_price END AS value,
        CASE WHEN NOT c.in_hours AND b.quote_id IS NOT NULL THEN b.previous_close ELSE e.previous_close END
            AS previous_close
    FROM c LEFT JOIN b USING (cycle) LEFT JOIN e USING (cycle)
)
SELECT cycle, quote_id, source, value, previous_close,
    CASE WHEN previous_close IS NULL OR previous_close = 0 THEN NULL
         ELSE (value - previous_close) / previous_close * 100 END AS change_pct
FROM w WHERE source IS NOT NULL
"""

NEWS_SENTIMENT_SCORE_SQL = """
WITH a AS (
    SELECT batch_id, unnest(range(len(articles))) AS idx, unnest(articles) AS a FROM news_batches
),
s AS (
    SELECT batch_id, idx::INTEGER AS idx,
        list_filter(list_transform(a.entities, lambda e: e.sentiment_score), lambda x: x IS NOT NULL) AS scores
    FROM a
),
m AS (
    SELECT batch_id, idx,
        CASE WHEN len(scores) > 0 THEN format('{:.4f}', list_reduce(list_prepend(0.0::DOUBLE, scores), lambda a, b: a + b) / len(scores))::DOUBLE END
            AS sentiment_score
    FROM s
)
SELECT batch_id, idx, sentiment_score,
    CASE WHEN sentiment_score > 0.1 THEN 'positive' WHEN sentiment_score < -0.1 THEN 'negative'
         WHEN sentiment_score IS NOT NULL THEN 'neutral' END AS sentiment
FROM m
"""

DUPLICATE_KEY_AUDIT_SQL = """
WITH a AS (SELECT unnest(articles).url AS url FROM news_batches),
u AS (SELECT url, count(*) AS n FROM a WHERE url IS NOT NULL AND url <> '' GROUP BY url)
SELECT count(*) FILTER (WHERE n > 1)::BIGINT AS duplicate_urls, coalesce(sum(n), 0)::BIGINT AS rows FROM u
"""

OUTAGE_EPISODES_SQL = """
WITH e AS (
    SELECT *, sum(CASE WHEN event = 'connect' THEN 1 ELSE 0 END) OVER (
        PARTITION BY source_account ORDER BY fetched_at, event_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS stretch
    FROM feed_events
),
d AS (SELECT * FROM e WHERE event IN ('close', 'error')),
ep AS (SELECT source_account, stretch, min(fetched_at) AS started_at, count(*) AS events FROM d GROUP BY ALL),
ends AS (
    SELECT ep.*,
        (SELECT min(c.fetched_at) FROM e c WHERE c.source_account = ep.source_account AND c.stretch = ep.stretch + 1)
            AS ended_at,
        (SELECT min(x.fetched_at) FROM d x WHERE x.source_account = ep.source_account AND x.stretch = ep.stretch
            AND x.event = 'error' AND epoch_us(x.fetched_at) - epoch_us(ep.started_at) > 120000000) AS alert_at
    FROM ep
)
SELECT source_account, started_at, ended_at, (epoch_us(ended_at) - epoch_us(started_at)) / 1e6 AS duration_seconds,
    events::BIGINT AS events, alert_at
FROM ends
"""

NEAREST_EXPIRY_SQL = """
WITH r AS (
    SELECT response_id, fetched_at, json_extract_string(request, '$.underlying') AS underlying,
        try_cast(json_extract(body, '$.data') AS VARCHAR[]) AS entries
    FROM rest_responses
    WHERE endpoint = 'expirylist' AND status_code = 200 AND json_valid(body)
      AND json_type(json_extract(body, '$.data')) = 'ARRAY'
)
SELECT response_id, underlying, fetched_at,
    list_min(list_filter(
        list_transform(entries, lambda x: CASE WHEN regexp_full_match(x, '\\d{4}-\\d{2}-\\d{2}')
                                         THEN try_strptime(x, '%Y-%m-%d')::DATE END),
        lambda d: d IS NOT NULL AND d >= (timezone('Asia/Kolkata', fetched_at))::DATE)) AS nearest_expiry
FROM r
"""


CHAIN_FLATTEN_SQL = """
WITH r AS (
    SELECT response_id, fetched_at, source_account, request, body FROM rest_responses
    WHERE endpoint = 'optionchain' AND status_code = 200 AND json_valid(body)
      AND json_type(body, '$.data.data') = 'OBJECT'
),
k AS (SELECT r.*, unnest(json_keys(body, '$.data.data.oc')) AS strike_key FROM r
      WHERE json_type(body, '$.data.data.oc') = 'OBJECT'),
s AS (SELECT k.*, unnest(['ce', 'pe']) AS side FROM k),
l AS (
    SELECT s.*, json_extract(body, '$.data.data.oc."' || strike_key || '".' || side) AS leg
    FROM s
)
SELECT response_id, fetched_at, source_account,
    json_extract_string(request, '$.underlying') AS underlying,
    try_cast(json_extract_string(request, '$.expiry') AS DATE) AS expiry,
    try_cast(strike_key AS DOUBLE) AS strike,
    upper(side) AS option_type,
    try_cast(json_extract_string(leg, '$.last_price') AS DOUBLE) AS ltp,
    try_cast(json_extract_string(leg, '$.oi') AS BIGINT) AS oi,
    try_cast(json_extract_string(leg, '$.previous_oi') AS BIGINT) AS prev_oi,
    try_cast(json_extract_string(leg, '$.volume') AS BIGINT) AS volume,
    try_cast(json_extract_string(leg, '$.implied_volatility') AS DOUBLE) AS iv,
    try_cast(json_extract_string(leg, '$.greeks.delta') AS DOUBLE) AS delta,
    try_cast(json_extract_string(leg, '$.greeks.theta') AS DOUBLE) AS theta,
    try_cast(json_extract_string(leg, '$.greeks.gamma') AS DOUBLE) AS gamma,
    try_cast(json_extract_string(leg, '$.greeks.vega') AS DOUBLE) AS vega,
    try_cast(json_extract_string(leg, '$.top_bid_price') AS DOUBLE) AS bid,
    try_cast(json_extract_string(leg, '$.top_ask_price') AS DOUBLE) AS ask,
    try_cast(json_extract_string(body, '$.data.data.last_price') AS DOUBLE) AS underlying_ltp,
    json_extract_string(leg, '$.security_id') AS security_id
FROM l
WHERE leg IS NOT NULL AND json_type(leg) = 'OBJECT' AND json_keys(leg) <> []
"""

_FUTURES_QUOTES_CTE = """
fq AS (
    SELECT r.response_id, r.fetched_at, k.id AS security_id,
        try_cast(json_extract_string(r.body, '$.data.data.NSE_FNO."' || k.id || '".last_price') AS DOUBLE) AS price
    FROM rest_responses r,
        LATERAL (SELECT unnest(json_keys(r.body, '$.data.data.NSE_FNO')) AS id) k
    WHERE r.endpoint = 'marketquote' AND r.status_code = 200 AND json_valid(r.body)
      AND json_type(r.body, '$.data.data') = 'OBJECT' AND json_type(r.body, '$.data.data.NSE_FNO') = 'OBJECT'
),
quotes AS (SELECT * FROM fq WHERE price IS NOT NULL AND price <> 0)"""

_BASIS_LOOKUP_CTE = f"""
{CLEAN_LEGS_CTE}, {_FUTURES_QUOTES_CTE},
spot AS (
    SELECT underlying, expiry, fetched_at, max(underlying_ltp) AS spot,
        (timezone('Asia/Kolkata', fetched_at))::DATE AS trade_date
    FROM clean GROUP BY ALL
),
f AS (
    SELECT underlying_symbol, security_id,
        try_strptime(regexp_extract(sm_expiry_date, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '%Y-%m-%d')::DATE AS fexp
    FROM instruments WHERE exch_id = 'NSE' AND segment = 'D' AND starts_with(instrument_type, 'FUT')
),
nf AS (
    SELECT s.*, (SELECT f.security_id FROM f WHERE f.underlying_symbol = s.underlying AND f.fexp IS NOT NULL
                 AND f.fexp >= s.trade_date ORDER BY f.fexp, f.security_id LIMIT 1) AS future_id
    FROM spot s
),
m AS (
    SELECT nf.*, (SELECT struct_pack(t := q.fetched_at, p := q.price) FROM quotes q
                  WHERE q.security_id = nf.future_id AND q.fetched_at <= nf.fetched_at
                  ORDER BY q.fetched_at DESC, q.price DESC LIMIT 1) AS q
    FROM nf
)"""

FUTURES_BASIS_SQL = f"""
WITH {_BASIS_LOOKUP_CTE}
SELECT underlying, expiry, fetched_at,
    CASE WHEN q IS NOT NULL AND epoch_us(fetched_at) - epoch_us(q.t) <= 60000000 THEN q.p - spot END AS futures_basis
FROM m
"""

# Snapshots with a spot whose basis is skipped: no quote of the nearest future
# at or before the snapshot, or its latest one more than 60 seconds old.
BASIS_SKIPPED_SQL = f"""
WITH {_BASIS_LOOKUP_CTE}
SELECT underlying, expiry, fetched_at,
    CASE WHEN q IS NULL THEN 'missing' ELSE 'stale' END AS reason,
    (epoch_us(fetched_at) - epoch_us(q.t)) / 1000000.0 AS quote_age_seconds
FROM m
WHERE spot IS NOT NULL AND (q IS NULL OR epoch_us(fetched_at) - epoch_us(q.t) > 60000000)
"""

_TICK_NORMALIZE_CTE = """
tn AS (
    SELECT msg_id, fetched_at, source_account, security_id,
        CASE WHEN ltp IS NULL OR trim(ltp) = '' THEN NULL
             WHEN regexp_full_match(trim(ltp), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') THEN trim(ltp)::DOUBLE END AS ltp,
        ltp IS NOT NULL AND trim(ltp) <> ''
            AND NOT regexp_full_match(trim(ltp), '[+-]?(\\d+\\.?\\d*|\\.\\d+)([eE][+-]?\\d+)?') AS ltp_bad,
        CASE WHEN ltt_epoch > 0 THEN make_timestamp((ltt_epoch - 19800) * 1000000)::TIMESTAMPTZ END AS ltt,
        volume, oi,
        list_transform(depth, lambda d: struct_pack(price := d.bid_price, quantity := d.bid_quantity,
                                                    orders := d.bid_orders)) AS bid_depth,
        list_transform(depth, lambda d: struct_pack(price := d.ask_price, quantity := d.ask_quantity,
                                                    orders := d.ask_orders)) AS ask_depth
    FROM tick_messages WHERE security_id IS NOT NULL
)"""

TICK_NORMALIZE_SQL = f"WITH {_TICK_NORMALIZE_CTE} SELECT * FROM tn"

_SYMBOL_MAP_CTE = f"""
{CLEAN_LEGS_CTE},
master AS (
    SELECT security_id,
        coalesce(min(CASE WHEN instrument_type IN ('INDEX', 'EQUITY') THEN underlying_symbol END),
                 min(CASE WHEN instrument_type IN ('FUTIDX', 'FUTSTK', 'FUTCUR') THEN underlying_symbol END) || '_FUT')
            AS sym
    FROM instruments GROUP BY security_id
),
opt AS (
    SELECT security_id, arg_max(CASE WHEN strike = floor(strike) AND abs(strike) < 1e7
                                     THEN printf('%.1f', strike) ELSE strike::VARCHAR END || option_type,
                                fetched_at) AS sym
    FROM clean WHERE security_id IS NOT NULL GROUP BY security_id
),
labelled AS (
    SELECT tn.*, coalesce(master.sym, opt.sym, tn.security_id) AS symbol
    FROM tn LEFT JOIN master USING (security_id) LEFT JOIN opt USING (security_id)
)"""

SYMBOL_ENRICH_SQL = f"""
WITH {_TICK_NORMALIZE_CTE}, {_SYMBOL_MAP_CTE}
SELECT msg_id, security_id, symbol FROM labelled
"""

_VALID_TICK = """fetched_at IS NOT NULL AND security_id IS NOT NULL AND symbol IS NOT NULL AND NOT ltp_bad
    AND (ltp IS NULL OR (NOT isnan(ltp) AND ltp >= 0)) AND (volume IS NULL OR volume >= 0) AND (oi IS NULL OR oi >= 0)"""

VALIDATE_TICKS_SQL = f"""
WITH {_TICK_NORMALIZE_CTE}, {_SYMBOL_MAP_CTE}
SELECT msg_id, coalesce({_VALID_TICK}, false) AS valid FROM labelled
"""

_CLEAN_TICKS_CTE = f"""
{_TICK_NORMALIZE_CTE}, {_SYMBOL_MAP_CTE},
clean_ticks AS (
    SELECT * EXCLUDE (rn, ltp_bad), (timezone('Asia/Kolkata', fetched_at))::DATE AS trade_date FROM (
        SELECT *, row_number() OVER (PARTITION BY security_id, source_account, fetched_at ORDER BY msg_id) AS rn
        FROM labelled WHERE {_VALID_TICK}
    ) WHERE rn = 1
)"""

TICK_DEDUP_SQL = f"WITH {_CLEAN_TICKS_CTE} SELECT * FROM clean_ticks"

LATEST_STATE_SQL = f"""
WITH {_CLEAN_TICKS_CTE},
a AS (
    SELECT *, timezone('Asia/Kolkata', trade_date + INTERVAL 15 HOUR + INTERVAL 35 MINUTE) AS as_of FROM clean_ticks
),
w AS (
    SELECT *, row_number() OVER (PARTITION BY trade_date, security_id ORDER BY fetched_at DESC, msg_id DESC) AS rn
    FROM a WHERE fetched_at <= as_of AND epoch_us(as_of) - epoch_us(fetched_at) <= 7200000000
)
SELECT trade_date, security_id, as_of, msg_id, fetched_at, ltp, volume, oi,
    (epoch_us(as_of) - epoch_us(fetched_at)) / 1e6 AS age_seconds
FROM w WHERE rn = 1
"""

ATM_UNIVERSE_SQL = f"""
WITH {CLEAN_LEGS_CTE}, {SNAPSHOT_ATM_CTE},
n AS (
    SELECT c.*, a.atm_strike,
        dense_rank() OVER (PARTITION BY c.underlying, c.expiry, c.fetched_at ORDER BY c.strike) AS k
    FROM clean c JOIN atm a USING (underlying, expiry, fetched_at)
),
n2 AS (
    SELECT *, max(CASE WHEN strike = atm_strike THEN k END) OVER (PARTITION BY underlying, expiry, fetched_at) AS atm_k
    FROM n
)
SELECT underlying, expiry, fetched_at, strike, option_type, security_id FROM n2
WHERE security_id IS NOT NULL AND atm_k IS NOT NULL AND abs(k - atm_k) <= 10
"""

CANDLES_UNZIP_SQL = """
WITH r AS (
    SELECT response_id, fetched_at, source_account, request,
        try_cast(json_extract(body, '$.data.timestamp') AS DOUBLE[]) AS ts,
        try_cast(json_extract(body, '$.data.open') AS DOUBLE[]) AS o,
        try_cast(json_extract(body, '$.data.high') AS DOUBLE[]) AS h,
        try_cast(json_extract(body, '$.data.low') AS DOUBLE[]) AS lo,
        try_cast(json_extract(body, '$.data.close') AS DOUBLE[]) AS c,
        try_cast(json_extract(body, '$.data.volume') AS DOUBLE[]) AS v,
        try_cast(json_extract(body, '$.data.open_interest') AS DOUBLE[]) AS oi
    FROM rest_responses
    WHERE endpoint = 'intraday' AND status_code = 200 AND json_valid(body) AND json_type(body, '$.data') = 'OBJECT'
),
e AS (SELECT r.*, unnest(range(len(ts))) AS i FROM r WHERE ts IS NOT NULL)
SELECT response_id, fetched_at, source_account,
    json_extract_string(request, '$.security_id') AS security_id,
    json_extract_string(request, '$.symbol') AS symbol,
    json_extract_string(request, '$.interval') AS interval,
    make_timestamp((ts[i + 1] * 1000000)::BIGINT)::TIMESTAMPTZ AS bar_timestamp,
    o[i + 1] AS open, h[i + 1] AS high, lo[i + 1] AS low, c[i + 1] AS close,
    v[i + 1]::BIGINT AS volume, oi[i + 1]::BIGINT AS oi
FROM e
"""


_QUOTES_CTE = """
qr AS (
    SELECT response_id, fetched_at, source_account, body FROM rest_responses
    WHERE endpoint = 'marketquote' AND status_code = 200 AND json_valid(body)
      AND json_type(body, '$.data.data') = 'OBJECT'
),
qs AS (SELECT qr.*, unnest(json_keys(body, '$.data.data')) AS segment FROM qr),
qi AS (
    SELECT qs.*, unnest(json_keys(body, '$.data.data."' || segment || '"')) AS security_id FROM qs
    WHERE json_type(body, '$.data.data."' || segment || '"') = 'OBJECT'
),
quotes_flat AS (
    SELECT response_id, fetched_at, source_account || '_quote' AS source_account, segment, security_id,
        json_extract(body, '$.data.data."' || segment || '"."' || security_id || '"') AS q
    FROM qi
),
quote_rows AS (
    SELECT response_id, fetched_at, source_account, segment, security_id,
        try_cast(json_extract_string(q, '$.last_price') AS DOUBLE) AS ltp,
        try_strptime(json_extract_string(q, '$.last_trade_time') || ' +05:30', '%d/%m/%Y %H:%M:%S %z') AS ltt,
        try_cast(json_extract_string(q, '$.volume') AS BIGINT) AS volume,
        try_cast(json_extract_string(q, '$.oi') AS BIGINT) AS oi,
        try_cast(json_extract(q, '$.depth.buy') AS STRUCT(price DOUBLE, quantity BIGINT, orders BIGINT)[]) AS bid_depth,
        try_cast(json_extract(q, '$.depth.sell') AS STRUCT(price DOUBLE, quantity BIGINT, orders BIGINT)[]) AS ask_depth
    FROM quotes_flat
)"""

QUOTE_FLATTEN_SQL = f"WITH {_QUOTES_CTE} SELECT * FROM quote_rows"

FEED_RECONCILE_SQL = f"""
WITH {_CLEAN_TICKS_CTE}, {_QUOTES_CTE},
q AS (SELECT * FROM quote_rows WHERE ltp IS NOT NULL AND ltp <> 0),
m AS (
    SELECT q.response_id, q.segment, q.security_id, q.fetched_at, q.ltp AS quote_ltp,
        (SELECT struct_pack(l := t.ltp, f := t.fetched_at) FROM clean_ticks t
         WHERE t.security_id = q.security_id AND t.ltp IS NOT NULL AND t.fetched_at <= q.fetched_at
           AND epoch_us(q.fetched_at) - epoch_us(t.fetched_at) <= 60000000
         ORDER BY t.fetched_at DESC, t.msg_id DESC LIMIT 1) AS t
    FROM q
)
SELECT response_id, segment, security_id, fetched_at, quote_ltp, t.l AS tick_ltp, t.f AS tick_fetched_at,
    quote_ltp - t.l AS diff
FROM m
"""

NEWS_NORMALIZE_SQL = """
WITH a AS (
    SELECT batch_id, fetched_at, unnest(range(len(articles))) AS idx, unnest(articles) AS a FROM news_batches
),
s AS (
    SELECT *, list_filter(list_transform(a.entities, lambda e: e.sentiment_score), lambda x: x IS NOT NULL) AS scores
    FROM a WHERE a.url IS NOT NULL AND a.url <> ''
),
m AS (
    SELECT *, CASE WHEN len(scores) > 0 THEN format('{:.4f}',
        list_reduce(list_prepend(0.0::DOUBLE, scores), lambda x, y: x + y) / len(scores))::DOUBLE END AS score
    FROM s
)
SELECT batch_id, idx::INTEGER AS idx, fetched_at, left(a.title, 500) AS headline,
    left(coalesce(nullif(a.description, ''), nullif(a.snippet, ''), ''), 2000) AS summary,
    a.source AS source, a.url AS url,
    CASE WHEN regexp_full_match(trim(a.published_at),
            '\\d{4}-\\d{2}-\\d{2}[T ]\\d{2}:\\d{2}(:\\d{2}(\\.\\d{1,6})?)?(Z|[+-]\\d{2}:\\d{2})')
         THEN try_cast(trim(a.published_at) AS TIMESTAMPTZ) END AS published_at,
    score AS sentiment_score,
    CASE WHEN score > 0.1 THEN 'positive' WHEN score < -0.1 THEN 'negative'
         WHEN score IS NOT NULL THEN 'neutral' END AS sentiment
FROM m
"""

_STORED_TICKS_CTE = f"""
{_CLEAN_TICKS_CTE}, {_QUOTES_CTE},
quote_ticks AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT qr2.*, row_number() OVER (PARTITION BY security_id, source_account, fetched_at ORDER BY response_id) AS rn
        FROM (SELECT q.*, coalesce(master.sym, opt.sym, q.security_id) AS symbol
              FROM quote_rows q LEFT JOIN master USING (security_id) LEFT JOIN opt USING (security_id)) qr2
        WHERE fetched_at IS NOT NULL AND security_id IS NOT NULL AND symbol IS NOT NULL
          AND (ltp IS NULL OR (NOT isnan(ltp) AND ltp >= 0)) AND (volume IS NULL OR volume >= 0) AND (oi IS NULL OR oi >= 0)
    ) WHERE rn = 1
),
stored_ticks AS (
    SELECT fetched_at, source_account, security_id, symbol FROM clean_ticks
    UNION ALL SELECT fetched_at, source_account, security_id, symbol FROM quote_ticks
)"""

TICK_COUNTS_SQL = f"""
WITH {_STORED_TICKS_CTE}
SELECT (timezone('Asia/Kolkata', fetched_at))::DATE AS day, source_account, symbol, count(*)::BIGINT AS ticks
FROM stored_ticks GROUP BY ALL
"""

_MINUTE_FIRSTS_CTE = f"""
gq AS ({GLOBAL_QUOTE_CHANGES_SQL}),
minute_firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol, date_trunc('minute', fetched_at)
                                               ORDER BY fetched_at, quote_id) AS rn FROM gq) WHERE rn = 1
)"""

HEARTBEATS_SQL = f"""
WITH {_STORED_TICKS_CTE}, {_MINUTE_FIRSTS_CTE},
writes AS (
    SELECT 'option_chain_snapshots:' || source_account AS stream, fetched_at AS t FROM clean
    UNION ALL SELECT concat_ws(':', 'tick_data', source_account, symbol), fetched_at FROM stored_ticks
    UNION ALL SELECT DISTINCT 'derived_analytics', fetched_at FROM clean
    UNION ALL SELECT 'global_indices', fetched_at FROM minute_firsts
    UNION ALL SELECT 'news_sentiment', fetched_at FROM news_batches
)
SELECT stream, max(t) AS last_write,
    count(*)::BIGINT AS writes
FROM (SELECT stream, t FROM writes WHERE stream <> 'derived_analytics' AND t IS NOT NULL
      UNION ALL
      SELECT 'derived_analytics', fetched_at FROM (SELECT DISTINCT underlying, expiry, fetched_at FROM clean))
GROUP BY stream
"""

FEED_COUNTS_SQL = f"""
WITH {_MINUTE_FIRSTS_CTE}, {_APP_SPINE},
a AS (SELECT batch_id, fetched_at, unnest(range(len(articles))) AS idx, unnest(articles) AS a FROM news_batches),
firsts AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY a.url ORDER BY fetched_at, batch_id, idx) AS rn
                   FROM a WHERE a.url IS NOT NULL AND a.url <> '') WHERE rn = 1
)
SELECT (timezone('Asia/Kolkata', fetched_at))::DATE AS day, 'global_indices:' || symbol AS feed, count(*)::BIGINT AS rows
FROM minute_firsts GROUP BY ALL
UNION ALL
SELECT s.day, 'news', count(f.fetched_at)::BIGINT FROM spine s
    LEFT JOIN firsts f ON (timezone('Asia/Kolkata', f.fetched_at))::DATE = s.day GROUP BY ALL
UNION ALL
SELECT s.day, 'error_rows', count(l.fetched_at)::BIGINT FROM spine s
    LEFT JOIN app_log l ON (timezone('Asia/Kolkata', l.fetched_at))::DATE = s.day GROUP BY ALL
"""


_SNAP = "underlying, expiry, fetched_at"

METRICS_LONG_SQL = f"""
WITH pcr AS ({PUT_CALL_RATIO_SQL}), mp AS ({MAX_PAIN_SQL}), sk AS ({IV_SKEW_SQL}),
tot AS ({CHAIN_TOTALS_SQL}), pk AS ({PEAK_STRIKES_SQL}), fb AS ({FUTURES_BASIS_SQL}),
oc AS ({OI_CHANGE_SQL}), vz AS ({VOLUME_ZSCORE_SQL}), mn AS ({MONEYNESS_SQL}),
wide AS (
    SELECT {_SNAP}, pcr_oi, pcr_volume, max_pain::DOUBLE AS max_pain, otm_put_skew AS iv_skew_otm_put,
        otm_call_skew AS iv_skew_otm_call, futures_basis, atm_strike, highest_call_oi_strike,
        highest_put_oi_strike, highest_call_volume_strike, highest_put_volume_strike,
        total_call_oi::DOUBLE AS total_call_oi, total_put_oi::DOUBLE AS total_put_oi,
        total_call_volume::DOUBLE AS total_call_volume, total_put_volume::DOUBLE AS total_put_volume
    FROM pcr JOIN mp USING (underlying, expiry, fetched_at) JOIN sk USING (underlying, expiry, fetched_at)
        JOIN tot USING (underlying, expiry, fetched_at) JOIN pk USING (underlying, expiry, fetched_at)
        JOIN fb USING (underlying, expiry, fetched_at)
),
snap AS (
    UNPIVOT wide ON pcr_oi, pcr_volume, max_pain, iv_skew_otm_put, iv_skew_otm_call, futures_basis, atm_strike,
        highest_call_oi_strike, highest_put_oi_strike, highest_call_volume_strike, highest_put_volume_strike,
        total_call_oi, total_put_oi, total_call_volume, total_put_volume
    INTO NAME metric_name VALUE value
)
SELECT {_SNAP}, metric_name, NULL::DOUBLE AS strike, NULL::VARCHAR AS option_type, value, NULL::VARCHAR AS label
FROM snap WHERE value IS NOT NULL
UNION ALL
SELECT {_SNAP}, 'oi_change', strike, option_type, oi_change::DOUBLE, NULL FROM oc WHERE oi_change IS NOT NULL
UNION ALL
SELECT {_SNAP}, 'volume_zscore', strike, option_type, volume_zscore, NULL FROM vz WHERE volume_zscore IS NOT NULL
UNION ALL
SELECT {_SNAP}, 'moneyness', strike, option_type, NULL, moneyness FROM mn WHERE moneyness IS NOT NULL
"""

CYCLE_COUNTS_SQL = f"""
WITH {_STORED_TICKS_CTE},
ml AS ({METRICS_LONG_SQL}),
spine AS (
    SELECT unnest(generate_series(min((timezone('Asia/Kolkata', fetched_at))::DATE),
                                  max((timezone('Asia/Kolkata', fetched_at))::DATE), INTERVAL 1 DAY))::DATE AS day
    FROM chain_legs
),
ch AS (
    SELECT (timezone('Asia/Kolkata', fetched_at))::DATE AS day, count(*) AS n, count(DISTINCT fetched_at) AS cyc
    FROM clean GROUP BY ALL
),
dm AS (
    SELECT (timezone('Asia/Kolkata', fetched_at))::DATE AS day, count(*) AS n, count(DISTINCT fetched_at) AS cyc
    FROM ml GROUP BY ALL
),
tk AS (
    SELECT (timezone('Asia/Kolkata', fetched_at))::DATE AS day,
        count(DISTINCT CASE WHEN source_account = 'acct1_quote' THEN fetched_at END) AS qc,
        count(*) FILTER (WHERE source_account = 'acct1_ws' AND symbol = 'IDX50') AS wi
    FROM stored_ticks GROUP BY ALL
)
SELECT s.day, coalesce(ch.n, 0)::BIGINT AS option_chain_rows, coalesce(ch.cyc, 0)::BIGINT AS option_chain_cycles,
    coalesce(dm.n, 0)::BIGINT AS derived_rows, coalesce(dm.cyc, 0)::BIGINT AS derived_cycles,
    coalesce(tk.qc, 0)::BIGINT AS quote_cycles, coalesce(tk.wi, 0)::BIGINT AS ws_index_rows
FROM spine s LEFT JOIN ch USING (day) LEFT JOIN dm USING (day) LEFT JOIN tk USING (day)
"""

COMPLETENESS_SQL = f"""
WITH cc AS ({CYCLE_COUNTS_SQL}),
streams AS (SELECT * FROM (VALUES ('option_chain', 6.0), ('quote', 15.0), ('ws_index', 5.0)) t(stream, cadence))
SELECT day, stream, 'safe' AS mode, floor(23700 / cadence)::BIGINT AS expected,
    (CASE stream WHEN 'option_chain' THEN option_chain_cycles WHEN 'quote' THEN quote_cycles ELSE ws_index_rows END)::BIGINT
        AS actual,
    CASE WHEN floor(23700 / cadence) <= 0 THEN 0.0
         ELSE greatest(0.0, (floor(23700 / cadence) - actual) / floor(23700 / cadence)) END AS missing_pct
FROM cc, streams
"""

DAILY_VERDICT_SQL = f"""
WITH c AS ({COMPLETENESS_SQL}),
r AS (SELECT (timezone('Asia/Kolkata', fetched_at))::DATE AS day, count(*) FILTER (WHERE rate_limited) AS r
      FROM request_log GROUP BY ALL),
g AS (SELECT DISTINCT (timezone('Asia/Kolkata', fetched_at))::DATE AS day FROM gap_log WHERE severity = 'critical'),
d AS (
    SELECT day,
        max(CASE WHEN stream = 'option_chain' THEN missing_pct END) AS oc,
        max(CASE WHEN stream = 'quote' THEN missing_pct END) AS qc,
        max(CASE WHEN stream = 'ws_index' THEN missing_pct END) AS wi
    FROM c GROUP BY day
),
x AS (
    SELECT d.day, coalesce(r.r, 0)::BIGINT AS rate_limited,
        list_filter([
            CASE WHEN oc > 0.01 THEN 'chain_cycles_missing' END,
            CASE WHEN qc > 0.01 THEN 'quote_cycles_missing' END,
            CASE WHEN wi > 0.01 THEN 'index_ticks_missing' END,
            CASE WHEN g.day IS NOT NULL THEN 'critical_gap' END,
            CASE WHEN coalesce(r.r, 0) > 0 THEN 'rate_limit_warn' END], lambda z: z IS NOT NULL) AS reasons
    FROM d LEFT JOIN r USING (day) LEFT JOIN g USING (day)
)
SELECT day, 'safe' AS mode, rate_limited, reasons,
    CASE WHEN list_contains(reasons, 'rate_limit_fail') THEN 'FAIL' WHEN len(reasons) > 0 THEN 'WARN' ELSE 'PASS' END
        AS verdict
FROM x
"""


_WATCH_VALUES = """
watch AS (SELECT * FROM (VALUES
    ('option_chain_snapshots:acct1', 3, 15), ('derived_analytics', 3, 15),
    ('tick_data:acct1_ws:IDX50', 5, 30), ('tick_data:acct1_ws:IDX50_FUT', 5, 30),
    ('tick_data:acct1_quote:IDX50', 5, 30), ('tick_data:acct1_quote:IDX50_FUT', 5, 30),
    ('tick_data:acct1_ws:ORBITEL', 5, 30), ('tick_data:acct1_ws:KESTRAL', 5, 30),
    ('tick_data:acct1_ws:VANTIX', 5, 30), ('tick_data:acct1_ws:MERIDA', 5, 30),
    ('tick_data:acct1_ws:TORQEN', 5, 30), ('global_indices', 300, 600),
    ('instrument_master', 86400, 600), ('news_sentiment', 300, 600)) t(stream, interval_s, grace_s))"""

GAP_DETECT_SQL = f"""
WITH {_STORED_TICKS_CTE}, {_MINUTE_FIRSTS_CTE}, {_WATCH_VALUES},
writes AS (
    SELECT 'option_chain_snapshots:' || source_account AS stream, fetched_at AS t FROM clean
    UNION ALL SELECT concat_ws(':', 'tick_data', source_account, symbol), fetched_at FROM stored_ticks
    UNION ALL SELECT 'derived_analytics', fetched_at FROM clean
    UNION ALL SELECT 'global_indices', fetched_at FROM minute_firsts
    UNION ALL SELECT 'news_sentiment', fetched_at FROM news_batches
),
w AS (SELECT stream, epoch_us(t) AS t FROM writes WHERE t IS NOT NULL),
b AS (SELECT (-floor(-min(t) / 60000000))::BIGINT AS lo, floor(max(t) / 60000000)::BIGINT AS hi FROM w),
grid AS (
    SELECT watch.*, m * 60000000 AS c, (SELECT lo FROM b) * 60000000 AS start
    FROM watch, (SELECT unnest(range((SELECT lo FROM b), (SELECT hi FROM b) + 1)) AS m)
),
j AS (SELECT grid.*, w.t AS last FROM grid ASOF LEFT JOIN w ON grid.stream = w.stream AND w.t <= grid.c)
SELECT make_timestamp(c)::TIMESTAMPTZ AS check_time, stream AS data_type,
    CASE WHEN last IS NOT NULL THEN 'warning' ELSE 'critical' END AS severity,
    (CASE WHEN last IS NOT NULL THEN c - last ELSE c - start END) / 1e6 AS gap_seconds,
    make_timestamp(CASE WHEN last IS NOT NULL THEN last + interval_s * 1000000 ELSE c END)::TIMESTAMPTZ
        AS expected_fetch_time,
    make_timestamp(c)::TIMESTAMPTZ AS actual_fetch_time,
    split_part(stream, ':', 2) AS sa, split_part(stream, ':', 3) AS sy,
    nullif(sa, '') AS source_account, nullif(sy, '') AS symbol
FROM j
WHERE (last IS NOT NULL AND c - last > 3 * interval_s * 1000000)
   OR (last IS NULL AND c - start >= grace_s * 1000000)
"""

ALERT_COOLDOWN_SQL = f"""
WITH RECURSIVE g AS MATERIALIZED ({GAP_DETECT_SQL}),
cand AS MATERIALIZED (SELECT data_type, epoch_us(check_time) AS t, severity, gap_seconds, expected_fetch_time FROM g),
nxt AS MATERIALIZED (
    SELECT a.data_type, a.t, b.t AS next_t
    FROM cand a ASOF LEFT JOIN cand b ON a.data_type = b.data_type AND b.t >= a.t + 600000000
),
emit(data_type, t) AS (
    SELECT data_type, min(t) FROM cand GROUP BY data_type
    UNION ALL
    SELECT n.data_type, n.next_t FROM emit e JOIN nxt n ON n.data_type = e.data_type AND n.t = e.t
    WHERE n.next_t IS NOT NULL
)
SELECT make_timestamp(c.t)::TIMESTAMPTZ AS check_time, c.data_type, c.severity, c.gap_seconds, c.expected_fetch_time
FROM cand c JOIN emit e ON c.data_type = e.data_type AND c.t = e.t
"""

BASIS_STALE_WARNINGS_SQL = f"""
WITH RECURSIVE skipped AS MATERIALIZED ({BASIS_SKIPPED_SQL}),
cand AS MATERIALIZED (
    SELECT underlying, epoch_us(fetched_at) AS t, fetched_at,
        arg_min(struct_pack(expiry := expiry, reason := reason, age := quote_age_seconds), expiry) AS s
    FROM skipped GROUP BY underlying, fetched_at
),
nxt AS MATERIALIZED (
    SELECT a.underlying, a.t, b.t AS next_t
    FROM cand a ASOF LEFT JOIN cand b ON a.underlying = b.underlying AND b.t >= a.t + 300000000
),
emit(underlying, t) AS (
    SELECT underlying, min(t) FROM cand GROUP BY underlying
    UNION ALL
    SELECT n.underlying, n.next_t FROM emit e JOIN nxt n ON n.underlying = e.underlying AND n.t = e.t
    WHERE n.next_t IS NOT NULL
)
SELECT c.underlying, c.s.expiry AS expiry, c.fetched_at, c.s.reason AS reason, c.s.age AS quote_age_seconds,
    CASE WHEN c.s.reason = 'stale'
         THEN c.underlying || ': no futures basis, the nearest contract last traded ' || format('{{:.0f}}', c.s.age) || ' seconds earlier'
         ELSE c.underlying || ': no futures basis, the nearest contract has no price' END AS message
FROM cand c JOIN emit e ON c.underlying = e.underlying AND c.t = e.t
"""

WATCH_COVERAGE_SQL = f"""
WITH hb AS ({HEARTBEATS_SQL}), {_WATCH_VALUES}
SELECT w.stream, w.interval_s::INTEGER AS interval_seconds, w.grace_s::INTEGER AS grace_seconds,
    true AS enabled, NULL::VARCHAR AS disabled_reason,
    EXISTS (SELECT 1 FROM hb WHERE hb.stream = w.stream) AS ever_written
FROM watch w
"""

ID_DRIFT_SQL = """
WITH wanted(name, expected_id, itype) AS (VALUES
    ('IDX50', '26001', 'INDEX'), ('ORBITEL', NULL, 'EQUITY'), ('KESTRAL', NULL, 'EQUITY'),
    ('VANTIX', NULL, 'EQUITY'), ('MERIDA', NULL, 'EQUITY'), ('TORQEN', NULL, 'EQUITY')),
n AS (
    SELECT w.name, w.expected_id,
        (SELECT count(DISTINCT i.security_id) FROM instruments i
         WHERE i.exch_id = 'NSE' AND i.instrument_type = w.itype AND i.underlying_symbol = w.name) AS n_ids,
        (SELECT min(i.security_id) FROM instruments i
         WHERE i.exch_id = 'NSE' AND i.instrument_type = w.itype AND i.underlying_symbol = w.name) AS one
    FROM wanted w
)
SELECT name, expected_id::VARCHAR AS expected_id, CASE WHEN n_ids = 1 THEN one END AS resolved_id,
    CASE WHEN n_ids = 1 AND expected_id IS NOT NULL AND one <> expected_id THEN 'drift'
         WHEN n_ids = 1 THEN 'ok' WHEN n_ids = 0 THEN 'missing' ELSE 'ambiguous' END AS status
FROM n
"""

REJECT_SUMMARY_SQL = f"""
WITH failed AS (
    SELECT poll_id, pos, strike, option_type,
        list_filter([
            CASE WHEN fetched_at IS NULL THEN 'fetched_at is missing' END,
            CASE WHEN expiry IS NULL THEN 'expiry is missing' END,
            CASE WHEN strike IS NULL OR isnan(strike) OR strike <= 0 THEN 'strike must be a positive number' END,
            CASE WHEN option_type IS NULL OR option_type NOT IN ('CE', 'PE') THEN 'option_type must be CE or PE' END,
            CASE WHEN ltp < 0 OR isnan(ltp) THEN 'ltp must be a non-negative number' END,
            CASE WHEN oi < 0 THEN 'oi must be a non-negative integer' END,
            CASE WHEN prev_oi < 0 THEN 'prev_oi must be a non-negative integer' END,
            CASE WHEN volume < 0 THEN 'volume must be a non-negative integer' END,
            CASE WHEN iv < 0 OR isnan(iv) THEN 'iv must be a non-negative number' END,
            CASE WHEN bid < 0 OR isnan(bid) THEN 'bid must be a non-negative number' END,
            CASE WHEN ask < 0 OR isnan(ask) THEN 'ask must be a non-negative number' END,
            CASE WHEN underlying_ltp < 0 OR isnan(underlying_ltp) THEN 'underlying_ltp must be a non-negative number' END
        ], lambda x: x IS NOT NULL) AS errors
    FROM chain_legs
),
per_poll AS (
    SELECT poll_id, count(*) AS rejected, arg_min(struct_pack(pos := pos, strike := strike,
        option_type := option_type, errors := errors), pos) AS f
    FROM failed WHERE len(errors) > 0 GROUP BY poll_id
)
SELECT poll_id, 'option_chain_snapshots' AS component, 'warning' AS severity, rejected::BIGINT AS rejected,
    substring('option_chain_snapshots: ' || rejected || ' record(s) rejected on validation. First error: '
        || substring('pos ' || f.pos || ' strike '
            || CASE WHEN f.strike IS NULL THEN 'null' WHEN isnan(f.strike) THEN 'NaN' ELSE f.strike::VARCHAR END
            || ' type ' || coalesce(f.option_type, 'null') || ': ' || array_to_string(f.errors, '; '), 1, 300),
        1, 2000) AS message
FROM per_poll
"""

OPTION_DAY_SUMMARY_SQL = f"""
WITH {CLEAN_LEGS_CTE},
d AS (
    SELECT underlying, expiry, strike, option_type, (timezone('Asia/Kolkata', fetched_at))::DATE AS trade_date,
        first(ltp ORDER BY fetched_at) FILTER (ltp <> 0) AS open, max(ltp) FILTER (ltp <> 0) AS high,
        min(ltp) FILTER (ltp <> 0) AS low, last(ltp ORDER BY fetched_at) FILTER (ltp <> 0) AS close,
        last(volume ORDER BY fetched_at) FILTER (volume IS NOT NULL) AS volume,
        last(oi ORDER BY fetched_at) FILTER (oi IS NOT NULL) AS close_oi,
        last(iv ORDER BY fetched_at) FILTER (iv <> 0) AS close_iv, count(*) AS snapshots
    FROM clean GROUP BY ALL
)
SELECT *, close_oi - (
    SELECT e.close_oi FROM d e
    WHERE e.underlying IS NOT DISTINCT FROM d.underlying AND e.expiry = d.expiry AND e.strike = d.strike
      AND e.option_type = d.option_type AND e.trade_date < d.trade_date AND e.close_oi IS NOT NULL
    ORDER BY e.trade_date DESC LIMIT 1) AS oi_change
FROM d
"""

CONTINUOUS_FUTURE_SQL = f"""
WITH {_FUTURES_QUOTES_CTE},
f AS (
    SELECT DISTINCT underlying_symbol AS underlying, security_id,
        try_strptime(regexp_extract(sm_expiry_date, '^(\\d{{4}}-\\d{{2}}-\\d{{2}})', 1), '%Y-%m-%d')::DATE AS expiry
    FROM instruments WHERE exch_id = 'NSE' AND segment = 'D' AND starts_with(instrument_type, 'FUT')
),
q AS (SELECT *, (timezone('Asia/Kolkata', fetched_at))::DATE AS day FROM quotes),
days AS (SELECT DISTINCT underlying, day FROM q, f WHERE underlying IS NOT NULL),
near AS (
    SELECT d.*, f.security_id, f.expiry,
        row_number() OVER (PARTITION BY d.underlying, d.day ORDER BY f.expiry, f.security_id) AS rn
    FROM days d JOIN f ON f.underlying = d.underlying AND f.expiry >= d.day
),
p AS (
    SELECT n.underlying, q.fetched_at, n.security_id AS future_id, n.expiry AS future_expiry, max(q.price) AS price
    FROM q JOIN near n ON n.rn = 1 AND n.day = q.day AND n.security_id = q.security_id GROUP BY ALL
)
SELECT *, coalesce(future_id <> lag(future_id) OVER (PARTITION BY underlying ORDER BY fetched_at), false) AS rolled FROM p
"""

BAR_RECONCILE_SQL = f"""
WITH {_CLEAN_TICKS_CTE},
c AS ({CANDLES_UNZIP_SQL}),
stored AS (
    SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY source_account, symbol, interval, bar_timestamp ORDER BY fetched_at, response_id) AS n FROM c) WHERE n = 1
),
b AS (
    SELECT * FROM (SELECT *, row_number() OVER (
        PARTITION BY security_id, interval, bar_timestamp ORDER BY fetched_at, response_id) AS m
        FROM stored WHERE security_id IS NOT NULL AND interval IN ('1min', '5min', '15min')) WHERE m = 1
),
k AS (SELECT * FROM (VALUES ('1min', 60), ('5min', 300), ('15min', 900)) v(interval, seconds)),
t AS (
    SELECT security_id, k.interval,
        make_timestamp((epoch_us(ltt) // (seconds * 1000000)) * seconds * 1000000)::TIMESTAMPTZ AS bar_timestamp,
        first(ltp ORDER BY ltt, fetched_at, msg_id) AS tick_open, max(ltp) AS tick_high, min(ltp) AS tick_low,
        last(ltp ORDER BY ltt, fetched_at, msg_id) AS tick_close, count(*) AS n_ticks
    FROM clean_ticks, k WHERE ltt IS NOT NULL AND ltp <> 0 GROUP BY ALL
)
SELECT security_id, interval, bar_timestamp,
    CASE WHEN b.m IS NULL THEN 'tick_only' WHEN t.n_ticks IS NULL THEN 'bar_only' ELSE 'both' END AS status,
    b.open AS bar_open, b.high AS bar_high, b.low AS bar_low, b.close AS bar_close,
    tick_open, tick_high, tick_low, tick_close, coalesce(n_ticks, 0) AS ticks, tick_close - b.close AS close_diff
FROM b FULL JOIN t USING (security_id, interval, bar_timestamp)
"""

# Query name -> reference statement.
REFERENCE_SQL: dict[str, str] = {
    "put_call_ratio": PUT_CALL_RATIO_SQL,
    "max_pain": MAX_PAIN_SQL,
    "atm_strike": ATM_STRIKE_SQL,
    "moneyness": MONEYNESS_SQL,
    "iv_skew": IV_SKEW_SQL,
    "chain_totals": CHAIN_TOTALS_SQL,
    "peak_strikes": PEAK_STRIKES_SQL,
    "oi_change": OI_CHANGE_SQL,
    "volume_zscore": VOLUME_ZSCORE_SQL,
    "partial_snapshot": PARTIAL_SNAPSHOT_SQL,
    "validate_chain": VALIDATE_CHAIN_SQL,
    "reject_rule_counts": REJECT_RULE_COUNTS_SQL,
    "chain_dedup": CHAIN_DEDUP_SQL,
    "quality_flags": QUALITY_FLAGS_SQL,
    "market_hours": MARKET_HOURS_SQL,
    "trading_sessions": TRADING_SESSIONS_SQL,
    "instrument_scan": INSTRUMENT_SCAN_SQL,
    "resolve_security": RESOLVE_SECURITY_SQL,
    "nearest_future": NEAREST_FUTURE_SQL,
    "rate_limit_classify": RATE_LIMIT_CLASSIFY_SQL,
    "incident_tiers": INCIDENT_TIERS_SQL,
    "call_spacing_audit": CALL_SPACING_AUDIT_SQL,
    "api_counts": API_COUNTS_SQL,
    "api_latency": API_LATENCY_SQL,
    "reject_counts": REJECT_COUNTS_SQL,
    "duplicate_news_count": DUPLICATE_NEWS_COUNT_SQL,
    "longest_gaps": LONGEST_GAPS_SQL,
    "global_quote_changes": GLOBAL_QUOTE_CHANGES_SQL,
    "minute_dedup": MINUTE_DEDUP_SQL,
    "usdinr_fallback": USDINR_FALLBACK_SQL,
    "news_sentiment_score": NEWS_SENTIMENT_SCORE_SQL,
    "duplicate_key_audit": DUPLICATE_KEY_AUDIT_SQL,
    "outage_episodes": OUTAGE_EPISODES_SQL,
    "nearest_expiry": NEAREST_EXPIRY_SQL,
    "chain_flatten": CHAIN_FLATTEN_SQL,
    "futures_basis": FUTURES_BASIS_SQL,
    "tick_normalize": TICK_NORMALIZE_SQL,
    "symbol_enrich": SYMBOL_ENRICH_SQL,
    "validate_ticks": VALIDATE_TICKS_SQL,
    "tick_dedup": TICK_DEDUP_SQL,
    "latest_state": LATEST_STATE_SQL,
    "atm_universe": ATM_UNIVERSE_SQL,
    "candles_unzip": CANDLES_UNZIP_SQL,
    "quote_flatten": QUOTE_FLATTEN_SQL,
    "feed_reconcile": FEED_RECONCILE_SQL,
    "news_normalize": NEWS_NORMALIZE_SQL,
    "tick_counts": TICK_COUNTS_SQL,
    "heartbeats": HEARTBEATS_SQL,
    "feed_counts": FEED_COUNTS_SQL,
    "metrics_long": METRICS_LONG_SQL,
    "cycle_counts": CYCLE_COUNTS_SQL,
    "completeness": COMPLETENESS_SQL,
    "daily_verdict": DAILY_VERDICT_SQL,
    "gap_detect": GAP_DETECT_SQL,
    "alert_cooldown": ALERT_COOLDOWN_SQL,
    "basis_stale_warnings": BASIS_STALE_WARNINGS_SQL,
    "watch_coverage": WATCH_COVERAGE_SQL,
    "id_drift": ID_DRIFT_SQL,
    "reject_summary": REJECT_SUMMARY_SQL,
    "option_day_summary": OPTION_DAY_SUMMARY_SQL,
    "continuous_future": CONTINUOUS_FUTURE_SQL,
    "bar_reconcile": BAR_RECONCILE_SQL,
}
