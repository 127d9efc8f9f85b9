"""Operating constants of the collector whose data these jobs process.

Every operator takes these as parameter defaults, so a caller can override
any of them without touching the code.
"""

from __future__ import annotations

# India Standard Time is a fixed UTC offset with no daylight saving.
IST_OFFSET_SECONDS = 19800
IST_ZONE = "Asia/Kolkata"

# Exchange session, IST wall-clock seconds after midnight; both ends inclusive.
SESSION_OPEN_SECONDS = 9 * 3600
SESSION_CLOSE_SECONDS = 15 * 3600 + 35 * 60
SESSION_LENGTH_SECONDS = 23700

# Rolling chain state is forgotten after this much idle event time.
ROLLING_TTL_SECONDS = 21600
ROLLING_HISTORY = 20
ROLLING_MIN_HISTORY = 5
PARTIAL_SNAPSHOT_RATIO = 0.7

# Validation outcome thresholds.
QUARANTINE_REJECT_SHARE = 0.2
QUARANTINE_SAMPLE_ROWS = 5
QUARANTINE_SAMPLE_CHARS = 4000
QUARANTINE_ERROR_CHARS = 500
REJECT_FIRST_ERROR_CHARS = 300
LOG_MESSAGE_CHARS = 2000

# Futures basis: a polled futures quote older than this is stale.
BASIS_MAX_AGE_SECONDS = 60
# A skipped basis is logged at most once per this many seconds per underlying.
BASIS_WARN_COOLDOWN_SECONDS = 300

# Feed reconciliation: a pushed tick older than this does not match a quote.
RECONCILE_MAX_AGE_SECONDS = 60

# Live option universe: strike positions either side of at-the-money.
UNIVERSE_HALF_WIDTH = 10
UNIVERSE_RECENTRE_POSITIONS = 1

# Latest-value lifetimes, in seconds.
TICK_LIFETIME_SECONDS = 7200

# Gap monitoring.
GAP_STALE_FACTOR = 3
GAP_ALERT_COOLDOWN_SECONDS = 600

# Feed outage: an error this long into an outage raises the down alert.
OUTAGE_ALERT_SECONDS = 120

# News text limits.
HEADLINE_CHARS = 500
SUMMARY_CHARS = 2000
SENTIMENT_THRESHOLD = 0.1

# Phrases in vendor failure remarks that signal rate limiting (lower case).
RATE_LIMIT_PHRASES = (
    "429",
    "too many requests",
    "rate limit",
    "blocked",
    "temporarily blocked",
    "further requests may result",
)

# Rate-limit escalation: pause seconds for tiers 1 and 2; tier 3 disables all.
INCIDENT_PAUSE_SECONDS = {1: 60, 2: 300}

# Minimum spacing between calls of one endpoint family, in seconds.
CALL_MIN_SPACING_SECONDS = {"optionchain": 3.3, "quote": 1.2, "historical": 0.25}

# Poll cadences in seconds by run mode, for the completeness report.
CADENCE_SECONDS = {
    "option_chain": {"safe": 6.0, "normal": 4.0, "production": 3.3},
    "quote": {"safe": 15.0, "normal": 10.0, "production": 7.0},
    "ws_index": {"safe": 5.0, "normal": 5.0, "production": 5.0},
}
MISSING_WARN_SHARE = 0.01

# Seven-day soak run: the mode of each trading day in the run, and its targets.
SOAK_DAY_MODES = ("safe", "normal", "production", "production", "production", "production", "production")
SOAK_MIN_COMPLETE_SHARE = 0.98
SOAK_MAX_DOWNTIME_SECONDS = 120

# Underlyings the collector checks at start-up.
INDEX_SYMBOL = "IDX50"
INDEX_EXPECTED_ID = "26001"
HEAVYWEIGHT_STOCKS = ("ORBITEL", "KESTRAL", "VANTIX", "MERIDA", "TORQEN")
# Vendor calls are given up after this attempt.
LAST_ATTEMPT = 4

# The trading day reported when none is named: the first with data.
FIRST_DAY = "2026-03-02"

# Chain legs that land later than this after their poll are left out of the streams.
STREAM_LATE_SECONDS = 600

# Oldest index tick that still describes the market around a chain snapshot.
CONTEXT_INDEX_MAX_AGE_SECONDS = 7200

CURRENCY_SYMBOL = "USDINR"

# Monitored streams: (name, interval seconds, grace seconds, optional).
WATCH_LIST = (
    ("option_chain_snapshots:acct1", 3, 15, False),
    ("derived_analytics", 3, 15, False),
    ("tick_data:acct1_ws:IDX50", 5, 30, False),
    ("tick_data:acct1_ws:IDX50_FUT", 5, 30, False),
    ("tick_data:acct1_quote:IDX50", 5, 30, False),
    ("tick_data:acct1_quote:IDX50_FUT", 5, 30, False),
    ("tick_data:acct1_ws:ORBITEL", 5, 30, False),
    ("tick_data:acct1_ws:KESTRAL", 5, 30, False),
    ("tick_data:acct1_ws:VANTIX", 5, 30, False),
    ("tick_data:acct1_ws:MERIDA", 5, 30, False),
    ("tick_data:acct1_ws:TORQEN", 5, 30, False),
    ("global_indices", 300, 600, False),
    ("instrument_master", 86400, 600, False),
    ("news_sentiment", 300, 600, True),
)
NEWS_DISABLED_REASON = "news key not configured"
