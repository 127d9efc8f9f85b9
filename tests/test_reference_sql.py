"""Every query with a brute-force SQL statement matches it, on the small scale and on the odd tables."""

import os

import pytest

import compare
from strikeline.plans import queries
from strikeline.plans.reference_sql import BASIS_SKIPPED_SQL, REFERENCE_SQL

FOLDERS = ("sf0.01", "odd")

# Statements whose brute-force form is too slow at the small scale; each has an
# exact check of its own at that scale elsewhere in the suite.
SLOW_AT_SCALE = {"alert_cooldown"}


@pytest.fixture(scope="module")
def connections(data_root):
    out = {}
    for f in FOLDERS:
        path = os.path.join(data_root, f)
        if os.path.isdir(path):
            out[f] = (path, compare.duck(path))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference(spark, connections, folder, name):
    if folder not in connections:
        pytest.skip(f"{folder} tables not present")
    if folder != "odd" and name in SLOW_AT_SCALE:
        pytest.skip(f"{name} is checked by a direct walk at {folder}")
    path, con = connections[folder]
    df = getattr(queries, name)(spark, path)
    got = compare.rows_of_spark(df)
    want = compare.rows_of_duck(con, REFERENCE_SQL[name], df.columns)
    problem = compare.diff(got, want)
    assert problem is None, problem


@pytest.mark.parametrize("folder", FOLDERS)
def test_basis_warnings_follow_the_skipped_snapshots_once_per_cooldown(spark, connections, folder):
    if folder not in connections:
        pytest.skip(f"{folder} tables not present")
    path, con = connections[folder]
    skipped = con.sql(BASIS_SKIPPED_SQL).fetchall()
    by_underlying = {}
    for underlying, expiry, fetched_at, reason, age in skipped:
        by_underlying.setdefault(underlying, []).append((fetched_at, expiry, reason, age))
    want = []
    for underlying, rows in by_underlying.items():
        last = None
        for fetched_at, expiry, reason, age in sorted(rows, key=lambda r: (r[0], r[1])):
            if last is None or (fetched_at - last).total_seconds() >= 300:
                text = (f"{underlying}: no futures basis, the nearest contract last traded {age:.0f} seconds earlier" if reason == "stale"
                        else f"{underlying}: no futures basis, the nearest contract has no price")
                want.append(compare.norm_row((underlying, expiry, fetched_at, reason, age, text)))
                last = fetched_at
    got = compare.rows_of_spark(queries.basis_stale_warnings(spark, path))
    assert want, "the tables should hold skipped snapshots"
    problem = compare.diff(got, want)
    assert problem is None, problem
