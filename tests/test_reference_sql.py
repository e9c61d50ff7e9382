"""Plans against their reference SQL run in DuckDB, on whole tables."""

from __future__ import annotations

import datetime as dt

import duckdb
import pytest

from cardstream import jobs
from cardstream.plans import feed_quality, offsets, state
from cardstream.sources.feed import table_path
from conftest import data_dir

CASES = {
    "source_messages": jobs.SOURCE_MESSAGES_SQL,
    "resume_offsets": offsets.RESUME_OFFSETS_SQL,
    "commit_resets": offsets.COMMIT_RESETS_SQL,
    "consumer_lag": offsets.CONSUMER_LAG_SQL,
    "resume_incremental": offsets.RESUME_INCREMENTAL_SQL,
    "replay_from_timestamp": offsets.REPLAY_FROM_TIMESTAMP_SQL,
    "compact_window_totals": state.COMPACT_WINDOW_TOTALS_SQL,
    "compact_coupon_ledger": state.COMPACT_COUPON_LEDGER_SQL,
    "retried_messages": feed_quality.RETRIED_MESSAGES_SQL,
    "lateness_profile": feed_quality.LATENESS_PROFILE_SQL,
}
TABLES = ["txn_feed", "feed_commits", "window_totals", "coupon_ledger"]


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return round(v, 6)
    return v


def _rows(rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in rows), key=repr)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def base(request):
    return data_dir(request.param)


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, base, name):
    df = getattr(jobs, name)(spark, base)
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{table_path(base, t)}')")
    cur = con.execute(CASES[name])
    cols = [d[0] for d in cur.description]
    want = [dict(zip(cols, r)) for r in cur.fetchall()]
    got = [r.asDict() for r in df.collect()]
    assert df.columns == cols
    assert _rows(got, cols) == _rows(want, cols)
