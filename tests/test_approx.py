"""Sketch-based estimates stay within their promised error."""

from __future__ import annotations

import duckdb
import numpy as np
import pytest

from callscope.plans import reports as R
from tables_and_rows import table_folder


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_distinct_members_per_day(spark, scale):
    folder = table_folder(scale)
    exact = dict(duckdb.sql(
        f"""SELECT CAST(call_ts AS DATE), count(DISTINCT member_number) FROM read_parquet('{folder}/member_calls.parquet')
            WHERE call_ts IS NOT NULL AND member_number IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.call_date: r.members_est for r in R.approx_distinct_members_by_day(spark, folder).collect()}
    assert set(got) == set(exact)
    for d, n in exact.items():
        assert abs(got[d] - n) <= (1 if n < 20 else 0.05 * n), (d, n, got[d])


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_duration_quartiles_rank_error(spark, scale):
    import brute

    folder = table_folder(scale)
    groups = {}
    for c in brute.current_calls(folder):
        if c["duration_sec"] is not None:
            groups.setdefault(c["theme"], []).append(c["duration_sec"])
    got = {r.theme: r for r in R.approx_duration_quartiles(spark, folder).collect()}
    assert set(got) == set(groups)
    for theme, vals in groups.items():
        v = np.sort(np.array(vals))
        n = len(v)
        r = got[theme]
        assert r.n == n
        for p, q in ((0.25, r.q1), (0.5, r.median), (0.75, r.q3)):
            assert q in set(vals)
            ranks = np.flatnonzero(v == q)
            target = (n - 1) * p
            assert min(abs(ranks - target)) <= max(1.0, 0.01 * n), (theme, p, q)
