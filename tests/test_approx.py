"""Approximate neighbours stay within the stated error of the exact ranking."""

from __future__ import annotations

from collections import defaultdict

import pytest

from compare import duck, duck_rows
from conftest import sf_dir
from pricewise.plans import lookup, lookup_sql


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_error_bound_and_coverage(spark, scale):
    tables = sf_dir(scale)
    rows = lookup.approx_similar_tickers(spark, tables).collect()
    exact = duck_rows(duck(tables), lookup_sql.ALL_PAIRS_SIMILARITY_SQL)
    ranked = defaultdict(list)
    pair = {}
    for target, ticker, ssd, *_ in exact:
        ranked[target].append(ssd)
        pair[(target, ticker)] = ssd
    for v in ranked.values():
        v.sort()
    got = defaultdict(list)
    for r in rows:
        got[r.target].append(r)
    for target, found in got.items():
        found.sort(key=lambda r: r.rank)
        assert [r.rank for r in found] == list(range(1, len(found) + 1))
        assert len({r.ticker for r in found}) == len(found)
        for r in found:
            assert abs(pair[(target, r.ticker)] - r.ssd) < 1e-9
            assert r.ssd <= 1.1 * ranked[target][r.rank - 1] + 0.001
    eligible = [t for t, v in ranked.items() if len(v) >= 6]
    complete = [t for t in eligible if len(got.get(t, [])) == 6]
    assert len(complete) >= 0.9 * len(eligible)
