"""Skipping pairs by their distances to reference curves changes no recommendation."""

from __future__ import annotations

import random

import pytest

from compare import assert_rows_match, duck, duck_rows, spark_rows
from conftest import sf_dir
from pricewise.operators.pivots import compared_pairs, recommend_near
from pricewise.operators.similarity import recommend_many
from pricewise.plans import lookup
from pricewise.plans.lookup_sql import RECOMMEND_ALL_TARGETS_SQL


def curves(spark, count, seed=1):
    """Random walks made up for the test, some of them copies."""
    draw, rows = random.Random(seed), []
    for i in range(count):
        value, step, walk = 0.0, draw.choice([0.01, 0.05, 0.3]), []
        for _ in range(90):
            value += draw.gauss(0, step)
            walk.append(value)
        rows.append((f"T{i:03}", rows[-1][1] if i % 9 == 8 else walk, draw.uniform(1, 99)))
    return spark.createDataFrame(rows, "ticker string, ratios array<double>, mean_close double").cache()


@pytest.mark.parametrize("blocks", [2, 12, 60])
def test_equals_comparing_all_pairs(spark, blocks):
    candidates = curves(spark, 300)
    targets = candidates.where("ticker < 'T100'").union(curves(spark, 3, seed=2).selectExpr("'X' || ticker", "ratios", "mean_close"))
    expected = recommend_many(targets, candidates, 1, 1)
    assert_rows_match(spark_rows(recommend_near(targets, candidates, blocks)), spark_rows(expected))


def test_most_pairs_are_skipped(spark):
    candidates = curves(spark, 600)
    compared = [r.n_compared for r in compared_pairs(candidates, candidates, 20).collect()]
    assert len(compared) == 600 and min(compared) >= 6
    assert sum(compared) < 0.35 * 600 * 599


def test_fewer_candidates_than_a_list_holds(spark):
    few = curves(spark, 4)
    assert recommend_near(few, few, 2).count() == 12


def test_listed_tickers_match_sql(spark, monkeypatch):
    monkeypatch.setattr(lookup, "TILE_SIZE", 8)
    tables = sf_dir("sf0.01")
    assert_rows_match(spark_rows(lookup.recommend_all_targets(spark, tables)), duck_rows(duck(tables), RECOMMEND_ALL_TARGETS_SQL))
    effort = lookup.comparison_effort(spark, tables, block_size=8).collect()
    assert all(0 < r.n_compared <= r.n_candidates for r in effort)
