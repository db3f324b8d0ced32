"""Models are fitted once, saved, and price bars that were not there when they were fitted."""

from __future__ import annotations

import math

import pytest

from builders import price_file, write_tables
from compare import assert_rows_match, duck, duck_rows, spark_rows
from conftest import sf_dir
from pricewise.plans.saved_models import fit_models, score_bars, score_with_saved_models
from pricewise.plans.saved_models_sql import saved_linear_sql

CLOSES = [50 + 9 * math.sin(i / 7) + i % 5 for i in range(190)]
KNOWN = "2026-09-25"  # the day of bar 190


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_linear_prices_match_sql(spark, scale):
    scored = score_with_saved_models(spark, sf_dir(scale))
    assert scored.columns == ["ticker", "date", "trueprice", "lrm", "tree", "forest", "gradient"]
    expected = duck_rows(duck(sf_dir(scale)), saved_linear_sql())
    assert expected
    assert_rows_match(spark_rows(scored.select("ticker", "date", "trueprice", "lrm")), expected)


def test_later_prices_change_no_model(spark, tmp_path):
    later = [[70.0, 12.5, 70.0], [1.0, 2.0, 3.0]]
    tables = [write_tables(spark, price_file("AA", CLOSES + more) + price_file("SHORT", CLOSES[:150]), ["AA"])
              for more in later]
    models = [fit_models(spark, t, KNOWN, str(tmp_path / f"{i}")).collect() for i, t in enumerate(tables)]
    assert models[0] == models[1] and [r.ticker for r in models[0]] == ["AA"]
    labels = CLOSES[-180:-91]
    rows = score_bars(spark, tables[0], KNOWN, str(tmp_path / "0")).orderBy("date").collect()
    assert [r.trueprice for r in rows] == later[0]
    assert rows[0][3:] == rows[2][3:]  # equal closes, equal prices
    assert [r.lrm for r in rows] == pytest.approx(later[0])
    for r in rows:
        assert min(labels) - 1e-9 <= min(r.tree, r.forest) <= max(r.tree, r.forest) <= max(labels) + 1e-9


def test_models_price_a_delivery_without_their_training_rows(spark, tmp_path):
    store = str(tmp_path / "models")
    first = write_tables(spark, price_file("AA", CLOSES), ["AA"])
    fit_models(spark, first, KNOWN, store)
    only_new = write_tables(spark, price_file("AA", [55.0, 60.0]) + price_file("NEW", [1.0]), ["AA"])
    rows = score_bars(spark, only_new, "2026-01-01", store).collect()
    assert sorted((r.ticker, r.trueprice) for r in rows) == [("AA", 55.0), ("AA", 60.0)]
    with pytest.raises(ValueError):
        score_bars(spark, first, KNOWN, str(tmp_path / "none"))
