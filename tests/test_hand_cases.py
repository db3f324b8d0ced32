"""Hand-computed cases on tiny tables built by the tests (all data made up)."""

from __future__ import annotations

import math

import pytest
from builders import price_file, write_tables
from pricewise.operators import documents as D
from pricewise.operators.similarity import calendar_aligned_report, tile_pairs
from pricewise.plans import export, files, forecast


@pytest.fixture(scope="module")
def curve_tables(spark):
    lines = (price_file("T", [10, 11, 12, 13]) + price_file("A", [20, 22, 24, 26])
             + price_file("B", [10, 13, 12, 11]) + price_file("C", [10, 10, 10, 10]))
    return write_tables(spark, lines, ["T", "A", "B,Bee Corp", "C", "C", ""])


@pytest.fixture(scope="module")
def ramp_tables(spark):
    closes = [200 - rn for rn in range(181, 0, -1)]
    opens = [c - 2 for c in closes]
    short = [50 + i % 7 for i in range(180)]
    return write_tables(spark, price_file("RAMP", closes, opens) + price_file("SHORT", short), ["RAMP", "SHORT"])


def test_ramp_samples_and_windows(spark, ramp_tables):
    rows = forecast.training_samples(spark, ramp_tables).collect()
    assert {r.ticker for r in rows} == {"RAMP"}
    train = sorted(r.label for r in rows if r.split == "train")
    score = sorted(r.label for r in rows if r.split == "score")
    assert train == [float(v) for v in range(19, 108)]
    assert score == [float(v) for v in range(109, 198)]
    assert sorted(r.features[0] for r in rows if r.split == "train") == [float(v) for v in range(20, 109)]


def test_ramp_lag_one_is_exact(spark, ramp_tables):
    rows = forecast.forecast_lag1(spark, ramp_tables).collect()
    assert len(rows) == 89
    assert all(math.isclose(r.predictprice, r.trueprice, rel_tol=1e-12) for r in rows)


def test_ramp_trees_are_flat_above_training_range(spark, ramp_tables):
    rows = forecast.tree_fits(spark, ramp_tables).where("split = 'score'").collect()
    assert len({round(r.prediction, 9) for r in rows}) == 1


def test_bulk_batches_of_forty(spark, ramp_tables):
    docs = export.forecast_documents(spark, ramp_tables)
    assert sorted(r.doc_id for r in docs.collect()) == list(range(1, 90))
    sizes = sorted((r.batch, r.n_docs, r.first_id, r.last_id)
                   for r in D.bulk_batches(docs, 40).collect())
    assert sizes == [(0, 40, 1, 40), (1, 40, 41, 80), (2, 9, 81, 89)]
    one = D.bulk_batches(docs, 180).collect()
    assert len(one) == 1 and one[0].n_docs == 89
    assert one[0].body.count("\n") == 2 * 89 and one[0].body.endswith("\n")


def test_two_feature_weights_are_one_half(spark):
    rows = forecast.forecast_two_features(spark, _two_feature_tables(spark)).collect()
    assert rows
    for r in rows:
        assert math.isclose(r.weight_open, 0.5, abs_tol=1e-6)
        assert math.isclose(r.weight_close, 0.5, abs_tol=1e-6)


def _two_feature_tables(spark):
    closes = [100 + (i * 37 % 11) for i in range(200)]
    opens = [99 + (i * 53 % 7) for i in range(200)]
    return write_tables(spark, price_file("TWO", closes, opens), ["TWO"])


def test_price_bars_keep_symbols_with_dots_and_carets(spark):
    closes = [10 + i for i in range(5)]
    tables = write_tables(spark, price_file("BRK.B", closes) + price_file("^GSPC", closes), ["BRK.B"])
    got = {r.ticker for r in files.price_bars(spark, tables).select("ticker").distinct().collect()}
    assert got == {"BRK.B", "^GSPC"}


def test_best_model_ties_go_to_the_earlier_model(spark):
    scores = spark.createDataFrame(
        [("A", "lrm", 1.0, 89), ("A", "tree", 1.0, 89), ("B", "tree", float("nan"), 89),
         ("B", "forest", 2.0, 89), ("C", "lrm", 1500.0, 89)],
        "ticker string, model string, rmse double, n long")
    from pricewise.operators.models import best_models
    got = {r.ticker: r.best_model for r in best_models(scores).collect()}
    assert got == {"A": "lrm", "B": "forest"}


def test_upsert_of_same_documents_twice_is_stable(spark, ramp_tables, tmp_path):
    old = ("predictmodels", "GONE.csv", 1, ("2026-01-05", 1.0, 1.5, "tree"), None)
    index = spark.createDataFrame([old], "doc_index string, doc_type string, doc_id int, "
                                      "source struct<date:string,trueprice:double,predictprice:double,"
                                      "regressionmodel:string>, indexed_at timestamp")
    docs = export.forecast_documents(spark, ramp_tables)
    store = str(tmp_path / "index")
    first = sorted(map(tuple, export.upsert_into_index(spark, docs, index, store).collect()))
    second = sorted(map(tuple, export.upsert_into_index(spark, docs, index, store).collect()))
    assert first == second and len(first) == 90
    assert [r[:-1] for r in second if r[-1] == "old"] == [(*old[:3], *old[3])]


def test_curves_paired_by_trading_day_skip_a_missing_day(spark):
    """A lacks the second day, so by rank its later days meet other days of T; B shares no day."""
    days = {"T": ("2026-01-07", "2026-01-06", "2026-01-05"), "A": ("2026-01-07", "2026-01-05", "2026-01-02"),
            "B": ("2025-01-07", "2025-01-06", "2025-01-05")}
    ratios = {"T": (3.0, 2.0, 1.0), "A": (3.0, 1.0, 5.0), "B": (3.0, 2.0, 1.0)}
    rows = [(t, i + 1, days[t][i], ratios[t][i], ratios[t][i], 10.0) for t in days for i in range(3)]
    curves = spark.createDataFrame(rows, "ticker string, rn int, date string, ratio double, ratio_norm double, "
                                         "mean_close double")
    got = {r.ticker: r for r in calendar_aligned_report(curves, curves.select("ticker"), "T").collect()}
    assert set(got) == {"A", "B"}
    assert (got["A"].shared_days, got["A"].day_ssd, got["A"].day_diff_var, got["A"].ssd) == (2, 0.0, 0.0, 17.0)
    assert (got["B"].shared_days, got["B"].day_ssd, got["B"].day_diff_var, got["B"].ssd) == (0, None, None, 0.0)


@pytest.mark.parametrize("target_blocks,candidate_blocks", [(1, 5), (4, 1), (3, 2)])
def test_tiles_hold_every_pair_once(spark, target_blocks, candidate_blocks):
    tickers = [f"T{i}" for i in range(12)]
    table = spark.createDataFrame([(t, 1.0) for t in tickers], "ticker string, value double")
    pairs = tile_pairs(table.where("ticker < 'T2'"), table, target_blocks, candidate_blocks).collect()
    few = [t for t in tickers if t < "T2"]
    assert sorted((r.target, r.ticker) for r in pairs) == sorted((a, b) for a in few for b in tickers if a != b)


def test_best_model_forecast_of_a_ramp_is_the_linear_one(spark, ramp_tables):
    """Mid price is close - 1 throughout, so the line through the origin beats every stepwise model."""
    train = range(20, 109)
    slope = sum(x * (x - 1) for x in train) / sum(x * x for x in train)
    rows = forecast.forecast_best_model(spark, ramp_tables).collect()
    assert {r.model for r in rows} == {"lrm"} and len(rows) == 89
    assert all(math.isclose(r.predictprice, slope * (r.trueprice + 1), rel_tol=1e-12) for r in rows)
