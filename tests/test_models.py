"""The per-ticker models agree with pyspark.ml and with a direct loop."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import sf_dir
from pricewise.operators import models as M
from pricewise.operators import regression as R
from pricewise.operators.trees import bootstrap_weight, grown, running_sums
from pricewise.plans import forecast
from pricewise.sources.tables import read_price_lines


@pytest.fixture(scope="module")
def samples(spark):
    smp = R.samples(R.regression_bars(read_price_lines(spark, sf_dir("sf0.01"))))
    return smp.where(F.col("split") == "train").cache()


def _ml_predictions(samples, ticker, estimator):
    df = VectorAssembler(inputCols=["x0"], outputCol="fv").transform(samples.where(F.col("ticker") == ticker))
    model = estimator.fit(df)
    return {r.rn: r.prediction for r in model.transform(df).select("rn", "prediction").collect()}


def _predicted(samples):
    return M.with_predictions(samples.select("ticker", "rn", "label", "x0"), M.fitted_models(samples))


def test_tree_and_boosting_match_pyspark_ml(spark, samples):
    """With at most as many different values as bins, every cut is open to both."""
    tickers = sorted(r.ticker for r in samples.select("ticker").distinct().collect())[:4]
    place = F.ntile(29).over(Window.partitionBy("ticker").orderBy("x0", "rn"))
    coarse = (samples.where(F.col("ticker").isin(tickers)).withColumn("place", place)
              .withColumn("x0", F.avg("x0").over(Window.partitionBy("ticker", "place"))).cache())
    ours = {(r.ticker, r.rn): r for r in _predicted(coarse).collect()}
    assert tickers
    for t in tickers:
        tree = _ml_predictions(coarse, t, DecisionTreeRegressor(featuresCol="fv", labelCol="label",
                                                                maxDepth=5, maxBins=30))
        gbt = _ml_predictions(coarse, t, GBTRegressor(featuresCol="fv", labelCol="label", maxIter=10,
                                                      maxDepth=3, stepSize=0.1, maxBins=32))
        for rn, p in tree.items():
            assert math.isclose(ours[(t, rn)].tree, p, rel_tol=1e-9, abs_tol=1e-9), (t, rn)
        for rn, p in gbt.items():
            assert math.isclose(ours[(t, rn)].gradient, p, rel_tol=1e-9, abs_tol=1e-9), (t, rn)


def test_trees_fit_as_closely_as_pyspark_ml_with_more_values_than_bins(spark, samples):
    ours = _predicted(samples).collect()
    rmse = lambda pairs: math.sqrt(np.mean([(a - b) ** 2 for a, b in pairs]))
    for t in sorted({r.ticker for r in ours})[:4]:
        rows = [r for r in ours if r.ticker == t]
        theirs = _ml_predictions(samples, t, DecisionTreeRegressor(featuresCol="fv", labelCol="label", maxDepth=5, maxBins=30))
        assert rmse((r.label, r.tree) for r in rows) < 1.15 * rmse((r.label, theirs[r.rn]) for r in rows)


def test_first_cut_is_the_best_of_all(spark, samples):
    """Trying every cut by hand gives the same two leaves."""
    sums = running_sums(samples.select("ticker", "rn", F.col("x0").alias("x"), F.col("label").alias("y"),
                                       F.lit(1.0).alias("weight"), F.lit(1000).alias("bins")), ("ticker",))
    trees = {r.ticker: r.tree for r in sums.select("ticker", grown(F.col("sums"), 1).alias("tree")).collect()}
    rows = samples.select("ticker", "x0", "label").collect()
    for t, tree in trees.items():
        x, y = (np.array([r[c] for r in rows if r.ticker == t]) for c in (1, 2))
        values = np.unique(x)
        error = lambda cut: y[x <= cut].var() * (x <= cut).sum() + y[x > cut].var() * (x > cut).sum()
        best = min(((a + b) / 2 for a, b in zip(values, values[1:])), key=error)
        assert error(tree[0].upto) <= error(best) * (1 + 1e-9)
        assert [leaf.value for leaf in tree] == pytest.approx([y[x <= tree[0].upto].mean(), y[x > tree[0].upto].mean()])


def test_bootstrap_draws_as_many_rows_as_there_are(spark):
    drawn = spark.range(20000).select(bootstrap_weight(F.lit(1), "id").alias("w")).agg(F.avg("w"), F.var_pop("w")).first()
    assert drawn[0] == pytest.approx(1, abs=0.03) and drawn[1] == pytest.approx(1, abs=0.05)


def test_forest_is_deterministic_and_within_label_range(spark, samples):
    a = sorted((r.ticker, r.rn, r.forest) for r in _predicted(samples).collect())
    b = sorted((r.ticker, r.rn, r.forest) for r in _predicted(samples.repartition(3)).collect())
    assert a == b
    labels = {}
    for r in samples.collect():
        lo, hi = labels.get(r.ticker, (math.inf, -math.inf))
        labels[r.ticker] = (min(lo, r.label), max(hi, r.label))
    for t, _, p in a:
        assert labels[t][0] - 1e-9 <= p <= labels[t][1] + 1e-9


def test_model_scores_law(spark):
    tables = sf_dir("sf0.01")
    scores = {(r.ticker, r.model): r.rmse for r in forecast.model_scores(spark, tables).collect()}
    fits = {r.ticker: r.rmse for r in forecast.linear_fits(spark, tables).collect()}
    smp = forecast.training_samples(spark, tables).where("split = 'train'").collect()
    for t, rmse in fits.items():
        assert math.isclose(scores[(t, "lrm")], rmse, rel_tol=1e-12)
        labels = np.array([r.label for r in smp if r.ticker == t])
        assert scores[(t, "tree")] <= labels.std() + 1e-9
    best = {r.ticker: r for r in forecast.best_models(spark, tables).collect()}
    for t, r in best.items():
        if fits[t] < 1000:
            assert r.rmse <= fits[t] + 1e-12


def _loop(x, y, step=0.001, max_iter=100_000, tol=0.001):
    w = 0.0
    with np.errstate(all="ignore"):
        for t in range(1, max_iter + 1):
            g = float(np.mean((w * x - y) * x))
            new = w - (step / math.sqrt(t)) * g
            if t >= 2 and abs(new - w) < tol * max(abs(new), 1.0):
                return new, t
            w = new
    return w, max_iter


def test_holdout_scores_agree_with_linear_holdout(spark):
    tables = sf_dir("sf0.01")
    scores = {(r.ticker, r.model): r for r in forecast.model_holdout_scores(spark, tables).collect()}
    linear = {r.ticker: r for r in forecast.forecast_holdout_error(spark, tables).collect()}
    assert linear and {m for _, m in scores} == {"lrm", "tree", "forest", "gradient"}
    for t, r in linear.items():
        s = scores[(t, "lrm")]
        assert s.n == 89
        assert math.isclose(s.rmse, r.rmse, rel_tol=1e-12)
        assert math.isclose(s.mae, r.mae, rel_tol=1e-12)
        assert math.isclose(s.train_rmse, r.train_rmse, rel_tol=1e-12)
