"""The four per-ticker regressors, their training errors and the winner.

* ``lrm``      – no-intercept least squares;
* ``tree``     – one regression tree, depth 5, 30 bins;
* ``forest``   – mean of 3 bagged trees, depth 5, 30 bins, seeded bootstrap;
* ``gradient`` – 10 boosted trees, depth 3, 32 bins, step 0.1, squared loss.

``fitted_models`` gives one row per ticker: the slope and the trees of the other three, each an array of leaves
``(upto, value)``.  That table is the model.  It can be stored, and ``with_predictions`` applies it to any bars of the same
tickers without their training rows.  Both run inside Spark's expressions for all tickers at once.  The winner is the
lowest training RMSE below a ceiling (1000), ties in the order above; NaN never wins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.operators.trees import boosted, bootstrap_weight, grown, leaf_value, running_sums

MODEL_ORDER = ["lrm", "tree", "forest", "gradient"]
RMSE_CEILING = 1000.0
TREE_DEPTH, TREE_BINS = 5, 30
FOREST_TREES = 3
BOOST_ITER, BOOST_STEP, BOOST_DEPTH, BOOST_BINS = 10, 0.1, 3, 32
FOREST_SEED = 17
TREES_TYPE = "array<array<struct<upto:double,value:double>>>"
MODELS_SCHEMA = f"ticker string, slope double, tree {TREES_TYPE}, forest {TREES_TYPE}, gradient {TREES_TYPE}"


def fitted_models(smp: DataFrame, models: tuple[str, ...] = ("tree", "forest", "gradient")) -> DataFrame:
    """Fit every ticker's training rows: ``ticker, slope`` and a column of trees for each of ``models``.

    Each row takes part in the trees asked for under a number of its own: 0 for the single tree, 1 to 3 for the forest,
    4 for boosting.
    """
    x, y = F.col("x0"), F.col("label")
    train = smp.where(F.col("split") == "train").select("ticker", "rn", x.alias("x"), y.alias("y"))
    slopes = train.groupBy("ticker").agg(F.try_divide(F.sum(F.col("x") * F.col("y")), F.sum(F.col("x") * F.col("x"))).alias("slope"))
    numbers = {"tree": [0], "forest": list(range(1, FOREST_TREES + 1)), "gradient": [FOREST_TREES + 1]}
    number = F.col("number")
    drawn = number.between(1, FOREST_TREES)
    rows = (train.withColumn("number", F.explode(F.array(*[F.lit(n) for m in models for n in numbers[m]])))
            .withColumn("weight", F.when(drawn, bootstrap_weight(F.lit(FOREST_SEED), "ticker", "number", "rn")).otherwise(1.0))
            .withColumn("bins", F.when(number > FOREST_TREES, BOOST_BINS).otherwise(TREE_BINS)))
    sums = F.col("sums")
    trees = (F.when(number > FOREST_TREES, boosted(sums, BOOST_ITER, BOOST_STEP, BOOST_DEPTH))
             .otherwise(F.array(grown(sums, TREE_DEPTH))))
    fitted = running_sums(rows, ("ticker", "number")).select("ticker", "number", trees.alias("trees"))
    of_number = lambda n: F.any_value(F.when(number == n, F.col("trees")), F.lit(True))
    return slopes.join(fitted.groupBy("ticker").agg(*[F.concat(*map(of_number, numbers[m])).alias(m) for m in models]), "ticker")


def with_predictions(rows: DataFrame, fitted: DataFrame, x: str = "x0") -> DataFrame:
    """Add a column per model of ``fitted`` with its prediction for ``x`` to the rows of fitted tickers."""
    def total(trees: str) -> Column:
        return F.aggregate(F.transform(trees, lambda tree: leaf_value(tree, F.col(x))), F.lit(0.0), lambda a, b: a + b)

    value = {"tree": total, "gradient": total, "forest": lambda trees: total(trees) / F.size(trees)}
    names = [m for m in MODEL_ORDER if m in fitted.columns]
    return (rows.join(fitted.select("ticker", F.col("slope").alias("lrm_slope"), *[F.col(m).alias(f"{m}_trees") for m in names]),
                      "ticker")
            .select(*[rows[c] for c in rows.columns], (F.col("lrm_slope") * F.col(x)).alias("lrm"),
                    *[value[m](f"{m}_trees").alias(m) for m in names]))


def all_predictions(smp: DataFrame, models: tuple[str, ...] = ("tree", "forest", "gradient")) -> DataFrame:
    """Long table ``ticker, rn, date, split, label, model, prediction`` for the linear fit and ``models``.

    ``smp`` is read twice, to fit and to predict, so it should be saved.
    """
    row = ["ticker", "rn", "date", "split", "label"]
    wide = with_predictions(smp.select(*row, "x0"), fitted_models(smp, models))
    return (wide.select(*row, F.explode(F.array(*[F.struct(F.lit(m).alias("model"), F.col(m).alias("prediction"))
                                                  for m in ("lrm", *models)])).alias("p"))
            .select(*row, "p.model", "p.prediction"))


def model_scores(predictions: DataFrame) -> DataFrame:
    """Training RMSE per ticker and model: ``ticker, model, rmse, n``."""
    err = F.col("label") - F.col("prediction")
    return (predictions.where(F.col("split") == "train")
            .groupBy("ticker", "model")
            .agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.count(F.lit(1)).alias("n")))


def best_models(scores: DataFrame, ceiling: float = RMSE_CEILING) -> DataFrame:
    """Per ticker the model with the lowest RMSE below ``ceiling``: ``ticker, best_model, rmse``."""
    order = F.array_position(F.array(*[F.lit(m) for m in MODEL_ORDER]), F.col("model"))
    eligible = scores.where((F.col("rmse") < ceiling) & ~F.isnan("rmse"))
    return (eligible.groupBy("ticker")
            .agg(F.min_by(F.struct("model", "rmse"), F.struct("rmse", order)).alias("w"))
            .select("ticker", F.col("w.model").alias("best_model"), F.col("w.rmse").alias("rmse")))


def holdout_scores(predictions: DataFrame) -> DataFrame:
    """Out-of-sample error per ticker and model on the scoring rows: ``ticker, model, rmse, mae, n``."""
    err = F.col("prediction") - F.col("label")
    return (predictions.where(F.col("split") == "score")
            .groupBy("ticker", "model")
            .agg(F.sqrt(F.avg(err * err)).alias("rmse"), F.avg(F.abs(err)).alias("mae"),
                 F.count(F.lit(1)).alias("n")))
