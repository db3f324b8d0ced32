"""Per-ticker price regression jobs over the delivered tables.

Every function takes a Spark session and the folder that holds the tables
and returns a lazy DataFrame.  Defaults follow the nightly job: skip the
newest bar, score the next 89 bars (period 90) and train on the 89 bars
before those (training period 90).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import models as M
from pricewise.operators.backtest import backtest_linear, month_ends
from pricewise.operators.bars import ranked_bars
from pricewise.operators import regression as R
from pricewise.operators.sgd import linear_fit_sgd as _sgd
from pricewise.session import cut_lineage
from pricewise.sources.tables import read_price_lines

P, T = R.DEFAULT_PERIOD, R.DEFAULT_TRAINING


def _samples(spark: SparkSession, tables_dir: str, period: int = P, training: int = T,
             features: tuple[str, ...] = ("close",), lag: int = 0) -> DataFrame:
    bars = R.regression_bars(read_price_lines(spark, tables_dir), period, training)
    return R.samples(bars, period, training, features, lag)


def training_samples(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and scoring samples: mid-price label and same-bar close feature."""
    return _samples(spark, tables_dir).select("ticker", "rn", "date", "split", "label", "features")


def linear_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """No-intercept slope of mid price on close per ticker, with its training RMSE."""
    return R.linear_fits(_samples(spark, tables_dir))


def linear_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring-window forecasts of the linear fit beside each bar's own mid price."""
    return R.linear_forecast(_samples(spark, tables_dir))


def forecast_custom_periods(spark: SparkSession, tables_dir: str, period: int = P,
                            training: int = T) -> DataFrame:
    """The linear forecast with the scoring and training periods as parameters."""
    return (R.linear_forecast(_samples(spark, tables_dir, period, training))
            .select("ticker", "rn", "date", "trueprice", "predictprice"))


def forecast_lag1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A true one-step forecast: each bar predicted from the previous bar's close."""
    return (R.linear_forecast(_samples(spark, tables_dir, lag=1))
            .select("ticker", "rn", "date", "trueprice", "predictprice"))


def forecast_open_feature(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear forecast using the bar's open as the single feature."""
    return (R.linear_forecast(_samples(spark, tables_dir, features=("open",)))
            .select("ticker", "rn", "date", "trueprice", "predictprice"))


def forecast_two_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear forecast on the bar's open and close, no intercept."""
    return R.two_feature_forecast(_samples(spark, tables_dir, features=("open", "close")))


def forecast_holdout_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Out-of-sample error of the linear forecast on the scoring bars, with training RMSE."""
    return R.holdout_error(_samples(spark, tables_dir))


def linear_fit_sgd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linear fit by full-batch gradient descent with a shrinking fixed step."""
    return _sgd(_samples(spark, tables_dir))


def _tree_rows(spark: SparkSession, tables_dir: str, model: str) -> DataFrame:
    return (M.all_predictions(cut_lineage(_samples(spark, tables_dir)), (model,)).where(F.col("model") == model)
            .drop("model"))


def tree_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A depth-5 regression tree per ticker: its predictions on training and scoring rows."""
    return _tree_rows(spark, tables_dir, "tree")


def forest_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean of 3 bagged depth-5 trees per ticker: predictions on training and scoring rows."""
    return _tree_rows(spark, tables_dir, "forest")


def boosted_fits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """10 boosted depth-3 trees per ticker: predictions on training and scoring rows."""
    return _tree_rows(spark, tables_dir, "gradient")


def model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training RMSE of the four regressors for every usable ticker."""
    return M.model_scores(M.all_predictions(cut_lineage(_samples(spark, tables_dir))))


def best_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The regressor with the lowest training RMSE below the ceiling, per ticker."""
    return M.best_models(model_scores(spark, tables_dir))


def forecast_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring-window forecasts made by each ticker's winning model."""
    preds = cut_lineage(M.all_predictions(cut_lineage(_samples(spark, tables_dir))))
    best = M.best_models(M.model_scores(preds)).select("ticker", F.col("best_model").alias("model"))
    return (preds.where(F.col("split") == "score").join(best, ["ticker", "model"])
            .select("ticker", "rn", "date", F.col("label").alias("trueprice"),
                    F.col("prediction").alias("predictprice"), "model"))


def forecast_backtest_monthly(spark: SparkSession, tables_dir: str, first_month: str = "2025-07",
                              months: int = 12, period: int = P, training: int = T) -> DataFrame:
    """The linear forecast re-run as of each month end, to see slope and accuracy drift."""
    bars = ranked_bars(read_price_lines(spark, tables_dir))
    return backtest_linear(bars, month_ends(first_month, months), period, training)


def model_holdout_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring-window error of all four regressors beside the training RMSE used to pick the winner.

    Selecting by training RMSE favours the trees, which fit the training
    window closely but predict a constant outside its price range; this
    report shows what each choice costs on the bars that follow.
    """
    preds = cut_lineage(M.all_predictions(cut_lineage(_samples(spark, tables_dir))))
    train = M.model_scores(preds).select("ticker", "model", F.col("rmse").alias("train_rmse"))
    return (M.holdout_scores(preds).join(train, ["ticker", "model"])
            .select("ticker", "model", "rmse", "mae", "n", "train_rmse"))
