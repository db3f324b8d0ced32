"""Per-ticker linear regression of a bar's mid price on its prices.

Windows, counted in bars from the newest (``rn = 1``), for scoring period
``p`` and training period ``t``:

* training rows ``rn = p + 2 .. p + t`` (label and features of that bar);
* scoring rows  ``rn = 2 .. p``;
* bars ``1``, ``p + 1`` and ``p + t + 1`` are never rows.

A ticker is usable when its newest file has valid, non-conflicting dates, at
least ``p + t + 1`` bars and finite opens and closes at ``rn = 2 .. p + t + 1``.

The label is the mid price ``(open + close) / 2``.  With ``lag = 1`` each
bar's feature comes from the previous bar (``rn + 1``), which makes the fit a
true one-step forecast.  The no-intercept least-squares slope is the
closed form ``sum(x * y) / sum(x * x)``, computed as a window aggregate over
the ticker partition, so the fit, the forecast and the errors add no shuffle
beyond the one that ranks the bars.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.columns import mid_price
from pricewise.operators.bars import ranked_bars

DEFAULT_PERIOD = 90
DEFAULT_TRAINING = 90


def usable_bars(bars: DataFrame, period: int = DEFAULT_PERIOD, training: int = DEFAULT_TRAINING) -> DataFrame:
    """The newest ``p + t + 1`` of ranked bars, without tickers that have fewer or lack a price among them."""
    depth = period + training + 1
    by_ticker = Window.partitionBy("ticker")
    bad = F.count_if(F.col("rn").between(2, depth)
                     & (F.col("open").isNull() | F.col("close").isNull())).over(by_ticker)
    return (bars.where(F.col("rn") <= depth).withColumn("n_bad_price", bad)
            .where((F.col("n_bars") >= depth) & (F.col("n_bad_price") == 0))
            .drop("n_bad_price"))


def regression_bars(lines: DataFrame, period: int = DEFAULT_PERIOD,
                    training: int = DEFAULT_TRAINING) -> DataFrame:
    """The newest ``p + t + 1`` bars of every ticker usable for regression."""
    return usable_bars(ranked_bars(lines, depth=period + training + 1), period, training)


def bars_until(bars: DataFrame, last_day: str) -> DataFrame:
    """The bars known at the end of ``last_day`` (``yyyy-mm-dd``), ranked and counted anew."""
    by_ticker = Window.partitionBy("ticker")
    return (bars.where(F.col("date") <= F.lit(last_day).cast("date"))
            .withColumn("rn", F.row_number().over(by_ticker.orderBy(F.desc("date"))))
            .withColumn("n_bars", F.count(F.lit(1)).over(by_ticker)))


def split_of(period: int, training: int) -> Column:
    rn = F.col("rn")
    return (F.when(rn.between(period + 2, period + training), F.lit("train"))
            .when(rn.between(2, period), F.lit("score")))


def samples(bars: DataFrame, period: int = DEFAULT_PERIOD, training: int = DEFAULT_TRAINING,
            features: tuple[str, ...] = ("close",), lag: int = 0) -> DataFrame:
    """Training and scoring samples: ``ticker, rn, date, split, label, x0.. , features``.

    ``x0, x1, ...`` are the feature columns (prices of bar ``rn + lag``) and
    ``features`` is the same as an array.
    """
    by_rn = Window.partitionBy("ticker").orderBy("rn")
    out = bars.withColumn("split", split_of(period, training)).withColumn("label", mid_price())
    names = []
    for i, f in enumerate(features):
        col = F.col(f) if lag == 0 else F.lead(f, lag).over(by_rn)
        out = out.withColumn(f"x{i}", col)
        names.append(f"x{i}")
    return (out.where(F.col("split").isNotNull())
            .select("ticker", "rn", "date", "split", "label", *names,
                    F.array(*[F.col(n) for n in names]).alias("features")))


def training_samples(lines: DataFrame, period: int = DEFAULT_PERIOD,
                     training: int = DEFAULT_TRAINING) -> DataFrame:
    """The 89 training and 89 scoring samples of each usable ticker (defaults)."""
    return samples(regression_bars(lines, period, training), period, training).select(
        "ticker", "rn", "date", "split", "label", "features")


def with_slope(smp: DataFrame, x: str = "x0") -> DataFrame:
    """Add the ticker's no-intercept least-squares ``slope`` fitted on its training rows."""
    by_ticker = Window.partitionBy("ticker")
    train = F.col("split") == "train"
    sxy = F.sum(F.when(train, F.col(x) * F.col("label"))).over(by_ticker)
    sxx = F.sum(F.when(train, F.col(x) * F.col(x))).over(by_ticker)
    return smp.withColumn("slope", F.try_divide(sxy, sxx))


def linear_fits(smp: DataFrame, x: str = "x0") -> DataFrame:
    """``ticker, slope, rmse, n``: the fit and its training RMSE."""
    fitted = with_slope(smp, x).where(F.col("split") == "train")
    err = F.col("label") - F.col("slope") * F.col(x)
    return (fitted.groupBy("ticker")
            .agg(F.first("slope").alias("slope"),
                 F.sqrt(F.avg(err * err)).alias("rmse"),
                 F.count(F.lit(1)).alias("n")))


def linear_forecast(smp: DataFrame, x: str = "x0") -> DataFrame:
    """Scoring rows with ``trueprice`` (the mid price), ``predictprice = slope * x`` and ``error``."""
    return (with_slope(smp, x).where(F.col("split") == "score")
            .select("ticker", "rn", "date", F.col("label").alias("trueprice"),
                    (F.col("slope") * F.col(x)).alias("predictprice"))
            .withColumn("error", F.col("predictprice") - F.col("trueprice")))


def two_feature_forecast(smp: DataFrame) -> DataFrame:
    """Least squares on two features without intercept, minimum-norm when the fit is not unique.

    Solves the 2x2 normal equations ``G w = r`` per ticker.  When ``G`` is
    singular (collinear features) the minimum-norm solution is
    ``G r / trace(G)^2``, the pseudo-inverse of a rank-one Gram matrix.
    """
    by_ticker = Window.partitionBy("ticker")
    train = F.col("split") == "train"

    def s(e: Column) -> Column:
        return F.sum(F.when(train, e)).over(by_ticker)

    a, b, y = F.col("x0"), F.col("x1"), F.col("label")
    g = (smp.withColumn("saa", s(a * a)).withColumn("sab", s(a * b)).withColumn("sbb", s(b * b))
         .withColumn("say", s(a * y)).withColumn("sby", s(b * y)))
    saa, sab, sbb, say, sby = (F.col(c) for c in ("saa", "sab", "sbb", "say", "sby"))
    det = saa * sbb - sab * sab
    tr2 = (saa + sbb) * (saa + sbb)
    regular = det > F.lit(1e-12) * saa * sbb
    wa = F.when(regular, (sbb * say - sab * sby) / det).otherwise(
        F.coalesce(F.try_divide(saa * say + sab * sby, tr2), F.lit(0.0)))
    wb = F.when(regular, (saa * sby - sab * say) / det).otherwise(
        F.coalesce(F.try_divide(sab * say + sbb * sby, tr2), F.lit(0.0)))
    return (g.where(F.col("split") == "score")
            .select("ticker", "rn", "date", wa.alias("weight_open"), wb.alias("weight_close"),
                    F.col("label").alias("trueprice"), "x0", "x1")
            .withColumn("predictprice", F.col("weight_open") * F.col("x0")
                        + F.col("weight_close") * F.col("x1"))
            .drop("x0", "x1"))


def holdout_error(smp: DataFrame) -> DataFrame:
    """Out-of-sample error of the linear forecast beside its training RMSE."""
    fc = linear_forecast(smp)
    e = F.col("error")
    scored = fc.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("n"), F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"), F.avg(e).alias("bias"))
    train = linear_fits(smp).select("ticker", F.col("rmse").alias("train_rmse"))
    return scored.join(train, "ticker").select("ticker", "n", "rmse", "mae", "bias", "train_rmse")
