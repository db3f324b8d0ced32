"""The linear forecast re-run as of past dates.

For an origin date ``o`` a ticker's bars are those dated on or before
``o``; ``rn_o = 1`` is the newest of them.  Rather than re-ranking the
history once per origin, each ticker's full recency rank ``rn`` is computed
once, and one aggregate pass finds, per origin, the rank of the newest bar
on or before it (``first_rn``).  The ``p + t`` bars needed at that origin
are then ``rn = first_rn + 1 .. first_rn + p + t``, fetched with an
equi-join on ``(ticker, rn)``.  Work grows with tickers x origins x window,
never with the length of a history.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.columns import mid_price


def month_ends(first_month: str, months: int) -> list[dt.date]:
    """Last calendar day of ``months`` consecutive months starting at ``first_month`` (``yyyy-mm``)."""
    year, month = (int(x) for x in first_month.split("-"))
    out = []
    for _ in range(months):
        out.append(dt.date(year, month, calendar.monthrange(year, month)[1]))
        month += 1
        if month > 12:
            year, month = year + 1, 1
    return out


def backtest_linear(bars: DataFrame, origins: list[dt.date], period: int = 90,
                    training: int = 90) -> DataFrame:
    """``ticker, origin, slope, train_rmse, score_rmse`` per ticker usable at each origin.

    ``bars`` are the full ranked bars (``ticker, date, rn, open, close``).
    """
    depth = period + training + 1
    firsts = bars.groupBy("ticker").agg(
        F.max("rn").alias("n_bars"),
        *[F.min(F.when(F.col("date") <= F.lit(o), F.col("rn"))).alias(f"o{i}") for i, o in enumerate(origins)])
    stacked = firsts.select("ticker", "n_bars", F.explode(F.array(*[
        F.struct(F.lit(o).alias("origin"), F.col(f"o{i}").alias("first_rn")) for i, o in enumerate(origins)
    ])).alias("s")).select("ticker", "n_bars", "s.origin", "s.first_rn")
    eligible = stacked.where(F.col("first_rn").isNotNull()
                             & ((F.col("n_bars") - F.col("first_rn") + 1) >= depth))
    wanted = eligible.select("ticker", "origin", "first_rn",
                             F.explode(F.sequence(F.col("first_rn") + 1, F.col("first_rn") + depth - 1))
                             .alias("rn"))
    rows = (wanted.join(bars.select("ticker", "rn", "open", "close"), ["ticker", "rn"])
            .withColumn("rn_o", F.col("rn") - F.col("first_rn") + 1))
    by_key = Window.partitionBy("ticker", "origin")
    train = F.col("rn_o").between(period + 2, period + training)
    score = F.col("rn_o").between(2, period)
    x, y = F.col("close"), mid_price()
    fitted = (rows.withColumn("n_bad", F.count_if(F.col("open").isNull() | F.col("close").isNull()).over(by_key))
              .withColumn("n_rows", F.count(F.lit(1)).over(by_key))
              .where((F.col("n_bad") == 0) & (F.col("n_rows") == depth - 1))
              .withColumn("slope", F.try_divide(F.sum(F.when(train, x * y)).over(by_key),
                                                F.sum(F.when(train, x * x)).over(by_key))))
    err = F.col("slope") * x - y
    return (fitted.groupBy("ticker", "origin")
            .agg(F.first("slope").alias("slope"),
                 F.sqrt(F.avg(F.when(train, err * err))).alias("train_rmse"),
                 F.sqrt(F.avg(F.when(score, err * err))).alias("score_rmse")))
