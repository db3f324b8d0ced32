"""Cumulative return curves over each ticker's newest bars.

For a comparison length ``L`` a ticker is usable when its newest file has
valid, non-conflicting dates, at least ``L + 1`` bars, finite closes at
``rn = 1 .. L + 1`` and a non-zero close at ``rn = L + 1`` (the base bar just
before the window).  Its curve holds, for ``rn = 1 .. L``::

    ratio      = close / base_close - 1
    ratio_norm = (ratio - min) / (max - min), or 0 when the curve is flat
    mean_close = mean of the L closes

All per-ticker statistics are window aggregates over ``partitionBy(ticker)``,
which reuse the partitioning of the recency window and add no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.operators.bars import ranked_bars

DEFAULT_LENGTH = 90


def curve_checks(bars: DataFrame, length: int = DEFAULT_LENGTH) -> DataFrame:
    """Per-row usability facts for the newest ``length + 1`` bars of each ticker."""
    by_ticker = Window.partitionBy("ticker")
    base = length + 1
    return (bars.where(F.col("rn") <= base)
            .withColumn("base_close", F.max(F.when(F.col("rn") == base, F.col("close"))).over(by_ticker))
            .withColumn("n_bad_close", F.count_if(F.col("close").isNull()).over(by_ticker))
            .withColumn("curve_ok", (F.col("n_bars") >= base) & (F.col("n_bad_close") == 0)
                        & (F.col("base_close") != 0)))


def curves_from_bars(bars: DataFrame, length: int = DEFAULT_LENGTH) -> DataFrame:
    """Return curves from ranked bars (see module doc)."""
    by_ticker = Window.partitionBy("ticker")
    ratio = F.col("close") / F.col("base_close") - F.lit(1.0)
    spread = F.col("hi") - F.col("lo")
    return (curve_checks(bars, length)
            .where(F.col("curve_ok") & (F.col("rn") <= length))
            .withColumn("ratio", ratio)
            .withColumn("lo", F.min("ratio").over(by_ticker))
            .withColumn("hi", F.max("ratio").over(by_ticker))
            .withColumn("mean_close", F.avg("close").over(by_ticker))
            .withColumn("ratio_norm", F.when(spread > 0, (F.col("ratio") - F.col("lo")) / spread)
                        .otherwise(F.lit(0.0)))
            .select("ticker", "rn", "date", "close", "ratio", "ratio_norm", "base_close", "mean_close"))


def return_curves(lines: DataFrame, length: int = DEFAULT_LENGTH) -> DataFrame:
    """Return curves of every usable ticker with a price file, listed or not."""
    return curves_from_bars(ranked_bars(lines, depth=length + 1), length)


def pack_curves(curves: DataFrame) -> DataFrame:
    """One row per ticker with its curve as arrays ordered by ``rn``.

    Columns: ``ticker, ratios array<double>, norms array<double>,
    dates array<date>, mean_close``.  Arrays hold exactly ``L`` values, so a
    row's size is bounded by the comparison length, not by the data.
    """
    points = F.sort_array(F.collect_list(F.struct("rn", "ratio", "ratio_norm", "date")))
    return (curves.groupBy("ticker")
            .agg(points.alias("pts"), F.first("mean_close").alias("mean_close"))
            .select("ticker",
                    F.transform("pts", lambda p: p["ratio"]).alias("ratios"),
                    F.transform("pts", lambda p: p["ratio_norm"]).alias("norms"),
                    F.transform("pts", lambda p: p["date"]).alias("dates"),
                    "mean_close"))
