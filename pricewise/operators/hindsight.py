"""Whether tickers recommended on an earlier day went on following their target.

The newest ``2 L`` bars form two windows of ``L``: the past one is compared to
recommend, the next one to judge.  Pairs are compared in bounded tiles, once
for each window, and only the best few or a count per target leaves a tile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.functions.columns import round5
from pricewise.operators.curves import DEFAULT_LENGTH
from pricewise.operators.similarity import DEFAULT_NUMBER, shortlist
from pricewise.operators.tiles import closest_pairs, count_closer
from pricewise.session import cut_lineage


def window_returns(bars: DataFrame, length: int = DEFAULT_LENGTH) -> DataFrame:
    """``ticker, next, past``: two arrays of ``length`` returns for tickers with finite closes in both windows.

    ``bars`` holds the newest ``2 * length + 1`` bars of every ticker.
    """
    closes = F.transform(F.sort_array(F.collect_list(F.struct("rn", "close"))), lambda p: p["close"])
    packed = bars.groupBy("ticker").agg(F.count("close").alias("n"), closes.alias("closes"))

    def returns(first: int) -> Column:
        base = F.get("closes", F.lit(first + length))
        return F.transform(F.slice("closes", first + 1, length), lambda c: c / base - F.lit(1.0))

    return (packed.where((F.col("n") == 2 * length + 1) & (F.get("closes", F.lit(length)) != 0)
                         & (F.get("closes", F.lit(2 * length)) != 0))
            .select("ticker", returns(0).alias("next"), returns(length).alias("past")))


def _ssd(window: str) -> Column:
    squares = F.zip_with(f"t_{window}", window, lambda a, b: (a - b) * (a - b))
    return round5(F.aggregate(squares, F.lit(0.0), lambda total, x: total + x))


def recommendation_backtest(returns: DataFrame, blocks: int, number: int = DEFAULT_NUMBER) -> DataFrame:
    """Per target its ``number`` closest tickers of the past window and how they fared in the next.

    ``n_closer`` of the target's ``n_candidates`` have a lower ``next_ssd``.
    """
    window = lambda name: returns.select("ticker", F.col(name).alias("ratios"), F.lit(0.0).alias("mean_close"))
    best = shortlist(closest_pairs(window("past"), window("past"), blocks, blocks, number).withColumn("ssd", round5("ssd")), number)
    later = returns.select("ticker", "next").hint("merge")  # Spark underrates the size of arrays and might broadcast them
    judged = cut_lineage(
        best.join(later, "ticker")
        .join(later.select(F.col("ticker").alias("target"), F.col("next").alias("t_next")), "target")
        .select("target", F.struct("ticker", F.col("ssd").alias("past_ssd"), _ssd("next").alias("next_ssd")).alias("pick"))
        .groupBy("target").agg(F.sort_array(F.collect_list("pick")).alias("picks")))
    targets = window("next").join(judged.select(F.col("target").alias("ticker"), F.col("picks.next_ssd").alias("limits")), "ticker")
    sums = [F.sum(F.get("closer", F.lit(i))) for i in range(number)]
    counts = (count_closer(targets, window("next"), blocks, blocks).groupBy("target")
              .agg(F.array(*sums).alias("closer"), F.sum("n_candidates").alias("n_candidates")))
    return (judged.join(counts, "target")
            .select("target", "n_candidates", F.explode(F.arrays_zip("picks", "closer")).alias("p"))
            .where("p.picks IS NOT NULL")
            .select("target", "p.picks.*", F.col("p.closer").alias("n_closer"), "n_candidates"))
