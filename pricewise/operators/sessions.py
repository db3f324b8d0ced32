"""Tickers that visitors look up in the same browser sessions.

A session may hold any number of tickers, so its tickers are paired in blocks
of ``BLOCK``: no task gets all pairs of a large session, and equal pairs are
counted before they are shuffled.  The pairs, not the requests, set the number of
tasks, so the memory for counting them doesn't grow with the request log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.operators.similarity import DEFAULT_NUMBER
from pricewise.session import cut_lineage

BLOCK = 256
PAIRS = 2_000_000  # that one task counts, about


def co_requested_tickers(requests: DataFrame, tickers: DataFrame, number: int = DEFAULT_NUMBER) -> DataFrame:
    """Per target the ``number`` tickers whose sessions overlap most with its own (Jaccard), ties to the smaller.

    A session holds a ticker when one of its requests asks for exactly that text.
    """
    held = cut_lineage(requests.where("session_id IS NOT NULL").select("session_id", F.col("q").alias("ticker"))
                       .distinct().join(tickers.select("ticker").distinct(), "ticker", "left_semi"))
    sessions = held.groupBy("ticker").agg(F.count(F.lit(1)).alias("n"))
    sizes = held.groupBy("session_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    tasks = int((sizes.agg(F.sum(F.col("size") * F.col("size"))).first()[0] or 0) // PAIRS) + 1
    placed = (held.join(sizes, "session_id").withColumn("blocks", F.ceil(F.col("size") / BLOCK))
              .select("session_id", "ticker", F.pmod(F.xxhash64("ticker"), "blocks").alias("own"),
                      F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other")))
    left = placed.select("session_id", F.col("ticker").alias("target"), F.col("own").alias("a"),
                         F.col("other").alias("b"))
    right = placed.select("session_id", "ticker", F.col("other").alias("a"), F.col("own").alias("b"))
    block = ["session_id", "a", "b"]
    both = (left.repartition(tasks, *block).join(right.repartition(tasks, *block), block).where("target != ticker")
            .groupBy("target", "ticker").agg(F.count(F.lit(1)).alias("n_both")))
    pairs = (both.join(sessions.select(F.col("ticker").alias("target"), F.col("n").alias("n_target")), "target")
             .join(sessions.withColumnRenamed("n", "n_ticker"), "ticker")
             .withColumn("overlap", F.col("n_both") / (F.col("n_target") + F.col("n_ticker") - F.col("n_both"))))
    order = Window.partitionBy("target").orderBy(F.col("overlap").desc(), "ticker")
    return (pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= number)
            .select("target", "rank", "ticker", "n_both", "n_target", "n_ticker", "overlap"))
