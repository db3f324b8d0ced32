"""Exact recommendations for many targets that skip most pairs of a large universe.

Comparing every target with every candidate grows with the square of the universe.  Here each curve knows its distance to a
few reference curves.  By the triangle inequality two curves are at least as far apart as their distances to any reference
curve differ, so

* candidates are laid out in blocks of similar distances, each with its smallest and largest one per reference curve;
* each target is compared with the block that may hold the nearest curves.  Its ``number``-th lowest ``ssd`` there is a limit
  that the final list can only stay below;
* then only blocks and candidates whose bound lies within that limit are compared in full.

The result equals that of comparing all pairs.  ``compared_pairs`` tells how many were compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.operators.similarity import DEFAULT_LIMIT, DEFAULT_NUMBER, pair_measures, recommend
from pricewise.session import cut_lineage

PIVOTS = 8


def _distance(curve: Column, other: Column) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(curve, other, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda s, x: s + x))


def _within(gap: Column) -> Column:
    """Whether curves ``gap`` apart may enter a list that ends at the rounded ssd ``limit``."""
    return F.col("limit").isNull() | (gap * gap <= F.col("limit") * (1 + 1e-9) + 1e-5)


def located(targets: DataFrame, candidates: DataFrame, blocks: int) -> tuple[DataFrame, DataFrame]:
    """Both tables of packed curves with ``far``, their distances to the reference curves, and candidates with ``block``."""
    chosen = candidates.orderBy(F.xxhash64("ticker"), "ticker").limit(PIVOTS).select("ticker", "ratios").collect()
    far = F.array(*[_distance(F.col("ratios"), F.lit(r["ratios"])) for r in chosen])
    nearest = F.array_min("far")
    laid_out = (candidates.withColumn("far", far).repartitionByRange(blocks, F.array_position("far", nearest), nearest)
                .withColumn("block", F.spark_partition_id()))
    return cut_lineage(targets.withColumn("far", far)), cut_lineage(laid_out)


def near_pairs(targets: DataFrame, candidates: DataFrame, blocks: int, number: int = DEFAULT_NUMBER) -> DataFrame:
    """The pairs that may belong to a target's ``number`` closest, with the columns of ``tile_pairs``."""
    targets, candidates = located(targets, candidates, blocks)
    places = range(PIVOTS)
    bounds = (candidates.groupBy("block")
              .agg(F.array(*[F.min(F.get("far", F.lit(i))) for i in places]).alias("low"),
                   F.array(*[F.max(F.get("far", F.lit(i))) for i in places]).alias("high"))
              .agg(F.collect_list(F.struct("block", "low", "high"))))  # one entry per block

    def reach(block: Column) -> Column:
        gaps = F.zip_with(F.zip_with(block["low"], "far", lambda low, far: low - far),
                          F.zip_with("far", block["high"], lambda far, high: far - high), lambda a, b: F.greatest(a, b, F.lit(0.0)))
        return F.struct(F.array_max(gaps).alias("gap"), block["block"].alias("block"))

    reached = cut_lineage(targets.withColumn("blocks", bounds.scalar())
                          .select(F.col("ticker").alias("target"), F.col("ratios").alias("t_ratios"), F.col("far").alias("t_far"),
                                  F.col("mean_close").alias("t_mean_close"), F.transform("blocks", reach).alias("reach")))
    others = candidates.select("ticker", "ratios", "far", "mean_close", "block")
    home = (reached.withColumn("block", F.array_min("reach")["block"]).join(others, "block")
            .where(F.col("target") != F.col("ticker")))
    lowest = Window.partitionBy("target").orderBy("ssd")
    limits = (pair_measures(home, full=False).withColumn("place", F.row_number().over(lowest))
              .where(F.col("place") == number).select("target", F.col("ssd").alias("limit")))
    open_blocks = (reached.join(limits, "target", "left")
                   .withColumn("reach", F.explode("reach")).where(_within(F.col("reach.gap")))
                   .withColumn("block", F.col("reach.block")).drop("reach"))
    gap = F.array_max(F.zip_with("t_far", "far", lambda a, b: F.abs(a - b)))
    return open_blocks.join(others, "block").where((F.col("target") != F.col("ticker")) & _within(gap))


def recommend_near(targets: DataFrame, candidates: DataFrame, blocks: int, number: int = DEFAULT_NUMBER,
                   limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The recommendations of ``recommend_many``, from the pairs that can matter."""
    return recommend(pair_measures(near_pairs(targets, candidates, blocks, number), full=False), number, limit)


def compared_pairs(targets: DataFrame, candidates: DataFrame, blocks: int, number: int = DEFAULT_NUMBER) -> DataFrame:
    """Per target how many candidates were compared in full to find its list: ``target, n_compared``."""
    return near_pairs(targets, candidates, blocks, number).groupBy("target").agg(F.count(F.lit(1)).alias("n_compared"))
