"""How closely candidate return curves follow a target's, and the two-stage ranking.

Curves are paired by recency rank ``rn``, not by date: ``d = target ratio -
candidate ratio`` and ``dn`` the same on the min-max scaled curves.  Per
candidate the report holds

* ``ssd``, ``ssd_norm``: sums of ``d^2`` and ``dn^2``;
* ``diff_var``, ``diff_var_norm``: sample variances (divisor ``L - 1``);
* ``price_gap``: absolute difference of the mean closes, unrounded;

the first four rounded half away from zero to 5 decimals.  Recommendation
keeps the ``number`` lowest ``ssd`` (ties to the smaller ticker), then orders
those by ``price_gap, ssd, ticker`` and keeps at most ``limit``.

Two plan shapes:

* one target (``similarity_report``): the target's curve is at most ``L``
  rows, a size fixed by the parameter, so it is broadcast and joined on
  ``rn``; the aggregate per candidate reuses the curve partitioning.
* many targets (``recommend_many``, ``all_pairs_report``): curves are packed into
  arrays and compared in tiles of one target block and one candidate block, by
  hashed ticker (see ``operators.tiles``); only the pairs that can be among a
  target's closest leave a tile.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.columns import round5
from pricewise.operators.tiles import closest_pairs, measured_pairs

DEFAULT_NUMBER = 6
DEFAULT_LIMIT = 10
REPORT_COLUMNS = ["target", "ticker", "ssd", "ssd_norm", "diff_var", "diff_var_norm", "price_gap"]


def similarity_report(curves: DataFrame, candidates: DataFrame, target: str) -> DataFrame:
    """Five measures of every candidate's curve against one target's.

    ``curves`` come from ``return_curves``; ``candidates`` is a one-column
    ``ticker`` table of allowed candidates (the listed universe).  An
    unusable target has no curve, and so no rows.
    """
    tgt = (curves.where(F.col("ticker") == F.lit(target))
           .select("rn", F.col("ratio").alias("t_ratio"), F.col("ratio_norm").alias("t_norm"),
                   F.col("mean_close").alias("t_mean")))
    cand = (curves.where(F.col("ticker") != F.lit(target))
            .join(candidates, "ticker", "left_semi"))
    d = F.col("t_ratio") - F.col("ratio")
    dn = F.col("t_norm") - F.col("ratio_norm")
    return (cand.join(F.broadcast(tgt), "rn")
            .groupBy("ticker")
            .agg(round5(F.sum(d * d)).alias("ssd"),
                 round5(F.sum(dn * dn)).alias("ssd_norm"),
                 round5(F.var_samp(d)).alias("diff_var"),
                 round5(F.var_samp(dn)).alias("diff_var_norm"),
                 F.abs(F.first("mean_close") - F.first("t_mean")).alias("price_gap"))
            .withColumn("target", F.lit(target))
            .select(*REPORT_COLUMNS))


def calendar_aligned_report(curves: DataFrame, candidates: DataFrame, target: str) -> DataFrame:
    """The report measures beside the same ones with the curves paired by trading day.

    The ``day_`` measures count only dates that both curves hold
    (``shared_days``); they are null where no date is shared, the variances
    also where only one is.  Both joins are with the target's ``L`` rows.
    """
    tgt = curves.where(F.col("ticker") == F.lit(target))
    by_rn = tgt.select("rn", F.col("ratio").alias("t_ratio"), F.col("ratio_norm").alias("t_norm"),
                       F.col("mean_close").alias("t_mean"))
    by_day = tgt.select("date", F.col("ratio").alias("day_ratio"), F.col("ratio_norm").alias("day_norm"))
    rows = (curves.where(F.col("ticker") != F.lit(target)).join(candidates, "ticker", "left_semi")
            .join(F.broadcast(by_rn), "rn").join(F.broadcast(by_day), "date", "left"))

    def measures(prefix: str, ratio: str, norm: str) -> list[Column]:
        d, dn = F.col(ratio) - F.col("ratio"), F.col(norm) - F.col("ratio_norm")
        return [round5(F.sum(d * d)).alias(f"{prefix}ssd"), round5(F.sum(dn * dn)).alias(f"{prefix}ssd_norm"),
                round5(F.var_samp(d)).alias(f"{prefix}diff_var"),
                round5(F.var_samp(dn)).alias(f"{prefix}diff_var_norm")]

    return (rows.groupBy("ticker")
            .agg(F.count("day_ratio").cast("int").alias("shared_days"), *measures("day_", "day_ratio", "day_norm"),
                 *measures("", "t_ratio", "t_norm"),
                 F.abs(F.first("mean_close") - F.first("t_mean")).alias("price_gap"))
            .select(F.lit(target).alias("target"), "*"))


def shortlist(report: DataFrame, number: int = DEFAULT_NUMBER, keys: tuple[str, ...] = ()) -> DataFrame:
    """The ``number`` candidates per target with the lowest ``ssd``, ties to the smaller ticker.

    Adds ``position`` 1..``number``.  The filter on the rank becomes a
    partial window group limit, so at most ``number`` rows per target leave
    each task even when one target has millions of candidates.
    """
    order = Window.partitionBy(*keys, "target").orderBy("ssd", "ticker")
    return (report.withColumn("position", F.row_number().over(order))
            .where(F.col("position") <= number))


def rerank(short: DataFrame, limit: int = DEFAULT_LIMIT, keys: tuple[str, ...] = ()) -> DataFrame:
    """Order a shortlist by price level: ``price_gap, ssd, ticker``; keep ``limit`` as ``rank``."""
    order = Window.partitionBy(*keys, "target").orderBy("price_gap", "ssd", "ticker")
    return (short.withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= limit)
            .select(*keys, "target", "rank", "ticker", "ssd", "price_gap"))


def recommend(report: DataFrame, number: int = DEFAULT_NUMBER, limit: int = DEFAULT_LIMIT,
              keys: tuple[str, ...] = ()) -> DataFrame:
    """Two-stage ranking of a similarity report: shortlist by ``ssd``, rerank by ``price_gap``."""
    return rerank(shortlist(report, number, keys), limit, keys)


# ---------------------------------------------------------------------------
# Many targets at once: tiled pairs of packed curves.
# ---------------------------------------------------------------------------

def _sum(arr: Column) -> Column:
    return F.aggregate(arr, F.lit(0.0), lambda acc, x: acc + x)


def _diffs(a: str, b: str) -> Column:
    return F.zip_with(F.col(a), F.col(b), lambda x, y: x - y)


def _ssd(diffs: Column) -> Column:
    return _sum(F.transform(diffs, lambda x: x * x))


def _var_samp(diffs: Column) -> Column:
    n = F.size(diffs)
    mean = _sum(diffs) / n
    return _sum(F.transform(diffs, lambda x: (x - mean) * (x - mean))) / (n - F.lit(1))


def block_count(n_rows: int, block_size: int) -> int:
    """Blocks per side so that each tile pairs at most ``block_size`` rows of each side."""
    return max(1, math.ceil(n_rows / max(1, block_size)))


def tile_pairs(targets: DataFrame, candidates: DataFrame, target_blocks: int, candidate_blocks: int,
               keys: tuple[str, ...] = ()) -> DataFrame:
    """All (target, candidate) pairs of two tables with one row per ticker, as a tiled equi-join.

    Each side is cut into hash blocks of its ticker and replicated once per
    block of the other side; tile ``(tb, cb)`` pairs target block ``tb`` with
    candidate block ``cb``.  Few targets make one block, and then every
    candidate appears once.  Work per tile is bounded by the product of the
    block sizes, never by the size of a group in the data.  ``keys`` are extra
    columns both sides carry; only rows with equal keys are paired.  The
    target's other columns get the prefix ``t_``.
    """
    values = [F.col(c).alias(f"t_{c}") for c in targets.columns if c not in (*keys, "ticker")]
    left = targets.select(*keys, F.col("ticker").alias("target"), *values,
                          F.pmod(F.xxhash64("ticker"), F.lit(target_blocks)).alias("tb"),
                          F.explode(F.sequence(F.lit(0), F.lit(candidate_blocks - 1))).alias("cb"))
    right = candidates.select("*", F.pmod(F.xxhash64("ticker"), F.lit(candidate_blocks)).alias("cb"),
                              F.explode(F.sequence(F.lit(0), F.lit(target_blocks - 1))).alias("tb"))
    return (left.join(right, [*keys, "tb", "cb"])
            .where(F.col("target") != F.col("ticker")))


def pair_measures(pairs: DataFrame, full: bool = True, keys: tuple[str, ...] = ()) -> DataFrame:
    """The report measures of tiled pairs (``full=False`` keeps only ``ssd`` and ``price_gap``)."""
    d = _diffs("t_ratios", "ratios")
    cols = [*[F.col(k) for k in keys], F.col("target"), F.col("ticker"), round5(_ssd(d)).alias("ssd")]
    if full:
        dn = _diffs("t_norms", "norms")
        cols += [round5(_ssd(dn)).alias("ssd_norm"), round5(_var_samp(d)).alias("diff_var"),
                 round5(_var_samp(dn)).alias("diff_var_norm")]
    cols.append(F.abs(F.col("mean_close") - F.col("t_mean_close")).alias("price_gap"))
    return pairs.select(*cols)


def recommend_many(targets: DataFrame, candidates: DataFrame, target_blocks: int, candidate_blocks: int,
                   number: int = DEFAULT_NUMBER, limit: int = DEFAULT_LIMIT,
                   keys: tuple[str, ...] = ()) -> DataFrame:
    """Recommendations for every target of a packed-curve table against packed candidates.

    With ``keys``, targets are only compared with candidates of equal keys
    and the ranking is per key and target.
    """
    pairs = closest_pairs(targets, candidates, target_blocks, candidate_blocks, number, keys)
    return recommend(pairs.withColumn("ssd", round5("ssd")), number, limit, keys)


def all_pairs_report(curves: DataFrame, blocks: int) -> DataFrame:
    """The report measures of every ordered pair of a packed-curve table.

    All five are the same in both directions, so each pair is measured and rounded once.
    """
    pairs = measured_pairs(curves, blocks).select(
        F.array(F.struct(F.col("a").alias("target"), F.col("b").alias("ticker")),
                F.struct(F.col("b").alias("target"), F.col("a").alias("ticker"))).alias("both"),
        *[round5(c).alias(c) for c in ("ssd", "ssd_norm", "diff_var", "diff_var_norm")], "price_gap")
    return pairs.select(F.inline("both"), *REPORT_COLUMNS[2:])
