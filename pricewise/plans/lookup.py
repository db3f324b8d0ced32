"""Recommendation jobs for many targets at once, and the web lookup as a batch job.

Curves are packed one row per ticker and saved once in the shared folder;
pairs of tickers are then compared in bounded tiles (see
``operators.tiles``), so the work per task depends on the
tile size, never on how many tickers or requests share one key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions.columns import ticker_from_path
from pricewise.operators import requests as Q
from pricewise.operators.approx import approx_top_k
from pricewise.operators.bars import ranked_bars
from pricewise.operators.curves import DEFAULT_LENGTH, pack_curves, return_curves
from pricewise.operators.hindsight import recommendation_backtest as _backtest, window_returns
from pricewise.operators.pivots import compared_pairs
from pricewise.operators.point_in_time import curves_as_of, first_ranks, utc_day
from pricewise.operators.sessions import co_requested_tickers as _co_requested
from pricewise.operators.similarity import (
    DEFAULT_LIMIT,
    DEFAULT_NUMBER,
    all_pairs_report,
    block_count,
    calendar_aligned_report,
    recommend,
    recommend_many,
    similarity_report,
)
from pricewise.operators.universe import listed_tickers
from pricewise.session import cut_lineage, job_dir
from pricewise.sources.tables import (
    read_partitioned_text,
    read_price_lines,
    read_rec_requests,
    read_ticker_lists,
)
from pricewise.sources.versions import make_current, new_folder

DEFAULT_TARGET = "QZX"
TILE_SIZE = 4096
REPORT_TILE_SIZE = 1024  # a tile of the full report returns all of its pairs


def packed_curves(spark: SparkSession, tables_dir: str, length: int = DEFAULT_LENGTH) -> DataFrame:
    """Every usable ticker's curve packed into one row, saved once for reuse."""
    return cut_lineage(pack_curves(return_curves(read_price_lines(spark, tables_dir), length)))


def _listed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return listed_tickers(read_ticker_lists(spark, tables_dir))


def all_pairs_similarity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five similarity measures for every ordered pair of usable listed tickers."""
    packed = packed_curves(spark, tables_dir).join(_listed(spark, tables_dir), "ticker", "left_semi")
    packed = cut_lineage(packed)
    return all_pairs_report(packed, block_count(packed.count(), REPORT_TILE_SIZE))


def recommend_all_targets(spark: SparkSession, tables_dir: str, number: int = DEFAULT_NUMBER,
                          limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The recommendation list of every usable listed ticker as target, in one run."""
    packed = cut_lineage(packed_curves(spark, tables_dir).join(_listed(spark, tables_dir), "ticker", "left_semi"))
    return _recommended(packed, packed, number, limit)


def _recommended(targets: DataFrame, candidates: DataFrame, number: int = DEFAULT_NUMBER,
                 limit: int = DEFAULT_LIMIT) -> DataFrame:
    """Recommendations for saved tables of packed curves."""
    return recommend_many(targets, candidates, *[block_count(t.count(), TILE_SIZE) for t in (targets, candidates)], number, limit)


def comparison_effort(spark: SparkSession, tables_dir: str, number: int = DEFAULT_NUMBER, block_size: int = 32) -> DataFrame:
    """How many candidates the search by reference curves compares with each target, out of all: ``target, n_compared, n_candidates``."""
    packed = cut_lineage(packed_curves(spark, tables_dir).join(_listed(spark, tables_dir), "ticker", "left_semi"))
    total = packed.count()
    return (compared_pairs(packed, packed, block_count(total, block_size), number)
            .withColumn("n_candidates", F.lit(total - 1).cast("long")))


def _requested(spark: SparkSession, tables_dir: str):
    counts = cut_lineage(Q.request_counts(read_rec_requests(spark, tables_dir)))
    packed = packed_curves(spark, tables_dir)
    candidates = cut_lineage(packed.join(_listed(spark, tables_dir), "ticker", "left_semi"))
    targets = cut_lineage(packed.join(counts.select(F.col("q").alias("ticker")), "ticker", "left_semi"))
    return counts, packed, _recommended(targets, candidates)


def recommend_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recommendations for every distinct requested target, with how often it was asked for."""
    counts, _, recs = _requested(spark, tables_dir)
    return (recs.join(counts.withColumnRenamed("q", "target"), "target")
            .select("target", "n_requests", "rank", "ticker", "ssd", "price_gap"))


def recommend_web_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reply to every logged request: the recommended tickers for its ``q``, or an error status.

    Targets are only ever column values, never parts of a path.
    """
    _, packed, recs = _requested(spark, tables_dir)
    return Q.web_replies(read_rec_requests(spark, tables_dir), Q.reply_lists(recs), packed.select("ticker"))


def clean_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The request log without repeated lines, targets classified and late lines flagged."""
    files = read_price_lines(spark, tables_dir).select(ticker_from_path("file_path").alias("ticker")).distinct()
    return Q.clean_requests(read_rec_requests(spark, tables_dir), files)


def recommendation_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each requested target's list saved as one text file (a ticker per line) and read back.

    Each run makes a new folder below ``out_dir`` current.  It holds
    ``target=<escaped target>/``: Spark escapes the value, so any target text
    stays inside the folder.
    """
    _, _, recs = _requested(spark, tables_dir)
    out = new_folder(out_dir or job_dir(spark, "recommendation_files", source=tables_dir))
    # One record per target holding its whole list keeps the line order
    # inside the file, whatever order the writer sorts records in.
    lists = (recs.groupBy("target")
             .agg(F.sort_array(F.collect_list(F.struct("rank", "ticker"))).alias("r"))
             .select("target", F.array_join(F.transform("r", lambda x: x["ticker"]), "\n").alias("value")))
    # Writing many small files takes long however few bytes they hold, so an explicit count
    # keeps them from landing in one task, and tasks put their files in place themselves.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (lists.repartition(tasks, F.xxhash64("target")).write.partitionBy("target")
     .option("mapreduce.fileoutputcommitter.algorithm.version", "2").text(out))
    make_current(spark, out)
    back = read_partitioned_text(spark, out, "target")
    lines = back.select("target", F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")))
    return lines.select("target", (F.col("pos") + 1).cast("int").alias("line_no"), F.col("col").alias("ticker"))


def shared_calendar_report(spark: SparkSession, tables_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """How many of the target's last 90 trading dates each candidate shares, and where."""
    curves = cut_lineage(return_curves(read_price_lines(spark, tables_dir)))
    tgt = (curves.where(F.col("ticker") == F.lit(target))
           .select("rn", F.col("date").alias("t_date")))
    cand = curves.where(F.col("ticker") != F.lit(target)).join(_listed(spark, tables_dir), "ticker", "left_semi")
    # The target's dates are at most the comparison length: a bounded broadcast.
    t_dates = F.broadcast(tgt.select(F.col("t_date").alias("date"), F.lit(1).alias("shared")))
    by_date = cand.join(t_dates, "date", "left")
    by_rn = by_date.join(F.broadcast(tgt), "rn")
    return (by_rn.groupBy("ticker")
            .agg(F.count("shared").cast("int").alias("shared_dates"),
                 F.count_if(F.col("date") == F.col("t_date")).cast("int").alias("same_position"),
                 F.datediff(F.max(F.when(F.col("rn") == DEFAULT_LENGTH, F.col("date"))),
                            F.max(F.when(F.col("rn") == DEFAULT_LENGTH, F.col("t_date"))))
                 .cast("int").alias("start_gap_days"))
            .select(F.lit(target).alias("target"), "ticker", "shared_dates", "same_position", "start_gap_days"))


def calendar_aligned_similarity(spark: SparkSession, tables_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """The similarity measures of every candidate, with curves paired by trading day and by rank."""
    curves = cut_lineage(return_curves(read_price_lines(spark, tables_dir)))
    return calendar_aligned_report(curves, _listed(spark, tables_dir), target)


def recommendation_backtest(spark: SparkSession, tables_dir: str, number: int = DEFAULT_NUMBER,
                            length: int = DEFAULT_LENGTH) -> DataFrame:
    """How closely the tickers recommended ``length`` bars ago have followed their target since."""
    bars = ranked_bars(read_price_lines(spark, tables_dir), depth=2 * length + 1)
    returns = cut_lineage(window_returns(bars.join(_listed(spark, tables_dir), "ticker", "left_semi"), length))
    return _backtest(returns, block_count(returns.count(), TILE_SIZE), number)


def co_requested_tickers(spark: SparkSession, tables_dir: str, number: int = DEFAULT_NUMBER) -> DataFrame:
    """For each ticker those that visitors look up in the same browser sessions."""
    files = read_price_lines(spark, tables_dir).select(ticker_from_path("file_path").alias("ticker"))
    return _co_requested(read_rec_requests(spark, tables_dir), files, number)


def curve_alignment(spark: SparkSession, tables_dir: str, target: str = DEFAULT_TARGET) -> DataFrame:
    """Side-by-side curves of the target and each ticker recommended for it, by ``rn``."""
    curves = cut_lineage(return_curves(read_price_lines(spark, tables_dir)))
    recs = recommend(similarity_report(curves, _listed(spark, tables_dir), target))
    tgt = curves.where(F.col("ticker") == F.lit(target)).select(
        "rn", F.col("date").alias("target_date"), F.col("ratio").alias("target_ratio"),
        F.col("ratio_norm").alias("target_norm"))
    rows = curves.join(recs.select("ticker"), "ticker", "left_semi").join(F.broadcast(tgt), "rn")
    return rows.select(
        F.lit(target).alias("target"), "ticker", "rn", "target_date", "date", "target_ratio", "ratio",
        (F.col("target_ratio") - F.col("ratio")).alias("diff"), "target_norm", "ratio_norm",
        (F.col("target_norm") - F.col("ratio_norm")).alias("diff_norm"))


def point_in_time_recommendations(spark: SparkSession, tables_dir: str, number: int = DEFAULT_NUMBER,
                                  limit: int = DEFAULT_LIMIT, length: int = DEFAULT_LENGTH) -> DataFrame:
    """For each request, the recommendation it would have got from the bars dated before its day."""
    reqs = (Q.distinct_requests(read_rec_requests(spark, tables_dir)).where(F.col("q").isNotNull())
            .select("request_id", F.col("q").alias("target"), utc_day("requested_at").alias("as_of")))
    days = cut_lineage(reqs.select(F.col("as_of").alias("day")).distinct())
    bars = ranked_bars(read_price_lines(spark, tables_dir))
    firsts = cut_lineage(first_ranks(bars, days))
    packed = cut_lineage(curves_as_of(bars, firsts, length).drop("norms"))
    # Curves and lists are far larger than Spark's estimate from the price lines, so neither may be broadcast.
    day_curves = firsts.join(packed.hint("merge"), ["ticker", "first_rn"])
    candidates = cut_lineage(day_curves.join(_listed(spark, tables_dir), "ticker", "left_semi"))
    wanted = reqs.select(F.col("target").alias("ticker"), F.col("as_of").alias("day")).distinct()
    targets = cut_lineage(day_curves.join(wanted, ["ticker", "day"], "left_semi"))
    widest = [t.groupBy("day").count().agg(F.max("count")).first()[0] or 0 for t in (targets, candidates)]
    recs = recommend_many(targets, candidates, *[block_count(n, TILE_SIZE) for n in widest], number, limit,
                          keys=("day",))
    return (reqs.join(recs.withColumnRenamed("day", "as_of").hint("merge"), ["target", "as_of"])
            .select("request_id", "as_of", "target", "rank", "ticker", "ssd", "price_gap"))


def approx_similar_tickers(spark: SparkSession, tables_dir: str, number: int = DEFAULT_NUMBER,
                           probes: int = 5) -> DataFrame:
    """Approximate top-``number`` most similar listed tickers for every usable listed ticker."""
    packed = cut_lineage(packed_curves(spark, tables_dir).join(_listed(spark, tables_dir), "ticker", "left_semi"))
    return approx_top_k(packed, number, probes, tile=TILE_SIZE)
