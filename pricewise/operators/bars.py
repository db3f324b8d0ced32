"""Typed daily bars from raw price-file lines.

A ticker's bars come from its newest price file only (latest modification
time, then the greatest path).  Inside that file, blank lines are dropped and
word-for-word repeats count once; a file with an unparsable date or with two
different lines for one date is not usable, because every later step
addresses bars by their recency rank ``rn`` (``rn = 1`` is the newest date).

Plan shape.  Line-level work is done by aggregates with map-side partials,
so repeated lines collapse before any shuffle:

* ``price_files``  – one row per file (partial aggregate on ``file_path``).
* ``newest_files`` – one row per ticker.
* ``dated_lines``  – one row per (ticker, date): min and max of the line
  contents, which both dedups repeats and detects conflicting lines.
* ``ranked_bars``  – bars of usable files numbered by recency, optionally
  only the newest ``depth`` of them; the file checks and the rank are
  windows over one shuffle of the dated rows by ticker (a ticker's rows are
  one file's distinct dates, bounded by the calendar).

The joins between these tables are on ``file_path``/``ticker`` and Spark picks
broadcast or sort-merge from the runtime size (adaptive execution), so no
side is broadcast without its size being checked first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.functions.columns import (
    LINE_TYPE,
    finite_number,
    is_blank_line,
    iso_date,
    line_struct,
    ticker_from_path,
    whole_number,
)


def price_files(lines: DataFrame) -> DataFrame:
    """One row per delivered file: ``file_path, ticker, file_mtime``."""
    return (lines.groupBy("file_path")
            .agg(F.max("file_mtime").alias("file_mtime"))
            .withColumn("ticker", ticker_from_path("file_path")))


def newest_files(lines: DataFrame) -> DataFrame:
    """Each ticker's newest file: ``ticker, file_path, file_mtime``."""
    order = F.struct("file_mtime", "file_path")
    return (price_files(lines)
            .groupBy("ticker")
            .agg(F.max_by("file_path", order).alias("file_path"),
                 F.max("file_mtime").alias("file_mtime")))


def data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of a file: past the header and not blank, with the parsed date ``d``."""
    return (lines.where((F.col("line_no") >= 1) & ~is_blank_line())
            .withColumn("d", iso_date("date")))


def newest_data_lines(lines: DataFrame) -> DataFrame:
    """Data lines of each ticker's newest file, tagged with the ticker."""
    newest = newest_files(lines).select("file_path", "ticker")
    return data_lines(lines).join(newest, "file_path")


def dated_lines(data: DataFrame, keys: tuple[str, ...] = ("ticker", "file_path")) -> DataFrame:
    """One row per file and parsed date ``d`` (null for unparsable dates).

    ``lo`` and ``hi`` are the smallest and largest line contents seen for that
    date; they are equal exactly when every line for the date is the same, so
    repeats collapse and conflicts show as ``lo != hi``.
    """
    line = line_struct()
    return (data.groupBy(*keys, "d")
            .agg(F.min(line).alias("lo"), F.max(line).alias("hi"),
                 F.count(F.lit(1)).alias("n_lines")))


def checked_dated(dated: DataFrame) -> DataFrame:
    """Dated rows of newest files with their file checks and recency rank.

    Adds ``n_bad_date``, ``n_conflicts``, ``n_bars`` (per ticker) and ``rn``
    (newest date first, unparsable dates last).  The checks and the rank are
    window functions over the same ticker partition, so one shuffle of the
    dated rows serves both and the lines are scanned once.
    """
    whole = Window.partitionBy("ticker")
    by_recency = Window.partitionBy("ticker").orderBy(F.col("d").desc_nulls_last())
    d = F.col("d")
    conflict = d.isNotNull() & ~F.col("lo").eqNullSafe(F.col("hi"))
    return (dated
            .withColumn("n_bad_date", F.sum(F.when(d.isNull(), F.col("n_lines")).otherwise(0)).over(whole))
            .withColumn("n_conflicts", F.sum(F.when(conflict, 1).otherwise(0)).over(whole))
            .withColumn("n_bars", F.count("d").over(whole))
            .withColumn("rn", F.row_number().over(by_recency)))


def typed_bar_columns() -> list:
    """Typed price columns from the ``lo`` line contents."""
    return [*[finite_number(F.col(f"lo.{c}")).alias(c) for c in ("open", "high", "low", "close")],
            whole_number(F.col("lo.volume")).alias("volume"),
            finite_number(F.col("lo.adj_close")).alias("adj_close")]


def newest_dates(lines: DataFrame, depth: int) -> DataFrame:
    """The newest ``depth`` dated rows of every ticker, usable or not, with the checks of its whole file.

    A job that needs both the bars and the reasons why others are missing saves this table (``depth`` rows per ticker) and
    derives both from it, instead of reading all lines twice.
    """
    return checked_dated(dated_lines(newest_data_lines(lines))).where(F.col("rn") <= depth).drop("hi", "n_lines")


def rank_dated(dated: DataFrame, depth: int | None = None) -> DataFrame:
    """Number the dated lines of each ticker's newest file by recency (see ``ranked_bars``).

    ``dated`` holds one row per ``(ticker, file_path, d)`` of newest files
    only, with the ``lo``/``hi`` line contents and ``n_lines``.
    """
    checked = checked_dated(dated)
    return sound_bars(checked if depth is None else checked.where(F.col("rn") <= depth))


def sound_bars(checked: DataFrame) -> DataFrame:
    """The typed bars among checked dated rows, without files that have a bad or conflicting date."""
    sound = checked.where((F.col("n_bad_date") == 0) & (F.col("n_conflicts") == 0) & F.col("d").isNotNull())
    return sound.select("ticker", "file_path", F.col("d").alias("date"), "rn", *typed_bar_columns(), "n_bars")


def ranked_bars(lines: DataFrame, depth: int | None = None) -> DataFrame:
    """Bars of every usable newest file, numbered by recency.

    Columns: ``ticker, file_path, date, rn, open, high, low, close, volume,
    adj_close, n_bars``.  Prices are null unless finite; volume is null unless
    a whole number.  With ``depth`` only bars ``rn <= depth`` are returned.
    Files with a bad or conflicting date give no rows.
    """
    return rank_dated(dated_lines(newest_data_lines(lines)), depth)


# ---------------------------------------------------------------------------
# A mergeable summary of lines, for inputs that arrive in pieces (streams).
# ---------------------------------------------------------------------------

def line_summary(lines: DataFrame) -> DataFrame:
    """Summarise any set of price lines into rows that merge by min, max and sum.

    One ``is_data = false`` row per file (its modification time and line
    count) and one ``is_data = true`` row per file and parsed data-line date
    (``d`` null for unparsable dates) with ``lo``/``hi`` line contents.
    Summaries of disjoint or overlapping pieces of the same lines merge
    (``merge_summaries``) to the summary of all of them, because min, max
    and the per-file line identity make repeats harmless.
    """
    line = line_struct()
    files = (lines.groupBy("file_path")
             .agg(F.max("file_mtime").alias("file_mtime"))
             .select("file_path", "file_mtime", F.lit(False).alias("is_data"),
                     F.lit(None).cast("date").alias("d"),
                     F.lit(None).cast(LINE_TYPE).alias("lo"),
                     F.lit(None).cast(LINE_TYPE).alias("hi"),
                     F.lit(0).cast("bigint").alias("n_lines")))
    data = (data_lines(lines).groupBy("file_path", "d")
            .agg(F.max("file_mtime").alias("file_mtime"), F.min(line).alias("lo"),
                 F.max(line).alias("hi"), F.count(F.lit(1)).alias("n_lines"))
            .select("file_path", "file_mtime", F.lit(True).alias("is_data"), "d", "lo", "hi", "n_lines"))
    return files.unionByName(data).withColumn("ticker", ticker_from_path("file_path"))


def merge_summaries(summary: DataFrame) -> DataFrame:
    """Merge summary rows of the same file and date into one."""
    return (summary.groupBy("ticker", "file_path", "is_data", "d")
            .agg(F.max("file_mtime").alias("file_mtime"), F.min("lo").alias("lo"),
                 F.max("hi").alias("hi"), F.sum("n_lines").alias("n_lines")))


def ranked_bars_from_summary(summary: DataFrame, depth: int | None = None) -> DataFrame:
    """``ranked_bars`` computed from a merged line summary instead of raw lines."""
    order = F.struct("file_mtime", "file_path")
    newest = (summary.where(~F.col("is_data"))
              .groupBy("ticker").agg(F.max_by("file_path", order).alias("file_path")))
    dated = (summary.where(F.col("is_data"))
             .join(newest, ["ticker", "file_path"], "left_semi")
             .select("ticker", "file_path", "d", "lo", "hi", "n_lines"))
    return rank_dated(dated, depth)


def price_bars(lines: DataFrame) -> DataFrame:
    """Typed daily bars of every ticker's newest usable file, ``rn = 1`` newest."""
    return ranked_bars(lines).select(
        "ticker", "date", "rn", "open", "high", "low", "close", "volume", "adj_close")
