"""The ticker universe: which symbols the list files name.

Universe lists are the ``lists/universe_*`` files; a symbol is the text of a
line before its first comma, kept exactly as written.  Empty symbols are
ignored and a symbol listed on several lines counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.functions.columns import list_symbol

UNIVERSE_PREFIX = "lists/universe_"


def universe_lines(ticker_lists: DataFrame, prefix: str = UNIVERSE_PREFIX) -> DataFrame:
    """Lines of the universe list files with their ``ticker`` symbol."""
    return (ticker_lists.where(F.col("list_path").startswith(prefix))
            .withColumn("ticker", list_symbol("line"))
            .where(F.col("ticker") != F.lit("")))


def listed_tickers(ticker_lists: DataFrame, prefix: str = UNIVERSE_PREFIX) -> DataFrame:
    """Distinct listed symbols: one ``ticker`` column."""
    return universe_lines(ticker_lists, prefix).select("ticker").distinct()


def universe_tickers(ticker_lists: DataFrame, files: DataFrame) -> DataFrame:
    """Per listed symbol: how many lines name it and whether a price file has its name.

    ``files`` holds one row per price file with its ``ticker``.
    """
    named = (universe_lines(ticker_lists)
             .groupBy("ticker").agg(F.count(F.lit(1)).alias("n_lines")))
    with_file = files.select("ticker").distinct().withColumn("has_file", F.lit(True))
    return (named.join(with_file, "ticker", "left")
            .select("ticker", "n_lines", F.coalesce("has_file", F.lit(False)).alias("has_file")))
