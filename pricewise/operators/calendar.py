"""Trading-calendar gaps: which trading days a ticker's history lacks.

The calendar is implied by the data: a date is a trading day when at least
``min_share`` of the tickers whose history spans that date have a bar on
it.  Per ticker, the report counts the trading days inside its own date
range that it has no bar for, and the bars it has on non-trading days.
Missing days shift every later bar's recency rank, which is why curves
paired by rank can compare different dates.

All per-date work is over distinct dates (bounded by the calendar, not by
the number of tickers); per-ticker counts are aggregates joined to it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def calendar_gaps(bars: DataFrame, min_share: float = 0.5) -> DataFrame:
    """``ticker, first_date, last_date, n_bars, n_trading_days, n_missing, n_off_calendar``.

    ``bars``: one row per ticker and date (``price_bars``).
    """
    spans = bars.groupBy("ticker").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"),
                                       F.count(F.lit(1)).alias("n_bars"))
    starts = spans.groupBy(F.col("first_date").alias("date")).agg(F.count(F.lit(1)).alias("n_start"))
    ends = spans.groupBy(F.date_add("last_date", 1).alias("date")).agg(F.count(F.lit(1)).alias("n_end"))
    present = bars.groupBy("date").agg(F.count(F.lit(1)).alias("n_present"))
    days = (present.join(starts, "date", "full").join(ends, "date", "full")
            .na.fill(0, ["n_present", "n_start", "n_end"]))
    # One row per distinct date: a running count over the calendar is small by nature.
    in_order = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    days = (days.withColumn("n_active", F.sum(F.col("n_start") - F.col("n_end")).over(in_order))
            .withColumn("trading", (F.col("n_present") > 0)
                        & (F.col("n_present") >= F.lit(min_share) * F.col("n_active")))
            .withColumn("n_trading_to_date", F.sum(F.col("trading").cast("int")).over(in_order)))
    at_first = days.select(F.col("date").alias("first_date"),
                           (F.col("n_trading_to_date") - F.col("trading").cast("int")).alias("before_first"))
    at_last = days.select(F.col("date").alias("last_date"), F.col("n_trading_to_date").alias("upto_last"))
    on_trading = (bars.join(days.select("date", "trading"), "date")
                  .groupBy("ticker").agg(F.count_if("trading").alias("n_on"),
                                         F.count_if(~F.col("trading")).alias("n_off_calendar")))
    return (spans.join(at_first, "first_date").join(at_last, "last_date").join(on_trading, "ticker")
            .select("ticker", "first_date", "last_date", "n_bars",
                    (F.col("upto_last") - F.col("before_first")).alias("n_trading_days"),
                    (F.col("upto_last") - F.col("before_first") - F.col("n_on")).alias("n_missing"),
                    "n_off_calendar"))
