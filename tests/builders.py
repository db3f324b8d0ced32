"""Small input tables built in the tests, shaped like the delivered ones.

All prices, tickers and requests here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import SparkSession

from pricewise.sources.tables import PRICE_LINES_SCHEMA, REC_REQUESTS_SCHEMA, TICKER_LISTS_SCHEMA

HEADER = ("Date", "Open", "High", "Low", "Close", "Volume", "Adj Close")
MTIME = dt.datetime(2026, 6, 30, 22, 0, 0)


def _fmt(x: float) -> str:
    return repr(float(x)).rstrip("0").rstrip(".") if "e" not in repr(float(x)) else repr(float(x))


def price_file(ticker: str, closes_oldest_first: list, opens=None, start=dt.date(2026, 1, 5),
               snapshot: str = "2026-06-30", mtime: dt.datetime = MTIME, newest_first: bool = True) -> list[tuple]:
    """Lines of one price file: a header, then one line per consecutive weekday."""
    days = []
    d = start
    while len(days) < len(closes_oldest_first):
        if d.weekday() < 5:
            days.append(d)
        d += dt.timedelta(days=1)
    opens = opens or closes_oldest_first
    rows = [(days[i].isoformat(), _fmt(opens[i]), _fmt(max(opens[i], closes_oldest_first[i])),
             _fmt(min(opens[i], closes_oldest_first[i])), _fmt(closes_oldest_first[i]), "1000",
             _fmt(closes_oldest_first[i])) for i in range(len(days))]
    if newest_first:
        rows.reverse()
    path = f"prices/{snapshot}/{ticker}.csv"
    lines = [(path, 0, *HEADER, mtime)]
    lines += [(path, i + 1, *r, mtime) for i, r in enumerate(rows)]
    return lines


def write_tables(spark: SparkSession, price_lines: list[tuple], list_lines: list[str],
                 requests: list[tuple] | None = None) -> str:
    """Write the given rows as the table files of a fresh folder and return the folder."""
    folder = tempfile.mkdtemp(prefix="pricewise-tables-")
    spark.createDataFrame(price_lines, PRICE_LINES_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "price_lines.parquet"))
    lists = [("lists/universe_000.txt", i, line) for i, line in enumerate(list_lines)]
    spark.createDataFrame(lists, TICKER_LISTS_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "ticker_lists.parquet"))
    spark.createDataFrame(requests or [], REC_REQUESTS_SCHEMA).coalesce(1).write.parquet(
        os.path.join(folder, "rec_requests.parquet"))
    return folder
