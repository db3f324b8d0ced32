"""Column expressions shared by every job.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never cross into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The seven comma-separated fields of a price file line, in file order.
PRICE_FIELDS = ["date", "open", "high", "low", "close", "volume", "adj_close"]
# The price fields that are parsed as floating-point numbers.
NUMBER_FIELDS = ["open", "high", "low", "close", "adj_close"]

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"

# SQL type of ``line_struct()``: the seven text fields of a line.
LINE_TYPE = "struct<" + ",".join(f"{c}:string" for c in PRICE_FIELDS) + ">"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_name(path: str | Column) -> Column:
    """The last component of a slash-separated path."""
    return F.regexp_extract(_col(path), r"([^/]*)$", 1)


def ticker_from_path(path: str | Column) -> Column:
    """Ticker of a price file: the file name without its folder and final ``.csv``.

    Case is kept and only the last ``.csv`` is removed, so ``BRK.B.csv`` gives
    ``BRK.B`` and ``^GSPC.csv`` gives ``^GSPC``.
    """
    return F.regexp_replace(file_name(path), r"\.csv$", "")


def iso_date(text: str | Column) -> Column:
    """The trimmed text as a date when it is a valid ``yyyy-mm-dd`` day, else null."""
    t = F.trim(_col(text))
    return F.when(t.rlike(ISO_DATE_PATTERN), F.try_to_date(t, "yyyy-MM-dd"))


def finite_number(text: str | Column) -> Column:
    """The trimmed text read as a double; null unless it is a finite number."""
    v = F.trim(_col(text)).try_cast("double")
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


def whole_number(text: str | Column) -> Column:
    """The trimmed text read as a 64-bit whole number, else null."""
    return F.trim(_col(text)).try_cast("bigint")


def is_blank_line(prefix: str = "") -> Column:
    """A blank line of a price file: empty date and every other field null."""
    cond = F.col(prefix + "date") == F.lit("")
    for name in PRICE_FIELDS[1:]:
        cond = cond & F.col(prefix + name).isNull()
    return cond


def list_symbol(line: str | Column) -> Column:
    """Symbol of a ticker list line: the text before the first comma, unchanged."""
    return F.substring_index(_col(line), ",", 1)


def line_struct() -> Column:
    """The seven text fields of a line as one comparable value."""
    return F.struct(*[F.col(c) for c in PRICE_FIELDS])


def mid_price(open_: str | Column = "open", close: str | Column = "close") -> Column:
    """The bar's mid price, ``(open + close) / 2``."""
    return (_col(open_) + _col(close)) / F.lit(2.0)


def round5(x: str | Column) -> Column:
    """Round half away from zero to 5 decimals, as the similarity measures are reported."""
    return F.round(_col(x), 5)
