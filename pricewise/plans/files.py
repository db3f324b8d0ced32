"""Jobs that ingest, validate and merge delivered price files.

Each function takes a Spark session and the folder holding the tables.
Jobs that persist output write below the session's shared folder
(``spark.checkpoint.dir``) unless an explicit ``out_dir`` is given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import validation as V
from pricewise.operators.bars import price_bars as _price_bars, price_files
from pricewise.operators.calendar import calendar_gaps
from pricewise.operators.universe import universe_tickers as _universe
from pricewise.session import job_dir
from pricewise.sources.tables import read_price_lines, read_ticker_lists
from pricewise.sources.versions import current_folder, make_current, new_folder

PRICE_BARS_SCHEMA = ("date date, rn int, open double, high double, low double, close double, "
                     "volume bigint, adj_close double, ticker string")
BAR_STORE_SCHEMA = ("ticker string, date date, open double, high double, low double, close double, "
                    "volume bigint, adj_close double, source_file string, source_mtime timestamp, "
                    "conflict boolean, bucket int")
# Store partitions: tickers are spread over this many hash buckets, so the
# folder count stays fixed however many tickers there are.
STORE_BUCKETS = 64


def universe_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct symbols of the universe lists, how often each is listed, and whether it has a file."""
    return _universe(read_ticker_lists(spark, tables_dir), price_files(read_price_lines(spark, tables_dir)))


def price_bars(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed bars of every ticker's newest usable file, written partitioned by ticker.

    Also writes the quarantined lines beside them.  Each run writes a new folder
    below ``out_dir`` and makes it current, so a ticker whose file has gone bad
    is not served from an earlier run.  Returns the bar table read back.
    """
    lines = read_price_lines(spark, tables_dir)
    out = new_folder(out_dir or job_dir(spark, "price_bars", source=tables_dir))
    _price_bars(lines).write.partitionBy("ticker").parquet(f"{out}/bars")
    V.quarantined_lines(lines).write.parquet(f"{out}/quarantine")
    make_current(spark, out)
    return (spark.read.schema(PRICE_BARS_SCHEMA).parquet(f"{out}/bars")
            .select("ticker", "date", "rn", "open", "high", "low", "close", "volume", "adj_close"))


def quarantined_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of the newest price files that cannot become clean bars, with the first reason."""
    return V.quarantined_lines(read_price_lines(spark, tables_dir))


def price_file_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per price file: line counts by kind, repeats, bad dates, date range and sort direction."""
    return V.price_file_summary(read_price_lines(spark, tables_dir))


def conflicting_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dates that appear on two or more different lines of one price file."""
    return V.conflicting_bars(read_price_lines(spark, tables_dir))


def snapshot_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bar values that changed between a ticker's older and newer price files."""
    return V.snapshot_restatements(read_price_lines(spark, tables_dir))


def merge_into_store(spark: SparkSession, versions: DataFrame, store: str) -> DataFrame:
    """Merge bar versions into the bar store at ``store``, replacing it; returns the store.

    The merge reads the current version and writes a new one, which becomes
    current once it is complete.  Buckets that outgrow a task are split.
    """
    current = current_folder(spark, store)
    if current is not None:
        old = spark.read.schema(BAR_STORE_SCHEMA).parquet(current)
        merged = V.merge_bars(old.select(*versions.columns), versions)
    else:
        merged = V.merge_bars(versions)
    target = new_folder(store)
    bucket = F.pmod(F.xxhash64("ticker"), F.lit(STORE_BUCKETS)).cast("int")
    merged.withColumn("bucket", bucket).hint("rebalance", "bucket").write.partitionBy("bucket").parquet(target)
    make_current(spark, target)
    return spark.read.schema(BAR_STORE_SCHEMA).parquet(target).drop("bucket")


def bars_upsert(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge every delivered price file into one bar table; a newer file's bar replaces an older one."""
    lines = read_price_lines(spark, tables_dir)
    out = store or job_dir(spark, "bars_upsert", source=tables_dir)
    return V.visible_bars(merge_into_store(spark, V.bar_versions(lines), out))


def trading_calendar_gaps(spark: SparkSession, tables_dir: str, min_share: float = 0.5) -> DataFrame:
    """Per ticker, trading days missing from its newest file against the calendar implied by all tickers."""
    return calendar_gaps(_price_bars(read_price_lines(spark, tables_dir)), min_share)
