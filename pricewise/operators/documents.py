"""Forecast rows as search-index documents: shaping, bulk batches, upsert and audits.

A document is keyed by ``(doc_index, doc_type, doc_id)``: the index name
(``predictmodels``), the type ``<ticker>.csv`` and the row's position
1..n in the ticker's forecast, oldest date first.  Bulk export cuts each
type's documents into batches of ``batch_size`` in id order and renders
every batch as newline-delimited JSON (an action line, then a source line,
per document).  Batches are bounded by ``batch_size``, so building a body
never gathers more than that many documents in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

INDEX_NAME = "predictmodels"
DEFAULT_BATCH_SIZE = 180
DOC_COLUMNS = ["doc_index", "doc_type", "doc_id", "date", "trueprice", "predictprice", "regressionmodel"]
DOC_KEY = ["doc_index", "doc_type", "doc_id"]


def forecast_documents(forecast: DataFrame, winners: DataFrame, period: int = 90,
                       index: str = INDEX_NAME) -> DataFrame:
    """Documents for forecast rows of tickers with a winning model.

    ``forecast``: ``ticker, rn, date, trueprice, predictprice`` for scoring
    rows ``rn = 2 .. period``; ``winners``: ``ticker, best_model``.  Because
    the scoring bars are consecutive in ``rn``, the oldest-first position is
    ``period + 1 - rn`` and needs no window.
    """
    return (forecast.join(winners, "ticker")
            .select(F.lit(index).alias("doc_index"),
                    F.concat(F.col("ticker"), F.lit(".csv")).alias("doc_type"),
                    (F.lit(period + 1) - F.col("rn")).cast("int").alias("doc_id"),
                    F.date_format("date", "yyyy-MM-dd").alias("date"),
                    "trueprice", "predictprice",
                    F.col("best_model").alias("regressionmodel")))


def bulk_batches(docs: DataFrame, batch_size: int = DEFAULT_BATCH_SIZE) -> DataFrame:
    """One row per document type and batch: ``doc_type, batch, n_docs, first_id, last_id, body``."""
    action = F.to_json(F.struct(F.struct(F.col("doc_index").alias("_index"),
                                         F.col("doc_type").alias("_type"),
                                         F.col("doc_id").alias("_id")).alias("index")))
    source = F.to_json(F.struct("date", "trueprice", "predictprice", "regressionmodel"))
    lines = docs.select("doc_type", "doc_id",
                        F.floor((F.col("doc_id") - 1) / F.lit(batch_size)).cast("int").alias("batch"),
                        F.concat(action, F.lit("\n"), source, F.lit("\n")).alias("text"))
    return (lines.groupBy("doc_type", "batch")
            .agg(F.count(F.lit(1)).cast("int").alias("n_docs"),
                 F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"),
                 F.sort_array(F.collect_list(F.struct("doc_id", "text"))).alias("parts"))
            .select("doc_type", "batch", "n_docs", "first_id", "last_id",
                    F.array_join(F.transform("parts", lambda p: p["text"]), "").alias("body")))


def write_bulk_files(batches: DataFrame, path: str, batches_per_file: int = 500) -> None:
    """Write the bodies as newline-delimited JSON files to the new folder ``path``, in order of type and batch.

    A file holds whole batches, at most ``batches_per_file``, so the number of files follows the amount of data.
    """
    (batches.repartitionByRange("doc_type", "batch").sortWithinPartitions("doc_type", "batch")
     .select(F.regexp_replace("body", "\n$", "").alias("value"))
     .write.option("maxRecordsPerFile", batches_per_file).text(path))


def flatten_index(index_docs: DataFrame) -> DataFrame:
    """An index table (``source`` struct column) as flat document columns."""
    return index_docs.select("doc_index", "doc_type", "doc_id", "source.date", "source.trueprice",
                             "source.predictprice", "source.regressionmodel")


def upsert_documents(old: DataFrame, new: DataFrame) -> DataFrame:
    """New documents replace old ones with the same key; all other old documents stay.

    Adds ``origin`` (``new`` or ``old``).  Applying the same new documents
    again gives the same table.
    """
    kept = old.select(*DOC_COLUMNS).join(new.select(*DOC_KEY), DOC_KEY, "left_anti")
    return (new.select(*DOC_COLUMNS).withColumn("origin", F.lit("new"))
            .unionByName(kept.withColumn("origin", F.lit("old"))))


def doc_ticker(doc_type: str = "doc_type") -> F.Column:
    return F.regexp_replace(F.col(doc_type), r"\.csv$", "")


def stale_documents(index_docs: DataFrame, current: DataFrame, listed: DataFrame,
                    usable: DataFrame) -> DataFrame:
    """Index documents whose ticker the current run does not forecast, with why.

    ``current``, ``listed`` and ``usable`` are one-column ``ticker`` tables:
    tickers forecast now, listed tickers, and tickers usable for regression.
    """
    docs = index_docs.select("doc_index", "doc_type", "doc_id", doc_ticker().alias("ticker"))
    stale = docs.join(current, "ticker", "left_anti")
    flag_l = listed.select("ticker", F.lit(True).alias("is_listed"))
    flag_u = usable.select("ticker", F.lit(True).alias("is_usable"))
    reason = (F.when(F.col("is_listed").isNull(), F.lit("not_listed"))
              .when(F.col("is_usable").isNull(), F.lit("no_history"))
              .otherwise(F.lit("no_model")))
    return (stale.join(flag_l, "ticker", "left").join(flag_u, "ticker", "left")
            .select("doc_index", "doc_type", "doc_id", "ticker", reason.alias("reason")))


def forecast_drift(index_docs: DataFrame, forecast: DataFrame, index: str = INDEX_NAME) -> DataFrame:
    """This run's forecasts beside the index's documents for the same ticker and date."""
    old = (index_docs.where(F.col("doc_index") == index)
           .select(doc_ticker().alias("ticker"), F.try_to_date("source.date", "yyyy-MM-dd").alias("date"),
                   "doc_id", "source")
           .where(F.col("date").isNotNull())
           .groupBy("ticker", "date")
           .agg(F.max_by("source", "doc_id").alias("s")))
    return (old.join(forecast.select("ticker", "date", "trueprice", "predictprice"), ["ticker", "date"])
            .select("ticker", "date", F.col("s.trueprice").alias("old_trueprice"),
                    F.col("trueprice").alias("new_trueprice"),
                    F.col("s.predictprice").alias("old_predictprice"),
                    F.col("predictprice").alias("new_predictprice"),
                    F.col("s.regressionmodel").alias("old_model"),
                    (F.col("trueprice") - F.col("s.trueprice")).alias("price_change")))
