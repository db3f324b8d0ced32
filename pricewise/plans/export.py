"""Forecast publishing jobs: index documents, bulk files, index upsert and the batch run.

Every function takes a Spark session and the folder that holds the tables.
Written output goes below the session's shared folder unless an explicit
folder is passed; default folders are keyed by the input folder, so reruns
over the same input replace their own output and nothing else.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import documents as D
from pricewise.operators import models as M
from pricewise.operators import regression as R
from pricewise.operators.bars import newest_dates, sound_bars
from pricewise.operators.rejections import ticker_rejections
from pricewise.operators.universe import listed_tickers
from pricewise.session import cut_lineage, job_dir
from pricewise.sources.tables import (
    read_forecast_docs,
    read_partitioned_text,
    read_price_lines,
    read_ticker_lists,
)
from pricewise.sources.versions import current_folder, make_current, new_folder

FORECAST_TABLE_SCHEMA = ("date date, trueprice double, predictprice double, regressionmodel string, "
                         "ticker string")
INDEX_STORE_SCHEMA = ("doc_index string, doc_type string, doc_id int, date string, trueprice double, "
                      "predictprice double, regressionmodel string")
INDEX_MANIFEST_SCHEMA = "bucket int, folder string"
INDEX_BUCKETS = 64


def _forecast_with_winner(bars: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Linear forecast rows, per-ticker winners, and the usable tickers, from the bars of ``regression_bars``.

    The samples (a fixed number of rows per ticker) are saved once because
    the forecast, the model fits and the usable set all read them.
    """
    smp = cut_lineage(R.samples(bars))
    fc = R.linear_forecast(smp)
    winners = M.best_models(M.model_scores(M.all_predictions(smp))).select("ticker", "best_model")
    usable = smp.select("ticker").distinct()
    return fc, winners, usable


def forecast_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each forecast row of a ticker with a winning model, shaped as an index document."""
    fc, winners, _ = _forecast_with_winner(R.regression_bars(read_price_lines(spark, tables_dir)))
    return D.forecast_documents(fc, winners)


def bulk_export_batches(spark: SparkSession, tables_dir: str, batch_size: int = D.DEFAULT_BATCH_SIZE,
                        out_dir: str | None = None) -> DataFrame:
    """Documents grouped into bulk requests of at most ``batch_size``, written as NDJSON files.

    Each run writes a new folder below ``out_dir`` and makes it current.
    """
    batches = cut_lineage(D.bulk_batches(forecast_documents(spark, tables_dir), batch_size))
    _write_bulk(spark, batches, out_dir or job_dir(spark, "bulk_export", source=tables_dir))
    return batches


def _write_bulk(spark: SparkSession, batches: DataFrame, store: str) -> None:
    folder = new_folder(store)
    D.write_bulk_files(batches, folder)
    make_current(spark, folder)


def upsert_into_index(spark: SparkSession, docs: DataFrame, seed_index: DataFrame, store: str) -> DataFrame:
    """Merge ``docs`` into the index kept at ``store`` (seeded from ``seed_index`` on first use).

    The index is kept in buckets of document types.  A run writes only the buckets that its documents fall into, to a new
    folder, with a manifest that names the folder of every bucket.  The folder becomes current once it is complete, so a
    stopped run leaves the previous index in force.
    """
    bucket = F.pmod(F.xxhash64("doc_type"), F.lit(INDEX_BUCKETS)).cast("int")
    docs = cut_lineage(docs.withColumn("bucket", bucket))
    touched = [r["bucket"] for r in docs.select("bucket").distinct().collect()]  # INDEX_BUCKETS at most
    current, target = current_folder(spark, store), new_folder(store)
    if current is None:
        places, old = {}, D.flatten_index(seed_index)
    else:
        places = {r["bucket"]: r["folder"] for r in spark.read.schema(INDEX_MANIFEST_SCHEMA).parquet(f"{current}/manifest").collect()}
        old = _index_buckets(spark, store, {b: places.pop(b) for b in touched if b in places})
    (D.upsert_documents(old, docs).withColumn("bucket", bucket).repartition("bucket")
     .write.partitionBy("bucket").parquet(f"{target}/documents"))
    written = spark.read.schema(f"{INDEX_STORE_SCHEMA}, origin string, bucket int").parquet(f"{target}/documents")
    fresh = dict.fromkeys((r["bucket"] for r in written.select("bucket").distinct().collect()), os.path.basename(target))
    spark.createDataFrame(list((places | fresh).items()), INDEX_MANIFEST_SCHEMA).coalesce(1).write.parquet(f"{target}/manifest")
    make_current(spark, target)
    return written.drop("bucket").unionByName(_index_buckets(spark, store, places).withColumn("origin", F.lit("old")))


def _index_buckets(spark: SparkSession, store: str, places: dict[int, str]) -> DataFrame:
    """The documents of some buckets, given the folder that holds each."""
    if not places:
        return spark.createDataFrame([], INDEX_STORE_SCHEMA)
    paths = [f"{store}/{folder}/documents/bucket={b}" for b, folder in places.items()]
    return spark.read.schema(INDEX_STORE_SCHEMA).parquet(*paths)


def upsert_forecast_documents(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Merge this run's documents into the index: same key replaces, all others stay.

    The index is ``forecast_docs``, or the one kept at ``store`` if that is named.
    """
    docs = forecast_documents(spark, tables_dir)
    out = store or new_folder(job_dir(spark, "forecast_index", source=tables_dir))
    return upsert_into_index(spark, docs, read_forecast_docs(spark, tables_dir), out)


def stale_index_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Index documents whose ticker this run does not forecast, with the reason."""
    lines = read_price_lines(spark, tables_dir)
    listed = listed_tickers(read_ticker_lists(spark, tables_dir))
    _, winners, usable = _forecast_with_winner(R.regression_bars(lines))
    current = (winners.select("ticker").join(usable, "ticker").join(listed, "ticker", "left_semi"))
    return D.stale_documents(read_forecast_docs(spark, tables_dir), current, listed, usable)


def index_forecast_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """This run's linear forecasts beside the documents already indexed for the same ticker and date."""
    fc = R.linear_forecast(R.samples(R.regression_bars(read_price_lines(spark, tables_dir))))
    return D.forecast_drift(read_forecast_docs(spark, tables_dir), fc)


def forecast_export_job(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                        batch_size: int = D.DEFAULT_BATCH_SIZE) -> DataFrame:
    """The regression batch run for every listed ticker, published as index documents.

    Writes, below ``out_dir``: ``rejected`` (listed tickers that cannot be
    forecast, with the reason), ``forecast`` (partitioned by ticker; a rerun
    replaces exactly the tickers it recomputes), ``bulk`` (NDJSON request
    bodies of at most ``batch_size`` documents) and ``index`` (the forecast
    index after the upsert).  Returns the forecast table read back.
    """
    lines = read_price_lines(spark, tables_dir)
    lists = read_ticker_lists(spark, tables_dir)
    out = out_dir or job_dir(spark, "forecast_export", source=tables_dir)
    listed = listed_tickers(lists)
    dates = cut_lineage(newest_dates(lines, R.DEFAULT_PERIOD + R.DEFAULT_TRAINING + 1))
    fc, winners, usable = _forecast_with_winner(R.usable_bars(sound_bars(dates).join(listed, "ticker", "left_semi")))
    # Materialise the model winners and the forecast once; every write below reuses them.
    winners = winners.checkpoint()
    table = (fc.join(winners, "ticker")
             .select("ticker", "rn", "date", "trueprice", "predictprice",
                     F.col("best_model").alias("regressionmodel"))
             .checkpoint())
    rejected = ticker_rejections(lines, lists, dates=dates).where(F.col("job") == "regression").select("ticker", "reason")
    no_model = (usable.join(winners, "ticker", "left_anti").withColumn("reason", F.lit("no_model")))
    rejected.unionByName(no_model).write.mode("overwrite").parquet(f"{out}/rejected")
    (table.drop("rn").repartition("ticker").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("ticker").parquet(f"{out}/forecast"))
    docs = D.forecast_documents(table.drop("regressionmodel"), winners)
    _write_bulk(spark, D.bulk_batches(docs, batch_size), f"{out}/bulk")
    upsert_into_index(spark, docs, read_forecast_docs(spark, tables_dir), f"{out}/index")
    written = spark.read.schema(FORECAST_TABLE_SCHEMA).parquet(f"{out}/forecast")
    return (written.join(table.select("ticker").distinct(), "ticker", "left_semi")
            .select("ticker", "date", "trueprice", "predictprice", "regressionmodel"))


def per_ticker_forecast_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each ticker's linear forecast as its own text output and read it back.

    Each ticker gets folder ``ticker=<ticker>/`` holding a header line
    ``Date,Trueprice,Predictprice`` and one line per row, oldest date first;
    numbers are written in their shortest exact form.  A rerun overwrites
    only the folders of the tickers it writes.  The read-back numbers each
    line by its position in the file (1 = oldest date).
    """
    fc = R.linear_forecast(R.samples(R.regression_bars(read_price_lines(spark, tables_dir))))
    out = out_dir or job_dir(spark, "forecast_files", source=tables_dir)
    line = F.concat_ws(",", F.date_format("date", "yyyy-MM-dd"), F.col("trueprice").cast("string"),
                       F.col("predictprice").cast("string"))
    # One record per ticker holding the whole file keeps the line order intact.
    texts = (fc.groupBy("ticker")
             .agg(F.sort_array(F.collect_list(F.struct("date", line.alias("line")))).alias("rows"))
             .select("ticker", F.concat(F.lit("Date,Trueprice,Predictprice\n"),
                                        F.array_join(F.transform("rows", lambda r: r["line"]), "\n"))
                     .alias("value")))
    (texts.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("ticker").text(out))
    back = read_partitioned_text(spark, out, "ticker")
    lines = back.select("ticker", F.posexplode(F.split(F.regexp_replace("value", "\n$", ""), "\n")))
    fields = F.split(F.col("col"), ",")
    return (lines.where(F.col("pos") >= 1)
            .join(fc.select("ticker").distinct(), "ticker", "left_semi")
            .select("ticker", F.col("pos").cast("int").alias("line_no"),
                    F.to_date(fields[0]).alias("date"), fields[1].cast("double").alias("trueprice"),
                    fields[2].cast("double").alias("predictprice")))
