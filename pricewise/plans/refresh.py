"""Nightly forecast refresh that recomputes only tickers whose newest price file changed.

State, kept in a folder on shared storage:

* ``runs/run=N/`` – forecast rows computed by run ``N`` (one folder per run,
  never rewritten by a later run);
* ``manifest/version=N/`` – per ticker the newest file it was computed from,
  the run holding its rows and whether it was usable.

A run compares each ticker's newest file (path and modification time) with
the manifest, recomputes only new or changed tickers from the lines of
their newest file, writes their rows to its own run folder, then writes the
next manifest and only then makes it current.  A stopped run therefore
leaves the previous state in force, and rerunning it rewrites only its own
run folder.  The visible table takes each ticker's rows from the run the
manifest names, so tickers that became unusable or lost their file drop out
without deleting anything, and any sequence of runs ends with the table a
full computation would give.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.operators import regression as R
from pricewise.operators.bars import newest_files
from pricewise.session import job_dir
from pricewise.sources.tables import read_price_lines
from pricewise.sources.versions import current_folder, make_current

RUN_SCHEMA = ("ticker string, rn int, date date, trueprice double, predictprice double, "
              "source_file string, run int")
MANIFEST_SCHEMA = "ticker string, source_file string, source_mtime timestamp, run int, usable boolean"


def _current_run(spark: SparkSession, store: str) -> int | None:
    manifest = current_folder(spark, os.path.join(store, "manifest"))
    return None if manifest is None else int(manifest.rsplit("=", 1)[1])


def current_table(spark: SparkSession, store: str) -> DataFrame:
    """The refreshed forecast table as of the last complete run."""
    run = _current_run(spark, store)
    if run is None:
        return spark.createDataFrame([], RUN_SCHEMA).drop("run")
    manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(os.path.join(store, "manifest", f"version={run:06d}"))
    rows = spark.read.schema(RUN_SCHEMA).option("basePath", os.path.join(store, "runs")).parquet(
        os.path.join(store, "runs"))
    return (rows.join(manifest.where("usable").select("ticker", "run"), ["ticker", "run"], "left_semi")
            .drop("run"))


def refresh_forecasts(spark: SparkSession, lines: DataFrame, store: str) -> DataFrame:
    """One refresh run over ``lines`` against the state in ``store``; returns the new table."""
    previous = _current_run(spark, store)
    run = 0 if previous is None else previous + 1
    newest = newest_files(lines).select("ticker", F.col("file_path").alias("source_file"),
                                        F.col("file_mtime").alias("source_mtime"))
    if previous is None:
        manifest = spark.createDataFrame([], MANIFEST_SCHEMA)
    else:
        manifest = spark.read.schema(MANIFEST_SCHEMA).parquet(
            os.path.join(store, "manifest", f"version={previous:06d}"))
    changed = newest.join(manifest, ["ticker", "source_file", "source_mtime"], "left_anti")
    changed_lines = lines.join(changed.select(F.col("source_file").alias("file_path")), "file_path", "left_semi")
    fc = (R.linear_forecast(R.samples(R.regression_bars(changed_lines)))
          .join(changed.select("ticker", "source_file"), "ticker")
          .select("ticker", "rn", "date", "trueprice", "predictprice", "source_file"))
    run_dir = os.path.join(store, "runs", f"run={run}")
    fc.write.mode("overwrite").parquet(run_dir)
    written = spark.read.schema(RUN_SCHEMA.replace(", run int", "")).parquet(run_dir).select("ticker").distinct()
    recomputed = (changed.join(written.withColumn("usable", F.lit(True)), "ticker", "left")
                  .select("ticker", "source_file", "source_mtime", F.lit(run).alias("run"),
                          F.coalesce("usable", F.lit(False)).alias("usable")))
    kept = (manifest.join(changed.select("ticker"), "ticker", "left_anti")
            .join(newest.select("ticker"), "ticker", "left_semi"))
    target = os.path.join(store, "manifest", f"version={run:06d}")
    kept.unionByName(recomputed).write.mode("overwrite").parquet(target)
    make_current(spark, target)
    return current_table(spark, store)


def forecast_incremental_refresh(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Refresh the stored forecast table from the current price lines; returns the table."""
    out = store or job_dir(spark, "forecast_refresh", source=tables_dir)
    return refresh_forecasts(spark, read_price_lines(spark, tables_dir), out)
