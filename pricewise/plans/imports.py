"""Import of newly delivered price files into one bar table, each file once.

Each run that finds new files writes a folder of its own to the store and then makes it current:

* ``versions`` – what the files of this run say about each date;
* ``files``    – every file imported so far, with the run that holds its dates and what it changed;
* ``bars``     – the merged bar table over all of them (a newer file's bar replaces an older one).

A file counts as new if its path, modification time or size is not in ``files``; all others are listed but not opened.  A
file that was replaced under its name is imported again, and dates that only its old version held fall back to older
files.  A run that was stopped leaves the last one current and is simply repeated.  Files deleted from the delivery keep
their bars.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricewise.functions.columns import ticker_from_path
from pricewise.operators import validation as V
from pricewise.session import cut_lineage, job_dir
from pricewise.sources.files import list_files, read_price_files
from pricewise.sources.versions import current_folder, make_current, new_folder

FILES_SCHEMA = ("file_path string, file_mtime timestamp, file_size bigint, ticker string, run string, n_added bigint, "
                "n_changed bigint, n_removed bigint, n_unchanged bigint")
VALUES = ["open", "high", "low", "close", "volume", "adj_close"]
VERSIONS_SCHEMA = ("ticker string, date date, open double, high double, low double, close double, volume bigint, "
                   "adj_close double, source_file string, source_mtime timestamp, conflict boolean")
LOG_COLUMNS = ["file_path", "file_mtime", "ticker", "n_added", "n_changed", "n_removed", "n_unchanged"]


def file_changes(bars: DataFrame, versions: DataFrame) -> DataFrame:
    """What each file does to its ticker's bars, one file after the other: ``file_path`` and four counts of dates.

    ``bars`` is the merged table before, ``versions`` what the new files hold.  A date with two different lines has no bar.
    """
    state = F.struct("source_mtime", "source_file", (~F.col("conflict")).alias("shown"), F.struct(*VALUES).alias("values"))
    by_age = Window.partitionBy("ticker", "date").orderBy("is_new", "source_mtime", "source_file")
    upto = lambda last: F.max(state).over(by_age.rowsBetween(Window.unboundedPreceding, last))
    rows = (bars.select(*versions.columns, F.lit(False).alias("is_new"))
            .unionByName(versions.withColumn("is_new", F.lit(True)))
            .withColumns({"before": upto(-1), "after": upto(0)}).where("is_new"))
    before, after = F.coalesce(F.col("before.shown"), F.lit(False)), F.col("after.shown")
    same = F.col("before.values").eqNullSafe(F.col("after.values"))
    return (rows.groupBy(F.col("source_file").alias("file_path"))
            .agg(F.count_if(~before & after).alias("n_added"), F.count_if(before & after & ~same).alias("n_changed"),
                 F.count_if(before & ~after).alias("n_removed"), F.count_if(before & after & same).alias("n_unchanged")))


def imported_files(spark: SparkSession, store: str) -> DataFrame:
    """Every file imported so far and what it changed."""
    current = current_folder(spark, store)
    return spark.createDataFrame([], FILES_SCHEMA) if current is None else spark.read.schema(FILES_SCHEMA).parquet(f"{current}/files")


def imported_bars(spark: SparkSession, store: str) -> DataFrame:
    """The merged bar table as of the last complete run."""
    current = current_folder(spark, store)
    versions = (spark.createDataFrame([], VERSIONS_SCHEMA) if current is None
                else spark.read.schema(VERSIONS_SCHEMA).parquet(f"{current}/bars"))
    return V.visible_bars(versions)


def import_new_files(spark: SparkSession, delivery_dir: str, store: str | None = None) -> DataFrame:
    """Import the files below ``delivery_dir/prices`` that are new or replaced; returns the log of all files."""
    store = store or job_dir(spark, "imported_bars", source=delivery_dir)
    known = imported_files(spark, store)
    listed = list_files(spark, f"{delivery_dir}/prices", delivery_dir)
    new = cut_lineage(listed.join(known, ["file_path", "file_mtime", "file_size"], "left_anti"))
    uris = [r["uri"] for r in new.select("uri").collect()]  # Spark's own listing holds all names of the folder too
    if not uris:
        return known.select(*LOG_COLUMNS)
    current, folder = current_folder(spark, store), new_folder(store)
    run = os.path.basename(folder)
    lines = read_price_files(spark, f"{delivery_dir}/prices", delivery_dir, uris)
    V.bar_versions(lines).select(*[c.split()[0] for c in VERSIONS_SCHEMA.split(", ")]).write.parquet(f"{folder}/versions")
    versions = spark.read.schema(VERSIONS_SCHEMA).parquet(f"{folder}/versions")
    bars = spark.createDataFrame([], VERSIONS_SCHEMA) if current is None else spark.read.schema(VERSIONS_SCHEMA).parquet(f"{current}/bars")
    counts = ["n_added", "n_changed", "n_removed", "n_unchanged"]
    log = (new.join(file_changes(bars, versions), "file_path", "left").na.fill(0, counts)
           .select("file_path", "file_mtime", "file_size", ticker_from_path("file_path").alias("ticker"), F.lit(run).alias("run"), *counts))
    known.join(new, "file_path", "left_anti").unionByName(log).write.parquet(f"{folder}/files")
    files = spark.read.schema(FILES_SCHEMA).parquet(f"{folder}/files")
    runs = [r["run"] for r in files.select("run").distinct().collect()]
    held = (spark.read.schema(VERSIONS_SCHEMA).parquet(*[f"{store}/{r}/versions" for r in runs])
            .withColumn("run", F.element_at(F.split("_metadata.file_path", "/"), -3)))
    in_force = files.select(F.col("file_path").alias("source_file"), "run")
    V.merge_bars(held.join(in_force, ["source_file", "run"], "left_semi").select(*versions.columns)).write.parquet(f"{folder}/bars")
    make_current(spark, folder)
    return files.select(*LOG_COLUMNS)
