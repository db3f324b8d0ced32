"""Fit the four regressors once, keep them, and price later bars from the kept models.

``fit_models`` writes one row per usable ticker (see ``operators.models``) to a new folder of the model store and makes it
current.  ``score_bars`` only reads that table and the bars to price, so it needs no training rows and can run again for
every delivery until the models are fitted anew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.functions.columns import mid_price
from pricewise.operators import models as M
from pricewise.operators import regression as R
from pricewise.operators.bars import ranked_bars
from pricewise.session import cut_lineage, job_dir
from pricewise.sources.tables import read_price_lines
from pricewise.sources.versions import current_folder, make_current, new_folder

DEFAULT_CUTOFF = "2026-03-31"


def fit_models(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF, store: str | None = None) -> DataFrame:
    """Fit every ticker on the bars known at the end of day ``cutoff``, and return the saved models.

    A ticker whose training closes are all zero gets slope 0.
    """
    bars = R.usable_bars(R.bars_until(ranked_bars(read_price_lines(spark, tables_dir)), cutoff))
    folder = new_folder(store or job_dir(spark, "fitted_models", source=tables_dir))
    (M.fitted_models(cut_lineage(R.samples(bars))).withColumn("slope", F.coalesce("slope", F.lit(0.0)))
     .write.parquet(folder))
    make_current(spark, folder)
    return spark.read.schema(M.MODELS_SCHEMA).parquet(folder)


def score_bars(spark: SparkSession, tables_dir: str, after: str = DEFAULT_CUTOFF, store: str | None = None) -> DataFrame:
    """Prices of all bars dated later than ``after``, by the current models of ``store``, beside their mid price.

    Bars without an open or close and tickers without a model give no rows.
    """
    folder = current_folder(spark, store or job_dir(spark, "fitted_models", source=tables_dir))
    if folder is None:
        raise ValueError("no models are saved yet; run fit_models first")
    later = (ranked_bars(read_price_lines(spark, tables_dir))
             .where((F.col("date") > F.lit(after).cast("date")) & F.col("open").isNotNull() & F.col("close").isNotNull())
             .select("ticker", "date", mid_price().alias("trueprice"), "close"))
    return M.with_predictions(later, spark.read.schema(M.MODELS_SCHEMA).parquet(folder), "close").drop("close")


def score_with_saved_models(spark: SparkSession, tables_dir: str, cutoff: str = DEFAULT_CUTOFF) -> DataFrame:
    """Fit and save the models as of ``cutoff``, then price all later bars from what was saved."""
    fit_models(spark, tables_dir, cutoff)
    return score_bars(spark, tables_dir, cutoff)
