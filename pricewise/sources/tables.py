"""Readers for the tables the jobs consume, each with a declared schema.

Schemas are never inferred: a delivered file that drifts from the declared
shape fails loudly instead of silently changing column types downstream.
Every reader takes the folder that holds the tables as an argument.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# One row per line of a delivered price file; every field kept as text.
PRICE_LINES_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("date", T.StringType()),
    T.StructField("open", T.StringType()),
    T.StructField("high", T.StringType()),
    T.StructField("low", T.StringType()),
    T.StructField("close", T.StringType()),
    T.StructField("volume", T.StringType()),
    T.StructField("adj_close", T.StringType()),
    T.StructField("file_mtime", T.TimestampType()),
])

# One row per line of a ticker list file.
TICKER_LISTS_SCHEMA = T.StructType([
    T.StructField("list_path", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

# One row per logged web request for similar tickers.
REC_REQUESTS_SCHEMA = T.StructType([
    T.StructField("request_id", T.LongType()),
    T.StructField("requested_at", T.TimestampType()),
    T.StructField("logged_at", T.TimestampType()),
    T.StructField("q", T.StringType()),
    T.StructField("session_id", T.LongType()),
    T.StructField("client_ip", T.StringType()),
    T.StructField("user_agent", T.StringType()),
])

# Body of a forecast search-index document.
DOC_SOURCE_TYPE = T.StructType([
    T.StructField("date", T.StringType()),
    T.StructField("trueprice", T.DoubleType()),
    T.StructField("predictprice", T.DoubleType()),
    T.StructField("regressionmodel", T.StringType()),
])

# One row per document of the forecast index.
FORECAST_DOCS_SCHEMA = T.StructType([
    T.StructField("doc_index", T.StringType()),
    T.StructField("doc_type", T.StringType()),
    T.StructField("doc_id", T.IntegerType()),
    T.StructField("source", DOC_SOURCE_TYPE),
    T.StructField("indexed_at", T.TimestampType()),
])

SCHEMAS = {
    "price_lines": PRICE_LINES_SCHEMA,
    "ticker_lists": TICKER_LISTS_SCHEMA,
    "rec_requests": REC_REQUESTS_SCHEMA,
    "forecast_docs": FORECAST_DOCS_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_price_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "price_lines")


def read_ticker_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "ticker_lists")


def read_rec_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rec_requests")


def read_forecast_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "forecast_docs")


def read_partitioned_text(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Whole-file text records of a folder partitioned by ``key``: columns ``value, <key>``.

    The partition value is always read as a string.  A folder that holds no
    partitions yet (nothing was written) reads as an empty table.
    """
    schema = f"value string, {key} string"
    try:
        return (spark.read.schema(schema).option("basePath", path)
                .text(os.path.join(path, f"{key}=*"), wholetext=True))
    except AnalysisException:
        return spark.createDataFrame([], schema)
