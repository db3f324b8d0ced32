"""Incremental forecast refresh ends with the table a full computation gives."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import assert_rows_match, duck, duck_rows, spark_rows
from conftest import sf_dir
from pricewise.plans import forecast_sql
from pricewise.plans.refresh import refresh_forecasts
from pricewise.sources.tables import read_price_lines


def test_sequence_of_runs_equals_full_computation(spark, tmp_path):
    tables = sf_dir("sf0.01")
    lines = read_price_lines(spark, tables)
    store = str(tmp_path / "state")
    older = lines.where(F.col("file_path").startswith("prices/2026-03-31/"))
    refresh_forecasts(spark, older, store)
    some_new = lines.where(~F.col("file_path").contains("/Q"))
    refresh_forecasts(spark, some_new, store)
    final = spark_rows(refresh_forecasts(spark, lines, store))
    expected = duck_rows(duck(tables), forecast_sql.INCREMENTAL_REFRESH_SQL)
    assert_rows_match(final, expected)
    again = spark_rows(refresh_forecasts(spark, lines, store))
    assert_rows_match(again, expected)


def test_unchanged_input_recomputes_nothing(spark, tmp_path):
    tables = sf_dir("sf0.001")
    lines = read_price_lines(spark, tables)
    store = tmp_path / "state"
    refresh_forecasts(spark, lines, str(store))
    refresh_forecasts(spark, lines, str(store))
    second_run = spark.read.parquet(str(store / "runs" / "run=1"))
    assert second_run.count() == 0
