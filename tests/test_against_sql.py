"""Every query with a reference SQL statement returns the same rows as DuckDB does."""

from __future__ import annotations

import pytest

from compare import assert_rows_match, spark_rows
from conftest import sf_dir
from pricewise.plans import (
    files,
)


def test_rerun_of_bar_merge_changes_nothing(spark, tmp_path):
    tables = sf_dir("sf0.001")
    store = str(tmp_path / "store")
    first = spark_rows(files.bars_upsert(spark, tables, store=store))
    second = spark_rows(files.bars_upsert(spark, tables, store=store))
    assert_rows_match(first, second)
