"""Curves compared in tiles: the same results as pair by pair, and work that is spread over tasks."""

from __future__ import annotations

import glob
import os
import random

from pyspark.sql import functions as F

from builders import price_file, write_tables
from compare import assert_rows_match, spark_rows
from pricewise.operators.similarity import (REPORT_COLUMNS, all_pairs_report, pair_measures, recommend, recommend_many,
                                            tile_pairs)
from pricewise.plans import lookup


def curves(spark, count, copies=0):
    """Random curves made up for the test; the last ``copies`` are all the same."""
    draw = random.Random(3)
    rows = [(f"T{i:03}", [draw.gauss(0, 1) for _ in range(5)], [draw.random() for _ in range(5)], draw.uniform(1, 99))
            for i in range(count)]
    rows += [(f"U{i:03}", [0.5] * 5, [0.0] * 5, float(i)) for i in range(copies)]
    return spark.createDataFrame(rows, "ticker string, ratios array<double>, norms array<double>, mean_close double").cache()


def test_report_of_all_pairs_is_spread_and_equals_the_join(spark):
    table = curves(spark, 40, copies=3)
    report = all_pairs_report(table, 4)
    assert report.count() == 43 * 42 and report.rdd.getNumPartitions() >= 20
    assert_rows_match(spark_rows(report), spark_rows(pair_measures(tile_pairs(table, table, 1, 1)).select(*REPORT_COLUMNS)))


def test_lists_per_day_equal_the_join(spark):
    days = curves(spark, 30, copies=12).drop("norms").withColumn("day", F.explode(F.array(F.lit(1), F.lit(2)))).where(
        "day = 1 OR ticker < 'T010'")
    pairs = pair_measures(tile_pairs(days, days, 1, 1, keys=("day",)), full=False, keys=("day",))
    assert_rows_match(spark_rows(recommend_many(days, days, 2, 3, keys=("day",))), spark_rows(recommend(pairs, keys=("day",))))


def test_lists_are_written_by_several_tasks(spark, tmp_path):
    lines = [line for i in range(12) for line in price_file(f"T{i:02}", [10 + (i + 1) * k % 7 for k in range(95)])]
    tables = write_tables(spark, lines, [f"T{i:02}" for i in range(12)],
                          [(i, None, None, f"T{i:02}", None, None, None) for i in range(12)])
    assert lookup.recommendation_files(spark, tables, str(tmp_path)).count() == 12 * 6
    files = glob.glob(f"{tmp_path}/run-*/target=*/part-*")
    assert len(files) == 12 and len({os.path.basename(f).split("-")[1] for f in files}) > 1
