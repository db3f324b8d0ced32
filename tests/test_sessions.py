"""Tickers looked up in the same sessions, counted in as many tasks as the pairs need."""

import re

from pricewise.operators import sessions


def test_pairs_set_the_number_of_tasks(spark, monkeypatch):
    monkeypatch.setattr(sessions, "PAIRS", 10)
    requests = spark.createDataFrame([(f"s{i}", q) for i in range(3) for q in "ABCD"] + [("s3", "A"), ("s3", "B"), (None, "A")],
                                     "session_id string, q string")
    found = sessions.co_requested_tickers(requests, spark.createDataFrame([(q,) for q in "ABCDE"], "ticker string"), number=1)
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert re.findall(r"RepartitionByExpression \[.*\], (\d+)", plan) == ["6", "6"]  # 3 * 4 * 4 + 2 * 2 pairs
    rows = sorted((r["target"], r["ticker"], r["n_both"], r["overlap"]) for r in found.collect())
    assert rows == [("A", "B", 4, 1.0), ("B", "A", 4, 1.0), ("C", "D", 3, 1.0), ("D", "C", 3, 1.0)]
