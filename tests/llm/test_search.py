"""The ranked search against scoring every document, on texts made up for the tests."""

import math
import random
import re
from collections import Counter

import duckdb
import pytest

from conftest import sf_dir
from pricewise.llm import queries, search
from pricewise.llm.search_sql import BENCHMARK_SEARCH_SQL


def scored(documents, query, most):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(split(t))) for i, t in documents]
    held = [c for _, c in counts if c]
    all_terms, found = sum(c.total() for c in held), []
    for i, count in counts:
        score = 0
        for term in split(query):
            if tf := count[term]:
                weight = math.floor(1000 * math.log((2 * len(held) + 2) / (2 * sum(term in c for c in held) + 1)))
                length = 75 + 25 * count.total() * len(held) // all_terms
                score += weight * (10 ** 9 * tf // (1000 * tf + 12 * length))
        if score:
            found.append((-score, i is None, i))
    return [(rank, i, -score) for rank, (score, _, i) in enumerate(sorted(found)[:most], 1)]


@pytest.mark.parametrize("block", [4096, 7])
def test_equals_scoring_all_documents(spark, monkeypatch, block):
    monkeypatch.setattr(search, "BLOCK_DOCUMENTS", block)
    monkeypatch.setattr(search, "GROUP_QUERIES", 2)
    draw = random.Random(5)
    text = lambda size: " ".join(f"W{int(draw.paretovariate(.5)) % 60}" for _ in range(size))
    documents = [(i, text(draw.randint(1, 60))) for i in range(120)]
    documents += [(200 + i, documents[0][1]) for i in range(30)]  # ties
    documents += [(300, None), (301, ""), (302, "?! ..."), (None, "w1, É9w2 w3"), (303, "w1 " * 20000)]
    asked = [(1, text(12)), (2, "w1 w1 W2"), (3, None), (4, "unheard-of"), (None, documents[0][1]), (5, text(40)), (5, "é9w2")]
    table = spark.createDataFrame([(i, t, "row", 1.0) for i, t in documents], "doc_id long, text string, row string, score double")
    index = search.word_counts(table.repartition(3), "doc_id")
    found = search.ranked(index, search.word_counts(spark.createDataFrame(asked, "item_id long, text string"), "item_id"), 5)
    expected = [(q, *r) for q, t in asked for r in scored(documents, t, 5)]
    key = lambda r: tuple((v is None, v) for v in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected, key=key)


def test_pair_bounds_lie_between_single_ones_and_their_sum():
    import pyarrow as pa
    entries = pa.table({"term": [1, 1, 2, 2], "row": [5, 6, 6, 7], "id": [50, 60, 60, 70], "impact": [9, 1, 2, 8]})
    block = search.Block(entries)
    assert block.bound([(1, 1)]) == 9
    assert block.bound([(1, 1), (2, 1)]) == 9  # together they add 3 at most
    assert block.bound([(1, 1), (2, 3)]) == 24
    places, scores = block.search({1: 1, 2: 1, 3: 1}, 2)
    assert (block.ids.take(pa.array(places)).to_pylist(), scores.tolist()) == ([50, 70], [9, 8])


def test_empty_tables(spark):
    none = search.word_counts(spark.createDataFrame([], "id long, text string"), "id")
    some = search.word_counts(spark.createDataFrame([(1, "a")], "id long, text string"), "id")
    assert search.ranked(none, some).collect() == search.ranked(some, none).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_benchmark_search_matches_sql(spark, scale):
    con = duckdb.connect()
    for name in ("documents", "benchmark"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM '{sf_dir(scale)}/{name}.parquet'")
    expected = con.execute(BENCHMARK_SEARCH_SQL).fetchall()
    assert sorted(map(tuple, queries.benchmark_search(spark, sf_dir(scale)).collect())) == sorted(expected)
