"""Source mixing on documents made up for the tests."""

import pytest

from pricewise.llm import mixing

SCHEMA = "doc_id long, source string, text string, size string, key int"


def shared_out(sizes, weights=(1, 2, 3), most=3):
    """Targets by handing the excess on again and again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:
        rest = total - sum(most * sizes[s] for s in full)
        level = rest / (sum(weight[s] for s in order if s not in full) or 1)
        over = {s for s in order if s not in full and level * weight[s] > most * sizes[s]}
        if not over:
            return {s: most * sizes[s] if s in full else level * weight[s] for s in order}
        full |= over


def table(spark, sizes):
    rows = [(i, s, " ".join(f"w{k % 50}" for k in range(n)), "x", 1) for i, (s, n) in enumerate(sizes)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("sizes", [
    {"a": [30] * 90, "b": [7] * 11, "c": [500, 1, 1], None: [12] * 3, "": [40] * 10},
    {"hot": [9] * 900, "b": [20] * 2},
    {"a": [10], "b": [0, 0]},
])
def test_sources_meet_their_targets(spark, sizes):
    rows = mixing.mixed(table(spark, [(s, n) for s, all_sizes in sizes.items() for n in all_sizes])).collect()
    assert len(rows) == sum(map(len, sizes.values()))
    expected = shared_out({s: sum(n) for s, n in sizes.items()})
    for source, target in expected.items():
        own = [r for r in rows if r["source"] == source]
        assert {r["source_size"] for r in own} == {sum(sizes[source])}
        assert own[0]["target"] == pytest.approx(target)
        assert sum(r["taken"] for r in own) == pytest.approx(target, abs=0.5001)
        epochs = int(target // max(1, sum(sizes[source])))
        assert all(epochs * r["size"] <= r["taken"] <= min(3, epochs + 1) * r["size"] for r in own)
        assert sum(0 < r["taken"] - epochs * r["size"] < r["size"] for r in own) <= 1  # one document is cut


def test_reruns_agree_and_the_seed_matters(spark):
    given = table(spark, [("a", 5)] * 200 + [("b", 5)] * 20 + [("c", 5)] * 20)
    taken = lambda **options: sorted((r["doc_id"], r["taken"]) for r in mixing.mixed(given, **options).collect())
    assert taken() == taken() != taken(seed=2)


def test_rich_texts_are_drawn_more_often(spark):
    rich, poor = " ".join(f"w{k}" for k in range(40)), "so " * 40
    rows = [(i, "a", rich if i % 2 else poor) for i in range(400)] + [(500 + i, "b", rich) for i in range(100)]
    found = mixing.mixed(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()
    drawn = [r["doc_id"] % 2 for r in found if r["source"] == "a" and r["taken"]]
    assert sum(drawn) > 0.8 * len(drawn) > 0


def test_null_texts_and_ids_and_empty_tables(spark):
    rows = [(None, "a", None), (None, None, "one two"), (None, None, "one two"), (1, "a", "  ")]
    given = spark.createDataFrame(rows, "doc_id long, source string, text string")
    assert sorted(r["taken"] for r in mixing.mixed(given).collect()) == [0, 0, 2, 2]
    assert mixing.mixed(given.limit(0)).collect() == []
