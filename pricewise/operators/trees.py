"""Regression trees on one numeric feature, grown for all tickers at once in DataFrame expressions.

A tree on one feature cuts its range into intervals with one value each.  A finished tree is therefore a sorted array of
leaves ``(upto, value)``: the prediction for ``x`` is the value of the first leaf with ``x <= upto``.

``running_sums`` turns the rows of each tree into a histogram: at every place where the tree may be cut, the number of rows
below it and the sum of their labels.  That is one window over rows that already lie together by ticker.  A node is a
range of that array, so the best cut of a node follows from differences of running sums, and no row is read again:
``grown`` splits all nodes of a level, then those of the next.  ``boosted`` subtracts each tree from the sums and grows the
next one on what is left.

Cuts lie half way between neighbouring values.  Where there are more than ``bins`` different values, cuts are only tried
between groups of about equally many of them.  The cut that lowers the squared error most wins, the lowest one on ties.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def bootstrap_weight(*key: Column) -> Column:
    """How often a row is drawn when as many are drawn with replacement as there are: Poisson with mean 1.

    It depends on the key alone, so a forest is the same on every cluster.
    """
    chance = F.shiftrightunsigned(F.xxhash64(*key), 11) / 2.0 ** 53
    shares = [math.exp(-1) / math.factorial(k) for k in range(12)]
    return sum((chance >= sum(shares[:k + 1])).cast("double") for k in range(12))


def running_sums(rows: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """One row per tree with ``sums array<struct<upto, n, s>>``, the places where it may be cut.

    ``rows`` hold the feature ``x``, the label ``y``, a ``weight``, the most ``bins`` of their tree, and ``rn``, which orders
    equal values.  The first entry stands for the lower end, the last for the upper one.
    """
    tree = Window.partitionBy(*keys)
    by_row = tree.orderBy("x", "rn")
    below = by_row.rowsBetween(Window.unboundedPreceding, 0)
    following = F.lead("x").over(by_row)
    values = (rows.withColumns({"value_no": F.dense_rank().over(tree.orderBy("x")), "following": following,
                                "n": F.sum("weight").over(below), "s": F.sum(F.col("weight") * F.col("y")).over(below)})
              .withColumn("values", F.max("value_no").over(tree)))
    groups = F.least("bins", "values")
    group = lambda number: F.ceil(number * groups / F.col("values"))
    last = F.col("following").isNull()
    cut = last | ((F.col("following") > F.col("x")) & (group(F.col("value_no") + 1) > group(F.col("value_no"))))
    upto = F.when(last, float("inf")).otherwise((F.col("x") + F.col("following")) / 2)
    start = F.struct(F.lit(float("-inf")).alias("upto"), F.lit(0.0).alias("n"), F.lit(0.0).alias("s"))
    return (values.where(cut).groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct(upto.alias("upto"), "n", "s"))).alias("sums"))
            .withColumn("sums", F.concat(F.array(start), "sums")))


def _let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), then)[0]


def _node(start: Column, end: Column) -> Column:
    return F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def _split(sums: Column, node: Column) -> Column:
    """A node's two parts at its best cut, or the node alone if no cut lowers the error."""
    start, end = node["start"], node["end"]

    def gain(cut: Column) -> Column:
        left, right = sums[cut]["n"] - sums[start]["n"], sums[end]["n"] - sums[cut]["n"]
        gap = (sums[cut]["s"] - sums[start]["s"]) / left - (sums[end]["s"] - sums[cut]["s"]) / right
        return F.struct(F.when((left > 0) & (right > 0), left * right * gap * gap).otherwise(0.0).alias("gain"),
                        (-cut).alias("cut"))

    best = F.array_max(F.transform(F.sequence(start + 1, end - 1), gain))
    parts = _let(best, lambda b: F.when(b["gain"] > 0, F.array(_node(start, -b["cut"]), _node(-b["cut"], end)))
                 .otherwise(F.array(node)))
    return F.when(end - start > 1, parts).otherwise(F.array(node))


def _nodes(sums: Column, depth: int) -> Column:
    """The nodes that ``depth`` levels of splits leave, lowest first."""
    root = F.array(_node(F.lit(0), F.size(sums) - 1))
    return F.aggregate(F.sequence(F.lit(1), F.lit(depth)), root,
                       lambda nodes, _: F.flatten(F.transform(nodes, lambda node: _split(sums, node))))


def _mean(sums: Column, node: Column) -> Column:
    start, end = sums[node["start"]], sums[node["end"]]
    return F.try_divide(end["s"] - start["s"], end["n"] - start["n"])


def _leaves(sums: Column, nodes: Column, factor: Column) -> Column:
    return F.transform(nodes, lambda node: F.struct(sums[node["end"]]["upto"].alias("upto"),
                                                    (factor * _mean(sums, node)).alias("value")))


def grown(sums: Column, depth: int) -> Column:
    """The leaves ``array<struct<upto, value>>`` of a tree of at most ``depth`` levels."""
    return _leaves(sums, _nodes(sums, depth), F.lit(1.0))


def boosted(sums: Column, rounds: int, step: float, depth: int) -> Column:
    """The trees ``array<array<struct<upto, value>>>`` of gradient boosting with squared loss, to be added up.

    The first tree fits the labels; each later one fits twice the remaining error and counts ``step`` times.
    """
    def unexplained(sums: Column, nodes: Column, factor: Column) -> Column:
        """The running sums after the nodes' means, times ``factor``, are taken off the labels."""
        def within(node: Column) -> Column:
            start = sums[node["start"]]
            return _let(_mean(sums, node), lambda mean: F.transform(
                F.slice(sums, node["start"] + 2, node["end"] - node["start"]), lambda at: F.struct(
                    at["upto"], at["n"], (at["s"] - factor * (start["s"] + mean * (at["n"] - start["n"]))).alias("s"))))
        return F.concat(F.slice(sums, 1, 1), F.flatten(F.transform(nodes, within)))

    def next_round(state: Column, number: Column) -> Column:
        sums, factor = state["sums"], F.when(number == 1, 1.0).otherwise(2 * step)
        return _let(_nodes(sums, depth), lambda nodes: F.struct(
            unexplained(sums, nodes, factor).alias("sums"),
            F.concat(state["trees"], F.array(_leaves(sums, nodes, factor))).alias("trees")))

    none = F.array().cast("array<array<struct<upto:double,value:double>>>")
    return F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), F.struct(sums.alias("sums"), none.alias("trees")), next_round,
                       lambda state: state["trees"])


def leaf_value(tree: Column, x: Column) -> Column:
    """What a tree predicts for ``x``."""
    return F.filter(tree, lambda leaf: x <= leaf["upto"])[0]["value"]
