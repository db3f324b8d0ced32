"""Mixing of sources to target shares, by weighted sampling without replacement.

Each source gets a target in words.  The sources, in order of their names, weigh ``weights`` in turn and share as many words
as the corpus has.  A target ends at ``most_epochs`` times the source's own words; what is left over goes to the others by
weight, until no target lies above its end.

A source is first taken whole as often as its target allows (complete epochs).  The rest is drawn from it by the method of
Efraimidis and Spirakis: each document draws an exponential key, divided by its quality weight, and the smallest keys go
first until the words of the target are reached.  The last document is taken up to the word that fills the target.

The words before a document are added up in two steps, so that a source of any size is spread over all tasks: documents
are dealt out by ranges of their keys, and a running sum within a range starts where the ranges before it ended.  Only the
table of sources, with one row each, passes through a single task.

Defined cases: null texts have no words.  Documents without words are never taken, and a source without any has the
target 0.  Null is a source of its own, the last.  Keys depend on the id and ``seed`` alone, so reruns agree.  An empty
table gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.storage import saved, small_side

WORD = r"[^\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text: runs of characters other than space and tab to carriage return."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))


def richness(words: Column) -> Column:
    """A quality weight from 0.01 to 1: how many different words a text has, for its length.

    Ordinary prose has at least twice its number of words to the power 0.8; repetitive text has far fewer.
    """
    usual = 2 * F.pow(F.greatest(F.size(words), F.lit(1)), F.lit(0.8))
    return F.greatest(F.lit(0.01), F.least(F.lit(1.0), F.size(F.array_distinct(words)) / usual))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3) -> DataFrame:
    """``source, source_size, target`` from a table of ``source, size``.

    With the sources sorted by the level at which they are full, the common level of all others is the largest that any
    of them would reach if those before it were full.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    full = most_epochs * F.col("source_size")
    by_level = Window.orderBy(full / F.col("weight"), "place")
    whole = Window.partitionBy()
    before = F.coalesce(F.sum(full).over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    open_weights = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    return (sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
            .withColumn("place", place)
            .withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int")))
            .withColumn("level", (F.sum("source_size").over(whole) - before) / open_weights)
            .withColumn("target", F.least(full.cast("double"), F.max("level").over(whole) * F.col("weight")))
            .select("source", "source_size", "target"))


def mixed(documents: DataFrame, id: str = "doc_id", source: str = "source", text: str = "text",
          weights: tuple[int, ...] = (1, 2, 3), most_epochs: int = 3, seed: int = 1) -> DataFrame:
    """Per document ``id, source, size, source_size, target`` (its source's) and ``taken``, its words in the mix."""
    chance = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "id"), 11) + 0.5) / 2.0 ** 53
    drawn = saved(documents.select(documents[id].alias("id"), documents[source].alias("source"),
                                   words(documents[text]).alias("words"))
                  .select("id", "source", F.size("words").cast("long").alias("size"),
                          (-F.log(chance) / richness(F.col("words"))).alias("key")), "mixing")
    dealt = saved(drawn.repartitionByRange("source", "key").withColumn("part", F.spark_partition_id()), "mixing-ranges")
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (dealt.groupBy("source", "part").agg(F.sum("size").alias("words"))
             .select(F.col("source").alias("of"), F.col("part").alias("range"),
                     F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")))
    targets = source_targets(drawn, weights, most_epochs)
    plan = small_side(saved(parts.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source"), "mixing-plan"))
    before = F.coalesce(F.sum("size").over(Window.partitionBy("source", "part").orderBy("key", "id")
                                           .rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    goal = F.round("target").cast("long")
    epochs = F.coalesce(F.expr("goal div nullif(source_size, 0)"), F.lit(0))
    rest = F.col("goal") - F.col("epochs") * F.col("source_size") - F.col("start") - F.col("before")
    return (dealt.withColumn("before", before)
            .join(plan, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("range")))
            .withColumn("goal", goal).withColumn("epochs", epochs)
            .select(F.col("id").alias(id), F.col("source").alias(source), "size", "source_size", "target",
                    (F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least("size", rest))).alias("taken")))
