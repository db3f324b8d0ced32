"""Removal of benchmark items from training documents.

Texts are lower-cased (A-Z) and cut into words of digits, a-z and characters
beyond ASCII.  Every run of ``WINDOW`` words of a benchmark item is a window; a
shorter item is one window.  A document word is hit if it lies in an occurrence
of any window, and a document is contaminated if at least one word in twenty is.

The hash set of benchmark windows is broadcast.  Documents are first scanned at
every few words for shorter seeds that each window must contain, and only
those with a seed are cut into all their windows.  Hits on the hash are
verified word by word.  All of it is DataFrame expressions.

Defined cases: null and empty texts have no words and are never contaminated;
items without words or without an id match nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.storage import saved, small_side, text_key

WINDOW = 13
SEED = 5


def normalised_words(text: Column) -> Column:
    """The words of a text, none for null."""
    lower = F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return F.regexp_extract_all(lower, F.lit(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"), F.lit(0))


def _starts(words: Column, size: int | Column, step: int = 1) -> Column:
    """Every ``step``-th position, from 1, where ``size`` words follow."""
    last = F.size(words) - size + 1
    return F.when(last >= 1, F.sequence(F.lit(1), F.greatest(last, F.lit(1)), F.lit(step))).otherwise(F.array().cast("array<int>"))


def _windows(table: DataFrame, size: int | Column, step: int = 1) -> DataFrame:
    """One row per window of ``words``: ``start``, ``window`` and its ``hash``."""
    words = F.col("words")
    return (table.withColumn("start", F.explode(_starts(words, size, step)))
            .withColumn("window", F.slice("words", F.col("start"), size)).withColumn("hash", F.xxhash64("window")))


def contamination(documents: DataFrame, benchmark: DataFrame, text: str = "text", item: str = "item_id",
                  item_text: str = "text") -> DataFrame:
    """Per text with a hit: ``text_key``, ``n_hit`` (words) and ``items`` (sorted ids of the items found)."""
    items = (benchmark.select(F.col(item).cast("string").alias("item"), normalised_words(F.col(item_text)).alias("words"))
             .where("size(words) > 0")
             .withColumn("length", F.least(F.size("words"), F.lit(WINDOW))))
    lengths = sorted(r["length"] for r in items.select("length").distinct().collect())  # WINDOW values at most
    lengths = lengths or [WINDOW]
    seed = min(SEED, lengths[0])
    seeds = saved(_windows(items, seed).select("hash").distinct(), "seeds")
    parts = saved(_windows(items, F.col("length")).groupBy("hash", "window").agg(F.collect_set("item").alias("items")),
                  "windows")

    texts = documents.select(text_key(F.col(text)).alias("text_key"), normalised_words(F.col(text)).alias("words"))
    suspects = saved(texts.select("text_key", F.explode(F.transform(
        _starts(F.col("words"), seed, lengths[0] - seed + 1),
        lambda i: F.xxhash64(F.slice("words", i, seed)))).alias("hash"))
        .join(small_side(seeds), "hash", "left_semi").select("text_key").distinct(), "suspects")
    suspected = texts.join(small_side(suspects), "text_key", "left_semi").dropDuplicates(["text_key"])
    found = None
    for length in lengths:
        part = (_windows(suspected, length).alias("d").join(
            small_side(parts.where(F.size("window") == length)).alias("b"),
            (F.col("d.hash") == F.col("b.hash")) & (F.col("d.window") == F.col("b.window")))
            .select("text_key", "start", (F.col("start") + length).alias("end"), "b.hash", "b.items"))
        found = part if found is None else found.union(part)
    found = saved(found, "hits")
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "end"))), F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda a, s: F.struct((a["n"] + F.greatest(s["end"] - F.greatest(s["start"], a["end"]), F.lit(0))).alias("n"),
                              F.greatest(a["end"], s["end"]).alias("end")), lambda a: a["n"].cast("long"))
    which = (found.select("text_key", "hash", "items").dropDuplicates(["text_key", "hash"])
             .select("text_key", F.explode("items").alias("item"))
             .groupBy("text_key").agg(F.array_sort(F.collect_set("item")).alias("items")))
    return found.groupBy("text_key").agg(covered.alias("n_hit")).join(which, "text_key", "left")


def judged(documents: DataFrame, benchmark: DataFrame, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document with ``n_words``, ``n_hit``, ``items`` and ``contaminated``."""
    found = small_side(saved(contamination(documents, benchmark, text), "contaminated"))
    names = [f"kept_{i}" for i in range(len(keep))]
    return (documents.select(*[documents[c].alias(n) for c, n in zip(keep, names)],
                             text_key(documents[text]).alias("text_key"),
                             F.size(normalised_words(documents[text])).cast("long").alias("n_words"))
            .join(found, "text_key", "left")
            .withColumn("n_hit", F.coalesce("n_hit", F.lit(0)))
            .withColumn("items", F.coalesce("items", F.array().cast("array<string>")))
            .select(*[F.col(n).alias(c) for c, n in zip(keep, names)], "n_words", "n_hit", "items",
                    ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated")))


def clean(documents: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """``documents`` without the contaminated ones."""
    row = F.struct(*[documents[c] for c in documents.columns])
    rows = documents.select(row.alias("row"), documents[text].alias("text"))
    return judged(rows, benchmark, ["row"]).where("NOT contaminated").select("row.*")
