"""Similarity join of documents on their sets of five-word shingles.

Two texts are linked when the Jaccard similarity of their shingle sets reaches
``THRESHOLD``.  Steps:

1. Every distinct text gets ``BANDS * ROWS`` MinHash values.  Texts that agree
   on a whole band are candidates; a pair at the threshold agrees on none with a
   chance below 1e-4, a closer pair with much less.
2. Bayesian pruning: the MinHash values of each candidate pair are compared a
   few at a time.  Under a uniform prior the similarity given m matches out of n
   has a Beta distribution; a pair is dropped once the chance that it reaches the
   threshold falls below ``TOLERANCE``.
3. What is left falls into clusters, and inside a cluster every pair is compared
   exactly, on the shingle sets.

Pairs are never rows.  Frequent bands and large clusters are cut into blocks of
``BLOCK`` texts; a task compares two blocks at once and returns one count per
text and one link per text and group.

Defined cases: a text of fewer than five words is one shingle of all its words;
texts without words (null and empty ones) equal each other only.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.components import components
from pricewise.llm.storage import saved, small_side, text_key
from pricewise.llm.words import Words, mixed, small_batches

SHINGLE = 5
THRESHOLD = 0.8
BANDS, ROWS = 24, 5
STEP = 20
TOLERANCE = 1e-4
BLOCK = 512


def shingle_sets(texts: list[str | None]) -> list[np.ndarray]:
    """The distinct shingle hashes of each text."""
    words = Words(texts)
    starts, hashes = words.windows(SHINGLE)
    cuts = np.searchsorted(starts, words.bounds)
    return [np.unique(hashes[cuts[i]:cuts[i + 1]]) if cuts[i] < cuts[i + 1]
            else words.whole(i)
            for i in range(len(texts))]


@functools.cache
def _multipliers() -> np.ndarray:
    return mixed(np.arange(1, BANDS * ROWS + 1, dtype=np.uint64)) | np.uint64(1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The MinHash values of a non-empty shingle set."""
    least = np.full(BANDS * ROWS, np.iinfo(np.uint32).max, np.uint32)
    for i in range(0, len(shingles), 2000):
        values = np.multiply.outer(_multipliers(), shingles[i:i + 2000]) >> np.uint64(32)
        np.minimum(least, values.min(axis=1).astype(np.uint32), out=least)
    return least


@functools.cache
def fewest_matches(compared: int) -> int:
    """The fewest matches in ``compared`` values at which a pair may still reach the threshold.

    P(similarity >= t | m matches of n) under a uniform prior is the chance of
    at most m successes in n + 1 trials with success chance t.
    """
    chance = 0.0
    for m in range(compared + 1):
        chance += math.comb(compared + 1, m) * THRESHOLD ** m * (1 - THRESHOLD) ** (compared + 1 - m)
        if chance >= TOLERANCE:
            return m
    return compared


def likely_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Index pairs of signatures that survive the pruning."""
    a, b = np.divmod(np.arange(len(left) * len(right)), len(right))
    matches = np.zeros(len(a), np.int64)
    for start in range(0, BANDS * ROWS, STEP):
        part = slice(start, start + STEP)
        matches += (left[a, part] == right[b, part]).sum(axis=1)
        alive = matches >= fewest_matches(start + STEP)
        a, b, matches = a[alive], b[alive], matches[alive]
    return np.stack([a, b])


def exact_pairs(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Index pairs of shingle sets whose Jaccard similarity reaches the threshold."""
    sizes = [np.array([len(s) for s in side]) for side in (left, right)]
    _, ids, counts = np.unique(np.concatenate([*left, *right]), return_inverse=True, return_counts=True)
    shared = np.cumsum(counts > 1) - 1
    rows = np.repeat(np.arange(len(left) + len(right)), np.concatenate(sizes))
    kept = counts[ids] > 1
    rows, ids = rows[kept], shared[ids[kept]]
    order = np.argsort(ids, kind="stable")
    rows, ids = rows[order], ids[order]
    common = np.zeros((len(left), len(right)), np.float32)
    for first in range(0, int(ids[-1]) + 1 if len(ids) else 0, 4096):
        part = slice(*np.searchsorted(ids, [first, first + 4096]))
        held = np.zeros((len(left) + len(right), 4096), np.float32)
        held[rows[part], ids[part] - first] = 1
        common += held[:len(left)] @ held[len(left):].T
    return np.stack(np.nonzero(common >= THRESHOLD * (sizes[0][:, None] + sizes[1] - common) - 1e-6))


def _roots(count: int, pairs: np.ndarray) -> np.ndarray:
    """The smallest index in the connected group of each of ``count`` items."""
    root = np.arange(count)
    while True:
        least = root.copy()
        np.minimum.at(least, pairs[0], root[pairs[1]])
        np.minimum.at(least, pairs[1], root[pairs[0]])
        least = least[least]
        if (least == root).all():
            return root
        root = least


def _compared(column: str, kind: type, compare: Callable):
    """Compare the two blocks of every tile in a group of rows, or a lone block with itself."""
    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("tile", "ascending"), ("side", "ascending"), ("text_key", "ascending")])
        tiles, sides, keys = table["tile"].to_numpy(), table["side"].to_numpy(), table["text_key"].to_pylist()
        values = [np.frombuffer(v, kind) for v in table[column].to_pylist()]
        edges = np.flatnonzero(np.concatenate([[True], tiles[1:] != tiles[:-1], [True]]))
        nodes, others, links = [], [], []
        for low, high in zip(edges[:-1], edges[1:]):
            middle = low + int((sides[low:high] == 0).sum())
            if high - low < 2 or middle == low:
                continue
            alone = middle == high
            left, right = values[low:middle], values[low:high] if alone else values[middle:high]
            a, b = compare(left, right)
            if alone:
                a, b = a[a < b], b[a < b]
            else:
                b = b + (middle - low)
            counts = np.bincount(np.concatenate([a, b]), minlength=high - low)
            for i in np.flatnonzero(counts):
                links.append(int(counts[i]))
                nodes.append(keys[low + i])
            others += [keys[low + i] for i in _roots(high - low, np.stack([a, b]))[counts > 0]]
        return pa.table({"a": pa.array(nodes, pa.binary()), "b": pa.array(others, pa.binary()),
                         "links": pa.array(links, pa.int64())})
    return run


def _tiles(members: DataFrame, group: str, value: DataFrame, compare: Callable, column: str, kind: type) -> DataFrame:
    """Compare all members (``text_key``) of each ``group``, block by block; ``value`` adds ``column`` by ``text_key``."""
    sizes = members.groupBy(group).agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    block = F.pmod(F.xxhash64("text_key"), F.col("blocks")).cast("int")
    placed = (members.join(sizes, group).withColumn("blocks", blocks).withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
              .select("text_key", F.xxhash64(group, F.least("block", "other"), F.greatest("block", "other")).alias("tile"),
                      (F.col("block") > F.col("other")).cast("int").alias("side")))
    tasks = max(1, placed.count() // (4 * BLOCK))
    return (placed.join(value, "text_key").groupBy(F.pmod("tile", F.lit(tasks)))
            .applyInArrow(_compared(column, kind, compare), "a binary, b binary, links long"))


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        values = [signature(s) if len(s) else None for s in shingle_sets(batch["text"].to_pylist())]
        bands = [None if v is None else mixed(
            (v.reshape(BANDS, ROWS).astype(np.uint64) * _multipliers()[:ROWS]).sum(axis=1)
            + _multipliers()[:BANDS]).view(np.int64) for v in values]
        yield pa.RecordBatch.from_arrays(
            [batch["text_key"], pa.array([None if v is None else v.tobytes() for v in values], pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], names=["text_key", "signature", "bands"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        yield pa.RecordBatch.from_arrays(
            [batch["text_key"], pa.array([s.tobytes() for s in shingle_sets(batch["text"].to_pylist())], pa.binary())],
            names=["text_key", "shingles"])


def _key(text: Column) -> Column:
    """The text's key; all texts without a word share the key of the empty text."""
    return text_key(F.when(text.rlike(r"[^\x20\x09-\x0D]"), text))


def text_classes(documents: DataFrame, text: str = "text") -> DataFrame:
    """``text_key``, ``class_key`` and ``n_links`` of every text that is linked to a different one.

    A class is a connected group of links; ``n_links`` counts the different
    texts that are linked to this one.
    """
    keyed = documents.select(_key(F.col(text)).alias("text_key"), text)
    named = keyed.withColumnRenamed(text, "text")
    signed = saved(named.mapInArrow(_signatures, "text_key binary, signature binary, bands array<long>")
                   .where("signature IS NOT NULL").dropDuplicates(["text_key"]), "signatures")
    bands = signed.select("text_key", F.explode("bands").alias("band"))
    likely = _tiles(bands, "band", signed.select("text_key", "signature"), lambda a, b: likely_pairs(np.array(a), np.array(b)),
                    "signature", np.uint32)
    clusters = saved(components(likely), "clusters").withColumnRenamed("node", "text_key")
    shingles = (named.join(small_side(clusters.select("text_key")), "text_key").dropDuplicates(["text_key"])
                .mapInArrow(_shingles, "text_key binary, shingles binary"))
    links = saved(_tiles(clusters, "component", shingles, exact_pairs, "shingles", np.uint64), "similar")
    return (components(links).withColumnsRenamed({"node": "text_key", "component": "class_key"})
            .join(links.groupBy(F.col("a").alias("text_key")).agg(F.sum("links").alias("n_links")), "text_key"))


def document_classes(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id``, ``class_id`` (the smallest id among its exact and near copies) and ``n_links``."""
    classes = text_classes(documents, text)
    placed = (documents.select(id, _key(F.col(text)).alias("text_key")).join(classes, "text_key", "left")
              .select(id, F.coalesce("class_key", "text_key").alias("class_key"),
                      F.coalesce("n_links", F.lit(0)).alias("n_links")))
    first = placed.groupBy("class_key").agg(F.min(id).alias("class_id"))
    return placed.join(first, "class_key").select(id, "class_id", "n_links")


def first_of_each_class(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``documents`` with one document of each class: the one with the smallest id, null ids last.

    Of rows that repeat an id inside a class one stays.
    """
    classes = text_classes(documents, text).select("text_key", "class_key")
    keyed = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"),
                             _key(documents[text]).alias("text_key"))
    order = F.struct(F.col(f"row.`{id}`").isNull(), F.col(f"row.`{id}`"), "text_key")
    placed = (keyed.join(classes, "text_key", "left")
              .withColumn("class_key", F.coalesce("class_key", "text_key")))
    return placed.groupBy("class_key").agg(F.min_by("row", order).alias("row")).select("row.*")
