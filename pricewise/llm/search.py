"""Ranked lexical search of many queries over all documents, by MaxScore with bounds on pairs of terms.

``word_counts`` is the index: one row per document with its terms and how often it holds them.  ``ranked`` looks up the
terms of the queries in it and deals the matching entries into blocks of documents.  Each block is searched by itself:

* a term's largest impact in the block bounds what the term can add to a score;
* the documents that hold both terms of a pair are listed with their joint largest impact, which bounds what the pair can
  add.  It is often far below the sum of the two single bounds, as rare terms seldom meet;
* a query's terms are added pair by pair, strongest first.  Once all remaining pairs together can't lift a new document
  to the scores found so far, only documents already seen are looked up, and those that fall behind are dropped.

Nothing is cut that could still reach the result, so it equals that of scoring every document.  The best of all blocks
are merged at the end.

Scores are whole numbers.  With ``N`` documents that hold a term, ``L`` terms in all of them and ``n`` in one of them, a
term found ``tf`` times in a document and in ``df`` documents adds ``w * (10^9 tf div (1000 tf + 12 m))`` for each time the
query holds it, where ``w = floor(1000 ln((2N + 2) / (2df + 1)))`` and ``m = 75 + (25 n N) div L``.

Defined cases: null and empty texts have no terms, so they find nothing and aren't found.  Every row of the queries is a
query of its own and every row of the documents a document, also if ids repeat or are null.  Equal scores go by id, null
last.  Queries with fewer matches give fewer rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.storage import saved, small_side
from pricewise.llm.words import small_batches

# Small letters for capital ones; all other ASCII characters but digits separate terms.
FOLDED = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c >= 128 else 32 for c in range(256))
BLOCK_DOCUMENTS, GROUP_QUERIES = 4096, 1000


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8: runs of digits, letters and characters beyond ASCII."""
    return (text or b"").translate(FOLDED).split()


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        found = [Counter(terms(t)) for t in batch["text"].cast(pa.binary()).to_pylist()]
        ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
        words = pa.array([w for c in found for w in c], pa.binary()).cast(pa.string())
        times = pa.array([n for c in found for n in c.values()], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [batch["id"], pa.array([c.total() for c in found], pa.int64()), pa.ListArray.from_arrays(ends, words),
             pa.ListArray.from_arrays(ends, times)], names=["id", "size", "terms", "times"])


def word_counts(table: DataFrame, id: str, text: str = "text") -> DataFrame:
    """The saved index of a table: ``row`` (a number of its own), ``id``, ``size``, ``terms`` and ``times``."""
    given = table.select(table[id].alias("id"), table[text].alias("text"))
    kind = given.schema["id"].dataType.simpleString()
    counted = given.mapInArrow(_counted, f"id {kind}, size long, terms array<string>, times array<long>")
    return saved(counted.where("size > 0").select(F.monotonically_increasing_id().alias("row"), "*"), "search")


class Block:
    """The entries of some documents, by term, with the impact of each."""

    def __init__(self, entries: pa.Table):
        term, row, impact = (entries[c].to_numpy() for c in ("term", "row", "impact"))
        _, first, place = np.unique(row, return_index=True, return_inverse=True)
        self.ids = entries["id"].take(pa.array(first)).combine_chunks()
        self.order = pc.rank(self.ids, null_placement="at_end", tiebreaker="first").to_numpy()
        order = np.lexsort((place, term))
        numbers, starts = np.unique(term[order], return_index=True)
        self.places = dict(zip(numbers.tolist(), np.split(place[order], starts[1:])))
        self.impacts = dict(zip(numbers.tolist(), np.split(impact[order], starts[1:])))
        self.largest = {t: int(i.max()) for t, i in self.impacts.items()}
        self.pairs: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}

    def pair(self, one: int, other: int) -> tuple[np.ndarray, np.ndarray]:
        """The impacts of two terms in the documents that hold both."""
        if (one, other) not in self.pairs:
            _, left, right = np.intersect1d(self.places[one], self.places[other], assume_unique=True, return_indices=True)
            self.pairs[one, other] = self.impacts[one][left], self.impacts[other][right]
        return self.pairs[one, other]

    def bound(self, group: list[tuple[int, int]]) -> int:
        """The most that one or two weighted terms add to any document."""
        alone = max(self.largest[t] * times for t, times in group)
        if len(group) == 1:
            return alone
        left, right = self.pair(group[0][0], group[1][0])
        return max(alone, int((left * group[0][1] + right * group[1][1]).max(initial=0)))

    def search(self, query: dict[int, int], most: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``most`` best documents."""
        held = sorted((t for t in query if t in self.places), key=lambda t: (-self.largest[t] * query[t], t))
        groups = [[(t, query[t]) for t in held[i:i + 2]] for i in range(0, len(held), 2)]
        left = np.cumsum([0, *[self.bound(g) for g in reversed(groups)]])[::-1].tolist()
        scores, seen, reached = np.zeros(len(self.order), np.int64), None, 0
        for i, group in enumerate(groups):
            if seen is None and left[i] < reached:
                seen = np.flatnonzero(scores)
            if seen is not None:
                seen = seen[scores[seen] + left[i] >= reached]
            for t, times in group:
                places, impacts = self.places[t], self.impacts[t]
                if seen is None:
                    scores[places] += impacts * times
                else:
                    at = np.searchsorted(places, seen)
                    at[at == len(places)] = 0
                    hit = places[at] == seen
                    scores[seen[hit]] += impacts[at[hit]] * times
            known = scores if seen is None else scores[seen]
            if len(known) >= most:
                reached = int(np.partition(known, -most)[-most])
        found = np.flatnonzero(scores) if seen is None else seen
        found = found[scores[found] >= max(reached, 1)]
        found = found[np.lexsort((self.order[found], -scores[found]))][:most]
        return found, scores[found]


def _searched(most: int):
    def run(key: tuple, entries: pa.Table, queries: pa.Table) -> pa.Table:
        found = [(np.zeros(0, np.int64),) * 3]
        block = Block(entries)
        for query, held in zip(queries["query"].to_pylist(), queries["terms"].to_pylist()):
            places, scores = block.search(dict(held), most)
            found.append((np.full(len(places), query), places, scores))
        numbers, places, scores = (np.concatenate(c) for c in zip(*found))
        return pa.table([pa.array(numbers), block.ids.take(pa.array(places)), pa.array(scores)], names=["query", "id", "score"])
    return run


def ranked(index: DataFrame, queries: DataFrame, most: int = 20) -> DataFrame:
    """The ``most`` best documents of ``index`` per query: ``query_id, rank, id, score``.

    ``queries`` is a ``word_counts`` table too.
    """
    total = index.agg(F.count("*").alias("documents"), F.sum("size").alias("terms")).first()
    documents, all_terms = total["documents"], total["terms"] or 1
    wanted = small_side(saved(queries.select(F.explode("terms").alias("word")).distinct()
                              .select("word", F.monotonically_increasing_id().alias("term")), "search-terms"))
    length = 75 + F.expr(f"(25 * size * {documents}L) div {all_terms}L")
    entries = saved(index.select("row", "id", length.alias("length"), F.explode(F.arrays_zip("terms", "times")).alias("e"))
                    .select("row", "id", "length", F.col("e.terms").alias("word"), F.col("e.times").alias("tf"))
                    .join(wanted, "word").drop("word"), "search-entries")
    weight = F.floor(1000 * F.log((2.0 * documents + 2) / (2.0 * F.col("df") + 1)))
    weights = small_side(saved(entries.groupBy("term").agg(F.count("*").alias("df"))
                               .select("term", weight.alias("weight")), "search-weights"))
    blocks = max(1, -(-documents // BLOCK_DOCUMENTS))
    groups = max(1, -(-queries.count() // GROUP_QUERIES))
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    left = (entries.join(weights, "term")
            .select(F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias("block"), every(groups).alias("group"), "term",
                    "row", "id", F.expr("weight * ((1000000000 * tf) div (1000 * tf + 12 * length))").alias("impact"))
            .where("impact > 0"))
    right = (queries.select(F.col("row").alias("query"), F.explode(F.arrays_zip("terms", "times")).alias("e"))
             .select("query", F.col("e.terms").alias("word"), F.col("e.times").alias("times")).join(wanted, "word")
             .groupBy("query").agg(F.map_from_entries(F.collect_list(F.struct("term", "times"))).alias("terms"))
             .select(every(blocks).alias("block"), F.pmod(F.xxhash64("query"), F.lit(groups)).cast("int").alias("group"), "*"))
    found = (left.groupBy("block", "group").cogroup(right.groupBy("block", "group"))
             .applyInArrow(_searched(most), f"query long, id {index.schema['id'].dataType.simpleString()}, score long"))
    best = Window.partitionBy("query").orderBy(F.desc("score"), F.col("id").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .join(queries.select(F.col("row").alias("query"), F.col("id").alias("query_id")), "query")
            .select("query_id", "rank", "id", "score"))
