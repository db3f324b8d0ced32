"""Removal of passages that a corpus repeats word for word.

A window of ``length`` consecutive words repeats if the same words also start
anywhere else, in the same text or another.  Every word inside a repeated
window is removed.

Method: prefix-partitioned suffix trees, cut at ``length`` words.  A tree over
every word position would hold the corpus many times over, so the suffixes are
thinned first: each window names one of its ``PREFIX``-word prefixes, by hash, as
its anchor, and equal windows name equal anchors.  Windows with an anchor that
occurs once cannot repeat and are dropped.  The rest are split by prefix:
an anchor with up to ``group_limit`` occurrences forms a subtree that one task
builds by sorting, many small ones to a task; a more frequent prefix is
lengthened to the whole window, and those are counted by Spark with partial
sums, so no group is ever gathered whole.  Nodes ``length`` words deep with two
or more leaves are the repeats.

Texts that occur several times are handled once and counted as often as they
occur.  Null and empty texts have no words.  Texts shorter than ``length``
words are left alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.storage import saved, text_key
from pricewise.llm.words import Words, mixed, small_batches

PREFIX = 5
GROUP_LIMIT = 200_000


def _running_minimum(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each ``size`` consecutive values, by doubling."""
    reach = 1
    while reach * 2 <= size:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (size - reach)], values[size - reach:]) if reach < size else values


def _anchored_windows(words: Words, length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Window starts, window hashes, their anchors, and where a run of windows with one anchor begins.

    The anchor is the leftmost prefix with the smallest upper half of its hash,
    so it sits at the same place in equal windows.
    """
    starts, hashes = words.windows(length)
    if not len(starts):
        return starts, hashes, hashes, starts
    prefix_starts, prefixes = words.windows(PREFIX)
    at = np.full(len(words.hashes) - PREFIX + 1, np.iinfo(np.uint64).max)
    at[prefix_starts] = prefixes
    ranked = at & np.uint64(0xFFFFFFFF00000000) | np.arange(len(at), dtype=np.uint64)
    chosen = (_running_minimum(ranked, length - PREFIX + 1)[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    return starts, hashes, at[chosen], np.flatnonzero(np.append(True, chosen[1:] != chosen[:-1]))


def _owned(texts: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """One number for a text's number and one of its anchors."""
    return mixed(texts.astype(np.uint64) + np.uint64(1)) + anchors.view(np.uint64)


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _anchors(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = Words(batch["text"].to_pylist())
            starts, _, anchors, first = _anchored_windows(words, length)
            if len(starts):
                yield pa.RecordBatch.from_arrays(
                    [batch["text_key"].take(pa.array(words.texts[starts][first])), _signed(anchors[first])],
                    names=["text_key", "anchor"])
    return run


def _suffixes(length: int):
    """Windows of the texts whose anchors are in ``anchors``, one row per run of equal anchors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            words = Words(batch["text"].to_pylist())
            starts, hashes, anchors, first = _anchored_windows(words, length)
            if not len(starts):
                continue
            last = np.append(first[1:], len(starts))
            rows = words.texts[starts][first]
            owners = np.repeat(np.arange(len(batch)), batch["anchors"].value_lengths().to_numpy())
            kept = np.isin(_owned(rows, anchors[first]), _owned(owners, batch["anchors"].flatten().to_numpy()))
            first, last, rows = first[kept], last[kept], rows[kept]
            sizes = last - first
            inside = np.repeat(first - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            yield pa.RecordBatch.from_arrays(
                [batch["text_key"].take(pa.array(rows)), _signed(anchors[first]),
                 pa.array((starts[first] - words.bounds[rows]).astype(np.int32)),
                 batch["copies"].take(pa.array(rows)),
                 pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(sizes)).astype(np.int32)),
                                          _signed(hashes[inside]))],
                names=["text_key", "anchor", "start", "copies", "windows"])
    return run


def _subtree(group: pa.Table) -> pa.Table:
    """Build the subtrees of a group: leaves are windows, repeated ones share a node."""
    windows = group["windows"].combine_chunks()
    sizes = windows.value_lengths().to_numpy().astype(np.int64)
    leaves = windows.flatten().to_numpy()
    copies = np.repeat(group["copies"].to_numpy(), sizes)
    order = np.argsort(leaves, kind="stable")
    node = np.cumsum(np.append(False, leaves[order][1:] != leaves[order][:-1]))
    repeated = np.empty(len(leaves), bool)
    repeated[order] = np.bincount(node, weights=copies[order])[node] > 1
    first = np.cumsum(sizes) - sizes
    starts = np.repeat(group["start"].to_numpy() - first, sizes) + np.arange(len(leaves))
    rows = np.repeat(np.arange(len(sizes)), sizes)[repeated]
    return pa.table({"text_key": group["text_key"].take(pa.array(rows)),
                     "start": pa.array(starts[repeated].astype(np.int32))})


def _packed_subtree(group: pa.Table) -> pa.Table:
    """As ``_subtree``, with the starts of each text in one row."""
    found = _subtree(group).group_by("text_key").aggregate([("start", "list")])
    return found.select(["text_key", "start_list"]).rename_columns(["text_key", "starts"])


def _cut(length: int):
    """Take the words under the repeated windows out of each text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            n_words, n_removed, kept_texts = [], [], []
            for text, copies, lists in zip(batch["text"].to_pylist(), batch["copies"].to_pylist(), batch["starts"]):
                words = text.encode("utf-8", "replace").split()
                covered = np.zeros(len(words) + 1, np.int64)
                if copies > 1 and len(words) >= length:
                    covered[:] = 1
                elif lists.is_valid:
                    starts = lists.values.to_numpy()
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, starts + length, -1)
                    covered = np.cumsum(covered)
                gone = covered[:len(words)] > 0
                n_words.append(len(words))
                n_removed.append(int(gone.sum()))
                kept_texts.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g).decode()
                                  if n_removed[-1] else b" ".join(words).decode())
            yield pa.RecordBatch.from_arrays(
                [batch["text_key"], pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept_texts, pa.string())], names=["text_key", "n_words", "n_removed", "kept_text"])
    return run


def _repeated_starts(distinct: DataFrame, anchors: DataFrame, length: int, group_limit: int) -> DataFrame:
    """Per text the word positions where repeated windows start."""
    def suffixes(which: str) -> DataFrame:
        wanted = anchors.where(F.size(which) > 0).select("text_key", F.col(which).alias("anchors"))
        return (distinct.join(wanted, "text_key").mapInArrow(
            _suffixes(length), "text_key binary, anchor long, start int, copies long, windows array<long>"))

    total, frequent = anchors.agg(F.sum(F.size("anchors")), F.sum(F.size("frequent"))).first()
    subtrees = max(1, (total or 0) * 4 // group_limit)
    found = (suffixes("anchors").groupBy(F.pmod("anchor", F.lit(subtrees)).alias("subtree"))
             .applyInArrow(_packed_subtree, "text_key binary, starts array<int>"))
    if frequent:
        leaves = (suffixes("frequent").select("text_key", "start", "copies", F.posexplode("windows").alias("i", "window"))
                  .select("text_key", (F.col("start") + F.col("i")).alias("start"), "copies", "window"))
        nodes = leaves.groupBy("window").agg(F.sum("copies").alias("leaves")).where("leaves > 1")
        found = found.union(leaves.join(nodes, "window").groupBy("text_key").agg(F.collect_list("start")))
    return found.groupBy("text_key").agg(F.flatten(F.collect_list("starts")).alias("starts"))


def cut_texts(texts: DataFrame, text: str = "text", length: int = 35, group_limit: int = GROUP_LIMIT) -> DataFrame:
    """The distinct texts of a corpus without their repeated passages.

    Returns ``text_key`` (see ``storage.text_key``), ``n_words``, ``n_removed``
    and ``kept_text``, the remaining words joined by single spaces.  ``length``
    must be at least ``PREFIX``.
    """
    keyed = texts.select(text_key(F.col(text)).alias("text_key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    anchors = keyed.mapInArrow(_anchors(length), "text_key binary, anchor long")
    shared = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")
    often = F.col("occurrences") > group_limit
    wanted = saved(anchors.join(shared, "anchor").groupBy("text_key").agg(
        F.collect_set(F.when(~often, F.col("anchor"))).alias("anchors"),
        F.collect_set(F.when(often, F.col("anchor"))).alias("frequent")), "anchors")
    distinct = keyed.groupBy("text_key").agg(F.first("text").alias("text"), F.count(F.lit(1)).alias("copies"))
    found = _repeated_starts(distinct, wanted, length, group_limit)
    return (distinct.join(found, "text_key", "left").select("text_key", "text", "copies", "starts")
            .mapInArrow(_cut(length), "text_key binary, n_words long, n_removed long, kept_text string"))


def remove_repeated_passages(documents: DataFrame, text: str = "text", length: int = 35) -> DataFrame:
    """``documents`` with column ``text`` replaced by what is left of it; null stays null."""
    cut = cut_texts(documents, text, length).select(F.col("text_key").alias("_key"), F.col("kept_text").alias("_kept"))
    joined = documents.join(cut, text_key(documents[text]) == cut["_key"], "left")
    return joined.select(*[F.when(documents[c].isNotNull(), cut["_kept"]).alias(c) if c == text else documents[c]
                           for c in documents.columns])
