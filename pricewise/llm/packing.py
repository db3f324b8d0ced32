"""Packing of tokenised documents into training sequences of fixed length.

A document's ids are cut into full sequences and one remainder.  Remainders are
packed by cutting stock with column generation (``cutting_stock``) over the
histogram of their lengths, in steps of ``GRAIN`` ids, so at most ``GRAIN - 1``
ids of room are lost per remainder.  The plan depends on the histogram alone.
Remainders of one length are ranked over all partitions and the plan says which
ranks go to which sequence, so documents are assigned by a join.

Defined cases: a null or empty text has only the end id; repeated documents are
packed as often as they occur.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.cutting_stock import cutting_plan
from pricewise.llm.storage import saved
from pricewise.llm.tokens import tokenizer
from pricewise.llm.words import small_batches

GRAIN = 4
END_ID = 0


def piece_sums(ids: np.ndarray, size: int) -> list[int]:
    """CRC-32 of each piece of ``size`` ids and of the remainder."""
    return [zlib.crc32(ids[i:i + size].tobytes()) for i in range(0, len(ids), size)]


def _tokenised(vocabulary: str, size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(vocabulary)
        for batch in small_batches(batches, -1):
            counts, sums = [], []
            for text in batch.column(batch.num_columns - 1):
                ids = np.append(encoder.ids(text.as_py() or ""), np.uint32(END_ID)).astype("<u4")
                counts.append(len(ids))
                sums.append(piece_sums(ids, size))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(counts, pa.int64()), pa.array(sums, pa.list_(pa.int64()))],
                names=[*batch.schema.names[:-1], "doc_tokens", "sums"])
    return run


def _ranked(items: DataFrame, kind: str, order: str, amount: str) -> DataFrame:
    """Add ``first``: the sum of ``amount`` over all earlier items of the same ``kind``.

    Sums run inside each input partition and then over the partitions' totals,
    so no task holds all items of a frequent kind.
    """
    within = Window.partitionBy(kind, "part").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    across = Window.partitionBy(kind).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    totals = (items.groupBy(kind, "part").agg(F.sum(amount).alias("total"))
              .select(kind, "part", F.coalesce(F.sum("total").over(across), F.lit(0)).alias("before")))
    return (items.withColumn("inside", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(totals, [kind, "part"]).withColumn("first", F.col("inside") + F.col("before"))
            .drop("inside", "before"))


def packed(documents: DataFrame, vocabulary: str, keep: str = "doc_id", text: str = "text",
           size: int = 1024) -> DataFrame:
    """One row per piece of a document with its place in a sequence.

    Columns: ``keep``, ``start`` and ``length`` of the piece in its document,
    ``ids_crc32``, ``doc_tokens`` (ids of the document with the end id),
    ``sequence_id`` and ``offset`` in the sequence.  ``size`` must be a multiple
    of ``GRAIN``.
    """
    named = documents.select(F.col(keep).alias("kept"), F.col(text).alias("text"))
    kind = named.schema["kept"].dataType.simpleString()
    tokens = saved(named.mapInArrow(_tokenised(vocabulary, size), f"kept {kind}, doc_tokens long, sums array<long>")
                   .withColumn("row", F.monotonically_increasing_id()), "packing")
    tokens = (tokens.withColumn("part", F.shiftright("row", 33))
              .withColumn("full", F.floor(F.col("doc_tokens") / size))
              .withColumn("grains", F.ceil(F.col("doc_tokens") % size / GRAIN).cast("int")))
    histogram = {r["grains"]: r["count"] for r in tokens.where("grains > 0").groupBy("grains").count().collect()}
    plan, sequences = [], 0
    ranks = dict.fromkeys(histogram, 0)
    for pattern, times in cutting_plan(histogram, size // GRAIN):
        for grains, items in pattern.items():
            plan.append((grains, ranks[grains], ranks[grains] + items * times, items, sequences))
            ranks[grains] += items * times
        sequences += times
    steps = documents.sparkSession.createDataFrame(
        plan, "grains int, from_rank long, to_rank long, items long, from_sequence long")

    # At most (size / GRAIN) lengths times the patterns that hold them, whatever the corpus: safe to broadcast.
    rest = (_ranked(tokens.where("grains > 0").select("row", "part", "grains", F.lit(1).alias("one")),
                    "grains", "row", "one").alias("r")
            .join(F.broadcast(steps).alias("s"), (F.col("r.grains") == F.col("s.grains"))
                  & (F.col("first") >= F.col("from_rank")) & (F.col("first") < F.col("to_rank")))
            .select("row",
                    (F.col("from_sequence") + F.floor((F.col("first") - F.col("from_rank")) / F.col("items")))
                    .alias("rest_sequence")))
    whole = (_ranked(tokens.where("full > 0").select("row", "part", "full", F.lit(0).alias("all")),
                     "all", "row", "full").select("row", (F.col("first") + sequences).alias("first_sequence")))
    pieces = (tokens.join(whole, "row", "left").join(rest, "row", "left")
              .select("kept", "doc_tokens", "full", "first_sequence", "rest_sequence", "row",
                      F.posexplode("sums").alias("piece", "ids_crc32"))
              .withColumn("start", F.col("piece").cast("long") * size)
              .withColumn("length", F.least(F.lit(size), F.col("doc_tokens") - F.col("start")))
              .withColumn("sequence_id", F.when(F.col("piece") < F.col("full"), F.col("first_sequence") + F.col("piece"))
                          .otherwise(F.col("rest_sequence"))))
    before = Window.partitionBy("sequence_id").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    return pieces.select(F.col("kept").alias(keep), "start", "length", "ids_crc32", "doc_tokens", "sequence_id",
                         F.coalesce(F.sum("length").over(before), F.lit(0)).alias("offset"))
