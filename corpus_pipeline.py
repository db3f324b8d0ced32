"""The text corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame that is
written as Parquet and read back as the next stage's ``docs``.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm import decontamination, line_dedup, near_duplicates, packing, toxicity
from pricewise.llm.queries import toxicity_lexicon
from pricewise.llm.storage import saved
from pricewise.llm.tokens import vocabulary_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half."""
    lexicon = toxicity_lexicon(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    row = F.struct(*[docs[c] for c in docs.columns])
    return (toxicity.scored(docs.select(row.alias("row"), docs["text"]), lexicon, ["row"])
            .where("score < 0.5").select("row.*"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, without lines that occur before; ``n_chars`` follows the new text."""
    cut = line_dedup.without_repeated_lines(docs)
    length = F.when(F.col("lines_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumn("n_chars", length).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each class of exact and near copies."""
    return near_duplicates.first_of_each_class(docs)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that are not contaminated with benchmark items."""
    return decontamination.clean(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The pieces of all documents and their places in training sequences."""
    return packing.packed(docs, vocabulary_path("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES[:-1]:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
