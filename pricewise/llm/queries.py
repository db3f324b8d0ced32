"""Ready-made jobs over a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm import (decontamination, fertility, line_dedup, main_text, mixing, near_duplicates, packing,
                           personal_data, repeated_passages, search, secrets, toxicity, whitening)
from pricewise.llm.storage import text_key
from pricewise.llm.tokens import vocabulary_path


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def passage_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many words lie in passages of 35 or more words that occur elsewhere too."""
    documents = _table(spark, tables_dir, "documents")
    cut = repeated_passages.cut_texts(documents).select(
        "text_key", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))
    return (documents.select("doc_id", text_key(F.col("text")).alias("text_key"))
            .join(cut, "text_key").drop("text_key"))


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the simple quality counts, the tokeniser figures and whether it is kept."""
    judged = fertility.judged(_table(spark, tables_dir, "documents"), vocabulary_path("byte_bpe_50k.tiktoken"),
                              ["doc_id", "lang"])
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept", *fertility.FIGURES)


def sequence_packing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences of 1,024 ids."""
    return packing.packed(_table(spark, tables_dir, "documents"), vocabulary_path("byte_bpe_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document the class of its exact and near copies and how many different texts it is linked to."""
    return near_duplicates.document_classes(_table(spark, tables_dir, "documents"))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document how many of its words lie in passages of benchmark items, and which items."""
    judged = decontamination.judged(_table(spark, tables_dir, "documents"), _table(spark, tables_dir, "benchmark"),
                                    ["doc_id"])
    return judged.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated")


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def secret_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its credentials, and how many of them look live because only one source has them."""
    found = secrets.owned_secrets(_table(spark, tables_dir, "documents"), ["doc_id"])
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in ("assign", "access", "hex")],
                        F.sha2(_listed(F.filter("spans", lambda s: s["kind"] != "bare")), 256).alias("base_sha256"),
                        _listed(F.col("spans")).alias("spans"),
                        F.size(F.filter("spans", lambda s: s["live"])).cast("long").alias("n_live"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    found = main_text.extracted(_table(spark, tables_dir, "pages"), ["page_id", "url"])
    return found.withColumn("n_chars", F.length("text").cast("long"))


def _held_out(id: Column) -> Column:
    """One document in five is kept from fitting, to measure on."""
    return F.coalesce(F.crc32(id.cast("string")) % 5 == 0, F.lit(False))


def toxicity_lexicon(documents: DataFrame, labels: DataFrame) -> toxicity.Lexicon:
    """A lexicon fitted to the labelled documents that are not held out."""
    known = labels.where(~_held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).select("doc_id", "toxic")
    return toxicity.fit(documents, known, "doc_id")


def toxic_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its toxicity score and label."""
    documents = _table(spark, tables_dir, "documents")
    lexicon = toxicity_lexicon(documents, _table(spark, tables_dir, "labels"))
    return toxicity.scored(documents, lexicon, ["doc_id"]).select(
        "doc_id", _held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))


def line_dedup_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that the corpus repeats, exactly or within the edits that a line's length allows."""
    cut = line_dedup.without_repeated_lines(_table(spark, tables_dir, "documents"))
    return cut.select("doc_id", "lines_removed", "text")


def personal_data_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document its email and network addresses, card and phone numbers, and other personal data."""
    found = personal_data.personal_spans(_table(spark, tables_dir, "documents"), ["doc_id"])
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long")
    return found.select("doc_id", *[count(k).alias(f"n_{k}") for k in personal_data.KINDS],
                        F.sha2(_listed(F.col("base")), 256).alias("base_sha256"), _listed(F.col("spans")).alias("spans"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The four strongest whitened components of every embedding."""
    return whitening.whitened(_table(spark, tables_dir, "embeddings"), ["vec_id"])


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    found = search.ranked(search.word_counts(_table(spark, tables_dir, "documents"), "doc_id"),
                          search.word_counts(_table(spark, tables_dir, "benchmark"), "item_id"))
    return found.select(F.col("query_id").alias("item_id"), "rank", F.col("id").alias("doc_id"), "score")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix takes that gives the sources their target shares."""
    return mixing.mixed(_table(spark, tables_dir, "documents")).drop("source")
