"""Quality rules: simple counts per text, and how well a public tokeniser fits it.

The simple rules count characters, symbols, repeated lines and repeated
five-word windows.  The tokeniser rule measures three figures per text:
characters per token, the share of tokens that are only parts of a character,
and the entropy of the tokens.  Junk such as word lists, capitals, markup and
text in a wrong encoding tokenises differently from prose of the same language
and length.  So each figure has a band per language and length, its median
plus and minus ``width`` robust standard deviations over the different texts
there, and a text outside one of its bands is rejected.  No band is narrower than
``LEAST_REACH``, so texts that agree exactly still show up an outlier.

Where fewer than ``least_texts`` texts share a language and length, the band is
that of the neighbouring lengths too, else of the language, else of scripts with
as many bytes a character, and at last of the whole corpus.

Defined cases: a null or empty text has no words and fails the simple rules;
texts without a language share bands; copies of a text count once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.storage import saved
from pricewise.llm.tokens import tokenizer
from pricewise.llm.words import Words, mixed, small_batches

WINDOW = 5
SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
FIGURES = ("chars_per_token", "partial_share", "entropy")
CORPUS = 4
LEAST_REACH = {"chars_per_token": 0.1, "partial_share": 0.02, "entropy": 0.1}
MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "n_tokens long, chars_per_token double, partial_share double, entropy double")


def repeat_words(words: Words) -> np.ndarray:
    """Per text the number of words in windows that the text holds more than once."""
    starts, hashes = words.windows(WINDOW)
    keys = hashes + mixed(words.texts[starts].astype(np.uint64))
    _, which, counts = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = starts[counts[which] > 1]
    covered = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(covered, repeated, 1)
    np.add.at(covered, repeated + WINDOW, -1)
    return np.bincount(words.texts[np.cumsum(covered)[:-1] > 0], minlength=len(words.tokens))


def duplicate_lines(text: str) -> int:
    """Lines with a word that equal an earlier line of the text."""
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return len(lines) - len(set(lines))


def token_figures(ids: np.ndarray, text: str, partial: np.ndarray) -> tuple[int, float, float, float]:
    """Tokens, characters per token, share of part-character tokens, and entropy in bits."""
    if not len(ids):
        return 0, 0.0, 0.0, 0.0
    ordered = np.sort(ids)
    counts = np.diff(np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1], [True]])))
    entropy = np.log2(len(ids)) - float(counts @ np.log2(counts)) / len(ids)
    return len(ids), len(text) / len(ids), float(partial[ids].mean()), entropy


def _measures(vocabulary: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(vocabulary)
        partial = encoder.partial_characters()
        for batch in small_batches(batches, -1):
            texts = [text or "" for text in batch.column(batch.num_columns - 1).to_pylist()]
            words = Words(texts)
            simple = [np.diff(words.bounds),
                      [len(t) - sum(map(t.count, SPACES)) for t in texts],
                      [sum(map(t.count, SYMBOLS)) for t in texts],
                      [duplicate_lines(t) for t in texts],
                      repeat_words(words)]
            figures = zip(*[token_figures(encoder.ids(t), t, partial) for t in texts])
            kept = batch.columns[:-1]
            yield pa.RecordBatch.from_arrays(
                [*kept, *[pa.array(c, pa.int64()) for c in simple],
                 *[pa.array(c, pa.float64() if i else pa.int64()) for i, c in enumerate(figures)]],
                names=[str(i) for i in range(len(kept) + 9)])
    return run


def measured(documents: DataFrame, vocabulary: str, keep: list[str], text: str = "text") -> DataFrame:
    """The columns ``keep`` of every document and its measures.  ``vocabulary`` must be readable on every worker."""
    given = documents.select(*keep, text)
    schema = ", ".join(f"`{c}` {given.schema[c].dataType.simpleString()}" for c in keep)
    return given.mapInArrow(_measures(vocabulary), f"{schema}, {MEASURES}")


def _pools(neighbours: tuple[int, ...]) -> Column:
    """The groups of texts that a text belongs to, from its own language and length up to the corpus."""
    pool = lambda level, group, size: F.struct(F.lit(level).alias("_level"), group.cast("string").alias("_group"),
                                               size.cast("int").alias("_size"))
    language, length, every = F.col("_language"), F.col("_length"), F.lit(-1)
    return F.array(pool(0, language, length), *[pool(1, language, length + n) for n in neighbours],
                   pool(2, language, every), pool(3, F.col("_script"), every), pool(CORPUS, F.lit(""), every))


def judged(documents: DataFrame, vocabulary: str, keep: list[str], language: str = "lang", text: str = "text",
           width: float = 6.0, least_texts: int = 100) -> DataFrame:
    """``measured`` with ``base_failed`` (the simple rules) and ``kept`` (all rules).

    ``keep`` names the columns to return with the measures, ``language`` among them.
    """
    length = F.floor(F.log2(F.greatest("n_tokens", F.lit(1)))).cast("int")
    script = F.coalesce(F.round(F.try_divide(F.octet_length(documents[text]), F.length(documents[text]))), F.lit(1)).cast("int")
    rows = saved(measured(documents.withColumns({"_text": F.xxhash64(documents[text]), "_script": script}), vocabulary,
                          [*keep, "_text", "_script"], text)
                 .withColumn("_language", F.coalesce(F.col(language), F.lit(""))).withColumn("_length", length),
                 "fertility")
    place, pool = ["_language", "_length", "_script"], ["_level", "_group", "_size"]
    different = rows.select("_text", *place, *FIGURES).dropDuplicates(["_text", "_language"])
    members = different.select(F.inline(_pools(neighbours=(-1, 0, 1))), *FIGURES)
    medians = members.groupBy(*pool).agg(
        F.count(F.lit(1)).alias("_texts"), *[F.percentile_approx(f, 0.5, 2000).alias(f"_mid_{f}") for f in FIGURES])
    spreads = members.join(F.broadcast(medians), pool).groupBy(*pool).agg(
        *[F.percentile_approx(F.abs(F.col(f) - F.col(f"_mid_{f}")), 0.5, 2000).alias(f"_spread_{f}") for f in FIGURES])
    figures = [f"_{kind}_{f}" for kind in ("mid", "spread") for f in FIGURES]
    bands = (rows.select(*place).distinct().select(*place, F.inline(_pools(neighbours=(0,))))
             .join(medians.join(spreads, pool), pool)
             .where((F.col("_texts") >= least_texts) | (F.col("_level") == CORPUS))
             .groupBy(*place).agg(F.min(F.struct("_level", *figures)).alias("_band")).select(*place, "_band.*"))
    outside = F.lit(False)
    for f in FIGURES:
        # 1.4826 median deviations are one standard deviation of a normal distribution
        reach = F.greatest(F.col(f"_spread_{f}") * 1.4826 * width, F.lit(LEAST_REACH[f]))
        outside = outside | (F.abs(F.col(f) - F.col(f"_mid_{f}")) > reach)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (rows.join(F.broadcast(bands), place)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & ~outside)
            .select(*keep, *[c.split()[0] for c in MEASURES.split(", ")], "base_failed", "kept"))
