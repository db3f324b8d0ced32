"""Text keys and intermediate tables in the cluster's shared folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.session import shared_dir


def text_key(text: Column) -> Column:
    """A 128-bit key of a text; null counts as the empty text."""
    return F.coalesce(F.unhex(F.md5(F.coalesce(text, F.lit("")))), F.lit(b""))


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new shared folder and read it back.

    Later steps then start from files that outlive any executor, and work
    that several steps share is done once.
    """
    path = os.path.join(shared_dir(df.sparkSession), "pricewise", "llm", f"{name}-{uuid.uuid4().hex}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(table: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """Ask for a broadcast of a saved table of keys if it has few rows; a larger one is joined by shuffling."""
    return F.broadcast(table) if table.count() <= most_rows else table
