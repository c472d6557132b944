"""Bounded samples of labelled documents, for training classifiers."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HELD_OUT_PARTS = 5


def is_held_out(doc_id: Column | str) -> Column:
    """Whether a document is kept out of training: one id in five, by the CRC-32 of its text form."""
    key = F.coalesce(F.col(doc_id) if isinstance(doc_id, str) else doc_id, F.lit("")).cast("string")
    return F.crc32(key) % HELD_OUT_PARTS == 0


def training_sample(
    documents: DataFrame, labels: DataFrame, label: str, max_rows: int, max_chars: int = 20_000
) -> pd.DataFrame:
    """Up to ``max_rows`` labelled texts that are not held out, as a pandas frame of ``text`` and ``label``.

    Rows are taken in the order of a hash of their id, so a run repeats.  Texts
    over ``max_chars`` are left out of training, which bounds what the driver
    gets.  Null labels and null texts are left out; an id labelled twice counts
    once.
    """
    usable = labels.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~is_held_out("doc_id"))
    chosen = (
        usable.groupBy("doc_id").agg(F.max(label).alias("label")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    )
    texts = documents.where(F.length("text") <= max_chars).select("doc_id", "text")
    return texts.join(F.broadcast(chosen), "doc_id").orderBy("doc_id", "text").select("text", "label").toPandas()
