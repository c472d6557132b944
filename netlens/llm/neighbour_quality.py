"""Document quality by similarity-weighted votes of labelled neighbours.

A text's terms are trigrams of character classes (letters by case, digits,
white space, each punctuation mark) and marks for words that repeat the word
just before or two before.  A truncated singular value decomposition of the
labelled texts' weighted term counts gives latent vectors.  Every document is
projected, its cosine with every labelled vector is computed in blocks, and the
nearest labelled texts vote with their similarity as weight.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.text_arrays import as_texts, join_texts, text_chunks

KINDS = 40
REPEAT_LAGS = (1, 2)
TERMS = KINDS**3 + len(REPEAT_LAGS)
MIN_TEXTS = 5
MAX_TERMS = 4096
BLOCK_ROWS = 512
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class NeighbourModel(NamedTuple):
    """``column[term]`` in the term matrix or -1, ``weight`` and ``projection`` of the columns, labelled vectors."""

    column: np.ndarray
    weight: np.ndarray
    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


@lru_cache(maxsize=1)
def _kinds() -> np.ndarray:
    """Classes of the code points below 0x250; the others count as lower-case letters."""
    table = np.zeros(0x250, np.uint16)
    for code in range(0x250):
        char = chr(code)
        table[code] = 1 if char.isupper() else 2 if char.isdigit() else 3 if char == "\n" else 4 if char.isspace() else 0
    marks = [c for c in range(0x21, 0x7F) if not chr(c).isalnum()]
    table[marks] = np.arange(5, 5 + len(marks))
    return table


def _classes(codes: np.ndarray) -> np.ndarray:
    kinds = _kinds()[np.minimum(codes, 0x24F)].astype(np.int64)
    kinds[codes >= 0x250] = 0
    return kinds


def _trigrams(kinds: np.ndarray) -> np.ndarray:
    return kinds[:-2] * KINDS**2 + kinds[1:-1] * KINDS + kinds[2:]


def _term_counts(texts: Sequence[str], column: np.ndarray, width: int) -> np.ndarray:
    """Term counts a thousand characters, damped by a logarithm: one row per text."""
    joined = join_texts(texts)
    kinds = _classes(joined.codes)
    text_of = np.repeat(np.arange(len(texts)), joined.ends - joined.starts + 1)
    grams = _trigrams(kinds)
    cells = [(text_of[: len(grams)], column[grams])]
    blank = (kinds == 3) | (kinds == 4)
    heads = np.flatnonzero(~blank & np.concatenate(([True], blank[:-1])))
    if len(heads):
        place = np.arange(len(kinds), dtype=np.uint64)
        head_of = np.zeros(len(kinds), np.uint64)
        head_of[heads] = heads
        mixed = (joined.codes + (place - np.maximum.accumulate(head_of)) * np.uint64(0x110000)) * MULTIPLIER
        mixed = (mixed ^ (mixed >> np.uint64(29))) * MULTIPLIER
        words = np.add.reduceat(np.where(blank, np.uint64(0), mixed), heads)
        for lag, term in zip(REPEAT_LAGS, range(KINDS**3, TERMS), strict=True):
            same = np.flatnonzero((words[lag:] == words[:-lag]) & (text_of[heads[lag:]] == text_of[heads[:-lag]])) + lag
            cells.append((text_of[heads[same]], np.full(len(same), column[term])))
    rows, columns = (np.concatenate(x) for x in zip(*cells, strict=True))
    seen = columns >= 0
    counts = np.bincount(rows[seen] * width + columns[seen], minlength=len(texts) * width).reshape(len(texts), width)
    return np.log1p(counts * (1000 / (joined.ends - joined.starts + 100))[:, None])


def _project(model: NeighbourModel, texts: Sequence[str]) -> np.ndarray:
    latent = _term_counts(texts, model.column, len(model.weight)) * model.weight @ model.projection
    return (latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def fit_neighbours(texts: Sequence[str], labels: Sequence[int], size: int = 48) -> NeighbourModel:
    """Latent vectors of the labelled texts.

    Terms are those found in the most texts, ``MAX_TERMS`` of them at most and each in
    ``MIN_TEXTS`` or more, which bounds the matrices here and in every task.
    """
    found = np.zeros(TERMS, np.int64)
    for text in texts:
        found[np.unique(_trigrams(_classes(join_texts([text]).codes)))] += 1
    found[KINDS**3 :] = len(texts)
    common = np.argsort(-found, kind="stable")[:MAX_TERMS]
    kept = np.sort(common[found[common] >= MIN_TEXTS])
    column = np.full(TERMS, -1, np.int64)
    column[kept] = np.arange(len(kept))
    weight = np.log((1 + len(texts)) / (1 + found[kept])) + 1
    counts = [_term_counts(texts[a:b], column, len(kept)) * weight for a, b in text_chunks(texts)]
    matrix = np.concatenate(counts) if counts else np.zeros((0, len(kept)))
    _, right = np.linalg.eigh(matrix.T @ matrix)
    model = NeighbourModel(column, weight, right[:, ::-1][:, :size], np.zeros((0, 0)), np.asarray(labels, np.float32))
    vectors = [_project(model, texts[a:b]) for a, b in text_chunks(texts)]
    return model._replace(vectors=np.concatenate(vectors) if vectors else np.zeros((0, size), np.float32))


def neighbour_scores(model: NeighbourModel, texts: Sequence[str], neighbours: int = 15, power: int = 8) -> np.ndarray:
    """Share of label 1 in the votes of the nearest labelled texts; 0.5 without labelled texts."""
    out = np.full(len(texts), 0.5)
    count = min(neighbours, len(model.labels))
    if count == 0:
        return out
    for first, last in text_chunks(texts):
        latent = _project(model, texts[first:last])
        for start in range(0, len(latent), BLOCK_ROWS):
            cosine = latent[start : start + BLOCK_ROWS] @ model.vectors.T
            nearest = np.argpartition(-cosine, count - 1, axis=1)[:, :count]
            votes = np.clip(np.take_along_axis(cosine, nearest, 1), 1e-3, 1) ** power
            out[first + start : first + start + len(cosine)] = (votes * model.labels[nearest]).sum(1) / votes.sum(1)
    return out


def score_quality(
    docs: DataFrame, model: NeighbourModel, threshold: float = 0.3, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``score`` (0 to 1, higher for label 1) and ``predicted`` of every row.

    The labelled vectors are broadcast: their number is bounded by the sample
    the model was fitted on.  A null text counts as empty and is scored like
    any other; repeated rows are scored each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": neighbour_scores(shared.value, as_texts(batch["text"]))})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInPandas(run, f"id {docs.schema[id_col].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
