"""Toxicity scores from averaged subword vectors.

Every word is a bag of hashed character n-grams, and each n-gram has a vector.
The vectors of a window of words are averaged and fed to a linear softmax;
vectors and softmax weights are trained together.  A document scores as its
most toxic window, so that a short insult in a long text is not averaged away.
Misspelt and inflected words share n-grams with the words seen in training.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.text_arrays import as_texts, join_texts, text_chunks

BUCKETS = 1 << 17
NGRAM_SIZES = (3, 4, 5, 6, 7, 8)
WINDOW_WORDS = 2
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SubwordModel(NamedTuple):
    """``gain[b]``: the toxic logit of n-gram bucket b's vector; ``bias`` is added to every window's mean."""

    gain: np.ndarray
    bias: float


def _ngrams(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bucket and window of every n-gram, the text of every window, and texts' first windows."""
    lowered = [t.lower() for t in texts]
    joined = join_texts(lowered)
    codes = joined.codes.astype(np.uint64)
    letter = (codes >= 0x61) & ((codes <= 0x7A) | (codes >= 0xC0)) | (codes >= 0x30) & (codes <= 0x39)
    codes = np.where(letter, codes, np.uint64(1))
    word_start = letter.copy()
    word_start[1:] &= ~letter[:-1]
    words = np.cumsum(word_start)
    before = np.concatenate(([0], words[joined.ends[:-1]]))
    counts = words[joined.ends] - before
    windows = np.maximum(1, -(-counts // WINDOW_WORDS))
    first = np.concatenate(([0], np.cumsum(windows)[:-1]))
    text_of = np.repeat(np.arange(len(texts)), joined.ends - joined.starts + 1)
    buckets, owners = [], []
    gap = np.concatenate(([0], np.cumsum(~letter)))
    for size in NGRAM_SIZES:
        n = len(codes) - size + 1
        if n <= 0:
            continue
        # Within one word; its first and last character may be the word's edges.
        at = np.flatnonzero((gap[size - 1 : size - 1 + n] - gap[1 : n + 1] == 0) & (letter[:n] | letter[size - 1 :]))
        mixed = np.full(len(at), size, np.uint64)
        for k in range(size):
            mixed = (mixed ^ codes[at + k]) * MULTIPLIER
        buckets.append((mixed >> np.uint64(47)).astype(np.int32))
        middle = at + 1
        owner = text_of[middle]
        owners.append(first[owner] + np.maximum(words[middle] - before[owner] - 1, 0) // WINDOW_WORDS)
    return np.concatenate(buckets or [np.zeros(0, np.int32)]), np.concatenate(owners or [np.zeros(0, np.int64)]), np.repeat(np.arange(len(texts)), windows), first


def _window_means(gain: np.ndarray, bucket: np.ndarray, window: np.ndarray, n_windows: int) -> np.ndarray:
    total = np.bincount(window, gain[bucket], n_windows)
    return total / np.maximum(np.bincount(window, minlength=n_windows), 1)


def toxicity_scores(model: SubwordModel, texts: Sequence[str]) -> np.ndarray:
    """The softmax probability of each text's most toxic window.

    Averaging and the softmax's linear layer commute, so each bucket's vector
    enters only through its product with the weights.
    """
    out = np.zeros(len(texts))
    for first, last in text_chunks(texts):
        bucket, window, text_of, heads = _ngrams(texts[first:last])
        out[first:last] = np.maximum.reduceat(_window_means(model.gain, bucket, window, len(text_of)), heads)
    return 1 / (1 + np.exp(-np.clip(out + model.bias, -30, 30)))


def _top_windows(gain: np.ndarray, texts: Sequence[str]) -> list[np.ndarray]:
    """The n-gram buckets of each text's most toxic window."""
    out = []
    for first, last in text_chunks(texts):
        bucket, window, text_of, heads = _ngrams(texts[first:last])
        means = _window_means(gain, bucket, window, len(text_of))
        peaks = np.flatnonzero(means == np.maximum.reduceat(means, heads)[text_of])
        tops = peaks[np.unique(text_of[peaks], return_index=True)[1]]
        is_top = np.zeros(len(text_of), bool)
        is_top[tops] = True
        inside = np.flatnonzero(is_top[window])
        inside = inside[np.argsort(window[inside], kind="stable")]
        out += np.split(bucket[inside], np.cumsum(np.bincount(text_of[window[inside]], minlength=last - first))[:-1])
    return out


def _log_odds(texts: Sequence[str], label: np.ndarray, prior: float = 2.0) -> np.ndarray:
    """For every bucket, how much likelier toxic texts hold it than others, as a logarithm."""
    texts_with = np.zeros((2, BUCKETS))
    for first, last in text_chunks(texts):
        bucket, window, text_of, _ = _ngrams(texts[first:last])
        held = np.unique(text_of[window] * BUCKETS + bucket)
        for toxic in (0, 1):
            texts_with[toxic] += np.bincount((held % BUCKETS)[label[first + held // BUCKETS] == toxic], minlength=BUCKETS)
    ratio = label.sum() / (len(label) - label.sum())
    return np.log((texts_with[1] + prior * ratio) / (texts_with[0] + prior) / ratio)


def train_subwords(
    texts: Sequence[str],
    toxic: Sequence[int],
    size: int = 8,
    epochs: int = 8,
    rate: float = 0.02,
    batch_texts: int = 128,
    seed: int = 7,
) -> SubwordModel:
    """Train n-gram vectors and softmax weights together, by Adam on each text's most toxic window.

    Each epoch picks the windows anew with the vectors trained so far.  The
    first vectors follow the n-grams' log-odds, or the first windows of a long
    text would be picked blindly and most of them would miss its few toxic words.  Every
    text weighs the same: more weight on the rare toxic ones makes a small
    sample flag many clean texts.  Small batches give a small sample enough steps.
    """
    label = np.asarray(toxic, float)
    if len(label) == 0 or label.min() == label.max():
        return SubwordModel(np.zeros(BUCKETS, np.float32), 30.0 if len(label) and label[0] else -30.0)
    rng = np.random.default_rng(seed)
    weights, bias = np.full(size, size**-0.5), -1.0
    vectors = rng.normal(0, 0.01, (BUCKETS, size)) + _log_odds(texts, label)[:, None] * weights
    first, second = np.zeros((BUCKETS + 1, size)), np.zeros((BUCKETS + 1, size))
    step = 0
    for _ in range(epochs):
        tops = _top_windows(vectors @ weights, texts)
        for batch in np.array_split(rng.permutation(len(texts)), -(-len(texts) // batch_texts)):
            step += 1
            length = np.array([len(tops[i]) for i in batch])
            own, row = np.concatenate([tops[i] for i in batch]), np.repeat(np.arange(len(batch)), length)
            share = 1 / np.maximum(length, 1)
            mean = np.stack([np.bincount(row, vectors[own, d], len(batch)) for d in range(size)], 1) * share[:, None]
            chance = 1 / (1 + np.exp(-np.clip(mean @ weights + bias, -30, 30)))
            error = (chance - label[batch]) / len(batch)
            pull = np.bincount(own, (error * share)[row], BUCKETS)
            part = np.append(np.flatnonzero(pull), BUCKETS)  # the last row holds the softmax weights' moments
            slope = np.vstack([pull[part[:-1], None] * weights, error @ mean])
            first[part] = 0.9 * first[part] + 0.1 * slope
            second[part] = 0.99 * second[part] + 0.01 * slope**2
            move = rate * (first[part] / (1 - 0.9**step)) / (np.sqrt(second[part] / (1 - 0.99**step)) + 1e-8)
            vectors[part[:-1]] -= move[:-1]
            weights = weights - move[-1]
            bias -= rate * error.sum()
    return SubwordModel((vectors @ weights).astype(np.float32), float(bias))


def score_toxicity(
    docs: DataFrame, model: SubwordModel, threshold: float = 0.5, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``predicted`` of every row.

    A null text counts as empty; a text without words scores the model's bias.
    Repeated rows are scored each; other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "score": toxicity_scores(shared.value, as_texts(batch["text"]))})

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    scored = rows.mapInPandas(run, f"id {docs.schema[id_col].dataType.simpleString()}, score double")
    return scored.select(F.col("id").alias(id_col), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
