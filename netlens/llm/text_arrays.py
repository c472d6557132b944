"""Texts as NumPy arrays of code points, several texts at a time.

Texts are laid end to end with one separator between them, so that array
operations run over many documents at once and never across two of them.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np

CHUNK_CHARS = 400_000


class Joined(NamedTuple):
    """``codes[starts[i]:ends[i]]`` are the code points of text i; ``codes[ends[i]]`` is a separator."""

    text: str
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def text_chunks(texts: Sequence[str], max_chars: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Bounds of runs of texts of about ``max_chars`` together; a longer text forms a run of its own."""
    start = total = 0
    for i, text in enumerate(texts):
        if i > start and total + len(text) > max_chars:
            yield start, i
            start, total = i, 0
        total += len(text) + 1
    if start < len(texts):
        yield start, len(texts)


def join_texts(texts: Sequence[str]) -> Joined:
    text = "\n".join(texts) + "\n"
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype="<u4")
    ends = np.cumsum(np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    return Joined(text, codes, starts, ends)


def as_texts(column) -> list[str]:
    """A pandas column as a list of texts, with nulls as empty texts."""
    return [t if isinstance(t, str) else "" for t in column]
