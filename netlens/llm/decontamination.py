"""Benchmark passages in documents, found by shared q-grams on nearby diagonals.

Both texts are folded to lower-case letters and digits with single blanks.  A
passage of m characters that occurs with at most e edits shares at least
m - q + 1 - q * e q-grams with the document, and all of them lie within e + 1
neighbouring diagonals.  Hits are therefore counted in overlapping bands of
diagonals; bands that reach the bound are verified by an alignment that stays
inside the band.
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

Q = 8
EDIT_RATE = 0.1
BLOCK_CHARS = 20_000_000
BITS = 22
BLANK, BORDER = 0, 1
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Passages(NamedTuple):
    """Folded passages and their q-grams: ``hashes`` sorted, with the ``item`` and ``place`` of each."""

    folded: list[np.ndarray]
    hashes: np.ndarray
    item: np.ndarray
    place: np.ndarray
    known: np.ndarray
    q: int


@lru_cache(maxsize=1)
def _folding() -> np.ndarray:
    table = np.zeros(0x110000, np.uint32)
    for code in range(0x110000):
        char = chr(code)
        if char.isalnum():
            low = char.lower()
            table[code] = ord(low) if len(low) == 1 else code
    return table


def _fold(texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Folded code points of all texts, their places in the joined text and the texts' first places there."""
    joined = join_texts(texts)
    folded = _folding()[joined.codes]
    folded[joined.ends] = BORDER
    keep = folded > BLANK
    keep[1:] |= folded[:-1] > BORDER
    places = np.flatnonzero(keep)
    return folded[places], places, joined.starts


def _hashes(codes: np.ndarray, q: int) -> np.ndarray:
    """Hash of the q code points from each position on; that of ``Q`` is built from those of 2 and 4."""
    one = codes.astype(np.uint64) * FACTOR
    if q == Q:
        two = one[:-1] * np.uint64(0xD6E8FEB86659FD93) + one[1:]
        four = two[:-2] * np.uint64(0xA0761D6478BD642F) + two[2:]
        mixed = four[:-4] * np.uint64(0xE7037ED1A0B428DB) + four[4:]
    else:
        n = len(codes) - q + 1
        mixed = one[:n]
        for k in range(1, q):
            mixed = mixed * np.uint64(0xD6E8FEB86659FD93) + one[k : k + n]
    return (mixed ^ (mixed >> np.uint64(31))) * FACTOR


def gram_size(length: int) -> int:
    """The longest q-grams, up to ``Q``, of which a passage keeps one however its edits are spread."""
    return min(Q, length // (int(edit_budget(length)) + 1))


def index_passages(texts: Sequence[str]) -> list[Passages]:
    """One index for each length of q-grams that the passages need."""
    folded = []
    for text in texts:
        codes = _fold([text])[0][:-1]
        codes = codes[: len(codes) - 1] if len(codes) and codes[-1] == BLANK else codes
        folded.append(codes[1:] if len(codes) and codes[0] == BLANK else codes)
    sizes = [gram_size(len(codes)) if len(codes) >= Q else 0 for codes in folded]
    return [_index(folded, [i for i, size in enumerate(sizes) if size == q], q) for q in sorted({*sizes} - {0})]


def _index(folded: list[np.ndarray], members: list[int], q: int) -> Passages:
    grams = [_hashes(folded[i], q) for i in members]
    found = np.concatenate(grams)
    item = np.repeat(members, [len(g) for g in grams])
    place = np.concatenate([np.arange(len(g)) for g in grams])
    order = np.argsort(found, kind="stable")
    known = np.zeros(1 << BITS, bool)
    known[found >> np.uint64(64 - BITS)] = True
    return Passages(folded, found[order], item[order], place[order], known, q)


def edit_budget(length: int | np.ndarray) -> int | np.ndarray:
    return (np.asarray(length) * EDIT_RATE).astype(int)


def align(passage: np.ndarray, text: np.ndarray, low: int, width: int) -> tuple[int, int, int]:
    """Fewest edits between the passage and any stretch of the text, on diagonals ``low`` to ``low + width``.

    Returns the edits and the stretch's bounds.  Column k of a row stands for
    text position row + low + k; steps inside a row are one running minimum.
    """
    columns = np.arange(width + 1)
    padded = np.concatenate([text, np.full(len(passage) + width + 2, BORDER, text.dtype)])
    far = len(passage) + len(text) + width + 9
    cost = np.where((columns + low >= 0) & (columns + low <= len(text)), 0, far)
    begin = columns + low
    for row in range(1, len(passage) + 1):
        at = columns + low + row
        inside = (at >= 1) & (at <= len(text))
        diagonal = cost + (padded[np.clip(at - 1, 0, len(padded) - 1)] != passage[row - 1])
        diagonal[at < 1] = far
        above = np.append(cost[1:] + 1, far)
        take = above < diagonal
        best = np.where(take, above, diagonal)
        source = np.where(take, np.append(begin[1:], 0), begin)
        best = np.where(inside | (at == 0), best, far)
        level = best - columns
        running = np.minimum.accumulate(level)
        winner = np.maximum.accumulate(np.where(level == running, columns, 0))
        cost, begin = running + columns, source[winner]
    end = int(np.argmin(cost))
    return int(cost[end]), int(begin[end]), end + low + len(passage)


def _full_bands(
    passage: np.ndarray, place: np.ndarray, half_band: np.ndarray, needed: np.ndarray, span: int
) -> Iterator[tuple[int, int, np.ndarray]]:
    """Bands, of two neighbouring halves each, that hold the q-grams a passage needs.

    Gives the passage, the first half and the hits inside.  A q-gram counts
    once, so that text which repeats a few words over and over doesn't pass.
    """
    keys = passage * span + half_band
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    heads = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    keys, ends = keys[heads], np.append(heads[1:], len(order))
    last = np.where(np.append(np.diff(keys) == 1, False), np.append(ends[1:], 0), ends)
    for k in np.flatnonzero(last - heads >= needed[keys // span]).tolist():
        hits = order[heads[k] : last[k]]
        item = int(keys[k] // span)
        if len(np.unique(place[hits])) >= needed[item]:
            yield item, int(keys[k] % span), hits


def find_passages(indexes: Sequence[Passages], texts: Sequence[str]) -> list[tuple[int, int, int, int, int]]:
    """``(text, passage, start, end, edits)`` of every passage found, the best place for each text and passage."""
    best: dict[tuple[int, int], tuple[int, int, int, int, int]] = {}
    for row in sorted((row for index in indexes for row in _candidates(index, texts)), key=lambda x: (x[4], x[2])):
        best.setdefault(row[:2], row)
    return sorted(best.values())


def _candidates(index: Passages, texts: Sequence[str]) -> list[tuple[int, int, int, int, int]]:
    """As ``find_passages``, with all places, for the passages of one index."""
    found, q = [], index.q
    lengths = np.array([len(f) for f in index.folded] or [0])
    longest = int(lengths.max())
    budgets = edit_budget(lengths)
    needed = np.maximum(lengths - q + 1 - q * budgets, 1)
    for first, last in text_chunks(texts):
        codes, places, starts = _fold(texts[first:last])
        if len(codes) < q:
            continue
        hashes = _hashes(codes, q)
        at = np.flatnonzero(index.known[hashes >> np.uint64(64 - BITS)])
        left = np.searchsorted(index.hashes, hashes[at], "left")
        count = np.searchsorted(index.hashes, hashes[at], "right") - left
        hit = np.repeat(left - np.cumsum(count) + count, count) + np.arange(count.sum())
        passage, place = index.item[hit], index.place[hit]
        diagonal = np.repeat(at, count) - place + longest
        borders = np.flatnonzero(codes == BORDER)
        bands = _full_bands(passage, place, diagonal // (budgets[passage] + 1), needed, len(codes) + 2 * longest)
        for item, half_band, hits in bands if len(hit) else ():
            budget = int(budgets[item])
            low = half_band * (budget + 1) - longest - budget
            own = min(int(np.searchsorted(borders, low + budget + lengths[item] // 2)), len(borders) - 1)
            head = int(borders[own - 1]) + 1 if own else 0
            lines, filled = np.unique(diagonal[hits], return_counts=True)
            if filled.max() == lengths[item] - q + 1:  # every q-gram in its place: no edits
                start = int(lines[filled.argmax()]) - longest - head
                edits, end = 0, start + int(lengths[item])
            else:
                edits, start, end = align(index.folded[item], codes[head : borders[own]], low - head, 4 * budget + 2)
            if edits <= budget and start < end:
                origin = int(starts[own])
                bounds = int(places[head + start]) - origin, int(places[head + end - 1]) + 1 - origin
                found.append((first + own, item, *bounds, edits))
    return found


def benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """Every benchmark passage in every document: ``id_col``, ``item_col``, ``start``, ``end``, ``edits``.

    ``start`` and ``end`` are code points of the document's text, end
    exclusive; of several places in one document the closest match is given.
    The benchmark is broadcast in blocks of about ``BLOCK_CHARS`` characters,
    each matched against all documents, so its size is not bounded.  Null and
    empty texts match nothing, nor do passages that fold to fewer than ``Q``
    characters.  Rows that repeat on either side are matched each.
    """
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_col).alias("item"), F.coalesce(item_text_col, F.lit("")).alias("text"))
    blocks = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    item_kind = benchmark.schema[item_col].dataType.simpleString()
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, item {item_kind}, start int, end int, edits int"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def matches(block: int) -> DataFrame:
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()
        shared = spark.sparkContext.broadcast((index_passages(own["text"].tolist()), own["item"].to_numpy()))

        def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            index, names = shared.value
            for batch in batches:
                found = find_passages(index, as_texts(batch["text"]))
                text, item, start, end, edits = np.array(found, np.int64).reshape(-1, 5).T
                yield pd.DataFrame(
                    {"id": batch["id"].to_numpy()[text], "item": names[item], "start": start, "end": end, "edits": edits}
                )

        return rows.mapInPandas(run, schema)

    found = matches(0)
    for block in range(1, blocks):
        found = found.unionByName(matches(block))
    return found.withColumnsRenamed({"id": id_col, "item": item_col})
