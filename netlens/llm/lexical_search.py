"""Ranked search of all documents for the words of given items, without an index of the documents.

All words of the items go into one Aho-Corasick automaton, each with a guard on
both sides so that it only matches whole words.  One pass over the texts counts
their occurrences; the number of documents that hold a word gives its weight;
and each document's words are led back to the items that hold them.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from netlens.llm.lines import stored

# Item texts beyond this many characters are searched for in several passes.
BLOCK_CHARS = 8_000_000
SCORE_CELLS = 2_000_000
ROWS_PER_BATCH = 500
MERGE_PARTS = 64
# Words are ASCII letters and digits and everything beyond ASCII; A-Z count as a-z, all else as a space.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def fold(text: bytes) -> bytes:
    return text.translate(_FOLDED)


def count_words(folded: bytes) -> int:
    inside = np.frombuffer(b" " + folded, np.uint8) != 32
    return int(np.count_nonzero(inside[1:] & ~inside[:-1]))


@lru_cache(maxsize=1)
def word_automaton(words: tuple[bytes, ...]) -> ahocorasick.Automaton:
    """Finds each word between spaces and gives its number; it works on UTF-8 bytes taken as characters."""
    automaton = ahocorasick.Automaton()
    for number, word in enumerate(words):
        automaton.add_word(f" {word.decode('latin-1')} ", number)
    if words:
        automaton.make_automaton()
    return automaton


def occurrences(words: tuple[bytes, ...], folded: bytes) -> Counter[int]:
    """How often each word occurs, by its number."""
    if not words:
        return Counter()
    return Counter(map(itemgetter(1), word_automaton(words).iter(f" {folded.decode('latin-1')} ")))


def _count_in_documents(docs: DataFrame, words: tuple[bytes, ...]) -> DataFrame:
    """For each document ``id``, ``n_words``, and the numbers and counts of the given words in it."""
    shared = docs.sparkSession.sparkContext.broadcast(words)
    id_type = to_arrow_type(docs.schema["id"].dataType)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(at, ROWS_PER_BATCH)
                sizes, found, times = [], [], []
                for text in batch.column("text").cast(pa.binary()).to_pylist():
                    folded = fold(text or b"")
                    counts = occurrences(shared.value, folded)
                    sizes.append(count_words(folded))
                    found.append(list(counts))
                    times.append(list(counts.values()))
                columns = [pa.array(sizes, pa.int64()), pa.array(found, pa.list_(pa.int32())), pa.array(times, pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays([batch.column("id").cast(id_type), *columns], ["id", "n_words", "words", "times"])

    kind = docs.schema["id"].dataType.simpleString()
    return docs.mapInArrow(run, f"id {kind}, n_words long, words array<int>, times array<long>")


def word_weight(n_documents: int, n_with_word: int) -> int:
    return math.floor(1000 * math.log((2 * n_documents + 2) / (2 * n_with_word + 1)))


def _best(found: pa.Table, k: int) -> pa.Table:
    """The k rows of highest score of every item, equal scores by id."""
    found = found.sort_by([("item", "ascending"), ("score", "descending"), ("id", "ascending")])
    items = found.column("item").to_numpy()
    heads = np.flatnonzero(np.concatenate(([True], items[1:] != items[:-1]))) if len(items) else np.zeros(0, np.int64)
    nth = np.arange(len(items)) - np.repeat(heads, np.diff(np.append(heads, len(items))))
    return found.filter(pa.array(nth < k))


def _search_block(docs: DataFrame, items: list[tuple[int, bytes]], k: int) -> DataFrame:
    """The ``k`` best documents of each item: ``item``, ``id``, ``score``."""
    spark = docs.sparkSession
    holders: dict[bytes, set[int]] = {}
    for item, text in items:
        for word in set(fold(text).split()):
            holders.setdefault(word, set()).add(item)
    words = tuple(sorted(holders))
    counted = stored(_count_in_documents(docs, words), "search-counts")
    n_docs, n_words = counted.agg(F.count_if(F.col("n_words") > 0), F.coalesce(F.sum("n_words"), F.lit(0))).first()
    with_word = {r["word"]: r["count"] for r in counted.select(F.explode("words").alias("word")).groupBy("word").count().collect()}
    weights = np.array([word_weight(n_docs, with_word.get(i, 0)) for i in range(len(words))], np.int64)
    n_holders = np.array([len(holders[w]) for w in words], np.int64)
    first_holder = np.cumsum(n_holders) - n_holders
    all_holders = np.array([i for w in words for i in sorted(holders[w])], np.int64)
    shared = spark.sparkContext.broadcast((weights, n_holders, first_holder, all_holders))
    n_items = 1 + max((item for item, _ in items), default=0)

    def score(rows: pa.RecordBatch) -> pa.Table:
        """Scores above 0 of all items in a few documents."""
        weights, n_holders, first_holder, all_holders = shared.value
        lists = rows.column("words")
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy(zero_copy_only=False))
        word, times = lists.flatten().to_numpy(), rows.column("times").flatten().to_numpy()
        length = 50 + 50 * rows.column("n_words").to_numpy()[row] * n_docs // n_words
        gain = weights[word] * (1_000_000_000 * times // (1000 * times + 20 * length))
        repeat = n_holders[word]
        at = np.arange(repeat.sum()) - np.repeat(np.cumsum(repeat) - repeat - first_holder[word], repeat)
        cell = np.repeat(row, repeat) * n_items + all_holders[at]
        # Sums stay far below 2 ** 53, so adding them as doubles is exact.
        total = np.bincount(cell, np.repeat(gain, repeat), minlength=len(lists) * n_items).astype(np.int64)
        hit = np.flatnonzero(total)
        return pa.table({"item": hit % n_items, "id": rows.column("id").take(pa.array(hit // n_items)), "score": total[hit]})

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step, best = max(1, SCORE_CELLS // n_items), None
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                found = score(batch.slice(at, step))
                best = _best(pa.concat_tables([best, found]) if best else found, k)
        if best:
            yield from best.to_batches()

    kind = docs.schema["id"].dataType.simpleString()
    return counted.where("n_words > 0").mapInArrow(run, f"item long, id {kind}, score long")


def search_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """The ``k`` documents that match each item best: ``item_col``, ``rank`` from 1, ``id_col``, ``score``.

    A word of an item counts once; rare words, frequent use and short documents
    score higher.  Only documents with a score above 0 are given; equal scores
    are ranked by ascending id, nulls last.  Null and texts without a word match
    nothing.  Items that share an id, null included, count as one with the words
    of all; repeated documents are ranked each.  Other columns are ignored.

    The documents are read once for every ``BLOCK_CHARS`` characters of items,
    whose words are broadcast, so the number of items is not bounded.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    asked = items.select(F.col(item_col).alias("name"), F.coalesce(item_text_col, F.lit("")).alias("text"))
    blocks = 1 + (asked.agg(F.sum(F.length("text"))).first()[0] or 0) // BLOCK_CHARS
    item_kind = items.schema[item_col].dataType.simpleString()
    found = None
    for block in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("name"), F.lit(blocks)) == block).collect()
        numbers = {name: i for i, name in enumerate(dict.fromkeys(r["name"] for r in own))}
        best = _search_block(rows, [(numbers[r["name"]], r["text"].encode("utf-8", "surrogatepass")) for r in own], k)
        names = docs.sparkSession.createDataFrame([(i, name) for name, i in numbers.items()], f"item long, name {item_kind}")
        part = best.join(F.broadcast(names), "item").select(F.lit(block).alias("block"), "item", "name", "id", "score")
        found = part if found is None else found.unionByName(part)
    order = [F.desc("score"), F.asc_nulls_last("id")]
    # Every task gives up to k rows an item; they are merged in two steps, so that no task gets those of all tasks.
    for keys in (["block", "item", F.pmod(F.xxhash64("id"), F.lit(MERGE_PARTS))], ["block", "item"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= k)
    return found.select(F.col("name").alias(item_col), "rank", F.col("id").alias(id_col), "score")
