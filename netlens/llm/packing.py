"""Packing of whole documents into training sequences of a fixed number of tokens.

The plan is made by minimum bin slack.  Pieces of one length are alike, so the
driver only needs to know how many there are of each length, at most one count
for every length up to the capacity.  For each sequence it takes the longest
piece left and finds, by a subset sum over a bit set, the lengths that fill the
rest best.  A combination is used for as many sequences as its lengths last.
Every piece then finds its own place from its number among the pieces of its
length, so the work on the driver does not grow with the documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from functools import lru_cache
from typing import NamedTuple
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from tokenizers import Tokenizer

from netlens.llm.lines import stored

MAX_CACHED_WORDS = 1_000_000
ROWS_PER_BATCH = 500
# A-Z to lower case and line breaks to spaces, byte by byte.
_FOLDED = bytes(b + 32 if 65 <= b <= 90 else 32 if b == 10 else b for b in range(256))


class WordIds(dict):
    """Token ids of words, as little-endian unsigned 32-bit integers, each word encoded once.

    For tokenizers that drop white space, ignore case and never join letters
    with other characters.
    """

    def __init__(self, tokenizer: Tokenizer):
        super().__init__({b"": b""})
        self.tokenizer, self.model = tokenizer, tokenizer.model

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= MAX_CACHED_WORDS:
            self.clear()
        if not word:
            ids = b""
        elif word[-1:] in (b".", b",") and word[-2:-1].isalpha():
            ids = self[word[:-1]] + self[word[-1:]]
        elif word.isalpha():
            ids = np.array([t.id for t in self.model.tokenize(word.decode())], "<u4").tobytes()
        else:
            text = word.decode("utf-8", "replace")
            ids = np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        return b"".join(map(self.__getitem__, text.translate(_FOLDED).split(b" ")))


@lru_cache(maxsize=1)
def word_ids(definition: str) -> WordIds:
    """The words of one tokenizer; they stay with the worker process from task to task."""
    return WordIds(Tokenizer.from_str(definition))


class Combination(NamedTuple):
    """``repeats`` sequences, numbered from ``first``, that each hold ``uses[length]`` pieces of every length."""

    first: int
    repeats: int
    uses: dict[int, int]


def fullest(available: Mapping[int, int], room: int) -> dict[int, int]:
    """How many pieces of each length fill ``room`` best, without going over it; longer pieces are tried first."""
    reached, mask, steps = 1, (1 << room + 1) - 1, []
    for length in sorted((n for n in available if n <= room), reverse=True):
        left, size = min(available[length], room // length), 1
        while left and not reached >> room:
            take = min(size, left)
            steps.append((length, take, reached))
            reached |= reached << take * length & mask
            left, size = left - take, 2 * size
        if reached >> room:
            break
    total, uses = reached.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> total & 1:
            uses[length] = uses.get(length, 0) + take
            total -= take * length
    return uses


def plan_sequences(counts: Mapping[int, int], capacity: int) -> list[Combination]:
    """Sequences for ``counts[length]`` pieces of each length."""
    left, plan, first = {n: c for n, c in counts.items() if c}, [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        uses = fullest({n: c for n, c in left.items() if c}, capacity - longest)
        left[longest] += 1
        uses[longest] = uses.get(longest, 0) + 1
        repeats = min(left[n] // used for n, used in uses.items())
        plan.append(Combination(first, repeats, uses))
        first += repeats
        for n, used in uses.items():
            left[n] -= used * repeats
            if not left[n]:
                del left[n]
    return plan


def _places(plan: list[Combination], capacity: int) -> dict[str, np.ndarray]:
    """For each length and combination: the number of its first piece, and where that and the next ones go."""
    taken = np.zeros(capacity + 1, np.int64)
    rows = []
    for first, repeats, uses in plan:
        offset = 0
        for length in sorted(uses, reverse=True):
            rows.append((length, taken[length], first, uses[length], offset))
            taken[length] += repeats * uses[length]
            offset += uses[length] * length
    table = np.array(sorted(rows), np.int64).reshape(-1, 5).T
    return dict(zip(("length", "from_piece", "sequence", "uses", "offset"), table, strict=True))


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int, id_col: str, text_col: str) -> DataFrame:
    """Token ids of every document and ``end_id``, cut into pieces of at most ``capacity`` ids.

    ``part`` and ``nth`` number the pieces of each length: the nth of its
    length in that part, from 0.
    """
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer)
    end = np.array([end_id], "<u4").tobytes()
    id_type = to_arrow_type(docs.schema[id_col].dataType)
    names = ["piece", "start", "length", "checksum", "token_ids", "part", "nth"]
    types = [pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64()]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(definition.value)
        part, seen = TaskContext.get().partitionId(), np.zeros(capacity + 1, np.int64)
        for whole in batches:
            for at in range(0, whole.num_rows, ROWS_PER_BATCH):
                batch = whole.slice(at, ROWS_PER_BATCH)
                owners, rows = [], []
                for i, text in enumerate(batch.column("text").cast(pa.binary()).to_pylist()):
                    ids = words.encode(text or b"") + end
                    for piece, start in enumerate(range(0, len(ids) // 4, capacity)):
                        own = ids[4 * start : 4 * (start + capacity)]
                        length = len(own) // 4
                        owners.append(i)
                        rows.append((piece, start, length, crc32(own), own, part, int(seen[length])))
                        seen[length] += 1
                columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays([batch.column("id").cast(id_type).take(pa.array(owners)), *columns], ["id", *names])

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, piece int, start long, length long, checksum long, token_ids binary, part int, nth long"
    return docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(run, schema)


def pack_documents(
    docs: DataFrame, tokenizer: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Pack all documents into few sequences of at most ``capacity`` tokens.

    ``tokenizer`` is the text of a tokenizer file, see ``WordIds``.  A document
    is its token ids and ``end_id``; only longer ones are cut.  Returns one row
    per piece: ``id_col``, ``piece``, ``start`` (its document's ids before it),
    ``length``, ``token_ids`` (little-endian unsigned 32-bit), ``checksum``
    (their CRC-32), ``sequence_id`` and ``offset`` (its place there, without
    gaps).

    A null or empty text is just ``end_id``.  Repeated rows and ids are packed
    each; null ids are kept.  An empty table gives an empty result.  Other
    columns are ignored.
    """
    pieces = stored(cut_documents(docs, tokenizer, capacity, end_id, id_col, text_col), "packing-pieces")
    # Rows of one length are counted per part first, so a very common length is no more than one row per part here.
    counts = stored(pieces.groupBy("length", "part").count(), "packing-counts")
    totals = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(_places(plan_sequences(totals, capacity), capacity))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        table, n, k = places.value, length.to_numpy(), number.to_numpy()
        # One sorted key for both: pieces of a length never number more than the widest span.
        span = int(table["from_piece"].max(initial=0)) + 1
        keys = table["length"] * span + table["from_piece"]
        at = np.searchsorted(keys, n * span + np.minimum(k, span - 1), "right") - 1
        k = k - table["from_piece"][at]
        uses = table["uses"][at]
        return pd.DataFrame({"sequence_id": table["sequence"][at] + k // uses, "offset": table["offset"][at] + k % uses * n})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    numbered = pieces.join(before, ["length", "part"]).withColumn("at", place("length", F.col("before") + F.col("nth")))
    return numbered.select(
        F.col("id").alias(id_col), "piece", "start", "length", "token_ids", "checksum", "at.sequence_id", "at.offset"
    )
