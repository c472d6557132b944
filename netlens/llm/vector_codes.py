"""Compression of vectors into a few bytes by learnt codebooks (product quantisation), in whole numbers.

Vectors are cut into parts, and each part is replaced by the nearest entry of
its codebook.  Components are integers, and few different ones occur in each
dimension.  So vectors are kept in blocks with a dictionary of the values of
every dimension: the squared differences of all values to all entries make a
small table, and the distances of the parts are looked up there and added.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from netlens.llm.lines import stored

SCALE = 4096
# Codes are unsigned 16-bit numbers, which is enough for the different values in a block of this many rows.
BLOCK_ROWS = 16_384


def to_integers(vectors: np.ndarray) -> np.ndarray:
    """``floor(4096 * x)``; values whose squares would not fit 64 bits are taken as the largest that do."""
    most = int((2**61 / max(1, vectors.shape[-1])) ** 0.5)
    return np.clip(np.floor(vectors.astype(np.float64) * SCALE), -most, most).astype(np.int64)


class Block(NamedTuple):
    """Vectors as codes: ``values[sum(sizes[:d]) + codes[d, i]]`` is component d of vector i."""

    values: np.ndarray
    sizes: np.ndarray
    codes: np.ndarray

    def dimensions(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """The dictionary and the codes of each dimension."""
        return zip(np.split(self.values, np.cumsum(self.sizes)[:-1]), self.codes, strict=True)


def make_block(integers: np.ndarray) -> Block:
    values, codes = zip(*[np.unique(column, return_inverse=True) for column in integers.T], strict=True)
    return Block(np.concatenate(values), np.array([len(v) for v in values]), np.array(codes, np.uint16))


def nearest(block: Block, codebook: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """For every part and vector the nearest entry and its squared distance; ties go to the first entry.

    ``codebook`` has a row per entry, all parts side by side.
    """
    part_of = part_of_dimension(codebook.shape[1], parts)
    distances = np.zeros((parts, block.codes.shape[1], len(codebook)), np.int64)
    for d, (values, codes) in enumerate(block.dimensions()):
        distances[part_of[d]] += ((values[:, None] - codebook[None, :, d]) ** 2)[codes]
    entries = distances.argmin(2)
    return entries, np.take_along_axis(distances, entries[:, :, None], 2)[:, :, 0]


def part_of_dimension(dimensions: int, parts: int) -> np.ndarray:
    return np.arange(dimensions) * parts // dimensions


def _sums(block: Block, codebook: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """For every dimension and entry, the sum and the number of the components that the entry is nearest to."""
    entries, _ = nearest(block, codebook, parts)
    sums = np.zeros(codebook.T.shape, np.int64)
    counts = np.zeros(codebook.T.shape, np.int64)
    part_of = part_of_dimension(codebook.shape[1], parts)
    for d, (values, codes) in enumerate(block.dimensions()):
        seen = np.bincount(entries[part_of[d]] * len(values) + codes, minlength=len(codebook) * len(values))
        seen = seen.reshape(len(codebook), -1)
        sums[d], counts[d] = seen @ values, seen.sum(1)
    return sums, counts


def _store_blocks(vectors: DataFrame, dimensions: int) -> DataFrame:
    """``id``, ``label`` and ``vector`` rows as rows of whole blocks."""
    id_type, label_type = (to_arrow_type(vectors.schema[c].dataType) for c in ("id", "label"))
    names = ["ids", "labels", "dictionary", "sizes", "codes"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BLOCK_ROWS):
                rows = whole.slice(at, BLOCK_ROWS)
                block = make_block(to_integers(rows.column("vector").flatten().to_numpy().reshape(-1, dimensions)))
                columns = [
                    pa.array([rows.column("id").to_pylist()], pa.list_(id_type)),
                    pa.array([rows.column("label").to_pylist()], pa.list_(label_type)),
                    *[pa.array([a.tobytes()], pa.binary()) for a in (block.values, block.sizes, block.codes)],
                ]
                yield pa.RecordBatch.from_arrays(columns, names)

    kinds = [vectors.schema[c].dataType.simpleString() for c in ("id", "label")]
    schema = f"ids array<{kinds[0]}>, labels array<{kinds[1]}>, dictionary binary, sizes binary, codes binary"
    return stored(vectors.select("id", "label", "vector").mapInArrow(run, schema), "vector-blocks")


def _read_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[dict, Block]]:
    for batch in batches:
        for i in range(batch.num_rows):
            row = {name: batch.column(name)[i] for name in batch.schema.names}
            values, sizes = (np.frombuffer(row[c].as_py(), np.int64) for c in ("dictionary", "sizes"))
            codes = np.frombuffer(row["codes"].as_py(), np.uint16).reshape(len(sizes), -1)
            yield row, Block(values, sizes, codes)


def improve_codebook(blocks: DataFrame, codebook: np.ndarray, parts: int) -> np.ndarray:
    """Replace every entry by the floored mean of the parts it is nearest to; entries without any stay."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = counts = np.zeros(codebook.T.shape, np.int64)
        for _, block in _read_blocks(batches):
            more, seen = _sums(block, codebook, parts)
            sums, counts = sums + more, counts + seen
        dimension, entry = np.nonzero(counts)
        columns = [dimension, entry, sums[dimension, entry], counts[dimension, entry]]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["dimension", "entry", "total", "n"])

    sums = blocks.select("dictionary", "sizes", "codes").mapInArrow(run, "dimension long, entry long, total long, n long")
    out = codebook.copy()
    for r in sums.groupBy("dimension", "entry").agg(F.sum("total").alias("total"), F.sum("n").alias("n")).collect():
        out[r["entry"], r["dimension"]] = r["total"] // r["n"]
    return out


def codebook_digest(codebook: np.ndarray, parts: int) -> str:
    """SHA-256 of all components as decimal numbers: by part, entry and place in the part."""
    part_of = part_of_dimension(codebook.shape[1], parts)
    numbers = [x for p in range(parts) for x in codebook[:, part_of == p].ravel().tolist()]
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 16,
    rounds: int = 6,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebook: a row per entry with all parts side by side.

    The rows are ``id_col``, ``label_col``, ``code`` (an entry's number for each
    part, as bytes) and ``error`` (the squared distance to the coded vector).
    Codebooks start from the vectors of lowest id and are improved ``rounds``
    times over all vectors.

    Vectors that are null or hold a null, infinite or undefined component are
    left out, and so are those that differ in length from the vector of lowest
    id.  Null ids come last; repeated rows are coded each; fewer vectors than
    ``entries`` make a smaller codebook.  An empty table gives an empty result.
    """
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"), F.col(vector_col).alias("vector"))
    odd = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    rows = rows.where(F.col("vector").isNotNull() & (F.size("vector") > 0) & ~odd)
    order = [F.asc_nulls_last("id"), "vector"]
    first = rows.select("id", "vector").orderBy(*order).first()
    dimensions = len(first["vector"]) if first else parts
    rows = rows.where(F.size("vector") == dimensions)
    seeds = [r["vector"] for r in rows.select("id", "vector").orderBy(*order).limit(entries).collect()]
    codebook = to_integers(np.array(seeds, np.float64).reshape(-1, dimensions))
    blocks = _store_blocks(rows, dimensions)
    if len(codebook):
        for _ in range(rounds):
            codebook = improve_codebook(blocks, codebook, parts)
    id_type, label_type = (to_arrow_type(rows.schema[c].dataType) for c in ("id", "label"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row, block in _read_blocks(batches):
            found, distances = nearest(block, codebook, parts)
            columns = [
                row["ids"].values.cast(id_type),
                row["labels"].values.cast(label_type),
                pa.array([code.tobytes() for code in found.T.astype(np.uint8)], pa.binary()),
                pa.array(distances.sum(0), pa.int64()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "code", "error"])

    kinds = [rows.schema[c].dataType.simpleString() for c in ("id", "label")]
    coded = blocks.mapInArrow(run, f"id {kinds[0]}, label {kinds[1]}, code binary, error long")
    return coded.withColumnsRenamed({"id": id_col, "label": label_col}), codebook
