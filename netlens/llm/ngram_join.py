"""Near-duplicate documents by a Jaccard join of their word n-grams.

MinHash signatures are cut into bands whose number and height are chosen for a
target recall, and documents with an equal band meet in a shuffle on the band's
hash.  Documents with the same n-gram set are one node, so exact copies cost one
row.  In a band's bucket every node is linked to the smallest and the largest
one unless their signatures are plainly unlike; the components of these links are candidate
groups.  Inside a group all nodes are compared on their full n-gram sets, each
pair once, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.llm.components import connected_components
from netlens.llm.lines import stored
from netlens.llm.text_arrays import as_texts, join_texts, text_chunks

FACTOR = np.uint64(0x9E3779B97F4A7C15)
BLOCK_NODES = 768
COLUMN_CHUNK = 4096


class Bands(NamedTuple):
    count: int
    rows: int


def choose_bands(threshold: float, recall: float = 0.9995, unlike: float = 0.4, false_rate: float = 0.35) -> Bands:
    """The fewest hash functions for which pairs at the threshold share a band with the wanted probability.

    Pairs of similarity ``unlike`` may do so with ``false_rate`` at most.
    """
    best = None
    for rows in range(1, 33):
        count = int(np.ceil(np.log(1 - recall) / np.log1p(-(threshold**rows))))
        if 1 - (1 - unlike**rows) ** count <= false_rate and (best is None or count * rows < best.count * best.rows):
            best = Bands(count, rows)
    if best is None:
        raise ValueError("no band layout reaches this recall at this rate of false candidates")
    return best


def _mix(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * FACTOR
    return values ^ (values >> np.uint64(29))


def text_grams(texts: list[str], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of each text's runs of ``size`` words; a shorter text forms one run.

    Words are maximal runs of letters and digits, in lower case.
    """
    out: list[np.ndarray] = []
    for first, last in text_chunks(texts):
        joined = join_texts([t.lower() for t in texts[first:last]])
        codes = joined.codes
        inside = _is_word()[codes]
        head = np.flatnonzero(inside & ~np.append(False, inside[:-1]))
        if not len(head):
            out += [np.zeros(0, np.uint64)] * (last - first)
            continue
        place = np.arange(len(codes), dtype=np.uint64)
        start = np.zeros(len(codes), np.uint64)
        start[head] = head
        mixed = _mix((codes + ((place - np.maximum.accumulate(start)) << np.uint64(21))) * FACTOR)
        words = _mix(np.add.reduceat(np.where(inside, mixed, np.uint64(0)), head))
        bounds = np.searchsorted(head, np.append(joined.starts, len(codes)))
        runs = words.copy()
        for k in range(1, size):
            runs[: len(words) - k] = runs[: len(words) - k] * FACTOR + words[k:]
        runs = _mix(runs)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if b - a >= size:
                out.append(np.unique(runs[a : b - size + 1]))
            else:
                short = np.bitwise_xor.reduce(_mix(words[a:b] + np.arange(1, b - a + 1, dtype=np.uint64))) if b > a else None
                out.append(np.zeros(0, np.uint64) if short is None else np.array([short], np.uint64))
    return out


_WORD_TABLE: list[np.ndarray] = []


def _is_word() -> np.ndarray:
    if not _WORD_TABLE:
        _WORD_TABLE.append(np.fromiter((chr(c).isalnum() for c in range(0x110000)), bool, 0x110000))
    return _WORD_TABLE[0]


def signatures(grams: list[np.ndarray], count: int) -> np.ndarray:
    """MinHash values, 32 bits each, of non-empty n-gram sets: one row per set."""
    joined = np.concatenate(grams)
    heads = np.cumsum([0, *map(len, grams[:-1])])
    rng = np.random.default_rng(1)
    factors = rng.integers(1, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    out = np.empty((len(grams), count), np.uint32)
    for k, factor in enumerate(factors):
        out[:, k] = np.minimum.reduceat((joined * factor) >> np.uint64(32), heads)
    return out


def _describe(docs: DataFrame, id_col: str, text_col: str, size: int, bands: Bands) -> DataFrame:
    """``id``, ``node`` (hash of the n-gram set, null without words), ``bands``, ``signature`` and ``grams``."""

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, ids = as_texts(batch["text"]), batch["id"].to_numpy()
            for first, last in text_chunks(texts, 4_000_000):
                grams = text_grams(texts[first:last], size)
                full = [i for i, g in enumerate(grams) if len(g)]
                rows = {"node": [None] * len(grams), "bands": [None] * len(grams)}
                rows |= {"signature": [None] * len(grams), "grams": [None] * len(grams)}
                if full:
                    signs = signatures([grams[i] for i in full], bands.count * bands.rows)
                    keys = np.zeros((len(full), bands.count), np.uint64)
                    for k in range(bands.rows):
                        keys = _mix(keys * FACTOR + signs[:, k :: bands.rows])
                    for i, sign, key in zip(full, signs, keys, strict=True):
                        own = grams[i]
                        rows["node"][i] = int(_mix(np.array([np.bitwise_xor.reduce(_mix(own)) + np.uint64(len(own))]))[0].view(np.int64))
                        rows["bands"][i] = key.view(np.int64)
                        rows["signature"][i] = sign.tobytes()
                        rows["grams"][i] = (own >> np.uint64(32)).astype("<u4").tobytes()
                node = pd.array(rows.pop("node"), dtype="Int64")
                yield pd.DataFrame({"id": ids[first:last], "node": node, **rows})

    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, f"id {kind}, node bigint, bands array<bigint>, signature binary, grams binary")


def _candidate_links(nodes: DataFrame, bands: Bands, threshold: float) -> DataFrame:
    """Links from every node to the smallest and the largest node of each of its buckets, unless their signatures are unlike."""
    filed = nodes.select("node", F.posexplode("bands").alias("band", "hash"))
    ends = filed.groupBy("band", "hash").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    leaders = filed.join(ends, ["band", "hash"]).select("node", F.explode(F.array("low", "high")).alias("leader"))
    pairs = leaders.where("node <> leader").distinct()
    signs = nodes.select("node", "signature")
    pairs = pairs.join(signs, "node").join(
        signs.select(F.col("node").alias("leader"), F.col("signature").alias("other")), "leader"
    )
    # Two texts that are both similar to a third at the threshold t differ from it by 1 - t each; at twice
    # that distance no link is lost.  The margin covers the signatures' sampling error.
    least = (1 - 2 * (1 - threshold)) - 3.5 * np.sqrt(0.25 / (bands.count * bands.rows))

    def alike(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                left, right = (np.frombuffer(b"".join(batch[c]), "<u4").reshape(len(batch), -1) for c in ("signature", "other"))
                yield batch.loc[(left == right).mean(1) >= least, ["node", "leader"]]

    return pairs.mapInPandas(alike, "node bigint, leader bigint").withColumnsRenamed({"node": "src", "leader": "dst"})


def _shared(left: list[bytes], right: list[bytes]) -> np.ndarray:
    """Sizes of the intersections of all left with all right n-gram sets, as products of incidence matrices."""
    sets = [np.frombuffer(g, "<u4") for g in [*left, *right]]
    row = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(np.concatenate(sets), kind="stable")
    grams, row = np.concatenate(sets)[order], row[order]
    fresh = np.append(True, grams[1:] != grams[:-1])
    column = np.cumsum(fresh) - 1
    common = np.bincount(column) > 1
    number = np.cumsum(common) - 1
    kept = common[column]
    row, column = row[kept], number[column[kept]]
    out = np.zeros((len(left), len(right)), np.float32)
    for start in range(0, int(number[-1]) + 1 if len(number) else 0, COLUMN_CHUNK):
        a, b = np.searchsorted(column, [start, start + COLUMN_CHUNK])
        matrix = np.zeros((len(sets), COLUMN_CHUNK), np.float32)
        matrix[row[a:b], column[a:b] - start] = 1
        out += matrix[: len(left)] @ matrix[len(left) :].T
    return out


def _links_of_block(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """For one pair of blocks: the number of documents each node is linked to there, and its component's smallest node."""
    first, second = int(rows["i"].iloc[0]), int(rows["j"].iloc[0])
    rows = rows.drop_duplicates("node")
    left = rows[rows["block"] == first]
    right = left if first == second else rows[rows["block"] == second]
    if not len(left) or not len(right):
        return pd.DataFrame({"node": [], "links": [], "to": []}, dtype="int64")
    shared = _shared(left["grams"].tolist(), right["grams"].tolist())
    sizes = [np.array([len(g) // 4 for g in part["grams"]]) for part in (left, right)]
    linked = shared >= threshold * (sizes[0][:, None] + sizes[1][None, :] - shared) - 1e-3
    nodes, copies = ([part[c].to_numpy() for part in (left, right)] for c in ("node", "copies"))
    if first == second:
        np.fill_diagonal(linked, False)
    labels, none = [n.copy() for n in nodes], np.iinfo(np.int64).max
    while True:
        before = labels[0].copy(), labels[1].copy()
        labels[1] = np.minimum(labels[1], np.where(linked, labels[0][:, None], none).min(0))
        if first == second:
            labels[0] = labels[1]
        labels[0] = np.minimum(labels[0], np.where(linked, labels[1][None, :], none).min(1))
        if first == second:
            labels[1] = labels[0]
        if all((a == b).all() for a, b in zip(before, labels, strict=True)):
            break
    counts = [(linked * copies[1][None, :]).sum(1), (linked * copies[0][:, None]).sum(0)]
    parts = [
        pd.DataFrame({"node": n, "links": c.astype(np.int64), "to": t})[c > 0]
        for n, c, t in zip(nodes, counts, labels, strict=True)
    ]
    return parts[0] if first == second else pd.concat(parts)


def similar_documents(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, threshold: float = 0.8
) -> DataFrame:
    """One row per document: ``id_col``, ``class_id`` and ``n_links``.

    Two documents are linked if the Jaccard similarity of their sets of
    ``size``-word runs is at least ``threshold``.  ``n_links`` counts the other
    documents that a document is linked to, exact copies included;
    ``class_id`` is the smallest id among all that are linked directly or
    through others.  A text of fewer than ``size`` words has one run of them
    all.  A null text and one without words are linked to nothing and form a
    class of their own.  Rows that repeat are copies of each other; a null id
    stays null and never names a class that has other ids.
    """
    bands = choose_bands(threshold)
    described = stored(_describe(docs, id_col, text_col, size, bands), "ngram-sets")
    nodes = (
        described.where(F.col("node").isNotNull())
        .select("id", "node", "bands", "signature")
        .groupBy("node")
        .agg(F.count("*").alias("copies"), F.min("id").alias("first"), F.min("bands").alias("bands"), F.min("signature").alias("signature"))
    )
    nodes = stored(nodes, "ngram-nodes")
    groups = connected_components(_candidate_links(nodes, bands, threshold))
    blocks = groups.groupBy("component").agg(F.ceil(F.count("*") / BLOCK_NODES).cast("int").alias("blocks"))
    members = (
        groups.join(blocks, "component")
        .join(nodes.select("node", "copies", "first"), "node")
        .withColumn("block", F.pmod(F.xxhash64("node"), "blocks").cast("int"))
    )
    placed = (
        described.select("id", "node", "grams")
        .join(members, "node")
        .where(F.col("id").eqNullSafe(F.col("first")))
        .select("component", "node", "copies", "grams", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("k"))
        .select("component", "node", "copies", "grams", "block", F.least("block", "k").alias("i"), F.greatest("block", "k").alias("j"))
    )
    links = placed.groupBy("component", "i", "j").applyInPandas(
        lambda rows: _links_of_block(rows, threshold), "node bigint, links bigint, to bigint"
    )
    links = stored(links, "ngram-links")
    classes = connected_components(links.select(F.col("node").alias("src"), F.col("to").alias("dst")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    known = nodes.select("node", "copies", "first").join(classes, "node", "left").join(counts, "node", "left")
    known = known.withColumn("component", F.coalesce("component", "node"))
    named = known.groupBy("component").agg(F.min("first").alias("class_id"))
    known = known.join(named, "component").select(
        "node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return (
        described.select("id", "node")
        .join(known, "node", "left")
        .select(
            F.col("id").alias(id_col),
            F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("class_id")).alias("class_id"),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
        )
    )


def keep_one_of_each_class(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents without near duplicates: of every class the one with the smallest id stays.

    Of rows that repeat an id one stays; rows with a null id all stay.
    """
    kept = similar_documents(docs, id_col, **options).where(F.col(id_col) == F.col("class_id")).select(id_col).distinct()
    first = F.row_number().over(Window.partitionBy(id_col).orderBy(F.lit(1)))
    named = docs.join(kept, id_col, "left_semi").withColumn("_row", first).where("_row = 1").drop("_row")
    return named.unionByName(docs.where(F.col(id_col).isNull()))
