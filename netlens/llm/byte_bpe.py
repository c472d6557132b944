"""Byte-level BPE encoding and decoding of whole documents.

Texts are cut into pieces without a regular expression.  Every code point has
a class, every class is a transition function of a small automaton, and the
functions are composed by an associative scan over the array, which yields the
automaton's state at every position.  Piece boundaries follow from the states
and the classes.  Each distinct piece is merged once per worker and cached.

The pieces are those of the split pattern
``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``
with the letters and numbers that the ``regex`` package knows, whose tables are newer than Python's.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.text_arrays import as_texts, join_texts, text_chunks

# White space as the split pattern's \s sees it.
WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

LETTER, NUMBER, SYMBOL, SPACE, OTHER_SPACE, APOSTROPHE, SHORT_END, R_OR_V, L, E, EDGE = range(11)
# States: an apostrophe here would start a piece; would not; one did; 'r or 'v; 'l; a contraction just ended.
OPEN, CLOSED, STARTED, SEEN_RV, SEEN_L, DONE = range(6)
SCAN_WIDTH = 32
MAX_CACHED_PIECES = 600_000
LONG_PIECE = 64


@lru_cache(maxsize=1)
def _classes() -> np.ndarray:
    table = np.full(0x110000, SYMBOL, np.uint8)
    every = "".join(map(chr, range(0x110000)))
    for pattern, kind in ((r"\p{L}+", LETTER), (r"\p{N}+", NUMBER)):
        for run in regex.finditer(pattern, every):
            table[run.start() : run.end()] = kind
    table[WHITE_SPACE] = OTHER_SPACE
    for chars, kind in ((" ", SPACE), ("'", APOSTROPHE), ("stmd", SHORT_END), ("rv", R_OR_V), ("l", L), ("e", E)):
        table[[ord(c) for c in chars]] = kind
    return table


def _next_state(state: int, kind: int) -> int:
    if kind in (SPACE, SYMBOL):
        return CLOSED
    if kind == APOSTROPHE:
        return CLOSED if state in (CLOSED, STARTED) else STARTED
    if state == STARTED:
        return {SHORT_END: DONE, R_OR_V: SEEN_RV, L: SEEN_L}.get(kind, OPEN)
    return DONE if (state, kind) in ((SEEN_RV, E), (SEEN_L, L)) else OPEN


@lru_cache(maxsize=1)
def _compositions() -> tuple[np.ndarray, np.ndarray]:
    """All functions that compositions of the classes' transitions give, and the table that composes two of them."""
    functions = list(dict.fromkeys(tuple(_next_state(s, kind) for s in range(6)) for kind in range(11)))
    known = {f: i for i, f in enumerate(functions)}
    for f in functions:
        for g in functions[:11]:
            both = tuple(g[s] for s in f)
            if both not in known:
                known[both] = len(functions)
                functions.append(both)
    compose = np.array([[known[tuple(g[s] for s in f)] for g in functions] for f in functions], np.uint8)
    return np.array(functions, np.uint8), compose


@lru_cache(maxsize=1)
def _function_of_class() -> np.ndarray:
    functions = [tuple(f) for f in _compositions()[0]]
    return np.array([functions.index(tuple(_next_state(s, kind) for s in range(6))) for kind in range(11)], np.uint8)


def _scan(ids: np.ndarray, compose: np.ndarray) -> np.ndarray:
    """Inclusive scan under composition: rows of fixed width at once, then their totals by the same scan."""
    n = len(ids)
    if n == 1:
        return ids
    rows = -(-n // SCAN_WIDTH)
    grid = np.zeros(rows * SCAN_WIDTH, np.uint8)
    grid[:n] = ids
    grid = np.ascontiguousarray(grid.reshape(rows, SCAN_WIDTH).T)
    for k in range(1, SCAN_WIDTH):
        grid[k] = compose[grid[k - 1], grid[k]]
    if rows > 1:
        before = _scan(grid[-1, :-1].copy(), compose)
        grid[:, 1:] = compose[before, grid[:, 1:]]
    return grid.T.reshape(-1)[:n]


def piece_starts(codes: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Positions where a piece starts; the separators at ``edges`` are pieces of their own."""
    kinds = _classes()[codes]
    kinds[edges] = EDGE
    functions, compose = _compositions()
    states = functions[_scan(_function_of_class()[kinds], compose), OPEN]
    group = np.array([0, 1, 2, 3, 3, 2, 0, 0, 0, 0, 4], np.uint8)[kinds]
    start = np.ones(len(codes) + 1, bool)
    start[1:-1] = group[1:] != group[:-1]
    solid = group < 3
    start[1:-1] |= kinds[:-1] == EDGE
    start[1:-1] &= ~((kinds[:-1] == SPACE) & solid[1:])
    last_space = np.flatnonzero((group[:-1] == 3) & solid[1:])
    start[last_space] = True
    done = np.flatnonzero(states == DONE)
    start[done - (states[done - 1] != STARTED)] = False
    start[done + 1] = True
    return np.flatnonzero(start[:-1])


class ByteBpe:
    """Merges pieces by a vocabulary of ``{token bytes: rank}``."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.size = max(ranks.values()) + 1
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left * self.size + right] = rank
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)
        self.cache: dict[str, bytes] = {}

    @classmethod
    def from_file(cls, path: str) -> ByteBpe:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)})

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * self.size + right
        at = np.minimum(np.searchsorted(self.pair_keys, keys), len(self.pair_keys) - 1)
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], self.size)

    def _merge_long(self, piece: bytes) -> list[int]:
        """One long piece: a heap of pairs over a linked list, in n log n steps."""
        ids: list[int | None] = self.byte_ids[np.frombuffer(piece, np.uint8)].tolist()
        after, before = [*range(1, len(ids) + 1)], [*range(-1, len(ids) - 1)]
        first = self._pair_rank(np.array(ids[:-1]), np.array(ids[1:])).tolist()
        heap = [(rank, i, ids[i], ids[i + 1]) for i, rank in enumerate(first) if rank < self.size]
        heapq.heapify(heap)

        def push(i: int) -> None:
            if i >= 0 and after[i] < len(ids):
                rank = self.ranks.get(self.tokens[ids[i]] + self.tokens[ids[after[i]]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, ids[i], ids[after[i]]))

        while heap:
            rank, i, left, right = heapq.heappop(heap)
            j = after[i]
            if ids[i] != left or j >= len(ids) or ids[j] != right:
                continue
            ids[i], ids[j], after[i] = rank, None, after[j]
            if after[j] < len(ids):
                before[after[j]] = i
            push(i)
            push(before[i])
        return [i for i in ids if i is not None]

    def merge(self, pieces: Sequence[bytes]) -> list[bytes]:
        """Token ids of each piece as little-endian unsigned 32-bit integers; short pieces merge side by side."""
        out: list[bytes] = [b""] * len(pieces)
        short = []
        for i, piece in enumerate(pieces):
            if piece in self.ranks:
                out[i] = self.ranks[piece].to_bytes(4, "little")
            elif len(piece) > LONG_PIECE:
                out[i] = np.array(self._merge_long(piece), "<u4").tobytes()
            else:
                short.append(i)
        if not short:
            return out
        sizes = np.array([len(pieces[i]) for i in short])
        ids = self.byte_ids[np.frombuffer(b"".join(pieces[i] for i in short), np.uint8)]
        owner = np.repeat(np.array(short), sizes)
        rank = np.full(len(ids), self.size)
        rank[:-1] = np.where(owner[:-1] == owner[1:], self._pair_rank(ids[:-1], ids[1:]), self.size)
        while len(ids):
            heads = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            counts = np.diff(np.append(heads, len(ids)))
            lowest = np.minimum.reduceat(rank, heads)
            ended = lowest == self.size
            if ended.any():
                packed, done = ids.astype("<u4").tobytes(), heads[ended]
                for piece, a, b in zip(owner[done].tolist(), (4 * done).tolist(), (4 * (done + counts[ended])).tolist(), strict=True):
                    out[piece] = packed[a:b]
                live = np.repeat(~ended, counts)
                ids, owner, rank = ids[live], owner[live], rank[live]
                continue
            hits = np.flatnonzero(rank == np.repeat(lowest, counts))
            hits = hits[np.concatenate(([True], owner[hits[1:]] != owner[hits[:-1]]))]
            ids[hits] = rank[hits]
            keep = np.ones(len(ids), bool)
            keep[hits + 1] = False
            moved = hits - np.arange(len(hits))
            ids, owner, rank = ids[keep], owner[keep], rank[keep]
            for at in (moved, moved[moved > 0] - 1):
                inside = at[at + 1 < len(ids)]
                rank[at] = self.size
                inside = inside[owner[inside] == owner[inside + 1]]
                rank[inside] = self._pair_rank(ids[inside], ids[inside + 1])
        return out

    def encode(self, texts: Sequence[str]) -> Iterator[tuple[bytes, np.ndarray]]:
        """For each text its token ids and the character offset of each piece in it."""
        for first, last in text_chunks(texts):
            joined = join_texts(texts[first:last])
            starts = piece_starts(joined.codes, joined.ends)
            text, at = joined.text, starts.tolist()
            pieces = [text[a:b] for a, b in zip(at, [*at[1:], len(text)], strict=True)]
            if len(self.cache) > MAX_CACHED_PIECES:
                self.cache.clear()
            new = [piece for piece in set(pieces) if piece not in self.cache]
            found = self.merge([piece.encode("utf-8", "surrogatepass") for piece in new])
            self.cache.update(zip(new, found, strict=True))
            from_piece = np.searchsorted(starts, joined.starts)
            to_piece = np.searchsorted(starts, joined.ends)
            for a, b, begin in zip(from_piece.tolist(), to_piece.tolist(), joined.starts.tolist(), strict=True):
                yield b"".join(map(self.cache.__getitem__, pieces[a:b])), starts[a:b] - begin

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def encode_documents(
    docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Encode every text and decode the ids again.

    Returns one row per input row: ``id_col``, ``n_tokens`` long, ``token_ids``
    binary (little-endian unsigned 32-bit), ``piece_offsets`` binary (the same
    type: where each piece starts, in code points) and ``decoded`` binary.  A
    null text counts as empty and gives no tokens.  Repeated rows are encoded
    each; other columns are ignored.  The vocabulary (a fixed file of some
    hundred kilobytes) is broadcast.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)
    held: dict[str, ByteBpe] = {}

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe = held.setdefault("bpe", ByteBpe(shared.value))
        for batch in batches:
            texts = as_texts(batch["text"])
            done, size, rows = 0, 0, []
            for ids, offsets in bpe.encode(texts):
                rows.append((len(ids) // 4, ids, offsets.astype("<u4").tobytes(), bpe.decode(ids)))
                size += len(ids)
                if size > 4_000_000 or done + len(rows) == len(texts):
                    out = pd.DataFrame(rows, columns=["n_tokens", "token_ids", "piece_offsets", "decoded"])
                    out.insert(0, "id", batch["id"].iloc[done : done + len(rows)].to_numpy())
                    yield out
                    done, size, rows = done + len(rows), 0, []

    kind = docs.schema[id_col].dataType.simpleString()
    schema = f"id {kind}, n_tokens bigint, token_ids binary, piece_offsets binary, decoded binary"
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInPandas(run, schema).withColumnRenamed("id", id_col)


def token_digests(encoded: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Token count and SHA-256 digests of the ids and of the decoded bytes."""
    return encoded.select(
        id_col,
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
