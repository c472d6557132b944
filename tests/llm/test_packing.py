"""Packing against the tokenizer library and the lower bound, and its plan against all combinations."""

import random
from collections import defaultdict
from itertools import product
from math import ceil
from zlib import crc32

import numpy as np
from tokenizers import Tokenizer

from netlens.llm import packing
from netlens.llm.jobs import word_tokenizer


def _check_packed(rows, capacity):
    """Every sequence is filled from 0 without gaps or overlaps; returns the number of sequences."""
    sequences = defaultdict(list)
    for r in rows:
        assert r.length * 4 == len(r.token_ids) and r.checksum == crc32(r.token_ids)
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(sequences)


def test_packed_ids_are_those_of_the_library(spark, sf001):
    docs = [tuple(r) for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()]
    odd = ["", None, " \n ", "I'D it's. x,y.. Áb İx \x1c , 12,5. <|endoftext|> e.g., ΣΣ  end", "copy", "copy", "word " * 9000]
    docs += [(None, odd[3])] + [(10_000 + i // 2, t) for i, t in enumerate(odd)]
    rows = packing.pack_documents(spark.createDataFrame(docs, "doc_id long, text string"), word_tokenizer()).collect()
    library = Tokenizer.from_str(word_tokenizer())
    want = defaultdict(int)
    for doc_id, text in docs:
        ids = [*library.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), 4096)):
            want[doc_id, piece, start, np.array(ids[start : start + 4096], "<u4").tobytes()] += 1
    got = defaultdict(int)
    for r in rows:
        got[r.doc_id, r.piece, r.start, bytes(r.token_ids)] += 1
    assert got == want
    assert _check_packed(rows, 4096) <= ceil(sum(r.length for r in rows) / 4096) + 1


def test_common_lengths_and_clashing_columns(spark):
    docs = [(i, "a " * (i % 3 * 5 + 3), "x") for i in range(3000)]
    table = spark.createDataFrame(docs, "doc_id long, text string, length string").repartition(7)
    rows = packing.pack_documents(table, word_tokenizer(), capacity=20).collect()
    assert len(rows) == 3000
    # 4, 9 and 14 tokens: 14 + 4, then 9 + 9.
    assert _check_packed(rows, 20) == 1500
    assert packing.pack_documents(table.limit(0), word_tokenizer()).count() == 0


def test_fullest_combination_equals_all_combinations():
    draw = random.Random(1)
    for _ in range(200):
        available = {draw.randint(1, 30): draw.randint(1, 4) for _ in range(4)}
        room = draw.randint(0, 60)
        totals = [sum(n * k for n, k in zip(available, ks, strict=True)) for ks in product(*[range(c + 1) for c in available.values()])]
        uses = packing.fullest(available, room)
        assert sum(n * k for n, k in uses.items()) == max(t for t in totals if t <= room)
        assert all(k <= available[n] for n, k in uses.items())
