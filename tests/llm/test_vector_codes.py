"""Vector codes against a plain version in Python integers."""

import math

from netlens.llm import jobs, vector_codes


def _plain(rows, parts=8, entries=16, rounds=6):
    """``{id: (code, error)}`` and the codebook's digest, for rows of distinct ids."""
    kept = {i: v for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    size = len(next(iter(kept.values()))) // parts
    cut = {i: [[math.floor(4096 * x) for x in v[p * size : (p + 1) * size]] for p in range(parts)] for i, v in kept.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, entry, strict=True)), e) for e, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            groups = {}
            for vector in cut.values():
                groups.setdefault(nearest(vector[p], books[p])[1], []).append(vector[p])
            for e, members in groups.items():
                books[p][e] = [sum(column) // len(members) for column in zip(*members, strict=True)]
    out = {}
    for i, vector in cut.items():
        found = [nearest(vector[p], books[p]) for p in range(parts)]
        out[i] = (bytes(e for _, e in found), sum(d for d, _ in found))
    return out, [x for book in books for entry in book for x in entry]


def _compress(spark, rows):
    table = spark.createDataFrame([(*r, r[0] and r[0] % 3) for r in rows], "vec_id long, embedding array<float>, label int")
    coded, codebook = vector_codes.compress_vectors(table.repartition(3))
    return coded.collect(), codebook


def test_codes_equal_a_plain_version(spark, sf001):
    rows = [(r.vec_id, r.embedding) for r in spark.read.parquet(f"{sf001}/embeddings.parquet").collect()]
    rows += [(-1, None), (-2, [*rows[0][1][1:], None]), (-3, [*rows[0][1][1:], float("nan")]), (-4, [*rows[0][1][1:], float("-inf")])]
    coded, codebook = _compress(spark, rows)
    want, numbers = _plain(rows)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded} == want
    assert [x for p in range(8) for x in codebook[:, p * 8 : p * 8 + 8].ravel().tolist()] == numbers


def test_odd_vectors(spark):
    rows = [(None, [1.0] * 8), (3, [2.0] * 8), (3, [2.0] * 8), (4, [1e30] * 8), (5, [0.5] * 9), (6, [])]
    coded, codebook = _compress(spark, rows)
    assert sorted((r.vec_id or 0, r.error) for r in coded) == [(0, 0), (3, 0), (3, 0), (4, 0)] and len(codebook) == 4
    assert _compress(spark, rows[:0])[0] == []


def test_errors_are_summed_by_label(spark, sf001):
    rows = jobs.embedding_codes(spark, sf001).collect()
    labels = {r.vec_id: r.label for r in spark.read.parquet(f"{sf001}/embeddings.parquet").select("vec_id", "label").collect()}
    totals = {}
    for r in rows:
        totals[labels[r.vec_id]] = totals.get(labels[r.vec_id], 0) + r.error
    assert all(r.label_error == totals[labels[r.vec_id]] and len(r.code) == 16 for r in rows)
    assert len({r.codebooks_sha256 for r in rows}) == 1
