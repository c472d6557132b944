"""Credentials in documents: known forms, and strings that only chance explains.

Long runs of letters, digits and a few marks are candidates.  The smallest
encoding that holds a candidate (hexadecimal, base 32, base 36, base 62 or base
64, the first three in either case) sets its alphabet, and three tests ask
whether its characters could be drawn evenly and independently from it:
chi-squared uniformity, runs about the middle of the alphabet, and serial
correlation.

Names and paths with a number in them are often too short for these tests to
tell from keys.  So each candidate that passes is also held against written
text: how often one character follows another in the whole corpus gives its
chance of having been written, and the ratio of that to its chance as a random
string is a p-value.  These are ranked over the corpus, apart for each length
class, and as many are reported as keep the share of false reports bounded.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netlens.llm.lines import stored
from netlens.llm.text_arrays import as_texts, join_texts, text_chunks

KINDS = ("assign", "access", "hex", "random")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
ASSIGN_HINTS = ("password", "passwd", "secret", "token", "api_key", "apikey")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX_DIGITS = "0123456789abcdef"
BASE_32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
BASE_36 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ0123456789"
BASE_62 = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
ENCODINGS = (
    *(HEX_DIGITS, HEX_DIGITS.upper(), BASE_32, BASE_32.lower(), BASE_36, BASE_36.lower()),
    *(BASE_62, BASE_62 + "+/", BASE_62 + "-_"),
)
MIN_ASSIGNED, MIN_ACCESS, MIN_HEX, MIN_RANDOM = 6, 20, 24, 20
RANDOM_CHARS = BASE_62 + "+/-_"
CLASSES = len(RANDOM_CHARS) + 1
LEAST_CHANCE = 1e-3
BINS = 400
BINS_PER_DECADE = 20


class Span(NamedTuple):
    start: int
    rank: int
    end: int


def _upper_tail(statistic: float, freedom: int) -> float:
    """Chance of a chi-squared value this high, by the cube-root approximation."""
    spread = 2 / (9 * freedom)
    return 0.5 * math.erfc(((statistic / freedom) ** (1 / 3) - (1 - spread)) / math.sqrt(2 * spread))


def encoding(token: str) -> str | None:
    """The smallest alphabet that holds a token of both letters and digits; words and numbers are in none."""
    if not any(c.isalpha() for c in token) or not any(c.isdigit() for c in token):
        return None
    return next((a for a in ENCODINGS if set(token) <= set(a)), None)


def randomness(token: str) -> float | None:
    """Joint p-value of the three tests, low if the token isn't random; None if it is in no encoding."""
    alphabet = encoding(token)
    if alphabet is None:
        return None
    size, n = len(alphabet), len(token)
    values = np.array([alphabet.index(c) for c in token])
    expected = n / size
    uniform = _upper_tail(float(((np.bincount(values, minlength=size) - expected) ** 2).sum() / expected), size - 1)
    high = values >= size / 2
    a, b = int(high.sum()), int(n - high.sum())
    runs = 1 + int((high[1:] != high[:-1]).sum())
    mean = 2 * a * b / n + 1
    spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
    in_runs = math.erfc(abs(runs - mean) / spread / math.sqrt(2)) if a and b else 2.0 ** (1 - n)
    centred = values - values.mean()
    power = float((centred**2).sum())
    serial = float((centred[1:] * centred[:-1]).sum()) / power if power else 1.0
    in_order = math.erfc(abs(serial + 1 / n) * math.sqrt(n) / math.sqrt(2))
    joint = -sum(math.log(max(p, 1e-300)) for p in (uniform, in_runs, in_order))
    return math.exp(-joint) * (1 + joint + joint**2 / 2)


def _char_classes(codes: np.ndarray) -> np.ndarray:
    """Place of each character in ``RANDOM_CHARS``; all others share the last class."""
    table = np.full(129, CLASSES - 1, np.int64)
    table[[ord(c) for c in RANDOM_CHARS]] = np.arange(CLASSES - 1)
    return table[np.minimum(codes, 128)]


def count_pairs(texts: list[str]) -> np.ndarray:
    """How often a character of one class follows one of another, as a square table."""
    counts = np.zeros(CLASSES**2, np.int64)
    for first, last in text_chunks(texts):
        kinds = _char_classes(join_texts(texts[first:last]).codes)
        counts += np.bincount(kinds[:-1] * CLASSES + kinds[1:], minlength=CLASSES**2)
    return counts.reshape(CLASSES, CLASSES)


def written_costs(pairs: np.ndarray) -> np.ndarray:
    """Negative logarithm of the chance of each next character in written text; no pair is impossible."""
    return -np.log((pairs + 0.5) / (pairs.sum(axis=1, keepdims=True) + 0.5 * CLASSES))


def decades_beyond_writing(token: str, costs: np.ndarray) -> float:
    """Negative decimal logarithm of a p-value for "this was written".

    Written strings reach a ratio of random to written chance of r at most once
    in r times, so one over the ratio is a p-value.
    """
    kinds = _char_classes(np.array([ord(c) for c in token]))
    before = np.concatenate(([CLASSES - 1], kinds[:-1]))
    ratio = float(costs[before, kinds].sum()) - len(token) * math.log(len(encoding(token) or RANDOM_CHARS))
    return max(ratio / math.log(10), 0.0)


def _runs(codes: np.ndarray, chars: str, least: int) -> list[tuple[int, int]]:
    """Maximal runs of the given characters, of ``least`` or more."""
    member = np.zeros(129, bool)
    member[[ord(c) for c in chars]] = True
    inside = member[np.minimum(codes, 128)]
    change = np.flatnonzero(np.diff(np.concatenate(([False], inside, [False])).astype(np.int8)))
    starts, ends = change[::2], change[1::2]
    long = ends - starts >= least
    return list(zip(starts[long].tolist(), ends[long].tolist(), strict=True))


def _known_spans(text: str) -> list[Span]:
    """Assigned secrets and access keys; the long hexadecimal runs come from the arrays."""
    found = []
    low = text.lower()
    if any(hint in low for hint in ASSIGN_HINTS):
        found += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    if "AKIA" in text:
        found += [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= MIN_ACCESS]
    return found


def scan_texts(texts: list[str], costs: np.ndarray) -> Iterator[tuple[list[Span], list[tuple[int, int, int, int]]]]:
    """For each text its known spans, and random candidates as start, end, length class and bin of the p-value.

    Candidates that the tests of randomness turn down get bin 0, a p-value of 1.
    """
    for first, last in text_chunks(texts):
        joined = join_texts(texts[first:last])
        known = [_known_spans(t) for t in texts[first:last]]
        candidates: list[list[tuple[int, int, int, int]]] = [[] for _ in known]
        for start, end in _runs(joined.codes, HEX_DIGITS, MIN_HEX):
            own = int(np.searchsorted(joined.starts, start, "right")) - 1
            shift = int(joined.starts[own])
            known[own].append(Span(start - shift, 2, end - shift))
        for start, end in _runs(joined.codes, RANDOM_CHARS, MIN_RANDOM):
            token = joined.text[start:end]
            chance = randomness(token)
            own = int(np.searchsorted(joined.starts, start, "right")) - 1
            begin, stop = start - int(joined.starts[own]), end - int(joined.starts[own])
            if chance is not None and not any(s.start < stop and begin < s.end for s in known[own]):
                score = min(BINS - 1, int(BINS_PER_DECADE * decades_beyond_writing(token, costs))) if chance >= LEAST_CHANCE else 0
                candidates[own].append((begin, stop, int(math.log2(end - start)), score))
        yield from zip((sorted(spans) for spans in known), candidates, strict=True)


def report_bins(counts: Iterable[tuple[int, int, int]], false_rate: float) -> dict[int, int]:
    """Per length class the lowest bin whose candidates are reported.

    ``counts`` holds length class, bin and number of candidates.  Bins stand
    for falling p-values; a class reports the most candidates for which the
    largest p-value stays below ``false_rate`` times their share of all.
    """
    table: dict[int, np.ndarray] = {}
    for size, score, number in counts:
        table.setdefault(size, np.zeros(BINS, np.int64))[score] += number
    out = {}
    for size, numbers in table.items():
        at_least = np.cumsum(numbers[::-1])[::-1]
        bound = false_rate * at_least / numbers.sum()
        passed = np.flatnonzero((10.0 ** (-np.arange(BINS) / BINS_PER_DECADE) <= bound) & (at_least > 0))
        out[size] = int(passed[0]) if len(passed) else BINS
    return out


def _digest(spans: list[Span]) -> str:
    return hashlib.sha256(",".join(f"{KINDS[s.rank]}:{s.start}:{s.end}" for s in spans).encode()).hexdigest()


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", false_rate: float = 0.05
) -> DataFrame:
    """Secrets of every document.

    Returns ``id_col``, ``n_assign``, ``n_access``, ``n_hex``, ``base_sha256``
    (digest of the known spans) and ``spans``: ``kind:start:end`` of all spans
    in order of start, joined by commas; offsets are code points, end
    exclusive.  A random string that overlaps a known span is not added.  A
    null text counts as empty and has no spans; repeated rows are scanned each.
    ``false_rate`` bounds the expected share of written strings among the random
    ones reported.
    """

    def count(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pairs = sum((count_pairs(as_texts(batch["text"])) for batch in batches), np.zeros((CLASSES, CLASSES), np.int64))
        seen = np.flatnonzero(pairs)
        yield pd.DataFrame({"pair": seen, "n": pairs.ravel()[seen]})

    counted = docs.select(F.col(text_col).alias("text")).mapInPandas(count, "pair int, n bigint").groupBy("pair").agg(F.sum("n"))
    pairs = np.zeros(CLASSES**2)
    for pair, number in counted.collect():  # at most CLASSES squared rows
        pairs[pair] = number
    costs = written_costs(pairs.reshape(CLASSES, CLASSES))

    def run(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for known, candidates in scan_texts(as_texts(batch["text"]), costs):
                counts = [sum(s.rank == k for s in known) for k in range(3)]
                found = [{"start": a, "end": b, "size": n, "score": p} for a, b, n, p in candidates]
                rows.append((*counts, _digest(known), [s._asdict() for s in known], found))
            names = ["n_assign", "n_access", "n_hex", "base_sha256", "known", "candidates"]
            out = pd.DataFrame(rows, columns=names)
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    kind = docs.schema[id_col].dataType.simpleString()
    scanned = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInPandas(
        run,
        f"id {kind}, n_assign bigint, n_access bigint, n_hex bigint, base_sha256 string, "
        "known array<struct<start:int,rank:int,end:int>>, "
        "candidates array<struct<start:int,end:int,size:int,score:int>>",
    )
    scanned = stored(scanned, "secret-candidates")
    counts = scanned.select(F.explode("candidates").alias("c")).groupBy("c.size", "c.score").count()
    bins = report_bins([tuple(r) for r in counts.collect()], false_rate)  # at most length classes x BINS rows
    limits = F.create_map(*[F.lit(x) for pair in [(-1, BINS), *bins.items()] for x in pair])
    random = F.transform(
        F.filter("candidates", lambda c: c["score"] >= limits[c["size"]]),
        lambda c: F.struct(c["start"], F.lit(3).alias("rank"), c["end"]),
    )
    spans = F.array_sort(F.concat("known", random))
    names = F.array(*[F.lit(k) for k in KINDS])
    written = F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["rank"]), s["start"], s["end"]))
    return scanned.select(
        F.col("id").alias(id_col), "n_assign", "n_access", "n_hex", "base_sha256", F.array_join(written, ",").alias("spans")
    )
