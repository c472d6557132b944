"""Prefix-table operators: containment joins, address enrichment, merge,
subtraction, coverage and splitting.

Containment (``inner <<= outer``) never runs as a theta join.  The inner side
is exploded over the distinct outer mask lengths of its family (a table of at
most 162 rows, broadcast), masked to each length, and equi-joined with the
outer networks on ``(family, masklen, hi, lo)``.  Interval work (merge,
exclude, coverage) uses islands: a running maximum of interval ends per group,
split first by an address bucket so a large owner is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions import inet as I
from netlens.functions import prefix_bits
from netlens.operators import ordered

MIN_LONG = I.MIN_LONG
MAX_LONG = (1 << 63) - 1

# Reserved IPv4 blocks: special-purpose and non-public address space.
RESERVED_V4 = [
    "0.0.0.0/8",
    "10.0.0.0/8",
    "100.64.0.0/10",
    "127.0.0.0/8",
    "169.254.0.0/16",
    "172.16.0.0/12",
    "192.0.0.0/24",
    "192.0.2.0/24",
    "192.31.196.0/24",
    "192.52.193.0/24",
    "192.88.99.0/24",
    "192.168.0.0/16",
    "192.175.48.0/24",
    "198.18.0.0/15",
    "198.51.100.0/24",
    "203.0.113.0/24",
    "240.0.0.0/4",
    "255.255.255.255/32",
]


def valid_prefixes(df: DataFrame, text_col: str, out: str = "p", family: int | None = None) -> DataFrame:
    """Rows whose ``text_col`` parses, with the parsed struct in ``out``."""
    parsed = I.with_inet(df, text_col, out).filter(F.col(out).isNotNull())
    if family is not None:
        parsed = parsed.filter(F.col(f"{out}.family") == family)
    return parsed


def _mask_lengths(outer: DataFrame, col: str) -> DataFrame:
    """Distinct (family, masklen) of a prefix column: at most 33 + 129 rows."""
    return outer.select(F.col(f"{col}.family").alias("__fam"), F.col(f"{col}.masklen").alias("__len")).distinct()


def masked_keys(inner: DataFrame, col: str, lengths: DataFrame) -> DataFrame:
    """Explode ``inner`` over the mask lengths not longer than its own mask.

    Adds ``__len`` and ``__net`` (the inner address masked to that length).
    """
    cand = inner.join(F.broadcast(lengths), F.col(f"{col}.family") == F.col("__fam")).filter(
        F.col("__len") <= F.col(f"{col}.masklen")
    )
    return cand.withColumn("__net", I.network(col, F.col("__len"))).drop("__fam")


def containment_join(inner: DataFrame, inner_col: str, outer: DataFrame, outer_col: str, how: str = "inner") -> DataFrame:
    """All pairs with ``inner_col`` within or equal to ``outer_col`` (host bits ignored)."""
    keyed = masked_keys(inner, inner_col, _mask_lengths(outer, outer_col))
    out_keyed = outer.withColumn("__onet", I.network(outer_col))
    cond = (
        (F.col("__net.family") == F.col("__onet.family"))
        & (F.col("__net.masklen") == F.col("__onet.masklen"))
        & (F.col("__net.hi") == F.col("__onet.hi"))
        & (F.col("__net.lo") == F.col("__onet.lo"))
    )
    return keyed.join(out_keyed, cond, how).drop("__net", "__onet", "__len")


def longest_prefix_match(
    addrs: DataFrame, addr_col: str, prefixes: DataFrame, prefix_col: str, payload: Sequence[str], tie: Sequence[Column]
) -> DataFrame:
    """The rows of ``addrs`` with the payload of the longest prefix that contains their address.

    ``tie`` orders equal-length candidates (smallest first).  Rows with no
    match get NULL payload.  Each distinct address is looked up once.
    """
    keyed = masked_keys(addrs.select(addr_col).distinct(), addr_col, _mask_lengths(prefixes, prefix_col))
    pref = prefixes.select(
        I.network(prefix_col).alias("__onet"), F.struct(*[F.col(c) for c in payload]).alias("__pay"), *[t.alias(f"__t{i}") for i, t in enumerate(tie)]
    )
    cond = (
        (F.col("__net.family") == F.col("__onet.family"))
        & (F.col("__net.masklen") == F.col("__onet.masklen"))
        & (F.col("__net.hi") == F.col("__onet.hi"))
        & (F.col("__net.lo") == F.col("__onet.lo"))
    )
    matched = keyed.join(pref, cond, "inner")
    rank = F.struct(
        (-F.col("__len")).alias("l"), *[F.col(f"__t{i}").alias(f"t{i}") for i in range(len(tie))]
    )
    best = matched.groupBy(addr_col).agg(F.min_by("__pay", rank).alias("__best"))
    return addrs.join(best, addr_col, "left").select(*addrs.columns, *[F.col(f"__best.{c}").alias(c) for c in payload])


def asof_prefix_match(
    addrs: DataFrame, addr_col: str, prefixes: DataFrame, prefix_col: str, payload: Sequence[str], tie: Sequence[Column]
) -> DataFrame:
    """Nearest preceding prefix in (family, network start, masklen, address) order.

    Addresses and prefixes are ordered together, a prefix before an address
    that ties; each address takes the nearest preceding prefix, and keeps its
    payload only if that prefix contains it.  Among prefixes with equal keys
    the smallest by ``tie`` wins.
    """
    distinct_addrs = addrs.select(addr_col).distinct()
    pref = prefixes.select(
        F.col(prefix_col).alias("__a"),
        I.network(prefix_col).alias("__n"),
        F.struct(*[F.col(c) for c in payload]).alias("__pay"),
        F.struct(*[t.alias(f"t{i}") for i, t in enumerate(tie)]).alias("__tie"),
    )
    best = pref.groupBy("__a").agg(F.min_by(F.struct("__n", "__pay"), "__tie").alias("__b"))
    pref_rows = best.select(
        F.col("__a").alias("__addr"), F.col("__b.__n").alias("__n"), F.col("__b.__pay").alias("__pay"), F.lit(0).alias("__kind")
    )
    addr_rows = distinct_addrs.select(
        F.col(addr_col).alias("__addr"), I.network(addr_col).alias("__n"), F.lit(None).cast(pref_rows.schema["__pay"].dataType).alias("__pay"), F.lit(1).alias("__kind")
    )
    both = pref_rows.unionByName(addr_rows)
    order = [
        F.col("__n.family"),
        I.ukey(F.col("__n.hi")),
        I.ukey(F.col("__n.lo")),
        F.col("__n.masklen"),
        I.ukey(F.col("__addr.hi")),
        I.ukey(F.col("__addr.lo")),
        F.col("__kind"),
    ]
    marked = F.when(F.col("__kind") == 0, F.struct(F.col("__n").alias("n"), F.col("__pay").alias("pay")))
    scanned = ordered.with_last_marked(both, order, marked, "__prev")
    res = scanned.filter(F.col("__kind") == 1).withColumn(
        "__hit", F.coalesce(I.contains(F.col("__prev.n"), F.col("__addr")), F.lit(False))
    )
    return res.select(
        F.col("__addr").alias(addr_col), *[F.when(F.col("__hit"), F.col(f"__prev.pay.{c}")).alias(c) for c in payload]
    )


# ---------------------------------------------------------------- intervals


def _interval_cols(p: Column) -> list[Column]:
    """Start and end of a prefix in unsigned-ordered form, plus family."""
    n = I.network(p)
    b = I.broadcast(p)
    return [
        p.family.alias("fam"),
        I.ukey(n.hi).alias("s_h"),
        I.ukey(n.lo).alias("s_l"),
        I.ukey(b.hi).alias("e_h"),
        I.ukey(b.lo).alias("e_l"),
    ]


def to_intervals(df: DataFrame, keys: Sequence[str], prefix_col: str) -> DataFrame:
    """Distinct (keys, fam, s_h, s_l, e_h, e_l) of the prefixes, host bits cleared."""
    return df.select(*keys, *_interval_cols(F.col(prefix_col))).distinct()


def _pred(h: Column, l: Column):
    """Previous address in unsigned-ordered form (undefined below zero)."""
    ph = F.when(l == F.lit(MIN_LONG), F.when(h == F.lit(MIN_LONG), h).otherwise(h - 1)).otherwise(h)
    pl = F.when(l == F.lit(MIN_LONG), F.lit(MAX_LONG)).otherwise(l - 1)
    return ph, pl


def _merge_level(iv: DataFrame, group: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*group).orderBy("s_h", "s_l", "e_h", "e_l")
    prev_max = F.max(F.struct("e_h", "e_l")).over(w.rowsBetween(Window.unboundedPreceding, -1))
    ph, pl = _pred(F.col("s_h"), F.col("s_l"))
    at_zero = (F.col("s_h") == F.lit(MIN_LONG)) & (F.col("s_l") == F.lit(MIN_LONG))
    new = prev_max.isNull() | (~at_zero & (F.struct(ph.alias("e_h"), pl.alias("e_l")) > prev_max))
    flagged = iv.withColumn("__new", F.when(new, 1).otherwise(0)).withColumn(
        "__isl", F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return flagged.groupBy(*group, "__isl").agg(
        F.min(F.struct("s_h", "s_l")).alias("__s"), F.max(F.struct("e_h", "e_l")).alias("__e")
    ).select(*group, "__s.s_h", "__s.s_l", "__e.e_h", "__e.e_l")


def merge_intervals(iv: DataFrame, keys: Sequence[str], common_bits: int = 0) -> DataFrame:
    """Union of intervals per (keys, fam) as disjoint, non-adjacent islands.

    The first pass merges within 1/256th slices of the address space so a
    large group is spread over many tasks; the second joins islands that
    cross slices.  Where all addresses of a group share their first
    ``common_bits``, the slices are cut by the eight bits after these.
    """
    bucket = F.when(F.col("fam") == 4, F.shiftrightunsigned(I.ukey(F.col("s_l")), max(24 - common_bits, 0))).otherwise(
        F.shiftrightunsigned(I.ukey(F.col("s_h")), max(56 - common_bits, 0))
    )
    first = _merge_level(iv.withColumn("__b", bucket), [*keys, "fam", "__b"])
    return _merge_level(first, [*keys, "fam"])


def _v4_blocks(s: Column, e: Column) -> Column:
    """Minimal aligned IPv4 blocks covering [s, e] as array<struct<lo, masklen>>."""

    def cands(b):
        k = I.shift_left(F.lit(1).cast("bigint"), b)
        first = I.shift_left(F.call_function("shiftright", s + k - 1, b), b)
        last = I.shift_left(F.call_function("shiftright", e + 1, b), b) - k
        return F.array(F.struct(first.alias("lo"), b.alias("b")), F.struct(last.alias("lo"), b.alias("b")))

    def keep(x):
        b = x["b"]
        k = I.shift_left(F.lit(1).cast("bigint"), b)
        inside = (x["lo"] >= s) & (x["lo"] + k - 1 <= e)
        pb = b + 1
        parent = I.shift_left(F.call_function("shiftright", x["lo"], pb), pb)
        parent_in = (b < 32) & (parent >= s) & (parent + I.shift_left(F.lit(1).cast("bigint"), pb) - 1 <= e)
        return inside & ~parent_in

    blocks = F.array_distinct(F.filter(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(32)), cands)), keep))
    return F.transform(
        F.array_sort(blocks), lambda x: F.struct(x["lo"].alias("lo"), (32 - x["b"]).alias("masklen"))
    )


def _v6_word(bits: str, start: int) -> Column:
    return F.expr(f"CAST(conv(substr({bits}, {start}, 64), 2, -10) AS BIGINT)")


def intervals_to_prefixes(iv: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Explode intervals (fam, s_h, s_l, e_h, e_l) into minimal prefix rows ``prefix``."""
    v4 = iv.filter(F.col("fam") == 4).select(
        *keep,
        F.explode(_v4_blocks(I.ukey(F.col("s_l")), I.ukey(F.col("e_l")))).alias("__b"),
    ).select(*keep, I.v4_from_long(F.col("__b.lo"), F.col("__b.masklen")).alias("prefix"))
    words = {name: [F.lpad(F.bin(I.ukey(F.col(f"{name}_{half}"))), 64, "0") for half in "hl"] for name in "se"}
    ends = [F.concat(F.lit("6"), *words[name]).alias(f"__{name}") for name in "se"]
    v6 = (
        iv.filter(F.col("fam") == 6)
        .select(*keep, *ends)
        .select(*keep, F.explode(F.expr(prefix_bits.covering("__s", "__e"))).alias("__b"))
        .select(*keep, F.expr(prefix_bits.first("__b")).alias("__a"), (F.length("__b") - 1).alias("__len"))
        .select(
            *keep,
            F.struct(F.lit(6).alias("family"), _v6_word("__a", 2).alias("hi"), _v6_word("__a", 66).alias("lo"), F.col("__len").alias("masklen"))
            .cast(I.INET_TYPE)
            .alias("prefix"),
        )
    )
    return v4.unionByName(v6)


def range_blocks_v4(first: Column, last: Column) -> Column:
    """Array of minimal IPv4 prefix structs covering ``first``..``last`` (longs)."""
    return F.transform(_v4_blocks(first, last), lambda x: I.v4_from_long(x["lo"], x["masklen"]))


def merge_prefixes(df: DataFrame, keys: Sequence[str], prefix_col: str) -> DataFrame:
    """Per group, the unique minimal prefix set with the same address union.

    Returns one row per (keys, merged prefix) with the prefix struct in ``prefix``.
    """
    return intervals_to_prefixes(merge_intervals(to_intervals(df, keys, prefix_col), keys), keys)


def sorted_prefix_texts(df: DataFrame, keys: Sequence[str], prefix_col: str, out: str) -> DataFrame:
    """Collect prefix texts per group in (family, address) order."""
    keyed = df.select(*keys, F.struct(
        F.col(f"{prefix_col}.family").alias("f"), I.ukey(F.col(f"{prefix_col}.hi")).alias("h"),
        I.ukey(F.col(f"{prefix_col}.lo")).alias("l"), F.col(f"{prefix_col}.masklen").alias("m"),
        I.prefix_text(prefix_col).alias("t"),
    ).alias("__x"))
    return keyed.groupBy(*keys).agg(F.transform(F.array_sort(F.collect_list("__x")), lambda x: x["t"]).alias(out))


# ---------------------------------------------------------------- universes


def universe_slices(prefixes: DataFrame, prefix_col: str, universe_len: int, keys: Sequence[str] = ()) -> DataFrame:
    """Clip IPv4 prefixes to each /``universe_len`` they overlap.

    Returns (keys, u, s, e): universe start and the clipped interval as longs.
    Prefixes shorter than the universe are exploded over the universes they
    span (at most 2^universe_len of them).
    """
    ub = 32 - universe_len
    p = F.col(prefix_col)
    base = prefixes.select(
        *keys,
        I.network(p).lo.alias("__s"),
        I.broadcast(p).lo.alias("__e"),
    ).distinct()
    first_u = F.shiftright("__s", ub)
    last_u = F.shiftright("__e", ub)
    exploded = base.withColumn("__u", F.explode(F.sequence(first_u, last_u)))
    u_start = F.shiftleft(F.col("__u"), ub)
    u_end = u_start + (1 << ub) - 1
    return exploded.select(
        *keys,
        u_start.alias("u"),
        F.greatest(F.col("__s"), u_start).alias("s"),
        F.least(F.col("__e"), u_end).alias("e"),
    )


def universe_coverage(slices: DataFrame, universe_len: int, keys: Sequence[str] = ()) -> DataFrame:
    """Per (keys, universe): merged islands, gap intervals and the uncovered count.

    Returns (keys, u, merged array<struct<s,e>>, gaps array<struct<s,e>>, uncovered).
    """
    size = 1 << (32 - universe_len)
    iv = slices.select(
        *keys,
        F.col("u"),
        F.lit(4).alias("fam"),
        F.lit(MIN_LONG).alias("s_h"),
        I.ukey(F.col("s")).alias("s_l"),
        F.lit(MIN_LONG).alias("e_h"),
        I.ukey(F.col("e")).alias("e_l"),
    )
    islands = merge_intervals(iv, [*keys, "u"], common_bits=universe_len).select(
        *keys, "u", F.struct(I.ukey(F.col("s_l")).alias("s"), I.ukey(F.col("e_l")).alias("e")).alias("__i")
    )
    merged = islands.groupBy(*keys, "u").agg(
        F.array_sort(F.collect_list("__i")).alias("merged"), F.sum(F.col("__i.e") - F.col("__i.s") + 1).alias("__cov")
    )
    # A gap opens at the universe's start or after an island, and closes before the next island or at the end.
    opens = F.concat(F.array("u"), F.transform("merged", lambda i: i["e"] + 1))
    closes = F.concat(F.transform("merged", lambda i: i["s"] - 1), F.array(F.col("u") + size - 1))
    between = F.zip_with(opens, closes, lambda s, e: F.struct(s.alias("s"), e.alias("e")))
    return merged.select(
        *keys,
        "u",
        "merged",
        F.filter(between, lambda g: g["s"] <= g["e"]).alias("gaps"),
        (F.lit(size) - F.col("__cov")).cast("bigint").alias("uncovered"),
    )


def intervals_to_texts(arr: Column) -> Column:
    """array<struct<s,e>> of IPv4 longs to the minimal prefix texts, in order."""
    blocks = F.flatten(F.transform(arr, lambda iv: _v4_blocks(iv["s"], iv["e"])))
    return F.transform(blocks, lambda x: I.prefix_text(I.v4_from_long(x["lo"], x["masklen"])))


# ---------------------------------------------------------------- splitting


def subnet_split(df: DataFrame, prefix_col: str, target_len: int, chunk: int = 4096) -> DataFrame:
    """Children of each IPv4 prefix at ``target_len``, starting at its own address.

    Adds ``pos`` (0-based) and ``child`` (struct).  Large fan-outs are
    exploded in two levels with a repartition between them, so one short
    prefix does not produce all its children in one task.
    """
    p = F.col(prefix_col)
    step_bits = 32 - target_len
    fan = F.when(p.masklen < target_len, I.shift_left(F.lit(1).cast("bigint"), target_len - p.masklen)).otherwise(F.lit(1).cast("bigint"))
    chunks = F.sequence(F.lit(0).cast("bigint"), F.floor((fan - 1) / chunk).cast("bigint"))
    lvl1 = df.withColumn("__fan", fan).withColumn("__chunk", F.explode(chunks))
    lvl1 = lvl1.repartition("__chunk", prefix_col) if chunk else lvl1
    lvl2 = lvl1.withColumn(
        "pos",
        F.explode(
            F.sequence(
                F.col("__chunk") * chunk,
                F.least(F.col("__chunk") * chunk + chunk - 1, F.col("__fan") - 1),
            )
        ),
    )
    child_lo = p.lo + F.col("pos") * (1 << step_bits)
    child = F.when(
        p.masklen < target_len,
        F.when(child_lo <= (1 << 32) - 1, I.v4_from_long(child_lo, F.lit(target_len))),
    ).otherwise(p)
    return lvl2.withColumn("child", child).drop("__fan", "__chunk")


def octet_block_exponents(n: Column) -> Column:
    """Exponents e of the 2^e blocks tiling n..255 (set bits of 256 - n); 0 gives 1..7."""
    return (
        F.when((n < 0) | (n > 255), F.lit(None))
        .when(n == 0, F.sequence(F.lit(1), F.lit(7)))
        .otherwise(F.filter(F.sequence(F.lit(0), F.lit(7)), lambda e: F.call_function("shiftright", 256 - n, e).bitwiseAND(1) == 1))
    )


def octet_matrix(first: Column, last: Column) -> Column:
    """4x4 matrix [first octet, last octet, position, difference] of two IPv4 longs."""

    def octet(v, p):
        return F.call_function("shiftright", v, F.lit(8 * (4 - p))).bitwiseAND(255).cast("int")

    return F.array(
        *[F.array(octet(first, p), octet(last, p), F.lit(p), octet(last, p) - octet(first, p)) for p in range(1, 5)]
    )


def reserved_flag(p: Column, reserved: Sequence[str] = RESERVED_V4) -> Column:
    """'reserved_ip' if the IPv4 prefix lies wholly inside a reserved block, else 'public_ip'."""
    conds = []
    for text in reserved:
        addr, ln = text.split("/")
        a, b, c, d = (int(x) for x in addr.split("."))
        start = (a << 24) | (b << 16) | (c << 8) | d
        ln_i = int(ln)
        mask_net = I.network(p, F.lit(ln_i))
        conds.append((p.masklen >= ln_i) & (mask_net.lo == F.lit(start).cast("bigint")))
    inside = F.lit(False)
    for c in conds:
        inside = inside | c
    return F.when((p.family == 4) & inside, F.lit("reserved_ip")).otherwise(F.lit("public_ip"))


def relation(a: Column, b: Column) -> Column:
    """'equals', 'is contained within' or 'contains' for a versus b; NULL if disjoint."""
    same = (a.family == b.family) & (I.network(a).hi == I.network(b).hi) & (I.network(a).lo == I.network(b).lo) & (a.masklen == b.masklen)
    return (
        F.when(same, F.lit("equals"))
        .when(I.contains(b, a), F.lit("is contained within"))
        .when(I.contains(a, b), F.lit("contains"))
    )
