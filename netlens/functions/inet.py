"""Native column expressions for IPv4 and IPv6 addresses and prefixes.

Spark has no address type, so an address or prefix is a struct

    struct<family:int, hi:bigint, lo:bigint, masklen:int>

built only from built-in expressions (regex, split, conv, shifts), so it
stays inside whole-stage code generation and never leaves the JVM.

* IPv4 keeps its 32-bit value in ``lo`` with ``hi = 0``.
* IPv6 keeps the upper and lower 64 bits in ``hi`` and ``lo`` as raw
  two's-complement bits.  Comparisons go through :func:`ukey`, which flips
  the sign bit so that signed order equals unsigned order.
* Host bits are kept: ``10.0.0.7/24`` stays distinct from ``10.0.0.0/24``.
  :func:`network` and :func:`broadcast` clear or set them.

Malformed text gives NULL.  Text is trimmed of surrounding white space first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_LONG = -(1 << 63)

_OCTET = "(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_V4 = rf"{_OCTET}(?:\.{_OCTET}){{3}}"
_V4_RE = rf"^{_V4}$"
_HEX = "[0-9a-fA-F]{1,4}"
# With "::", at most seven groups may stand; a dotted IPv4 tail takes the place of two.
_V6_SHORT = rf"(?!(?::*{_HEX}\b){{8}}|(?::*{_HEX}\b){{7}}\.)(?:{_HEX}(?::{_HEX})*)?::(?:(?:{_HEX}:)*(?:{_HEX}|{_V4}))?"
_V6 = rf"(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{6}}{_V4}|{_V6_SHORT})"
# Mask lengths up to 32 and 128, in one to three digits.
_V4_LEN = "(?:0?[0-2]?[0-9]|0?3[0-2])"
_V6_LEN = "(?:0?[0-9]{1,2}|1[01][0-9]|12[0-8])"
_ADDRESS_RE = rf"^\s*(?:{_V4}|{_V6})\s*\z"
_PREFIX_RE = rf"^\s*(?:{_V4}(?:/{_V4_LEN})?|{_V6}(?:/{_V6_LEN})?)\s*\z"
_WHITE_SPACE = " \t\n\x0b\f\r"

INET_TYPE = "struct<family:int,hi:bigint,lo:bigint,masklen:int>"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _long(v) -> Column:
    return F.lit(v).cast("bigint")


def shift_left(value: Column, bits: Column) -> Column:
    """``value << bits`` with a per-row bit count (bits in 0..63)."""
    return F.call_function("shiftleft", value, bits)


def low_bits(bits: Column) -> Column:
    """A long with the lowest ``bits`` bits set (bits in 0..64)."""
    return (
        F.when(bits <= 0, _long(0))
        .when(bits >= 64, _long(-1))
        .otherwise(F.call_function("shiftrightunsigned", _long(-1), 64 - bits))
    )


def ukey(x: Column) -> Column:
    """Map raw 64-bit words to signed longs that sort in unsigned order."""
    return x.bitwiseXOR(_long(MIN_LONG))


def _v6_digits(addr: Column) -> Column:
    """The 32 hexadecimal digits of valid lower-case IPv6 text, a dotted IPv4 tail read as zeros."""
    groups = F.regexp_replace(addr, r"[0-9]+\..*", "0:0")
    missing = F.repeat(F.lit("0:"), 8 - F.regexp_count(groups, F.lit("[0-9a-f]+")))
    full = F.replace(groups, F.lit("::"), F.concat(F.lit(":"), missing))
    padded = F.regexp_replace(full, "([0-9a-f]+):?", "000$1:")
    return F.regexp_replace(padded, ":?0*([0-9a-f]{4}):", "$1")


def _v4_value(octets: Column) -> Column:
    """The 32-bit number of four octet texts."""
    return (
        shift_left(F.element_at(octets, 1).cast("bigint"), F.lit(24))
        + shift_left(F.element_at(octets, 2).cast("bigint"), F.lit(16))
        + shift_left(F.element_at(octets, 3).cast("bigint"), F.lit(8))
        + F.element_at(octets, 4).cast("bigint")
    )


def with_inet(df: DataFrame, text_col: str, out: str, allow_mask: bool = True) -> DataFrame:
    """Add ``out``, the parsed address struct of ``text_col`` (NULL if malformed).

    ``a.b.c.d``, ``a.b.c.d/n``, IPv6 text and ``v6/n`` are accepted; a missing
    mask means a host (/32 or /128).  Host bits are kept.

    One pattern decides whether the text is valid, so a filter on ``out`` being
    there is pushed down as a match of the text, without the parsing.  The rest
    is split into successive projections so each sub-expression is computed once.
    """
    tmp = f"__{out}"
    t = F.col(f"{tmp}_t")
    df = df.withColumn(f"{tmp}_t", F.lower(F.btrim(text_col, F.lit(_WHITE_SPACE))))
    addr = F.substring_index(t, "/", 1) if allow_mask else t
    is_v6 = t.contains(":")
    # IPv6 text may end in a dotted IPv4 address, which fills its last 32 bits.
    df = df.withColumn(f"{tmp}_d", F.when(t.contains("."), F.split(F.substring_index(addr, ":", -1), r"\.")))
    df = df.withColumn(f"{tmp}_x", F.when(is_v6, _v6_digits(addr)))
    octets, digits = F.col(f"{tmp}_d"), F.col(f"{tmp}_x")

    def word(start: int) -> Column:
        return F.when(digits.isNull(), _long(0)).otherwise(F.conv(F.substring(digits, start, 16), 16, -10).cast("bigint"))

    masklen = F.when(is_v6, F.lit(128)).otherwise(F.lit(32))
    if allow_mask:
        masklen = F.when(t.contains("/"), F.substring_index(t, "/", -1).cast("int")).otherwise(masklen)
    value = F.when(
        F.col(text_col).rlike(_PREFIX_RE if allow_mask else _ADDRESS_RE),
        F.struct(
            F.when(is_v6, F.lit(6)).otherwise(F.lit(4)).alias("family"),
            word(1).alias("hi"),
            (word(17) + F.when(octets.isNull(), _long(0)).otherwise(_v4_value(octets))).alias("lo"),
            masklen.alias("masklen"),
        ),
    )
    return df.withColumn(out, value).drop(f"{tmp}_t", f"{tmp}_d", f"{tmp}_x")


def width(a) -> Column:
    a = _c(a)
    return F.when(a.family == 4, F.lit(32)).otherwise(F.lit(128))


def _host_masks(a: Column, masklen: Column | None = None):
    m = a.masklen if masklen is None else masklen
    hb = width(a) - m
    lo_mask = low_bits(F.least(hb, F.lit(64)))
    hi_mask = low_bits(F.greatest(hb - 64, F.lit(0)))
    return hi_mask, lo_mask


def network(a, masklen: Column | None = None) -> Column:
    """The prefix with host bits cleared (optionally at another mask length)."""
    a = _c(a)
    m = a.masklen if masklen is None else masklen
    hi_mask, lo_mask = _host_masks(a, m)
    return F.when(
        a.isNotNull(),
        F.struct(
            a.family.alias("family"),
            a.hi.bitwiseAND(F.bitwise_not(hi_mask)).alias("hi"),
            a.lo.bitwiseAND(F.bitwise_not(lo_mask)).alias("lo"),
            m.alias("masklen"),
        ),
    )


def broadcast(a) -> Column:
    """The last address of the prefix, as a host struct (full mask)."""
    a = _c(a)
    hi_mask, lo_mask = _host_masks(a)
    return F.when(
        a.isNotNull(),
        F.struct(
            a.family.alias("family"),
            a.hi.bitwiseOR(hi_mask).alias("hi"),
            a.lo.bitwiseOR(lo_mask).alias("lo"),
            width(a).alias("masklen"),
        ),
    ).cast(INET_TYPE)


def set_masklen(a, masklen) -> Column:
    a = _c(a)
    m = F.lit(masklen) if isinstance(masklen, int) else masklen
    return a.withField("masklen", m.cast("int"))


def prefix_size(a) -> Column:
    """Number of addresses in an IPv4 prefix (long); NULL for IPv6 beyond /65."""
    a = _c(a)
    hb = width(a) - a.masklen
    return F.when(hb <= 62, shift_left(_long(1), hb))


def contains(outer, inner) -> Column:
    """``inner <<= outer``: same family and inner lies within outer."""
    outer, inner = _c(outer), _c(inner)
    net = network(inner, outer.masklen)
    return (
        (outer.family == inner.family)
        & (outer.masklen <= inner.masklen)
        & (net.hi == network(outer).hi)
        & (net.lo == network(outer).lo)
    )


def _v4_text(lo: Column) -> Column:
    return F.concat_ws(
        ".",
        F.shiftrightunsigned(lo, 24).bitwiseAND(255),
        F.shiftrightunsigned(lo, 16).bitwiseAND(255),
        F.shiftrightunsigned(lo, 8).bitwiseAND(255),
        lo.bitwiseAND(255),
    )


def _compress_v6(padded: Column) -> Column:
    """``:g0:g1:...:g7:`` (groups without leading zeros) to RFC 5952 text."""
    out = padded
    for run in range(2, 9):
        pat = ":0" * run + ":"
        out = F.when(padded.contains(pat), F.regexp_replace(padded, r"^(.*?)(:0){" + str(run) + "}:", "$1::")).otherwise(out)
    out = F.regexp_replace(out, r"^:(?!:)", "")
    return F.regexp_replace(out, r"(?<!:):$", "")


def _v6_groups_text(hi: Column, lo: Column) -> Column:
    hx = F.concat(F.lpad(F.lower(F.hex(hi)), 16, "0"), F.lpad(F.lower(F.hex(lo)), 16, "0"))
    return F.concat(
        F.lit(":"),
        F.regexp_replace(F.regexp_replace(hx, "(.{4})(?!$)", "$1:"), r"(^|:)0{1,3}(?=[0-9a-f])", "$1"),
        F.lit(":"),
    )


def address_text(a) -> Column:
    """Canonical bare address text (host bits kept, mask dropped).

    ``a`` should be a column reference; the IPv6 text is built through one
    bound intermediate value so the expression stays small.
    """
    a = _c(a)
    v6 = F.element_at(F.transform(F.array(_v6_groups_text(a.hi, a.lo)), _compress_v6), 1)
    return F.when(a.family == 4, _v4_text(a.lo)).when(a.family == 6, v6)


def prefix_text(a) -> Column:
    """Canonical ``address/len`` text, host bits kept."""
    a = _c(a)
    return F.when(a.isNotNull(), F.concat(address_text(a), F.lit("/"), a.masklen.cast("string")))


def network_text(a) -> Column:
    return _bind(network(a), prefix_text)


def _bind(value: Column, fn) -> Column:
    """Evaluate ``value`` once and pass it to ``fn`` as a lambda variable."""
    return F.element_at(F.transform(F.array(value), fn), 1)


def next_address(a) -> Column:
    """The address after the prefix's broadcast; NULL past the family's end."""
    a = _c(a)
    return _bind(broadcast(a), _next_of_broadcast)


def _inc(x: Column) -> Column:
    """Raw 64-bit increment that wraps instead of raising under ANSI mode."""
    return F.when(x == _long((1 << 63) - 1), _long(MIN_LONG)).otherwise(x + 1)


def _next_of_broadcast(b: Column) -> Column:
    lo1 = _inc(b.lo)
    v4 = F.when(b.lo < _long((1 << 32) - 1), F.struct(F.lit(4).alias("family"), _long(0).alias("hi"), lo1.alias("lo"), F.lit(32).alias("masklen")))
    carry = b.lo == _long(-1)
    v6 = F.when(
        ~(carry & (b.hi == _long(-1))),
        F.struct(
            F.lit(6).alias("family"),
            F.when(carry, _inc(b.hi)).otherwise(b.hi).alias("hi"),
            lo1.alias("lo"),
            F.lit(128).alias("masklen"),
        ),
    )
    return F.when(b.family == 4, v4.cast(INET_TYPE)).when(b.family == 6, v6.cast(INET_TYPE))


def v4_from_long(value: Column, masklen=32) -> Column:
    m = F.lit(masklen) if isinstance(masklen, int) else masklen
    return F.struct(
        F.lit(4).alias("family"), _long(0).alias("hi"), value.cast("bigint").alias("lo"), m.cast("int").alias("masklen")
    ).cast(INET_TYPE)


def broadcast_text(a) -> Column:
    """Canonical bare text of the prefix's last address."""
    return _bind(broadcast(a), address_text)


def next_address_text(a) -> Column:
    """Canonical bare text of the address after the prefix; NULL past the end."""
    return _bind(next_address(a), address_text)
