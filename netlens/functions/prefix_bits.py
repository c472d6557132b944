"""Prefixes as texts of bits, in SQL expressions that need no Python workers.

A prefix is a ``4`` or ``6`` for its family, followed by its network's bits:
``10.0.0.0/8`` is ``400001010``.  Whole addresses of a family have texts of one
length, so they sort as the addresses do, a prefix contains what begins like
it, and splitting 128-bit ranges into prefixes is cutting and joining texts.

The functions here take and return SQL text, for SQL functions (whose bodies
can't call others inside a lambda) and for ``expr`` alike.
"""

from __future__ import annotations

from itertools import count

OCTET = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
V4 = rf"{OCTET}([.]{OCTET}){{3}}"

_names = count()


def let(value: str, body) -> str:
    """``body`` of a variable that holds ``value``, which is worked out once."""
    name = f"v{next(_names)}"
    return f"transform(array({value}), {name} -> {body(name)})[0]"


def _v4_tail_as_hex(addr: str) -> str:
    """IPv6 text with a dotted IPv4 tail, the tail rewritten as two hexadecimal groups."""

    def rewritten(o: str) -> str:
        pair = "lower(hex(CAST({o}[{a}] AS INT) * 256 + CAST({o}[{b}] AS INT)))"
        head = f"regexp_extract({addr}, '^(.*:)[^:]*$', 1)"
        return f"concat({head}, {pair.format(o=o, a=0, b=1)}, ':', {pair.format(o=o, a=2, b=3)})"

    octets = f"split(substring_index({addr}, ':', -1), '[.]')"
    return f"CASE WHEN {addr} RLIKE ':{V4}$' THEN {let(octets, rewritten)} ELSE {addr} END"


def _v6_address_bits(addr: str) -> str:
    """128 bits of IPv6 text, or NULL."""

    def groups(sides: str) -> str:
        def of(i: int) -> str:
            return f"CASE WHEN {sides}[{i}] = '' THEN CAST(array() AS ARRAY<STRING>) ELSE split({sides}[{i}], ':', -1) END"

        both = let(
            of(0),
            lambda a: let(of(1), lambda b: f"CASE WHEN size({a}) + size({b}) <= 7 THEN concat({a}, array_repeat('0', 8 - size({a}) - size({b})), {b}) END"),
        )
        return f"CASE size({sides}) WHEN 1 THEN split({sides}[0], ':', -1) WHEN 2 THEN {both} END"

    def bits(g: str) -> str:
        valid = f"size({g}) = 8 AND forall({g}, x -> x RLIKE '^[0-9a-f]{{1,4}}$')"
        return f"CASE WHEN {valid} THEN array_join(transform({g}, x -> lpad(conv(x, 16, 2), 16, '0')), '') END"

    return let(_v4_tail_as_hex(addr), lambda a: let(f"split({a}, '::', -1)", lambda sides: let(groups(sides), bits)))


def parse(text: str) -> str:
    """The bits of prefix or address text, host bits cleared; NULL if malformed.  White space around it is ignored."""

    def address_bits(addr: str) -> str:
        v4 = f"array_join(transform(split({addr}, '[.]'), x -> lpad(conv(x, 10, 2), 8, '0')), '')"
        return f"CASE WHEN {addr} RLIKE '^{V4}$' THEN {v4} WHEN {addr} LIKE '%:%' THEN {_v6_address_bits(addr)} END"

    def cut(parts: str, bits: str) -> str:
        family = f"CASE length({bits}) WHEN 32 THEN '4' ELSE '6' END"
        length = f"CAST({parts}[1] AS INT)"
        return f"""CASE WHEN size({parts}) = 1 THEN concat({family}, {bits})
            WHEN size({parts}) = 2 AND {parts}[1] RLIKE '^[0-9]{{1,3}}$' THEN
              CASE WHEN {length} <= length({bits}) THEN concat({family}, substr({bits}, 1, {length})) END END"""

    trimmed = rf"lower(regexp_replace({text}, r'^\s+|\s+$', ''))"
    return let(f"split({trimmed}, '/', -1)", lambda p: let(address_bits(f"{p}[0]"), lambda b: cut(p, b)))


def first(prefix: str) -> str:
    """The first address of a prefix, as bits."""
    return f"rpad({prefix}, CASE left({prefix}, 1) WHEN '4' THEN 33 ELSE 129 END, '0')"


def last(prefix: str) -> str:
    """The last address of a prefix, as bits."""
    return f"rpad({prefix}, CASE left({prefix}, 1) WHEN '4' THEN 33 ELSE 129 END, '1')"


def after(address: str) -> str:
    """The next address, as bits; NULL after the last one of a family."""
    return let(
        f"rtrim('1', {address})",
        lambda a: f"CASE WHEN length({a}) > 1 THEN rpad(concat(substr({a}, 1, length({a}) - 1), '1'), length({address}), '0') END",
    )


def before(address: str) -> str:
    """The address before, as bits; NULL before the first one of a family."""
    return let(
        f"concat(left({address}, 1), rtrim('0', substr({address}, 2)))",
        lambda a: f"CASE WHEN length({a}) > 1 THEN rpad(concat(substr({a}, 1, length({a}) - 1), '0'), length({address}), '1') END",
    )


def covering(start: str, end: str) -> str:
    """The fewest prefixes that cover the addresses from ``start`` to ``end``, in order.

    Up to the first bit that differs both ends lie in one prefix.  Its lower
    half is filled from ``start`` upwards: the largest prefix beginning there,
    then the upper sibling wherever the path to it goes down.  The upper half
    mirrors that.
    """

    def halves(fork: str) -> str:
        def end_of(address: str, filler: str) -> str:
            return f"rpad(rtrim('{filler}', {address}), greatest({fork}, length(rtrim('{filler}', {address}))), '{filler}')"

        def siblings(path: str, bit: str, other: str) -> str:
            steps = f"CASE WHEN length({path}) > {fork} THEN sequence({fork} + 1, length({path})) ELSE CAST(array() AS ARRAY<INT>) END"
            return f"transform(filter({steps}, i -> substr({path}, i, 1) = '{bit}'), i -> concat(substr({path}, 1, i - 1), '{other}'))"

        def joined(low: str, high: str) -> str:
            whole = f"length({low}) = {fork} AND length({high}) = {fork}"
            parts = f"concat(array({low}), reverse({siblings(low, '0', '1')}), {siblings(high, '1', '0')}, array({high}))"
            return f"CASE WHEN {whole} THEN array(substr({low}, 1, {fork} - 1)) ELSE {parts} END"

        return let(end_of(start, "0"), lambda low: let(end_of(end, "1"), lambda high: joined(low, high)))

    fork = f"array_min(filter(sequence(1, length({start})), i -> substr({start}, i, 1) <> substr({end}, i, 1)))"
    return f"CASE WHEN {start} = {end} THEN array({start}) ELSE {let(fork, halves)} END"


def islands(prefixes: str) -> str:
    """An array of prefixes, in any order, as the fewest ranges ``struct<s, e>`` of addresses, in order."""
    ranges = f"array_sort(transform(filter({prefixes}, p -> p IS NOT NULL), p -> struct({first('p')} AS s, {last('p')} AS e)))"
    kind = "struct<done:array<struct<s:string,e:string>>,s:string,e:string>"
    closed = "CASE WHEN a.s IS NULL THEN a.done ELSE array_append(a.done, struct(a.s AS s, a.e AS e)) END"
    return f"""aggregate({ranges}, CAST(struct(array(), NULL, NULL) AS {kind}),
        (a, r) -> CASE WHEN r.s <= a.e OR r.s = {after("a.e")} THEN struct(a.done AS done, a.s AS s, greatest(a.e, r.e) AS e)
                       ELSE struct({closed} AS done, r.s AS s, r.e AS e) END,
        a -> {closed})"""


def gaps(universe: str, islands_in_order: str) -> str:
    """The ranges of a prefix that no island touches."""
    kind = "struct<gaps:array<struct<s:string,e:string>>,next:string>"
    open_gap = f"a.next < i.s AND i.s <= {last(universe)}"
    inside = f"filter({islands_in_order}, i -> i.e >= {first(universe)} AND i.s <= {last(universe)})"
    return f"""aggregate({inside}, CAST(struct(array(), {first(universe)}) AS {kind}),
        (a, i) -> struct(
          CASE WHEN {open_gap} THEN array_append(a.gaps, struct(a.next AS s, {before("i.s")} AS e)) ELSE a.gaps END AS gaps,
          {after("i.e")} AS next),
        a -> CASE WHEN a.next <= {last(universe)} THEN array_append(a.gaps, struct(a.next AS s, {last(universe)} AS e)) ELSE a.gaps END)"""


def text(prefix: str) -> str:
    """Canonical ``address/length`` text of a prefix's bits."""

    def shortened(groups: str) -> str:
        """``:a:0:0:b:`` with its longest run of zeros, the first of equals, as ``::``."""
        runs = " ".join(
            f"WHEN contains({groups}, '{':0' * n}:') THEN regexp_replace({groups}, '^(.*?)(:0){{{n}}}:', '$1::')" for n in range(8, 1, -1)
        )
        return let(f"CASE {runs} ELSE {groups} END", lambda g: f"regexp_replace({g}, '^:(?!:)|(?<!:):$', '')")

    bits = f"substr({first(prefix)}, 2)"
    v4 = f"array_join(transform(sequence(1, 25, 8), i -> conv(substr({bits}, i, 8), 2, 10)), '.')"
    groups = f"concat(':', array_join(transform(sequence(1, 113, 16), i -> lower(conv(substr({bits}, i, 16), 2, 16))), ':'), ':')"
    return f"concat(CASE left({prefix}, 1) WHEN '4' THEN {v4} ELSE {let(groups, shortened)} END, '/', length({prefix}) - 1)"
