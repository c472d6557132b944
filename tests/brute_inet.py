"""Plain-Python address parsing for tests, by the same rules as the library."""

from __future__ import annotations

import ipaddress
import re

_WS = " \t\n\x0b\x0c\r"


def parse(text, allow_mask: bool = True):
    """(address, masklen) of trimmed text, or None when malformed."""
    if text is None:
        return None
    t = text.strip(_WS)
    if not t or t.count("/") > 1:
        return None
    addr, slash, m = t.partition("/")
    if slash and (not allow_mask or not re.fullmatch(r"[0-9]{1,3}", m)):
        return None
    if not re.fullmatch(r"[0-9a-fA-F.:]+", addr):
        return None
    try:
        a = ipaddress.ip_address(addr)
    except ValueError:
        return None
    ml = int(m) if slash else a.max_prefixlen
    if ml > a.max_prefixlen:
        return None
    return a, ml


def network_int(p) -> int:
    a, ml = p
    w = a.max_prefixlen
    return (int(a) >> (w - ml)) << (w - ml) if ml else 0


def contains(outer, inner) -> bool:
    """``inner`` lies within or equals ``outer`` (host bits ignored)."""
    (oa, om), (ia, im) = outer, inner
    if oa.version != ia.version or om > im:
        return False
    w = oa.max_prefixlen
    return (int(ia) >> (w - om)) == (int(oa) >> (w - om)) if om else True


def canonical(p) -> str:
    return str(p[0])


def prefix_text(p) -> str:
    return f"{p[0]}/{p[1]}"
