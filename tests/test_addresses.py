"""Address jobs checked against Python's ipaddress module on the sf0.01 tables."""

import ipaddress

import pandas as pd
import pytest

import brute_inet
from netlens.functions.inet import with_inet
from netlens.jobs import addresses


def _ip(text):
    if text is None:
        return None
    t = text.strip()
    if "/" in t:
        return None
    try:
        return ipaddress.ip_address(t)
    except ValueError:
        return None


def _net(text):
    if text is None:
        return None
    t = text.strip()
    if not t:
        return None
    try:
        return ipaddress.ip_interface(t)
    except ValueError:
        return None


def _table(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_inet_normalize(spark, folder, request):
    tables = request.getfixturevalue(folder)
    got = {r.raw: (r.family, r.canonical) for r in addresses.inet_normalize(spark, tables).collect()}
    raws = set(_table(tables, "ip_hosts")["ip"].tolist())
    assert set(got) == raws
    for raw in raws:
        a = _ip(raw)
        want = (None, None) if a is None else (a.version, str(a))
        assert got[raw] == want, raw


def test_inet_parts(spark, sf001):
    rows = addresses.inet_parts(spark, sf001).collect()
    texts = {c.strip() for c in _table(sf001, "geo_prefixes")["cidr"].dropna()}
    want = {}
    for t in texts:
        n = _net(t)
        if n is None:
            continue
        want[t] = (str(n.ip), n.network.prefixlen, n.version, str(n.network), str(n.network.broadcast_address))
    got = {r.cidr: (r.host, r.masklen, r.family, r.network, r.broadcast) for r in rows}
    assert got == want


def test_inet_arithmetic_and_octet_diff(spark, sf001):
    arith = {r.network: (r.size, r.next, r.as24) for r in addresses.inet_arithmetic(spark, sf001).collect()}
    diff = {r.network: r.matrix for r in addresses.octet_diff(spark, sf001).collect()}
    texts = {c.strip() for c in _table(sf001, "asn_networks")["network"]}
    want_a, want_d = {}, {}
    for t in texts:
        n = _net(t)
        if n is None or n.version != 4:
            continue
        nxt = int(n.network.broadcast_address) + 1
        want_a[t] = (
            n.network.num_addresses,
            str(ipaddress.IPv4Address(nxt)) if nxt < 2**32 else None,
            f"{n.ip}/24",
        )
        f, l = n.network.network_address.packed, n.network.broadcast_address.packed
        want_d[t] = [[f[p], l[p], p + 1, l[p] - f[p]] for p in range(4)]
    assert arith == want_a
    assert {k: [list(r) for r in v] for k, v in diff.items()} == want_d


def test_range_to_cidrs(spark, odd):
    got = {r.id: (r.first, r.last, list(r.cidrs)) for r in addresses.range_to_cidrs(spark, odd).collect()}
    hosts = _table(odd, "ip_hosts")
    want = {}
    for i, g in hosts.groupby("id"):
        vals = [a for a in (_ip(x) for x in g["ip"]) if a is not None and a.version == 4]
        if not vals:
            continue
        lo, hi = min(vals), max(vals)
        want[i] = (str(lo), str(hi), [str(n) for n in ipaddress.summarize_address_range(lo, hi)])
    assert got == want


def test_octet_block_sizes(spark, sf001):
    got = {r.octet: list(r.exps) for r in addresses.octet_block_sizes(spark, sf001).collect()}
    octets = {int(a) & 255 for a in (_ip(x) for x in _table(sf001, "ip_hosts")["ip"]) if a is not None and a.version == 4}
    want = {n: ([1, 2, 3, 4, 5, 6, 7] if n == 0 else [e for e in range(8) if (256 - n) >> e & 1]) for n in octets}
    assert got == want


def test_sort_by_address(spark, odd):
    got = [(r.pos, r.db_name, r.cidr, r.asn) for r in addresses.sort_by_address(spark, odd).collect()]
    geo = _table(odd, "geo_prefixes")
    rows = []
    for r in geo.itertuples():
        t = None if r.cidr is None else r.cidr.strip()
        n = _net(t)
        if n is None:
            continue
        asn = None if r.asn is None or (isinstance(r.asn, float)) else r.asn
        key = (n.version, int(n.network.network_address), n.network.prefixlen, int(n.ip), t,
               (r.db_name is None, r.db_name or ""), (asn is None, asn or ""))
        rows.append((key, r.db_name, t, asn))
    rows.sort(key=lambda x: x[0])
    want = [(i + 1, d, c, a) for i, (_, d, c, a) in enumerate(rows)]
    assert sorted(got) == want


def test_ipv6_with_a_dotted_tail(spark):
    texts = ["::ffff:1.2.3.4", "64:ff9b::192.0.2.1", "1:2:3:4:5:6:7.8.9.10/120", "::1.2.3.256", "1:2:3:4:5:6:7:1.2.3.4"]
    rows = with_inet(spark.createDataFrame([(t,) for t in texts], "t string"), "t", "a").collect()
    same = with_inet(spark.createDataFrame([("::ffff:102:304",)], "t string"), "t", "a").first()
    assert rows[0].a == same.a
    assert [r.a and r.a.family for r in rows] == [6, 6, 6, None, None]


def test_any_text_parses_as_in_plain_python(spark):
    hosts = ["1.2.3.4", "01.2.3.4", "1.2.3", "::", "::1", "1::", ":1", "1:", ":::", "1::2::3", "2001:DB8::7", "1:2:3:4:5:6:7::", "::2:3:4:5:6:7:8",
             "1:2:3:4:5:6:7:8", "1:2:3:4:5:6:7:8::", "1::2:3:4:5:6:7:8", "1:2:3:4:5:6:7", "12345::", "g::", "::4:5:6:7:8:1.2.3.4", "::3:4:5:6:7:8:1.2.3.4",
             "1.2.3.4::", "ffff:ffff:ffff:ffff:ffff:ffff:ffff:ffff", "host-a", ""]
    masks = ["", "/", "/0", "/008", "/32", "/032", "/33", "/128", "/129", "/0128", "/8/9", "/ 8", "/x"]
    texts = [None, *(f"{space}{h}{m}{space}" for h in hosts for m in masks for space in ("", " \t\n"))]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    for allow_mask in (True, False):
        for r in with_inet(df, "t", "a", allow_mask).collect():
            want = brute_inet.parse(r.t, allow_mask)
            got = r.a and (r.a.family, (r.a.hi % 2**64 << 64) + r.a.lo % 2**64, r.a.masklen)
            assert got == (want and (want[0].version, int(want[0]), want[1])), r.t


def test_keeping_valid_addresses_matches_the_text_without_parsing_it(spark, sf001):
    parsed = with_inet(spark.read.parquet(f"{sf001}/ip_hosts.parquet"), "ip", "a")
    for kept in (parsed.where("a is not null"), parsed.where("a.family = 4")):
        plan = kept._jdf.queryExecution().optimizedPlan().toString()
        condition = plan[plan.index("Filter ") : plan.index("Relation ")]
        assert "RLIKE" in condition and "split(" not in condition and "conv(" not in condition
