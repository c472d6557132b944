"""Prefix and enrichment jobs against plain-Python versions on small tables."""

import datetime as dt
from collections import Counter

import pandas as pd
import pytest

from brute_inet import canonical, contains, network_int, parse, prefix_text
from netlens.jobs import prefixes

FOLDERS = ["sf001", "odd"]


def _t(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def _none(v):
    return None if v is None or (isinstance(v, float) and pd.isna(v)) or v is pd.NA else v


def _nets(folder):
    out = []
    for r in _t(folder, "asn_networks").itertuples():
        p = parse(r.network)
        if p is not None:
            number = _none(r.number)
            out.append((p, None if number is None else int(number), _none(r.organization)))
    return out


def _tie(n):
    p, number, org = n
    return (number is None, number or 0, org is None, org or "")


def _hosts(folder):
    pairs = set()
    for r in _t(folder, "ip_hosts").itertuples():
        p = parse(r.ip, allow_mask=False)
        if p is not None:
            pairs.add((int(r.id), p))
    return pairs


def _lpm(nets, addr):
    cands = [n for n in nets if contains(n[0], addr)]
    if not cands:
        return None
    return min(cands, key=lambda n: (-n[0][1],) + _tie(n))


@pytest.mark.parametrize("folder", FOLDERS)
def test_ip_asn_longest_prefix(spark, request, folder):
    tables = request.getfixturevalue(folder)
    nets = _nets(tables)
    want = Counter()
    for i, a in _hosts(tables):
        best = _lpm(nets, a)
        want[(i, canonical(a), best and best[1], best and best[2])] += 1
    got = Counter(tuple(r) for r in prefixes.ip_asn_longest_prefix(spark, tables).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_ip_asn_asof(spark, request, folder):
    tables = request.getfixturevalue(folder)
    nets = _nets(tables)
    rows = []
    for n in nets:
        p = n[0]
        rows.append(((p[0].version, network_int(p), p[1], int(p[0]), 0) + _tie(n), n))
    for i, a in _hosts(tables):
        rows.append(((a[0].version, int(a[0]), a[1], int(a[0]), 1), (i, a)))
    rows.sort(key=lambda x: x[0])
    want, prev = Counter(), None
    for key, item in rows:
        if key[4] == 0:
            if prev is None or prev[0][:5] != key[:5]:
                prev = (key, item)
            continue
        i, a = item
        hit = prev is not None and contains(prev[1][0], a)
        want[(i, canonical(a), prev[1][1] if hit else None, prev[1][2] if hit else None)] += 1
    got = Counter(tuple(r) for r in prefixes.ip_asn_asof(spark, tables).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_flow_asn_daily_traffic(spark, request, folder):
    tables = request.getfixturevalue(folder)
    nets = _nets(tables)
    flows = _t(tables, "flows")
    asn = {}
    for ip in flows["ip"].unique():
        p = parse(ip, allow_mask=False)
        best = _lpm(nets, p) if p is not None else None
        asn[ip] = best[1] if best else None
    flows["asn"] = flows["ip"].map(asn)
    flows["day"] = pd.to_datetime(flows["time"], utc=True).dt.floor("D")
    want = {}
    for (day, a), g in flows.groupby(["day", flows["asn"].astype("object").where(flows["asn"].notna(), "none")], dropna=False):
        both = g.dropna(subset=["bsc", "bcs"])
        key = (day.tz_convert("UTC").tz_localize(None).to_pydatetime(), None if a == "none" else int(a))
        want[key] = (int((both["bsc"] + both["bcs"]).sum()) if len(both) else None, len(g), g["ip"].nunique())
    got = {}
    for r in prefixes.flow_asn_daily_traffic(spark, tables).collect():
        got[(r.day.replace(tzinfo=None), r.asn_num)] = (r.bytes, r.flows, r.hosts)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_cidr_containment_join(spark, request, folder):
    tables = request.getfixturevalue(folder)
    nets = [(r.network, _none(r.number), parse(r.network)) for r in _t(tables, "asn_networks").itertuples()]
    geo = [(r.db_name, _none(r.cidr), _none(r.asn), parse(_none(r.cidr))) for r in _t(tables, "geo_prefixes").itertuples()]
    want = Counter()
    for network, number, p in nets:
        if p is None:
            continue
        for db, cidr, asn, g in geo:
            if g is not None and contains(g, p):
                want[(network, None if number is None else int(number), db, cidr, asn)] += 1
    got = Counter(tuple(r) for r in prefixes.cidr_containment_join(spark, tables).collect())
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_subnet_split(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = Counter()
    for r in _t(tables, "asn_networks").itertuples():
        p = parse(r.network)
        if p is None or p[0].version != 4:
            continue
        if p[1] >= 24:
            want[(r.network, 0, prefix_text(p))] += 1
            continue
        for i in range(2 ** (24 - p[1])):
            v = int(p[0]) + i * 256
            child = f"{'.'.join(str((v >> s) & 255) for s in (24, 16, 8, 0))}/24" if v < 2**32 else None
            want[(r.network, i, child)] += 1
    got = Counter(tuple(r) for r in prefixes.subnet_split(spark, tables).collect())
    assert got == want


RESERVED = [
    "0.0.0.0/8", "10.0.0.0/8", "100.64.0.0/10", "127.0.0.0/8", "169.254.0.0/16", "172.16.0.0/12",
    "192.0.0.0/24", "192.0.2.0/24", "192.31.196.0/24", "192.52.193.0/24", "192.88.99.0/24",
    "192.168.0.0/16", "192.175.48.0/24", "198.18.0.0/15", "198.51.100.0/24", "203.0.113.0/24",
    "240.0.0.0/4", "255.255.255.255/32",
]


@pytest.mark.parametrize("folder", FOLDERS)
def test_flag_reserved(spark, request, folder):
    tables = request.getfixturevalue(folder)
    blocks = [parse(b) for b in RESERVED]
    want = {}
    for c in _t(tables, "geo_prefixes")["cidr"].dropna():
        p = parse(c)
        if p is None:
            continue
        reserved = p[0].version == 4 and any(contains(b, p) for b in blocks)
        want[c.strip(" \t\n\x0b\x0c\r")] = "reserved_ip" if reserved else "public_ip"
    got = {r.cidr: r.ip_status for r in prefixes.flag_reserved(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_cidr_relation(spark, request, folder):
    tables = request.getfixturevalue(folder)
    geo = _t(tables, "geo_prefixes")

    def texts(source):
        out = {}
        for c in geo.loc[geo["db_name"] == source, "cidr"].dropna():
            p = parse(c)
            if p is not None and p[0].version == 4:
                out[c.strip(" \t\n\x0b\x0c\r")] = p
        return out

    want = {}
    for at, a in texts("feed_a").items():
        for bt, b in texts("ip2location").items():
            if network_int(a) == network_int(b) and a[1] == b[1]:
                want[(at, bt)] = "equals"
            elif contains(b, a):
                want[(at, bt)] = "is contained within"
            elif contains(a, b):
                want[(at, bt)] = "contains"
    got = {(r.a, r.b): r.relation for r in prefixes.cidr_relation(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_filter_source_family(spark, request, folder):
    tables = request.getfixturevalue(folder)
    want = Counter()
    for r in _t(tables, "geo_prefixes").itertuples():
        p = parse(_none(r.cidr))
        if r.db_name is not None and r.db_name != "geodb" and p is not None and p[0].version == 4:
            want[(r.db_name, _none(r.asn), r.cidr, _none(r.description))] += 1
    got = Counter(tuple(r) for r in prefixes.filter_source_family(spark, tables).collect())
    assert got == want


def _small_tables(spark, folder, **tables):
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


NETWORKS = ([("11.0.0.0/8", 1, "a"), ("11.0.0.0/24", 3, "c"), ("11.0.0.0/24", 2, "b"), ("bad", 4, "d")], "network string, number long, organization string")


def test_longest_prefix_keeps_repeated_and_unmatched_hosts(spark, tmp_path):
    hosts = [(1, "11.0.0.10"), (1, " 11.0.0.10"), (2, "11.0.0.10"), (3, "11.9.0.1"), (4, "12.0.0.1"), (4, "::1"), (5, None), (6, "host-a")]
    tables = _small_tables(spark, tmp_path, ip_hosts=(hosts, "id long, ip string"), asn_networks=NETWORKS)
    found = prefixes.ip_asn_longest_prefix(spark, tables)
    assert sorted(map(tuple, found.collect()), key=str) == [
        (1, "11.0.0.10", 2, "b"), (2, "11.0.0.10", 2, "b"), (3, "11.9.0.1", 1, "a"), (4, "12.0.0.1", None, None), (4, "::1", None, None)
    ]
    # Once for the distinct addresses that are looked up, once for the hosts that get the result.
    assert found._jdf.queryExecution().optimizedPlan().toString().count("Relation [id#") == 2


def test_daily_traffic_counts_hosts_without_an_address(spark, tmp_path):
    day = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)
    flows = [(day, ip, 1, b) for ip, b in [("11.0.0.10", 1), ("11.0.0.10", None), (" 11.0.0.10", 4), ("12.0.0.1", 1), ("host-a", 1), (None, 1), (None, 2)]]
    tables = _small_tables(spark, tmp_path, flows=(flows, "time timestamp, ip string, bsc long, bcs long"), asn_networks=NETWORKS)
    got = prefixes.flow_asn_daily_traffic(spark, tables).select("asn_num", "bytes", "flows", "hosts").collect()
    assert {tuple(r) for r in got} == {(2, 7, 3, 2), (None, 9, 4, 3)}
