"""Prefix merging, exclusion and coverage against Python's ipaddress."""

import ipaddress
from collections import defaultdict

import pandas as pd
import pytest

from brute_inet import network_int, parse
from netlens.jobs import prefixes

FOLDERS = ["sf001", "odd"]
WS = " \t\n\x0b\x0c\r"


def _t(folder, name):
    return pd.read_parquet(f"{folder}/{name}.parquet")


def _net(p):
    return ipaddress.ip_network((network_int(p), p[1]))


def _collapse(nets):
    out = []
    for v in (4, 6):
        out += [str(n) for n in ipaddress.collapse_addresses([n for n in nets if n.version == v])]
    return out


def _minus(universe, nets):
    left = [universe]
    for n in nets:
        nxt = []
        for x in left:
            if n.supernet_of(x):
                continue
            nxt.extend(x.address_exclude(n) if x.supernet_of(n) else [x])
        left = nxt
    return [str(x) for x in ipaddress.collapse_addresses(left)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_cidr_merge(spark, request, folder):
    tables = request.getfixturevalue(folder)
    geo = _t(tables, "geo_prefixes")
    owners = defaultdict(list)
    for r in geo[geo["db_name"] == "ip2location"].itertuples():
        if r.asn is None or r.description is None:
            continue
        p = parse(r.cidr)
        if p is not None:
            owners[(r.asn, r.description)].append(_net(p))
    want = {k: _collapse(v) for k, v in owners.items()}
    got = {(r.asn, r.description): list(r.merged) for r in prefixes.cidr_merge(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_supernet_by_owner(spark, request, folder):
    tables = request.getfixturevalue(folder)
    owners = defaultdict(list)
    for r in _t(tables, "asn_networks").itertuples():
        p = parse(r.network)
        if p is not None:
            number = None if pd.isna(r.number) else int(r.number)
            owners[(number, r.organization)].append(_net(p))
    want = sorted(((k[0], k[1], n) for k, v in owners.items() for n in _collapse(v)), key=repr)
    got = sorted((tuple(r) for r in prefixes.supernet_by_owner(spark, tables).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_prefix_lists_by_owner(spark, request, folder):
    tables = request.getfixturevalue(folder)
    geo = _t(tables, "geo_prefixes")
    owners = defaultdict(list)
    for r in geo[geo["db_name"] == "ip2location"].itertuples():
        if r.description is not None and r.asn is not None:
            owners[(r.description, r.asn)].append(r.cidr)
    want = {k: sorted(v, key=lambda s: (s is None, (s or "").encode())) for k, v in owners.items()}
    got = {(r.as_name, r.asn): list(r.cidrs) for r in prefixes.prefix_lists_by_owner(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_cidr_exclude(spark, request, folder):
    tables = request.getfixturevalue(folder)
    nets = [_net(p) for p in (parse(c) for c in _t(tables, "geo_prefixes")["cidr"].dropna()) if p and p[0].version == 4]
    universes = set()
    for n in nets:
        first, last = int(n.network_address) >> 16, int(n.broadcast_address) >> 16
        universes.update(range(first, last + 1))
    want = {}
    for u in universes:
        uni = ipaddress.ip_network((u << 16, 16))
        want[str(uni)] = _minus(uni, [n for n in nets if n.overlaps(uni)])
    got = {r.universe: list(r.gaps) for r in prefixes.cidr_exclude(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_coverage_report(spark, request, folder):
    tables = request.getfixturevalue(folder)
    geo = _t(tables, "geo_prefixes")
    texts = {}
    for c in geo.loc[geo["db_name"] == "ip2location", "cidr"].dropna():
        p = parse(c)
        if p is not None and p[0].version == 4 and p[1] >= 8:
            texts[c.strip(WS)] = _net(p)
    by8 = defaultdict(list)
    for t, n in texts.items():
        by8[int(n.network_address) >> 24].append((t, n))
    want = {}
    for s8, items in by8.items():
        uni = ipaddress.ip_network((s8 << 24, 8))
        nets = [n for _, n in items]
        merged = [str(x) for x in ipaddress.collapse_addresses(nets)]
        covered = sum(ipaddress.ip_network(m).num_addresses for m in merged)
        want[str(uni)] = (2**24, 2**24 - sum(n.num_addresses for n in nets), 2**24 - covered, _minus(uni, nets), merged)
    got = {
        r.slash8: (r.ip_number_default, r.diff, r.uncovered, list(r.gaps), list(r.merged))
        for r in prefixes.coverage_report(spark, tables).collect()
    }
    assert got == want
