"""Source reconciliation against a plain-Python walk in address order."""

import bisect
import ipaddress
from collections import Counter, defaultdict

import pandas as pd
import pytest

from brute_inet import contains, network_int, parse
from netlens.jobs import prefixes

FOLDERS = ["sf001", "odd"]
WS = " \t\n\x0b\x0c\r"
RESERVED = [parse(b) for b in (
    "0.0.0.0/8", "10.0.0.0/8", "100.64.0.0/10", "127.0.0.0/8", "169.254.0.0/16", "172.16.0.0/12",
    "192.0.0.0/24", "192.0.2.0/24", "192.31.196.0/24", "192.52.193.0/24", "192.88.99.0/24",
    "192.168.0.0/16", "192.175.48.0/24", "198.18.0.0/15", "198.51.100.0/24", "203.0.113.0/24",
    "240.0.0.0/4", "255.255.255.255/32",
)]


def _rows(folder):
    geo = pd.read_parquet(f"{folder}/geo_prefixes.parquet")
    out = []
    for r in geo.itertuples():
        if r.db_name == "geodb" or r.db_name is None:
            continue
        p = parse(r.cidr)
        if p is None:
            continue
        anchor = r.db_name == "ip2location"
        key = (p[0].version, int(p[0]), 0 if anchor else 1, p[1] if anchor else 0)
        out.append(dict(db_name=r.db_name, asn=r.asn, cidr=r.cidr, description=r.description, p=p, anchor=anchor, key=key))
    anchor_keys = sorted(r["key"] for r in out if r["anchor"])
    for r in out:
        r["block_number"] = bisect.bisect_right(anchor_keys, r["key"])
    firsts = {}
    for r in out:
        if r["anchor"]:
            b = r["block_number"]
            rank = (r["asn"] is None, r["asn"] or "")
            if b not in firsts or rank < firsts[b][0]:
                firsts[b] = (rank, r)
    for r in out:
        r["the_anchor"] = firsts[r["block_number"]][1] if r["block_number"] in firsts else None
    return out


def _relation(p, a):
    if a is None or p[0].version != a[0].version:
        return None
    if network_int(p) == network_int(a) and p[1] == a[1]:
        return "equals"
    if contains(a, p):
        return "is contained within"
    if contains(p, a):
        return "contains"
    return None


@pytest.mark.parametrize("folder", FOLDERS)
def test_anchor_segments_and_carry(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = _rows(tables)
    want_seg = Counter((r["db_name"], r["cidr"], r["block_number"]) for r in rows)
    got_seg = Counter(tuple(x) for x in prefixes.anchor_segments(spark, tables).collect())
    assert got_seg == want_seg
    want_carry = Counter(
        (r["db_name"], r["cidr"], r["asn"], r["block_number"],
         r["the_anchor"]["cidr"] if r["the_anchor"] else None, r["the_anchor"]["asn"] if r["the_anchor"] else None)
        for r in rows
    )
    got_carry = Counter(tuple(x) for x in prefixes.carry_anchor(spark, tables).collect())
    assert got_carry == want_carry


@pytest.mark.parametrize("folder", FOLDERS)
def test_reconcile_and_block_agreement(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = _rows(tables)
    want = Counter()
    for r in rows:
        a = r["the_anchor"]
        rel = _relation(r["p"], a["p"]) if a else None
        same = a is not None and r["asn"] is not None and a["asn"] is not None and r["asn"] == a["asn"]
        reserved = r["p"][0].version == 4 and any(contains(b, r["p"]) for b in RESERVED)
        want[(r["db_name"], r["asn"], r["cidr"], r["description"], r["cidr"] if r["anchor"] else None,
              r["block_number"], rel, same, "reserved_ip" if reserved else "public_ip")] += 1
    status = prefixes.reconcile_sources(spark, tables)
    got = Counter(tuple(x) for x in status.collect())
    assert got == want

    blocks = defaultdict(lambda: [0, set(), set()])
    for r, n in want.items():
        if parse(r[2])[0].version != 4:
            continue
        b = blocks[r[5]]
        b[0] += n
        (b[1] if r[7] else b[2]).add(r[0])
    want_b = {k: (v[0], len(v[1]), len(v[2])) for k, v in blocks.items()}
    got_b = {x.block_number: (x.cidrs, x.istrue, x.isfalse) for x in prefixes.block_agreement(spark, tables).collect()}
    assert got_b == want_b


WEIGHTS = {"equals": 3, "contains": 2, "is contained within": 1}


def _voters(rows):
    out = []
    for r in rows:
        if r["p"][0].version != 4 or r["block_number"] < 1 or r["asn"] is None:
            continue
        a = r["the_anchor"]
        rel = _relation(r["p"], a["p"]) if a else None
        same = a is not None and a["asn"] is not None and r["asn"] == a["asn"]
        out.append((r["block_number"], r["asn"], r["db_name"], rel, same))
    return out


@pytest.mark.parametrize("folder", FOLDERS)
def test_asn_vote(spark, request, folder):
    tables = request.getfixturevalue(folder)
    per = defaultdict(lambda: defaultdict(lambda: [set(), 0, 0]))
    for block, asn, db, rel, same in _voters(_rows(tables)):
        e = per[block][asn]
        e[0].add(db)
        if rel is not None:
            e[1] += WEIGHTS[rel] if same else -WEIGHTS[rel]
            e[2] += 1
    want = {}
    for block, owners in per.items():
        cands = sorted(((-(len(e[0]) + abs(e[1])), asn) for asn, e in owners.items() if e[2] > 0))
        win = None
        if cands:
            win = cands[0]
            if win[1] == "-" and len(owners) > 1:
                others = [c for c in cands if c[1] != "-"]
                win = others[0] if others else None
        want[block] = (win[1], -win[0]) if win else (None, None)
    got = {r.block_number: (r.asn, r.score) for r in prefixes.asn_vote(spark, tables).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_consensus_owner_table(spark, request, folder):
    tables = request.getfixturevalue(folder)
    per, anchors = defaultdict(lambda: defaultdict(lambda: [set(), 0, False])), {}
    for r in _rows(tables):
        if r["block_number"] < 1 or r["asn"] is None:
            continue
        a = r["the_anchor"]
        anchors[r["block_number"]] = a["p"]
        e = per[r["block_number"]][r["asn"]]
        e[0].add(r["db_name"])
        rel = _relation(r["p"], a["p"])
        if rel is not None:
            e[1] += WEIGHTS[rel] if r["asn"] == a["asn"] else -WEIGHTS[rel]
            e[2] = True
    owned = defaultdict(list)
    for block, owners in per.items():
        ranked = sorted((-(len(dbs) + abs(total)), asn) for asn, (dbs, total, cast) in owners.items() if cast and asn != "-")
        if ranked:
            p = anchors[block]
            owned[ranked[0][1]].append(type(ipaddress.ip_network(p[0]))((network_int(p), p[1])))
    want = sorted(
        (asn, str(n)) for asn, nets in owned.items() for v in (4, 6)
        for n in ipaddress.collapse_addresses([n for n in nets if n.version == v])
    )
    assert want and sorted(map(tuple, prefixes.consensus_owner_table(spark, tables).collect())) == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_agreement_histogram(spark, request, folder):
    import hashlib

    tables = request.getfixturevalue(folder)
    blocks = {r.block_number: (r.cidrs, r.istrue, r.isfalse) for r in prefixes.block_agreement(spark, tables).collect()}
    groups = defaultdict(list)
    for b, (cidrs, t, f) in blocks.items():
        groups[(t, f)].append(b)
    total = len(blocks)
    want = {}
    for key, members in groups.items():
        sample = sorted(members, key=lambda b: hashlib.md5(f"7:{b}".encode()).hexdigest())[:3]
        want[key] = (len(members), len(members) * 100 // total, sample, blocks[sample[0]][0])
    got = {(r.istrue, r.isfalse): (r.blocks, r.percent, list(r.sample), r.sample_cidrs)
           for r in prefixes.agreement_histogram(spark, tables).collect()}
    assert got == want
