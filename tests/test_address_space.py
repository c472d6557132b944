"""Owners and traffic by address against plain Python over every host and address."""

import ipaddress
from collections import Counter, defaultdict

from brute_inet import parse
from netlens.jobs import prefixes, traffic
from netlens.operators import address_space as A


def _owners(rows):
    """``[(network, owner)]`` with the smallest owner of each valid prefix."""
    found = {}
    for text, owner in rows:
        p = parse(text)
        if p:
            network = ipaddress.ip_network((int(p[0]), p[1]) if p[0].version == 4 else (p[0].packed, p[1]), strict=False)
            name = str(owner).strip() if owner is not None else None
            found.setdefault(network, set()).update({name} - {None, "", "-"})
    return {n: min(names) if names else None for n, names in found.items()}


def _owner(networks, address):
    bits = address.max_prefixlen
    for n in range(bits, -1, -1):
        network = ipaddress.ip_network((int(address) if bits == 32 else address.packed, n), strict=False)
        if network in networks:
            return networks[network]
    return None


def _check_agreement(spark, flows, listings, found):
    by_source = defaultdict(list)
    for source, cidr, asn in listings:
        by_source[source].append((cidr, asn))
    sources = {s: _owners(rows) for s, rows in by_source.items()}
    hosts = Counter()
    for ip, bsc, bcs in flows:
        p = parse(ip, allow_mask=False)
        if p:
            hosts[p[0]] += 1
            hosts[p[0], "bytes"] += 0 if bsc is None or bcs is None else bsc + bcs
    want = defaultdict(lambda: [0, 0, 0, 0])
    for host in [h for h in hosts if not isinstance(h, tuple)]:
        named = sorted((s, o) for s, n in sources.items() if (o := _owner(n, host)))
        for i, (a, x) in enumerate(named):
            for b, y in named[i + 1 :]:
                sums = want[a, b]
                for k, v in enumerate((hosts[host], hosts[host, "bytes"])):
                    sums[2 * k] += v
                    sums[2 * k + 1] += v * (x == y)
    assert {(r.source_a, r.source_b): [r.flows, r.agreed_flows, r.bytes, r.agreed_bytes] for r in found} == want
    assert all(r.agreed_percent == (100.0 * r.agreed_bytes / r.bytes if r.bytes else None) for r in found)


def test_source_agreement(spark, sf001, odd):
    for folder in (sf001, odd):
        flows = spark.read.parquet(f"{folder}/flows.parquet").select("ip", "bsc", "bcs").collect()
        geo = spark.read.parquet(f"{folder}/geo_prefixes.parquet").select("db_name", "cidr", "asn").collect()
        _check_agreement(spark, flows, geo, prefixes.source_traffic_agreement(spark, folder).collect())


def test_ownership_changes_address_by_address(spark):
    listed = {"0.0.0.0/28": "1", "0.0.0.4/30": "2", "0.0.0.6/31": None, "0.0.0.32/28": "1", "255.255.255.240/28": "9", "::/126": "1"}
    announced = {"0.0.0.0/29": "1", "0.0.0.8/29": "1", "0.0.0.12/32": "3", "0.0.0.16/28": "4", "::2/128": "5"}
    frames = [
        spark.createDataFrame([(k, v) for k, v in side.items()], "cidr string, asn string").transform(A.owned_prefixes, "cidr", "asn")
        for side in (listed, announced)
    ]
    got = {}
    for r in A.ownership_changes(*frames).collect():
        first, last = ipaddress.ip_address(r.first), ipaddress.ip_address(r.last)
        for i in range(int(first), int(last) + 1):
            assert (first.version, i) not in got
            got[first.version, i] = (r.listed_owner, r.announced_owner)
    sides = [_owners(side.items()) for side in (listed, announced)]
    addresses = [*map(ipaddress.IPv4Address, [*range(64), *range(2**32 - 32, 2**32)]), *map(ipaddress.IPv6Address, range(16))]
    want = {(a.version, int(a)): tuple(_owner(side, a) for side in sides) for a in addresses}
    assert got == {k: v for k, v in want.items() if v[0] != v[1]}


def test_ownership_changes_of_the_tables(spark, sf001):
    rows = prefixes.ownership_changes(spark, sf001).collect()
    geo = spark.read.parquet(f"{sf001}/geo_prefixes.parquet").where("db_name = 'ip2location'").select("cidr", "asn").collect()
    networks = spark.read.parquet(f"{sf001}/asn_networks.parquet").select("network", "number").collect()
    listed = _owners(geo)
    smallest = {}
    for n, number in networks:
        if number is not None and n not in smallest or number is not None and number < smallest[n]:
            smallest[n] = number
    announced = _owners([(n, smallest.get(n)) for n, _ in networks])
    ranges = sorted((ipaddress.ip_address(r.first), ipaddress.ip_address(r.last), r.listed_asn, r.announced_asn) for r in rows if ":" not in r.first)
    for (_, last, *owners), (first, _, *following) in zip(ranges, ranges[1:], strict=False):
        assert last < first and (int(last) + 1 < int(first) or owners != following)
    for r in rows:
        for end in (r.first, r.last):
            assert (r.listed_asn, r.announced_asn) == (_owner(listed, ipaddress.ip_address(end)), _owner(announced, ipaddress.ip_address(end)))


def test_heavy_prefixes(spark, sf001):
    flows = spark.read.parquet(f"{sf001}/flows.parquet").select("ip", "bsc", "bcs").collect()
    rows = [(p[0], b, c) for ip, b, c in flows if (p := parse(ip, allow_mask=False))]
    inside = lambda a, n: ipaddress.ip_network((int(a) if a.version == 4 else a.packed, n), strict=False)
    want, left = {}, list(range(len(rows)))
    for v4, v6 in ((32, 128), (24, 64), (16, 48), (8, 32)):
        at = [inside(a, v4 if a.version == 4 else v6) for a, _, _ in rows]
        own = Counter(at[i] for i in left)
        heavy = {n for n, c in own.items() if 100 * c >= len(rows)}
        left = [i for i in left if at[i] not in heavy]
        for n in heavy:
            members = [b + c if b is not None and c is not None else None for (_, b, c), m in zip(rows, at, strict=True) if m == n]
            known = [x for x in members if x is not None]
            want[str(n)] = (own[n], len(members), sum(known) if known else None)
    assert want and {r.prefix: (r.own_flows, r.flows, r.bytes) for r in prefixes.heavy_prefixes(spark, sf001).collect()} == want


def test_application_reach(spark, sf001):
    exact = defaultdict(set)
    for r in spark.read.parquet(f"{sf001}/flows.parquet").selectExpr("site_id", "app_id", "unix_date(cast(time as date)) as d", "ip").collect():
        exact["day", r.site_id, r.app_id, r.d].add(r.ip)
        exact["all", None, r.app_id, None].add(r.ip)
    rows = traffic.app_reach_rollup(spark, sf001).selectExpr("grain", "site_id", "app_id", "unix_date(cast(time as date)) as d", "hosts").collect()
    errors = {tuple(r)[:4]: abs(r.hosts / len(exact[tuple(r)[:4]]) - 1) for r in rows}
    assert errors.keys() == exact.keys() and max(errors.values()) < 0.1
    assert sum(e <= 0.05 for e in errors.values()) >= 0.95 * len(errors)
