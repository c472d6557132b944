"""The SQL function surface against the DataFrame jobs and Python's ipaddress."""

import ipaddress
import random
import time

import pandas as pd
import pytest

from netlens.jobs import prefixes, sql_surface
from netlens.plans import sql_functions


def test_subnet_table_function_matches_split_job(spark, sf001):
    sql_functions.register_table_functions(spark)
    spark.read.parquet(f"{sf001}/asn_networks.parquet").createOrReplaceTempView("asn_networks")
    via_sql = sorted((r.network, r.child) for r in spark.sql(sql_surface.SUBNETS_SQL).collect())
    via_job = sorted((r.network, r.child) for r in prefixes.subnet_split(spark, sf001).collect())
    assert via_sql == via_job


def test_owner_slices_merge_and_gaps(spark, sf001):
    got = {(r.number, r.universe): (list(r.merged), list(r.gaps)) for r in sql_surface.sql_scalar_functions(spark, sf001).collect()}
    nets = pd.read_parquet(f"{sf001}/asn_networks.parquet")
    groups: dict = {}
    for r in nets.itertuples():
        try:
            n = ipaddress.ip_network(r.network.strip(), strict=False)
        except ValueError:
            continue
        if n.version != 4:
            continue
        u = ipaddress.ip_network((int(n.network_address) & ~0xFFFF, 16))
        key = (None if pd.isna(r.number) else int(r.number), str(u))
        groups.setdefault(key, []).append(n)
    want = {}
    for (number, u), members in groups.items():
        universe = ipaddress.ip_network(u)
        left = [universe]
        for n in members:
            nxt = []
            for x in left:
                if n.supernet_of(x):
                    continue
                nxt.extend(x.address_exclude(n) if x.supernet_of(n) else [x])
            left = nxt
        want[(number, u)] = (
            [str(x) for x in ipaddress.collapse_addresses(members)],
            [str(x) for x in ipaddress.collapse_addresses(left)],
        )
    assert got == want


def test_scalar_sql_functions(spark):
    sql_functions.register_scalar_functions(spark)
    row = spark.sql(
        """SELECT octet_block_sizes(0) AS a, octet_block_sizes(200) AS b,
                  octet_diff('1.3.0.0', '1.5.255.255') AS m,
                  v4_first('10.1.2.3/22') AS f, v4_last('10.1.2.3/22') AS l,
                  profile_distance(array(80L, 443L), array(array_repeat(1D, 9), array_repeat(2D, 9)),
                                   array(443L), array(array_repeat(2D, 9))) AS d,
                  inet_merge(array('10.0.0.0/25', '10.0.0.128/25', '10.0.2.0/24')) AS mg,
                  inet_exclude('10.0.0.0/24', array('10.0.0.0/25')) AS ex"""
    ).first()
    assert list(row.a) == [1, 2, 3, 4, 5, 6, 7]
    assert list(row.b) == [e for e in range(8) if (56 >> e) & 1]
    assert [list(x) for x in row.m] == [[1, 1, 1, 0], [3, 5, 2, 2], [0, 255, 3, 255], [0, 255, 4, 255]]
    assert (row.f, row.l) == ("10.1.0.0", "10.1.3.255")
    assert abs(row.d - 3.0) < 1e-12
    assert list(row.mg) == ["10.0.0.0/24", "10.0.2.0/24"]
    assert list(row.ex) == ["10.0.0.128/25"]


def test_owner_vote_over_json(spark):
    sql_functions.register_scalar_functions(spark)
    # Made-up ballots and source counts, with the owner that the rules elect.
    cases = [
        ('[{"asn":"A","votes":{"true_equals":1}},{"asn":"B","votes":{"false_contains":2}}]',
         '[{"asn":"A","count_dbname":1},{"asn":"B","count_dbname":1}]', "B"),
        ('[{"asn":"B","votes":{"true_equals":1}},{"asn":"A","votes":{"false_equals":1}}]',
         '[{"asn":"A","count_dbname":1},{"asn":"B","count_dbname":1}]', "A"),
        ('[{"asn":"-","votes":{"true_equals":5}},{"asn":"C","votes":{"true_contains":1}}]',
         '[{"asn":"-","count_dbname":3},{"asn":"C","count_dbname":1}]', "C"),
        ('[{"asn":"-","votes":{"true_equals":1}}]', '[{"asn":"-","count_dbname":1}]', "-"),
        ('[{"asn":"-","votes":{"true_equals":1}}]', '[{"asn":"-","count_dbname":1},{"asn":"D","count_dbname":1}]', None),
        ('[{"asn":"A","votes":{"true_equals":9}},{"asn":"A","votes":{"true_equals":1}},{"asn":"B","votes":{"true_equals":2}}]',
         '[{"asn":"A","count_dbname":1},{"asn":"B","count_dbname":1}]', "B"),
        ('[{"asn":"A","votes":{"true_near":1}}]', '[{"asn":"A","count_dbname":1}]', None),
        ("[]", '[{"asn":"A","count_dbname":1}]', None),
        ('[{"asn":"A","votes":', '[{"asn":"A","count_dbname":1}]', None),
        (None, '[{"asn":"A","count_dbname":1}]', None),
    ]
    rows = spark.createDataFrame([(i, *c[:2]) for i, c in enumerate(cases)], "i int, ballots string, counts string")
    got = {r.i: r.owner for r in rows.selectExpr("i", "elect_owner(ballots, counts) AS owner").collect()}
    assert got == {i: c[2] for i, c in enumerate(cases)}


def _network(text):
    try:
        return ipaddress.ip_network(str(text).strip(), strict=False)
    except ValueError:
        return None


def _merged(texts):
    nets = [n for n in map(_network, texts) if n]
    return [str(m) for v in (4, 6) for m in ipaddress.collapse_addresses([n for n in nets if n.version == v])]


def test_merge_and_exclusion_equal_ipaddress(spark):
    draw, cases = random.Random(4), []
    for _ in range(150):
        v6 = draw.random() < 0.5
        bits, base = (128, 0x20010DB8 << 96) if v6 else (32, 10 << 24)
        lengths = [draw.randint(bits - 8, bits) for _ in range(draw.randint(0, 12))]
        nets = [f"{ipaddress.ip_address(base + draw.getrandbits(7))}/{n}" for n in lengths]
        cases.append((f"{ipaddress.ip_address(base)}/{bits - 7}", [*nets, draw.choice([None, "x", "1.2.3.4", "::/0", "0.0.0.0/0", " fe80::/10 "])]))
    cases += [("::/0", ["8000::/1"]), ("0.0.0.0/0", ["255.255.255.255/32", "0.0.0.0"]), ("bad", ["::"]), (None, None), ("10.0.0.0/8", [])]
    sql_functions.register_scalar_functions(spark)
    rows = spark.createDataFrame(cases, "u string, c array<string>").selectExpr("u", "c", "inet_merge(c) AS m", "inet_exclude(u, c) AS x").collect()
    for r in rows:
        assert r.m == (None if r.c is None else _merged(r.c))
        universe = _network(r.u) if r.u else None
        left = [universe] if universe else []
        for n in filter(None, map(_network, r.c or [])):
            if universe and n.version == universe.version:
                left = [y for x in left if not n.supernet_of(x) for y in (x.address_exclude(n) if x.supernet_of(n) else [x])]
        assert r.x == (_merged(left) if universe else None)


def test_supernetting_of_any_table(spark):
    rows = [(1, "a", "10.0.0.0/25"), (1, "a", " 10.0.0.128/25"), (1, "a", "10.0.0.9/32"), (1, None, "10.0.1.0/24"), (None, "a", "::/1"), (None, "a", "8000::/1")]
    rows += [(2, "b", "9.255.0.0/16"), (2, "b", "10.0.0.0/16"), (2, "b", "x"), (2, "b", None), (2, "b", "10.1.0.0/16"), (2, "b", "10.1.0.0/16")]
    spark.createDataFrame(rows, "`own er` int, name string, net string").createOrReplaceTempView("some_prefixes")
    sql_functions.register_supernetting(spark)
    call = "SELECT * FROM supernetting('some_prefixes', 'own er', 'name', 'net')"
    want = {("1", "a", "10.0.0.0/24"), ("1", None, "10.0.1.0/24"), (None, "a", "::/0"), ("2", "b", "9.255.0.0/16"), ("2", "b", "10.0.0.0/15")}
    assert {tuple(r) for r in spark.sql(call).collect()} == want
    spark.sql(call).createOrReplaceTempView("merged_prefixes")
    sql_functions.register_supernetting(spark)
    again = spark.sql("SELECT * FROM supernetting('merged_prefixes', 'asn', 'organization_name', 'network')")
    assert {tuple(r) for r in again.collect()} == want
    for wrong in ("'nothing', 'a', 'b', 'c'", "'some_prefixes', 'name', 'name', 'nothing'"):
        with pytest.raises(Exception, match="no (table|column)"):
            spark.sql(f"SELECT * FROM supernetting({wrong})").collect()


def test_supernetting_of_the_tables(spark, sf001):
    groups = {}
    for source, keys in (("geo_prefixes", ["asn", "description", "cidr"]), ("asn_networks", ["number", "organization", "network"])):
        for r in spark.read.parquet(f"{sf001}/{source}.parquet").select(*keys).collect():
            groups.setdefault((source, None if r[0] is None else str(r[0]), r[1]), []).append(r[2])
    want = sorted((str(k), n) for k, texts in groups.items() for n in _merged(texts))
    got = sql_surface.supernetting_sql_function(spark, sf001).collect()
    assert sorted((str(tuple(r)[:3]), r.network) for r in got) == want


def _walk(distances):
    """Classes of ``{host: distance}`` by the plain walk."""
    step, start, number, out = max(distances.values()) / len(distances), None, 0, {}
    for host, d in sorted(distances.items(), key=lambda x: (x[1], x[0])):
        if start is None or d > start + step:
            start, number = d, number + 1
        out[host] = number
    return out


def test_subnets_with_hosts_near_the_busiest_one(spark, sf001):
    rows = sql_surface.sql_table_functions(spark, sf001).collect()
    assert rows and all(r.hosts > 0 and 1 <= r.nearest_class <= r.farthest_class for r in rows)
