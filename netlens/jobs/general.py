"""General-purpose jobs over the traffic, address and benchmark tables: column
functions, collections, unions, top-k, sampling and approximate aggregates.

Each job is ``(spark, tables_dir) -> DataFrame``; the ``*_SQL`` constants state
the exact ones in plain SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions import inet as I
from netlens.functions.timefuncs import bucket_start
from netlens.operators import ordered, relational, rollups
from netlens.sources.tables import scan_table

TOP_HOSTS = 10
REGION = "ASIA"
SAMPLE_SIZE = 3
SAMPLE_SEED = "7"


def _both_bytes():
    return rollups.both_bytes()


def string_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Composite 'app,action' text keys per distinct pair, and the split back to ints."""
    pairs = scan_table(spark, tables_dir, "flows", ["app_id", "action_id"]).distinct()
    agg = F.concat(F.col("app_id").cast("string"), F.lit(","), F.col("action_id").cast("string"))
    keyed = pairs.withColumn("agg", agg)
    parts = F.split(F.col("agg"), ",")
    return keyed.select(
        "app_id",
        "action_id",
        "agg",
        F.element_at(parts, 1).cast("int").alias("app_back"),
        F.element_at(parts, 2).cast("int").alias("action_back"),
    )


STRING_KEYS_SQL = """
SELECT app_id, action_id, CAST(app_id AS VARCHAR) || ',' || CAST(action_id AS VARCHAR) AS agg,
       CAST(split_part(CAST(app_id AS VARCHAR) || ',' || CAST(action_id AS VARCHAR), ',', 1) AS INTEGER) AS app_back,
       CAST(split_part(CAST(app_id AS VARCHAR) || ',' || CAST(action_id AS VARCHAR), ',', 2) AS INTEGER) AS action_back
FROM (SELECT DISTINCT app_id, action_id FROM flows)
"""


def math_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Power, root, floor, log, absolute value and integer division of port figures."""
    cols = ["ip", "port", "udp_percentage", "tcp_percentage", "traffic", "hits"]
    ports = scan_table(spark, tables_dir, "port_stats", cols).fillna(0.0, subset=cols[2:])
    t, h = F.col("traffic"), F.col("hits")
    return ports.select(
        "ip",
        "port",
        F.pow(t, 2).alias("sq"),
        F.sqrt(t).alias("root"),
        F.floor(t / 1000).cast("bigint").alias("fl"),
        F.log2(t + 1).alias("lg"),
        F.abs(F.col("udp_percentage") - F.col("tcp_percentage")).alias("ab"),
        F.expr("CAST(floor(hits) AS BIGINT) * 100 div 7").alias("idiv"),
        (h / (t + 1)).alias("frac"),
    )


MATH_COLUMNS_SQL = """
WITH p AS (SELECT ip, port, coalesce(udp_percentage, 0.0) AS u, coalesce(tcp_percentage, 0.0) AS c,
                  coalesce(traffic, 0.0) AS t, coalesce(hits, 0.0) AS h FROM port_stats)
SELECT ip, port, t ^ 2 AS sq, sqrt(t) AS root, CAST(floor(t / 1000) AS BIGINT) AS fl, log2(t + 1) AS lg,
       abs(u - c) AS ab, CAST(floor(h) AS BIGINT) * 100 // 7 AS idiv, h / (t + 1) AS frac
FROM p
"""


def array_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per host, its ascending ports with subscripts, slices, prepend and append."""
    ports = scan_table(spark, tables_dir, "port_stats", ["ip", "port"])
    per = ports.groupBy("ip").agg(F.array_sort(F.collect_list("port")).alias("ports"))
    p = F.col("ports")
    return per.select(
        "ip",
        "ports",
        F.try_element_at(p, F.lit(1)).alias("first"),
        F.try_element_at(p, F.size(p) + 1).alias("beyond"),
        F.slice(p, 1, 3).alias("head3"),
        F.array_prepend(p, F.lit(0).cast("bigint")).alias("withzero"),
        F.array_append(p, F.lit(65536).cast("bigint")).alias("with65536"),
        F.size(p).alias("n"),
    )


ARRAY_COLUMNS_SQL = """
WITH p AS (SELECT ip, list(port ORDER BY port) AS ports FROM port_stats GROUP BY ip)
SELECT ip, ports, ports[1] AS first, CAST(NULL AS BIGINT) AS beyond, ports[1:3] AS head3,
       list_prepend(CAST(0 AS BIGINT), ports) AS withzero, list_append(ports, CAST(65536 AS BIGINT)) AS with65536,
       CAST(len(ports) AS INTEGER) AS n
FROM p
"""


def collect_and_unnest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, host and day: distinct application ids (NULL kept, last) and row count.

    ``collect_set`` aggregates partially on the map side, so a hot host sends
    one small set per task instead of its rows; NULL is tracked by a count.
    """
    flows = scan_table(spark, tables_dir, "flows", ["site_id", "ip", "time", "app_id"])
    day = bucket_start(F.col("time"), "day").alias("day")
    per = flows.groupBy("site_id", "ip", day).agg(
        F.array_sort(F.collect_set("app_id")).alias("__apps"),
        F.count_if(F.col("app_id").isNull()).alias("__nulls"),
        F.count(F.lit(1)).alias("n_rows"),
    )
    apps = F.when(F.col("__nulls") > 0, F.concat(F.col("__apps"), F.array(F.lit(None).cast("int")))).otherwise(
        F.col("__apps")
    )
    return per.select("site_id", "ip", "day", apps.alias("apps"), "n_rows")


COLLECT_AND_UNNEST_SQL = """
SELECT site_id, ip, date_trunc('day', time) AS day,
       list_sort(list_distinct(list(app_id)))
         || CASE WHEN count(*) > count(app_id) THEN [CAST(NULL AS INTEGER)] ELSE [] END AS apps,
       count(*) AS n_rows
FROM flows GROUP BY ALL
"""


def case_and_cast(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Protocol label and port casts per distinct (l4_proto_id, port)."""
    pairs = scan_table(spark, tables_dir, "flows", ["l4_proto_id", "port"]).distinct()
    proto = (
        F.when(F.col("l4_proto_id") == 6, "tcp")
        .when(F.col("l4_proto_id") == 17, "udp")
        .when(F.col("l4_proto_id") == 1, "icmp")
        .otherwise("other")
    )
    return pairs.select(
        "l4_proto_id",
        "port",
        proto.alias("proto"),
        F.col("port").cast("string").alias("port_text"),
        F.col("port").cast("double").alias("port_float"),
        F.col("port").isNotNull().alias("has_port"),
    )


CASE_AND_CAST_SQL = """
SELECT l4_proto_id, port,
       CASE l4_proto_id WHEN 6 THEN 'tcp' WHEN 17 THEN 'udp' WHEN 1 THEN 'icmp' ELSE 'other' END AS proto,
       CAST(port AS VARCHAR) AS port_text, CAST(port AS DOUBLE) AS port_float, port IS NOT NULL AS has_port
FROM (SELECT DISTINCT l4_proto_id, port FROM flows)
"""


def scan_watchlist(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watchlist's five columns, every row (the scan reads only these)."""
    return scan_table(spark, tables_dir, "watchlist", ["ip", "payload", "service", "status", "priority"])


SCAN_TABLE_SQL = "SELECT ip, payload, service, status, priority FROM watchlist"


def partition_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per IPv4 /8, the summed size of the anchor source's prefixes in it."""
    geo = scan_table(spark, tables_dir, "geo_prefixes", ["db_name", "cidr"]).filter(F.col("db_name") == "ip2location")
    v4 = I.with_inet(geo, "cidr", "p").filter(F.col("p.family") == 4)
    net = I.network("p")
    rows = v4.select(
        F.concat(F.shiftrightunsigned(net.lo, 24).cast("string"), F.lit(".0.0.0/8")).alias("slash8"),
        I.prefix_size("p").alias("size"),
    )
    return relational.partition_total(rows, ["slash8"], "size").select("slash8", F.col("total").cast("bigint"))


def union_padded(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Announced networks and hosts in one shape, each distinct row once."""
    nets = scan_table(spark, tables_dir, "asn_networks", ["network", "number", "organization"])
    hosts = scan_table(spark, tables_dir, "ip_hosts", ["ip", "id"]).select(F.col("ip").alias("network"), "id")
    return relational.union_padded(nets, hosts).select("network", "number", "organization", "id")


UNION_PADDED_SQL = """
SELECT DISTINCT * FROM (
  SELECT network, number, organization, CAST(NULL AS BIGINT) AS id FROM asn_networks
  UNION ALL
  SELECT ip AS network, CAST(NULL AS BIGINT), CAST(NULL AS VARCHAR), id FROM ip_hosts)
"""


def union_all_regroup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Byte and hit aggregates stacked with zero padding, then summed by key."""
    flows = scan_table(spark, tables_dir, "flows", ["site_id", "ip", "time", "bsc", "bcs", "hit"])
    key = ["site_id", "ip", bucket_start(F.col("time"), "day").alias("day")]
    zero = F.lit(0).cast("bigint")
    first = flows.groupBy(*key).agg(F.sum(_both_bytes()).cast("bigint").alias("total_byte")).withColumn("hit", zero)
    second = flows.groupBy(*key).agg(F.sum("hit").cast("bigint").alias("hit")).withColumn("total_byte", zero)
    stacked = first.unionByName(second)
    return stacked.groupBy("site_id", "ip", "day").agg(
        F.coalesce(F.sum("total_byte"), zero).alias("total_byte"), F.coalesce(F.sum("hit"), zero).alias("hit")
    )


UNION_ALL_REGROUP_SQL = """
SELECT site_id, ip, date_trunc('day', time) AS day,
       CAST(coalesce(sum(CASE WHEN bsc IS NOT NULL AND bcs IS NOT NULL THEN bsc + bcs END), 0) AS BIGINT) AS total_byte,
       CAST(coalesce(sum(hit), 0) AS BIGINT) AS hit
FROM flows GROUP BY ALL
"""


def top_hosts_by_bytes(spark: SparkSession, tables_dir: str, k: int = TOP_HOSTS) -> DataFrame:
    """The ``k`` hosts with the most bytes, numbered from 1."""
    flows = scan_table(spark, tables_dir, "flows", ["ip", "bsc", "bcs"])
    top = relational.top_k_by_measure(flows, "ip", F.sum(_both_bytes()).cast("bigint"), k, "bytes")
    return top.select("pos", "ip", "bytes")


TOP_HOSTS_BY_BYTES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY bytes DESC NULLS LAST, ip) AS INTEGER) AS pos, ip, bytes FROM (
  SELECT ip, CAST(sum(CASE WHEN bsc IS NOT NULL AND bcs IS NOT NULL THEN bsc + bcs END) AS BIGINT) AS bytes
  FROM flows GROUP BY ip ORDER BY bytes DESC NULLS LAST, ip NULLS LAST LIMIT 10)
"""


def top_supplier_in_region(spark: SparkSession, tables_dir: str, region: str = REGION) -> DataFrame:
    """The supplier with the most line items ordered by customers of one region."""
    t = {n: scan_table(spark, tables_dir, n) for n in ("region", "nation", "customer", "orders", "lineitem", "supplier")}
    return relational.top_entity_by_path(
        t["region"], t["nation"], t["customer"], t["orders"], t["lineitem"], t["supplier"], region
    )


TOP_SUPPLIER_IN_REGION_SQL = """
SELECT CAST(s.s_suppkey AS BIGINT) AS s_suppkey, s.s_name, CAST(count(*) AS BIGINT) AS items
FROM region r JOIN nation n ON n.n_regionkey = r.r_regionkey JOIN customer c ON c.c_nationkey = n.n_nationkey
JOIN orders o ON o.o_custkey = c.c_custkey JOIN lineitem l ON l.l_orderkey = o.o_orderkey
JOIN supplier s ON s.s_suppkey = l.l_suppkey
WHERE r.r_name = 'ASIA'
GROUP BY s.s_suppkey, s.s_name ORDER BY items DESC, s.s_suppkey LIMIT 1
"""


def sample_per_group(spark: SparkSession, tables_dir: str, k: int = SAMPLE_SIZE) -> DataFrame:
    """Up to ``k`` ids per IPv4 /16 ('a.b'), chosen by smallest seeded MD5 digest.

    The digest makes the sample repeatable; the salted two-pass top-k keeps
    a group holding most rows from landing in one task.
    """
    hosts = scan_table(spark, tables_dir, "ip_hosts", ["id", "ip"])
    v4 = I.with_inet(hosts, "ip", "a", allow_mask=False).filter(F.col("a.family") == 4)
    group = F.concat_ws(
        ".", F.shiftrightunsigned(F.col("a.lo"), 24), F.shiftrightunsigned(F.col("a.lo"), 16).bitwiseAND(255)
    )
    members = v4.select(group.alias("group"), "id").distinct()
    members = members.withColumn("__d", F.md5(F.concat(F.lit(f"{SAMPLE_SEED}:"), F.col("id").cast("string"))))
    kept = ordered.smallest_k(members, ["group"], [F.col("__d")], k)
    per = kept.groupBy("group").agg(F.array_sort(F.collect_list(F.struct("__d", "id"))).alias("__m"))
    return per.select("group", F.transform("__m", lambda x: x["id"]).alias("members"))


SAMPLE_PER_GROUP_SQL = """
WITH h AS (SELECT id, trim(ip) AS ip FROM ip_hosts
           WHERE regexp_matches(trim(ip), '^(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(\\.(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])){3}$')),
g AS (SELECT DISTINCT split_part(ip, '.', 1) || '.' || split_part(ip, '.', 2) AS "group", id FROM h),
r AS (SELECT "group", id, md5('7:' || CAST(id AS VARCHAR)) AS d FROM g
      QUALIFY row_number() OVER (PARTITION BY "group" ORDER BY d) <= 3)
SELECT "group", list(id ORDER BY d) AS members FROM r GROUP BY "group"
"""


# ------------------------------------------------------------ approximate


def approx_distinct_hosts_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hosts per site and day by HyperLogLog++ (1% relative deviation)."""
    flows = scan_table(spark, tables_dir, "flows", ["site_id", "time", "ip"])
    day = bucket_start(F.col("time"), "day").alias("day")
    return flows.groupBy("site_id", day).agg(F.approx_count_distinct("ip", rsd=0.01).cast("bigint").alias("hosts"))


def approx_bytes_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median and 99th percentile of flow bytes per application (Greenwald-Khanna sketch)."""
    flows = scan_table(spark, tables_dir, "flows", ["app_id", "bsc", "bcs"])
    b = _both_bytes()
    rows = flows.select("app_id", b.alias("bytes")).filter(F.col("bytes").isNotNull())
    q = rows.groupBy("app_id").agg(F.percentile_approx("bytes", [0.5, 0.99], 10000).alias("__q"))
    return q.select("app_id", F.col("__q")[0].cast("bigint").alias("p50"), F.col("__q")[1].cast("bigint").alias("p99"))


def approx_top_talkers(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Hosts carrying at least ``share`` of all flows, with their flow counts.

    Counted exactly: the per-host counts aggregate partially on the map side
    (one row per host per task), and the grand total is one broadcast row.
    """
    flows = scan_table(spark, tables_dir, "flows", ["ip"])
    per = flows.groupBy("ip").agg(F.count(F.lit(1)).alias("flows"))
    total = flows.agg(F.count(F.lit(1)).alias("__n"))
    return (
        per.crossJoin(F.broadcast(total))
        .filter(F.col("flows") >= F.col("__n") * share)
        .select("ip", F.col("flows").cast("bigint"))
    )


APPROX_TOP_TALKERS_SQL = """
SELECT ip, count(*) AS flows FROM flows GROUP BY ip HAVING count(*) >= (SELECT count(*) FROM flows) * 0.01
"""
