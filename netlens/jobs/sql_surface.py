"""Jobs written in Spark SQL over the library's registered functions.

Each job registers the tables it reads as temporary views and the functions
from :mod:`netlens.plans.sql_functions`, then runs one SQL statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netlens.plans import sql_functions
from netlens.sources.tables import scan_table

OWNER_SLICES_SQL = """
WITH announced AS (
  SELECT DISTINCT trim(network) AS network, number, slash16(network) AS universe FROM asn_networks WHERE is_v4_prefix(network)),
slices AS (SELECT number, universe, collect_list(network) AS nets FROM announced GROUP BY number, universe),
listed AS (
  SELECT DISTINCT slash16(cidr) AS universe, trim(asn) AS asn, db_name, trim(cidr) AS cidr,
    CASE WHEN v4_masklen(cidr) = 16 THEN 'equals' WHEN v4_masklen(cidr) < 16 THEN 'contains' ELSE 'is contained within' END AS relation
  FROM geo_prefixes WHERE is_v4_prefix(cidr) AND asn IS NOT NULL),
labelled AS (
  SELECT l.*, (a.universe IS NOT NULL) || '_' || relation AS label
  FROM listed l LEFT JOIN (SELECT DISTINCT universe, CAST(number AS STRING) AS asn FROM announced) a USING (universe, asn)),
votes AS (SELECT universe, asn, label, count(*) AS n FROM labelled GROUP BY universe, asn, label),
ballots AS (
  SELECT universe, to_json(collect_list(struct(asn, votes))) AS doc
  FROM (SELECT universe, asn, map_from_entries(collect_list(struct(label, n))) AS votes FROM votes GROUP BY universe, asn) GROUP BY universe),
sources AS (
  SELECT universe, to_json(collect_list(struct(asn, count_dbname))) AS doc
  FROM (SELECT universe, asn, count(DISTINCT db_name) AS count_dbname FROM listed GROUP BY universe, asn) GROUP BY universe),
last_hosts AS (SELECT slash16(ip) AS universe, max(v4_long(ip)) AS host FROM ip_hosts WHERE is_v4_prefix(ip) GROUP BY slash16(ip)),
busiest AS (
  SELECT universe, ip, row_number() OVER (PARTITION BY universe ORDER BY traffic DESC, ip) AS place
  FROM (SELECT slash16(ip) AS universe, ip, sum(coalesce(traffic, 0)) AS traffic FROM port_stats WHERE is_v4_prefix(ip) GROUP BY ip)),
profiles AS (
  SELECT universe, place, array_sort(collect_list(struct(port, features))) AS p
  FROM busiest JOIN standard_port_profiles USING (ip) WHERE place <= 2 GROUP BY universe, place),
pairs AS (
  SELECT a.universe, profile_distance(a.p.port, a.p.features, b.p.port, b.p.features) AS distance
  FROM profiles a JOIN profiles b ON a.universe = b.universe AND a.place = 1 AND b.place = 2)
SELECT number, universe,
       inet_merge(nets) AS merged,
       inet_exclude(universe, nets) AS gaps,
       octet_diff(v4_first(universe), v4_last(universe)) AS universe_octets,
       elect_owner(ballots.doc, sources.doc) AS listed_owner,
       octet_block_sizes(CAST(host & 255 AS INT)) AS blocks_after_last_host,
       round(distance, 9) AS busiest_hosts_distance
FROM slices LEFT JOIN ballots USING (universe) LEFT JOIN sources USING (universe)
LEFT JOIN last_hosts USING (universe) LEFT JOIN pairs USING (universe)
"""

SUBNETS_SQL = """
SELECT n.network, n.number, s.child
FROM asn_networks n, LATERAL subnet(n.network, 24) s
"""

SUBNET_BEHAVIOUR_SQL = """
SELECT s.asn, s.organization_name, c.child AS subnet,
       count(*) AS hosts, min(b.class) AS nearest_class, max(b.class) AS farthest_class
FROM supernetting('asn_networks', 'number', 'organization', 'network') s,
     LATERAL subnet(s.network, 24) c
JOIN distance_bands({seed}) b ON v4_text(v4_long(b.ips) & ~255L) || '/24' = c.child
GROUP BY s.asn, s.organization_name, c.child
"""

SUPERNETTING_SQL = """
SELECT 'geo_prefixes' AS source, * FROM supernetting('geo_prefixes', 'asn', 'description', 'cidr')
UNION ALL
SELECT 'asn_networks' AS source, * FROM supernetting('asn_networks', 'number', 'organization', 'network')
"""

BUSIEST_HOSTS_SQL = """
SELECT ip FROM port_stats GROUP BY ip ORDER BY sum(coalesce(traffic, 0)) DESC, ip LIMIT {n}
"""


def _views(spark: SparkSession, tables_dir: str, *names: str) -> None:
    for name in names:
        scan_table(spark, tables_dir, name).createOrReplaceTempView(name)


def sql_scalar_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owner and /16, in SQL: its networks merged, what it leaves free, and who and what else is there.

    For the whole /16 that is the owner that the listing sources elect, the
    block sizes from its last known host to the end of that host's /24, and how
    far apart the port profiles of its two busiest hosts are.  Grouping by /16
    bounds every array handed to a function by the size of a /16.
    """
    _views(spark, tables_dir, "asn_networks", "geo_prefixes", "ip_hosts", "port_stats")
    sql_functions.register_scalar_functions(spark)
    sql_functions.register_distance_bands(spark)
    return spark.sql(OWNER_SLICES_SQL)


def sql_table_functions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each owner's /24 subnets with hosts, and how near these hosts' traffic is to that of the busiest host.

    One statement over three table functions: the owners' networks merged,
    split into /24s, and joined with all hosts in bands around the busiest one.
    """
    _views(spark, tables_dir, "asn_networks", "port_stats")
    sql_functions.register_table_functions(spark)
    sql_functions.register_distance_bands(spark)
    seeds = spark.sql(BUSIEST_HOSTS_SQL.format(n=1)).collect()
    return spark.sql(SUBNET_BEHAVIOUR_SQL.format(seed=sql_functions.literal(seeds[0]["ip"] if seeds else "")))


def supernetting_sql_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listed and the announced prefixes of every owner merged, by one SQL table function."""
    _views(spark, tables_dir, "geo_prefixes", "asn_networks")
    sql_functions.register_supernetting(spark)
    return spark.sql(SUPERNETTING_SQL)


def distance_bands_sql_function(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All hosts in bands around each of the three busiest hosts, by one SQL table function."""
    _views(spark, tables_dir, "port_stats")
    sql_functions.register_distance_bands(spark)
    seeds = [sql_functions.literal(r["ip"]) for r in spark.sql(BUSIEST_HOSTS_SQL.format(n=3)).collect()] or ["''"]
    return spark.sql(" UNION ALL ".join(f"SELECT {seed} AS seed, * FROM distance_bands({seed})" for seed in seeds))
