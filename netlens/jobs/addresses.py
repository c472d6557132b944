"""Address jobs: parsing, canonical text, prefix parts and arithmetic, ordering,
range-to-prefix conversion and octet helpers.

All parsing and formatting are native column expressions from
:mod:`netlens.functions.inet`; the only shuffles are the ``distinct`` that
each job's output is defined by and the range-partitioned numbering of
:func:`sort_by_address`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions import inet as I
from netlens.operators import ordered
from netlens.operators import prefixes as P
from netlens.sources.tables import scan_table


def _trimmed(col: str):
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


def inet_normalize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw host text with its family and canonical text (NULL if malformed)."""
    raw = scan_table(spark, tables_dir, "ip_hosts", ["ip"]).select(F.col("ip").alias("raw")).distinct()
    parsed = I.with_inet(raw, "raw", "a", allow_mask=False)
    return parsed.select("raw", F.col("a.family").alias("family"), I.address_text("a").alias("canonical"))


def inet_parts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Host, mask length, family, network and broadcast of each distinct valid prefix."""
    cidrs = scan_table(spark, tables_dir, "geo_prefixes", ["cidr"]).select(_trimmed("cidr").alias("cidr")).distinct()
    parsed = I.with_inet(cidrs, "cidr", "p").filter(F.col("p").isNotNull())
    return parsed.select(
        "cidr",
        I.address_text("p").alias("host"),
        F.col("p.masklen").alias("masklen"),
        F.col("p.family").alias("family"),
        I.network_text("p").alias("network"),
        I.broadcast_text("p").alias("broadcast"),
    )


def _v4_networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    nets = scan_table(spark, tables_dir, "asn_networks", ["network"]).select(_trimmed("network").alias("network")).distinct()
    return I.with_inet(nets, "network", "p").filter(F.col("p.family") == 4)


def inet_arithmetic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size, next address after the prefix and the /24 reset of each IPv4 network."""
    nets = _v4_networks(spark, tables_dir)
    return nets.select(
        "network",
        I.prefix_size("p").cast("bigint").alias("size"),
        I.next_address_text("p").alias("next"),
        I.prefix_text(I.set_masklen("p", 24)).alias("as24"),
    )


def octet_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per IPv4 network, the octet matrix of its first and last addresses."""
    nets = _v4_networks(spark, tables_dir)
    first = I.network("p").lo
    last = I.broadcast("p").lo
    return nets.select("network", P.octet_matrix(first, last).alias("matrix"))


def sort_by_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid prefix listings numbered in prefix order (range-partitioned, no single task)."""
    geo = scan_table(spark, tables_dir, "geo_prefixes", ["db_name", "cidr", "asn"])
    rows = I.with_inet(geo.withColumn("cidr", _trimmed("cidr")), "cidr", "p").filter(F.col("p").isNotNull())
    net = I.network("p")
    keyed = rows.select(
        "db_name",
        "cidr",
        "asn",
        F.col("p.family").alias("__f"),
        I.ukey(net.hi).alias("__nh"),
        I.ukey(net.lo).alias("__nl"),
        F.col("p.masklen").alias("__m"),
        I.ukey(F.col("p.hi")).alias("__ah"),
        I.ukey(F.col("p.lo")).alias("__al"),
    )
    order = [
        F.col(c).asc() for c in ("__f", "__nh", "__nl", "__m", "__ah", "__al", "cidr")
    ] + [F.col("db_name").asc_nulls_last(), F.col("asn").asc_nulls_last()]
    return ordered.with_position(keyed, order, "pos").select("pos", "db_name", "cidr", "asn")


def _v4_hosts(spark: SparkSession, tables_dir: str, cols: list[str]) -> DataFrame:
    hosts = scan_table(spark, tables_dir, "ip_hosts", cols)
    return I.with_inet(hosts, "ip", "a", allow_mask=False).filter(F.col("a.family") == 4)


def range_to_cidrs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per id, the minimal prefix list covering its lowest to highest IPv4 address."""
    hosts = _v4_hosts(spark, tables_dir, ["id", "ip"])
    ranges = hosts.groupBy("id").agg(F.min("a.lo").alias("__s"), F.max("a.lo").alias("__e"))
    return ranges.select(
        "id",
        I.address_text(I.v4_from_long(F.col("__s"))).alias("first"),
        I.address_text(I.v4_from_long(F.col("__e"))).alias("last"),
        F.transform(P.range_blocks_v4(F.col("__s"), F.col("__e")), I.prefix_text).alias("cidrs"),
    )


def octet_block_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per distinct last octet of the IPv4 hosts, the exponents of its tiling blocks."""
    hosts = _v4_hosts(spark, tables_dir, ["ip"])
    octets = hosts.select(F.col("a.lo").bitwiseAND(255).cast("int").alias("octet")).distinct()
    return octets.select("octet", P.octet_block_exponents(F.col("octet")).alias("exps"))
