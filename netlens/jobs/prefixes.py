"""Prefix and address jobs over ``geo_prefixes``, ``asn_networks``, ``ip_hosts`` and ``flows``.

Each job is ``(spark, tables_dir) -> DataFrame``.  Parsing, containment,
merging and coverage all run as native column expressions and joins (see
:mod:`netlens.operators.prefixes`); jobs that produce a table write it to a
fresh folder under the shared checkpoint root and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.functions import inet as I
from netlens.functions import prefix_bits
from netlens.operators import address_space
from netlens.operators import prefixes as P
from netlens.operators import reconcile as R
from netlens.operators import relational
from netlens.session import ensure_checkpoint_dir, run_folder
from netlens.sources.tables import scan_table

STATUS_COLUMNS = ["db_name", "asn", "cidr", "description", "block", "block_number", "cidr_status", "asn_status", "ip_status"]


def _write_table(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh run folder and read it back."""
    path = f"{run_folder(spark, name)}/{name}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def _trim(col: str):
    return F.regexp_replace(F.col(col), r"^\s+|\s+$", "")


# ------------------------------------------------------------ reconciliation


def _status(spark: SparkSession, tables_dir: str) -> DataFrame:
    geo = scan_table(spark, tables_dir, "geo_prefixes", ["db_name", "asn", "cidr", "description"])
    return R.reconcile_sources(geo)


def reconcile_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare every listing with its block's anchor listing; written as the ``asn_status`` table."""
    return _write_table(spark, _status(spark, tables_dir).select(*STATUS_COLUMNS), "asn_status")


def anchor_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept listing with its block number in address order."""
    geo = scan_table(spark, tables_dir, "geo_prefixes", ["db_name", "cidr"])
    return R.anchor_segments(R.listing_rows(geo)).select("db_name", "cidr", "block_number")


def carry_anchor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each kept listing with its block's anchor prefix and owner."""
    geo = scan_table(spark, tables_dir, "geo_prefixes", ["db_name", "asn", "cidr"])
    seg = R.carry_anchor(R.anchor_segments(R.listing_rows(geo)))
    return seg.select(
        "db_name", "cidr", "asn", "block_number", F.col("anchor.cidr").alias("anchor_cidr"), F.col("anchor.asn").alias("anchor_asn")
    )


def ipv4_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The reconciled IPv4 listings (the input of the vote and the agreement counts)."""
    return _status(spark, tables_dir).filter(F.col("family") == 4)


def block_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per anchor block: listings and distinct sources agreeing and disagreeing with the anchor owner."""
    return R.block_agreement(ipv4_status(spark, tables_dir))


def agreement_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blocks per (agreeing, disagreeing) source count with a share and a repeatable sample."""
    return R.agreement_histogram(R.block_agreement(ipv4_status(spark, tables_dir)))


def _voting_listings(spark: SparkSession, status: DataFrame) -> DataFrame:
    """The columns a vote reads, kept once: ballots and source counts both read them."""
    columns = ["db_name", "asn", "block_number", "cidr_status", "asn_status", "anchor_prefix"]
    return _write_table(spark, status.select(*columns), "voting_listings")


def asn_vote(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One elected owner ASN per anchor block."""
    return R.asn_vote(*R.vote_inputs(_voting_listings(spark, ipv4_status(spark, tables_dir))))


def consensus_owner_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One owner table from all sources: each block's elected owner, its blocks merged into the fewest prefixes.

    Covers IPv4 and IPv6.  Blocks where only the placeholder '-' stands are left out.
    """
    listings = _voting_listings(spark, _status(spark, tables_dir))
    winners = R.asn_vote(*R.vote_inputs(listings), keep_lone_placeholder=False).filter(F.col("asn").isNotNull())
    blocks = listings.groupBy("block_number").agg(F.any_value("anchor_prefix").alias("p"))
    merged = P.merge_prefixes(winners.join(blocks, "block_number"), ["asn"], "p")
    return _write_table(spark, merged.select("asn", I.prefix_text(F.col("prefix")).alias("network")), "consensus_owners")


# ------------------------------------------------------------ enrichment


def _hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    hosts = scan_table(spark, tables_dir, "ip_hosts", ["id", "ip"])
    parsed = I.with_inet(hosts, "ip", "addr", allow_mask=False).filter(F.col("addr").isNotNull())
    return parsed.select("id", "addr").distinct()


def _networks(spark: SparkSession, tables_dir: str) -> DataFrame:
    nets = scan_table(spark, tables_dir, "asn_networks", ["network", "number", "organization"])
    return P.valid_prefixes(nets, "network", "net")


def _number_tie(with_org: bool = True) -> list:
    """Among equal prefixes: smallest number, NULL last (then organization likewise)."""
    tie = [F.col("number").isNull(), F.col("number")]
    return tie + [F.col("organization").isNull(), F.col("organization")] if with_org else tie


def _enriched(matched: DataFrame) -> DataFrame:
    return matched.select(
        "id",
        I.address_text(F.col("addr")).alias("network"),
        F.col("number").alias("asn_num"),
        F.col("organization").alias("organization_name"),
    )


def ip_asn_asof(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each address with the owner of the nearest preceding announced network, if it contains it."""
    pairs = _hosts(spark, tables_dir)
    matched = P.asof_prefix_match(pairs, "addr", _networks(spark, tables_dir), "net", ["number", "organization"], _number_tie())
    return _enriched(pairs.join(matched, "addr", "left"))


def ip_asn_longest_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each address with the owner of the most specific announced network containing it."""
    pairs = _hosts(spark, tables_dir)
    matched = P.longest_prefix_match(pairs, "addr", _networks(spark, tables_dir), "net", ["number", "organization"], _number_tie())
    return _enriched(matched)


def flow_asn_daily_traffic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bytes, flows and hosts per origin ASN of the flows' hosts.

    Flows are first reduced to (day, host) with a map-side partial aggregate,
    so the enrichment join sees one row per host and day, never every flow.
    That reduction is checkpointed: the host list and the final join both
    read it, and the flows are scanned once.
    """
    from netlens.functions.timefuncs import bucket_start
    from netlens.operators.rollups import both_bytes

    flows = scan_table(spark, tables_dir, "flows", ["time", "ip", "bsc", "bcs"])
    ensure_checkpoint_dir(spark)
    per_host = (
        flows.groupBy(bucket_start("time", "day").alias("day"), "ip")
        .agg(F.sum(both_bytes()).alias("bytes"), F.count(F.lit(1)).alias("flows"))
        .checkpoint(eager=True)
    )
    # Hosts without a valid address need no lookup: the last join leaves their owner NULL.
    known = per_host.select("ip").filter(F.col("ip").isNotNull()).distinct()
    hosts = I.with_inet(known, "ip", "addr", allow_mask=False).filter(F.col("addr").isNotNull())
    matched = P.longest_prefix_match(hosts, "addr", _networks(spark, tables_dir), "net", ["number"], _number_tie(False))
    ip_asn = matched.select("ip", F.col("number").alias("asn_num"))
    return (
        per_host.join(ip_asn, "ip", "left")
        .groupBy("day", "asn_num")
        .agg(
            F.sum("bytes").cast("bigint").alias("bytes"),
            F.sum("flows").cast("bigint").alias("flows"),
            F.count(F.lit(1)).cast("bigint").alias("hosts"),
        )
    )


# ------------------------------------------------------------ labels and filters


def flag_reserved(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct valid prefix text labelled reserved or public address space."""
    geo = scan_table(spark, tables_dir, "geo_prefixes", ["cidr"]).select(_trim("cidr").alias("cidr")).distinct()
    return P.valid_prefixes(geo, "cidr").select("cidr", P.reserved_flag(F.col("p")).alias("ip_status"))


def _source_prefixes(geo: DataFrame, source: str, out: str) -> DataFrame:
    rows = geo.filter(F.col("db_name") == source).select(_trim("cidr").alias(out)).distinct()
    return P.valid_prefixes(rows, out, f"{out}_p", family=4)


def cidr_relation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping prefix pairs of two sources labelled equals, contained or containing."""
    geo = scan_table(spark, tables_dir, "geo_prefixes", ["db_name", "cidr"])
    a = _source_prefixes(geo, "feed_a", "a")
    b = _source_prefixes(geo, "ip2location", "b")
    a_in_b = P.containment_join(a, "a_p", b, "b_p")
    b_in_a = P.containment_join(b, "b_p", a, "a_p")
    pairs = a_in_b.unionByName(b_in_a).dropDuplicates(["a", "b"])
    return pairs.select("a", "b", P.relation(F.col("a_p"), F.col("b_p")).alias("relation"))


def filter_source_family(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listings of every source but the excluded one whose prefix is valid IPv4, unchanged."""
    geo = scan_table(spark, tables_dir, "geo_prefixes", ["db_name", "asn", "cidr", "description"])
    kept = P.valid_prefixes(geo.filter(F.col("db_name") != "geodb"), "cidr", "p", family=4)
    return kept.select("db_name", "asn", "cidr", "description")


# ------------------------------------------------------------ merging and coverage


def cidr_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per anchor-source owner, the minimal sorted prefix list with the same address union."""
    geo = scan_table(spark, tables_dir, "geo_prefixes", ["db_name", "asn", "cidr", "description"])
    rows = geo.filter((F.col("db_name") == "ip2location") & F.col("asn").isNotNull() & F.col("description").isNotNull())
    keys = ["asn", "description"]
    merged = P.merge_prefixes(P.valid_prefixes(rows, "cidr"), keys, "p")
    return P.sorted_prefix_texts(merged, keys, "prefix", "merged")


def supernet_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per owner and supernetted prefix, written as the merged-prefix table."""
    nets = scan_table(spark, tables_dir, "asn_networks", ["network", "number", "organization"])
    keys = ["number", "organization"]
    merged = P.merge_prefixes(P.valid_prefixes(nets, "network"), keys, "p")
    rows = merged.select(*keys, I.prefix_text(F.col("prefix")).alias("network"))
    return _write_table(spark, rows, "merged_prefixes")


def prefix_lists_by_owner(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each anchor-source owner's prefix texts collected into one sorted list."""
    geo = scan_table(spark, tables_dir, "geo_prefixes", ["db_name", "asn", "cidr", "description"])
    rows = geo.filter(F.col("db_name") == "ip2location").select(F.col("description").alias("as_name"), "asn", "cidr")
    return relational.prefix_lists_by_owner(rows, ["as_name", "asn"], "cidr")


def _v4_listed(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    geo = scan_table(spark, tables_dir, "geo_prefixes", ["db_name", "cidr"])
    if source is not None:
        geo = geo.filter(F.col("db_name") == source)
    return P.valid_prefixes(geo, "cidr", "p", family=4)


def cidr_exclude(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per /16 touched by any listing, the uncovered addresses as a minimal prefix list."""
    slices = P.universe_slices(_v4_listed(spark, tables_dir), "p", 16)
    cov = P.universe_coverage(slices, 16)
    return cov.select(
        I.prefix_text(I.v4_from_long(F.col("u"), 16)).alias("universe"), P.intervals_to_texts(F.col("gaps")).alias("gaps")
    )


def coverage_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per /8 holding anchor-source listings: summed size, uncovered count, gaps and merged list."""
    rows = _v4_listed(spark, tables_dir, "ip2location").filter(F.col("p.masklen") >= 8)
    cov = P.universe_coverage(P.universe_slices(rows, "p", 8), 8)
    sizes = (
        rows.select(_trim("cidr").alias("t"), "p")
        .dropDuplicates(["t"])
        .groupBy(F.shiftright(F.col("p.lo"), 24).alias("__o"))
        .agg(F.sum(I.prefix_size(F.col("p"))).alias("__sz"))
    )
    return cov.join(sizes, F.shiftright(F.col("u"), 24) == F.col("__o")).select(
        I.prefix_text(I.v4_from_long(F.col("u"), 8)).alias("slash8"),
        F.lit(1 << 24).cast("bigint").alias("ip_number_default"),
        (F.lit(1 << 24) - F.col("__sz")).cast("bigint").alias("diff"),
        "uncovered",
        P.intervals_to_texts(F.col("gaps")).alias("gaps"),
        P.intervals_to_texts(F.col("merged")).alias("merged"),
    )


def cidr_containment_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every announced network matched to every listed prefix containing or equal to it."""
    nets = P.valid_prefixes(scan_table(spark, tables_dir, "asn_networks", ["network", "number"]), "network", "n")
    geo = P.valid_prefixes(scan_table(spark, tables_dir, "geo_prefixes", ["db_name", "cidr", "asn"]), "cidr", "g")
    return P.containment_join(nets, "n", geo, "g").select("network", "number", "db_name", "cidr", "asn")


def subnet_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each IPv4 network expanded into its /24 children."""
    nets = P.valid_prefixes(scan_table(spark, tables_dir, "asn_networks", ["network"]), "network", "p", family=4)
    split = P.subnet_split(nets, "p", 24)
    return split.select("network", "pos", I.prefix_text(F.col("child")).alias("child"))


def source_traffic_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which prefix sources to trust: the traffic on whose owner each pair of sources agrees."""
    flows = scan_table(spark, tables_dir, "flows", ["ip", "bsc", "bcs"])
    return address_space.source_agreement(flows, scan_table(spark, tables_dir, "geo_prefixes", ["db_name", "cidr", "asn"]))


def ownership_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Address ranges whose owner in the anchor listing differs from the owner that announces them."""
    geo = scan_table(spark, tables_dir, "geo_prefixes", ["db_name", "cidr", "asn"]).where("db_name = 'ip2location'")
    networks = scan_table(spark, tables_dir, "asn_networks", ["network", "number"])
    # Announced owners are numbers, of which the smallest counts; listed ones are texts.
    lowest = networks.groupBy("network").agg(F.min("number").alias("number"))
    parsed = lowest.select(F.expr(prefix_bits.parse("network")).alias("p"), "number").where("p is not null")
    announced = parsed.groupBy("p").agg(F.min("number").cast("string").alias("owner"))
    changes = address_space.ownership_changes(address_space.owned_prefixes(geo, "cidr", "asn"), announced)
    return changes.withColumnsRenamed({"listed_owner": "listed_asn", "announced_owner": "announced_asn"})


def heavy_prefixes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hosts and subnets that carry at least a hundredth of all flows by themselves."""
    return address_space.heavy_prefixes(scan_table(spark, tables_dir, "flows", ["ip", "bsc", "bcs"]))
