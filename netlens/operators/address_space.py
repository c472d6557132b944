"""Who owns which addresses by each source, and where the traffic lies.

Addresses and prefixes are texts of bits (see
:mod:`netlens.functions.prefix_bits`): a prefix contains an address if the
address begins with it, so the longest match is a plain join on the first bits,
once for every prefix length in use.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions import prefix_bits as bits
from netlens.operators import ordered
from netlens.operators.rollups import both_bytes
from netlens.session import ensure_checkpoint_dir

NO_OWNER = ["", "-"]
# From single hosts to wide subnets, per family.
HEAVY_LENGTHS = [(32, 128), (24, 64), (16, 48), (8, 32)]


def _trimmed(col: str) -> Column:
    return F.regexp_replace(F.col(col).cast("string"), r"^\s+|\s+$", "")


def owned_prefixes(listings: DataFrame, prefix_col: str, owner_col: str, *keys: str) -> DataFrame:
    """``keys``, ``p`` and ``owner`` of each valid prefix: the smallest owner text listed for it, or NULL."""
    owner = F.when(~_trimmed(owner_col).isin(NO_OWNER), _trimmed(owner_col))
    rows = listings.select(*keys, F.expr(bits.parse(prefix_col)).alias("p"), owner.alias("owner"))
    return rows.where("p is not null").groupBy(*keys, "p").agg(F.min("owner").alias("owner"))


def containing(addresses: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Every prefix that contains each address: the columns of both; ``address`` and ``p`` are bits.

    The prefix lengths in use are at most 162 and are broadcast.
    """
    lengths = prefixes.select(F.left("p", F.lit(1)).alias("family"), F.length("p").alias("n_bits")).distinct()
    cut = addresses.join(F.broadcast(lengths), F.left("address", F.lit(1)) == F.col("family"))
    return cut.withColumn("p", F.left("address", F.col("n_bits"))).join(prefixes, "p").drop("family")


def host_traffic(flows: DataFrame) -> DataFrame:
    """Rows and bytes per valid host address: ``address`` in bits, ``flows``, ``bytes``.

    Flows are summed per text first, so each text is parsed once.
    """
    texts = flows.groupBy("ip").agg(F.count(F.lit(1)).alias("flows"), F.sum(both_bytes()).alias("bytes"))
    parsed = texts.select(F.when(~F.col("ip").contains("/"), F.expr(bits.parse("ip"))).alias("address"), "flows", "bytes")
    return parsed.where("address is not null").groupBy("address").agg(F.sum("flows").alias("flows"), F.sum("bytes").alias("bytes"))


def source_agreement(flows: DataFrame, listings: DataFrame) -> DataFrame:
    """For each pair of sources, the traffic of hosts for which both name an owner, and of those where it is the same.

    A source's owner of a host is that of its longest prefix with the host; all
    sources are matched in one join.  A host then holds at most one owner per
    source, from which its pairs are made.
    """
    prefixes = owned_prefixes(listings, "cidr", "asn", "db_name")
    matches = containing(host_traffic(flows), prefixes).groupBy("address", "db_name").agg(
        F.max_by("owner", "n_bits").alias("owner"), F.first("flows").alias("flows"), F.first("bytes").alias("bytes")
    )
    named = matches.where("owner is not null").groupBy("address").agg(
        F.collect_list(F.struct("db_name", "owner")).alias("owners"), F.first("flows").alias("flows"), F.first("bytes").alias("bytes")
    )
    pairs = F.expr(
        """inline(flatten(transform(owners, a -> transform(filter(owners, b -> a.db_name < b.db_name),
             b -> struct(a.db_name AS source_a, b.db_name AS source_b, a.owner = b.owner AS agreed)))))"""
    )
    amount = F.coalesce("bytes", F.lit(0))
    sums = named.select("flows", "bytes", pairs).groupBy("source_a", "source_b").agg(
        F.sum("flows").alias("flows"),
        F.sum(F.when(F.col("agreed"), F.col("flows")).otherwise(0)).alias("agreed_flows"),
        F.sum(amount).alias("bytes"),
        F.sum(F.when(F.col("agreed"), amount).otherwise(0)).alias("agreed_bytes"),
    )
    share = F.try_divide(100.0 * F.col("agreed_bytes"), F.nullif(F.col("bytes"), F.lit(0)).cast("double"))
    return sums.withColumn("agreed_percent", share)


def ownership_changes(listed: DataFrame, announced: DataFrame) -> DataFrame:
    """Address ranges whose two owners differ: ``first``, ``last``, ``listed_owner``, ``announced_owner``.

    Both sides are tables of ``p`` and ``owner``.  Owners can only change where
    a prefix begins or has just ended.  Both are looked up at each such address;
    where neither changes the ranges are joined.
    """
    sides = listed.select("p", F.lit("l").alias("side"), "owner").unionByName(announced.select("p", F.lit("a").alias("side"), "owner"))
    ends = F.array(F.expr(bits.first("p")), F.expr(bits.after(f"({bits.last('p')})")))
    edges = sides.select("p").distinct().select(F.explode(ends).alias("address")).where("address is not null").distinct()
    longest = lambda side: F.max_by("owner", F.when(F.col("side") == side, F.col("n_bits")))
    owners = containing(edges, sides).groupBy("address").agg(longest("l").alias("listed_owner"), longest("a").alias("announced_owner"))
    numbered = ordered.with_position(edges.join(owners, "address", "left"), [F.col("address")])
    before = numbered.select((F.col("pos") + 1).alias("pos"), F.struct("listed_owner", "announced_owner").alias("earlier"), F.left("address", F.lit(1)).alias("family"))
    same = F.struct("listed_owner", "announced_owner").eqNullSafe(F.col("earlier")) & (F.left("address", F.lit(1)) == F.col("family"))
    changes = numbered.join(before, "pos", "left").where(~F.coalesce(same, F.lit(False))).select("address", "listed_owner", "announced_owner")
    changes = ordered.with_position(changes, [F.col("address")])
    after = changes.select((F.col("pos") - 1).alias("pos"), F.col("address").alias("next"))
    end = F.expr(f"CASE WHEN left(next, 1) = left(address, 1) THEN {bits.before('next')} ELSE {bits.last('left(address, 1)')} END")
    bare = lambda address: F.substring_index(F.expr(bits.text(address)), "/", 1)
    return (
        changes.join(after, "pos", "left")
        .where(~F.col("listed_owner").eqNullSafe(F.col("announced_owner")))
        .select("address", end.alias("end"), "listed_owner", "announced_owner")
        .select(bare("address").alias("first"), bare("end").alias("last"), "listed_owner", "announced_owner")
    )


def heavy_prefixes(flows: DataFrame, percent: int = 1) -> DataFrame:
    """Hosts and subnets with at least ``percent`` of all flows, not counting those of their own heavy parts.

    Goes from hosts to ever wider subnets.  What is heavy at one length no
    longer counts at the next, so at most ``100 / percent`` prefixes are found
    in all, and only those come to the driver.
    """
    ensure_checkpoint_dir(flows.sparkSession)
    hosts = host_traffic(flows).checkpoint()
    total = hosts.agg(F.sum("flows")).first()[0] or 0
    rest, own = hosts, {}
    at = lambda v4, v6: F.left("address", F.when(F.left("address", F.lit(1)) == "4", v4 + 1).otherwise(v6 + 1))
    for lengths in HEAVY_LENGTHS:
        sums = rest.groupBy(at(*lengths).alias("p")).agg(F.sum("flows").alias("own"))
        found = {r["p"]: r["own"] for r in sums.where(F.col("own") * 100 >= total * percent).collect()}
        own |= found
        if found:
            rest = rest.where(~at(*lengths).isin(list(found)))
    heavy = flows.sparkSession.createDataFrame(list(own.items()), "p string, own_flows long")
    return containing(hosts, heavy).groupBy("p", "own_flows").agg(F.sum("flows").alias("flows"), F.sum("bytes").alias("bytes")).select(
        F.expr(bits.text("p")).alias("prefix"), "own_flows", "flows", "bytes"
    )
