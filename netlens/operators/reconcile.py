"""Reconciling prefix listings of several sources against an anchor source.

Listings are ordered by address; each anchor-source row opens a block and
every other listing is compared with the block's anchor: range relation,
owner agreement and reserved space.  Block numbers are a running count of
anchor rows over the global address order, computed on distinct sort keys
with range partitions (see :mod:`netlens.operators.ordered`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netlens.functions import inet as I
from netlens.operators import ordered
from netlens.operators.prefixes import relation, reserved_flag

ANCHOR_SOURCE = "ip2location"
EXCLUDED_SOURCE = "geodb"

# Vote weights of the range relations; a positive vote agrees with the anchor owner.
RELATION_WEIGHTS = {"equals": 3, "contains": 2, "is contained within": 1}


def listing_rows(geo: DataFrame, exclude: str | None = EXCLUDED_SOURCE, family: int | None = None) -> DataFrame:
    """Listings of wanted sources with a valid prefix, parsed into ``p``.

    Rows with a NULL source are dropped when a source is excluded.
    """
    rows = geo
    if exclude is not None:
        rows = rows.filter(F.col("db_name") != exclude)
    rows = I.with_inet(rows, "cidr", "p").filter(F.col("p").isNotNull())
    if family is not None:
        rows = rows.filter(F.col("p.family") == family)
    return rows


def anchor_segments(rows: DataFrame, anchor: str = ANCHOR_SOURCE) -> DataFrame:
    """Add ``block_number``: anchor rows at or before each row in address order.

    Order: family, full address (host bits kept), anchors by mask length
    before every non-anchor at the same address.  Ties count each other.
    The running count runs over distinct sort keys, then joins back.
    """
    is_anchor = F.col("db_name") == anchor
    keyed = rows.withColumn("__anc", F.coalesce(is_anchor, F.lit(False))).withColumn(
        "__key",
        F.struct(
            F.col("p.family").alias("f"),
            I.ukey(F.col("p.hi")).alias("h"),
            I.ukey(F.col("p.lo")).alias("l"),
            F.when(F.col("__anc"), 0).otherwise(1).alias("k"),
            F.when(F.col("__anc"), F.col("p.masklen")).otherwise(0).alias("m"),
        ),
    )
    keys = keyed.groupBy("__key").agg(F.sum(F.when(F.col("__anc"), 1).otherwise(0)).alias("__n"))
    numbered = ordered.with_running_sum(keys, [F.col("__key")], F.col("__n"), "block_number").drop("__n")
    return keyed.join(numbered, "__key").drop("__key")


def block_anchors(segmented: DataFrame) -> DataFrame:
    """Per block number, its anchor: the anchor row with the smallest owner text."""
    anchors = segmented.filter(F.col("__anc"))
    return anchors.groupBy("block_number").agg(
        F.min(
            F.struct(
                F.col("asn").isNull().alias("asn_null"),
                F.col("asn").alias("asn"),
                F.col("cidr").alias("cidr"),
                F.col("p").alias("p"),
            )
        ).alias("anchor")
    )


def carry_anchor(segmented: DataFrame) -> DataFrame:
    """Attach each row's block anchor (NULL in block 0) as the struct ``anchor``."""
    return segmented.join(block_anchors(segmented), "block_number", "left")


def reconcile_sources(geo: DataFrame, anchor: str = ANCHOR_SOURCE, exclude: str | None = EXCLUDED_SOURCE) -> DataFrame:
    """Compare every listing with its block's anchor: range, owner and reserved space."""
    rows = listing_rows(geo, exclude).withColumn("cidr", F.regexp_replace("cidr", r"^\s+|\s+$", ""))
    seg = carry_anchor(anchor_segments(rows, anchor))
    asn_ok = F.coalesce(F.col("asn") == F.col("anchor.asn"), F.lit(False))
    return seg.select(
        "db_name",
        "asn",
        "cidr",
        "description",
        F.when(F.col("__anc"), F.col("cidr")).alias("block"),
        "block_number",
        F.when(F.col("block_number") >= 1, relation(F.col("p"), F.col("anchor.p"))).alias("cidr_status"),
        asn_ok.alias("asn_status"),
        reserved_flag(F.col("p")).alias("ip_status"),
        F.col("p.family").alias("family"),
        F.col("anchor.p").alias("anchor_prefix"),
    )


def block_agreement(status: DataFrame) -> DataFrame:
    """Per block: listings, and distinct sources agreeing and disagreeing with the anchor."""
    return status.groupBy("block_number").agg(
        F.count(F.lit(1)).alias("cidrs"),
        F.count_distinct(F.when(F.col("asn_status"), F.col("db_name"))).alias("istrue"),
        F.count_distinct(F.when(~F.col("asn_status"), F.col("db_name"))).alias("isfalse"),
    )


def md5_order(value, seed: int = 7):
    """A repeatable pseudo-random order key: the MD5 hex digest of 'seed:value'."""
    v = F.col(value) if isinstance(value, str) else value
    return F.md5(F.concat(F.lit(f"{seed}:"), v.cast("string")))


def sample_per_group(df: DataFrame, keys: list[str], member: str, n: int = 3, seed: int = 7, extra: list[str] | None = None) -> DataFrame:
    """Up to ``n`` members per group with the smallest MD5 order key, in that order.

    Returns keys, ``members`` (array) and, for each ``extra`` column, its value
    on the first sampled member.  Hot groups are cut down per salt first.
    """
    extra = extra or []
    keyed = df.select(*keys, member, *extra, md5_order(member, seed).alias("__o")).dropDuplicates([*keys, member])
    top = ordered.smallest_k(keyed, keys, [F.col("__o"), F.col(member)], n)
    agg = top.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("__o", member, *extra))).alias("__s"))
    return agg.select(
        *keys,
        F.transform("__s", lambda x: x[member]).alias("members"),
        *[F.col("__s")[0][c].alias(c) for c in extra],
    )


def agreement_histogram(blocks: DataFrame, seed: int = 7) -> DataFrame:
    """Blocks per (istrue, isfalse), truncated percentage and a repeatable sample."""
    groups = blocks.groupBy("istrue", "isfalse").agg(F.count(F.lit(1)).alias("blocks"))
    total = blocks.agg(F.count(F.lit(1)).alias("__total"))
    samples = sample_per_group(blocks, ["istrue", "isfalse"], "block_number", 3, seed, extra=["cidrs"])
    return (
        groups.crossJoin(F.broadcast(total))
        .join(samples, ["istrue", "isfalse"], "left")
        .select(
            "istrue",
            "isfalse",
            "blocks",
            F.expr("(blocks * 100) div __total").cast("bigint").alias("percent"),
            F.col("members").alias("sample"),
            F.col("cidrs").alias("sample_cidrs"),
        )
    )


def vote_label(status: DataFrame):
    """Ballot label of a listing: '<asn_status>_<cidr_status>', NULL if disjoint."""
    return F.when(
        F.col("cidr_status").isNotNull(), F.concat(F.lower(F.col("asn_status").cast("string")), F.lit("_"), F.col("cidr_status"))
    )


def asn_ballots(status: DataFrame) -> DataFrame:
    """Per (block, asn, label): the number of rows casting that ballot."""
    return (
        status.withColumn("label", vote_label(status))
        .filter(F.col("label").isNotNull())
        .groupBy("block_number", "asn", "label")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _label_weight(label):
    w = F.lit(None).cast("int")
    for rel, weight in RELATION_WEIGHTS.items():
        w = F.when(label == f"true_{rel}", F.lit(weight)).when(label == f"false_{rel}", F.lit(-weight)).otherwise(w)
    return w


def asn_vote(ballots: DataFrame, counts: DataFrame, keep_lone_placeholder: bool = True) -> DataFrame:
    """Elect one owner per block from ballots and per-owner source counts.

    ``ballots``: (block_number, asn, label, n); ``counts``: (block_number, asn,
    count_dbname).  score = count_dbname + |sum(weight * n)| over owners in
    both.  The top score wins, ties to the smallest owner text; the
    placeholder '-' yields to the best other candidate when the block has more
    than one owner.  An unknown label, no candidate, or '-' with no other
    candidate gives NULL.  The only owner of a block wins even if it is '-',
    unless ``keep_lone_placeholder`` is off.
    """
    weighted = ballots.withColumn("__w", _label_weight(F.col("label")))
    sums = weighted.groupBy("block_number", "asn").agg(
        F.sum(F.col("__w") * F.col("n")).alias("__sum"),
        F.max(F.col("__w").isNull()).alias("__bad"),
    )
    score = (F.col("count_dbname") + F.abs(F.col("__sum"))).cast("bigint")
    order = F.when(score.isNotNull(), F.struct((-score).alias("s"), F.col("asn").alias("a")))
    owner = F.struct("asn", score.alias("score"))
    per_block = counts.join(sums, ["block_number", "asn"], "full").groupBy("block_number").agg(
        F.min_by(owner, order).alias("__best"),
        F.min_by(owner, F.when(F.col("asn") != "-", order)).alias("__other"),
        F.count("count_dbname").alias("__owners"),
        F.coalesce(F.max("__bad"), F.lit(False)).alias("__bad"),
    )
    yields = (F.col("__best.asn") == "-") & ((F.col("__owners") > 1) | F.lit(not keep_lone_placeholder))
    winner = F.when(~F.col("__bad"), F.when(yields, F.col("__other")).otherwise(F.col("__best")))
    return (
        per_block.filter(F.col("__owners") > 0)
        .select("block_number", winner.alias("__win"))
        .select("block_number", F.col("__win.asn").alias("asn"), F.col("__win.score").alias("score"))
    )


def vote_inputs(status: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Ballots and per-owner distinct source counts of the voting listings."""
    voters = status.filter((F.col("block_number") >= 1) & F.col("asn").isNotNull())
    counts = voters.groupBy("block_number", "asn").agg(F.count_distinct("db_name").alias("count_dbname"))
    return asn_ballots(voters), counts


def parse_ballot_json(df: DataFrame, col: str) -> DataFrame:
    """Flatten vote documents ``[{"asn": .., "votes": {label: n}}]`` into ballot rows."""
    parsed = df.withColumn("__doc", F.from_json(F.col(col), "array<struct<asn:string,votes:map<string,bigint>>>"))
    per_owner = parsed.select(*[c for c in df.columns if c != col], F.explode("__doc").alias("__o"))
    return per_owner.select(
        *[c for c in df.columns if c != col],
        F.col("__o.asn").alias("asn"),
        F.explode(F.map_entries(F.col("__o.votes"))).alias("__e"),
    ).select(*[c for c in df.columns if c != col], "asn", F.col("__e.key").alias("label"), F.col("__e.value").alias("n"))


def ballots_to_json(ballots: DataFrame) -> DataFrame:
    """One JSON vote document per block from ballot rows (block, asn, label, n)."""
    per_owner = ballots.groupBy("block_number", "asn").agg(F.map_from_entries(F.collect_list(F.struct("label", "n"))).alias("votes"))
    return per_owner.groupBy("block_number").agg(
        F.to_json(F.array_sort(F.collect_list(F.struct("asn", "votes")), _by_asn)).alias("doc")
    )


def _by_asn(left: Column, right: Column) -> Column:
    """Order owner entries by ASN text, NULL first; maps themselves are not comparable."""
    a, b = F.coalesce(left.asn, F.lit("")), F.coalesce(right.asn, F.lit(""))
    return F.when(a < b, -1).when(a > b, 1).otherwise(0)
