"""Traffic rollups: time-bucketed sums of flow counters.

Every rollup is one ``groupBy`` over a pruned, filtered scan, so Spark runs a
partial (map-side) aggregate before the shuffle; a hot host therefore costs a
few partial rows per task, not a skewed shuffle partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.domains import second_level_domain
from netlens.functions.timefuncs import bucket_start, ts_lit

COUNTERS = ["bsc", "bcs", "psc", "pcs", "hit"]

# Tagged daily routes: destination name and the detection-history pattern
# that feeds it (an empty pattern takes every non-NULL history).
TAG_ROUTES = [
    ("tag_all", ""),
    ("tag_28101m", "28101m"),
    ("tag_28117m", "28117m"),
    ("tag_28099m", "28099m"),
]

IP_DOMAIN_COLUMNS = ["site_id", "ip", "time", "domain_name", "secondleveldomain", "l7_proto", "hit", "bsc", "bcs", "psc", "pcs"]
IP_APP_DOMAIN_COLUMNS = ["action_id", "ip", "time", "domain_name", "l7_proto", "bsc", "bcs", "pcs", "psc", "hit", "app_id", "l4_proto_id"]
APP_SHARE_COLUMNS = ["site_id", "ip", "time", "app_id", "bsc", "bcs", "pcs", "psc", "tbpercent", "hit", "thpercent", "action_id"]
TAGGED_COLUMNS = ["route", *IP_APP_DOMAIN_COLUMNS, "port"]


def both_bytes(bsc: str = "bsc", bcs: str = "bcs") -> Column:
    """``bsc + bcs`` when both are present, else NULL (so sums skip the row)."""
    return F.when(F.col(bsc).isNotNull() & F.col(bcs).isNotNull(), F.col(bsc) + F.col(bcs))


def non_empty_domain(col: str = "domain_name") -> Column:
    return F.col(col).isNotNull() & (F.col(col) != "")


def filter_time_slice(df: DataFrame, start, end, site_id: int | None = None, non_empty: bool = False) -> DataFrame:
    """Keep ``start <= time < end``, optionally one site and non-empty domains.

    The bounds are literals on the raw column, so they reach the Parquet scan.
    """
    cond = (F.col("time") >= ts_lit(start)) & (F.col("time") < ts_lit(end))
    if site_id is not None:
        cond = cond & (F.col("site_id") == site_id)
    if non_empty:
        cond = cond & non_empty_domain()
    return df.filter(cond)


def filter_regex_tag(df: DataFrame, col: str, pattern: str) -> DataFrame:
    """Unanchored, case-sensitive regex match; NULL never matches."""
    return df.filter(F.col(col).rlike(pattern))


def filter_by_bounds(df: DataFrame, buckets: DataFrame, bucket_col: str, resolution_micros: int) -> DataFrame:
    """Keep rows from the first bucket's start to the last bucket's end.

    The bounds are scalar subqueries, which reach the Parquet scan.  No
    buckets means NULL bounds and so no rows.
    """
    low = buckets.agg(F.min(bucket_col)).scalar()
    high = buckets.agg(F.timestamp_micros(F.unix_micros(F.max(bucket_col)) + F.lit(resolution_micros))).scalar()
    return df.filter((F.col("time") >= low) & (F.col("time") < high))


def rollup_time(df: DataFrame, keys: Sequence[str], aggs: Sequence[Column], resolution: str, start=None, end=None) -> DataFrame:
    """Any aggregates by ``keys`` and the truncated time over ``[start, end)``."""
    if start is not None and end is not None:
        df = filter_time_slice(df, start, end)
    return df.groupBy(bucket_start("time", resolution).alias("time"), *keys).agg(*aggs)


def sum_counters(order: Sequence[str] = COUNTERS) -> list[Column]:
    return [F.sum(c).alias(c) for c in order]


def rollup_ip_domain(df: DataFrame, resolution: str = "hour") -> DataFrame:
    """Per-site host and domain sums for non-empty domains, with the second-level domain."""
    rows = df.filter(non_empty_domain())
    agg = rows.groupBy("site_id", "ip", bucket_start("time", resolution).alias("time"), "domain_name", "l7_proto").agg(
        *sum_counters()
    )
    return agg.withColumn("secondleveldomain", second_level_domain("domain_name")).select(*IP_DOMAIN_COLUMNS)


def rollup_ip_app_domain(df: DataFrame, resolution: str = "hour") -> DataFrame:
    """All-site sums by action, host, domain, protocol and application."""
    agg = df.groupBy(
        "action_id", "ip", bucket_start("time", resolution).alias("time"), "domain_name", "l7_proto", "app_id", "l4_proto_id"
    ).agg(*sum_counters())
    return agg.select(*IP_APP_DOMAIN_COLUMNS)


def rollup_app_share(df: DataFrame, resolution: str = "hour") -> DataFrame:
    """Per-site application sums with each group's share of the host's bytes and hits.

    One aggregation gives the group sums and the group's part of the host
    total; the host total is then a window over the few groups of each host
    and bucket.  A NULL app or action makes both NULL.
    """
    pair_ok = F.col("app_id").isNotNull() & F.col("action_id").isNotNull()
    rows = df.select(
        "site_id",
        "ip",
        bucket_start("time", resolution).alias("time"),
        F.when(pair_ok, F.col("app_id")).alias("app_id"),
        F.when(pair_ok, F.col("action_id")).alias("action_id"),
        *COUNTERS,
        both_bytes().alias("__bb"),
    )
    groups = rows.groupBy("site_id", "ip", "time", "app_id", "action_id").agg(
        *sum_counters(), F.sum("__bb").alias("__bb")
    )
    host = Window.partitionBy("site_id", "ip", "time")
    total_bytes = F.sum("__bb").over(host)
    total_hits = F.sum("hit").over(host)
    group_bytes = F.coalesce(F.col("bsc"), F.lit(0)) + F.coalesce(F.col("bcs"), F.lit(0))
    out = groups.withColumn(
        "tbpercent", F.try_divide(group_bytes.cast("double") * 100.0, F.nullif(total_bytes, F.lit(0)).cast("double"))
    ).withColumn("thpercent", F.try_divide(F.col("hit").cast("double") * 100.0, F.nullif(total_hits, F.lit(0)).cast("double")))
    return out.select(*APP_SHARE_COLUMNS)


def has_route(routes: Sequence[tuple[str, str]] = TAG_ROUTES, col: str = "detection_history") -> Column:
    """Whether a row feeds any route; never NULL."""
    return F.coalesce(*[F.when(F.col(col).rlike(pat), F.lit(True)) for _, pat in routes], F.lit(False))


def tag_routes(df: DataFrame, routes: Sequence[tuple[str, str]] = TAG_ROUTES, col: str = "detection_history") -> DataFrame:
    """Add ``route``: one row per matching route (a row can feed several).

    Routes that don't match are dropped after the explode, not by a lambda
    before it, which would keep the step out of generated code.
    """
    matches = F.array(*[F.when(F.col(col).rlike(pat), F.lit(name)) for name, pat in routes])
    return df.withColumn("route", F.explode(matches)).filter(F.col("route").isNotNull())


def rollup_tagged_daily(df: DataFrame, routes: Sequence[tuple[str, str]] = TAG_ROUTES) -> DataFrame:
    """Daily sums by route and the all-site keys plus port, from one scan."""
    tagged = tag_routes(df, routes)
    agg = tagged.groupBy(
        "route", "action_id", "ip", bucket_start("time", "day").alias("time"), "domain_name", "l7_proto", "app_id", "l4_proto_id", "port"
    ).agg(*sum_counters())
    return agg.select(*TAGGED_COLUMNS)


def closed_buckets(df: DataFrame, resolution: str, now, time_col: str = "time") -> DataFrame:
    """Distinct non-NULL buckets strictly before the bucket holding ``now``."""
    b = bucket_start(time_col, resolution)
    return df.select(b.alias("bucket")).filter(F.col("bucket") < bucket_start(ts_lit(now), resolution)).distinct()


def watched_activity(watchlist: DataFrame, flows: DataFrame) -> DataFrame:
    """Per watched host and day: its entries and services beside its traffic.

    Flows are summed per host and day before the join, so several entries of
    one host never multiply its traffic and a hot host is one row a day.
    """
    watched = watchlist.groupBy("ip").agg(
        F.count(F.lit(1)).alias("entries"), F.sort_array(F.collect_set("service")).alias("services")
    )
    daily = flows.groupBy("ip", bucket_start("time", "day").alias("day")).agg(
        F.count(F.lit(1)).alias("flows"),
        F.count_distinct("site_id").alias("sites"),
        F.sum(both_bytes()).cast("bigint").alias("bytes"),
        F.sum("hit").cast("bigint").alias("hit"),
        F.min("time").alias("first_seen"),
        F.max("time").alias("last_seen"),
    )
    zero = lambda c: F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
    return watched.join(daily, "ip", "left").select(
        "ip", "day", "entries", "services", zero("flows"), zero("sites"), "bytes", "hit", "first_seen", "last_seen"
    )
