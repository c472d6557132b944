"""Incremental catch-up of time-bucketed rollups.

A destination is a Parquet folder partitioned by bucket (and site where the
rollup has one), plus a load log ``(destination, site_id, bucket, loaded_at)``
listing the buckets already written.  One run:

1. lists the closed buckets that hold qualifying source rows, per site when
   the rollup is per site, and subtracts the logged ones;
2. reads the source between the oldest and the newest pending bucket,
   semi-joins it with the pending ones and aggregates them all in one plan, so
   Spark runs a partial aggregate before a single shuffle;
3. writes the rows with dynamic partition overwrite, so a rerun after a crash
   between the write and the log append replaces the bucket instead of
   doubling it; rows are rebalanced by bucket, so a large bucket is written by
   several tasks;
4. appends the written buckets to the log.

A second run finds nothing pending and writes nothing.  Flows that arrive after
their bucket was loaded are picked up by :func:`repair_late_buckets`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netlens.functions.timefuncs import UNIT_MICROS, bucket_key, bucket_start, truncate, ts_lit
from netlens.operators import rollups

LOG_SCHEMA = "destination string, site_id int, bucket timestamp, loaded_at timestamp"


@dataclass(frozen=True)
class Rollup:
    """How one destination is fed: its rows, buckets and aggregation."""

    destination: str
    resolution: str
    per_site: bool
    qualifies: Callable[[], Column] | None
    aggregate: Callable[[DataFrame, str], DataFrame]


IP_DOMAIN = Rollup("ip_domain", "hour", True, rollups.non_empty_domain, rollups.rollup_ip_domain)
IP_APP_DOMAIN = Rollup("ip_app_domain", "hour", False, None, rollups.rollup_ip_app_domain)
APP_SHARE = Rollup("app_share", "hour", True, None, rollups.rollup_app_share)


def same_bucket(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on bucket keys; rows without a site belong together."""
    return reduce(and_, [left[k].eqNullSafe(right[k]) if k == "site_id" else left[k] == right[k] for k in keys])


def seed_log(spark: SparkSession, log: DataFrame, log_path: str) -> None:
    """Start a load log folder from an existing log table."""
    log.select("destination", "site_id", "bucket", "loaded_at").write.mode("errorifexists").parquet(log_path)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)


def pending(source: DataFrame, log: DataFrame, rollup: Rollup, now) -> DataFrame:
    """Distinct (site_id, bucket) or (bucket) with qualifying rows, closed and unlogged."""
    keys = ["site_id", "bucket"] if rollup.per_site else ["bucket"]
    rows = source if rollup.qualifies is None else source.filter(rollup.qualifies())
    present = (
        rows.filter(F.col("time") < ts_lit(truncate(now, rollup.resolution)))
        .select(*(["site_id"] if rollup.per_site else []), bucket_start("time", rollup.resolution).alias("bucket"))
        .distinct()
    )
    loaded = log.filter(F.col("destination") == rollup.destination).select(*keys).distinct()
    return present.join(loaded, same_bucket(present, loaded, keys), "left_anti")


def within_buckets(source: DataFrame, todo: DataFrame, resolution: str) -> DataFrame:
    """Source rows from the first listed bucket's start to the last one's end.

    The two bounds are read first and set as literals, so the scan skips the
    files and row groups outside them.
    """
    span = todo.agg(F.unix_micros(F.min("bucket")).alias("first"), F.unix_micros(F.max("bucket")).alias("last")).first()
    low = F.timestamp_micros(F.lit(span["first"]))
    high = F.timestamp_micros(F.lit(span["last"] + UNIT_MICROS[resolution]))
    return source.filter((F.col("time") >= low) & (F.col("time") < high))


def write_buckets(rows: DataFrame, dest_path: str, parts: Sequence[str]) -> None:
    """Replace the partitions that ``rows`` hold, leaving all others as they are."""
    (
        rows.hint("rebalance", *parts)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*parts)
        .parquet(dest_path)
    )


def load_buckets(source: DataFrame, todo: DataFrame, dest_path: str, rollup: Rollup) -> None:
    """Aggregate the listed buckets from the source and replace them in the destination."""
    keys = ["site_id", "bucket"] if rollup.per_site else ["bucket"]
    rows = source if rollup.qualifies is None else source.filter(rollup.qualifies())
    rows = within_buckets(rows, todo, rollup.resolution).withColumn("bucket", bucket_start("time", rollup.resolution))
    wanted = todo.select(*[F.col(k).alias(k) for k in keys])
    out = rollup.aggregate(rows.join(wanted, same_bucket(rows, wanted, keys), "left_semi").drop("bucket"), rollup.resolution)
    parts = ["__site", "__bucket"] if rollup.per_site else ["__bucket"]
    tagged = out.withColumn("__bucket", bucket_key("time", rollup.resolution))
    if rollup.per_site:
        tagged = tagged.withColumn("__site", F.coalesce(F.col("site_id").cast("string"), F.lit("null")))
    write_buckets(tagged, dest_path, parts)


def catch_up(
    spark: SparkSession,
    source: DataFrame,
    log_path: str,
    dest_path: str,
    rollup: Rollup,
    now,
    max_buckets: int | None = None,
) -> int:
    """Aggregate and write every pending bucket; return how many buckets were written.

    ``max_buckets`` bounds one run to the oldest pending buckets (per site).
    """
    todo = pending(source, read_log(spark, log_path), rollup, now)
    keys = ["site_id", "bucket"] if rollup.per_site else ["bucket"]
    if max_buckets is not None:
        part = [F.col("site_id")] if rollup.per_site else []
        w = Window.partitionBy(*part).orderBy("bucket")
        todo = todo.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= max_buckets).drop("__rn")
    todo = todo.cache()
    written = todo.count()
    if written == 0:
        todo.unpersist()
        return 0
    load_buckets(source, todo, dest_path, rollup)
    logged = todo.select(
        F.lit(rollup.destination).alias("destination"),
        (F.col("site_id") if rollup.per_site else F.lit(None)).cast("int").alias("site_id"),
        "bucket",
        ts_lit(now).alias("loaded_at"),
    )
    logged.write.mode("append").parquet(log_path)
    todo.unpersist()
    return written


def late_buckets(source: DataFrame, log: DataFrame, rollup: Rollup) -> DataFrame:
    """Loaded buckets of a per-site rollup that rows reached after loading.

    Returns (site_id, bucket, last_arrival).  Arrivals are reduced to one row
    per bucket before the join with the log.
    """
    keys = ["site_id", "bucket"]
    rows = source if rollup.qualifies is None else source.filter(rollup.qualifies())
    arrivals = rows.groupBy("site_id", bucket_start("time", rollup.resolution).alias("bucket")).agg(
        F.max("received_at").alias("last_arrival")
    )
    loaded = log.filter(F.col("destination") == rollup.destination).groupBy(*keys).agg(F.max("loaded_at").alias("loaded_at"))
    return arrivals.join(
        loaded, same_bucket(arrivals, loaded, keys) & (arrivals["last_arrival"] > loaded["loaded_at"]), "left_semi"
    )


def repair_late_buckets(spark: SparkSession, source: DataFrame, log_path: str, dest_path: str, rollup: Rollup) -> int:
    """Rebuild each loaded bucket that later rows belong to; return how many.

    A rebuilt bucket is logged with the arrival time of its newest row, so it
    is stale again only once a still newer row arrives: a rerun without new
    rows rebuilds nothing.
    """
    todo = late_buckets(source, read_log(spark, log_path), rollup).cache()
    rebuilt = todo.count()
    if rebuilt:
        load_buckets(source, todo, dest_path, rollup)
        todo.select(
            F.lit(rollup.destination).alias("destination"),
            F.col("site_id").cast("int").alias("site_id"),
            "bucket",
            F.col("last_arrival").alias("loaded_at"),
        ).write.mode("append").parquet(log_path)
    todo.unpersist()
    return rebuilt


def read_destination(spark: SparkSession, dest_path: str, columns: Sequence[str]) -> DataFrame:
    """The rows of a destination folder, partition helper columns dropped."""
    return spark.read.parquet(dest_path).select(*columns)


# ------------------------------------------------------------ tagged fan-out


def fanout_pending(tagged: DataFrame, log: DataFrame, routes: Sequence[str], now, max_buckets: int) -> DataFrame:
    """Per route, the ``max_buckets`` oldest closed days with matching rows, not yet logged."""
    closed = tagged.filter(F.col("time") < ts_lit(truncate(now, "day")))
    present = closed.select("route", bucket_start("time", "day").alias("bucket")).distinct()
    loaded = log.filter(F.col("destination").isin(list(routes))).select(F.col("destination").alias("route"), "bucket").distinct()
    todo = present.join(loaded, ["route", "bucket"], "left_anti")
    w = Window.partitionBy("route").orderBy("bucket")
    return todo.withColumn("__rn", F.row_number().over(w)).filter(F.col("__rn") <= max_buckets).drop("__rn")


def catch_up_fanout(
    spark: SparkSession,
    source: DataFrame,
    log_path: str,
    dest_root: str,
    now,
    routes: Sequence[tuple[str, str]] = rollups.TAG_ROUTES,
    max_buckets: int = 2,
) -> int:
    """Load each tagged daily route by its own oldest missing days, from one scan.

    Returns the number of (route, day) buckets written.

    Each source row is tagged with every route it matches; the (route, day)
    pairs to load are at most ``max_buckets`` per route.  Rows are written under
    ``dest_root/route=<name>/day=<yyyyMMdd>``.
    """
    tagged = rollups.tag_routes(source, routes)
    names = [r for r, _ in routes]
    todo = fanout_pending(tagged, read_log(spark, log_path), names, now, max_buckets).cache()
    written = todo.count()
    if written == 0:
        todo.unpersist()
        return 0
    days = rollups.tag_routes(within_buckets(source, todo, "day"), routes).withColumn("bucket", bucket_start("time", "day"))
    rows = days.join(todo, ["route", "bucket"], "left_semi")
    agg = rows.groupBy(
        "route", "action_id", "ip", bucket_start("time", "day").alias("time"), "domain_name", "l7_proto", "app_id", "l4_proto_id", "port"
    ).agg(*rollups.sum_counters())
    out = agg.select(*rollups.TAGGED_COLUMNS).withColumn("day", bucket_key("time", "day"))
    write_buckets(out, dest_root, ["route", "day"])
    todo.select(
        F.col("route").alias("destination"), F.lit(None).cast("int").alias("site_id"), "bucket", ts_lit(now).alias("loaded_at")
    ).write.mode("append").parquet(log_path)
    todo.unpersist()
    return written
