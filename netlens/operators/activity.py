"""How many hosts an application reaches, which hosts call on a timer, and hosts' sessions of activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from netlens.functions.timefuncs import bucket_start
from netlens.operators.rollups import non_empty_domain

# A summary takes at most 2 ** SKETCH_BITS bytes; its usual error is about 1%.
SKETCH_BITS = 13
SESSION_COLUMNS = ["site_id", "ip", "started", "ended", "flows", "bytes"]


def hourly_reach(flows: DataFrame) -> DataFrame:
    """A summary of the distinct hosts of each site, application and hour, of bounded size; summaries can be merged."""
    hour = bucket_start("time", "hour").alias("time")
    return flows.groupBy("site_id", "app_id", hour).agg(F.hll_sketch_agg("ip", F.lit(SKETCH_BITS)).alias("hosts"))


def merged_reach(summaries: DataFrame) -> DataFrame:
    """Distinct hosts per site, application and day, and per application over everything, from hourly summaries alone."""
    hosts = F.hll_sketch_estimate(F.hll_union_agg("hosts")).alias("hosts")
    days = summaries.groupBy("site_id", "app_id", bucket_start("time", "day").alias("time")).agg(hosts)
    whole = summaries.groupBy("app_id").agg(hosts)
    return days.select(F.lit("day").alias("grain"), "site_id", "app_id", "time", "hosts").unionByName(
        whole.select(F.lit("all").alias("grain"), "app_id", "hosts"), allowMissingColumns=True
    )


def regular_callers(flows: DataFrame, least_gaps: int = 10, tolerance: int = 10) -> DataFrame:
    """How evenly spaced each host's calls to each domain are.

    ``regular_share`` is the share of gaps within a ``tolerance``-th of the
    median gap.  Calls are distinct seconds.  Different gaps of one pair add up
    to at most the span of the flows, so there are few of them (under 8,000 in
    a year) and their counts fit one row.
    """
    second = F.unix_seconds("time").alias("second")
    calls = flows.where(non_empty_domain()).select("ip", "domain_name", second).distinct()
    earlier = F.lag("second").over(Window.partitionBy("ip", "domain_name").orderBy("second"))
    gaps = calls.withColumn("gap", F.col("second") - earlier).where("gap is not null").groupBy("ip", "domain_name", "gap").count()
    pairs = gaps.groupBy("ip", "domain_name").agg(
        F.sum("count").alias("n"), F.percentile("gap", F.lit(0.5), F.col("count")).alias("median_gap"), F.collect_list(F.struct("gap", "count")).alias("gaps")
    )
    near = F.expr(f"aggregate(filter(gaps, g -> abs(g.gap - median_gap) * {tolerance} <= median_gap), 0L, (n, g) -> n + g.count)")
    return pairs.where(F.col("n") >= least_gaps).select(
        "ip", "domain_name", (F.col("n") + 1).alias("calls"), "median_gap", (near / F.col("n")).alias("regular_share")
    )


def merge_sessions(sessions: DataFrame, gap: str) -> DataFrame:
    """Join the sessions of a site and host that have at most ``gap`` between them; a single flow is a session too.

    Sessions that start within the same slot as long as ``gap`` always belong
    together.  They are added up first, within each task, so a very busy host
    leaves one row per slot for the ordered step.
    """
    keys, wait = ["site_id", "ip"], F.expr(f"INTERVAL '{gap}'")
    sums = [F.min("started").alias("started"), F.max("ended").alias("ended"), F.sum("flows").alias("flows"), F.sum("bytes").alias("bytes")]
    slots = sessions.groupBy(*keys, F.window("started", gap).alias("__slot")).agg(*sums)
    order = Window.partitionBy(*keys).orderBy("started")
    before = F.max("ended").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = slots.withColumn("__opens", F.when(F.col("started") <= before + wait, 0).otherwise(1))
    numbered = opens.withColumn("__n", F.sum("__opens").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy(*keys, "__n").agg(*sums).select(*SESSION_COLUMNS)
