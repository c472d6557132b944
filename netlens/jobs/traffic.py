"""Traffic jobs over the ``flows`` and ``loaded_buckets`` tables.

Each job is ``(spark, tables_dir) -> DataFrame`` with the parameters of a
typical run fixed in module constants.  Beside each job, a ``*_SQL`` constant
states the same result in plain SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from netlens.functions.domains import second_level_domain
from netlens.functions.timefuncs import UNIT_MICROS, bucket_end, bucket_start, truncate, ts_lit
from netlens.operators import activity, relational, rollups
from netlens.session import run_folder
from netlens.sources.tables import scan_table

NOW = "2026-03-15 12:00:00"
SPAN_START = "2026-03-02 00:00:00"
SPAN_END = "2026-03-16 00:00:00"


def filter_time_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One site's flows of one day with a non-empty domain."""
    flows = scan_table(spark, tables_dir, "flows", ["time", "site_id", "ip", "domain_name", "bsc", "bcs", "hit"])
    return rollups.filter_time_slice(flows, "2026-03-05 00:00", "2026-03-06 00:00", site_id=2, non_empty=True)


FILTER_TIME_SLICE_SQL = """
SELECT time, site_id, ip, domain_name, bsc, bcs, hit FROM flows
WHERE time >= TIMESTAMPTZ '2026-03-05 00:00:00+00' AND time < TIMESTAMPTZ '2026-03-06 00:00:00+00'
  AND site_id = 2 AND domain_name IS NOT NULL AND domain_name <> ''
"""


def filter_regex_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows whose detection history carries the 28117m signature anywhere."""
    flows = scan_table(spark, tables_dir, "flows", ["time", "ip", "detection_history"])
    return rollups.filter_regex_tag(flows, "detection_history", "28117m")


FILTER_REGEX_TAG_SQL = """
SELECT time, ip, detection_history FROM flows WHERE regexp_matches(detection_history, '28117m')
"""


def filter_by_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flows inside the span of the days already loaded into the 28101m rollup."""
    flows = scan_table(spark, tables_dir, "flows", ["time", "ip", "bsc"])
    log = scan_table(spark, tables_dir, "loaded_buckets").filter(F.col("destination") == "tag_28101m")
    return rollups.filter_by_bounds(flows, log, "bucket", UNIT_MICROS["day"])


FILTER_BY_BOUNDS_SQL = """
SELECT time, ip, bsc FROM flows
WHERE time >= (SELECT min(bucket) FROM loaded_buckets WHERE destination = 'tag_28101m')
  AND time < (SELECT max(bucket) + INTERVAL 1 DAY FROM loaded_buckets WHERE destination = 'tag_28101m')
"""


def generic_time_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily bytes, hits and flow counts per site and layer-7 protocol."""
    flows = scan_table(spark, tables_dir, "flows", ["time", "site_id", "l7_proto", "bsc", "bcs", "hit"])
    aggs = [
        F.sum(rollups.both_bytes()).cast("bigint").alias("bytes"),
        F.sum("hit").cast("bigint").alias("hit"),
        F.count(F.lit(1)).cast("bigint").alias("flows"),
    ]
    out = rollups.rollup_time(flows, ["site_id", "l7_proto"], aggs, "day", SPAN_START, SPAN_END)
    return out.select("time", "site_id", "l7_proto", "bytes", "hit", "flows")


GENERIC_TIME_ROLLUP_SQL = """
SELECT date_trunc('day', time) AS time, site_id, l7_proto,
       CAST(sum(CASE WHEN bsc IS NOT NULL AND bcs IS NOT NULL THEN bsc + bcs END) AS BIGINT) AS bytes,
       CAST(sum(hit) AS BIGINT) AS hit, count(*) AS flows
FROM flows
WHERE time >= TIMESTAMPTZ '2026-03-02 00:00:00+00' AND time < TIMESTAMPTZ '2026-03-16 00:00:00+00'
GROUP BY ALL
"""


def _numbered(df: DataFrame, col: str, descending: bool = False) -> DataFrame:
    """Number a bucket list from 1.  Bucket lists are bounded by span / resolution."""
    order = F.col(col).desc() if descending else F.col(col).asc()
    return df.select(F.row_number().over(Window.orderBy(order)).cast("int").alias("pos"), col)


def closed_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct closed hours present in the flows, oldest first."""
    flows = scan_table(spark, tables_dir, "flows", ["time"])
    return _numbered(rollups.closed_buckets(flows, "hour", NOW), "bucket")


CLOSED_BUCKETS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY bucket) AS INTEGER) AS pos, bucket FROM (
  SELECT DISTINCT date_trunc('hour', time) AS bucket FROM flows
  WHERE date_trunc('hour', time) < TIMESTAMPTZ '2026-03-15 12:00:00+00')
"""


def pending_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two oldest closed days of the flows not yet loaded into the all-tags rollup."""
    flows = scan_table(spark, tables_dir, "flows", ["time"])
    log = scan_table(spark, tables_dir, "loaded_buckets")
    days = rollups.closed_buckets(flows, "day", NOW)
    loaded = log.filter(F.col("destination") == "tag_all").select("bucket")
    pending = days.subtract(loaded)
    return relational.edge_buckets(pending, "bucket", 2, newest=False)


PENDING_BUCKETS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY bucket) AS INTEGER) AS pos, bucket FROM (
  SELECT DISTINCT date_trunc('day', time) AS bucket FROM flows
  WHERE date_trunc('day', time) < TIMESTAMPTZ '2026-03-15 00:00:00+00'
  EXCEPT SELECT bucket FROM loaded_buckets WHERE destination = 'tag_all'
  ORDER BY bucket LIMIT 2)
"""


def edge_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three newest hours logged for the all-site application rollup."""
    log = scan_table(spark, tables_dir, "loaded_buckets").filter(F.col("destination") == "ip_app_domain")
    return relational.edge_buckets(log, "bucket", 3, newest=True)


EDGE_BUCKETS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY bucket DESC) AS INTEGER) AS pos, bucket FROM (
  SELECT DISTINCT bucket FROM loaded_buckets WHERE destination = 'ip_app_domain'
  ORDER BY bucket DESC LIMIT 3)
"""


def time_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct flow time with its hour and day buckets and whether the hour is closed."""
    times = scan_table(spark, tables_dir, "flows", ["time"]).distinct()
    now_hour = ts_lit(truncate(NOW, "hour"))
    return times.select(
        "time",
        bucket_start("time", "hour").alias("hour"),
        bucket_end("time", "hour").alias("hour_end"),
        bucket_start("time", "day").alias("day"),
        (bucket_end("time", "hour") <= now_hour).alias("hour_closed"),
    )


TIME_BUCKETS_SQL = """
SELECT time, date_trunc('hour', time) AS hour, date_trunc('hour', time) + INTERVAL 1 HOUR AS hour_end,
       date_trunc('day', time) AS day,
       date_trunc('hour', time) + INTERVAL 1 HOUR <= TIMESTAMPTZ '2026-03-15 12:00:00+00' AS hour_closed
FROM (SELECT DISTINCT time FROM flows)
"""


def second_level_domain_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct domain name with its last two labels."""
    names = scan_table(spark, tables_dir, "flows", ["domain_name"]).distinct()
    return names.select("domain_name", second_level_domain("domain_name").alias("sld"))


SECOND_LEVEL_DOMAIN_SQL = r"""
SELECT domain_name,
       CASE WHEN regexp_matches(domain_name, '[A-Za-z0-9\-]+\.[a-z]+$') AND NOT regexp_matches(domain_name, '\n$')
            THEN regexp_extract(domain_name, '[A-Za-z0-9\-]+\.[a-z]+$') END AS sld
FROM (SELECT DISTINCT domain_name FROM flows)
"""


# ------------------------------------------------------------ incremental rollups


def _catch_up_run(spark: SparkSession, tables_dir: str, rollup) -> DataFrame:
    """One catch-up run in a fresh folder, its log seeded from ``loaded_buckets``.

    Returns the rows written by the run (no rows when nothing was pending).
    """
    from netlens.plans import incremental
    from netlens.session import run_folder

    run = run_folder(spark, rollup.destination)
    log_path, dest = f"{run}/load_log", f"{run}/{rollup.destination}"
    incremental.seed_log(spark, scan_table(spark, tables_dir, "loaded_buckets"), log_path)
    flows = scan_table(spark, tables_dir, "flows")
    written = incremental.catch_up(spark, flows, log_path, dest, rollup, NOW)
    empty = rollup.aggregate(flows.filter(F.lit(False)), rollup.resolution)
    if written == 0:
        return empty
    return incremental.read_destination(spark, dest, empty.columns)


def incremental_ip_domain_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up the hourly per-site host and domain rollup."""
    from netlens.plans import incremental

    return _catch_up_run(spark, tables_dir, incremental.IP_DOMAIN)


def incremental_ip_app_domain_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up the hourly all-site rollup by action, host, domain, protocol and application."""
    from netlens.plans import incremental

    return _catch_up_run(spark, tables_dir, incremental.IP_APP_DOMAIN)


def incremental_app_share_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up the hourly per-site application share rollup."""
    from netlens.plans import incremental

    return _catch_up_run(spark, tables_dir, incremental.APP_SHARE)


def incremental_tagged_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up the four tagged daily rollups by their own two oldest missing days."""
    from netlens.plans import incremental
    from netlens.session import run_folder

    run = run_folder(spark, "tagged")
    log_path, dest = f"{run}/load_log", f"{run}/tagged"
    incremental.seed_log(spark, scan_table(spark, tables_dir, "loaded_buckets"), log_path)
    flows = scan_table(spark, tables_dir, "flows")
    written = incremental.catch_up_fanout(spark, flows, log_path, dest, NOW)
    if written == 0:
        return rollups.rollup_tagged_daily(flows.filter(F.lit(False)))
    return incremental.read_destination(spark, dest, rollups.TAGGED_COLUMNS)


def late_bucket_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rebuild the loaded host and domain buckets that more flows reached after loading."""
    from netlens.plans import incremental
    from netlens.session import run_folder

    run = run_folder(spark, "late_buckets")
    log_path, dest = f"{run}/load_log", f"{run}/ip_domain"
    incremental.seed_log(spark, scan_table(spark, tables_dir, "loaded_buckets"), log_path)
    flows = scan_table(spark, tables_dir, "flows")
    if incremental.repair_late_buckets(spark, flows, log_path, dest, incremental.IP_DOMAIN) == 0:
        return rollups.rollup_ip_domain(flows.filter(F.lit(False)))
    return incremental.read_destination(spark, dest, rollups.IP_DOMAIN_COLUMNS)


def watchlist_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily traffic of every watched host; a host never seen has one row without a day."""
    flows = scan_table(spark, tables_dir, "flows", ["time", "ip", "site_id", "bsc", "bcs", "hit"])
    return rollups.watched_activity(scan_table(spark, tables_dir, "watchlist", ["ip", "service"]), flows)


WATCHLIST_ACTIVITY_SQL = """
WITH w AS (
  SELECT ip, count(*) AS entries, coalesce(list_sort(list(DISTINCT service) FILTER (service IS NOT NULL)), []) AS services
  FROM watchlist GROUP BY ip),
d AS (
  SELECT ip, date_trunc('day', time) AS day, count(*) AS flows, count(DISTINCT site_id) AS sites,
         CAST(sum(bsc + bcs) AS BIGINT) AS bytes, CAST(sum(hit) AS BIGINT) AS hit,
         min(time) AS first_seen, max(time) AS last_seen
  FROM flows GROUP BY 1, 2)
SELECT w.ip, d.day, w.entries, w.services, coalesce(d.flows, 0) AS flows, coalesce(d.sites, 0) AS sites,
       d.bytes, d.hit, d.first_seen, d.last_seen
FROM w LEFT JOIN d ON w.ip = d.ip
"""

def app_reach_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct hosts of each application by day and site and overall, from stored hourly summaries."""
    path = f"{run_folder(spark, 'app_reach')}/hourly"
    activity.hourly_reach(scan_table(spark, tables_dir, "flows", ["site_id", "app_id", "time", "ip"])).write.parquet(path)
    return activity.merged_reach(spark.read.parquet(path))


def regular_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How regularly each host calls each domain; machines on a timer have a share near 1."""
    return activity.regular_callers(scan_table(spark, tables_dir, "flows", ["ip", "domain_name", "time"]))


REGULAR_CALLERS_SQL = """
WITH calls AS (
  SELECT DISTINCT ip, domain_name, CAST(floor(epoch_us(time) / 1000000) AS BIGINT) AS s FROM flows WHERE domain_name <> ''),
gaps AS (SELECT ip, domain_name, s - lag(s) OVER (PARTITION BY ip, domain_name ORDER BY s) AS gap FROM calls),
medians AS (
  SELECT ip, domain_name, median(gap) AS median_gap FROM gaps WHERE gap IS NOT NULL GROUP BY ip, domain_name HAVING count(*) >= 10)
SELECT ip, domain_name, count(*) + 1 AS calls, median_gap,
       count(*) FILTER (abs(gap - median_gap) * 10 <= median_gap) / count(*) AS regular_share
FROM gaps JOIN medians USING (ip, domain_name) WHERE gap IS NOT NULL GROUP BY ip, domain_name, median_gap
"""


_PENDING_HOURS = """
WITH q AS (
  SELECT *, date_trunc('hour', time) AS b FROM flows
  WHERE date_trunc('hour', time) < TIMESTAMPTZ '2026-03-15 12:00:00+00' {cond}),
p AS (
  SELECT DISTINCT {site} b FROM q
  EXCEPT SELECT {site} bucket FROM loaded_buckets WHERE destination = '{dest}'),
r AS (SELECT q.* FROM q SEMI JOIN p USING ({site} b))
"""

_IP_DOMAIN_SUMS = r"""
SELECT site_id, ip, b AS time, domain_name,
       CASE WHEN regexp_matches(domain_name, '[A-Za-z0-9\-]+\.[a-z]+$') AND NOT regexp_matches(domain_name, '\n$')
            THEN regexp_extract(domain_name, '[A-Za-z0-9\-]+\.[a-z]+$') END AS secondleveldomain,
       l7_proto, CAST(sum(hit) AS BIGINT) AS hit, CAST(sum(bsc) AS BIGINT) AS bsc, CAST(sum(bcs) AS BIGINT) AS bcs,
       CAST(sum(psc) AS BIGINT) AS psc, CAST(sum(pcs) AS BIGINT) AS pcs
FROM r GROUP BY site_id, ip, b, domain_name, l7_proto
"""

INCREMENTAL_IP_DOMAIN_ROLLUP_SQL = (
    _PENDING_HOURS.format(cond="AND domain_name IS NOT NULL AND domain_name <> ''", site="site_id,", dest="ip_domain")
    + _IP_DOMAIN_SUMS
)

LATE_BUCKET_REPAIR_SQL = f"""
WITH l AS (
  SELECT site_id, bucket AS b, max(loaded_at) AS loaded_at FROM loaded_buckets WHERE destination = 'ip_domain' GROUP BY ALL),
q AS (SELECT *, date_trunc('hour', time) AS b FROM flows WHERE domain_name <> ''),
s AS (SELECT DISTINCT site_id, b FROM q JOIN l USING (site_id, b) WHERE received_at > loaded_at),
r AS (SELECT q.* FROM q SEMI JOIN s USING (site_id, b))
{_IP_DOMAIN_SUMS}"""

INCREMENTAL_IP_APP_DOMAIN_ROLLUP_SQL = _PENDING_HOURS.format(cond="", site="", dest="ip_app_domain") + """
SELECT action_id, ip, b AS time, domain_name, l7_proto, CAST(sum(bsc) AS BIGINT) AS bsc, CAST(sum(bcs) AS BIGINT) AS bcs,
       CAST(sum(pcs) AS BIGINT) AS pcs, CAST(sum(psc) AS BIGINT) AS psc, CAST(sum(hit) AS BIGINT) AS hit, app_id, l4_proto_id
FROM r GROUP BY action_id, ip, b, domain_name, l7_proto, app_id, l4_proto_id
"""

INCREMENTAL_APP_SHARE_ROLLUP_SQL = _PENDING_HOURS.format(cond="", site="site_id,", dest="app_share") + """,
g AS (
  SELECT site_id, ip, b AS time,
         CASE WHEN app_id IS NOT NULL AND action_id IS NOT NULL THEN app_id END AS app_id,
         CASE WHEN app_id IS NOT NULL AND action_id IS NOT NULL THEN action_id END AS action_id,
         sum(bsc) AS bsc, sum(bcs) AS bcs, sum(pcs) AS pcs, sum(psc) AS psc, sum(hit) AS hit
  FROM r GROUP BY ALL),
t AS (
  SELECT site_id, ip, b AS time, sum(CASE WHEN bsc IS NOT NULL AND bcs IS NOT NULL THEN bsc + bcs END) AS tb, sum(hit) AS th
  FROM r GROUP BY ALL)
SELECT g.site_id, g.ip, g.time, g.app_id, CAST(g.bsc AS BIGINT) AS bsc, CAST(g.bcs AS BIGINT) AS bcs,
       CAST(g.pcs AS BIGINT) AS pcs, CAST(g.psc AS BIGINT) AS psc,
       CASE WHEN t.tb <> 0 THEN 100.0 * (coalesce(g.bsc, 0) + coalesce(g.bcs, 0)) / t.tb END AS tbpercent,
       CAST(g.hit AS BIGINT) AS hit,
       CASE WHEN t.th <> 0 THEN 100.0 * g.hit / t.th END AS thpercent, g.action_id
FROM g JOIN t USING (site_id, ip, time)
"""

INCREMENTAL_TAGGED_FANOUT_SQL = """
WITH routes(route, pat) AS (VALUES ('tag_all', ''), ('tag_28101m', '28101m'), ('tag_28117m', '28117m'), ('tag_28099m', '28099m')),
q AS (
  SELECT r.route, f.*, date_trunc('day', f.time) AS b FROM flows f JOIN routes r ON regexp_matches(f.detection_history, r.pat)
  WHERE date_trunc('day', f.time) < TIMESTAMPTZ '2026-03-15 00:00:00+00'),
c AS (
  SELECT route, b FROM (SELECT DISTINCT route, b FROM q) x
  WHERE NOT EXISTS (SELECT 1 FROM loaded_buckets l WHERE l.destination = x.route AND l.bucket = x.b)),
p AS (SELECT route, b FROM (SELECT route, b, row_number() OVER (PARTITION BY route ORDER BY b) AS rn FROM c) WHERE rn <= 2)
SELECT route, action_id, ip, b AS time, domain_name, l7_proto, CAST(sum(bsc) AS BIGINT) AS bsc, CAST(sum(bcs) AS BIGINT) AS bcs,
       CAST(sum(pcs) AS BIGINT) AS pcs, CAST(sum(psc) AS BIGINT) AS psc, CAST(sum(hit) AS BIGINT) AS hit,
       app_id, l4_proto_id, port
FROM q SEMI JOIN p USING (route, b)
GROUP BY route, action_id, ip, b, domain_name, l7_proto, app_id, l4_proto_id, port
"""
