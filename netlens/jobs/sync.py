"""Watchlist synchronisation jobs: the ``watchlist`` table against ``watchlist_feed``.

``watchlist_feed`` holds the snapshot file's lines as raw text.  Each job is
``(spark, tables_dir) -> DataFrame``; the ``*_SQL`` constants state the same
results in plain SQL over the same tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from netlens.operators import relational
from netlens.plans import sync as P
from netlens.session import run_folder
from netlens.sources.tables import scan_table


def _table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, "watchlist", P.FIELDS)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_table(spark, tables_dir, "watchlist_feed", ["line_no", *P.FIELDS])


def _snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.snapshot_from_feed(_feed(spark, tables_dir))


def snapshot_sync(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and publish the synced watchlist version, then read the published one."""
    root = run_folder(spark, "snapshot_sync")
    P.sync_table(spark, _table(spark, tables_dir), _feed(spark, tables_dir), root)
    return spark.read.parquet(P.current_version(spark, root).table_path)


def snapshot_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every key of table and snapshot with its action."""
    return P.classify(_table(spark, tables_dir), _snapshot(spark, tables_dir)).select(*P.KEY, "action")


def sync_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys per action, all four actions listed."""
    return P.counts(P.classify(_table(spark, tables_dir), _snapshot(spark, tables_dir)))


def sync_delete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.after_delete(_table(spark, tables_dir), _snapshot(spark, tables_dir))


def sync_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.after_update(_table(spark, tables_dir), _snapshot(spark, tables_dir))


def sync_insert(spark: SparkSession, tables_dir: str) -> DataFrame:
    return P.after_insert(_table(spark, tables_dir), _snapshot(spark, tables_dir))


def missing_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Watchlist keys with no equal key in the feed."""
    return relational.missing_keys(_table(spark, tables_dir), P.feed_keys(_feed(spark, tables_dir)), P.KEY)


def common_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys in both the watchlist and the feed."""
    return relational.common_keys(_table(spark, tables_dir), P.feed_keys(_feed(spark, tables_dir)), P.KEY)


def dedup_last_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last raw line of each feed key."""
    return P.dedup_raw_last_wins(_feed(spark, tables_dir))


_CLEAN = """
parsed AS (
  SELECT line_no,
         nullif(regexp_replace(ip, '^\\s+', ''), '') AS ip,
         nullif(regexp_replace(payload, '^\\s+', ''), '') AS payload,
         nullif(regexp_replace(service, '^\\s+', ''), '') AS service,
         nullif(regexp_replace(status, '^\\s+', ''), '') AS status,
         nullif(regexp_replace(priority, '^\\s+', ''), '') AS priority
  FROM watchlist_feed
),
typed AS (
  SELECT line_no, ip,
         CASE WHEN regexp_matches(payload, '^[+-]?[0-9]+$') THEN TRY_CAST(payload AS INTEGER) END AS p_i,
         CASE WHEN regexp_matches(service, '^[+-]?[0-9]+$') THEN TRY_CAST(service AS INTEGER) END AS se_i,
         CASE WHEN regexp_matches(status, '^[+-]?[0-9]+$') THEN TRY_CAST(status AS INTEGER) END AS st_i,
         CASE WHEN regexp_matches(priority, '^[+-]?[0-9]+$') THEN TRY_CAST(priority AS INTEGER) END AS pr_i,
         payload, service, status, priority
  FROM parsed
  WHERE coalesce(ip, payload, service, status, priority) IS NOT NULL
),
valid AS (
  SELECT * FROM typed
  WHERE ip IS NOT NULL AND p_i IS NOT NULL
    AND (service IS NULL OR se_i IS NOT NULL)
    AND (status IS NULL OR st_i IS NOT NULL)
    AND (priority IS NULL OR pr_i IS NOT NULL)
),
snap AS (
  SELECT ip, p_i AS payload, se_i AS service, st_i AS status, pr_i AS priority
  FROM valid QUALIFY row_number() OVER (PARTITION BY ip, p_i ORDER BY line_no DESC) = 1
)"""

SNAPSHOT_SYNC_SQL = f"WITH {_CLEAN} SELECT * FROM snap"

SNAPSHOT_DIFF_SQL = f"""WITH {_CLEAN},
cls AS (
  SELECT coalesce(t.ip, s.ip) AS ip, coalesce(t.payload, s.payload) AS payload,
         CASE WHEN t.ip IS NULL THEN 'insert' WHEN s.ip IS NULL THEN 'delete'
              WHEN t.service IS NOT DISTINCT FROM s.service AND t.status IS NOT DISTINCT FROM s.status
                   AND t.priority IS NOT DISTINCT FROM s.priority THEN 'unchanged'
              ELSE 'update' END AS action
  FROM watchlist t FULL OUTER JOIN snap s ON t.ip = s.ip AND t.payload = s.payload
)
SELECT * FROM cls"""

SYNC_COUNTS_SQL = f"""WITH d AS ({SNAPSHOT_DIFF_SQL}),
a AS (SELECT unnest(['insert', 'delete', 'update', 'unchanged']) AS action)
SELECT a.action, CAST(count(d.action) AS BIGINT) AS rows FROM a LEFT JOIN d ON a.action = d.action GROUP BY a.action"""

SYNC_DELETE_SQL = f"""WITH {_CLEAN}
SELECT t.* FROM watchlist t WHERE EXISTS (SELECT 1 FROM snap s WHERE s.ip = t.ip AND s.payload = t.payload)"""

SYNC_UPDATE_SQL = f"""WITH {_CLEAN}
SELECT t.ip, t.payload,
       CASE WHEN s.ip IS NOT NULL THEN s.service ELSE t.service END AS service,
       CASE WHEN s.ip IS NOT NULL THEN s.status ELSE t.status END AS status,
       CASE WHEN s.ip IS NOT NULL THEN s.priority ELSE t.priority END AS priority
FROM watchlist t LEFT JOIN snap s ON s.ip = t.ip AND s.payload = t.payload"""

SYNC_INSERT_SQL = f"""WITH {_CLEAN}
SELECT * FROM watchlist
UNION ALL
SELECT s.* FROM snap s WHERE NOT EXISTS (SELECT 1 FROM watchlist t WHERE s.ip = t.ip AND s.payload = t.payload)"""

_FEED_KEYS = """
fk AS (
  SELECT regexp_replace(ip, '^\\s+', '') AS ip,
         CASE WHEN regexp_matches(regexp_replace(payload, '^\\s+', ''), '^[+-]?[0-9]+$')
              THEN TRY_CAST(regexp_replace(payload, '^\\s+', '') AS INTEGER) END AS payload
  FROM watchlist_feed
)"""

MISSING_KEYS_SQL = f"""WITH {_FEED_KEYS}
SELECT DISTINCT ip, payload FROM watchlist t
WHERE NOT EXISTS (SELECT 1 FROM fk WHERE fk.ip = t.ip AND fk.payload = t.payload)"""

COMMON_KEYS_SQL = f"""WITH {_FEED_KEYS}
SELECT DISTINCT ip, payload FROM watchlist t
WHERE EXISTS (SELECT 1 FROM fk WHERE fk.ip = t.ip AND fk.payload = t.payload)"""

DEDUP_LAST_WINS_SQL = """
SELECT line_no, ip, payload, service, status, priority FROM watchlist_feed
WHERE coalesce(nullif(regexp_replace(ip, '^\\s+', ''), ''), nullif(regexp_replace(payload, '^\\s+', ''), ''),
               nullif(regexp_replace(service, '^\\s+', ''), ''), nullif(regexp_replace(status, '^\\s+', ''), ''),
               nullif(regexp_replace(priority, '^\\s+', ''), '')) IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY regexp_replace(ip, '^\\s+', ''), regexp_replace(payload, '^\\s+', '')
                           ORDER BY line_no DESC) = 1
"""
