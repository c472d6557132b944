"""Snapshot-to-table synchronisation: make a keyed table mirror a snapshot file.

The snapshot arrives as raw text fields, one row per file line.  It is
validated (rejected lines are quarantined with their line number and reason),
reduced to the last line of each key, then compared with the table by a full
outer join on the key.  The join classifies every key as insert, delete,
update or unchanged; the new table version is written from that one pass, and
the counts come from the same classified rows.

Everything is a keyed shuffle (one aggregate, one join), so a restated hot key
is reduced map-side by the partial aggregate before it moves.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netlens.session import run_folder

KEY = ["ip", "payload"]
VALUES = ["service", "status", "priority"]
FIELDS = [*KEY, *VALUES]
INT_FIELDS = ["payload", *VALUES]
ACTIONS = ["insert", "delete", "update", "unchanged"]

# A base-10 integer: optional sign, then digits only.
INT_PATTERN = r"^[+-]?[0-9]+\z"


def clean_field(col: Column) -> Column:
    """Drop leading white space; an empty field becomes NULL."""
    trimmed = F.regexp_replace(col, r"^\s+", "")
    return F.when(trimmed == "", F.lit(None)).otherwise(trimmed)


def to_int(text: Column) -> Column:
    """The text as an int when it is a base-10 integer that fits, else NULL."""
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def parse_lines(raw: DataFrame, order: str = "line_no", need_key: bool = True) -> DataFrame:
    """Clean and type raw snapshot lines; flag each with a rejection reason.

    Output: ``order``, the five typed fields and ``reason`` (NULL for a valid
    line).  Lines whose fields are all empty are dropped, as blank lines.
    With ``need_key`` a line without one of the key fields is rejected too.
    """
    cleaned = raw.select(order, *[clean_field(F.col(c)).alias(c) for c in FIELDS])
    cleaned = cleaned.filter(F.coalesce(*[F.col(c) for c in FIELDS]).isNotNull())
    bad_int = [F.col(c).isNotNull() & to_int(F.col(c)).isNull() for c in INT_FIELDS]
    reason = (
        F.when(F.lit(need_key) & F.col("ip").isNull(), F.lit("empty ip"))
        .when(F.lit(need_key) & F.col("payload").isNull(), F.lit("empty payload"))
        .when(bad_int[0], F.lit("payload is not an int"))
    )
    for c, bad in zip(VALUES, bad_int[1:]):
        reason = reason.when(bad, F.lit(f"{c} is not an int"))
    return cleaned.select(
        order,
        F.col("ip"),
        *[to_int(F.col(c)).alias(c) for c in INT_FIELDS],
        reason.alias("reason"),
    )


def rejected(parsed: DataFrame, order: str = "line_no") -> DataFrame:
    """Quarantine: the number and reason of every rejected line."""
    return parsed.filter(F.col("reason").isNotNull()).select(order, "reason")


def last_per_key(rows: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Per key, the whole row with the largest ``order`` (partial aggregate first)."""
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*rows.columns), F.col(order)).alias("__r"))
    return best.select("__r.*")


def valid_snapshot(parsed: DataFrame, order: str = "line_no") -> DataFrame:
    """One row per key of the valid lines, taken from the last such line."""
    valid = parsed.filter(F.col("reason").isNull()).select(order, *FIELDS)
    return last_per_key(valid, KEY, order).select(*FIELDS)


def snapshot_from_feed(feed: DataFrame) -> DataFrame:
    """The valid, deduplicated snapshot of a raw feed table."""
    return valid_snapshot(parse_lines(feed))


def classify(table: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Full outer join on the key: every key with its action and both sides' values.

    Columns: the key, ``action``, then ``t_*`` (table) and ``s_*`` (snapshot)
    values.  NULL equals NULL when comparing values.
    """
    t = table.select(*KEY, *[F.col(c).alias(f"t_{c}") for c in VALUES], F.lit(True).alias("__t"))
    s = snapshot.select(*KEY, *[F.col(c).alias(f"s_{c}") for c in VALUES], F.lit(True).alias("__s"))
    joined = t.join(s, KEY, "full_outer")
    same = F.lit(True)
    for c in VALUES:
        same = same & F.col(f"t_{c}").eqNullSafe(F.col(f"s_{c}"))
    action = (
        F.when(F.col("__t").isNull(), F.lit("insert"))
        .when(F.col("__s").isNull(), F.lit("delete"))
        .when(same, F.lit("unchanged"))
        .otherwise(F.lit("update"))
    )
    return joined.select(*KEY, action.alias("action"), *[f"t_{c}" for c in VALUES], *[f"s_{c}" for c in VALUES])


def counts(classified: DataFrame) -> DataFrame:
    """Rows per action, all four actions present (0 when none)."""
    spark = classified.sparkSession
    actions = spark.createDataFrame([(a,) for a in ACTIONS], "action string")
    per = classified.groupBy("action").agg(F.count(F.lit(1)).alias("rows"))
    return actions.join(per, "action", "left").select("action", F.coalesce("rows", F.lit(0)).cast("bigint").alias("rows"))


def after_delete(table: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Table rows whose key the snapshot still has, values unchanged."""
    return table.join(snapshot.select(*KEY), KEY, "left_semi")


def after_update(table: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every table row; matched keys take the snapshot's values, NULLs included."""
    s = snapshot.select(*KEY, *[F.col(c).alias(f"s_{c}") for c in VALUES], F.lit(True).alias("__m"))
    joined = table.join(s, KEY, "left")
    return joined.select(
        *KEY, *[F.when(F.col("__m"), F.col(f"s_{c}")).otherwise(F.col(c)).alias(c) for c in VALUES]
    )


def after_insert(table: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Every table row plus the snapshot rows whose key the table lacks."""
    new = snapshot.join(table.select(*KEY), KEY, "left_anti").select(*FIELDS)
    return table.select(*FIELDS).unionByName(new)


def new_version(classified: DataFrame) -> DataFrame:
    """The synced table: every key but the deleted ones, with the snapshot's values."""
    kept = classified.filter(F.col("action") != "delete")
    return kept.select(*KEY, *[F.col(f"s_{c}").alias(c) for c in VALUES])


@dataclass
class SyncResult:
    """Where a sync wrote its outputs."""

    table_path: str
    quarantine_path: str
    counts: dict[str, int]


def sync_table(spark: SparkSession, table: DataFrame, feed: DataFrame, root: str | None = None) -> SyncResult:
    """Validate ``feed``, write the new version of ``table`` and publish it.

    Every run writes to a folder of its own under ``root``, never over the
    version being read.  The classified keys are written once and both the new
    version and the counts are read from that write, so the join runs once.
    The record that makes the version current is written last: a run that
    fails before it leaves the earlier version current.
    """
    root = root or run_folder(spark, "snapshot_sync")
    version = f"{root}/versions/{uuid.uuid4().hex}"
    parsed = parse_lines(feed)
    rejected(parsed).write.mode("errorifexists").parquet(f"{version}/quarantine")
    classify(table, valid_snapshot(parsed)).write.mode("errorifexists").parquet(f"{version}/classified")
    classified = spark.read.parquet(f"{version}/classified")
    new_version(classified).write.mode("errorifexists").parquet(f"{version}/table")
    tally = {r["action"]: int(r["rows"]) for r in counts(classified).collect()}
    publish(spark, root, version, tally)
    return SyncResult(f"{version}/table", f"{version}/quarantine", tally)


def publish(spark: SparkSession, root: str, version: str, tally: dict[str, int]) -> None:
    """Make a fully written version the current one, with its row counts."""
    record = spark.createDataFrame([(version, tally)], "version string, counts map<string,bigint>")
    record.withColumn("published_at", F.current_timestamp()).coalesce(1).write.mode("append").parquet(f"{root}/published")


def current_version(spark: SparkSession, root: str) -> SyncResult:
    """The version published last under ``root``."""
    last = spark.read.parquet(f"{root}/published").orderBy(F.col("published_at").desc(), "version").first()
    return SyncResult(f"{last['version']}/table", f"{last['version']}/quarantine", last["counts"])


def key_text(col: Column) -> Column:
    """A key field as compared: leading white space removed."""
    return F.regexp_replace(col, r"^\s+", "")


def feed_keys(feed: DataFrame) -> DataFrame:
    """(ip, payload) of feed lines whose payload is a base-10 int; others give no key."""
    ip = key_text(F.col("ip"))
    payload = to_int(key_text(F.col("payload")))
    return feed.select(ip.alias("ip"), payload.alias("payload")).filter(F.col("payload").isNotNull())


def dedup_raw_last_wins(feed: DataFrame) -> DataFrame:
    """Per key (compared without leading white space), the raw line with the largest line_no."""
    raw = ["line_no", *FIELDS]
    nonblank = feed.filter(F.coalesce(*[clean_field(F.col(c)) for c in FIELDS]).isNotNull())
    keyed = nonblank.select(*raw, key_text(F.col("ip")).alias("__ip"), key_text(F.col("payload")).alias("__pl"))
    best = keyed.groupBy("__ip", "__pl").agg(F.max_by(F.struct(*raw), F.col("line_no")).alias("__r"))
    return best.select("__r.*")


def load_typed_csv(spark: SparkSession, fields: DataFrame, report_path: str) -> DataFrame:
    """Typed snapshot rows of a CSV read into string ``fields`` (with ``line``).

    An empty field is NULL, a key field too; only non-integers are rejected.
    Rejected lines go to ``report_path`` with their line number and reason;
    the valid ones are numbered ``pos`` from 1 in file order.
    """
    from netlens.operators import ordered

    parsed = parse_lines(fields, order="line", need_key=False)
    rejected(parsed, order="line").write.mode("errorifexists").parquet(report_path)
    valid = parsed.filter(F.col("reason").isNull()).select("line", *FIELDS)
    numbered = ordered.with_position(valid, [F.col("line")], "pos")
    return numbered.select("pos", *FIELDS)
