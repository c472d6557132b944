"""Snapshot sync: quarantine, counts, versioned output and a second run that changes nothing."""

import pytest
from pyspark.sql import functions as F

from netlens.plans import sync as P
from netlens.session import run_folder


def _feed(spark):
    # Made-up feed lines for the test: a restated key, blanks, bad numbers, padding.
    rows = [
        (2, "10.0.0.1", "1", "5", "0", "1"),
        (3, " 10.0.0.2", "2", "", "1", "2"),
        (4, "10.0.0.3", "x12", "1", "1", "1"),
        (5, "", "", "", "", ""),
        (6, "10.0.0.1", "1", "6", "0", "1"),
        (7, "10.0.0.4", "4", "3.0", "0", "0"),
        (8, "", "9", "1", "1", "1"),
        (9, "10.0.0.5", "2147483648", "1", "1", "1"),
        (10, "10.0.0.6", "6", " 7", "NULL", ""),
    ]
    return spark.createDataFrame(rows, "line_no long, ip string, payload string, service string, status string, priority string")


def _table(spark):
    rows = [("10.0.0.1", 1, 5, 0, 1), ("10.0.0.2", 2, 9, 1, 2), ("10.0.0.9", 9, 1, 1, 1)]
    return spark.createDataFrame(rows, "ip string, payload int, service int, status int, priority int")


def test_sync_writes_version_quarantine_and_counts(spark):
    root = run_folder(spark, "sync-test")
    result = P.sync_table(spark, _table(spark), _feed(spark), root)
    new = sorted(tuple(r) for r in spark.read.parquet(result.table_path).collect())
    assert new == [("10.0.0.1", 1, 6, 0, 1), ("10.0.0.2", 2, None, 1, 2)]
    bad = {r.line_no: r.reason for r in spark.read.parquet(result.quarantine_path).collect()}
    assert set(bad) == {4, 7, 8, 9, 10}
    assert result.counts == {"insert": 0, "delete": 1, "update": 2, "unchanged": 0}

    again = P.sync_table(spark, spark.read.parquet(result.table_path), _feed(spark), root)
    assert again.counts == {"insert": 0, "delete": 0, "update": 0, "unchanged": 2}
    assert sorted(tuple(r) for r in spark.read.parquet(again.table_path).collect()) == new


def test_failed_sync_leaves_the_published_version(spark, monkeypatch):
    root = run_folder(spark, "sync-test")
    first = P.sync_table(spark, _table(spark), _feed(spark), root)
    assert P.current_version(spark, root) == first

    def fail(classified):
        raise RuntimeError("stopped before the new version was complete")

    monkeypatch.setattr(P, "counts", fail)
    with pytest.raises(RuntimeError):
        P.sync_table(spark, spark.read.parquet(first.table_path), _feed(spark).limit(0), root)
    assert P.current_version(spark, root) == first


def test_update_insert_delete_steps(spark):
    snap = P.snapshot_from_feed(_feed(spark))
    table = _table(spark)
    assert sorted(tuple(r) for r in P.after_delete(table, snap).collect()) == [
        ("10.0.0.1", 1, 5, 0, 1),
        ("10.0.0.2", 2, 9, 1, 2),
    ]
    assert sorted(tuple(r) for r in P.after_update(table, snap).collect()) == [
        ("10.0.0.1", 1, 6, 0, 1),
        ("10.0.0.2", 2, None, 1, 2),
        ("10.0.0.9", 9, 1, 1, 1),
    ]
    assert P.after_insert(table, snap).count() == 3
    assert P.after_insert(table, snap.filter(F.col("ip") == "none")).count() == 3
