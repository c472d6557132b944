"""Sessions of the flow stream on small made-up arrivals, each file one batch."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from netlens.streaming import rollups as S

SCHEMA = "time timestamp, site_id int, ip string, bsc bigint, bcs bigint"
START = datetime(2026, 3, 2)


def _flow(minutes, ip="a", bsc=1, bcs=1, site=1):
    return (START + timedelta(minutes=minutes), site, ip, bsc, bcs)


def _arrive(spark, folder, number, flows):
    spark.createDataFrame(flows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{number}")
    for entry in os.scandir(f"{folder}/{number}"):
        os.utime(entry.path, (1_000_000 + number, 1_000_000 + number))


def _run(spark, folder, out):
    stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
    S.start_host_sessions(stream.parquet(str(folder)), f"{out}/rows", f"{out}/progress").awaitTermination()
    rows = spark.read.schema("site_id int, ip string, started timestamp, ended timestamp, flows bigint, bytes bigint").parquet(f"{out}/rows")
    minute = lambda c: ((F.unix_seconds(c) - int((START - datetime(1970, 1, 1)).total_seconds())) / 60).cast("int")
    return sorted(tuple(r) for r in rows.select("ip", minute("started"), minute("ended"), "flows", "bytes").collect())


def test_sessions_wait_for_delayed_flows_and_are_written_once(spark, tmp_path):
    two_days = 48 * 60
    incoming = tmp_path / "in"
    # b's flows are 31 minutes apart, c's exactly 30; a has two sessions until a delayed flow joins them.
    _arrive(spark, incoming, 1, [_flow(0), _flow(50), _flow(0, "b"), _flow(31, "b", None), _flow(0, "c"), _flow(30, "c", 5), _flow(0, "c")])
    _arrive(spark, incoming, 2, [_flow(two_days + 25, "later")])
    assert _run(spark, incoming, tmp_path) == []
    # Arrives when all of a's flows are just young enough to count.
    _arrive(spark, incoming, 3, [_flow(25)])
    assert _run(spark, incoming, tmp_path) == []
    # b's first session ended 48 hours and 30 minutes ago to the minute, so a flow could still join it.
    _arrive(spark, incoming, 4, [_flow(two_days + 30, "later")])
    assert _run(spark, incoming, tmp_path) == []
    _arrive(spark, incoming, 5, [_flow(two_days + 200, "later")])
    closed = [("a", 0, 50, 3, 6), ("b", 0, 0, 1, 2), ("b", 31, 31, 1, None), ("c", 0, 30, 3, 10)]
    assert _run(spark, incoming, tmp_path) == closed
    assert _run(spark, incoming, tmp_path) == closed


def test_flows_are_joined_only_when_due(spark, tmp_path):
    two_days = 48 * 60
    _arrive(spark, tmp_path / "in", 1, [_flow(0), _flow(10), _flow(two_days + 20), _flow(two_days + 21)])
    assert _run(spark, tmp_path / "in", tmp_path) == []
    kept = spark.read.parquet(f"{tmp_path}/progress/open/0")
    assert sorted(r.flows for r in kept.collect()) == [1, 1, 2]
