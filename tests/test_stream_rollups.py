"""Rollups of the flow stream on small made-up arrivals, each file one batch."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from netlens.functions.timefuncs import bucket_key
from netlens.streaming import rollups as S

COUNTERS = "bsc bigint, bcs bigint, pcs bigint, psc bigint, hit bigint"
SCHEMA = (
    "time timestamp, received_at timestamp, site_id int, ip string, domain_name string, l7_proto string, l4_proto_id int, "
    f"port int, app_id int, action_id int, detection_history string, {COUNTERS}"
)
START = datetime(2026, 3, 2)
HOUR = 60


def _rows(spark, folder, start, files, bucket):
    """Stream files of (minute of the flow, minute of its arrival, its tag if another) and count hits by bucket, restarting after each file."""
    at = lambda minute: START + timedelta(minutes=minute)
    for number, flows in enumerate(files):
        rows = [
            (at(t), at(arrival), 1, "a", "d.example", "tls", 6, 443, 7, 1, tag[0] if tag else "28101m", 1, 1, 1, 1, 1) for t, arrival, *tag in flows
        ]
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/in/{number}")
        for entry in os.scandir(f"{folder}/in/{number}"):
            os.utime(entry.path, (1_000_000 + number, 1_000_000 + number))
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).option("recursiveFileLookup", "true")
        start(stream.parquet(f"{folder}/in"), f"{folder}/out", f"{folder}/progress").awaitTermination()
    first = int((START - datetime(1970, 1, 1)).total_seconds())
    place = ((F.unix_seconds("time") - first) / (60 * bucket)).cast("int").alias("place")
    return spark.read.parquet(f"{folder}/out").select(place, "*")


# The third flow is over three hours late, the fourth 50 minutes, both within one batch.
HOURS = [[(10, 10), (200, 201), (15, 202), (150, 203)], [(7 * HOUR, 7 * HOUR + 1)]]


def test_app_shares_drop_flows_late_within_a_long_batch(spark, tmp_path):
    rows = _rows(spark, tmp_path, S.start_app_share_rollup, HOURS, HOUR)
    assert sorted(tuple(r) for r in rows.select("place", "hit", "thpercent").collect()) == [(0, 1, 100.0), (2, 1, 100.0), (3, 1, 100.0)]


def test_hourly_totals_drop_flows_late_within_a_long_batch(spark, tmp_path):
    rows = _rows(spark, tmp_path, S.start_hourly_rollup, HOURS, HOUR)
    assert sorted(tuple(r) for r in rows.select("place", "flows").collect()) == [(0, 1), (2, 1), (3, 1)]


def test_tagged_days_drop_flows_late_within_a_long_batch(spark, tmp_path):
    day = 24 * HOUR
    files = [[(10, 10), (day + 200, day + 201), (20, day + 202)], [(2 * day + 100, 2 * day + 101)]]
    rows = _rows(spark, tmp_path, S.start_tagged_fanout, files, day)
    assert sorted(tuple(r) for r in rows.select("route", "place", "hit").collect()) == [
        ("tag_28101m", 0, 1), ("tag_28101m", 1, 1), ("tag_all", 0, 1), ("tag_all", 1, 1)
    ]


def test_untagged_flows_are_not_kept_but_count_for_lateness(spark, tmp_path):
    day = 24 * HOUR
    files = [
        [(10, 10), (day + 100, day + 101, None), (day + 200, day + 201, None)],
        [(day + 20, day + 202), (day + 210, day + 211)],
        [(2 * day + 100, 2 * day + 101)],
    ]
    rows = _rows(spark, tmp_path, S.start_tagged_fanout, files, day)
    assert sorted(tuple(r) for r in rows.select("route", "place", "hit").collect()) == [
        ("tag_28101m", 0, 1), ("tag_28101m", 1, 1), ("tag_all", 0, 1), ("tag_all", 1, 1)
    ]
    kept = spark.read.parquet(f"{tmp_path}/progress/open/0")
    assert [r.time for r in kept.collect()] == [START + timedelta(minutes=day + 200)]


def test_day_keys_are_utc_dates(spark):
    times = [-1, 0, 1_772_409_599_999_999, 1_772_409_600_000_000]
    rows = spark.createDataFrame([(t,) for t in times], "t bigint").select(bucket_key(F.timestamp_micros("t"), "day").alias("key"))
    assert [r.key for r in rows.collect()] == ["19691231", "19700101", "20260301", "20260302"]


def test_arrivals_are_read_once_per_batch(spark, tmp_path):
    at = lambda minute: START + timedelta(minutes=minute)
    rows = [(at(t), at(t + 1), 1, "a", "d.example", "tls", 6, 443, 7, 1, "28101m", 1, 1, 1, 1, 1) for t in (0, 200)]
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{tmp_path}/in")
    query = S.start_hourly_rollup(spark.readStream.schema(SCHEMA).parquet(f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/progress")
    query.awaitTermination()
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup(str(query.runId))
    assert len(jobs) <= 9
