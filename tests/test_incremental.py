"""Incremental rollups: reruns, stopped runs, late rows and the fan-out's next days."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from netlens.plans import incremental as P
from netlens.session import run_folder

SCHEMA = (
    "time timestamp, received_at timestamp, site_id int, ip string, domain_name string, l7_proto string, hit bigint, "
    "bsc bigint, bcs bigint, psc bigint, pcs bigint, detection_history string, action_id int, app_id int, "
    "l4_proto_id int, port int"
)
NOW = "2026-03-05 12:30:00"


def _flow(day, hour, site=1, received=None):
    # One made-up flow of a single hit.
    time = dt.datetime(2026, 3, day, hour, 10, tzinfo=dt.timezone.utc)
    return (time, received or time, site, "10.0.0.1", "a.example.com", "tls", 1, 10, 20, 1, 2, "28101m", 1, 7, 6, 443)


def _log(spark, root, rows=()):
    P.seed_log(spark, spark.createDataFrame(list(rows), P.LOG_SCHEMA), f"{root}/log")
    return f"{root}/log"


def _buckets(spark, dest):
    return sorted((r.site_id, r.time.strftime("%d %H"), r.hit) for r in spark.read.parquet(dest).collect())


def test_second_run_writes_nothing(spark):
    root = run_folder(spark, "incremental-test")
    log, dest = _log(spark, root), f"{root}/dest"
    flows = spark.createDataFrame([_flow(5, 10), _flow(5, 10), _flow(5, 11, site=2), _flow(5, 12)], SCHEMA)
    assert P.catch_up(spark, flows, log, dest, P.IP_DOMAIN, NOW) == 2
    first = _buckets(spark, dest)
    assert [(s, h) for s, _, h in first] == [(1, 2), (2, 1)]
    assert P.read_log(spark, log).count() == 2
    assert P.catch_up(spark, flows, log, dest, P.IP_DOMAIN, NOW) == 0
    assert _buckets(spark, dest) == first


def test_run_stopped_before_the_log_does_not_double(spark, monkeypatch):
    root = run_folder(spark, "incremental-test")
    log, dest = _log(spark, root), f"{root}/dest"
    flows = spark.createDataFrame([_flow(5, 9), _flow(5, 10)], SCHEMA)
    write = P.write_buckets

    def write_then_stop(*args):
        write(*args)
        raise RuntimeError("stopped after the write")

    monkeypatch.setattr(P, "write_buckets", write_then_stop)
    with pytest.raises(RuntimeError):
        P.catch_up(spark, flows, log, dest, P.IP_DOMAIN, NOW)
    assert P.read_log(spark, log).count() == 0
    monkeypatch.setattr(P, "write_buckets", write)
    assert P.catch_up(spark, flows, log, dest, P.IP_DOMAIN, NOW) == 2
    assert [h for _, _, h in _buckets(spark, dest)] == [1, 1]


def test_late_rows_rebuild_their_bucket_once(spark):
    root = run_folder(spark, "incremental-test")
    hour = lambda h, m=0: dt.datetime(2026, 3, 5, h, m, tzinfo=dt.timezone.utc)
    log = _log(spark, root, [("ip_domain", 1, hour(9), hour(10)), ("ip_domain", 1, hour(8), hour(10))])
    flows = spark.createDataFrame([_flow(5, 8), _flow(5, 9), _flow(5, 9, received=hour(11))], SCHEMA)
    dest = f"{root}/dest"
    assert P.repair_late_buckets(spark, flows, log, dest, P.IP_DOMAIN) == 1
    assert [h for _, _, h in _buckets(spark, dest)] == [2]
    assert P.repair_late_buckets(spark, flows, log, dest, P.IP_DOMAIN) == 0


def test_fanout_moves_on_to_the_next_days(spark):
    root = run_folder(spark, "incremental-test")
    log, dest = _log(spark, root), f"{root}/dest"
    flows = spark.createDataFrame([_flow(d, 10) for d in (1, 2, 3, 5)], SCHEMA)
    routes = [("tag_28101m", "28101m")]
    days = lambda: sorted(r.day for r in spark.read.parquet(dest).select(F.dayofmonth("time").alias("day")).collect())
    assert P.catch_up_fanout(spark, flows, log, dest, NOW, routes) == 2
    assert days() == [1, 2]
    assert P.catch_up_fanout(spark, flows, log, dest, NOW, routes) == 1
    assert days() == [1, 2, 3]
    assert P.catch_up_fanout(spark, flows, log, dest, NOW, routes) == 0


def test_flows_without_a_site_are_loaded_once(spark):
    root = run_folder(spark, "incremental-test")
    log = _log(spark, root)
    hour = lambda h: dt.datetime(2026, 3, 5, h, tzinfo=dt.timezone.utc)
    flows = spark.createDataFrame([_flow(5, 10), _flow(5, 10, site=None), _flow(5, 10, site=None), _flow(5, 9, site=None)], SCHEMA)
    for rollup in (P.IP_DOMAIN, P.APP_SHARE):
        dest = f"{root}/{rollup.destination}"
        assert P.catch_up(spark, flows, log, dest, rollup, NOW) == 3
        rows = spark.read.parquet(dest).collect()
        assert sorted((str(r.site_id), r.time.hour, r.hit) for r in rows) == [("1", 10, 1), ("None", 9, 1), ("None", 10, 2)]
        assert P.catch_up(spark, flows, log, dest, rollup, NOW) == 0
    late = flows.union(spark.createDataFrame([_flow(5, 10, site=None, received=hour(23))], SCHEMA))
    dest = f"{root}/{P.IP_DOMAIN.destination}"
    P.read_log(spark, log)
    assert P.repair_late_buckets(spark, late, _log(spark, f"{root}/2", [("ip_domain", None, hour(10), hour(11))]), dest, P.IP_DOMAIN) == 1
    assert [r.hit for r in spark.read.parquet(dest).where("site_id is null and hour(time) = 10").collect()] == [3]
