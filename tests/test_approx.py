"""Approximate aggregates against exact answers computed with pandas."""

import numpy as np
import pandas as pd

from netlens.jobs import general


def _flows(folder):
    return pd.read_parquet(f"{folder}/flows.parquet")


def test_distinct_hosts_within_error(spark, sf001):
    got = general.approx_distinct_hosts_daily(spark, sf001).toPandas()
    f = _flows(sf001)
    f["day"] = pd.to_datetime(f["time"], utc=True).dt.floor("D")
    exact = f.groupby(["site_id", "day"])["ip"].nunique().reset_index(name="exact")
    got["day"] = pd.to_datetime(got["day"]).dt.tz_localize("UTC") if got["day"].dt.tz is None else got["day"]
    m = exact.merge(got, on=["site_id", "day"], how="outer")
    assert m["hosts"].notna().all() and m["exact"].notna().all()
    err = (m["hosts"] - m["exact"]).abs() / m["exact"]
    assert (err <= 0.10).all()
    assert (err <= 0.05).mean() >= 0.95


def test_quantiles_within_rank_error(spark, sf001):
    got = general.approx_bytes_quantiles(spark, sf001).toPandas()
    f = _flows(sf001).dropna(subset=["bsc", "bcs"])
    f["b"] = f["bsc"] + f["bcs"]
    for r in got.itertuples():
        vals = np.sort(f.loc[f["app_id"].isna() if pd.isna(r.app_id) else f["app_id"] == r.app_id, "b"].to_numpy())
        n = len(vals)
        for q, v in ((0.5, r.p50), (0.99, r.p99)):
            lo = np.searchsorted(vals, v, side="left")
            hi = np.searchsorted(vals, v, side="right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_partition_total_sums_sizes(spark, sf001):
    import ipaddress

    got = {r.slash8: r.total for r in general.partition_total(spark, sf001).collect()}
    geo = pd.read_parquet(f"{sf001}/geo_prefixes.parquet")
    want: dict = {}
    for r in geo[geo["db_name"] == "ip2location"].itertuples():
        if r.cidr is None:
            continue
        try:
            n = ipaddress.ip_interface(r.cidr.strip()).network
        except ValueError:
            continue
        if n.version != 4:
            continue
        key = f"{int(n.network_address) >> 24}.0.0.0/8"
        want[key] = want.get(key, 0) + n.num_addresses
    assert got == want
