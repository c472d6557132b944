"""General relational operators: top-k, set operations, keyed dedup and joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_by_measure(df: DataFrame, key: str, measure: Column, k: int, name: str = "measure") -> DataFrame:
    """The ``k`` keys with the largest summed ``measure``, ties to the smallest key.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: each task keeps
    its own top k and only k rows per task reach the final merge.  ``pos``
    numbers the k rows from 1.
    """
    sums = df.groupBy(key).agg(measure.alias(name))
    top = sums.orderBy(F.col(name).desc_nulls_last(), F.col(key).asc_nulls_last()).limit(k)
    w = Window.orderBy(F.col(name).desc_nulls_last(), F.col(key).asc_nulls_last())
    return top.withColumn("pos", F.row_number().over(w).cast("int"))


def rows_of_top_keys(df: DataFrame, key: str, measure: Column, k: int) -> DataFrame:
    """Every row of the ``k`` busiest keys (a semi join against k keys, broadcast)."""
    top = top_k_by_measure(df, key, measure, k).select(key)
    return df.join(F.broadcast(top), key, "left_semi")


def edge_buckets(buckets: DataFrame, col: str, n: int, newest: bool) -> DataFrame:
    """The oldest or newest ``n`` distinct buckets; ``pos`` from 1 in that order."""
    d = buckets.select(col).filter(F.col(col).isNotNull()).distinct()
    order = F.col(col).desc() if newest else F.col(col).asc()
    top = d.orderBy(order).limit(n)
    return top.withColumn("pos", F.row_number().over(Window.orderBy(order)).cast("int")).select("pos", col)


def union_padded(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct union of differently shaped tables, missing columns NULL."""
    return a.unionByName(b, allowMissingColumns=True).distinct()


def missing_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct left keys with no equal right key (a NULL never matches)."""
    return left.select(*keys).distinct().join(right.select(*keys), list(keys), "left_anti")


def common_keys(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct keys present on both sides."""
    return left.select(*keys).intersect(right.select(*keys))


def dedup_last_wins(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep, per key, the whole row with the largest ``order`` value."""
    cols = [c for c in df.columns]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col(order)).alias("__r"))
    return best.select("__r.*")


def partition_total(df: DataFrame, keys: Sequence[str], value: str, name: str = "total") -> DataFrame:
    """Each group's total attached to its rows, then distinct (key, total) rows.

    Written as an aggregate: the distinct result of a whole-partition window
    sum is exactly one row per group, and a partial aggregate avoids moving
    every row to its group's task.
    """
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def prefix_lists_by_owner(df: DataFrame, keys: Sequence[str], col: str, out: str = "cidrs") -> DataFrame:
    """Per owner key (NULL keys dropped), every ``col`` value, repeats kept, sorted as text.

    NULL values are kept too, after the texts: ``collect_list`` skips them, so
    they are counted and appended.
    """
    nulls = F.array_repeat(F.lit(None).cast("string"), F.count_if(F.col(col).isNull()).cast("int"))
    return (
        df.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(F.concat(F.array_sort(F.collect_list(col)), nulls).alias(out))
    )


def top_entity_by_path(
    region: DataFrame, nation: DataFrame, customer: DataFrame, orders: DataFrame, lineitem: DataFrame, supplier: DataFrame, region_name: str
) -> DataFrame:
    """Through region, nation, customer, orders and line items, the supplier with most items.

    The region filter is applied first, so the small dimension chain prunes
    customers and orders before the large line-item join.
    """
    r = region.filter(F.col("r_name") == region_name).select("r_regionkey")
    n = nation.join(r, nation.n_regionkey == r.r_regionkey, "left_semi").select("n_nationkey")
    c = customer.join(n, customer.c_nationkey == n.n_nationkey, "left_semi").select("c_custkey")
    o = orders.join(c, orders.o_custkey == c.c_custkey, "left_semi").select("o_orderkey")
    li = lineitem.select("l_orderkey", "l_suppkey").join(o, lineitem.l_orderkey == o.o_orderkey, "left_semi")
    counts = li.groupBy("l_suppkey").agg(F.count(F.lit(1)).alias("items"))
    named = counts.join(supplier.select("s_suppkey", "s_name"), counts.l_suppkey == supplier.s_suppkey)
    top = named.orderBy(F.col("items").desc(), F.col("s_suppkey").asc()).limit(1)
    return top.select(F.col("s_suppkey").cast("bigint"), "s_name", F.col("items").cast("bigint"))
