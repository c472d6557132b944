"""Order-dependent operators without a single-task global window.

A window with ``orderBy`` and no ``partitionBy`` runs in one task.  Here a
global order is split into range partitions instead:

1. ``repartitionByRange`` on the order columns (equal keys share a partition),
   sorted within partitions and checkpointed to the shared checkpoint folder,
   so partition numbers are stable and lineage is cut;
2. a small per-partition summary (one row per partition) is scanned in order
   to give each partition its carry-in;
3. each partition finishes the work locally with a partitioned window.

The summary has exactly as many rows as there are partitions, so its window
and broadcast are bounded by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netlens.session import ensure_checkpoint_dir

_PID = "__pid"


def _partitions(df: DataFrame, n: int | None) -> int:
    if n:
        return n
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "8")))


def range_split(df: DataFrame, order: Sequence[Column], n: int | None = None) -> DataFrame:
    """Range-partition and sort by ``order``; add the stable partition number."""
    ensure_checkpoint_dir(df.sparkSession)
    parted = df.repartitionByRange(_partitions(df, n), *order).sortWithinPartitions(*order)
    return parted.withColumn(_PID, F.spark_partition_id()).checkpoint(eager=True)


def _offsets(split: DataFrame, value: Column, name: str) -> DataFrame:
    """Per partition, the sum of ``value`` over all earlier partitions."""
    per = split.groupBy(_PID).agg(F.sum(value).alias("__part"))
    w = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    return F.broadcast(per.select(_PID, F.coalesce(F.sum("__part").over(w), F.lit(0)).cast("bigint").alias(name)))


def with_position(df: DataFrame, order: Sequence[Column], name: str = "pos", n: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based row number in the global ``order`` (ties in any order)."""
    split = range_split(df, order, n)
    offs = _offsets(split, F.lit(1), "__off")
    w = Window.partitionBy(_PID).orderBy(*order)
    return (
        split.join(offs, _PID, "left")
        .withColumn(name, (F.row_number().over(w) + F.col("__off")).cast("bigint"))
        .drop(_PID, "__off")
    )


def with_dense_rank(df: DataFrame, order: Sequence[Column], name: str, n: int | None = None) -> DataFrame:
    """Add ``name``: 0-based dense rank of the ``order`` key over the whole table.

    Ranks are computed on the distinct keys only and joined back, so repeated
    values never pile into one task.
    """
    key_cols = [f"__k{i}" for i in range(len(order))]
    keyed = df.select("*", *[c.alias(k) for c, k in zip(order, key_cols)])
    keys = keyed.select(*key_cols).distinct()
    ranked = with_position(keys, [F.col(k) for k in key_cols], "__r", n)
    return (
        keyed.join(ranked, [keyed[k].eqNullSafe(ranked[k]) for k in key_cols], "left")
        .select(keyed["*"], (ranked["__r"] - 1).cast("int").alias(name))
        .drop(*key_cols)
    )


def with_running_sum(df: DataFrame, order: Sequence[Column], value: Column, name: str, n: int | None = None) -> DataFrame:
    """Add ``name``: the sum of ``value`` over rows whose key is at most this row's key.

    Rows that tie on the key include each other (SQL's default RANGE frame).
    """
    split = range_split(df.withColumn("__val", value), order, n)
    offs = _offsets(split, F.col("__val"), "__off")
    w = Window.partitionBy(_PID).orderBy(*order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        split.join(offs, _PID, "left")
        .withColumn(name, (F.coalesce(F.sum("__val").over(w), F.lit(0)) + F.col("__off")).cast("bigint"))
        .drop(_PID, "__off", "__val")
    )


def with_running_count(df: DataFrame, order: Sequence[Column], flag: Column, name: str, n: int | None = None) -> DataFrame:
    """Add ``name``: number of rows with ``flag`` whose key is at most this row's key."""
    return with_running_sum(df, order, F.when(flag, 1).otherwise(0), name, n)


def with_last_marked(
    df: DataFrame, order: Sequence[Column], value: Column, name: str, n: int | None = None
) -> DataFrame:
    """Add ``name``: the last non-NULL ``value`` at or before each row in the global order.

    This is an as-of lookup: rows carrying a value are the reference rows, the
    others take the nearest preceding one.  Order ties must be broken by the
    caller so that the intended reference row sorts first.
    """
    split = range_split(df.withColumn("__v", value), order, n)
    w_last = Window.partitionBy(_PID).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = split.withColumn("__local", F.last("__v", ignorenulls=True).over(w_last))
    per = split.groupBy(_PID).agg(F.max_by("__v", F.when(F.col("__v").isNotNull(), F.struct(*order))).alias("__tail"))
    w_prev = Window.orderBy(_PID).rowsBetween(Window.unboundedPreceding, -1)
    carry = F.broadcast(per.select(_PID, F.last("__tail", ignorenulls=True).over(w_prev).alias("__carry")))
    return (
        local.join(carry, _PID, "left")
        .withColumn(name, F.coalesce(F.col("__local"), F.col("__carry")))
        .drop(_PID, "__v", "__local", "__carry")
    )


def smallest_k(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], k: int, salt_buckets: int = 64
) -> DataFrame:
    """Keep the ``k`` first rows of each group by ``order``.

    A first pass keeps ``k`` rows per (group, salt) so that a hot group is
    spread over many tasks; the second pass picks ``k`` of at most
    ``k * salt_buckets`` survivors.
    """
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(salt_buckets))
    w1 = Window.partitionBy(*keys, "__salt").orderBy(*order)
    first = df.withColumn("__salt", salt).withColumn("__rn", F.row_number().over(w1)).filter(F.col("__rn") <= k)
    w2 = Window.partitionBy(*keys).orderBy(*order)
    return first.drop("__rn").withColumn("__rn", F.row_number().over(w2)).filter(F.col("__rn") <= k).drop("__rn", "__salt")
