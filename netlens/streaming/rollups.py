"""Structured Streaming rollups and host sessions of the flow stream.

A flow is late if its time is more than a delay before the largest time
received before it.  Late flows are dropped; an hour, day or session is
written once no flow in time can reach it any more, so each is written exactly
once.  Lateness follows the order of arrival inside a micro-batch too, to the
second, so batches may be as long as suits the load and give the same rows.

What is still open after a batch is kept under ``open/<batch id>`` in the
checkpoint folder, and the next batch adds to it.  A batch that is run again
after a failure starts from the same open rows and replaces its own output, so a query
stopped and started again on the same checkpoint resumes where it left off.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from netlens.functions.timefuncs import bucket_key, bucket_start
from netlens.operators import activity, rollups

DELAY = "1 hour"
HOURLY_COLUMNS = ["site_id", "ip", "time", "bsc", "bcs", "hit", "flows"]
SESSION_DELAY = "48 hours"
SESSION_GAP = "30 minutes"
SESSION_COLUMNS = activity.SESSION_COLUMNS


def _interval(text: str) -> Column:
    return F.expr(f"INTERVAL '{text}'")


def _instant(time: Column) -> Column:
    return F.unix_micros(time)


def hourly_host_totals(flows: DataFrame) -> DataFrame:
    """Hourly sums of bytes and hits and the flow count per site and host."""
    sums = [*[F.sum(c).alias(c) for c in ("bsc", "bcs", "hit")], F.count(F.lit(1)).alias("flows")]
    return rollups.rollup_time(flows, ["site_id", "ip"], sums, "hour").select(*HOURLY_COLUMNS)


def _arrivals(batch: DataFrame, newest: int | None, delay: str) -> DataFrame:
    """Per second of arrival, the largest time received up to its end and the oldest time that was not late in it.

    ``newest`` is the largest time of all earlier batches, in microseconds.
    Arrivals are reduced to one row per second first, so the running maximum
    goes over the seconds that the batch spans, not its flows.
    """
    seconds = batch.groupBy(bucket_start("received_at", "second").alias("__second")).agg(F.max("time").alias("__newest"))
    order = Window.orderBy("__second")
    start = F.timestamp_micros(F.lit(newest).cast("bigint"))
    so_far = F.greatest(F.max("__newest").over(order.rowsBetween(Window.unboundedPreceding, 0)), start)
    before = F.greatest(F.max("__newest").over(order.rowsBetween(Window.unboundedPreceding, -1)), start)
    return seconds.select("__second", so_far.alias("__newest"), (before - _interval(delay)).alias("__oldest"))


def drop_late(batch: DataFrame, arrivals: DataFrame) -> DataFrame:
    """The flows of a batch that were not late in the second of their arrival."""
    in_time = F.col("__oldest").isNull() | (F.col("time") >= F.col("__oldest"))
    marks = F.broadcast(arrivals.select("__second", "__oldest"))
    return batch.withColumn("__second", bucket_start("received_at", "second")).join(marks, "__second").filter(in_time).drop("__second", "__oldest")


def _delete(df: DataFrame, path: str) -> None:
    jvm = df.sparkSession.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(df.sparkSession.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def _in_batches(stream: DataFrame, checkpoint: str, advance: Callable[[DataFrame, DataFrame | None, str, int], None]) -> StreamingQuery:
    """Run ``advance(batch, open rows, path for the rows left open, batch id)`` until the input available now is done.

    Open rows of the batch before the last are of no use to a restart and are
    deleted, if this run wrote them.
    """
    written: dict[int, str] = {}

    def step(batch: DataFrame, batch_id: int) -> None:
        left = batch.sparkSession.read.parquet(f"{checkpoint}/open/{batch_id - 1}") if batch_id else None
        path = f"{checkpoint}/open/{batch_id}"
        advance(batch, left, path, batch_id)
        written[batch_id] = path
        if batch_id - 2 in written:
            _delete(batch, written.pop(batch_id - 2))

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(step).trigger(availableNow=True).start()


def _close_buckets(
    stream: DataFrame, checkpoint: str, resolution: str, delay: str, write: Callable[[DataFrame, int], None], wanted: Column | None = None
) -> StreamingQuery:
    """Hand the flows in time of each closed hour or day to ``write``, all flows of a bucket at once.

    Flows that are not ``wanted`` count for lateness only and are not kept, save the newest.
    """

    def advance(batch: DataFrame, left: DataFrame | None, path: str, batch_id: int) -> None:
        # The newest flow's own bucket is always open, so the open rows hold the largest time so far.
        newest = left.agg(_instant(F.max("time"))).first()[0] if left else None
        arrivals = _arrivals(batch, newest, delay).persist()
        latest = F.max("__newest")
        newest, closed = arrivals.agg(_instant(latest), _instant(bucket_start(latest - _interval(delay), resolution))).first()
        kept = batch if wanted is None else batch.filter(wanted | (F.col("time") == F.timestamp_micros(F.lit(newest).cast("bigint"))))
        rows = drop_late(kept, arrivals).drop("received_at")
        rows = left.unionByName(rows) if left else rows
        is_open = F.col("time") >= F.timestamp_micros(F.lit(closed).cast("bigint"))
        write(rows.filter(~is_open), batch_id)
        rows.filter(is_open).write.mode("overwrite").parquet(path)
        arrivals.unpersist()

    return _in_batches(stream, checkpoint, advance)


def _append_to(out_path: str, rollup: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """Write each batch's rows to a folder of its own, which a repeated batch replaces."""
    return lambda flows, batch_id: rollup(flows).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")


def start_hourly_rollup(stream: DataFrame, out_path: str, checkpoint: str, delay: str = DELAY) -> StreamingQuery:
    """Append each closed hour's host totals once."""
    flows = stream.select("time", "received_at", "site_id", "ip", "bsc", "bcs", "hit")
    return _close_buckets(flows, checkpoint, "hour", delay, _append_to(out_path, hourly_host_totals))


def start_app_share_rollup(stream: DataFrame, out_path: str, checkpoint: str, delay: str = DELAY) -> StreamingQuery:
    """Append once each closed hour's application sums per site and host, with their shares of the host's bytes and hits."""
    flows = stream.select("time", "received_at", "site_id", "ip", "app_id", "action_id", *rollups.COUNTERS)
    return _close_buckets(flows, checkpoint, "hour", delay, _append_to(out_path, rollups.rollup_app_share))


def start_tagged_fanout(
    stream: DataFrame, out_root: str, checkpoint: str, routes: Sequence[tuple[str, str]] = rollups.TAG_ROUTES, delay: str = DELAY
) -> StreamingQuery:
    """Write each route's closed days under ``out_root/route=<name>/day=<yyyyMMdd>``.

    Each micro-batch is written with dynamic partition overwrite keyed by its
    batch id as well, so a batch replayed after a failure replaces its own
    files instead of adding a second copy.
    """

    def write(flows: DataFrame, batch_id: int) -> None:
        (
            rollups.rollup_tagged_daily(flows, routes)
            .withColumn("day", bucket_key(F.col("time"), "day"))
            .withColumn("batch", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("route", "day", "batch")
            .parquet(out_root)
        )

    return _close_buckets(stream.drop("site_id"), checkpoint, "day", delay, write, rollups.has_route(routes))


def read_tagged(spark, out_root: str) -> DataFrame:
    """The routes' rows as one table (route, then the rollup columns)."""
    return spark.read.parquet(out_root).select(*rollups.TAGGED_COLUMNS)


def start_host_sessions(
    stream: DataFrame, out_path: str, checkpoint: str, delay: str = SESSION_DELAY, gap: str = SESSION_GAP
) -> StreamingQuery:
    """Append each host's sessions of activity once: flows of a site and host with at most ``gap`` between one and the next.

    A delayed flow goes to the session of its own time and may join two
    sessions.  A session is written once no flow within ``delay`` can reach it
    any more.  Flows are kept as they came until they are older than ``delay``
    and only then joined, so a batch joins about as many flows as it brings.
    ``bytes`` adds up flows that have both byte counts.
    """

    def advance(batch: DataFrame, left: DataFrame | None, path: str, batch_id: int) -> None:
        rows = batch.select(
            "site_id", "ip", F.col("time").alias("started"), F.col("time").alias("ended"), F.lit(1).cast("bigint").alias("flows"),
            rollups.both_bytes().alias("bytes"),
        )
        if left:
            # Sessions that the last batch closed are in its file too, which was their source.
            oldest, closed = _session_limits(left, delay, gap)
            rows = left.filter(F.col("ended") >= closed).unionByName(rows.filter(F.col("started") >= oldest))
        oldest, closed = _session_limits(rows, delay, gap)
        due = activity.merge_sessions(rows.filter(F.col("started") < oldest), gap)
        due.unionByName(rows.filter(F.col("started") >= oldest)).write.mode("overwrite").parquet(path)
        merged = batch.sparkSession.read.parquet(path)
        merged.filter(F.col("ended") < closed).write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    return _in_batches(stream, checkpoint, advance)


def _session_limits(sessions: DataFrame, delay: str, gap: str) -> tuple[Column, Column]:
    """The oldest time at which a flow still counts, and the time before which ended sessions are closed."""
    oldest = F.max("ended") - _interval(delay)
    limits = sessions.agg(_instant(oldest), _instant(oldest - _interval(gap))).first()
    return tuple(F.timestamp_micros(F.lit(v).cast("bigint")) for v in limits)
