"""Session helpers: a tuned local session and the shared scratch folder."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_SCRATCH: dict[int, str] = {}


def build_session(
    master: str = "local[*]", shuffle_partitions: int = 8, app: str = "netlens", driver_memory: str = "8g"
) -> SparkSession:
    """A session with UTC time, adaptive execution and no web UI.

    Constraint propagation is off: the address expressions are large, and
    inferring NOT NULL constraints for every join key copies them into
    filters, which made planning the prefix joins ten times slower.

    ``driver_memory`` only takes effect when this call starts the JVM (local
    mode); on a cluster it comes from the submit configuration.
    """
    spark = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", driver_memory)
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.constraintPropagation.enabled", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh folder is created and
    registered so that ``checkpoint()`` works; on a cluster the setting is
    required, since a machine-local folder would not survive executor loss.
    """
    conf = spark.conf.get("spark.checkpoint.dir", None)
    if conf:
        return conf.rstrip("/")
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = id(sc)
    if key not in _LOCAL_SCRATCH:
        _LOCAL_SCRATCH[key] = tempfile.mkdtemp(prefix="netlens-")
    spark.conf.set("spark.checkpoint.dir", _LOCAL_SCRATCH[key])
    sc.setCheckpointDir(_LOCAL_SCRATCH[key])
    return _LOCAL_SCRATCH[key]


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``checkpoint()`` has a directory; returns the root folder."""
    root = checkpoint_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique path under the shared root for one run of a job; Spark makes the folder when it writes there."""
    return f"{checkpoint_root(spark)}/netlens-runs/{job}/{uuid.uuid4().hex}"
