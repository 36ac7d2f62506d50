"""Session helpers.

Jobs never assume the session was built here: every expression in the library is written to be
independent of ANSI mode and of the session time zone. ``local_session`` exists for the command
line, tests and local timing runs.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def local_session(app: str = "tidemark", cores: str = "*", shuffle_partitions: int = 8,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """A local session with adaptive execution on and the UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    Read from the running session (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting). Jobs that need durable intermediate state write under it,
    so they survive the loss of an executor and never depend on a machine-local folder.
    """
    directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        directory = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
            "spark.checkpoint.dir", None)
        if directory:
            spark.sparkContext.setCheckpointDir(directory)
            directory = spark.sparkContext.getCheckpointDir()
    if not directory and spark.sparkContext.master.startswith("local"):
        # A single-machine session has no shared storage to name; give it a private folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tidemark-checkpoints-"))
        directory = spark.sparkContext.getCheckpointDir()
    if not directory:
        raise RuntimeError(
            "No checkpoint folder is configured: set spark.checkpoint.dir to a shared folder")
    return directory.rstrip("/")


def at_once(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions side by side and return their results in order.

    Small writes leave most of a cluster idle when they run one after the other. All actions end
    before the first error, if any, is raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(action)) for action in actions]
    return [action.result() for action in running]


def materialize(df):
    """Write ``df`` once as Parquet under the shared checkpoint folder and return a reader of it.

    Used where one expensive derivation (such as parsing JSON) feeds several branches of a
    plan: the branches read the stored rows instead of recomputing them. The write is a single
    job, and with the lineage cut a lost executor re-reads stored rows rather than redoing the
    work. Each call writes a new folder, so readers of earlier results are never disturbed.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/tables/{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
