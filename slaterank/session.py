"""A local Spark session configured for this library's jobs.

Clusters bring their own session; this helper is for local runs and tests.
It pins the session time zone to UTC, enables adaptive execution (runtime
coalescing, broadcast conversion and skew-join splitting) and keeps the web
UI off.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


SHUFFLE_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(
    cores: int = 8,
    shuffle_partitions: int = 8,
    checkpoint_dir: str | None = None,
    app_name: str = "slaterank",
) -> SparkSession:
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    if checkpoint_dir:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    shared_root(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder that the driver and every executor can reach.

    This is the folder named in ``spark.checkpoint.dir`` (or given to
    ``setCheckpointDir``). It is the same for every session with that setting,
    so a later session finds what an earlier one left. A local session without
    the setting gets a temporary folder; a cluster session without it is an
    error, because a machine-local folder would lose data there.
    """
    named = spark.conf.get("spark.checkpoint.dir", None)
    sc = spark.sparkContext
    if not named and sc.getCheckpointDir():
        named = sc.getCheckpointDir().rstrip("/").rpartition("/")[0]
    if not named:
        if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        named = tempfile.mkdtemp(prefix="slaterank-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(named)
    return named.rstrip("/")


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and read it back.

    Cuts the lineage so that lost executors cost one task, lets readers prune
    columns, and gives the planner the real size for its choice of join.
    """
    path = f"{shared_root(df.sparkSession)}/tables/{label}-{uuid.uuid4().hex}"
    df.write.options(**options).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give the session's setting ``name`` another value for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, before)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Tables that a job needs only for a while.

    Yields ``keep(df, label)``, which writes ``df`` to the shared folder and reads it back.
    These tables are deleted at the end of the block, so a result that outlives it must be
    ``stored`` before. In the block Spark drops a query's shuffle files when the query is
    done; no later query reads them, as each reads stored tables.
    """
    folder = f"{shared_root(spark)}/tables/scratch-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEAN_UP, "false")

    def keep(df: DataFrame, label: str) -> DataFrame:
        df.write.option("compression", "zstd").parquet(f"{folder}/{label}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{label}")

    spark.conf.set(SHUFFLE_CLEAN_UP, "true")
    try:
        yield keep
    finally:
        spark.conf.set(SHUFFLE_CLEAN_UP, before)
        path = spark._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)
