"""Session helpers: building a session and finding durable output folders."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Where a local session without a checkpoint folder remembers its private one.
PRIVATE_ROOT = "hookline.private.root"
# Whether Spark removes a query's shuffle files as soon as the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "hookline", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs rely on (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Taken from ``spark.checkpoint.dir``, else from the context's checkpoint
    folder. Only a local-mode session without either gets a private folder, one
    for the whole session, so tests and notebooks work without configuration; a
    cluster must name one. The answer is the same for every call in a session.
    """
    context = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get(PRIVATE_ROOT, None)
    current = context.getCheckpointDir()
    if not root and current:
        return current.rstrip("/")
    if not root:
        if not (context.master or "").startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder")
        root = tempfile.mkdtemp(prefix="hookline-")
        spark.conf.set(PRIVATE_ROOT, root)
    if not current:
        context.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """The path of a new, unused folder under the checkpoint root for one job's output.

    Whatever writes there creates it, so the path may lie in any store that Spark reaches.
    """
    return f"{checkpoint_root(spark)}/hookline/{name}/{uuid.uuid4().hex}"


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder once and return it as read back.

    Later steps then start from files instead of recomputing ``df``, survive lost
    executors, and can split a hot key in a join, as the files carry no partitioning.
    The shuffle files behind ``df`` go once it is written, so a job of many steps
    needs disk for one step at a time.
    """
    return _written(df, fresh_dir(df.sparkSession, name))


def _written(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    kept = spark.conf.get(SHUFFLE_CLEANUP, "false") == "false"
    if kept:
        spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if kept:
            spark.conf.set(SHUFFLE_CLEANUP, "false")
    return spark.read.schema(df.schema).parquet(path)


class Steps:
    """Written steps of one job that can go before the job ends, so that it needs less room."""

    def __init__(self) -> None:
        self._folders: list[tuple[str, str]] = []

    def staged(self, df: DataFrame, name: str) -> DataFrame:
        """Like the function of this name, for a table that ``remove`` may delete."""
        path = fresh_dir(df.sparkSession, name)
        self._folders.append((name, path))
        return _written(df, path)

    def remove(self, spark: SparkSession, *names: str) -> None:
        """Delete the steps written here under these names, or all of them. No later step may read them."""
        gone = [(name, path) for name, path in self._folders if name in names or not names]
        self._folders = [step for step in self._folders if step not in gone]
        for _, path in gone:
            target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists in whatever store its path names."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(target)
