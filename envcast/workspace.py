"""Where jobs put intermediate and published files.

Jobs write under the shared folder that the cluster names in
``spark.checkpoint.dir``; that setting is read from the session.  Only a
local-mode session without the setting (tests, a laptop) gets a fresh
temporary folder of its own.
"""

from __future__ import annotations

import hashlib
import tempfile

from pyspark.sql import SparkSession

_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up for ``DataFrame.checkpoint``."""
    root = spark.conf.get(_CONF, None)
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"{_CONF} must name a shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="envcast-")
        spark.conf.set(_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def job_dir(spark: SparkSession, *parts: str) -> str:
    """A folder for one job's outputs below the shared checkpoint folder."""
    return "/".join([checkpoint_root(spark), "envcast", *parts])


def source_name(base_dir: str) -> str:
    """A folder name for what a job keeps about one source, so that sources never mix."""
    return hashlib.sha256(base_dir.rstrip("/").encode()).hexdigest()[:16]


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, so an earlier run's results stay readable."""
    return job_dir(spark, name, fresh_name())


def fresh_name() -> str:
    """A new folder name for one run; writes below it never replace anything."""
    import uuid

    return f"run-{uuid.uuid4().hex}"


def written_files(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match ``pattern`` in any file system that Spark reaches; none if the folder is missing.

    A finished write leaves ``_SUCCESS`` in its folder, which tells it from one that was stopped.
    """
    context = spark.sparkContext
    path = context._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(path)
    return [status.getPath().toString() for status in found or []]


WORK_SCHEMA = "envcast_work"


def land_bucketed(df, keys: list[str], name: str):
    """Write ``df`` once as a table bucketed by ``keys`` in a fresh folder.

    Returns the table as a DataFrame and its name.  The table is external:
    dropping it when the run is done removes only its catalog entry.

    Reading a bucketed table keeps its hash partitioning by ``keys``, so a
    later window or aggregate on those keys runs without a shuffle.  The
    table lives in a work schema whose files sit under the shared checkpoint
    folder; the bucket count is the session's shuffle partition count.
    """
    spark = df.sparkSession
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {WORK_SCHEMA} LOCATION '{job_dir(spark, 'catalog', WORK_SCHEMA)}'")
    run = fresh_name()
    table = f"{WORK_SCHEMA}.{name}_{run.replace('-', '_')}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.bucketBy(buckets, *keys).format("parquet").option("path", job_dir(spark, "tables", name, run)).saveAsTable(table)
    return spark.table(table), table
