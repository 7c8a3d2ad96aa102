"""Session-level settings: where jobs put the tables and checkpoints they write."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must name storage every executor can reach. Only a
    local-mode session without the setting gets a fresh temporary folder.
    """
    root = spark.conf.get(CHECKPOINT_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                f"{CHECKPOINT_KEY} is not set; jobs on a cluster need a shared folder"
            )
        root = tempfile.mkdtemp(prefix="tidecast-")
        spark.conf.set(CHECKPOINT_KEY, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/tidecast/{job}/{uuid.uuid4().hex}"


def _hadoop_path(spark: SparkSession, path: str):
    """The file system that Spark itself uses for ``path``, and the path in its terms."""
    sc = spark.sparkContext
    hpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(sc._jsc.hadoopConfiguration()), hpath


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, hpath = _hadoop_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


def write_file(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small new file; it appears under its name only when it is complete."""
    fs, hpath = _hadoop_path(spark, path)
    part = hpath.suffix(".part")
    out = fs.create(part, True)
    out.write(bytearray(content))
    out.close()
    if not fs.rename(part, hpath):
        raise OSError(f"could not write {path}")


def read_file(spark: SparkSession, path: str) -> str:
    """Text of a small file."""
    fs, hpath = _hadoop_path(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def keep_table(df, job: str, name: str):
    """Write ``df`` as Parquet under a new run folder and return it read back.

    Used for tables a job must keep (such as every candidate's score); reading
    the written copy also cuts the lineage of what follows.
    """
    spark = df.sparkSession
    path = f"{run_dir(spark, job)}/{name}"
    df.write.parquet(path)
    return spark.read.parquet(path)


_SHIPPED_KEY = "spark.tidecast.shippedTo"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per Spark application).

    Operators that run Python inside tasks call this first. The package is
    zipped into the shared run folder and added with ``addPyFile``, so executors
    on any host fetch it from there.
    """
    import io
    import zipfile
    from pathlib import Path

    sc = spark.sparkContext
    app = sc.applicationId
    if spark.conf.get(_SHIPPED_KEY, "") == app:
        return
    pkg = Path(__file__).resolve().parent
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for f in sorted(pkg.rglob("*")):
            if f.is_file() and "__pycache__" not in f.parts:
                zf.write(f, f.relative_to(pkg.parent).as_posix())
    target = f"{run_dir(spark, 'pyfiles')}/{pkg.name}.zip"
    write_file(spark, target, buf.getvalue())
    sc.addPyFile(target)
    spark.conf.set(_SHIPPED_KEY, app)


def fit_partitions(spark: SparkSession) -> int:
    """Partition count for model-fitting stages.

    Fitting rows are few but each group is costly, so size-based coalescing
    would pack all fits into one task. An explicit count is kept as is.
    """
    shuffle = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return max(shuffle, 4 * spark.sparkContext.defaultParallelism)


def run_together(spark: SparkSession, jobs: Sequence[Callable[[], Any]]) -> list:
    """Results of a few functions that each run many short Spark jobs, started at the same time.

    One model fit after the other would leave most of a cluster idle between its jobs.
    """
    ship_package(spark)  # once, before the threads would all do it
    with ThreadPoolExecutor(len(jobs)) as pool:
        return [done.result() for done in [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]]
