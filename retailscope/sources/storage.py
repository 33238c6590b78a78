"""Shared storage for intermediate results: checkpoints, stage outputs, markers.

Intermediate data goes under the folder the cluster names in
``spark.checkpoint.dir`` (a shared file system on a cluster). Only a local
session without that setting gets a fresh private folder, as tests do.
File-system calls go through Hadoop's FileSystem API so that the same code
works on HDFS, object stores and local disks.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set only when unset and the master is local."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        configured = tempfile.mkdtemp(prefix="retailscope-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job's outputs."""
    return join(checkpoint_root(spark), f"{name}-{uuid.uuid4().hex[:12]}")


def join(*parts: str) -> str:
    head, *rest = parts
    return "/".join([head.rstrip("/")] + [p.strip("/") for p in rest])


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage.

    A lost executor then re-reads the checkpoint files instead of
    recomputing the whole upstream plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stage_table(df: DataFrame, name: str, created: list[str] | None = None) -> DataFrame:
    """Write ``df`` as parquet into a fresh folder under the checkpoint root and read it back.

    Used for intermediate tables that several branches of a job read: the
    table is computed once, later scans get column pruning and filter
    pushdown, and a lost executor re-reads files instead of recomputing the
    upstream plan. The folder is appended to ``created`` so that its owner
    can remove it once the job's results are written.
    """
    spark = df.sparkSession
    path = work_dir(spark, name)
    df.write.mode("overwrite").parquet(path)
    if created is not None:
        created.append(path)
    return spark.read.parquet(path)


def remove_created(spark: SparkSession, created: list[str]) -> None:
    """Delete folders this process staged itself (listed in ``created``), then forget them."""
    for path in created:
        fs, p = _fs(spark, path)
        if fs.exists(p):
            fs.delete(p, True)
    created.clear()


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def file_identity(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """Path, size and modification time of a file, or of all files under a folder."""
    fs, p = _fs(spark, path)
    found, files = [], fs.listFiles(p, True)
    while files.hasNext():
        f = files.next()
        found.append((str(f.getPath()), int(f.getLen()), int(f.getModificationTime())))
    return sorted(found)


def read_text(spark: SparkSession, path: str) -> str | None:
    """Content of a small marker file, or None when it does not exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        reader = spark.sparkContext._jvm.java.io.BufferedReader(
            spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8")
        )
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def publish_marker(spark: SparkSession, path: str, text: str) -> None:
    """Publish a small marker file once: write a unique temporary file, then rename it.

    Markers are never replaced; a new state gets a new marker name, so
    readers see a complete file or none. Publishing an existing marker fails.
    """
    fs, p = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if fs.exists(p) or not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise RuntimeError(f"marker {path} already exists")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly under ``path`` (sorted)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        str(s.getPath().getName()) for s in fs.listStatus(p) if s.isDirectory()
    )


__all__ = [
    "checkpoint_root",
    "exists",
    "file_identity",
    "join",
    "list_dirs",
    "read_text",
    "reliable_checkpoint",
    "remove_created",
    "stage_table",
    "work_dir",
    "list_names",
    "publish_marker",
]
