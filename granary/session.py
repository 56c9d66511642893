"""Session helpers: shared work folders and Hadoop file-system access.

Jobs that write intermediate tables, models or outputs put them under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only a local
session without that setting gets a fresh temporary folder, so tests and
laptops work without configuration; a cluster session without it is refused
rather than silently writing to one machine's disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_RUN_TOKEN = uuid.uuid4().hex[:12]


def shared_root(spark: SparkSession) -> str:
    """Return the shared folder for this session's work files."""
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        current = sc.getCheckpointDir()
        if current:
            return current.rstrip("/")
    if not root:
        if not sc.master.startswith("local"):
            raise ValueError(
                "spark.checkpoint.dir must name a shared folder on a cluster"
            )
        root = tempfile.mkdtemp(prefix="granary-")
        sc.setCheckpointDir(root)
        current = sc.getCheckpointDir()
        return (current or root).rstrip("/")
    return root.rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under this process's own run folder of the shared root."""
    return "/".join([shared_root(spark), "granary", _RUN_TOKEN, *parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, never used path under the run folder (one per call)."""
    return work_path(spark, *parts, uuid.uuid4().hex[:8])


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system."""
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def list_dir(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when absent)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))


def write_text_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small marker or pointer file through the Hadoop file system."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.create(hpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text_file(spark: SparkSession, path: str) -> str:
    """The text of a small file written by :func:`write_text_file`."""
    fs, hpath = _fs_and_path(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def modified_at(spark: SparkSession, path: str) -> int:
    """Modification time of ``path`` in milliseconds (0 when absent)."""
    fs, hpath = _fs_and_path(spark, path)
    if not fs.exists(hpath):
        return 0
    return int(fs.getFileStatus(hpath).getModificationTime())
