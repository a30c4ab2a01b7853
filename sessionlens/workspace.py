"""Where jobs keep their own files, and small file-system steps done through Hadoop.

Jobs write intermediate and output data below the shared folder the
cluster names in ``spark.checkpoint.dir``. Only when that setting is
missing and Spark runs in local mode (tests, a laptop) is a private folder
created and registered as the checkpoint folder. File-system calls go
through Hadoop's ``FileSystem`` so the same code works on local disks,
HDFS and object stores.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_CONF_KEY = "spark.checkpoint.dir"


def work_root(spark: SparkSession) -> str:
    """The shared folder for this application's files (``spark.checkpoint.dir``)."""
    root = spark.conf.get(_CONF_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_CONF_KEY} to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="sessionlens-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set(_CONF_KEY, root)
    return root


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder path below :func:`work_root`."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to a fresh folder and read it back.

    Later steps start from the files: work isn't repeated, also if an executor is
    lost, and Spark knows the table's size when it plans joins.
    """
    path = fresh_dir(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst`` (atomic on HDFS and local disks)."""
    fs, s = _fs(spark, src)
    _, d = _fs(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly inside ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(st.getPath().getName()) for st in fs.listStatus(p))


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create a small file holding ``text`` in one step (fails if it exists).

    The text is written beside the marker's folder first and then renamed, so a
    stop at any time leaves either the whole marker or none.
    """
    folder, name = path.rsplit("/", 1)
    pending = f"{folder}-pending/{name}-{uuid.uuid4().hex}"
    fs, p = _fs(spark, pending)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    publish(spark, pending, path)


def publish(spark: SparkSession, src: str, dst: str) -> None:
    """Rename the file ``src`` to ``dst``; fails if ``dst`` exists."""
    jvm = spark.sparkContext._jvm
    fs, target = _fs(spark, dst)
    fs.mkdirs(target.getParent())
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_options = spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
    context.rename(jvm.org.apache.hadoop.fs.Path(src), target, no_options)


def read_marker(spark: SparkSession, path: str) -> str:
    """Text of a small file written by :func:`write_marker`."""
    fs, p = _fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()
