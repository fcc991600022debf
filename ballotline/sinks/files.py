"""Folder operations through Hadoop's FileSystem API, so they work on any
shared store the cluster uses (HDFS, object stores, local disk in tests)."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is one file rather than a folder."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Move ``src`` to ``dst``; False when ``dst`` already exists."""
    fs, s = _fs_and_path(spark, src)
    _, d = _fs_and_path(spark, dst)
    parent = d.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(s, d))


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this process created in the same run."""
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def list_names(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Files in the folder and all folders in it, named from ``path`` on; none if it is absent."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    root, found, names = fs.makeQualified(p).toUri().getPath(), fs.listFiles(p, True), []
    while found.hasNext():
        names.append(found.next().getPath().toUri().getPath()[len(root):].lstrip("/"))
    return sorted(names)


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file, in place of one that is there."""
    fs, p = _fs_and_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(text.encode("utf-8"))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The text of a small file; None if it is absent."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return None
    source = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def mkdirs(spark: SparkSession, path: str) -> None:
    """Create the folder (and parents) when absent."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)
