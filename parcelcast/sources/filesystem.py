"""Existence checks and atomic renames on the cluster's file system.

Uses Hadoop's FileSystem through the session, so the same code works on a
local disk, HDFS or an object store connector.
"""

from __future__ import annotations

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    """Rename src to dst; False when dst already exists.

    The file system itself refuses an existing dst, so of two jobs that publish at
    the same time one succeeds, and src is never moved inside dst.
    """
    jvm, gateway = spark.sparkContext._jvm, spark.sparkContext._gateway
    _, s = _fs_path(spark, src)
    fs, d = _fs_path(spark, dst)
    fs.mkdirs(d.getParent())
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.makeQualified(d).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    no_overwrite = gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    try:
        files.rename(fs.makeQualified(s), fs.makeQualified(d), no_overwrite)
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() != "FileAlreadyExistsException":
            raise
        return False
    return True


def mkdirs(spark: SparkSession, path: str) -> None:
    """Create a folder (and parents) if it does not exist yet."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        fs.mkdirs(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def content_version(spark: SparkSession, path: str) -> str:
    """A text that changes when files of a table are added, removed or replaced.

    It is made from the files' names, sizes and modification times; Spark lists them
    and reads none of their content.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    row = files.select(F.xxhash64("path", "length", "modificationTime").alias("h"), "length").agg(
        F.count("*").alias("n"), F.sum("length").alias("size"), F.bit_xor("h").alias("h")).first()
    return f"{row.n}:{row.size}:{row.h}"


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    fs, p = _fs_path(spark, path)
    return [status.getPath().getName() for status in fs.listStatus(p)] if fs.exists(p) else []


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small new file; an existing one is an error."""
    fs, p = _fs_path(spark, path)
    out = fs.create(p, False)
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str:
    """The content of a small file."""
    fs, p = _fs_path(spark, path)
    source = fs.open(p)
    try:
        return bytes(source.readAllBytes()).decode()
    finally:
        source.close()
