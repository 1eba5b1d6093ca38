"""Small file-system steps through Hadoop's FileSystem, so paths may be local, HDFS or object stores."""

from __future__ import annotations

import re
import time

from pyspark.sql import SparkSession


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def list_names(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _jvm_path(spark, folder)
    if not fs.exists(p):
        return []
    return [status.getPath().getName() for status in fs.listStatus(p)]


def rename(spark: SparkSession, src: str, dst: str) -> bool:
    fs, s = _jvm_path(spark, src)
    _, d = _jvm_path(spark, dst)
    return bool(fs.rename(s, d))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _jvm_path(spark, path)
    fs.mkdirs(p)


def date_in_order(spark: SparkSession, folder: str) -> None:
    """Give a written folder's files modification times that rise by partition and, within it, by file; the last is now."""
    fs, p = _jvm_path(spark, folder)
    found = [(re.match(r"part-(\d+)-.*?-c(\d+)", status.getPath().getName()), status.getPath()) for status in fs.listStatus(p)]
    parts = sorted(((int(m[1]), int(m[2]), path) for m, path in found if m), key=lambda x: x[:2])
    now = int(time.time() * 1000)
    for before, (_, _, path) in enumerate(reversed(parts)):
        fs.setTimes(path, now - before, -1)


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _jvm_path(spark, path)
    fs.create(p, True).close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this library created earlier in the same job (staging output)."""
    fs, p = _jvm_path(spark, path)
    fs.delete(p, True)
