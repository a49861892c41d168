"""The current version of a table, named in numbered pointer files.

A writer first writes a complete version and then a pointer file with the next number.
Readers follow the highest one.  No pointer is ever removed, so they see a whole
version whenever a writer stops.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

_POINTER = "_CURRENT"


def file_system(spark: SparkSession, path: str):
    hpath = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark._jsc.hadoopConfiguration()), hpath


def _pointers(spark: SparkSession, path: str) -> list:
    """Paths of the pointer files, oldest first."""
    fs, pattern = file_system(spark, f"{path}/{_POINTER}-*")
    return sorted((s.getPath() for s in fs.globStatus(pattern) or []), key=lambda p: p.getName())


def read_pointer(spark: SparkSession, path: str) -> str | None:
    """The line of text in the newest pointer, if there is one."""
    pointers = _pointers(spark, path)
    if not pointers:
        return None
    stream = file_system(spark, path)[0].open(pointers[-1])
    try:
        reader = spark._jvm.java.io.BufferedReader(spark._jvm.java.io.InputStreamReader(stream))
        return reader.readLine().strip()
    finally:
        stream.close()


def write_pointer(spark: SparkSession, path: str, version: str) -> None:
    """Make ``version``, one line of text, current; fails if another writer was faster."""
    pointers = _pointers(spark, path)
    number = int(pointers[-1].getName().rsplit("-", 1)[1]) + 1 if pointers else 0
    fs, target = file_system(spark, f"{path}/{_POINTER}-{number:012d}")
    tmp = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_new-{uuid.uuid4().hex}")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(version.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, target):
        raise RuntimeError(f"another writer has just updated the table at {path}")
