"""Small files and folder listings in any file system that Spark can reach."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession


def _at(spark: SparkSession, path: str):
    """The file system of ``path`` and the path as it names it."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()), at


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the files and folders in ``folder``; none where it doesn't exist."""
    system, at = _at(spark, folder)
    return [status.getPath().getName() for status in system.listStatus(at)] if system.exists(at) else []


def is_folder(spark: SparkSession, path: str) -> bool:
    system, at = _at(spark, path)
    return system.getFileStatus(at).isDirectory()


def content(spark: SparkSession, path: str) -> tuple[int, int, int]:
    """What changes when files of a table are added or replaced: their number, their bytes and the last change of ``path``."""
    system, at = _at(spark, path)
    if not system.exists(at):
        return 0, 0, 0
    summary = system.getContentSummary(at)
    return summary.getFileCount(), summary.getLength(), system.getFileStatus(at).getModificationTime()


def read_text(spark: SparkSession, path: str) -> str:
    system, at = _at(spark, path)
    stream = system.open(at)
    try:
        return bytes(spark._jvm.org.apache.commons.io.IOUtils.toByteArray(stream)).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Put a new file in place in one step; an existing one is never changed."""
    system, at = _at(spark, path)
    if system.exists(at):
        raise FileExistsError(path)
    _, draft = _at(spark, os.path.join(os.path.dirname(path), f"_{os.path.basename(path)}.draft"))
    stream = system.create(draft, True)
    try:
        stream.write(bytearray(text.encode()))
    finally:
        stream.close()
    if not system.rename(draft, at):
        raise FileExistsError(path)
