"""File utilities for any Hadoop-compatible file system (local, HDFS, S3 and so on)."""

import json
from secrets import randbelow

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from flightlake.errors import MissingSourceError


def _resolve_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``, which may be a glob pattern."""
    fs, hadoop_path = _resolve_path(spark, path)
    return bool(fs.globStatus(hadoop_path))


def require_path(spark: SparkSession, path: str) -> None:
    if not exists(spark, path):
        raise MissingSourceError(f"Nothing lies at {path}")


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_path(spark, path)
    return fs.isFile(hadoop_path)


def folder_size(spark: SparkSession, path: str) -> tuple[int, int]:
    """Return a folder's size in bytes and its file count, including subfolders."""
    fs, hadoop_path = _resolve_path(spark, path)
    summary = fs.getContentSummary(hadoop_path)
    return summary.getLength(), summary.getFileCount()


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted subfolder names of ``path``, or an empty list if it does not exist."""
    fs, hadoop_path = _resolve_path(spark, path)
    entries = fs.listStatus(hadoop_path) if fs.exists(hadoop_path) else []
    return sorted(entry.getPath().getName() for entry in entries if entry.isDirectory())


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, hadoop_path = _resolve_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def read_json(spark: SparkSession, path: str) -> dict | None:
    """Read a JSON file, returning None if it is missing or truncated by an interrupted write."""
    try:
        return json.loads(read_text(spark, path) or "null")
    except json.JSONDecodeError:
        return None
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() in (
            "ChecksumException",
            "EOFException",
        ):
            return None
        raise


def write_text(spark: SparkSession, path: str, text: str) -> None:
    fs, hadoop_path = _resolve_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def append_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer that appends ``df`` without committing stale output from earlier jobs.

    Hadoop commits every completed task under the job's attempt ID, which defaults to 0 for all
    jobs. A random ID avoids picking up task output from an earlier job that was killed.
    """
    attempt_id = 1 + randbelow(2**31 - 1)
    return df.write.mode("append").option(
        "mapreduce.job.application.attempt.id", attempt_id
    )
