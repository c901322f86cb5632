"""File and directory helpers for any Hadoop-compatible file system. None of them delete data."""

from __future__ import annotations

from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return a directory's sorted entry names, or an empty list if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(entry.getPath().getName() for entry in fs.listStatus(hadoop_path))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme, as it appears in Spark's file listings."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file and any missing parent directories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def usage(spark: SparkSession, folder: str) -> dict[str, int]:
    """Return a directory's recursive file count and total size in bytes."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    summary = fs.getContentSummary(hadoop_path)
    return {"files": summary.getFileCount(), "bytes": summary.getLength()}


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file on the driver."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file to a temporary path and rename it, so readers never see a partial write."""
    fs, temp_path = _get_fs_and_path(spark, f"{path}.draft")
    with closing(fs.create(temp_path, False)) as stream:
        stream.write(text.encode())
    rename(spark, f"{path}.draft", path)


def rename(spark: SparkSession, path: str, new_path: str) -> None:
    """Rename a newly written file or directory to its final path, which must not already exist."""
    (fs, source_path), (_, target_path) = _get_fs_and_path(
        spark, path
    ), _get_fs_and_path(spark, new_path)
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"cannot rename {path} to {new_path}")


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
