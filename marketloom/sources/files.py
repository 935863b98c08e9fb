"""File utilities built on the Hadoop FileSystem API to support any URI that Spark can read."""

import re
from collections.abc import Callable

from pyspark.sql import SparkSession


def join(directory: str, *parts: str) -> str:
    """Join path components onto ``directory``."""
    return "/".join([str(directory).rstrip("/"), *parts])


def absolute_path(spark: SparkSession, path: str) -> str:
    """Resolve ``path`` to an absolute path."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return (
        str(path)
        if hadoop_path.isAbsolute()
        else fs.makeQualified(hadoop_path).toString()
    )


def qualified_path(spark: SparkSession, path: str) -> str:
    """Return a fully qualified URI, for readers unaware of Spark's default file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Check whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_child_names(
    spark: SparkSession, directory: str, prefix: str = ""
) -> list[str]:
    """Return the sorted names of any direct children of ``directory`` starting with ``prefix``."""
    escaped_prefix = re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", join(directory, prefix))
    fs, pattern = _get_fs_and_path(spark, f"{escaped_prefix}*")
    return sorted(status.getPath().getName() for status in fs.globStatus(pattern) or ())


def max_numeric_suffix(spark: SparkSession, directory: str, prefix: str = "") -> int:
    """Return the highest ``n`` among ``<prefix><n>`` entries in ``directory``, or 0 if none."""
    suffixes = (
        name.removeprefix(prefix) for name in list_child_names(spark, directory, prefix)
    )
    return max((int(suffix) for suffix in suffixes if suffix.isdigit()), default=0)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or directory to ``target``, which must not already exist."""
    fs, target_path = _get_fs_and_path(spark, target)
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(
        _get_fs_and_path(spark, source)[1], target_path
    ):
        raise OSError(f"could not rename {source} to {target}")


def remove(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory if it exists. Use only on directories the caller created."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.delete(hadoop_path, True)


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty marker file and any missing parent directories."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.createNewFile(hadoop_path)


def make_temporary_folder(spark: SparkSession, path: str) -> Callable[[], object]:
    """Create a new directory that is deleted on exit, and return a callback to delete it sooner."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    if fs.exists(hadoop_path):
        raise FileExistsError(path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return lambda: fs.delete(hadoop_path, True)


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
