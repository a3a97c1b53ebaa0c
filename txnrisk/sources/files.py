"""Lightweight metadata operations on any Hadoop-compatible file system."""

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from txnrisk.errors import JobError, MissingInputError

# By default, file streams ignore files a week older than the newest one, which could skip late-arriving files.
HOWEVER_OLD = {"maxFileAge": "36500d"}


def resolve_hadoop_path(
    spark: SparkSession, location: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop `FileSystem` and `Path` for a location."""
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including the file system scheme."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString().rstrip("/")


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths that match a glob pattern."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether a path exists or a glob pattern has any matches."""
    file_system, path = resolve_hadoop_path(spark, pattern)
    return bool(file_system.globStatus(path))


def is_file(spark: SparkSession, location: str) -> bool:
    """Return whether the location is a single file rather than a directory or glob pattern."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.isFile(path)


def make_folder(spark: SparkSession, location: str) -> None:
    """Create a directory if it does not exist, so that an empty table is still readable."""
    file_system, path = resolve_hadoop_path(spark, location)
    file_system.mkdirs(path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    file_system, path = resolve_hadoop_path(spark, target)
    file_system.mkdirs(path.getParent())
    if file_system.exists(path) or not file_system.rename(
        resolve_hadoop_path(spark, source)[1], path
    ):
        raise OSError(f"could not move {source} to {target}")


def glob_relative_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted glob matches under `folder` as relative paths."""
    depth = pattern.count("/") + 1
    return [
        "/".join(path.split("/")[-depth:])
        for path in matching(spark, f"{folder}/{pattern}")
    ]


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file, returning an empty string if it does not exist."""
    file_system, path = resolve_hadoop_path(spark, location)
    if not file_system.exists(path):
        return ""
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file. The write is not atomic: a concurrent reader may see an empty file."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def require_input(spark: SparkSession, location: str) -> None:
    """Raise `MissingInputError` if the input does not exist."""
    if not exists(spark, location):
        raise MissingInputError(f"input not found: {location}")


def require_no_path_overlap(spark: SparkSession, kept: str, replaced: str) -> None:
    """Raise `JobError` if overwriting `replaced` would delete `kept`, which the job still needs."""
    if f"{qualify_path(spark, kept)}/".startswith(f"{qualify_path(spark, replaced)}/"):
        raise JobError(f"replacing {replaced} would destroy {kept}")
