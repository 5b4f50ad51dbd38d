"""File system calls through Hadoop's FileSystem API, so paths may be local, HDFS or cloud storage."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` that do not start with '_' or '.'; [] if absent."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    names = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and not name.startswith(("_", ".")):
            names.append(name)
    return sorted(names)


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the data files directly in ``path`` (hidden and marker files skipped)."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(
        s.getPath().getName()
        for s in fs.listStatus(p)
        if s.isFile() and not s.getPath().getName().startswith(("_", "."))
    )


def mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs_path(spark, path)
    fs.mkdirs(p)


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder; a single atomic step on HDFS and local disks."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (staging output); never call it on input paths."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def new_generation(path: str) -> str:
    """A new, unique sub-folder name of ``path`` for one write; names sort by creation time.

    The time is UTC, so names keep sorting by creation when local clocks fall back an hour.
    """
    import uuid
    from datetime import datetime, timezone

    return f"{path.rstrip('/')}/gen-{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:6]}"


def latest_generation(spark: SparkSession, path: str) -> str:
    """The newest generation folder under ``path``, or ``path`` itself when it has none."""
    gens = [d for d in list_dirs(spark, path) if d.startswith("gen-")]
    return f"{path.rstrip('/')}/{gens[-1]}" if gens else path
