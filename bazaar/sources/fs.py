"""Filesystem operations on table folders through Hadoop's FileSystem API.

Paths may be local, HDFS or object-store URIs; the same calls work for all
of them.  The library removes only folders that it created in the same run
(data of a write that failed, was rejected or is no longer kept).
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(sc._jsc.hadoopConfiguration()), jpath


def _path(spark: SparkSession, path: str):
    return spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return bool(fs.exists(jpath))


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, jpath = _fs(spark, path)
    fs.mkdirs(jpath)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or folder; the target's parent folder is created first."""
    fs, src = _fs(spark, source)
    dst = _path(spark, target)
    fs.mkdirs(dst.getParent())
    if not fs.rename(src, dst):
        raise OSError(f"could not rename {source} to {target}")


_own: set[str] = set()


def note_own(spark: SparkSession, path: str) -> None:
    """Remember that this run is about to create the folder ``path``; it must not exist yet."""
    if exists(spark, path):
        raise FileExistsError(path)
    _own.add(path)


def remove_own(spark: SparkSession, path: str) -> bool:
    """Remove a folder that this run created (see ``note_own``); others stay.  Says whether it was removed."""
    if path not in _own:
        return False
    fs, jpath = _fs(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)
    _own.discard(path)
    return True


def list_entries(spark: SparkSession, folder: str) -> list[tuple[str, bool, int]]:
    """(name, is_folder, size) of each entry directly in ``folder``, sorted by name."""
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    entries = [(s.getPath().getName(), bool(s.isDirectory()), int(s.getLen())) for s in fs.listStatus(jpath)]
    return sorted(entries)


def size(spark: SparkSession, path: str) -> int:
    """Bytes of the files that ``path`` names, which may be a file, a folder or a pattern."""
    fs, jpath = _fs(spark, path)
    return sum(int(fs.getContentSummary(s.getPath()).getLength()) for s in fs.globStatus(jpath) or [])


def state(spark: SparkSession, path: str) -> int:
    """A number that changes when the file, or a file directly in the folder, is replaced, added or removed."""
    fs, jpath = _fs(spark, path)
    return hash(tuple((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in fs.listStatus(jpath)))


def data_files(spark: SparkSession, folder: str) -> list[str]:
    """Names of the data files of a table folder (hidden and marker files left out), sorted."""
    return [n for n, is_dir, _ in list_entries(spark, folder) if not is_dir and not n.startswith(("_", "."))]


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small UTF-8 text file, replacing it."""
    fs, jpath = _fs(spark, path)
    stream = fs.create(jpath, True)
    try:
        stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """Contents of a small UTF-8 text file, or None when it does not exist."""
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
