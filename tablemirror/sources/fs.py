"""Small file-system helpers over Hadoop's FileSystem, so paths work on any cluster store."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath))


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())


def size_bytes(spark: SparkSession, path: str) -> int:
    """Bytes stored under ``path`` (a file or a folder, recursively), in one call."""
    fs, hpath = _fs(spark, path)
    return int(fs.getContentSummary(hpath).getLength())


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path``, sorted; empty when ``path`` does not exist."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath) if st.isFile())


def file_stamps(spark: SparkSession, path: str) -> dict[str, str]:
    """Name -> size and modification time of every file in a folder, in one listing."""
    fs, hpath = _fs(spark, path)
    if not fs.exists(hpath):
        return {}
    return {st.getPath().getName(): f"{st.getLen()}@{st.getModificationTime()}" for st in fs.listStatus(hpath) if st.isFile()}


def glob_escape(path: str) -> str:
    """``path`` with Hadoop glob characters escaped, for use as the fixed part of a pattern."""
    return "".join("\\" + ch if ch in "\\{}[]*?" else ch for ch in path)


def glob_parents(spark: SparkSession, pattern: str, levels: int = 1) -> list[str]:
    """Names of the folders ``levels`` above the files that match ``pattern``, distinct and
    sorted (one listing call)."""
    fs, hpath = _fs(spark, pattern)
    found = fs.globStatus(hpath)
    if found is None:
        return []
    names = set()
    for st in found:
        p = st.getPath()
        for _ in range(levels):
            p = p.getParent()
        names.add(p.getName())
    return sorted(names)


def glob_times(spark: SparkSession, pattern: str) -> list[float]:
    """Modification times, in seconds since 1970, of the files that match ``pattern``."""
    fs, hpath = _fs(spark, pattern)
    return [st.getModificationTime() / 1000 for st in fs.globStatus(hpath) or []]


def read_text(spark: SparkSession, path: str) -> str:
    """A small UTF-8 text file."""
    fs, hpath = _fs(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: write a hidden file beside it, then rename."""
    fs, hpath = _fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(hpath.getParent(), "." + hpath.getName() + ".tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, hpath):
        raise OSError(f"could not publish {path}")
