"""Small file-system operations through Hadoop's FileSystem API.

They work on any URI scheme the cluster is configured for (``file:``, ``hdfs:``, ``s3a:``),
run on the driver and touch only metadata or tiny pointer files; data is always written
and read by Spark itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds at least one visible (non ``_``/``.``) entry."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return False
    return any(
        not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(p)
    )


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Replace a small text file: a new file is renamed over it, so that readers see the old
    text or the new one, also when the writer stops half-way."""
    fs, p = _fs_path(spark, path)
    fresh = p.suffix(f".{uuid.uuid4().hex}")
    out = fs.create(fresh, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    sc = spark.sparkContext
    rename = getattr(sc._jvm.org.apache.hadoop.fs, "Options$Rename")
    options = sc._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    context = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(fresh), fs.makeQualified(p), options)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()
    return str(data)


def _joining_fs(spark: SparkSession, path: str):
    """The file system of ``path``, for local files the one without checksum files."""
    fs, p = _fs_path(spark, path)
    return (fs.getRawFileSystem() if fs.getUri().getScheme() == "file" else fs), p


def can_join(spark: SparkSession, path: str) -> bool:
    """Whether the file system of ``path`` can join files without a task reading them."""
    fs, p = _joining_fs(spark, path)
    return bool(fs.hasPathCapability(p, "fs.capability.paths.concat"))


def join_parts(spark: SparkSession, folder: str, head: str) -> None:
    """Join the part files that this run wrote to ``folder``, in order and after the text
    ``head``, into one. Who reads the folder meanwhile may miss rows, but sees none twice."""
    fs, p = _joining_fs(spark, folder)
    jvm, with_checksums = spark.sparkContext._jvm, _fs_path(spark, folder)[0]
    at = lambda name: jvm.org.apache.hadoop.fs.Path(p, name)
    parts = sorted(
        ((s.getPath().getName(), s.getLen()) for s in fs.listStatus(p) if s.getPath().getName().startswith("part-"))
    )
    start = fs.create(at("_head"), True)
    start.write(bytearray(head.encode("utf-8")))
    start.close()
    # Joining needs a target that exists and sources that are not empty.
    fs.create(at("_joined"), True).close()
    names = ["_head", *(name for name, size in parts if size)]
    sources = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(names))
    for i, name in enumerate(names):
        sources[i] = at(name)
    fs.concat(at("_joined"), sources)
    for name in ["_head", *(name for name, _ in parts)]:
        with_checksums.delete(at(name), False)
    fs.rename(at("_joined"), at("part-00000.txt"))


_made: set[str] = set()


def made(path: str) -> str:
    """Note that this run created the folder ``path``, which allows it to delete the folder."""
    _made.add(path)
    return path


def delete_own(spark: SparkSession, path: str) -> bool:
    """Delete a folder if this run created it itself; others are left to the storage's own rules."""
    if path not in _made:
        return False
    fs, p = _fs_path(spark, path)
    _made.discard(path)
    return bool(fs.delete(p, True))
