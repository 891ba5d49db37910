"""File-system metadata operations through Hadoop's ``FileSystem`` API, so the
same calls work on HDFS, object stores and local disks. Only names and
markers pass through the driver here; data is always read and written by
Spark jobs."""

from __future__ import annotations

import functools
import re

from pyspark.errors import UnsupportedOperationException
from pyspark.sql import SparkSession


def _jvm(spark: SparkSession):
    return spark.sparkContext._jvm


@functools.lru_cache(maxsize=1)
def _path_class(jvm):
    # Looking the class up takes a call for each part of its name.
    return jvm.org.apache.hadoop.fs.Path


@functools.lru_cache(maxsize=16)
def _file_system(context, root: str):
    # All paths of a store share one object, which saves two calls for each path.
    return _path_class(context._jvm)(root).getFileSystem(context._jsc.hadoopConfiguration())


def _fs_path(spark: SparkSession, path: str):
    root = re.match(r"(?:[A-Za-z][A-Za-z0-9+.-]*:(?://[^/]*)?)?", path).group()
    return _file_system(spark.sparkContext, f"{root}/"), _path_class(_jvm(spark))(path)


def _texts(spark: SparkSession, statuses) -> list[str]:
    """The paths of a listing, from a few calls for any number of files."""
    jvm = _jvm(spark)
    paths = jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
    count = len(paths)
    # The joining call takes an array of plain objects only.
    objects = spark.sparkContext._gateway.new_array(jvm.java.lang.Object, count)
    jvm.java.lang.System.arraycopy(paths, 0, objects, 0, count)
    return str(jvm.org.apache.commons.lang3.StringUtils.join(objects, "\0")).split("\0") if count else []


def file_name(path: str) -> str:
    """The last part of a path."""
    return path.rstrip("/").rpartition("/")[2]


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str, dirs: bool | None = None) -> list[str]:
    """Names of the entries directly under ``path`` (no recursion); only
    directories when ``dirs`` is True, only files when False."""
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    if dirs is None:
        return sorted(map(file_name, _texts(spark, fs.listStatus(p))))
    out = []
    for status in fs.listStatus(p):
        if dirs is None or bool(status.isDirectory()) == dirs:
            out.append(str(status.getPath().getName()))
    return sorted(out)


def list_files(spark: SparkSession, path: str) -> list[tuple[str, str, int, int]]:
    """(name, path, length, modification time in milliseconds) of the files directly under ``path``."""
    fs, p = _fs_path(spark, path)
    found = [s for s in fs.listStatus(p) if not s.isDirectory()]
    return sorted((str(s.getPath().getName()), str(s.getPath()), int(s.getLen()), int(s.getModificationTime())) for s in found)


def files_in_folders(spark: SparkSession, path: str) -> list[str]:
    """Paths of the files in the folders directly under ``path``, from a few calls for
    any number of folders."""
    fs, p = _fs_path(spark, path)
    paths_of = _jvm(spark).org.apache.hadoop.fs.FileUtil.stat2Paths
    return sorted(_texts(spark, fs.listStatus(paths_of(fs.listStatus(p)))))


def has_folders(spark: SparkSession, path: str) -> bool:
    """Whether the folder ``path`` holds other folders."""
    fs, p = _fs_path(spark, path)
    return fs.getContentSummary(p).getDirectoryCount() > 1


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create (or replace) a small marker file."""
    fs, p = _fs_path(spark, path)
    stream = fs.create(p, True)
    try:
        if text:
            stream.write(bytearray(text.encode("utf-8")))
    finally:
        stream.close()


def read_small_text(spark: SparkSession, path: str) -> str | None:
    fs, p = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        jvm = _jvm(spark)
        return str(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
    finally:
        stream.close()


def rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move ``src`` to ``dst`` (the parent of ``dst`` is created)."""
    fs, s = _fs_path(spark, src)
    _, d = _fs_path(spark, dst)
    fs.mkdirs(d.getParent())
    if not fs.rename(s, d):
        raise OSError(f"could not move {src} to {dst}")


def replace(spark: SparkSession, src: str, dst: str) -> None:
    """Move the file ``src`` to ``dst``, taking the place of an earlier file in
    one step."""
    jvm, gateway = _jvm(spark), spark.sparkContext._gateway
    _, s = _fs_path(spark, src)
    target, d = _fs_path(spark, dst)
    target.mkdirs(d.getParent())
    # A plain move will do where no earlier file stands, and on a local disk, where it
    # takes the place of one. There the call below starts several processes for every file.
    free = not target.exists(d) or (target.getUri().getScheme() == "file" and not target.isDirectory(d))
    if free and target.rename(s, d):
        return
    option = jvm.org.apache.hadoop.fs.Options.Rename
    options = gateway.new_array(option, 1)
    options[0] = option.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(target.makeQualified(s), target.makeQualified(d), options)


def append_files(spark: SparkSession, dst: str, parts: list[str]) -> None:
    """Put the bytes of ``parts`` behind those of ``dst``, in their order. Where the
    file system can join files it moves their blocks; elsewhere the bytes are
    copied as they are into a new file that takes the place of ``dst``."""
    if not parts:
        return
    jvm, gateway = _jvm(spark), spark.sparkContext._gateway
    fs, target = _fs_path(spark, dst)
    sources = gateway.new_array(jvm.org.apache.hadoop.fs.Path, len(parts))
    for i, part in enumerate(parts):
        sources[i] = _fs_path(spark, part)[1]
    try:
        fs.concat(target, sources)
        return
    except UnsupportedOperationException:
        pass
    joined = f"{dst}-joined"
    out = fs.create(_fs_path(spark, joined)[1], True)
    try:
        for part in (dst, *parts):
            source = fs.open(_fs_path(spark, part)[1])
            try:
                jvm.org.apache.hadoop.io.IOUtils.copyBytes(source, out, 1 << 20, False)
            finally:
                source.close()
    finally:
        out.close()
    replace(spark, joined, dst)


def delete_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run
    (for example a superseded round of an iterative job). Never call it on a
    path that came from an argument, a setting or the data."""
    fs, p = _fs_path(spark, path)
    fs.delete(p, True)
