"""Reading stored tables, as a batch or as a stream.

Tables are addressed by path and format.  The default format is Parquet; Delta and
other formats are passed through to Spark and need their connector on the classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return f"{root.rstrip('/')}/{name}.parquet"


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file (not a folder)."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything exists at ``path``."""
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None if there is none."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    stream = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small text file; False if it already exists (the create does not overwrite)."""
    p, fs = _fs_path(spark, path)
    try:
        out = fs.create(p, False)
    except Exception:
        if fs.exists(p):
            return False
        raise
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return True


def child_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (one listing call, no recursion)."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory())


def file_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files directly under ``path``; none if it does not exist."""
    p, fs = _fs_path(spark, path)
    return sorted(s.getPath().getName() for s in fs.listStatus(p) if s.isFile()) if fs.exists(p) else []


def data_files(spark: SparkSession, path: str) -> dict[str, list[int]]:
    """Sizes of the data files below ``path``, by the folder (relative to it) that they lie in."""
    p, fs = _fs_path(spark, path)
    found: dict[str, list[int]] = {}
    if fs.exists(p):
        root, files = fs.getFileStatus(p).getPath().toString().rstrip("/"), fs.listFiles(p, True)
        while files.hasNext():
            file = files.next()
            if not file.getPath().getName().startswith(("_", ".")):
                folder = file.getPath().getParent().toString()[len(root) :].strip("/")
                found.setdefault(folder, []).append(file.getLen())
    return found


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has written itself."""
    p, fs = _fs_path(spark, path)
    fs.delete(p, True)


def is_day_partitioned(spark: SparkSession, path: str, first: str = "fs_year") -> bool:
    """Whether the table at ``path`` is laid out in ``first=...`` partition folders."""
    return any(d.startswith(f"{first}=") for d in child_dirs(spark, path))


def read_table(
    spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None
) -> DataFrame:
    """The current contents of a stored table."""
    return spark.read.format(fmt).options(**(options or {})).load(path)


def read_table_stream(
    spark: SparkSession,
    path: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
    options: dict | None = None,
) -> DataFrame:
    """A table as a stream: the rows already there first, then appended ones.

    Upstream deletes do not stop the stream: Delta is read with ``ignoreDeletes`` and
    file tables skip files that vanished between listing and reading.  Appended files
    are delivered however old their dates are (Spark would skip those a week older than
    the newest); so the stream's log remembers the name of every file.  A file table
    that is a single file is streamed from its folder with a file-name filter.
    """
    opts = dict(options or {})
    reader = spark.readStream.format(fmt)
    if fmt == "delta":
        opts.setdefault("ignoreDeletes", "true")
        if max_files_per_trigger:
            opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
        return reader.options(**opts).load(path)
    if schema is None:
        schema = spark.read.format(fmt).load(path).schema
    opts.setdefault("ignoreMissingFiles", "true")
    opts.setdefault("maxFileAge", "36500d")
    if max_files_per_trigger:
        opts["maxFilesPerTrigger"] = str(max_files_per_trigger)
    if is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        opts["pathGlobFilter"] = name
        path = folder
    return reader.schema(schema).options(**opts).load(path)
