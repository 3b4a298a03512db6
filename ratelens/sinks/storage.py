"""Small file-system operations through Hadoop's FileSystem API.

The same calls work on a local disk, HDFS or an object store, whichever scheme
a path names, so publication logic does not depend on where the output lives.
Only tiny marker files are written here; datasets are written by Spark.
"""

from __future__ import annotations

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hpath.getFileSystem(conf), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries directly under a folder (empty when it does not exist)."""
    fs, p = _fs_and_path(spark, folder)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs_and_path(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(str(line))
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, path: str, text: str) -> bool:
    """Create a small file by writing a hidden temporary and renaming it into place.

    Returns False (and leaves the file alone) when the target already exists.
    """
    fs, target = _fs_and_path(spark, path)
    if fs.exists(target):
        return False
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(
        target.getParent(), "_tmp." + target.getName() + "." + jvm.java.util.UUID.randomUUID().toString()
    )
    out = fs.create(tmp, False)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    return bool(fs.rename(tmp, target))


def file_signature(spark: SparkSession, path: str) -> list[tuple[str, int, int]]:
    """(name, size, modification time) of every data file under a path, sorted."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    found = []
    files = fs.listFiles(p, True)
    while files.hasNext():
        status = files.next()
        name = str(status.getPath().toString())
        found.append((name, int(status.getLen()), int(status.getModificationTime())))
    return sorted(found)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Total size of the files under a path (one summary call to the file system)."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return 0
    return int(fs.getContentSummary(p).getLength())
