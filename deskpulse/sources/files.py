"""CSV and JSON sources and sinks that keep text exactly as it is.

Multi-line, quoted and non-ASCII text must survive a write and a read: the
CSV writer here does not trim, quotes with ``"`` and escapes quotes by
doubling them, and the reader parses multi-line records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
# A null is an empty field and an empty text is "".  The parser hands over the
# null mark for an empty field, so it must be a string that no text equals.
CSV_READ_OPTIONS = {
    "nullValue": "\x00no value\x00",
    "emptyValue": "",
    "header": "true",
    "multiLine": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST",
}


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", compression: str = "none") -> str:
    """Write CSV parts with a header to a folder; ``gzip`` suits whole tables, and every reader here takes it."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).csv(path, compression=compression)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read CSV written by ``write_csv`` (or delivered in the same dialect)."""
    return spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)


def write_json(df: DataFrame, path: str, mode: str = "overwrite") -> str:
    """Write one JSON object per record (JSON Lines parts) to a folder."""
    df.write.mode(mode).option("ignoreNullFields", "false").json(path)
    return path


def read_json(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> str:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def scan_csv_in_file_order(spark: SparkSession, path: str, schema: T.StructType,
                           order_col: str = "seq") -> DataFrame:
    """Read delivered CSV files and number rows in delivery order.

    Delivery order is file name order, then row order in the file; numbers
    start at 0.  A multi-line CSV file is read by a single task, so row
    positions inside a file are contiguous ids, and a file's rows are shifted
    by the rows of all files before it (one row per file, summed in Spark).
    """
    raw = (spark.read.schema(schema).options(**CSV_READ_OPTIONS).csv(path)
           .withColumn("_file", F.col("_metadata.file_path"))
           .withColumn("_rid", F.monotonically_increasing_id()))
    files = raw.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    before = Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.select("_file", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (raw.join(offsets, "_file")
            .withColumn(order_col, F.col("_offset") + F.col("_rid") - F.col("_first"))
            .drop("_file", "_rid", "_offset", "_first"))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` on any Hadoop file system; [] if absent."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p)]


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a folder, on any Hadoop file system; the target must not exist."""
    old, fs = _fs_path(spark, source)
    new, _ = _fs_path(spark, target)
    fs.mkdirs(new.getParent())
    if fs.exists(new) or not fs.rename(old, new):
        raise OSError(f"cannot move {source} to {target}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file (a progress marker) on any Hadoop file system."""
    p, fs = _fs_path(spark, path)
    out = fs.create(p, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def read_text(spark: SparkSession, path: str) -> str | None:
    """The content of a small text file, or None when it does not exist."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return None
    jvm = spark.sparkContext._jvm
    stream = fs.open(p)
    try:
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def file_listing(spark: SparkSession, path: str, suffix: str = ".parquet") -> list[tuple[str, int, int]]:
    """(name, length, modification time) of the files directly under ``path``."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted((s.getPath().getName(), int(s.getLen()), int(s.getModificationTime()))
                  for s in fs.listStatus(p) if s.isFile() and s.getPath().getName().endswith(suffix))
