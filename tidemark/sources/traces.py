"""Read a folder of raw trace files into the line table the ingest consumes.

``read_trace_lines`` returns one row per physical line, (line_id, file_path,
line_no, line), with ``file_path`` relative to the root, exactly the shape
of a stored line table. Large files are read in ranges by several tasks. A range
doesn't know how many lines stand before it, so the lines are stored once with their
range, counted, and numbered from the counts of the ranges before.
``list_trace_files`` returns the listing (file_path, size_bytes,
modified_at) from file metadata only, without reading contents.

Spark's file sources skip names starting with '_' or '.', so such files
are not read; an empty file yields no lines, and its listing row comes from
the metadata listing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.sources.tables import cut_lineage


def relative_path(spark: SparkSession, root: str, path_col: F.Column) -> F.Column:
    """Path of a file relative to ``root``, from the source's URI column."""
    base = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    qualified = str(fs.makeQualified(base).toUri().getPath()).rstrip("/") + "/"
    decoded = F.url_decode(F.regexp_replace(path_col, r"\+", "%2B"))
    plain = F.regexp_replace(decoded, r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "")
    return F.when(plain.startswith(qualified), plain.substr(len(qualified) + 1, 1 << 30)).otherwise(plain)


def read_trace_lines(spark: SparkSession, root: str, pattern: str = "*.csv") -> DataFrame:
    """Every line of every matching file below ``root``, with exact line numbers.

    Only a newline ends a line; carriage returns stay. A trailing newline does not
    make an extra empty line; other empty lines are kept. ``line_id`` is a 64-bit
    hash of (file_path, line_no), stable across reruns and however files are split.
    """
    text = spark.read.text(root, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern)
    lines = cut_lineage(
        text.select(
            relative_path(spark, root, F.col("_metadata.file_path")).alias("file_path"),
            F.col("_metadata.file_block_start").alias("start"),
            F.monotonically_increasing_id().alias("place"),
            F.col("value").alias("line"),
        )
    )
    before = Window.partitionBy("file_path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    ranges = lines.groupBy("file_path", "start").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("n"))
    # Stored, so that Spark knows its size (one row a range) when it plans the join.
    offsets = cut_lineage(ranges.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).drop("n"))
    numbered = lines.join(offsets, ["file_path", "start"])
    line_no = (F.col("place") - F.col("first") + F.col("before") + 1).cast("long")
    return numbered.withColumn("line_no", line_no).select(
        F.xxhash64("file_path", "line_no").alias("line_id"), "file_path", "line_no", "line"
    )


def list_trace_files(spark: SparkSession, root: str) -> DataFrame:
    """Listing of every file below ``root``: relative path, size and modification time."""
    listing = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root)
        .select("path", "length", "modificationTime")
    )
    return listing.select(
        relative_path(spark, root, F.col("path")).alias("file_path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
