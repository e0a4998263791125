"""Append-only raw logs: gzip JSON lines, one API response per line.

Each append adds a folder of its own to the log, numbered after the ones before
it, and never changes those.  So the order of all lines is known, and a log can
be read as a batch or followed as a file stream.  Text is written as UTF-8
without ASCII escaping and null fields are kept as ``null``.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _next_folder(spark: SparkSession, log_dir: str) -> str:
    """The folder of the next append.  Only one append may run at a time; of
    two at once, one fails."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{log_dir}/append-*")
    found = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path) or []
    numbers = [int(re.sub(r"\D", "", f.getPath().getName())) for f in found]
    return f"{log_dir}/append-{max(numbers, default=-1) + 1:09d}"


def append_jsonl_gz(records: DataFrame, log_dir: str) -> None:
    """Append ``records`` (one JSON object per row) to ``log_dir``."""
    (records.write.option("compression", "gzip").option("ignoreNullFields", "false")
     .json(_next_folder(records.sparkSession, log_dir)))


def read_jsonl(spark: SparkSession, log_dir: str, schema: T.StructType) -> DataFrame:
    """Read a JSON-lines log with a declared schema; bad lines fail the read."""
    return (spark.read.schema(schema).option("mode", "FAILFAST")
            .option("recursiveFileLookup", "true").json(log_dir))


def append_jsonl_gz_text(bodies: DataFrame, log_dir: str, column: str = "body") -> None:
    """Append raw JSON texts verbatim, one per line, gzip-compressed.

    Line breaks can only be whitespace between tokens in valid JSON, so they
    are replaced by spaces to keep one object per line.
    """
    one_line = F.regexp_replace(F.col(column), r"[\r\n]+", " ").alias("value")
    bodies.select(one_line).write.option("compression", "gzip").text(_next_folder(bodies.sparkSession, log_dir))


def read_raw_lines(spark: SparkSession, log_dir: str) -> DataFrame:
    """A raw JSON-lines log (gzip or plain) as one ``body`` text per line.

    Lines are kept as text, so invalid or truncated lines survive to be
    quarantined by the parsers in ``kassa.sources.logs`` instead of failing
    the read.  Gzip files are not splittable: land many files, or repartition
    after this scan.
    """
    return spark.read.option("recursiveFileLookup", "true").text(log_dir).withColumnRenamed("value", "body")


def read_log_in_order(spark: SparkSession, log_dir: str) -> DataFrame:
    """A log of bare responses as a table that knows which line came later.

    The lines hold no run or time, so ``fetched_at`` is the line's place: the
    append, the file in it, the part of the file, then a number that grows
    within the part.  The other columns of a landed log are null.  Files beside
    the appends count as older, in the order of their names.
    """
    path = F.col("_metadata.file_path")
    number = lambda pattern: F.regexp_extract(path, pattern, 1).try_cast("long")
    place = F.struct(number(r"/append-(\d+)/[^/]*$").alias("append"), number(r"/part-(\d+)[^/]*$").alias("part"),
                     path.alias("file"), F.col("_metadata.file_block_start").alias("block"),
                     F.monotonically_increasing_id().alias("line"))
    return spark.read.option("recursiveFileLookup", "true").text(log_dir).select(
        F.lit(None).cast("long").alias("run_id"), F.lit(None).cast("int").alias("page_num"),
        place.alias("fetched_at"), F.col("value").alias("body"))
