"""Stage tables: each job's output written as Parquet and read back.

Writing a stage cuts the lineage, so a downstream job restarts from the
stage rather than recomputing the whole chain after a lost executor.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
FIRST_PARTS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
#: Parts into which ``small_parts`` deals the rows of a shuffle at least.  Up to
#: this many, Spark writes a shuffle without holding its rows in memory.
LEAST_PARTS = 200
#: Folders that ``materialize`` wrote for the innermost ``tidied`` table.
_made: ContextVar[list[str] | None] = ContextVar("made", default=None)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove each query's shuffle files once it has ended, as
    every step here is written and read back."""
    before = spark.conf.get(CLEANUP, "false")
    spark.conf.set(CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEANUP, before)


@contextmanager
def small_parts(spark: SparkSession) -> Iterator[None]:
    """Deal the rows of every shuffle into many parts, however few the session asks for.

    Spark joins small parts together again before it reads them.  So a task
    sorts a part of bounded size in memory, where a fixed few parts would grow
    with the input until they spill to disk.
    """
    before = spark.conf.get(FIRST_PARTS, None)
    asked = int(before or spark.conf.get("spark.sql.shuffle.partitions"))
    spark.conf.set(FIRST_PARTS, str(max(asked, LEAST_PARTS)))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(FIRST_PARTS)
        else:
            spark.conf.set(FIRST_PARTS, before)


def write_stage(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    with shuffles_removed(df.sparkSession):
        writer.parquet(path)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def stage(df: DataFrame, path: str, counts: dict[str, int] | None = None) -> DataFrame:
    """Write ``df`` to ``path`` and return the table read back.

    ``counts`` gets the number of rows by path, observed while they are written.
    """
    written = Observation()
    write_stage(df if counts is None else df.observe(written, F.count(F.lit(1)).alias("rows")), path)
    if counts is not None:
        counts[path] = written.get["rows"]
    return read_stage(df.sparkSession, path)


def _write_below(df: DataFrame, label: str) -> str:
    """Write ``df`` to a new folder below the shared work folder; its path."""
    from kassa.session import new_run_dir
    path = new_run_dir(df.sparkSession, label)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    made = _made.get()
    if made is not None:
        made.append(path)
    return path


def _remove(spark: SparkSession, folder: str) -> None:
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def materialize(df: DataFrame, label: str = "step") -> DataFrame:
    """Write ``df`` below the shared work folder and read it back.

    Iterative jobs call this once per round: reading back a written table
    truly forgets the plan that built it, so each round plans in constant
    time, and a lost executor costs at most one round.
    """
    return read_stage(df.sparkSession, _write_below(df, label))


class Newest:
    """A table that a loop writes anew each round, from the one before.

    That one is removed once the new one is written.
    """

    def __init__(self, label: str) -> None:
        self._label, self._path = label, None

    def write(self, df: DataFrame) -> DataFrame:
        before, self._path = self._path, _write_below(df, self._label)
        if before:
            _remove(df.sparkSession, before)
        return read_stage(df.sparkSession, self._path)


def tidied(build: Callable[[], DataFrame], label: str = "step") -> DataFrame:
    """The materialized result of ``build``, whose own materialized tables are
    removed once it is written."""
    made: list[str] = []
    outer = _made.set(made)
    try:
        df = build()
    finally:
        _made.reset(outer)
    result = materialize(df, label)
    for folder in made:
        _remove(df.sparkSession, folder)
    return result


def in_small_parts(spark: SparkSession, build: Callable[[], DataFrame], label: str) -> DataFrame:
    """The ``tidied`` result of ``build``, worked out in ``small_parts``."""
    with small_parts(spark):
        return tidied(build, label)


def _input_fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A digest of every input file's path, length and modification time.

    Spark lists the files; their content is not read.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
             .select(F.xxhash64("path", "length", "modificationTime").alias("h")))
    row = files.agg(F.count(F.lit(1)), F.bit_xor("h"), F.sum(F.shiftright("h", 20))).first()
    return "-".join(f"{(x or 0) & (2 ** 64 - 1):x}" for x in row)


def _complete_copies(spark: SparkSession, path: str) -> list[str]:
    """Folders below ``path`` whose write has finished."""
    jvm = spark.sparkContext._jvm
    pattern = jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    fs = pattern.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getParent().toString() for st in fs.globStatus(pattern) or [])


def _code_digest() -> str:
    """A digest of this package's source, so a code change never reuses a
    stage written by older code."""
    import hashlib
    import pathlib

    root = pathlib.Path(__file__).resolve().parent.parent
    h = hashlib.sha1()
    for f in sorted(root.rglob("*.py")):
        h.update(str(f.relative_to(root)).encode("utf-8"))
        h.update(f.read_bytes())
    return h.hexdigest()[:12]


def reusable_stage(spark: SparkSession, name: str, inputs: list[str], build,
                   partition_by: list[str] | None = None) -> DataFrame:
    """The stage ``name`` for these exact input files, built at most once.

    Like an asset materialization: the stage is written below the shared
    work folder under a digest of the inputs (paths, sizes, modification
    times) and of the package source; later jobs over unchanged inputs read
    the written stage instead of recomputing it.  ``build`` returns the
    stage's DataFrame.
    """
    from kassa.session import work_root

    digest = _input_fingerprint(spark, inputs)
    path = f"{work_root(spark)}/kassa-stages/{name}-{_code_digest()}-{digest}"
    # Each writer has a folder of its own and Spark marks it last, so jobs
    # never see part of a stage, also where a rename copies file by file.
    if not _complete_copies(spark, path):
        with small_parts(spark):
            write_stage(build(), f"{path}/{uuid.uuid4().hex}", partition_by)
    return read_stage(spark, _complete_copies(spark, path)[0])
