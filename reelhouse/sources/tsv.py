"""Tab-separated text sources and sinks: document libraries and account files.

Libraries are written one headered file per owner, in a folder per owner
(``owner_id=<id>``), so the owner is recovered from the file's location and a
whole library folder reads back in one pass. Text survives exactly: every
value is quoted (quotes doubled inside), so tabs, newlines and outer spaces
are kept; an empty value is written as ``""`` and a NULL as the single
character ``␀`` (SYMBOL FOR NULL), so the two stay apart on the way back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType
from pyspark.errors import AnalysisException

NULL_MARK = "␀"

_LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Spark groups files as if each held 4 MB more than it does. Most libraries are far smaller, so a task reads several groups.
_GROUPS_PER_TASK = 8

# Characters read at once. Spark makes a new buffer for every file, by default of a million characters.
_READ_BUFFER = 1 << 16

_TEXT_OPTIONS = {
    "sep": "\t",
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": NULL_MARK,
    "emptyValue": "",
    "encoding": "UTF-8",
}

LIBRARY_FILE_SCHEMA = StructType(
    [
        StructField("name", StringType(), True),
        StructField("visibility", StringType(), True),
        StructField("content", StringType(), True),
        StructField("owner_id", StringType(), True),
    ]
)

ACCOUNT_SCHEMA = StructType(
    [
        StructField("username", StringType(), True),
        StructField("password", StringType(), True),
        StructField("uid", StringType(), True),
    ]
)


class TextFileError(Exception):
    """A text source is missing or cannot be read."""


def write_libraries(library_files: DataFrame, path: str) -> None:
    """Write each owner's documents as one headered tab-separated file.

    Rows are hash-partitioned by owner first, so every owner's rows are written
    by one task into one file of its folder.
    """
    (
        library_files.select("owner_id", "name", "visibility", "content")
        .repartition("owner_id")
        .write.partitionBy("owner_id")
        .options(quoteAll="true", **_TEXT_OPTIONS)
        .csv(path)
    )


def read_libraries(spark: SparkSession, path: str) -> DataFrame:
    """Read every owner's library file under ``path`` with an all-text schema.

    A task lists and reads the files of many owners, as starting a task costs more than
    reading a small library. Large folders still get at least as many tasks as a shuffle.
    """
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    before = spark.conf.get(_LISTING_TASKS)
    spark.conf.set(_LISTING_TASKS, min(tasks, int(before)))
    try:
        df = (
            spark.read.schema(LIBRARY_FILE_SCHEMA)
            .options(multiLine="true", inputBufferSize=_READ_BUFFER, **_TEXT_OPTIONS)
            .csv(path)
        )
    except AnalysisException as exc:
        raise TextFileError(f"cannot read library folder {path}: {exc}") from exc
    finally:
        spark.conf.set(_LISTING_TASKS, before)
    groups = df.rdd.getNumPartitions()
    return df.select("owner_id", "name", "visibility", "content").coalesce(max(tasks, groups // _GROUPS_PER_TASK))


def read_flat_libraries(spark: SparkSession, path: str) -> DataFrame:
    """Read a folder of library files named ``<owner_id>.txt``, all owners in one pass.

    An empty field is NULL in visibility, and empty text in name and content.
    """
    options = _TEXT_OPTIONS | {"nullValue": "", "lineSep": "\n", "multiLine": "true", "pathGlobFilter": "*.txt"}
    try:
        df = spark.read.schema("name string, visibility string, content string").options(**options).csv(path)
    except AnalysisException as exc:
        raise TextFileError(f"cannot read library folder {path}: {exc}") from exc
    return df.select(
        F.regexp_replace("_metadata.file_name", r"\.txt$", "").alias("owner_id"),
        F.coalesce("name", F.lit("")).alias("name"),
        F.nullif("visibility", F.lit("")).alias("visibility"),
        F.coalesce("content", F.lit("")).alias("content"),
    )


def read_accounts(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read a headered tab-separated accounts file (username, password, UID).

    Returns ``(accounts, malformed)``: accounts are the well-formed lines typed
    by the declared all-text schema (text kept exactly, nothing inferred);
    malformed lists ``line`` (1-based, the header is line 1) and ``text`` of
    every line without exactly three fields. Raises :class:`TextFileError`
    when the file is missing or unreadable.

    Line numbers come from each partition's row positions plus the counts of
    the partitions before it (one small count per partition), so numbering
    needs no single-task pass over the file.
    """
    try:
        lines = spark.read.option("lineSep", "\n").text(path)
        lines.schema  # resolves the path now
    except AnalysisException as exc:
        raise TextFileError(f"cannot read accounts file {path}: {exc}") from exc
    numbered = lines.select(
        F.spark_partition_id().alias("part"),
        (F.monotonically_increasing_id() % F.lit(1 << 33)).alias("pos"),
        F.regexp_replace("value", "\r$", "").alias("text"),
    )
    counts = numbered.groupBy("part").agg(F.count("*").alias("n"))
    offsets = counts.select(
        "part",
        (F.sum("n").over(_running()) - F.col("n")).alias("offset"),
    )
    with_lines = numbered.join(offsets, "part").select(
        (F.col("offset") + F.col("pos") + 1).alias("line"), "text"
    )
    body = with_lines.filter(F.col("line") > 1)
    fields = F.split(F.col("text"), "\t", -1)
    parsed = body.select("line", "text", fields.alias("f"))
    good = parsed.filter(F.size("f") == 3)
    accounts = good.select(
        F.col("f")[2].cast("string").alias("uid"),
        F.col("f")[0].cast("string").alias("username"),
        F.col("f")[1].cast("string").alias("password"),
    )
    malformed = parsed.filter(F.size("f") != 3).select("line", "text")
    return accounts, malformed


def _running():
    from pyspark.sql import Window

    # One row per input partition, so this window is small by construction.
    return Window.orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
