"""File sources and sinks built on Spark's readers and writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

# CSV options that keep quoted values, quotes inside values and outer spaces intact.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "inferSchema": "false",
    "enforceSchema": "false",
    "nullValue": "\u0001",  # no cell holds it, so empty text stays apart from null
}

# Most tasks, for each core, that read a folder of files.
TASKS_PER_CORE = 32


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A Parquet table ``<base>/<name>.parquet``. Columns the job never uses are pruned at the scan."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def text_schema(columns: list[str]) -> StructType:
    return StructType([StructField(c, StringType(), True) for c in columns])


def read_csv(spark: SparkSession, paths: str | list[str], multiline: bool = False, schema: StructType | None = None) -> DataFrame:
    """Header CSV as text columns, names kept verbatim (spaces, dots, '#').

    No schema inference. ``multiLine`` is only for quoted newlines, since it stops
    Spark from splitting large files.
    """
    reader = spark.read.options(**CSV_OPTIONS).option("multiLine", str(multiline).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.csv(paths)


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write a header CSV folder with double-quote quoting; nulls are empty cells."""
    df.write.mode(mode).options(header="true", quote='"', escape='"', quoteAll="false",
                                ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(path)


def write_manifest(rows: DataFrame, root: str, name: str = "_manifest") -> None:
    """Publish a small manifest table (one JSON row per item) under ``root``.

    Written after the data it describes; Spark's commit protocol makes it appear whole.
    """
    rows.coalesce(1).write.mode("errorifexists").json(f"{root}/{name}")


def read_files(spark: SparkSession, folder: str, **options: str) -> DataFrame:
    """(path, content) of every file in ``folder``, read by a number of tasks that does not grow with the files.

    Spark counts at least 4 MB for each file when it deals them to tasks, so a folder of small files
    would be read by one task for every 32 of them.
    """
    files = spark.read.format("binaryFile").options(**options).load(folder).select("path", "content")
    return files.coalesce(TASKS_PER_CORE * spark.sparkContext.defaultParallelism)


def read_images(spark: SparkSession, folder: str, extensions=("jpg", "png", "gif")) -> DataFrame:
    """One (xref, path, content) row per image file in ``folder`` (not recursive).

    Extensions match case-sensitively. ``xref`` is the first non-empty part of the
    file name split on dots. Spark's file listing skips empty files and names that
    start with '_' or '.'.
    """
    glob = "*.{" + ",".join(extensions) + "}"
    files = read_files(spark, folder, pathGlobFilter=glob, recursiveFileLookup="false")
    name = F.element_at(F.split(F.col("path"), "/"), -1)
    parts = F.filter(F.split(name, r"\."), lambda p: p != "")
    return files.select(F.get(parts, 0).alias("xref"), F.col("path"), F.col("content"))
