"""Writers: CSV exports, per-bucket index files and resumable appends.

All writers are distributed Spark writes (one file per task); none gathers
rows on the driver.  Paths come from the caller.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendlens.session import checkpoint_dir

# Values come back exactly as written, with outer blanks, quotes and line breaks.
EXACT = {"header": True, "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

BOM = "﻿"


def write_csv(df: DataFrame, path: str, header: bool = True, bom: bool = True, mode: str = "overwrite") -> None:
    """UTF-8 CSV with standard quoting; with ``bom`` each file starts with a byte-order mark.

    The mark is carried by the first header name, so every part file written
    by a task is a complete CSV file for spreadsheet tools.  Headerless files
    get no mark.
    """
    out = df
    if header and bom and df.columns:
        first = df.columns[0]
        out = df.withColumnRenamed(first, BOM + first)
    out.write.mode(mode).options(**{**EXACT, "header": header}).option("encoding", "UTF-8").csv(path)


def read_csv(spark: SparkSession, path: str, schema: str | None = None) -> DataFrame:
    """Read CSV written by ``write_csv`` (the reader drops the byte-order mark)."""
    reader = spark.read.options(**EXACT).option("multiLine", True)
    if schema:
        reader = reader.schema(schema)
    return reader.csv(path)


def write_index_tsv(index: DataFrame, path: str, by: str = "bucket", order: str = "issue_date") -> None:
    """One tab-separated file set per ``by`` value with a leading 0-based row number.

    The row number is a window per bucket over daily index rows, which number
    at most the calendar days of the bucket.
    """
    w = Window.partitionBy(by).orderBy(order)
    numbered = index.select((F.row_number().over(w) - 1).alias("row"), "*")
    numbered.write.mode("overwrite").partitionBy(by).option("header", True).option("sep", "\t").csv(path)


def append_new_rows(spark: SparkSession, rows: DataFrame, path: str, key: list[str], schema: str) -> int:
    """Append the rows whose ``key`` is not yet in the CSV output at ``path``.

    A rerun after an interruption adds only what is missing, so the output
    never holds a key twice.  Returns the number of rows appended.
    """
    fs_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = fs_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(fs_path):
        done = read_csv(spark, path, schema).select(*key).distinct()
        rows = rows.join(done, key, "left_anti")
    # The pending rows are checkpointed to the shared checkpoint folder before
    # the append, so recomputing a lost partition can never re-read the files
    # this call is adding.
    checkpoint_dir(spark)
    pending = rows.checkpoint(eager=True)
    count = pending.count()
    if count:
        pending.write.mode("append").options(**EXACT).csv(path)
    return count
