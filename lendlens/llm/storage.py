"""Keeping results in the cluster's shared folder, and batches small."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from lendlens.session import checkpoint_dir


DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def saved(rows: DataFrame) -> DataFrame:
    """The same rows, computed now and read from the checkpoint folder from here on.

    The shuffle files behind them are deleted at once: nothing reads them again,
    and Spark by itself may keep them until the executors' disks are full.
    """
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        checkpoint_dir(spark)
    before = spark.conf.get(DELETE_SHUFFLES, None)
    spark.conf.set(DELETE_SHUFFLES, "true")
    try:
        # The setting counts for plans made from here on.
        return rows.select("*").checkpoint()
    finally:
        spark.conf.unset(DELETE_SHUFFLES) if before is None else spark.conf.set(DELETE_SHUFFLES, before)


def unused(rows: DataFrame, name: str) -> str:
    """A column name like `name` that the table doesn't have yet, in any case."""
    taken = {c.lower() for c in rows.columns}
    while name.lower() in taken:
        name = "_" + name
    return name


def in_slices(batches: Iterator[pa.Array | tuple[pa.Array, ...]], rows: int = 500) -> Iterator[pa.Array | tuple[pa.Array, ...]]:
    """The same values in smaller arrays, so that what a function makes of long texts fits in memory."""
    for batch in batches:
        columns = batch if isinstance(batch, tuple) else (batch,)
        for start in range(0, len(columns[0]), rows):
            parts = tuple(c.slice(start, rows) for c in columns)
            yield parts if isinstance(batch, tuple) else parts[0]
