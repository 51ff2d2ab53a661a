"""Dense positions within groups that stay balanced when one group is huge.

A ``row_number()`` window partitioned by the group sends a whole group to one
task.  When one platform holds a third of all rows that task becomes the job.
``ordered_position`` instead range-partitions on (group, order) so a hot group
is split over many tasks, numbers rows inside each task, and adds the counts
of earlier tasks for the same group.  The numbered rows are checkpointed once,
so recomputation can never renumber them.  The per-(task, group) count table
has at most ``partitions x groups-per-partition`` rows and is joined back
without a hint, so adaptive execution broadcasts it only when its measured
size allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendlens.session import checkpoint_dir


def ordered_position(
    df: DataFrame,
    by: list[str],
    order: list[Column],
    out: str = "position",
    partitions: int | None = None,
    start: int = 1,
) -> DataFrame:
    """Add ``out``: the place of each row in its group under ``order``.

    ``order`` must be a total order within a group (ties make positions of the
    tied rows arbitrary but still dense).  ``start`` is 1 for 1-based places.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(c) for c in by] + list(order)
    ranged = (
        df.repartitionByRange(n, *sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
    )
    # Partition ids and sequence numbers depend on how the range partitioner
    # sampled its input; the numbered rows are checkpointed to the shared
    # checkpoint folder so the counts and the rows they are joined back to
    # come from one and the same assignment.
    checkpoint_dir(spark)
    ranged = ranged.checkpoint(eager=True)
    firsts = ranged.groupBy("_part", *by).agg(F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_cnt"))
    before = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = firsts.select(
        "_part", *by, "_first", F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_offset")
    )
    joined = ranged.join(offsets, on=["_part", *by], how="inner")
    return joined.withColumn(
        out, (F.col("_offset") + F.col("_seq") - F.col("_first") + F.lit(start)).cast("bigint")
    ).drop("_part", "_seq", "_first", "_offset")

