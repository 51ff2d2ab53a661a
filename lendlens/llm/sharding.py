"""Mixture-preserving shards: every shard holds each source in its overall proportion.

Rows are ranked in seeded random order within their source, each rank is turned
into a fraction of that source, and the rows sorted by fraction are cut into
runs of equal length. Ranks and positions come from counts of bounded buckets,
so a source holding most rows is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 20_000


def _counted_before(counts: DataFrame, bucket: str, *within: str) -> DataFrame:
    """Rows in all earlier buckets of the same group, from one row per bucket."""
    order = Window.partitionBy(*within).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    return counts.withColumn("_before", F.coalesce(F.sum("_rows").over(order), F.lit(0)))


def interleave(rows: DataFrame, key: str, source: str, seed: int = 17) -> DataFrame:
    """Adds `_position`, a gapless order from 0 in which every stretch has the overall mixture of sources.

    Null sources form a source of their own. Rows with equal keys are ordered by
    a hash of all their columns; rows equal in every column are interchangeable.
    """
    total = rows.count()
    buckets = max(1, -(-total // ROWS_PER_BUCKET))
    everything = F.xxhash64(*[F.col(f"`{c}`") for c in rows.columns])
    drawn = (
        rows.withColumn("_draw", F.xxhash64(F.lit(seed), F.col(key), everything))
        .withColumn("_source", F.struct(F.col(source)))
        .withColumn("_bucket", F.pmod(F.shiftright("_draw", 20), F.lit(buckets)))
    )
    counts = drawn.groupBy("_source", "_bucket").agg(F.count("*").alias("_rows"))
    sizes = counts.groupBy("_source").agg(F.sum("_rows").alias("_of"))
    ranked = (
        drawn.join(_counted_before(counts, "_bucket", "_source").join(sizes, "_source").drop("_rows"), ["_source", "_bucket"])
        .withColumn("_rank", F.row_number().over(Window.partitionBy("_source", "_bucket").orderBy("_draw", key)) + F.col("_before"))
        .withColumn("_fraction", (F.col("_rank") - 0.5) / F.col("_of"))
        .withColumn("_bucket", F.floor(F.col("_fraction") * buckets))
        .drop("_before", "_of", "_rank")
    )
    # one row per bucket: a single ordered window over these counts stays small
    places = _counted_before(
        ranked.groupBy("_bucket").agg(F.count("*").alias("_rows")).withColumn("_all", F.lit(0)), "_bucket", "_all"
    ).drop("_rows", "_all")
    return (
        ranked.join(places, "_bucket")
        .withColumn(
            "_position",
            F.row_number().over(Window.partitionBy("_bucket").orderBy("_fraction", "_source", "_draw", key)) + F.col("_before") - 1,
        )
        .withColumn("_total", F.lit(total))
        .drop("_before", "_bucket", "_fraction", "_source", "_draw")
    )


def stratified_shards(rows: DataFrame, key: str, source: str, shards: int, seed: int = 17) -> DataFrame:
    """Adds `shard` (0 to shards - 1) and `slot` (gapless from 0 within the shard).

    Shard row counts differ by at most one, and each shard holds every source in
    its overall proportion to within one row per source and cut. Every input row
    comes back once; an empty table gives an empty result. Existing columns
    named `shard` or `slot` are replaced.
    """
    placed = interleave(rows.drop("shard", "slot"), key, source, seed)
    shard = F.floor(F.col("_position") * shards / F.col("_total")).cast("int")
    first = F.ceil(F.col("shard") * F.col("_total") / shards)
    return (
        placed.withColumn("shard", shard)
        .withColumn("slot", (F.col("_position") - first).cast("long"))
        .drop("_position", "_total")
    )


def shard_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Deals all documents into eight shards of equal row counts that keep the mixture of sources."""
    documents = spark.read.parquet(f"{tables}/documents.parquet").select(
        "doc_id",
        "source",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
    )
    return stratified_shards(documents, "doc_id", "source", 8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
