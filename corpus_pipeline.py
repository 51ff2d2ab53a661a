"""Cleans a document corpus for training, in five stages, and tokenizes what is left.

Each stage is a function (spark, documents, tables_folder) that returns a
DataFrame; `run` writes each result as Parquet to the shared checkpoint folder and
reads it back as the next stage's documents.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendlens.llm import automaton, bpe, decontamination, near_duplicates, quality
from lendlens.llm.storage import unused
from lendlens.session import checkpoint_dir


def keep_good(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Drops documents that the quality classifier, fitted on the labelled ones, scores under 0.3."""
    model = quality.fit_quality(documents, spark.read.parquet(f"{tables}/labels.parquet"))
    return documents.where(quality.quality_score(model, "text") >= 0.3)


def keep_one_of_each_group(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Of documents that share 80 % of their five-word runs, keeps one row: one with the least id.

    A second row would make the next stage cut both, as passages that occur twice.
    Rows without an id take part under a number above all ids, made from their text.
    """
    key, version = unused(documents, "_key"), unused(documents, "_version")
    number = F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1)) + F.lit(1 << 62)
    keyed = documents.withColumn(key, F.coalesce(F.col("doc_id").cast("long"), number)).withColumn(version, F.xxhash64("text"))
    found = near_duplicates.near_duplicates(keyed.select(key, version, "text"), key)
    # The rows to keep are chosen without their texts, which then move once.
    least = found.where(F.col("component_id") == F.col(key)).groupBy(key).agg(F.min(version).alias(version))
    return keyed.dropDuplicates([key, version]).join(least, [key, version], "left_semi").select(documents.columns)


def cut_repeated_passages(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Cuts runs of 35 or more words that also occur elsewhere; documents with no words left go."""
    cut = automaton.remove_repeated_words(documents)
    left = cut.where((F.col("n_removed") < F.col("n_words")) | (F.col("n_words") == 0))
    return left.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType)).select(documents.columns)


def drop_benchmark_leaks(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Drops documents that contain a benchmark item, verbatim or with few edits."""
    return decontamination.without_benchmark(documents, spark.read.parquet(f"{tables}/benchmark.parquet"))


def tokenize(spark: SparkSession, documents: DataFrame, tables: str) -> DataFrame:
    """Adds token ids and the text they decode to."""
    return bpe.tokenize_documents(documents, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark", drop_benchmark_leaks),
    ("tokens", tokenize),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the documents table; the stages' tables stay in the checkpoint folder."""
    folder = f"{checkpoint_dir(spark)}/corpus-{uuid.uuid4().hex}"
    documents = spark.read.parquet(f"{tables}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, documents, tables).write.parquet(f"{folder}/{number}")
        documents = spark.read.parquet(f"{folder}/{number}")
    return documents
