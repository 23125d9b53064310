"""Corpus pipeline: from raw documents to balanced shards of training text.

Each stage takes what the one before it kept: low-quality texts go, one
document of each group of near duplicates stays, documents that leak benchmark
items go, sources are mixed, and the mixture is dealt to shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from deskpulse.llm import decontamination, mixing, quality, sharding, simhash
from deskpulse.session import run_folder
from deskpulse.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model rejects."""
    model = quality.train_quality_model(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold benchmark passages."""
    return decontamination.remove_benchmark_text(docs, read_table(spark, sf_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat small sources towards even weights; every document stays."""
    return mixing.mix_sources(docs).select(*docs.columns)


def sharded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deal the mixture to shards of near-equal size, in an order that parts the repeats of a document."""
    return sharding.assign_shards(docs, shuffle=11)


STAGES = [
    ("quality classifier", good_quality),
    ("SimHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmarks),
    ("mixing sources to target weights", mixed_sources),
    ("sharding", sharded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's rows are written to the shared folder and read again."""
    folder = run_folder(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{i}.parquet"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
