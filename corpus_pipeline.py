"""From raw documents to a training corpus in token files.

The stages run one after the other, each on what the one before it kept:
texts of low quality go, one document of each group of near duplicates stays,
documents that hold benchmark questions go, the rest is mixed to target
weights, and the mixture is written as token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tramline.graph.iterate import materialize
from tramline.llm import decontaminate, mixture, quality, similar_sets, token_files
from tramline.session import path_join


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the texts that a classifier learned from the labels table judges to be of low quality."""
    return quality.accepted(docs, spark.read.parquet(path_join(sf_dir, "labels.parquet")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    return similar_sets.first_of_each_component(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the texts that hold an item of the benchmark table."""
    return decontaminate.without_benchmark(docs, spark.read.parquet(path_join(sf_dir, "benchmark.parquet")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the weights of their domain, language and source; some are taken several times."""
    return mixture.mixed(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the corpus as token files and list what they hold for each document."""
    return token_files.token_digests(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_benchmark_documents),
    ("mixture to target weights", mix_to_weights),
    ("token files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing what each keeps for the next one."""
    docs = spark.read.parquet(path_join(sf_dir, "documents.parquet"))
    for name, stage in STAGES:
        docs = materialize(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
