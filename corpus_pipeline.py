"""From raw documents to packed training sequences, in five stages.

Each stage is a function of (spark, docs, root), where ``docs`` holds what the stage before it kept
and ``root`` is the folder of the tables. What a stage returns is written as Parquet and read again
for the next one. All stages but the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdlens.llm import decontamination, jaccard_join, packing, quality, substring_dedup, tokenizers
from crowdlens.llm.storage import new_folder


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    scored = quality.score_quality(docs, quality.fit_on_labels(spark, docs, root))
    return scored.where(F.col("quality") >= quality.GOOD).select(docs.columns)


def one_of_each_copy(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return jaccard_join.keep_one_of_each(docs, size=5, percent=80)


def without_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of 50 words or more that an earlier document has, and drop documents left without words."""
    cut = substring_dedup.drop_repeats(docs, window=50)
    cut = cut.where("n_words = 0 or n_words > n_removed")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def without_benchmark_items(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that contain items of the benchmark."""
    return decontamination.without_items(docs, spark.read.parquet(f"{root}/benchmark.parquet"))


def packed_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Give the tokens of every document their places in training sequences."""
    return packing.pack_documents(docs, f"{tokenizers.default_folder()}/byte_bpe_50k.json")


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", one_of_each_copy),
    ("substring dedup", without_repeated_passages),
    ("benchmark decontamination", without_benchmark_items),
    ("best-fit packing", packed_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    folder = new_folder(spark)
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, root).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs
