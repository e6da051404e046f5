"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is stored before the next
stage reads it.  All stages but the last return documents with the columns of the input.

1. quality: documents that fail the quality rules go.
2. near_duplicates: the document with the smallest id stays of each group of near duplicates.
3. decontamination: documents that hold a benchmark item go.
4. private_data: personal data and secrets are replaced by surrogates.
5. packing: token pieces are placed in training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from canteencast.llm import benchmarks, packing, quality, simhash, surrogates, tokens
from canteencast.llm.jobs import read_table, surrogate_key
from canteencast.session import run_dir


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.keep_good(docs, quality.train(docs, read_table(spark, data_dir, "labels")))


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return simhash.keep_one(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return benchmarks.keep_clean(docs, read_table(spark, data_dir, "benchmark"))


def hide_private(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    safe = surrogates.replace_private(docs, surrogate_key(spark))
    return safe.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else safe


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return packing.pack_documents(docs, tokens.default_tokenizer(), keep_ids=True)


STAGES = [
    ("quality", keep_quality),
    ("near_duplicates", keep_distinct),
    ("decontamination", keep_uncontaminated),
    ("private_data", hide_private),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; stages are stored in the shared folder."""
    docs, path = read_table(spark, data_dir, "documents"), run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{path}/{name}")
        docs = spark.read.parquet(f"{path}/{name}")
    return docs
