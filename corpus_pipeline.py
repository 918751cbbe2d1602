"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes (spark, docs, tables_dir) and returns the documents that
go on, with the columns they came with; the last one adds the token ids.
``run`` writes every stage's result as Parquet to the session's shared
folder and reads it again for the next, so that a lost executor costs the
current stage at most.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from burst.llm import bpe, decontaminate, language, near_duplicates, quality
from burst.llm.queries import ranks_file
from burst.session import output_root


def _kept(docs: DataFrame, judge, condition: Column) -> DataFrame:
    """The rows whose text the judge accepts; its columns can't clash with those of the documents."""
    return judge(docs.select("text", F.struct("*").alias("document"))).where(condition).select("document.*")


def identify_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a known language; null texts and texts without letters go."""
    model = language.fit_language_model(docs)
    return _kept(docs, lambda rows: language.identify_language(rows, model), F.col("lang_pred") != language.UNKNOWN)


def classify_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.fit_quality_model(docs, spark.read.parquet(os.path.join(tables_dir, "labels.parquet")))
    return _kept(docs, lambda rows: quality.score_quality(rows, model), F.col("predicted") == 1)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(docs)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the passages they share with the benchmark; those that consist mostly of such go."""
    return decontaminate.remove_benchmark_passages(docs, spark.read.parquet(os.path.join(tables_dir, "benchmark.parquet")))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with their token ids."""
    return bpe.encode_documents(docs, ranks_file())


STAGES = [
    ("language ID", identify_language),
    ("quality classifier", classify_quality),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", remove_benchmark_passages),
    ("byte-level BPE encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(os.path.join(tables_dir, "documents.parquet"))
    folder = os.path.join(output_root(spark), f"corpus-{uuid.uuid4().hex}")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(os.path.join(folder, str(k)))
        docs = spark.read.parquet(os.path.join(folder, str(k)))
    return docs
