"""From raw documents to packed training sequences, stage by stage.

Each stage reads what the one before wrote, so a stage that fails can be run
again by itself and no plan grows over the whole pipeline.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.mixing import take_mix
from ledgerloom.llm.near_duplicates import one_per_class
from ledgerloom.llm.packing import pack_documents
from ledgerloom.llm.quality_rules import judge_documents
from ledgerloom.llm.secret_scan import redacted
from ledgerloom.llm.words import read
from ledgerloom.session import new_run_dir


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return judge_documents(docs, read(spark, sf_dir, "labels")).where("kept").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return one_per_class(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every secret."""
    clean = docs.withColumn("text", redacted(F.col("text")))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def mix_to_targets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return take_mix(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place of every document's pieces in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_documents),
    ("near duplicates", drop_near_copies),
    ("secrets", redact_secrets),
    ("source mix", mix_to_targets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    folder = new_run_dir(spark, "corpus_pipeline")
    docs = read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
