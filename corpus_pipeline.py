"""Turns raw documents into a training corpus: filtered, deduplicated, clean and mixed.

Each stage takes a session, the documents that the stage before it kept, and the folder of
the tables; ``run`` writes each result to the shared scratch folder before the next stage
reads it, so that a lost executor costs one stage's work at most.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from qalake.llm.contamination import drop_contaminated
from qalake.llm.lines import drop_repeated_lines
from qalake.llm.mixture import sample_mixture
from qalake.llm.quality import drop_low_quality
from qalake.llm.simhash import drop_near_duplicates
from qalake.sources.storage import shared_scratch


def quality_rules(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that the weighted quality rules reject."""
    return drop_low_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts lines that repeat earlier ones; lengths follow the texts.

    A document that this leaves with fewer than 50 words, the least that the quality rules
    accept, is a shred of repeated text and goes too.
    """
    return (drop_repeated_lines(docs, least_words=50)
            .withColumn("n_chars", F.char_length("text").cast("long")))


def near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Leaves one document of each group of near-duplicates."""
    return drop_near_duplicates(docs, shingle=3, distance=3)


def decontamination(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold benchmark passages."""
    return drop_contaminated(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def source_mixture(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Samples documents so that sources, languages and topics meet their target shares."""
    return sample_mixture(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("source mixture", source_mixture),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that pass all stages."""
    scratch = f"{shared_scratch(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
    return docs
