"""Training corpus from raw documents: quality, exact and near duplicates, source mix, packed sequences.

Each stage takes ``(spark, docs, sf_dir)``, works on all documents that the one
before it kept, and returns a DataFrame. All but the last return the columns of
``documents``; a document that the mix takes more than once is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fleetkpi.llm import jobs
from fleetkpi.llm.exact_copies import without_exact_copies
from fleetkpi.llm.quality import accepted
from fleetkpi.llm.simhash import without_near_duplicates
from fleetkpi.session import stored_table


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality model rejects."""
    return accepted(docs, jobs.quality_model(spark, docs, sf_dir))


def exact_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts."""
    return without_exact_copies(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group whose fingerprints over four words differ in at most four bits."""
    return without_near_duplicates(docs, shingle_words=4, max_bits=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents by the weights of the training mix."""
    return jobs.mix(docs).select("row.*")


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Place the documents' tokens in training sequences."""
    return jobs.pack(docs)


STAGES = [
    ("quality", quality),
    ("exact duplicates", exact_duplicates),
    ("near duplicates", near_duplicates),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is stored before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored_table(stage(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
