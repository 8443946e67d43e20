"""Whole-table jobs ``job(spark, root)`` for the corpus operators, with production parameters."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetkpi.llm.exact_copies import exact_copies, folded
from fleetkpi.llm.html_text import main_text
from fleetkpi.llm.importance import resampled
from fleetkpi.llm.language_id import languages
from fleetkpi.llm.language_model import language_scores
from fleetkpi.llm.manifest import manifest
from fleetkpi.llm.mixing import mixed
from fleetkpi.llm.nearest import nearest
from fleetkpi.llm.packing import packed, pieces
from fleetkpi.llm.pseudonyms import pseudonymised
from fleetkpi.llm.quality import OrdinalModel, fit_quality, graded
from fleetkpi.llm.simhash import near_duplicates
from fleetkpi.llm.toxicity import fit_toxicity, toxicity

SEQUENCE_TOKENS = 2048
# Relative weights of the training mix; sources share their language's part equally. All languages that aren't listed,
# and documents without one, share the part of "other".
MIX_WEIGHTS = {"lang": {"en": 0.54, "de": 0.15, "fr": 0.15, "es": 0.15, "other": 0.01}}
# Setting that holds the secret key of the pseudonyms; without it every run links only its own documents.
PSEUDONYM_KEY = "spark.fleetkpi.pseudonymKey"


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def id_remainder(of: int = 5) -> Column:
    """CRC-32 of a document's id as text, modulo ``of``: a fixed split into learning and held-out documents."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % of


def mix(docs: DataFrame) -> DataFrame:
    """The training mix: languages, then sources, in the tokens they had together."""
    language = F.when(F.col("lang").isin(list(MIX_WEIGHTS["lang"])), F.col("lang")).otherwise("other")
    return mixed(docs, {"lang": language, "source": F.col("source")}, MIX_WEIGHTS)


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Documents chosen for the training mix, one row each time that a document is taken."""
    return mix(table(spark, root, "documents")).select(F.col("row.doc_id").alias("doc_id"), "lang", "source", "epoch")


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every page."""
    return main_text(table(spark, root, "pages"))


def pack(docs: DataFrame) -> DataFrame:
    """Every document's tokens, placed in sequences; a checksum stands for the ids of each piece."""
    cut = pieces(docs, tokenizer_path(), SEQUENCE_TOKENS)
    return packed(cut.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"),
                  SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents' tokens in training sequences."""
    return pack(table(spark, root, "documents"))


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth id."""
    return nearest(table(spark, root, "embeddings"), F.col("vec_id") % 20 == 0)


def quality_model(spark: SparkSession, docs: DataFrame, root: str) -> OrdinalModel:
    """Quality model learned from the rated documents among ``docs``."""
    return fit_quality(docs, table(spark, root, "labels").withColumn("grade", F.col("quality")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Expected quality grade of every document, and whether it is accepted."""
    docs = table(spark, root, "documents")
    return graded(docs, quality_model(spark, docs, root)).drop("text_hash")


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of equal texts over all documents."""
    return exact_copies(table(spark, root, "documents")).drop("text_hash", "keep_hash")


def document_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every document, learned from the labels of four fifths of them."""
    docs, held_out = table(spark, root, "documents"), id_remainder() == 0
    model = fit_toxicity(docs, table(spark, root, "labels").filter(~held_out))
    return toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def pseudonymised_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents with personal data replaced by pseudonyms."""
    key = spark.conf.get(PSEUDONYM_KEY, None) or secrets.token_hex(32)
    return pseudonymised(table(spark, root, "documents"), key.encode())


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(table(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probability of every document under a model of four fifths of them."""
    scores = language_scores(table(spark, root, "documents"), id_remainder() != 1)
    return scores.withColumn("training", ~F.col("training")).withColumnRenamed("training", "held_out")


def dataset_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Hash tree over all documents, checked against a copy in which one text in five lost its capitals."""
    changed = F.when((id_remainder() == 0) & F.col("text").isNotNull(), folded()).otherwise(F.col("text"))
    return manifest(table(spark, root, "documents"), {"text": changed})


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A quarter of the documents, drawn by their likeness to the benchmark."""
    return resampled(table(spark, root, "documents"), table(spark, root, "benchmark"))


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from two thirds of them."""
    held_out = id_remainder(3) == 1
    found = languages(table(spark, root, "documents"), ~held_out)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")
