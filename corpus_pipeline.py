"""Raw documents to packed training sequences.

The stages run in order, each over everything that the one before it kept: documents without an
identifiable language go, one document of each near-duplicate group stays, credentials are
masked, sources are mixed to their target weights, and the mix is packed into sequences. Every
stage's result is written to the shared folder and read again, so a failed run repeats one
stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm import languages
from custodia.llm.credentials import mask_secrets
from custodia.llm.minhash import drop_near_duplicates
from custodia.llm.mixing import mixed_documents
from custodia.llm.packing import pack_documents
from custodia.llm.queries import WORD_TOKENIZER
from custodia.llm.storage import stored
from custodia.sources.tables import read_table


def _recounted(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_chars``, where there is one, counted again."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def identified(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach."""
    return languages.keep_identified(docs, languages.train(docs))


def deduplicated(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return drop_near_duplicates(docs)


def masked(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """All documents, with credentials in their texts masked."""
    return _recounted(mask_secrets(docs))


def mixed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return _recounted(mixed_documents(docs))


def packed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of all documents with their places in sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER))


STAGES = [
    ("identify languages", identified),
    ("drop near-duplicates", deduplicated),
    ("mask secrets", masked),
    ("mix sources", mixed),
    ("pack sequences", packed),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``."""
    docs = read_table(spark, source_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), "corpus")
    return docs
