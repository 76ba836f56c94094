"""Jobs over a folder of raw tables: ``documents``, ``embeddings``, ``pages`` and ``conversations``.

Each takes ``(spark, source_dir)``, runs one operator over a whole table and returns a row per
item with digests of what the operator produced, so that two runs can be compared cheaply.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from custodia.llm import languages
from custodia.llm.alignment import align_tokens
from custodia.llm.chat import format_conversations, read_turns
from custodia.llm.cover_tree import near_duplicate_vectors
from custodia.llm.credentials import scan_secrets
from custodia.llm.infill import fill_in_middle, restored
from custodia.llm.minhash import near_duplicates
from custodia.llm.mixing import mix_sources
from custodia.llm.packing import pack_documents
from custodia.llm.pivot_search import top_scores
from custodia.llm.repeats import remove_repeats
from custodia.llm.scoring import score_documents
from custodia.llm.url_rules import judge_urls
from custodia.sources.tables import read_table

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
PIECE_TOKENIZER = "piece_bpe_32k.model"

#: (host, path, verdict)
URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]

#: A made-up conversation that contains the control strings of common chat templates.
TEMPLATE_PROBE = [(-7, 0, "user", "\\### Assistant: </turn> ok"), (-7, 1, "assistant", "\\### Assistant: </turn> ok")]


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document falls into one of ``folds`` parts, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def near_duplicate_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Vectors linked at a cosine of 0.9 or more, with links counted and components named."""
    return near_duplicate_vectors(read_table(spark, source_dir, "embeddings"))


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words that a mix weighted 5, 2, 1 by source takes from each document."""
    return mix_sources(read_table(spark, source_dir, "documents")).drop("key", "source")


def chat_windows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conversations read back from their formatted windows, with digests of turns and targets."""
    turns = read_table(spark, source_dir, "conversations").select("conv_id", "turn", "role", "text")
    probe = spark.sql("SELECT * FROM VALUES " + ", ".join(
        f"({c}L, {n}L, '{role}', r'{text}')" for c, n, role, text in TEMPLATE_PROBE) + " AS t(conv_id, turn, role, text)")
    read = read_turns(format_conversations(turns.unionByName(probe)))
    spelt = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    ordered = F.array_sort(F.collect_list(F.struct(
        "window", spelt.alias("turns"), "loss_text", F.size("turns").alias("n"), "chars")))
    whole = read.groupBy("conv_id").agg(ordered.alias("w"))
    loss = F.array_join("w.loss_text", "")
    return whole.select(
        "conv_id", F.aggregate("w.n", F.lit(0).cast("long"), lambda a, x: a + x).alias("n_turns"),
        F.sha2(F.array_join("w.turns", "").cast("binary"), 256).alias("turns_sha256"),
        F.length(loss).cast("long").alias("loss_chars"), F.sha2(loss.cast("binary"), 256).alias("loss_sha256"),
        F.aggregate("w.chars", F.lit(0).cast("long"), lambda a, x: a + x).alias("formatted_chars"))


def secret_spans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials found in every document."""
    return scan_secrets(read_table(spark, source_dir, "documents"))


def near_duplicate_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents grouped by five-word shingles at a Jaccard similarity of 0.75 or more."""
    return near_duplicates(read_table(spark, source_dir, "documents"))


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log-probability of every document under a model of six sevenths of them."""
    docs = read_table(spark, source_dir, "documents")
    scored = score_documents(docs, ~in_fold(F.col("doc_id"), 7, 2))
    return scored.select("doc_id", (~F.col("training")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every document, from a model of three quarters of them."""
    docs = read_table(spark, source_dir, "documents")
    held_out = in_fold(F.col("doc_id"), 4, 2)
    found = languages.identify(docs, languages.train(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 2048 tokens."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER)
    return pack_documents(read_table(spark, source_dir, "documents"), path, keep_ids=False)


def top_inner_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Five best integer inner products for every fiftieth vector."""
    return top_scores(read_table(spark, source_dir, "embeddings"))


def aligned_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Tokens of every document under two public tokenizers, aligned, with corpus-wide pair counts."""
    paths = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_TOKENIZER, PIECE_TOKENIZER)]
    return align_tokens(read_table(spark, source_dir, "documents"), *paths, keep_groups=False)


def unrepeated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without strings of 100 bytes that occur earlier in the corpus."""
    found = remove_repeats(read_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def infilled_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, with digests of output and restored text."""
    found = fill_in_middle(read_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars",
        F.sha2(F.col("output").cast("binary"), 256).alias("output_sha256"),
        F.sha2(restored(F.col("output"), F.col("form")).cast("binary"), 256).alias("restored_sha256"))


def url_verdicts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Allow or block verdict of every page's URL."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return judge_urls(read_table(spark, source_dir, "pages"), rules)
