"""A training mix that takes each source up to its target share of words."""

from __future__ import annotations

import itertools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.llm.storage import stored, word_count

WEIGHTS = (5.0, 2.0, 1.0)
TOTAL_SHARE = 1.5
MOST_EPOCHS = 2.0
RANGES = 1024


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = TOTAL_SHARE,
                   epochs: float = MOST_EPOCHS) -> DataFrame:
    """Words to take from each source, from a table (source, source_size).

    Sources in code-point order, null last, have the given weights in turn and divide
    ``share`` times all words. A target stops at ``epochs`` times its source's size; the excess
    is shared out again by weight. The result is min(cap, level * weight) with one level for
    all, found by sorting sources by the level at which they reach their cap.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_name = Window.orderBy(F.col("source").isNull(), "source")
    by_level = Window.orderBy("full_at", F.col("source").isNull(), "source")
    turn = (F.row_number().over(by_name) - 1) % len(weights)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (turn + 1).cast("int"))
    capped_before = F.coalesce(F.sum("cap").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weight_from = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col("total") - F.col("capped")) / F.col("open_weight")
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.col("source_size") * F.lit(float(epochs)))
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
        .withColumn("capped", capped_before).withColumn("open_weight", weight_from)
        # The first source that the level leaves below its cap sets the level.
        .withColumn("level", F.min(F.when(level <= F.col("full_at"), F.struct("full_at", level.alias("value"))))
                    .over(everything)["value"])
        .select("source", "source_size",
                F.when(F.col("level").isNull(), F.col("cap"))
                .otherwise(F.least("cap", F.col("level") * F.col("weight"))).alias("target"))
    )


def mix_sources(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """How many words of every document in ``docs`` (doc_id, text, source) the mix takes.

    Each source's documents are sorted by a hash-random key. The mix takes words in that order
    up to the source's exact target, starting over when it has taken all; the document at the
    end is cut to the words that still fit. Key ranges are summed first and their prefix sums
    added to those within each range, so no task holds a whole source.

    Returns doc_id, source, key, size, source_size, target and taken; taken // size is the number of whole
    copies, and the remainder that of leading words of one more. Null texts have size 0; a null
    source is a source of its own; repeated rows are documents of their own; further columns are
    ignored. The result depends on the rows and the seed only.
    """
    sized = stored(docs.select(
        "doc_id", "source", word_count(F.col("text")).alias("size"),
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("key")), "mixing")
    sized = sized.withColumn("range", F.shiftrightunsigned("key", 64 - (RANGES - 1).bit_length()).cast("int"))
    ranges = sized.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.withColumn("range_from", F.coalesce(F.sum("range_size").over(before), F.lit(0)))
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), **shares)

    # Null sources are equal to each other here; a plain join would lose them.
    targets = targets.withColumnRenamed("source", "name")
    plan = ranges.join(targets, F.col("source").eqNullSafe(F.col("name"))).select(
        "name", F.col("range").alias("of"), "range_from", "source_size", "target")
    rows = sized.join(plan, F.col("source").eqNullSafe(F.col("name")) & (F.col("range") == F.col("of")))
    earlier = (Window.partitionBy("source", "range").orderBy("key", "doc_id", "size")
               .rowsBetween(Window.unboundedPreceding, -1))
    whole = F.floor(F.floor("target") / F.greatest("source_size", F.lit(1)))
    rest = F.floor("target") - F.col("whole") * F.col("source_size")
    return (
        rows.withColumn("from", F.col("range_from") + F.coalesce(F.sum("size").over(earlier), F.lit(0)))
        .withColumn("whole", whole)
        .select("doc_id", "source", "key", "size", "source_size", "target",
                (F.col("whole") * F.col("size") + F.least(F.col("size"), F.greatest(F.lit(0), rest - F.col("from"))))
                .cast("long").alias("taken"))
    )


def mixed_documents(docs: DataFrame, seed: int = 0, **shares) -> DataFrame:
    """The rows of ``docs`` as often as ``mix_sources`` takes them, with all their columns.

    The last document taken from a source is cut behind the words that still fit. Rows repeated
    whole share evenly what the mix takes of them; documents without words are not in the mix.
    """
    key = F.xxhash64(F.lit(seed), "doc_id", "text")
    plan = (mix_sources(docs, seed, **shares).where("taken > 0").groupBy("key", "source")
            .agg(F.max("size").alias("mix_size"), F.floor(F.sum("taken") / F.count("*")).alias("mix_taken"))
            .withColumnsRenamed({"key": "mix_key", "source": "mix_source"}))

    def repeat(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size, taken = batch.column("mix_size").to_numpy(), batch.column("mix_taken").to_numpy()
            rows = batch.drop_columns(["mix_size", "mix_taken"])
            yield rows.take(pa.array(np.repeat(np.arange(len(size)), taken // size)))
            cut = np.flatnonzero(taken % size)
            part, at = rows.take(pa.array(cut)), rows.schema.get_field_index("text")
            texts = [_leading_words(t, int(n)) for t, n in zip(part.column(at).to_pylist(), (taken % size)[cut])]
            yield part.set_column(at, rows.schema.field(at), pa.array(texts, rows.schema.field(at).type))

    taken = (key == F.col("mix_key")) & F.col("source").eqNullSafe(F.col("mix_source"))
    return (docs.join(plan, taken).drop("mix_key", "mix_source")
            .mapInArrow(repeat, docs.schema))


def _leading_words(text: str, count: int) -> str:
    """The text up to the end of its ``count``-th word."""
    words = re.finditer(r"[^\x20\x09-\x0D]+", text)
    return text[: next(itertools.islice(words, count - 1, None)).end()]
