"""Log-probabilities of whole documents under a recurrent class-based language model.

The output softmax is factored by word class: a word's probability is that of its class, from
the recurrent state, times the word's share within the class, from its count. The most frequent
words have classes of their own; the others share classes of about equal weight, and words
outside the broadcast vocabulary form the last class. Their counts are looked up by a join.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.llm.recurrent import GatedModel
from custodia.llm.shingles import words
from custodia.llm.storage import stored

#: Words broadcast with their classes: a few MB. All others are counted and looked up by joins.
VOCABULARY = 1 << 17
CLASSES = 96
#: Most frequent words, with a class each.
SINGLE = 48
#: Passes that average the tasks' parameters; each takes another part of the documents.
ROUNDS = 3
#: The end of a text. No word holds a space.
END = b" "


def word_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every word, and of text ends, in ``docs`` (text): (word, n)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[bytes] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                totals.update(words(text))
                totals[END] += 1
                if len(totals) > 400_000:
                    yield table(totals)
                    totals.clear()
        yield table(totals)

    def table(totals: Counter[bytes]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.binary()), pa.array(totals.values(), pa.int64())],
                                          ["word", "n"])

    return docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def word_classes(counts: np.ndarray) -> np.ndarray:
    """Class of each word, for counts in decreasing order."""
    classes = np.arange(len(counts))
    rest = counts[SINGLE:]
    if len(rest):
        shared = CLASSES - SINGLE - 1
        classes[SINGLE:] = SINGLE + np.minimum(shared - 1, (np.cumsum(rest) - rest) * shared // rest.sum())
    return classes


def score_documents(docs: DataFrame, training: Column) -> DataFrame:
    """Score all texts of ``docs`` (doc_id, text), learning from the rows where ``training`` holds.

    Returns one row per input row: doc_id, training, n_tokens (words and one end), n_known
    (tokens seen in training), train_tokens, base_score (log10 probability under smoothed word
    counts) and score (log10 probability under the model). Null texts count as empty: one end.
    Without training rows every word is unknown. Further columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    counts = stored(word_counts(docs.where("training")), "scoring")
    distinct, total = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY).toArrow()
    names, known = top.column("word").to_pylist(), top.column("n").to_numpy()
    classes = word_classes(known)
    rare = CLASSES - 1  # every word that is not broadcast
    weights = np.bincount(classes, known, minlength=CLASSES)
    smoothing = np.log10(total + distinct + 1)
    weights[rare] = total - known.sum()
    rare_total = np.log10(weights[rare] + (distinct - len(names)) + 1)
    base = np.log10(known + 1.0) - smoothing
    inside = np.log10(known / weights[classes]) if len(known) else np.empty(0)
    spark = docs.sparkSession
    vocabulary = spark.sparkContext.broadcast((names, classes.astype(np.uint8), base, inside))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, classes, base, inside = vocabulary.value
        number = {w: i for i, w in enumerate(names)}
        classes, base, inside = np.append(classes, np.uint8(rare)), np.append(base, 0.0), np.append(inside, 0.0)
        unknown = len(names)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, rows = batch.slice(at, 512), []
                for text in part.column("text").to_pylist():
                    tokens = [*words(text), END]
                    ids = np.array([number.get(w, unknown) for w in tokens])
                    missing = [tokens[i] for i in np.flatnonzero(ids == unknown)]
                    rows.append((len(ids), len(ids) - len(missing), base[ids].sum(), inside[ids].sum(),
                                 classes[ids].tobytes(), missing))
                sizes, seen, bases, insides, sequences, rest = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), part.column("training"), pa.array(sizes, pa.int64()), pa.array(seen, pa.int64()),
                     pa.array(bases, pa.float64()), pa.array(insides, pa.float64()), pa.array(sequences, pa.binary()),
                     pa.array(rest, pa.list_(pa.binary()))],
                    ["doc_id", "training", "n_tokens", "n_known", "base", "inside", "classes", "rare"])

    encoded = stored(docs.mapInArrow(
        encode, "doc_id long, training boolean, n_tokens long, n_known long, base double, inside double, "
                "classes binary, rare array<binary>").withColumn("row", F.monotonically_increasing_id()), "scoring")

    # Words outside the vocabulary are rare, so none of these keys is hot.
    looked_up = (encoded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
                 .groupBy("row").agg(F.count("n").alias("rare_known"), F.count("*").alias("rare_n"),
                                     F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1.0)).alias("rare_log")))
    model = _trained(encoded.where("training").select("row", "classes"), weights)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(c, np.uint8) for c in batch.column("classes").to_pylist()]
            found = model.log_likelihoods(texts) / np.log(10)
            yield (batch.drop_columns(["classes"]).append_column("recurrent", pa.array(found)))

    scored = encoded.select("row", "doc_id", "training", "n_tokens", "n_known", "base", "inside", "classes").mapInArrow(
        score, "row long, doc_id long, training boolean, n_tokens long, n_known long, base double, inside double, "
               "recurrent double")
    none = F.lit(0)
    return scored.join(looked_up, "row", "left").select(
        "doc_id", "training", "n_tokens", (F.col("n_known") + F.coalesce("rare_known", none)).alias("n_known"),
        F.lit(int(total)).cast("long").alias("train_tokens"),
        (F.col("base") + F.coalesce(F.col("rare_log") - F.col("rare_n") * F.lit(float(smoothing)), none)).alias("base_score"),
        (F.col("recurrent") + F.col("inside")
         + F.coalesce(F.col("rare_log") - F.col("rare_n") * F.lit(float(rare_total)), none)).alias("score"))


def _trained(sequences: DataFrame, weights: np.ndarray) -> GatedModel:
    """Train on all sequences: tasks learn side by side and their parameters are averaged."""
    model = GatedModel.fresh(weights)
    for part in range(ROUNDS):

        def learn(batches: Iterator[pa.RecordBatch], model: GatedModel = model) -> Iterator[pa.RecordBatch]:
            own = GatedModel(model.flat.copy(), model.classes)
            tokens = own.train(np.frombuffer(c, np.uint8) for batch in batches for c in batch.column("classes").to_pylist())
            if tokens:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(len(own.flat))), pa.array(own.flat.astype(np.float64) * tokens),
                     pa.array(np.full(len(own.flat), tokens))], ["at", "value", "tokens"])

        mean = (sequences.where(F.pmod(F.xxhash64("row"), F.lit(ROUNDS)) == part)
                .mapInArrow(learn, "at long, value double, tokens long")
                .groupBy("at").agg((F.sum("value") / F.sum("tokens")).alias("value")).toArrow())
        if mean.num_rows:
            flat = np.empty(len(model.flat))
            flat[mean.column("at").to_numpy()] = mean.column("value").to_numpy()
            model = GatedModel(flat, model.classes)
    return model
