"""Language identification by mixture inference over character trigrams.

Training counts hashed trigrams of letters per language over all labelled texts. For a new text,
expectation-maximisation finds the language proportions that make its trigrams most likely. It
is run for the best language alone, then for growing sets, and a set is kept only if it raises
the likelihood by more than a penalty per language.
"""

from __future__ import annotations

import functools
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Trigrams fall into 2^BITS buckets; a model holds that many numbers per language.
BITS = 15
UNKNOWN = "und"


@functools.cache
def _letters() -> np.ndarray:
    """For every code point, whether it is a letter."""
    table = np.zeros(sys.maxunicode + 1, bool)
    table[[c for c in range(sys.maxunicode + 1) if chr(c).isalpha()]] = True
    return table


def trigrams(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets and counts of a text's trigrams; word ends count as spaces. Empty without letters."""
    codes = np.frombuffer(f" {text or ''} ".lower().encode("utf-32-le", "surrogatepass"), "<u4")
    letter = _letters()[codes]
    codes = np.where(letter, codes, np.uint32(32))
    # Spaces next to spaces say nothing.
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[:-1] |= letter[1:]
    codes = codes[keep] * np.uint32(0x9E3779B1)
    if len(codes) < 3:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    mixed = codes[:-2] ^ (codes[1:-1] * np.uint32(0x85EBCA6B)) ^ (codes[2:] * np.uint32(0xC2B2AE35))
    mixed ^= mixed >> np.uint32(15)
    buckets = (mixed * np.uint32(0x27D4EB2F)) >> np.uint32(32 - BITS)
    if len(buckets) < 4096:
        return np.unique(buckets, return_counts=True)
    counts = np.bincount(buckets, minlength=1 << BITS)
    seen = np.flatnonzero(counts)
    return seen, counts[seen]


@dataclass
class LanguageModel:
    names: list[str]
    #: Probability of each trigram bucket (rows) in each language (columns).
    likelihood: np.ndarray

    def proportions(self, text: str | None, rounds: int = 12) -> dict[str, float]:
        """Share of each language found in a text; empty if it has no letter."""
        buckets, counts = trigrams(text)
        if not len(buckets) or not self.names:
            return {}
        seen = self.likelihood[buckets]
        total = counts.sum()
        order = np.argsort(-(counts @ np.log(seen)), kind="stable")
        chosen, shares = order[:1], np.ones(1)
        best = float(counts @ np.log(seen[:, chosen[0]]))
        # Neighbouring trigrams overlap, so three of them count as one observation.
        penalty = 3 * np.log(total + 1)
        mixed = self._fit(seen, counts, rounds)
        by_share = np.argsort(-mixed, kind="stable")
        for size in range(2, len(self.names) + 1):
            tried = by_share[:size]
            fitted = self._fit(seen[:, tried], counts, rounds)
            gained = float(counts @ np.log(seen[:, tried] @ fitted))
            if gained - best <= penalty:
                break
            best, chosen, shares = gained, tried, fitted
        return {self.names[i]: float(s) for i, s in zip(chosen, shares)}

    @staticmethod
    def _fit(seen: np.ndarray, counts: np.ndarray, rounds: int) -> np.ndarray:
        shares = np.full(seen.shape[1], 1 / seen.shape[1])
        weights = counts / counts.sum()
        for _ in range(rounds):
            shares = shares * ((weights / (seen @ shares)) @ seen)
        return shares / shares.sum()

    def predict(self, text: str | None) -> tuple[str, float]:
        """The language with the largest share and that share; (``und``, 0) without letters."""
        shares = self.proportions(text)
        if not shares:
            return UNKNOWN, 0.0
        name = max(sorted(shares), key=shares.get)
        return name, min(1.0, shares[name])


def train(labelled: DataFrame) -> LanguageModel:
    """Fit a model to all rows of ``labelled`` (text, lang); rows with a null lang are left out.

    Every task sends one table of counts per language it saw. The driver receives the summed
    table: 2^BITS numbers per language.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch.column("text"), batch.column("lang").to_pylist()):
                buckets, counts = trigrams(text.as_py())
                totals.setdefault(lang, np.zeros(1 << BITS, np.int64))[buckets] += counts
        for lang, counts in totals.items():
            seen = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(counts[seen])],
                ["lang", "bucket", "n"])

    counted = (labelled.where("lang is not null").select("text", "lang")
               .mapInArrow(count, "lang string, bucket long, n long")
               .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    langs = np.array(counted.column("lang").to_pylist(), dtype=object)
    names = sorted(set(langs))
    table = np.full((1 << BITS, len(names)), 0.5)
    if names:
        column = np.searchsorted(np.array(names, dtype=object), langs)
        table[counted.column("bucket").to_numpy(), column] += counted.column("n").to_numpy()
    return LanguageModel(names, table / table.sum(axis=0))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Language of every text in ``docs`` (doc_id, text): doc_id, lang_pred and score.

    The score is the language's share of the text, 0 to 1. Null texts and texts without a
    letter get ``und`` and 0. One row per input row; further columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # 2^BITS numbers per language

    def label(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [shared.value.predict(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] for f in found], pa.float64())], ["doc_id", "lang_pred", "score"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        label, "doc_id long, lang_pred string, score double")


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Rows of ``docs`` whose text is in one of the model's languages; the others hold no letter.

    A missing ``lang`` becomes the predicted language; one that is given stays. All other columns
    stay as they are, and an empty table stays empty. A model that has learnt no language tells
    nothing apart, and all rows stay.
    """
    if not model.names:
        return docs
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([shared.value.predict(t.as_py())[0] for t in batch.column("text")], pa.string())
            at = batch.schema.get_field_index("lang")
            if at >= 0:
                field = batch.schema.field(at)
                batch = batch.set_column(at, field, pc.fill_null(batch.column(at), found.cast(field.type)))
            yield batch.filter(pc.not_equal(found, UNKNOWN))

    return docs.mapInArrow(kept, docs.schema)
