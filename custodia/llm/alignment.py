"""Tokens of two tokenizers aligned by byte ranges, with corpus-wide counts of aligned id pairs.

Both tokenizations of a text spell the same bytes. Where tokens of both end together, the text
falls into groups; tokens whose ranges overlap are linked. How many documents link an id pair is
counted by an external merge. Tasks partition their pair-document records by radix of side A's
id and write each part as a compressed sorted run. A heap merges the runs and counts every pair.
As pairs come in the order of side A, its best partners are known as soon as an id is through.
Counts then stream back to the runs in the same order, and each run adds up its own documents.
"""

from __future__ import annotations

import functools
import hashlib
import heapq
import json
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.groups import whole_groups
from custodia.llm.storage import stored

#: Links after which a task closes its run: some 30 MB of records.
RUN_LINKS = 1 << 21
#: Ids of side A that share a radix part, as a power of two.
RADIX_BITS = 6
#: Runs that one task merges.
MERGED_RUNS = 512
#: Text that the tokenizers are given at once.
SLICE_BYTES = 1 << 20
#: How byte-level BPE splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _byte_symbols() -> dict[str, int]:
    """Byte that each character of a byte-level vocabulary stands for: printable ones stand for themselves."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(hidden)}


class ByteTokenizer:
    """Byte-level BPE from a tokenizer's JSON description. Special tokens in texts are plain text."""

    def __init__(self, tokenizer_json: str):
        import tiktoken

        spec = json.loads(tokenizer_json)
        symbols, vocab = _byte_symbols(), spec["model"]["vocab"]
        special = {t["content"] for t in spec["added_tokens"]}
        ranks = {bytes(symbols[c] for c in token): i for token, i in vocab.items() if token not in special}
        merged = ("".join(m if isinstance(m, list) else m.split(" ")) for m in spec["model"]["merges"])
        if any(vocab[token] != 256 + i for i, token in enumerate(merged)):
            raise ValueError("the vocabulary is not numbered in the order of its merges")
        self.encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.tokens = [b""] * (max(vocab.values()) + 1)
        for token, i in ranks.items():
            self.tokens[i] = token

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [self.encoding.encode_ordinary(" " + t) for t in texts]


class PieceTokenizer:
    """A sentence-piece model with byte fallback; it puts the leading space itself."""

    def __init__(self, model: bytes):
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        self.tokens = [bytes([int(p[3:-1], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode()
                       for i, p in enumerate(pieces)]

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.model.encode(texts, num_threads=1)


class Aligner:
    """Aligns texts under two tokenizers."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.a, self.b = a, b
        self.sizes = [np.array([len(t) for t in side.tokens]) for side in (a, b)]
        # Each id's spelling by what follows it: another token of its side, or the next side or group.
        self.spelt = [np.array([[f"{i}{end}" for i in range(len(side.tokens))] for end in ends], object)
                      for side, ends in ((a, ",|"), (b, ",;"))]

    def align(self, text: str, a: list[int], b: list[int]) -> tuple[np.ndarray, np.ndarray, int, str]:
        """Ids of every link by side, the number of groups, and the groups as text; empty if the bytes differ."""
        whole = b" " + text.encode()
        if not text or any(b"".join(map(side.tokens.__getitem__, ids)) != whole for side, ids in ((self.a, a), (self.b, b))):
            return np.empty(0, int), np.empty(0, int), 0, ""
        ids = np.array(a), np.array(b)
        ends = [np.cumsum(sizes[i]) for sizes, i in zip(self.sizes, ids)]
        cuts = np.union1d(*ends)
        # Between two neighbouring cuts lies one token of each side: these are the links.
        at = [np.searchsorted(e, cuts) for e in ends]
        closes = [np.isin(e, other, assume_unique=True) for e, other in zip(ends, ends[::-1])]
        groups = int(closes[0].sum())
        # A token stands behind the tokens of its side and those of the other side's groups before it.
        order = np.empty(len(a) + len(b), object)
        upto = [np.concatenate([[0], np.flatnonzero(c) + 1]) for c in closes]
        group = [np.cumsum(c) - c for c in closes]
        order[np.arange(len(a)) + upto[1][group[0]]] = self.spelt[0][closes[0].astype(int), ids[0]]
        order[np.arange(len(b)) + upto[0][group[1] + 1]] = self.spelt[1][closes[1].astype(int), ids[1]]
        return ids[0][at[0]], ids[1][at[1]], groups, "".join(order.tolist())[:-1]


@functools.lru_cache(maxsize=1)
def _aligner(a: str, b: bytes) -> Aligner:
    """One aligner per Python worker."""
    return Aligner(ByteTokenizer(a), PieceTokenizer(b))


def _packed(*arrays: np.ndarray) -> bytes:
    """Integer arrays of one length, compressed. The first is sorted and kept as differences."""
    first = np.diff(arrays[0], prepend=0)
    return zstandard.compress(np.stack([first, *arrays[1:]]).astype(np.int64).view(np.uint8).reshape(-1, 8).T.tobytes(), 3)


def _unpacked(data: bytes, columns: int) -> np.ndarray:
    raw = np.frombuffer(zstandard.decompress(data), np.uint8)
    table = np.ascontiguousarray(raw.reshape(8, -1).T).view(np.int64).reshape(columns, -1)
    table[0] = np.cumsum(table[0])
    return table


def _run_parts(pairs: list[np.ndarray], times: list[np.ndarray]) -> Iterator[tuple[int, bytes, bytes]]:
    """A run's records by radix: the pairs with their documents counted, and the records themselves."""
    owner = np.repeat(np.arange(len(pairs)), [len(p) for p in pairs])
    pair = np.concatenate(pairs)
    order = np.argsort(pair, kind="stable")
    pair, owner, many = pair[order], owner[order], np.concatenate(times)[order]
    radix = pair >> (32 + RADIX_BITS)
    cuts = np.flatnonzero(np.diff(radix, prepend=-1, append=-1))
    for start, end in zip(cuts[:-1], cuts[1:]):
        own, first, documents = np.unique(pair[start:end], return_index=True, return_counts=True)
        place = np.repeat(np.arange(len(own)), documents)
        yield int(radix[start]), _packed(own, documents), _packed(place, owner[start:end], many[start:end])


_DOCUMENT = [("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()), ("n_groups", pa.int64()),
             ("n_links", pa.int64()), ("groups_sha256", pa.string())]
_RUN = [("run", pa.int64()), ("place", pa.int64())]
_PART = [("radix", pa.int64()), ("pairs", pa.binary()), ("records", pa.binary())]


def _aligned(docs: DataFrame, a_path: str, b_path: str, keep_groups: bool, run_links: int) -> DataFrame:
    """One row per document, and per run one row for each radix part of its records."""
    context = docs.sparkSession.sparkContext
    with open(a_path, encoding="utf-8") as a_file, open(b_path, "rb") as b_file:
        models = context.broadcast((a_file.read(), b_file.read()))  # vocabulary files: a few MB
    schema = pa.schema(_RUN + _DOCUMENT + [("groups", pa.string())] * keep_groups + _PART)

    def rows(names: list[str], values: list[tuple]) -> pa.RecordBatch:
        columns = dict(zip(names, zip(*values)))
        return pa.RecordBatch.from_arrays(
            [pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(len(values), f.type) for f in schema],
            schema=schema)

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[int | None, str]]]:
        held, size = [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column("doc_id"), batch.column("text")):
                held.append((doc_id.as_py(), text.as_py() or ""))
                size += len(held[-1][1])
                if size >= SLICE_BYTES:
                    yield held
                    held, size = [], 0
        if held:
            yield held

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = _aligner(*models.value)
        run = TaskContext.get().partitionId() << 32
        found, pairs, times, links = [], [], [], 0

        def close() -> Iterator[pa.RecordBatch]:
            yield rows([f.name for f in schema][: len(schema) - len(_PART)], found)
            if links:
                yield rows(["run", "radix", "pairs", "records"], [(run, *part) for part in _run_parts(pairs, times)])

        for held in slices(batches):
            texts = [t for _, t in held]
            for (doc_id, text), a, b in zip(held, aligner.a.encode(texts), aligner.b.encode(texts)):
                own_a, own_b, groups, spelt = aligner.align(text, a, b)
                sizes = (len(a), len(b)) if groups else (0, 0)
                digest = hashlib.sha256(spelt.encode()).hexdigest() if groups else ""
                found.append((run, len(found), doc_id, *sizes, groups, len(own_a), digest) + (spelt,) * keep_groups)
                pair, many = np.unique(own_a << 32 | own_b, return_counts=True)
                pairs.append(pair)
                times.append(many)
                links += len(own_a)
                if links >= run_links:
                    yield from close()
                    run, found, pairs, times, links = run + 1, [], [], [], 0
        if found:
            yield from close()

    ddl = ("run long, place long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
           + "groups string, " * keep_groups + "radix long, pairs binary, records binary")
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(align, ddl)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the sorted runs of each task and count the documents of every pair."""
    for group in whole_groups(batches, "task"):
        runs = [zip(*_unpacked(p, 2).tolist()) for p in group.column("pairs").to_pylist()]
        merged = ((pair, sum(n for _, n in same)) for pair, same in groupby(heapq.merge(*runs), itemgetter(0)))
        counted = np.array(list(merged), np.int64).T
        yield pa.RecordBatch.from_arrays(
            [pa.array([group.column("radix")[0].as_py()], pa.int64()), pa.array([_packed(*counted)], pa.binary())],
            ["radix", "pairs"])


def _merge(parts: DataFrame, lane: str) -> DataFrame:
    """Merge the runs of each radix part and ``lane``; returns radix and pairs."""
    return (parts.select("radix", "pairs", F.struct("radix", F.expr(lane)).alias("key"))
            .withColumn("task", F.xxhash64("key")).drop("key").repartition("task").sortWithinPartitions("task", "radix")
            .mapInArrow(_merged, "radix long, pairs binary"))


def _answered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give every run the counts of its pairs, and whether side A's id has no better partner."""
    names = ["run", "radix", "records"]
    for batch in batches:
        answers = []
        for run, radix, pairs in zip(*(batch.column(c).to_pylist() for c in ("run", "radix", "pairs"))):
            if run is None:  # the totals of a radix part come before its runs
                total = _unpacked(pairs, 2)
                side = total[0] >> 32
                starts = np.flatnonzero(np.diff(side, prepend=-1))
                best = np.maximum.reduceat(total[1], starts)
                best = total[1] == np.repeat(best, np.diff(starts, append=len(side)))
                continue
            own = np.searchsorted(total[0], _unpacked(pairs, 2)[0])
            answers.append((run, radix, _packed(np.arange(len(own)), total[1][own], best[own])))
        if answers:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*answers), (pa.int64(), pa.int64(), pa.binary()))], names)


def _added_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document of each run, links to a best partner and the sum of its links' counts."""
    for group in whole_groups(batches, "run"):
        sums = np.zeros((2, 0), np.int64)
        for answer, records in zip(*[iter(group.column("records"))] * 2):  # by radix, the answer first
            _, counts, best = _unpacked(answer.as_py(), 3)
            place, owner, many = _unpacked(records.as_py(), 3)
            if (grown := owner.max() + 1) > sums.shape[1]:
                sums = np.pad(sums, ((0, 0), (0, grown - sums.shape[1])))
            for total, value in zip(sums, (best, counts)):
                np.add.at(total, owner, value[place] * many)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.full(sums.shape[1], group.column("run")[0].as_py())), pa.array(np.arange(sums.shape[1])),
             pa.array(sums[0]), pa.array(sums[1])], ["run", "place", "n_best", "count_sum"])


def align_tokens(docs: DataFrame, a_path: str, b_path: str, keep_groups: bool = True,
                 run_links: int = RUN_LINKS, merged_runs: int = MERGED_RUNS) -> DataFrame:
    """Align the tokens of every text in ``docs`` (doc_id, text) under two tokenizers.

    ``a_path`` is the JSON file of a byte-level BPE tokenizer, ``b_path`` a sentence-piece model.
    Returns one row per input row: doc_id, n_a and n_b (tokens), n_groups, n_links (overlapping
    token pairs), n_best (links whose pair no other partner of side A's id outnumbers),
    count_sum (over links, documents in which the pair is linked), groups_sha256 and, with
    ``keep_groups``, groups: ``a1,a2|b1;a3|b2`` in ids. Texts that are null or empty, or that a
    tokenizer does not spell byte for byte, have zeros and an empty string. Repeated rows count
    as documents of their own; further columns are ignored.
    """
    rows = stored(_aligned(docs, a_path, b_path, keep_groups, run_links), "alignment")
    parts = rows.where("radix is not null")
    runs = parts.agg(F.count_distinct("run")).first()[0]
    lanes = -(-runs // merged_runs) or 1
    totals = parts.select("radix", "run", "pairs")
    if lanes > 1:
        totals = _merge(totals, f"pmod(xxhash64(run), {lanes})")
    totals = stored(_merge(totals, "0"), "alignment")

    # Each lane of a radix part reads the totals first, then its runs.
    asked = parts.select("radix", "run", "pairs", F.expr(f"pmod(xxhash64(run), {lanes})").alias("lane"))
    told = totals.select("radix", F.lit(None).cast("long").alias("run"), "pairs",
                         F.explode(F.expr(f"sequence(0L, {lanes - 1}L)")).alias("lane"))
    answers = (told.unionByName(asked).repartition("radix", "lane")
               .sortWithinPartitions("radix", "lane", F.col("run").asc_nulls_first())
               .mapInArrow(_answered, "run long, radix long, records binary"))
    sums = (answers.withColumn("kind", F.lit(0))
            .unionByName(parts.select("run", "radix", "records", F.lit(1).alias("kind")))
            .repartition("run").sortWithinPartitions("run", "radix", "kind").select("run", "records")
            .mapInArrow(_added_up, "run long, place long, n_best long, count_sum long"))
    found = rows.where("radix is null").drop("radix", "pairs", "records").join(sums, ["run", "place"], "left")
    zero = F.lit(0).cast("long")
    return found.select("doc_id", "n_a", "n_b", "n_groups", "n_links", F.coalesce("n_best", zero).alias("n_best"),
                        F.coalesce("count_sum", zero).alias("count_sum"), "groups_sha256", *["groups"] * keep_groups)
