"""Documents packed into fixed-length token sequences by best-fit decreasing.

Only documents longer than a sequence are cut. The pieces are dealt into blocks of bounded
size; in each block they are placed from longest to shortest, every piece into the open
sequence that it fills best. A segment tree over the possible remaining capacities finds that
sequence in logarithmic time.
"""

from __future__ import annotations

import functools
import itertools
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.storage import stored

SEQUENCE_TOKENS = 2048
BLOCK_PIECES = 50_000
#: Distinct words whose ids a worker remembers. Frequent words come early; those met when the
#: memory is full are encoded again whenever they recur.
REMEMBERED_WORDS = 400_000
#: Words that the tokenizer is given at once. It needs many times the memory of its text.
ENCODED_WORDS = 8192


class WordEncoder:
    """Encodes texts with a tokenizer whose tokens never span white space.

    The ids of a text are then those of its words in order. Each distinct word is encoded once
    and remembered; the end of a text counts as one more word.
    """

    END = "\n"  # texts are split at line feeds, so no word is one

    def __init__(self, tokenizer_json: str, end_id: int):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.numbers = {self.END: 0}
        self.ids, self.ends = array("i", [end_id]), array("q", [1])

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Ids of each text, followed by the end id."""
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        for words in split:
            words.append(self.END)
        new = [w for w in set(itertools.chain.from_iterable(split)) if w not in self.numbers]
        kept_words, kept_ids = len(self.numbers), len(self.ids)
        for at in range(0, len(new), ENCODED_WORDS):
            self._learn(new[at : at + ENCODED_WORDS])
        counts = np.fromiter(map(len, split), np.int64, len(split))
        numbers = np.fromiter(map(self.numbers.__getitem__, itertools.chain.from_iterable(split)), np.int64, counts.sum())
        ids, ends = np.array(self.ids), np.array(self.ends)
        if len(self.numbers) > REMEMBERED_WORDS:
            for word in new:
                del self.numbers[word]
            del self.ends[kept_words:], self.ids[kept_ids:]
        lengths = np.diff(ends, prepend=0)[numbers]
        upto = np.cumsum(lengths)
        found = ids[np.repeat(ends[numbers] - upto, lengths) + np.arange(lengths.sum())]
        return np.split(found, upto[np.cumsum(counts) - 1][:-1])

    def _learn(self, words: list[str]) -> None:
        """Encode new words as one text and share out its tokens by their offsets."""
        encoded = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        starts = np.fromiter((start for start, _ in encoded.offsets), np.int64, len(encoded.ids))
        behind = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
        self.ends.extend((len(self.ids) + np.searchsorted(starts, behind)).tolist())
        self.ids.extend(encoded.ids)
        self.numbers.update(zip(words, range(len(self.numbers), len(self.numbers) + len(words))))


@functools.lru_cache(maxsize=1)
def _encoder(tokenizer_json: str, end_id: int) -> WordEncoder:
    """One encoder per Python worker, so that tasks after the first find the words known."""
    return WordEncoder(tokenizer_json, end_id)


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, end_id: int = 0,
                 keep_ids: bool = True) -> DataFrame:
    """Token ids of every document in ``docs`` (doc_id, text) and ``end_id``, cut where too long.

    Returns doc_id, piece (from 0), start, length, ids_crc32 (of the ids as little-endian
    unsigned 32-bit integers) and, with ``keep_ids``, ids. A null text counts as empty.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())  # a vocabulary file: a few MB
    fields = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()),
              ("ids_crc32", pa.int64())] + [("ids", pa.list_(pa.int32()))] * keep_ids
    schema = pa.schema(fields)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer.value, end_id)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part, rows = batch.slice(at, 512), []
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), encoder.encode(part.column("text").to_pylist())):
                    for piece, start in enumerate(range(0, len(ids), length)):
                        own = ids[start : start + length]
                        rows.append((doc_id, piece, start, len(own), zlib.crc32(own.astype("<u4").tobytes()), own))
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(list(c), t) for c, (_, t) in zip(columns, fields)], schema=schema)

    ddl = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, ddl)


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Bin and offset of each item, for ``lengths`` in decreasing order."""
    leaves = 1 << capacity.bit_length()
    open_bins: list[list[int]] = [[] for _ in range(leaves)]  # by remaining capacity
    filled = [False] * (2 * leaves)  # node: some bin below it is open
    bins, offsets, count = [], [], 0
    for length in lengths:
        # The smallest remaining capacity >= length: climb until an open right neighbour, then descend.
        node = leaves + length
        if not filled[node]:
            while node > 1 and (node & 1 or not filled[node + 1]):
                node >>= 1
            if node > 1:
                node += 1
                while node < leaves:
                    node = 2 * node if filled[2 * node] else 2 * node + 1
        if node > 1:
            room = node - leaves
            chosen = open_bins[room].pop()
            if not open_bins[room]:
                while node and filled[node] and not (node < leaves and (filled[2 * node] or filled[2 * node + 1])):
                    filled[node] = False
                    node >>= 1
        else:
            room, chosen, count = capacity, count, count + 1
        bins.append(chosen)
        offsets.append(capacity - room)
        left = room - length
        if left:
            open_bins[left].append(chosen)
            node = leaves + left
            while node and not filled[node]:
                filled[node] = True
                node >>= 1
    return bins, offsets


def pack_documents(docs: DataFrame, tokenizer_path: str, length: int = SEQUENCE_TOKENS, end_id: int = 0,
                   keep_ids: bool = True, block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """Pack all documents into sequences of at most ``length`` tokens.

    Returns the rows of ``token_pieces`` with sequence_id and offset: a sequence's pieces lie
    one behind another from offset 0. Repeated rows are packed as often as they occur, null and
    empty texts as their end token alone; further columns are ignored.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, length, end_id, keep_ids)
                    .withColumn("row", F.monotonically_increasing_id()), "packing")
    full = pieces.where(F.col("length") == length).select(
        "row", (-1 - F.col("row")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    partial = pieces.where(F.col("length") < length).select("row", "length")
    blocks = max(1, -(-partial.count() // block_pieces))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from custodia.llm.groups import whole_groups

        for group in whole_groups(batches, "block"):
            sizes = group.column("length").to_pylist()
            bins, offsets = best_fit(sizes, length)
            ids = np.array(bins, np.int64) + (group.column("block")[0].as_py() << 32)
            yield pa.RecordBatch.from_arrays([group.column("row").combine_chunks(), pa.array(ids),
                                              pa.array(offsets, pa.int64())], ["row", "sequence_id", "offset"])

    placed = (partial.withColumn("block", F.pmod(F.xxhash64("row"), F.lit(blocks)))
              .repartition("block").sortWithinPartitions("block", F.desc("length"), "row")
              .mapInArrow(place, "row long, sequence_id long, offset long"))
    return pieces.join(full.unionByName(placed), "row").drop("row")
