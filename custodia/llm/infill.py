"""Documents rearranged for fill-in-the-middle training, and read back.

A text is cut into prefix, middle and suffix at unit boundaries (characters, words or lines) that
a hash of its id chooses. Cuts are found in its UTF-8 bytes: a Fenwick tree over blocks of fixed
size holds their units and code points; descending it by powers of two finds the block of a cut,
and only that block is searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 4096


def _characters(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) != 0x80


def _words(data: np.ndarray) -> np.ndarray:
    """First byte of each word; white space belongs to the word before it, or else to the first one."""
    filled = (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    starts = filled & ~np.concatenate([[True], filled[:-1]])
    starts[:1] = True
    return starts


def _lines(data: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], data[:-1] == 0x0A])[: len(data)]


#: Marks the first byte of every unit.
UNITS: dict[str, Callable[[np.ndarray], np.ndarray]] = {"characters": _characters, "words": _words, "lines": _lines}


class UnitIndex:
    """Finds where any number of units of a UTF-8 text end."""

    def __init__(self, text: bytes, unit: str = "characters", block: int = BLOCK_BYTES):
        data = np.frombuffer(text, np.uint8)
        characters = _characters(data)
        self.marks = np.stack([characters if unit == "characters" else UNITS[unit](data), characters])
        self.block, self.size = block, len(data)
        blocks = np.arange(0, len(data), block)
        counts = np.add.reduceat(self.marks, blocks, axis=1, dtype=np.int64) if len(blocks) else np.zeros((2, 0), np.int64)
        upto = np.concatenate([np.zeros((2, 1), np.int64), np.cumsum(counts, axis=1)], axis=1)
        node = np.arange(len(blocks) + 1)
        self.tree = (upto - upto[:, node - (node & -node)]).T.tolist()
        self.units = int(upto[0, -1])

    def after(self, units: int) -> tuple[int, int]:
        """Bytes and code points in the first ``units`` units."""
        node, left, chars = 0, units, 0
        step = 1 << len(self.tree).bit_length()
        while step := step >> 1:
            if node + step < len(self.tree) and self.tree[node + step][0] <= left:
                node += step
                left -= self.tree[node][0]
                chars += self.tree[node][1]
        start = node * self.block
        if start >= self.size:
            return self.size, chars
        starts, characters = self.marks[:, start : start + self.block]
        place = int(np.flatnonzero(starts)[left])
        return start + place, chars + int(np.count_nonzero(characters[:place]))


def fill_in_middle(docs: DataFrame, seed: int = 1, unit: str = "characters", rearranged: int = 90,
                   suffix_first: int = 20) -> DataFrame:
    """Rearrange ``rearranged`` percent of ``docs`` (doc_id, text), ``suffix_first`` percent of them as ``spm``.

    Returns one row per input row: doc_id, n (units of the text), form, prefix_chars and
    middle_chars (code points; null if plain) and output. Forms: ``psm`` is ``<P>``, prefix,
    ``<S>``, suffix, ``<M>``, middle; ``spm`` is ``<S>``, suffix, ``<P>``, prefix, ``<M>``, middle;
    ``plain`` is the text itself. Empty texts and those that hold a marker stay plain. Null texts
    count as empty and a null id as an empty one; equal rows give equal results; further columns
    are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("form", pa.string()),
                        ("prefix_chars", pa.int64()), ("middle_chars", pa.int64()), ("output", pa.string())])
    marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]

    def rearrange(doc_id: int | None, text: bytes) -> tuple:
        digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
        h = [int.from_bytes(digest[i : i + 4]) for i in range(0, 16, 4)]
        index = UnitIndex(text, unit)
        if not text or h[2] % 100 >= rearranged or any(m in text for m in marks):
            return doc_id, index.units, "plain", None, None, text
        first, second = sorted(x % (index.units + 1) for x in h[:2])
        (low, before), (high, upto) = index.after(first), index.after(second)
        prefix, middle, suffix = marks[0] + text[:low], marks[2] + text[low:high], marks[1] + text[high:]
        form = "spm" if h[3] % 100 < suffix_first else "psm"
        parts = (suffix, prefix, middle) if form == "spm" else (prefix, suffix, middle)
        return doc_id, index.units, form, before, upto - before, b"".join(parts)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.binary())
            rows = [rearrange(i.as_py(), t.as_py() or b"") for i, t in zip(batch.column("doc_id"), texts)]
            columns = list(zip(*rows)) or [()] * len(schema)
            arrays = [pa.array(c, f.type) for c, f in zip(columns[:-1], schema)]
            yield pa.RecordBatch.from_arrays([*arrays, pa.array(columns[-1], pa.binary()).cast(pa.string())], schema=schema)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        apply, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string")


def restored(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` turned into ``output``."""
    part = F.split(output, "<[PSM]>", -1)
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(output))
