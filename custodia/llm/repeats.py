"""Removal of byte strings that occur earlier in the corpus, found in suffix order.

Any two equal strings of ``width`` bytes hold the same anchor: the substring of fixed length with
the smallest hash. Neighbouring strings with one anchor make up a passage. Passages whose anchor
occurs once in the corpus repeat nothing and are left alone. Equal texts and equal passages are
merged. Passages with one anchor meet in a task, where the suffix order of their texts brings
equal strings together. All but the first occurrence of a string are removed.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.groups import whole_groups
from custodia.llm.shingles import mix64
from custodia.llm.storage import stored
from custodia.llm.suffix_order import suffix_order

WIDTH = 100
#: Strings that are searched for anchors at once.
STRETCH = 1 << 18
#: Text whose suffixes are ordered at once.
SHARD_BYTES = 1 << 22
#: Different passages of one anchor up to which their suffixes are ordered together. Strings of
#: more crowded anchors are grouped one by one.
CROWD = 1 << 15

_FACTOR = 0x9E3779B97F4A7C15
_PLACE_BITS = np.uint64(STRETCH.bit_length())
_OCCURRENCE = "place long, document long, start long, length long"


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd factor and of its inverse, modulo 2^64."""
    return tuple(np.cumprod(np.full(size, f, np.uint64)) for f in (_FACTOR, pow(_FACTOR, -1, 1 << 64)))


def anchored(text: bytes, width: int = WIDTH) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Passages of a text: start, number of strings and anchor hash of each.

    Of equal hashes the left-most counts, so that equal strings have their anchor at the same place.
    """
    size = width // 3
    powers, inverse = _powers(STRETCH + width)
    starts, counts, anchors = [np.empty(0, np.int64)], [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    for begin in range(0, len(text) - width + 1, STRETCH):
        data = np.frombuffer(text, np.uint8, min(STRETCH + width - 1, len(text) - begin), begin).astype(np.uint64)
        upto = np.concatenate([[np.uint64(0)], np.cumsum((data + np.uint64(1)) * powers[: len(data)])])
        hashes = mix64((upto[size:] - upto[:-size]) * inverse[: len(upto) - size])
        # The smallest hash among `choices` neighbours, with its place in the low bits.
        least = (hashes >> _PLACE_BITS << _PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        choices, span = width - size + 1, 1
        strings = len(least) - choices + 1
        while 2 * span <= choices:
            least = np.minimum(least[:-span], least[span:])
            span *= 2
        least = np.minimum(least[:strings], least[choices - span : choices - span + strings])
        first = np.concatenate([[0], np.flatnonzero(least[1:] != least[:-1]) + 1])
        starts.append(begin + first)
        counts.append(np.diff(first, append=strings))
        anchors.append(hashes[least[first] & ((np.uint64(1) << _PLACE_BITS) - np.uint64(1))].view(np.int64))
    return np.concatenate(starts), np.concatenate(counts), np.concatenate(anchors)


def _anchors(docs: DataFrame, width: int) -> DataFrame:
    """(anchor, document) for every anchor of a text; those that it holds again also with another document."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, owners = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
            for document, text in zip(batch.column("document").to_pylist(), batch.column("bytes")):
                anchors, many = np.unique(anchored(text.as_py(), width)[2], return_counts=True)
                again = anchors[many > 1]
                found += [anchors, again]
                owners += [np.full(len(anchors), document), np.full(len(again), ~document)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found)), pa.array(np.concatenate(owners))],
                                             ["anchor", "document"])

    return docs.select("document", "bytes").mapInArrow(find, "anchor long, document long")


def _passages(docs: DataFrame, width: int) -> DataFrame:
    """Passages of ``docs`` whose anchor is among the document's ``anchors``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, document, text, wanted in zip(*(batch.column(c) for c in ("place", "document", "bytes", "anchors"))):
                text = text.as_py()
                starts, counts, anchors = anchored(text, width)
                kept = np.isin(anchors, wanted.values.to_numpy())
                starts, lengths, anchors = starts[kept], counts[kept] + width - 1, anchors[kept]
                own = [text[s : s + n] for s, n in zip(starts.tolist(), lengths.tolist())]
                same = [pa.array(np.full(len(own), x.as_py()), pa.int64()) for x in (place, document)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([xxhash.xxh128_digest(p) for p in own], pa.binary()), *same, pa.array(starts),
                     pa.array(lengths), pa.array(anchors), pa.array(own, pa.binary())],
                    ["digest", "place", "document", "start", "length", "anchor", "passage"])

    return docs.mapInArrow(cut, f"digest binary, {_OCCURRENCE}, anchor long, passage binary")


def _ordered_shards(batches: Iterator[pa.RecordBatch], width: int, shard_bytes: int) -> Iterator[pa.RecordBatch]:
    """Spans of all strings that occur before, within passages that share an anchor."""
    held: list[pa.Table] = []
    size = 0
    for group in whole_groups(batches, "anchor"):
        if group.num_rows > 1:
            held.append(group)
            size += group.column("passage").nbytes
        if size >= shard_bytes:
            yield _again(pa.concat_tables(held), width)
            held, size = [], 0
    if held:
        yield _again(pa.concat_tables(held), width)


def _again(passages: pa.Table, width: int) -> pa.RecordBatch:
    """Spans of the strings in ``passages`` that equal an earlier one."""
    place, document, start, length = (passages.column(c).to_numpy() for c in ("place", "document", "start", "length"))
    text = np.frombuffer(b"".join(p + b"\0" for p in passages.column("passage").to_pylist()), np.uint8).astype(np.uint16) + 2
    ends = np.cumsum(length + 1)
    text[ends - 1] = 1  # between passages
    order, common = suffix_order(text)
    owner = np.repeat(np.arange(len(length)), length + 1)[order]
    offset = order - (ends - length - 1)[owner]
    group = np.cumsum(common < width)
    whole = offset + width <= length[owner]
    order, owner, offset, group = order[whole], owner[whole], offset[whole], group[whole]
    # The first of each group by document order stays.
    by_place = np.lexsort((start[owner] + offset, document[owner], place[owner], group))
    again = np.concatenate([[False], group[by_place[1:]] == group[by_place[:-1]]])[: len(group)]
    found = np.sort(order[by_place[again]])
    # Neighbouring strings make one span; passages are at least `width` apart here.
    first = np.flatnonzero(np.diff(found, prepend=-2) != 1)
    last = np.append(first[1:], len(found)) - 1
    head = found[first]
    owner = np.searchsorted(ends, head, side="right")
    columns = [place[owner], document[owner], start[owner] + head - (ends - length - 1)[owner],
               (found[last] - head + width).astype(np.int64)] if len(found) else [np.empty(0, np.int64)] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["place", "document", "start", "length"])


def _later(occurrences: DataFrame, first: DataFrame) -> DataFrame:
    """Occurrences of each ``digest`` but the first, which ``first`` holds in a column of that name."""
    own = F.struct("place", "document", "start")
    return occurrences.join(first, "digest").where(own > F.col("first")).select("place", "document", "start", "length")


def _one_by_one(passages: DataFrame, width: int) -> DataFrame:
    """Strings in distinct ``passages`` that occur before, found by grouping all of them."""
    strings = passages.select(
        "first.place", "first.document", F.col("first.start").alias("from"), "passage",
        F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - width)).alias("offset"))
    strings = strings.select(
        F.unhex(F.md5(F.substring("passage", F.col("offset").cast("int") + 1, F.lit(width)))).alias("digest"),
        "place", "document", (F.col("from") + F.col("offset")).alias("start"), F.lit(width).cast("long").alias("length"))
    return _later(strings, strings.groupBy("digest").agg(F.min(F.struct("place", "document", "start")).alias("first")))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each text's spans and cut them out."""
    names = ["doc_id", "n_bytes", "spans", "kept"]
    kinds = [pa.int64(), pa.int64(), pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])), pa.binary()]
    for batch in batches:
        rows = []
        for doc_id, text, found in zip(*(batch.column(c) for c in ("doc_id", "bytes", "found"))):
            text, spans, parts, at = text.as_py(), [], [], 0
            for start, length in sorted((s["start"], s["length"]) for s in found.as_py() or []):
                if spans and start <= spans[-1]["end"]:
                    spans[-1]["end"] = max(spans[-1]["end"], start + length)
                else:
                    spans.append({"start": start, "end": start + length})
            for span in spans:
                parts.append(text[at : span["start"]])
                at = span["end"]
            rows.append((doc_id.as_py(), len(text), spans, b"".join([*parts, text[at:]])))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)


def remove_repeats(docs: DataFrame, width: int = WIDTH, shard_bytes: int = SHARD_BYTES, crowd: int = CROWD) -> DataFrame:
    """Remove from every text in ``docs`` (doc_id, text) the bytes of strings that occur earlier.

    A string is any ``width`` bytes of one text in UTF-8. It occurs earlier in a document with a
    smaller doc_id or further left in the same one; strings may overlap, and only the input counts,
    not what is left of it. Returns one row per input row: doc_id, n_bytes, spans (start and end of
    each removed run, in bytes) and kept (the remaining bytes, which may split a character).

    Null texts count as empty. Rows with a null doc_id come first; different texts under one
    doc_id count as documents in an arbitrary but fixed order, and equal rows as one document.
    Further columns are ignored.
    """
    keyed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("bytes"))
    keyed = keyed.withColumns({"place": F.coalesce("doc_id", F.lit(-(1 << 63))), "document": F.xxhash64("bytes")})
    texts = stored(keyed.select(F.unhex(F.md5("bytes")).alias("digest"), "place", "document", F.lit(0).cast("long").alias("start"),
                                F.length("bytes").cast("long").alias("length")).where(F.col("length") >= width), "repeats")
    originals = texts.groupBy("digest").agg(F.min(F.struct("place", "document", "start")).alias("first"))

    anchors = _anchors(keyed, width)
    repeated = (anchors.groupBy("anchor").agg(F.min("document").alias("low"), F.max("document").alias("high"))
                .where("low <> high").select("anchor"))
    wanted = anchors.join(repeated, "anchor", "left_semi").groupBy("document").agg(F.collect_set("anchor").alias("anchors"))
    wanted = stored(originals.select("first.place", "first.document").join(wanted, "document"), "repeats")
    passages = stored(_passages(keyed.join(wanted, ["place", "document"]).select("place", "document", "bytes", "anchors"), width),
                      "repeats")
    distinct = stored(passages.groupBy("digest").agg(
        F.min(F.struct("place", "document", "start")).alias("first"), F.first("length").alias("length"),
        F.first("anchor").alias("anchor"), F.first("passage").alias("passage")), "repeats")

    crowded = stored(distinct.groupBy("anchor").count().where(F.col("count") > crowd).select("anchor"), "repeats")
    found = _later(texts, originals).unionByName(_later(passages, distinct.select("digest", "first")))
    if not crowded.isEmpty():
        found = found.unionByName(_one_by_one(distinct.join(crowded, "anchor", "left_semi"), width))
        distinct = distinct.join(crowded, "anchor", "left_anti")
    sized = distinct.agg(F.sum("length")).first()[0] or 0
    meeting = (distinct.select("anchor", "first.*", "length", "passage")
               .repartition(max(1, -(-sized // (4 * shard_bytes))), "anchor").sortWithinPartitions("anchor"))
    found = found.unionByName(meeting.mapInArrow(lambda batches: _ordered_shards(batches, width, shard_bytes), _OCCURRENCE))
    spans = stored(found.groupBy("place", "document").agg(F.collect_list(F.struct("start", "length")).alias("found")), "repeats")
    return keyed.join(spans, ["place", "document"], "left").select("doc_id", "bytes", "found").mapInArrow(
        _kept, "doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")
