"""Near-duplicate documents by circulant MinHash and exact Jaccard similarity.

A document is the set of its five-word shingles. One permutation of the 32-bit universe scatters
the shingles; a second one, shifted circularly once per coordinate, gives every coordinate of the
signature as a minimum. Documents that agree in a band of coordinates are compared by whole
signatures, and what may be similar is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from custodia.llm.components import components
from custodia.llm.groups import in_blocks, whole_groups
from custodia.llm.shingles import mix64, shingle_set
from custodia.llm.storage import stored

#: Links: 100 * intersection >= PERCENT * union.
PERCENT = 75
#: 24 bands of 3 coordinates: two sets at the threshold miss every band with probability 2e-6.
BANDS, ROWS = 24, 3
#: Share of equal coordinates from which a pair is confirmed on full sets. At the threshold
#: the share is 0.75 with a standard deviation of 0.05.
LIKELY = 0.5
#: Most members that one task compares.
TASK_MEMBERS = 8192
#: Most bytes of full shingle sets that one task compares, on average over a group's tasks.
TASK_BYTES = 1 << 26

_SHIFTS = (np.arange(BANDS * ROWS, dtype=np.uint64) * np.uint64(0x9E3779B1)).astype(np.uint32)[:, None]


def signature(shingles: np.ndarray) -> np.ndarray:
    """Circulant MinHash coordinates of a non-empty set of 64-bit shingle hashes."""
    lowest = np.full(len(_SHIFTS), 0xFFFFFFFF, np.uint32)
    scattered = mix64(shingles + np.uint64(1)).astype(np.uint32)
    for at in range(0, len(scattered), 2048):
        x = scattered[None, at : at + 2048] + _SHIFTS  # the circular shift
        t = x >> np.uint32(16)
        x ^= t
        x *= np.uint32(0x7FEB352D)
        np.right_shift(x, np.uint32(15), out=t)
        x ^= t
        x *= np.uint32(0x846CA68B)
        np.right_shift(x, np.uint32(16), out=t)
        x ^= t
        np.minimum(lowest, x.min(axis=1), out=lowest)
    return lowest


def _key(shingles: bytes) -> bytes:
    """Digest that only equal shingle sets share."""
    return hashlib.md5(shingles, usedforsecurity=False).digest()


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, keys, bands, bytes_ = [], [], [], []
        for text in batch.column("text"):
            shingles = shingle_set(text.as_py())
            sizes.append(len(shingles))
            if not len(shingles):
                keys.append(None)
                bands.append(None)
                bytes_.append(None)
                continue
            coordinates = signature(shingles)
            rows = coordinates.reshape(BANDS, ROWS).astype(np.uint64)
            band = np.arange(BANDS, dtype=np.uint64)
            for i in range(ROWS):
                band = mix64(band * np.uint64(0x9E3779B97F4A7C15) + rows[:, i])
            keys.append(_key(shingles.tobytes()))
            bands.append(band.view(np.int64))
            bytes_.append(coordinates.astype(np.uint8).tobytes())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(bands, pa.list_(pa.int64())), pa.array(bytes_, pa.binary())],
            ["doc_id", "n_shingles", "set_key", "bands", "coordinates"])


def _spanning_links(count: int, near: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that join the same items as all near pairs among ``count`` items would.

    Items are visited breadth-first; each is compared with those not yet reached only, so a
    large group of copies costs little more than one comparison per member.
    """
    links, left = [], np.arange(count)
    while len(left):
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            item = queue.pop()
            hit = near(item, left)
            reached = left[hit]
            links += [(item, int(x)) for x in reached]
            queue += reached.tolist()
            left = left[~hit]
    return links


def _linked(keys: list[bytes], links: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([keys[a] for a, _ in links], pa.binary()),
                                       pa.array([keys[b] for _, b in links], pa.binary())], ["a", "b"])


def _likely_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of one band bucket whose signatures agree in enough coordinates."""
    keys: list[bytes] = []
    links: list[tuple[int, int]] = []
    for group in whole_groups(batches, "task"):
        own = group.column("set_key").to_pylist()
        rows = np.frombuffer(b"".join(group.column("coordinates").to_pylist()), np.uint8).reshape(len(own), -1)
        least = int(LIKELY * rows.shape[1])
        found = _spanning_links(len(own), lambda i, rest: (rows[rest] == rows[i]).sum(axis=1) >= least)
        links += [(a + len(keys), b + len(keys)) for a, b in found]
        keys += own
        if len(keys) > 10_000:
            yield _linked(keys, links)
            keys, links = [], []
    yield _linked(keys, links)


def _confirmed_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of one candidate cluster whose full shingle sets are similar enough."""
    for group in whole_groups(batches, "task"):
        keys = group.column("set_key").to_pylist()
        sets = [np.frombuffer(s, np.uint64) for s in group.column("shingles").to_pylist()]
        sizes = np.array([len(s) for s in sets])
        # All sets as one list of (shingle, owner), sorted: a shingle's owners lie together.
        shingles, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
        order = np.argsort(shingles, kind="stable")
        shingles, owners = shingles[order], owners[order]

        def near(item: int, rest: np.ndarray) -> np.ndarray:
            start = np.searchsorted(shingles, sets[item], "left")
            counts = np.searchsorted(shingles, sets[item], "right") - start
            at = np.repeat(start - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
            common = np.bincount(owners[at], minlength=len(sets))[rest]
            return 100 * common >= PERCENT * (sizes[rest] + sizes[item] - common)

        yield _linked(keys, _spanning_links(len(sets), near))


def _shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sets = [shingle_set(t.as_py()).tobytes() for t in batch.column("text")]
        # A doc_id may have further rows with other texts.
        right = [_key(s) == k for s, k in zip(sets, batch.column("set_key").to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column("cluster"), batch.column("set_key"), pa.array(sets, pa.binary())],
                                         ["cluster", "set_key", "shingles"]).filter(pa.array(right, pa.bool_()))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Groups of near-duplicates in ``docs`` (doc_id, text), linked at a Jaccard similarity of 0.75.

    Returns one row per input row: doc_id, n_shingles, component_id (the smallest doc_id in the
    group) and kept (doc_id = component_id). A text with fewer than five words is one shingle. A
    null text, or one without words, has none, is linked with nothing and is kept. Rows that
    share a doc_id are compared by their texts; further columns are ignored.

    Equal sets are merged first, so exact copies cost one row each. Two links suffice to place a
    copy in its group, so groups yield spanning links, never all their pairs.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    sketches = stored(docs.mapInArrow(
        _sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>, coordinates binary"), "minhash")
    classes = stored(sketches.where("set_key is not null").groupBy("set_key").agg(
        F.min("doc_id").alias("first_id"), F.min_by("bands", "doc_id").alias("bands"),
        F.min_by("coordinates", "doc_id").alias("coordinates")), "minhash")

    banded = classes.select("set_key", "coordinates", F.explode("bands").alias("band"))
    meeting = in_blocks(banded, "band", "set_key", TASK_MEMBERS)
    likely = (meeting.select("task", "set_key", "coordinates").repartition("task").sortWithinPartitions("task")
              .mapInArrow(_likely_links, "a binary, b binary"))
    clusters = components(likely).withColumnsRenamed({"node": "set_key", "component": "cluster"})

    # Only the texts of candidates are read again, one for each distinct set.
    wanted = clusters.join(classes.select("set_key", "first_id"), "set_key")
    texts = (sketches.select("doc_id", "set_key").join(wanted.withColumnRenamed("first_id", "doc_id"), ["set_key", "doc_id"])
             .distinct())
    candidates = (docs.join(texts, "doc_id").select("cluster", "set_key", "text")
                  .mapInArrow(_shingled, "cluster binary, set_key binary, shingles binary"))
    # A long text takes the place of several members.
    weight = F.ceil(F.length("shingles") * F.lit(TASK_MEMBERS / TASK_BYTES))
    compared = in_blocks(stored(candidates.withColumn("weight", weight), "minhash"), "cluster", "set_key", TASK_MEMBERS, "weight")
    links = (compared.select("task", "set_key", "shingles").repartition("task").sortWithinPartitions("task")
             .mapInArrow(_confirmed_links, "a binary, b binary"))
    groups = components(links).withColumnRenamed("node", "set_key")

    named = classes.select("set_key", "first_id").join(groups, "set_key", "left")
    smallest = named.where("component is not null").groupBy("component").agg(F.min("first_id").alias("component_id"))
    named = named.join(smallest, "component", "left").select(
        "set_key", F.coalesce("component_id", "first_id").alias("component_id"))
    result = sketches.select("doc_id", "n_shingles", "set_key").join(named, "set_key", "left")
    component = F.coalesce("component_id", "doc_id")
    return result.select("doc_id", "n_shingles", component.alias("component_id"),
                         F.coalesce(F.col("doc_id") == component, F.lit(True)).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates, the one with the smallest doc_id.

    All columns stay. Of rows repeated under one doc_id one is kept. Rows without a doc_id, or
    without words under an id of their own, stay.
    """
    found = near_duplicates(docs).groupBy("doc_id").agg(F.max("kept").alias("kept"), F.count("*").alias("n"))
    found = stored(found.where("doc_id is not null and (not kept or n > 1)"), "minhash")
    repeated = docs.join(found.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").unionByName(repeated).select(docs.columns)
