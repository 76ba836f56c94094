"""Exact nearest neighbours by integer inner product, over a pivot-distance index.

One more component, the root of what a vector lacks of the greatest length, gives all vectors
the same length. The highest inner product is then the smallest distance, and the triangle
inequality applies. Every vector is keyed by its nearest pivot and its distance to it. A query
expands the annuli around its own distance first and leaves out those that cannot hold a better
score than its worst one so far.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.llm.storage import stored
from custodia.llm.vectors import PIVOTS, block_count, build_blocks, matrix, meet, usable

SCALE = 256
#: Vectors of one annulus: the unit in which a sorted block is expanded.
ANNULUS = 512
QUERY_BLOCK = 8192


def _lifted(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with the component that brings them to the squared length ``longest``."""
    lacks = np.sqrt(np.maximum(0, longest - (vectors**2).sum(axis=1)))
    return np.hstack([vectors, lacks[:, None]])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    squares = (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * (a @ b.T)
    return np.sqrt(np.maximum(0, squares))


def search_block(block: dict, queries: np.ndarray, own: np.ndarray, to_pivot: np.ndarray, longest: float,
                 bound: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Best ``k`` (score, vec_id) of one block for each query; unused places score -inf.

    ``to_pivot`` has each query's distance to every pivot and ``bound`` a score that its last
    place is known to reach.
    """
    scores = np.full((len(queries), k), -np.inf)
    ids = np.full((len(queries), k), np.iinfo(np.int64).max)
    lengths = (queries**2).sum(axis=1)
    cuts = block["cuts"]
    gaps = []
    for start, end in zip(cuts[:-1], cuts[1:]):
        to = to_pivot[:, block["pivot"][start]]
        gaps.append(np.maximum(0, np.maximum(block["distance"][start] - to, to - block["distance"][end - 1])))
    # The highest score an annulus can hold: distance >= gap.
    highest = [(lengths + longest - gap**2) / 2 + 1e-6 * (lengths + longest) for gap in gaps]
    for i in np.argsort([gap.mean() for gap in gaps], kind="stable"):
        active = np.flatnonzero(highest[i] >= np.maximum(bound, scores[:, -1]))
        if not len(active):
            continue
        start, end = cuts[i], cuts[i + 1]
        found = queries[active] @ block["vectors"][start:end].T.astype(np.float64)
        names = np.broadcast_to(block["ids"][start:end], found.shape)
        found = np.where(names == own[active, None], -np.inf, found)
        # Few annuli improve a query: drop what is below its last place before sorting.
        better = np.flatnonzero(found.max(axis=1) >= scores[active, -1])
        rows = active[better]
        merged = np.hstack([scores[rows], found[better]])
        named = np.hstack([ids[rows], names[better]])
        order = np.lexsort((named, -merged), axis=1)[:, :k]
        scores[rows] = np.take_along_axis(merged, order, axis=1)
        ids[rows] = np.take_along_axis(named, order, axis=1)
    return scores, ids


def top_scores(embeddings: DataFrame, every: int = 50, k: int = 5) -> DataFrame:
    """For each vector whose vec_id is divisible by ``every``, the ``k`` best others.

    Components x count as floor(256 * x); the score is their inner product, ties go to the
    smaller vec_id. Returns query_id, rank (from 1), vec_id and score. Null and empty vectors and
    those with a null or non-finite component take no part; rows repeated whole count once; rows
    under the query's id are not its candidates; of different vectors under one id each is a
    candidate, and as queries they share one list; shorter vectors are filled up with zeros. All
    rows are indexed.
    """
    spark = embeddings.sparkSession
    valid = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    valid = valid.where("vec_id is not null").where(usable(F.col("vector"))).distinct().withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * SCALE).cast("double")))
    valid = stored(valid.withColumn("key", F.xxhash64("vector", "vec_id")), "pivot-search")
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    count, width, longest = valid.agg(F.count("*"), F.max(F.size("vector")), F.max(square)).first()
    if not count:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    pivots = _lifted(matrix(valid.select("vector").orderBy("key", "vec_id").limit(PIVOTS).toArrow()
                            .column("vector").combine_chunks(), width), longest)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = _distances(_lifted(matrix(batch.column("vector"), width), longest), pivots)
            nearest = apart.argmin(axis=1)
            yield (batch.append_column("cell", pa.array(nearest.astype(np.int32)))
                   .append_column("distance", pa.array(apart[np.arange(len(apart)), nearest])))

    def build(rows: pa.Table) -> dict:
        pivot = rows.column("cell").to_numpy()
        cuts = np.union1d(np.flatnonzero(np.diff(pivot)) + 1, np.arange(0, len(pivot), ANNULUS))
        vectors = matrix(rows.column("vector").combine_chunks(), width)
        small = vectors.astype(np.int16 if np.abs(vectors).max() < 2**15 else np.float64)
        return {"summary": [], "ids": rows.column("vec_id").to_numpy(), "pivot": pivot, "vectors": small,
                "distance": rows.column("distance").to_numpy(), "cuts": [*cuts.tolist(), len(pivot)]}

    keyed = stored(valid.mapInArrow(place, "vec_id long, vector array<double>, key long, cell int, distance double"),
                   "pivot-search")
    index = stored(build_blocks(keyed, block_count(valid, count), ["cell", "distance", "vec_id"], build), "pivot-search")

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries of a block, each with the last of its best scores in that block as a bound."""
        for batch in batches:
            for content in batch.column("content"):
                block = pickle.loads(content.as_buffer())
                asked = np.flatnonzero(block["ids"] % every == 0)
                for at in range(0, len(asked), QUERY_BLOCK):
                    own = asked[at : at + QUERY_BLOCK]
                    vectors, ids = block["vectors"][own].astype(np.float64), block["ids"][own]
                    scores, _ = search_block(block, vectors, ids, to_pivots(vectors), longest,
                                             np.full(len(own), -np.inf), k)
                    yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(list(vectors), pa.list_(pa.float64())),
                                                      pa.array(scores[:, -1])], ["vec_id", "vector", "bound"])

    def to_pivots(vectors: np.ndarray) -> np.ndarray:
        return _distances(np.hstack([vectors, np.zeros((len(vectors), 1))]), pivots)

    queries = stored(index.mapInArrow(ask, "vec_id long, vector array<double>, bound double")
                     .withColumn("cell", F.lit(0)).withColumn("key", F.xxhash64("vec_id")), "pivot-search")
    asked = queries.count()
    if not asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    groups = stored(build_blocks(queries, -(-asked // QUERY_BLOCK), ["vec_id"], lambda rows: {
        "summary": [], "ids": rows.column("vec_id").to_numpy(), "bound": rows.column("bound").to_numpy(),
        "vectors": matrix(rows.column("vector").combine_chunks(), width)}), "pivot-search")
    pairs = [(a.block, b.block) for b in groups.select("block").collect() for a in index.select("block").collect()]

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch.column("left"), batch.column("right")):
                block, q = pickle.loads(left.as_buffer()), pickle.loads(right.as_buffer())
                scores, ids = search_block(block, q["vectors"], q["ids"], to_pivots(q["vectors"]), longest, q["bound"], k)
                row, place = np.nonzero((scores >= q["bound"][:, None]) & np.isfinite(scores))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(q["ids"][row]), pa.array(ids[row, place]), pa.array(scores[row, place].astype(np.int64))],
                    ["query_id", "vec_id", "score"])

    found = meet(pairs, index, groups).mapInArrow(answer, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
