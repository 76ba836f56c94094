"""Vector columns as numpy matrices, and blocks of vectors as single rows."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from custodia.llm.groups import whole_groups

#: Most vectors in a block; a task holds two blocks.
BLOCK_VECTORS = 32_768
#: Vectors drawn by hash as reference points for keeping near vectors in one block.
PIVOTS = 64


def usable(vector: Column) -> Column:
    """True for vectors that are not null or empty and hold finite components only."""
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.coalesce(fine & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Rows of doubles from a list column; shorter vectors are filled up with zeros."""
    sizes = pc.list_value_length(column).to_numpy(zero_copy_only=False)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (sizes == width).all():
        return flat.reshape(-1, width)
    rows = np.zeros((len(sizes), width))
    rows[np.arange(width) < sizes[:, None]] = flat
    return rows


def block_count(df: DataFrame, rows: int) -> int:
    """Blocks for ``rows`` vectors: bounded in size, and enough of them to fill the cluster."""
    return max(-(-rows // BLOCK_VECTORS), min(-(-rows // 256), 2 * df.sparkSession.sparkContext.defaultParallelism))


def build_blocks(df: DataFrame, blocks: int, order: list[str], build: Callable[[pa.Table], dict]) -> DataFrame:
    """Deal rows into about ``blocks`` blocks by their ``cell`` and turn each into one row.

    Small neighbouring cells share a block; a large one is split by the rows' ``key``. ``build``
    gets a block's rows, sorted by ``order``, and returns its content. Returns (block, summary,
    content), where the content's entry ``summary`` is an array of doubles small enough to plan with.
    """
    counts = dict(df.groupBy("cell").count().collect())  # at most one per pivot
    most = max(1, -(-sum(counts.values()) // blocks))
    first, parts, number, room = {}, {}, -1, 0
    for cell in sorted(counts):
        parts[cell] = -(-counts[cell] // most)
        if counts[cell] > room:
            number, room = number + 1, most
        first[cell] = number
        room -= counts[cell]
        if parts[cell] > 1:
            number, room = number + parts[cell] - 1, 0

    def of_cell(values: dict[int, int]) -> Column:
        return F.array(*[F.lit(values.get(c, 0)) for c in range(max(counts, default=0) + 1)])[F.col("cell")]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in whole_groups(batches, "block"):
            content = build(rows.combine_chunks())
            yield pa.RecordBatch.from_arrays(
                [rows.column("block")[:1].combine_chunks(), pa.array([content["summary"]], pa.list_(pa.float64())),
                 pa.array([pickle.dumps(content, protocol=5)], pa.binary())], ["block", "summary", "content"])

    block = of_cell(first) + F.pmod("key", of_cell(parts)).cast("int")
    return (df.withColumn("block", block).repartition("block").sortWithinPartitions("block", *order)
            .mapInArrow(pack, "block int, summary array<double>, content binary"))


def meet(pairs: list[tuple[int, int]], left: DataFrame, right: DataFrame) -> DataFrame:
    """One row, and one task, for each pair of blocks: (a, b, left, right) with their contents."""
    return (left.sparkSession.createDataFrame(pairs, "a int, b int")
            .join(left.select("block", "content").toDF("a", "left"), "a")
            .join(right.select("block", "content").toDF("b", "right"), "b")
            .repartition(len(pairs)))
