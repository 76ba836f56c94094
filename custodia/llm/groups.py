"""Whole groups of rows out of sorted Arrow batches, and large groups split into block pairs."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Cut batches sorted by a non-null ``key`` column into one table per key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key)
        changes = pc.not_equal(keys.slice(1), keys.slice(0, len(keys) - 1)).to_numpy(zero_copy_only=False)
        cuts = [0, *(np.flatnonzero(changes) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if held and held[-1].column(key)[0] != keys[start]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
    if held:
        yield pa.Table.from_batches(held)


def in_blocks(members: DataFrame, group: str, member: str, most: int, weight: str | None = None) -> DataFrame:
    """Bring any two members of one group together in some task of bounded size.

    Groups of one are left out. A group of more than ``most`` members is dealt into blocks, and
    every pair of its blocks becomes a task of its own. A member counts as many times as its
    integer column ``weight`` says, or once. Adds ``task``, a hash that rows to be
    compared share; a group's rows appear once per block of their group.
    """
    sizes = members.groupBy(group).agg(F.count("*").alias("n"), F.sum(weight or F.lit(1)).alias("weight")).where("n > 1").select(
        group, F.ceil(F.col("weight") / F.lit(max(1, most // 2))).alias("blocks"))
    sizes = sizes.withColumn("blocks", F.when(F.col("blocks") <= 2, 1).otherwise(F.col("blocks")))
    own = F.pmod(F.xxhash64(member), F.col("blocks"))
    # With several blocks, a block meets itself in the tasks it shares with the others.
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0).cast("long"))).otherwise(
        F.filter(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1), lambda b: b != F.col("own")))
    return (members.join(sizes, group).withColumn("own", own).withColumn("other", F.explode(others))
            .withColumn("task", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
            .drop("blocks", "own", "other"))
