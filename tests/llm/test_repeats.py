"""Suffix order and the removal of repeated strings, against brute force."""

from __future__ import annotations

import random

import numpy as np
import pytest

from custodia.llm import suffix_order as ordering
from custodia.llm.repeats import remove_repeats


def test_suffix_order_matches_sorting(monkeypatch):
    rng = random.Random(1)
    for size in [*range(60), 200, 400]:
        for kinds in (1, 2, 3, 40):
            monkeypatch.setattr(ordering, "SYMBOLS", rng.choice([3, 4096]))
            monkeypatch.setattr(ordering, "SCANNED", rng.choice([3, 1 << 16]))
            text = [rng.randint(1, kinds) for _ in range(size)] * rng.choice([1, 1, 4])
            # Short names go through recursion too, and queues through scratch files.
            order, common = ordering.suffix_order(np.array(text), rng.choice([0, 1 << 26]), rng.choice([0, 5, 1 << 20]))
            expected = sorted(range(len(text)), key=lambda i: text[i:])
            assert order.tolist() == expected
            for k in range(1, len(text)):
                a, b = text[expected[k - 1] :], text[expected[k] :]
                n = int(common[k])
                assert a[:n] == b[:n] and a[n : n + 1] != b[n : n + 1]


def odd_texts():
    """Made-up texts: null, empty, short, repeated runs, copies, near copies, shared passages and split characters."""
    rng = random.Random(8)

    def prose(n):
        return "".join(rng.choice(["ba", "ké", "東", "mi ", "to", ". "]) for _ in range(n))

    base, passage = prose(400), prose(60)
    rows = [(1, None), (2, ""), (3, "x" * 99), (4, "x" * 100), (5, "x" * 101), (6, "ab" * 300), (7, "ab" * 40), (None, base[:150])]
    rows += [(10 + i, base[: 40 * i] + prose(3) + base[40 * i :]) for i in range(9)]
    rows += [(30 + i, prose(50) + passage + prose(50)) for i in range(9)] + [(50, base), (50, base), (51, base), (9, base[5:])]
    return rows


def brute_force(rows, width):
    documents = sorted({((i is not None, i or 0), t or "") for i, t in rows})
    seen, kept = set(), {}
    for key, text in documents:
        data = text.encode()
        gone = np.zeros(len(data), bool)
        for at in range(len(data) - width + 1):
            if data[at : at + width] in seen:
                gone[at : at + width] = True
            seen.add(data[at : at + width])
        kept[key, text] = bytes(np.frombuffer(data, np.uint8)[~gone]), int((np.diff(gone.astype(int), prepend=0) == 1).sum())
    return [(i, len((t or "").encode()), *kept[(i is not None, i or 0), t or ""]) for i, t in rows]


@pytest.mark.parametrize("width,shard_bytes,crowd", [(100, 1 << 22, 1 << 15), (100, 500, 3), (30, 2000, 1 << 15)])
def test_removal_matches_brute_force(spark, width, shard_bytes, crowd):
    docs = spark.createDataFrame([(i, t, 0, b"") for i, t in odd_texts()], "doc_id long, text string, place int, bytes binary")
    got = remove_repeats(docs.repartition(3), width, shard_bytes, crowd).collect()
    got = [(r.doc_id, r.n_bytes, bytes(r.kept), len(r.spans)) for r in got]
    assert sorted(got, key=str) == sorted(brute_force(odd_texts(), width), key=str)


def test_removal_without_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeats(docs).count() == 0
