"""The corpus pipeline, stage by stage, on small made-up documents and without any."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

import corpus_pipeline
from custodia.llm.storage import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long, piece string"


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: two languages, missing labels, no letters, copies, a credential and repeated rows."""
    rng = random.Random(6)
    words = {"en": "the water of this river runs down to an old mill near our town".split(),
             "es": "el agua de este río baja hasta un viejo molino cerca del pueblo".split()}
    table = []
    for i in range(80):
        lang = "en" if i % 2 else "es"
        text = " ".join(rng.choice(words[lang]) for _ in range(60))
        table.append([i, text, lang if i % 5 else None, f"s{i % 3}" if i % 7 else None, len(text), "clash"])
    table.append([200, table[3][1], "en", "s0", 1, None])
    table.append([201, table[4][1] + " fin", "es", "s1", 1, None])
    table.append([202, "password is kX9#vQ2m!z for " + " ".join(rng.choice(words["en"]) for _ in range(50)), "en", "s0", 1, None])
    table += [[203, None, None, None, None, None], [204, "", "en", "s0", 0, None], [205, "123 456", "en", "s0", 7, None], table[10]]
    return table


def test_every_stage_does_its_work(spark, rows):
    docs = spark.createDataFrame(rows, DOCS)
    kept = []
    for name, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, ""), "test")
        kept.append(docs)
        if name != "pack sequences":
            assert docs.columns == DOCS.replace(",", "").split()[::2], name
    identified, distinct, masked, mixed, packed = (d.collect() for d in kept)

    assert Counter(r.doc_id for r in identified) == Counter(r[0] for r in rows if r[0] < 203)
    assert {r.lang for r in identified if r.doc_id < 200} == {"en", "es"}
    assert all(r.lang == ("en" if r.doc_id % 2 else "es") for r in identified if r.doc_id < 80)
    assert sorted(r.doc_id for r in distinct) == [*range(80), 202]
    assert {r.doc_id for r in masked} == {r.doc_id for r in distinct}
    before = {r.doc_id: r.text for r in distinct}
    assert {r.doc_id for r in masked if r.text != before[r.doc_id]} == {202}
    assert next(r for r in masked if r.doc_id == 202).text.startswith("password is [SECRET] for ")
    taken, held = Counter(), Counter()
    for table, words in ((mixed, taken), (masked, held)):
        for r in table:
            words[r.source] += len(r.text.split())
    assert sum(taken.values()) == pytest.approx(1.5 * sum(held.values()), rel=0.01)
    assert all(taken[s] <= 2 * held[s] for s in held)
    assert sorted({r.doc_id for r in packed}) == sorted({r.doc_id for r in mixed})
    ends = defaultdict(int)
    for r in sorted(packed, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends[r.sequence_id]
        ends[r.sequence_id] += r.length
    assert max(ends.values()) <= 2048


def test_run_reads_the_folders_documents(spark, rows, scratch):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() > 80
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/none/documents.parquet")
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0
