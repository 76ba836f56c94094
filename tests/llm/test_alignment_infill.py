"""Tokenizer alignment and fill-in-the-middle against plain computations."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from custodia.llm.alignment import align_tokens
from custodia.llm.infill import UnitIndex, fill_in_middle, restored

DOCS = "doc_id long, text string, n long, run string, form string"


def odd_texts():
    """Made-up texts: null, empty, markers, special tokens, rare scripts, repeated rows and a very long one."""
    rng = random.Random(5)
    words = ["the", "water", "été", "naïve", "東京", "👩‍🚀", "don't", "<|endoftext|>", "<s>", "x\u0000y", "3.14", "▁", "  ", "\n"]
    rows = [(1, None), (2, ""), (3, " "), (4, "a"), (5, "<P>kept plain"), (6, "broken < P><S"), (7, "é" * 9000), (None, "no id")]
    rows += [(10 + i, " ".join(rng.choice(words) for _ in range(rng.randrange(1, 40)))) for i in range(60)]
    rows += [(500, "copy of a row"), (500, "copy of a row"), (501, " ".join(f"w{i % 997}" for i in range(30_000)))]
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, 1, "clash", "clash") for i, t in odd_texts()], DOCS).repartition(3)


@pytest.fixture(scope="module")
def paths():
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")


def brute_alignment(paths):
    """Per text: ids of both sides, groups as text and links, all token by token."""
    import sentencepiece
    from tokenizers import Tokenizer

    a_side, b_side = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    a_side.encode_special_tokens = True
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    decode = {chr(b): b for b in printable}
    decode |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    found = []
    for doc_id, text in odd_texts():
        a = a_side.encode(" " + (text or ""), add_special_tokens=False).ids
        b = b_side.encode(text or "")
        a_bytes = [bytes(decode[c] for c in a_side.id_to_token(i)) for i in a]
        b_bytes = [bytes([int(p[3:5], 16)]) if b_side.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, b_side.id_to_piece(i)) for i in b)]
        whole = (" " + (text or "")).encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            found.append((doc_id, 0, 0, "", Counter()))
            continue
        groups, links, x, y = [], Counter(), 0, 0
        end_a = end_b = 0
        left, right = [], []
        while x < len(a) or y < len(b):
            if end_a <= end_b:
                end_a += len(a_bytes[x])
                left.append(a[x])
                x += 1
            else:
                end_b += len(b_bytes[y])
                right.append(b[y])
                y += 1
            if end_a == end_b:
                groups.append(",".join(map(str, left)) + "|" + ",".join(map(str, right)))
                left, right = [], []
        spans = []
        for ids, parts in ((a, a_bytes), (b, b_bytes)):
            at, own = 0, []
            for i, p in zip(ids, parts):
                own.append((at, at + len(p), i))
                at += len(p)
            spans.append(own)
        start = 0
        for s, e, i in spans[0]:
            while spans[1][start][1] <= s:
                start += 1
            at = start
            while at < len(spans[1]) and spans[1][at][0] < e:
                links[i, spans[1][at][2]] += 1
                at += 1
        found.append((doc_id, len(a), len(b), ";".join(groups), links))
    return found


@pytest.mark.parametrize("run_links,merged_runs", [(1 << 21, 512), (300, 2)])
def test_alignment_matches_brute_force(docs, paths, run_links, merged_runs):
    expected = brute_alignment(paths)
    holders = Counter(pair for *_, links in expected for pair in links)
    best = defaultdict(int)
    for (a, _), n in holders.items():
        best[a] = max(best[a], n)
    want = []
    for doc_id, n_a, n_b, groups, links in expected:
        want.append((doc_id, n_a, n_b, groups.count(";") + 1 if groups else 0, sum(links.values()),
                     sum(m for p, m in links.items() if holders[p] == best[p[0]]),
                     sum(m * holders[p] for p, m in links.items()),
                     hashlib.sha256(groups.encode()).hexdigest() if groups else "", groups))
    got = [tuple(r) for r in align_tokens(docs, *paths, run_links=run_links, merged_runs=merged_runs).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def test_alignment_of_no_documents(docs, paths):
    assert align_tokens(docs.where("false"), *paths).count() == 0
    assert align_tokens(docs.where("text is null"), *paths).select("n_links", "n_best").first() == (0, 0)


def test_infill_matches_slices_and_reads_back(docs):
    got = fill_in_middle(docs).select("*", restored(F.col("output"), F.col("form")).alias("back")).collect()
    want = []
    for doc_id, text in odd_texts():
        text = text or ""
        h = hashlib.sha256(f"1:{'' if doc_id is None else doc_id}".encode()).hexdigest()
        h = [int(h[i : i + 8], 16) for i in range(0, 32, 8)]
        low, high = sorted(x % (len(text) + 1) for x in h[:2])
        p, m, s = text[:low], text[low:high], text[high:]
        if not text or any(t in text for t in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
            want.append((doc_id, len(text), "plain", None, None, text, text))
        elif h[3] % 100 < 20:
            want.append((doc_id, len(text), "spm", len(p), len(m), f"<S>{s}<P>{p}<M>{m}", text))
        else:
            want.append((doc_id, len(text), "psm", len(p), len(m), f"<P>{p}<S>{s}<M>{m}", text))
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)
    assert {r.form for r in got} == {"plain", "psm", "spm"}
    assert fill_in_middle(docs.where("false")).count() == 0


@pytest.mark.parametrize("unit", ["characters", "words", "lines"])
def test_unit_index_finds_every_boundary(unit):
    text = "  été one\n\ntwo 東京\tlast  \nx"
    data = text.encode()
    starts = {"characters": range(len(text)), "words": [0, *(i for i in range(1, len(text)) if not text[i].isspace() and text[i - 1].isspace())],
              "lines": [0, *(i + 1 for i in range(len(text) - 1) if text[i] == "\n")]}[unit]
    ends = [*starts, len(text)]
    for block in (1, 2, 7, 4096):
        index = UnitIndex(data, unit, block)
        assert index.units == len(ends) - 1
        assert [index.after(k) for k in range(len(ends))] == [(len(text[:e].encode()), e) for e in ends]
    assert UnitIndex(b"", unit).after(0) == (0, 0)
