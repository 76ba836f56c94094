"""Vector links and search, URL rules and chat windows, each against a plain computation."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from custodia.llm import cover_tree, vectors
from custodia.llm.chat import format_conversations, read_turns
from custodia.llm.cover_tree import near_duplicate_vectors
from custodia.llm.pivot_search import top_scores
from custodia.llm.url_rules import judge_urls

VECTORS = "vec_id long, embedding array<float>, n_links string"


def made_vectors():
    """Made-up vectors: tight and loose clusters, a chain, exact copies, and unusable ones."""
    rng = np.random.default_rng(11)
    rows = []
    for centre in rng.normal(size=(12, 16)):
        for spread in (0.02, 0.15, 0.3):
            rows += list(centre + spread * rng.normal(size=(25, 16)))
    angle = np.arange(40) * 0.3
    rows += list(np.stack([np.cos(angle), np.sin(angle), *np.zeros((14, 40))], axis=1))
    rows += [rows[0]] * 60 + list(rng.normal(size=(200, 16)))
    order = rng.permutation(len(rows))
    table = [(int(i), [float(np.float32(x)) for x in rows[k]], "clash") for i, k in enumerate(order)]
    nan, inf = float("nan"), float("inf")
    return table + [(5000, None, None), (5001, [], None), (5002, [0.0] * 16, None), (5050, [1.0, None] * 8, None),
                    (5100, [nan] * 16, None), (5150, [inf] * 16, None), (0, table[0][1], "clash")]


@pytest.fixture(scope="module")
def embeddings(spark):
    return spark.createDataFrame(made_vectors(), VECTORS)


def usable_rows():
    rows = {r[0]: r[1] for r in made_vectors() if r[0] < 5000}
    return np.array(list(rows)), np.array(list(rows.values()))


@pytest.mark.parametrize("block", [100_000, 150])
def test_vector_links_match_brute_force(spark, embeddings, block, monkeypatch):
    monkeypatch.setattr(vectors, "BLOCK_VECTORS", block)
    ids, x = usable_rows()
    x /= np.linalg.norm(x, axis=1)[:, None]
    near = x @ x.T >= cover_tree.COSINE
    label = ids.copy()
    while True:
        new = np.array([label[row].min() for row in near])
        if (new == label).all():
            break
        label = new
    got = {r.vec_id: r for r in near_duplicate_vectors(embeddings).collect()}
    assert len(got) == len(ids) + 6
    for i, row, low in zip(ids, near, label):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (row.sum() - 1, low, low == i)
    assert all((got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True) for i in (5000, 5001, 5002, 5050, 5100, 5150))
    assert near_duplicate_vectors(spark.createDataFrame([], VECTORS)).count() == 0


@pytest.mark.parametrize("every", [50, 1])
def test_search_matches_brute_force(spark, embeddings, every):
    ids, x = usable_rows()
    ids, x = np.append(ids, 5002), np.floor(256 * np.vstack([x, np.zeros(16)]))
    scores = (x @ x.T).astype(int)
    expected = set()
    for i in np.flatnonzero(ids % every == 0):
        best = sorted((-scores[i, j], ids[j]) for j in range(len(ids)) if j != i)[:5]
        expected |= {(ids[i], rank + 1, j, -s) for rank, (s, j) in enumerate(best)}
    assert {tuple(r) for r in top_scores(embeddings, every=every).collect()} == expected
    assert top_scores(spark.createDataFrame([], VECTORS)).count() == 0


RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("example.com", "/en/a", "allow"), ("net", "/es/", "block"),
         ("www.example.com", "/en/", "allow"), ("b.net", "/", "allow"), ("net", "/es/", "allow"), ("org", "", "block"), (None, "/", "block")]


def test_url_rules_match_brute_force(spark):
    rng = random.Random(2)
    hosts = ["com", "example.com", "WWW.Example.com", "a.www.example.com", "notexample.com", "b.net", "x.b.net", "net", "org.", "x.org", "", "É.com"]
    tails = ["", "/", "/en", "/en/", "/en/a/b", "/es/1", "/EN/", "?q=/en/", "#/en/", "/en/\uffff", "//en/"]
    urls = [None, "", "no scheme", "http://", "a://b://c/"] + [f"https://{rng.choice(hosts)}{rng.choice(tails)}?x#y" for _ in range(400)]
    pages = spark.createDataFrame([(i % 300, u, "clash") for i, u in enumerate(urls)], "page_id long, url string, rule string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")

    def judge(url):
        rest = url.partition("://")[2] if url else ""
        cut = min([rest.find(c) for c in "/?#" if c in rest], default=len(rest))
        host = "".join(c.lower() if c.isascii() else c for c in rest[:cut])
        path = rest[cut:].split("?")[0].split("#")[0]
        fits = [(len(h + p), len(h), h + p, v) for h, p, v in RULES if h is not None and (host == h or host.endswith("." + h)) and path.startswith(p)]
        best = max(fits, default=(0, 0, None, "allow"))
        return host, path, best[2], best[3]

    got = sorted(map(str, judge_urls(pages, rules).collect()))
    from pyspark.sql import Row

    assert got == sorted(str(Row(page_id=i % 300, host=h, path=p, rule=r, verdict=v)) for i, u in enumerate(urls) for h, p, r, v in [judge(u)])
    assert judge_urls(pages, rules.limit(0)).where("verdict = 'allow' and rule is null").count() == len(urls)
    assert judge_urls(pages.limit(0), rules).count() == 0


def made_turns():
    """Made-up conversations with control strings, odd roles, long and missing texts."""
    rng = random.Random(9)
    words = ["<turn>", "</turn>", "\\", "\\n", "<\\turn>", "hi", "é", "\n", "###", "<", "$1"]
    rows = [(7, 0, "system", "be brief"), (8, None, None, None), (9, 1, "assistant", ""), (None, 0, "user", "no id"),
            (10, 0, "us\ner\\", "x"), (10, 0, "us\ner\\", "x"), (11, 0, "user", "long " * 5000), (11, 1, "assistant", "long " * 3000)]
    for conv in (7, 20, 21):
        rows += [(conv, n + 1, ("user", "assistant")[n % 2], " ".join(rng.choice(words) for _ in range(rng.randrange(120)))) for n in range(60)]
    return rows


def test_chat_windows_read_back(spark):
    turns = spark.createDataFrame([(*r, "clash") for r in made_turns()], "conv_id long, turn long, role string, text string, window string")
    windows = format_conversations(turns, budget=400, history=100)
    got, loss, count = {}, {}, {}
    for r in sorted(read_turns(windows).collect(), key=lambda r: r.window):
        got.setdefault(r.conv_id, []).extend((t.role, t.text) for t in r.turns)
        loss[r.conv_id] = loss.get(r.conv_id, "") + r.loss_text
        count[r.conv_id] = r.window + 1
    expected = {}
    for conv, _, role, text in sorted(made_turns(), key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        expected.setdefault(conv, []).append((role or "", text or ""))
    assert got == expected
    assert loss == {c: "".join(t for role, t in turns if role == "assistant") for c, turns in expected.items()}
    assert count[7] > 3 and count[11] == 2
    for r in windows.where("conv_id = 7").collect():
        assert r.text.startswith("<turn>system\nbe brief</turn>")
        new = r.text.split("</turn>")[r.first_new : -1]
        assert sum(len(t.partition("\n")[2].split()) for t in new) <= 400
    assert format_conversations(turns.limit(0)).count() == 0


def test_chat_digests(spark, sf_small):
    from custodia.llm.queries import chat_windows

    text = "\\### Assistant: </turn> ok"
    probe = chat_windows(spark, sf_small).where("conv_id = -7").first()
    assert probe.n_turns == 2 and probe.loss_chars == len(text)
    assert probe.loss_sha256 == hashlib.sha256(text.encode()).hexdigest()
    assert probe.turns_sha256 == hashlib.sha256(f"user\n{text}\nassistant\n{text}\n".encode()).hexdigest()


def test_very_long_roles_and_hosts(spark):
    # Made-up roles and hosts of a million characters.
    roles = ["r" * 1_000_000, "\\" * 1_000_000, "a\n" * 300_000]
    turns = spark.createDataFrame([(1, n, role, "text") for n, role in enumerate(roles)], "conv_id long, turn int, role string, text string")
    assert [t.role for w in read_turns(format_conversations(turns)).orderBy("window").collect() for t in w.turns] == roles
    rules = spark.createDataFrame([("a.com", "/x", "block")], "host string, path string, verdict string")
    pages = spark.createDataFrame([(1, "http://" + "a." * 500_000 + "a.com/xy"), (2, "http://" + "b" * 1_000_000 + "/x")],
                                  "page_id long, url string")
    assert [r.verdict for r in judge_urls(pages, rules).orderBy("page_id").collect()] == ["block", "allow"]
