"""Credentials in whole texts: known formats, and values that would be hard to guess.

Three patterns find key assignments, cloud access keys and long hexadecimal strings. In a
credential context (``password is …``) any other value is judged by the number of guesses an
attacker needs. A dynamic programme splits the value into dictionary words, dates, repeats,
keyboard walks and brute-force spans at the least total cost. The dictionary ranks the words of
the whole corpus by the texts that hold them, so prose after a credential word is cheap to guess.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections import ChainMap, Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from custodia.llm.storage import stored

ASSIGN = re.compile(r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
CONTEXT = re.compile(r"""(?ai)\b(?:pass(?:word|wd|code|phrase)?|pwd|secret|token|api[ _-]?key|credentials?)\b["']?"""
                     r"""[ \t]*(?:[:=]|\bis\b)[ \t]*(?:(["'])(\S+?)\1|["']?(\S+))""")
#: What follows an unquoted value without belonging to it.
BEHIND = re.compile(r"""(?:</[^<>\s]*>|[.,;:!?)\]}>"'])+\Z""")
KINDS = ("assign", "access", "hex", "guess")

#: Common words and names in passwords, most frequent first.
COMMON_WORDS = ("password pass admin welcome login master letmein secret user test root guest love hello monkey "
                "dragon sunshine princess football baseball shadow michael jordan hunter summer winter spring "
                "autumn changeme default access token server manager example").split()
#: What prose says of credentials, for corpora too small to teach it.
ABOUT_CREDENTIALS = ("required incorrect invalid correct wrong missing expired optional needed changed stored encrypted "
                     "hashed protected unknown case-sensitive").split()
#: Most widespread words of a corpus, broadcast as the dictionary: a few MB. Others are looked up by joins.
DICTIONARY = 1 << 17
LONGEST_WORD = 32
WORD = re.compile(r"[^\W\d_]+(?:-[^\W\d_]+)*")
#: Letters and punctuation of scripts that put no spaces between words.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3000-\u30ff\u3400-\u9fff\uff01-\uff0f\uff1a-\uff1f]")
KEYBOARD_ROWS = ("1234567890", "qwertyuiop", "asdfghjkl", "zxcvbnm")
DATE = re.compile(r"(?:19|20)\d\d(?:[-/.]?(?:0[1-9]|1[0-2])(?:[-/.]?(?:0[1-9]|[12]\d|3[01]))?)?"
                  r"|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d")
#: log10 of the guesses from which a value counts as a secret.
HARD = 8.0
_RANK = {w: i + 1 for i, w in enumerate(COMMON_WORDS + ABOUT_CREDENTIALS)}
_PLAIN = str.maketrans("@4310$57!", "aaeiossti")
_WALKS = [r for row in KEYBOARD_ROWS for r in (row, row[::-1])]


def _values(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of every value in a credential context.

    A quoted value ends at its closing quote, any other one at white space, less the punctuation before it.
    """
    for m in CONTEXT.finditer(text):
        if m[1]:
            yield m.span(2)
        elif value := BEHIND.sub("", m[3]):
            yield m.start(3), m.start(3) + len(value)


def _words(text: str | None) -> set[str]:
    """Words of a text in lower case, hyphenated ones also in parts, without those in possible credentials."""

    def parts(run: str) -> set[str]:
        found = set(WORD.findall(run))
        return found.union(*(w.split("-") for w in found if "-" in w))

    lower = (text or "").lower()
    return parts(lower) - parts(" ".join(lower[start:end] for start, end in _values(lower)))


def word_counts(docs: DataFrame) -> DataFrame:
    """Words of at least two texts in ``docs`` (text), and the number of texts that hold them: (word, n).

    A word of a single text may be a secret itself, so it is left out.
    """

    def table(totals: Counter[str]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(totals.keys(), pa.string()), pa.array(totals.values(), pa.int64())],
                                          ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text"):
                totals.update(w for w in _words(text.as_py()) if 2 <= len(w) <= LONGEST_WORD)
                if len(totals) > 200_000:
                    yield table(totals)
                    totals.clear()
        yield table(totals)

    return (docs.select(F.col("text").cast("string")).mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).where("n > 1"))


def word_ranks(counts: DataFrame) -> dict[str, int]:
    """Rank of the most widespread words in ``counts`` (word, n).

    Common words in passwords keep their own rank where it is better.
    """
    top = counts.orderBy(F.desc("n"), "word").limit(DICTIONARY).toArrow()
    ranks = {w: i + 1 for i, w in enumerate(top.column("word").to_pylist())}
    return ranks | {w: min(rank, ranks.get(w, rank)) for w, rank in _RANK.items()}


def guess_cost(value: str, enough: float = math.inf, ranks: dict[str, int] = _RANK) -> float:
    """log10 of the fewest guesses that reach ``value`` over all its segmentations, at most ``enough``.

    ``ranks`` is the dictionary. Scripts without spaces have no words to look up; their letters
    cost nothing, so the rest of the value decides.
    Beginnings that cost ``enough`` are not continued, so a long random value is judged by its first characters.
    """
    lower, n = value.lower(), len(value)
    plain = lower.translate(_PLAIN)
    alphabet = sum(size for size, seen in (
        (10, any(c.isdigit() for c in value)), (26, any(c.islower() for c in value)),
        (26, any(c.isupper() for c in value)), (33, any(not c.isalnum() for c in value))) if seen) or 26
    per_char = math.log10(alphabet)
    best, reached = {0: 0.0}, 0
    #: By length of the repeated unit and place in it: start and end of the last run of repeats.
    runs: dict[tuple[int, int], tuple[int, int]] = {}
    for start in range(n):
        if start > reached:
            return enough
        here = best.get(start, enough)
        if here >= enough:
            continue

        def offer(end: int, cost: float) -> None:
            nonlocal reached
            if here + cost < best.get(end, enough):
                best[end] = here + cost
                reached = max(reached, end)

        if UNSPACED.match(value, start):
            offer(start + 1, 0.0)
            continue
        offer(start + 1, per_char)
        for size in range(2, min(LONGEST_WORD, n - start) + 1):
            for text, extra in ((lower, 0.0), (plain, 0.5)):
                if rank := ranks.get(text[start : start + size]):
                    offer(start + size, math.log10(1 + rank) + extra
                          + 0.3 * (value[start : start + size] != lower[start : start + size]))
        dated = DATE.match(value, start)
        if dated:
            offer(dated.end(), math.log10(365 * 100))
        for unit in range(1, min(8, (n - start) // 2) + 1):
            # Inside a run of this unit or of a part of it, going on from the run's start is mostly no dearer.
            begun = [(part, *runs.get((part, start % part), (0, 0))) for part in range(1, unit + 1) if unit % part == 0]
            if any(start + 2 * unit <= stop and here - best[first] >= math.log10((start - first + 2 * unit) / (2 * part))
                   for part, first, stop in begun):
                continue
            _, first, stop = begun[-1]
            end = start + unit
            while value.startswith(value[start : start + unit], end):
                end += unit
                offer(end, min(unit * per_char, 1 + per_char) + math.log10((end - start) / unit))
            if start >= stop or here < best[first]:
                runs[unit, start % unit] = start, end
        for row in _WALKS:
            at, size = row.find(lower[start]), 1
            while at >= 0 and at + size < len(row) and start + size < n and row[at + size] == lower[start + size]:
                size += 1
                if size >= 3:
                    offer(start + size, 2 + math.log10(size))
    return best.get(n, enough)


def find_secrets(text: str | None, hard: float = HARD,
                 ranks: Callable[[], dict[str, int]] = lambda: _RANK) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all secrets in a text, sorted; kind is an index into KINDS.

    ``ranks`` gives the dictionary. It is called only if there is a value to judge by its guess cost.
    """
    if not text:
        return []
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    found.sort()
    guessed, at, covered = [], 0, 0
    for start, end in _values(text):
        while at < len(found) and found[at][0] <= start:
            covered = max(covered, found[at][2])
            at += 1
        # A pattern may stop inside a value; only one that covers it whole makes the guess needless.
        if covered < end and guess_cost(text[start:end], hard, ranks()) >= hard:
            guessed.append((start, 3, end))
    return sorted(found + guessed)


def _spelt(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in found)


def _parts(value: str, ranks: dict[str, int]) -> set[str]:
    """Runs of letters within a value that could be words, but are not among ``ranks``."""
    lower = value.lower()
    return {part for text in {lower, lower.translate(_PLAIN)} for run in WORD.findall(text)
            for start in range(len(run) - 1) for end in range(start + 2, min(len(run), start + LONGEST_WORD) + 1)
            if (part := run[start:end]) not in ranks}


def _with_dictionary(docs: DataFrame, hard: float) -> tuple[DataFrame, Broadcast[dict[str, int]]]:
    """``docs`` with the rarer words that each text needs as a last column, and the broadcast dictionary.

    The broadcast holds the most widespread words only. Values that look hard to guess by it are looked
    up in the counts of all words, so a rare language's prose is judged like any other.
    """
    counts = stored(word_counts(docs), "secrets")
    ranks = docs.sparkSession.sparkContext.broadcast(word_ranks(counts))

    def doubt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, words = [], []
            for key, text in zip(batch.column("key"), batch.column("text")):
                text = text.as_py()
                if text and next(_values(text), None):
                    values = [text[start:end] for start, kind, end in find_secrets(text, hard, lambda: ranks.value) if kind == 3]
                    if parts := set().union(*(_parts(v, ranks.value) for v in values)):
                        keys.append(key.as_py())
                        words.append(sorted(parts))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), pa.array(words, pa.list_(pa.string()))],
                                             ["key", "words"])

    text = F.col("text").cast("string")
    doubted = stored(docs.select(F.md5(text).alias("key"), text.alias("text")).mapInArrow(doubt, "key string, words array<string>")
                     .dropDuplicates(["key"]), "secrets").select("key", F.explode("words").alias("word"))
    # A word's rank is at most the number of words whose count has as many binary digits: 63 rows.
    digits = F.length(F.bin("n")).alias("digits")
    bounds = counts.groupBy(digits).agg(F.count("*").alias("words")).select(
        "digits", F.sum("words").over(Window.orderBy(F.desc("digits"))).alias("rank"))
    known = stored(counts.join(doubted.select("word").distinct(), "word").select("word", digits)
                   .join(F.broadcast(bounds), "digits").select("word", "rank"), "secrets")
    rarer = stored(doubted.join(known, "word").groupBy("key").agg(
        F.map_from_entries(F.collect_list(F.struct("word", "rank"))).alias("words")), "secrets")

    key, words = (f"{name}{'_' * max(map(len, docs.columns))}" for name in ("key", "words"))
    return (docs.withColumn(key, F.md5(text)).join(rarer.toDF(key, words), key, "left").select(*docs.columns, words), ranks)


def _find_all(batch: pa.RecordBatch, hard: float, ranks: dict[str, int]) -> Iterator[list[tuple[int, int, int]]]:
    """Secrets of each text in a batch whose last column holds the texts' rarer words."""
    for text, rarer in zip(batch.column("text"), batch.column(batch.num_columns - 1)):
        own = ChainMap(dict(rarer.as_py()), ranks) if rarer.is_valid else ranks
        yield find_secrets(text.as_py(), hard, lambda: own)


def scan_secrets(docs: DataFrame, hard: float = HARD) -> DataFrame:
    """Secrets in every text of ``docs`` (doc_id, text).

    Returns doc_id, n_assign, n_access, n_hex and n_guess, base_sha256 (lowercase hex digest of
    the spans of the three patterns) and spans: ``kind:start:end`` in code points, end exclusive,
    comma-joined by start, then kind. One row per input row, repeated rows included; null texts count
    as empty. Further columns are ignored, whatever their names, and an empty table gives no rows.
    """
    names = ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"]
    texts, ranks = _with_dictionary(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), hard)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_find_all(batch, hard, ranks.value))
            counts = [pa.array([sum(s[1] == k for s in f) for f in found], pa.int64()) for k in range(len(KINDS))]
            base = [hashlib.sha256(_spelt([s for s in f if s[1] < 3]).encode()).hexdigest() for f in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *counts, pa.array(base, pa.string()),
                 pa.array([_spelt(f) for f in found], pa.string())], names)

    return texts.mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, n_guess long, base_sha256 string, spans string")


def mask_secrets(docs: DataFrame, hard: float = HARD) -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``[SECRET]``.

    All rows and all other columns stay as they are, whatever their names. Null and empty texts stay
    null and empty, and an empty table gives no rows.
    """
    columns = docs.columns
    texts, ranks = _with_dictionary(docs, hard)

    def masked(text: str | None, found: list[tuple[int, int, int]]) -> str | None:
        if not found:
            return text
        parts, at = [], 0
        for start, _, end in found:
            if start >= at:
                parts += [text[at:start], "[SECRET]"]
            at = max(at, end)
        return "".join([*parts, text[at:]])

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            own = pa.array((masked(t.as_py(), found) for t, found in zip(batch.column(at), _find_all(batch, hard, ranks.value))),
                           batch.schema.field(at).type, size=batch.num_rows)
            yield batch.set_column(at, batch.schema.field(at), own).select(columns)

    return texts.mapInArrow(mask, docs.schema)
