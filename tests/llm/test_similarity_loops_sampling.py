"""Similarity join, loops and importance resampling against brute force, on small made-up texts."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import xxhash

from retailrec.llm import periodicity, resampling, similarity_join

DOCS = "doc_id long, text string, size int, content string, key int"


def spaced(text):
    return [w.decode() for w in (text or "").encode().split()]


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def alnum(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))


@pytest.fixture(scope="module")
def rows():
    """Invented texts with edited copies, loops, a null, an empty and a very
    long text, repeated rows, null ids and columns whose names clash."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["Über", "été", "A-b", "x y"]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    texts = [" ".join(words(rng.randint(1, 90))) for _ in range(40)]
    for size in (60, 150, 400):
        base = words(size)
        for edits in (0, 1, 1, 2, 3, 4, 6, 8):
            copy = list(base)
            for _ in range(edits):
                copy[rng.randrange(size)] = rng.choice(vocabulary)
            texts.append(" ".join(copy))
    for period in (1, 2, 3, 5, 7, 16, 33):
        texts.append(" ".join(words(9) + words(period) * 5 + words(4)))
    texts += ["ha " * 500, "a b a " * 40, "one two", "One\ttwo", "one two three", None, "", " \n", "...", texts[0], texts[0]]
    texts.append(" ".join(words(15_000) + texts[41].split() * 3))
    found = [(i, t, 1, "x", 2) for i, t in enumerate(texts)]
    return found + [found[3], (None, texts[41], 1, "x", 2), (None, texts[7], 1, "x", 2), (None, texts[7], 1, "x", 2)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def expected_components(rows):
    sets = []
    for _, text, *_ in rows:
        words = spaced(lowered(text))
        sets.append({tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set())
    group = list(range(len(rows)))
    for i, left in enumerate(sets):
        for j, right in enumerate(sets[:i]):
            common = len(left & right)
            if common and 100 * common >= 90 * (len(left) + len(right) - common):
                group = [group[j] if g == group[i] else g for g in group]
    members = {g: [rows[i][0] for i in range(len(rows)) if group[i] == g] for g in set(group)}
    return Counter(
        (rows[i][0], len(sets[i]), min((m for m in members[g] if m is not None), default=None)) for i, g in enumerate(group)
    )


def test_similar_components_equal_brute_force(docs, rows):
    assert bag(similarity_join.similar_components(docs)) == expected_components(rows)
    assert similarity_join.similar_components(docs.limit(0)).count() == 0


def test_a_large_family_of_copies_loses_no_link(spark):
    # Invented copies: all resemble the original, many do not resemble each other.
    rng = random.Random(6)
    original = [f"w{i}" for i in range(300)]
    texts = [original]
    for i in range(400):
        copy = list(original)
        for k in range(rng.randint(1, 6)):
            copy[rng.randrange(300)] = f"edit{i}x{k}"
        texts.append(copy)
    family = [(i, " ".join(t)) for i, t in enumerate(texts)]
    result = similarity_join.similar_components(spark.createDataFrame(family, "doc_id long, text string"))
    assert bag(result) == expected_components(family)


def expected_runs(words, shortest=12):
    found = {}
    for period in range(1, len(words) // 2 + 1):
        equal = [words[i] == words[i + period] for i in range(len(words) - period)] + [False]
        start = None
        for i, same in enumerate(equal):
            if same and start is None:
                start = i
            elif not same and start is not None:
                length = i - start + period
                if length >= max(shortest, 2 * period):
                    found.setdefault((start, length), period)
                start = None
    return sorted((start, period, length) for (start, length), period in found.items())


@pytest.mark.parametrize("tile", [periodicity.TILE, 64])
def test_run_fragments_equal_brute_force(tile, monkeypatch, docs, rows):
    monkeypatch.setattr(periodicity, "TILE", tile)
    small = [r for r in rows if len(r[1] or "") < 10_000]
    expected = Counter()
    for doc_id, text, *_ in small:
        words = spaced(text)
        runs = expected_runs(words)
        drop = {i for start, period, length in runs for i in range(start + period, start + length)}
        kept = " ".join(w for i, w in enumerate(words) if i not in drop)
        expected[doc_id, len(words), tuple((s, n, p) for s, p, n in runs), kept, hashlib.sha256(kept.encode()).hexdigest()] += 1
    result = periodicity.periodic_runs(docs.where("text is null or length(text) < 10000"))
    assert Counter((r[0], r[1], tuple(map(tuple, r[2])), r[3], r[4]) for r in result.collect()) == expected
    assert periodicity.periodic_runs(docs.limit(0)).count() == 0


def test_a_loop_across_tiles_of_a_long_text(spark, monkeypatch):
    monkeypatch.setattr(periodicity, "TILE", 1 << 10)
    words = [f"w{i}" for i in range(5_000)] * 3 + ["end"] * 30_000
    found = periodicity.periodic_runs(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string")).first()
    assert [tuple(r) for r in found.runs] == [(0, 15_000, 5_000), (15_000, 30_000, 1)]
    assert found.collapsed.split() == words[:5_000] + ["end"]


def test_xxhash64_and_interning():
    rng = random.Random(7)
    spans = ["".join(rng.choice("abcé") for _ in range(rng.randint(1, 70))).encode() for _ in range(2_000)] * 2
    ends = np.cumsum([len(s) for s in spans])
    starts = ends - [len(s) for s in spans]
    data = np.frombuffer(b"".join(spans), dtype=np.uint8)
    assert resampling.xxhash64(data, starts, ends).tolist() == [xxhash.xxh64_intdigest(s) for s in spans]
    table, times = resampling.NgramTable(data, starts, ends, 1_000), Counter(spans)
    assert table.buckets[table.slots].tolist() == [zlib.crc32(s) % 1_000 for s in spans]
    assert table.counts[table.slots].tolist() == [times[s] for s in spans]


def test_equal_hashes_with_different_bytes_stay_apart(monkeypatch):
    monkeypatch.setattr(resampling, "xxhash64", lambda data, starts, ends: np.zeros(len(starts), dtype=np.uint64))
    data = np.frombuffer(b"abbaabab", dtype=np.uint8)
    starts = np.arange(0, 8, 2)
    table = resampling.NgramTable(data, starts, starts + 2, 1 << 30)
    assert table.counts[table.slots].tolist() == [3, 1, 3, 3]


@pytest.mark.parametrize("longest", [1, 2])
def test_resampling_equals_brute_force(spark, docs, rows, longest):
    target = [("Über w1 w2 w3 w4",), (None,), ("w5 w5, w6",)]
    size = 500

    def buckets(text):
        words = alnum(text)
        grams = [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]
        return [zlib.crc32(g.encode()) % size for g in grams]

    corpus, wanted = Counter(), Counter()
    for row in rows:
        corpus.update(buckets(row[1]))
    for (text,) in target:
        wanted.update(buckets(text))
    gain = [
        math.floor(1000 * math.log((wanted[b] + 1) * (corpus.total() + size) / ((corpus[b] + 1) * (wanted.total() + size))))
        for b in range(size)
    ]
    scored, eligible = [], []
    for doc_id, text, *_ in rows:
        found = buckets(text)
        weight = sum(gain[b] for b in found) // len(found) if found else 0
        name = f"7:{'' if doc_id is None else doc_id}"
        draw = int(hashlib.sha256(name.encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32)))
        scored.append([doc_id, len(found), weight, score, None])
        if len(alnum(text)) >= 20:
            eligible.append(scored[-1])
    eligible.sort(key=lambda r: (-r[3], r[0] is None, r[0]))
    for rank, row in enumerate(eligible[: 40 * len(eligible) // 100]):
        row[4] = rank + 1
    result = resampling.resample(
        docs, spark.createDataFrame(target, "text string"), percent=40, longest=longest, buckets=size, seed=7
    )
    assert bag(result) == Counter(map(tuple, scored))


def test_resampling_of_nothing(spark, docs):
    nothing = docs.limit(0)
    assert resampling.resample(nothing, docs).count() == 0
    assert resampling.resample(docs, nothing).where("rank is not null").count() > 0
