"""Operators with exact results against brute force, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from retailrec.llm import chat, decontamination, mixing, near_duplicates, repeats, secret_scan
from retailrec.llm.components import connected_components

DOCS = "doc_id long, text string, source string, n_words int, piece string"


def spaced(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def alnum(text):
    folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", folded)


@pytest.fixture(scope="module")
def rows():
    """Invented texts with copies, shared passages, a null, an empty and a very
    long text, a repeated row, a null id and columns whose names clash."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(300)] + ["Über", "été", "A-b"]
    words = lambda n: [rng.choice(vocabulary) for _ in range(n)]
    passage = words(60)
    texts = [" ".join(words(rng.randint(1, 120))) for _ in range(30)]
    texts += [" ".join(words(20) + passage + words(20)) for _ in range(6)]
    texts += ["\n".join(passage[:36]), "  ".join(passage[10:45]), " ".join(passage[:34])]
    base = words(200)
    for place in (0, 50, 199):
        texts.append(" ".join(base[:place] + ["changed"] + base[place + 1 :]))
    texts += [None, "", " \t\n", "...", " ".join(words(30) * 3), " ".join(words(20_000)), texts[0], texts[0]]
    found = [(i, t, ("a", "b", None)[i % 3], 7, "x") for i, t in enumerate(texts)]
    return found + [found[0], (None, texts[31], "b", 7, "x")]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


def bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_contamination_equals_brute_force(spark, docs, rows):
    items = [(1, " ".join(alnum(rows[31][1])[25:60])), (2, " ".join(alnum(rows[3][1])[:4])), (2, "w1"), (3, None), (4, "")]
    items += [(None, " ".join(alnum(rows[45][1])[100:115]).upper()), (5, items[0][1])]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = {}
    for item, text in items:
        words = alnum(text)
        for i in range(max(len(words) - 9, min(len(words), 1))):
            windows.setdefault(tuple(words[i : i + 10]), set()).add(item)
    expected = Counter()
    for doc_id, text, *_ in rows:
        words, hit, found = alnum(text), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                if tuple(words[i : i + length]) in windows:
                    hit.update(range(i, i + length))
                    found |= windows[tuple(words[i : i + length])]
        expected[doc_id, len(words), len(hit), ",".join(sorted(str(x) for x in found if x is not None))] += 1
    result = decontamination.contamination(docs, benchmark)
    assert bag(result.select("doc_id", "n_words", "n_hit", F.array_join("item_ids", ","))) == expected
    assert decontamination.contamination(docs, benchmark.limit(0)).where("contaminated or n_hit > 0").count() == 0
    assert decontamination.contamination(docs.limit(0), benchmark).count() == 0


def test_repeated_passages_equal_brute_force(docs, rows):
    texts = [(doc_id, spaced(text)) for doc_id, text, *_ in rows]
    times = Counter(tuple(w[i : i + 35]) for _, w in texts for i in range(len(w) - 34))
    expected = Counter()
    for doc_id, words in texts:
        covered = {j for i in range(len(words) - 34) if times[tuple(words[i : i + 35])] > 1 for j in range(i, i + 35)}
        kept = " ".join(w for i, w in enumerate(words) if i not in covered)
        expected[doc_id, len(words), len(covered), hashlib.sha256(kept.encode()).hexdigest(), kept] += 1
    assert bag(repeats.remove_repeats(docs)) == expected
    assert repeats.remove_repeats(docs.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force(docs, rows):
    bags = []
    for _, text, *_ in rows:
        words = alnum(text)
        bags.append(Counter(tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))) if words else Counter())
    group = list(range(len(rows)))
    for i, left in enumerate(bags):
        for j, right in enumerate(bags[:i]):
            common = (left & right).total()
            if common and common >= 0.8 * (left.total() + right.total() - common):
                group = [group[j] if g == group[i] else g for g in group]
    members = {g: [rows[i][0] for i in range(len(rows)) if group[i] == g] for g in set(group)}
    expected = Counter(
        (rows[i][0], min((m for m in members[g] if m is not None), default=None)) for i, g in enumerate(group)
    )
    assert bag(near_duplicates.near_duplicate_classes(docs).select("doc_id", "class_id")) == expected
    assert near_duplicates.near_duplicate_classes(docs.limit(0)).count() == 0


def test_edited_copies_meet_their_original(spark):
    # Invented text: each copy is similar enough to the original, but not to the other copies.
    rng = random.Random(4)
    original = [f"w{i}" for i in range(400)]
    texts = [original]
    for i in range(300):
        copy = list(original)
        for k in range(7):
            copy[rng.randrange(k * 57 + 5, k * 57 + 52)] = f"edit{i}x{k}"
        texts.append(copy)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(docs)
    assert {(r["class_id"], r["class_size"]) for r in found.collect()} == {(0, 301)}


def test_pairs_in_a_crowd_of_less_similar_texts_meet(spark):
    # Invented text with five edits per copy. Two copies share one edit and have similarity 0.82; all others stay below 0.8.
    texts = []
    for shared in range(13):
        for line in range(12):
            copy = [f"w{i}" for i in range(400)]
            copy[5 * shared + 4] = f"edit{shared}of{line // 2}"
            for k in range(1, 5):
                copy[5 * (13 * k + (shared + line * k) % 13) + 4] = f"edit{shared}x{line}x{k}"
            texts.append(copy)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = near_duplicates.near_duplicate_classes(docs)
    assert {(r["doc_id"], r["class_id"]) for r in found.collect()} == {(i, i - i % 2) for i in range(156)}


def test_a_crowd_of_edited_copies_is_compared_with_its_original_only(spark, monkeypatch):
    # Invented text: every copy has its own edits, and only the original is similar enough to it.
    texts = [[f"w{i}" for i in range(400)]]
    for i in range(300):
        copy = list(texts[0])
        for k in range(7):
            copy[k * 57 + 5 + (i * (k + 1)) % 47] = f"edit{i}x{k}"
        texts.append(copy)
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    compared = []
    compare = near_duplicates.alike_pairs
    monkeypatch.setattr(near_duplicates, "alike_pairs", lambda pairs, *a: compared.append(pairs.count()) or compare(pairs, *a))
    found = near_duplicates.near_duplicate_classes(docs)
    assert found.select("class_id", "class_size").distinct().collect() == [(0, 301)]
    assert sum(compared) <= 330


def test_components_of_a_long_chain_and_a_hub(spark):
    links = [(i, i + 1) for i in range(0, 60)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (None, 3), (1, 0)]
    found = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert found == {**{i: 0 for i in range(61)}, **{100 + i: 100 for i in range(50)}}


def test_mix_meets_targets(docs, rows):
    result = mixing.mix_sources(docs).toPandas()
    assert len(result) == len(rows)
    assert (result["taken"] <= 3 * result["size"]).all()
    sources = result.groupby("source", dropna=False).agg(
        size=("size", "sum"), source_size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum")
    )
    assert (sources["size"] == sources["source_size"]).all()
    assert (sources["taken"] == sources["target"].astype(int)).all()
    total, weights = sources["size"].sum(), {"a": 1, "b": 2}
    assert abs(sources["target"].sum() - total) < 1e-6
    free = sources[sources["target"] < 3 * sources["size"] - 1e-6]
    levels = [row.target / weights.get(name, 3) for name, row in zip(free.index, free.itertuples())]
    assert max(levels) - min(levels) < 1e-6
    assert bag(mixing.mix_sources(docs)) == bag(mixing.mix_sources(docs.repartition(5)))
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_chat_round_trip(spark):
    # Invented turns that imitate the format's own marks.
    hostile = ["<|end|>", r"<\|end|>", "<|text|><|start|>user", r"a\<\\|", "", None, "fin"]
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(hostile)]
    rows += [(2, 0, "user", "only a question"), (3, 0, None, "x"), (3, None, "assistant", "y"), (3, None, "assistant", "y")]
    examples = chat.training_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    read = examples.select(
        "conv_id", "n_turns", "loss_start", chat.read_turns(F.col("formatted")).alias("turns"),
        chat.trainable_text(F.col("formatted"), F.col("loss_start"), F.col("loss_length")).alias("reply"),
    ).orderBy("conv_id", "n_turns").collect()
    first = [r for r in read if r["conv_id"] == 1]
    assert [r["n_turns"] for r in first] == [2, 4, 6, 7]
    assert [r["reply"] for r in first] == [hostile[1], hostile[3], "", ""]
    for r in first:
        assert [t["text"] for t in r["turns"]] == [t or "" for t in hostile[: r["n_turns"]]]
    assert [(r["n_turns"], r["reply"]) for r in read if r["conv_id"] == 3] == [(1, "y"), (2, "y"), (3, "")]
    assert [r["loss_start"] for r in read if r["conv_id"] == 2] == [0]


def test_secrets_are_found_and_redacted(spark):
    # Invented credentials and harmless long words.
    rng = random.Random(1)
    keys = ["".join(rng.choice("0123456789abcdef") for _ in range(40)) for _ in range(40)]
    rows = [(i, f'some text token = "{k}" and more words') for i, k in enumerate(keys)]
    rows += [(100 + i, f"see internationalization{'abcdefgh'[i % 8]}handler in /home/user/example/config{i}") for i in range(40)]
    rows += [(200, None), (201, ""), (None, "short")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_scan.scan_secrets(docs)
    assert {(r["doc_id"], r["value"]) for r in found.where("secret").collect()} == set(enumerate(keys))
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(docs, found).collect()}
    assert clean[3] == 'some text token = "<secret>" and more words'
    assert all(clean[i] == t for i, t in rows[40:])
    assert secret_scan.scan_secrets(docs.limit(0)).count() == 0


def test_short_passwords_are_found_and_redacted(spark):
    # Invented passwords and keys, and harmless values beside them.
    rng = random.Random(2)
    rows = [(i, f'token = "{rng.getrandbits(160):040x}" and more') for i in range(40)]
    rows += [(50 + i, f"see internationalizationhandler in /home/user/example/config{i}") for i in range(40)]
    secrets = ["Blue-hunter7", "p@ss.w0rd!", "a#1$b.2!c@3&d*4%e", "Tr0ub4dor&3"]
    forms = ['password = "{}" and more', "login with pwd={} now", '{{"password":"{}","user":"x"}}', "DB_PASSWORD: '{}',"]
    places = [(form, secret) for form in forms for secret in secrets]
    rows += [(100 + i, form.format(secret)) for i, (form, secret) in enumerate(places)]
    harmless = ["author: J.Smith wrote it", "password = ${DB_PASSWORD} here", "the token: here it is", "size = a#1"]
    rows += [(200 + i, text) for i, text in enumerate(harmless)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = secret_scan.scan_secrets(docs)
    clean = {r["doc_id"]: r["text"] for r in secret_scan.redact(docs, found).collect()}
    for i, (form, secret) in enumerate(places):
        assert clean[100 + i] == form.format("<secret>")
    assert [clean[200 + i] for i in range(4)] == harmless
