"""Spelling variants, language model and phrases, against brute force on small texts."""

import math
import random
import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from erario.llm import phrases
from erario.llm.language_model import scored_texts
from erario.llm.phrases import collocations
from erario.llm.spelling import spelling_variants, word_counts


def _edits(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def test_spelling_variants_equal_brute_force(spark):
    draw = random.Random(5)
    words = {"".join(draw.choices("abç", k=draw.randint(5, 8))): draw.choice([1, 2, 3, 25, 400]) for _ in range(600)}
    words |= {"é" * 3_000: 30, "é" * 2_999: 2}
    found = {r["word"]: r.asDict() for r in spelling_variants(spark.createDataFrame(list(words.items()), "word string, n long")).collect()}
    known = {w: n for w, n in words.items() if n >= 2}
    forms = {}
    for word, n in known.items():
        near = [w for w in known if _edits(w, word)]
        best = min(near, key=lambda w: (-known[w], w), default=None)
        forms[word] = best if best and known[best] >= 10 * n else None
        assert (found[word]["n_near"], found[word]["form"]) == (len(near), forms[word])
    for word in known:
        root = word
        while forms[root]:
            root = forms[root]
        assert found[word]["root"] == root
    assert found.keys() == known.keys()


def test_words_are_whole_runs_of_letters(spark):
    texts = [("Receita RECEITA receitas1",), (None,), ("",), ("ÉCOLES écoles x",)]
    found = word_counts(spark.createDataFrame(texts, "text string"), shortest=6)
    assert {tuple(r) for r in found.collect()} == {("receita", 2), ("receitas", 1), ("Écoles", 1), ("écoles", 1)}
    assert spelling_variants(word_counts(spark.createDataFrame([], "text string"))).count() == 0


def test_language_model_counts_and_prefers_known_pairs(spark):
    train = [(i, "the city spends more\non schools " * 3, True) for i in range(30)] + [(50 + i, f"the city spends word{i}", True) for i in range(40)]
    rows = [*train, (100, "the city spends more on schools", False), (101, "schools on more spends city the", False), (102, None, False), (102, None, False), (103, "É nunca", None)]
    found = {r["id"]: r for r in scored_texts(spark.createDataFrame(rows, "id long, text string, trains boolean")).collect()}
    counts = Counter(t for _, text, learn in rows if learn for t in [*text.lower().split(), None])
    total = sum(counts.values())
    for i, text, _ in rows:
        tokens = [*(text or "").replace("T", "t").split(), None]
        base = sum(math.log10((counts[t] + 0.1) / (total + 0.1 * (len(counts) + 1))) for t in tokens)
        assert (found[i]["n_tokens"], found[i]["n_known"], found[i]["train_tokens"]) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert found[i]["base_score"] == pytest.approx(base)
    assert found[100]["score"] > found[101]["score"] + 1
    assert found[100]["score"] > found[100]["base_score"]


def test_language_model_without_training_texts(spark):
    rows = scored_texts(spark.createDataFrame([(1, "a b", False)], "id long, text string, trains boolean")).collect()
    assert [(r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"]) for r in rows] == [(3, 0, 0, 0.0)]
    assert scored_texts(spark.createDataFrame([], "id long, text string, trains boolean")).count() == 0


def _phrases_by_hand(texts, least):
    f, n = Counter(), Counter()
    for text, label in texts:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").lower()):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[label] += len(words)
            f.update((label, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    inner = {(p[0], *p[i:j]) for p, a in found.items() for i in range(1, len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) - 1 and 100 * a >= 80 * f[(p[0], *p[i:j])]}
    rows = set()
    for p, a in found.items():
        if p not in inner:
            score, _, left, right = min((2_000_000 * a // (f[p[: k + 1]] + f[(p[0], *p[k + 1 :])]), k, f[p[: k + 1]], f[(p[0], *p[k + 1 :])]) for k in range(1, len(p) - 1))
            rows.add((p[0], " ".join(p[1:]), a, left, right, n[p[0]], score))
    return rows


def test_phrases_equal_brute_force(spark):
    draw = random.Random(3)
    texts = [(" ".join(draw.choices(["tax", "base", "of", "the", "city,", "on\tthe", "x."], k=60)), draw.choice("pq")) for _ in range(40)]
    texts += [("Tax base", "p"), (None, "p"), ("", "r"), ("of the city hall\n" * 20, "q")]
    found = collocations(spark.createDataFrame(texts, "text string, label string"), least=6).collect()
    assert {(r["label"], r["phrase"], r["a"], r["l"], r["r"], r["n"], r["score"]) for r in found} == _phrases_by_hand(texts, 6)
    for label in "pq":
        own = sorted((r for r in found if r["label"] == label), key=lambda r: r["rank"])
        assert [r["rank"] for r in own] == list(range(1, len(own) + 1))
        assert own == sorted(own, key=lambda r: (-r["score"], -r["a"], r["phrase"]))
    assert collocations(spark.createDataFrame([], "text string, label string")).count() == 0


def test_rare_phrases_of_frequent_pairs_are_not_sent(spark, monkeypatch):
    monkeypatch.setattr(phrases, "BLOCKS_A_TASK", 1, raising=False)
    draw, sent, counted = random.Random(5), spark.sparkContext.accumulator(0), phrases._counted
    texts = [draw.choices("abcdefgh", k=200) + list("abcd" * 3) for _ in range(20)]

    def watched(batches):
        for run in counted(batches):
            sent.add(len(run))
            yield run

    monkeypatch.setattr(phrases, "_counted", watched)
    rows = spark.createDataFrame([(" ".join(words), "x") for words in texts], "text string, label string").repartition(4)
    found = {r["phrase"]: r["n"] for r in phrases.phrase_counts(rows, 30)[0].collect()}
    every = Counter(" ".join(words[i : i + k]) for words in texts for k in range(1, 5) for i in range(len(words) - k + 1))
    assert found == {phrase: n for phrase, n in every.items() if n >= 30} and "c d a b" in found
    # A word alone may come from several tasks.
    assert len(found) <= sent.value <= len(found) + 3 * 8


def test_full_tries_spill_sorted_runs(monkeypatch):
    draw = random.Random(8)
    chains = ["".join(" ".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) + "." for _ in range(60)) for _ in range(20)]
    batch = pa.RecordBatch.from_pydict({"label": ["x"] * 20, "chains": [c.encode() for c in chains]})

    def runs():
        return list(phrases._counted(iter([batch])))

    def total(found):
        counts = Counter()
        for run in found:
            assert run["phrase"].to_pylist() == sorted(run["phrase"].to_pylist())
            for phrase, n in zip(run["phrase"].to_pylist(), run["n"].to_pylist()):
                counts[phrase] += n
        return counts

    whole = runs()
    monkeypatch.setattr(phrases, "BURST", 20)
    monkeypatch.setattr(phrases, "HELD", 150)
    spilled = runs()
    assert len(whole) == 1 < len(spilled)
    assert total(whole) == total(spilled)


def test_a_task_sends_each_phrase_once():
    """A quarter of a million phrases, all of which come again, fit into one trie."""
    draw = random.Random(9)
    chain = (" ".join(draw.choices([f"w{n}" for n in range(3_000)], k=80_000)) + ".").encode()
    runs = phrases._counted(iter([pa.RecordBatch.from_pydict({"label": ["x"] * 2, "chains": [chain] * 2})]))
    counts = pa.Table.from_batches(runs).to_pydict()
    assert len(set(counts["phrase"])) == len(counts["phrase"]) > 200_000
    assert set(counts["n"]) >= {2, 4} and not any(n % 2 for n in counts["n"])


def test_phrases_of_very_many_words():
    words = [f"w{n}" for n in range(70_000)]
    runs = phrases._counted(iter([pa.RecordBatch.from_pydict({"label": ["x"], "chains": [(" ".join(words) + ".").encode()]})]))
    found = Counter(phrase for run in runs for phrase in run["phrase"].to_pylist())
    assert found == Counter(" ".join(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))


def test_a_run_holds_few_phrases_in_other_forms():
    draw = np.random.default_rng(1)
    codes = np.unique(phrases._packed(draw.integers(1, 2001, 400_000).astype(np.uint64) for _ in range(4)))
    tracemalloc.start()
    rows = sum(map(len, phrases._run("x", codes, np.ones(len(codes), np.int64), [b".", *(b"w%d" % i for i in range(2000))])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows > 2 * len(codes) and peak < 10 * 16 * len(codes)
