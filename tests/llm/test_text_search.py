"""Operators that compare word sequences, against brute force on small texts."""

from __future__ import annotations

from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from conftest import ODD_TEXTS

from erario.llm import decontamination, graphs
from erario.llm.decontamination import contained_items
from erario.llm.graphs import connected_groups
from erario.llm.near_duplicates import near_duplicates, runs_for
from erario.llm.repeated_passages import COVER, PERIOD, passages_removed
from erario.llm.text_arrays import blocks


@pytest.fixture(scope="module")
def texts(prose):
    """Distinct texts, near copies, exact copies, a shared passage and odd rows."""
    made = [prose(120, seed) for seed in range(12)]
    shared = prose(40, 99)
    for i in range(4):
        made[i][10:10] = shared
    near = []
    for i in range(8):
        copy = list(made[5])
        copy[i * 12] = "changed"
        near.append(copy)
    return [" ".join(words) for words in [*made, *near, made[6], made[6]]] + ODD_TEXTS


def shingles(text, size=5):
    words = (text or "").split()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def test_every_shift_is_in_the_cover():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


def test_equal_words_and_windows_hash_alike():
    (block,) = blocks(pa.array(["a bb  ccc", None, "bb\tccc a"]))
    assert block.bounds.tolist() == [0, 3, 3, 6]
    assert block.words[[0, 1, 2]].tolist() == block.words[[5, 3, 4]].tolist()
    at, pairs = block.windows(2)
    assert at.tolist() == [0, 1, 3, 4] and pairs[1] == pairs[2] and len(np.unique(pairs)) == 3


def test_repeated_passages(spark, texts):
    found = passages_removed(spark.createDataFrame([(t, 1) for t in texts], "text string, hash int"))
    got = Counter(r["text"] for r in found.collect())
    windows = Counter(tuple(w[i : i + 35]) for w in (t.split() for t in texts if t) for i in range(len(w) - 34))
    want = set()
    for text in texts:
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - 34):
            if windows[tuple(words[i : i + 35])] > 1:
                gone |= set(range(i, i + 35))
        if gone:
            want.add((text, " ".join(w for i, w in enumerate(words) if i not in gone)))
    assert got == Counter(kept for _, kept in want)


def test_near_duplicates(spark, texts):
    rows = list(enumerate(texts)) + [(None, texts[0])]
    got = {r["id"]: (r["class_id"], r["n_links"]) for r in near_duplicates(spark.createDataFrame(rows, "id long, text string")).collect()}
    sets = [shingles(t) for t in texts]
    links = [(a, b) for a, b in combinations(range(len(texts)), 2) if sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])]
    counts, first = Counter(x for pair in links for x in pair), list(range(len(texts)))
    for _ in texts:
        for a, b in links:
            first[a] = first[b] = min(first[a], first[b])
    assert got == {i: (first[i], counts[i]) for i in range(len(texts))}


def test_runs_grow_with_the_recall():
    assert runs_for(0.9, 0.8) < runs_for(0.999, 0.8)


def test_contained_items(spark, prose, texts):
    item = prose(30, 500)
    almost = [*item[:27], "other", *item[28:]]
    documents = [(1, " ".join(texts[0].split() + item)), (2, " ".join(almost).upper()), (3, " ".join(item[:15])), (4, None), (5, texts[-1])]
    benchmark = spark.createDataFrame([(7, ", ".join(item)), (8, None), (9, "too short"), (7, ", ".join(item))], "item long, text string")
    found = contained_items(spark.createDataFrame(documents, "id long, text string"), benchmark)
    assert sorted({(r["id"], r["item"], round(r["containment"], 3)) for r in found.collect()}) == [(1, 7, 1.0), (2, 7, round(23 / 26, 3))]


def test_short_items_are_found_word_for_word(spark):
    items = [(1, "5 + 7 = 12 ."), (2, "水的沸点是多少？"), (3, "x=f(y)"), (4, "+ - * / ="), (5, "Blue whale")]
    documents = [(1, "we know 5+7 = 12, say"), (2, "5 7 13 12"), (3, "请问水的沸点是多少？谢谢"), (4, "let x = f(y);"), (5, "a blue, whale"), (6, "whale blue"), (7, "x f")]
    found = contained_items(spark.createDataFrame(documents, "id long, text string"), spark.createDataFrame(items, "item long, text string"))
    assert sorted(tuple(r) for r in found.collect()) == [(1, 1, 1.0), (3, 2, 1.0), (4, 3, 1.0), (5, 5, 1.0)]


def test_empty_tables(spark):
    documents = spark.createDataFrame([], "id long, text string")
    assert near_duplicates(documents).count() == passages_removed(documents).count() == 0
    assert contained_items(documents, spark.createDataFrame([], "item long, text string")).count() == 0


def test_groups_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60), (60, 50), (70, 70)], "a long, b long")
    assert dict(connected_groups(links).collect()) == {i: 1 for i in range(1, 41)} | {50: 50, 60: 50}


def test_groups_with_a_busy_centre(spark):
    star = [(i, 700) for i in range(100, 900)] + [(899, 1000), (1000, 1001)]
    links = spark.createDataFrame(star + [(2000 + i, 2001 + i) for i in range(0, 900, 2)], "a long, b long")
    want = {i: 100 for i in [*range(100, 900), 1000, 1001]} | {2000 + i: 2000 + i // 2 * 2 for i in range(900)}
    assert dict(connected_groups(links).collect()) == want


def test_groups_of_random_links(spark):
    random = np.random.default_rng(3)
    pairs = np.concatenate([random.integers(0, 6000, (2500, 2)), np.stack([np.arange(7000, 7300), random.permutation(np.arange(7000, 7300))], axis=1)])
    root = graphs.roots(7300, *pairs.T)
    linked = {int(i) for pair in pairs if pair[0] != pair[1] for i in pair}
    links = spark.createDataFrame(pairs.tolist(), "a long, b long").repartition(7)
    assert dict(connected_groups(links).collect()) == {i: int(root[i]) for i in linked}


def test_links_of_one_id_stay_in_one_block(monkeypatch):
    monkeypatch.setattr(graphs, "BLOCK_LINKS", 4)
    a, b = [5, 6, 6, 6, 6, 6, 9, 9], [1, 1, 2, 3, 4, 5, 7, 8]
    batches = [pa.RecordBatch.from_pydict({"a": a[i : i + 2], "b": b[i : i + 2]}) for i in range(0, 8, 2)]
    found = [tuple(row.values()) for batch in graphs._shortened(iter(batches)) for row in batch.to_pylist()]
    assert found == [(5, 1), (2, 1), (3, 1), (4, 1), (5, 1), (6, 1), (8, 7), (9, 7)]


def test_texts_are_split_into_words_a_few_at_a_time():
    texts = pa.array(["a word, and More "] * 1_000_000 + [None])
    before, most, words, first = pa.total_allocated_bytes(), 0, 0, 0
    for block in decontamination._word_blocks(texts):
        assert block.first == first
        most, words, first = max(most, pa.total_allocated_bytes() - before), words + len(block.words), first + len(block.bounds) - 1
    assert (words, first) == (4_000_000, len(texts))
    assert most < texts.nbytes / 2
