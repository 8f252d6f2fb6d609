"""Group words with their spelling variants, one edited letter apart.

Two words that one inserted, deleted or replaced letter turns into each other
have nearly the same letters: the squared distance of their letter counts is 1
or 2. A block of words is a matrix of letter counts, and the product of two
blocks (their Gram matrix) gives all squared distances at once. Only pairs at
most 2 apart are compared letter by letter.

Words share a block if they have the same number of letters in each of several
letter classes, and so the same length. One edit changes these numbers by one at
most, so every word visits the few neighbouring blocks, of its own length and
of the next. The more words there are, the more letter classes are used: blocks
stay small and the work grows in proportion to the words. A block that is large
all the same is split, and visitors go to each of its parts.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.session import new_run_dir

LARGEST_BLOCK = 4_096
_AT_ONCE = 2_048
_WORDS_HELD = 100_000
_TEXT_HELD = 1 << 20

_NOT_LETTER = re.compile("[^A-Za-zÀ-ÿ]")
#: A number for each letter class; a block's key is their sum over its letters.
_CLASS_KEYS = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, 64, dtype=np.uint64)


def _slices(text: str) -> Iterator[str]:
    """A text in slices that end between words."""
    start = 0
    while start < len(text):
        gap = _NOT_LETTER.search(text, start + _TEXT_HELD)
        end = gap.start() if gap else len(text)
        yield text[start:end]
        start = end


def word_counts(documents: DataFrame, shortest: int = 7) -> DataFrame:
    """Words of ``shortest`` or more letters in the column ``text``, and how often each occurs.

    Words are unbroken runs of Latin letters (up to U+00FF). Only A to Z are
    lower-cased. Null and empty texts have none. Returns ``word, n``.
    """
    run = re.compile("[A-Za-zÀ-ÿ]{%d,}" % shortest)

    def rows(found: Counter) -> pa.RecordBatch:
        words = [w.encode("latin-1").lower().decode("latin-1") for w in found]
        return pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(found.values(), pa.int64())], ["word", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                for part in _slices(text.as_py() or ""):
                    found.update(run.findall(part))
                    if len(found) > _WORDS_HELD:
                        yield rows(found)
                        found.clear()
        yield rows(found)

    return documents.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every letter of the words (Latin-1) as a byte, the row of the word it is in, and where words begin."""
    words = words.cast(pa.large_binary())
    _, offsets, data = words.buffers()
    offsets = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], np.repeat(np.arange(len(words)), np.diff(offsets)), offsets - offsets[0]


def _letter_counts(letter: np.ndarray, row: np.ndarray, rows: int) -> np.ndarray:
    """One row a word: how often it has each of a-z and U+00C0 to U+00FF."""
    column = np.where(letter < 0xC0, letter - np.uint8(ord("a")), letter - np.uint8(0xC0 - 26))
    counts = np.bincount(row * 90 + column, minlength=rows * 90).reshape(-1, 90)
    return counts.astype(np.float32 if counts.max(initial=0) < 1_000 else np.float64)


def _in_blocks(classes: int):
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                letter, _, starts = _letters(batch["word"])
                key = np.add.reduceat(_CLASS_KEYS[letter % classes], starts[:-1])
                yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array(key.view(np.int64))], ["word", "n", "block"])

    return place


def _visits(classes: int):
    """Every word in its own block and as a visitor where one edit may lead, so that each pair meets once."""
    keys, (gained, lost) = _CLASS_KEYS[:classes], np.triu_indices(classes, 1)
    steps = np.concatenate([np.zeros(1, np.uint64), keys, keys[gained] - keys[lost]])

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["block"].to_numpy().view(np.uint64)
            for number, step in enumerate(steps):
                visiting = pa.array(np.full(len(batch), number > 0))
                yield pa.RecordBatch.from_arrays([batch["word"], batch["n"], pa.array((own + step).view(np.int64)), visiting], ["word", "n", "block", "visiting"])

    return visit


def _one_edit_apart(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """For each pair of words (byte strings), whether exactly one edited letter turns one into the other."""
    width = max(some.itemsize, others.itemsize) + 1
    some, others = (x.astype(f"S{width}").view(np.uint8).reshape(-1, width) for x in (some, others))
    differ = some != others
    longer = np.where((some > 0).sum(1, keepdims=True) > (others > 0).sum(1, keepdims=True), some, others)
    shorter = np.where(longer == some, others, some)
    # One letter more: equal up to some place, and from there on with the longer word moved by one.
    moved = np.zeros_like(differ)
    moved[:, :-1] = (shorter[:, :-1] != longer[:, 1:]) & (shorter[:, :-1] > 0)
    first = np.where(differ.any(1), differ.argmax(1), width)
    last = np.where(moved.any(1), width - 1 - moved[:, ::-1].argmax(1), -1)
    sizes = (longer > 0).sum(1) - (shorter > 0).sum(1)
    return np.where(sizes == 0, differ.sum(1) == 1, (sizes == 1) & (last < first))


@dataclass
class _Words:
    """The letters of words as byte strings, their numbers of occurrences, letter counts, and first and last three letters."""

    letters: np.ndarray
    n: np.ndarray
    counts: np.ndarray
    heads: np.ndarray
    tails: np.ndarray

    def first(self, rows: int) -> _Words:
        return _Words(*(getattr(self, f.name)[:rows] for f in fields(self)))

    def joined(self, more: _Words) -> _Words:
        return _Words(*(np.concatenate([getattr(self, f.name), getattr(more, f.name)]) for f in fields(self)))

    def near(self, others: _Words) -> tuple[np.ndarray, np.ndarray]:
        """Places of near words here and in ``others``."""
        apart = (self.counts**2).sum(1)[:, None] + (others.counts**2).sum(1) - 2 * (self.counts @ others.counts.T)
        i, j = np.nonzero((apart > 0.5) & (apart < 2.5))
        if self is others:
            i, j = i[i < j], j[i < j]
        if min(x.counts.sum(1).min(initial=6) for x in (self, others)) >= 6:
            # One edit leaves the first or the last three letters as they are.
            kept = (self.heads[i] == others.heads[j]) | (self.tails[i] == others.tails[j])
            i, j = i[kept], j[kept]
        kept = _one_edit_apart(self.letters[i], others.letters[j])
        return i[kept], j[kept]


def _near_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words among rows sorted by block and part, a block's own words before its visitors."""
    group, own = None, None
    for batch in batches:
        if not len(batch):
            continue
        letter, row, starts = _letters(batch["word"])
        letter, counts = np.append(letter, np.zeros(3, np.uint8)), _letter_counts(letter, row, len(batch))
        triples = letter[:-2] + (letter[1:-1].astype(np.uint32) << 8) + (letter[2:].astype(np.uint32) << 16)
        heads, tails = triples[starts[:-1]], triples[np.maximum(starts[1:] - 3, 0)]
        n, visiting = batch["n"].to_numpy(), batch["visiting"].to_numpy(zero_copy_only=False)
        block, part = batch["block"].to_numpy(), batch["part"].to_numpy()
        begins = (np.diff(block) != 0) | (np.diff(part) != 0)
        edges = np.flatnonzero(begins | (np.diff(visiting.astype(np.int8)) != 0)) + 1
        found = []
        for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(batch)]):
            for a, b in zip(range(a, b, _AT_ONCE), [*range(a + _AT_ONCE, b, _AT_ONCE), b]):
                width = np.diff(starts[a : b + 1])
                places = np.arange(width.max())
                letters = letter[np.where(places < width[:, None], starts[a:b, None] + places, len(letter) - 1)]
                some = _Words(letters.view(f"S{len(places)}").ravel(), n[a:b], counts[a:b], heads[a:b], tails[a:b])
                if (block[a], part[a]) != group:
                    group, own = (block[a], part[a]), some.first(0)
                # Own words meet each other and those before them, visitors all own words.
                for one in (own, some)[: 1 if visiting[a] else 2]:
                    i, j = one.near(some)
                    found.append((one.letters[i], one.n[i], some.letters[j], some.n[j]))
                if not visiting[a]:
                    own = own.joined(some)
        one, one_n, other, other_n = (np.concatenate(x) for x in zip(*found))
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(one, other), pa.binary()), pa.array(np.append(other, one), pa.binary()), pa.array(np.append(other_n, one_n), pa.int64())],
            ["word", "near", "near_n"],
        )


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of different words one edit apart, in both directions, for ``words`` (``word, n``, each word once).

    Returns ``word, near, near_n``.
    """
    spark, folder = words.sparkSession, new_run_dir(words.sparkSession, "spelling")
    classes = max(2, int(words.count()).bit_length() // 3)
    words.select(F.encode("word", "ISO-8859-1").alias("word"), "n").mapInArrow(_in_blocks(classes), "word binary, n long, block long").write.parquet(folder)
    placed = spark.read.schema("word binary, n long, block long").parquet(folder)
    # At most one row for every LARGEST_BLOCK words.
    split = placed.groupBy("block").count().where(F.col("count") > LARGEST_BLOCK).select("block", F.ceil(F.col("count") / LARGEST_BLOCK).cast("int").alias("parts"))
    rows = placed.mapInArrow(_visits(classes), "word binary, n long, block long, visiting boolean").join(F.broadcast(split), "block", "left")
    parts, own = F.coalesce("parts", F.lit(1)), F.pmod(F.xxhash64("word"), F.coalesce("parts", F.lit(1))).cast("int")
    # Own words visit the later parts of a split block.
    stays = F.when(F.col("visiting"), F.sequence(F.lit(0), parts - 1)).otherwise(F.sequence(own, parts - 1))
    spread = rows.withColumn("own", own).withColumn("part", F.explode(stays)).withColumn("visiting", F.col("visiting") | (F.col("part") != F.col("own")))
    spread = spread.select("block", "part", "visiting", "word", "n").repartition("block", "part").sortWithinPartitions("block", "part", "visiting")
    pairs = spread.mapInArrow(_near_pairs, "word binary, near binary, near_n long")
    return pairs.select(F.decode("word", "ISO-8859-1").alias("word"), F.decode("near", "ISO-8859-1").alias("near"), "near_n")


def spelling_variants(words: DataFrame, least: int = 2, ratio: int = 10) -> DataFrame:
    """The usual form of every word that occurs ``least`` times or more.

    ``words`` has the columns ``word`` and ``n``, each word once. Its form is
    the near word of largest ``n`` (ties: the first by code point) if that is at
    least ``ratio`` times as frequent, else null; ``root`` is where following
    the forms ends. Returns ``word, form, root, n, n_near, form_n``.
    """
    if ratio < 2:
        raise ValueError("a form must be more frequent than its variant")
    spark, folder = words.sparkSession, new_run_dir(words.sparkSession, "forms")
    words.where(F.col("n") >= least).select("word", "n").write.parquet(f"{folder}/words")
    words = spark.read.schema("word string, n long").parquet(f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    usual = -F.col("best.minus_n") >= ratio * F.col("n")
    words.join(near, "word", "left").select(
        "word", F.when(usual, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.minus_n")).alias("form_n")
    ).write.parquet(f"{folder}/0")
    found = spark.read.parquet(f"{folder}/0")

    # Each round doubles how far the roots look ahead; counts grow along the way, so ways are short.
    roots, ahead = found.where("form is not null").select("word", F.col("form").alias("root")), 1
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).write.parquet(f"{folder}/{ahead}")
        roots = spark.read.parquet(f"{folder}/{ahead}")
        if roots.where("moved").isEmpty():
            break
        roots, ahead = roots.drop("moved"), ahead + 1
    return found.join(roots.select("word", "root"), "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
