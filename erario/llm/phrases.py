"""Mine phrases whose words occur together far more often than apart.

Phrases are counted in a HAT-trie: a shallow trie over the bytes of word ids,
with array containers below it. A container that grows too large bursts into one
for each next byte; when the trie holds too much, its largest subtrees are
spilled whole, as sorted runs, and Spark adds up the runs of all tasks by phrase.

A phrase cannot be more frequent than the shorter ones in it, so the trie only
sees phrases that the corpus has often enough: first words and pairs are looked
up, then what frequent pairs make up. Hashes decide that, and can only let a rare
phrase through; phrases are counted by their words. All phrases that begin with
the same two words meet in one trie.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.llm.corpus_counts import BLOCK, for_each_block, known_counts, packed, shared_counts, text_blocks, unpacked
from erario.llm.text_arrays import Block, blocks, mix
from erario.session import new_run_dir

LONGEST = 4
#: Phrases a container takes before it bursts, and all tries of a task before one spills.
BURST, HELD = 50_000, 1_000_000
#: Words looked at together, words with an id of 16 bits, and phrases that a run sends at a time.
AT_ONCE, MOST_WORDS, SENT = 32_768, 65_536, 65_536
#: Blocks of text for each task that counts phrases.
BLOCKS_A_TASK = 16

_PAIR = np.uint64(0x14057B7EF767814F)
_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_BETWEEN_WORDS = _PIECE_ENDS.copy()
_BETWEEN_WORDS[[0x20, 0x09]] = True
#: Ends a chain of words; no word holds it.
_STOP = b"."
_BEGINNINGS = pa.schema([("label", pa.string()), ("task", pa.int64()), ("chains", pa.binary()), ("times", pa.binary())])


def _words(texts: pa.Table) -> Iterator[Block]:
    """The words of the texts; a line feed after each keeps texts apart."""
    lines = pc.binary_join_element_wise(pc.ascii_lower(pc.fill_null(texts["text"], "").combine_chunks()), "", "\n")
    return blocks(lines, _BETWEEN_WORDS)


def _hashes(block: Block, label: str) -> tuple[np.ndarray, np.ndarray]:
    """Even hashes of the words, and odd ones of each word with the next; 1 where a piece ends after the word."""
    words = mix(block.words + np.uint64(zlib.crc32(label.encode()))) & ~np.uint64(1)
    piece = np.append(0, np.cumsum(_PIECE_ENDS[block.data]))
    apart = piece[np.append(block.starts[1:], len(block.data))] > piece[block.ends]
    return words, np.where(apart, np.uint64(1), mix(words * _PAIR + np.append(words[1:], np.uint64(0))) | np.uint64(1))


def _longer(hashes: np.ndarray) -> np.ndarray:
    """Odd hashes of phrases one word longer than those in ``hashes``; 1 where a piece ends before."""
    after = np.append(hashes[1:], np.uint64(1))[: len(hashes)]
    return np.where((hashes == 1) | (after == 1), np.uint64(1), mix(hashes * _PAIR + after) | np.uint64(1))


def _ngrams(texts: pa.Table, label: str) -> np.ndarray:
    found = np.concatenate([x for block in _words(texts) for x in _hashes(block, label)])
    return found[found != 1]


def _long_ngrams(texts: pa.Table, label: str) -> np.ndarray:
    """Hashes of the phrases of three and four words."""
    found = [np.zeros(0, np.uint64)]
    for block in _words(texts):
        threes = _longer(_hashes(block, label)[1])
        found += [threes[threes != 1], (fours := _longer(threes))[fours != 1]]
    return np.concatenate(found)


def _frequent(found: np.ndarray, told: pa.Table, least: int) -> np.ndarray:
    """Those of a block's hashes that the corpus has at least ``least`` times, sorted, and one that no phrase has."""
    found, own = np.unique(found, return_counts=True)
    return np.append(found[known_counts(found, own, 0, told)[0] >= least], np.uint64(2**64 - 1))


def _chains(least: int):
    """The runs of words that are frequent alone and in pairs, in all texts of a block."""

    def find(block: pa.Table, told: pa.Table) -> pa.Table:
        texts, label = unpacked(block["texts"][0]), block["label"][0].as_py()
        often = _frequent(_ngrams(texts, label), told, least)
        n_words, chains = 0, []
        for part in _words(texts):
            words, pairs = _hashes(part, label)
            n_words += len(words)
            frequent, linked = (often[np.searchsorted(often, x)] == x for x in (words, pairs))
            linked &= frequent & np.append(frequent[1:], np.zeros(min(1, len(words)), bool))
            starts = part.starts[frequent & ~np.append(np.zeros(min(1, len(words)), bool), linked[:-1])]
            ends = part.ends[frequent & ~linked]
            edges = np.zeros(len(part.data) + 1, np.int8)
            edges[starts] += 1
            edges[ends + 1] -= 1
            data = part.data.copy()
            data[ends] = _STOP[0]
            chains.append(data[np.cumsum(edges[:-1], dtype=np.int8) > 0].tobytes())
        chains = pa.table({"text": pa.array(chains, pa.binary()).cast(pa.string())})
        return block.select(["block", "label", "part"]).append_column("rows", pa.array([n_words])).append_column("texts", pa.array([packed(chains)], pa.binary()))

    return find


def _beginnings(least: int, tasks: int):
    """For each word of a block's chains the longest frequent phrase that begins there: different ones, and how often each does."""

    def find(block: pa.Table, told: pa.Table) -> pa.Table:
        texts, label = unpacked(block["texts"][0]), block["label"][0].as_py()
        often = _frequent(_long_ngrams(texts, label), told, least)
        phrases, task = [pa.array([], pa.binary())], [np.zeros(0, np.int64)]
        for part in _words(texts):
            words, pairs = _hashes(part, label)
            threes = _longer(pairs)
            three, four = (often[np.searchsorted(often, x)] == x for x in (threes, _longer(threes)))
            last = np.arange(len(words)) + (pairs != 1) + three + (three & four)
            size = part.ends[last] + 1 - part.starts
            until = np.cumsum(size)
            data = part.data[np.arange(size.sum()) + np.repeat(part.starts - until + size, size)]
            data[until - 1] = _STOP[0]
            phrases.append(pa.Array.from_buffers(pa.binary(), len(words), [None, pa.py_buffer(np.append(0, until).astype(np.int32)), pa.py_buffer(data)]))
            task.append((np.where(pairs != 1, pairs, words) >> np.uint64(32)).astype(np.int64) % tasks)
        task, rows = np.concatenate(task), []
        order = np.argsort(task, kind="stable")
        phrases, edges = pa.concat_arrays(phrases).take(pa.array(order)), np.searchsorted(task[order], np.arange(tasks + 1))
        for i in np.flatnonzero(np.diff(edges)):
            different = phrases[edges[i] : edges[i + 1]].value_counts()
            rows.append((label, i, b"".join(different.field("values").to_pylist()), different.field("counts").to_numpy().tobytes()))
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [[]] * 4, _BEGINNINGS.types)], schema=_BEGINNINGS)

    return find


class PhraseTrie:
    """Counts phrases packed by ``_packed``: a container of sorted arrays, or once burst one such trie for each next byte."""

    def __init__(self, depth: int = 0) -> None:
        self.depth, self.size = depth, 0
        self.held: list[tuple[np.ndarray, np.ndarray]] = []
        self.below: dict[int, PhraseTrie] | None = None

    def add(self, codes: np.ndarray, n: np.ndarray) -> None:
        """Add phrases, sorted, and how often each occurs."""
        if self.below is None:
            self.held.append((codes, n))
            self.size += len(codes)
            # Merging only now and then keeps the cost of a phrase constant.
            if self.size <= 2 * BURST:
                return
            codes, n = self.phrases()
            self.held, self.size = [(codes, n)], len(codes)
            if self.size <= BURST or self.depth == 7:
                return
            self.held, self.below = [], {}
        byte = (codes >> np.uint64(56 - 8 * self.depth)).astype(np.uint8)
        edges = [0, *(np.flatnonzero(np.diff(byte)) + 1).tolist(), len(codes)]
        for start, end in zip(edges, edges[1:]):
            if start < end:
                self.below.setdefault(int(byte[start]), PhraseTrie(self.depth + 1)).add(codes[start:end], n[start:end])
        self.size = sum(trie.size for trie in self.below.values())

    def phrases(self) -> tuple[np.ndarray, np.ndarray]:
        """All phrases, sorted, and how often each occurs."""
        if self.below is None:
            found = self.held
        else:
            found = [self.below[byte].phrases() for byte in sorted(self.below)]
        if not found:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        codes, n = map(np.concatenate, zip(*found))
        return _added_up(codes, n) if self.below is None else (codes, n)

    def spilled(self) -> tuple[np.ndarray, np.ndarray]:
        """Take out the phrases of the largest subtrees, half of all; everything if nothing has burst."""
        taken = PhraseTrie(self.depth)
        if not self.below:
            taken.held, self.held, self.size = self.held, [], 0
            return taken.phrases()
        taken.below, half = {}, self.size // 2
        for byte in sorted(self.below, key=lambda byte: -self.below[byte].size):
            if self.size <= half:
                break
            taken.below[byte] = self.below.pop(byte)
            self.size -= taken.below[byte].size
        return taken.phrases()


def _added_up(codes: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each code once, sorted, with the sum of its ``n``."""
    order = np.argsort(codes)
    codes = codes[order]
    starts = np.flatnonzero(np.append(np.ones(min(1, len(codes)), bool), codes[1:] != codes[:-1]))
    return codes[starts], np.add.reduceat(n[order], starts) if len(starts) else n


def _packed(words: Iterable[np.ndarray]) -> np.ndarray:
    """The ids of the words of phrases in one number each, 16 bits a word; 0 stands for no word."""
    return reduce(lambda codes, word: (codes << np.uint64(16)) | word, words)


def _unpacked(codes: np.ndarray) -> Iterator[np.ndarray]:
    return ((codes >> np.uint64(48 - 16 * k)) & np.uint64(0xFFFF) for k in range(LONGEST))


def _run(label: str, codes: np.ndarray, n: np.ndarray, names: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Phrases and their beginnings, sorted word by word, with how often each occurs."""
    by_name = pa.array(names[1:], pa.binary()).cast(pa.string())
    order = pc.sort_indices(by_name)
    ranks = np.zeros(len(names), np.uint64)
    ranks[order.to_numpy() + 1] = np.arange(1, len(names))
    by_name = by_name.take(order)
    codes, n = _added_up(_packed(ranks[word] for word in _unpacked(codes)), n)
    until = np.append(0, np.cumsum(n))
    # A beginning is sent with the first phrase that has it, so that only some phrases are in memory in other forms.
    for start in range(0, len(codes), SENT):
        some, beginnings = codes[start : start + SENT], []
        before = np.append(codes[start - 1] if start else ~some[0], some[:-1])
        for k, word in enumerate(_unpacked(some)):
            rest = np.uint64((1 << 48 - 16 * k) - 1)
            beginning = some[(word > 0) & (some ^ before > rest)] & ~rest
            beginnings.append((beginning, until[np.searchsorted(codes, beginning | rest, "right")] - until[np.searchsorted(codes, beginning)]))
        some, times = _added_up(*map(np.concatenate, zip(*beginnings)))
        words = [by_name.take(pa.array(word.astype(np.int64) - 1, mask=word == 0)) for word in _unpacked(some)]
        phrases = pc.binary_join_element_wise(*words, " ", null_handling="skip")
        yield pa.RecordBatch.from_arrays([pa.array([label] * len(phrases), pa.string()), phrases, pa.array(times)], ["label", "phrase", "n"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs of phrases and their counts; a phrase may be in several.

    Phrases begin at every word of the ``chains``. If these come with ``times``,
    they begin at the first word of each chain only, as often as it says.
    """
    tries: dict[str, PhraseTrie] = {}
    ids, names = {_STOP: 0}, [_STOP]
    for batch in batches:
        all_times = batch["times"] if "times" in batch.schema.names else [None] * len(batch)
        for label, chains, times in zip(batch["label"].to_pylist(), batch["chains"], all_times):
            words = chains.as_py().replace(_STOP, b" . ").split()
            times = None if times is None else np.frombuffer(times.as_py(), np.int64)
            for start in range(0, len(words), AT_ONCE):
                # The words after these only end phrases that begin here.
                some = words[start : start + AT_ONCE + LONGEST - 1]
                new = set(some) - ids.keys()
                if len(names) + len(new) > MOST_WORDS:
                    for held, trie in tries.items():
                        yield from _run(held, *trie.phrases(), names)
                    tries, ids, names = {}, {_STOP: 0}, [_STOP]
                    new = set(some) - ids.keys()
                ids.update(zip(new, range(len(names), len(names) + len(new))))
                names.extend(new)
                row = np.zeros(len(some) + LONGEST - 1, np.uint64)
                row[: len(some)] = np.fromiter(map(ids.__getitem__, some), np.uint64, len(some))
                begin, n = np.flatnonzero(row[: min(AT_ONCE, len(some))]), None
                if times is not None:
                    inside = start > 0 and words[start - 1] != _STOP
                    begin = begin[np.append(inside, row[:-1] > 0)[begin] == 0]
                    n, times = times[: len(begin)], times[len(begin) :]
                windows = [row[begin]]
                for k in range(1, LONGEST):
                    # A phrase ends where its chain does.
                    windows.append(np.where(windows[-1] > 0, row[begin + k], np.uint64(0)))
                tries.setdefault(label, PhraseTrie()).add(*_added_up(_packed(windows), np.ones(len(begin), np.int64) if n is None else n))
                while sum(t.size for t in tries.values()) > HELD:
                    fullest = max(tries, key=lambda x: tries[x].size)
                    yield from _run(fullest, *tries[fullest].spilled(), names)
    for label, trie in tries.items():
        yield from _run(label, *trie.phrases(), names)


def phrase_counts(texts: DataFrame, least: int) -> tuple[DataFrame, DataFrame]:
    """How often each phrase of up to four words occurs in ``texts`` (``text, label``), and each label's number of words.

    Phrases that occur less than ``least`` times are left out.
    """
    spark, folder = texts.sparkSession, new_run_dir(texts.sparkSession, "phrases")
    texts = text_blocks(texts.select(F.lit(None).cast("long").alias("id"), "text", "label", F.lit(0).alias("part")))
    for_each_block(texts, shared_counts(texts, _ngrams), _chains(least), BLOCK).write.parquet(f"{folder}/chains")
    chains = spark.read.schema(BLOCK).parquet(f"{folder}/chains")
    tasks = -(-chains.count() // BLOCKS_A_TASK) or 1
    schema = "label string, task long, chains binary, times binary"
    # Written, as dealing rows out by range reads them twice.
    for_each_block(chains, shared_counts(chains, _long_ngrams), _beginnings(least, tasks), schema).write.parquet(f"{folder}/beginnings")
    dealt = spark.read.schema(schema).parquet(f"{folder}/beginnings").repartitionByRange(tasks, "task")
    runs = dealt.select("label", "chains", "times").mapInArrow(_counted, "label string, phrase string, n long")
    runs.groupBy("label", "phrase").agg(F.sum("n").alias("n")).where(F.col("n") >= least).write.parquet(f"{folder}/phrases")
    return spark.read.schema("label string, phrase string, n long").parquet(f"{folder}/phrases"), chains.groupBy("label").agg(F.sum("rows").alias("n"))


def _joined(words: Column, first: Column | int, size: Column) -> Column:
    return F.array_join(F.slice(words, first, size), " ")


def collocations(texts: DataFrame, least: int = 30, top: int = 2_000) -> DataFrame:
    """The phrases of two to four words that hold together most, for every ``label`` of ``texts`` (``text, label``).

    Texts are split into pieces at ``.,;:!?`` and line ends, pieces into words
    at blanks and tabs; only A to Z are lower-cased. Null texts are empty, and
    labels must be filled. A phrase that occurs ``a`` times, its first words
    ``l`` and the rest ``r`` times, scores ``2000000 * a / (l + r)``, rounded
    down, where it scores lowest. Phrases of fewer than ``least`` occurrences
    do not count, nor do those with four fifths of their occurrences inside one
    longer phrase. Returns the first ``top`` of each label: ``label, rank,
    phrase, a, l, r, n, score``, where ``n`` is the label's number of words.
    """
    counts, totals = phrase_counts(texts, least)
    words = F.split("phrase", " ")
    phrases = counts.select("label", "phrase", F.col("n").alias("a"), words.alias("words"), F.size(words).alias("size")).where("size > 1")

    cuts = phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))).select(
        "label", "phrase", "a", "cut", _joined(F.col("words"), 1, F.col("cut")).alias("first"), _joined(F.col("words"), F.col("cut") + 1, F.col("size") - F.col("cut")).alias("rest")
    )
    cuts = cuts.join(counts.select("label", F.col("phrase").alias("first"), F.col("n").alias("l")), ["label", "first"])
    cuts = cuts.join(counts.select("label", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["label", "rest"])
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div (cast(l as decimal(20, 0)) + r)")
    lowest = cuts.groupBy("label", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("lowest"))

    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda k: F.transform(F.sequence(F.lit(1), F.col("size") - k + 1), lambda i: _joined(F.col("words"), i, k))))
    inside = phrases.where("size > 2").select("label", F.explode(inner).alias("phrase"), "a").groupBy("label", "phrase").agg(F.max("a").alias("longer"))
    kept = lowest.join(inside, ["label", "phrase"], "left").where("longer is null or cast(longer as decimal(20, 0)) * 100 < cast(a as decimal(20, 0)) * 80")

    # First the best of each share of a label, then the best of those.
    order = (F.desc("score"), F.desc("a"), "phrase")
    rows = kept.select("label", "phrase", "a", "lowest.l", "lowest.r", "lowest.score", F.pmod(F.xxhash64("phrase"), F.lit(64)).alias("share"))
    best = rows.withColumn("rank", F.row_number().over(Window.partitionBy("label", "share").orderBy(*order))).where(F.col("rank") <= top)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("label").orderBy(*order))).where(F.col("rank") <= top)
    return best.join(totals, "label").select("label", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
