"""Remove word passages that occur more than once in a corpus.

A window of ``size`` words is repeated when the same words also start
anywhere else, in any text. Finding such windows by hashing all of them would
shuffle every word, so the search goes by difference-cover anchors: shorter
windows are hashed only where their position modulo ``PERIOD`` is in
``COVER``. For any two positions some shift below the period brings both into
the cover, so two equal windows always share an aligned anchor. Only texts
with a repeated anchor go on, and there the anchors are extended: the full
windows around them are compared across the corpus. Exact copies are compared once,
and texts travel compressed.

Hashes have 64 bits.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from erario.llm.text_arrays import blocks, mix
from erario.session import new_run_dir

PERIOD = 21
#: Every difference modulo the period occurs between two of these.
COVER = (0, 1, 4, 14, 16)

_PLACES = "hash long, text_key long, at int, again boolean"


def _places(key: np.ndarray, at: np.ndarray, hashes: np.ndarray, known: np.ndarray | bool = False) -> pa.RecordBatch:
    """One row per place; ``known`` tells which are repeated anyway. A hash that a block holds many times is sent to be
    compared once; its further places are known to be repeated and get hashes
    of their own, so that a passage which fills the corpus does not meet in
    one task."""
    order = np.argsort(hashes, kind="stable")
    known = np.broadcast_to(known, len(hashes))[order]
    key, at, hashes = key[order], at[order], hashes[order]
    same = hashes[1:] == hashes[:-1]
    later, again = np.append(False, same), np.append(False, same) | np.append(same, False) | known
    hashes[later] = mix(hashes[later] ^ mix(key[later].view(np.uint64) + at[later].astype(np.uint64)))
    return pa.RecordBatch.from_arrays(
        [pa.array(hashes.view(np.int64)), pa.array(key), pa.array(at.astype(np.int32)), pa.array(again)], ["hash", "text_key", "at", "again"]
    )


def _compressed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text of a batch once, compressed, with its number of copies there."""
    packer = zstandard.ZstdCompressor()
    for batch in batches:
        keys, first, copies = np.unique(batch["text_key"].to_numpy(), return_index=True, return_counts=True)
        packed = [packer.compress(batch["text"][i].as_buffer()) for i in first.tolist()]
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(copies), pa.array(packed, pa.binary())], ["text_key", "copies", "packed"])


def _texts(packed: pa.Array) -> pa.Array:
    unpacker = zstandard.ZstdDecompressor()
    return pa.array([unpacker.decompress(p.as_buffer()) for p in packed], pa.binary()).cast(pa.string())


def _anchors(size: int):
    length = size - PERIOD + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["text_key"].to_numpy()
            for block in blocks(batch["text"]):
                at, hashes = block.windows(length)
                text = np.searchsorted(block.bounds, at, side="right") - 1
                place = at - block.bounds[text]
                chosen = np.isin(place % PERIOD, COVER) & (np.diff(block.bounds)[text] >= size)
                if chosen.any():
                    text = text[chosen]
                    yield _places(keys[block.first + text], place[chosen], hashes[chosen])

    return find


def _windows_at_anchors(size: int):
    """The full windows that hold one of a text's repeated anchors."""
    length = size - PERIOD + 1

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, copies, anchors = batch["text_key"].to_numpy(), batch["copies"].to_numpy(), batch["places"]
            for block in blocks(_texts(batch["packed"])):
                near = np.zeros(len(block.words) + 1, np.int64)
                for i in range(len(block.bounds) - 1):
                    start = block.bounds[i] + np.asarray(anchors[block.first + i].values)
                    np.add.at(near, np.maximum(start - (size - length), block.bounds[i]), 1)
                    np.add.at(near, start + 1, -1)
                at, hashes = block.windows(size)
                chosen = np.cumsum(near)[at] > 0
                if chosen.any():
                    at = at[chosen]
                    text = np.searchsorted(block.bounds, at, side="right") - 1
                    yield _places(keys[block.first + text], at - block.bounds[text], hashes[chosen], copies[block.first + text] > 1)

    return find


def _repeated_places(places: DataFrame) -> DataFrame:
    """Per text, the sorted places whose hash occurs at least twice."""
    others = F.count("*").over(Window.partitionBy("hash"))
    return (
        places.withColumn("n", others).where("again or n > 1")
        .groupBy("text_key").agg(F.sort_array(F.collect_set("at")).alias("places"))
    )


def _kept_words(size: int):
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, removed = [], []
            for text, places in zip(_texts(batch["packed"]), batch["places"]):
                words = text.as_buffer().to_pybytes().split()
                covered = np.zeros(len(words) + 1, np.int64)
                start = np.asarray(places.values)
                np.add.at(covered, start, 1)
                np.add.at(covered, start + size, -1)
                gone = np.cumsum(covered[:-1]) > 0
                texts.append(b" ".join([w for w, drop in zip(words, gone) if not drop]).decode())
                removed.append(int(gone.sum()))
            yield pa.RecordBatch.from_arrays([batch["text_key"], pa.array(texts, pa.string()), pa.array(removed, pa.int64())], ["text_key", "text", "n_removed"])

    return keep


def passages_removed(texts: DataFrame, size: int = 35) -> DataFrame:
    """Find the texts of ``texts`` (column ``text``) that change.

    Returns ``text_key`` (see the function of that name), ``text``, the words
    left over joined by single spaces, and ``n_removed``, once for every
    different text that loses words. A word goes if any repeated window covers
    it, in every place where the passage occurs. Words are runs of anything
    but ASCII white space. Null texts and texts of fewer than ``size`` words
    never change; a repeated row counts as another occurrence of its text.
    """
    if size < PERIOD + 4:
        raise ValueError(f"windows need at least {PERIOD + 4} words")
    spark, folder = texts.sparkSession, new_run_dir(texts.sparkSession, "passages")
    texts = texts.where("text is not null").select(text_key(F.col("text")).alias("text_key"), "text")
    anchors = _repeated_places(texts.mapInArrow(_anchors(size), _PLACES))
    packed = texts.mapInArrow(_compressed, "text_key long, copies long, packed binary")
    packed.join(anchors, "text_key").groupBy("text_key").agg(
        F.sum("copies").alias("copies"), F.first("packed").alias("packed"), F.first("places").alias("places")
    ).write.parquet(folder)
    suspects = spark.read.schema("text_key long, copies long, packed binary, places array<int>").parquet(folder)
    repeated = _repeated_places(suspects.mapInArrow(_windows_at_anchors(size), _PLACES))
    return suspects.select("text_key", "packed").join(repeated, "text_key").mapInArrow(_kept_words(size), "text_key long, text string, n_removed long")


def text_key(text: Column) -> Column:
    """Identifies a text by its content."""
    return F.xxhash64(text)
