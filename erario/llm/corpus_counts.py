"""How often the n-grams of a text occur in the whole corpus, told to that text's task.

Texts are packed into blocks of about ``BLOCK_BYTES``. A block sends the hash of
each different n-gram once, with its count; hashes are cut into slices of equal
width, and one task adds up a slice. Back come the counts alone, in the order of
the block's own hashes, and 0 for an n-gram that no other block has. So no table
of the corpus's n-grams is broadcast, and a frequent n-gram is one entry per
block.

Hashes have 64 bits. The lowest one is free for the caller.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.session import new_run_dir

BLOCK_BYTES = 4 << 20

BLOCK = "block long, label string, part int, rows long, texts binary"
_COUNTS = "block long, first long, counts binary, totals array<long>"


def packed(table: pa.Table) -> bytes:
    """The rows of a block in few bytes, for ``unpacked`` to read."""
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_table(table)
    return sink.getvalue().to_pybytes()


def unpacked(texts: pa.Scalar) -> pa.Table:
    """The rows (``id``, ``text``) of a block."""
    return pa.ipc.open_stream(texts.as_buffer()).read_all()


def _small(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in batches of about a sixteenth of a block."""
    for batch in batches:
        rows = max(1, len(batch) * (BLOCK_BYTES // 16) // max(batch.nbytes, 1))
        yield from (batch.slice(start, rows) for start in range(0, len(batch), rows))


def text_blocks(texts: DataFrame) -> DataFrame:
    """Pack ``texts`` (``id, text, label, part``) into blocks that share ``label`` and ``part``, written once."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, held = TaskContext.get().partitionId() << 32, {}

        def block(key: tuple) -> pa.RecordBatch:
            nonlocal number
            number += 1
            table = pa.Table.from_batches(held.pop(key)[0])
            return pa.RecordBatch.from_pylist([{"block": number, "label": key[0], "part": key[1], "rows": len(table), "texts": packed(table)}], schema)

        for batch in _small(batches):
            keys = list(zip(batch["label"].to_pylist(), batch["part"].to_pylist()))
            places: dict[tuple, list[int]] = {}
            for row, key in enumerate(keys):
                places.setdefault(key, []).append(row)
            for key, rows in places.items():
                chosen = batch.select(["id", "text"]).take(pa.array(rows))
                parts, size = held.get(key, ([], 0))
                held[key] = ([*parts, chosen], size + chosen.nbytes)
                if held[key][1] >= BLOCK_BYTES:
                    yield block(key)
            # Many labels together hold no more than a few blocks.
            while sum(size for _, size in held.values()) > 4 * BLOCK_BYTES:
                yield block(max(held, key=lambda k: held[k][1]))
        for key in list(held):
            yield block(key)

    schema = pa.schema([("block", pa.int64()), ("label", pa.string()), ("part", pa.int32()), ("rows", pa.int64()), ("texts", pa.binary())])
    folder = new_run_dir(texts.sparkSession, "blocks")
    texts.select("id", "text", "label", "part").mapInArrow(pack, BLOCK).write.parquet(folder)
    return texts.sparkSession.read.schema(BLOCK).parquet(folder)


def _shortened(values: np.ndarray) -> bytes:
    """64-bit values byte by byte, so that their leading zeros lie together."""
    return zstandard.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), 1)


def _restored(shortened: pa.Scalar) -> np.ndarray:
    columns = np.frombuffer(zstandard.decompress(shortened.as_buffer()), np.uint8).reshape(8, -1)
    return np.ascontiguousarray(columns.T).view(np.uint64).ravel()


def shared_counts(blocks: DataFrame, ngrams: Callable[[pa.Table, str], np.ndarray], parts: int = 1) -> DataFrame:
    """Corpus-wide counts of the n-grams that several blocks have.

    ``ngrams`` gives the hash of every n-gram occurrence of a block's texts and
    label. Returns rows of ``block, first, counts``, several for each block:
    ``counts`` begin with the hash ``first`` and have one entry for each hash
    and each ``part`` below ``parts`` of the corpus (all of part 0 first), for
    ``known_counts`` to read. Rows without a block have ``totals`` instead: how
    many different even hashes these parts have together, and their occurrences
    in each part.
    """
    bits = max(1, int(blocks.count()).bit_length())

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                found, n = np.unique(ngrams(unpacked(batch["texts"][row]), batch["label"][row].as_py()), return_counts=True)
                edges = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
                bounds = np.append(np.searchsorted(found, edges), len(found))
                slices = np.flatnonzero(np.diff(bounds))
                hashes = [_shortened(np.diff(found[bounds[i] : bounds[i + 1]], prepend=np.uint64(0))) for i in slices]
                counts = [_shortened(n[bounds[i] : bounds[i + 1]]) for i in slices]
                block, part = (pa.array(np.full(len(slices), batch[c][row].as_py())) for c in ("block", "part"))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(slices), block, part, pa.array(hashes, pa.binary()), pa.array(counts, pa.binary())], ["slice", "block", "part", "hashes", "n"]
                )

    def add(rows: pa.Table) -> pa.Table:
        hashes = [np.cumsum(_restored(h), dtype=np.uint64) for h in rows["hashes"]]
        bounds = np.cumsum([0, *map(len, hashes)])
        found, place, blocks_with = np.unique(np.concatenate(hashes), return_inverse=True, return_counts=True)
        n, part = np.concatenate([_restored(n) for n in rows["n"]]), np.repeat(rows["part"].to_numpy(), np.diff(bounds))
        totals = np.stack([np.bincount(place, n * (part == p), len(found)).astype(np.int64) for p in range(parts)])
        even = totals[:, found & np.uint64(1) == 0]
        told = (totals * (blocks_with > 1))[:, place]
        counts = [_shortened(told[:, a:b].ravel()) for a, b in zip(bounds, bounds[1:])]
        return pa.table({
            "block": pa.array([*rows["block"].to_pylist(), None], pa.int64()),
            "first": pa.array([*(h[0].astype(np.int64) for h in hashes), None], pa.int64()),
            "counts": pa.array([*counts, None], pa.binary()),
            "totals": pa.array([*[None] * len(hashes), [(even.sum(0) > 0).sum(), *even.sum(1)]], pa.list_(pa.int64())),
        })

    folder = new_run_dir(blocks.sparkSession, "counts")
    sent = blocks.mapInArrow(send, "slice long, block long, part long, hashes binary, n binary")
    sent.groupBy("slice").applyInArrow(add, _COUNTS).write.parquet(folder)
    return blocks.sparkSession.read.schema(_COUNTS).parquet(folder)


def for_each_block(blocks: DataFrame, told: DataFrame, function: Callable[[pa.Table, pa.Table], pa.Table], schema: str) -> DataFrame:
    """Apply ``function`` to every block and what ``shared_counts`` told it."""
    told = told.select("block", "first", "counts").join(blocks.select("block"), "block", "left_semi")
    return blocks.groupBy("block").cogroup(told.groupBy("block")).applyInArrow(function, schema)


def known_counts(found: np.ndarray, own: np.ndarray, part: int, told: pa.Table, parts: int = 1) -> np.ndarray:
    """Corpus-wide counts, one row a part, of a block's different n-grams (``found``, sorted; ``own``: their counts in the block)."""
    counts = np.zeros((parts, len(found)), np.int64)
    for first, n in zip(told["first"].to_numpy().view(np.uint64), told["counts"]):
        n = _restored(n).astype(np.int64).reshape(parts, -1)
        place = int(np.searchsorted(found, first))
        counts[:, place : place + n.shape[1]] = n
    if part < parts:
        # What this block alone has was not told.
        counts[part] = np.maximum(counts[part], own)
    return counts
