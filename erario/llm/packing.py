"""Tokenise documents and pack them into training sequences of fixed capacity.

Documents longer than a sequence are cut; every other piece stays whole. Full
pieces are sequences of their own. The others are packed best-fit in
partitions, then in a tree: bins that stay under-filled move on as items, the
bins of several partitions meeting in one task, until one round is left. A
partition hands on only its emptiest bins, as many as are worth combining, so
no round's tasks grow with the data.
"""

from __future__ import annotations

import array
import base64
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.session import new_run_dir

END_OF_TEXT = 2
#: Texts that are one token wherever they stand.
SPECIAL_TOKENS = {"<|endoftext|>": 50256}
#: Pieces packed by one task at first, partitions that meet in the next round, bins each hands on.
FIRST_ROUND, FAN_IN, HANDED_ON = 50_000, 8, 2_000

#: How the vocabulary's texts are split before merging bytes.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Blanks in numbers that the split above cannot step back over.
_LONG_BLANKS = re.compile("[\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

_PIECE = "struct<id:long,piece:int,start:long,length:int,ids_crc32:long,offset:int>"
_BINS = f"filled int, done boolean, pieces array<{_PIECE}>"


def encoding(ranks: bytes) -> tiktoken.Encoding:
    """A byte-level BPE encoding from the content of a file of ranked tokens."""
    tokens = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("ranked", pat_str=_SPLIT, mergeable_ranks={base64.b64decode(t): int(r) for t, r in tokens}, special_tokens=SPECIAL_TOKENS)


def token_ids(encoder: tiktoken.Encoding, text: str) -> array.array:
    """The ids of a text.

    Blanks before a word are one piece but for the last of them, so long runs of
    blanks are encoded apart from what surrounds them.
    """
    ids, start = array.array("I"), 0
    for run in _LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        ids.extend(encoder.encode(text[start : run.start()], allowed_special="all"))
        ids.extend(encoder._encode_single_piece(text[run.start() : end]))
        start = end
    ids.extend(encoder.encode(text[start:], allowed_special="all"))
    return ids


def token_pieces(documents: DataFrame, ranks_path: str, capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """Tokenise ``documents`` (``id`` long, ``text``) and cut them to ``capacity``.

    A document's tokens end with ``END_OF_TEXT``; null and empty texts have
    that one only. Only the first piece of a document may be shorter than
    ``capacity``. Returns ``id, piece, start, length, ids_crc32`` and, if asked
    for, the token ``ids``. ``ranks_path`` is read on the driver.
    """
    with open(ranks_path, "rb") as file:
        ranks = file.read()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoding(ranks)
        for batch in batches:
            rows, pieces = [], []
            for number, text in enumerate(batch["text"]):
                ids = token_ids(encoder, text.as_py() or "")
                ids.append(END_OF_TEXT)
                first = (len(ids) - 1) % capacity + 1
                edges = [0, *range(first, len(ids) + 1, capacity)]
                for piece, (a, b) in enumerate(zip(edges, edges[1:])):
                    rows.append(number)
                    pieces.append((piece, a, b - a, zlib.crc32(ids[a:b].tobytes()), ids[a:b] if with_ids else None))
            columns = list(zip(*pieces)) if pieces else [()] * 5
            types = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.list_(pa.int32())][: 5 if with_ids else 4]
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), *(pa.array(c, t) for c, t in zip(columns, types))],
                ["id", "piece", "start", "length", "ids_crc32", "ids"][: len(types) + 1],
            )

    schema = "id long, piece int, start long, length int, ids_crc32 long" + ", ids array<int>" * with_ids
    return documents.select(F.col("id").cast("long"), "text").mapInArrow(cut, schema)


def best_fit(lengths: np.ndarray, capacity: int) -> list[list[int]]:
    """Items by bin: the longest first, each into the fullest bin that has room."""
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, bins = 0, []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            number = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
            bins[number].append(item)
        else:
            room, number = capacity, len(bins)
            bins.append([item])
        if room > length:
            with_room[room - length].append(number)
            rooms |= 1 << (room - length)
    return bins


def _packed(capacity: int, last: bool):
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if len(b)]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        bins = best_fit(table["filled"].to_numpy(), capacity)
        items = table["pieces"].combine_chunks().take(pa.array([i for b in bins for i in b], pa.int64()))
        counts = np.diff(items.offsets.to_numpy())
        edges = np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], np.cumsum([len(b) for b in bins])])]
        pieces = items.flatten()
        lengths = pieces.field("length").to_numpy()
        before = np.concatenate([[0], np.cumsum(lengths)])
        filled = np.diff(before[edges])
        offset = before[:-1] - np.repeat(before[edges[:-1]], np.diff(edges))
        names = [f.name for f in pieces.type]
        columns = [pieces.field(n) if n != "offset" else pa.array(offset.astype(np.int32)) for n in names]
        done = np.ones(len(bins), bool)
        if not last:
            done[np.argsort(filled, kind="stable")[:HANDED_ON]] = False
            done |= filled == capacity
        packed = pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), pa.StructArray.from_arrays(columns, names))
        yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), pa.array(done), packed], ["filled", "done", "pieces"])

    return pack


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Place ``pieces`` (from ``token_pieces``) in as few sequences as best-fit finds.

    Adds ``sequence_id`` and ``offset``, the piece's place in its sequence.
    Pieces lie without gaps; each occurs in exactly one sequence.
    """
    spark, folder = pieces.sparkSession, new_run_dir(pieces.sparkSession, "packing")
    fields = [F.col(c) for c in ("id", "piece", "start", "length", "ids_crc32")]
    pieces.select(
        F.col("length").alias("filled"), (F.col("length") == capacity).alias("done"),
        F.array(F.struct(*fields, F.lit(0).alias("offset"))).alias("pieces"),
    ).write.parquet(f"{folder}/0")
    rounds = [spark.read.schema(_BINS).parquet(f"{folder}/0")]
    parts = -(-rounds[0].where("not done").count() // FIRST_ROUND)
    while parts:
        items = rounds[-1].where("not done").repartition(parts, F.xxhash64("pieces"))
        items.mapInArrow(_packed(capacity, parts == 1), _BINS).write.parquet(f"{folder}/{len(rounds)}")
        rounds.append(spark.read.schema(_BINS).parquet(f"{folder}/{len(rounds)}"))
        parts = -(-parts // FAN_IN) if parts > 1 else 0
    bins = rounds[0].where("done")
    for later in rounds[1:]:
        bins = bins.unionByName(later.where("done"))
    numbered = bins.select(F.monotonically_increasing_id().alias("sequence_id"), "pieces")
    return numbered.select("sequence_id", F.inline("pieces")).select(
        "id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"
    )


def sequences(pieces: DataFrame, placed: DataFrame) -> DataFrame:
    """The token ids of each sequence, from pieces with their ``ids`` and the places ``pack`` gave them."""
    parts = pieces.select("id", "piece", "ids").join(placed.select("id", "piece", "sequence_id", "offset"), ["id", "piece"])
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda part: part["ids"])).alias("ids"))
