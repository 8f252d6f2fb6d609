"""Find benchmark items that documents contain.

Items are short and documents can be long, so their similarity says little;
what counts is the share of an item's five-word shingles that a document
holds. Items are partitioned by size, and each partition keeps as many of an
item's smallest shingle hashes (its MinHash sketch) as the threshold allows to
be missing there, and one more: a document that contains the item must then
hold one of them. Such candidates are verified on all shingles of the item.
Shorter items are one shingle of their own length, which a document has to
hold as it stands. In scripts without spaces every character is a word.

Every document is read where it lies; nothing is shuffled. Items go to the
tasks in blocks of a fixed number of shingles, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.text_arrays import BLOCK_BYTES, PUNCTUATION, Block, blocks

SHINGLE_WORDS = 5
BLOCK_SHINGLES = 2_000_000

#: Characters of scripts that put no spaces between words.
_UNSPACED = r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"


def _word_blocks(texts: pa.Array) -> Iterator[Block]:
    """The texts as words; case and punctuation do not count. Only about a block of text is held in another form."""
    rows = max(1, len(texts) * BLOCK_BYTES // max(texts.nbytes, 1))
    for start in range(0, len(texts), rows):
        lower = pc.utf8_lower(pc.fill_null(texts.slice(start, rows), ""))
        for block in blocks(pc.replace_substring_regex(lower, _UNSPACED, r" \1 "), PUNCTUATION):
            yield replace(block, first=start + block.first)


def _shingles(block: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` words, and where each text's begin."""
    at, hashes = block.windows(size)
    return hashes, np.searchsorted(at, block.bounds)


def _item_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, sets = [], []
        for block in _word_blocks(batch["text"]):
            found = [_shingles(block, size) for size in range(1, SHINGLE_WORDS + 1)]
            for i, words in enumerate(np.minimum(np.diff(block.bounds), SHINGLE_WORDS).tolist()):
                hashes, bounds = found[max(words, 1) - 1]
                sizes.append(words)
                sets.append(np.unique(hashes[bounds[i] : bounds[i + 1]]).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch["item"], pa.array(sizes, pa.int32()), pa.array(sets, pa.list_(pa.int64()))], ["item", "words", "shingles"])


def _sketch_size(shingles: int, threshold: float) -> int:
    """Hashes kept for an item: sizes up to the next power of two share one number."""
    upper = 1 << (shingles - 1).bit_length()
    return min(shingles, int(upper * (1 - threshold) + 1e-9) + 1)


def _search(items: list[tuple[int, np.ndarray]], words: int, threshold: float):
    """Find ``items``, whose shingles have ``words`` words each."""
    sketches = [np.sort(s)[: _sketch_size(len(s), threshold)] for _, s in items]
    owner = np.repeat(np.arange(len(items)), [len(s) for s in sketches])
    sketch = np.concatenate(sketches)
    order = np.argsort(sketch, kind="stable")
    sketch, owner = sketch[order], owner[order]

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for block in _word_blocks(batch["text"]):
                hashes, bounds = _shingles(block, words)
                low = np.searchsorted(sketch, hashes)
                hit = np.flatnonzero(sketch[np.minimum(low, len(sketch) - 1)] == hashes)
                text = np.searchsorted(bounds, hit, side="right") - 1
                for i in np.unique(text):
                    seen = np.unique(hashes[hit[text == i]])
                    near = np.unique(np.concatenate([owner[a:b] for a, b in zip(np.searchsorted(sketch, seen), np.searchsorted(sketch, seen, "right"))]))
                    own = np.unique(hashes[bounds[i] : bounds[i + 1]])
                    for k in near:
                        item, wanted = items[k]
                        share = float((own[np.minimum(np.searchsorted(own, wanted), len(own) - 1)] == wanted).mean())
                        if share >= threshold - 1e-12:
                            found.append((int(block.first + i), item, share))
            rows, which, shares = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch["id"].take(pa.array(rows, pa.int64())), pa.array(which, pa.int64()), pa.array(shares, pa.float64())], ["id", "item", "containment"]
            )

    return find


def contained_items(documents: DataFrame, benchmark: DataFrame, threshold: float = 0.8, least_words: int = 1) -> DataFrame:
    """Pairs of a document and a benchmark item it contains.

    ``documents`` has the columns ``id`` and ``text``, ``benchmark`` ``item``
    and ``text``. Returns ``id, item, containment``, the share of the item's
    shingles found in the document, for shares of ``threshold`` or more. Items
    of fewer than five words are found where they stand word for word, however
    common they are; raise ``least_words`` to leave the shortest out. Null texts and items without words are left out. Repeated
    rows are each reported.
    """
    items = benchmark.select(F.col("item").cast("long"), "text").mapInArrow(_item_shingles, "item long, words int, shingles array<long>").where("size(shingles) > 0").where(F.col("words") >= least_words)
    total = items.agg(F.sum(F.size("shingles"))).first()[0] or 0
    n_blocks = -(-total // BLOCK_SHINGLES)
    texts = documents.select("id", "text").where("text is not null")
    schema = f"id {documents.schema['id'].dataType.simpleString()}, item long, containment double"
    found = []
    for number in range(n_blocks):
        block = items.where(F.pmod(F.xxhash64("item", "shingles"), F.lit(n_blocks)) == number).collect()
        for words in sorted({r["words"] for r in block}):
            sets = [(r["item"], np.array(r["shingles"], np.int64).view(np.uint64)) for r in block if r["words"] == words]
            found.append(texts.mapInArrow(_search(sets, words, threshold), schema))
    return reduce(DataFrame.unionByName, found) if found else documents.sparkSession.createDataFrame([], schema)
