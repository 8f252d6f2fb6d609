"""Join texts whose sets of five-word shingles have a high Jaccard similarity.

The search follows chosen paths. Every text is a set of tokens (MinHash values
of its shingles); a run splits all texts on sampled tokens, so that texts with
the same token stay together, and splits again whatever bucket is still large.
Small buckets are compared by brute force on the tokens. Independent runs are
repeated until a pair at the threshold is found with the target recall.

Texts that the search brings together form groups, in which every pair is then
compared exactly on its shingles, each pair once. Large groups are dealt to
many tasks as pairs of blocks. Exact copies are compared once and counted as
often as they occur.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.graphs import connected_groups, roots
from erario.llm.text_arrays import blocks
from erario.session import new_run_dir

SHINGLE_WORDS = 5
TOKENS = 64
#: Buckets up to this size are compared by brute force, larger ones are split.
SMALL_BUCKET = 256
MOST_SPLITS = 3
#: Texts in one block of a group's exact comparison, and their characters.
BLOCK_TEXTS, BLOCK_CHARS = 128, 4_000_000

_SEEDS = np.random.Generator(np.random.PCG64(11)).integers(1, 2**63, TOKENS, dtype=np.uint64) | np.uint64(1)


def runs_for(recall: float, threshold: float) -> int:
    """Runs after which a pair at ``threshold`` has met with probability ``recall``."""
    meet = 1.0
    for _ in range(MOST_SPLITS):  # a quarter of the buckets are split on two tokens
        meet = 0.75 * threshold * meet + 0.25 * (1 - (1 - threshold * meet) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - meet))


def _tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for block in blocks(batch["text"]):
            hashes, bounds = block.shingles(SHINGLE_WORDS)
            tokens = np.zeros((len(bounds) - 1, TOKENS), np.int32)
            full = np.flatnonzero(np.diff(bounds))
            if len(full):
                for k, seed in enumerate(_SEEDS):
                    values = ((hashes ^ seed) * seed) >> np.uint64(33)
                    tokens[full, k] = np.minimum.reduceat(values, bounds[full]).astype(np.int32)
            out += [row if size else None for row, size in zip(tokens, np.diff(bounds))]
        yield pa.RecordBatch.from_arrays([batch["id"], batch["content"], batch["chars"], pa.array(out, pa.list_(pa.int32()))], ["id", "content", "chars", "tokens"])


def _split(members: DataFrame) -> DataFrame:
    """Send each member (``id, bucket, tokens``) on by one or two tokens that its bucket samples."""
    samples = F.sequence(F.lit(1), F.when(F.pmod(F.xxhash64("bucket"), F.lit(4)) == 0, 2).otherwise(1))
    onward = F.transform(samples, lambda i: F.pmod(F.xxhash64("bucket", i), F.lit(TOKENS)).cast("int"))
    return members.withColumn("token", F.explode(onward)).select(
        "id", F.xxhash64("bucket", "token", F.get("tokens", F.col("token"))).alias("bucket")
    )


def _compared(least: float):
    """Links between rows of the same bucket that share ``least`` of their tokens.

    Rows come sorted by bucket. Of a bucket's links, those that keep its
    linked rows connected are returned.
    """

    def links(table: pa.Table) -> pa.RecordBatch:
        ids, bucket = table["id"].to_numpy(), table["bucket"].to_numpy()
        tokens = table["tokens"].combine_chunks().flatten().to_numpy().reshape(-1, TOKENS)
        left, right, apart = [], [], 1
        while apart < len(ids) and len(at := np.flatnonzero(bucket[apart:] == bucket[:-apart])):
            close = at[(tokens[at] == tokens[at + apart]).mean(axis=1) >= least]
            left.append(close)
            right.append(close + apart)
            apart += 1
        root = roots(len(ids), np.concatenate([*left, []]).astype(int), np.concatenate([*right, []]).astype(int))
        linked = np.flatnonzero(root != np.arange(len(ids)))
        return pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["a", "b"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            if not len(batch):
                continue
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([waiting, table]) if waiting is not None else table
            bucket = table["bucket"].to_numpy()
            whole = int(np.searchsorted(bucket, bucket[-1]))
            if whole:
                yield links(table.slice(0, whole))
            waiting = table.slice(whole)
        if waiting is not None:
            yield links(waiting)

    return compare


def _candidate_links(texts: DataFrame, threshold: float, recall: float) -> DataFrame:
    """Links that connect all ``texts`` (``id, tokens``) which may be similar."""
    spark, folder = texts.sparkSession, new_run_dir(texts.sparkSession, "paths")
    runs = F.explode(F.array(*(F.lit(run).cast("long") for run in range(runs_for(recall, threshold)))))
    members, links = texts.select("id", runs.alias("bucket"), "tokens"), []
    for depth in range(MOST_SPLITS):
        _split(members).write.parquet(f"{folder}/{depth}")
        paths = spark.read.schema("id long, bucket long").parquet(f"{folder}/{depth}")
        sizes = paths.groupBy("bucket").agg(F.count("*").alias("n"), F.min("id").alias("first")).where("n > 1")
        sizes.write.parquet(f"{folder}/sizes-{depth}")
        sizes = spark.read.schema("bucket long, n long, first long").parquet(f"{folder}/sizes-{depth}")
        small = paths.join(sizes.where(f"n <= {SMALL_BUCKET}"), "bucket").select("id", "bucket").join(texts, "id")
        links.append(
            small.repartition("bucket").sortWithinPartitions("bucket", "id").select("id", "bucket", "tokens")
            .mapInArrow(_compared(threshold - 0.2), "a long, b long")
        )
        large = paths.join(sizes.where(f"n > {SMALL_BUCKET}"), "bucket")
        members = large.select("id", "bucket").join(texts, "id")
    # What no split takes apart shares a token at every step; the exact comparison decides.
    links.append(large.select(F.col("id").alias("a"), F.col("first").alias("b")))
    for part in links[1:]:
        links[0] = links[0].unionByName(part)
    return links[0]


def _exact(threshold: float):
    """Compare the texts of one unit: all pairs of a block, or those between two blocks."""

    def compare(table: pa.Table) -> pa.Table:
        table = table.combine_chunks().sort_by("id")
        ids, part, copies = (table[c].to_numpy() for c in ("id", "part", "copies"))
        sets = [np.unique(h[b[i] : b[i + 1]]) for h, b in (k.shingles(SHINGLE_WORDS) for k in blocks(table["text"])) for i in range(len(b) - 1)]
        sizes = np.array([len(s) for s in sets])
        _, column, often = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
        row, shared = np.repeat(np.arange(len(ids)), sizes), often > 1
        column = np.where(shared[column], np.cumsum(shared)[column] - 1, -1)
        order = np.argsort(column, kind="stable")
        row, column = row[order], column[order]
        common, width = np.zeros((len(ids), len(ids))), 4096
        for start in range(0, int(shared.sum()), width):
            a, b = np.searchsorted(column, (start, start + width))
            held = np.zeros((len(ids), width), np.float32)
            held[row[a:b], column[a:b] - start] = 1
            common += held @ held.T
        linked = common >= threshold * (sizes[:, None] + sizes[None, :] - common) - 1e-9
        np.fill_diagonal(linked, False)
        if table["low"][0].as_py() != table["high"][0].as_py():
            linked &= part[:, None] != part[None, :]
        root = roots(len(ids), *np.nonzero(np.triu(linked)))
        return pa.table({"id": ids, "links": linked @ copies, "nearest": ids[root]})

    return compare


def near_duplicates(documents: DataFrame, threshold: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Link all texts of ``documents`` (``id`` long, ``text``) at ``threshold`` or more.

    Returns ``id``, ``class_id``, the smallest id that links lead to, and
    ``n_links``, the number of other documents linked directly, copies
    included. Words are divided by white space; a text of fewer than five
    words is one shingle. Null texts and texts without words link with
    nothing and are their own class. A repeated row counts as a copy; rows
    without an id are left out.
    """
    spark, folder = documents.sparkSession, new_run_dir(documents.sparkSession, "near")
    documents = documents.where("id is not null").select(F.col("id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    documents.select("id", F.unhex(F.md5("text")).alias("content"), F.length("text").alias("chars"), "text").mapInArrow(
        _tokens, "id long, content binary, chars int, tokens array<int>"
    ).write.parquet(f"{folder}/tokens")
    described = spark.read.schema("id long, content binary, chars int, tokens array<int>").parquet(f"{folder}/tokens")
    contents = described.where("tokens is not null").groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("copies"))
    contents.write.parquet(f"{folder}/contents")
    contents = spark.read.schema("content binary, first long, copies long").parquet(f"{folder}/contents")
    firsts = contents.select(F.col("first").alias("id"), "content", "copies").join(described.dropDuplicates(["id", "content"]), ["id", "content"])

    candidates = connected_groups(_candidate_links(firsts.select("id", "tokens"), threshold, recall))
    grouped = candidates.join(firsts.select("id", "copies", "chars"), "id")
    sizes = grouped.groupBy("group").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_TEXTS, F.sum("chars") / BLOCK_CHARS)).cast("int").alias("parts")
    )
    units = (
        grouped.join(sizes, "group").withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("id", "group", "copies", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))
        .join(documents.dropDuplicates(["id"]), "id")
    )
    units.groupBy("group", "low", "high").applyInArrow(_exact(threshold), "id long, links long, nearest long").write.parquet(f"{folder}/links")
    links = spark.read.schema("id long, links long, nearest long").parquet(f"{folder}/links")
    classes = connected_groups(links.select(F.col("id").alias("a"), F.col("nearest").alias("b")))
    found = contents.join(links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "first", "left").join(
        classes.select(F.col("id").alias("first"), "group"), "first", "left"
    )
    own = described.select("id", F.when(F.col("tokens").isNotNull(), F.col("content")).alias("content"))
    return own.join(found, "content", "left").select(
        "id", F.coalesce("group", "first", "id").alias("class_id"),
        (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
    )
