"""Connected groups of linked ids, inside one task and across a cluster."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.session import new_run_dir

#: Links that a task holds at once.
BLOCK_LINKS = 2_000_000


def roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For nodes ``0 .. size - 1``, the smallest node each is connected to."""
    root = np.arange(size)
    while len(left):
        low = np.minimum(root[left], root[right])
        before = root.copy()
        for side in (left, right):
            np.minimum.at(root, side, low)
            np.minimum.at(root, before[side], low)
        root = root[root]
        if np.array_equal(root, before):
            break
    return root


def _to_smallest(blocks: list[np.ndarray]) -> pa.RecordBatch:
    """One link for each node of some links, to the smallest node they connect it to."""
    links = np.concatenate([np.zeros((2, 0), np.int64), *blocks], axis=1)
    nodes, place = np.unique(links, return_inverse=True)
    root = roots(len(nodes), *place.reshape(links.shape))
    linked = np.flatnonzero(root != np.arange(len(nodes)))
    return pa.RecordBatch.from_arrays([pa.array(nodes[linked]), pa.array(nodes[root[linked]])], ["a", "b"])


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come sorted by ``a``; links of the same ``a`` are never parted."""
    waiting, size = [], 0
    for batch in batches:
        waiting.append(np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]))
        size += len(batch)
        if size >= BLOCK_LINKS:
            links = np.concatenate(waiting, axis=1)
            whole = int(np.searchsorted(links[0], links[0, -1]))
            yield _to_smallest([links[:, :whole]])
            waiting, size = [links[:, whole:]], size - whole
    yield _to_smallest(waiting)


def _shorten(links: DataFrame) -> DataFrame:
    return links.sortWithinPartitions("a").mapInArrow(_shortened, "a long, b long")


def _past_known(links: DataFrame, nodes: DataFrame, often: float) -> DataFrame:
    """Lead each of the ``links`` on from its ``b`` to the smallest neighbour of that.

    Nodes that end more than ``often`` links are few, so they are broadcast,
    and the links of a large group's centre never meet in one task.
    """
    busy = nodes.where(F.col("n") > often).select(F.col("id").alias("b"), F.col("low").alias("known"))
    found = links.join(F.broadcast(busy), "b", "left")
    others = found.where("known is null").join(nodes.where(F.col("n").between(1, often)).select(F.col("id").alias("b"), "low"), "b")
    return found.where("known is not null").select("a", F.col("known").alias("b")).unionByName(others.select("a", F.col("low").alias("b")))


def connected_groups(links: DataFrame) -> DataFrame:
    """Map every id in ``links`` (columns ``a``, ``b``) to its group.

    Returns ``id`` and ``group``, the smallest id reachable. Ids without a
    link to another id are left out. Links always lead from a larger id to a
    smaller one. Each pass brings the links of every larger id together, where
    a task joins all it sees to the smallest id, and then leads links on past
    ids that have smaller neighbours themselves, so that long chains halve.
    Passes write to the shared checkpoint folder, and the driver only sees two
    numbers per pass.
    """
    spark, folder, step = links.sparkSession, new_run_dir(links.sparkSession, "groups"), 0
    links = _shorten(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        _shorten(links.repartition("a")).write.parquet(f"{folder}/links-{step}")
        links = spark.read.schema("a long, b long").parquet(f"{folder}/links-{step}")
        # A link says of its a that b is near, and of its b that a link ends there.
        ends = F.array(
            F.struct(F.col("a").alias("id"), F.col("b").alias("low"), F.col("b").alias("high"), F.lit(0).alias("n")),
            F.struct(F.col("b").alias("id"), F.col("b").alias("low"), F.lit(None).cast("long").alias("high"), F.lit(1).alias("n")),
        )
        links.select(F.inline(ends)).groupBy("id").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n")).write.parquet(
            f"{folder}/nodes-{step}"
        )
        nodes = spark.read.schema("id long, low long, high long, n long").parquet(f"{folder}/nodes-{step}")
        total, unsettled = nodes.agg(F.sum("n"), F.count_if((F.col("low") < F.col("id")) & ((F.col("n") > 0) | (F.col("high") > F.col("low"))))).first()
        if not unsettled:
            return nodes.select("id", F.col("low").alias("group"))
        links, step = _past_known(links, nodes, total / 1000), step + 1  # under 1,000 nodes end more links than that
