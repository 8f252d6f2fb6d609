"""Link embedding vectors of high cosine similarity through a search graph.

Clusters of a sampled fit split the vectors into shards that overlap at their
borders. Each shard builds a flat graph with robust pruning: a node keeps its
nearest candidates unless one already kept is much closer to them. The
adjacency lists of all shards are united. Every vector then searches the
shards within reach: from its own neighbours, where it is no node greedily
from the shard's medoid too, and on through everything near the wanted range.
Similarities are computed in double precision, so no link is below the
threshold; recall is audited against brute force for sampled vectors that have
links, and the reach is widened until it suffices. Where too few linked vectors
are known to tell, every shard that can hold a link is searched.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from erario.llm.graphs import connected_groups, roots
from erario.session import new_run_dir

#: Vectors aimed at per cluster and allowed in one shard; clusters and sampled vectors at most.
CLUSTER_ROWS, SHARD_ROWS, MOST_CLUSTERS, FIT_ROWS = 2_000, 4_000, 1_024, 20_000
#: Candidates and neighbours of a node, and how much closer a kept neighbour must be to drop a candidate.
CANDIDATES, NEIGHBOURS, PRUNE = 32, 16, 1.2
#: Best points a visitor goes on from, how far below the threshold a search goes on, vectors searched and steps taken at a time.
BEAM, SLACK, QUERY_BLOCK, STEPS = 8, 0.1, 256, 20_000
#: Vectors compared with all others at a time and at most, and how many linked ones are enough to judge a search.
AUDIT_BLOCK, MOST_ASKED, LEAST_LINKED = 4_000, 200_000, 300

_VECTOR = "id long, content binary, unit array<double>"
_SEEDED = 5


def _unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length one; null where a vector is null, zero or not finite."""
    for batch in batches:
        units = []
        for vector in batch["vector"]:
            values = vector.values.to_numpy(zero_copy_only=False).astype(np.float64) if vector.is_valid and len(vector) else np.zeros(1)
            largest = np.abs(values).max()
            unit = values / largest if np.isfinite(largest) and largest > 0 else None
            units.append(None if unit is None else unit / np.linalg.norm(unit) + 0.0)
        content = [None if u is None else hashlib.blake2b(u.tobytes(), digest_size=16).digest() for u in units]
        yield pa.RecordBatch.from_arrays([batch["id"], pa.array(content, pa.binary()), pa.array(units, pa.list_(pa.float64()))], ["id", "content", "unit"])


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def _centers(sample: np.ndarray, count: int) -> np.ndarray:
    """Cluster centres of unit vectors (spherical k-means)."""
    centers = sample[np.random.Generator(np.random.PCG64(_SEEDED)).permutation(len(sample))[:count]]
    for _ in range(8):
        near = (sample @ centers.T).argmax(axis=1)
        sums = np.zeros_like(centers)
        np.add.at(sums, near, sample)
        size = np.linalg.norm(sums, axis=1, keepdims=True)
        centers = np.where(size > 0, sums / np.maximum(size, 1e-300), centers)
    return centers


def _routes(centers: np.ndarray, parts: np.ndarray, reach: float):
    """Send each vector home, to the next cluster's graph, and as a query to all shards within ``reach`` radians."""

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_shard = np.concatenate([[0], np.cumsum(parts)])
        for batch in batches:
            if not len(batch):
                continue
            angle = np.arccos(np.clip(_matrix(batch["unit"]) @ centers.T, -1, 1))
            order = np.argsort(angle, axis=1, kind="stable")[:, :2]
            number = np.arange(len(batch))
            ids = batch["id"].to_numpy()
            near = angle <= angle[number, order[:, 0]][:, None] + reach
            near[number, order[:, -1]] = True
            row, cluster = np.nonzero(near)
            row, cluster = np.repeat(row, parts[cluster]), np.repeat(cluster, parts[cluster])
            part = np.arange(len(row)) - np.concatenate([[0], np.flatnonzero((np.diff(row) != 0) | (np.diff(cluster) != 0)) + 1])[
                np.cumsum(np.concatenate([[0], (np.diff(row) != 0) | (np.diff(cluster) != 0)]))
            ]
            own_part = ids[row] % parts[cluster] == part
            home = own_part & (cluster == order[row, 0])
            node = own_part & (home | (cluster == order[row, -1]))
            yield pa.RecordBatch.from_arrays(
                [pa.array(first_shard[cluster] + part), pa.array(home), pa.array(node), *(c.take(pa.array(row)) for c in batch.columns)],
                ["shard", "home", "node", *batch.schema.names],
            )

    return route


def pruned_neighbours(points: np.ndarray) -> list[np.ndarray]:
    """Neighbours of each point in a robust-pruned graph, in both directions."""
    n = len(points)
    random = np.random.Generator(np.random.PCG64(_SEEDED))
    left, right = [], []
    for start in range(0, n, QUERY_BLOCK):
        own = np.arange(start, min(start + QUERY_BLOCK, n))
        close = points[own] @ points.T
        close[np.arange(len(own)), own] = -np.inf
        nearest = np.argpartition(-close, min(CANDIDATES, n - 1) - 1, axis=1)[:, :CANDIDATES] if n > 1 else np.zeros((1, 0), int)
        found = np.concatenate([nearest, random.integers(0, n, (len(own), CANDIDATES // 4))], axis=1)
        apart = 1 - np.take_along_axis(close, found, axis=1)
        order = np.argsort(apart, axis=1, kind="stable")
        found, apart = np.take_along_axis(found, order, axis=1), np.take_along_axis(apart, order, axis=1)
        between = 1 - np.einsum("nid,njd->nij", points[found], points[found], optimize=True)
        alive, row = np.isfinite(apart), np.arange(len(own))
        for _ in range(NEIGHBOURS):
            pick = alive.argmax(axis=1)
            open_ = alive[row, pick]
            left.append(own[open_])
            right.append(found[row, pick][open_])
            alive &= PRUNE * between[row, pick] > apart
            alive[row, pick] = False
    left, right = np.concatenate(left), np.concatenate(right)
    pairs = np.unique(np.concatenate([left * n + right, right * n + left]))
    return np.split(pairs % n, np.searchsorted(pairs // n, np.arange(1, n)))


def _listed(edges: np.ndarray, members: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The members of the lists of some rows, and for each the place of its row in ``row``."""
    count = edges[row + 1] - edges[row]
    place = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    return members[np.repeat(edges[row], count) + place], np.repeat(np.arange(len(row)), count)


def range_search(units: np.ndarray, node: np.ndarray, edges: np.ndarray, members: np.ndarray, threshold: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Search the nodes of a graph for each of the ``units``; yields row numbers of pairs found with a cosine of ``threshold`` or more.

    Row ``i`` has the neighbours ``members[edges[i]:edges[i + 1]]``, numbered
    among the rows that are a ``node``. A search begins at the neighbours of the
    vector itself, and only looks at what its steps lead to.
    """
    nodes = np.flatnonzero(node)
    points = units[nodes]
    medoid = int((points @ points.mean(axis=0)).argmax())
    for start in range(0, len(units), QUERY_BLOCK):
        queries = units[start : start + QUERY_BLOCK]
        visitors = np.flatnonzero(~node[start : start + QUERY_BLOCK])
        seen = np.zeros(len(queries) * len(nodes), bool)
        # A node's neighbours are its nearest. Others have to come near first, so they go on from the best they have seen.
        best = np.full((len(queries), BEAM), np.inf)
        best[visitors] = -2.0
        reached, query = _listed(edges, members, np.arange(start, start + len(queries)))
        onward = np.append(query * len(nodes) + reached, visitors * len(nodes) + medoid)
        waiting, found = np.zeros(0, np.int64), [np.zeros(0, np.int64)]
        while len(onward) or len(waiting):
            onward = np.unique(onward[~seen[onward]])
            seen[onward] = True
            query, reached = np.divmod(onward, len(nodes))
            close = np.concatenate([np.zeros(0), *(
                np.einsum("nd,nd->n", queries[query[i : i + STEPS]], points[reached[i : i + STEPS]]) for i in range(0, len(onward), STEPS)
            )])
            found.append(onward[close >= threshold])
            better = np.flatnonzero(close > best[query, -1])
            better = better[np.lexsort((-close[better], query[better]))]
            rank = np.arange(len(better)) - np.searchsorted(query[better], query[better])
            fresh = np.full(best.shape, -2.0)
            fresh[query[better[rank < BEAM]], rank[rank < BEAM]] = close[better[rank < BEAM]]
            best = -np.sort(-np.concatenate([best, fresh], axis=1), axis=1)[:, :BEAM]
            waiting = np.append(waiting, onward[close >= np.minimum(best[query, -1], threshold - SLACK)])
            query, reached = np.divmod(waiting[:STEPS], len(nodes))
            waiting = waiting[STEPS:]
            reached, step = _listed(edges, members, nodes[reached])
            onward = query[step] * len(nodes) + reached
        query, reached = np.divmod(np.concatenate(found), len(nodes))
        yield query + start, nodes[reached]


def _build(table: pa.Table) -> pa.Table:
    ids = table["id"].to_numpy()
    return pa.table({"id": ids, "neighbours": pa.array([ids[x] for x in pruned_neighbours(_matrix(table["unit"]))], pa.list_(pa.int64()))})


def _search(threshold: float):
    def search(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        ids, home, node, copies = (table[c].to_numpy() for c in ("id", "home", "node", "copies"))
        units, nodes = _matrix(table["unit"]), np.flatnonzero(node)
        links, left, right = np.zeros(len(ids), np.int64), [], []
        if home.any():
            lists = table["neighbours"].combine_chunks()
            place = np.searchsorted(ids[nodes], members := lists.flatten().to_numpy())
            here = ids[nodes][np.minimum(place, len(nodes) - 1)] == members
            edges = np.append(0, np.cumsum(here))[np.append(0, np.cumsum(lists.value_lengths().fill_null(0).to_numpy()))]
            for query, found in range_search(units, node, edges, place[here], threshold):
                query, found = query[home[found] & (query != found)], found[home[found] & (query != found)]
                np.add.at(links, query, copies[found])
                root = roots(len(ids), query, found)
                moved = np.flatnonzero(root != np.arange(len(ids)))
                left.append(moved)
                right.append(root[moved])
        root = roots(len(ids), np.concatenate([*left, []]).astype(int), np.concatenate([*right, []]).astype(int))
        return pa.table({"id": ids, "links": links, "nearest": ids[root]})

    return search


def _linked_sample(vectors: DataFrame, threshold: float) -> tuple[np.ndarray, np.ndarray, bool]:
    """Ids and link counts of sampled vectors that have links, and whether they suffice to judge a search.

    Blocks of vectors are compared with all others until enough linked ones
    are known. Those of one large group say little about the rest, so a
    vector's evidence is weighed by the inverse of its links.
    """
    ordered, last, asked, ids, links = vectors.withColumn("place", F.xxhash64("id")), -(1 << 63), 0, np.zeros(0, np.int64), np.zeros(0, np.int64)
    while asked < MOST_ASKED:
        block = ordered.where(F.col("place") > last).orderBy("place").limit(AUDIT_BLOCK).toArrow()
        if not len(block):
            return ids, links, True
        queries = _matrix(block["unit"])

        def count(batches: Iterator[pa.RecordBatch], queries: np.ndarray = queries) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(queries), np.int64)
            for batch in batches:
                if len(batch):
                    units, copies = _matrix(batch["unit"]), batch["copies"].to_numpy()
                    for start in range(0, len(queries), QUERY_BLOCK):
                        total[start : start + QUERY_BLOCK] += (queries[start : start + QUERY_BLOCK] @ units.T >= threshold) @ copies
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(queries))), pa.array(total)], ["query", "n"])

        true = vectors.select("unit", "copies").mapInArrow(count, "query long, n long").groupBy("query").agg(F.sum("n").alias("n")).toArrow()
        wanted = true.sort_by("query")["n"].to_numpy() - block["copies"].to_numpy()
        ids, links = np.append(ids, block["id"].to_numpy()[wanted > 0]), np.append(links, wanted[wanted > 0])
        if len(links) and (1 / links).sum() ** 2 / (1 / links**2).sum() >= LEAST_LINKED:
            return ids, links, True
        last, asked = block["place"][-1].as_py(), asked + len(block)
    return ids, links, False


def _recall(links: DataFrame, ids: np.ndarray, wanted: np.ndarray) -> float:
    """Mean share of their ``wanted`` links that vectors have in ``links`` (``id, links``).

    The lower of two means: over vectors, and with each weighed by the inverse
    of its links, so that neither large groups nor single links are lost.
    """
    if not len(ids):
        return 1.0
    sample = links.sparkSession.createDataFrame(pa.table({"id": ids, "wanted": wanted}))
    found = sample.join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").select("wanted", F.coalesce("links", F.lit(0)).alias("links")).toArrow()
    wanted = found["wanted"].to_numpy()
    share = np.minimum(found["links"].to_numpy() / wanted, 1)
    return float(min(share.mean(), np.average(share, weights=1 / wanted)))


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.9, recall: float = 0.99) -> DataFrame:
    """Link the ``vectors`` (``id`` long, ``vector``) whose cosine is ``threshold`` or more.

    Returns ``id``, ``n_links``, the number of other vectors linked directly,
    and ``component_id``, the smallest id that links lead to. Vectors that
    are null, zero or hold null or non-finite components link with nothing.
    All other vectors need the same length. Equal vectors are searched once
    and counted as often as they occur.
    """
    spark, folder = vectors.sparkSession, new_run_dir(vectors.sparkSession, "vectors")
    vectors.select(F.col("id").cast("long"), "vector").mapInArrow(_unit_vectors, _VECTOR).write.parquet(f"{folder}/units")
    units = spark.read.schema(_VECTOR).parquet(f"{folder}/units")
    known = units.where("unit is not null")
    known.groupBy("content").agg(F.min("id").alias("id"), F.count("*").alias("copies")).join(
        known.dropDuplicates(["id", "content"]), ["id", "content"]
    ).write.parquet(f"{folder}/distinct")
    distinct = spark.read.schema("id long, content binary, copies long, unit array<double>").parquet(f"{folder}/distinct")
    count = distinct.count()
    share = F.pmod(F.xxhash64("id", F.lit(1)), F.lit(1 << 20)) < F.lit(FIT_ROWS / max(count, 1) * (1 << 20))
    sample = distinct.where(share).select("unit").toPandas()["unit"]
    classes = distinct.select("content", F.col("id").alias("first"), "copies")
    if len(sample):
        centers = _centers(np.stack(sample), min(MOST_CLUSTERS, -(-count // CLUSTER_ROWS)))
        plain = distinct.select("id", "copies", "unit")
        schema = "shard long, home boolean, node boolean, id long, copies long, unit array<double>"
        whole = np.ones(len(centers), np.int64)
        sizes = plain.mapInArrow(_routes(centers, whole, 0.0), schema).where("home").groupBy("shard").count().toPandas()
        whole[sizes["shard"]] = -(-sizes["count"] // SHARD_ROWS)
        # The home of a linked vector is never further than this beyond the nearest centre.
        full = 2 * float(np.arccos(np.clip(threshold, -1, 1))) + 1e-6
        asked, wanted, enough = _linked_sample(plain, threshold)
        reach, attempt = min(0.05, full) if enough else full, 0
        while True:
            plain.mapInArrow(_routes(centers, whole, reach), schema).write.parquet(f"{folder}/routed-{attempt}")
            routed = spark.read.schema(schema).parquet(f"{folder}/routed-{attempt}")
            lists = routed.where("node").select("shard", "id", "unit").groupBy("shard").applyInArrow(_build, "id long, neighbours array<long>")
            graph = lists.groupBy("id").agg(F.array_distinct(F.flatten(F.collect_list("neighbours"))).alias("neighbours"))
            routed.join(graph, "id").groupBy("shard").applyInArrow(_search(threshold), "id long, links long, nearest long").write.parquet(
                f"{folder}/links-{attempt}"
            )
            links = spark.read.schema("id long, links long, nearest long").parquet(f"{folder}/links-{attempt}")
            if reach >= full or _recall(links, asked, wanted) >= recall:
                break
            reach, attempt = min(reach * 3, full), attempt + 1
        groups = connected_groups(links.select(F.col("id").alias("a"), F.col("nearest").alias("b"))).select(F.col("id").alias("first"), "group")
        classes = classes.join(links.groupBy(F.col("id").alias("first")).agg(F.sum("links").alias("links")), "first", "left").join(groups, "first", "left")
    else:
        classes = classes.withColumns({"links": F.lit(0), "group": F.col("first")})
    return units.select("id", "content").join(classes, "content", "left").select(
        "id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).cast("long").alias("n_links"),
        F.coalesce("group", "first", "id").alias("component_id"),
    )
