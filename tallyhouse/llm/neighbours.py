"""Approximate nearest neighbour search using learned partitions.

Based on Dong, Indyk, Razenshteyn and Wagner, "Learning Space Partitions for Nearest Neighbor Search" (ICLR 2020).
The k-NN graph of a sample is split into balanced partitions with a small edge cut. A small network is trained to
predict a vector's partition. Each row is assigned to its most probable partition, and each query probes several of
its most probable partitions, whose rows are ranked by exact inner product.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import bounded_sample
from tallyhouse.llm.network import Network, fit_network
from tallyhouse.llm.tasks import positions_in_runs, prepare_workers
from tallyhouse.llm.vectors import (
    QUERY_BATCH_SIZE,
    TILE_ROWS,
    Block,
    search_cells,
    prepare_vectors,
)
from tallyhouse.scratch import materialize, short_lived_scratch

GRAPH_NEIGHBOURS = 10
MAX_IMBALANCE = 1.05
MIN_SAMPLES_PER_PARTITION = 64
_N_ITERATIONS = 8


@dataclass(frozen=True)
class PartitionRouter:
    network: Network
    width: int

    def preferences(self, rows: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Rank all partitions for each vector, most probable first."""
        logits = self.network.logits(Block.of(rows, self.width).directions)
        return np.argsort(-logits, axis=1, kind="stable").astype(np.int32)


@dataclass(frozen=True)
class PartitionIndex:
    """Materialized ``rows`` with their partition id in ``cell``, the partition ``sizes``, and the router."""

    rows: DataFrame
    sizes: np.ndarray
    router: PartitionRouter


@dataclass(frozen=True)
class SearchResult:
    """The ``matches``, the number of ``probes`` per query, and the ``recall`` measured on the calibration queries."""

    matches: DataFrame
    probes: int
    recall: float


def build_index(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    n_partitions: int | None = None,
    sample_rows: int = 16_384,
) -> PartitionIndex:
    """Learn partitions from up to ``sample_rows`` vectors and assign every vector to a partition.

    The partition count defaults to half the square root of the row count, capped by what the sample can support.
    Null ids and vectors that are null, zero or have a null or non-finite component are dropped. Shorter vectors are
    zero-padded, ids are deduplicated, and other columns are ignored.
    """
    prepare_workers(vectors.sparkSession)
    valid_vectors = materialize(
        prepare_vectors(vectors, id_column, vector_column).filter("norm > 0"), "vectors"
    )
    n_rows, n_dims = valid_vectors.selectExpr(
        "count(*)", "nvl(max(size(vector)), 1)"
    ).first()
    sample = Block.of(
        bounded_sample(valid_vectors, "id", sample_rows).toArrow(), n_dims
    ).directions.astype(np.float32)
    # Duplicate vectors would be each other's only neighbours, and the router cannot distinguish them.
    points = np.unique(sample, axis=0) if n_rows else np.zeros((1, n_dims), np.float32)
    target_partitions = n_partitions or min(
        math.isqrt(n_rows) // 2, len(points) // MIN_SAMPLES_PER_PARTITION
    )
    n_parts = max(1, min(target_partitions, len(points)))
    router = PartitionRouter(_fit_router(points, n_parts), n_dims)

    def assign_partitions(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch.append_column("cell", pa.array(router.preferences(batch)[:, 0]))
            for batch in batches
        )

    rows = materialize(
        valid_vectors.mapInArrow(
            assign_partitions, f"{valid_vectors.schema.toDDL()}, cell int"
        ),
        "index",
    )
    counts = dict(rows.groupBy("cell").count().collect())
    return PartitionIndex(
        rows, np.array([counts.get(cell, 0) for cell in range(n_parts)]), router
    )


def search(
    index: PartitionIndex,
    queries: DataFrame,
    k: int,
    target_recall: float = 0.95,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    calibration_size: int = 400,
    tile_rows: int = TILE_ROWS,
) -> SearchResult:
    """Find each query's ``k`` nearest neighbours by inner product (or all if there are fewer), excluding its own id.

    Up to ``calibration_size`` queries are first answered by brute force. All queries then use the smallest probe
    count whose mean recall on that sample, minus two standard errors, reaches ``target_recall``. Matches have the
    columns ``query_id``, ``rank`` (one-based), ``vec_id`` and the exact ``score``; ties go to the smaller id. Queries
    are cleaned like the rows in `build_index`. An empty query set or index returns no matches.
    """
    valid_queries = materialize(
        prepare_vectors(queries, id_column, vector_column).filter("norm > 0"), "queries"
    )
    recalls = _recall_by_probes(index, valid_queries, k, calibration_size, tile_rows)
    lower_bounds = recalls.mean(axis=0) - 2 * recalls.std(axis=0) / math.sqrt(
        len(recalls)
    )
    n_probes = next(
        (
            count
            for count, recall in enumerate(lower_bounds, 1)
            if recall >= target_recall
        ),
        len(lower_bounds),
    )
    router, sizes = index.router, index.sizes

    def route_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells = router.preferences(batch)
            # Probe additional partitions until the query has at least k candidates other than itself.
            is_probed = (np.arange(len(sizes)) < n_probes) | (
                np.cumsum(sizes[cells], axis=1) - sizes[cells] <= k
            )
            offsets = np.concatenate([[0], np.cumsum(is_probed.sum(axis=1))]).astype(
                np.int32
            )
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, cells[is_probed])
            )

    routed = materialize(
        valid_queries.mapInArrow(
            route_queries, f"{valid_queries.schema.toDDL()}, cells array<int>"
        ),
        "routes",
    )
    matches = search_cells(index.rows, routed, k, tile_rows=tile_rows)
    return SearchResult(matches, n_probes, float(recalls[:, n_probes - 1].mean()))


def _recall_by_probes(
    index: PartitionIndex, queries: DataFrame, k: int, max_queries: int, tile_rows: int
) -> np.ndarray:
    """Compute each sampled query's recall against its true neighbours at every probe count, starting from one."""
    with short_lived_scratch(queries.sparkSession):
        sample = materialize(bounded_sample(queries, "id", max_queries), "sample")
        exhaustive_queries = sample.withColumn(
            "cells", F.sequence(F.lit(0), F.lit(len(index.sizes) - 1))
        )
        ground_truth = search_cells(
            index.rows, exhaustive_queries, k, tile_rows=tile_rows
        ).selectExpr("query_id", "vec_id AS id")
        neighbour_cells = (
            index.rows.join(F.broadcast(ground_truth), "id")
            .select("query_id", "cell")
            .toArrow()
        )
        sorted_queries = sample.toArrow().sort_by("id")
    if not len(neighbour_cells):
        return np.ones((1, len(index.sizes)))
    probe_ranks = np.argsort(index.router.preferences(sorted_queries), axis=1)
    query_indices = np.searchsorted(
        sorted_queries["id"].to_numpy(), neighbour_cells["query_id"].to_numpy()
    )
    hits = np.zeros(probe_ranks.shape)
    np.add.at(
        hits,
        (query_indices, probe_ranks[query_indices, neighbour_cells["cell"].to_numpy()]),
        1,
    )
    hits = hits[hits.any(axis=1)].cumsum(axis=1)
    return hits / hits[:, -1:]


def _fit_router(points: np.ndarray, n_parts: int) -> Network:
    """Train a network to predict the partitions of a point and its neighbours, since those hold a query's matches."""
    graph = build_knn_graph(points)
    labels = partition_graph(points, graph, n_parts)
    targets = (
        _count_votes(
            np.arange(len(points))[:, None], labels[graph], len(points), n_parts
        )
        / graph.shape[1]
    )
    return fit_network(
        points, targets, hidden_units=128, steps=min(1500, 200 + len(points) // 8)
    )


def build_knn_graph(points: np.ndarray) -> np.ndarray:
    """Return the nearest neighbour indices of each unit vector in a sample, including the vector itself."""
    degree = min(GRAPH_NEIGHBOURS + 1, len(points))
    graph = np.empty((len(points), degree), np.int64)
    for start in range(0, len(points), QUERY_BATCH_SIZE):
        chunk = slice(start, start + QUERY_BATCH_SIZE)
        graph[chunk] = np.argpartition(points[chunk] @ points.T, -degree, axis=1)[
            :, -degree:
        ]
    return graph


def partition_graph(points: np.ndarray, graph: np.ndarray, n_parts: int) -> np.ndarray:
    """Split the graph into partitions of at most `MAX_IMBALANCE` times the mean size, with a small edge cut.

    Initializes with balanced spherical k-means. Label propagation then repeatedly moves each node to the partition
    with most of its neighbours, subject to capacity. Returns the partitioning with the fewest cut edges.
    """
    nodes = np.arange(len(points))[:, None]
    capacity = math.ceil(MAX_IMBALANCE * len(points) / n_parts)
    centroids = points[
        np.random.default_rng(0).choice(len(points), n_parts, replace=False)
    ]
    for _ in range(_N_ITERATIONS):
        labels = _assign_with_capacity(points @ centroids.T, capacity)
        centroids = (
            _count_votes(nodes, labels[:, None], len(points), n_parts).T @ points
        )
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    cuts = [labels]
    for _ in range(_N_ITERATIONS):
        affinity = points @ centroids.T
        affinity += _count_votes(nodes, cuts[-1][graph], len(points), n_parts)
        affinity += _count_votes(graph, cuts[-1][:, None], len(points), n_parts)
        cuts.append(_assign_with_capacity(affinity, capacity))
    return min(cuts, key=lambda cut: (cut[graph] != cut[:, None]).sum())


def _count_votes(
    nodes: np.ndarray, labels: np.ndarray, n_nodes: int, n_parts: int
) -> np.ndarray:
    votes = np.zeros(n_nodes * n_parts, np.float32)
    np.add.at(votes, (nodes * n_parts + labels).ravel(), np.float32(1))
    return votes.reshape(n_nodes, n_parts)


def _assign_with_capacity(affinity: np.ndarray, capacity: int) -> np.ndarray:
    """Assign each node to its highest-affinity partition with spare capacity.

    An oversubscribed partition accepts the nodes with the highest affinity first.
    """
    labels = np.full(len(affinity), -1)
    free_slots = np.full(affinity.shape[1], capacity)
    while len(unassigned := np.flatnonzero(labels < 0)):
        scores = affinity[unassigned]
        scores[:, free_slots == 0] = -np.inf
        best_partitions = scores.argmax(axis=1)
        order = np.lexsort((-scores.max(axis=1), best_partitions))
        accepted = order[
            positions_in_runs(best_partitions[order])
            < free_slots[best_partitions[order]]
        ]
        labels[unassigned[accepted]] = best_partitions[accepted]
        free_slots -= np.bincount(best_partitions[accepted], minlength=len(free_slots))
    return labels
