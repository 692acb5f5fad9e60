"""Exact search for the largest inner products, by buckets of vectors of similar length.

After Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix Product" (SIGMOD 2015).
The longest vectors give each query a *floor* that its k-th score must reach. In a bucket whose longest vector has
length ``l``, only a cosine of at least ``floor / (|query| l)`` can reach it. Above 1 that rules out the whole bucket,
and the query is never sent there. Near 1 it confines single coordinates to narrow ranges. Otherwise it only rules
out the vectors that are too short.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import prepare_workers, run_bounds
from tallyhouse.llm.vectors import (
    SLACK,
    TILE_ROWS,
    Block,
    Matches,
    best_of,
    scan,
    search_cells,
    usable_vectors,
    verify,
    widest,
)
from tallyhouse.scratch import materialize

# Lengths in a bucket differ by at most this factor, so all doubles together fill fewer than 8,000 buckets.
BUCKET_RATIO = 1.1
FOCUS_COORDINATES = 4
# Below this cosine the ranges are too wide to be worth looking up.
LEAST_FOCUSED_COSINE = 0.75
# Verifying a single pair costs about as much as this many entries of a matrix product.
PAIR_COST = 4
_ZERO_BUCKET = -(1 << 20)


def exact_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    seed_rows: int = 2048,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Each query's ``k`` largest inner products with the vectors of other ids, or all if there are fewer.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; ties go to the smaller id. Whole-number vectors
    get exact long scores, which stop at the limits of that type, and others get doubles. The ``seed_rows`` longest
    vectors are sent to all tasks to set the floors; neither they nor ``tile_rows`` affect the result.

    Null ids and vectors with a null or non-finite component take no part. Zero and empty vectors do, and a shorter
    vector counts as filled up with zeros. A repeated id counts once, an empty table gives no rows, and other columns
    are ignored.
    """
    prepare_workers(vectors.sparkSession)
    bucket = F.expr(
        f"if(norm > 0, int(floor(log({BUCKET_RATIO}D, norm))), {_ZERO_BUCKET})"
    )
    candidates = materialize(
        usable_vectors(vectors, id_column, vector_column).withColumn("cell", bucket),
        "vectors",
    )
    buckets = candidates.groupBy("cell").agg(F.max("norm").alias("longest")).toArrow()
    seeds = candidates.orderBy(F.desc("norm"), "id").limit(seed_rows).toArrow()

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = buckets["cell"].to_numpy()
        longest = buckets["longest"].to_numpy()
        for batch in batches:
            width = widest(batch, seeds)
            asking = Block.of(batch, width)
            floors = _kth_scores(asking, scan(asking, Block.of(seeds, width), k), k)
            reached = [
                cells[longest >= least]
                for least in _least_lengths(floors, asking.norms)
            ]
            with_floor = batch.append_column("floor", pa.array(floors))
            yield with_floor.append_column(
                "cells", pa.array(reached, pa.list_(pa.int32()))
            )

    asking = usable_vectors(queries, id_column, vector_column)
    routed = asking.mapInArrow(
        route, f"{asking.schema.toDDL()}, floor double, cells array<int>"
    )
    return search_cells(
        candidates, materialize(routed, "queries"), k, search_bucket, tile_rows
    )


def _kth_scores(queries: Block, best: Matches, k: int) -> np.ndarray:
    bounds = run_bounds(best.query_ids)
    last = bounds[1:][np.diff(bounds) == k] - 1
    scores = dict(zip(best.query_ids[last].tolist(), best.scores[last].tolist()))
    return np.array(
        [scores.get(query, -np.inf) for query in queries.ids.tolist()], np.float64
    )


def _least_lengths(floors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    """How long a vector must be to reach each query's floor, even if it points exactly the query's way."""
    return np.divide(
        floors * (1 - SLACK),
        norms,
        out=np.zeros(len(norms)),
        where=(floors > 0) & (norms > 0),
    )


def search_bucket(queries: Block, candidates: Block, k: int) -> Matches:
    """Search one tile of a bucket, pruning for each query by coordinates or by length, whichever leaves less work."""
    candidates = candidates[np.argsort(-candidates.norms, kind="stable")]
    least_lengths = _least_lengths(queries.floors, queries.norms)
    long_enough = np.searchsorted(-candidates.norms, -least_lengths, side="right")
    cosines = least_lengths / (candidates.norms.max(initial=0) or 1)
    by_length = long_enough > 0
    found = []
    lists = CoordinateLists(candidates)
    for query in np.flatnonzero(by_length & (cosines >= LEAST_FOCUSED_COSINE)):
        columns = lists.within_angle(
            queries.directions[query], cosines[query], long_enough[query] // PAIR_COST
        )
        if columns is not None:
            columns = columns[
                (columns < long_enough[query])
                & (candidates.ids[columns] != queries.ids[query])
            ]
            found.append(
                verify(queries, candidates, np.full(len(columns), query), columns, k)
            )
            by_length[query] = False
    # Queries that reach equally far share a matrix product.
    rest = np.flatnonzero(by_length)[np.argsort(long_enough[by_length])]
    return best_of([*found, scan(queries[rest], candidates, k, long_enough[rest])], k)


class CoordinateLists:
    """The directions of a bucket's vectors, sorted by a coordinate the first time a query needs it."""

    def __init__(self, candidates: Block):
        self._candidates = candidates
        self._sorted = {}

    def within_angle(
        self, direction: np.ndarray, cosine: float, most: int
    ) -> np.ndarray | None:
        """The vectors that the largest coordinates of ``direction`` cannot rule out, or None if over ``most``.

        Two directions that are an angle apart make angles with any axis that differ by no more than it.
        """
        focus = np.argsort(-np.abs(direction))[:FOCUS_COORDINATES]
        to_axis = np.arccos(np.clip(direction[focus], -1, 1))
        apart = np.arccos(min(cosine, 1)) + np.sqrt(SLACK)
        lows = np.cos(np.minimum(to_axis + apart, np.pi)) - SLACK
        highs = np.cos(np.maximum(to_axis - apart, 0)) + SLACK
        shortest = min(map(self._between, focus, lows, highs), key=len)
        values = self._candidates.directions[shortest[:, None], focus]
        left = shortest[((values >= lows) & (values <= highs)).all(axis=1)]
        return left if len(left) <= most else None

    def _between(self, coordinate: int, low: float, high: float) -> np.ndarray:
        if coordinate not in self._sorted:
            values = self._candidates.directions[:, coordinate]
            self._sorted[coordinate] = np.sort(values), np.argsort(values)
        values, order = self._sorted[coordinate]
        return order[
            np.searchsorted(values, low) : np.searchsorted(values, high, side="right")
        ]
