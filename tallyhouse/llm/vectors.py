"""What the two vector searches share: clean vectors, bounded tiles of work, exact products, and the top-k merge."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType, IntegralType

from tallyhouse.functions.naming import named
from tallyhouse.llm.frames import column
from tallyhouse.llm.tasks import as_matrix, places_in_runs, prepare_workers, run_bounds
from tallyhouse.operators.rows import first_n
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.scratch import materialize

TILE_ROWS = 8192
QUERIES_AT_ONCE = 128
# Bounds from rounded arithmetic are widened by this share, so that rounding never prunes a true answer.
SLACK = 1e-9
_PAIRS_AT_ONCE = 8192
_LARGEST_SCORE = np.iinfo(np.int64).max


def usable_vectors(rows: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``id``, ``vector`` and ``norm``, once per id. Of different vectors with one id, that with the least hash counts.

    Rows without an id are left out, as are vectors that are null or have a null or non-finite component or norm.
    """
    element = rows.select(column(vector_column)).schema[0].dataType.elementType
    kind = (
        "bigint"
        if isinstance(element, IntegralType)
        else "float" if element == FloatType() else "double"
    )
    finite = (
        rows.select(
            column(id_column, "long").alias("id"),
            column(vector_column, f"array<{kind}>").alias("vector"),
        )
        .withColumn(
            "norm",
            F.expr(
                "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * double(x)))"
            ),
        )
        .filter("id IS NOT NULL AND norm < double('inf')")
    )
    return first_n(finite, ["id"], [F.xxhash64("vector")], 1).drop("place")


@dataclass(frozen=True)
class Block:
    """Vectors in one task. As queries they may have ``floors``: scores that their k-th answer is known to reach."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    floors: np.ndarray

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, width: int) -> "Block":
        floors = (
            rows["floor"].to_numpy()
            if "floor" in rows.column_names
            else np.full(len(rows), -np.inf)
        )
        return cls(
            rows["id"].to_numpy(),
            as_matrix(rows["vector"], width),
            rows["norm"].to_numpy(),
            floors,
        )

    def __len__(self) -> int:
        return len(self.ids)

    def __getitem__(self, rows: slice | np.ndarray) -> "Block":
        return Block(
            self.ids[rows], self.vectors[rows], self.norms[rows], self.floors[rows]
        )

    @cached_property
    def doubles(self) -> np.ndarray:
        return self.vectors.astype(np.float64, copy=False)

    @cached_property
    def directions(self) -> np.ndarray:
        return self.doubles / np.where(self.norms > 0, self.norms, 1)[:, None]


def widest(*tables: pa.Table | pa.RecordBatch) -> int:
    return max(
        pc.max(pc.list_value_length(rows["vector"])).as_py() or 1 for rows in tables
    )


class Matches(NamedTuple):
    query_ids: np.ndarray
    ids: np.ndarray
    scores: np.ndarray

    def take(self, rows: slice | np.ndarray) -> "Matches":
        return Matches(*(values[rows] for values in self))


def best_of(found: list[Matches], k: int) -> Matches:
    """Each query's ``k`` best matches, by query, then falling score, then id."""
    matches = Matches(*map(np.concatenate, zip(*found)))
    order = np.lexsort((matches.ids, -matches.scores, matches.query_ids))
    return matches.take(order[places_in_runs(matches.query_ids[order]) < k])


def verify(
    queries: Block, candidates: Block, rows: np.ndarray, columns: np.ndarray, k: int
) -> Matches:
    """The best of the given pairs by their exact products. Equal vectors get equal scores wherever they lie."""
    whole = queries.vectors.dtype.kind == candidates.vectors.dtype.kind == "i"
    scores = np.empty(len(rows), np.int64 if whole else np.float64)
    for start in range(0, len(rows), _PAIRS_AT_ONCE):
        part = slice(start, start + _PAIRS_AT_ONCE)
        left = queries.vectors[rows[part]]
        right = candidates.vectors[columns[part]]
        rounded = np.multiply(left, right, dtype=np.float64).sum(axis=1)
        if whole:
            limits = np.where(rounded > 0, _LARGEST_SCORE, -_LARGEST_SCORE)
            scores[part] = np.where(
                np.abs(rounded) < 2.0**63, (left * right).sum(axis=1), limits
            )
        else:
            scores[part] = rounded
    return best_of([Matches(queries.ids[rows], candidates.ids[columns], scores)], k)


def scan(
    queries: Block, candidates: Block, k: int, reach: np.ndarray | None = None
) -> Matches:
    """Each query's ``k`` best among all candidates, or among the first ``reach`` of them, never its own row.

    A matrix product finds those that may be among the best, and `verify` decides.
    """
    nothing = np.empty(0, np.int64)
    found = [verify(queries, candidates, nothing, nothing, k)]
    for start in range(0, len(queries), QUERIES_AT_ONCE):
        part = slice(start, start + QUERIES_AT_ONCE)
        some = queries[part]
        end = len(candidates) if reach is None else reach[part].max()
        rough = some.doubles @ candidates.doubles[:end].T
        others = some.ids[:, None] != candidates.ids[:end]
        rough[~others] = -np.inf
        floors = (
            np.maximum(some.floors, np.partition(rough, -k, axis=1)[:, -k])
            if end > k
            else some.floors
        )
        floors = floors - SLACK * some.norms * candidates.norms.max(initial=0)
        found.append(
            verify(
                some, candidates, *np.nonzero(others & (rough >= floors[:, None])), k
            )
        )
    return best_of(found, k)


def search_cells(
    candidates: DataFrame,
    queries: DataFrame,
    k: int,
    search: Callable[[Block, Block, int], Matches] = scan,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Search, for each stored query, the stored candidates whose ``cell`` is among its ``cells``.

    A cell of any size is cut by id into tiles of about ``tile_rows`` candidates and as many queries, so a million
    copies of one vector spread like any other rows. A tile sends on at most ``k`` matches per query, in one row.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    prepare_workers(candidates.sparkSession)
    whole = all(
        isinstance(side.schema["vector"].dataType.elementType, IntegralType)
        for side in (candidates, queries)
    )
    score_type = "long" if whole else "double"
    probes = queries.withColumn("cell", F.explode("cells")).drop("cells")
    parts = f"int(ceil(count(*) / {tile_rows:d}))"
    sizes = candidates.groupBy("cell").agg(*named(shards=parts))
    sizes = materialize(
        sizes.join(probes.groupBy("cell").agg(*named(waves=parts)), "cell"), "tiles"
    )

    def tiled(side: DataFrame, dealt: str, copied: str):
        return (
            side.join(broadcast_if_small(sizes), "cell")
            .withColumn(dealt, F.expr(f"int(pmod(xxhash64(id), {dealt}s))"))
            .withColumn(copied, F.expr(f"explode(sequence(0, {copied}s - 1))"))
            .drop("shards", "waves")
            .groupBy("cell", "shard", "wave")
        )

    def search_tile(asking: pa.Table, offered: pa.Table) -> pa.Table:
        width = widest(asking, offered)
        best = search(Block.of(asking, width), Block.of(offered, width), k)
        bounds = run_bounds(best.query_ids).astype(np.int32)
        ids, scores = (
            pa.ListArray.from_arrays(bounds, values)
            for values in (best.ids, best.scores)
        )
        return pa.table(
            {"query_id": best.query_ids[bounds[:-1]], "ids": ids, "scores": scores}
        )

    return (
        tiled(probes, "wave", "shard")
        .cogroup(tiled(candidates, "shard", "wave"))
        .applyInArrow(
            search_tile, f"query_id long, ids array<long>, scores array<{score_type}>"
        )
        .repartition("query_id")
        .sortWithinPartitions("query_id")
        .mapInArrow(
            lambda batches: _merge(batches, k),
            f"query_id long, rank int, vec_id long, score {score_type}",
        )
    )


def _merge(batches: Iterator[pa.RecordBatch], k: int) -> Iterator[pa.RecordBatch]:
    """Merge the tiles' lists, sorted by query. Only the last query's best pass from one batch to the next."""
    unfinished = []
    for batch in filter(len, batches):
        query_ids = np.repeat(
            batch["query_id"].to_numpy(), batch["ids"].value_lengths().to_numpy()
        )
        arrived = Matches(
            query_ids,
            batch["ids"].flatten().to_numpy(),
            batch["scores"].flatten().to_numpy(),
        )
        best = best_of([*unfinished, arrived], k)
        is_last = best.query_ids == query_ids[-1]
        unfinished = [best.take(is_last)]
        yield _ranked(best.take(~is_last))
    yield from map(_ranked, unfinished)


def _ranked(best: Matches) -> pa.RecordBatch:
    ranks = places_in_runs(best.query_ids).astype(np.int32) + 1
    return pa.record_batch(
        {
            "query_id": best.query_ids,
            "rank": ranks,
            "vec_id": best.ids,
            "score": best.scores,
        }
    )
