"""Identify near-duplicates in large groups that can skip pairwise comparison.

Jaccard distance satisfies the triangle inequality, so all sets within half the maximum distance of any one *centroid*
are linked to each other. They form the group's *core*, whose links can be derived from its size. The centroid consists
of the shingles found in the majority of a small sample, which for edited copies of one text approximates the original.
A poor centroid leaves more pairs to compare but never changes the result.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.tasks import chunk_slices, run_bounds
from tallyhouse.llm.words import hash_shingles
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.rows import top_n_per_key
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.scratch import materialize

_PANEL_SIZE = 9
# Prevents floating-point rounding from including a set that lies just outside the core.
_TOLERANCE = 1e-9


def shingle_sets(texts: pa.Array, shingle_size: int) -> Iterator[np.ndarray]:
    """Yield the distinct shingle hashes of each text, in ascending order."""
    for chunk in chunk_slices(texts):
        hashes, offsets = hash_shingles(texts[chunk], shingle_size)
        yield from (
            shingles[run_bounds(shingles)[:-1]]
            for shingles in map(np.sort, np.split(hashes, offsets[1:-1]))
        )


def with_cores(
    members: DataFrame, large_groups: DataFrame, shingle_size: int, threshold: float
) -> DataFrame:
    """Add an ``in_core`` flag to ``members``, which need a unique ``set_id``, a ``group_id`` and a ``text`` with words.

    Cores are computed only for ``large_groups`` (``group_id``, ``n_sets``). Both inputs must be materialized. Each
    text is compared once, against its group's centroid.
    """
    min_similarity = (1 + threshold) / 2 + _TOLERANCE

    def compute_centroid(sample: pa.Table) -> pa.Table:
        shingles = np.concatenate(
            list(shingle_sets(sample["text"].combine_chunks(), shingle_size))
        )
        hashes, doc_counts = np.unique(shingles, return_counts=True)
        centroid = hashes[2 * doc_counts > len(sample)].tobytes()
        return pa.table(
            {
                "group_id": sample["group_id"][:1],
                "n_sets": sample["n_sets"][:1],
                "centre": [centroid],
            }
        )

    def is_near_centroid(shingles: np.ndarray, centroid: bytes) -> bool:
        centroid_hashes = np.frombuffer(centroid, shingles.dtype)
        overlap = len(np.intersect1d(shingles, centroid_hashes, assume_unique=True))
        return overlap >= min_similarity * (
            len(shingles) + len(centroid_hashes) - overlap
        )

    def filter_core(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            in_core = map(
                is_near_centroid,
                shingle_sets(batch["text"], shingle_size),
                batch["centre"].to_pylist(),
            )
            yield batch.select(["set_id"]).filter(pa.array(in_core, pa.bool_()))

    def join_members(groups: DataFrame) -> DataFrame:
        return lookup_join(
            members, groups, ["group_id"], spread_by="set_id", matches="n_sets"
        )

    samples = top_n_per_key(
        join_members(large_groups.select("group_id", "n_sets")),
        ["group_id"],
        [F.xxhash64("set_id")],
        _PANEL_SIZE,
    )
    centroids = samples.groupBy("group_id").applyInArrow(
        compute_centroid, "group_id long, n_sets long, centre binary"
    )
    with_centroids = join_members(materialize(centroids, "centres")).select(
        "set_id", "text", "centre"
    )
    core = materialize(
        with_centroids.mapInArrow(filter_core, "set_id long").withColumn(
            "in_core", F.lit(True)
        ),
        "core",
    )
    return members.join(broadcast_if_small(core), "set_id", "left").fillna(
        {"in_core": False}
    )
