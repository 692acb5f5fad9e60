"""Candidate generation for the chosen-path similarity join.

Based on Christiani, Pagh and Sivertsen, "Scalable and Robust Set Similarity Join" (ICDE 2018). Each set is represented
by `N_MINHASHES` MinHash values. A *run* starts with all sets in one bucket. Each bucket samples ``1 / threshold``
signature positions on average, and sets with the same value at a sampled position form a child bucket. Similar sets
are likely to collide along some path, while dissimilar sets separate quickly, even if they share a passage with a
third of the corpus. Small buckets are searched by brute force. Runs are repeated until the false negative probability
is low enough for the depth reached.

Each bucket emits a spanning forest of its candidate pairs instead of all pairs, so the output is linear in the input.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.naming import named_exprs
from tallyhouse.llm.tasks import run_slices, rebatch_by_group
from tallyhouse.llm.words import splitmix64
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.rows import top_n_per_key
from tallyhouse.operators.sets import union_all
from tallyhouse.scratch import materialize

N_MINHASHES = 128
MAX_DEPTH = 10
_PANEL_SIZE = 32
_SHINGLE_BATCH_SIZE = 1 << 15
_PERMUTATIONS = splitmix64(np.arange(N_MINHASHES, dtype=np.uint64)) | np.uint64(1)


def compute_minhash_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute signatures, four bytes per MinHash, for the non-empty sets delimited by consecutive ``offsets``.

    The low bytes of all hashes come first. They are enough to compare sets within one task, so only they are shuffled
    for the task-local search.
    """
    minhashes = np.full(
        (N_MINHASHES, len(offsets) - 1), np.iinfo(np.uint64).max, np.uint64
    )
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = shingles[start : start + _SHINGLE_BATCH_SIZE]
        sets = slice(
            np.searchsorted(offsets, start, side="right") - 1,
            np.searchsorted(offsets, start + len(batch)),
        )
        batch_offsets = np.maximum(offsets[sets] - start, 0)
        batch_minima = [
            np.minimum.reduceat(batch * permutation, batch_offsets)
            for permutation in _PERMUTATIONS
        ]
        minhashes[:, sets] = np.minimum(minhashes[:, sets], batch_minima)
    return np.concatenate(
        [(minhashes.T >> shift).astype(np.uint8) for shift in (0, 8, 16, 24)], axis=1
    )


def find_connected_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the smallest node in its component. ``adjacency`` must be symmetric with a true diagonal."""
    labels = adjacency.argmax(axis=1)
    while True:
        order = np.argsort(labels, kind="stable")
        min_labels = labels[order[adjacency[:, order].argmax(axis=1)]]
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


@dataclass(frozen=True)
class ChosenPathSearch:
    """Search configuration. ``recall`` applies to pairs exactly at the threshold and is higher for more similar pairs.

    Buckets of up to ``leaf_rows`` sets are searched by brute force. Buckets of up to ``task_rows`` sets are split
    further within one task, and larger ones require another shuffle.
    """

    threshold: float = 0.8
    recall: float = 0.999
    leaf_rows: int = 128
    task_rows: int = 20_000

    def __post_init__(self):
        if not (0.2 <= self.threshold <= 1 and 0 < self.recall < 1):
            raise ValueError(
                "The threshold must be from 0.2 to 1, and the recall between 0 and 1"
            )

    @cached_property
    def _agreement_chances(self) -> np.ndarray:
        """The binomial probabilities that a pair at the threshold has 0, 1, ... matching MinHash values."""
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(N_MINHASHES, n) * p**n * q ** (N_MINHASHES - n)
                for n in range(N_MINHASHES + 1)
            ],
            float,
        )

    @cached_property
    def least_agreement(self) -> int:
        """The minimum MinHash matches for a candidate pair. This filter may use half of the false negative budget."""
        return int(
            np.searchsorted(np.cumsum(self._agreement_chances), (1 - self.recall) / 2)
        )

    def runs_needed(self, depth: int) -> int:
        """Return the number of runs needed for the target recall, even if every pair must collide down to ``depth``."""
        match_rate = np.arange(N_MINHASHES + 1) / N_MINHASHES
        p_collide = np.arange(N_MINHASHES + 1) >= self.least_agreement
        for _ in range(depth):
            p_collide = 1 - np.prod(
                [1 - prob * match_rate * p_collide for prob in self._branch_chances],
                axis=0,
            )
        return next(
            runs
            for runs in count(1)
            if self._agreement_chances @ (1 - p_collide) ** runs <= 1 - self.recall
        )

    @property
    def _branch_chances(self) -> list[float]:
        return [
            min(1.0, 1 / self.threshold - branch)
            for branch in range(math.ceil(1 / self.threshold))
        ]

    def candidate_links(self, sets: DataFrame, n_sets: int = 0) -> DataFrame:
        """Return links (``set_id``, ``other``) that connect the candidate pairs in ``sets``.

        ``sets`` must be materialized and have ``set_id`` and ``signature`` columns. ``n_sets`` is a row count estimate
        that determines the initial number of runs. More runs follow if paths go deeper than expected.
        """
        # A non-dense bucket shrinks by at least the threshold factor per level, which gives the expected depth.
        leaf_depths = (
            depth
            for depth in range(1, MAX_DEPTH)
            if n_sets * self.threshold**depth <= self.leaf_rows
        )
        links = []
        completed_runs = 0
        max_depth = next(leaf_depths, MAX_DEPTH)
        while completed_runs < (required_runs := self.runs_needed(max_depth)):
            links += self._search(sets, range(completed_runs, required_runs))
            completed_runs = required_runs
            max_depth = union_all(links).agg(F.max("depth")).first()[0] or 1
        return union_all(links).drop("depth")

    def _search(self, sets: DataFrame, runs: range) -> Iterator[DataFrame]:
        """Process several runs together, one level per pass, and yield the links found at each level."""
        parents = sets.select(
            "set_id",
            "signature",
            F.array(*map(F.xxhash64, map(F.lit, runs))).alias("paths"),
        )
        for depth in count(1):
            # Most sets fall into singleton buckets, so filter those out before joining the signatures.
            children = materialize(
                parents.mapInArrow(self._split_batches, "path long, set_id long"),
                "paths",
            )
            buckets = (
                children.groupBy("path")
                .agg(*named_exprs(size="count(*)", least="min(set_id)"))
                .filter("size > 1")
            )
            buckets = materialize(buckets, "buckets")
            members = lookup_join(
                children, buckets, ["path"], spread_by="set_id", matches="size"
            )
            low_bytes = sets.select(
                "set_id",
                *named_exprs(signature=f"substring(signature, 1, {N_MINHASHES})"),
            )
            task_local = (
                members.filter(f"size <= {self.task_rows}")
                .select("path", "set_id")
                .join(low_bytes, "set_id")
            )
            task_local = task_local.repartition("path").sortWithinPartitions(
                "path", "set_id"
            )
            yield materialize(
                task_local.mapInArrow(
                    lambda batches: self._link_batches(batches, depth),
                    "set_id long, other long, depth long",
                ),
                "links",
            )
            if buckets.filter(f"size > {self.task_rows}").isEmpty():
                return
            oversized = members.filter(f"size > {self.task_rows}").join(
                sets.select("set_id", "signature"), "set_id"
            )
            oversized = self._with_density(materialize(oversized, "crowded"), depth)
            yield oversized.filter("dense").select(
                "set_id", *named_exprs(other="least", depth=f"{depth}L")
            )
            parents = oversized.filter("NOT dense").select(
                "set_id", "signature", F.array("path").alias("paths")
            )

    def _with_density(self, oversized: DataFrame, depth: int) -> DataFrame:
        """Flag buckets as ``dense`` when a sample of their members indicates that splitting would not shrink them."""

        def classify_bucket(sample: pa.Table) -> pa.Table:
            hashes = _token_matrix(sample["signature"])
            is_dense = (
                depth >= MAX_DEPTH
                or _count_signature_matches(hashes, hashes).mean()
                >= self.least_agreement
            )
            return pa.table(
                {
                    "path": sample["path"][:1],
                    "dense": [is_dense],
                    "size": sample["size"][:1],
                }
            )

        samples = top_n_per_key(
            oversized, ["path"], [F.xxhash64("path", "set_id")], _PANEL_SIZE
        )
        density_flags = materialize(
            samples.groupBy("path").applyInArrow(
                classify_bucket, "path long, dense boolean, size long"
            ),
            "dense",
        )
        return lookup_join(
            oversized.drop("size"),
            density_flags,
            ["path"],
            spread_by="set_id",
            matches="size",
        )

    def _split(
        self, paths: np.ndarray, hashes: np.ndarray, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Extend the ``paths`` of the given ``rows`` of ``hashes``. Return the child paths and their row indices."""
        children, child_rows, rand = [], [], paths
        for prob in self._branch_chances:
            rand = splitmix64(rand)
            mask = (rand >> 32) < prob * 2**32
            children.append(
                splitmix64(
                    rand[mask]
                    ^ splitmix64(
                        hashes[rows[mask], rand[mask] % N_MINHASHES].astype(np.uint64)
                    )
                )
            )
            child_rows.append(rows[mask])
        return np.concatenate(children), np.concatenate(child_rows)

    def _split_batches(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = batch["paths"].flatten().to_numpy()
            rows = batch["paths"].value_parent_indices().to_numpy()
            children, rows = self._split(
                paths.view(np.uint64), _token_matrix(batch["signature"]), rows
            )
            yield pa.record_batch(
                {"path": children.view(np.int64), "set_id": batch["set_id"].take(rows)}
            )

    def _link_batches(
        self, batches: Iterator[pa.RecordBatch], depth: int
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "path"):
            paths = batch["path"].to_numpy().view(np.uint64)
            hashes = _token_matrix(batch["signature"])
            src, dst, depths = zip(
                *self._link_buckets(paths, hashes, np.arange(len(batch)), depth)
            )
            src = np.concatenate(src)
            dst = np.concatenate(dst)
            # Keep the first row even if it is a self-loop, so the depth is always reported.
            keep_mask = (src != dst) | (np.arange(len(src)) == 0)
            links = {
                "set_id": batch["set_id"].take(src[keep_mask]),
                "other": batch["set_id"].take(dst[keep_mask]),
            }
            yield pa.record_batch(
                links | {"depth": np.full(keep_mask.sum(), max(depths))}
            )

    def _link_buckets(
        self, paths: np.ndarray, hashes: np.ndarray, rows: np.ndarray, depth: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Recursively search the buckets of sorted ``paths``, yielding (source rows, destination rows, depth)."""
        for bucket in run_slices(paths):
            members = rows[bucket]
            if len(members) > self.leaf_rows:
                # Splitting cannot separate sets similar to the whole bucket: compare them to the rest and remove them.
                sample = members[
                    np.linspace(0, len(members) - 1, _PANEL_SIZE).astype(int)
                ]
                is_core = (
                    _count_signature_matches(hashes[members], hashes[sample]).mean(
                        axis=1
                    )
                    >= self.least_agreement
                )
                core = members[is_core | (depth >= MAX_DEPTH)]
                members = members[~is_core & (depth < MAX_DEPTH)]
                if len(core):
                    linked = np.concatenate(
                        [core, members[self._near_any(hashes[members], hashes[core])]]
                    )
                    yield linked, np.full(len(linked), linked.min()), depth
            if len(members) > self.leaf_rows:
                children, child_rows = self._split(
                    np.full(len(members), paths[bucket.start]), hashes, members
                )
                order = np.argsort(children, kind="stable")
                yield members[:1], members[:1], depth + 1
                yield from self._link_buckets(
                    children[order], hashes, child_rows[order], depth + 1
                )
            elif len(members) > 1:
                adjacency = (
                    _count_signature_matches(hashes[members], hashes[members])
                    >= self.least_agreement
                )
                yield members, members[find_connected_components(adjacency)], depth

    def _near_any(self, hashes: np.ndarray, other_hashes: np.ndarray) -> np.ndarray:
        """Return whether each row of ``hashes`` forms a candidate pair with any row of ``other_hashes``."""
        positions = np.arange(N_MINHASHES)
        present = np.zeros((N_MINHASHES, 256), bool)
        present[positions, other_hashes] = True
        is_candidate = present[positions, hashes].sum(axis=1) >= self.least_agreement
        for row in np.flatnonzero(is_candidate):
            is_candidate[row] = (
                _count_signature_matches(other_hashes, hashes[row, None]).max()
                >= self.least_agreement
            )
        return is_candidate


def _token_matrix(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Decode the output of `compute_minhash_signatures`, or only its low bytes, into one integer per MinHash."""
    byte_planes = np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(
        len(column), -1, N_MINHASHES
    )
    return np.ascontiguousarray(byte_planes.transpose(0, 2, 1)).view(
        f"<u{byte_planes.shape[1]}"
    )[..., 0]


def _count_signature_matches(signatures: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Count matching positions for every (signature, query) pair. ``queries`` should be the smaller input."""
    return np.stack(
        [(signatures == query).sum(axis=1, dtype=np.uint8) for query in queries], axis=1
    )
