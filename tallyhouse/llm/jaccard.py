"""Similarity self-join of documents using the Jaccard similarity of their word shingles.

1. Documents with identical words are deduplicated into one shingle *set*, so exact duplicates add no comparisons.
2. The chosen-path search (`tallyhouse.llm.chosen_paths`) clusters potentially similar sets into candidate *groups*.
3. In a large group, the sets close to its centre are provably linked to each other (`tallyhouse.llm.cores`), so
   the cost of a large cluster of near-duplicates is linear in its size.
4. All other pairs in a group are compared exactly on their full texts, in tiles of bounded size. Each tile emits
   per-set link counts and a spanning forest, so pairs are never materialized as rows or counted twice.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.naming import named_exprs
from tallyhouse.llm.chosen_paths import (
    ChosenPathSearch,
    find_connected_components,
    compute_minhash_signatures,
)
from tallyhouse.llm.cores import shingle_sets, with_cores
from tallyhouse.llm.frames import quoted_column, pack_columns, unpack_columns
from tallyhouse.llm.tasks import (
    run_slices,
    chunk_slices,
    prepare_workers,
    run_bounds,
    rebatch_by_group,
)
from tallyhouse.llm.words import splitmix64, hash_shingles
from tallyhouse.operators.graph import assign_components
from tallyhouse.operators.joins import lookup_join
from tallyhouse.operators.rows import deduplicate
from tallyhouse.operators.sizing import broadcast_if_small
from tallyhouse.scratch import materialize, scratch_dir, short_lived_scratch
from tallyhouse.sources.tables import Table

BLOCK_SETS = 1024
BLOCK_SHINGLES = 1 << 20
_MAX_MATRIX_CELLS = 1 << 22


def jaccard_join(
    docs: DataFrame,
    search: ChosenPathSearch = ChosenPathSearch(),
    shingle_words: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Cluster near-duplicate documents and return ``class_id`` and ``n_links`` for each document id.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least ``search.threshold``. There
    are no false positives, and each true link is found with probability at least ``search.recall``. ``n_links``
    counts the documents linked to this one, and ``class_id`` is the smallest id in its connected component.

    The full text is split on ASCII whitespace and compared in lowercase, without truncation. A text shorter than a
    shingle counts as one shingle. Null and empty texts have no links. Rows with a null id are dropped, and
    duplicate ids are resolved by keeping the text with the smallest hash. Empty input returns no rows, and other
    columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    texts = docs.select(
        quoted_column(id_column, "long").alias("id"),
        quoted_column(text_column, "string").alias("text"),
    )
    texts = texts.filter("id IS NOT NULL").withColumn("version", F.xxhash64("text"))
    result = Table(spark, scratch_dir(spark, "classes"))
    with short_lived_scratch(spark):
        sketches = materialize(
            deduplicate(_compute_sketches(texts, shingle_words), ["id"], "version"),
            "sketches",
        )
        duplicates = (
            sketches.filter("size > 0")
            .groupBy("words")
            .agg(*named_exprs(set_id="min(id)", copies="count(*)"))
        )
        duplicates = materialize(duplicates.filter("copies > 1"), "copies")
        members = lookup_join(
            sketches,
            duplicates,
            ["words"],
            spread_by="id",
            how="left",
            matches="copies",
        )
        members = members.withColumns(
            {"set_id": F.nvl("set_id", "id"), "copies": F.nvl("copies", F.lit(1))}
        )
        sets = members.filter("size > 0 AND set_id = id")

        groups = assign_components(
            search.candidate_links(sets, sketches.count()), "set_id", "other"
        )
        groups = groups.selectExpr(
            "explode(array(node, component)) AS set_id", "component AS group_id"
        ).distinct()
        grouped = materialize(
            sets.select("set_id", "version", "size", "copies").join(groups, "set_id"),
            "grouped",
        )
        links = materialize(
            _find_links_in_groups(
                texts, grouped, shingle_words, search.threshold, block_sets
            ),
            "compared",
        )
        classes = assign_components(links, "set_id", "other").withColumnRenamed(
            "node", "set_id"
        )
        link_counts = links.groupBy("set_id").agg(
            *named_exprs(links="sum(links)", n_docs="max(copies)")
        )
        link_counts = materialize(link_counts.join(classes, "set_id", "left"), "linked")
        joined = lookup_join(
            members,
            link_counts,
            ["set_id"],
            spread_by="id",
            how="left",
            matches="n_docs",
        )
        output_columns = named_exprs(
            class_id="nvl(component, set_id)", n_links="copies - 1 + nvl(links, 0)"
        )
        return result.replace(
            joined.select(F.col("id").alias(id_column), *output_columns)
        )


def deduplicate_by_class(
    docs: DataFrame, classes: DataFrame, id_column: str = "doc_id"
) -> DataFrame:
    """Keep one full row for the smallest id in each `jaccard_join` class, plus all rows with a null id."""
    rows = pack_columns(docs, id=quoted_column(id_column, "long"))
    drop_ids = classes.filter(quoted_column(id_column) != F.col("class_id")).select(
        quoted_column(id_column).alias("id")
    )
    duplicate_ids = (
        rows.groupBy("id")
        .count()
        .filter("id IS NOT NULL AND count > 1")
        .join(drop_ids, "id", "left_anti")
    )
    duplicate_ids = materialize(duplicate_ids.select("id"), "repeated")
    unique_rows = rows.join(
        broadcast_if_small(materialize(drop_ids.union(duplicate_ids), "dropped")),
        "id",
        "left_anti",
    )
    if duplicate_ids.isEmpty():
        return unpack_columns(unique_rows)
    versions = rows.join(broadcast_if_small(duplicate_ids), "id").withColumn(
        "version", F.expr("xxhash64(string(row))")
    )
    return unpack_columns(unique_rows).union(
        unpack_columns(deduplicate(versions, ["id"], "version"))
    )


def _compute_sketches(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Replace each text with its shingle count, a 128-bit hash of its ``words``, and its MinHash signature."""

    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["text"])
        ):
            hashes, offsets = hash_shingles(chunk["text"], shingle_words)
            signatures, sizes = iter(
                compute_minhash_signatures(hashes, np.unique(offsets))
            ), np.diff(offsets)
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "version": chunk["version"],
                    "size": sizes,
                    "words": [
                        xxhash.xxh3_128_digest(doc_hashes)
                        for doc_hashes in np.split(hashes, offsets[1:-1])
                    ],
                    "signature": [
                        next(signatures).tobytes() if size else b"" for size in sizes
                    ],
                }
            )

    return texts.mapInArrow(
        sketch_batches,
        "id long, version long, size long, words binary, signature binary",
    )


def _find_links_in_groups(
    texts: DataFrame,
    grouped: DataFrame,
    shingle_words: int,
    threshold: float,
    block_sets: int,
) -> DataFrame:
    """Return the union of the `_compare_tiles` output and the links within cores, in the same schema."""
    candidates = texts.withColumnRenamed("id", "set_id").join(
        broadcast_if_small(grouped), ["set_id", "version"]
    )
    candidates = deduplicate(candidates, ["set_id"], "version")
    layouts = _plan_block_layouts(
        grouped.withColumn("in_core", F.lit(False)), block_sets
    )
    if layouts.isEmpty():
        members = candidates.withColumn("in_core", F.lit(False))
    else:
        members = with_cores(
            materialize(candidates, "texts"), layouts, shingle_words, threshold
        )
        layouts = _plan_block_layouts(members, block_sets)
    members = lookup_join(
        members, layouts, ["group_id"], spread_by="set_id", how="left", matches="n_sets"
    )
    core_links = members.filter("in_core").select(
        "set_id",
        "copies",
        *named_exprs(other="least_in_core", links="core_docs - copies"),
    )
    tiles = _replicate_to_tiles(members.fillna({"rim_blocks": 1, "core_blocks": 0}))
    return _compare_tiles(tiles, shingle_words, threshold).unionByName(core_links)


def _plan_block_layouts(members: DataFrame, block_sets: int) -> DataFrame:
    """Materialize each group's core and non-core (*rim*) block counts, omitting groups that are a single rim block."""

    def block_count_sql(predicate: str) -> str:
        n_sets = f"count_if({predicate})"
        n_shingles = f"sum(if({predicate}, size, 0))"
        return f"least({n_sets}, ceil(greatest({n_sets} / {block_sets:d}, {n_shingles} / {BLOCK_SHINGLES})))"

    layouts = members.groupBy("group_id").agg(
        *named_exprs(
            n_sets="count(*)",
            rim_blocks=block_count_sql("NOT in_core"),
            core_blocks=block_count_sql("in_core"),
        ),
        *named_exprs(
            core_docs="sum(if(in_core, copies, 0))",
            least_in_core="min(if(in_core, set_id, NULL))",
        ),
    )
    return materialize(layouts.filter("rim_blocks > 1 OR core_blocks > 0"), "layouts")


def _replicate_to_tiles(members: DataFrame) -> DataFrame:
    """Replicate each text to every tile (block pair) that includes its block.

    Rim blocks are numbered first and pair with all blocks; core blocks pair only with rim blocks.
    """
    block_sql = "if(in_core, rim_blocks + pmod(xxhash64(set_id), core_blocks), pmod(xxhash64(set_id), rim_blocks))"
    return (
        members.filter("rim_blocks > 0")
        .withColumn("block", F.expr(block_sql))
        .withColumn(
            "met",
            F.expr(
                "explode(sequence(0L, rim_blocks + if(in_core, 0, core_blocks) - 1))"
            ),
        )
        .select(
            *named_exprs(
                tile="xxhash64(group_id, least(block, met), greatest(block, met))",
                side="int(sign(block - met))",
            ),
            "set_id",
            "copies",
            "text",
        )
    )


def _compare_tiles(tiles: DataFrame, shingle_words: int, threshold: float) -> DataFrame:
    """For each linked set in a tile, return its component's smallest id (``other``) and its linked document count."""

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_group(batches, "tile"):
            sets = list(shingle_sets(batch["text"], shingle_words))
            sides, ids, copies = (
                batch[name].to_numpy() for name in ("side", "set_id", "copies")
            )
            roots = ids.copy()
            n_links = np.zeros(len(ids), np.int64)
            for tile in run_slices(batch["tile"].to_numpy()):
                # Side 0 compares a block with itself; otherwise only cross-block pairs belong to this tile.
                adjacency = (pairwise_jaccard(sets[tile]) >= threshold) & (
                    sides[tile, None] == -sides[tile]
                )
                np.fill_diagonal(adjacency, True)
                n_links[tile] = (
                    np.einsum("ij,j->i", adjacency, copies[tile]) - copies[tile]
                )
                roots[tile] = ids[tile][find_connected_components(adjacency)]
            yield pa.record_batch(
                {"set_id": ids, "copies": copies, "other": roots, "links": n_links}
            ).filter(n_links > 0)

    sorted_tiles = tiles.repartition("tile").sortWithinPartitions("tile", "set_id")
    return sorted_tiles.mapInArrow(
        compare_batches, "set_id long, copies long, other long, links long"
    )


def pairwise_jaccard(sets: list[np.ndarray]) -> np.ndarray:
    """Compute the exact pairwise Jaccard similarity of non-empty sets using matrix multiplication.

    Shingles that occur in the same sets are merged into one weighted column, so a shared passage costs one column.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    hashes = np.concatenate(sets)
    order = np.argsort(hashes)
    postings = np.repeat(np.arange(len(sets), dtype=np.int32), sizes)[order]
    offsets = run_bounds(hashes[order])
    posting_hashes = np.add.reduceat(
        splitmix64(np.arange(len(sets), dtype=np.uint64))[postings], offsets[:-1]
    )
    _, representatives, weights = np.unique(
        posting_hashes, return_index=True, return_counts=True
    )

    exact_dtype = np.float32 if sizes.max() < 1 << 23 else np.float64
    intersections = np.zeros((len(sets), len(sets)), exact_dtype)
    chunk_size = max(1, _MAX_MATRIX_CELLS // len(sets))
    for start in range(0, len(weights), chunk_size):
        chunk = slice(start, start + chunk_size)
        incidence = np.zeros((len(weights[chunk]), len(sets)), exact_dtype)
        for row, shingle in zip(incidence, representatives[chunk]):
            row[postings[offsets[shingle] : offsets[shingle + 1]]] = 1
        intersections += (incidence.T * weights[chunk].astype(exact_dtype)) @ incidence
    return np.divide(
        intersections,
        np.add.outer(sizes, sizes, dtype=exact_dtype) - intersections,
        dtype=np.float64,
    )
