import random
from itertools import combinations

import numpy as np
import pytest

from tallyhouse.llm import jaccard, jobs, statements
from tallyhouse.llm.chosen_paths import ChosenPathSearch, compute_minhash_signatures
from tallyhouse.llm.jaccard import jaccard_join, deduplicate_by_class, pairwise_jaccard
from tallyhouse.llm.tasks import prepare_workers
from tallyhouse.llm.words import splitmix64
from tests.comparing import assert_rows_equal, run_sql
from tests.llm.prose import words

DOCS_SCHEMA = "doc_id long, text string"


def brute_force_clusters(docs: list[tuple]) -> list[tuple]:
    shingles = {}
    for id_, text in docs:
        tokens = (text or "").lower().split()
        shingles[id_] = {
            tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))
        }
    class_ids, link_counts = {id_: id_ for id_ in shingles}, dict.fromkeys(shingles, 0)
    for left, right in combinations(shingles, 2):
        if shingles[left] and 5 * len(shingles[left] & shingles[right]) >= 4 * len(
            shingles[left] | shingles[right]
        ):
            link_counts[left], link_counts[right] = (
                link_counts[left] + 1,
                link_counts[right] + 1,
            )
            merged_ids = {class_ids[left], class_ids[right]}
            class_ids = {
                id_: min(merged_ids) if class_id in merged_ids else class_id
                for id_, class_id in class_ids.items()
            }
    return [(id_, class_ids[id_], link_counts[id_]) for id_ in shingles]


def apply_random_edits(rng: random.Random, original: list[str], n_edits: int) -> str:
    edited = list(original)
    for index in rng.sample(range(len(edited)), n_edits):
        edited[index] = f"edit{rng.random()}"
    return " ".join(edited)


@pytest.fixture(scope="module")
def corpus() -> list[tuple]:
    """Build a corpus in which a third of the documents are near-duplicates of one text and a quarter share a passage.

    The rest are exact duplicates, similar pairs and a chain of overlapping texts.
    """
    rng = random.Random(1)
    original = words(rng, 200)
    passage = words(rng, 60)
    long_doc = words(rng, 300)
    texts = [apply_random_edits(rng, original, rng.randint(0, 4)) for _ in range(140)]
    docs_with_passage = [passage + words(rng, 70) for _ in range(100)]
    texts += [
        *map(" ".join, docs_with_passage),
        *(apply_random_edits(rng, text, 1) for text in docs_with_passage[:10]),
    ]
    texts += [" ".join(long_doc[start : start + 100]) for start in range(0, 120, 8)]
    texts += [
        apply_random_edits(rng, text, n_edits)
        for text in (words(rng, 80) for _ in range(50))
        for n_edits in (0, rng.randrange(4))
    ]
    texts += ["One short  text", "one SHORT\ntext"] * 25
    rng.shuffle(texts)
    return list(enumerate(texts, -20))


@pytest.mark.parametrize("task_rows", [1_000, 45])
def test_join_matches_brute_force_when_buckets_and_groups_are_split(
    table, corpus, task_rows
):
    search = ChosenPathSearch(leaf_rows=8, task_rows=task_rows)
    assert_rows_equal(
        jaccard_join(table(DOCS_SCHEMA, corpus), search, block_sets=25),
        brute_force_clusters(corpus),
    )


@pytest.mark.parametrize("n_far", [0, 3])
def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(
    table, monkeypatch, n_far
):
    rng = random.Random(4)
    original = words(rng, 200)
    texts = [
        apply_random_edits(rng, original, n_edits)
        for n_edits in [1] * 150 + [3] * n_far
    ]
    docs = list(enumerate(texts + texts[:5]))
    compare_tiles = jaccard._compare_tiles
    tile_row_counts = []

    def count_and_compare(tiles, *args):
        tile_row_counts.append(tiles.count())
        return compare_tiles(tiles, *args)

    monkeypatch.setattr(jaccard, "_compare_tiles", count_and_compare)
    assert_rows_equal(
        jaccard_join(table(DOCS_SCHEMA, docs), block_sets=10),
        brute_force_clusters(docs),
    )
    # Each near-duplicate is compared with the outlier block once, and each outlier with that block and the other 15.
    assert tile_row_counts == [150 + 16 * n_far if n_far else 0]


def test_handles_edge_case_rows_and_pair_exactly_at_threshold(table):
    rng = random.Random(2)
    long_doc = words(rng, 300_000)
    numbers = list(map(str, range(15)))
    rows = [
        (1, None),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "word"),
        (6, "word"),
        (7, "word word"),
    ]
    rows += [
        (8, " ".join(numbers[:14])),
        (9, " ".join(numbers[:12])),
        (10, " ".join(numbers[3:15])),
    ]
    rows += [
        (11, " ".join(long_doc)),
        (12, apply_random_edits(rng, long_doc, 500)),
        (13, " ".join(long_doc[:200_000])),
    ]
    docs = table(
        f"{DOCS_SCHEMA}, id string, class_id string",
        [(*row, "x", "y") for row in [*rows, *rows[2:6], (None, "word")]],
    )
    classes = jaccard_join(docs)
    assert_rows_equal(classes, brute_force_clusters(rows))
    assert_rows_equal(
        classes.filter("n_links > 0").select("doc_id"),
        [(id_,) for id_ in (5, 6, 8, 9, 11, 12)],
    )
    deduplicated_df = deduplicate_by_class(docs, classes)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "id"),
        [(id_, "x") for id_ in (None, 1, 2, 3, 4, 5, 7, 8, 10, 11, 13)],
    )


def test_empty_input_returns_no_rows(spark):
    docs = spark.createDataFrame([], DOCS_SCHEMA)
    assert deduplicate_by_class(docs, jaccard_join(docs)).isEmpty()


@pytest.mark.parametrize("recall", [0.7, 0.99])
def test_search_meets_target_recall_for_pairs_at_threshold(
    table, small_batches, recall
):
    prepare_workers(small_batches)
    items = splitmix64(np.arange(100_000, dtype=np.uint64)).reshape(1_000, 100)
    sets = np.stack([items[:, :90], items[:, 10:]], axis=1)
    signatures = compute_minhash_signatures(sets.ravel(), np.arange(2_001) * 90)
    signatures_df = table(
        "set_id long, signature binary",
        [(id_, row.tobytes()) for id_, row in enumerate(signatures)],
    )
    links = (
        ChosenPathSearch(recall=recall)
        .candidate_links(signatures_df)
        .filter("set_id != other")
        .distinct()
        .collect()
    )
    assert (
        all(link.set_id // 2 == link.other // 2 for link in links)
        and len(links) >= 1_000 * recall
    )


def test_deeper_paths_and_higher_recall_require_more_runs():
    assert (
        ChosenPathSearch(recall=0.9).runs_needed(1)
        < ChosenPathSearch().runs_needed(1)
        < ChosenPathSearch().runs_needed(10)
    )
    assert ChosenPathSearch(threshold=1).runs_needed(10) == 1


def test_similarities_are_exact():
    rng = random.Random(3)
    sets = [set(rng.sample(range(40), rng.randint(1, 30))) for _ in range(25)]
    actual = pairwise_jaccard([np.array(list(items), np.uint64) for items in sets])
    assert actual.tolist() == [
        [len(left & right) / len(left | right) for right in sets] for left in sets
    ]


def test_job_matches_reference_sql(spark, data_dir):
    assert_rows_equal(
        jobs.near_duplicate_classes(spark, data_dir),
        run_sql(statements.NEAR_DUPLICATE_CLASSES, data_dir),
    )
