import math

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import jobs, neighbours, statements, top_k
from tallyhouse.llm.vectors import Block, scan
from tests.comparing import assert_rows_equal, rows_of, run_sql

VECTORS_SCHEMA_TEMPLATE = "vec_id long, embedding array<{}>, norm string, cell string"
INVALID_VECTORS = [
    (None, [1.0, 1.0]),
    (901, None),
    (902, [1.0, None]),
    (903, [math.nan, 1.0]),
    (904, [-math.inf]),
]


@pytest.fixture
def vectors(table):
    return lambda rows, element_type="double": table(
        VECTORS_SCHEMA_TEMPLATE.format(element_type),
        [(*row, "other", "columns") for row in rows],
    )


def brute_force_top_k(queries: list[tuple], rows: list[tuple], k: int) -> list[tuple]:
    matches = []
    for query_id, query in queries:
        scored = sorted(
            (-sum(a * b for a, b in zip(query, vector)), id_)
            for id_, vector in rows
            if id_ != query_id
        )
        matches += [
            (query_id, rank, id_, -neg_score)
            for rank, (neg_score, id_) in enumerate(scored[:k], 1)
        ]
    return matches


def recall(actual: list[tuple], expected: list[tuple]) -> float:
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


def make_clustered_vectors(n_rows: int, n_dims: int, noise: float) -> np.ndarray:
    rng = np.random.default_rng(3)
    return rng.normal(size=(12, n_dims))[
        rng.integers(12, size=n_rows)
    ] + noise * rng.normal(size=(n_rows, n_dims))


def test_exact_search_matches_brute_force_with_varied_norms_ties_and_duplicates(
    vectors,
):
    scales = np.random.default_rng(0).lognormal(2, 0.5, (400, 1))
    points = [
        *(make_clustered_vectors(400, 5, 0.2) * scales).astype(int).tolist(),
        *[[30, -20, 5, 0, 1]] * 200,
        [0] * 5,
        [],
        [7],
    ]
    rows = list(enumerate(points, -50))
    queries = rows[::9] + rows[-3:]
    actual = top_k.exact_top_k(
        vectors(queries, "int"), vectors(rows, "int"), 5, seed_rows=60, tile_rows=64
    )
    assert rows_of(actual) == sorted(
        brute_force_top_k(list(dict(queries).items()), rows, 5)
    )


def test_integer_scores_are_exact_beyond_double_precision_and_saturate_on_overflow(
    vectors,
):
    rows = [(1, [2**30, 1]), (2, [2**30, 2]), (3, [2**30, 3]), (4, [-(2**62), 0])]
    actual = top_k.exact_top_k(vectors(rows[:1], "long"), vectors(rows, "long"), 10)
    assert rows_of(actual) == [
        (1, 1, 3, 2**60 + 3),
        (1, 2, 2, 2**60 + 2),
        (1, 3, 4, 1 - 2**63),
    ]


def test_exact_search_skips_invalid_rows_and_deduplicates(vectors):
    rows = [(1, [1.0, 2.0]), (2, [0.0, 0.0]), (3, [-1.5]), (4, [0.5, 0.5, 9.0])]
    input_df = vectors(rows * 2 + INVALID_VECTORS)
    assert_rows_equal(
        top_k.exact_top_k(input_df, input_df, 10), brute_force_top_k(rows, rows, 10)
    )


def test_high_cosine_threshold_prunes_by_coordinates(monkeypatch):
    points = make_clustered_vectors(3_000, 8, 0.05)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    bucket = Block(
        np.arange(3_000),
        points,
        np.linalg.norm(points, axis=1),
        np.full(3_000, -np.inf),
    )
    expected = scan(bucket[:40], bucket, 5)
    candidate_counts = []
    original_verify = top_k.verify
    monkeypatch.setattr(
        top_k,
        "verify",
        lambda *args: candidate_counts.append(len(args[2])) or original_verify(*args),
    )
    actual = top_k.search_bucket(
        Block(bucket.ids[:40], points[:40], bucket.norms[:40], expected.scores[4::5]),
        bucket,
        5,
    )
    assert all(map(np.array_equal, actual, expected))
    assert len(candidate_counts) == 40 and max(candidate_counts) < 400


def test_low_norm_buckets_are_pruned(vectors, monkeypatch):
    rows = [(i, [1.5**i, 1.0]) for i in range(40)]
    monkeypatch.setattr(top_k, "search_cells", lambda candidates, queries, *_: queries)
    assert (
        len(
            top_k.exact_top_k(vectors(rows[20:21]), vectors(rows), 3, seed_rows=5)
            .first()
            .cells
        )
        == 3
    )


def test_exact_job_matches_reference_sql(spark, data_dir):
    assert_rows_equal(
        jobs.exact_neighbours(spark, data_dir),
        run_sql(statements.EXACT_NEIGHBOURS, data_dir),
    )


def test_graph_partitions_are_balanced_with_low_edge_cut():
    points = make_clustered_vectors(1_200, 8, 0.3).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = neighbours.build_knn_graph(points)
    partition_ids = neighbours.partition_graph(points, graph, 10)
    assert np.bincount(partition_ids).max() <= math.ceil(120 * neighbours.MAX_IMBALANCE)
    assert (partition_ids[graph] != partition_ids[:, None]).mean() < 0.25


def test_few_probes_meet_target_recall_on_clustered_data_with_duplicates(vectors):
    points = make_clustered_vectors(2_000, 12, 0.4).tolist()
    rows = list(enumerate(points + points[:1] * 1_000))
    index = neighbours.build_index(vectors(rows), sample_rows=2_000)
    result = neighbours.search(index, vectors(rows[::25]), 10, tile_rows=500)
    actual = rows_of(result.matches)
    assert index.sizes.sum() == len(rows) and result.probes <= len(index.sizes) // 2
    assert (
        recall(actual, brute_force_top_k(rows[::25], rows, 10))
        == pytest.approx(result.recall)
        and result.recall >= 0.95
    )
    assert all(
        score == pytest.approx(np.dot(rows[query_id][1], rows[id_][1]))
        for query_id, _, id_, score in actual
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3], row[2]))


def test_approximate_search_skips_invalid_rows_and_returns_all_when_fewer_than_k(
    vectors,
):
    rows = [(1, [1.0, 2.0]), (2, [1.0, 2.0]), (3, [-1.5]), (4, [0.5, 0.5, 9.0])]
    input_df = vectors(rows * 2 + INVALID_VECTORS + [(5, [0.0, 0.0]), (6, [])], "float")
    result = neighbours.search(
        neighbours.build_index(input_df, n_partitions=3),
        input_df,
        20,
        target_recall=0.1,
    )
    assert_rows_equal(result.matches, brute_force_top_k(rows, rows, 20))


def test_empty_input_returns_no_matches(vectors):
    empty_df = vectors([])
    single_row_df = vectors([(1, [1.0])])
    assert (
        top_k.exact_top_k(single_row_df, empty_df, 3).isEmpty()
        and top_k.exact_top_k(empty_df, single_row_df, 3).isEmpty()
    )
    assert neighbours.search(
        neighbours.build_index(empty_df), single_row_df, 3
    ).matches.isEmpty()


def test_approximate_job_meets_target_recall(spark, data_dir):
    rows = list(
        zip(
            *pq.read_table(
                f"{data_dir}/embeddings.parquet", columns=["vec_id", "embedding"]
            )
            .to_pydict()
            .values()
        )
    )
    expected = brute_force_top_k([row for row in rows if row[0] % 20 == 0], rows, 20)
    actual = rows_of(jobs.approximate_neighbours(spark, data_dir))
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.95
