import random

import numpy as np
import pytest

from tallyhouse.llm import curriculum, jobs
from tallyhouse.llm.curriculum import (
    WeightSchedule,
    allocate_capped_budget,
    plan_curriculum,
)
from tests.comparing import assert_rows_equal, run_sql

DOCS_SCHEMA = "doc_id long, text string, source string"
SCHEDULES = {
    "web": WeightSchedule.ramp(3, 1),
    "books": WeightSchedule((0, 0.5, 1), (0, 0, 4)),
    None: WeightSchedule.ramp(5, 5),
}


def by_name(number: int, name: str | None) -> WeightSchedule:
    return SCHEDULES.get(name, WeightSchedule.ramp(0, 0))


@pytest.fixture(scope="module")
def docs(table):
    rng = random.Random(0)
    sources = ["web"] * 900 + ["books"] * 200 + [None] * 20 + ["unwanted"] * 80
    return table(
        DOCS_SCHEMA,
        [
            (id_, "w " * rng.randint(1, 19), source)
            for id_, source in enumerate(sources)
        ],
    )


@pytest.fixture(scope="module")
def plan(docs):
    return plan_curriculum(docs, by_name)


def test_excess_budget_is_redistributed_within_caps():
    assert allocate_capped_budget(
        100, np.array([5, 2, 1, 1.0]), np.array([10, 40, 500, 500.0])
    ).tolist() == [10, 40, 25, 25]
    assert allocate_capped_budget(
        100, np.array([1, 0.0]), np.array([30, 500.0])
    ).tolist() == [30, 0]


def test_schedule_integral_and_its_inverse_are_exact():
    schedule = WeightSchedule((0, 0.25, 0.5, 0.75, 1), (4, 4, 0, 0, 8))
    times = np.array([0, 0.1, 0.25, 0.4, 0.5, 0.8, 1])
    assert schedule.area(times) == pytest.approx([0, 0.4, 1, 1.42, 1.5, 1.54, 2.5])
    assert schedule.time_of(schedule.area(times)) == pytest.approx(times)


@pytest.mark.parametrize(
    "shape",
    [((0, 1), (1, -1)), ((0, 0.5), (1, 1)), ((0, 0, 1), (1, 1, 1)), ((0, 1), (1,))],
)
def test_rejects_invalid_schedules(shape):
    with pytest.raises(ValueError, match="schedule"):
        WeightSchedule(*shape)


def test_source_usage_is_within_half_a_document_of_target(plan):
    usage = plan.usage().toPandas().fillna({"source": "null"})
    sources = usage.groupby("source").agg(
        {"size": "sum", "target": "max", "taken": "sum"}
    )
    remaining_budget = sources["size"].sum() - 3 * sources["size"]["null"]
    expected = {
        "books": remaining_budget / 3,
        "null": 3 * sources["size"]["null"],
        "unwanted": 0,
        "web": 2 * remaining_budget / 3,
    }
    assert sources.target.to_dict() == pytest.approx(expected)
    assert ((sources.taken - sources.target).abs() <= 19 / 2).all()
    repeat_counts = (
        (usage.taken / usage["size"]).groupby(usage.source).unique().map(set)
    )
    assert repeat_counts.to_dict() == {
        "books": {1, 2},
        "null": {3},
        "unwanted": {0},
        "web": {0, 1},
    }


def test_weights_are_normalized_at_each_time_step(plan):
    sequence = plan.sequence.join(
        plan.documents.select("key", "source"), "key"
    ).toPandas()
    assert sequence.time.to_numpy() == pytest.approx(
        sequence.position / sequence["size"].sum(), abs=0.01
    )
    word_counts = sequence.pivot_table(
        "size", (10 * sequence.time).astype(int), "source", "sum", fill_value=0
    )
    books_to_web = word_counts.books / word_counts.web
    assert books_to_web[:5].sum() == 0
    assert books_to_web[9] / books_to_web[6] == pytest.approx(
        (3.6 / 1.1) / (1.2 / 1.7), rel=0.05
    )


def test_stream_follows_schedules(docs):
    schedules = {
        "web": WeightSchedule((0, 0.5, 1), (4, 4, 1)),
        "books": WeightSchedule((0, 0.5, 1), (0, 0, 3)),
    }
    plan = plan_curriculum(
        docs, lambda _, name: schedules.get(name, WeightSchedule.ramp(0, 0))
    )
    stream = plan.arrange(docs).toPandas()
    sizes = stream.text.str.count("w")
    running_total = sizes.cumsum()
    assert (
        stream.position.is_monotonic_increasing
        and (stream.position - (running_total - sizes / 2)).abs().max() <= 19
    )
    for name in "web", "books":
        source_running_total = sizes.where(stream.source == name, 0).cumsum()
        expected_fraction = (
            schedules[name].area((running_total / running_total.max()).to_numpy())
            / schedules[name].area()
        )
        assert (
            source_running_total / source_running_total.max() - expected_fraction
        ).abs().max() < 0.02


def test_texts_are_shuffled_twice_into_partitions_balanced_by_word_count(
    plan, docs, capsys
):
    stream = plan.arrange(docs)
    stream.explain()
    # The third exchange shuffles the positions side of the join.
    assert capsys.readouterr().out.count("Exchange") == 3
    doc_stats = stream.selectExpr(
        "spark_partition_id() AS number", "regexp_count(text, 'w') AS words"
    ).toPandas()
    words_per_partition = doc_stats.groupby("number").words.sum()
    assert (
        len(words_per_partition) == 3
        and words_per_partition.max() - words_per_partition.min() <= 4 * 19
    )


def test_plan_is_independent_of_partitioning(plan, docs):
    repartitioned_plan = plan_curriculum(docs.repartition(5), by_name)
    assert_rows_equal(
        repartitioned_plan.sequence.drop("key"), plan.sequence.drop("key")
    )


def test_handles_edge_case_rows(table):
    rows = [
        (1, None, "web"),
        (2, " \t", "web"),
        (None, "a\u00a0b c", "web"),
        (3, "w\n" * 500_000, "web"),
    ]
    docs = table(
        f"{DOCS_SCHEMA}, key string, size string, position int",
        [(*row, "k", "s", 0) for row in rows * 2],
    )
    plan = plan_curriculum(docs, by_name)
    assert_rows_equal(
        plan.usage().select("id", "size", "taken"),
        [(1, 0, 0), (2, 0, 0), (None, 2, 2), (3, 500_000, 500_000)],
    )
    assert plan.arrange(docs).columns == [*docs.columns[:-1], "epoch", "position"]
    assert_rows_equal(
        plan.arrange(docs, with_positions=False),
        [(*row, "k", "s", 0) for row in rows[2:]],
    )


def test_empty_input_returns_empty_stream(table):
    plan = plan_curriculum(table(DOCS_SCHEMA, []), by_name)
    assert plan.usage().isEmpty() and plan.arrange(table(DOCS_SCHEMA, [])).isEmpty()


def test_rejects_too_many_sources(docs, monkeypatch):
    monkeypatch.setattr(curriculum, "MAX_SOURCES", 3)
    with pytest.raises(ValueError, match="fewer sources"):
        plan_curriculum(docs, by_name)


def test_job_weights_sources_in_5_2_1_ratio(spark, data_dir):
    mix = jobs.curriculum_mix(spark, data_dir).toArrow()
    word_count_sql = f"SELECT doc_id, len(regexp_extract_all(text, '{curriculum.WORD_PATTERN}')) FROM documents"
    assert_rows_equal(mix.select(["doc_id", "size"]), run_sql(word_count_sql, data_dir))
    sources = (
        mix.to_pandas()
        .groupby("source")
        .agg({"source_size": "max", "target": "max", "taken": "sum", "size": "max"})
    )
    target_per_weight = (sources.target / np.resize([5, 2, 1], len(sources)))[
        sources.target < 3 * sources.source_size
    ]
    assert target_per_weight.min() == pytest.approx(target_per_weight.max())
    assert sources.target.sum() == pytest.approx(sources.source_size.sum())
    assert ((sources.taken - sources.target).abs() <= sources["size"] / 2).all()
