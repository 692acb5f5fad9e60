"""Tests for the corpus pipeline, running each stage on the output of the previous one."""

from collections import Counter
from concurrent.futures import ThreadPoolExecutor, wait

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallyhouse.llm import jobs, statements
from tallyhouse.llm.curriculum import plan_curriculum
from tallyhouse.scratch import materialize
from tests.comparing import assert_rows_equal, run_sql


@pytest.fixture(scope="module")
def outputs(spark, data_dir) -> dict[str, pa.Table]:
    docs = jobs.read_table(spark, data_dir, "documents")
    tables = {"input": docs.toArrow()}
    for name, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, data_dir), name)
        tables[name] = docs.toArrow()
    return tables


def ids(docs: pa.Table) -> list[int]:
    return docs["doc_id"].to_pylist()


def collect_in_stream_order(encoded: pa.Table) -> list[tuple]:
    rows = sorted(
        encoded.to_pylist(), key=lambda row: tuple(row["stream_order"].values())
    )
    return [(row["doc_id"], row["token_ids"]) for row in rows]


def test_all_stages_except_last_preserve_schema(outputs):
    assert all(
        docs.schema == outputs["input"].schema for docs in list(outputs.values())[:-1]
    )


@pytest.mark.parametrize(
    ("before", "stage", "bad"),
    [("input", "toxicity", "toxic == 1"), ("toxicity", "quality", "quality == 0")],
)
def test_filters_drop_bad_documents_and_keep_good_ones(
    outputs, data_dir, before, stage, bad
):
    labels = pq.read_table(f"{data_dir}/labels.parquet").to_pandas()
    labels = labels[labels.doc_id.isin(ids(outputs[before]))]
    retention_rates = (
        labels.doc_id.isin(ids(outputs[stage])).groupby(labels.eval(bad)).mean()
    )
    assert retention_rates[True] < 0.15 and retention_rates[False] > 0.99


def test_deduplication_keeps_one_document_per_class(outputs, tmp_path):
    pq.write_table(outputs["quality"], tmp_path / "documents.parquet")
    class_ids = (
        run_sql(statements.NEAR_DUPLICATE_CLASSES, str(tmp_path))["class_id"]
        .unique()
        .to_pylist()
    )
    assert (
        sorted(ids(outputs["near_duplicates"]))
        == sorted(class_ids)
        != sorted(ids(outputs["quality"]))
    )


def test_mixing_resamples_documents_and_all_rows_are_tokenized(outputs):
    doc_counts = Counter(ids(outputs["mixing"]))
    assert (
        doc_counts.keys() < set(ids(outputs["near_duplicates"]))
        and 1 < max(doc_counts.values()) <= 3
    )
    expected = (
        jobs.load_standard_vocabulary().encode(outputs["mixing"]["text"]).to_pylist()
    )
    assert_rows_equal(
        outputs["tokenization"].select(["doc_id", "token_ids"]),
        list(zip(ids(outputs["mixing"]), expected)),
    )


def test_stream_order_matches_curriculum_order(spark, outputs):
    plan = plan_curriculum(
        spark.createDataFrame(outputs["near_duplicates"]), jobs.schedule_in_turn
    )
    expected_ids = [
        row.id for row in plan.sequence.orderBy("position", "key", "epoch").collect()
    ]
    assert [
        doc_id for doc_id, _ in collect_in_stream_order(outputs["tokenization"])
    ] == expected_ids


def test_pipeline_is_deterministic_after_shuffle_output_loss(spark, data_dir, outputs):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(lambda: corpus_pipeline.run(spark, data_dir).toArrow())
        while not wait([future], timeout=1.5).done:
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    assert collect_in_stream_order(future.result()) == collect_in_stream_order(
        outputs["tokenization"]
    )


@pytest.mark.parametrize("n_rows", [0, 6])
def test_handles_edge_case_rows_without_labels(spark, tmp_path, n_rows):
    docs = {
        "doc_id": [1, 2, 3, 3, 4, None],
        "text": [None, "", "twice", "twice", "long " * 200_000, "no id"],
    }
    conflicting_columns = dict.fromkeys(
        ["score", "id", "row", "key", "token_ids", "position"], ["x"] * 6
    )
    documents = pa.table(
        docs | {"source": pa.nulls(6, pa.string())} | conflicting_columns
    )
    pq.write_table(documents[:n_rows], tmp_path / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": [1], "quality": [1], "toxic": [1]})[:0],
        tmp_path / "labels.parquet",
    )
    result = corpus_pipeline.run(spark, str(tmp_path)).select("doc_id", "n_tokens")
    assert_rows_equal(result, [(3, 1), (4, 200_000), (None, 2)][:n_rows])
