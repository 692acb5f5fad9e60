import random
import subprocess
import sys
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import tallyhouse
from tallyhouse.llm.boosting import fit_isotonic, fit_trees
from tallyhouse.llm.frames import bounded_sample
from tallyhouse.llm.network import fit_network
from tallyhouse.llm.tasks import (
    CHUNK_BYTES,
    chunk_slices,
    sum_over_tasks,
    rebatch_by_group,
)
from tallyhouse.llm.words import Words, hash_shingles

TEXT_LISTS_STRATEGY = st.lists(
    st.none() | st.text("ab É\n\0", max_size=40), min_size=1, max_size=8
)


def assert_one_to_one(hashes: list[int], values: list) -> None:
    assert (
        len(set(zip(hashes, values, strict=True)))
        == len(set(hashes))
        == len(set(values))
    )


@given(TEXT_LISTS_STRATEGY)
@settings(deadline=None)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    texts = [
        *texts,
        " ".join(
            "x" * length + suffix for length in (7, 8, 63, 64, 300) for suffix in "ab"
        ),
    ]
    words = Words.between_spaces(pa.array(["skipped", *texts])[1:])
    expected = [(text or "").split() for text in texts]
    assert words.counts.tolist() == list(map(len, expected))
    assert_one_to_one(words.hashes().tolist(), sum(expected, []))


@given(TEXT_LISTS_STRATEGY, st.integers(1, 5))
@settings(deadline=None)
def test_shingles_do_not_cross_text_boundaries(texts, n_words):
    tokenized = [(text or "").lower().split() for text in texts]
    expected = [
        [
            tuple(tokens[i : i + n_words])
            for i in range(max(len(tokens) - n_words + 1, bool(tokens)))
        ]
        for tokens in tokenized
    ]
    hashes, offsets = hash_shingles(pa.array(texts, pa.string()), n_words)
    assert np.diff(offsets).tolist() == list(map(len, expected))
    assert_one_to_one(hashes.tolist(), sum(expected, []))


def test_chunk_slices_cover_every_text_once():
    texts = pa.array(
        ["a", None, "x" * 3 * CHUNK_BYTES, *["y" * (CHUNK_BYTES // 3)] * 7]
    )
    assert [
        index for chunk in chunk_slices(texts) for index in range(len(texts))[chunk]
    ] == list(range(len(texts)))
    assert len(list(chunk_slices(texts))) >= 4


@given(st.lists(st.integers(0, 6), max_size=30), st.integers(1, 5))
@settings(deadline=None)
def test_no_group_spans_two_batches(keys, batch_size):
    batch = pa.record_batch({"key": pa.array(sorted(keys), pa.int64())})
    keys_by_batch = [
        part["key"].to_pylist()
        for part in rebatch_by_group(
            (batch[i : i + batch_size] for i in range(0, 31, batch_size)), "key"
        )
    ]
    assert sum(keys_by_batch, []) == sorted(keys) and sum(
        len(set(part)) for part in keys_by_batch
    ) == len(set(keys))


def test_arrays_are_summed_over_all_tasks(small_batches):
    def accumulate_counts(counts: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(
            counts, (batch["id"].to_numpy() % 2, batch["id"].to_numpy() % 5 * 9_000), 1
        )

    total = sum_over_tasks(small_batches.range(1_000), (2, 40_000), accumulate_counts)
    assert (total[:, ::9_000] == 100).all() and total.sum() == 1_000


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    samples = [
        bounded_sample(
            spark.range(5_000, numPartitions=n_partitions), "id", 50
        ).collect()
        for n_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 50


def test_network_learns_xor_and_calibration_lowers_confidence_on_noisy_labels():
    rng = np.random.default_rng(1)
    inputs = rng.normal(size=(4_000, 2))
    labels = (inputs.prod(axis=1) > 0).astype(int)
    network = fit_network(
        inputs[:2_000], np.eye(2)[labels[:2_000]], hidden_units=16, steps=600
    )
    assert (
        network.probabilities(inputs[2_000:]).argmax(axis=1) == labels[2_000:]
    ).mean() > 0.95
    noisy_labels = labels[2_000:] ^ (rng.random(2_000) < 0.1)
    confidence = (
        network.calibrated(inputs[2_000:], noisy_labels)
        .probabilities(inputs[2_000:])
        .max(axis=1)
        .mean()
    )
    assert (
        0.7
        < confidence
        < 0.92
        < network.probabilities(inputs[2_000:]).max(axis=1).mean()
    )


def test_trees_learn_feature_interaction():
    inputs = np.random.default_rng(1).random((3_000, 4))
    labels = ((inputs[:, 0] > 0.3) ^ (inputs[:, 2] > 0.6)).astype(int)
    margins = fit_trees(inputs[:2_000], labels[:2_000]).margins(inputs[2_000:])
    assert ((margins > 0) == labels[2_000:]).mean() > 0.97


@pytest.mark.parametrize("seed", range(5))
def test_isotonic_calibration_matches_max_min_formula(seed):
    rng = random.Random(seed)
    margins = np.array([rng.randrange(10) for _ in range(60)], float)
    labels = np.array([rng.random() < margin / 10 for margin in margins], int)
    points = np.unique(margins)

    def mean_label(low: float, high: float) -> float:
        return labels[(margins >= low) & (margins <= high)].mean()

    expected = [
        max(
            min(mean_label(a, b) for b in points[points >= x])
            for a in points[points <= x]
        )
        for x in points
    ]
    assert fit_isotonic(margins, labels)(points) == pytest.approx(expected)


def test_core_library_does_not_import_llm_package():
    script = "import sys, tallyhouse.cli; sys.exit('tallyhouse.llm' in sys.modules)"
    assert (
        subprocess.run(
            [sys.executable, "-c", script], cwd=Path(tallyhouse.__file__).parents[1]
        ).returncode
        == 0
    )
