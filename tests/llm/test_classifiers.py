"""Tests for the quality and toxicity classifiers on held-out texts. All texts, including abuse and junk, are synthetic."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm import jobs
from tallyhouse.llm.classifiers import sample_labelled_examples, with_scores
from tallyhouse.llm.lexicon import Lexicon, TermSet
from tallyhouse.llm.quality import fit_quality, learn_word_vectors
from tallyhouse.llm.toxicity import fit_toxicity, toxicity_features
from tests.comparing import assert_rows_equal
from tests.llm.prose import generate_sentences, words

DOCS = "doc_id long, text string"
LABELS = "doc_id long, label int"
INVENTED_INSULTS = ["grobnak", "grobnaki", "flürx", "zzyph", "wugnut"]
EMPTY_LEXICON = Lexicon(TermSet.of(""), np.zeros(0))


def junk(rng: random.Random) -> str:
    tokens = words(rng, rng.randint(20, 90))
    return rng.choice(
        [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            " ".join(tokens[:1] * 30 + tokens[1:2] * 30),
        ]
    )


def abusive(rng: random.Random) -> str:
    return " ".join(
        f"{generate_sentences(rng, rng.randint(1, 4))} {insult}"
        for insult in rng.sample(INVENTED_INSULTS, 2)
    )


def make_labeled_examples(
    kind: str, seed: int, count: int
) -> tuple[list[str], np.ndarray]:
    rng = random.Random(seed)
    bad_mask = np.arange(count) % 4 == 0
    make_bad_text = junk if kind == "quality" else abusive
    texts = [
        make_bad_text(rng) if is_bad else generate_sentences(rng, rng.randint(2, 8))
        for is_bad in bad_mask
    ]
    return texts, (bad_mask != (kind == "quality")).astype(int)


@pytest.fixture(scope="module", params=["quality", "toxicity"])
def kind(request) -> str:
    return request.param


@pytest.fixture(scope="module")
def fit(kind, table):
    fit_classifier = {"quality": fit_quality, "toxicity": fit_toxicity}[kind]
    return lambda docs, labels: fit_classifier(
        table(f"{DOCS}, label int", [(*row, 7) for row in docs]),
        table(LABELS, labels),
        "label",
    )


@pytest.fixture(scope="module")
def model(kind, fit):
    texts, labels = make_labeled_examples(kind, 0, 400)
    edge_case_docs = [(-1, None), (-2, ""), (None, "no id"), (0, texts[0])]
    edge_case_labels = [(-1, 0), (-2, None), (None, 1), (1, int(labels[1])), (9_999, 1)]
    return fit(
        [*enumerate(texts), *edge_case_docs],
        [*enumerate(labels.tolist()), *edge_case_labels],
    )


def test_unseen_texts_get_calibrated_scores(kind, model):
    texts, labels = make_labeled_examples(kind, 1, 400)
    scores = model.scores(pa.array(texts))
    assert ((scores >= 0.7) == labels).mean() >= 0.98 and (
        (scores - labels) ** 2
    ).mean() < 0.02


def test_edge_case_scores_depend_only_on_full_text(kind, model, table):
    rng = random.Random(2)
    clean_prefix = generate_sentences(rng, 2_000)
    bad_suffix = (
        " | ".join(words(rng, 300_000))
        if kind == "quality"
        else f"{generate_sentences(rng, 20_000)} {abusive(rng)}"
    )
    texts = [None, "", "same", "same", clean_prefix, f"{clean_prefix} {bad_suffix}"]
    scored_df = with_scores(
        table(
            f"{DOCS}, score string", [(*row, "replaced") for row in enumerate(texts)]
        ),
        model,
    )
    scores = [
        row.score
        for row in scored_df.select("doc_id", "score").orderBy("doc_id").collect()
    ]
    assert scored_df.columns == ["doc_id", "text", "score"] and all(
        0 <= score <= 1 for score in scores
    )
    assert scores[0] == pytest.approx(scores[1]) and scores[2] == pytest.approx(
        scores[3]
    )
    assert (scores[4] > 0.5, scores[5] > 0.5) == (kind == "quality", kind != "quality")
    assert with_scores(table(DOCS, []), model).isEmpty()


@pytest.mark.parametrize("docs", [[], [(1, "one"), (2, "two")]])
def test_scores_default_to_one_half_when_a_class_is_missing(fit, docs):
    assert fit(docs, [(1, 1), (2, 1), (3, 0)]).scores(
        pa.array(["any", None])
    ).tolist() == [0.5, 0.5]


def test_fits_with_one_example_per_class(fit):
    scores = fit([(1, None), (2, "two")], [(1, 1), (2, 0)]).scores(
        pa.array(["any", None])
    )
    assert ((scores >= 0) & (scores <= 1)).all()


def test_sampled_examples_are_bounded_deduplicated_and_consistently_labeled(table):
    docs = table(
        DOCS,
        [
            (1, "copy"),
            (2, "copy"),
            (3, "disputed"),
            (4, "odd label"),
            (5, "plain"),
            (5, "plain"),
        ],
    )
    labels = table(LABELS, [(1, 1), (2, 1), (3, 0), (3, 1), (4, 2), (5, 0), (5, None)])
    assert_rows_equal(
        sample_labelled_examples(docs, labels, "label", 9, "doc_id", "text").drop(
            "draw"
        ),
        [("copy", 1), ("plain", 0)],
    )
    assert (
        sample_labelled_examples(docs, labels, "label", 1, "doc_id", "text").count()
        == 1
    )


def test_words_with_same_context_get_same_vector(table):
    docs = table(
        DOCS,
        enumerate(["the cat sleeps", "the dog sleeps", "prices rose sharply"] * 20),
    )
    vectors = learn_word_vectors(docs)
    cat, dog, rose = vectors.pooled(pa.array(["cat", "dog", "rose"]))[
        :, : vectors.table.shape[1]
    ]
    assert cat @ dog == pytest.approx(1) and cat @ rose < 0.5
    assert np.array_equal(vectors.table, learn_word_vectors(docs.repartition(5)).table)


def test_toxicity_features_match_hand_computed_values():
    texts = pa.array(["YOU are an id1ot!", "an idiot", "you “stupid” sooo f*ck", None])
    features = {
        name: values.tolist()
        for name, values in toxicity_features(texts, EMPTY_LEXICON).items()
    }
    assert features["insult_density"] == [1 / 4, 1 / 2, 1 / 5, 0]
    assert features["second_person_proximity"] == [1 / 3, 0, 1, 0]
    assert features["capital_rate"] == [3 / 18, 0, 0, 0] and features[
        "exclamation_rate"
    ] == [1 / 18, 0, 0, 0]
    assert features["masked_letter_rate"] == [1 / 18, 0, 1 / 27, 0]
    assert features["stretched_letter_rate"] == [0, 0, 1 / 27, 0]


def test_jobs_are_accurate_on_held_out_labels(spark, data_dir, tmp_path, kind):
    job, label_col = {
        "quality": (jobs.quality_scores, "quality"),
        "toxicity": (jobs.toxicity_scores, "toxic"),
    }[kind]
    labels = pq.read_table(f"{data_dir}/labels.parquet")
    held_out = [
        zlib.crc32(str(id_).encode()) % 3 == 1 for id_ in labels["doc_id"].to_pylist()
    ]
    corrupted_labels = pc.if_else(
        held_out, pc.subtract(1, labels[label_col]), labels[label_col]
    )
    pq.write_table(
        pa.table({"doc_id": labels["doc_id"], label_col: corrupted_labels}),
        tmp_path / "labels.parquet",
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    predictions = (
        job(spark, str(tmp_path))
        .toArrow()
        .join(labels.filter(held_out), "doc_id", join_type="inner")
        .to_pandas()
    )
    assert predictions.held_out.all() and len(predictions) == sum(held_out)
    assert (predictions.predicted == predictions[label_col]).groupby(
        predictions[label_col]
    ).mean().min() >= 0.8
    assert (predictions.predicted == predictions[label_col]).mean() >= 0.96
