"""A toxicity classifier: gradient-boosted trees over dense text features, with isotonic calibration."""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm import lexicon
from tallyhouse.llm.boosting import BoostedTrees, IsotonicCurve, fit_isotonic, fit_trees
from tallyhouse.llm.classifiers import (
    TextModel,
    ConstantModel,
    sample_labelled_examples,
    positive_rate,
)
from tallyhouse.llm.lexicon import Lexicon, TermSet
from tallyhouse.llm.tasks import to_list_array, to_matrix, chunk_slices, prepare_workers
from tallyhouse.llm.words import byte_class, text_bytes
from tallyhouse.scratch import short_lived_scratch

N_FOLDS = 5

_TERM_SETS = {
    "insult": TermSet.of(lexicon.INSULTS),
    "profanity": TermSet.of(lexicon.PROFANITY),
    "threat": TermSet.of(lexicon.THREATS),
}
_SECOND_PERSON = TermSet.of(lexicon.SECOND_PERSON)
_CHARACTER_RATE_CLASSES = {
    "capital_rate": byte_class(string.ascii_uppercase),
    "punctuation_rate": byte_class(string.punctuation),
    "exclamation_rate": byte_class("!?"),
}
_IS_MASK_CHAR = lexicon.IS_LEET_CHAR | byte_class("*#%")


def toxicity_features(
    texts: pa.Array, learned_lexicon: Lexicon
) -> dict[str, np.ndarray]:
    """Compute dense features over each full text, keyed by feature name. All are 0 for a null or empty text."""
    return _word_features(texts, learned_lexicon) | _character_features(texts)


def _word_features(texts: pa.Array, learned_lexicon: Lexicon) -> dict[str, np.ndarray]:
    words = lexicon.extract_normalized_words(texts)
    terms = lexicon.hash_terms(words)
    text_indices = words.owners
    n_words = np.maximum(words.counts, 1)
    hits = {name: term_set.find(terms[0])[0] for name, term_set in _TERM_SETS.items()}
    hits["learned"], learned_terms = learned_lexicon.hits(terms)
    hits["abuse"] = np.unique(np.concatenate(list(hits.values())))
    hits["second_person"] = _SECOND_PERSON.find(terms[0])[0]

    features = {}
    hit_text_indices, term_indices, ranks = learned_lexicon.ranked(
        text_indices[hits["learned"]], learned_terms
    )
    for name, mask in (
        ("strongest", ranks == 0),
        ("second_strongest", ranks == 1),
        ("evidence", ranks < 4),
    ):
        features[name] = np.bincount(
            hit_text_indices[mask],
            learned_lexicon.strengths[term_indices[mask]],
            len(texts),
        )
    for name, positions in hits.items():
        features[f"{name}_count"] = np.bincount(
            text_indices[positions], minlength=len(texts)
        )
        features[f"{name}_density"] = features[f"{name}_count"] / n_words

    # The nearest pair of an abusive word and a pronoun is adjacent once both kinds are merged in text order.
    merged = np.union1d(hits["abuse"], hits["second_person"])
    pairs = np.flatnonzero(
        (np.diff(text_indices[merged]) == 0)
        & np.diff(np.isin(merged, hits["second_person"]))
    )
    features["second_person_proximity"] = np.zeros(len(texts))
    np.maximum.at(
        features["second_person_proximity"],
        text_indices[merged[pairs]],
        1 / np.diff(merged)[pairs],
    )
    return features


def _character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = text_bytes(texts)
    is_letter = lexicon.IS_LETTER.take(data)
    hits = {
        name: np.flatnonzero(char_class.take(data))
        for name, char_class in _CHARACTER_RATE_CLASSES.items()
    }
    hits["masked_letter_rate"] = lexicon.find_between_letters(
        _IS_MASK_CHAR.take(data), is_letter
    )
    hits["stretched_letter_rate"] = np.flatnonzero(
        is_letter[2:] & (data[2:] == data[1:-1]) & (data[2:] == data[:-2])
    )
    return {
        name: np.diff(np.searchsorted(positions, offsets)) / np.diff(offsets)
        for name, positions in hits.items()
    }


def _feature_matrix(texts: pa.Array, learned_lexicon: Lexicon) -> np.ndarray:
    return np.column_stack(
        list(toxicity_features(texts, learned_lexicon).values())
    ).astype(np.float64)


@dataclass(frozen=True)
class ToxicityModel:
    learned: Lexicon
    trees: BoostedTrees
    calibration: IsotonicCurve

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.calibration(
            self.trees.margins(_feature_matrix(texts, self.learned))
        )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "toxic",
    max_examples: int = 30_000,
    max_terms: int = 100_000,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TextModel:
    """Fit a lexicon, boosted trees and a calibration curve on up to ``max_examples`` labelled documents.

    Lexicon features and calibration margins are both computed out of fold to avoid target leakage, so they reflect
    how the model behaves on unseen texts. ``max_terms`` caps the lexicon size.

    Apply the model with `classifiers.with_scores`; scores depend only on the text. Null and empty texts are scored as
    having no signs of abuse. Long texts are not truncated. Duplicate examples count once, and null labels are
    excluded. Returns a `ConstantModel` if either class has no examples, including when the input is empty.
    Other columns are ignored.
    """
    prepare_workers(docs.sparkSession)
    with short_lived_scratch(docs.sparkSession):
        examples = sample_labelled_examples(
            docs, labels, label, max_examples, id_column, text_column
        )
        toxic_rate = positive_rate(examples)
        if toxic_rate in (0, 1):
            return ConstantModel()
        *out_of_fold_lexicons, full_lexicon = lexicon.learn_lexicons(
            examples, toxic_rate, N_FOLDS, max_terms
        )
        sample = (
            _out_of_fold_features(examples, out_of_fold_lexicons)
            .toArrow()
            .sort_by("draw")
        )
    inputs = to_matrix(sample["features"], len(sample["features"][0]))
    classes = sample["label"].to_numpy()
    folds = sample["draw"].to_numpy() % N_FOLDS
    margins = np.zeros(len(classes))
    for fold in range(N_FOLDS):
        is_holdout = folds == fold
        margins[is_holdout] = fit_trees(
            inputs[~is_holdout], classes[~is_holdout]
        ).margins(inputs[is_holdout])
    return ToxicityModel(
        full_lexicon, fit_trees(inputs, classes), fit_isotonic(margins, classes)
    )


def _out_of_fold_features(
    examples: DataFrame, out_of_fold_lexicons: list[Lexicon]
) -> DataFrame:
    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for fold, learned_lexicon in enumerate(out_of_fold_lexicons):
                fold_rows = batch.filter(batch["draw"].to_numpy() % N_FOLDS == fold)
                for chunk in chunk_slices(fold_rows["text"]):
                    features = to_list_array(
                        _feature_matrix(fold_rows["text"][chunk], learned_lexicon)
                    )
                    yield fold_rows[chunk].select(["draw", "label"]).append_column(
                        "features", features
                    )

    return examples.mapInArrow(
        extract_features, "draw long, label int, features array<double>"
    )
