"""A quality classifier based on random-indexing word vectors.

Every word has a fixed, sparse, random *index vector*. Its *word vector* is the sum of the index vectors of its
neighbours over the whole corpus (Sahlgren, "An Introduction to Random Indexing", 2005). Integer sums can be merged
in any order, so learning the vectors takes one scan and gives the same result however the corpus is partitioned.
Word vectors are pooled per document, and a two-layer network maps the pooled features to a probability.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallyhouse.llm.classifiers import (
    TextModel,
    ConstantModel,
    sample_labelled_examples,
    positive_rate,
)
from tallyhouse.llm.frames import quoted_column
from tallyhouse.llm.network import Network, fit_network
from tallyhouse.llm.tasks import (
    to_list_array,
    to_matrix,
    chunk_slices,
    positions_in_runs,
    sum_over_tasks,
    make_text_udf,
)
from tallyhouse.llm.words import IS_SPACE, Words, byte_class, text_bytes
from tallyhouse.scratch import short_lived_scratch

# Runs of punctuation and of line breaks count as separate words because they are a strong quality signal.
_BYTE_CATEGORIES = np.select(
    [byte_class("\n"), IS_SPACE, byte_class(string.punctuation)], [3, 0, 2], 1
).astype(np.int8)
_INDEX_SIGNS = (1, -1, 1, -1)
_N_POOLS = 3
_WORD_BATCH_SIZE = 8192
_CALIBRATION_STRIDE = 5


def _hash_words_to_slots(texts: pa.Array, n_slots: int) -> tuple[np.ndarray, Words]:
    data, offsets = text_bytes(texts)
    words = Words.of_kinds(data, offsets, _BYTE_CATEGORIES.take(data))
    return (words.hashes() % np.uint64(n_slots)).astype(np.int64), words


@dataclass(frozen=True)
class WordVectors:
    """One unit vector per slot. Words are hashed to slots, so the table does not grow with the vocabulary."""

    table: np.ndarray

    @property
    def pooled_width(self) -> int:
        return _N_POOLS * self.table.shape[1] + 1

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return each text's mean word vector, mean square, mean product of adjacent vectors and log word count."""
        slots, words = _hash_words_to_slots(texts, len(self.table))
        sums = np.zeros((len(texts), _N_POOLS, self.table.shape[1]))
        bounds = words.bounds.tolist()
        for (vector_sum, square_sum, product_sum), text_start, text_end in zip(
            sums, bounds, bounds[1:]
        ):
            for start in range(text_start, text_end, _WORD_BATCH_SIZE):
                with_lookahead = self.table.take(
                    slots[start : min(start + _WORD_BATCH_SIZE + 1, text_end)], axis=0
                )
                vectors = with_lookahead[:_WORD_BATCH_SIZE]
                vector_sum += np.einsum("wd->d", vectors)
                square_sum += np.einsum("wd,wd->d", vectors, vectors)
                product_sum += np.einsum(
                    "wd,wd->d", with_lookahead[1:], with_lookahead[:-1]
                )
        means = sums.reshape(len(texts), -1) / np.maximum(words.counts, 1)[:, None]
        return np.column_stack([means, np.log1p(words.counts)]).astype(np.float32)


def learn_word_vectors(
    docs: DataFrame,
    text_column: str = "text",
    n_slots: int = 1 << 14,
    dimensions: int = 64,
) -> WordVectors:
    """Learn word vectors by summing the index vectors of each word's left and right neighbours over the corpus."""
    # Left and right contexts use separate index vectors to preserve word order.
    nonzero_dims = np.random.default_rng(0).integers(
        dimensions, size=(2, len(_INDEX_SIGNS), n_slots), dtype=np.int16
    )

    def accumulate_contexts(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        for chunk in chunk_slices(batch["text"]):
            slots, words = _hash_words_to_slots(batch["text"][chunk], n_slots)
            same_text = np.diff(words.owners) == 0
            left = slots[:-1][same_text]
            right = slots[1:][same_text]
            for side_dims, word_slots, neighbour_slots in zip(
                nonzero_dims, (right, left), (left, right)
            ):
                row_offsets = word_slots * dimensions
                for dims, sign in zip(side_dims, _INDEX_SIGNS):
                    np.add.at(
                        sums.ravel(), row_offsets + dims.take(neighbour_slots), sign
                    )

    texts = docs.select(quoted_column(text_column, "string").alias("text"))
    contexts = _normalize_rows(
        sum_over_tasks(texts, (n_slots, dimensions), accumulate_contexts)
    )
    # Every word co-occurs with the most frequent words, so subtract the mean to remove that shared component.
    seen = contexts.any(axis=1, keepdims=True)
    return WordVectors(
        _normalize_rows(
            (contexts - contexts.sum(axis=0) / max(seen.sum(), 1)) * seen
        ).astype(np.float32)
    )


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: Network

    def scores(self, texts: pa.Array) -> np.ndarray:
        return self.network.probabilities(self.vectors.pooled(texts))[:, 1]


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    max_examples: int = 20_000,
    hidden_units: int = 32,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> TextModel:
    """Learn word vectors from all ``docs`` and train a network on up to ``max_examples`` labelled documents.

    Every fifth example of each class is held out for temperature calibration. Apply the model with
    `classifiers.with_scores`; scores depend only on the text. Null and empty texts are scored as all-zero feature
    vectors. Long texts are not truncated. Duplicate examples count once, and null labels are excluded. Returns a
    `ConstantModel` if either class has no examples, including when the input is empty. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    with short_lived_scratch(spark):
        examples = sample_labelled_examples(
            docs, labels, label, max_examples, id_column, text_column
        )
        if positive_rate(examples) in (0, 1):
            return ConstantModel()
        vectors = learn_word_vectors(docs, text_column)
        pooling_udf = make_text_udf(
            spark, lambda texts: to_list_array(vectors.pooled(texts)), "array<float>"
        )
        sample = examples.select(
            "label", "draw", pooling_udf("text").alias("pooled")
        ).toArrow()
    sample = sample.sort_by([("label", "ascending"), ("draw", "ascending")])
    inputs = to_matrix(sample["pooled"], vectors.pooled_width)
    classes = sample["label"].to_numpy()
    is_holdout = (
        positions_in_runs(classes) % _CALIBRATION_STRIDE == _CALIBRATION_STRIDE - 1
    )
    network = fit_network(
        inputs[~is_holdout],
        np.eye(2)[classes[~is_holdout]],
        hidden_units,
        1500,
        weight_decay=0.3,
    )
    return QualityModel(
        vectors, network.calibrated(inputs[is_holdout], classes[is_holdout])
    )
