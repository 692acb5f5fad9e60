"""Shared text classifier utilities for sampling labelled examples and scoring documents."""

from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.naming import named_exprs
from tallyhouse.llm.frames import bounded_sample, quoted_column
from tallyhouse.llm.tasks import make_text_udf
from tallyhouse.operators.rows import deduplicate
from tallyhouse.scratch import materialize


class TextModel(Protocol):
    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of label 1 for each text."""


class ConstantModel:
    """Fallback model that scores every text 0.5, used when the training data does not contain both classes."""

    def scores(self, texts: pa.Array) -> np.ndarray:
        return np.full(len(texts), 0.5)


def sample_labelled_examples(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str,
    max_examples: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Materialize up to ``max_examples`` labelled texts as ``draw`` (a hash of the text), ``text`` and ``label``.

    Only labels 0 and 1 are used, and ids with conflicting labels are dropped. Texts are deduplicated so that repeats
    are not overweighted and cannot leak across a split on ``draw``. Null text is treated as an empty string.
    """
    texts = docs.select(
        quoted_column(id_column).alias("id"),
        F.nvl(quoted_column(text_column, "string"), F.lit("")).alias("text"),
    )
    valid_labels = (
        labels.select(
            quoted_column(id_column).alias("id"),
            quoted_column(label_column, "int").alias("label"),
        )
        .filter("label IN (0, 1)")
        .groupBy("id")
        .agg(*named_exprs(label="min(label)", undisputed="min(label) = max(label)"))
        .filter("undisputed")
        .join(texts.select("id").distinct(), "id", "left_semi")
    )
    sample = bounded_sample(materialize(valid_labels, "labels"), "id", max_examples)
    examples = texts.join(F.broadcast(sample), "id").withColumn(
        "draw", F.shiftrightunsigned(F.xxhash64("text"), 1)
    )
    deduplicated = deduplicate(deduplicate(examples, ["id"], "draw"), ["draw"], "id")
    return materialize(deduplicated.select("draw", "text", "label"), "examples")


def positive_rate(examples: DataFrame) -> float:
    return examples.agg(F.avg("label")).first()[0] or 0.0


def with_scores(
    docs: DataFrame,
    model: TextModel,
    text_column: str = "text",
    output_column: str = "score",
) -> DataFrame:
    """Add the model's score for each full text, without a shuffle. An existing ``output_column`` is replaced."""
    return docs.withColumn(output_column, score(docs, model, text_column))


def score(docs: DataFrame, model: TextModel, text_column: str = "text") -> Column:
    """Return the model's score as a column expression on ``docs``, for use in filters. Null text is scored as empty."""
    score_udf = make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(model.scores(texts), pa.float64()),
        "double",
    )
    return score_udf(quoted_column(text_column, "string"))
