"""Linear models, fitted by MLlib and applied as plain column expressions."""

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.naming import named_exprs
from tallyhouse.scratch import materialize


def fit_probability(examples: DataFrame, features: Sequence[str], label: str) -> Column:
    """Fit a logistic regression of a boolean ``label`` on non-null SQL expressions.

    Falls back to the smoothed base rate unless both classes are present.
    """
    training_df, count, base_rate = _build_training_set(examples, features, label)
    if base_rate in (0, 1):
        return F.lit((base_rate * count + 1) / (count + 2))
    return F.expr(
        f"1 / (1 + exp(-({_fit_glm(training_df, count, features, 'binomial')})))"
    )


def fit_linear(
    examples: DataFrame, features: Sequence[str], label: str
) -> Column | None:
    """Fit a linear regression of ``label`` on non-null SQL expressions. Return None if there are too few examples."""
    training_df, count, _ = _build_training_set(examples, features, label)
    return (
        F.expr(_fit_glm(training_df, count, features, "gaussian"))
        if count > len(features)
        else None
    )


def _build_training_set(
    examples: DataFrame, features: Sequence[str], label: str
) -> tuple[DataFrame, int, float]:
    features_expr = f"array({', '.join(f'double({feature})' for feature in features)})"
    training_df = materialize(
        examples.select(*named_exprs(features=features_expr, label=f"double({label})")),
        "training",
    )
    count, label_mean = training_df.agg(
        *named_exprs(count="count(*)", mean="nvl(avg(label), 0)")
    ).first()
    return (
        training_df.withColumn("features", array_to_vector("features")),
        count,
        label_mean,
    )


def _fit_glm(
    training_df: DataFrame, count: int, features: Sequence[str], family: str
) -> str:
    """Fit a GLM and return its linear predictor as SQL. The ridge penalty, ``1 / count``, weakens with more data."""
    model = GeneralizedLinearRegression(
        family=family, regParam=1 / count, tol=1e-3
    ).fit(training_df)
    terms = [
        f"{float(weight)}D * ({feature})"
        for weight, feature in zip(model.coefficients, features, strict=True)
    ]
    return " + ".join([f"{model.intercept}D", *terms])
