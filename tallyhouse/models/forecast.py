"""One-step-ahead forecasts of each book's spread from its earlier quotes."""

import math
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import time_bucket, within_days
from tallyhouse.functions.naming import named_exprs
from tallyhouse.models.fitting import fit_linear
from tallyhouse.operators.joins import as_of_join
from tallyhouse.scratch import materialize

# Spreads are modelled as asinh(spread / SCALE): like a log transform for wide spreads, but defined at and below zero.
SCALE = 0.1
_LEVEL_EXPR = f"asinh(spread / {SCALE})"
_LAG_FEATURES = ("last_level", "lower_of_two", "mean_of_5", "mean_of_30")
# Lag features carry little signal after a one-minute gap, so the forecast falls back to the intercept.
FEATURES = ("is_fresh", *(f"is_fresh * {name}" for name in _LAG_FEATURES))


def forecast_spreads(quotes_df: DataFrame, cutoff_date: date) -> DataFrame:
    """Train on quotes before ``cutoff_date`` and predict each remaining spread from strictly earlier quotes.

    The model is autoregressive. The minimum of the last two spreads lets it discount an isolated spike. With too
    little training data, the prediction falls back to the previous spread.
    """
    spreads = materialize(
        quotes_df.select("seq", "book", "captured_at", "spread"), "spreads"
    )
    examples = materialize(
        as_of_join(
            spreads,
            _compute_book_states(spreads),
            ["book"],
            "captured_at",
            "known_from",
            tie_break="seq",
        )
        .filter("known_from IS NOT NULL")
        .selectExpr(
            "*", "int(captured_at < known_from + INTERVAL 1 MINUTE) AS is_fresh"
        ),
        "examples",
    )
    is_training = within_days("captured_at", None, cutoff_date - timedelta(days=1))
    prediction = F.col("previous_spread")
    predicted_level = fit_linear(examples.filter(is_training), FEATURES, _LEVEL_EXPR)
    if predicted_level is not None:
        residual_variance = (
            examples.filter(is_training)
            .agg(F.var_pop(F.expr(_LEVEL_EXPR) - predicted_level))
            .first()[0]
        )
        # Correct the back-transformation bias: with normal errors, E[sinh(x)] = sinh(E[x]) * exp(variance / 2).
        prediction = F.sinh(predicted_level) * (SCALE * math.exp(residual_variance / 2))
    return examples.filter(~is_training).select(
        *spreads.columns, "previous_spread", prediction.alias("predicted_spread")
    )


def _compute_book_states(spreads: DataFrame) -> DataFrame:
    """Compute each book's lag features after each tick. Windows reset hourly so hours can be processed in parallel."""
    hourly_window = Window.partitionBy(
        "book", time_bucket("captured_at", 3600)
    ).orderBy("captured_at")
    return (
        spreads.groupBy("book", "captured_at")
        .agg(*named_exprs(seq="max(seq)", spread="max_by(spread, seq)"))
        .withColumn("last_level", F.expr(_LEVEL_EXPR))
        .select(
            "book",
            "seq",
            *named_exprs(
                known_from="captured_at + INTERVAL 1 MICROSECOND",
                previous_spread="spread",
            ),
            "last_level",
            F.min("last_level")
            .over(hourly_window.rowsBetween(-1, 0))
            .alias("lower_of_two"),
            F.avg("last_level")
            .over(hourly_window.rowsBetween(-4, 0))
            .alias("mean_of_5"),
            F.avg("last_level")
            .over(hourly_window.rowsBetween(-29, 0))
            .alias("mean_of_30"),
        )
    )
