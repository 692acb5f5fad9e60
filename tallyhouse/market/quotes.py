"""Parse order-book responses into quotes. All functions support both batch and streaming DataFrames."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import order_book
from tallyhouse.functions.dates import utc_date
from tallyhouse.functions.naming import named_exprs
from tallyhouse.operators.rows import filter_allowed_values

# The order books monitored by default.
WATCHED_BOOKS = ("btc_mxn", "usd_mxn")
RESPONSE_KEY = ["seq", "book", "captured_at"]


def documents(responses: DataFrame, books: Collection[str] | None = None) -> DataFrame:
    """Keep timestamped HTTP 200 responses, optionally filtered to ``books``, and parse each body into ``document``."""
    if books is not None:
        responses = filter_allowed_values(responses, "book", books)
    ok_responses = responses.filter("status = 200 AND captured_at IS NOT NULL")
    return ok_responses.withColumn("document", order_book.parse_body("body"))


def quotes(
    responses: DataFrame,
    books: Collection[str] | None = WATCHED_BOOKS,
    sides: Collection[str] = (),
) -> DataFrame:
    """Return ``seq``, ``book``, ``captured_at``, ``bid``, ``ask`` and ``spread`` for each valid response.

    A response is valid if it has status 200, a well-formed body, a finite top-of-book price on both sides, and a
    non-zero ask. Use ``sides`` to include all levels of ``bids``, ``asks`` or both.
    """
    fields = _top_of_book() + [
        order_book.parse_levels("body", "document", side).alias(side) for side in sides
    ]
    # Predicate pushdown inlines a projection into each filter. A generator blocks that, so each body is parsed once.
    return (
        documents(responses, books)
        .select(*RESPONSE_KEY, F.struct(*fields).alias("decoded"))
        .selectExpr(*RESPONSE_KEY, "inline(array(decoded))")
        .filter("is_whole AND bid IS NOT NULL AND ask != 0")
        .drop("is_whole")
        .withColumn("spread", order_book.spread_percent("bid", "ask"))
    )


def with_thresholds(quotes_df: DataFrame, thresholds: Collection[float]) -> DataFrame:
    """Explode each quote into one row per distinct ``threshold``."""
    distinct_thresholds = F.lit(
        sorted({float(threshold) for threshold in thresholds})
    ).cast("array<double>")
    return quotes_df.withColumn("threshold", F.explode(distinct_thresholds))


def alerts(quotes_df: DataFrame, thresholds: Collection[float]) -> DataFrame:
    """Return one alert per quote and threshold (in percent) where the spread strictly exceeds the threshold."""
    return (
        with_thresholds(quotes_df, thresholds)
        .filter("spread > threshold")
        .selectExpr(
            "seq",
            "threshold",
            "captured_at AS orderbook_timestamp",
            "book",
            "bid",
            "ask",
            "spread",
        )
    )


def feed_health(responses: DataFrame) -> DataFrame:
    """Count responses by book, day and outcome: the first failed validation check, or ``ok``."""
    has_both_sides = order_book.has_levels("document", "bids") & order_book.has_levels(
        "document", "asks"
    )
    is_object = F.col("body").rlike(r"\A\s*\{")
    outcome_expr = """CASE WHEN NOT status <=> 200 THEN 'bad_status'
                      WHEN NOT (is_whole AND is_object) THEN 'bad_json'
                      WHEN NOT both_sides THEN 'empty_side'
                      WHEN bid IS NULL OR ask IS NULL OR ask = 0 THEN 'bad_price'
                      WHEN bid > ask THEN 'crossed'
                      ELSE 'ok' END"""
    return (
        responses.withColumns(
            {
                "document": order_book.parse_body("body"),
                "capture_date": utc_date("captured_at"),
            }
        )
        .select(
            "*",
            *_top_of_book(),
            has_both_sides.alias("both_sides"),
            is_object.alias("is_object")
        )
        .groupBy("book", "capture_date", *named_exprs(outcome=outcome_expr))
        .agg(*named_exprs(n_responses="count(*)"))
    )


def _top_of_book() -> list[Column]:
    return [
        order_book.is_valid_json("body", "document").alias("is_whole"),
        order_book.finite_number(order_book.top_price("document", "bids")).alias("bid"),
        order_book.finite_number(order_book.top_price("document", "asks")).alias("ask"),
    ]
