"""Order-book depth metrics. Each is computed within a single response row, without a shuffle."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.naming import named_exprs
from tallyhouse.functions.order_book import (
    exact_sign,
    finite_number,
    is_valid_json,
    parse_levels,
)
from tallyhouse.market.quotes import RESPONSE_KEY, WATCHED_BOOKS, documents, quotes

BASIS_POINTS = 10_000
# Comparisons use doubles, falling back to exact arithmetic when the operands are within this relative tolerance.
_FLOAT_TOLERANCE = 1e-12


def price_levels(responses: DataFrame) -> DataFrame:
    """Explode each well-formed response into one row per price level, in feed order. Unparseable numbers are null."""
    sides = {
        "bid": parse_levels("body", "document", "bids"),
        "ask": parse_levels("body", "document", "asks"),
    }
    return (
        documents(responses)
        .withColumns(sides | {"is_whole": is_valid_json("body", "document")})
        .unpivot([*RESPONSE_KEY, "is_whole"], list(sides), "side", "levels")
        .selectExpr(
            *RESPONSE_KEY,
            "side",
            "posexplode(if(is_whole, levels, NULL)) AS (level_no, level)",
        )
        .withColumns(
            {
                field: finite_number(F.col(f"level.{field}"))
                for field in ("price", "amount")
            }
        )
        .select("seq", "side", "level_no", "captured_at", "book", "price", "amount")
    )


def depth_near_mid(
    responses: DataFrame, books: Collection[str] = WATCHED_BOOKS, band_bps: int = 50
) -> DataFrame:
    """Compute the bid and ask depth within ``band_bps`` basis points of each quote's mid price.

    Band limits are inclusive and are checked against the feed's exact decimal values at any precision, so a level
    exactly on a limit is counted.
    """

    def sum_depth(side: str, direction: int) -> Column:
        level_weight = 2 * BASIS_POINTS
        limit_bps = BASIS_POINTS - direction * band_bps
        top_price_terms = [
            (-limit_bps, F.expr(f"{book_side}[0].price"))
            for book_side in ("bids", "asks")
        ]

        def add_level(acc: Column, level: Column) -> Column:
            margin = (
                level.price * level_weight - (F.col("bid") + F.col("ask")) * limit_bps
            )
            is_sign_reliable = (
                F.abs(margin)
                > _FLOAT_TOLERANCE * level_weight * (F.abs("bid") + F.abs("ask"))
                + 1e-300
            )
            is_sign_reliable &= F.abs(margin) < float("inf")
            margin = F.when(is_sign_reliable, margin).otherwise(
                exact_sign((level_weight, level.price_text), *top_price_terms)
            )
            return acc + F.when(margin * direction >= 0, level.amount).otherwise(0)

        return F.aggregate(_tradable_levels(side), F.lit(0.0), add_level)

    return (
        quotes(responses, books, sides=["bids", "asks"])
        .select(
            *RESPONSE_KEY,
            *named_exprs(mid="(bid + ask) / 2"),
            sum_depth("bids", 1).alias("bid_depth"),
            sum_depth("asks", -1).alias("ask_depth"),
        )
        .withColumn("bid_share", F.expr("try_divide(bid_depth, bid_depth + ask_depth)"))
    )


def market_buy_cost(
    responses: DataFrame,
    books: Collection[str] = WATCHED_BOOKS,
    budget: float = 100_000,
) -> DataFrame:
    """Simulate a market buy of ``budget``, in the quote currency, against each quote's asks, lowest price first."""
    fill_expr = """aggregate(
        sort_array(asks),
        named_struct('spent', 0D, 'bought', 0D),
        (so_far, level) -> named_struct(
            'spent', least(so_far.spent + level.price * level.amount, budget),
            'bought', so_far.bought + least(level.amount, (budget - so_far.spent) / level.price)))"""
    return (
        quotes(responses, books, sides=["asks"])
        .withColumns({"asks": _tradable_levels("asks"), "budget": F.lit(float(budget))})
        .withColumn("fill", F.expr(fill_expr))
        .selectExpr(
            *RESPONSE_KEY,
            "ask",
            "fill.*",
            "try_divide(fill.spent, fill.bought) AS average_price",
        )
    )


def _tradable_levels(side: str) -> Column:
    """Return the levels of ``side`` whose price and amount are both finite and positive."""
    parsed_levels = F.transform(
        side,
        lambda level: F.struct(
            finite_number(level.price).alias("price"),
            finite_number(level.amount).alias("amount"),
            level.price.alias("price_text"),
        ),
    )
    return F.filter(parsed_levels, lambda level: (level.price > 0) & (level.amount > 0))
