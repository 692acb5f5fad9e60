"""Cross rates for ``base``/``quote`` through a third currency, ``via``. Prices are not forward-filled between ticks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.naming import named_exprs
from tallyhouse.functions.order_book import spread_percent
from tallyhouse.market.quotes import quotes

_IMPLIED_PRICE_EXPRS = {
    "implied_bid": "base_leg.bid / quote_leg.ask",
    "implied_ask": "base_leg.ask / quote_leg.bid",
}


def implied_rate(
    responses: DataFrame, base: str = "btc", quote: str = "usd", via: str = "mxn"
) -> DataFrame:
    """Compute the implied bid, ask and spread for each tick where both legs have prices."""
    ticks = _align_prices_by_tick(
        responses, base_leg=f"{base}_{via}", quote_leg=f"{quote}_{via}"
    )
    implied = ticks.select("captured_at", *named_exprs(**_IMPLIED_PRICE_EXPRS))
    return implied.withColumn(
        "implied_spread", spread_percent("implied_bid", "implied_ask")
    )


def arbitrage(
    responses: DataFrame, base: str = "btc", quote: str = "usd", via: str = "mxn"
) -> DataFrame:
    """Compare direct and implied prices for each tick where all three books have prices.

    ``buy_from`` is the more profitable route to buy through, ``direct`` or ``implied``, when selling through the
    other. ``gain`` is the percentage return of that trade before fees. It is negative when the books are consistent.
    """
    books = {
        "base_leg": f"{base}_{via}",
        "quote_leg": f"{quote}_{via}",
        "direct": f"{base}_{quote}",
    }
    prices = _align_prices_by_tick(responses, **books).select(
        "captured_at",
        *named_exprs(
            direct_bid="direct.bid", direct_ask="direct.ask", **_IMPLIED_PRICE_EXPRS
        ),
    )
    buy_direct_ratio = "implied_bid / direct_ask"
    buy_implied_ratio = "direct_bid / implied_ask"
    return prices.selectExpr(
        "*",
        f"if({buy_direct_ratio} >= {buy_implied_ratio}, 'direct', 'implied') AS buy_from",
        f"(greatest({buy_direct_ratio}, {buy_implied_ratio}) - 1) * 100 AS gain",
    )


def _align_prices_by_tick(responses: DataFrame, **books: str) -> DataFrame:
    """Return one row per tick where all books have positive prices, with each book's latest bid and ask by ``seq``."""
    latest_prices = [
        F.max_by(
            F.struct("bid", "ask"), F.when(F.col("book") == book, F.col("seq"))
        ).alias(name)
        for name, book in books.items()
    ]
    return (
        quotes(responses, books.values())
        .filter("bid > 0 AND ask > 0")
        .groupBy("captured_at")
        .agg(*latest_prices)
        .dropna()
    )
