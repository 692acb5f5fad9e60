"""Column expressions for parsing the JSON body of an order-book response."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_NUMBER_PATTERN = r"\A\s*+[+-]?(\d++\.?\d*+|\.\d++)([eE][+-]?\d++)?\s*+\z"
_NUMBER_PARTS_PATTERN = r"\A\s*+([+-]?)(\d*+)\.?(\d*+)[eE]?([+-]?\d*+)"
_LEVELS_SCHEMA = "array<struct<price: string, amount: string>>"


def parse_body(body_column: str) -> Column:
    """Parse a JSON string column into the variant used by the other functions in this module.

    Spark's parsers stop after the first complete value and ignore trailing content. To detect it, the body is
    wrapped in an array whose second element is a sentinel, which is reached only if nothing follows the body. The
    sentinel is a hash of the body, so the body cannot contain it.
    """
    return F.expr(
        f"try_parse_json(concat('[', {body_column}, ',', xxhash64({body_column}), ']'))"
    )


def is_valid_json(body_column: str, variant_column: str) -> Column:
    """Check whether the body is exactly one well-formed JSON value."""
    has_sentinel = f"try_variant_get({variant_column}, '$[1]', 'bigint') <=> xxhash64({body_column})"
    return F.expr(
        f"{has_sentinel} AND try_variant_get({variant_column}, '$[2]') IS NULL"
    )


def has_levels(variant_column: str, side: str) -> Column:
    """Check whether a side (``bids`` or ``asks``) is a non-empty array."""
    return F.expr(
        f"try_variant_get({variant_column}, '$[0].payload.{side}[0]') IS NOT NULL"
    )


def top_price(variant_column: str, side: str) -> Column:
    """Return a side's first price as a string. Assumes the feed lists the best price first."""
    return F.expr(
        f"try_variant_get({variant_column}, '$[0].payload.{side}[0].price', 'string')"
    )


def parse_levels(body_column: str, variant_column: str, side: str) -> Column:
    """Return a side's levels in feed order, with price and amount as strings, or null if the side is not an array.

    Parsing the body with an explicit schema is the faster way to extract all levels, but fails on arrays with
    non-object elements. The variant is used only as a fallback for that case.
    """
    from_json_expr = f"from_json({body_column}, 'payload struct<bids: {_LEVELS_SCHEMA}, asks: {_LEVELS_SCHEMA}>').payload.{side}"
    return F.expr(
        f"coalesce({from_json_expr}, try_variant_get({variant_column}, '$[0].payload.{side}', '{_LEVELS_SCHEMA}'))"
    )


def finite_number(text: Column) -> Column:
    """Cast a string to double, returning null unless it represents a finite number."""
    number = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_PATTERN) & (F.abs(number) < float("inf")), number)


def exact_sign(*terms: tuple[int, Column]) -> Column:
    """Return the exact sign of an integer-weighted sum of arbitrary-precision numeric strings.

    Digits are accumulated from most to least significant. Once the total is too large to represent exactly as a
    double, the remaining digits cannot change its sign.
    """

    def make_place_value(place: Column, value: Column) -> Column:
        return F.struct(place.alias("place"), value.alias("sum"))

    def extract_weighted_digits(coefficient: int, text: Column) -> Column:
        sign, integer_part, fraction, exponent = (
            F.regexp_extract(text, _NUMBER_PARTS_PATTERN, group)
            for group in range(1, 5)
        )
        highest_place = F.nvl(exponent.try_cast("double"), F.lit(0)) + F.length(
            integer_part
        )
        weight = F.when(sign == "-", -coefficient).otherwise(coefficient)
        digits = F.split(F.concat(integer_part, fraction), "")
        return F.transform(
            digits,
            lambda digit, i: make_place_value(
                highest_place - i, weight * digit.cast("double")
            ),
        )

    def accumulate_digit(acc: Column, digit: Column) -> Column:
        shifted = acc["sum"] * F.pow(
            10, F.least(acc["place"] - digit["place"], F.lit(20))
        )
        return make_place_value(digit["place"], shifted + digit["sum"])

    initial_value = make_place_value(F.lit(float("inf")), F.lit(0.0))
    sorted_digits = F.sort_array(
        F.concat(*(extract_weighted_digits(*term) for term in terms)), asc=False
    )
    return F.signum(F.aggregate(sorted_digits, initial_value, accumulate_digit)["sum"])


def spread_percent(bid: str, ask: str) -> Column:
    """Return the bid-ask spread as a percentage of the ask: negative for a crossed book, null if the ask is zero."""
    return F.expr(f"try_divide(({ask} - {bid}) * 100, {ask})")
