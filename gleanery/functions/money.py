"""Exact decimal arithmetic for money. Results are rounded once to cents, half away from zero.

Spark silently reduces the scale of a decimal result that needs more than 38 digits of precision.
These functions split their operands to keep every intermediate value within that limit.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    concat,
    greatest,
    least,
    lit,
    regexp_replace,
    repeat,
    rint,
    struct,
    substring_index,
    transform,
    try_add,
    try_divide,
    try_mod,
    try_multiply,
    when,
)

from gleanery.functions.expressions import let
from gleanery.functions.numbers import MAGNITUDE_LIMIT

RATE_TYPE = "decimal(12,6)"
PRICE_TYPE = "decimal(24,2)"
TOTAL_TYPE = "decimal(38,2)"


def convert(price: Column, rate: Column) -> Column:
    """Multiply a decimal price by a decimal exchange rate."""
    return (price * rate).cast(PRICE_TYPE)


def cross_convert(price: Column, rate: Column, target_rate: Column) -> Column:
    """Compute `price * rate / target_rate` without intermediate rounding. The target rate must be positive."""
    # Rounding n / d to a whole number of cents is the integer division (2n + d) div 2d.
    numerator = (F.abs(price * rate) * 200).cast("decimal(30,6)") + target_rate
    denominator = target_rate * 2
    cents = try_divide(numerator - try_mod(numerator, denominator), denominator).cast(
        "decimal(30,0)"
    )
    return (when(price * rate < 0, -cents).otherwise(cents) / 100).cast("decimal(30,2)")


def line_total(unit_price: Column, quantity: Column) -> Column:
    """Multiply an already rounded unit price by an integer quantity."""
    return try_multiply(unit_price, quantity.cast("decimal(15,0)")).cast(TOTAL_TYPE)


def is_in_range(number: Column) -> Column:
    """Check whether a double is finite with magnitude below `MAGNITUDE_LIMIT`; null for null input."""
    return F.abs(number) < MAGNITUDE_LIMIT


def as_decimal(number: Column) -> Column:
    """Cast a double to a scale-18 decimal via its shortest representation (0.1 stays 0.1); null if out of range."""
    return when(is_in_range(number), number).cast("decimal(33,18)")


def convert_double(amount: Column, rate: Column) -> Column:
    """Multiply a double, using its shortest decimal representation, by a decimal exchange rate."""

    def apply_rate(parts: Column) -> Column:
        whole_product = parts["whole"] * rate
        remainder = (whole_product % 1).cast("decimal(6,6)")
        return (
            whole_product - remainder + F.round(remainder + parts["fraction"] * rate, 2)
        ).cast(PRICE_TYPE)

    return let(_split_whole_and_fraction(amount), apply_rate)


def sum_of_products(items: Column, left: str, right: str) -> Column:
    """Sum `left * right` over an array of structs of doubles.

    Returns null if the array is null or empty, or if any factor is null or out of range.
    """
    exact_sum = coalesce(
        _sum_in_integers(items, left, right), _sum_in_decimals(items, left, right)
    )
    return when(array_size(items) > 0, exact_sum)


def format_decimal(number: Column) -> Column:
    """Format a decimal without trailing zeros, keeping at least one decimal place: 410.0, 38.5."""
    return regexp_replace(number.cast("string"), r"(?<!\.)0+\z", "")


def format_double(number: Column) -> Column:
    """Format an in-range double in its shortest form, like `format_decimal`, without scientific notation."""
    text = number.cast("string")
    leading_zeros = repeat(
        lit("0"), substring_index(text, "E-", -1).try_cast("int") - 1
    )
    digits = regexp_replace(text, r"\A-|\.|0?E.*", "")
    expanded_fraction = concat(
        when(number < 0, "-0.").otherwise("0."), leading_zeros, digits
    )
    return (
        when(text.contains("E-"), expanded_fraction)
        .when(text.contains("E"), format_decimal(as_decimal(number)))
        .otherwise(text)
    )


def _sum_in_integers(items: Column, left: str, right: str) -> Column:
    """Fast path for typical factors with up to four decimal places; null if the result would be inexact."""

    def to_fixed_point(number: Column) -> Column:
        scaled = rint(number * 1e4)
        return when((F.abs(number) < 1e10) & (scaled / 1e4 == number), scaled).cast(
            "bigint"
        )

    def add_product(total: Column, item: Column) -> Column:
        return try_add(
            total, try_multiply(to_fixed_point(item[left]), to_fixed_point(item[right]))
        )

    return (
        aggregate(items, lit(0).cast("bigint"), add_product)
        * lit(Decimal("0.00000001"))
    ).cast(TOTAL_TYPE)


def _sum_in_decimals(items: Column, left: str, right: str) -> Column:
    def make_total(whole: Column, fraction: Column) -> Column:
        return struct(
            whole.cast("decimal(36,0)").alias("whole"),
            fraction.cast("decimal(37,30)").alias("fraction"),
        )

    def add_product(total: Column, factors: Column) -> Column:
        a, b = factors[0], factors[1]

        def update_total(cross_terms: Column) -> Column:
            carry = cross_terms.cast("bigint").cast("decimal(16,0)")
            remainder = (cross_terms - carry).cast("decimal(18,18)")
            return make_total(
                total["whole"] + a["whole"] * b["whole"] + carry,
                total["fraction"]
                + (remainder + a["fraction"] * b["fraction"]).cast("decimal(31,30)"),
            )

        return let(
            a["whole"] * b["fraction"] + a["fraction"] * b["whole"], update_total
        )

    def round_to_cents(total: Column) -> Column:
        # Add enough of the integer part to the fraction that a half cent rounds according to the sum's sign.
        clamped_whole = greatest(
            least(total["whole"], lit(9_999_999)), lit(-9_999_999)
        ).cast("decimal(7,0)")
        return (
            total["whole"]
            - clamped_whole
            + F.round(clamped_whole + total["fraction"], 2)
        ).cast(TOTAL_TYPE)

    factor_pairs = transform(
        items,
        lambda item: array(
            _split_whole_and_fraction(item[left]),
            _split_whole_and_fraction(item[right]),
        ),
    )
    return aggregate(
        factor_pairs, make_total(lit(0), lit(0)), add_product, round_to_cents
    )


def _split_whole_and_fraction(number: Column) -> Column:
    whole = when(is_in_range(number), number).cast("bigint").cast("decimal(15,0)")
    return struct(
        whole.alias("whole"),
        (as_decimal(number) - whole).cast("decimal(18,18)").alias("fraction"),
    )
