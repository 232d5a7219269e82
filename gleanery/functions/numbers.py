"""Parsing numbers from text. Invalid or ambiguous input returns null instead of raising.

Values of magnitude 10^15 or more are rejected, which keeps every downstream product of a price, a rate
and a quantity within Spark's 38-digit precision. Rounding is half away from zero, on exact decimals.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, regexp_replace, replace, rint, translate, when

from gleanery.functions.expressions import let
from gleanery.functions.text import matches, strip

MAGNITUDE_LIMIT = 1e15
CENTS_TYPE = "decimal(18,2)"

_PLAIN_NUMBER = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_FIRST_SIGNIFICANT = r"\A[^1-9eE]*+"


def parse_whole_number(text: Column | str) -> Column:
    """Parse a plain number such as '7', '2.0' or '1e1' as a bigint; null for non-integers."""

    def parse_any_notation(number: Column) -> Column:
        value = _parse_double(number)
        # The integer check on a double is only reliable if parsing lost no precision.
        exceeds_precision = number.rlike(
            _FIRST_SIGNIFICANT + r"[1-9](?:\.?[0-9]){14}[0.]*+[1-9]"
        )
        underflow = (value == 0) & number.rlike(_FIRST_SIGNIFICANT + "[1-9]")
        is_valid_integer = (
            (F.abs(value) < MAGNITUDE_LIMIT)
            & (value == rint(value))
            & ~exceeds_precision
            & ~underflow
        )
        return when(is_valid_integer, value.try_cast("bigint"))

    def parse(cell: Column) -> Column:
        return when(matches(cell, "[0-9]{1,15}"), cell.try_cast("bigint")).otherwise(
            parse_any_notation(strip(cell))
        )

    return let(text, parse)


def parse_number(text: Column | str) -> Column:
    """Parse a plain number with optional thousands commas, rounded to two places; null if it contains symbols."""
    return let(strip_commas(text), to_cents)


def parse_amount(text: Column | str) -> Column:
    """Parse a monetary amount in US or European notation, with or without symbols, rounded to two places.

    When both separators occur the last one is the decimal separator ('1.299,00 €', '$1,299.00'). A
    comma on its own is a decimal separator only before one or two final digits ('19,99' but not '2,450').
    """
    return let(let(strip_symbols(text), normalize_decimal_separator), to_cents)


# Individual steps of the two parsers above. The lambda inside `let` runs in interpreted mode, so jobs
# that parse whole tables compute each step as a separate column to benefit from Spark codegen.
def strip_commas(text: Column | str) -> Column:
    return replace(text, lit(","))


def strip_symbols(text: Column | str) -> Column:
    return regexp_replace(text, "[^0-9.,-]+", "")


def normalize_decimal_separator(digits: Column) -> Column:
    comma_is_decimal = digits.contains(",") & digits.rlike(
        r",[0-9]{1,2}\z|\.[^.,]*+,[^.]*+\z"
    )
    return when(comma_is_decimal, translate(digits, ",.", ".")).otherwise(
        strip_commas(digits)
    )


def to_cents(text: Column) -> Column:
    number = strip(text)
    magnitude = F.abs(_parse_double(number))
    # As a double, 999999999999999.99 is indistinguishable from the limit itself.
    in_range = (magnitude < MAGNITUDE_LIMIT) | (
        (magnitude == MAGNITUDE_LIMIT) & number.rlike(_FIRST_SIGNIFICANT + "9")
    )
    return (
        when(matches(text, r"[0-9]{1,15}(?:\.[0-9]*+)?"), text.try_cast(CENTS_TYPE))
        # Handle near-zero values first: a decimal cast would expand an exponent like e-999999999.
        .when(magnitude < 0.001, lit(0).cast(CENTS_TYPE)).when(
            in_range, number.try_cast(CENTS_TYPE)
        )
    )


def _parse_double(number: Column) -> Column:
    return when(matches(number, _PLAIN_NUMBER), number.try_cast("double"))
