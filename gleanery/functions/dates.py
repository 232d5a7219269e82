"""Date parsing and UTC calendar periods that are independent of the session time zone."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_substr,
    substring_index,
    to_date,
    trunc,
    try_to_date,
    unix_seconds,
    when,
)

from gleanery.functions.expressions import constant, let
from gleanery.functions.text import matches, normalize_whitespace

# Spark patterns for order dates. The first match is used, so day-first takes precedence over month-first.
DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "d.M.yyyy",
    "d/M/yyyy",
    "d-M-yyyy",
    "M/d/yyyy",
    "MMM d yyyy",
    "MMMM d yyyy",
)

# English month abbreviations in calendar order.
_MONTHS = [
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
]

# Regex for each pattern field. Spark's parser alone would also accept '001' as a month.
_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "M": "(?:0?[1-9]|1[0-2])",
    "MM": "(?:0[1-9]|1[0-2])",
    "MMM": "[A-Za-z]{3}",
    "MMMM": "[A-Za-z]{3,9}",
    "d": "(?:0?[1-9]|[12][0-9]|3[01])",
    "dd": "(?:0[1-9]|[12][0-9]|3[01])",
}


def parse_date_with_format(text: Column, date_format: str) -> Column:
    """Parse all of `text` as a date in the given format, returning null on failure."""
    matches_format = matches(text, _format_to_regex(date_format))
    numeric_format = re.fullmatch(
        r"(y{4}|MM?|dd?)([-./])(y{4}|MM?|dd?)\2(y{4}|MM?|dd?)", date_format
    )
    if not numeric_format:
        return when(matches_format, try_to_date(text, date_format))
    # Reordering three numbers and casting them is several times faster than Spark's date parser.
    separator = numeric_format[2]
    first_two_fields = substring_index(text, separator, 2)
    numbers = [
        substring_index(part, separator, count)
        for part, count in ((text, 1), (first_two_fields, -1), (text, -1))
    ]
    fields = {
        field[0]: number
        for field, number in zip(numeric_format.group(1, 3, 4), numbers)
    }
    iso_date = concat_ws("-", fields["y"], fields["M"], fields["d"])
    return when(text.contains(separator) & matches_format, iso_date.try_cast("date"))


def parse_date(text: Column | str, formats: Sequence[str] = DATE_FORMATS) -> Column:
    """Normalize whitespace and parse with the first format that yields a valid date; null if none does."""
    return let(
        normalize_whitespace(text), lambda cell: parse_normalized_date(cell, formats)
    )


def parse_normalized_date(
    normalized_text: Column, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Like `parse_date`, for already normalized text. Uses no lambda, so it supports Spark codegen."""
    return coalesce(*[parse_date_with_format(normalized_text, fmt) for fmt in formats])


def parse_date_candidates(
    text: Column | str, formats: Sequence[str] = DATE_FORMATS
) -> Column:
    """Normalize whitespace and return an array with the parsed date, or null, for each format."""
    return let(
        normalize_whitespace(text),
        lambda cell: array(*[parse_date_with_format(cell, fmt) for fmt in formats]),
    )


def normalize_date_string(text: Column) -> Column:
    """Rewrite text that starts with an ISO date or 'March 5, 2024' as YYYY-MM-DD.

    Other text is returned unchanged and '' becomes null. Dates are not validated against the
    calendar, so the source value is preserved for manual review.
    """
    month_name_pattern = r"\A([A-Za-z]{3})[A-Za-z]*\.?\s+([0-9]{1,2}),?\s+([0-9]{4})"
    month_numbers = constant(
        {name: f"{number:02d}" for number, name in enumerate(_MONTHS, 1)},
        "map<string,string>",
    )

    def normalize(date: Column) -> Column:
        month, day, year = (
            regexp_extract(date, month_name_pattern, group) for group in (1, 2, 3)
        )
        reformatted = concat(
            year, lit("-"), month_numbers[lower(month)], lit("-"), lpad(day, 2, "0")
        )
        iso_date = regexp_substr(date, lit(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}"))
        return when(date != "", coalesce(iso_date, reformatted, date))

    return let(text, normalize)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / 86_400).cast("int"))


def period_start(date: Column | str, unit: str) -> Column:
    """Truncate a date to the start of its 'day', 'week', 'month', 'quarter' or 'year'."""
    if unit not in ("day", "week", "month", "quarter", "year"):
        raise ValueError(f"unknown calendar unit {unit!r}")
    return to_date(date) if unit == "day" else trunc(date, unit)


def utc_period_start(timestamp: Column | str, unit: str) -> Column:
    """Return the `period_start` of a timestamp's UTC date."""
    return period_start(utc_date(timestamp), unit)


def _format_to_regex(date_format: str) -> str:
    tokens = [match.group() for match in re.finditer(r"(.)\1*", date_format)]
    unsupported = [
        token for token in tokens if token.isalpha() and token not in _FIELD_PATTERNS
    ]
    if unsupported:
        raise ValueError(
            f"date format {date_format!r} has unsupported fields: {', '.join(unsupported)}"
        )
    return "".join(_FIELD_PATTERNS.get(token, re.escape(token)) for token in tokens)
