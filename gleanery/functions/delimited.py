"""Splitting delimited text whose delimiter differs from row to row.

Spark's CSV reader supports one delimiter and one header per scan. A landing directory mixes many
layouts, so these functions take the delimiter as a column and one scan reads them all.
"""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_min,
    array_position,
    concat,
    element_at,
    length,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    rlike,
    split,
    substr,
    transform,
    when,
)

from gleanery.functions.expressions import constant, let

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Candidate delimiters; ties are broken by list order.
DELIMITERS = [",", ";", "\t", "|"]

_QUOTED = '(?:"(?:[^"]+|"")*+"?)?+'


def strip_bom(content: Column) -> Column:
    """Remove a leading byte-order mark."""
    return when(content.startswith(BYTE_ORDER_MARK), substr(content, lit(2))).otherwise(
        content
    )


def first_line(content: Column) -> Column:
    """Return the text before the first CR or LF."""
    return regexp_extract(content, r"\A[^\r\n]*", 0)


def sniff_delimiter(header_line: Column) -> Column:
    """Return the candidate delimiter that occurs most often outside double quotes."""
    candidates = constant(DELIMITERS, "array<string>")

    def find_most_frequent(line: Column) -> Column:
        remaining_lengths = transform(
            candidates, lambda delimiter: length(replace(line, delimiter))
        )
        return element_at(
            candidates,
            array_position(remaining_lengths, array_min(remaining_lengths)).cast("int"),
        )

    return let(regexp_replace(header_line, '"[^"]*"', ""), find_most_frequent)


def split_records(content: Column, delimiter: Column) -> Column:
    """Split text into non-empty records, preserving line breaks inside quoted cells."""
    return regexp_extract_all(content, _pattern_for(delimiter, _record_pattern), 0)


def first_record(content: Column, delimiter: Column) -> Column:
    """Return the first record that `split_records` would yield, or null, without scanning the rest."""
    return regexp_substr(content, _pattern_for(delimiter, _record_pattern))


def split_cells(record: Column, delimiter: Column) -> Column:
    """Split a record into cells, removing leading spaces and quoting."""

    def unquote(cell: Column) -> Column:
        return when(
            cell.startswith('"'), regexp_replace(cell, r'\A"|"("?)', "$1")
        ).otherwise(ltrim(cell))

    pattern = _pattern_for(delimiter, lambda d: f"[{d}] *+({_QUOTED}[^{d}]*)")
    quote_aware_split = regexp_extract_all(concat(delimiter, record), pattern, 1)
    simple_split = split(record, _pattern_for(delimiter, re.escape))
    return transform(
        when(record.contains('"'), quote_aware_split).otherwise(simple_split), unquote
    )


def ends_inside_quotes(text: Column, delimiter: Column) -> Column:
    """Check whether text ends inside a quoted cell, assuming it starts at the beginning of a cell."""
    unclosed_quote = ' *+"(?:[^"]++|"")*+'
    return rlike(
        text,
        _pattern_for(
            delimiter,
            lambda d: rf"\A(?:{_cell_pattern(d)}[{d}\r\n])*+{unclosed_quote}\z",
        ),
    )


def _cell_pattern(delimiter: str) -> str:
    return rf"(?> *{_QUOTED}[^{delimiter}\r\n]*)"


def _record_pattern(delimiter: str) -> str:
    unquoted_record = r'(?>[^"\r\n]+)(?!")'
    return rf"{unquoted_record}|(?=[^\r\n]){_cell_pattern(delimiter)}(?:[{delimiter}]{_cell_pattern(delimiter)})*+"


def _pattern_for(delimiter: Column, build_pattern: Callable[[str], str]) -> Column:
    return constant({d: build_pattern(d) for d in DELIMITERS}, "map<string,string>")[
        delimiter
    ]
