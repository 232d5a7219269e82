"""Rule-based extraction of invoice fields from free text using regular expressions."""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_remove,
    coalesce,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from gleanery.functions.dates import normalize_date_string
from gleanery.functions.expressions import let
from gleanery.functions.numbers import parse_number
from gleanery.functions.text import SPACE, search, strip, normalize_newlines

# Case-insensitive regex for each field; \s is expanded to match any Unicode whitespace.
_PATTERNS = {
    "invoice_number": r"Invoice\s*+#?\s*+[:-]?\s*+([A-Za-z0-9][A-Za-z0-9-]*\d[A-Za-z0-9-]*)",
    "vendor": r"(?:From|Vendor|Seller)\s*[:-]?\s*(.+)",
    "date": r"Date\s*[:-]?\s*([0-9A-Za-z ,/.-]+)",
    "total": r"(?<!sub)(?:total|amount due)[^0-9]{0,20}?([0-9][0-9.,]*)",
    "line_item": r"\A\s*+[0-9]++\s*+x\s*.+?@\s*+\$?[0-9.,]+",
}
_LINE_BREAK = r"[\v\x1C\x1D\x1E]"

# Currency codes and their symbols, in order of precedence.
_CURRENCY_SYMBOLS = {"USD": "$", "EUR": "€", "GBP": "£"}


@cache
def invoice(text: str) -> Column:
    """Extract all six invoice fields as a struct from the column named by `text`. Missing values are null."""

    def extract_fields(document: Column) -> Column:
        return struct(
            invoice_number(document).alias("invoice_number"),
            normalize_date_string(date_text(document)).alias("invoice_date"),
            vendor(document).alias("vendor"),
            currency(document).alias("currency"),
            array_max(extract_total_candidates(document)).alias("total"),
            line_items(document).alias("line_items"),
        )

    return let(normalize_newlines(text), extract_fields)


def invoice_number(text: Column) -> Column:
    """Extract the first identifier that follows the word 'invoice' and contains a digit."""
    return search(text, _field_regex("invoice_number"))


def vendor(text: Column) -> Column:
    """Extract the rest of the line after the first vendor label. Requires LF line endings."""
    return search(text, _field_regex("vendor"))


def date_text(text: Column) -> Column:
    """Extract the raw date string without normalizing it."""
    return search(text, _field_regex("date"))


def extract_total_candidates(text: Column) -> Column:
    """Extract all parseable amounts labeled 'total' or 'amount due'. The largest is used as the grand total."""
    amounts = regexp_extract_all(text, lit(_field_regex("total")), 1)
    return array_compact(
        transform(amounts, lambda amount: parse_number(amount).cast("double"))
    )


def currency(text: Column) -> Column:
    """Return the highest-precedence currency whose symbol or whole-word uppercase code appears in the text."""

    def match_currency(code: str, symbol: str) -> Column:
        has_code = text.contains(code) & text.rlike(
            rf"{code}(?<![\p{{L}}\p{{N}}_]{code})(?![\p{{L}}\p{{N}}_])"
        )
        return when(text.contains(symbol) | has_code, code)

    return coalesce(
        *[match_currency(code, symbol) for code, symbol in _CURRENCY_SYMBOLS.items()]
    )


def line_items(text: Column) -> Column:
    """Extract `description`, `quantity` and `unit_price` from each line that starts like '2 x Desk Lamp @ $19.99'."""

    def parse_item(item_text: Column) -> Column:
        quantity = regexp_extract(item_text, "[0-9]+", 0)
        description = regexp_extract(item_text, "(?s)[xX](.*)@", 1)
        price = replace(substring_index(item_text, "@", -1), lit("$"))
        return struct(
            strip(description).alias("description"),
            quantity.cast("double").alias("quantity"),
            parse_number(price).cast("double").alias("unit_price"),
        )

    lines = F.filter(split(text, _LINE_BREAK), lambda line: line.contains("@"))
    matches = transform(
        lines, lambda line: regexp_extract(line, _field_regex("line_item"), 0)
    )
    return transform(array_remove(matches, ""), parse_item)


def _field_regex(field: str) -> str:
    return "(?id)" + _PATTERNS[field].replace(r"\s", SPACE)
