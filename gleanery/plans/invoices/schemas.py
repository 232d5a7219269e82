"""JSON Schemas for extracted invoices, and the LLM extraction prompt."""

import json
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit

from gleanery.functions.text import normalize_newlines

_TEXT = {"type": "string"}
_NUMBER = {"type": "number"}

# Key order in these JSON Schemas determines which violation is reported when there are several.
LINE_ITEM_SCHEMA = {
    "type": "object",
    "required": ["description", "quantity", "unit_price"],
    "properties": {"description": _TEXT, "quantity": _NUMBER, "unit_price": _NUMBER},
}
INVOICE_SCHEMA = {
    "type": "object",
    "required": [
        "invoice_number",
        "invoice_date",
        "vendor",
        "total",
        "currency",
        "line_items",
    ],
    "properties": {
        "invoice_number": _TEXT,
        "invoice_date": _TEXT,
        "vendor": _TEXT,
        "currency": _TEXT,
        "total": _NUMBER,
        "line_items": {"type": "array", "items": LINE_ITEM_SCHEMA},
    },
}
PAYMENT_SCHEMA = {
    "type": "object",
    "required": ["invoice_number", "payment"],
    "properties": {
        "invoice_number": _TEXT,
        "payment": {
            "type": "object",
            "required": ["paid"],
            "properties": {
                "paid": {"type": "boolean"},
                "terms_days": _NUMBER,
                "references": {"type": "array", "items": _TEXT},
            },
        },
    },
}

INVOICE_FIELDS = tuple(INVOICE_SCHEMA["properties"])

_PROMPT_PREAMBLE = """\
Extract the data of the document at the end of this message. Reply with only a JSON object, \
without commentary or code fences. The object has to conform to this JSON Schema:

{schema}

Follow four rules:
1. Write dates in ISO 8601 form, as YYYY-MM-DD.
2. Write plain numbers, without currency symbols or thousands separators.
3. Give the currency as a three-letter ISO 4217 code.
4. Put null for a field that the document does not state, and invent nothing.

"""


def document_block(text: Column | str) -> Column:
    """Wrap the full document in triple quotes and normalize line endings to LF. The text is not escaped."""
    return concat(lit('DOCUMENT:\n"""\n'), normalize_newlines(text), lit('\n"""\n'))


def prompt(text: Column | str, schema: Mapping = INVOICE_SCHEMA) -> Column:
    """Build the extraction prompt from the instructions, schema and document text."""
    return concat(
        lit(_PROMPT_PREAMBLE.format(schema=json.dumps(schema, indent=2))),
        document_block(text),
    )
