"""Decoding HTML entities such as '&amp;' and '&#x27;'."""

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    conv,
    lit,
    lpad,
    regexp_extract,
    regexp_extract_all,
    transform,
    translate,
    unhex,
    when,
)

from gleanery.functions.expressions import constant, let

# Entities that browsers also accept without the closing semicolon, longest first.
_BARE_ENTITIES = sorted(
    (name for name in html5 if not name.endswith(";")), key=len, reverse=True
)


def decode_entities(text: Column, in_attribute: bool = False) -> Column:
    """Decode named and numeric entities as a browser does.

    In an attribute, a name without its semicolon is not decoded before '=' or a letter, which
    keeps query strings such as '?a=1&copy=2' intact.
    """
    # Map lookups are linear, so put the common entities first.
    names = sorted(html5, key=lambda name: name.rstrip(";") not in html5)
    entity_map = constant(
        {f"&{name}": html5[name] for name in names}, "map<string,string>"
    )
    bare_pattern = "[A-Za-z0-9]++(?!=)" if in_attribute else "|".join(_BARE_ENTITIES)
    entity_pattern = (
        rf"&(?:#[0-9]++;?|#[xX][0-9A-Fa-f]++;?|[A-Za-z0-9]++;|{bare_pattern})?"
    )

    def decode(token: Column) -> Column:
        return (
            when(token.startswith("&#"), _decode_numeric_entity(token))
            .when(token.startswith("&"), coalesce(entity_map[token], token))
            .otherwise(token)
        )

    tokens = regexp_extract_all(text, lit(f"[^&]++|{entity_pattern}"), 0)
    return when(
        text.contains("&"), array_join(transform(tokens, decode), "")
    ).otherwise(text)


def _decode_numeric_entity(entity: Column) -> Column:
    decimal = regexp_extract(entity, r"\A&#0*([0-9]{1,7});?\z", 1)
    hexadecimal = conv(regexp_extract(entity, r"\A&#[xX]0*(\w{1,6});?\z", 1), 16, 10)
    # Browsers interpret code points in the C1 control range as Windows-1252.
    c1_controls = bytes(range(0x80, 0xA0))
    cp1252_chars = "".join(
        bytes([code]).decode("cp1252", "ignore") or chr(code) for code in c1_controls
    )

    def decode_code_point(code_point: Column) -> Column:
        utf32 = unhex(concat(lit("0000FEFF"), lpad(F.hex(code_point), 8, "0")))
        is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        decoded = translate(
            F.decode(utf32, "UTF-32"), c1_controls.decode("latin-1"), cp1252_chars
        )
        return when(is_valid, decoded).otherwise("\N{REPLACEMENT CHARACTER}")

    return let(
        when(decimal != "", decimal).otherwise(hexadecimal).try_cast("int"),
        decode_code_point,
    )
