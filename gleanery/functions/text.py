"""Text normalization. Whitespace always means Unicode whitespace, including non-breaking spaces."""

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    initcap,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    transform,
    translate,
    trim,
    when,
)

from gleanery.functions.expressions import constant, let

SPACE = r"\p{IsWhite_Space}"
# The characters that SPACE matches: Unicode's separators and six control characters.
_SPACES = "\t\n\v\f\r\x85" + "".join(
    c for c in map(chr, range(0x3001)) if unicodedata.category(c).startswith("Z")
)
_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"


def or_empty(text: Column | str) -> Column:
    """Replace null with ''."""
    return coalesce(text, lit(""))


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace into one space and trim the ends; null becomes ''."""

    def collapse(cell: Column) -> Column:
        # Most cells are printable ASCII with single spaces, which is far cheaper to test than to rewrite.
        is_clean_ascii = matches(cell, "[ -~]*") & ~cell.contains("  ")
        return trim(
            when(is_clean_ascii, cell).otherwise(
                regexp_replace(or_empty(cell), f"{SPACE}+", " ")
            )
        )

    return let(text, collapse)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(_SPACES))


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire text matches the Java regular expression."""
    return text.rlike(rf"\A(?:{pattern})\z")


def search(text: Column, pattern: str) -> Column:
    """Return the first capture group of the first match, stripped; null if the group is empty or unmatched."""
    return let(
        regexp_extract(text, pattern, 1), lambda group: when(group != "", strip(group))
    )


def normalize_newlines(text: Column | str) -> Column:
    """Convert CRLF and CR to LF; null becomes ''."""
    return regexp_replace(or_empty(text), r"\r\n?", "\n")


def title_case(text: Column | str) -> Column:
    """Normalize whitespace and capitalize each run of letters: 'timor-leste 4b' becomes 'Timor-Leste 4B'."""
    # initcap only starts a word after a space. Normalized text has no tabs, so a tab can mark each inserted space.
    spaced = regexp_replace(normalize_whitespace(text), f"{_CASED}+", "\t $0")
    return replace(initcap(spaced), lit("\t "))


def match_key(text: Column | str) -> Column:
    """Build a normalized matching key that ignores case, accents and punctuation.

    'Việt Nam', 'VIET-NAM' and ' viet nam. ' all become 'viet nam'. Null becomes ''.
    """
    ascii_text = let(
        text,
        lambda cell: when(octet_length(cell) == length(cell), cell).otherwise(
            _to_ascii(cell)
        ),
    )
    return trim(regexp_replace(lower(or_empty(ascii_text)), "[^a-z0-9]+", " "))


def _to_ascii(text: Column) -> Column:
    """Return the ASCII characters of the text's compatibility decomposition (NFKD)."""
    single_char_map = {
        char: replacement
        for char, replacement in _build_ascii_mapping().items()
        if len(replacement) == 1
    }
    multi_char_map = {
        char: replacement
        for char, replacement in _build_ascii_mapping().items()
        if len(replacement) > 1
    }
    translated = translate(
        text, "".join(single_char_map), "".join(single_char_map.values())
    )
    tokens = regexp_extract_all(translated, lit(r"\p{ASCII}+|\P{ASCII}"), 0)
    expansions = constant(multi_char_map, "map<string,string>")
    return array_join(
        transform(tokens, lambda t: when(F.ascii(t) < 128, t).otherwise(expansions[t])),
        "",
    )


@cache
def _build_ascii_mapping() -> dict[str, str]:
    """Map each non-ASCII character to the ASCII part of its NFKD decomposition, omitting empty results."""
    # Planes beyond the first two contain only ideographs, tags and private-use characters.
    decomposable = filter(unicodedata.decomposition, map(chr, range(0x80, 0x20000)))
    replacements = {
        char: unicodedata.normalize("NFKD", char).encode("ascii", "ignore")
        for char in decomposable
    }
    return {
        char: replacement.decode()
        for char, replacement in replacements.items()
        if replacement
    }
