"""Column functions for splitting text into words and lines, shared by the corpus operators."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, lit, ltrim, regexp_extract_all, split

WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column), lit(""))


def split_words(text: Column) -> Column:
    """Split `text` into words on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD), 0)


def split_lines(text: Column) -> Column:
    """Split `text` on line feeds, keeping empty lines so that joining the result restores the original."""
    return split(text, "\n")


def has_word(text: Column) -> Column:
    return ltrim(text, lit(" \t\n\x0b\x0c\r")) != ""
