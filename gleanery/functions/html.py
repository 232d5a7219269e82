"""Extracting tags, attributes and text from HTML with Spark's built-in regex functions.

Every scan consumes comments, scripts, styles and non-matching tags whole, so tag-like text inside
them is never matched. A tag truncated by the end of the page is dropped.

Attributes are returned as a struct with one field per requested name. A field is null if the
attribute is absent and '' if it has no value; for duplicate attributes the last value is used.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    concat,
    get,
    lit,
    lower,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    struct,
    substr,
    transform,
    try_element_at,
    when,
    zip_with,
)

from gleanery.functions.entities import decode_entities
from gleanery.functions.expressions import is_true, let
from gleanery.functions.text import matches

# These patterns match the text after a '<'.
_TAG_END = r"""(?:[^>=]+|="[^"]*"|=\s*+(?:"[^"]*"|'[^']*'|(?!["'])[^\s>]*))*+>"""
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_RAW_TEXT = "|".join(
    rf"{name}(?=[\s/>]){_TAG_END}.*?(?=</{name}[\s/>]|\z)"
    for name in ("script", "style")
)
_DECLARATION = "[!?/][^>]*>"
_TRUNCATED_MARKUP = "[a-z!?/].*"
_MARKUP = f"{_COMMENT}|{_RAW_TEXT}|/?[a-z]{_TAG_END}|{_DECLARATION}|{_TRUNCATED_MARKUP}"

_TOKEN = f"[^<]+|<(?:{_MARKUP})?"
_ATTRIBUTE = r"""(?<=[\s/"'])([^\s/>][^\s/>=]*)(?:\s*=\s*["']?((?<=")[^"]*|(?<=')[^']*|[^\s>]*)["']?)?"""
_NORMALIZED_TAG = r'\w+(?: [a-z-]+="[^"]*"(?<!="))*+ ?/?>'


def find_start_tags(
    html: Column, tag_names: Sequence[str], attributes: Sequence[str]
) -> Column:
    """Return the attributes and lowercase `tag_name` of each start tag in `tag_names`, in document order."""

    def parse(tag: Column) -> Column:
        return _parse_attributes(
            tag, attributes, tag_name=lower(regexp_extract(tag, r"\A[^\s/>]+", 0))
        )

    return transform(
        _scan(html, _start_tag_pattern(f"(?:{'|'.join(tag_names)})")), parse
    )


def find_list_items(html: Column, tag_name: str, css_class: str) -> Column:
    """Return the inner HTML of each element with the given class, for non-nesting tags such as li or tr.

    An element ends at its end tag, at the next start tag with the same name or at the end of the page.
    """

    def extract_group(element: Column, group: int) -> Column:
        return regexp_extract(
            element, rf"(?is)\A({_start_tag_pattern(tag_name)})(.*)", group
        )

    elements = _scan(
        html,
        rf"{_start_tag_pattern(tag_name)}(?:(?!</?{tag_name}[\s/>])(?:{_TOKEN}))*+",
    )
    matching_elements = F.filter(
        elements,
        lambda element: has_token(
            _parse_attributes(extract_group(element, 1), ["class"])["class"], css_class
        ),
    )
    return transform(matching_elements, lambda element: extract_group(element, 2))


def find_first_element(
    html: Column, tag_name: str, css_class: str, attributes: Sequence[str] = ()
) -> Column:
    """Return the attributes and `text` of the first element with the given tag name and class, or null.

    The text includes that of nested elements and runs to the matching end tag or the end of `html`.
    """

    def is_start_tag(token: Column) -> Column:
        return token.rlike(rf"(?i)\A<{_start_tag_pattern(tag_name)}")

    def parse_start_tag(token: Column, index: Column) -> Column:
        return when(
            is_start_tag(token),
            _parse_attributes(
                substr(token, lit(2)), ["class", *attributes], body=index + 2
            ),
        )

    def make_state(depth: Column, text: Column) -> Column:
        return struct(depth.alias("depth"), text.alias("text"))

    def consume_token(state: Column, token: Column) -> Column:
        depth, text = state["depth"], state["text"]
        return (
            when(depth == 0, state)
            .when(
                ~token.startswith("<") | (token == "<"),
                make_state(depth, concat(text, decode_entities(token))),
            )
            .when(is_start_tag(token), make_state(depth + 1, text))
            .when(
                token.rlike(rf"(?i)\A</{tag_name}[\s/>]"), make_state(depth - 1, text)
            )
            .otherwise(state)
        )

    def find_element(tokens: Column) -> Column:
        def build_element(start_tag: Column) -> Column:
            final_state = aggregate(
                F.slice(tokens, start_tag["body"], size(tokens)),
                make_state(lit(1), lit("")),
                consume_token,
            )
            return struct(
                *[start_tag[key].alias(key) for key in attributes],
                final_state["text"].alias("text"),
            )

        start_tags = F.filter(
            transform(tokens, parse_start_tag),
            lambda start_tag: has_token(start_tag["class"], css_class),
        )
        return get(transform(F.slice(start_tags, 1, 1), build_element), 0)

    return let(regexp_extract_all(html, lit(f"(?is){_TOKEN}"), 0), find_element)


def has_token(value: Column, token: str) -> Column:
    """Check whether a space-separated attribute value such as class or rel contains the token."""
    return is_true(value.rlike(rf"(?<!\S)\Q{token}\E(?!\S)"))


def _start_tag_pattern(name_pattern: str) -> str:
    return rf"{name_pattern}(?=[\s/>]){_TAG_END}"


def _scan(html: Column, pattern: str) -> Column:
    return array_remove(
        regexp_extract_all(html, lit(f"(?is)<(?:({pattern})|{_MARKUP})"), 1), ""
    )


def _parse_attributes(
    tag: Column, names: Sequence[str], **extra_fields: Column
) -> Column:
    def extract_values(normalized_tag: Column) -> Column:
        values_per_attribute = [
            regexp_extract_all(normalized_tag, lit(rf' \Q{name}\E="([^"]*)'), 1)
            for name in names
        ]
        return array(
            *[try_element_at(values, lit(-1)) for values in values_per_attribute]
        )

    def to_struct(values: Column) -> Column:
        fields = {
            **{name: values[index] for index, name in enumerate(names)},
            **extra_fields,
        }
        return struct(*[field.alias(name) for name, field in fields.items()])

    raw_values = let(let(tag, _normalize_tag), extract_values)
    return let(
        transform(raw_values, lambda value: decode_entities(value, in_attribute=True)),
        to_struct,
    )


def _normalize_tag(tag: Column) -> Column:
    """Rewrite each attribute as ` name="value"` so a simple regex can find it. Most tags already have this form."""

    def format_attribute(name: Column, value: Column) -> Column:
        # A value that ends like ' name=' would be mistaken for the start of an attribute.
        escaped = regexp_replace(
            replace(value, lit('"'), lit("&quot;")), r"( [^ &]+)=\z", "$1&#61;"
        )
        return concat(lit(" "), name, lit('="'), escaped, lit('"'))

    names = regexp_extract_all(lower(tag), lit(_ATTRIBUTE), 1)
    values = regexp_extract_all(tag, lit(_ATTRIBUTE), 2)
    return when(matches(tag, _NORMALIZED_TAG), tag).otherwise(
        array_join(zip_with(names, values, format_attribute), "")
    )
