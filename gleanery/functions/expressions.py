"""Building blocks for larger column expressions."""

import json
from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, get, lit, stack, transform


def let(value: Column | str, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value`, an expression or a column name, once per row and pass it to `body`.

    Spark does not eliminate common subexpressions across CASE branches, so without this a
    regular expression used in five branches would run five times.
    """
    return (
        body(col(value)) if isinstance(value, str) else transform(array(value), body)[0]
    )


def constant(value: list | dict, data_type: str) -> Column:
    """Build an array or map literal, sent to Spark as one JSON string instead of element by element."""
    return from_json(lit(json.dumps(value)), data_type)


def find_first(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element that satisfies `predicate`, or null."""
    return get(F.filter(items, predicate), 0)


def explode_entries(entries: Mapping[str, Column]) -> Column:
    """Return a generator expression that emits one (name, value) row per entry."""
    return stack(
        lit(len(entries)),
        *[arg for name, value in entries.items() for arg in (lit(name), value)]
    )


def is_true(condition: Column) -> Column:
    """Evaluate `condition`, treating null as false."""
    return condition.eqNullSafe(True)
