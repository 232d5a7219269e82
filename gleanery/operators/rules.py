"""Declarative row validation: one list of rules produces both the reject reasons and the issue log."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import array, array_compact, concat_ws, lit, struct, when


@dataclass(frozen=True, eq=False)
class ValidationRule:
    """A validation check on one column.

    Rows where `broken` is true get an issue recording `problem` and `action`. They are also
    rejected with `reason`, unless it is None.
    """

    column: str
    broken: Column
    reason: str | None
    problem: Column
    action: str = "rejected"


def reject_reasons(rules: Sequence[ValidationRule]) -> Column:
    """Concatenate the reasons of all failed rules with '; ', in rule order. Empty for a valid row."""
    return concat_ws(
        "; ", *[when(rule.broken, rule.reason) for rule in rules if rule.reason]
    )


def issues(rules: Sequence[ValidationRule]) -> Column:
    """Return an array with one `issue` per failed rule, in rule order."""
    return array_compact(
        array(*[when(r.broken, issue(r.column, r.problem, r.action)) for r in rules])
    )


def issue(column: str, problem: Column, action: str) -> Column:
    """Build an issue log entry with the column name, the problem and the action taken."""
    return struct(
        lit(column).alias("column_name"),
        problem.alias("problem"),
        lit(action).alias("action"),
    )
