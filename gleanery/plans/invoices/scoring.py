"""Confidence scores and manual review reasons for extracted invoices.

All functions operate on rows with the six invoice fields as columns and require no shuffle.
"""

from decimal import Decimal
from functools import cache, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_size,
    col,
    concat,
    concat_ws,
    forall,
    format_string,
    greatest,
    least,
    length,
    lit,
    size,
    struct,
    when,
)

from gleanery.functions import money
from gleanery.functions.expressions import is_true, let
from gleanery.functions.text import matches, strip
from gleanery.operators.staging import prevent_pushdown
from gleanery.plans.invoices.schemas import INVOICE_FIELDS

REVIEW_THRESHOLD = 0.85
LOW_CONFIDENCE_THRESHOLD = 0.5
RECONCILIATION_TOLERANCE = Decimal("0.10")

# Weight of each field in a record's overall confidence.
FIELD_WEIGHTS = {
    "invoice_number": 1.5,
    "invoice_date": 1.0,
    "vendor": 1.0,
    "currency": 0.75,
    "total": 1.5,
    "line_items": 1.0,
}

# Scores for each text field: (well-formed, present but malformed).
_TEXT_SCORES = {
    "invoice_number": (1.0, 0.6),
    "invoice_date": (1.0, 0.4),
    "vendor": (0.95, 0.6),
    "currency": (1.0, 0.5),
}


def with_scores(invoices: DataFrame, threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """Add `items_sum`, `reconciles`, `field_confidence`, `confidence`, `review_reasons` and `needs_review`."""
    for name, column in _score_columns(threshold).items():
        invoices = invoices.withColumn(name, column)
    return prevent_pushdown(invoices, "needs_review")


def reconciles(total: Column, items_sum: Column) -> Column:
    """Return whether the total matches the line item sum within a tolerance for tax, or null if either is unknown."""
    # A sum that overflows this type is far larger than any supported total.
    decimal_sum = items_sum.try_cast("decimal(18,2)")
    lower_bound = decimal_sum - greatest(decimal_sum, lit(1)) * lit(
        RECONCILIATION_TOLERANCE
    )

    def is_within_tolerance(decimal_total: Column) -> Column:
        return (
            (total > 0)
            & (decimal_total >= lower_bound)
            & (decimal_total * lit(1 - RECONCILIATION_TOLERANCE) <= decimal_sum)
        )

    return when(
        money.is_in_range(total) & items_sum.isNotNull(),
        is_true(let(money.as_decimal(total), is_within_tolerance)),
    )


def weighted_confidence(field_scores: Column) -> Column:
    """Return the weighted mean of a struct of field scores, rounded to three decimal places."""
    weighted_sum = reduce(
        add, [field_scores[name] * weight for name, weight in FIELD_WEIGHTS.items()]
    )
    return F.round(weighted_sum / sum(FIELD_WEIGHTS.values()), 3)


def rule_based_review_reasons() -> list[Column]:
    """Return a scored row's review reasons that are independent of the threshold; each is null if it does not apply."""
    scores = col("field_confidence")

    def build_malformed_reason(field: str, message: str) -> Column:
        return when(
            scores[field] == _TEXT_SCORES[field][1],
            format_string(f"{message}: '%s'", field),
        )

    low_confidence_fields = concat_ws(
        ", ",
        *[
            when(scores[name] < LOW_CONFIDENCE_THRESHOLD, name)
            for name in sorted(INVOICE_FIELDS)
        ],
    )
    amounts = money.format_double(col("total")), money.format_decimal(col("items_sum"))
    return [
        when(
            low_confidence_fields != "",
            concat(lit("low-confidence field(s): "), low_confidence_fields),
        ),
        build_malformed_reason("invoice_date", "date not normalized to ISO 8601"),
        build_malformed_reason("currency", "currency not a valid ISO 4217 code"),
        when(
            ~col("reconciles"),
            format_string(
                "total %s does not reconcile with line-item sum %s", *amounts
            ),
        ),
        when(~_has_items(), "no line items extracted"),
    ]


def with_reported_confidence(
    scored: DataFrame, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Cap each field score at the model's `reported` confidence and compute `blended_confidence`.

    Low reported confidence can flag an invoice for review, but high reported confidence never clears the flag.
    """

    def blend_field_score(name: str) -> Column:
        reported = col("reported")[name]
        return least(
            col("field_confidence")[name],
            when(reported.between(0, 1), F.round(reported, 2)),
        ).alias(name)

    blended = scored.withColumn(
        "blended", struct(*map(blend_field_score, INVOICE_FIELDS))
    )
    min_score = least(*[col("blended")[name] for name in INVOICE_FIELDS])
    needs_review = (
        col("needs_review")
        | (min_score < LOW_CONFIDENCE_THRESHOLD)
        | (col("blended_confidence") < threshold)
    )
    rescored = blended.withColumn(
        "blended_confidence", weighted_confidence(col("blended"))
    )
    return rescored.withColumn("needs_review", needs_review)


@cache
def _score_columns(threshold: float) -> dict[str, Column]:
    confidence = col("confidence")
    threshold_reason = format_string(
        f"overall confidence %s below review threshold {threshold}",
        confidence.cast("string"),
    )
    return {
        "items_sum": money.sum_of_products(col("line_items"), "quantity", "unit_price"),
        "reconciles": reconciles(col("total"), col("items_sum")),
        "field_confidence": _field_scores(),
        "confidence": weighted_confidence(col("field_confidence")),
        "review_reasons": array_compact(
            array(
                *rule_based_review_reasons(),
                when(confidence < threshold, threshold_reason),
            )
        ),
        "needs_review": size("review_reasons") > 0,
    }


def _field_scores() -> Column:
    format_checks = {
        "invoice_number": matches(
            col("invoice_number"), "[A-Za-z0-9][A-Za-z-]*+[0-9][A-Za-z0-9-]*+"
        ),
        "invoice_date": matches(col("invoice_date"), "[0-9]{4}-[0-9]{2}-[0-9]{2}"),
        "vendor": length(strip("vendor")) >= 3,
        "currency": matches(col("currency"), "[A-Z]{3}"),
    }
    text_scores = [
        when(format_checks[name], valid_score)
        .when(col(name) != "", malformed_score)
        .otherwise(0.0)
        .alias(name)
        for name, (valid_score, malformed_score) in _TEXT_SCORES.items()
    ]

    def is_complete(item: Column) -> Column:
        return (
            (item["description"] != "")
            & money.is_in_range(item["quantity"])
            & money.is_in_range(item["unit_price"])
        )

    is_reconciled = col("reconciles")
    total_score = (
        when(is_reconciled, 1.0)
        .when(~is_reconciled, 0.3)
        .when(money.is_in_range(col("total")), 0.7)
        .otherwise(0.0)
    )
    items_score = (
        when(~_has_items(), 0.3)
        .when(forall("line_items", is_complete), 1.0)
        .otherwise(0.6)
    )
    return struct(
        *text_scores, total_score.alias("total"), items_score.alias("line_items")
    )


def _has_items() -> Column:
    return is_true(array_size("line_items") > 0)
