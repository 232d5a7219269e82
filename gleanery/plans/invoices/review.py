"""Prioritize the manual review queue and evaluate review thresholds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, when

from gleanery.functions.expressions import constant
from gleanery.operators.ordering import number_rows
from gleanery.plans.invoices.schemas import INVOICE_FIELDS
from gleanery.plans.invoices.scoring import rule_based_review_reasons


def build_review_queue(scored: DataFrame) -> DataFrame:
    """Return flagged, unreviewed records, numbered by lowest confidence first and then oldest first."""
    pending = scored.where("needs_review and found_wrong is null").select(
        "record_id",
        "received_at",
        *INVOICE_FIELDS,
        "confidence",
        "field_confidence",
        "review_reasons"
    )
    return number_rows(pending, ["confidence", "received_at", "record_id"], "queue_no")


def sweep_thresholds(
    scored: DataFrame, threshold_pcts: Sequence[int] = range(80, 101)
) -> DataFrame:
    """For each threshold, count the records that would need review and the incorrect ones that would be approved."""
    # Confidence has three decimal places, so any input aggregates to at most a few thousand groups.
    has_rule_violation = (
        coalesce(*rule_based_review_reasons()).isNotNull().alias("doubted")
    )
    counts = scored.groupBy("confidence", has_rule_violation, "found_wrong").count()
    # Add a zero-count row so that every threshold appears in the result even when the input is empty.
    padded_counts = counts.unionByName(
        scored.sparkSession.sql("select 0L as count"), allowMissingColumns=True
    )
    is_flagged = col("doubted") | (col("confidence") < col("threshold_pct") / 100)
    is_incorrect = col("found_wrong")
    conditions = {
        "needs_review": is_flagged,
        "auto_approved": ~is_flagged,
        "wrong_caught": is_flagged & is_incorrect,
        "wrong_approved": ~is_flagged & is_incorrect,
        "needless_reviews": is_flagged & ~is_incorrect,
    }
    return (
        padded_counts.withColumn(
            "threshold_pct", explode(constant(list(threshold_pcts), "array<int>"))
        )
        .groupBy("threshold_pct")
        .agg(
            *[
                F.sum(when(condition, col("count")).otherwise(0)).alias(name)
                for name, condition in conditions.items()
            ]
        )
    )
