"""Track model extraction state so that interrupted runs resume without reprocessing extracted documents.

The `settled` and `records` tables are append-only; `unsettled` is overwritten on each commit.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from gleanery.operators.groups import last_per_key
from gleanery.operators.joins import lookup_join
from gleanery.operators.staging import checkpoint, checkpoint_with_metrics
from gleanery.plans.invoices import answers
from gleanery.plans.invoices.answers import ANSWER_ORDER
from gleanery.sources.store import TableStore

_LEDGER_COLUMNS = ("doc_id", "status", "attempts", "response_id", "error", "run_no")


def read_ledger(store: TableStore) -> DataFrame:
    """Return each document's status ('extracted', 'failed' or 'pending') and last attempted response."""
    return store.read("settled").unionByName(store.read("unsettled"))


def resume_extraction(
    documents: DataFrame, responses: DataFrame, store: TableStore
) -> None:
    """Find the earliest valid response for each unresolved document and commit the results to the ledger.

    `documents` and `responses` must contain all data received so far. A rerun with no changes skips the commit.
    """
    run_no = len(store.batches) + 1
    unresolved = checkpoint(_get_unresolved_documents(documents, store))
    candidate_responses = lookup_join(
        responses, unresolved.select("doc_id"), ["doc_id"], ["response_id"], how="inner"
    )
    validated = answers.validate_answers(answers.parse_responses(candidate_responses))
    last_attempts = _get_last_attempts(
        checkpoint(
            answers.deduplicate_responses(
                validated, "doc_id", "responded_at", "error", "record"
            )
        )
    )

    has_response = isnotnull("response_id")
    is_same_response = col("response_id").eqNullSafe(col("before.response_id"))
    entries = unresolved.join(last_attempts, "doc_id", "left").withColumns(
        {
            "status": when(~has_response, "pending")
            .when(isnull("error"), "extracted")
            .otherwise("failed"),
            "attempts": coalesce("attempts", lit(0)),
            "run_no": when(is_same_response, col("before.run_no")).otherwise(run_no),
        }
    )
    has_changed = ~is_same_response | ~col("attempts").eqNullSafe(
        col("before.attempts")
    )
    entries, metrics = checkpoint_with_metrics(entries, news=count_if(has_changed))
    if store.batches and not metrics["news"]:
        return
    extracted = entries.where("status = 'extracted'")
    with store.commit(f"run-{run_no}") as commit:
        commit.append("settled", extracted.select(*_LEDGER_COLUMNS))
        commit.append("records", extracted.select("doc_id", "response_id", "record.*"))
        commit.replace(
            "unsettled", entries.where("status != 'extracted'").select(*_LEDGER_COLUMNS)
        )


def _get_unresolved_documents(documents: DataFrame, store: TableStore) -> DataFrame:
    """Return the documents not yet extracted, with any previous ledger entry in the `before` column."""
    doc_ids = documents.select("doc_id")
    if not store.batches:
        return doc_ids.withColumn(
            "before",
            lit(None).cast("struct<response_id:bigint,attempts:bigint,run_no:int>"),
        )
    previous_entries = store.read("unsettled").select(
        "doc_id", struct("response_id", "attempts", "run_no").alias("before")
    )
    return doc_ids.join(store.read("settled"), "doc_id", "anti").join(
        previous_entries, "doc_id", "left"
    )


def _get_last_attempts(validated: DataFrame) -> DataFrame:
    """Return each document's first valid response, or its latest if none is valid, with the `attempts` up to it."""
    sort_key = struct(*ANSWER_ORDER)
    first_valid = (
        validated.where("error is null")
        .groupBy("doc_id")
        .agg(F.min(sort_key).alias("first_valid"))
    )
    joined = lookup_join(validated, first_valid, ["doc_id"], spread_by=["response_id"])
    attempted = joined.where(
        isnull("first_valid") | (sort_key <= col("first_valid"))
    ).drop("first_valid")
    return last_per_key(attempted, ["doc_id"], ANSWER_ORDER, attempts=count("*"))
