"""Invoice extraction job: extract fields, validate, score, and route to approval, review or failure.

An *extractor* takes a DataFrame of documents and adds two columns: the variant `answer`, and an
`error` that is set when there is no answer. Rule-based and LLM extractors share all downstream steps.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_size,
    coalesce,
    col,
    count_if,
    isnull,
    lit,
    to_variant_object,
    when,
)

from gleanery.operators.groups import last_per_key
from gleanery.operators.staging import checkpoint, repartition_small_input
from gleanery.plans.invoices import answers, patterns
from gleanery.plans.invoices.schemas import INVOICE_FIELDS
from gleanery.plans.invoices.scoring import REVIEW_THRESHOLD, with_scores
from gleanery.sources.folders import TextFolder
from gleanery.sources.store import TableStore

Extractor = Callable[[DataFrame], DataFrame]

STATUSES = ("auto_approved", "needs_review", "failed")
PUBLISHED_NAMES = {
    "extracted": "extracted_invoices.json",
    "needs_review": "needs_review.json",
    "failed": "failed_documents.json",
    "summary": "invoices_summary.json",
}
SCORE_COLUMNS = ("confidence", "field_confidence", "needs_review", "review_reasons")


def extract_with_rules(documents: DataFrame) -> DataFrame:
    """Extract invoice fields from the `text` column with regular expressions. This default extractor needs no model."""
    answer = to_variant_object(patterns.invoice("text"))
    return documents.withColumns({"answer": answer, "error": lit(None).cast("string")})


def make_stored_response_extractor(responses: DataFrame) -> Extractor:
    """Return an extractor that parses each document's latest model response and adds its `response_id`."""

    def extract(documents: DataFrame) -> DataFrame:
        doc_responses = responses.where("doc_id is not null").select(
            "doc_id", *answers.ANSWER_ORDER, "response"
        )
        latest = last_per_key(doc_responses, ["doc_id"], answers.ANSWER_ORDER)
        parsed = answers.parse_responses(
            repartition_small_input(
                documents.drop("text").join(latest, "doc_id", "left"), "doc_id"
            )
        )
        missing_response_error = when(isnull("response_id"), "no model response")
        return parsed.withColumn("error", coalesce(missing_response_error, "error"))

    return extract


def filter_text_documents(documents: DataFrame) -> DataFrame:
    """Return the documents whose `source_file` ends in .txt."""
    return documents.where(col("source_file").endswith(".txt"))


def triage(
    documents: DataFrame,
    *id_columns: str,
    extractor: Extractor = extract_with_rules,
    threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Return one row per document with `id_columns`, `status`, `error`, the invoice fields and their scores.

    Documents that fail schema validation get status 'failed' and null fields and scores. Supports streaming input.
    """
    validated = answers.validate_answers(extractor(documents)).select(
        *id_columns, "error", "valid", "record.*"
    )
    status = (
        when(~col("valid"), "failed")
        .when(col("needs_review"), "needs_review")
        .otherwise("auto_approved")
    )
    scores = [when(col("valid"), col(name)).alias(name) for name in SCORE_COLUMNS]
    return with_scores(validated, threshold).select(
        *id_columns, status.alias("status"), "error", *INVOICE_FIELDS, *scores
    )


def split_outputs(triaged: DataFrame) -> dict[str, DataFrame]:
    """Split triaged rows into three named outputs. Records in `needs_review` also appear in `extracted`."""
    extracted = triaged.where("status != 'failed'").drop("status", "error")
    failed = triaged.where("status = 'failed'").drop(
        "status", *INVOICE_FIELDS, *SCORE_COLUMNS
    )
    return {
        "extracted": extracted,
        "needs_review": extracted.where("needs_review"),
        "failed": failed,
    }


def status_counts() -> list[Column]:
    """Return aggregate expressions that count triaged rows, one per status."""
    return [count_if(col("status") == status).alias(status) for status in STATUSES]


def summarize(triaged: DataFrame, threshold: float = REVIEW_THRESHOLD) -> DataFrame:
    """Return a single row with the counts of extracted, flagged, auto-approved and failed documents."""
    return triaged.agg(*status_counts()).select(
        (col("needs_review") + col("auto_approved")).alias("extracted"),
        "needs_review",
        "auto_approved",
        "failed",
        lit(float(threshold)).alias("review_threshold"),
    )


def publish(
    triaged: DataFrame, store: TableStore, threshold: float = REVIEW_THRESHOLD
) -> DataFrame:
    """Write the three outputs and the summary as nested JSON under `PUBLISHED_NAMES`, overwriting any previous run.

    Returns one flat row per document, with the line item count and the review reasons joined by '; '.
    """
    triaged = checkpoint(triaged)
    with store.publish() as run:
        for name, df in {
            **split_outputs(triaged),
            "summary": summarize(triaged, threshold),
        }.items():
            run.replace(PUBLISHED_NAMES[name], df, "json")
    flat_columns = {
        "item_count": array_size("item_count"),
        "review_reasons": array_join("review_reasons", "; "),
    }
    overview = triaged.drop("field_confidence", "needs_review").withColumnRenamed(
        "line_items", "item_count"
    )
    return overview.withColumns(flat_columns)


def extract_folder(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    threshold: float = REVIEW_THRESHOLD,
    extractor: Extractor = extract_with_rules,
) -> DataFrame:
    """Triage every .txt file in `input_dir` and `publish` the result to `output_dir`."""
    documents = (
        TextFolder(spark, input_dir, ".txt")
        .texts()
        .withColumnRenamed("content", "text")
    )
    triaged = triage(documents, "source_file", extractor=extractor, threshold=threshold)
    return publish(triaged, TableStore(spark, output_dir), threshold)
