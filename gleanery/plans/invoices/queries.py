"""Invoice jobs and audits that run on the standard tables in `data_dir`.

Queries that persist their result take an `output_dir`, which defaults to scratch space.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_max,
    col,
    lit,
    posexplode,
    size,
    try_variant_get,
    when,
)

from gleanery.functions.dates import normalize_date_string
from gleanery.functions.text import normalize_newlines
from gleanery.operators.staging import checkpoint, repartition_small_input
from gleanery.plans.invoices import (
    answers,
    job,
    learning,
    ledger,
    patterns,
    review,
    schemas,
    scoring,
)
from gleanery.plans.invoices.model_calls import (
    RecordedModel,
    Responder,
    collect_model_responses,
)
from gleanery.plans.results import select_for_analysis
from gleanery.plans.web.listings import extract_products
from gleanery.sources.store import TableStore
from gleanery.sources.tables import read_table


def invoice_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the LLM extraction prompt for each document."""
    return read_table(spark, data_dir, "invoice_docs").select(
        "doc_id",
        schemas.document_block("text").alias("document_block"),
        schemas.prompt("text").alias("prompt"),
    )


def invoice_header_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's invoice number, vendor and date by regex, normalizing the date where possible."""
    text = col("text")
    extracted = _read_normalized_documents(spark, data_dir).select(
        "doc_id",
        patterns.invoice_number(text).alias("invoice_number"),
        patterns.vendor(text).alias("vendor"),
        patterns.date_text(text).alias("date_text"),
    )
    return extracted.withColumn("invoice_date", normalize_date_string(col("date_text")))


def invoice_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each document's grand total and currency by regex, and count the candidate totals."""
    extracted = _read_normalized_documents(spark, data_dir).withColumn(
        "amounts", patterns.extract_total_candidates(col("text"))
    )
    return extracted.select(
        "doc_id",
        size("amounts").alias("candidates"),
        array_max("amounts").alias("total"),
        patterns.currency(col("text")).alias("currency"),
    )


def invoice_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per line item, with its description, quantity and unit price."""
    items = _read_documents(spark, data_dir).select(
        "doc_id", posexplode(patterns.line_items(col("text")))
    )
    return items.select("doc_id", (col("pos") + 1).alias("item_no"), "col.*")


def invoice_triage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count extracted, auto-approved, flagged and failed documents for the rule-based extractor."""
    return job.summarize(
        job.triage(job.filter_text_documents(_read_documents(spark, data_dir)))
    )


def response_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the JSON object from each model response and report any parse error."""
    return answers.deduplicate_responses(
        answers.parse_responses(_read_responses(spark, data_dir)), "json_text", "error"
    )


def response_schema_gate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each response's first invoice schema violation. Write typed records and quarantine invalid responses."""
    validated = answers.validate_answers(
        answers.parse_responses(_read_responses(spark, data_dir))
    )
    invalid_response = when(~col("valid"), col("response")).alias("response")
    results = checkpoint(
        answers.deduplicate_responses(
            validated, "doc_id", "model", "valid", "error", "record", invalid_response
        )
    )
    with TableStore(spark, output_dir).publish() as run:
        run.replace(
            "records",
            results.where("valid").select("response_id", "doc_id", "model", "record.*"),
        )
        run.replace("quarantine", results.where("not valid").drop("valid", "record"))
    return results.select("response_id", "valid", "error")


def response_custom_schema(
    spark: SparkSession, data_dir: str, schema: Mapping = schemas.PAYMENT_SCHEMA
) -> DataFrame:
    """Validate each response against a custom schema and extract the `paid` flag from valid ones."""
    paid = try_variant_get("answer", "$.payment.paid", "boolean")
    validated = answers.validate_answers(
        answers.parse_responses(_read_responses(spark, data_dir)).withColumn(
            "paid", paid
        ),
        schema,
    )
    return answers.deduplicate_responses(
        validated, "valid", "error", when(col("valid"), col("paid")).alias("paid")
    )


def response_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the top-level keys and value types each model returns per month, to detect schema drift."""
    return answers.compute_key_drift(_read_responses(spark, data_dir))


def model_failure_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize schema validation failures by model and cause."""
    return answers.summarize_failure_causes(_read_responses(spark, data_dir))


def extractor_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure per-field agreement between each model and the rule-based extractor."""
    return answers.compute_agreement_with_rules(
        _read_documents(spark, data_dir), _read_responses(spark, data_dir)
    )


def ungrounded_model_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find misread or hallucinated values that pass schema validation but do not appear in the document."""
    return answers.find_ungrounded_values(
        _read_documents(spark, data_dir), _read_responses(spark, data_dir)
    )


def reported_confidence_blend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid response's confidence before and after blending in the model's self-reported confidence."""
    valid_responses = answers.validate_answers(
        answers.parse_responses(_read_responses(spark, data_dir))
    ).where("valid")
    blended = scoring.with_reported_confidence(
        scoring.with_scores(
            valid_responses.select("response_id", "reported", "record.*")
        )
    )
    rule_confidence = col("confidence").alias("rule_confidence")
    return answers.deduplicate_responses(
        blended, rule_confidence, "blended_confidence", "needs_review"
    )


def triage_model_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the invoice extraction job on stored model responses."""
    documents = job.filter_text_documents(read_table(spark, data_dir, "invoice_docs"))
    extractor = job.make_stored_response_extractor(
        read_table(spark, data_dir, "model_responses")
    )
    triaged = job.triage(
        documents, "doc_id", "source_file", "response_id", extractor=extractor
    )
    return job.publish(triaged, TableStore(spark, output_dir))


def extract_with_live_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model: Responder | None = None,
) -> DataFrame:
    """Prompt a model for every document, store its responses, then validate, score and route them.

    Pass a `model_calls.Model` to call a hosted model. By default, the `model_responses` table is replayed.
    """
    documents = read_table(spark, data_dir, "invoice_docs")
    store = TableStore(spark, output_dir)
    model = model or RecordedModel(read_table(spark, data_dir, "model_responses"))
    extractor = job.make_stored_response_extractor(
        collect_model_responses(
            documents, model, TableStore(spark, f"{store.root}/answers")
        )
    )
    return job.publish(
        job.triage(
            documents, "doc_id", "source_file", "response_id", extractor=extractor
        ),
        store,
    )


def resume_invoice_extraction(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run_until: str = "2025-07-01T00:00:00Z",
) -> DataFrame:
    """Update the extraction ledger and return it.

    A new ledger is built in two runs. The first processes only the responses before `first_run_until`.
    """
    documents = job.filter_text_documents(read_table(spark, data_dir, "invoice_docs"))
    responses = _read_responses(spark, data_dir)
    store = TableStore(spark, output_dir)
    if not store.batches:
        initial_responses = responses.where(
            col("responded_at") < lit(first_run_until).cast("timestamp")
        )
        ledger.resume_extraction(documents, initial_responses, store)
    reopened_store = TableStore(spark, store.root)
    ledger.resume_extraction(documents, responses, reopened_store)
    return ledger.read_ledger(reopened_store)


def invoice_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each invoice's total against the sum of its line items, with a 10% tolerance for tax."""
    return select_for_analysis(
        _read_scored_records(spark, data_dir), "record_id", "items_sum", "reconciles"
    )


def invoice_confidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-field and overall confidence scores for each invoice."""
    score_names = (
        "number_score",
        "date_score",
        "vendor_score",
        "currency_score",
        "total_score",
        "items_score",
    )
    scores = _read_scored_records(spark, data_dir).select(
        "record_id", "field_confidence.*", "confidence"
    )
    return scores.toDF("record_id", *score_names, "confidence")


def invoice_review_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each invoice needs manual review, with human-readable reasons."""
    scored = _format_review_reasons(_read_scored_records(spark, data_dir))
    return scored.select("record_id", "confidence", "needs_review", "review_reasons")


def invoice_review_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rank flagged invoices awaiting review by ascending confidence, and write the full records as nested JSON."""
    queue = checkpoint(review.build_review_queue(_read_scored_records(spark, data_dir)))
    with TableStore(spark, output_dir).publish() as run:
        run.replace("queue", queue, "json")
    columns = (
        "record_id",
        "queue_no",
        "invoice_number",
        "vendor",
        "total",
        "confidence",
        "review_reasons",
    )
    return _format_review_reasons(queue).select(*columns)


def review_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the review workload and the number of incorrectly approved invoices for thresholds from 80% to 100%."""
    return review.sweep_thresholds(_read_scored_records(spark, data_dir))


def learn_review_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: str = "2025-09-01T00:00:00Z",
) -> DataFrame:
    """Train and save a risk model on labeled records received before `cutoff`; return predictions for later records."""
    scored = _read_scored_records(spark, data_dir)
    is_before_cutoff = col("received_at") < lit(cutoff).cast("timestamp")
    model = learning.RiskModel.train(scored.where(is_before_cutoff))
    model.save(TableStore(spark, output_dir))
    return scored.where(~is_before_cutoff).select(
        "record_id", "found_wrong", model.risk().alias("risk")
    )


def learn_confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each confidence score to the calibrated probability that an invoice passes review."""
    return learning.calibrate(_read_scored_records(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "invoice_docs"), "doc_id"
    )


def _read_normalized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_documents(spark, data_dir).withColumn(
        "text", normalize_newlines("text")
    )


def _read_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "model_responses"))


def _read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "invoice_records"), "record_id"
    )


def _read_scored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.with_scores(_read_records(spark, data_dir))


def _format_review_reasons(scored: DataFrame) -> DataFrame:
    return scored.withColumn("review_reasons", array_join("review_reasons", "; "))
