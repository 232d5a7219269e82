"""End-to-end tests for the invoice jobs. All documents and model responses are synthetic."""

import json
import random
from statistics import mean

import pytest
from pyspark.sql.functions import col, isnull

from gleanery.plans.invoices import answers, job, ledger, patterns, queries, scoring
from gleanery.plans.invoices.learning import RiskModel
from gleanery.plans.invoices.model_calls import Model, collect_model_responses
from gleanery.plans.invoices.schemas import INVOICE_SCHEMA
from gleanery.sources.store import TableStore
from gleanery.sources.tables import read_table
from tests.brute_force.invoices import InvoicesReference, parse_document
from tests.comparing import assert_same_rows, collect_rows
from tests.files import read_json_output, write_files

DOCUMENTS = {
    "form.txt": "Invoice #: INV-481\nDate: March 5, 2024\nFrom: Oak LLC\n2 x Stand @ $711.99\nTotal: 1538.97\n",
    "mail.txt": "Vendor: Elm\nInvoice # E-9\nDate: 2024-02-18\n3 x Plug @ $12\n5 x Cam @ $49\nAmount due is 329.00 USD",
    "quote.txt": "DRAFT, NOT AN INVOICE\n\nFrom: Ash Ltd\n4 x Desk @ $450.00\n",
}


@pytest.fixture(scope="module")
def odd(odd_dir):
    return InvoicesReference(odd_dir)


def test_extract_folder_writes_nested_records_and_overwrites_on_rerun(spark, tmp_path):
    job.extract_folder(spark, write_files(tmp_path / "in", DOCUMENTS), tmp_path / "out")
    store = TableStore(spark, tmp_path / "out")
    form_record, mail_record = sorted(
        read_json_output(store, "extracted_invoices.json"),
        key=lambda record: record["source_file"],
    )
    assert (
        form_record["invoice_date"],
        form_record["confidence"],
        form_record["needs_review"],
    ) == ("2024-03-05", 0.993, False)
    assert form_record["line_items"] == [
        {"description": "Stand", "quantity": 2.0, "unit_price": 711.99}
    ]
    assert mail_record["field_confidence"]["total"] == 0.3
    assert mail_record["review_reasons"] == [
        "low-confidence field(s): total",
        "total 329.0 does not reconcile with line-item sum 281.0",
        "overall confidence 0.837 below review threshold 0.85",
    ]
    assert read_json_output(store, "needs_review.json") == [mail_record]
    expected_failure = {
        "source_file": "quote.txt",
        "error": "$.invoice_number: required field is missing/null",
    }
    assert read_json_output(store, "failed_documents.json") == [expected_failure]
    assert collect_rows(store.read("invoices_summary.json")) == [(2, 1, 1, 1, 0.85)]

    job.extract_folder(spark, tmp_path / "in", tmp_path / "out", threshold=1.01)
    assert collect_rows(
        TableStore(spark, tmp_path / "out").read("invoices_summary.json")
    ) == [(2, 2, 0, 1, 1.01)]


def test_extract_folder_matches_reference_on_edge_case_files(spark, odd, tmp_path):
    input_dir = write_files(
        tmp_path / "in", {doc.source_file: doc.text for doc in odd.invoice_docs}
    )
    assert_same_rows(
        job.extract_folder(spark, input_dir, tmp_path / "out"),
        odd.extract_invoice_folder(),
    )


def test_line_items_match_reference_parser_on_random_lines(spark):
    rng = random.Random(0)
    fragments = ["x", "X", "@", "@", " ", "\xa0", "$", "2", "9.50", ",", "Icon Pack"]
    lines = [
        "3 x @2x Icon Pack @ $9.00",
        *("3 x" + "".join(rng.choices(fragments, k=7)) for _ in range(3000)),
    ]
    actual = (
        spark.createDataFrame(zip(lines), "line string")
        .select(patterns.line_items(col("line")))
        .collect()
    )
    expected = [parse_document(line)["line_items"] for line in lines]
    assert [[item.asDict() for item in items] for (items,) in actual] == expected
    assert tuple(actual[0][0][0]) == ("@2x Icon Pack", 3.0, 9.0)


def test_type_error_infers_large_number_type_from_json_literal(spark):
    expected_types = {
        "1000000000000000000.0": "float",
        "9" * 40: "int",
        "-" + "9" * 19: "int",
        "1" * 25 + "e0": "float",
    }
    responses = [
        (f'{{"note": "\\"{literal}", "vendor": {literal}}}',)
        for literal in expected_types
    ]
    schema = {
        "type": "object",
        "properties": {"note": {"type": "string"}, "vendor": {"type": "string"}},
    }
    validated_df = answers.validate_answers(
        answers.parse_responses(spark.createDataFrame(responses, "response string")),
        schema,
    )
    assert collect_rows(validated_df.select("error")) == [
        (f"$.vendor: expected string, got {type_name}",)
        for type_name in expected_types.values()
    ]


def test_replayed_model_matches_stored_response_triage(spark, odd, odd_dir):
    triaged_df = job.filter_text_documents(
        queries.extract_with_live_model(spark, odd_dir)
    ).drop("response_id")
    assert_same_rows(
        triaged_df, [(*row[:2], *row[3:]) for row in odd.triage_model_responses()]
    )


def test_prompts_contain_shared_preamble_and_full_document(spark, odd, odd_dir):
    texts = {
        doc.doc_id: (doc.text or "").replace("\r\n", "\n").replace("\r", "\n")
        for doc in odd.invoice_docs
    }
    prompts = queries.invoice_prompts(spark, odd_dir).collect()
    assert {row.doc_id: row.document_block for row in prompts} == {
        doc_id: f'DOCUMENT:\n"""\n{text}\n"""\n' for doc_id, text in texts.items()
    }
    (preamble,) = {row.prompt.removesuffix(row.document_block) for row in prompts}
    assert all(
        part in preamble
        for part in (
            json.dumps(INVOICE_SCHEMA, indent=2),
            "ISO 8601",
            "ISO 4217",
            "null",
        )
    )


def test_schema_validation_stores_typed_records_and_quarantines_invalid_responses(
    spark, odd, odd_dir, tmp_path
):
    queries.response_schema_gate(spark, odd_dir, tmp_path)
    store = TableStore(spark, tmp_path)
    valid_rows = [
        (row.response_id, row.answer["vendor"], float(row.answer["total"]))
        for row in odd.responses
        if row.valid
    ]
    invalid_rows = [
        (row.response_id, row.error, row.response) for row in odd.responses if row.error
    ]
    assert_same_rows(
        store.read("records").select("response_id", "vendor", "total"), valid_rows
    )
    assert_same_rows(
        store.read("quarantine").select("response_id", "error", "response"),
        invalid_rows,
    )


def test_review_queue_writes_nested_records_in_order(
    spark, odd, odd_dir, tmp_path, as_if_huge
):
    queries.invoice_review_queue(spark, odd_dir, tmp_path)
    records = read_json_output(TableStore(spark, tmp_path), "queue")
    expected = [
        (record_id, reasons) for record_id, *_, reasons in odd.invoice_review_queue()
    ]
    assert [
        (record["record_id"], "; ".join(record["review_reasons"])) for record in records
    ] == expected
    assert all(
        "line_items" in record and "total" in record["field_confidence"]
        for record in records
    )


def test_resumed_extraction_stores_each_record_once_and_is_idempotent(
    spark, odd, odd_dir, tmp_path
):
    for _ in range(2):
        assert_same_rows(
            queries.resume_invoice_extraction(spark, odd_dir, tmp_path),
            odd.resume_invoice_extraction(),
        )
    store = TableStore(spark, tmp_path)
    assert store.batches == ["run-1", "run-2"]
    extracted_df = (
        ledger.read_ledger(store)
        .where("status = 'extracted'")
        .select("doc_id", "response_id")
    )
    assert_same_rows(
        store.read("records").select("doc_id", "response_id"),
        collect_rows(extracted_df),
    )


def test_failed_model_calls_are_retried_and_stored_responses_are_reused(
    spark, tmp_path
):
    def fail_on_drafts(prompt):
        if "DRAFT" in prompt:
            raise ConnectionError("overloaded")
        return "first reply"

    documents_df = spark.createDataFrame(
        enumerate(DOCUMENTS.values()), "doc_id bigint, text string"
    )
    store = TableStore(spark, tmp_path)
    collect_model_responses(
        documents_df,
        Model("reader", fail_on_drafts, sleep=lambda seconds: None),
        store,
        wave_size=2,
    )
    assert collect_rows(store.read("failed_calls").select("doc_id", "error")) == [
        (2, "ConnectionError: overloaded")
    ]
    responses_df = collect_model_responses(
        documents_df, Model("reader", lambda prompt: "{}"), store
    )
    assert_same_rows(
        responses_df.select("doc_id", "response"),
        [(0, "first reply"), (1, "first reply"), (2, "{}")],
    )
    triaged_df = job.triage(
        documents_df,
        "doc_id",
        extractor=job.make_stored_response_extractor(responses_df),
    )
    assert (
        triaged_df.where("doc_id = 2").first().error
        == "$.invoice_number: required field is missing/null"
    )


def test_model_call_succeeds_after_retries_with_backoff():
    outcomes = [lambda: "fine", lambda: 1 / 0, lambda: 1 / 0]
    backoff_delays = []
    (result,) = Model(
        "reader", lambda prompt: outcomes.pop()(), sleep=backoff_delays.append
    )({"doc_id": 1, "prompt": ""})
    assert (result["response"], result["error"], backoff_delays) == (
        "fine",
        None,
        [2, 4],
    )


def test_risk_model_ranks_holdout_records_and_can_be_reloaded(
    spark, typical_dir, odd_dir, tmp_path
):
    predictions = queries.learn_review_risk(spark, typical_dir, tmp_path).collect()
    positive_scores, negative_scores = (
        [row.risk for row in predictions if row.found_wrong is label]
        for label in (True, False)
    )
    assert (
        mean(
            (pos > neg) + (pos == neg) / 2
            for pos in positive_scores
            for neg in negative_scores
        )
        >= 0.75
    )
    assert mean(positive_scores + negative_scores) == pytest.approx(
        len(positive_scores) / len(positive_scores + negative_scores), abs=0.1
    )

    def predict_with_saved_model(data_dir):
        scored_df = scoring.with_scores(
            read_table(spark, data_dir, "invoice_records").drop("found_wrong")
        )
        return dict(
            scored_df.select(
                "record_id", RiskModel.load(TableStore(spark, tmp_path)).risk()
            ).collect()
        )

    assert (
        predict_with_saved_model(typical_dir).items()
        >= {row.record_id: row.risk for row in predictions}.items()
    )
    assert all(0 <= risk <= 1 for risk in predict_with_saved_model(odd_dir).values())


def test_risk_model_predicts_base_rate_without_both_classes(spark, odd_dir):
    scored_df = scoring.with_scores(read_table(spark, odd_dir, "invoice_records"))
    model = RiskModel.train(scored_df.where(isnull("found_wrong")))
    assert collect_rows(scored_df.select(model.risk()).distinct()) == [(0.5,)]
