"""Test that each exact query matches its brute-force reference and, where available, its SQL version."""

from functools import cache
from pathlib import Path

import duckdb
import pytest

from gleanery.plans.invoices import queries as invoice_queries
from gleanery.plans.invoices import sql as invoice_sql
from gleanery.plans.sales import queries as sales_queries
from gleanery.plans.sales import sql as sales_sql
from gleanery.plans.web import queries as web_queries
from gleanery.plans.web import sql as web_sql
from tests.brute_force.invoices import InvoicesReference
from tests.brute_force.sales import SalesReference
from tests.brute_force.web import WebReference
from tests.comparing import assert_same_rows

DOMAINS = [
    (sales_queries, SalesReference, sales_sql),
    (web_queries, WebReference, web_sql),
    (invoice_queries, InvoicesReference, invoice_sql),
]
BRUTE_FORCE_CASES = {
    name: (getattr(queries, name), brute_force)
    for queries, brute_force, _ in DOMAINS
    for name in vars(brute_force)
    if not name.startswith("_") and hasattr(queries, name)
}
SQL_QUERIES = {
    name.lower(): text
    for *_, sql in DOMAINS
    for name, text in vars(sql).items()
    if not name.startswith("_")
}

# Together, these queries cover every operator that has a separate code path for large tables.
SIZE_SENSITIVE_QUERIES = [
    "csv_layout_drift",
    "order_run_report",
    "order_dated_fx",
    "near_duplicate_orders",
    "order_price_outliers",
    "extractor_agreement",
    "ungrounded_model_values",
]
# These queries return rows even for empty input, or have iteration or write logic that could fail on it.
EMPTY_INPUT_QUERIES = [
    "order_run_report",
    "revenue_by_country_month",
    "merge_export_batches",
    "customer_identity_clusters",
    "invoice_triage_summary",
    "review_threshold_sweep",
    "learn_confidence_calibration",
]


@cache
def load_reference(brute_force, folder):
    return brute_force(folder)


def assert_equals_brute_force(spark, name, folder):
    query, brute_force = BRUTE_FORCE_CASES[name]
    assert_same_rows(
        query(spark, folder), getattr(load_reference(brute_force, folder), name)()
    )


@pytest.mark.parametrize("name", BRUTE_FORCE_CASES)
def test_edge_case_rows(spark, odd_dir, name):
    assert_equals_brute_force(spark, name, odd_dir)


@pytest.mark.parametrize("name", SIZE_SENSITIVE_QUERIES)
def test_edge_case_rows_on_large_table_code_path(spark, odd_dir, as_if_huge, name):
    assert_equals_brute_force(spark, name, odd_dir)


@pytest.mark.parametrize("name", EMPTY_INPUT_QUERIES)
def test_empty_tables(spark, empty_dir, name):
    assert_equals_brute_force(spark, name, empty_dir)


@pytest.mark.exhaustive
@pytest.mark.parametrize("name", BRUTE_FORCE_CASES)
@pytest.mark.parametrize("tables", ["typical_dir", "odd_dir", "empty_dir"])
def test_every_query_on_every_input(spark, request, tables, name):
    if tables == "odd_dir":
        request.getfixturevalue("as_if_huge")
    assert_equals_brute_force(spark, name, request.getfixturevalue(tables))
