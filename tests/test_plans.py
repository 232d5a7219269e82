"""Test that physical plans keep the properties needed to scale to large inputs."""

import re
from pkgutil import resolve_name

import pytest
from pyspark.sql.functions import udf, when

from gleanery.plans.invoices import queries as invoices
from gleanery.plans.sales import queries as sales
from gleanery.plans.sales.cleaning import parse_cells
from gleanery.plans.sales.config import CleaningConfig
from gleanery.plans.web import queries as web
from gleanery.sources.tables import read_table


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(query, mode="simple"):
        query(spark, odd_dir).explain(mode)
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "query",
    [
        sales.order_validation,
        sales.csv_malformed_rows,
        web.listing_products,
        invoices.invoice_line_items,
        invoices.invoice_review_reasons,
    ],
)
def test_row_level_queries_avoid_shuffles_and_python_udfs(plan_of, query):
    assert not re.search("Exchange|EvalPython|MapIn", plan_of(query))


def test_filtering_on_validation_result_does_not_parse_twice(plan_of):
    plan = plan_of(invoices.reported_confidence_blend)
    # Expect one parse for every response, plus a conditional one for responses with overlong numbers.
    assert (plan.count("parseJson"), plan.count("[0-9]{19}")) == (2, 1)
    assert plan_of(sales.reject_reason_breakdown).count("[^0-9.,-]+") == 1


def test_sales_cell_parsing_uses_whole_stage_codegen(spark, odd_dir, plan_of):
    orders_df = read_table(spark, odd_dir, "order_rows")
    config = CleaningConfig.from_tables(spark, odd_dir)
    projections = re.findall(
        r"(\S+) Project ", plan_of(lambda *_: parse_cells(orders_df, config))
    )
    assert projections and set(projections) == {"*(1)"}


@pytest.mark.parametrize(
    "query, parser, parsed_rows",
    [
        (
            invoices.extractor_agreement,
            "gleanery.functions.json_values.object_span",
            ("model_responses", "true"),
        ),
        (
            invoices.ungrounded_model_values,
            "gleanery.functions.json_values.object_span",
            ("model_responses", "true"),
        ),
    ],
)
def test_large_joins_parse_each_row_once(
    spark, odd_dir, as_if_huge, monkeypatch, query, parser, parsed_rows
):
    evaluations = spark.sparkContext.accumulator(0)
    parse = resolve_name(parser)
    counting_predicate = udf(lambda _: not evaluations.add(1), "boolean")(
        "html" if "status" in parsed_rows[1] else "response"
    )
    monkeypatch.setattr(parser, lambda *args: when(counting_predicate, parse(*args)))
    query(spark, odd_dir).collect()
    assert (
        0
        < evaluations.value
        <= read_table(spark, odd_dir, parsed_rows[0]).where(parsed_rows[1]).count()
    )
