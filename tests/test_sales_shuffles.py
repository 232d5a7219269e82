"""Test that sales deduplication minimizes shuffled data and handles edge cases. All sales data is synthetic."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from gleanery import settings
from gleanery.operators.groups import first_per_key
from gleanery.plans.sales import cleaning, queries
from gleanery.plans.sales.config import CELL_COLUMNS
from tests.brute_force.sales import SalesReference
from tests.comparing import assert_same_rows
from tests.odd_tables import write_tables

QUERIES = ["orders_clean", "order_repair_log", "order_issue_log"]
CLEAN_CELLS = (
    "A-1",
    "Oak Corp.",
    "oak@example.com",
    "2024-01-05",
    "Mouse",
    "2",
    "8.50",
    "Japan",
)


def make_order_row(raw_id, row_no, source_file="us-1.csv", **overrides):
    received_at = dt.datetime(2024, 2, 1, tzinfo=dt.UTC)
    return (
        raw_id,
        source_file,
        row_no,
        None,
        received_at,
        *(dict(zip(CELL_COLUMNS, CLEAN_CELLS)) | overrides).values(),
    )


def write_order_tables(folder, rows):
    lookups = {
        "name_aliases": [(1, "country", "japan", "Japan")],
        "fx_rates": [("USD", Decimal(1))],
    }
    return write_tables(folder, {"order_rows": rows, **lookups})


@pytest.fixture
def compared_rows(monkeypatch):
    """Capture the rows passed to `first_per_key` to find the first occurrence of each sale."""
    captured_rows = []

    def spy_first_per_key(df, *args):
        captured_rows.extend(df.collect())
        return first_per_key(df, *args)

    monkeypatch.setattr(cleaning, "first_per_key", spy_first_per_key)
    return captured_rows


@pytest.fixture(scope="module")
def few_repeats_dir(spark, tmp_path_factory):
    """Write 500 distinct sales, ten of which appear twice."""
    rows = [make_order_row(i, i, product=f"Mouse {i % 500}") for i in range(510)]
    return write_order_tables(tmp_path_factory.mktemp("few_repeats"), rows)


@pytest.fixture(scope="module")
def awkward_dir(spark, tmp_path_factory):
    """Write a heavily duplicated sale, null and blank cells, a reused raw_id and differently formatted duplicates."""
    hot_key_rows = [make_order_row(i, i, order_id=f"A-{99 - i}") for i in range(40)]
    blank_cells = [{name: value} for name in CELL_COLUMNS for value in (None, "", " ")]
    blank_rows = [
        make_order_row(i, i, **{"quantity": str(i // 2), **cell})
        for i, cell in enumerate(blank_cells, 100)
    ]
    dirty_cells = {
        "email": "OAK@example.com",
        "order_date": "05/01/2024",
        "unit_price": "$8.5",
        "country": "JAPAN",
    }
    other_rows = [
        make_order_row(200, 1, "eu-1.csv", product="Cable", email="nobody"),
        make_order_row(201, 201, product="Cable"),
        make_order_row(202, 202, product=" Cable ", **dirty_cells),
        make_order_row(203, 203, product="Stand"),
        make_order_row(
            204, 2, "eu-1.csv", product="Stand ", quantity="2.0", **dirty_cells
        ),
        make_order_row(205, 205, product="Lamp", country="atlantis"),
        make_order_row(205, 206, product="Lamp", country="atlantis"),
        make_order_row(205, 207, product="Desk"),
    ]
    return write_order_tables(
        tmp_path_factory.mktemp("awkward"), hot_key_rows + blank_rows + other_rows
    )


@pytest.mark.parametrize("name", QUERIES)
def test_edge_case_rows(spark, awkward_dir, either_size, name):
    assert_same_rows(
        getattr(queries, name)(spark, awkward_dir),
        getattr(SalesReference(awkward_dir), name)(),
    )


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize(
    "rows",
    [[], [make_order_row(1, 1)], [make_order_row(1, 1, email=None)]],
    ids=["none", "one", "invalid"],
)
def test_tables_without_duplicates(spark, tmp_path, rows, name):
    folder = write_order_tables(tmp_path, rows)
    assert_same_rows(
        getattr(queries, name)(spark, folder), getattr(SalesReference(folder), name)()
    )


def test_unique_sales_skip_deduplication_shuffle(spark, few_repeats_dir, compared_rows):
    assert queries.orders_clean(spark, few_repeats_dir).count() == 500
    assert 20 <= len(compared_rows) < 60


def test_repair_log_does_not_shuffle_clean_cells(spark, tmp_path, compared_rows):
    folder = write_order_tables(tmp_path, [make_order_row(1, 1, quantity="2.0")])
    expected = [(1, "quantity", "us-1.csv", 1, "2.0", "2", "number format")]
    assert_same_rows(queries.order_repair_log(spark, folder), expected)
    shuffled_repr = repr(compared_rows)
    assert [
        shuffled_repr.count(repr(text)) for text in ("2.0", "Oak Corp.", "Mouse")
    ] == [1, 1, 1]
    assert not any(
        text in shuffled_repr for text in ("A-1", "oak@example.com", "Japan", "USD")
    )


@pytest.mark.parametrize("limit", [2**20, 500], ids=["broadcast join", "shuffled join"])
def test_issue_log_shuffles_few_deduplication_keys(
    spark, few_repeats_dir, configure, monkeypatch, limit
):
    configure(
        {
            settings.BROADCAST_BYTES.name: str(limit),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    shuffle_row_counts = []
    dataframe_cls = type(spark.range(0))
    checkpoint = dataframe_cls.checkpoint

    def spy_checkpoint(df):
        checkpointed_df = checkpoint(df)
        plan = spark._jvm.PythonSQLUtils.explainString(
            df._jdf.queryExecution(), "formatted"
        )
        for count, node in re.findall(
            r"ShuffleQueryStage .*rowCount=([^)]+).*\n.*Exchange \((\d+)\)", plan
        ):
            if re.search(rf"\({node}\) Exchange\nInput.*customer_name", plan):
                shuffle_row_counts.append(float(count))
        return checkpointed_df

    monkeypatch.setattr(dataframe_cls, "checkpoint", spy_checkpoint)
    assert queries.order_issue_log(spark, few_repeats_dir).count() == 10
    assert 10 <= max(shuffle_row_counts) < 60
