"""End-to-end tests of sales job outputs, restart behavior and estimates. All sales data is synthetic."""

from bisect import bisect_left, bisect_right
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from gleanery import settings
from gleanery.plans.results import select_for_analysis
from gleanery.plans.sales import anomalies, queries
from gleanery.plans.sales.cleaning import clean_and_validate
from gleanery.plans.sales.config import CleaningConfig
from gleanery.plans.sales.exports import conform_to_schema
from gleanery.plans.sales.incremental import merge_batch, read_current_sales
from gleanery.plans.sales.job import clean_folder, open_exports
from gleanery.sources.csv_files import read_folder_chunks
from gleanery.sources.storage import Folder
from gleanery.sources.store import TableStore
from gleanery.sources.tables import read_table
from tests.brute_force.common import group, normalize_whitespace
from tests.brute_force.sales import SalesReference, feed
from tests.comparing import assert_same_rows, collect_rows
from tests.files import (
    read_csv_output,
    copy_with_partial_table,
    read_output_lines,
    write_files,
)

REGIONAL_EXPORTS = {
    "apac-2024.csv": (
        "OrderID,Client,Contact Email,Purchased On,SKU / Product,Units,Amount (per unit),Region\n"
        "31,Mori KK,mori@example.jp,2024-01-05,Mouse,3,2980,Japan\n"
        "32,Han Trading,,2024-13-45,Cable,15,1200,Korea\n"
        "33,Mori KK,MORI@EXAMPLE.JP,05/01/2024,Mouse,3,2980,jp\n"
    ),
    "eu-2024.csv": (
        "order_id;customer;e-mail;date;item;quantity;price;country\n"
        '21;  Bär GmbH ;baer@example.de;07.01.2024;Stand;2;"1.299,00 €";Deutschland\n'
        "22;Sol S.L.;sol@example.es;08-01-2024;Keyboard;abc;45,00;España\n"
    ),
    "us-2024.csv": (
        "Order ID,Customer Name,Email,Order Date,Product,Qty,Unit Price,Country\n"
        '11,Oak Corp.,oak@example.com,01/06/2024,"Adapter, 4K",10,"$8.50",puerto rico\n'
        "12,,elm@example.com,Jan 8 2024,Keyboard,-1,$45.00,U.S.A.\n"
    ),
}


@pytest.fixture(scope="module")
def odd(odd_dir):
    return SalesReference(odd_dir)


@pytest.fixture
def odd_exports(odd, tmp_path):
    return write_files(
        tmp_path / "in", {file.source_file: file.content for file in odd.export_files}
    )


def test_folder_job_with_default_config_and_rerun(spark, tmp_path):
    output = clean_folder(
        spark, write_files(tmp_path / "in", REGIONAL_EXPORTS), tmp_path / "out"
    )
    columns = ("order_id", "order_date", "unit_price_usd", "line_total_usd", "country")
    assert [
        [row[name] for name in columns]
        for row in read_csv_output(output, "cleaned_sales.csv")
    ] == [
        ["31", "2024-01-05", "19.97", "59.91", "Japan"],
        ["21", "2024-01-07", "1402.92", "2805.84", "Germany"],
        ["11", "2024-06-01", "8.50", "85.00", "Puerto Rico"],
    ]
    assert [
        (row["line_total_usd"], row["reject_reasons"])
        for row in read_csv_output(output, "rejected_rows.csv")
    ] == [
        ("13.50", "missing email; unparseable date"),
        ("", "invalid quantity"),
        ("-45.00", "missing customer_name; quantity below minimum"),
    ]
    assert tuple(output.read("sales_summary").first()) == (
        3,
        7,
        3,
        3,
        1,
        7,
        Decimal("2950.75"),
    )
    assert read_output_lines(output, "source_files.txt") == sorted(REGIONAL_EXPORTS)
    report = read_output_lines(output, "run_report.txt")
    assert (len(report), report[9]) == (21, " Total revenue (USD) : 2,950.75")
    assert (
        report[13] == "  1. [apac-2024.csv] order 32 / email: missing email -> rejected"
    )
    assert report[19].endswith(
        "order 33 / (row): duplicate order -> removed (kept first occurrence)"
    )

    valid_exports = {
        "shop.csv": "client|email|date|qty|price\nOak|oak@example.com|2024-01-05|1|5\n"
    }
    clean_folder(
        spark, write_files(tmp_path / "flawless", valid_exports), tmp_path / "out"
    )
    rerun = TableStore(spark, tmp_path / "out")
    assert (
        len(read_csv_output(rerun, "cleaned_sales.csv")),
        "rejected_rows.csv" in rerun.tables,
    ) == (1, False)


def test_folder_job_on_edge_case_files(
    spark, odd, odd_dir, odd_exports, tmp_path, configure
):
    configure({settings.MIN_SLICE_ROWS.name: "5"})
    output = clean_folder(
        spark, odd_exports, tmp_path / "out", CleaningConfig.from_tables(spark, odd_dir)
    )
    clean_df = output.read("clean")
    assert_same_rows(select_for_analysis(clean_df), odd.clean_export_folder())
    assert_same_rows(
        output.read("cleaned_sales.csv"), collect_rows(clean_df.drop("row_no"))
    )
    sort_keys = [
        (row["order_date"], row["order_id"])
        for row in read_csv_output(output, "cleaned_sales.csv")
    ]
    assert sort_keys == sorted(sort_keys)
    _, *metrics = zip(*odd.csv_file_manifest())
    assert_same_rows(
        output.read("sales_summary"), [(len(odd.files), *map(sum, metrics))]
    )


def test_file_currency_overrides_feed_and_custom_headers_extend_defaults(
    spark, tmp_path
):
    template = "Kunde,email,date,item,qty,price,country\n{0},a@example.com,2024-01-05,{1},1,100,Japan\n"
    names = [
        "sales-eu.csv",
        "sales-jp.csv",
        "sales-us.csv",
        "Sales-eu.csv",
        "plain.csv",
    ]
    overrides = {
        "headers": {"customer_name": ["Kunde"]},
        "file_currencies": {
            "sales-eu.csv": "EUR",
            "sales-jp.csv": "LOCAL",
            "plain.csv": "EUR",
        },
        "feed_currencies": {"sales": "SGD"},
    }
    folder = write_files(
        tmp_path / "in", {name: template.format("Oak", name) for name in names}
    )
    clean_df = clean_folder(
        spark, folder, tmp_path / "out", CleaningConfig.from_mapping(spark, overrides)
    ).read("clean")
    assert_same_rows(
        clean_df.select("product", "currency_original"),
        zip(names, ["EUR", "JPY", "SGD", "USD", "EUR"]),
    )
    with pytest.raises(ValueError, match="headers are given for client"):
        CleaningConfig.from_mapping(spark, {"headers": {"client": ["Kunde"]}})


def test_only_recognized_currencies_conflict_with_feed_currency(spark):
    cases = [
        ("12,50 € incl. VAT", "EUR", None),
        ("5 net", "EUR", None),
        ("$5", "SGD", None),
        ("¥5", "CNY", None),
    ]
    cases += [
        (cell, "EUR", "USD")
        for cell in ("$19.99", "US$ 19.99", "19.99 usd", "VAT 5 USD")
    ]
    cases += [
        ("US$5", "SGD", "USD"),
        ("S$5", "USD", "SGD"),
        ("$5 HKD", "USD", "HKD"),
        ("5€", "USD", "EUR"),
    ]
    rows = [
        (raw_id, cell, currency, "shop.csv")
        for raw_id, (cell, currency, _) in enumerate(cases)
    ]
    sales_df = spark.createDataFrame(
        rows, ["raw_id", "raw_unit_price", "currency_original", "source_file"]
    )
    sales_df = sales_df.selectExpr(
        "*", "1.0 as unit_price_original", "2 as quantity", "0 as line_total_usd"
    )
    conflicts_df = anomalies.find_currency_conflicts(
        sales_df, CleaningConfig.from_mapping(spark)
    )
    usd_totals = {"USD": 2.0, "SGD": 1.48, "HKD": 0.26, "EUR": 2.16}
    expected = [
        (raw_id, stated, usd_totals[stated])
        for raw_id, (*_, stated) in enumerate(cases)
        if stated
    ]
    assert_same_rows(
        conflicts_df.select("raw_id", "stated_currency", "restated_total_usd"), expected
    )


def test_incremental_merge_matches_full_run_with_late_and_tied_rows(
    spark, odd, odd_dir, tmp_path
):
    queries.merge_export_batches(
        spark,
        copy_with_partial_table(odd_dir, "order_rows", tmp_path / "early", 0.6),
        tmp_path / "out",
    )
    assert_same_rows(
        queries.merge_export_batches(spark, odd_dir, tmp_path / "out"),
        odd.merge_export_batches(),
    )
    store = TableStore(spark, tmp_path / "out")
    assert store.read("quarantine").count() == len(odd.having("rejected"))
    queries.merge_export_batches(spark, odd_dir, tmp_path / "out")
    assert TableStore(spark, tmp_path / "out").batches == store.batches


def test_folder_job_requires_csv_file(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="no .csv file"):
        clean_folder(
            spark,
            write_files(tmp_path / "in", {"sales.csv.bak": "a,b"}),
            tmp_path / "out",
        )


@pytest.mark.parametrize("inline_entries", ["500", "0"])
def test_inlined_and_joined_lookups_return_same_rows(
    spark, odd, odd_dir, odd_exports, configure, inline_entries
):
    configure({settings.INLINE_ENTRIES.name: inline_entries})
    df = conform_to_schema(
        read_folder_chunks(open_exports(spark, odd_exports)),
        CleaningConfig.from_tables(spark, odd_dir),
    )
    assert_same_rows(df, odd.csv_read_conformed())
    assert_same_rows(
        queries.orders_custom_config(spark, odd_dir), odd.orders_custom_config()
    )


def test_report_is_written_in_line_order(spark, odd, odd_dir, tmp_path, configure):
    configure({settings.MIN_SLICE_ROWS.name: "5"})
    queries.order_run_report(spark, odd_dir, tmp_path)
    assert read_output_lines(TableStore(spark, tmp_path), "run_report.txt") == [
        line for _, line in odd.order_run_report()
    ]


def test_clean_table_is_written_in_sort_order(spark, odd, odd_dir, tmp_path, configure):
    configure({settings.MIN_SLICE_ROWS.name: "5"})
    queries.orders_clean(spark, odd_dir, tmp_path)
    (folder,) = TableStore(spark, tmp_path).folders("clean")
    assert pq.read_table(folder)["sort_no"].to_pylist() == list(
        range(1, len(odd.having("clean")) + 1)
    )


def test_run_summary_writes_sorted_source_file_list(spark, odd, odd_dir, tmp_path):
    queries.order_run_summary(spark, odd_dir, tmp_path)
    assert read_output_lines(TableStore(spark, tmp_path), "source_files.txt") == sorted(
        {row.source_file for row in odd.rows}
    )


def test_rejected_rows_are_written_only_when_present(
    spark, odd, odd_dir, empty_dir, tmp_path
):
    queries.orders_rejected(spark, odd_dir, tmp_path)
    assert_same_rows(
        TableStore(spark, tmp_path).read("rejected_rows.csv"), odd.orders_rejected()
    )
    queries.orders_rejected(spark, empty_dir, tmp_path)
    assert TableStore(spark, tmp_path).tables == []


def test_missing_reporting_currency_rate_rejects_all_rows(spark, odd_dir):
    config = CleaningConfig.from_tables(spark, odd_dir, reporting_currency="ZWL")
    validated_df = clean_and_validate(read_table(spark, odd_dir, "order_rows"), config)
    assert validated_df.where("valid or unit_price_zwl is not null").isEmpty()


def test_late_arriving_duplicate_supersedes_sale_without_extra_writes(
    spark, odd, odd_dir, tmp_path, either_size
):
    orders_df = read_table(spark, odd_dir, "order_rows")
    config = CleaningConfig.from_tables(spark, odd_dir)
    late_id = odd.having("duplicate")[0].kept.raw_id
    store = TableStore(spark, tmp_path)
    merge_batch(orders_df.where(f"raw_id != {late_id}"), "history", config, store)
    merge_batch(orders_df.where(f"raw_id = {late_id}"), "late copy", config, store)
    assert_same_rows(
        read_current_sales(store).drop("row_no"), odd.merge_export_batches()
    )
    assert store.read("sale_versions").count() == len(odd.having("clean")) + 1


def test_merge_resumes_after_interruption_and_replay_matches_full_run(
    spark, odd, odd_dir, tmp_path, monkeypatch
):
    create_text = Folder.create_text

    def interrupt_second_commit(folder, name, text):
        if name == "000002.json":
            raise KeyboardInterrupt
        create_text(folder, name, text)

    with monkeypatch.context() as patched, pytest.raises(KeyboardInterrupt):
        patched.setattr(Folder, "create_text", interrupt_second_commit)
        queries.merge_export_batches(spark, odd_dir, tmp_path)
    interrupted_store = TableStore(spark, tmp_path)
    assert len(interrupted_store.batches) == 1
    assert (
        read_current_sales(interrupted_store)
        .where("first_batch != '2025-01-01'")
        .isEmpty()
    )

    for _ in range(2):
        assert_same_rows(
            queries.merge_export_batches(spark, odd_dir, tmp_path),
            odd.merge_export_batches(),
        )
    assert_same_rows(
        queries.reprocess_rejected_orders(spark, odd_dir, tmp_path),
        odd.reprocess_rejected_orders(),
    )
    after_first_replay = collect_rows(read_current_sales(TableStore(spark, tmp_path)))
    queries.reprocess_rejected_orders(spark, odd_dir, tmp_path)
    store = TableStore(spark, tmp_path)
    assert_same_rows(read_current_sales(store), after_first_replay)
    for outcome, df in {
        "clean": read_current_sales(store),
        "rejected": store.read("quarantine"),
    }.items():
        expected = [
            (row.raw_id,) for row in odd.rows_with_added_rates if row.outcome == outcome
        ]
        assert_same_rows(df.select("raw_id"), expected)


@pytest.mark.parametrize("tables", ["typical_dir", "odd_dir"])
def test_column_profile_is_exact_except_for_approx_distinct_count(
    spark, request, tables
):
    folder = request.getfixturevalue(tables)
    rows_by_feed = group(SalesReference(folder).order_rows, feed)
    profile = queries.raw_column_profile(spark, folder).collect()
    assert len(profile) == 8 * len(rows_by_feed)
    for feed_name, column, *metrics, approx_distinct in profile:
        cells = [
            normalize_whitespace(getattr(row, column))
            for row in rows_by_feed[feed_name]
        ]
        assert metrics == [len(cells), cells.count(""), max(map(len, cells))]
        assert approx_distinct == pytest.approx(len(set(cells) - {""}), rel=0.05, abs=2)


def test_quantiles_are_observed_values_within_rank_tolerance(spark, odd, odd_dir):
    rows_by_currency = group(odd.having("clean"), lambda row: row.currency)
    result = queries.order_value_quantiles(spark, odd_dir).collect()
    assert len(result) == len(rows_by_currency)
    for currency, count, min_total, max_total, *quantiles in result:
        totals = sorted(float(row.total) for row in rows_by_currency[currency])
        assert (count, min_total, max_total) == (len(totals), totals[0], totals[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            ranks = range(
                bisect_left(totals, value) + 1, bisect_right(totals, value) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.002 * count + 1 for rank in ranks
            )


def test_column_roles_are_recognized_in_later_files(spark, typical_dir):
    columns = queries.learn_column_roles(spark, typical_dir).collect()
    correct = [
        column.predicted == column.canonical for column in columns if column.canonical
    ]
    assert len(correct) >= 100
    assert sum(correct) / len(correct) >= 0.95
    assert all(0 <= column.score <= 1 for column in columns)


def test_column_roles_without_training_data_are_null(spark, odd, odd_dir):
    expected = [
        (file.source_file, index + 1, header, file.roles[index], None, None)
        for file in odd.files
        for index, header in enumerate(file.header)
        if sum(
            bool(normalize_whitespace(cell))
            for record in file.records
            for cell in record[index : index + 1]
        )
        >= 5
    ]
    assert_same_rows(
        queries.learn_column_roles(spark, odd_dir, cutoff="2000-01-01"), expected
    )
