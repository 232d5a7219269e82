"""Test that each streaming job matches its batch result despite out-of-order rows and query failures."""

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from gleanery.plans.results import select_for_analysis
from gleanery.plans.sales.config import CleaningConfig
from gleanery.settings import WHOLE_FILE_BYTES
from gleanery.sources.storage import Folder
from gleanery.sources.store import TableStore
from gleanery.sources.tables import SCHEMAS, stream_table
from gleanery.streaming import invoices, prices, sales
from tests.brute_force.common import select_columns
from tests.brute_force.invoices import InvoicesReference
from tests.brute_force.sales import SALE_COLUMNS, SalesReference
from tests.brute_force.web import WebReference
from tests.comparing import assert_same_rows, collect_rows
from tests.files import deliver_table_part, read_json_output, write_files

NUM_PARTS = 3


@pytest.fixture
def run_with_crashes(spark, tmp_path, monkeypatch):
    """Run a stream once per input part. The first run fails just before its commit and the second just after."""
    create_text = Folder.create_text

    def fail_before_commit(folder, name, text):
        raise OSError("power cut")

    def fail_after_commit(folder, name, text):
        create_text(folder, name, text)
        raise OSError("power cut")

    def run(deliver_and_start) -> TableStore:
        for part, failing_create_text in enumerate(
            [fail_before_commit, fail_after_commit]
        ):
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="power cut"
            ):
                patch.setattr(Folder, "create_text", failing_create_text)
                deliver_and_start(
                    part, TableStore(spark, tmp_path / "out")
                ).awaitTermination()
        deliver_and_start(
            NUM_PARTS - 1, TableStore(spark, tmp_path / "out")
        ).awaitTermination()
        store = TableStore(spark, tmp_path / "out")
        assert len(store.batches) > 1
        return store

    return run


def test_clean_exports_recovers_from_crashes(
    spark, odd_dir, tmp_path, run_with_crashes, configure
):
    configure({WHOLE_FILE_BYTES.name: "8000"})
    reference = SalesReference(odd_dir)
    config = CleaningConfig.from_tables(spark, odd_dir)

    def start_query(part, store):
        folder = write_files(
            tmp_path / "in",
            dict(
                select_columns(
                    reference.export_files[part::NUM_PARTS], "source_file content"
                )
            ),
        )
        return sales.clean_exports(folder, config, store)

    store = run_with_crashes(start_query)
    clean_rows = [row for row in reference.file_rows if row.outcome == "clean"]
    sale_keys = select_columns(clean_rows, "customer_name product day units converted")
    assert_same_rows(store.read("sales").select(config.sale_key), sale_keys)
    source_row_keys = collect_rows(store.read("sales").select("source_file", "row_no"))
    expected_rows = [
        row
        for row in reference.file_rows
        if row.valid and (row.source_file, row.row_no) in source_row_keys
    ]
    assert_same_rows(
        store.read("sales"), select_columns(expected_rows, f"{SALE_COLUMNS} row_no")
    )
    assert_same_rows(
        store.read("quarantine"),
        select_columns(
            [r for r in reference.file_rows if r.reasons],
            f"{SALE_COLUMNS} row_no reasons",
        ),
    )
    assert store.read("issues").count() == sum(
        file_stats[-2] for file_stats in reference.csv_file_manifest()
    )


def test_ingests_hidden_and_special_character_filenames_arriving_alone(
    spark, tmp_path, configure
):
    configure({WHOLE_FILE_BYTES.name: "100"})
    names = [
        "us-1.csv",
        "_us-2.csv",
        "us-3 at 10:30, long enough to split.csv",
        ".us-4, also long enough to split.csv",
    ]
    config = CleaningConfig.from_mapping(spark)
    for batch_filenames in (names[:1], names[1:2], names[2:], []):
        files = {
            name: f'client,email,date,qty,price\n"{name * 2}",a@example.com,2024-01-05,1,5\n'
            for name in batch_filenames
        }
        store = TableStore(spark, tmp_path / "out")
        sales.clean_exports(
            write_files(tmp_path / "in", files), config, store
        ).awaitTermination()
        assert store.read("sales").where(
            col("source_file").isin(batch_filenames)
        ).count() == len(batch_filenames)
    assert len(store.batches) == 3
    assert_same_rows(store.read("sales").select("source_file"), zip(names))


def test_feed_quality_recovers_from_crashes(spark, odd_dir, tmp_path, run_with_crashes):
    def start_query(part, store):
        rows = stream_table(
            spark,
            deliver_table_part(odd_dir, "order_rows", tmp_path / "in", part, NUM_PARTS),
            "order_rows",
            1,
        )
        return sales.monitor_feed_quality(
            rows, CleaningConfig.from_tables(spark, odd_dir), store
        )

    assert_same_rows(
        run_with_crashes(start_query).read("daily_quality"),
        SalesReference(odd_dir).stream_feed_quality(),
    )


def test_invoice_triage_recovers_from_crashes(
    spark, odd_dir, tmp_path, run_with_crashes
):
    def start_query(part, store):
        folder = deliver_table_part(
            odd_dir, "invoice_docs", tmp_path / "in", part, NUM_PARTS
        )
        return invoices.triage_documents(
            stream_table(spark, folder, "invoice_docs"), store
        )

    store = run_with_crashes(start_query)
    reference = InvoicesReference(odd_dir)
    assert_same_rows(
        invoices.read_daily_triage(store), reference.stream_invoice_triage()
    )
    statuses_by_table = {
        "extracted": ["auto_approved", "needs_review"],
        "needs_review": ["needs_review"],
        "failed": ["failed"],
    }
    for table, statuses in statuses_by_table.items():
        expected = sorted(
            name
            for name, status, *_ in reference.extract_invoice_folder()
            if status in statuses
        )
        assert (
            sorted(record["source_file"] for record in read_json_output(store, table))
            == expected
        )


def test_response_matching_recovers_from_crashes(
    spark, odd_dir, tmp_path, run_with_crashes
):
    def start_query(part, store):
        documents, responses = (
            stream_table(
                spark,
                deliver_table_part(odd_dir, table, tmp_path / table, part, NUM_PARTS),
                table,
                1,
            )
            for table in ("invoice_docs", "model_responses")
        )
        return invoices.match_responses(documents, responses, store)

    outcomes = run_with_crashes(start_query).read("outcomes").drop("received_at")
    assert_same_rows(outcomes, InvoicesReference(odd_dir).stream_response_matching())


def test_price_tracking_recovers_from_crashes(
    spark, odd_dir, tmp_path, run_with_crashes
):
    def start_query(part, store):
        folder = deliver_table_part(
            odd_dir, "listing_pages", tmp_path / "in", part, NUM_PARTS
        )
        return prices.track_prices(
            stream_table(spark, folder, "listing_pages", 1), store
        )

    assert_same_rows(
        select_for_analysis(run_with_crashes(start_query).read("changes")),
        WebReference(odd_dir).stream_price_changes(),
    )


def test_reads_history_only_for_late_fetches_and_prunes_partitions_by_site(
    spark, tmp_path, monkeypatch
):
    store = TableStore(spark, tmp_path / "out")
    read_calls = []
    original_read = TableStore.read
    monkeypatch.setattr(
        TableStore,
        "read",
        lambda *args: read_calls.append(args[1:]) or original_read(*args),
    )

    def run_and_count_partitions_read(sites, day, price):
        page = f'<div class="product" data-price="{price}" data-url="/p"></div>'
        rows = [
            (
                day * 10 + site_id,
                f"https://s{site_id}.example/",
                dt.datetime(2025, 1, day),
                200,
                page,
            )
            for site_id in range(sites)
        ]
        spark.createDataFrame(rows, SCHEMAS["listing_pages"]).write.parquet(
            f"{tmp_path}/in", mode="append"
        )
        read_calls.clear()
        prices.track_prices(
            stream_table(spark, tmp_path / "in", "listing_pages"), store
        ).awaitTermination()
        return {table: len(partitions) for table, partitions in read_calls}

    assert run_and_count_partitions_read(sites=8, day=1, price=5) == {}
    assert run_and_count_partitions_read(sites=1, day=3, price=7) == {"last_prices": 1}
    assert run_and_count_partitions_read(sites=1, day=2, price=6) == {
        "last_prices": 1,
        "sightings": 1,
        "changes": 1,
    }
    assert_same_rows(
        store.read("changes").select("old_price", "new_price"), [(5.0, 6.0), (6.0, 7.0)]
    )
