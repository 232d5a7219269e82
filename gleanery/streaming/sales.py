"""Streaming jobs that clean sales exports and monitor their data quality."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    isnull,
    lit,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from gleanery.functions.dates import utc_date
from gleanery.operators.groups import last_per_key
from gleanery.operators.joins import lookup_join
from gleanery.operators.staging import checkpoint, checkpoint_with_metrics
from gleanery.plans.sales.cleaning import (
    SOURCE_ORDER,
    clean_and_validate,
    deduplicate_sales,
)
from gleanery.plans.sales.config import CleaningConfig
from gleanery.plans.sales.exports import conform_to_schema, feed
from gleanery.plans.sales.report import build_issue_entries
from gleanery.sources.csv_files import read_batch_chunks, files_to_chunks, stream_files
from gleanery.sources.folders import list_hidden_files
from gleanery.sources.store import Commit, TableStore
from gleanery.streaming import batches

_LATE_AFTER_MICROS = 24 * 3600 * 1_000_000


def clean_exports(
    input_dir: str,
    config: CleaningConfig,
    store: TableStore,
    files_per_batch: int = 10_000,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Clean CSV files arriving in `input_dir` and append to the `sales`, `quarantine` and `issues` tables.

    Each sale is appended once, from the first batch that contains it. Batches are deduplicated against
    stored sales from the same order periods, so no watermark limits how late a duplicate can arrive.
    """

    def process_batch(batch_df: DataFrame, commit: Commit) -> None:
        columns = [*config.sale_columns, "row_no"]
        chunks = read_batch_chunks(
            batch_df, input_dir, _find_new_hidden_files(input_dir, store, commit)
        )
        if chunks is None and store.batches:
            return
        cleaned = clean_and_validate(
            conform_to_schema(
                files_to_chunks(batch_df) if chunks is None else chunks, config
            ),
            config,
        )
        validated, metrics = checkpoint_with_metrics(
            cleaned.select(*columns, "valid", "reject_reasons", "issues"),
            periods=collect_set(when(col("valid"), config.sale_partition)),
        )
        sales = deduplicate_sales(validated, config, *columns)
        if "sales" in store.tables:
            # Filter stored sales to this batch's keys first, so the history is scanned but not shuffled.
            join_keys = config.sale_key
            stored_sales = store.read("sales", metrics["periods"])
            existing_keys = lookup_join(
                stored_sales.select(*join_keys),
                sales.select(*join_keys),
                join_keys,
                [],
                "semi",
            )
            sales = lookup_join(sales, existing_keys, join_keys, [], "anti")
        new_sales = checkpoint(sales.select(*columns))
        retained_flags = new_sales.select(*SOURCE_ORDER, lit(True).alias("kept"))
        issues = build_issue_entries(
            validated.join(retained_flags, SOURCE_ORDER, "left"),
            col("valid") & isnull("kept"),
        )
        commit.append("sales", new_sales, partition_by=config.sale_partition)
        commit.append(
            "quarantine",
            validated.where("not valid").select(*columns, "reject_reasons"),
        )
        commit.append("issues", issues)

    return batches.start(
        stream_files(store.spark, input_dir, files_per_batch),
        store,
        process_batch,
        trigger_interval,
    )


def monitor_feed_quality(
    order_rows: DataFrame,
    config: CleaningConfig,
    store: TableStore,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Maintain total, rejected and late row counts per feed and export day in the `daily_quality` table.

    State is only one row per feed and day, so no watermark is needed and late rows count toward their export day.
    """
    event_time = coalesce("exported_at", "received_at")
    is_late = unix_micros("received_at") - unix_micros(event_time) > _LATE_AFTER_MICROS
    daily_metrics = (
        clean_and_validate(order_rows, config)
        .groupBy(feed().alias("feed"), utc_date(event_time).alias("export_day"))
        .agg(
            count("*").alias("rows_in"),
            count_if(~col("valid")).alias("rows_rejected"),
            count_if(is_late).alias("rows_late"),
        )
        .withColumn("reject_rate", col("rows_rejected") / col("rows_in"))
    )

    def upsert_metrics(batch_df: DataFrame, commit: Commit) -> None:
        combined = store.read_with("daily_quality", batch_df)
        commit.replace(
            "daily_quality", last_per_key(combined, ["feed", "export_day"], ["rows_in"])
        )

    return batches.start(
        daily_metrics, store, upsert_metrics, trigger_interval, output_mode="update"
    )


def _find_new_hidden_files(
    input_dir: str, store: TableStore, commit: Commit
) -> DataFrame | None:
    """Return unprocessed hidden CSV files and record them in the commit, or return None if there are none.

    Spark's file stream source skips names starting with '_' or '.', so the store tracks these files instead.
    """
    listing = list_hidden_files(store.spark, input_dir, ".csv")
    if not listing.count:
        return None
    files = listing.files
    if "hidden_files" in store.tables:
        files = files.join(store.read("hidden_files"), "source_file", "anti")
    if files.isEmpty():
        return None
    commit.append("hidden_files", files)
    return files
