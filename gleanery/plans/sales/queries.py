"""Sales jobs and data quality audits that run on the standard tables in `data_dir`.

Queries that persist their result take an `output_dir`; without one they write to a temporary location.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_position,
    col,
    count,
    get,
    isnull,
    lit,
    when,
)

from gleanery.functions import delimited
from gleanery.functions.dates import parse_date_candidates
from gleanery.functions.numbers import parse_amount, parse_whole_number
from gleanery.operators.staging import (
    checkpoint,
    checkpoint_with_metrics,
    repartition_small_input,
)
from gleanery.plans.results import select_for_analysis
from gleanery.plans.sales import (
    anomalies,
    cleaning,
    column_roles,
    exports,
    figures,
    incremental,
    profiling,
    report,
)
from gleanery.plans.sales.aliases import build_lookup
from gleanery.plans.sales.config import CleaningConfig
from gleanery.plans.sales.repairs import build_repair_log
from gleanery.sources.csv_files import files_to_chunks
from gleanery.sources.store import TableStore
from gleanery.sources.tables import read_table

# Config overrides for a client with EUR reporting, a minimum quantity of 2 and stricter email validation.
STRICT_EURO_SETTINGS = {
    "min_quantity": 2,
    "email_pattern": r"[a-z0-9._-]+@[a-z0-9.-]+\.[a-z]{2,}",
    "reporting_currency": "EUR",
}


def alias_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the header and country lookups, flagging conflicting aliases."""
    return build_lookup(read_table(spark, data_dir, "name_aliases"))


def csv_sniff_delimiters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each export's header line and its detected delimiter."""
    content = col("content")
    headers_df = _read_csv_files(spark, data_dir).select(
        "source_file",
        content.startswith(delimited.BYTE_ORDER_MARK).alias("has_bom"),
        delimited.first_line(delimited.strip_bom(content)).alias("header_line"),
    )
    return headers_df.withColumn(
        "delimiter", delimited.sniff_delimiter(col("header_line"))
    )


def csv_header_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each header cell to its canonical column, flagging unknown and duplicate headers."""
    return exports.map_header_cells(
        _read_csv_files(spark, data_dir), CleaningConfig.from_tables(spark, data_dir)
    )


def csv_malformed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with too few or too many fields, which the reader would silently pad or truncate."""
    return exports.find_malformed_records(
        files_to_chunks(_read_csv_files(spark, data_dir))
    )


def csv_layout_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: when a feed's export layout changed and which canonical columns were added or removed."""
    return exports.detect_layout_drift(
        _read_csv_files(spark, data_dir), CleaningConfig.from_tables(spark, data_dir)
    )


def csv_resent_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate exports that were resent under a different file name."""
    return exports.find_resent_files(_read_csv_files(spark, data_dir))


def csv_file_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean, rejected and duplicate row counts and the revenue for each export."""
    config = CleaningConfig.from_tables(spark, data_dir)
    files_df = _read_csv_files(spark, data_dir)
    raw_df = exports.conform_to_schema(files_to_chunks(files_df), config)
    validated_df = _checkpoint_validated_rows(
        raw_df, config, "issues", config.line_total
    )
    return select_for_analysis(
        report.build_file_manifest(validated_df, files_df, config)
    )


def learn_column_roles(
    spark: SparkSession, data_dir: str, cutoff: str = "2025-09-01T00:00:00Z"
) -> DataFrame:
    """Train on exports received before `cutoff` and predict column roles for the rest from their cell values."""
    files_df = _read_csv_files(spark, data_dir)
    features_df = checkpoint(
        column_roles.extract_column_features(
            files_df, CleaningConfig.from_tables(spark, data_dir)
        )
    )
    before_cutoff = col("received_at") < lit(cutoff).cast("timestamp")
    return column_roles.predict_roles(
        column_roles.train(features_df.where(before_cutoff)),
        features_df.where(~before_cutoff),
    )


def order_text_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's normalized text fields and whether its email address is well-formed."""
    parsed_df = cleaning.parse_cells(*_load_rows_and_config(spark, data_dir))
    return parsed_df.select(
        "raw_id", "order_id", "customer_name", "product", "email", "email_valid"
    )


def order_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map country spellings to canonical names, flagging unrecognized values."""
    raw_df, config = _load_rows_and_config(spark, data_dir)
    countries_df = cleaning.with_country(
        raw_df.withColumnsRenamed(cleaning.RAW_CELLS), config
    )
    return countries_df.select(
        "raw_id", "country", col("country_status").alias("status")
    )


def order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's parsed order date and the 1-based index of the format that matched."""
    candidates_df = _read_order_rows(spark, data_dir).select(
        "raw_id", parse_date_candidates("order_date").alias("readings")
    )
    parsed_df = candidates_df.withColumn(
        "order_date", get(array_compact("readings"), 0)
    )
    format_no = array_position("readings", col("order_date")).cast("int")
    return parsed_df.select("raw_id", "order_date", format_no.alias("format_no"))


def order_quantities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's quantity as an integer, flagging values that are invalid or below the minimum."""
    raw_df = read_table(spark, data_dir, "order_rows")
    parsed_df = raw_df.select(
        "raw_id", parse_whole_number("quantity").alias("quantity")
    )
    below_minimum = col("quantity") < CleaningConfig.min_quantity
    status = (
        when(isnull("quantity"), "invalid")
        .when(below_minimum, "below_minimum")
        .otherwise("ok")
    )
    return parsed_df.withColumn("status", status)


def order_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each row's unit price from US or European number format."""
    return select_for_analysis(
        _read_order_rows(spark, data_dir),
        "raw_id",
        parse_amount("unit_price").alias("unit_price_original"),
    )


def order_usd_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each row's currency by feed or country, and compute its unit price and line total in USD."""
    validated_df = cleaning.clean_and_validate(*_load_rows_and_config(spark, data_dir))
    return select_for_analysis(
        validated_df,
        "raw_id",
        "currency_original",
        "unit_price_original",
        "unit_price_usd",
        "line_total_usd",
    )


def order_dated_fx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert sales to USD using the exchange rate as of the order date instead of a fixed rate."""
    converted_df = cleaning.convert_at_historical_rates(
        *_load_rows_and_config(spark, data_dir),
        read_table(spark, data_dir, "fx_history"),
    )
    fx_columns = ["rate_date", "rate_to_usd", "unit_price_usd", "line_total_usd"]
    return select_for_analysis(
        converted_df, "raw_id", "order_date", "currency_original", *fx_columns
    )


def order_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's validity flag and all of its reject reasons."""
    return cleaning.clean_and_validate(*_load_rows_and_config(spark, data_dir)).select(
        "raw_id", "valid", "reject_reasons"
    )


def orders_clean(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the clean sales table: valid, deduplicated rows numbered in report order."""
    raw_df, config = _load_rows_and_config(spark, data_dir)
    sales_df = report.build_ordered_sales(
        cleaning.clean_and_validate(raw_df, config), config, "raw_id"
    )
    store = TableStore(spark, output_dir)
    with store.publish() as run:
        run.replace("clean", sales_df.select("raw_id", "sort_no", *config.sale_columns))
    return select_for_analysis(store.read("clean"))


def orders_rejected(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return invalid rows with their reject reasons and parsed values, and write them as CSV if there are any."""
    raw_df, config = _load_rows_and_config(spark, data_dir)
    invalid_df = (
        cleaning.clean_and_validate(raw_df, config)
        .where("not valid")
        .select("raw_id", *config.sale_columns, "reject_reasons")
    )
    rejected_df, metrics = checkpoint_with_metrics(invalid_df, rows=count("*"))
    with TableStore(spark, output_dir).publish() as run:
        if metrics["rows"]:
            run.replace("rejected_rows.csv", rejected_df, "csv")
        else:
            run.withdraw("rejected_rows.csv")
    return select_for_analysis(rejected_df)


def order_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each removed duplicate with the retained row and whether their order ids differ."""
    raw_df, config = _load_rows_and_config(spark, data_dir)
    outcomes_df = cleaning.with_outcome(
        _checkpoint_validated_rows(raw_df, config, "raw_id", "order_id"),
        config,
        "raw_id",
        "order_id",
    )
    id_columns = ("raw_id", "source_file", "order_id")
    original_columns = [
        col("original")[name].alias(f"kept_{name}") for name in id_columns
    ]
    duplicate_type = when(
        col("order_id") == col("original.order_id"), "re-export"
    ).otherwise("restated")
    return outcomes_df.where("outcome = 'duplicate'").select(
        *id_columns, *original_columns, duplicate_type.alias("kind")
    )


def order_issue_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the issue log: each data quality issue, its source row and the action taken."""
    raw_df, config = _load_rows_and_config(spark, data_dir)
    outcomes_df = cleaning.with_outcome(
        _checkpoint_validated_rows(raw_df, config, "raw_id", "order_id", "issues"),
        config,
    )
    store = TableStore(spark, output_dir)
    with store.publish() as run:
        run.replace("issues", report.build_issue_log(outcomes_df, "raw_id"))
    return store.read("issues").drop("row_no")


def order_repair_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the raw value, clean value and repair type of each cell changed in a retained sale."""
    store = TableStore(spark, output_dir)
    with store.publish() as run:
        run.replace(
            "repairs",
            build_repair_log(*_load_rows_and_config(spark, data_dir), "raw_id"),
        )
    return store.read("repairs")


def order_run_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the run's counts and total revenue. Also writes the sorted list of source files."""
    raw_df, config = _load_rows_and_config(spark, data_dir)
    source_files_df = checkpoint(
        read_table(spark, data_dir, "order_rows").select("source_file").distinct()
    )
    store = TableStore(spark, output_dir)
    with store.publish() as run:
        run.replace(
            "sales_summary",
            report.summarize(
                cleaning.clean_and_validate(raw_df, config), source_files_df, config
            ),
        )
        run.replace("source_files.txt", source_files_df.orderBy("source_file"), "text")
    return select_for_analysis(store.read("sales_summary"))


def order_run_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the text report: the summary, then one numbered line per issue."""
    raw_df, config = _load_rows_and_config(spark, data_dir)
    validated_df = _checkpoint_validated_rows(
        raw_df, config, "order_id", "issues", config.line_total
    )
    summary_df = checkpoint(
        report.summarize(
            validated_df, validated_df.select("source_file").distinct(), config
        )
    )
    lines_df = checkpoint(
        report.render_report_lines(
            summary_df,
            report.build_issue_log(cleaning.with_outcome(validated_df, config)),
            config,
        )
    )
    with TableStore(spark, output_dir).publish() as run:
        run.replace("run_report.txt", lines_df.select("line"), "text")
    return lines_df


def orders_custom_config(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's outcome from the same pipeline with the `STRICT_EURO_SETTINGS` config overrides."""
    raw_df, config = _load_rows_and_config(spark, data_dir, **STRICT_EURO_SETTINGS)
    outcomes_df = cleaning.with_outcome(
        _checkpoint_validated_rows(
            raw_df, config, "raw_id", "reject_reasons", config.line_total
        ),
        config,
    )
    return select_for_analysis(
        outcomes_df,
        "raw_id",
        "outcome",
        "reject_reasons",
        config.unit_price,
        config.line_total,
    )


def merge_export_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally merge quarterly batches into the stored clean table, and return that table."""
    config = CleaningConfig.from_tables(spark, data_dir, stored_period="quarter")
    raw_df = read_table(spark, data_dir, "order_rows")
    return select_for_analysis(
        incremental.merge_by_quarter(
            raw_df, config, TableStore(spark, output_dir)
        ).drop("row_no")
    )


def reprocess_rejected_orders(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill missing exchange rates from the rate history, reprocess quarantined rows and return their outcomes.

    `output_dir` is the store written by `merge_export_batches`. A new store first gets an initial load of all rows.
    """
    raw_df, config = _load_rows_and_config(spark, data_dir, stored_period="quarter")
    store = TableStore(spark, output_dir)
    if not store.batches:
        incremental.merge_batch(raw_df, "initial-load", config, store)
    updated_config = incremental.with_missing_rates(
        config, read_table(spark, data_dir, "fx_history")
    )
    reprocessed_df = incremental.replay_quarantine(updated_config, store)
    return select_for_analysis(
        reprocessed_df,
        "raw_id",
        "outcome",
        "reject_reasons",
        "unit_price_usd",
        "line_total_usd",
    )


def feed_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize clean, rejected and duplicate rows by feed and month."""
    raw_df, config = _load_rows_and_config(spark, data_dir)
    return figures.build_feed_scorecard(
        cleaning.with_outcome(
            _checkpoint_validated_rows(raw_df, config, "received_at"), config
        )
    )


def reject_reason_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize rejections by feed and rule, with the revenue recoverable by fixing that failure alone."""
    return select_for_analysis(
        figures.summarize_reject_reasons(
            cleaning.clean_and_validate(*_load_rows_and_config(spark, data_dir))
        )
    )


def revenue_by_country_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up clean revenue in USD by country and order month, with country subtotals and a grand total."""
    return select_for_analysis(
        figures.revenue_rollup(
            _load_clean_sales(spark, data_dir, "country", "line_total_usd")
        )
    )


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute line total quantiles per source currency, to check currency conversion and set thresholds."""
    return figures.line_total_quantiles(
        _load_clean_sales(spark, data_dir, "currency_original", "line_total_usd")
    )


def order_id_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order ids that a feed reused for different sales, which content-based deduplication does not remove."""
    return select_for_analysis(
        anomalies.find_reused_order_ids(
            _load_clean_sales(spark, data_dir, "order_id", "line_total_usd")
        )
    )


def near_duplicate_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate sales that deduplication misses because of letter case or a slightly different date."""
    return select_for_analysis(
        anomalies.find_near_duplicates(
            _load_clean_sales(spark, data_dir, "raw_id", "line_total_usd")
        )
    )


def order_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find price outliers per product, which can indicate a misparsed separator or a wrong currency."""
    return select_for_analysis(
        anomalies.find_price_outliers(_load_clean_sales(spark, data_dir, "raw_id"))
    )


def price_currency_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sales converted at the wrong rate because the currency in the raw price differs from the feed's."""
    raw_df, config = _load_rows_and_config(spark, data_dir)
    columns = (
        "raw_id",
        "raw_unit_price",
        "currency_original",
        "unit_price_original",
        "line_total_usd",
    )
    sales_df = cleaning.deduplicate_sales(
        cleaning.clean_and_validate(raw_df, config), config, *columns
    )
    return select_for_analysis(anomalies.find_currency_conflicts(sales_df, config))


def infer_feed_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use prices to infer the likely currency of feeds that have no currency rule."""
    raw_df, config = _load_rows_and_config(spark, data_dir)
    sales_df = cleaning.deduplicate_sales(
        cleaning.clean_and_validate(raw_df, config),
        config,
        "raw_id",
        "unit_price_original",
    )
    return anomalies.infer_currencies(sales_df, config)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer names that are linked by shared email addresses."""
    return anomalies.cluster_customers(
        cleaning.parse_cells(*_load_rows_and_config(spark, data_dir))
    )


def ambiguous_date_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag month-first exports, whose ambiguous dates are silently misparsed as day-first."""
    return profiling.infer_date_order_by_file(_read_order_rows(spark, data_dir))


def country_alias_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest configured alias for unrecognized country spellings, to help extend the configuration."""
    raw_df = read_table(spark, data_dir, "order_rows")
    return profiling.suggest_country_aliases(
        raw_df, CleaningConfig.from_tables(spark, data_dir)
    )


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feed's raw columns: blank counts, maximum lengths and approximate distinct counts."""
    return profiling.profile_columns(_read_order_rows(spark, data_dir))


def frequent_unparseable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most common values that fail to parse, to decide which formats to support next."""
    return profiling.find_frequent_parse_failures(
        *_load_rows_and_config(spark, data_dir)
    )


def _read_csv_files(spark: SparkSession, data_dir: str) -> DataFrame:
    files_df = read_table(spark, data_dir, "export_files")
    return repartition_small_input(
        files_df.where(col("source_file").endswith(".csv")), "file_id"
    )


def _read_order_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(read_table(spark, data_dir, "order_rows"), "raw_id")


def _load_rows_and_config(
    spark: SparkSession, data_dir: str, **settings
) -> tuple[DataFrame, CleaningConfig]:
    return _read_order_rows(spark, data_dir), CleaningConfig.from_tables(
        spark, data_dir, **settings
    )


def _checkpoint_validated_rows(
    rows: DataFrame, config: CleaningConfig, *columns: str
) -> DataFrame:
    """Clean and validate `rows`, then checkpoint only `columns` and those needed for deduplication."""
    return checkpoint(
        cleaning.clean_and_validate(rows, config).select(
            *config.sale_key, *cleaning.SOURCE_ORDER, "valid", *columns
        )
    )


def _load_clean_sales(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    raw_df, config = _load_rows_and_config(spark, data_dir)
    return cleaning.deduplicate_sales(
        cleaning.clean_and_validate(raw_df, config), config, *columns
    )
