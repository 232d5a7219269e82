"""Schemas and readers for job input tables, each stored as a Parquet file or folder named NAME.parquet."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.sources.folders import stream_options

_FIELD_SCORES_SCHEMA = "invoice_number:double,invoice_date:double,vendor:double,currency:double,total:double,line_items:double"

SCHEMAS = {
    "order_rows": (
        "raw_id bigint, source_file string, row_no bigint, exported_at timestamp, received_at timestamp, "
        "order_id string, customer_name string, email string, order_date string, product string, "
        "quantity string, unit_price string, country string"
    ),
    "export_files": "file_id bigint, source_file string, received_at timestamp, content string",
    "name_aliases": "entry_no bigint, kind string, spelling string, canonical string",
    "currency_rules": "kind string, subject string, currency string",
    "fx_rates": "currency string, rate_to_usd decimal(12,6)",
    "fx_history": "currency string, rate_date date, rate_to_usd decimal(12,6), published_at timestamp",
    "listing_pages": "fetch_id bigint, url string, fetched_at timestamp, status int, html string",
    "robots_files": "origin string, status int, body string",
    "crawl_frontier": "url string, discovered_at timestamp, is_start boolean",
    "site_answers": "url string, attempt bigint, status int, content_type string, location string, body binary",
    "pages": "page_id bigint, url string, html string",
    "invoice_docs": "doc_id bigint, source_file string, received_at timestamp, text string",
    "model_responses": (
        "response_id bigint, doc_id bigint, model string, responded_at timestamp, response string, "
        f"reported struct<{_FIELD_SCORES_SCHEMA}>"
    ),
    "invoice_records": (
        "record_id bigint, received_at timestamp, invoice_number string, invoice_date string, vendor string, "
        "currency string, total double, "
        "line_items array<struct<description:string,quantity:double,unit_price:double>>, found_wrong boolean"
    ),
}


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(f"{data_dir}/{table}.parquet")


def stream_table(
    spark: SparkSession, input_dir: str, table: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files from `input_dir` using the declared schema of `table`."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .options(**stream_options(files_per_batch))
        .parquet(str(input_dir))
    )
