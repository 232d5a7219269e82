"""Crawling and scraping jobs that run on the standard tables in `data_dir`.

Queries that persist their result take an `output_dir`; without one they write to a scratch directory.
Queries that make requests take a `web`; without one they replay the responses recorded in site_answers.
"""

from pyspark.sql import DataFrame, SparkSession

from gleanery.operators.staging import checkpoint, repartition_small_input
from gleanery.plans.results import select_for_analysis
from gleanery.plans.web import listings
from gleanery.sources.store import TableStore
from gleanery.sources.tables import read_table


def listing_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw attributes of every product card in every successful fetch."""
    cards = listings.extract_raw_products(
        listings.filter_successful_fetches(_fetches(spark, data_dir))
    )
    return cards.select(
        "fetch_id", "item_no", *[f"raw_{name}" for name in listings.RAW_FIELDS]
    )


def listing_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every product card as a typed record, with parsed numbers, a stock flag and an absolute URL."""
    products = listings.extract_products(
        listings.filter_successful_fetches(_fetches(spark, data_dir))
    )
    return select_for_analysis(
        products, "fetch_id", "item_no", *listings.PRODUCT_COLUMNS
    )


def listing_custom_markup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract products with a custom page parser, for sites that use list items instead of cards."""
    parser = listings.ListMarkupParser(
        item="li.offer", link="a.title", price="span.cost"
    )
    products = listings.extract_products(
        listings.filter_successful_fetches(_fetches(spark, data_dir)), parser
    )
    return select_for_analysis(products, "fetch_id", "item_no", "name", "price", "url")


def _fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(
        read_table(spark, data_dir, "listing_pages"), "fetch_id"
    )
