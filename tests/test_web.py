"""End-to-end tests for the scraping and fetching jobs. All sites and pages are synthetic, and no real requests are sent."""

import datetime as dt
import io
import urllib.error
import urllib.request
from itertools import pairwise

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf
from gleanery.operators.staging import checkpoint
from gleanery.plans.web import listings, queries
from gleanery.sources.tables import SCHEMAS, read_table
from tests.brute_force.common import group
from tests.brute_force.web import WebReference, origin
from tests.comparing import assert_same_rows


@pytest.fixture(scope="module")
def odd(odd_dir):
    return WebReference(odd_dir)


def make_frontier(spark, urls):
    return spark.createDataFrame(
        [(url, None, True) for url in urls], SCHEMAS["crawl_frontier"]
    )


def assert_respects_crawl_delay(fetch_log, delay_seconds):
    for fetches in group(fetch_log, lambda fetch: origin(fetch.url)).values():
        assert all(
            (curr - prev).total_seconds() >= delay_seconds
            for prev, curr in pairwise(sorted(f.fetched_at for f in fetches))
        )
    for attempts in group(
        sorted(fetch_log, key=lambda fetch: fetch.attempt), lambda fetch: fetch.url
    ).values():
        assert all(
            (curr.fetched_at - prev.fetched_at).total_seconds() >= 2**prev.attempt
            for prev, curr in pairwise(attempts)
        )


def test_extract_products_accepts_pandas_udf_parser(spark):
    raw_names = [f"raw_{name}" for name in listings.RAW_FIELDS]

    @pandas_udf(f"array<struct<{', '.join(f'{name}: string' for name in raw_names)}>>")
    def parse_product_lines(pages: pd.Series) -> pd.Series:
        return pages.map(
            lambda page: [
                dict(zip(raw_names, line.split("|"))) for line in page.splitlines()
            ]
        )

    pages = spark.createDataFrame(
        [("https://a.example/list/", " Lamp |1,299.5|usd|Yes|new|../p/1")],
        ["url", "html"],
    )
    products = listings.extract_products(pages, parse_product_lines).select(
        *listings.PRODUCT_COLUMNS
    )
    assert_same_rows(
        products, [("Lamp", 1299.5, "USD", True, None, "https://a.example/p/1")]
    )
