"""Parse listing pages into typed product records.

A *page parser* converts an HTML column into an array of structs with the six `RAW_FIELDS` as strings.
It holds all site-specific markup logic, and can be any column function or pandas UDF.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    isnotnull,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    upper,
    when,
)

from gleanery.functions import html
from gleanery.functions.expressions import let
from gleanery.functions.numbers import to_cents, strip_commas
from gleanery.functions.text import or_empty, strip, normalize_whitespace
from gleanery.functions.urls import resolve_url
from gleanery.operators.groups import first_per_key
from gleanery.operators.joins import lookup_join, materialize_lookup
from gleanery.operators.staging import repartition_small_input

PageParser = Callable[[Column], Column]

RAW_FIELDS = ("name", "price", "currency", "stock", "rating", "url")
PRODUCT_COLUMNS = ("name", "price", "currency", "in_stock", "rating", "url")
FETCH_ORDER = ["fetched_at", "fetch_id"]

# Raw stock values that mean a product is in stock.
_IN_STOCK_VALUES = ("1", "true", "yes", "in stock")


def parse_product_cards(page: Column) -> Column:
    """Parse the data- attributes of every div whose class is exactly 'product'. This is the default page parser."""

    def extract_raw_fields(tag: Column) -> Column:
        return struct(
            *[or_empty(tag[f"data-{name}"]).alias(f"raw_{name}") for name in RAW_FIELDS]
        )

    divs = html.find_start_tags(
        page, ["div"], ["class", *[f"data-{name}" for name in RAW_FIELDS]]
    )
    return transform(F.filter(divs, is_product_card), extract_raw_fields)


def is_product_card(tag: Column) -> Column:
    """Return whether a start tag opens a product card. The parsed tag must include its class attribute."""
    return (tag["tag_name"] == "div") & (tag["class"] == "product")


@dataclass(frozen=True)
class ListMarkupParser:
    """A page parser for sites that render each product as a list item or table row.

    Selectors have the form 'tag.class'. `link` supplies both the name and the URL; every other field
    is the text of the first matching element inside the item.
    """

    item: str = "li.offer"
    link: str = "a.title"
    price: str | None = "span.cost"
    currency: str | None = None
    stock: str | None = None
    rating: str | None = None

    def __call__(self, page: Column) -> Column:
        return transform(
            html.find_list_items(page, *self.item.split(".", 1)), self._raw_fields
        )

    def _raw_fields(self, inner_html: Column) -> Column:
        def find_element(selector: str, *attributes: str) -> Column:
            return html.find_first_element(
                inner_html, *selector.split(".", 1), attributes
            )

        def build_struct(link: Column) -> Column:
            selectors = {
                "price": self.price,
                "currency": self.currency,
                "stock": self.stock,
                "rating": self.rating,
            }
            fields = {
                name: find_element(selector)["text"] if selector else lit("")
                for name, selector in selectors.items()
            }
            fields.update(name=normalize_whitespace(link["text"]), url=link["href"])
            return struct(
                *[or_empty(fields[name]).alias(f"raw_{name}") for name in RAW_FIELDS]
            )

        return let(find_element(self.link, "href"), build_struct)


def filter_successful_fetches(fetches: DataFrame) -> DataFrame:
    return fetches.where("status = 200")


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return the `url` and `fetch_id` of the latest successful fetch for each URL."""
    return (
        filter_successful_fetches(fetches)
        .groupBy("url")
        .agg(F.max(struct(*FETCH_ORDER))["fetch_id"].alias("fetch_id"))
    )


def extract_from_pages(
    selected_fetches: DataFrame,
    fetches: DataFrame,
    extract: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply `extract`, which must preserve `fetch_id`, to the pages of `selected_fetches`.

    A small set of ids is broadcast to filter the scan. Otherwise all pages are parsed first and the results are
    joined, so the HTML never goes through a shuffle join.
    """
    pages = repartition_small_input(filter_successful_fetches(fetches), "fetch_id")
    fetch_ids, can_broadcast = materialize_lookup(selected_fetches.select("fetch_id"))
    if can_broadcast:
        return extract(pages.join(broadcast(fetch_ids), "fetch_id"))
    # Spark would push a semi-join down below the parsing. The ids are unique, so an inner join selects the same rows.
    return lookup_join(extract(pages), fetch_ids, ["fetch_id"], [], "inner")


def extract_raw_products(
    pages: DataFrame, parser: PageParser = parse_product_cards, keep_empty: bool = False
) -> DataFrame:
    """Return one row per product per page: the page columns (`url` as `page_url`), `item_no` and the raw fields.

    With `keep_empty`, a page without products produces one row with a null `item_no`.
    """
    return _explode_cards(
        pages.withColumnRenamed("url", "page_url"), _parsed_page(parser), keep_empty
    )


def extract_products(
    pages: DataFrame, parser: PageParser = parse_product_cards, keep_empty: bool = False
) -> DataFrame:
    """Like `extract_raw_products`, plus the typed `PRODUCT_COLUMNS`. Invalid numbers are null and URLs are absolute."""
    return cards_to_products(
        pages.withColumnRenamed("url", "page_url"), _parsed_page(parser), keep_empty
    )


def cards_to_products(
    pages: DataFrame, cards: Column, keep_empty: bool = False
) -> DataFrame:
    """Convert already parsed `cards` to typed products, as in `extract_products`. `pages` must have `page_url`."""
    cleaned_numbers = {
        name: strip_commas(f"raw_{name}") for name in ("price", "rating")
    }
    return (
        _explode_cards(pages, cards, keep_empty)
        .withColumns(cleaned_numbers)
        .withColumns(_typed_fields())
    )


def sightings(
    fetches: DataFrame, parser: PageParser = parse_product_cards
) -> DataFrame:
    """Return the first card per successful fetch and product URL, skipping products without their own URL."""
    products_with_url = extract_products(
        filter_successful_fetches(fetches), parser
    ).where("raw_url != ''")
    deduplicated = first_per_key(
        products_with_url.select(*FETCH_ORDER, "item_no", *PRODUCT_COLUMNS),
        ["fetch_id", "url"],
        ["item_no"],
    )
    return deduplicated.drop("item_no")


def _explode_cards(pages: DataFrame, cards: Column, keep_empty: bool) -> DataFrame:
    exploded = pages.select(
        "*",
        (posexplode_outer if keep_empty else posexplode)(cards).alias("index", "raw"),
    )
    return exploded.select("*", (col("index") + 1).alias("item_no"), "raw.*").drop(
        "html", "index", "raw"
    )


@cache
def _parsed_page(parser: PageParser) -> Column:
    return parser(col("html"))


@cache
def _typed_fields() -> dict[str, Column]:
    is_card = isnotnull("item_no")
    return {
        "name": strip("raw_name"),
        "price": to_cents(col("price")),
        "currency": upper(strip("raw_currency")),
        "in_stock": when(
            is_card, lower(strip(or_empty("raw_stock"))).isin(*_IN_STOCK_VALUES)
        ),
        "rating": to_cents(col("rating")),
        "url": when(is_card, resolve_url(col("page_url"), col("raw_url"))),
    }
