"""Client-specific configuration for cleaning sales exports."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cached_property
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.functions.dates import DATE_FORMATS, period_start
from gleanery.functions.text import match_key
from gleanery.operators.lookups import Lookups
from gleanery.sources.tables import SCHEMAS, read_table

# The canonical columns that every export is mapped to.
CELL_COLUMNS = (
    "order_id",
    "customer_name",
    "email",
    "order_date",
    "product",
    "quantity",
    "unit_price",
    "country",
)

# Default lookups: header and country aliases, currencies by file, feed and country, and FX rates (USD per unit).
DEFAULT_LOOKUPS = {
    "headers": {
        "order_id": ["order id", "orderid"],
        "customer_name": ["customer name", "customer", "client"],
        "email": ["email", "e-mail", "contact email"],
        "order_date": ["order date", "date", "purchased on"],
        "product": ["product", "item", "sku / product"],
        "quantity": ["qty", "quantity", "units"],
        "unit_price": ["unit price", "price", "amount per unit"],
        "country": ["country", "region"],
    },
    "countries": {
        "United States": ["usa", "united states", "u.s.a.", "u.s.", "us"],
        "Germany": ["germany", "deutschland", "de"],
        "France": ["france", "fr"],
        "Italy": ["italy", "italia", "it"],
        "Spain": ["spain", "espana", "es"],
        "Netherlands": ["netherlands", "nl", "holland"],
        "Sweden": ["sweden", "se"],
        "Japan": ["japan", "jp"],
        "Korea": ["korea", "south korea", "kr"],
        "India": ["india", "in"],
        "Hong Kong": ["hong kong", "hk"],
        "Singapore": ["singapore", "sg"],
        "Vietnam": ["vietnam", "vn"],
    },
    "file_currencies": {
        "sales_region_us.csv": "USD",
        "sales_region_eu.csv": "EUR",
        "sales_region_apac.csv": "LOCAL",
    },
    "feed_currencies": {"us": "USD", "eu": "EUR", "apac": "LOCAL"},
    "country_currencies": {
        "Japan": "JPY",
        "Korea": "KRW",
        "India": "INR",
        "Hong Kong": "HKD",
        "Singapore": "SGD",
        "Vietnam": "VND",
    },
    "rates_to_usd": {
        "USD": 1.0,
        "EUR": 1.08,
        "JPY": 0.0067,
        "KRW": 0.00075,
        "INR": 0.012,
        "HKD": 0.128,
        "SGD": 0.74,
        "VND": 0.000041,
    },
}


@dataclass(frozen=True, eq=False)
class CleaningConfig:
    """Lookup tables (see `sources.tables` for their schemas) and validation settings.

    A currency rule for an exact file name overrides the rule for its feed. Either can be 'LOCAL',
    which resolves the currency from the row's country. Files and countries without a rule fall back
    to `default_currency`. `email_pattern` is a Java regular expression that must match the entire
    normalized, lowercased address. Incremental jobs partition stored sales by the order date
    truncated to `stored_period`, which should roughly match the time span of a batch.
    """

    name_aliases: DataFrame
    currency_rules: DataFrame
    fx_rates: DataFrame
    min_quantity: int = 1
    email_pattern: str = r"[^@ ]+@[^@ ]+\.[^@ ]+"
    reporting_currency: str = "USD"
    default_currency: str = "USD"
    date_formats: Sequence[str] = DATE_FORMATS
    stored_period: str = "month"

    @classmethod
    def from_tables(
        cls, spark: SparkSession, data_dir: str, **settings: Any
    ) -> "CleaningConfig":
        """Build a config from the `name_aliases`, `currency_rules` and `fx_rates` tables."""
        tables = {
            name: read_table(spark, data_dir, name)
            for name in ("name_aliases", "currency_rules", "fx_rates")
        }
        return cls(**tables, **settings)

    @classmethod
    def from_mapping(
        cls, spark: SparkSession, overrides: Mapping[str, Any] | None = None
    ) -> "CleaningConfig":
        """Build a config from a mapping (such as parsed JSON) of settings and lookups in the `DEFAULT_LOOKUPS` format.

        Aliases are merged with the defaults and take precedence on conflict, so a partial header mapping does not
        leave other columns unmapped. Currencies and rates replace the defaults.
        """
        settings = {
            **DEFAULT_LOOKUPS,
            "headers": {},
            "countries": {},
            **(overrides or {}),
        }
        if unknown_columns := set(settings["headers"]) - set(CELL_COLUMNS):
            raise ValueError(
                f"headers are given for {', '.join(sorted(unknown_columns))}; use {', '.join(CELL_COLUMNS)}"
            )
        aliases = [
            (kind, alias, canonical)
            for kind, key in (("header", "headers"), ("country", "countries"))
            for canonical, variants in [
                *DEFAULT_LOOKUPS[key].items(),
                *settings.pop(key).items(),
            ]
            for alias in variants
        ]
        kinds = ("file", "feed", "country")
        rules = [
            (kind, *rule)
            for kind in kinds
            for rule in settings.pop(f"{kind}_currencies").items()
        ]
        rates = [
            (currency, Decimal(str(rate)))
            for currency, rate in settings.pop("rates_to_usd").items()
        ]
        return cls(
            _create_lookup_df(
                spark,
                "name_aliases",
                [(entry_no, *entry) for entry_no, entry in enumerate(aliases, 1)],
            ),
            _create_lookup_df(spark, "currency_rules", rules),
            _create_lookup_df(spark, "fx_rates", rates),
            **settings,
        )

    @cached_property
    def lookups(self) -> Lookups:
        """The combined lookups: header and country aliases (by match key), currency rules and FX rates."""
        aliases = self.name_aliases.select(
            "kind", match_key("spelling"), "canonical", "entry_no"
        )
        currencies = self.currency_rules.selectExpr(
            "kind || ' currency'", "subject", "currency", "0"
        )
        rates = self.fx_rates.selectExpr(
            "'rate'", "currency", "string(rate_to_usd)", "0"
        )
        return Lookups(
            aliases.union(currencies)
            .union(rates)
            .toDF("kind", "key", "value", "priority")
        )

    @property
    def unit_price(self) -> str:
        """The name of the unit price column in the reporting currency."""
        return f"unit_price_{self.reporting_currency.lower()}"

    @property
    def line_total(self) -> str:
        """The name of the line total column in the reporting currency."""
        return f"line_total_{self.reporting_currency.lower()}"

    @property
    def sale_key(self) -> list[str]:
        """The deduplication key. Excludes IDs, emails and countries, which differ between source systems."""
        return ["customer_name", "product", "order_date", "quantity", self.unit_price]

    @property
    def sale_partition(self) -> Column:
        """The partition expression for stored sales. Derived from the sale key, so duplicates share a partition."""
        return period_start("order_date", self.stored_period).cast("string")

    @property
    def sale_columns(self) -> list[str]:
        """The columns of the clean table."""
        order_columns = [
            "order_id",
            "customer_name",
            "email",
            "order_date",
            "product",
            "quantity",
        ]
        price_columns = [
            "currency_original",
            "unit_price_original",
            self.unit_price,
            self.line_total,
        ]
        return [*order_columns, *price_columns, "country", "source_file"]


def _create_lookup_df(
    spark: SparkSession, table_name: str, rows: list[tuple]
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
