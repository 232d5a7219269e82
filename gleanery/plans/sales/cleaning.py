"""Parse, convert, validate and deduplicate sales rows.

The input is any DataFrame with `source_file`, `row_no` and the canonical columns as raw strings.
Additional columns, such as a load ID, pass through.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    format_string,
    isnotnull,
    isnull,
    lit,
    lower,
    when,
)

from gleanery.functions import money, numbers
from gleanery.functions.dates import parse_normalized_date
from gleanery.functions.text import match_key, matches, normalize_whitespace, title_case
from gleanery.operators.groups import first_per_key, last_per_key, with_first_occurrence
from gleanery.operators.joins import asof_join
from gleanery.operators.rules import ValidationRule, issues, reject_reasons
from gleanery.operators.staging import checkpoint, prevent_pushdown
from gleanery.plans.sales.config import CleaningConfig
from gleanery.plans.sales.exports import feed

SOURCE_ORDER = ["source_file", "row_no"]
BLANK_ORDER_ID = "(blank)"

# Maps each column that parsing replaces with a typed value to the column that preserves its raw text.
RAW_CELLS = {
    name: f"raw_{name}" for name in ("order_date", "quantity", "unit_price", "country")
}


def clean_and_validate(rows: DataFrame, config: CleaningConfig) -> DataFrame:
    """Clean and validate every row without a shuffle. Also supports streaming DataFrames.

    Adds the `config.sale_columns`, `valid`, `reject_reasons` and the `issues` array.
    """
    enriched = with_amounts(
        with_currency(with_country(parse_cells(rows, config), config), config), config
    )
    validated = enriched.withColumns(
        _validation_columns(config.min_quantity, config.unit_price)
    )
    return prevent_pushdown(
        validated.withColumn("valid", col("reject_reasons") == ""), "valid"
    )


def parse_cells(rows: DataFrame, config: CleaningConfig) -> DataFrame:
    """Normalize the text columns and parse date, quantity and price. Unparseable values become null."""
    parsed = rows.withColumnsRenamed(RAW_CELLS)
    for step in _parsing_steps(tuple(config.date_formats)):
        parsed = parsed.withColumns(step)
    return parsed.withColumn("email_valid", matches(col("email"), config.email_pattern))


def with_country(parsed: DataFrame, config: CleaningConfig) -> DataFrame:
    """Add `country` and `country_status`: 'matched', 'blank' or 'unrecognized' (kept in title case)."""
    lookup_key, country_columns = _country_columns()
    return config.lookups.attach(
        parsed, "country", lookup_key, "country", SOURCE_ORDER
    ).withColumns(country_columns)


def with_currency(df: DataFrame, config: CleaningConfig) -> DataFrame:
    """Add `currency_original` and the `rule_kind` that set it. File rules take precedence over feed rules.

    A 'LOCAL' rule resolves the currency from the row's country.
    """
    rows = config.lookups.attach(
        df, "file currency", col("source_file"), "by_file", SOURCE_ORDER
    )
    rows = config.lookups.attach(rows, "feed currency", feed(), "by_feed", SOURCE_ORDER)
    rows = config.lookups.attach(
        rows, "country currency", col("country"), "by_country", SOURCE_ORDER
    )
    rule = coalesce("by_file", "by_feed")
    currency = coalesce(
        when(rule == "LOCAL", col("by_country")).otherwise(rule),
        lit(config.default_currency),
    )
    kind = (
        when(isnotnull("by_file"), "file")
        .when(isnotnull("by_feed"), "feed")
        .otherwise("default")
    )
    return rows.withColumns({"currency_original": currency, "rule_kind": kind}).drop(
        "by_file", "by_feed", "by_country"
    )


def with_amounts(rows: DataFrame, config: CleaningConfig) -> DataFrame:
    """Add unit price and line total in the reporting currency; null where a price or a rate is missing."""
    price = col("unit_price_original")
    rate, target_rate = (
        col(name).cast(money.RATE_TYPE) for name in ("rate", "target_rate")
    )
    rows = config.lookups.attach(
        rows, "rate", col("currency_original"), "rate", SOURCE_ORDER
    )
    if config.reporting_currency == "USD":
        converted_price = money.convert(price, rate)
    else:
        rows = config.lookups.attach(
            rows, "rate", lit(config.reporting_currency), "target_rate", SOURCE_ORDER
        )
        converted_price = money.cross_convert(
            price, rate, when(target_rate > 0, target_rate)
        )
    line_total = money.line_total(col(config.unit_price), col("quantity"))
    with_unit_price = rows.withColumn(config.unit_price, converted_price).drop(
        "rate", "target_rate"
    )
    return with_unit_price.withColumn(config.line_total, line_total)


def convert_at_historical_rates(
    rows: DataFrame, config: CleaningConfig, fx_history: DataFrame
) -> DataFrame:
    """Convert prices to USD at the latest rate as of the order date, dropping rows without a date or price."""
    parsed = prevent_pushdown(
        parse_cells(rows, config), "order_date", "unit_price_original"
    )
    enriched = with_currency(
        with_country(
            parsed.dropna(subset=["order_date", "unit_price_original"]), config
        ),
        config,
    )
    published_rates = fx_history.where("rate_to_usd is not null").withColumnRenamed(
        "currency", "currency_original"
    )
    rates = last_per_key(
        published_rates, ["currency_original", "rate_date"], ["published_at"]
    ).drop("published_at")
    return (
        asof_join(
            enriched,
            rates,
            "currency_original",
            "order_date",
            "rate_date",
            SOURCE_ORDER,
        )
        .withColumn(
            "unit_price_usd",
            money.convert(col("unit_price_original"), col("rate_to_usd")),
        )
        .withColumn(
            "line_total_usd", money.line_total(col("unit_price_usd"), col("quantity"))
        )
    )


def deduplicate_sales(
    validated: DataFrame, config: CleaningConfig, *columns: str
) -> DataFrame:
    """Return the first valid row per sale in source order, selecting the sale key, `SOURCE_ORDER` and `columns`."""
    output_columns = dict.fromkeys([*config.sale_key, *SOURCE_ORDER, *columns])
    return first_per_key(
        validated.where("valid").select(*output_columns), config.sale_key, SOURCE_ORDER
    )


def with_outcome(
    validated: DataFrame, config: CleaningConfig, *extra_columns: str
) -> DataFrame:
    """Add `outcome`: 'clean', 'rejected' or 'duplicate'. The input is read several times, so checkpoint it.

    For duplicates, the `original` struct holds the retained row's `SOURCE_ORDER` columns and `extra_columns`.
    """
    with_original = with_first_occurrence(
        validated, config.sale_key, SOURCE_ORDER, extra_columns, among=col("valid")
    )
    outcome = (
        when(~col("valid"), "rejected")
        .when(isnotnull("original"), "duplicate")
        .otherwise("clean")
    )
    return with_original.withColumn("outcome", outcome)


def build_currency_audit_trail(
    rows: DataFrame, config: CleaningConfig, *id_columns: str
) -> DataFrame:
    """Return each raw row's currency, the kind of rule that set it, the converted amounts and its `outcome`."""
    output_columns = [
        *id_columns,
        "rule_kind",
        "currency_original",
        config.unit_price,
        config.line_total,
    ]
    validated = clean_and_validate(rows, config).select(
        *dict.fromkeys([*output_columns, *config.sale_key, *SOURCE_ORDER, "valid"])
    )
    return with_outcome(checkpoint(validated), config).select(
        *output_columns, "outcome"
    )


def validation_rules(min_quantity: int, unit_price: str) -> list[ValidationRule]:
    """Return the rules applied after currency conversion, in the order their reasons and issues are reported."""

    def format_issue(prefix: str, column: str) -> Column:
        return format_string(f"{prefix} '%s'", normalize_whitespace(column))

    email = col("email")
    quantity = col("quantity")
    price = col("unit_price_original")
    unparsed_date = when(isnull("order_date"), normalize_whitespace("raw_order_date"))
    is_name_missing = col("customer_name") == ""
    is_country_unknown = col("country_status") == "unrecognized"
    low_quantity_message = format_string(
        f"quantity %d below minimum {min_quantity}", quantity
    )
    missing_rate_message = format_string(
        "no FX rate for currency '%s'", "currency_original"
    )
    return [
        ValidationRule(
            "customer_name",
            is_name_missing,
            "missing customer_name",
            lit("missing customer name"),
            action="flagged",
        ),
        ValidationRule("email", email == "", "missing email", lit("missing email")),
        ValidationRule(
            "email",
            (email != "") & ~col("email_valid"),
            "invalid email",
            format_issue("invalid email", "email"),
        ),
        ValidationRule(
            "country",
            is_country_unknown,
            None,
            format_issue("unrecognized country", "raw_country"),
            "title-cased as-is",
        ),
        ValidationRule(
            "order_date", unparsed_date == "", "missing date", lit("missing date")
        ),
        ValidationRule(
            "order_date",
            unparsed_date != "",
            "unparseable date",
            format_issue("unparseable date", "raw_order_date"),
        ),
        ValidationRule(
            "quantity",
            quantity.isNull(),
            "invalid quantity",
            format_issue("non-numeric quantity", "raw_quantity"),
        ),
        ValidationRule(
            "quantity",
            quantity < min_quantity,
            "quantity below minimum",
            low_quantity_message,
        ),
        ValidationRule(
            "unit_price",
            price.isNull(),
            "invalid unit_price",
            format_issue("unparseable amount", "raw_unit_price"),
        ),
        ValidationRule(
            "unit_price",
            price.isNotNull() & isnull(unit_price),
            "missing FX rate",
            missing_rate_message,
        ),
    ]


# Expressions are cached because incremental and streaming jobs reuse them for every batch.
@cache
def _parsing_steps(date_formats: tuple[str, ...]) -> list[dict[str, Column]]:
    """Return parsing projections to apply in order. Chaining them avoids lambdas, which Spark runs without codegen."""
    price = col("unit_price_original")
    normalize_step = {
        "order_id": normalize_whitespace("order_id"),
        "customer_name": normalize_whitespace("customer_name"),
        "email": lower(normalize_whitespace("email")),
        "product": normalize_whitespace("product"),
        "order_date": normalize_whitespace("raw_order_date"),
        "quantity": numbers.parse_whole_number("raw_quantity"),
        "unit_price_original": numbers.strip_symbols("raw_unit_price"),
    }
    parse_step = {
        "order_id": when(col("order_id") == "", BLANK_ORDER_ID).otherwise(
            col("order_id")
        ),
        "order_date": parse_normalized_date(col("order_date"), date_formats),
        "unit_price_original": numbers.normalize_decimal_separator(price),
    }
    return [
        normalize_step,
        parse_step,
        {"unit_price_original": numbers.to_cents(price)},
    ]


@cache
def _country_columns() -> tuple[Column, dict[str, Column]]:
    status = when(isnotnull("country"), "matched").when(
        normalize_whitespace("raw_country") == "", "blank"
    )
    country_name = coalesce("country", title_case("raw_country"))
    return match_key("raw_country"), {
        "country": country_name,
        "country_status": status.otherwise("unrecognized"),
    }


@cache
def _validation_columns(min_quantity: int, unit_price: str) -> dict[str, Column]:
    rules = validation_rules(min_quantity, unit_price)
    return {"reject_reasons": reject_reasons(rules), "issues": issues(rules)}
