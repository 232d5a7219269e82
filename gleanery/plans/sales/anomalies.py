"""Detect anomalies that row-level cleaning and validation cannot catch."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    lit,
    log,
    lower,
    regexp_extract_all,
    sequence,
    struct,
    transform,
    unix_date,
    upper,
    when,
)

from gleanery.functions import money
from gleanery.functions.expressions import find_first
from gleanery.functions.text import matches
from gleanery.operators.graphs import connected_components
from gleanery.operators.joins import lookup_join
from gleanery.operators.medians import exact_medians
from gleanery.operators.ordering import earliest_row, with_running_aggregates, total
from gleanery.operators.staging import checkpoint, prevent_pushdown
from gleanery.plans.sales.cleaning import BLANK_ORDER_ID, SOURCE_ORDER
from gleanery.plans.sales.config import CleaningConfig
from gleanery.plans.sales.exports import feed

# Candidate currency codes for each symbol, most likely first. Longer symbols must precede their substrings.
_CURRENCY_SIGNS = {
    "US$": ["USD"],
    "CA$": ["CAD"],
    "HK$": ["HKD"],
    "NZ$": ["NZD"],
    "MX$": ["MXN"],
    "AU$": ["AUD"],
    "A$": ["AUD"],
    "C$": ["CAD"],
    "R$": ["BRL"],
    "S$": ["SGD"],
    "$": [
        "USD",
        "CAD",
        "AUD",
        "NZD",
        "HKD",
        "SGD",
        "TWD",
        "MXN",
        "BRL",
        "ARS",
        "CLP",
        "COP",
    ],
    "€": ["EUR"],
    "£": ["GBP", "EGP"],
    "¥": ["JPY", "CNY"],
    "₹": ["INR"],
    "₩": ["KRW"],
    "₫": ["VND"],
    "฿": ["THB"],
}


def find_reused_order_ids(sales: DataFrame) -> DataFrame:
    """Return order IDs assigned to more than one sale within a feed."""
    return (
        sales.where(col("order_id") != BLANK_ORDER_ID)
        .groupBy(feed().alias("feed"), "order_id")
        .agg(
            count("*").alias("sale_count"),
            count_distinct("customer_name").alias("customers"),
            F.min("order_date").alias("first_date"),
            F.max("order_date").alias("last_date"),
            F.sum("line_total_usd").alias("revenue_usd"),
        )
        .where("sale_count > 1")
    )


def find_near_duplicates(sales: DataFrame, max_days: int = 2) -> DataFrame:
    """Return sales that match an earlier sale, ignoring case and allowing dates to differ by up to `max_days`.

    To avoid a pairwise self-join, each sale is exploded to one row per day in its date window. The running
    count on its own order date then gives the number of earlier matches.
    """
    match_columns = ["customer_name", "product", "quantity", "unit_price_usd"]
    lowercased = checkpoint(
        sales.withColumns({name: lower(name) for name in ("customer_name", "product")})
    )
    duplicate_keys = (
        lowercased.groupBy(*match_columns)
        .count()
        .where("count > 1")
        .select(*match_columns)
    )
    exploded = lookup_join(
        lowercased, duplicate_keys, match_columns, SOURCE_ORDER, how="inner"
    ).withColumn(
        "day",
        explode(
            sequence(
                unix_date("order_date") - max_days, unix_date("order_date") + max_days
            )
        ),
    )
    match_counts = with_running_aggregates(
        exploded,
        ["day", *match_columns],
        SOURCE_ORDER,
        earlier_matches=total(lit(1)),
        first=earliest_row("raw_id", "order_date"),
    )
    return match_counts.where(
        "day = unix_date(order_date) and earlier_matches > 0"
    ).select(
        "raw_id",
        col("first.raw_id").alias("match_raw_id"),
        "earlier_matches",
        datediff("order_date", "first.order_date").alias("days_apart"),
        "line_total_usd",
    )


def find_price_outliers(
    sales: DataFrame, factor: int = 10, min_prices: int = 5
) -> DataFrame:
    """Return sales priced at least `factor` times above or below the median of their product's positive prices."""
    price = col("unit_price_usd")
    median = col("median")
    prices = checkpoint(sales.select("raw_id", "product", price)).where("product != ''")
    medians = exact_medians(prices.where(price > 0), ["product"], "unit_price_usd")
    reference_prices = medians.where(col("value_count") >= min_prices).select(
        "product", median
    )
    direction = when(price >= median * factor, "high").when(
        price * factor <= median, "low"
    )
    return (
        lookup_join(
            prices, reference_prices, ["product"], spread_by=["raw_id"], how="inner"
        )
        .select(
            "raw_id",
            "product",
            price,
            median.alias("median_usd"),
            direction.alias("direction"),
        )
        .where("direction is not null")
    )


def find_currency_conflicts(sales: DataFrame, config: CleaningConfig) -> DataFrame:
    """Return sales whose currency in `raw_unit_price` differs from the assigned one, with restated USD totals.

    Codes match case-insensitively and must be configured or have a known symbol, so 'VAT' is ignored. An ambiguous
    symbol is a conflict only if the assigned currency does not use it, and then resolves to its most likely currency.
    """
    raw_price = upper("raw_unit_price")
    currency = col("currency_original")
    # Safe to collect: there are at most 26^3 distinct codes, regardless of configuration size.
    configured_currencies = config.fx_rates.select("currency").union(
        config.currency_rules.select("currency")
    )
    known_codes = {
        code
        for (code,) in configured_currencies.where(matches(col("currency"), "[A-Z]{3}"))
        .distinct()
        .collect()
    }
    tokens = regexp_extract_all(raw_price, lit(r"(?<!\p{L})[A-Z]{3}(?!\p{L})"), 0)
    code = find_first(
        tokens,
        lambda token: token.isin(sorted(known_codes.union(*_CURRENCY_SIGNS.values()))),
    )
    symbol_currencies = [
        when(
            raw_price.contains(symbol),
            when(currency.isin(candidates), currency).otherwise(candidates[0]),
        )
        for symbol, candidates in _CURRENCY_SIGNS.items()
    ]
    stated_currency = coalesce(code, *symbol_currencies)
    with_stated_currency = prevent_pushdown(
        sales.withColumn("stated_currency", stated_currency), "stated_currency"
    )
    conflicts = with_stated_currency.where("stated_currency != currency_original")
    with_rates = config.lookups.attach(
        conflicts, "rate", col("stated_currency"), "rate", SOURCE_ORDER
    )
    restated_price = money.convert(
        col("unit_price_original"), col("rate").cast(money.RATE_TYPE)
    )
    return with_rates.select(
        "raw_id",
        feed().alias("feed"),
        "currency_original",
        "stated_currency",
        "line_total_usd",
        money.line_total(restated_price, col("quantity")).alias("restated_total_usd"),
    )


def infer_currencies(sales: DataFrame, config: CleaningConfig) -> DataFrame:
    """Infer the exchange rate and closest matching currency for each feed without a currency rule.

    The implied rate is the median ratio of a product's median USD price in configured feeds to its price in this feed.
    """
    price_columns = ("unit_price_original", "unit_price_usd")
    prices = checkpoint(
        sales.select("raw_id", feed().alias("feed"), "product", *price_columns)
    )
    rules = config.currency_rules.where("kind = 'feed'").select(
        col("subject").alias("feed"), "currency"
    )
    valid_prices = prices.where(
        "product != '' and unit_price_original > 0 and unit_price_usd > 0"
    )
    with_rules = lookup_join(valid_prices, rules, ["feed"], spread_by=["raw_id"])
    reference_prices = exact_medians(
        with_rules.where("currency is not null"), ["product"], "unit_price_usd"
    ).drop("value_count")
    joined = lookup_join(
        with_rules.where("currency is null"),
        reference_prices,
        ["product"],
        spread_by=["raw_id"],
        how="inner",
    )
    ratios = joined.select(
        "feed",
        (col("median").cast("double") / col("unit_price_original")).alias("ratio"),
    )

    def compute_log_distance(fx_rate: Column) -> Column:
        rate = fx_rate["rate_to_usd"].cast("double")
        implied_rate = col("median")
        # Round so that floating-point error does not break ties between equidistant currencies.
        return struct(
            F.round(F.abs(log(rate / implied_rate)), 12).alias("distance"),
            fx_rate["currency"].alias("code"),
        )

    currencies = config.fx_rates.where("rate_to_usd > 0").agg(
        collect_list(struct("currency", "rate_to_usd"))
    )
    return (
        exact_medians(ratios, ["feed"], "ratio")
        .withColumn("currencies", currencies.scalar())
        .select(
            "feed",
            col("value_count").alias("rows_compared"),
            col("median").alias("implied_rate"),
            array_min(transform("currencies", compute_log_distance))["code"].alias(
                "suggested_currency"
            ),
        )
    )


def cluster_customers(parsed: DataFrame) -> DataFrame:
    """Cluster lowercased customer names that are linked by shared email addresses, directly or transitively."""
    contacts = parsed.select(
        lower("customer_name").alias("name_key"), "email", "email_valid"
    )
    valid_contacts = prevent_pushdown(contacts, "name_key", "email_valid").where(
        "name_key != '' and email_valid"
    )
    name_emails = checkpoint(valid_contacts.select("name_key", "email").distinct())
    # Link each name to the minimum name for its email, which connects them all without a pairwise self-join.
    email_owners = name_emails.groupBy("email").agg(
        F.min("name_key").alias("holder"), count("*").alias("names")
    )
    shared_emails = email_owners.where("names > 1").drop("names")
    edges = checkpoint(
        lookup_join(name_emails, shared_emails, ["email"], spread_by=["name_key"]).drop(
            "email"
        )
    )
    components = connected_components(
        edges.select(col("name_key").alias("a"), col("holder").alias("b"))
    )

    # Count each email only under its minimum name to avoid double counting.
    email_count = count_if(coalesce("holder", "name_key") == col("name_key")).alias(
        "emails"
    )
    names = (
        edges.groupBy("name_key")
        .agg(email_count)
        .join(components.withColumnRenamed("node", "name_key"), "name_key", "left")
    )
    members = checkpoint(
        names.select(
            "name_key", coalesce("root", "name_key").alias("cluster_key"), "emails"
        )
    )
    cluster_sizes = members.groupBy("cluster_key").agg(
        count("*").alias("names"), F.sum("emails").alias("cluster_emails")
    )
    return lookup_join(
        members,
        cluster_sizes.where("names > 1"),
        ["cluster_key"],
        spread_by=["name_key"],
    ).select(
        "name_key",
        "cluster_key",
        coalesce("names", lit(1)).alias("cluster_names"),
        coalesce("cluster_emails", "emails").alias("cluster_emails"),
    )
